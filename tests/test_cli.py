"""The command-line jobs, run in-process on made-up landing files."""

from landfall.cli import main
from tests.conftest import landing
from tests.test_trade import EXPORT


def _landed(spark, folder, lines):
    landing(spark, lines).write.parquet(folder)
    return folder


def test_trade_reports_and_exit_status(spark, scratch):
    good = _landed(spark, f"{scratch}/good", EXPORT)
    assert main(["trade-reports", good, f"{scratch}/reports"]) == 0
    assert [r.value for r in spark.read.text(f"{scratch}/reports/trade_count_for_country").collect()] == [
        "Brazil\t4"]
    assert main(["trade-reports", good, f"{scratch}/reports"]) == 1
    bad = _landed(spark, f"{scratch}/bad", EXPORT + ["Peru;2016;1;x;Export;oops;;u;;c"])
    assert main(["trade-reports", bad, f"{scratch}/bad-reports"]) == 1


def test_single_report_refuses_existing_output(spark, scratch):
    text = _landed(spark, f"{scratch}/text", ["In the beginning", "the  The earth.", " the ", "", "   "])
    assert main(["report", "word_count", text, f"{scratch}/wc"]) == 0
    assert [r.value for r in spark.read.text(f"{scratch}/wc").collect()] == [
        "\t3", "In\t1", "The\t1", "beginning\t1", "earth.\t1", "the\t3"]
    assert main(["report", "word_count", text, f"{scratch}/wc"]) == 1


def test_fire_report_format(spark, scratch):
    fire = _landed(spark, f"{scratch}/fire", ["0,0,mar,0,0,0,0,0,8.5,0,6.5", "0,0,jan,0,0,0,0,0,-3.0,0,2.0"])
    assert main(["report", "fire_max_by_month", fire, f"{scratch}/out"]) == 0
    assert [r.value for r in spark.read.text(f"{scratch}/out").collect()] == ["jan\t2.0 -3.0", "mar\t6.5 8.5"]


def test_stream_then_compact(spark, scratch):
    from landfall.streaming import jobs
    _landed(spark, f"{scratch}/landing/text_lines.parquet", ["a b", "b"])
    result, checkpoint = f"{scratch}/wc", f"{scratch}/ck"
    assert main(["stream", "word_count", f"{scratch}/landing", result, checkpoint]) == 0
    before = sorted(tuple(r) for r in jobs.read_word_count(spark, result).collect())
    assert before == [("a", 1), ("b", 2)]
    assert main(["compact", "word_count", result]) == 0
    assert sorted(tuple(r) for r in jobs.read_word_count(spark, result).collect()) == before
