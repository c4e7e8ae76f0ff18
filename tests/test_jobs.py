"""Jobs that write output or keep stored tables."""

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from landfall.operators import trade as ops
from landfall.operators.records import whole_records
from landfall.plans.fasta import ingest_fasta, read_fasta_quarantine, read_fasta_records, run_fasta_entropy
from landfall.plans.incremental import (
    COUNTS_SCHEMA, load_trade_files, loaded_files, read_current_records, read_flow_year_counts,
    update_flow_year_counts, withdraw_trade_files,
)
from landfall.plans.ingest import ingest_trade, read_ingested, read_quarantine
from landfall.plans.reports import (
    REPORT_NAMES, report_cube, reports_by_country_flow, reports_from_cube, run_trade_reports,
)
from landfall.plans.store import VersionedStore
from landfall.plans.text_files import run_text_file_jobs
from landfall.sources.trade import trade_records
from tests.conftest import landing, landing_files, rows
from tests.test_trade import EXPORT, HEADER


def _day(n):
    return dt.datetime(2020, 1, n, tzinfo=dt.timezone.utc)


def test_run_trade_reports_writes_every_report(spark, scratch):
    records = trade_records(landing(spark, EXPORT))
    result = rows(run_trade_reports(spark, records, f"{scratch}/reports"))
    assert result == sorted([[n, k] for n, k in zip(REPORT_NAMES, [1, 2, 3, 2, 2, 4, 4])])
    text = [r.value for r in spark.read.text(f"{scratch}/reports/trade_count_by_flow_year").collect()]
    assert text == ["{flow_type=Export, year=2015}\t2", "{flow_type=Export, year=2016}\t3",
                    "{flow_type=Import, year=2016}\t1", "{flow_type=Re-Export, year=2016}\t1"]
    avg = [r.value for r in spark.read.text(f"{scratch}/reports/trade_avg_value_by_year").collect()]
    assert avg == ["2015\t1.000002E7", "2016\t200.0"]
    with pytest.raises(FileExistsError):
        run_trade_reports(spark, records, f"{scratch}/reports")


def test_reports_from_cube_equal_single_reports(spark):
    records = trade_records(landing(spark, EXPORT))
    built = reports_from_cube(report_cube(records))
    direct = {
        "trade_count_for_country": ops.count_for_country(records),
        "trade_count_by_year": ops.count_by_year(records),
        "trade_quantity_by_flow": ops.quantity_by_flow(records),
        "trade_avg_value_by_year": ops.avg_value_by_year(records),
        "trade_avg_value_by_unit_category_year": ops.avg_value_by_unit_category_year(records),
        "trade_max_value_by_unit_year": ops.max_value_by_unit_year(records),
        "trade_count_by_flow_year": ops.count_by_flow_year(records),
    }
    for name, expected in direct.items():
        assert rows(built[name][0]) == rows(expected), name


def test_a_bad_record_fails_the_whole_run(spark, scratch):
    records = trade_records(landing(spark, EXPORT + ["Peru;2016;1;x;Export;oops;;u;;c"]))
    with pytest.raises(PySparkException):
        run_trade_reports(spark, records, f"{scratch}/bad")
    assert spark.read.format("text").load(f"{scratch}").where("false").count() == 0
    assert not os.path.exists(f"{scratch}/bad/trade_count_by_year")


def test_fasta_entropy_job_reruns(spark, scratch):
    lines = landing(spark, [">s", "AACG", ">t", "AACT"])
    first = rows(run_fasta_entropy(spark, lines, f"{scratch}/work", f"{scratch}/out"))
    again = rows(run_fasta_entropy(spark, lines, f"{scratch}/work"))
    assert first == again == [["A", 4, 0.5, 0.5], ["C", 2, 0.25, 0.5], ["G", 1, 0.125, 0.375],
                              ["T", 1, 0.125, 0.375]]
    assert [r.value for r in spark.read.text(f"{scratch}/out").collect()] == [
        "A\t0.5", "C\t0.5", "G\t0.375", "T\t0.375"]
    for attempt in os.listdir(f"{scratch}/work"):
        inter = [r.value for r in spark.read.text(f"{scratch}/work/{attempt}").collect()]
        assert inter == ["A\t4", "C\t2", "G\t1", "T\t1", "Total\t8"]


def test_ingest_quarantines_and_reruns_once(spark, scratch):
    lines = landing_files(spark, {
        "good": [HEADER, "P;2016;1;x;F;1;;u;;c;note", "P;02015;2;y;F;2;3;u;4;c"],
        "bad": ["P;2016;1;x;F;1;;u;;c", "P;year;1;x;F;1;;u;;c", "P;2016;1"],
    })
    ingest_trade(spark, lines, f"{scratch}/t", f"{scratch}/q")
    ingest_trade(spark, lines, f"{scratch}/t", f"{scratch}/q")
    table = read_ingested(spark, f"{scratch}/t")
    assert rows(table.select("line_id", "year", "footnote", "weight_kg")) == [
        [2, 2016, "note", None], [3, 2015, None, 3.0], [4, 2016, None, None]]
    quarantine = read_quarantine(spark, f"{scratch}/t", f"{scratch}/q")
    assert rows(quarantine.select("line_id", "error")) == [[5, "year is not an integer"], [6, "too few fields"]]


def test_incremental_counts_survive_a_stop(spark, scratch):
    files = {f"f{i}": ([f"P;201{i % 3};1;x;{'Export' if i % 2 else 'Import'};1;;u;;c"] * (i + 1), _day(i + 1))
             for i in range(7)}
    lines = landing_files(spark, files)
    store = f"{scratch}/store"
    assert update_flow_year_counts(spark, lines, store, sources_per_batch=2, max_batches=2) == 2
    assert update_flow_year_counts(spark, lines, store, sources_per_batch=2) == 2
    assert update_flow_year_counts(spark, lines, store, sources_per_batch=2) == 0
    stored = VersionedStore(spark, store).read("counts", COUNTS_SCHEMA)
    assert rows(stored) == rows(ops.count_by_flow_year(trade_records(lines)))


def test_incremental_counts_ignore_an_uncommitted_update(spark, scratch):
    lines = landing_files(spark, {"a": (["P;2016;1;x;F;1;;u;;c"], _day(1)),
                                  "b": (["P;2016;1;x;F;1;;u;;c"], _day(2))})
    store = f"{scratch}/store"
    update_flow_year_counts(spark, lines, store, sources_per_batch=1, max_batches=1)
    # Stopped updates: tables written under a new attempt but never committed, and
    # a commit record that was only begun.
    os.makedirs(f"{store}/commits/attempt-stale/_temporary/0")
    os.makedirs(f"{store}/commits/version=2/_temporary/0")
    spark.createDataFrame([("F", 2016, 99)], COUNTS_SCHEMA).write.parquet(f"{store}/counts/attempt=stale")
    update_flow_year_counts(spark, lines, store, sources_per_batch=1)
    assert rows(VersionedStore(spark, store).read("counts", COUNTS_SCHEMA)) == [["F", 2016, 2]]


def test_trade_load_keeps_the_latest_record(spark, scratch):
    first = landing_files(spark, {"a": (["P;2016;1;x;F;10;;u;1;c"], _day(2))})
    older = landing_files(spark, {"b": (["P;2016;1;x;F;5;;u;1;c"], _day(1))}, start_id=10)
    newer = landing_files(spark, {"c": (["P;2016;1;x;F;12;;u;;c"], _day(3))}, start_id=20)
    store = f"{scratch}/latest"
    assert load_trade_files(spark, first, store) == 1
    assert load_trade_files(spark, first, store) == 0  # a repeated load changes nothing
    assert load_trade_files(spark, first.unionByName(older), store) == 1
    current = ["line_id", "trade_usd", "quantity", "versions"]
    assert rows(read_current_records(spark, store).select(current)) == [[1, 10.0, 1.0, 2]]
    load_trade_files(spark, newer, store)
    assert rows(read_current_records(spark, store).select(current)) == [[20, 12.0, None, 3]]
    assert rows(loaded_files(spark, store).drop("received_at")) == [["a", 1, 0, 1], ["b", 1, 0, 1], ["c", 1, 1, 0]]


# Made-up deliveries over several years, with a file of header lines only.
DELIVERIES = {
    "2015": ([HEADER, "P;2015;1;x;F;1;;u;;c", "P;2015;2;x;F;1;;u;;c", "Q;2014;1;x;G;1;;u;;c"], _day(1)),
    "2016": ([HEADER, "P;2016;1;x;F;1;;u;;c", "P;02015;1;x;F;3;;u;;c"], _day(2)),
    "empty": ([HEADER], _day(3)),
    "late": (["Q;2014;1;x;G;5;;u;;c", "Q;2014;1;x;G;6;;u;;c"], _day(4)),
}


def test_trade_load_in_any_runs_and_after_a_stop(spark, scratch):
    lines = landing_files(spark, DELIVERIES)
    expected = [["2015", 3, 1, 2], ["2016", 2, 2, 0], ["empty", 0, 0, 0], ["late", 2, 1, 1]]
    for order in (["2015"], ["2016", "empty"], ["late"]), (["late", "2016"], ["empty", "2015"]):
        store = f"{scratch}/{len(order)}"
        for i, sources in enumerate(order):
            load_trade_files(spark, lines.where(F.col("source").isin(sources)), store)
            # What a stopped load leaves: rows that no commit names.
            stale = spark.createDataFrame([("x", 99)], "source string, n_records bigint")
            stale.write.parquet(f"{store}/files/attempt=stale{i}")
        assert rows(loaded_files(spark, store).drop("received_at")) == expected
        assert rows(read_flow_year_counts(spark, store)) == rows(ops.count_by_flow_year(trade_records(lines)))
        assert rows(read_current_records(spark, store)) == rows(ops.latest_revision(trade_records(lines)).select(
            *read_current_records(spark, store).columns))


def test_trade_load_writes_only_the_years_it_touches(spark, scratch):
    lines = landing_files(spark, DELIVERIES)
    load_trade_files(spark, lines.where("source = '2015'"), f"{scratch}/s")
    before = set(os.listdir(f"{scratch}/s/current"))
    load_trade_files(spark, lines.where("source = 'late'"), f"{scratch}/s")
    (new,) = set(os.listdir(f"{scratch}/s/current")) - before
    assert [f for f in os.listdir(f"{scratch}/s/current/{new}") if f.startswith("year")] == ["year=2014"]


def test_a_bad_record_loads_nothing(spark, scratch):
    load_trade_files(spark, landing(spark, ["P;2016;1;x;F;1;;u;;c"], "good"), f"{scratch}/s")
    with pytest.raises(PySparkException):
        load_trade_files(spark, landing(spark, ["P;2016;1;x;F;oops;;u;;c"], "bad"), f"{scratch}/s")
    assert rows(loaded_files(spark, f"{scratch}/s").select("source")) == [["good"]]


def test_operators_run_on_the_ingested_table(spark, scratch):
    from landfall.operators import trade as trade_ops
    lines = landing(spark, EXPORT)
    ingest_trade(spark, lines, f"{scratch}/t", f"{scratch}/q")
    table = read_ingested(spark, f"{scratch}/t")
    assert rows(trade_ops.count_by_flow_year(table)) == rows(trade_ops.count_by_flow_year(trade_records(lines)))
    # The table is partitioned by year, so a year filter reads only that folder.
    plan = table.where("year = 2016")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_ingest_redoes_a_stopped_run(spark, scratch):
    import shutil
    lines = landing_files(spark, {
        "mixed": [HEADER, "P;2016;1;x;F;1;;u;;c", "P;year;1;x;F;1;;u;;c", "P;2017;1;x;F;1;;u;;c"],
        "bad": ["P;2016;1"],
    })
    ingest_trade(spark, lines.where("source = 'none'"), f"{scratch}/t", f"{scratch}/q")
    # What a stopped run leaves: one of a file's two years, and no entry in the manifest.
    ingest_trade(spark, lines, f"{scratch}/other", f"{scratch}/other-q")
    (run,) = [d for d in os.listdir(f"{scratch}/other") if d.startswith("run=")]
    shutil.copytree(f"{scratch}/other/{run}/year=2016", f"{scratch}/t/{run}/year=2016")
    for _ in range(2):
        ingest_trade(spark, lines, f"{scratch}/t", f"{scratch}/q")
        assert rows(read_ingested(spark, f"{scratch}/t").select("line_id", "year")) == [[2, 2016], [4, 2017]]
        assert rows(read_quarantine(spark, f"{scratch}/t", f"{scratch}/q").select("line_id", "error")) == [
            [3, "year is not an integer"], [5, "too few fields"]]


def test_text_file_jobs(spark, scratch):
    inputs = {
        "trade": EXPORT,
        "fire": ["0,0,mar,0,0,0,0,0,8.5,0,6.5", "0,0,mar,0,0,0,0,0,-3,0,7", "0,0,jan,0,0,0,0,0,NaN,0,2"],
        "text": ["the cat", "the ", "", " cat"],
        "fasta": [">a", "AACG", ">b", "AACT"],
    }
    for kind, lines in inputs.items():
        os.makedirs(f"{scratch}/{kind}")
        # Two files each, one without a line end at its end.
        for name, part in (("1.txt", lines[:2]), ("2.txt", lines[2:])):
            with open(f"{scratch}/{kind}/{name}", "w", encoding="utf-8") as file:
                file.write("\n".join(part))
    paths = {kind: f"{scratch}/{kind}" for kind in inputs}
    got = rows(run_text_file_jobs(spark, paths, f"{scratch}/out", country="Chile", year=2015, flow="Re-Export"))
    # The missing line end after an empty last line hides nothing: '', 'cat' of the second file.
    assert [r for r in got if r[0] == "word_count"] == [
        ["word_count", "", 2.0, None], ["word_count", "cat", 2.0, None], ["word_count", "the", 2.0, None]]
    assert [r[1:] for r in got if r[0] == "fire_max_by_month"] == [["jan", 2.0, None], ["mar", 7.0, 8.5]]
    assert [r[1:] for r in got if r[0] == "fasta_entropy"] == [
        ["A", 0.5, None], ["C", 0.5, None], ["G", 0.375, None], ["T", 0.375, None]]
    assert [r[1:] for r in got if r[0] == "trade_count_for_country"] == [["Chile", 2.0, None]]
    assert [r[1:] for r in got if r[0] == "trade_quantity_by_flow"] == [["Export", 902.0, None]]
    assert [r[1:] for r in got if r[0] == "trade_avg_value_by_unit_category_year"] == [
        ["No Quantity other 2016", 1.0, 0.0]]

    def written(job):
        return [r.value for r in spark.read.text(f"{scratch}/out/{job}").collect()]

    assert written("fire_max_by_month") == ["jan\t2.0 null", "mar\t7.0 8.5"]
    assert written("trade_count_by_flow_year")[0] == "{flow_type=Export, year=2015}\t2"
    with pytest.raises(FileExistsError):
        run_text_file_jobs(spark, paths, f"{scratch}/out")
    with pytest.raises(ValueError, match="trade, fire, text, fasta"):
        run_text_file_jobs(spark, {"pages": scratch}, f"{scratch}/other")


def test_a_bad_record_in_a_text_file_leaves_no_output(spark, scratch):
    with open(f"{scratch}/fire.txt", "w", encoding="utf-8") as file:
        file.write("0,0,mar,0,0,0,0,0,warm,0,6.5\n")
    with open(f"{scratch}/text.txt", "w", encoding="utf-8") as file:
        file.write("a b\n")
    with pytest.raises(PySparkException):
        run_text_file_jobs(spark, {"text": f"{scratch}/text.txt", "fire": f"{scratch}/fire.txt"}, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_reports_by_country_flow_hold_each_single_report(spark):
    records = trade_records(landing(spark, EXPORT))
    every = reports_by_country_flow(report_cube(records)).where("country_or_area = 'Brazil' AND flow = 'Export'")
    found = {}
    for report, *row in rows(every.drop("country_or_area", "flow")):
        found.setdefault(report, []).append(row)
    assert found == {
        "trade_count_for_country": [[None, None, None, 3, None]],
        "trade_quantity_by_flow": [[None, None, None, 2, 4.0]],
        "trade_count_by_year": [[2015, None, None, 1, None], [2016, None, None, 2, None]],
        "trade_count_by_flow_year": [[2015, None, None, 1, None], [2016, None, None, 2, None]],
        "trade_avg_value_by_year": [[2015, None, None, 1, 2e7], [2016, None, None, 2, 200.0]],
        "trade_max_value_by_unit_year": [[2015, "Kilograms", None, 1, 2e7], [2016, "Number of items", None, 2, 300.0]],
        "trade_avg_value_by_unit_category_year": [[2015, "Kilograms", "coffee", 1, 2e7],
                                                  [2016, "Number of items", "animals", 2, 200.0]],
    }


def test_null_values_and_carriage_returns_in_key_value_text(spark, scratch):
    from landfall.sinks.keyvalue import read_key_values, write_key_values
    table = spark.createDataFrame([("a", None), ("b", 2)], "k string, n long")
    write_key_values(table, f"{scratch}/nulls", "k", "n")
    assert [r.value for r in spark.read.text(f"{scratch}/nulls").collect()] == ["a\tnull", "b\t2"]
    write_key_values(spark.createDataFrame([("\r", 2)], "k string, n long"), f"{scratch}/cr", "k", "n")
    assert rows(read_key_values(spark, f"{scratch}/cr")) == [["\r", 2]]


def test_withdrawn_files_leave_no_trace(spark, scratch):
    def when(day):
        return dt.datetime(2020, 1, day, tzinfo=dt.timezone.utc)
    lines = landing_files(spark, {
        "good": (["P;2016;1;x;F;1;;u;5;c", "P;2016;2;x;F;2;;u;5;c"], when(1)),
        # Wrong in one record, and the only file of a year.
        "wrong": (["P;2016;1;x;F;100;;u;5;c", "P;2017;1;x;F;9;;u;5;c"], when(2)),
        "wrong too": (["P;2016;1;x;F;200;;u;5;c"], when(3)),
        "newest": (["P;2016;2;x;F;3;;u;5;c"], when(4)),
    })

    def stored(store):
        return [rows(read(spark, store)) for read in (read_current_records, read_flow_year_counts, loaded_files)]

    expected = f"{scratch}/expected"
    load_trade_files(spark, lines.where("source NOT LIKE 'wrong%'"), expected)
    for name, batches in (("at once", [["wrong", "wrong too"]]), ("older", [["wrong"], ["wrong too"]]),
                          ("newer", [["wrong too"], ["wrong", "unknown"]])):
        store, changed = f"{scratch}/{name}", []
        load_trade_files(spark, lines, store)
        for sources in batches:
            out = spark.createDataFrame([(source,) for source in sources], "source string")
            changed.append([r[:2] + r[5:] for r in rows(withdraw_trade_files(spark, lines, store, out))])
            assert rows(withdraw_trade_files(spark, lines, store, out)) == []
        assert stored(store) == stored(expected)
        assert load_trade_files(spark, lines, store) == 0
        assert changed == {
            "at once": [[["P", 2016, 5, 200.0, 1, 1.0], ["P", 2017, 4, 9.0, None, None]]],
            "older": [[["P", 2017, 4, 9.0, None, None]], [["P", 2016, 5, 200.0, 1, 1.0]]],
            "newer": [[["P", 2016, 5, 200.0, 3, 100.0]], [["P", 2016, 3, 100.0, 1, 1.0], ["P", 2017, 4, 9.0, None, None]]],
        }[name]


def test_fasta_ingest(spark, scratch):
    lines = landing_files(spark, {
        "one": ["stray", ">a first one", "AC", "", " g", ">", ">a", ""],
        "none": ["AC"],
    })
    ingest_fasta(spark, lines.where("source = 'one'"), scratch)
    # What a stopped run leaves: written records without a commit.
    whole_records(lines).write.parquet(f"{scratch}/records/attempt=stopped")
    for _ in range(2):
        ingest_fasta(spark, lines, scratch)
        assert rows(read_fasta_records(spark, scratch).drop("received_at")) == [
            ["one", 2, "a", "first one", "AC g"], ["one", 6, "", None, ""], ["one", 7, "a", None, ""]]
        assert rows(read_fasta_quarantine(spark, scratch).select("source", "line")) == [["none", "AC"], ["one", "stray"]]
