"""Symbol-count files and the key<TAB>value writer."""

import pytest
from pyspark.errors import PySparkException

from landfall.operators import symbols
from landfall.sinks.keyvalue import read_key_values, write_key_values, write_lines
from landfall.sources.counts import count_records
from tests.conftest import landing, landing_files, rows

ODD_KEYS = [["", 1], [" ", 2], ["\t", 3], ['"', 4], ["é", 5], ["Total", 3000000000]]


def test_roundtrip_keeps_odd_keys(spark, scratch):
    df = spark.createDataFrame(ODD_KEYS, "symbol string, n bigint")
    write_key_values(df, f"{scratch}/out", "symbol", "n")
    assert rows(read_key_values(spark, f"{scratch}/out")) == rows(df)


def test_writer_refuses_existing_folder_and_sorts_by_bytes(spark, scratch):
    df = spark.createDataFrame([["b", 1], ["B", 2], ["é", 3], ["a", 4]], "k string, n bigint")
    write_key_values(df, f"{scratch}/kv", "k", "n")
    with pytest.raises(Exception, match="already exists"):
        write_key_values(df, f"{scratch}/kv", "k", "n")
    text = [r.value for r in spark.read.text(f"{scratch}/kv").collect()]
    assert text == ["B\t2", "a\t4", "b\t1", "é\t3"]
    write_lines(spark.createDataFrame([["z"], ["y"]], "line string"), f"{scratch}/lines")
    assert [r.value for r in spark.read.text(f"{scratch}/lines").collect()] == ["y", "z"]


def test_count_lines_split_at_last_tab(spark):
    recs = count_records(landing(spark, ["a\tb\t12", "\t3", "Total\t15"]))
    assert rows(recs.select("key", "n")) == [["", 3], ["Total", 15], ["a\tb", 12]]


@pytest.mark.parametrize("line", ["no tab here", "A\t12x", "A\t"])
def test_bad_count_line_fails(spark, line):
    with pytest.raises(PySparkException):
        count_records(landing(spark, [line])).collect()


def test_entropy_from_count_files(spark):
    lines = landing_files(spark, {"r1": ["A\t1", "C\t3", "Total\t4"], "r2": ["G\t2"],
                                  "r3": ["A\t0", "A\t2", "Total\t2"]})
    got = rows(symbols.entropy_from_count_files(count_records(lines, keep=("source", "line_no"))))
    assert got[:2] == [["r1", "A", 1, 0.25, 0.5], ["r1", "C", 3, 0.75, pytest.approx(0.311278124459)]]
    assert got[2:] == [["r3", "A", 0, 0.0, 0.0], ["r3", "A", 2, 1.0, 0.0]]


def test_merge_and_check(spark):
    lines = landing_files(spark, {"r1": ["A\t1", "C\t3", "Total\t4"],
                                  "r2": ["A\t5000000000", "total\t1", "Total\t9"],
                                  "r3": ["A\t1"]})
    counts = count_records(lines)
    assert rows(symbols.merge_counts(counts)) == [
        ["A", 5000000002], ["C", 3], ["Total", 5000000006], ["total", 1]]
    assert rows(symbols.check_count_files(counts)) == [
        ["r1", 3, 1, 4, 4, True], ["r2", 3, 1, 9, 5000000001, False], ["r3", 1, 0, None, 1, False]]


def test_merging_fails_on_a_bad_total_line(spark):
    with pytest.raises(PySparkException, match="count line"):
        symbols.merge_counts(count_records(landing(spark, ["A\t1", "Total\tx"]))).collect()
