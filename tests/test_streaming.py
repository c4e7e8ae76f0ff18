"""Streaming jobs over landing files that arrive in several rounds."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from landfall.operators import symbols, trade as trade_ops, weather, words
from landfall.plans.ingest import read_ingested
from landfall.sources.fasta import sequence_lines
from landfall.sources.fire import fire_records
from landfall.sources.landing import read_landing, read_landing_stream
from landfall.sources.trade import trade_records
from landfall.streaming import jobs
from landfall.streaming.running import run_to_end
from tests.conftest import rows
from tests.test_trade import HEADER

_SCHEMA = pa.schema([("line_id", pa.int64()), ("source", pa.string()), ("line_no", pa.int32()),
                     ("received_at", pa.timestamp("us", tz="UTC")), ("line", pa.string())])


def land(scratch, table, part, lines, start_id, day):
    """Write one landed file of ``lines`` as ``landing/<table>-<part>.parquet``."""
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder, exist_ok=True)
    when = dt.datetime(2020, 3, day, 12, tzinfo=dt.timezone.utc)
    data = {"line_id": list(range(start_id, start_id + len(lines))),
            "source": [f"landing/{table}/{part}"] * len(lines),
            "line_no": list(range(1, len(lines) + 1)),
            "received_at": [when] * len(lines), "line": lines}
    pq.write_table(pa.table(data, schema=_SCHEMA), os.path.join(folder, f"{table}-{part:04d}.parquet"))


def _run(start, spark, scratch, table, result, checkpoint):
    stream = read_landing_stream(spark, f"{scratch}/landing", table, max_files_per_trigger=1)
    run_to_end(start(stream, result, checkpoint))


TRADE_ROUNDS = [
    [HEADER, "P;2016;1;x;Export;1;;u;;c", "Q;2016;1;x;Import;1;;u;;c"],
    ["P;2016;1;x;Export;1;;u;;c", HEADER, "P;2017;1;x;Export;1;;u;;c"],
    ["R;2017;1;x;Re-Export;1;;u;;c"],
]


def test_flow_year_counts_resume_after_restart(spark, scratch):
    land(scratch, "trade_lines", 0, TRADE_ROUNDS[0], 1, 1)
    result, checkpoint = f"{scratch}/out/result", f"{scratch}/out/ck"
    _run(jobs.start_trade_count_by_flow_year, spark, scratch, "trade_lines", result, checkpoint)
    assert rows(jobs.read_trade_count_by_flow_year(spark, result)) == [["Export", 2016, 1], ["Import", 2016, 1]]
    land(scratch, "trade_lines", 1, TRADE_ROUNDS[1], 10, 2)
    land(scratch, "trade_lines", 2, TRADE_ROUNDS[2], 20, 2)
    _run(jobs.start_trade_count_by_flow_year, spark, scratch, "trade_lines", result, checkpoint)
    batch = trade_ops.count_by_flow_year(trade_records(read_landing(spark, f"{scratch}/landing/trade_lines-*.parquet")))
    assert rows(jobs.read_trade_count_by_flow_year(spark, result)) == rows(batch)


def test_arrival_days_and_ingest(spark, scratch):
    for part, lines in enumerate(TRADE_ROUNDS):
        land(scratch, "trade_lines", part, lines, 10 * part + 1, 1 if part == 0 else 2)
    result, checkpoint = f"{scratch}/days/result", f"{scratch}/days/ck"
    _run(jobs.start_records_per_arrival_day, spark, scratch, "trade_lines", result, checkpoint)
    assert rows(jobs.read_records_per_arrival_day(spark, result)) == [
        [dt.date(2020, 3, 1), 1, 3, 2], [dt.date(2020, 3, 2), 2, 4, 3]]
    stream = read_landing_stream(spark, f"{scratch}/landing", "trade_lines", max_files_per_trigger=2)
    for query in jobs.start_trade_ingest(stream, f"{scratch}/t", f"{scratch}/q", f"{scratch}/ck-ingest"):
        run_to_end(query)
    for query in jobs.start_trade_ingest(read_landing_stream(spark, f"{scratch}/landing", "trade_lines"),
                                         f"{scratch}/t", f"{scratch}/q", f"{scratch}/ck-ingest"):
        run_to_end(query)
    assert sorted(r.line_id for r in read_ingested(spark, f"{scratch}/t").collect()) == [2, 3, 11, 13, 21]


def test_word_symbol_and_fire_streams(spark, scratch):
    land(scratch, "text_lines", 0, ["the  end", ""], 1, 1)
    land(scratch, "text_lines", 1, [" the", "   "], 5, 2)
    _run(jobs.start_word_count, spark, scratch, "text_lines", f"{scratch}/w/r", f"{scratch}/w/ck")
    all_text = read_landing(spark, f"{scratch}/landing/text_lines-*.parquet")
    assert rows(jobs.read_word_count(spark, f"{scratch}/w/r")) == rows(words.word_count(all_text))

    land(scratch, "fasta_lines", 0, [">a", "ACG"], 1, 1)
    land(scratch, "fasta_lines", 1, ["", "AC", ">b x"], 5, 2)
    _run(jobs.start_symbol_counts, spark, scratch, "fasta_lines", f"{scratch}/s/r", f"{scratch}/s/ck")
    all_fasta = read_landing(spark, f"{scratch}/landing/fasta_lines-*.parquet")
    assert rows(jobs.read_symbol_counts(spark, f"{scratch}/s/r")) == rows(
        symbols.symbol_counts(sequence_lines(all_fasta)))

    land(scratch, "fire_lines", 0, ["0,0,mar,0,0,0,0,0,8.5,0,6.5"], 1, 1)
    land(scratch, "fire_lines", 1, ["0,0,mar,0,0,0,0,0,14.0,0,1.5", "0,0,jan,0,0,0,0,0,-3,0,2"], 5, 2)
    _run(jobs.start_fire_max_by_month, spark, scratch, "fire_lines", f"{scratch}/f/r", f"{scratch}/f/ck")
    all_fire = fire_records(read_landing(spark, f"{scratch}/landing/fire_lines-*.parquet"))
    assert rows(jobs.read_fire_max_by_month(spark, f"{scratch}/f/r")) == rows(weather.max_by_month(all_fire))


def test_stream_reads_a_table_kept_as_a_folder_of_part_files(spark, scratch):
    landing = f"{scratch}/tables"
    first = spark.createDataFrame(
        [(1, "landing/trade/a", 1, dt.datetime(2020, 3, 1), "P;2016;1;x;Export;1;;u;;c"),
         (2, "landing/trade/a", 2, dt.datetime(2020, 3, 1), "Q;2016;1;x;Import;1;;u;;c"),
         (3, "landing/trade/b", 1, dt.datetime(2020, 3, 2), "P;2017;1;x;Export;1;;u;;c")],
        "line_id bigint, source string, line_no int, received_at timestamp, line string")
    first.repartition(3).write.parquet(f"{landing}/trade_lines.parquet")
    result, checkpoint = f"{scratch}/out/result", f"{scratch}/out/ck"
    stream = read_landing_stream(spark, landing, "trade_lines")
    run_to_end(jobs.start_trade_count_by_flow_year(stream, result, checkpoint))
    assert rows(jobs.read_trade_count_by_flow_year(spark, result)) == [
        ["Export", 2016, 1], ["Export", 2017, 1], ["Import", 2016, 1]]
    # A later delivery lands as a new part file of the same folder.
    later = spark.createDataFrame(
        [(4, "landing/trade/c", 1, dt.datetime(2020, 3, 3), "P;2016;1;x;Export;1;;u;;c")],
        first.schema)
    later.write.mode("append").parquet(f"{landing}/trade_lines.parquet")
    stream = read_landing_stream(spark, landing, "trade_lines")
    run_to_end(jobs.start_trade_count_by_flow_year(stream, result, checkpoint))
    assert rows(jobs.read_trade_count_by_flow_year(spark, result)) == [
        ["Export", 2016, 2], ["Export", 2017, 1], ["Import", 2016, 1]]


def test_compacted_result_equals_the_result_from_all_updates(spark, scratch):
    from landfall.streaming.running import compact_result
    spec = (["flow", "year"], ["n"], "flow string, year int, n bigint")
    result, checkpoint = f"{scratch}/out/result", f"{scratch}/out/ck"
    assert compact_result(spark, result, *spec) is None
    land(scratch, "trade_lines", 0, TRADE_ROUNDS[0], 1, 1)
    _run(jobs.start_trade_count_by_flow_year, spark, scratch, "trade_lines", result, checkpoint)
    assert compact_result(spark, result, *spec) is None  # the newest batch may not be complete
    land(scratch, "trade_lines", 1, TRADE_ROUNDS[1], 10, 2)
    _run(jobs.start_trade_count_by_flow_year, spark, scratch, "trade_lines", result, checkpoint)
    # One batch after the snapshot, then a second compaction, then another batch.
    mid = rows(jobs.read_trade_count_by_flow_year(spark, result))
    assert compact_result(spark, result, *spec) == 0
    assert rows(jobs.read_trade_count_by_flow_year(spark, result)) == mid
    land(scratch, "trade_lines", 2, TRADE_ROUNDS[2], 20, 3)
    _run(jobs.start_trade_count_by_flow_year, spark, scratch, "trade_lines", result, checkpoint)
    batch = trade_ops.count_by_flow_year(trade_records(read_landing(spark, f"{scratch}/landing/trade_lines-*.parquet")))
    assert rows(jobs.read_trade_count_by_flow_year(spark, result)) == rows(batch)
