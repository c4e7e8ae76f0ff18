"""Streaming jobs over landing lines that arrive as new Parquet files.

Each job has a ``start_*`` function taking a streaming DataFrame of landing
lines, a result folder and a checkpoint folder (restart with the same two
folders to resume), a ``read_*`` function giving the current result, and a
``(spark, tables_dir)`` function that runs the job over what has landed in
``tables_dir`` into fresh folders under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.stats import ignore_nan
from landfall.operators.symbols import explode_symbols, with_total
from landfall.operators.words import explode_words
from landfall.plans.ingest import QUARANTINE_COLUMNS, RECORD_COLUMNS, read_ingested, split_parsed
from landfall.session import new_run_dir
from landfall.sources.fasta import sequence_lines
from landfall.sources.fire import fire_records
from landfall.sources.landing import read_landing_stream
from landfall.sources.trade import is_trade_header, parse_trade_lines, trade_records
from landfall.streaming.running import compact_result, current_result, run_to_end, start_running_aggregate


# Published result of each running aggregate: (key columns, value columns,
# their schema), as read by current_result and compact_result.
RESULT_SPECS = {
    "trade_count_by_flow_year": (["flow", "year"], ["n"], "flow string, year int, n bigint"),
    "word_count": (["word"], ["n"], "word string, n bigint"),
    "symbol_counts": (["symbol"], ["n"], "symbol string, n bigint"),
    "fire_max_by_month": (["month"], ["max_wind", "max_temp"],
                          "month string, max_wind double, max_temp double"),
    "trade_records_per_arrival_day": (["day", "source"], ["n_lines", "n_records"],
                                      "day date, source string, n_lines bigint, n_records bigint"),
}


def compact(spark: SparkSession, name: str, result_dir: str) -> int | None:
    """Snapshot the current result of running aggregate ``name`` (see
    :func:`landfall.streaming.running.compact_result`)."""
    return compact_result(spark, result_dir, *RESULT_SPECS[name])


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    run = new_run_dir(spark, job)
    return f"{run}/result", f"{run}/checkpoint"


# Running record counts per flow and year.

def start_trade_count_by_flow_year(lines: DataFrame, result_dir: str, checkpoint_dir: str,
                                   **trigger) -> StreamingQuery:
    grouped = trade_records(lines, keep=()).groupBy("flow", "year").agg(F.count(F.lit(1)).alias("n"))
    return start_running_aggregate(grouped, result_dir, checkpoint_dir, **trigger)


def read_trade_count_by_flow_year(spark: SparkSession, result_dir: str) -> DataFrame:
    return current_result(spark, result_dir, *RESULT_SPECS["trade_count_by_flow_year"])


def trade_count_by_flow_year_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    result, checkpoint = _folders(spark, "trade_count_by_flow_year_stream")
    run_to_end(start_trade_count_by_flow_year(read_landing_stream(spark, tables_dir, "trade_lines"),
                                              result, checkpoint))
    return read_trade_count_by_flow_year(spark, result)


# Running word count.

def start_word_count(lines: DataFrame, result_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    grouped = explode_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return start_running_aggregate(grouped, result_dir, checkpoint_dir, **trigger)


def read_word_count(spark: SparkSession, result_dir: str) -> DataFrame:
    return current_result(spark, result_dir, *RESULT_SPECS["word_count"])


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    result, checkpoint = _folders(spark, "word_count_stream")
    run_to_end(start_word_count(read_landing_stream(spark, tables_dir, "text_lines"), result, checkpoint))
    return read_word_count(spark, result)


# Running FASTA symbol counts; the Total row is added when the result is read.

def start_symbol_counts(lines: DataFrame, result_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    grouped = explode_symbols(sequence_lines(lines)).groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    return start_running_aggregate(grouped, result_dir, checkpoint_dir, **trigger)


def read_symbol_counts(spark: SparkSession, result_dir: str) -> DataFrame:
    return with_total(current_result(spark, result_dir, *RESULT_SPECS["symbol_counts"]))


def symbol_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    result, checkpoint = _folders(spark, "symbol_counts_stream")
    run_to_end(start_symbol_counts(read_landing_stream(spark, tables_dir, "fasta_lines"), result, checkpoint))
    return read_symbol_counts(spark, result)


# Running monthly wind and temperature maxima.

def start_fire_max_by_month(lines: DataFrame, result_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    grouped = (fire_records(lines, keep=()).groupBy("month")
               .agg(F.max(ignore_nan("wind")).alias("max_wind"),
                    F.max(ignore_nan("temp")).alias("max_temp")))
    return start_running_aggregate(grouped, result_dir, checkpoint_dir, **trigger)


def read_fire_max_by_month(spark: SparkSession, result_dir: str) -> DataFrame:
    return current_result(spark, result_dir, *RESULT_SPECS["fire_max_by_month"])


def fire_max_by_month_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    result, checkpoint = _folders(spark, "fire_max_by_month_stream")
    run_to_end(start_fire_max_by_month(read_landing_stream(spark, tables_dir, "fire_lines"),
                                       result, checkpoint))
    return read_fire_max_by_month(spark, result)


# Landed files, lines and records per arrival day (UTC).

def start_records_per_arrival_day(lines: DataFrame, result_dir: str, checkpoint_dir: str,
                                  **trigger) -> StreamingQuery:
    """State is kept per (day, file), so files per day are exact without a
    distinct-count aggregate; the day rows are summed when read."""
    day = F.window("received_at", "1 day").start.cast("date")
    grouped = (lines.groupBy(day.alias("day"), "source")
               .agg(F.count(F.lit(1)).alias("n_lines"),
                    F.count_if(~is_trade_header("line")).alias("n_records")))
    return start_running_aggregate(grouped, result_dir, checkpoint_dir, **trigger)


def read_records_per_arrival_day(spark: SparkSession, result_dir: str) -> DataFrame:
    per_file = current_result(spark, result_dir, *RESULT_SPECS["trade_records_per_arrival_day"])
    return (per_file.groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.sum("n_lines").cast("bigint").alias("n_lines"),
                 F.sum("n_records").cast("bigint").alias("n_records")))


def trade_records_per_arrival_day_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    result, checkpoint = _folders(spark, "trade_records_per_arrival_day_stream")
    run_to_end(start_records_per_arrival_day(read_landing_stream(spark, tables_dir, "trade_lines"),
                                             result, checkpoint))
    return read_records_per_arrival_day(spark, result)


# Continuous ingest of typed trade records, bad lines quarantined.

def start_trade_ingest(lines: DataFrame, table_path: str, quarantine_path: str, checkpoint_dir: str,
                       available_now: bool = True, processing_time: str | None = None
                       ) -> list[StreamingQuery]:
    """Two file-sink queries over the same parsed stream: typed records
    (partitioned by year) and quarantined lines. The file sink's commit log
    makes each exactly-once across restarts."""
    good, bad = split_parsed(parse_trade_lines(lines))
    queries = []
    for df, path, sub, parts in ((good.select(*RECORD_COLUMNS), table_path, "records", ["year"]),
                                 (bad.select(*QUARANTINE_COLUMNS), quarantine_path, "quarantine", [])):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{sub}"))
        if parts:
            writer = writer.partitionBy(*parts)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        queries.append(writer.start(path))
    return queries


def trade_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "trade_ingest_stream")
    for query in start_trade_ingest(read_landing_stream(spark, tables_dir, "trade_lines"),
                                    f"{run}/records", f"{run}/quarantine", f"{run}/checkpoint"):
        run_to_end(query)
    return read_ingested(spark, f"{run}/records")
