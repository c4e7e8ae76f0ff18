"""Landing trade lines -> typed record table, with bad lines quarantined."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.joins import join_small_side
from landfall.session import new_run_dir
from landfall.sources.landing import read_table
from landfall.sources.trade import parse_trade_lines

RECORD_COLUMNS = ["line_id", "source", "line_no", "received_at", "country_or_area", "year",
                  "comm_code", "commodity", "flow", "trade_usd", "weight_kg", "quantity_name",
                  "quantity", "category", "footnote"]

RECORD_SCHEMA = ("line_id bigint, source string, line_no int, received_at timestamp, "
                 "country_or_area string, comm_code string, commodity string, flow string, "
                 "trade_usd double, weight_kg double, quantity_name string, quantity double, "
                 "category string, footnote string, year int")

QUARANTINE_COLUMNS = ["line_id", "source", "line_no", "received_at", "line", "error"]
QUARANTINE_SCHEMA = ("line_id bigint, source string, line_no int, received_at timestamp, "
                     "line string, error string")


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed records, quarantined lines) from :func:`parse_trade_lines` rows."""
    good = parsed.where(F.col("error").isNull()).select(*RECORD_COLUMNS)
    bad = parsed.where(F.col("error").isNotNull()).select(*QUARANTINE_COLUMNS)
    return good, bad


# Hidden folder in the record table: one row for each file of each complete run.
# Readers of the table skip it, as they skip every name starting with "_".
MANIFEST_FOLDER = "_runs"
MANIFEST_SCHEMA = "run string, source string"


def _manifest(spark: SparkSession, table_path: str) -> DataFrame | None:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{table_path.rstrip('/')}/{MANIFEST_FOLDER}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def ingest_trade(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Add parsed records to ``table_path`` (Parquet, by run and year) and
    unparseable lines with their reason to ``quarantine_path`` (by run).

    Both outputs of a run go to folders of their own. Once both are complete,
    the run and its files are listed in a manifest in the table folder by a
    single file commit. Only listed runs are read and only their files are
    skipped by later runs, so a run stopped at any point is redone as a whole.
    One ingest at a time may write to a table.
    """
    run, done = uuid.uuid4().hex, _manifest(spark, table_path)
    todo = lines if done is None else join_small_side(
        lines, done.select("source").distinct(), "source", "left_anti", name="ingested_sources")
    good, bad = split_parsed(parse_trade_lines(todo))
    # Rebalancing by year before the partitioned write keeps the number of
    # files per year proportional to its size: without it every scan task
    # writes one small file for each year it meets, and adaptive execution
    # splits a year holding much of the data over several writers.
    writes = [
        lambda: good.hint("rebalance", "year").write.partitionBy("year").parquet(
            f"{table_path.rstrip('/')}/run={run}"),
        lambda: bad.write.parquet(f"{quarantine_path.rstrip('/')}/run={run}"),
    ]
    # Both outputs parse the same lines; two driver threads let Spark run the
    # jobs side by side instead of one after the other.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(write) for write in writes]:
            future.result()
    (todo.select(F.lit(run).alias("run"), "source").distinct().coalesce(1)
     .write.mode("append").parquet(f"{table_path.rstrip('/')}/{MANIFEST_FOLDER}"))


def _complete_runs(spark: SparkSession, table_path: str, path: str, schema: str) -> DataFrame:
    """Rows of the complete runs in ``path``; of all files where no run is listed,
    as in a table that a stream writes."""
    done = _manifest(spark, table_path)
    if done is None:
        return spark.read.schema(schema).parquet(path)
    runs = [row.run for row in done.select("run").distinct().collect()]
    return (spark.read.schema(f"{schema}, run string").option("basePath", path)
            .parquet(*[f"{path.rstrip('/')}/run={run}" for run in runs]) if runs
            else spark.createDataFrame([], schema))


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed record table in its column order."""
    return _complete_runs(spark, table_path, table_path, RECORD_SCHEMA).select(*RECORD_COLUMNS)


def read_quarantine(spark: SparkSession, table_path: str, quarantine_path: str) -> DataFrame:
    """The lines that the complete runs of ``table_path`` could not parse."""
    return _complete_runs(spark, table_path, quarantine_path, QUARANTINE_SCHEMA).select(*QUARANTINE_COLUMNS)


def trade_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest ``trade_lines`` into a fresh table under the shared checkpoint
    folder and return the typed records."""
    run = new_run_dir(spark, "trade_ingest")
    ingest_trade(spark, read_table(spark, tables_dir, "trade_lines"),
                 f"{run}/records", f"{run}/quarantine")
    return read_ingested(spark, f"{run}/records")


TRADE_INGEST_SQL = """
WITH f AS (
  SELECT line_id, source, line_no, received_at, string_split(line, ';') AS f,
         CASE WHEN len(string_split(line, ';')) > 10
              THEN substr(line, length(array_to_string(string_split(line, ';')[1:10], ';')) + 2) END AS rest
  FROM trade_lines WHERE NOT starts_with(line, 'country_or_area')
)
SELECT line_id, source, line_no, received_at, f[1] AS country_or_area,
       CAST(f[2] AS INTEGER) AS year, f[3] AS comm_code, f[4] AS commodity, f[5] AS flow,
       CAST(f[6] AS DOUBLE) AS trade_usd, CAST(NULLIF(f[7], '') AS DOUBLE) AS weight_kg,
       f[8] AS quantity_name, CAST(NULLIF(f[9], '') AS DOUBLE) AS quantity, f[10] AS category,
       NULLIF(rest, '') AS footnote
FROM f
WHERE len(f) >= 10 AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL AND TRY_CAST(f[6] AS DOUBLE) IS NOT NULL
  AND (f[7] = '' OR TRY_CAST(f[7] AS DOUBLE) IS NOT NULL)
  AND (f[9] = '' OR TRY_CAST(f[9] AS DOUBLE) IS NOT NULL)
"""
