"""Stored results kept up to date as new trade files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import trade as ops
from landfall.operators.joins import join_small_side
from landfall.plans.store import VersionedStore
from landfall.plans.trade import RECORDS_SQL
from landfall.session import cut_lineage, new_run_dir
from landfall.sources.landing import read_table
from landfall.sources.trade import trade_records

COUNTS_SCHEMA = "flow string, year int, n bigint"
LEDGER_SCHEMA = "source string, received_at timestamp"


def update_flow_year_counts(spark: SparkSession, lines: DataFrame, store_dir: str,
                            sources_per_batch: int = 1024, max_batches: int | None = None) -> int:
    """Fold not-yet-counted trade files into the stored flow-and-year counts.

    Files are taken in ``received_at`` order, ``sources_per_batch`` at a time.
    Each batch's counts are merged into the stored table by (flow, year), and
    its files are added to the ledger of counted files in the same committed
    version, so a restart after a stop never counts a file twice or skips one. Returns the
    number of batches merged (``max_batches`` stops early, as a stop would).
    """
    store = VersionedStore(spark, store_dir)
    # One row per landed file, written once: the batch loop below reads this
    # small table instead of grouping every line again for each batch.
    files = cut_lineage(lines.groupBy("source").agg(F.min("received_at").alias("received_at"),
                                                    F.max("received_at").alias("last_received_at")),
                        "flow_year_counts_files")
    merged = 0
    while max_batches is None or merged < max_batches:
        ledger = store.read_added("ledger", LEDGER_SCHEMA)
        batch = (files.join(ledger.select("source"), "source", "left_anti")
                 .orderBy("received_at", "source").limit(sources_per_batch))
        batch = cut_lineage(batch, "flow_year_counts_batch")
        # Bounds as microseconds, so no time zone is involved on the way back.
        span = batch.agg(F.min(F.unix_micros("received_at")).alias("lo"),
                         F.max(F.unix_micros("last_received_at")).alias("hi")).first()
        if span["lo"] is None:
            break
        # The arrival-time range is a literal predicate, so it reaches the
        # Parquet scan and skips row groups landed outside the batch; the
        # semi join (at most sources_per_batch rows, so broadcast) then keeps
        # exactly the batch's files.
        batch_lines = (lines.where(F.col("received_at").between(F.timestamp_micros(F.lit(span["lo"])),
                                                                 F.timestamp_micros(F.lit(span["hi"]))))
                       .join(F.broadcast(batch.select("source")), "source", "left_semi"))
        batch_counts = ops.count_by_flow_year(trade_records(batch_lines))
        counts = (store.read("counts", COUNTS_SCHEMA).unionByName(batch_counts)
                  .groupBy("flow", "year").agg(F.sum("n").cast("bigint").alias("n")))
        store.commit({"counts": counts}, added={"ledger": batch.select("source", "received_at")})
        merged += 1
    return merged


def trade_incremental_flow_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count ``trade_lines`` file batch by file batch into a fresh store under
    the shared checkpoint folder; returns the stored counts."""
    store_dir = new_run_dir(spark, "flow_year_counts")
    update_flow_year_counts(spark, read_table(spark, tables_dir, "trade_lines"), store_dir)
    return VersionedStore(spark, store_dir).read("counts", COUNTS_SCHEMA)


FILES_SCHEMA = "source string, received_at timestamp, file_no bigint, n_records bigint"
CURRENT_SCHEMA = ("country_or_area string, comm_code string, flow string, quantity_name string, line_id bigint, "
                  "received_at timestamp, trade_usd double, quantity double, file_no bigint, versions bigint, year int")


def load_trade_files(spark: SparkSession, lines: DataFrame, store_dir: str) -> int:
    """Load the trade files in ``lines`` that the store doesn't hold yet; returns how many.

    The store keeps the current record of each natural key (the latest received, ties
    to the greatest line_id), the record counts per flow and year and the list of
    loaded files. All three change in one commit, so they always cover the same files
    and a load that stopped is redone as a whole. A file is loaded once, under whatever
    loads it comes again. A record that doesn't parse fails the load with nothing stored.

    Current records are kept by year, and a load only reads and writes the years that
    its files touch. Files get a number, so that a current record can tell its file
    without carrying the path.
    """
    store = VersionedStore(spark, store_dir)
    loaded = store.read_added("files", FILES_SCHEMA)
    next_no = loaded.agg(F.coalesce(F.max("file_no") + 1, F.lit(0)).alias("no")).first()["no"]
    files = cut_lineage(
        lines.groupBy("source").agg(F.max("received_at").alias("received_at"))
        .join(loaded.select("source"), "source", "left_anti")
        .withColumn("file_no", F.monotonically_increasing_id() + F.lit(next_no)), "new_trade_files")
    n_files = files.count()
    if n_files == 0:
        return 0
    new_lines = join_small_side(lines, files.select("source", "file_no"), "source", name="new_trade_file_numbers")
    # Parsed once here; three aggregations read a few columns of it each.
    new = cut_lineage(trade_records(new_lines, keep=("line_id", "received_at", "file_no"))
                      .select(*ops.NATURAL_KEY, "line_id", "received_at", "trade_usd", "quantity", "file_no",
                              F.lit(1).cast("bigint").alias("versions")), "new_trade_records")
    years = [row.year for row in new.select("year").distinct().collect()]
    current = ops.latest_by_key(store.read_parts("current", CURRENT_SCHEMA, "year", years).unionByName(new),
                                ("trade_usd", "quantity", "file_no"))
    counts = (store.read("counts", COUNTS_SCHEMA).unionByName(ops.count_by_flow_year(new))
              .groupBy("flow", "year").agg(F.sum("n").cast("bigint").alias("n")))
    per_file = new.groupBy("file_no").agg(F.count(F.lit(1)).alias("n_records"))
    held = (files.join(per_file, "file_no", "left")
            .select("source", "received_at", "file_no", F.coalesce("n_records", F.lit(0)).alias("n_records")))
    store.commit({"counts": counts}, added={"files": held}, parts={"current": (current, "year")})
    return n_files


WITHDRAWN_SCHEMA = "source string"
VERSION = ("line_id", "trade_usd")


def withdraw_trade_files(spark: SparkSession, lines: DataFrame, store_dir: str, sources: DataFrame) -> DataFrame:
    """Take the files in ``sources`` (one column, ``source``) back out of the store that
    :func:`load_trade_files` keeps, so that earlier versions of their records become
    current again.

    Returns each natural key whose current record came from one of these files:
    ``old_line_id`` and ``old_trade_usd`` of that record, ``new_line_id`` and
    ``new_trade_usd`` of the one that takes its place, null if there is none.

    ``lines`` has to hold the landed lines of all loaded files, as the store keeps only
    current records. Just the keys that the withdrawn files state are worked out again.
    Current records, counts and the list of withdrawn files change in one commit, so a
    withdrawal that stopped is redone as a whole. Both tables are then as if these files
    had never been loaded, and no later load takes them up again. Files that aren't
    loaded, or were withdrawn before, change nothing.
    """
    store = VersionedStore(spark, store_dir)
    files = _held_files(store).join(sources.select("source", F.lit(True).alias("_out")).distinct(), "source", "left")
    files = cut_lineage(files.select("source", "file_no", F.coalesce("_out", F.lit(False)).alias("_out")), "withdrawn_files")
    out = files.where("_out").select("source")
    held = join_small_side(lines, files, "source", name="trade_files_held")
    taken = cut_lineage(trade_records(held.where("_out"), keep=()).groupBy(*ops.NATURAL_KEY)
                        .agg(F.count(F.lit(1)).alias("_n")), "withdrawn_keys")
    years = [row.year for row in taken.select("year").distinct().collect()]

    left = (trade_records(held.where("NOT _out"), keep=("line_id", "received_at", "file_no"))
            .withColumn("versions", F.lit(1).cast("bigint")))
    again = cut_lineage(ops.latest_by_key(
        join_small_side(left, taken.select(*ops.NATURAL_KEY), [*ops.NATURAL_KEY], "left_semi", name="withdrawn_keys_small"),
        ("trade_usd", "quantity", "file_no")), "restored_records")
    current = store.read_parts("current", CURRENT_SCHEMA, "year", years)
    changes = cut_lineage(
        current.join(files.where("_out").select("file_no"), "file_no", "left_semi")
        .select(*ops.NATURAL_KEY, *[F.col(name).alias(f"old_{name}") for name in VERSION])
        .join(again.select(*ops.NATURAL_KEY, *[F.col(name).alias(f"new_{name}") for name in VERSION]),
              [*ops.NATURAL_KEY], "left"), "withdrawn_records")

    kept = current.join(taken, [*ops.NATURAL_KEY], "left_anti").unionByName(again)
    fewer = taken.groupBy("flow", "year").agg((-F.sum("_n")).alias("n"))
    counts = (store.read("counts", COUNTS_SCHEMA).unionByName(fewer)
              .groupBy("flow", "year").agg(F.sum("n").cast("bigint").alias("n")).where("n > 0"))
    store.commit({"counts": counts}, added={"withdrawn": out}, parts={"current": (kept, "year")}, replaced=years)
    return changes


def _held_files(store: VersionedStore) -> DataFrame:
    """The loaded files that haven't been withdrawn."""
    return (store.read_added("files", FILES_SCHEMA)
            .join(store.read_added("withdrawn", WITHDRAWN_SCHEMA), "source", "left_anti"))


def read_flow_year_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored record counts per flow and year."""
    return VersionedStore(spark, store_dir).read("counts", COUNTS_SCHEMA)


def read_current_records(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored current records, with how many versions of each have been loaded."""
    return (VersionedStore(spark, store_dir).read_parts("current", CURRENT_SCHEMA, "year")
            .select(*ops.NATURAL_KEY, "line_id", "received_at", "trade_usd", "quantity", "versions"))


def loaded_files(spark: SparkSession, store_dir: str) -> DataFrame:
    """Each loaded file that hasn't been withdrawn, with its records, those that are
    current and those that a later record has replaced."""
    store = VersionedStore(spark, store_dir)
    current = (store.read_parts("current", CURRENT_SCHEMA, "year")
               .groupBy("file_no").agg(F.count(F.lit(1)).alias("n_current")))
    n_current = F.coalesce("n_current", F.lit(0))
    return (_held_files(store).join(current, "file_no", "left")
            .select("source", "received_at", "n_records", n_current.alias("n_current"),
                    (F.col("n_records") - n_current).alias("n_replaced")))


def run_trade_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every file of ``trade_lines`` into a fresh store under the shared checkpoint
    folder; returns what each file contributed."""
    store_dir = new_run_dir(spark, "trade_load")
    load_trade_files(spark, read_table(spark, tables_dir, "trade_lines"), store_dir)
    return loaded_files(spark, store_dir)


def run_trade_withdrawal(spark: SparkSession, tables_dir: str, since: str = "2020-01-01T00:00:00Z") -> DataFrame:
    """Load every file of ``trade_lines`` into a fresh store under the shared checkpoint
    folder, then withdraw those received at ``since`` or later; returns the records that
    were current until then, each with the one that takes its place."""
    store_dir = new_run_dir(spark, "trade_withdrawal")
    lines = read_table(spark, tables_dir, "trade_lines")
    load_trade_files(spark, lines, store_dir)
    late = lines.where(F.col("received_at") >= F.lit(since).cast("timestamp")).select("source")
    return withdraw_trade_files(spark, lines, store_dir, late)


RUN_TRADE_WITHDRAWAL_SQL = RECORDS_SQL + """
, ranked AS (
  SELECT *, received_at >= TIMESTAMPTZ '2020-01-01 00:00:00+00' AS withdrawn,
         row_number() OVER (PARTITION BY country_or_area, year, comm_code, flow, quantity_name
                            ORDER BY received_at DESC, line_id DESC) AS place,
         row_number() OVER (PARTITION BY country_or_area, year, comm_code, flow, quantity_name,
                                         received_at >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
                            ORDER BY received_at DESC, line_id DESC) AS own_place
  FROM records
), old AS (SELECT * FROM ranked WHERE place = 1 AND withdrawn), new AS (SELECT * FROM ranked WHERE own_place = 1 AND NOT withdrawn)
SELECT country_or_area, year, comm_code, flow, quantity_name, old.line_id AS old_line_id, old.trade_usd AS old_trade_usd,
       new.line_id AS new_line_id, new.trade_usd AS new_trade_usd
FROM old LEFT JOIN new USING (country_or_area, year, comm_code, flow, quantity_name)
"""


RUN_TRADE_LOAD_SQL = RECORDS_SQL + """
, ranked AS (
  SELECT source, row_number() OVER (PARTITION BY country_or_area, year, comm_code, flow, quantity_name
                                    ORDER BY received_at DESC, line_id DESC) = 1 AS is_current
  FROM records
), files AS (SELECT source, max(received_at) AS received_at FROM trade_lines GROUP BY source)
SELECT source, any_value(received_at) AS received_at, count(is_current) AS n_records,
       count(*) FILTER (WHERE is_current) AS n_current, count(*) FILTER (WHERE NOT is_current) AS n_replaced
FROM files LEFT JOIN ranked USING (source) GROUP BY source
"""
