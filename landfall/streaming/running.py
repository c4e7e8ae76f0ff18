"""Running aggregates published to a table after every micro-batch.

The aggregation state lives in the query's checkpoint (no watermark, so no
input is ever dropped as late). After each micro-batch the rows whose values
changed are appended to ``<result>/updates``, tagged with the batch id. The
current result is, per key, the row of the latest batch. A batch re-run after
a failure appends rows equal to those it appended before, so the result is
the same whether or not a batch ran twice; nothing is overwritten or deleted.
A long-running stream is compacted from time to time with
:func:`compact_result`, so reading the result does not scan every batch ever
published.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.plans.store import VersionedStore


def start_running_aggregate(grouped_stream: DataFrame, result_dir: str, checkpoint_dir: str,
                            available_now: bool = True, processing_time: str | None = None,
                            name: str | None = None) -> StreamingQuery:
    """Start publishing an aggregated stream (update mode) to ``result_dir``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it runs every ``processing_time`` (for example ``"1 minute"``).
    """
    updates = f"{result_dir.rstrip('/')}/updates"

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").partitionBy("batch_id").parquet(updates))

    writer = (grouped_stream.writeStream.outputMode("update")
              .foreachBatch(publish).option("checkpointLocation", checkpoint_dir))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _updates(spark: SparkSession, result_dir: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{result_dir.rstrip('/')}/updates")


def _snapshots(spark: SparkSession, result_dir: str) -> VersionedStore:
    return VersionedStore(spark, f"{result_dir.rstrip('/')}/snapshot")


def _published(spark: SparkSession, result_dir: str, schema: str) -> DataFrame:
    """Published rows with their batch: the latest compacted snapshot, if
    any, and the update folders of later batches (pruned by ``batch_id``)."""
    updates = _updates(spark, result_dir, schema)
    store = _snapshots(spark, result_dir)
    version, _ = store.head()
    if not version:
        return updates
    upto = store.read("upto", "batch_id bigint").first()["batch_id"]
    rows = store.read("rows", f"{schema}, batch_id bigint")
    return rows.unionByName(updates.where(F.col("batch_id") > F.lit(upto)))


def _latest(published: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    # A key appears at most once per batch, so taking each value column by the
    # highest batch separately gives that one row, and the fixed-width values
    # keep the aggregation hash-based.
    return published.groupBy(*keys).agg(*[F.max_by(v, "batch_id").alias(v) for v in values],
                                        F.max("batch_id").alias("batch_id"))


def current_result(spark: SparkSession, result_dir: str, keys: list[str], values: list[str],
                   schema: str) -> DataFrame:
    """The latest published row of every key.

    ``schema`` lists the key and value columns. One partial aggregation picks
    each key's row of the highest batch, over the latest snapshot written by
    :func:`compact_result` and the updates published after it.
    """
    return _latest(_published(spark, result_dir, schema), keys, values).drop("batch_id")


def compact_result(spark: SparkSession, result_dir: str, keys: list[str], values: list[str],
                   schema: str) -> int | None:
    """Store the current result as a snapshot, so that later reads skip the
    update folders it covers; returns the last batch it covers (None before
    the second batch).

    Safe while the stream runs: the newest batch may still be being published,
    so the snapshot covers those before it only. It is committed as a new
    version of a :class:`~landfall.plans.store.VersionedStore`; no update is
    removed.
    """
    try:
        batches = _updates(spark, result_dir, schema).select("batch_id").distinct()
        newest = [row.batch_id for row in batches.orderBy(F.desc("batch_id")).limit(2).collect()]
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    if len(newest) < 2:
        return None
    upto = newest[1]
    covered = _published(spark, result_dir, schema).where(F.col("batch_id") <= F.lit(upto))
    marker = spark.createDataFrame([(upto,)], "batch_id bigint")
    _snapshots(spark, result_dir).commit({"rows": _latest(covered, keys, values), "upto": marker})
    return upto


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and raise its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def run_all_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for several queries at once. When one fails the others are stopped
    and its error is raised."""
    waiting = list(queries)
    try:
        while waiting:
            waiting = [query for query in waiting if not query.awaitTermination(1)]
    finally:
        for query in waiting:
            query.stop()
