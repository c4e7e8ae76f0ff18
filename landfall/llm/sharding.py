"""Assign rows to shards by jump consistent hashing of a stable key.

A key starts in shard 0 and jumps ahead: from shard ``b`` the next shard is
``floor((b + 1) / r)`` with ``r`` uniform in (0, 1], drawn from the key and
``b`` alone. The key's shard is the last one below the shard count. One more
shard therefore takes only the keys that jump onto it, ``1 / count`` of them,
and no other key moves. There is no ring table: the key and the count decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from landfall.operators.joins import join_small_side
from landfall.session import cut_lineage

DRAWS = 1 << 31
# Rows that one task numbers in one go, on average.
ROWS_PER_BUCKET = 20_000


def jump_shard(key: Column, count: int) -> Column:
    """The shard, 0 to ``count - 1``, of ``key`` (a null key has its own fixed shard)."""
    if count < 1:
        raise ValueError(f"a shard count of at least 1 is needed, not {count}")

    def jump(state: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1
        ahead = F.floor((state["next"] + 1) * F.lit(float(DRAWS)) / draw).cast("long")
        return F.when(state["next"] < count,
                      F.struct(state["next"].alias("shard"), ahead.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(count)), start, jump,
                       lambda state: state["shard"].cast("int"))


def assign_shards(rows: DataFrame, key: str, count: int) -> DataFrame:
    """``rows`` with their ``shard``, the ``grown_shard`` they would have with one
    more shard, and their ``slot``: 0, 1, 2, ... without gaps within the shard.

    Slots follow buckets of hashed rows: each bucket is numbered on its own and
    starts where the buckets before it end, so no task sorts a whole shard.
    Rows that are equal in every column get different slots. An empty table
    gives an empty result; columns named like the new ones are replaced.
    """
    kept = [c for c in rows.columns if c.lower() not in {"shard", "grown_shard", "slot", "_bucket"}]
    buckets = max(1, -(-rows.count() // (count * ROWS_PER_BUCKET)))
    placed = cut_lineage(rows.select(
        *kept, jump_shard(F.col(key), count).alias("shard"),
        jump_shard(F.col(key), count + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(F.lit("slot"), *kept), F.lit(buckets)).alias("_bucket")), "shards")
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        "shard", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_bucket").orderBy(*kept)
    numbered = placed.withColumn("_row", F.row_number().over(within) - 1)
    return join_small_side(numbered, starts, ["shard", "_bucket"], name="shard_starts").select(
        *kept, "shard", "grown_shard", (F.col("_start") + F.col("_row")).alias("slot"))
