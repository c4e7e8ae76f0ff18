"""Connected components of a graph whose edges don't fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import cut_lineage

PARTS = 64  # tasks that share the neighbours of one node, at most


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges``,
    a table with the columns ``a`` and ``b`` (long, no nulls).

    Edges are turned towards smaller nodes in rounds: first every larger
    neighbour of a node, then every smaller one and the node itself, is tied to
    the smallest node around. This ends, after a number of rounds that grows with
    the logarithm of the graph, when each component is a star.
    """
    def tie(both: DataFrame, smaller: bool) -> DataFrame:
        """Edges from the neighbours ``b`` of each node ``a`` to the smallest of them and ``a``."""
        # A node may have a third of all others around it, so its neighbours are dealt into parts.
        parted = both.withColumn("_part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
        least = (parted.groupBy("a", "_part").agg(F.min("b").alias("_b")).groupBy(F.col("a").alias("_a"))
                 .agg(F.least(F.min("_b"), F.first("a")).alias("_least"), F.collect_list("_part").alias("_parts"))
                 .select("_a", "_least", F.explode("_parts").alias("_of")))
        tied = parted.join(least, (F.col("a") == F.col("_a")) & (F.col("_part") == F.col("_of")))
        if smaller:
            kept = tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("_least").alias("b"))
        else:
            kept = tied.where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
        return kept.where("a <> b").distinct()

    def turned(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))

    edges = cut_lineage(turned(edges).where("a <> b").distinct(), "components")
    state = None
    while True:
        after = tie(edges.union(edges.select("b", "a")), smaller=False)
        edges = cut_lineage(tie(turned(after), smaller=True), "components")
        row = edges.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
