"""Exact top-k search by inner product with a k-d tree for each shard.

Vectors are dealt into shards. In each, median splits along the widest dimension
make a tree whose nodes keep the tight bounding box of their rows. No vector in a
box can score more than the box's bound for the query, so nodes are visited from
the best bound down, and the search ends at the first bound below the k-th best
score found so far.

The search runs twice. First each query searches one shard only; the k-th score
found there is handed on, and every other shard begins with it, so most shards
return few rows or none. Queries meet shards in blocks of bounded size.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from landfall.session import cut_lineage

SHARD_ROWS = 8_192
BLOCK_QUERIES = 2_048
LEAF_ROWS = 64
NO_SCORE = -(1 << 63)
RESULT = "_query long, query_id long, vec_id long, score long"


class KdTree:
    """Rows are reordered so that each node is a range; children of ``n`` are at ``left[n]`` and the next place."""

    def __init__(self, numbers: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(ids))
        self.ranges, self.left, low, high = [(0, len(ids))], [], [], []
        at = 0
        while at < len(self.ranges):
            start, end = self.ranges[at]
            rows = vectors[self.order[start:end]]
            low.append(rows.min(0))
            high.append(rows.max(0))
            spread = high[-1] - low[-1]
            if end - start > LEAF_ROWS and spread.any():
                middle = (end - start) // 2
                split = np.argpartition(rows[:, spread.argmax()], middle)
                self.order[start:end] = self.order[start:end][split]
                self.left.append(len(self.ranges))
                self.ranges += [(start, start + middle), (start + middle, end)]
            else:
                self.left.append(-1)
            at += 1
        self.numbers, self.ids, self.vectors = numbers[self.order], ids[self.order], vectors[self.order]
        self.low, self.high = np.stack(low), np.stack(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The most that a vector in each node's box can score, for each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, own: int, query: np.ndarray, bounds: np.ndarray, k: int, least) -> list[tuple[int, int]]:
        """``(score, -id)`` of the best ``k`` rows other than number ``own`` that score ``least`` or more."""
        best: list[tuple[int, int]] = []
        nodes = [(-bounds[0], 0)]
        while nodes and -nodes[0][0] >= least:
            node = heapq.heappop(nodes)[1]
            if self.left[node] >= 0:
                for child in (self.left[node], self.left[node] + 1):
                    if bounds[child] >= least:
                        heapq.heappush(nodes, (-bounds[child], child))
                continue
            start, end = self.ranges[node]
            scores = self.vectors[start:end] @ query
            for row in np.flatnonzero(scores >= least):
                if self.numbers[start + row] != own:
                    found = int(scores[row]), -int(self.ids[start + row])
                    if len(best) < k:
                        heapq.heappush(best, found)
                    elif found > best[0]:
                        heapq.heapreplace(best, found)
            if len(best) == k:
                least = max(least, best[0][0])
        return best


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of whole numbers: as doubles where every score is exact in them, else as Python integers."""
    rows = np.stack(vectors.to_numpy())
    largest = max(abs(int(rows.max())), abs(int(rows.min())), 1)
    return rows.astype(np.float64) if largest * largest * rows.shape[1] < 1 << 50 else rows.astype(object)


def _search_block(k: int):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            both = _matrix(pd.concat([queries["_vector"], rows["_vector"]]))
            wanted = both[:len(queries)]
            tree = KdTree(rows["_row"].to_numpy(), rows["_id"].to_numpy(), both[len(queries):])
            for own, key, least, query, bounds in zip(queries["_row"], queries["_id"], queries["_least"], wanted,
                                                      tree.bounds(wanted), strict=True):
                least = -math.inf if least == NO_SCORE else least
                for score, at in tree.search(own, query, bounds, k, least):
                    if abs(score) >= 1 << 63:
                        raise OverflowError(f"the inner product of vectors {key} and {-at} doesn't fit into 64 bits")
                    found.append((own, key, -at, score))
        return pd.DataFrame(found, columns=["_query", "query_id", "vec_id", "score"])
    return search


def nearest_by_inner_product(rows: DataFrame, is_query, k: int = 20, key: str = "vec_id",
                             vector: str = "vector") -> DataFrame:
    """The ``k`` rows with the highest inner product for each row where ``is_query``
    holds: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``vector`` is an array of whole numbers (long). A query row isn't its own
    neighbour; equal scores go to the smaller key, and a query with fewer other
    rows gets them all. Null vectors, vectors with nulls and null keys take no
    part. Vectors of different lengths are never compared. Rows with the same key
    are vectors of their own: each can be found, also by the others, and each
    query among them has its own ranks. A score beyond 64 bits that belongs in the
    result stops the job.
    """
    usable = rows.where(F.col(key).isNotNull() & F.col(vector).isNotNull()
                        & ~F.exists(vector, lambda x: x.isNull()) & (F.size(vector) > 0))
    # Written at once, so each row keeps its number.
    table = cut_lineage(usable.select(F.monotonically_increasing_id().alias("_row"), F.col(key).cast("long").alias("_id"),
                                      F.col(vector).alias("_vector"), F.coalesce(is_query, F.lit(False)).alias("_asks")),
                        "vectors")
    sizes = table.agg(F.count(F.lit(1)), F.count_if("_asks")).first()
    shards, blocks = max(1, -(-sizes[0] // SHARD_ROWS)), max(1, -(-sizes[1] // BLOCK_QUERIES))
    hashed = F.xxhash64("_row")
    width = F.size("_vector").alias("_width")
    dealt = table.select("_row", "_id", "_vector", width, F.pmod(hashed, F.lit(shards)).alias("_shard"))
    # New names, as the same columns also come from the other side of the search.
    queries = table.where("_asks").select(*[F.col(c).alias(c) for c in ("_row", "_id", "_vector")], width,
                                          F.pmod(F.shiftright(hashed, 20), F.lit(blocks)).alias("_block"))

    def search(asked: DataFrame) -> DataFrame:
        """Answers of the shards that each query names in ``_shard``."""
        keys = ["_shard", "_block", "_width"]
        pairs = asked.groupBy(*[F.col(c).alias(c) for c in keys]).count().drop("count")
        sent = dealt.join(pairs, ["_shard", "_width"])
        return asked.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInPandas(_search_block(k), RESULT)

    home = F.pmod(F.col("_block"), F.lit(shards))
    first = cut_lineage(search(queries.select("*", home.alias("_shard"), F.lit(NO_SCORE).alias("_least"))), "first_search")
    least = first.groupBy(F.col("_query").alias("_row")).agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score")).otherwise(NO_SCORE).alias("_least"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), lambda s: s != home)
    rest = search(queries.join(least, "_row", "left").select(
        "*", F.explode(others).alias("_shard")).fillna(NO_SCORE, ["_least"]))
    order = Window.partitionBy("_query").orderBy(F.desc("score"), "vec_id")
    return (first.union(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
