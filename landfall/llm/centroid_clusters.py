"""Exact k-means over whole-number vectors, with Ptolemaic lower bounds.

For four points Ptolemy's inequality says |xp * cq - xq * cp| <= xc * pq. With two
fixed pivots p and q the distance of a vector x to a centroid c is therefore at least
what the distances of both to the pivots give. A vector's distances to the pivots never
change; they are computed once and kept beside it. In each round a vector is compared
with the centroid of the least bound first, and then only with those whose bound does
not exceed the distance found. Bounds are rounded down by more than their possible
error, and all comparisons that decide use whole numbers, so the result is the same as
without bounds.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import pieces
from landfall.session import cut_lineage

ERROR = 2.0 ** -48  # relative; several times what the few operations of a bound can add up to


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distance of each row to the row beside it (or to the only one) in
    ``others``, in whole numbers of any size."""
    largest = max(int(rows.max(initial=0)), -int(rows.min(initial=0)), int(others.max(initial=0)),
                  -int(others.min(initial=0)))
    if 4 * largest * largest * rows.shape[1] >= 1 << 62:
        rows, others = rows.astype(object), others.astype(object)
    apart = rows - others
    return (apart * apart).sum(1)


class Bounds:
    """Lower bounds for distances to ``centroids`` from distances to ``pivots``."""

    def __init__(self, pivots: np.ndarray, centroids: np.ndarray):
        to_pivots = np.stack([_distances(centroids, pivot) for pivot in pivots], 1)
        between = np.stack([_distances(pivots, pivot) for pivot in pivots], 1)
        self.pairs = [(p, q, to_pivots[:, p] / between[p, q], to_pivots[:, q] / between[p, q])
                      for p, q in combinations(range(len(pivots)), 2) if between[p, q] > 0]
        self.size = len(centroids)

    def of(self, to_pivots: np.ndarray) -> np.ndarray:
        """Bounds for each vector, given by its distances to the pivots, and centroid."""
        least = np.zeros((len(to_pivots), self.size))
        for p, q, centroid_p, centroid_q in self.pairs:
            one, other = np.outer(to_pivots[:, p], centroid_q), np.outer(to_pivots[:, q], centroid_p)
            np.maximum(least, np.abs(one - other) - ERROR * (one + other), out=least)
        return least * (1 - ERROR)


def _distances(rows: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.sqrt(squared_distances(rows, other[None]).astype(np.float64))


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, bounds: Bounds) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of each vector (ties: the smaller number), its squared distance,
    and how many distances had to be computed."""
    least = bounds.of(to_pivots)
    cluster = least.argmin(1)
    distance = squared_distances(vectors, centroids[cluster])
    # The square of a double below 2^1023 and a whole number compare safely after rounding.
    left = least * least * (1 - ERROR) <= distance.astype(np.float64)[:, None] * (1 + ERROR)
    left[np.arange(len(vectors)), cluster] = False
    computed = len(vectors) + int(left.sum())
    for number in np.flatnonzero(left.any(0)):
        rows = np.flatnonzero(left[:, number])
        found = squared_distances(vectors[rows], centroids[number][None])
        nearer = (found < distance[rows]) | ((found == distance[rows]) & (number < cluster[rows]))
        cluster[rows[nearer]], distance[rows[nearer]] = number, found[nearer]
    return cluster, distance, computed


def cluster_vectors(rows: DataFrame, order: Column, k: int = 8, rounds: int = 10, key: str = "vec_id",
                    vector: str = "vector") -> tuple[DataFrame, np.ndarray]:
    """``key``, ``cluster`` and ``distance`` (squared) of every vector, and the final
    centroids.

    ``vector`` holds whole numbers (long), the same number of them in each row. The
    centroids start as the ``k`` vectors that come first in ``order`` (nulls last, ties
    by the vector itself). Each round assigns every vector to the nearest centroid, ties
    to the smaller number, and moves each centroid to the mean of its vectors, rounded
    down; one without vectors stays. Then vectors are assigned once more.

    With fewer than ``k`` vectors each is a centroid, and without any the result is
    empty. Repeated rows count again, null keys stay. Null vectors and vectors with
    nulls have to be left out before. A squared distance that no long can hold fails
    the job.

    In each round a task sends one sum for each centroid and component; only their
    totals reach the driver.
    """
    source = rows.select(F.col(key).alias("_key"), F.col(vector).alias("_vector"), order.alias("_order"))
    first = source.orderBy(F.col("_order").asc_nulls_last(), "_vector").limit(k).select("_vector").collect()
    key_type = source.schema["_key"].dataType.simpleString()
    result = f"_key {key_type}, cluster int, distance long"
    if not first:
        empty = rows.sparkSession.createDataFrame([], result)
        return empty.withColumnRenamed("_key", key), np.zeros((0, 0), np.int64)
    centroids = np.array([row["_vector"] for row in first], np.int64)
    pivots, width = centroids, centroids.shape[1]

    def measure(batches):
        for batch in pieces(batches):
            vectors = _matrix(batch.column(1), width)
            far = np.stack([_distances(vectors, pivot) for pivot in pivots], 1)
            starts = np.arange(len(far) + 1, dtype=np.int32) * len(pivots)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.ListArray.from_arrays(starts, far.ravel())],
                ["_key", "_vector", "_far"])

    table = cut_lineage(source.select("_key", "_vector").mapInArrow(
        measure, f"_key {key_type}, _vector array<long>, _far array<double>"), "pivot_distances")

    def assigned(batches, centroids, bounds):
        for batch in pieces(batches):
            vectors = _matrix(batch["_vector"], width)
            yield batch, vectors, *nearest(vectors, _matrix(batch["_far"], len(pivots)), centroids, bounds)[:2]

    def add_up(centroids):
        bounds = Bounds(pivots, centroids)

        def run(batches):
            sums, counts = np.zeros(centroids.shape, object), np.zeros(len(centroids), np.int64)
            for _, vectors, cluster, _ in assigned(batches, centroids, bounds):
                counts += np.bincount(cluster, minlength=len(centroids))
                for number in np.unique(cluster):
                    own = vectors[cluster == number]
                    safe = max(int(own.max()), -int(own.min())) * len(own) < 1 << 62
                    sums[number] += own.sum(0) if safe else own.astype(object).sum(0)
            held = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(held, width), pa.int32()), pa.array(np.tile(np.arange(width), len(held)), pa.int32()),
                 pa.array([int(x) for x in sums[held].ravel()], pa.decimal128(38, 0)),
                 pa.array(np.repeat(counts[held], width), pa.int64())], ["cluster", "place", "total", "n"])
        return run

    for _ in range(rounds):
        sums = (table.select("_vector", "_far")
                .mapInArrow(add_up(centroids), "cluster int, place int, total decimal(38,0), n long")
                .groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect())
        moved = centroids.copy()
        for row in sums:
            moved[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
        if (moved == centroids).all():
            break  # nothing can change any more
        centroids = moved
    bounds = Bounds(pivots, centroids)

    def label(batches):
        for batch, _, cluster, distance in assigned(batches, centroids, bounds):
            yield pa.RecordBatch.from_arrays(
                [batch["_key"], pa.array(cluster, pa.int32()), pa.array(distance.tolist(), pa.int64())],
                ["_key", "cluster", "distance"])

    return table.mapInArrow(label, result).withColumnRenamed("_key", key), centroids
