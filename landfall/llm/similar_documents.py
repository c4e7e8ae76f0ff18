"""Link documents whose sets of word shingles are nearly equal (Jaccard join).

Copies with equal sets are one node from the start. For the others:

1. *Families.* The hash range is cut into a few more segments than two similar sets
   of a given size can have differences, so at least one segment holds the same
   shingles in both. Each set states the hash of every segment, and sets that state
   the same one belong to a family. This misses no similar pair.
2. *Sketches.* A common line can tie much of a corpus into one family. Each set has a
   sketch, about a bit for each shingle, that tells whether an odd number of shingles
   fell on a place. Sketches never differ in more places than their sets do in
   shingles, so sets of a family whose sketches differ too much are taken apart
   without losing a similar pair, and before any text is moved.
3. *Search.* Within what is left of families every set looks for others that share
   enough shingles (T-occurrence search): the short inverted lists of its shingles are
   merged, and only sets found often enough there are looked up in the long lists by
   binary search. Large families are searched in pairs of blocks of bounded size.
4. *Groups.* Links are joined to connected components. A search returns a tree of
   each group it finds instead of all its pairs.
"""

from __future__ import annotations

from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import PIECE_BYTES, pieces
from landfall.llm.components import connected_components
from landfall.llm.word_hashes import WordHasher, mix, slices
from landfall.operators.joins import join_small_side
from landfall.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = Fraction(8, 10)
SHARD_BYTES = 32 << 20  # text whose segments meet in one task, about
BLOCK_SHINGLES = 750_000  # shingles searched in one block, about
BLOCK_SKETCHES = 16_384  # sketches compared in one block, about
SKETCHED_SHINGLES = 16_000_000  # shingles behind the sketches of one block, about
COMPARED = 1 << 20  # pairs of sketches compared at a time, about


def shingle_sets(hasher: WordHasher, texts: list[bytes | None], size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than ``size`` make one shingle."""
    sets = []
    for _, part in slices(texts):
        words, counts = hasher.hash(part)
        width = max(0, len(words) - size + 1)
        rolled = np.zeros(width, np.uint64)
        for at in range(size):
            rolled = rolled * np.uint64(0x9FB21C651E98DF25) + words[at:at + width]
        rolled, end = mix(rolled), 0
        for count in counts:
            start, end = end, end + count
            if count >= size:
                sets.append(np.unique(rolled[start:end - size + 1]))
            else:
                short = np.full(min(count, 1), count, np.uint64)
                for word in words[start:end]:
                    short = mix(short * np.uint64(0x9FB21C651E98DF25) + word)
                sets.append(short)
    return sets


def node_of(shingles: np.ndarray) -> int:
    """A 62-bit hash of a set: equal sets are one node."""
    total = mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))
    return int(mix(total)[0] >> np.uint64(2))


def sketch_of(shingles: np.ndarray) -> np.ndarray:
    """A bit for each of as many places as the set has shingles, rounded up to a power of
    two: whether an odd number of shingles fell there. In words of 64 bits."""
    places = max(64, 1 << (len(shingles) - 1).bit_length())
    fallen = np.bincount((shingles & np.uint64(places - 1)).astype(np.int64), minlength=places)
    return np.packbits((fallen & 1).astype(np.uint8), bitorder="little").view("<u8")


class Segments:
    """Cuts sets into segments so that similar sets have one in common.

    Sizes fall into levels such that the larger of two similar sets is on the
    smaller one's level or the next. A set therefore states its segments for its
    own level and for the one below.
    """

    def __init__(self, similarity: Fraction):
        self.similarity, self.lows = similarity, [1]
        self.cuts = cache(self._cuts)

    def _level(self, size: int) -> int:
        while self.lows[-1] <= size:
            self.lows.append(int(self.lows[-1] / self.similarity) + 1)
        return int(np.searchsorted(self.lows, size, "right")) - 1

    def _cuts(self, level: int) -> tuple[int, np.ndarray]:
        """The most differences of a similar pair whose smaller set is on ``level``, and
        where the segments begin."""
        high = self.lows[level + 1] - 1
        differences = int((high + int(high / self.similarity)) * (1 - self.similarity) / (1 + self.similarity))
        if not differences:
            return 0, np.zeros(0, np.uint64)
        # Enough segments that more than ``differences`` of them hold a shingle, almost always.
        empty = np.exp(-self.lows[level] / (differences + 1))
        count = int((differences + 1) / (1 - empty) + 3 * np.sqrt((differences + 1) * empty) + 2)
        return differences, np.array([(at << 64) // count for at in range(count)], np.uint64)

    def of(self, shingles: np.ndarray) -> list[np.ndarray]:
        """Segment hashes for the level below the set's own, and for its own."""
        own = self._level(len(shingles))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64)])
        stated = []
        for level in (own - 1, own):
            differences, cuts = self.cuts(level) if level >= 0 else (0, None)
            if not differences:  # only equal sets are similar
                stated.append(np.zeros(0, np.uint64))
                continue
            places = np.append(np.searchsorted(shingles, cuts), len(shingles))
            full = np.flatnonzero(np.diff(places))
            label = (np.uint64(level) << np.uint64(32)) + full.astype(np.uint64)
            hashes = mix(sums[places[full + 1]] - sums[places[full]] + mix(label))
            if len(full) <= differences:
                # Too few segments hold anything to be sure of a common one with a set
                # that has this fault too; such sets also meet at every shingle.
                hashes = np.append(hashes, mix(shingles + mix(np.array([level + (1 << 40)], np.uint64))))
            stated.append(hashes)
        return stated


def _stars(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest place reachable from each of ``labels`` over the edges between places ``a`` and ``b``."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        if (low == high).all():
            return labels
        np.minimum.at(labels, high, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _edges(nodes: np.ndarray, labels: np.ndarray) -> pa.Table:
    tied = np.flatnonzero(labels != np.arange(len(labels)))
    return pa.table({"a": pa.array(nodes[tied], pa.int64()), "b": pa.array(nodes[labels[tied]], pa.int64())})


def _state_segments(size: int, similarity: Fraction, shards: int):
    """Turns texts into packed rows: the segments that fall into a shard, and whose they are."""
    def state(batches):
        hasher, segments = WordHasher(), Segments(similarity)
        for batch in pieces(batches, 4 * PIECE_BYTES):
            sets = {node_of(s): s for s in shingle_sets(hasher, batch.column(0).to_pylist(), size) if len(s)}
            # A set is two nodes here, one for each level it takes part in.
            stated = [hashes for s in sets.values() for hashes in segments.of(s)]
            if not sum(map(len, stated)):
                continue
            owner = np.repeat(np.arange(len(stated)), [len(s) for s in stated])
            stated, nodes = np.concatenate(stated), np.array([2 * n + own for n in sets for own in (0, 1)], np.int64)
            shard = (stated % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            stated, owner, shard = stated[order], owner[order], shard[order]
            cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=shards)).tolist()
            for start, end in pairwise(cuts):
                # Owners are in order within a shard, so each has one run of segments.
                own = owner[start:end]
                first = np.flatnonzero(np.diff(own, prepend=-1))
                counts = np.diff(first, append=len(own)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard[start]], pa.int32()), *[pa.array([x.tobytes()], pa.binary())
                                                             for x in (stated[start:end], nodes[own[first]], counts)]],
                    ["_shard", "segments", "nodes", "counts"])
    return state


def _find_families(rows: pa.Table) -> pa.Table:
    """Edges that connect the sets which state a common segment."""
    read = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in rows[name].to_pylist()])
    segments = read("segments", np.uint64)
    nodes, places = np.unique(read("nodes", np.int64), return_inverse=True)
    order = np.argsort(segments)
    owner = np.repeat(places.astype(np.int32), read("counts", np.uint32))[order]
    same = np.flatnonzero(np.diff(segments[order]) == 0)
    return _edges(nodes, _stars(np.arange(len(nodes)), owner[same], owner[same + 1]))


def near_sketches(sketches: list[np.ndarray], sizes: np.ndarray, asks: np.ndarray, similarity: Fraction) -> np.ndarray:
    """For each of a family's sets, the smallest place that can be reached over pairs that may
    be similar by their sizes and sketches, one of each pair being a set where ``asks`` holds."""
    # Sizes in a family are at most two levels apart, so folding to the shortest sketch loses little.
    width = min(map(len, sketches))

    def fold(sketch: np.ndarray) -> np.ndarray:
        while len(sketch) > width:
            sketch = sketch[:len(sketch) // 2] ^ sketch[len(sketch) // 2:]
        return sketch

    words = np.ascontiguousarray(np.array([*map(fold, sketches)]).T)
    labels, asking = np.arange(len(sizes)), np.flatnonzero(asks)
    same, other = similarity.numerator, similarity.denominator
    step = max(1, COMPARED // len(sizes))
    for start in range(0, len(asking), step):
        some = asking[start:start + step]
        differ = np.zeros((len(some), len(sizes)), np.int32)
        for word in words:
            differ += np.bitwise_count(word[some, None] ^ word)
        both = sizes[some, None] + sizes
        a, b = np.nonzero(differ * (other + same) <= both * (other - same))
        a = some[a]
        apart = labels[a] != labels[b]
        labels = _stars(labels, a[apart], b[apart])
    return labels


def _compare_sketches(similarity: Fraction):
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_family")
        nodes, sizes = rows["_node"].to_numpy(), rows["n_shingles"].to_numpy()
        asks = np.array(rows["asks"].to_pylist(), bool)
        sketches = [np.frombuffer(x, "<u8") for x in rows["_sketch"].to_pylist()]
        labels = np.arange(len(nodes))
        cuts = np.flatnonzero(np.diff(rows["_family"].to_numpy(), prepend=-1, append=-1)).tolist()
        for start, end in pairwise(cuts):
            labels[start:end] = start + near_sketches(sketches[start:end], sizes[start:end], asks[start:end], similarity)
        return _edges(nodes, labels)
    return compare


def similar_pairs(sets: list[np.ndarray], asks: np.ndarray, similarity: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Places of similar sets, for those where ``asks`` holds against all others."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    values, lists = np.unique(np.concatenate(sets), return_inverse=True)
    by_list = owner[np.argsort(lists, kind="stable")]  # each list has its sets in order
    ends = np.cumsum(np.bincount(lists, minlength=len(values)))
    starts = np.concatenate([[0], ends[:-1]])
    found_a, found_b, end = [], [], 0
    for at, size in enumerate(sizes):
        own, end = lists[end:end + size], end + size
        if not asks[at]:
            continue
        lengths = ends[own] - starts[own]
        needed = -(-int(size) * similarity.numerator // similarity.denominator)
        own = own[np.argsort(lengths)]
        # Long lists are those of more than a few sets, but fewer than the shared shingles needed.
        long = min(needed - 1, int((lengths > 8).sum()))
        short, probed = own[:size - long], own[size - long:]
        spans = ends[short] - starts[short]
        if spans.sum() == len(short):
            continue  # nothing but the set itself in the short lists
        flat = np.repeat(starts[short] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
        near, shared = np.unique(by_list[flat], return_counts=True)
        keep = (shared >= needed - long) & (near != at)
        near, shared = near[keep], shared[keep]
        near_sizes = sizes[near]
        for left, one in zip(range(long, 0, -1), probed, strict=True):
            if not len(near):
                break
            part = by_list[starts[one]:ends[one]]
            place = np.minimum(np.searchsorted(part, near), len(part) - 1)
            shared = shared + (part[place] == near)
            if left % 16 == 0:  # drop those that can't get there any more
                keep = shared + left - 1 >= needed
                near, shared, near_sizes = near[keep], shared[keep], near_sizes[keep]
        union = size + near_sizes - shared
        near = near[shared * similarity.denominator >= union * similarity.numerator]
        found_a.append(np.full(len(near), at))
        found_b.append(near)
    none = np.zeros(0, int)
    return np.concatenate([none, *found_a]), np.concatenate([none, *found_b])


def _search(size: int, similarity: Fraction):
    def search(rows: pa.Table) -> pa.Table:
        sets = shingle_sets(WordHasher(), rows["_text"].to_pylist(), size)
        # In a pair of blocks the sets of the first look for those of the second.
        asks = np.array(rows["_asks"].to_pylist(), bool)
        a, b = similar_pairs(sets, asks, similarity)
        return _edges(np.array([node_of(s) for s in sets], np.int64), _stars(np.arange(len(sets)), a, b))
    return search


def _deal(members: DataFrame, weight: Column) -> DataFrame:
    """``members`` dealt to the tasks ``_task``, ``low``, ``high`` so that all pairs of a
    ``_family`` meet. ``weight`` is the aggregate that says how many blocks a family fills.
    Small families share a task; a large one has a task for each pair of its blocks, in
    which the sets of the first (``asks``) look for those of the second."""
    sizes = members.groupBy("_family").agg(weight.alias("_weight"))
    tasks = max(1, int(-(-(sizes.where("_weight <= 1").agg(F.sum("_weight")).first()[0] or 0) // 1)))
    blocks = F.ceil("_weight").cast("long")
    block = F.pmod(F.xxhash64("_id"), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.struct(
        F.least(block, other).alias("low"), F.greatest(block, other).alias("high"), (block <= other).alias("asks")))
    return members.join(sizes, "_family").select(
        *members.columns, F.when(F.col("_weight") <= 1, F.pmod(F.xxhash64("_family"), F.lit(tasks)))
        .otherwise(F.col("_family")).alias("_task"), F.explode(pairs).alias("_pair")).select(
        *members.columns, "_task", "_pair.*")


def group_similar(docs: DataFrame, key: str, text: str = "text", shingle: int = SHINGLE_WORDS,
                  similarity: Fraction = SIMILARITY) -> DataFrame:
    """For each row ``key``, ``n_shingles`` (size of its set) and ``component_id``, the
    smallest key that can be reached over links, its own included.

    Two texts are linked when their sets of ``shingle``-word shingles have a Jaccard
    similarity of at least ``similarity``. Words are lower-cased (A-Z) and separated
    by white space; a text of fewer words is one shingle. Texts that are null or
    have no words are linked with nothing. A null key is never the smallest, and a
    repeated key is treated as one document for each of its texts.
    """
    content = docs.select(F.col(key).cast("long").alias("_id"), F.col(text).cast("binary").alias("_text"))
    return _group(content, shingle, similarity).withColumnRenamed("_id", key)


def _group(content: DataFrame, shingle: int, similarity: Fraction) -> DataFrame:
    """``group_similar`` for the columns ``_id``, of any type that has an order, and ``_text``."""
    id_type = content.schema["_id"].dataType.simpleString()

    def describe(batches):
        hasher = WordHasher()
        for batch in pieces(batches):
            sets = shingle_sets(hasher, batch.column(1).to_pylist(), shingle)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([sketch_of(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["_id", "n_shingles", "_node", "_sketch"])

    described = cut_lineage(content.mapInArrow(describe, f"_id {id_type}, n_shingles long, _node long, _sketch binary"), "shingle_sets")
    size = content.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    shards = max(1, -(-size // SHARD_BYTES))
    families = connected_components(
        content.select("_text").mapInArrow(_state_segments(shingle, similarity, shards),
                                           "_shard int, segments binary, nodes binary, counts binary")
        .groupBy("_shard").applyInArrow(_find_families, "a long, b long"))

    one_each = described.where("_id is not null and _node is not null").groupBy("_node").agg(
        F.min("_id").alias("_id"), F.first("n_shingles").alias("n_shingles"), F.first("_sketch").alias("_sketch"))
    both_levels = one_each.withColumn("_own", F.explode(F.array(F.lit(0), F.lit(1))))
    members = cut_lineage(both_levels.join(families, F.col("_node") * 2 + F.col("_own") == F.col("node")).select(
        "_id", "_node", "n_shingles", "_sketch", F.col("component").alias("_family")), "families")
    compared = _deal(members, F.greatest(F.count(F.lit(1)) / BLOCK_SKETCHES, F.sum("n_shingles") / SKETCHED_SHINGLES))
    near = connected_components(compared.groupBy("_task", "low", "high").applyInArrow(
        _compare_sketches(similarity), "a long, b long"))
    # A set is on two levels, but one member of what is left of its families.
    members = cut_lineage(members.join(near, F.col("_node") == F.col("node")).select(
        "_id", "n_shingles", F.col("component").alias("_family")).distinct(), "near_families")
    placed = _deal(members, F.sum("n_shingles") / BLOCK_SHINGLES).select("_id", "_task", "low", "high", "asks")
    searched = (join_small_side(content, placed, "_id", name="placed_sets")
                .select("_text", F.col("asks").alias("_asks"), "_task", "low", "high")
                .groupBy("_task", "low", "high").applyInArrow(_search(shingle, similarity), "a long, b long"))
    groups = connected_components(searched)

    labelled = described.join(groups, F.col("_node") == F.col("node"), "left").select(
        "_id", "n_shingles", F.coalesce("component", "_node").alias("_group"))
    least = labelled.where("_group is not null").groupBy("_group").agg(F.min("_id").alias("_least"), F.count(F.lit(1)).alias("_n"))
    return join_small_side(labelled, least.where("_n > 1").drop("_n"), "_group", "left", "groups").select(
        "_id", "n_shingles", F.coalesce("_least", "_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, key: str, text: str = "text", shingle: int = SHINGLE_WORDS,
                     similarity: Fraction = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each group of similar texts: the one with the smallest
    key, nulls last. Of rows with the same key and text one stays; rows with the same
    key and other texts are documents of their own. Texts without words all stay."""
    number = F.col(key).cast("long")
    row = F.struct(number.isNull().alias("missing"), F.coalesce(number, F.lit(0)).alias("key"),
                   F.xxhash64(F.col(text).cast("binary")).alias("text"))
    rows = docs.withColumn("_id", row)
    grouped = _group(rows.select("_id", F.col(text).cast("binary").alias("_text")), shingle, similarity)
    marked = cut_lineage(grouped.where("n_shingles > 0").groupBy("_id").agg(
        (F.min("component_id") < F.col("_id")).alias("_copy"), F.count(F.lit(1)).alias("_n"))
        .where("_copy or _n > 1"), "similar_documents")
    kept = join_small_side(rows, marked.select("_id"), "_id", "left_anti", "similar_documents")
    repeated = marked.where("not _copy").select("_id")
    if not repeated.isEmpty():
        kept = kept.union(join_small_side(rows, repeated, "_id", "left_semi", "repeated_rows").dropDuplicates(["_id"]))
    return kept.drop("_id")
