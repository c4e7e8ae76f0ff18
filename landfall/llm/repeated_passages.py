"""Find and remove passages that stand more than once in a corpus, by sorted suffixes.

Every string of ``LENGTH`` bytes that also starts elsewhere counts, in the same document
or another. To bring equal strings together without comparing all documents, each has an
*anchor*: of the short runs of bytes in it, the one with the least hash. Equal strings have
equal anchors. Neighbouring strings mostly share theirs, so a document falls into stretches
of strings with a common anchor, and most of the corpus is done with once its anchors are
counted: those that occur once belong to no repeated string.

The other stretches are dealt into shards by their anchor, each different one once with the
number of its copies, so a passage that stands in a third of all documents is no more work
than any other. A shard's suffixes are sorted by induction, out of memory if it is large
(``suffix_sorting``). Strings that begin neighbours with a long enough common prefix are
repeated; nothing rests on hashes being different.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.batches import pieces
from landfall.llm.suffix_sorting import sorted_suffixes
from landfall.llm.word_hashes import FACTOR, INVERSE, mix
from landfall.operators.joins import join_small_side
from landfall.session import cut_lineage

LENGTH = 200
ANCHOR = 32  # bytes of a run that can be an anchor
SLICE = 1 << 19  # bytes of text hashed at a time
SHARD_BYTES = 4 << 20  # stretches sorted together, about
STRETCHES = "start int, size int, anchor long, content long"


class Stretches:
    """Cuts texts into stretches of strings with a common anchor."""

    def __init__(self, length: int, anchor: int):
        self.length, self.anchor = length, anchor
        self.byte_values = mix(np.arange(1, 257, dtype=np.uint64))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def of(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, size in bytes, anchor hash and content hash of the stretches in
        ``data``, texts one after the other of which each ends at one of ``ends``."""
        if len(data) < self.length:
            none = np.zeros(0, np.int64)
            return none, none, none, none
        if len(data) >= len(self.powers):
            for name, base in (("powers", FACTOR), ("inverses", INVERSE)):
                table = np.full(len(data) + 1, base, np.uint64)
                table[0] = 1
                setattr(self, name, np.cumprod(table, dtype=np.uint64))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.byte_values[data] * self.powers[:len(data)], dtype=np.uint64, out=sums[1:])
        runs = mix((sums[self.anchor:] - sums[:-self.anchor]) * self.inverses[:len(data) - self.anchor + 1])

        # The least of each window: of the rest of one block and the beginning of the next.
        # Places in the lower half make the first of equals the least.
        bits = np.uint64(32)
        window, places = self.length - self.anchor + 1, np.arange(len(runs), dtype=np.uint64)
        keys = np.full(-(-len(runs) // window) * window, np.uint64(0xFFFFFFFFFFFFFFFF))
        keys[:len(runs)] = (runs >> bits << bits) | places
        blocks = keys.reshape(-1, window)
        ahead = np.minimum.accumulate(blocks, 1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        count = len(data) - self.length + 1
        least = np.minimum(behind[:count], ahead[window - 1:window - 1 + count])
        least = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)

        start = np.arange(count)
        inside = start + self.length <= ends[np.searchsorted(ends, start, side="right")]
        new = inside & np.concatenate([[True], (least[1:] != least[:-1]) | ~inside[:-1]])
        first = np.flatnonzero(new)
        strings = np.add.reduceat(inside, first) if len(first) else first
        size = strings + self.length - 1
        content = mix((sums[first + size] - sums[first]) * self.inverses[first] + size.astype(np.uint64))
        return first, size, runs[least[first]].view(np.int64), content.view(np.int64)


def _cut_into_stretches(length: int, anchor: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretches = Stretches(length, anchor)

        def described(rows, data, ends, skipped):
            first, size, anchors, content = stretches.of(data, ends)
            owner = np.searchsorted(ends, first, side="right")
            begins = np.concatenate([[0], ends])[owner]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.asarray(rows, np.int64)[owner]), pa.array((first - begins + skipped).astype(np.int32)),
                 pa.array(size.astype(np.int32)), pa.array(anchors), pa.array(content)],
                ["_row", "start", "size", "anchor", "content"])

        for batch in pieces(batches, SLICE):
            rows, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            short = [(row, text) for row, text in zip(rows, texts) if text and length <= len(text) <= SLICE]
            if short:
                yield described([row for row, _ in short], np.frombuffer(b"".join(t for _, t in short), np.uint8),
                                np.cumsum([len(t) for _, t in short]), 0)
            for row, text in zip(rows, texts):
                if text and len(text) > SLICE:
                    # Parts overlap so that each string lies whole in exactly one of them.
                    for at in range(0, len(text) - length + 1, SLICE):
                        part = np.frombuffer(text, np.uint8)[at:at + SLICE + length - 1]
                        yield described([row], part, np.array([len(part)]), at)
    return cut


def repeated_starts(parts: list[bytes], many: np.ndarray, length: int, folder: str | None = None,
                    held: int = 1 << 16) -> list[np.ndarray]:
    """For each of ``parts`` the places where a string of ``length`` bytes starts that also
    starts elsewhere in them. A part where ``many`` holds stands for several copies."""
    # Zeros end the parts; UTF-8 has no byte 255, so adding one to the others never gives zero.
    text = np.frombuffer(b"\xff".join([*parts, b""]), np.uint8) + np.uint8(1)
    begins = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])
    repeated = np.zeros(len(text) + 1, bool)
    last = len(text)
    for block in sorted_suffixes(text, length, folder, held):
        # Strings that hold a part's end are never equal to one that doesn't.
        same = block["common"] >= length
        repeated[block["at"][same]] = True
        repeated[np.append(last, block["at"][:-1])[same]] = True
        last = block["at"][-1]
    found = []
    for (begin, end), copied in zip(pairwise(begins.tolist()), many):
        strings = repeated[begin:max(begin, end - length)]
        found.append(np.arange(len(strings)) if copied else np.flatnonzero(strings))
    return found


def _find_repeats(length: int):
    """Suffixes that don't fit in memory go where the executor keeps its own spilled data."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches([*batches]) if (batches := [*batches]) else None
        if table is None or not table.num_rows:
            return
        folder = os.environ["SPARK_LOCAL_DIRS"].split(",")[0]
        starts = repeated_starts(table["bytes"].to_pylist(), table["many"].to_numpy(), length, folder)
        for rows in range(0, len(starts), 10_000):
            part, own = table.slice(rows, 10_000), starts[rows:rows + 10_000]
            spans = [",".join(f"{a}-{b}" for a, b in _runs(s)) for s in own]
            yield pa.RecordBatch.from_arrays(
                [part["anchor"].combine_chunks(), part["content"].combine_chunks(), pa.array(spans, pa.string())],
                ["anchor", "content", "strings"])
    return find


def _runs(places: np.ndarray) -> list[tuple[int, int]]:
    """First and last of each run of successive numbers."""
    if not len(places):
        return []
    cuts = np.flatnonzero(np.diff(places) > 1)
    return [*zip(places[np.append(0, cuts + 1)].tolist(), places[np.append(cuts, len(places) - 1)].tolist())]


def remove_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH, anchor: int = ANCHOR,
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``repeats``, the spans of bytes (end exclusive, merged) covered by
    strings of ``length`` bytes that also start anywhere else in the corpus, overlapping
    ones included, and ``kept``, the text's other bytes put together.

    Texts are taken as UTF-8. All copies of a passage are removed, the first one too.
    Null and short texts have no repeats; ``kept`` of a null text is empty. Repeated rows
    are repeats of each other. ``keep`` names the columns to carry over (default: all); a
    new column replaces an old one of its name.
    """
    kept = [f.name for f in docs.schema if f.name.lower() not in {"repeats", "kept"} and (keep is None or f.name in keep)]
    names = {f"_kept_{at}": name for at, name in enumerate(kept)}
    base = cut_lineage(docs.select(
        F.monotonically_increasing_id().alias("_row"), F.col(text).cast("string").cast("binary").alias("_text"),
        *[F.col(f"`{name}`").alias(new) for new, name in names.items()]), "repeats_texts")
    stretches = cut_lineage(base.select("_row", "_text").mapInArrow(
        _cut_into_stretches(length, anchor), f"_row long, {STRETCHES}"), "repeats_stretches")

    often = stretches.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("anchor")
    candidates = cut_lineage(stretches.join(often, "anchor", "left_semi"), "repeats_candidates")
    # One of each different stretch, at its smallest place; a place is one number, row and start.
    shift = F.lit(1 << 32).cast("decimal(38,0)")
    place = (F.col("_row").cast("decimal(38,0)") * shift + F.col("start")).cast("decimal(38,0)")
    different = candidates.groupBy("anchor", "content").agg(
        F.min(place).alias("_place"), F.max("size").alias("size"), F.count(F.lit(1)).alias("n"))
    wanted = cut_lineage(different.select(
        F.floor(F.col("_place") / shift).cast("long").alias("_row"), F.pmod("_place", shift).cast("int").alias("start"),
        "size", (F.col("n") > 1).cast("int").alias("many")), "repeats_wanted")
    listed = wanted.groupBy("_row").agg(
        F.array_join(F.collect_list(F.concat_ws(" ", "start", "size", "many")), ",").alias("_wanted"))

    def take(batches):
        hasher = Stretches(length, anchor)
        for batch in pieces(batches, SLICE):
            for content, stated in zip(batch["_text"].to_pylist(), batch["_wanted"].to_pylist()):
                places = [tuple(map(int, stretch.split())) for stretch in stated.split(",")]
                for at in range(0, len(places), 1024):
                    some = places[at:at + 1024]
                    parts = [content[start:start + size] for start, size, _ in some]
                    # A stretch taken by itself has the same anchor and content hash as in its text.
                    _, _, anchors, contents = hasher.of(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([*map(len, parts)]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchors), pa.array(contents), pa.array([many == 1 for *_, many in some]), pa.array(parts, pa.binary())],
                        ["anchor", "content", "many", "bytes"])

    total = wanted.agg(F.sum("size")).first()[0] or 0
    found = (join_small_side(base.select("_row", "_text"), listed, "_row", name="repeats_wanted_by_row")
             .mapInArrow(take, "anchor long, content long, many boolean, bytes binary")
             .repartition(max(1, -(-total // SHARD_BYTES)), "anchor")
             .mapInArrow(_find_repeats(length), "anchor long, content long, strings string").where("strings <> ''"))
    by_row = (join_small_side(candidates.select("_row", "start", "anchor", "content"), found, ["anchor", "content"], name="repeats_found")
              .groupBy("_row").agg(F.array_join(F.collect_list(F.concat_ws(":", "start", "strings")), " ").alias("_strings")))

    schema = T.StructType([*[base.schema[name] for name in names],
                           *T._parse_datatype_string("repeats array<struct<start: int, end: int>>, kept binary")])

    def remove(batches):
        for batch in pieces(batches, SLICE):
            repeats, left = [], []
            for content, stated in zip(batch["_text"].to_pylist(), batch["_strings"].to_pylist()):
                content, spans = content or b"", []
                strings = sorted((int(start) + int(a), int(start) + int(b) + length)
                                 for stretch in (stated or "").split() for start, own in [stretch.split(":")]
                                 for a, b in [run.split("-") for run in own.split(",")])
                for start, end in strings:
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(end, spans[-1][1])
                    else:
                        spans.append([start, end])
                repeats.append([{"start": start, "end": end} for start, end in spans])
                edges = [0, *[edge for span in spans for edge in span], len(content)]
                left.append(b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [*[batch[name] for name in names], pa.array(repeats, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(left, pa.binary())], names=schema.names)

    return (join_small_side(base, by_row, "_row", "left", name="repeats_by_row")
            .mapInArrow(remove, schema).withColumnsRenamed(names))
