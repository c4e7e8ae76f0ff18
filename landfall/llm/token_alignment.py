"""Align the tokens that two tokenizers make of the same text.

For each tokenizer a sparse matrix in CSR form says which token covers which bytes. The
product of one with the transposed other links the tokens that share a byte, row by row
as Gustavson's algorithm does: a token's row is the sum of the other matrix's rows at its
bytes. Where tokens of both end at the same byte, a group ends; matrices that say which
token lies in which group give the links inside groups in the same way.

How many documents hold a pair of token ids linked is only known after all are aligned.
Documents are kept in chunks with their linked pairs as packed numbers. Each chunk asks
for a pair once, however often it occurs in its documents, so little is shuffled and no
pair is ever one task's work.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.batches import pieces
from landfall.llm.bpe import WORDS, Vocabulary
from landfall.session import cut_lineage

TEXTS_BYTES = 1 << 20  # text aligned at once, about
ROW_BYTES = 1 << 20  # bytes of text in one block of matrix rows, about
CHUNK_BYTES = 16 << 20  # text whose pairs are looked up together, about
COUNTS = "n_a long, n_b long, n_groups long, n_links long, n_shared long, groups string"


class Matrix:
    """A sparse matrix of zeros and ones in CSR form: row ``i`` has its ones in
    ``columns[starts[i]:starts[i + 1]]``, in ascending order."""

    def __init__(self, starts: np.ndarray, columns: np.ndarray, width: int):
        self.starts, self.columns, self.width = starts, columns, width

    @classmethod
    def of_tokens(cls, sizes: np.ndarray) -> Matrix:
        """Tokens of ``sizes`` bytes, one after the other, by the bytes that they cover."""
        starts = np.concatenate([[0], np.cumsum(sizes)])
        return cls(starts, np.arange(starts[-1]), int(starts[-1]))

    @classmethod
    def of_groups(cls, groups: np.ndarray, count: int) -> Matrix:
        """Tokens by the one group that each lies in."""
        return cls(np.arange(len(groups) + 1), groups, count)

    def transposed(self) -> Matrix:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        if (self.columns[1:] < self.columns[:-1]).any():
            rows = rows[np.argsort(self.columns, kind="stable")]
        sizes = np.bincount(self.columns, minlength=self.width)
        return Matrix(np.concatenate([[0], np.cumsum(sizes)]), rows, len(self.starts) - 1)

    def row_blocks(self, ones: int) -> list[tuple[int, int]]:
        """Runs of rows with about ``ones`` ones each."""
        cuts = np.unique(np.append(np.searchsorted(self.starts, np.arange(0, self.starts[-1], ones)), len(self.starts) - 1))
        return [*pairwise(cuts.tolist())]


def product(a: Matrix, b: Matrix, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each value other than zero in the rows ``first`` to ``last``
    (exclusive) of the product of ``a`` and ``b``, in order."""
    ones = a.columns[a.starts[first]:a.starts[last]]
    sizes = b.starts[ones + 1] - b.starts[ones]
    rows = np.repeat(np.repeat(np.arange(first, last), np.diff(a.starts[first:last + 1])), sizes)
    ends = np.cumsum(sizes)
    places = np.arange(len(rows)) + np.repeat(b.starts[ones] - ends + sizes, sizes)
    both = rows * b.width + b.columns[places]
    if (both[1:] < both[:-1]).any():
        both.sort()
    both = both[np.append(True, both[1:] != both[:-1])[:len(both)]]
    return both // max(b.width, 1), both % max(b.width, 1)


def row_sizes(a: Matrix, b: Matrix) -> np.ndarray:
    """Values other than zero in each row of the product of ``a`` and ``b``, where each
    row of ``a`` has a single one. The product itself can be far larger."""
    return np.diff(b.starts)[a.columns]


class Aligner:
    """Aligns the tokens of a byte-level BPE (A) and a SentencePiece model (B)."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.a = tiktoken.Encoding("a", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.size_a, self.size_b = 1 + max(ranks.values()), len(self.b_bytes)
        self.a_sizes = np.zeros(self.size_a, np.int64)
        for token, number in ranks.items():
            self.a_sizes[number] = len(token)
        self.b_sizes = np.array([*map(len, self.b_bytes)])
        # Each token id as text, with what follows it inside and at the end of its group's part.
        self.texts = [b"%d%s" % (i, mark) for size, marks in ((self.size_a, (b",", b"|")), (self.size_b, (b",", b";")))
                      for mark in marks for i in range(size)]

    def tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """Token ids of a space and ``text``; none where B doesn't keep the text as it is."""
        if not text:
            return [], []
        b = self.b.encode(text)
        if b"".join(map(self.b_bytes.__getitem__, b)) != b" " + text.encode():
            return [], []
        return self.a.encode_ordinary(" " + text), b

    def align(self, texts: list[str | None], render: Callable[[bytes], str]) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
        """The columns of ``COUNTS``; then text, pair of ids and number of links of each
        distinct pair that is linked in a text. A pair is one number, A's id times B's
        vocabulary size plus B's id."""
        tokens = [self.tokens(text) for text in texts]
        n_a, n_b = (np.array([len(both[side]) for both in tokens], np.int64) for side in (0, 1))
        ids_a, ids_b = (np.fromiter((i for both in tokens for i in both[side]), np.int64, n.sum())
                        for side, n in ((0, n_a), (1, n_b)))
        by_byte_a, by_byte_b = Matrix.of_tokens(self.a_sizes[ids_a]), Matrix.of_tokens(self.b_sizes[ids_b])
        text_of = np.repeat(np.arange(len(texts)), n_a)

        bytes_b, n_links, found = by_byte_b.transposed(), np.zeros(len(texts), np.int64), []
        for first, last in by_byte_a.row_blocks(ROW_BYTES):
            a, b = product(by_byte_a, bytes_b, first, last)
            n_links += np.bincount(text_of[a], minlength=len(texts))
            found.append(text_of[a] * (self.size_a * self.size_b) + ids_a[a] * self.size_b + ids_b[b])
        pairs, times = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)

        ends = np.intersect1d(by_byte_a.starts[1:], by_byte_b.starts[1:], assume_unique=True)
        group_a, group_b = np.searchsorted(ends, by_byte_a.starts[1:]), np.searchsorted(ends, by_byte_b.starts[1:])
        by_group_a, by_group_b = Matrix.of_groups(group_a, len(ends)), Matrix.of_groups(group_b, len(ends))
        shared = row_sizes(by_group_a, by_group_b.transposed())
        last_a, last_b = (np.append(g[1:] != g[:-1], True)[:len(g)] for g in (group_a, group_b))

        def by_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_of, values, len(texts)).astype(np.int64)

        # A group's text is its A ids and then its B ids.
        starts_b = np.searchsorted(group_b, np.arange(len(ends) + 1))
        ends_a = np.searchsorted(group_a, np.arange(len(ends)), side="right")
        written = np.empty(len(ids_a) + len(ids_b), np.int64)
        written[np.arange(len(ids_a)) + starts_b[group_a]] = ids_a + last_a * self.size_a
        written[np.arange(len(ids_b)) + ends_a[group_b]] = 2 * self.size_a + ids_b + last_b * self.size_b
        cuts = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        groups = [render(b"".join(map(self.texts.__getitem__, written[start:end].tolist()))[:-1]) if end > start else ""
                  for start, end in pairwise(cuts)]
        size = self.size_a * self.size_b
        return [n_a, n_b, by_text(last_a), n_links, by_text(shared), groups], pairs // size, pairs % size, times


def align_tokens(docs: DataFrame, vocabulary_file: str, piece_file: str, text: str = "text",
                 keep: list[str] | None = None, render: Callable[[bytes], str] = bytes.decode) -> DataFrame:
    """``docs`` with its tokens under two tokenizers aligned: those of a byte-level BPE
    (A, a tokenizer file in JSON) and of a SentencePiece model (B).

    New columns: ``n_a`` and ``n_b`` (tokens), ``n_groups`` (parts of the text at whose
    ends tokens of both end), ``n_links`` (pairs of tokens that share a byte), ``n_shared``
    (pairs of tokens in one group), ``groups`` (each group's ids of A, ``|`` and its ids of
    B, groups joined by ``;``; ``render`` may turn this text into something shorter),
    ``n_best`` and ``count_sum``. The count of a pair of ids is the number of documents
    that hold it linked. ``count_sum`` adds it up over the links of a document, and
    ``n_best`` is the number of links whose pair is the most frequent one of its A id,
    ties included.

    Both tokenizers see a space before the text, and special tokens in it as plain text.
    Null and empty texts, and those that B doesn't keep byte for byte, have no tokens and
    zeros. Repeated rows count as documents of their own. ``keep`` names the columns to
    carry over (default: all); a new column replaces an old one of its name. The
    tokenizer files are read by the driver alone.
    """
    vocabulary = Vocabulary(vocabulary_file)
    special = set(vocabulary.special.values())
    ranks = {token: i for i, token in enumerate(vocabulary.token_bytes) if token and i not in special}
    with open(piece_file, "rb") as file:
        model = file.read()
    size_b = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()

    added = T._parse_datatype_string(COUNTS)
    taken = {*added.names, "n_best", "count_sum"}
    kept = [f for f in docs.schema if f.name.lower() not in taken and (keep is None or f.name in keep)]
    carried = [f"_kept_{at}" for at in range(len(kept))]
    source = docs.select(F.col(text).cast("string").alias("_text"),
                         *[F.col(f"`{f.name}`").alias(name) for f, name in zip(kept, carried)])
    packed = T._parse_datatype_string("_chunk long, _pairs binary, _times binary")
    schema = T.StructType([*source.schema[1:], *added, *packed])

    def align(batches):
        aligner, chunk, held = Aligner(ranks, model), TaskContext.get().partitionId() << 32, 0
        for batch in pieces(batches, TEXTS_BYTES):
            counts, texts, pairs, times = aligner.align(batch.column(0).to_pylist(), render)
            cuts = np.searchsorted(texts, np.arange(batch.num_rows + 1)).tolist()
            pairs, times = pairs.astype(np.int64), times.astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], *map(pa.array, counts), pa.array(np.full(batch.num_rows, chunk)),
                 *[pa.array([values[a:b].tobytes() for a, b in pairwise(cuts)], pa.binary()) for values in (pairs, times)]],
                names=schema.names)
            held += batch.nbytes
            if held >= CHUNK_BYTES:
                chunk, held = chunk + 1, 0

    aligned = cut_lineage(source.mapInArrow(align, schema), "aligned_tokens")

    def ask(batches):
        for batch in pieces(batches, CHUNK_BYTES):
            chunks = batch.column(0).to_numpy()
            for chunk in np.unique(chunks).tolist():
                own = batch.column(1).filter(pa.array(chunks == chunk)).to_pylist()
                pairs, n = np.unique(np.frombuffer(b"".join(own), np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), chunk)), pa.array(pairs), pa.array(n)],
                                                 ["_chunk", "pair", "n"])

    asked = cut_lineage(aligned.select("_chunk", "_pairs").mapInArrow(ask, "_chunk long, pair long, n long"), "linked_pairs")
    counts = cut_lineage(asked.groupBy("pair").agg(F.sum("n").alias("total"))
                         .withColumn("a", F.expr(f"pair div {size_b}")), "pair_counts")
    # At most one row for each token of A.
    most = F.broadcast(counts.groupBy("a").agg(F.max("total").alias("_most")))
    answers = (asked.select("_chunk", "pair")
               .join(counts.join(most, "a").select("pair", "total", (F.col("total") == F.col("_most")).alias("best")), "pair"))
    final = T.StructType([*source.schema[1:], *added, *T._parse_datatype_string("n_best long, count_sum long")])

    def add_up(rows: pa.Table, answers: pa.Table) -> pa.Table:
        pairs = answers["pair"].to_numpy()
        order = np.argsort(pairs)
        pairs, totals, best = pairs[order], answers["total"].to_numpy()[order], answers["best"].to_numpy()[order]
        sums = []
        for own, times in zip(rows["_pairs"].to_pylist(), rows["_times"].to_pylist()):
            at, times = np.searchsorted(pairs, np.frombuffer(own, np.int64)), np.frombuffer(times, np.int32)
            sums.append((int(times[best[at]].sum()), int(times @ totals[at])))
        result = rows.drop_columns(packed.names)
        for at, name in enumerate(("n_best", "count_sum")):
            result = result.append_column(name, pa.array([both[at] for both in sums], pa.int64()))
        return result

    result = aligned.groupBy("_chunk").cogroup(answers.groupBy("_chunk")).applyInArrow(add_up, final)
    return result.withColumnsRenamed(dict(zip(carried, [f.name for f in kept])))
