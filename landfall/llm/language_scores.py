"""Score texts with a bigram language model smoothed by deleted interpolation.

The probability of a word is a mixture of three estimates: how often it followed
the word before it, how often it occurs at all, and an even share for every word
of the vocabulary. How far each is trusted depends on how often the word before
was seen: contexts are put into buckets by that count, and each bucket's mixture
weights are learned by expectation-maximisation. For that, each part of the training
texts is held out in turn: its own counts are deleted from the totals before the
estimates are compared on it.

Counts can't be sent to every task, as they grow with the corpus. Texts are dealt
into chunks of bounded size instead. Each chunk asks for the totals of the words
and word pairs that occur in it, once each and packed in sorted arrays; the asked
keys are dealt out by hash, summed over all chunks and returned to the chunks that
asked. A very common word is one entry for each chunk, however often it occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.word_hashes import WordHasher, mix, slices
from landfall.session import cut_lineage

CHUNK_BYTES = 12 << 20  # text in one chunk, about
BUCKETS = 24  # contexts by the power of two of their count
END = np.uint64(0x632BE59BD9B4E019)  # the key of a text's end, which also stands before its first word
GRAIN = 8  # histogram cells for each doubling of a probability
REPLY = "_chunk long, _order int, _shard int, totals binary, seen long, total long"


def _keys(hasher: WordHasher, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word and pair keys of the tokens of all texts, and the number of tokens of each.
    Every text ends with a token of its own."""
    words, sizes = [], []
    for _, part in slices(texts):
        hashes, counts = hasher.hash(part)
        ends = np.cumsum(counts)
        words.append(np.insert(hashes, ends, END))
        sizes.append(counts + 1)
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    words, sizes = np.concatenate(words), np.concatenate(sizes)
    before = np.roll(words, 1)  # the token before a text's first is the end of another
    return words, mix(before * np.uint64(0x9FB21C651E98DF25) + words), sizes


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, byte by byte, which compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _ask(shards: int):
    """Turns a chunk's texts into one request for each order (words, pairs) and shard."""
    def ask(chunk: pa.Table) -> pa.Table:
        texts, train = chunk["_text"].to_pylist(), np.array(chunk["_train"].to_pylist(), bool)
        words, pairs, sizes = _keys(WordHasher(), texts)
        counted = np.repeat(train, sizes)
        out = {"_order": [], "_shard": [], "keys": [], "counts": []}
        for order, keys in ((1, words), (2, pairs)):
            unique, place = np.unique(keys, return_inverse=True)
            counts = np.bincount(place, counted, len(unique)).astype(np.uint32)
            shard = (unique >> np.uint64(40)) * np.uint64(shards) >> np.uint64(24)
            cuts = np.searchsorted(shard, np.arange(shards + 1))
            for at in np.flatnonzero(np.diff(cuts)):
                own = slice(cuts[at], cuts[at + 1])
                for name, value in zip(out, (order, at, _pack(unique[own]), counts[own].tobytes()), strict=True):
                    out[name].append(value)
        number = chunk["_chunk"][0].as_py()
        return pa.table({"_chunk": pa.array([number] * len(out["keys"]), pa.int64()),
                         "_order": pa.array(out["_order"], pa.int32()), "_shard": pa.array(out["_shard"], pa.int32()),
                         "keys": pa.array(out["keys"], pa.binary()), "counts": pa.array(out["counts"], pa.binary())})
    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """Totals over all chunks for the keys that each chunk asked for, in their order."""
    keys = [_unpack(x) for x in asked["keys"].to_pylist()]
    counts = [np.frombuffer(x, np.uint32) for x in asked["counts"].to_pylist()]
    unique, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, np.concatenate(counts), len(unique))
    answers = np.split(totals[place].astype(np.int64), np.cumsum([len(k) for k in keys])[:-1])
    first = np.arange(len(keys)) == 0  # the shard's own figures stand in one row
    return pa.table({"_chunk": asked["_chunk"], "_order": asked["_order"], "_shard": asked["_shard"],
                     "totals": pa.array([x.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes() for x in answers],
                                        pa.binary()),
                     "seen": pa.array(first * int((totals > 0).sum()), pa.int64()),
                     "total": pa.array(first * int(totals.sum()), pa.int64())})


def _read_totals(answers: pa.Table, order: int) -> np.ndarray:
    rows = sorted((shard, packed) for o, shard, packed in zip(
        *(answers[c].to_pylist() for c in ("_order", "_shard", "totals")), strict=True) if o == order)
    planes = [np.frombuffer(x, np.uint8).reshape(8, -1).T for _, x in rows]
    return np.ascontiguousarray(np.concatenate(planes)).view("<i8").ravel() if planes else np.zeros(0, np.int64)


def _look_up(docs: pa.Table, answers: pa.Table, deleted: bool):
    """Counts of each token, its context and both together, and the tokens of each
    text. With ``deleted`` the chunk's own training counts are taken off."""
    words, pairs, sizes = _keys(WordHasher(), docs["_text"].to_pylist())
    found = []
    for order, keys in ((1, words), (2, pairs)):
        unique, place = np.unique(keys, return_inverse=True)
        totals = _read_totals(answers, order)
        if deleted:
            train = np.repeat(np.array(docs["_train"].to_pylist(), bool), sizes)
            totals = totals - np.bincount(place, train, len(unique)).astype(np.int64)
        found.append(totals[place])
    return found[0], np.roll(found[0], 1), found[1], sizes


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(context + 1).astype(int), BUCKETS - 1)


def _measure(total: int, seen: int):
    """Counts the tokens of held-out chunks by bucket and by how likely each estimate made them."""
    def measure(docs: pa.Table, answers: pa.Table) -> pa.Table:
        cells = np.zeros((0, 3), int)
        if len(docs):
            *counts, sizes = _look_up(docs, answers, True)
            train = np.repeat(np.array(docs["_train"].to_pylist(), bool), sizes)
            word, context, both = (c[train] for c in counts)
            with np.errstate(divide="ignore", invalid="ignore"):
                shares = (np.where(context > 0, both / np.maximum(context, 1), 0), word / total)
                cells = np.stack([_bucket(context), *[
                    np.where(s > 0, np.round(-np.log2(s) * GRAIN), -1).astype(int) for s in shares]], 1)
        cells, n = np.unique(cells, axis=0, return_counts=True) if len(cells) else (cells, np.zeros(0, int))
        return pa.table({"bucket": pa.array(cells[:, 0], pa.int32()), "pair": pa.array(cells[:, 1], pa.int32()),
                         "word": pa.array(cells[:, 2], pa.int32()), "n": pa.array(n, pa.int64())})
    return measure


def fit_weights(bucket: np.ndarray, shares: np.ndarray, n: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Mixture weights ``[bucket, estimate]`` that make the held-out tokens most
    likely, by expectation-maximisation. ``shares`` has the estimates of each row,
    which stands for ``n`` tokens. Buckets without tokens keep even weights."""
    weights = np.full((BUCKETS, shares.shape[1]), 1 / shares.shape[1])
    for _ in range(rounds):
        parts = weights[bucket] * shares
        parts *= (n / parts.sum(1))[:, None]
        # A little of every estimate stays, so no word becomes impossible.
        sums = np.stack([np.bincount(bucket, p, BUCKETS) for p in parts.T], 1) + 0.01
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def _score(total: int, seen: int, weights: np.ndarray):
    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        figures = [np.zeros(0)] * 4
        if len(docs):
            word, context, both, sizes = _look_up(docs, answers, False)
            mixed = weights[_bucket(context)]
            pair_share = both / np.maximum(context, 1)
            # Without a count for the context its share goes to the other estimates.
            known = np.where(context > 0, 1.0, 1 - mixed[:, 0])
            chance = (mixed[:, 0] * pair_share + mixed[:, 1] * word / max(total, 1) + mixed[:, 2] / (seen + 1)) / known
            starts = np.cumsum(sizes) - sizes
            figures = [sizes, np.add.reduceat((word > 0).astype(np.int64), starts),
                       np.add.reduceat(np.log10((word + 1) / (total + seen + 1)), starts),
                       np.add.reduceat(np.log10(chance), starts)]
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        return pa.table([docs["_id"], *[pa.array(f, k) for f, k in zip(figures, kinds, strict=True)]],
                        ["_id", "n_tokens", "n_known", "base_score", "score"])
    return score


def score_texts(docs: DataFrame, in_training: Column, key: str, text: str = "text") -> DataFrame:
    """For each row ``key``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``train_tokens`` (all of them), ``base_score`` (add-one unigram
    model) and ``score`` (the interpolated model): log10 probabilities of the text.

    The model learns from the rows where ``in_training`` holds. Words are
    lower-cased (A-Z) and separated by white space; a null text is an empty one.
    Repeated rows each count and are each scored. Without training texts every
    token is as likely as any other.
    """
    content = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    size = docs.agg(F.sum(F.length(content) + 64)).first()[0] or 0
    chunks = max(2, -(-size // CHUNK_BYTES))
    # The length spreads rows that share a key.
    dealt = docs.select(F.col(key).alias("_id"), content.alias("_text"),
                        F.coalesce(in_training, F.lit(False)).alias("_train"),
                        F.pmod(F.xxhash64(F.col(key), F.length(content)), F.lit(chunks)).alias("_chunk"))
    asked = dealt.groupBy("_chunk").applyInArrow(
        _ask(chunks), "_chunk long, _order int, _shard int, keys binary, counts binary")
    answers = cut_lineage(asked.groupBy("_order", "_shard").applyInArrow(_answer, REPLY), "ngram_totals")
    row = answers.where("_order = 1").agg(F.sum("total"), F.sum("seen")).first()
    total, seen = row[0] or 0, row[1] or 0

    weights = np.tile([0.0, 0.0, 1.0], (BUCKETS, 1))
    if total:
        cells = (dealt.groupBy("_chunk").cogroup(answers.groupBy("_chunk"))
                 .applyInArrow(_measure(total, seen), "bucket int, pair int, word int, n long")
                 .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas())
        shares = [np.where(cells[c] >= 0, 2.0 ** (-cells[c] / GRAIN), 0) for c in ("pair", "word")]
        shares.append(np.full(len(cells), 1 / (seen + 1)))
        weights = fit_weights(cells["bucket"].to_numpy(), np.stack(shares, 1), cells["n"].to_numpy())
    scored = dealt.groupBy("_chunk").cogroup(answers.groupBy("_chunk")).applyInArrow(
        _score(total, seen, weights), "_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("_id").alias(key), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         "base_score", "score")
