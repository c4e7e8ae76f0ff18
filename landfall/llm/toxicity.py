"""Tag toxic words with a linear-chain conditional random field and score texts.

Only whole documents are labelled, so token labels are derived first: a word is
marked in a toxic document if it occurs in toxic documents far more often than
chance allows. The field learns from lines labelled this way how strongly each
kind of word, and a toxic neighbour, speak for a toxic word. The forward-backward
marginals over a whole text give the toxic words and their offsets; their sum is
turned into the document's score by a logistic curve fitted on labelled documents.

Words outside the learned list all look alike to the field. A stretch of them is
one matrix power, so only the listed words of a text are visited one by one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import map_texts
from landfall.session import cut_lineage

SAMPLE = 20_000  # labelled documents to learn from, about
WORDS = 5_000  # listed words at most
LINES = 20_000  # lines to fit the field on at most
LINE_WORDS = 200  # longer lines are cut for that
LEVELS = 6  # kinds of listed words, by the strength of their link to toxicity
LEAST_SEEN, SIGNIFICANT = 5, 5.0
TOKEN = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "score double, toxic_words array<struct<start: int, end: int, probability: double>>"


@dataclass
class ToxicityModel:
    levels: dict[bytes, int]  # kind of each listed word, from 1; other words are 0
    steps: np.ndarray  # [kind, label before, label]: potential of a word after another
    curve: tuple[float, float]  # intercept and slope of the document score
    powers: dict[int, np.ndarray] = field(default_factory=dict)

    def _stretch(self, length: int) -> np.ndarray:
        """Potential of ``length`` words that aren't listed, scaled."""
        if length not in self.powers:
            power, square, left = np.eye(2), self.steps[0], length
            while left:
                if left & 1:
                    power = power @ square / (power @ square).max()
                square = square @ square / (square @ square).max()
                left >>= 1
            if len(self.powers) > 100_000:
                self.powers.clear()
            self.powers[length] = power
        return self.powers[length]

    def marginals(self, kinds: list[tuple[int, int]], size: int) -> list[float]:
        """Probability of each listed word, given as (position, kind), to be toxic in
        a text of ``size`` words, by the forward-backward algorithm."""
        ahead, before, forward = [], -1, np.array([1.0, 0.0])
        for at, kind in kinds:
            forward = forward @ self._stretch(at - before - 1) @ self.steps[kind]
            forward = forward / forward.sum()
            ahead.append(forward)
            before = at
        found, after, backward = [], size, np.ones(2)
        for (at, kind), forward in zip(reversed(kinds), reversed(ahead), strict=True):
            backward = self._stretch(after - at - 1) @ backward
            both = forward * backward
            found.append(float(both[1] / both.sum()))
            backward = self.steps[kind] @ backward
            backward, after = backward / backward.sum(), at
        return found[::-1]

    def tag(self, text: bytes) -> list[tuple[int, int, float]]:
        """Start, end (bytes) and probability of the listed words of ``text``."""
        tokens = [(m.start(), m.end()) for m in TOKEN.finditer(text)]
        lower, levels = text.lower(), self.levels
        kinds = [(at, levels[word]) for at, (s, e) in enumerate(tokens) if (word := lower[s:e]) in levels]
        return [(*tokens[at], p) for (at, _), p in zip(kinds, self.marginals(kinds, len(tokens)), strict=True)]

    def may_be_toxic(self, text: bytes) -> bool:
        return not self.levels.keys().isdisjoint(TOKEN.findall(text.lower()))

    def score(self, expected: float) -> float:
        """Score of a document in which ``expected`` words are toxic."""
        value = self.curve[0] + self.curve[1] * math.log1p(expected * 10)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, value))))


def _word_counts(sample: DataFrame) -> DataFrame:
    """Documents with each word, by label; each task counts its own rows first."""
    def count(batches):
        for batch in batches:
            both = Counter(), Counter()
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                both[toxic].update(set(TOKEN.findall((text or b"").lower())))
            words = list(both[0].keys() | both[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), *[pa.array([c[w] for w in words], pa.int64()) for c in both]],
                ["word", "clean", "toxic"])

    return (sample.select(F.col("_text").cast("binary"), "_toxic")
            .mapInArrow(count, "word binary, clean long, toxic long")
            .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def fit_field(kinds: np.ndarray, labels: np.ndarray, rounds: int = 200, least: float = 1e-3) -> np.ndarray:
    """Potentials ``[kind, label before, label]`` of the field that makes ``labels``
    most likely, by gradient ascent with a small penalty, until every weight moves by
    less than ``least``. Both arrays hold one line in each row; -1 fills up
    short lines. The label before a line is 0.

    Equal lines are one with a weight. Lines are sorted by length, so that at each place
    the ones that reach it come first, and all of them are followed at once. With two
    labels the messages of a line are one number, the share of label 1.
    """
    emit, move = np.zeros(LEVELS + 1), np.zeros((2, 2))
    if not len(kinds):
        return np.exp(move[None] + np.stack([np.zeros_like(emit), emit], 1)[:, None, :])
    lines, weight = np.unique(np.hstack([kinds, labels]), axis=0, return_counts=True)
    kinds, labels = lines[:, :kinds.shape[1]], lines[:, kinds.shape[1]:]
    sizes = (kinds >= 0).sum(1)
    longest = np.argsort(-sizes, kind="stable")
    kind, label, weight = kinds[longest].T.copy(), labels[longest].T.copy(), weight[longest].astype(float)
    reach = [int((sizes > t).sum()) for t in range(len(kind)) if (sizes > t).any()]
    kind, label = kind[:len(reach)], label[:len(reach)]
    real = kind >= 0
    weights = np.broadcast_to(weight, kind.shape)[real]
    previous = np.vstack([np.zeros((1, kind.shape[1]), int), label[:-1]])
    emit_seen = np.bincount(kind[real], label[real] * weights, LEVELS + 1)
    move_seen = np.bincount((previous * 2 + label)[real], weights, 4).reshape(2, 2)
    speed_emit, speed_move = np.full_like(emit, 0.5), np.full_like(move, 0.5)
    last_emit, last_move = np.zeros_like(emit), np.zeros_like(move)
    slots = np.where(real, kind, 0)
    forward, toxic = np.zeros((len(reach) + 1, len(weight))), np.zeros(kind.shape)
    for _ in range(rounds):
        (m00, m01), (m10, m11) = np.exp(move)
        strength = np.exp(emit)[slots]
        for t, n in enumerate(reach):
            share = forward[t, :n]
            one = (m01 + (m11 - m01) * share) * strength[t, :n]
            forward[t + 1, :n] = one / (one + m00 + (m10 - m00) * share)
        behind, move_expected = np.full(len(weight), 0.5), np.zeros((2, 2))
        for t in reversed(range(len(reach))):
            n = reach[t]
            share, one = forward[t, :n], strength[t, :n] * behind[:n]
            zero = 1 - behind[:n]
            from_zero, from_one = m00 * zero + m01 * one, m10 * zero + m11 * one
            scaled = weight[:n] / (from_zero + (from_one - from_zero) * share)
            one_scaled = one * scaled
            both = m11 * (share @ one_scaled)
            first = m01 * (one_scaled.sum() - share @ one_scaled)
            toxic[t, :n] = one_scaled * (m01 + (m11 - m01) * share)
            left = m10 * (share @ (zero * scaled))
            move_expected += [[weight[:n].sum() - both - first - left, first], [left, both]]
            behind[:n] = from_one / (from_zero + from_one)
        emit_expected = np.bincount(kind[real], toxic[real], LEVELS + 1)
        # Each weight moves by its own step, which grows while the gradient keeps its sign.
        for value, speed, last, gradient in (
                (emit, speed_emit, last_emit, emit_seen - emit_expected - 0.5 * emit),
                (move, speed_move, last_move, move_seen - move_expected - 0.5 * move)):
            speed *= np.where(gradient * last > 0, 1.2, np.where(gradient * last < 0, 0.5, 1.0))
            np.clip(speed, 1e-6, 1.0, out=speed)
            value += np.sign(gradient) * speed
            last[...] = gradient
        if max(speed_emit.max(), speed_move.max()) < least:
            break
    return np.exp(move[None] + np.stack([np.zeros_like(emit), emit], 1)[:, None, :])


def _curve(expected: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic curve of the labels over the expected number of toxic words."""
    rows, weights = np.stack([np.ones_like(expected), np.log1p(expected * 10)], 1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (toxic - chance) - 0.01 * weights
        weights += np.linalg.solve(rows.T * (chance * (1 - chance)) @ rows + 0.01 * np.eye(2), slope)
    return float(weights[0]), float(weights[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str, text: str = "text", toxic: str = "toxic",
                 sample: int = SAMPLE) -> ToxicityModel:
    """Learn from about ``sample`` labelled documents, chosen by a hash of ``key``.
    ``labels`` holds ``key`` and 0 or 1 in ``toxic``; other rows are left out.
    Without toxic documents every text scores near 0."""
    usable = labels.where(F.col(toxic).isin(0, 1) & F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(toxic).cast("int").alias("_toxic")).distinct()
    steps = 1 << 30
    share = min(steps, steps * sample // max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("_key"), F.lit(steps)) < share)
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    rows = cut_lineage(texts.join(F.broadcast(chosen), "_key").select("_text", "_toxic"), "toxicity_sample")

    sizes = {r["_toxic"]: r["count"] for r in rows.groupBy("_toxic").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not n_toxic or not n_clean:
        even = -20.0 if not n_toxic else 20.0
        return ToxicityModel({}, np.ones((LEVELS + 1, 2, 2)), (even, 0.0))
    base = n_toxic / (n_toxic + n_clean)
    seen = F.col("clean") + F.col("toxic")
    # Standard deviations by which a word's toxic documents exceed their usual share.
    excess = (F.col("toxic") - seen * base) / F.sqrt(seen * base * (1 - base))
    ratio = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * (n_clean / n_toxic))
    listed = (_word_counts(rows).where((F.col("toxic") >= LEAST_SEEN) & (excess >= SIGNIFICANT) & (ratio > 0.7))
              .select("word", ratio.alias("ratio"), excess.alias("excess")).orderBy(F.desc("excess"), "word")
              .limit(WORDS).collect())
    levels = {bytes(r["word"]): min(LEVELS, 1 + int(r["ratio"])) for r in listed}

    def lines(batches):
        for batch in batches:
            found, marked, texts, numbers = [], [], [], []
            for content, label, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                number = 0
                for line in (content or b"").lower().split(b"\n"):
                    words = [levels.get(w, 0) for w in TOKEN.findall(line)]
                    for start in range(0, len(words), LINE_WORDS):
                        kinds, number = words[start:start + LINE_WORDS], number + 1
                        if any(kinds):
                            found.append(kinds)
                            marked.append([int(k > 0 and label == 1) for k in kinds])
                            texts.append(text)
                            numbers.append(number)
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, kind), pa.array(marked, kind), pa.array(texts, pa.int64()), pa.array(numbers, pa.int64())],
                ["kinds", "labels", "text", "number"])

    content = F.col("_text").cast("binary")
    taught = (rows.select(content, "_toxic", F.xxhash64(content))
              .mapInArrow(lines, "kinds array<int>, labels array<int>, text long, number long")
              .orderBy(F.xxhash64("text", "number")).limit(LINES).select("kinds", "labels").toPandas())
    width = max([1, *map(len, taught["kinds"])])
    kinds, marks = (np.full((len(taught), width), -1) for _ in range(2))
    for at, (k, m) in enumerate(zip(taught["kinds"], taught["labels"], strict=True)):
        kinds[at, :len(k)], marks[at, :len(m)] = k, m
    model = ToxicityModel(levels, fit_field(kinds, marks), (0.0, 1.0))
    measured = _expected_words(rows, model, "_text", ["_toxic"]).select("expected", "_toxic").toPandas()
    model.curve = _curve(measured["expected"].to_numpy(), measured["_toxic"].to_numpy())
    return model


def _expected_words(docs: DataFrame, model: ToxicityModel, text: str, keep: list[str]) -> DataFrame:
    return map_texts(docs, lambda: lambda texts: [[
        sum(p for _, _, p in model.tag(t)) if t and model.may_be_toxic(t) else 0.0
        for t in texts]], "expected double", text, keep, binary=True)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: more likely toxic) and
    ``toxic_words``: offsets in code points, end exclusive, of words that are more
    likely toxic than not. Null and empty texts score like texts without such words."""

    def make():
        def compute(texts: list) -> list[list]:
            scores, words = [], []
            for text in texts:
                found = model.tag(text) if text and model.may_be_toxic(text) else []
                scores.append(model.score(sum(p for _, _, p in found)))
                words.append([{"start": len(text[:s].decode()), "end": len(text[:e].decode()), "probability": p}
                              for s, e, p in found if p >= 0.5])
            return [scores, words]

        return compute

    return map_texts(docs, make, FOUND, text, keep, binary=True)
