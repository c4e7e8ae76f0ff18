"""Identify the language of texts: the family first, then the language within it.

Texts are described by how often they use each short run of bytes. The family is
the one whose machine, fitted against all others, is surest. Closely related
languages are then told apart by linear support vector machines, one for each
pair of languages in the family; the language that wins most pairs is the answer.
All machines are fitted on a bounded sample of labelled rows and applied to whole
texts as one matrix product.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import map_texts

UNKNOWN = "und"
SIZE = 4096  # features; a power of two
SAMPLE = 400  # labelled rows for each language, about
FOUND = "lang_pred string, score double"

# Families of common languages (ISO 639-1). Others are a family of their own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}

# ASCII letters in lower case and all bytes of other letters; the rest separates.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def features(text: bytes) -> np.ndarray:
    """Shares of the hashed runs of one, two and three bytes in ``text``."""
    single = np.frombuffer(b" " + b" ".join(text.translate(NORMAL).split()) + b" ", np.uint8).astype(np.uint32)
    double = single[:-1] << 8 | single[1:]
    triple = double[:-1] << 8 | single[2:]
    runs = np.concatenate([single, double + (1 << 24), triple + (2 << 24)])
    slots = (runs * np.uint32(2654435761)) >> np.uint32(32 - int(math.log2(SIZE)))
    return np.bincount(slots, minlength=SIZE) / len(single)


@dataclass
class LanguageModel:
    """``weights`` and ``offsets`` hold a column for each family, then for each pair."""

    families: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    offsets: np.ndarray

    def predict(self, text: bytes) -> tuple[str, float]:
        if not self.families:
            return UNKNOWN, 0.0
        values = features(text) @ self.weights + self.offsets
        scores = values[:len(self.families)]
        shares = np.exp(4 * (scores - scores.max()))
        shares /= shares.sum()
        family = int(shares.argmax())
        votes = {lang: [0, 0.0] for lang in self.families[family]}
        sure = 1.0
        for (first, second), margin in zip(self.pairs, values[len(self.families):], strict=True):
            if first in votes:
                winner = first if margin >= 0 else second
                votes[winner][0] += 1
                votes[winner][1] += abs(margin)
        lang = max(votes, key=lambda name: votes[name])
        for pair, margin in zip(self.pairs, values[len(self.families):], strict=True):
            if lang in pair:
                side = margin if lang == pair[0] else -margin
                sure = min(sure, 1 / (1 + math.exp(-max(-30.0, min(30.0, 2 * side)))))
        return lang, float(shares[family] * sure)


def fit_languages(labelled: DataFrame, key: str, text: str = "text", lang: str = "lang",
                  sample: int = SAMPLE, families: Mapping[str, tuple[str, ...]] = FAMILIES) -> LanguageModel:
    """Fit the models on about ``sample`` rows of each language in ``labelled``,
    chosen by a hash of ``key``. Rows without a language or a letter are left out.
    One language, or none, needs no model."""
    usable = labelled.select(key, F.col(text).alias("_text"), F.col(lang).alias("_lang")).where(
        F.col("_lang").isNotNull() & has_letters("_text"))
    sizes = {row["_lang"]: row["count"] for row in labelled.where(F.col(lang).isNotNull())
             .groupBy(F.col(lang).alias("_lang")).count().collect()}
    family_of = {name: family for family, names in families.items() for name in names}
    grouped: dict[str, list[str]] = {}
    for name in sorted(sizes):
        grouped.setdefault(family_of.get(name, name), []).append(name)
    groups = list(grouped.values())
    if not sizes:
        return LanguageModel([], [], np.zeros((SIZE, 0)), np.zeros(0))

    steps = 1 << 30
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(steps, steps * sample // n))])
    chosen = usable.where(F.pmod(F.xxhash64(key), F.lit(steps)) < share[F.col("_lang")])
    taught = map_texts(chosen, lambda: lambda texts: [[features(t).astype(np.float32).tobytes() for t in texts]],
                       "shares binary", "_text", ["_lang"], binary=True).toPandas()
    rows = np.stack([np.frombuffer(x, np.float32) for x in taught["shares"]]) if len(taught) else np.zeros((0, SIZE))
    langs = taught["_lang"].to_numpy()

    pairs = [pair for names in groups for pair in combinations(names, 2)]
    machines = [fit_machine(rows, np.isin(langs, names)) for names in groups]
    for first, second in pairs:
        related = np.isin(langs, (first, second))
        machines.append(fit_machine(rows[related], langs[related] == first))
    return LanguageModel(groups, pairs, np.stack([w for w, _ in machines], 1), np.array([b for _, b in machines]))


def fit_machine(rows: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, rounds: int = 100) -> tuple[np.ndarray, float]:
    """Weights and offset of the linear support vector machine that separates
    ``positive`` rows from the others: accelerated descent on the squared hinge loss."""
    if positive.all() or not positive.any():
        return np.zeros(SIZE), 1.0 if positive.all() else -1.0
    scale = 1 / (rows.std(0) + 1e-4) / math.sqrt(SIZE)
    centre, side = rows.mean(0), np.where(positive, 1.0, -1.0)
    scaled = ((rows - centre) * scale).astype(np.float32)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum())  # both sides weigh the same
    weights = ahead = np.zeros(SIZE + 1)
    for at in range(rounds):
        short = np.maximum(0, 1 - side * (scaled @ ahead[:-1].astype(np.float32) + ahead[-1])) * side * share
        gradient = np.append(penalty * ahead[:-1] - 2 * (scaled.T @ short.astype(np.float32)), -2 * short.sum())
        last, weights = weights, ahead - 0.2 * gradient
        ahead = weights + at / (at + 3) * (weights - last)
    return weights[:-1] * scale, float(weights[-1] - centre * scale @ weights[:-1])


def has_letters(text: str) -> Column:
    """True if the text has a letter of any alphabet; false for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score`` (0 to 1) for each whole text.
    A text that is null or has no letter gets ``und`` and 0."""

    def make():
        def compute(texts: list) -> list[list]:
            found = [(UNKNOWN, 0.0) if t is None else model.predict(t) for t in texts]
            return [[lang for lang, _ in found], [score for _, score in found]]

        return compute

    lettered = docs.withColumn("_lettered", F.when(has_letters(text), F.col(text)))
    return map_texts(lettered, make, FOUND, "_lettered",
                     [c for c in docs.columns if keep is None or c in keep], binary=True)
