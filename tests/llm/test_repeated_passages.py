"""Sorted suffixes and repeated passages against brute force. All texts are made up."""

import random
from collections import Counter

import numpy as np
import pytest

from landfall.llm import repeated_passages, suffix_sorting


def _common(a, b, depth):
    return next((n for n, (x, y) in enumerate(zip(a[:depth], b[:depth])) if x != y), min(len(a), len(b), depth))


@pytest.mark.parametrize("block,held", [(3, 2), (1 << 20, 50)])
def test_suffixes_are_sorted_with_their_common_prefixes(monkeypatch, tmp_path, block, held):
    monkeypatch.setattr(suffix_sorting, "BLOCK", block)
    rng = random.Random(block)
    for trial in range(60):
        letters, depth = rng.choice([b"ab", b"a", bytes(range(1, 256, 17))]), rng.choice([4, 20, 500])
        part = bytes(rng.choice(letters) for _ in range(rng.randrange(1, 60)))
        text = (part + b"\0") * (1 + trial % 3) + part[::-1] + b"\0"
        found = np.concatenate([*suffix_sorting.sorted_suffixes(np.frombuffer(text, np.uint8), depth, str(tmp_path), held)])
        suffixes = [text[at:] for at in found["at"]]
        assert sorted(found["at"].tolist()) == [*range(len(text))]
        for at in range(1, len(text)):
            assert suffixes[at - 1][:depth] >= suffixes[at][:depth]
            assert found["common"][at] == _common(suffixes[at - 1], suffixes[at], depth)


def _by_hand(texts, length):
    """Spans covered by strings that start more than once, and the other bytes."""
    texts = [(t or "").encode() for t in texts]
    counts = Counter(t[at:at + length] for t in texts for at in range(len(t) - length + 1))
    for t in texts:
        covered = np.zeros(len(t) + 2, bool)
        for at in range(len(t) - length + 1):
            if counts[t[at:at + length]] > 1:
                covered[at + 1:at + length + 1] = True
        edges = np.flatnonzero(np.diff(covered)).tolist()
        yield [*zip(edges[::2], edges[1::2])], bytes(b for b, c in zip(t, covered[1:]) if not c)


@pytest.mark.parametrize("slice_bytes", [64, 1 << 20])
def test_repeats_equal_brute_force(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(repeated_passages, "SLICE", slice_bytes)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 2000)
    rng = random.Random(5)
    words = lambda n: "".join(rng.choice(["ab", "c ", "é", "d\0", "🙂"]) for _ in range(n))
    shared = [words(30) for _ in range(4)]
    texts = [words(rng.randrange(0, 40)) + rng.choice(shared)[rng.randrange(9):] + words(rng.randrange(0, 40)) for _ in range(40)]
    # Copies, a text that repeats itself, one byte only, and texts at and below the length.
    texts += [texts[0]] * 5 + [texts[1], None, None, "", "a" * 300, "xyz" * 50, "q" * 20, "q" * 19, "w" * 20, "v" * 21]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, kept string").repartition(3)
    found = repeated_passages.remove_repeats(docs, length=20, anchor=6).orderBy("id")
    assert found.columns == ["id", "text", "repeats", "kept"]
    rows = found.collect()
    assert len(rows) == len(texts)
    for row, text, (spans, kept) in zip(rows, texts, _by_hand(texts, 20)):
        assert (row.text, [(s.start, s.end) for s in row.repeats], bytes(row.kept)) == (text, spans, kept)
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0
