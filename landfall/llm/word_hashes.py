"""Words of many texts at once, as arrays of 64-bit hashes.

A batch of texts is one run of bytes. Words are found by where separators begin
and end, and every word is hashed as a polynomial of its bytes from two running
sums, so no text is looped over in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FACTOR = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(FACTOR, -1, 1 << 64)
SPACES = (9, 10, 11, 12, 13, 32)
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
SEPARATES = np.isin(np.arange(256), SPACES)
SLICE = 1 << 20  # bytes of text handled at a time


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHasher:
    """Hashes the words of texts: lower-cased (A-Z only), separated by white space."""

    def __init__(self):
        self.byte_values = mix(np.arange(1, 257, dtype=np.uint64))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if size > len(self.powers):
            size = max(size, SLICE + 1)
            for name, base in (("powers", FACTOR), ("inverses", INVERSE)):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                setattr(self, name, np.cumprod(table, dtype=np.uint64))

    def hash(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and the number of words of each text."""
        data = LOWER[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
        word = ~SEPARATES[data]
        edges = np.flatnonzero(np.diff(word, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        self._grow(len(data) + 1)
        sums = np.cumsum(self.byte_values[data] * self.powers[:len(data)], dtype=np.uint64)
        before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
        hashes = mix((sums[ends - 1] - before) * self.inverses[starts])
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def slices(texts: list[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``SLICE`` bytes, each with the place of its first text."""
    start, held, size = 0, [], 0
    for at, text in enumerate(texts):
        held.append(text or b"")
        size += len(held[-1])
        if size >= SLICE:
            yield start, held
            start, held, size = at + 1, [], 0
    if held:
        yield start, held
