"""Sort the suffixes of a text by induction, with their common prefixes, out of memory.

A suffix is of type L if it is larger than the one after it, else of type S; an S-suffix
after an L-suffix is a seed. Once the seeds are sorted, one pass from the smallest
suffixes up puts every L-suffix in place, since it comes right after a smaller one was
met, and one pass down puts every S-suffix in place.

Suffixes wait in a priority queue by their first byte. They are met in order, so within
one byte the queue is first in, first out: it is a row of files, one for each byte, to
which blocks of suffixes are appended. With each suffix goes the length of its common
prefix with the one queued before it. That is one more than the least common prefix
among all suffixes met since then, so no text is ever compared in the two passes.

The text is made of parts of bytes from 1 on, each ended by a zero; none is empty.

Prefixes only count up to ``depth`` bytes, which is all that finding repeats needs:
suffixes that agree so far may stand in any order.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

BLOCK = 1 << 20  # suffixes handled at a time
PLACE = np.dtype([("at", np.int64), ("common", np.int16)])


class Spill:
    """Blocks of suffixes in the order of their arrival: in memory while they are few,
    then in a file without a name, which goes with the process."""

    def __init__(self, folder: str | None, held: int):
        self.folder, self.held, self.file = folder, held, None
        self.blocks: list[np.ndarray] = []
        self.waiting, self.sizes = 0, []

    def append(self, block: np.ndarray) -> None:
        self.blocks.append(block)
        self.waiting += len(block)
        if self.waiting > self.held:
            self.file = self.file or tempfile.TemporaryFile(dir=self.folder)
            self.file.seek(0, 2)
            joined = np.concatenate(self.blocks)
            self.file.write(joined.tobytes())
            self.sizes.append(len(joined))
            self.blocks, self.waiting = [], 0

    def take(self) -> Iterator[np.ndarray]:
        """All blocks, also those that arrive while they are taken."""
        read = at = 0
        while read < len(self.sizes) or self.blocks:
            if read < len(self.sizes):
                self.file.seek(at)
                block = np.frombuffer(self.file.read(self.sizes[read] * PLACE.itemsize), PLACE)
                at, read = at + len(block) * PLACE.itemsize, read + 1
            else:
                block, self.blocks, self.waiting = np.concatenate(self.blocks), [], 0
            yield from (block[start:start + BLOCK] for start in range(0, len(block), BLOCK))

    def backwards(self) -> Iterator[np.ndarray]:
        """All blocks from the last one on, in their own order."""
        yield from reversed(self.blocks)
        at = sum(self.sizes) * PLACE.itemsize
        for size in reversed(self.sizes):
            at -= size * PLACE.itemsize
            self.file.seek(at)
            yield np.frombuffer(self.file.read(size * PLACE.itemsize), PLACE)


class Queue:
    """Suffixes by first byte, with their common prefixes."""

    def __init__(self, text: np.ndarray, depth: int, folder: str | None, held: int):
        self.text, self.depth = text, depth
        self.waiting = [Spill(folder, held) for _ in range(256)]
        self.since = np.full(256, -1, np.int16)  # least common prefix since the last one queued; -1: none was

    def induce(self, met: np.ndarray, low: int, high: int) -> None:
        """Queue the suffix before each one in ``met`` if it begins with a byte from
        ``low`` to ``high``. ``common`` is that with the suffix met before."""
        if not len(met):
            return
        before = met["at"] - 1
        first = self.text[before]  # before the first suffix: any byte, left out below
        usable = np.flatnonzero((before >= 0) & (first >= low) & (first <= high))
        common, byte = met["common"], first[usable]
        order = np.argsort(byte, kind="stable")
        place, byte = usable[order], byte[order]
        if len(place):
            new = np.append(True, byte[1:] != byte[:-1])
            start = np.where(new, 0, np.append(0, place[:-1] + 1))
            spans = np.stack([start, place + 1], 1).ravel()
            least = np.minimum.reduceat(np.append(common, 0), spans)[::2]
            # The first of each byte also counts what was met in earlier blocks.
            least = np.where(new, np.minimum(least, self.since[byte]), least)
            queued = np.empty(len(place), PLACE)
            queued["at"], queued["common"] = before[place], np.minimum(least + 1, self.depth)
            cuts = np.append(np.flatnonzero(new), len(place))
            for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                self.waiting[byte[begin]].append(queued[begin:end])
        self.since = np.where(self.since < 0, self.since, np.minimum(self.since, common.min()))
        if len(place):
            after = np.append(np.minimum.accumulate(common[::-1])[::-1], self.depth)
            last = cuts[1:] - 1
            self.since[byte[last]] = after[place[last] + 1]


def _run(text: np.ndarray, at: int, depth: int) -> int:
    """How often the byte at ``at`` is repeated from there, up to ``depth``."""
    part = text[at:at + depth]
    other = np.flatnonzero(part != part[0])
    return int(other[0]) if len(other) else len(part)


def seeds_of(text: np.ndarray) -> np.ndarray:
    """Places of the S-suffixes after an L-suffix, in blocks from the end of the text."""
    found, smaller, next_byte = [], False, -1  # the end of the text is smaller than anything
    for start in range(len(text) - 1 - (len(text) - 1) % BLOCK, -1, -BLOCK):
        part = text[start:start + BLOCK].astype(np.int16)
        rise = np.append(part[1:], next_byte) - part
        # Where bytes are equal the next pair that differs decides.
        decides = np.where(rise != 0, np.arange(len(part)), len(part))
        decides = np.minimum.accumulate(decides[::-1])[::-1]
        is_s = np.append(rise > 0, smaller)[decides]
        before = is_s[:-1]
        # The suffix at the block's beginning is judged with the block before.
        found.append(start + 1 + np.flatnonzero(is_s[1:] & ~before))
        if start + len(part) < len(text) and smaller and not is_s[-1]:
            found.append(np.array([start + len(part)]))
        smaller, next_byte = bool(is_s[0]), int(part[0])
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)


def sort_seeds(text: np.ndarray, seeds: np.ndarray, depth: int) -> np.ndarray:
    """The seeds in order of their first ``depth`` bytes, each with its common prefix
    with the one before. Eight bytes at a time, for those that are still equal."""
    padded = np.concatenate([text, np.zeros(depth + 16, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded[:8].view(">u8"), (len(padded) - 7,), (1,))
    order, common = seeds.copy(), np.zeros(len(seeds), np.int16)
    left, group = np.arange(len(seeds)), np.zeros(len(seeds), np.int64)
    for done in range(0, depth, 8):
        if not len(left):
            break
        keys = words[order[left] + done].astype(np.uint64)
        by_word = np.argsort(keys, kind="stable")
        by_both = by_word[np.argsort(group[by_word], kind="stable")] if done else by_word
        order[left], keys = order[left][by_both], keys[by_both]  # groups stay where they are
        apart = keys[1:] ^ keys[:-1]
        inside = np.append(False, group[1:] == group[:-1])  # has a neighbour before it to compare with
        differs = np.append(True, apart != 0)
        # Equal bytes before the first that differs.
        equal = 7 - np.floor(np.log2(np.maximum(apart, 1).astype(np.float64)) / 8).astype(np.int64).clip(0, 7)
        new = inside & differs
        common[left[new]] = done + equal[np.flatnonzero(new) - 1]
        same = inside & ~differs
        common[left[same]] = depth
        stays = same | np.append(same[1:], False)
        group = np.cumsum(~same)[stays]
        left = left[stays]
    sorted_seeds = np.empty(len(seeds), PLACE)
    sorted_seeds["at"], sorted_seeds["common"] = order, np.minimum(common, depth)
    return sorted_seeds


def sorted_suffixes(text: np.ndarray, depth: int, folder: str | None = None, held: int = 1 << 16) -> Iterator[np.ndarray]:
    """All suffixes of ``text`` (bytes) from the largest down, in blocks. ``common`` is
    the length, up to ``depth``, of the prefix shared with the suffix before, which is the
    next larger one. Each byte's queue keeps about ``held`` suffixes in memory, the
    others in files in ``folder``."""
    if not len(text):
        return
    seeds = sort_seeds(text, seeds_of(text), depth)
    begins = np.searchsorted(text[seeds["at"]], np.arange(257))
    rising = Queue(text, depth, folder, held)
    end = np.array([(len(text), 0)], PLACE)
    rising.induce(end, 0, 255)
    met, last = [Spill(folder, held) for _ in range(256)], [None] * 256
    for byte in range(256):
        for block in rising.waiting[byte].take():
            block = block.copy()
            if last[byte] is None:
                block["common"][0] = 0
            last[byte] = int(block["at"][-1])
            met[byte].append(block)
            rising.induce(block, byte, 255)
        own = seeds[begins[byte]:begins[byte + 1]].copy()
        if len(own):
            own["common"][0] = 0 if last[byte] is None else min(
                _run(text, last[byte], depth), _run(text, int(own["at"][0]), depth))
            for start in range(0, len(own), BLOCK):
                rising.induce(own[start:start + BLOCK], byte + 1, 255)
        rising.waiting[byte] = None

    falling = Queue(text, depth, folder, held)
    for byte in range(255, -1, -1):
        smallest = None
        for block in falling.waiting[byte].take():
            block = block.copy()
            if smallest is None:
                block["common"][0] = 0
            smallest = int(block["at"][-1])
            yield block
            falling.induce(block, 0, byte)
        above = None  # common prefix with the next larger suffix
        for block in met[byte].backwards():
            turned = block[::-1].copy()
            if above is None:
                above = 0 if smallest is None else min(_run(text, smallest, depth), _run(text, int(turned["at"][0]), depth))
            turned["common"] = np.append(above, turned["common"][:-1])
            above = int(block["common"][0])
            yield turned
            if byte:
                falling.induce(turned, 0, byte - 1)
        falling.waiting[byte] = met[byte] = None
