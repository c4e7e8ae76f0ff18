"""Find passages of benchmark items in documents with a suffix automaton.

The items, as sequences of normalised words, form one generalised suffix
automaton. A document's words are streamed through it while the length of the
longest match that ends at each word is tracked. Where that length reaches the
window (13 words), the last words of the document stand in some item; an item
shorter than the window counts when all of it occurs.

Only words that occur in items can continue a match, so stretches of a document
without enough such words in a row are passed over without a step.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import map_texts
from landfall.session import cut_lineage

WINDOW = 13
# Words of benchmark text in one automaton. Larger benchmarks take several
# automata, each applied in a pass of its own.
MAX_WORDS = 100_000
FOUND = "n_words long, hits array<struct<start: int, end: int>>, items array<string>"

# Digits, letters (lower-cased) and everything beyond ASCII make up words.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
               for c in range(256))
LETTERS = r"0-9A-Za-z\x{80}-\x{10FFFF}"  # the same in Spark's patterns
OMITTED = "[…]"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(NORMAL).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of benchmark items."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.items: dict[int, set[str]] = {}  # state of a window -> the items that hold it
        self.shortest = window
        self.sequences: list[tuple[str | None, list[int]]] = []

    def add(self, item: str | None, words: list[bytes]) -> None:
        ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
        last = 0
        for word in ids:
            last = self._extend(last, word)
        self.sequences.append((item, ids))

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            self.link[state] = (target if self.length[target] == self.length[at] + 1
                                else self._split(at, word, target))
        return state

    def _split(self, at: int, word: int, target: int) -> int:
        copy = len(self.next)
        self.next.append(dict(self.next[target]))
        self.length.append(self.length[at] + 1)
        self.link.append(self.link[target])
        self.link[target] = copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def finish(self) -> ItemAutomaton:
        """Note at each window's state which items hold the window."""
        for item, ids in self.sequences:
            size = min(self.window, len(ids))
            self.shortest = min(self.shortest, size)
            for state, length in self._walk(ids):
                if length >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    # Windows of one size share a state only when they are equal.
                    self.items.setdefault((state, size), set()).add(item)
        self.sequences = []
        self.sizes = sorted({size for _, size in self.items})
        return self

    def _walk(self, ids: list[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state and length of the longest match that ends there."""
        state = length = 0
        for word in ids:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans of ``words`` that stand in items, merged, and those items."""
        known = bytes(map(self.vocabulary.__contains__, words))
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for run in re.finditer(rb"\x01{%d,}" % self.shortest, known):
            ids = [self.vocabulary[w] for w in words[run.start():run.end()]]
            for at, (state, length) in enumerate(self._walk(ids), run.start() + 1):
                if length < self.shortest:
                    continue
                longest = 0
                for size in reversed(self.sizes):
                    if size > length:
                        continue
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    held = self.items.get((state, size))
                    if held:
                        longest = max(longest, size)
                        items |= held
                if longest:
                    start = at - longest
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, at))
        return spans, items - {None}


def _automata(benchmark: DataFrame, item: str, text: str, window: int, max_words: int) -> Iterator[ItemAutomaton]:
    """Automata over all items, each of at most ``max_words`` words. An item that
    doesn't fit is cut into pieces that overlap by all but one word of a window."""
    rows = benchmark.select(F.col(item).cast("string"), F.col(text).cast("binary")).toLocalIterator()
    automaton, room = ItemAutomaton(window), max_words
    for name, content in rows:
        words = words_of(content)
        while words:
            if room < min(window, len(words)):
                yield automaton.finish()
                automaton, room = ItemAutomaton(window), max_words
            piece = words[:room]
            automaton.add(name, piece)
            room -= len(piece)
            if len(piece) == len(words):
                break
            words = words[len(piece) - window + 1:]
    if automaton.sequences:
        yield automaton.finish()


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, keep: list[str] | None = None,
                       max_words: int = MAX_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (spans of word positions that stand in
    benchmark items, merged, end exclusive) and ``items`` (the ids of those
    items as strings, sorted, each once).

    Null and empty texts have no words; null and empty items match nothing. An
    item without an id still marks words but isn't listed. Repeated items and
    documents are each treated alike. With an empty benchmark nothing is hit.
    """
    kept = [c for c in docs.columns if (keep is None or c in keep or c == text)
            and c.lower() not in {"n_words", "hits", "items"}]
    result = None
    for automaton in _automata(benchmark, item, item_text, window, max(max_words, 2 * window)):
        if result is not None:
            result = cut_lineage(result, "contamination")
        result = _scan(docs.select(*kept) if result is None else result, automaton,
                       text, result is not None)
    if result is None:
        result = _scan(docs.select(*kept), ItemAutomaton(window).finish(), text, False)
    return result if keep is None or text in keep else result.drop(text)


def _scan(docs: DataFrame, automaton: ItemAutomaton, text: str, again: bool) -> DataFrame:
    def make():
        def compute(texts: list) -> list[list]:
            counts, hits, items = [], [], []
            for content in texts:
                words = words_of(content)
                spans, held = automaton.scan(words)
                counts.append(len(words))
                hits.append([{"start": s, "end": e} for s, e in spans])
                items.append(sorted(held))
            return [counts, hits, items]

        return compute

    if not again:
        return map_texts(docs, make, FOUND, text, binary=True)
    before = docs.withColumnsRenamed({"hits": "_hits", "items": "_items"})
    return (map_texts(before, make, FOUND, text, binary=True)
            .withColumn("hits", merge_spans(F.concat("_hits", "hits")))
            .withColumn("items", F.array_sort(F.array_union("_items", "items"))).drop("_hits", "_items"))


def merge_spans(spans):
    """Sorted, non-overlapping spans that cover the same positions as ``spans``."""
    def add(done, span):
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(last["end"] >= span["start"],
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.lit([]).cast("array<struct<start: int, end: int>>"), add)


def hit_words():
    """Number of words inside the spans of ``hits``."""
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(share: int = 20):
    """True where words are hit and make up at least one in ``share`` of all words."""
    return (hit_words() > 0) & (hit_words() * share >= F.col("n_words"))


def cut_hits(found: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``find_contamination`` without the passages in ``hits``: each gives
    way to ``[…]``, which counts as a word, so what stands around it doesn't close up to
    a new passage. Texts without hits stay as they are, and so do all other columns."""
    # Words and what stands between them take turns, so a word's place gives its part's.
    parts = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]+|[^{LETTERS}]+"), F.lit(0))
    leading = F.when(F.col(text).rlike(f"^[^{LETTERS}]"), 1).otherwise(0)

    def passage(hit, at):
        """What stands between the hit before and this one, and the mark of the omission."""
        start = F.when(at == 0, 0).otherwise(2 * F.get("hits", at - 1)["end"] - 1 + F.col("_leading"))
        return F.concat(F.array_join(F.slice("_parts", start + 1, 2 * hit["start"] + F.col("_leading") - start), ""),
                        F.lit(OMITTED))

    end = 2 * F.element_at("hits", -1)["end"] - 1 + F.col("_leading")
    rest = F.array_join(F.slice("_parts", end + 1, F.greatest(F.size("_parts") - end, F.lit(0))), "")
    hit = F.coalesce(F.size("hits") > 0, F.lit(False))
    return (found.withColumn("_parts", F.when(hit, parts)).withColumn("_leading", F.when(hit, leading))
            .withColumn(text, F.when(hit, F.concat(F.array_join(F.transform("hits", passage), ""), rest))
                        .otherwise(F.col(text)))
            .drop("_parts", "_leading"))
