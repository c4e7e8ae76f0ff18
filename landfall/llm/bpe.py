"""Byte-level BPE encoding and decoding with a compiled lexicon.

The most frequent words of the corpus, with the token ids they encode to, are
compiled into a minimal acyclic transducer: a byte automaton in which equal
endings are one state, and in which the numbers on a word's path add up to the
place of its ids. The file is put beside the job's other shared files, fetched
once by each executor and memory-mapped by its workers. Words outside the
lexicon are merged exactly, pair by pair in order of rank.
"""

from __future__ import annotations

import heapq
import json
import mmap
import os
import re as stdlib_re
import struct
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate, chain, pairwise

import numpy as np
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.batches import PIECE_BYTES, map_texts, pieces
from landfall.session import cut_lineage, new_run_dir

# How byte-level BPE cuts text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# No word goes on across a space that follows something else than white space.
BREAKS = stdlib_re.compile(r"(?<=\S)(?= )")
FREQUENT_WORDS = 20_000
LONGEST_FREQUENT = 64  # bytes; longer words are merged when met
SHORT_WORD = 200  # bytes
MERGED_TOGETHER = 32  # bytes; words up to this length are merged many at a time
REMEMBERED = 100_000  # passages between breaks whose ids a worker keeps at hand, about


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    bytes stand for themselves, the others take the letters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def pack(ids: Sequence[int]) -> bytes:
    """Token ids as bytes, four for each: small, and quick to join."""
    return np.asarray(ids, np.int32).tobytes()


class Vocabulary:
    """Token bytes, merge ranks and special tokens of a tokenizer file (JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, letters = content["model"], byte_letters()
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ids = model["vocab"]
        size = 1 + max([*ids.values(), *self.special.values()])
        self.token_bytes = [b""] * size
        for token, number in ids.items():
            self.token_bytes[number] = bytes(letters[c] for c in token)
        for token, number in self.special.items():
            self.token_bytes[number] = token.encode()
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        self.merges, self.merged = {}, []  # rank by both ids in one number, and the new id by rank
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left] << 32 | ids[right]] = rank
            self.merged.append(ids[left + right])
        pairs = np.fromiter(self.merges, np.int64, len(self.merges))
        order = np.argsort(pairs)
        self.pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self.ranks = np.append(np.fromiter(self.merges.values(), np.int64, len(order))[order], len(self.merged))

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word: the pair of lowest rank is merged first, the
        leftmost of equals, until no pair can be merged."""
        ids = [*map(self.byte_ids.__getitem__, word)]
        return self._merge_short(ids) if len(ids) <= SHORT_WORD else self._merge_long(ids)

    def merge_all(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word (none empty), as ``merge`` gives them, packed. Each
        step merges the next pair of every word that still has one."""
        none, merged = len(self.merged), np.array([*self.merged, 0])
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        found: list = [None] * len(words)

        def rank_of(left, right):
            pair = left << 32 | right
            at = np.searchsorted(self.pairs, pair)
            return np.where(self.pairs[at] == pair, self.ranks[at], none)

        ids = np.array(self.byte_ids)[np.frombuffer(b"".join(words), np.uint8)]
        numbers = np.arange(len(words))  # of the words still at work
        ends = np.cumsum(sizes)
        ranks = np.append(rank_of(ids[:-1], ids[1:]), none)  # of each id with the next one of its word
        ranks[ends - 1] = none
        while len(numbers):
            starts = ends - sizes
            best = np.minimum.reduceat(ranks, starts)
            going = best < none
            if not going.all():
                done = np.flatnonzero(~going)
                packed = pack(ids)
                for number, start, end in zip(numbers[done].tolist(), (4 * starts[done]).tolist(), (4 * ends[done]).tolist()):
                    found[number] = packed[start:end]
                stay = np.repeat(going, sizes)
                ids, ranks, numbers, sizes, best = ids[stay], ranks[stay], numbers[going], sizes[going], best[going]
                ends = np.cumsum(sizes)
                if not len(numbers):
                    break
            lowest = np.flatnonzero(ranks == np.repeat(best, sizes))
            word = np.searchsorted(ends, lowest, side="right")
            at = lowest[np.append(True, word[1:] != word[:-1])]  # the leftmost of equals
            ids[at] = merged[best]
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            last = np.zeros(len(ids), bool)
            last[ends - 1] = True
            last[at] |= last[at + 1]
            ids, ranks, last = ids[stay], ranks[stay], last[stay]
            at -= np.arange(len(at))
            sizes = sizes - 1
            ends = np.cumsum(sizes)
            after = at[~last[at]]
            ranks[at] = none
            ranks[after] = rank_of(ids[after], ids[after + 1])
            before = at[at > ends - sizes] - 1
            ranks[before] = rank_of(ids[before], ids[before + 1])
        return found

    def _merge_short(self, ids: list[int]) -> list[int]:
        """Looks through the ranks of all pairs at each step, the fastest way for few pairs."""
        rank_of, none = self.merges.get, len(self.merged)
        ranks = [rank_of(left << 32 | right, none) for left, right in pairwise(ids)]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            new = ids[at] = self.merged[best]
            del ids[at + 1], ranks[at]
            if at < len(ranks):
                ranks[at] = rank_of(new << 32 | ids[at + 1], none)
            if at:
                ranks[at - 1] = rank_of(ids[at - 1] << 32 | new, none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Keeps the pairs in a heap, so the time stays near the word's length."""
        rank_of, merged, size = self.merges.get, self.merged, len(ids)
        # Each candidate is one number: its rank, then the place of its left part.
        heap = [rank << 32 | at for at in range(size - 1)
                if (rank := rank_of(ids[at] << 32 | ids[at + 1])) is not None]
        heapq.heapify(heap)
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
        while heap:
            best = heapq.heappop(heap)
            left, rank = best & 0xFFFFFFFF, best >> 32
            right = after[left]
            if ids[left] < 0 or right >= size or rank_of(ids[left] << 32 | ids[right]) != rank:
                continue
            new = ids[left] = merged[rank]
            ids[right] = -1
            end = after[left] = after[right]
            if end < size:
                before[end] = left
                if (rank := rank_of(new << 32 | ids[end])) is not None:
                    heapq.heappush(heap, rank << 32 | left)
            start = before[left]
            if start >= 0 and (rank := rank_of(ids[start] << 32 | new)) is not None:
                heapq.heappush(heap, rank << 32 | start)
        return [i for i in ids if i >= 0]


def compile_lexicon(words: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """The transducer of ``words`` (each once, with its ids) as the bytes of a file.

    States are frozen from the end of each word on as soon as no later word can
    change them, and equal states become one.
    """
    words = sorted(words)
    frozen: dict[tuple, int] = {}
    states: list[tuple[bool, int, tuple]] = []  # final, words below, arcs (byte, state)

    def freeze(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in frozen:
            frozen[key] = len(states)
            states.append((node[0], node[0] + sum(states[s][1] for _, s in node[1]), key[1]))
        return frozen[key]

    path: list[list] = [[False, []]]  # open states of the last word: final, arcs
    last = b""
    for word, _ in words:
        shared = len(os.path.commonprefix([last, word]))
        for at in range(len(last), shared, -1):
            path[at - 1][1].append((last[at - 1], freeze(path.pop())))
        path += [[False, []] for _ in range(len(word) - shared)]
        path[-1][0] = True
        last = word
    for at in range(len(last), 0, -1):
        path[at - 1][1].append((last[at - 1], freeze(path.pop())))
    root = freeze(path[0])

    first, labels, targets, skips = [0], bytearray(), [], []
    for final, _, arcs in states:
        passed = int(final)
        for byte, state in arcs:
            labels.append(byte)
            targets.append(state)
            skips.append(passed)
            passed += states[state][1]
        first.append(len(labels))
    starts, ids = [0], []
    for _, word_ids in words:
        ids += word_ids
        starts.append(len(ids))
    finals = bytes(final for final, _, _ in states)
    tables = [first, targets, skips, starts, ids]
    head = struct.pack("<8i", root, len(labels), len(finals), *map(len, tables))
    return head + b"".join(struct.pack(f"<{len(t)}i", *t) for t in tables) + bytes(labels) + finals


class Lexicon:
    """A compiled lexicon, read in place from a buffer such as a memory map."""

    def __init__(self, buffer):
        self.buffer = buffer
        self.root, n_labels, n_states, *sizes = struct.unpack_from("<8i", buffer)
        view, at, tables = memoryview(buffer), 32, []
        for size in sizes:
            tables.append(view[at:at + 4 * size].cast("i"))
            at += 4 * size
        self.first, self.targets, self.skips, self.starts, self.ids = tables
        self.labels, self.finals = at, view[at + n_labels:at + n_labels + n_states]
        # Arcs are in order of state and byte, so one number for both finds an arc.
        states = np.repeat(np.arange(n_states), np.diff(np.asarray(self.first)))
        arcs = states << 8 | np.frombuffer(view[at:at + n_labels], np.uint8)
        self.arcs = np.append(arcs, np.iinfo(np.int64).max)

    def get(self, word: bytes) -> list[int] | None:
        state, place, first, labels, find = self.root, 0, self.first, self.labels, self.buffer.find
        for at in range(len(word)):
            arc = find(word[at:at + 1], labels + first[state], labels + first[state + 1]) - labels
            if arc < 0:
                return None
            place += self.skips[arc]
            state = self.targets[arc]
        return self.ids[self.starts[place]:self.starts[place + 1]].tolist() if self.finals[state] else None


    def get_all(self, words: list[bytes]) -> list[bytes | None]:
        """What ``get`` finds for each word (none empty), packed. All words take their next step
        through the automaton together."""
        found: list = [None] * len(words)
        targets, skips, starts, finals = map(np.asarray, (self.targets, self.skips, self.starts, self.finals))
        content = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        at, numbers = np.append(0, ends[:-1]), np.arange(len(words))  # of the words still on a path
        state, place = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        while len(numbers):
            step = state << 8 | content[at]
            arc = np.searchsorted(self.arcs, step)
            on = self.arcs[arc] == step
            arc, at, numbers, ends, place = arc[on], at[on] + 1, numbers[on], ends[on], place[on]
            state, place = targets[arc].astype(np.int64), place + skips[arc]
            over = at == ends
            whole = over & (finals[state] != 0)
            for number, start, end in zip(numbers[whole].tolist(), starts[place[whole]].tolist(), starts[place[whole] + 1].tolist()):
                found[number] = self.ids[start:end].tobytes()
            at, numbers, ends, state, place = (x[~over] for x in (at, numbers, ends, state, place))
        return found


class Tokenizer:
    """Encodes and decodes whole texts in one worker."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        # Packed ids by passage between two breaks: those met lately, and those met before them.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.special = stdlib_re.compile("(" + "|".join(map(stdlib_re.escape, special)) + ")") if special else None

    def _learn(self, passages: list[str]) -> None:
        """Take the token ids of new passages from the lexicon, or else merge them."""
        words = [WORDS.findall(passage) for passage in passages]
        content = {word: word.encode() for word in set(chain.from_iterable(words))}
        ids = dict(zip(content, self.lexicon.get_all([*content.values()])))
        others = {word: content[word] for word, known in ids.items() if known is None}
        short = {word: letters for word, letters in others.items() if len(letters) <= MERGED_TOGETHER}
        if short:
            ids.update(zip(short, self.vocabulary.merge_all([*short.values()])))
        ids.update((word, pack(self.vocabulary.merge(others[word]))) for word in others.keys() - short.keys())
        self.known.update(zip(passages, [b"".join(map(ids.__getitem__, found)) for found in words]))

    def encode_all(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        # Every second part of a text is a special token.
        parts = [self.special.split(text) if self.special else [text] for text in texts]
        plain = [[BREAKS.split(part) for part in found[::2]] for found in parts]
        new = set(chain.from_iterable(chain.from_iterable(plain))).difference(self.known)
        again = new.intersection(self.older)
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        self._learn([*new.difference(again)])
        encoded = []
        for found, passages in zip(parts, plain):
            ids = [b"".join(map(self.known.__getitem__, passages[0]))]
            for name, following in zip(found[1::2], passages[1:]):
                ids += [pack([self.vocabulary.special[name]]), *map(self.known.__getitem__, following)]
            encoded.append(np.frombuffer(b"".join(ids), np.int32))
        if len(self.known) > REMEMBERED // 2:
            self.known, self.older = {}, self.known
        return encoded

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.vocabulary.token_bytes.__getitem__, ids)).decode(errors="replace")


def frequent_words(docs: DataFrame, text: str = "text", limit: int = FREQUENT_WORDS) -> list[str]:
    """The words of the most frequent pieces between white space over all texts: all
    pieces down to the lowest count that leaves no more than ``limit`` of them. Counts
    within a sixteenth of a doubling are taken or left together. Each task counts its
    own texts first, so a very common piece is shuffled once a task."""
    def count(batches):
        import pyarrow as pa

        for batch in pieces(batches, 4 * PIECE_BYTES):
            counts: Counter = Counter()
            for content in batch.column(0).to_pylist():
                counts.update((content or "").split())
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
    step = F.floor(F.log2("n") * 16).alias("step")
    totals = cut_lineage(counted.where(F.octet_length("word") <= LONGEST_FREQUENT).groupBy("word")
                         .agg(F.sum("n").alias("n")).select("word", step), "word_counts")
    # At most a thousand steps, as a count has 63 bits.
    steps = sorted(totals.groupBy("step").count().collect(), reverse=True)
    taken = [row.step for row, n in zip(steps, accumulate(row["count"] for row in steps)) if n <= limit]
    top = totals.where(F.col("step") >= taken[-1]).select("word").collect() if taken else []
    return sorted({word for row in top for word in WORDS.findall(f" {row.word}")})


def share_file(spark: SparkSession, content: bytes, name: str) -> str:
    """Write ``content`` under the shared work folder and have executors fetch it;
    returns the name to look it up by."""
    folder = new_run_dir(spark, "files")
    name = f"{folder.rsplit('/', 1)[1]}-{name}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = file_system.create(path)
    stream.write(content)
    stream.close()
    spark.sparkContext.addFile(file_system.makeQualified(path).toString())
    return name


def tokenize(docs: DataFrame, tokenizer_file: str, derive: Callable[[Tokenizer, list[str]], Sequence[Sequence]],
             fields: str, text: str = "text", keep: list[str] | None = None,
             words: list[str] | None = None) -> DataFrame:
    """``docs`` with the columns ``fields``, which ``derive`` makes from a tokenizer
    and a list of texts (null texts come as empty ones). ``words`` are the words
    to compile into the lexicon (default: the most frequent of ``docs``). The
    tokenizer file is read by the driver alone."""
    spark = docs.sparkSession
    vocabulary = Vocabulary(tokenizer_file)
    frequent = frequent_words(docs, text) if words is None else sorted(set(words))
    name = share_file(spark, compile_lexicon([(w.encode(), vocabulary.merge(w.encode())) for w in frequent if w]),
                      "lexicon")

    def make():
        with open(SparkFiles.get(name), "rb") as file:
            mapped = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        tokenizer = Tokenizer(vocabulary, Lexicon(mapped))
        return lambda texts: derive(tokenizer, [t or "" for t in texts])

    return map_texts(docs, make, fields, text, keep)


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text: what the tokenizer
    file defines, without adding special tokens; one that stands in the text
    becomes its own id. Null and empty texts have no ids."""
    return tokenize(docs, tokenizer_file, lambda t, texts: [t.encode_all(texts)], "ids array<int>", text, keep)


def decode(rows: DataFrame, tokenizer_file: str, ids: str = "ids") -> DataFrame:
    """``rows`` with ``decoded``, the text of the token ids (null ids: null).
    Bytes that aren't valid UTF-8 become the replacement character."""
    vocabulary, empty = Vocabulary(tokenizer_file), compile_lexicon([])

    @F.pandas_udf("string")
    def text_of(column):
        tokenizer = Tokenizer(vocabulary, Lexicon(empty))
        return column.map(lambda x: None if x is None else tokenizer.decode(x))

    return rows.withColumn("decoded", text_of(ids))
