"""Count the tokens of texts under a BPE piece vocabulary, without making them.

A text's tokens are what is left when the neighbours whose joined piece has the
best score are merged, the leftmost of equals first, until no neighbours make a
piece. Two properties of such merging allow a single pass over the text: the
tokens of a beginning stay the same however the text goes on, and tokens follow
each other exactly where each pair of neighbours would also stay apart alone. An
Aho-Corasick automaton finds every vocabulary piece that ends at each character.
Dynamic programming keeps the last token and the number of tokens up to there:
one of the pieces, and only one, can follow the last token before it. A character
that no piece covers counts one token for each of its UTF-8 bytes.

Where no piece runs on past a word's end, words are counted one by one and each
worker remembers the counts of words it has met. Short words are merged directly,
which is faster for them.
"""

from __future__ import annotations

import re
from itertools import pairwise

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from landfall.llm.batches import map_texts

SPACE = "▁"  # stands for a space in the vocabulary
SHORT_PART = 32  # characters
REMEMBERED = 500_000


def read_pieces(path: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a SentencePiece vocabulary file and their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class PieceCounter:
    def __init__(self, pieces: list[tuple[str, float]]):
        self.scores = dict(pieces)
        self.automaton = ahocorasick.Automaton()
        for piece, _ in pieces:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        crossing = any(SPACE in piece.lstrip(SPACE) for piece, _ in pieces)
        self.parts = re.compile(r"(?s).+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, int] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    def _merge(self, text: str) -> list[str]:
        """Tokens of a short text, merged one pair at a time."""
        tokens, score_of, none = [*text], self.scores.get, float("-inf")
        scores = [score_of(left + right, none) for left, right in pairwise(tokens)]
        while scores and (best := max(scores)) > none:
            at = scores.index(best)
            tokens[at] += tokens.pop(at + 1)
            del scores[at]
            if at < len(scores):
                scores[at] = score_of(tokens[at] + tokens[at + 1], none)
            if at:
                scores[at - 1] = score_of(tokens[at - 1] + tokens[at], none)
        return tokens

    def _follows(self, last: str, piece: str) -> bool:
        """Whether ``piece`` can be the token after ``last`` (empty: the first one)."""
        found = self.apart.get((last, piece))
        if found is None:
            if len(self.apart) >= REMEMBERED:
                self.apart.clear()
            found = self.apart[last, piece] = self._merge(last + piece) == ([last, piece] if last else [piece])
        return found

    def _size(self, token: str) -> int:
        return 1 if token in self.scores else len(token.encode())

    def _count_part(self, part: str) -> int:
        return sum(map(self._size, self._merge(part))) if len(part) <= SHORT_PART else self._count_long(part)

    def _count_long(self, part: str) -> int:
        ends: list[list[str]] = [[] for _ in range(len(part) + 1)]
        if len(self.automaton):
            for at, piece in self.automaton.iter(part):
                ends[at + 1].append(piece)
        last, tokens = [""], [0]
        for end in range(1, len(part) + 1):
            token = next((piece for piece in ends[end] if self._follows(last[end - len(piece)], piece)), part[end - 1])
            last.append(token)
            tokens.append(tokens[end - len(token)] + self._size(token))
        return tokens[-1]

    def count(self, text: str) -> int:
        if not text:
            return 0
        total, known = 0, self.known
        for part in self.parts.findall(SPACE + text.replace(" ", SPACE)):
            n = known.get(part)
            if n is None:
                n = self._count_part(part)
                if len(known) >= REMEMBERED:
                    known.clear()
                if len(part) <= 64:
                    known[part] = n
            total += n
        return total


def count_tokens(docs: DataFrame, vocabulary_file: str, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of tokens of each whole text as
    SentencePiece makes them from a BPE vocabulary file that leaves texts as they are.
    Null and empty texts have none. The vocabulary file is read by the driver alone; a
    column already named ``n_tokens`` is replaced."""
    pieces = read_pieces(vocabulary_file)

    def make():
        counter = PieceCounter(pieces)
        return lambda texts: [[counter.count(t or "") for t in texts]]

    return map_texts(docs, make, "n_tokens long", text, keep)
