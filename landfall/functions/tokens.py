"""Tokenisers with the semantics of the classic word-count and symbol-count jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _no_words() -> Column:
    return F.array().cast("array<string>")


def words(line: Column | str) -> Column:
    """Split a line at every single space, as Java's ``String.split(" ")`` does.

    Empty words between adjacent spaces and before a leading space are kept,
    empty words after the last non-empty one are dropped, an empty line gives
    one empty word and a line of only spaces gives none. Tabs and punctuation
    stay inside words.
    """
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(line)  # trims the space character only, not tabs
    return (F.when((trimmed == "") & (line != ""), _no_words())
            .otherwise(F.split(trimmed, " ")))


def code_points(line: Column | str) -> Column:
    """Cut a line into its Unicode code points; an empty line gives one ``""``.

    A character outside the Basic Multilingual Plane is one symbol.
    """
    line = F.col(line) if isinstance(line, str) else line
    return F.when(line == "", F.array(F.lit(""))).otherwise(F.split(line, ""))


def drop_empty(tokens: Column) -> Column:
    """Remove the empty tokens from an array of tokens."""
    return F.array_remove(tokens, "")
