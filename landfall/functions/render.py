"""Rendering of values as the text lines of key/value output files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_double(value: Column | str) -> Column:
    """A double as Java writes it: shortest round-trip digits, at least one
    digit after the point, and ``d.dddE<n>`` below 0.001 or from 10^7 on
    (``14.0``, ``-3.0``, ``1.0E7``). Spark's string cast follows that form."""
    value = F.col(value) if isinstance(value, str) else value
    return value.cast("double").cast("string")


def key_value_line(key: Column, value: Column) -> Column:
    """``key<TAB>value``, the line format of the classic MapReduce text output. A
    null value, such as the maximum of a group that has only NaN, is written as ``null``."""
    return F.concat(key.cast("string"), F.lit("\t"), F.coalesce(value.cast("string"), F.lit("null")))
