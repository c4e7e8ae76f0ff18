"""Strict, position-based field access for delimited lines.

Every expression here fails the Spark job with a readable message when the
input breaks the record layout, whatever the session's ANSI setting, so a bad
landed file can never turn silently into nulls. Because each field is its own
expression, a job only checks the fields it actually reads.

A strict field either has a value or stops the job, so it is declared
non-nullable. Without that, the optimizer would add ``IS NOT NULL`` filters
for join and filter keys and push them below the line split, splitting every
line once more per key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Typed placeholders that make a never-null expression non-nullable for the
# optimizer; they are never returned.
_PLACEHOLDER = {"string": "", "int": 0, "bigint": 0, "double": 0.0}


def _fail(message: str, text: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(text, F.lit("<missing>"))))


def _never_null(value: Column, to: str) -> Column:
    return F.coalesce(value, F.lit(_PLACEHOLDER[to]).cast(to))


def field(fields: Column, index: int, name: str, line: Column | None = None) -> Column:
    """Field ``index`` (0-based) of a split line; fails when the line is too short."""
    shown = line if line is not None else F.array_join(fields, "|")
    value = (F.when(F.size(fields) > index, F.get(fields, index))
             .otherwise(_fail(f"record has no field {index} ({name}): ", shown)))
    return _never_null(value, "string")


def _checked(text: Column, to: str, name: str) -> Column:
    value = text.try_cast(to)
    return F.when(value.isNull(), _fail(f"cannot parse {name} as {to}: ", text)).otherwise(value)


def strict_number(text: Column, to: str, name: str) -> Column:
    """Parse text as ``to`` (``int``, ``bigint`` or ``double``); fail if it does not parse."""
    return _never_null(_checked(text, to, name), to)


def if_number(text: Column, to: str, name: str, value: Column) -> Column:
    """``value``, a double, for records whose ``text`` parses as ``to``; fails for
    others, also where a job doesn't read that number itself."""
    bad = text.try_cast(to).isNull()
    return _never_null(F.when(bad, _fail(f"cannot parse {name} as {to}: ", text)).otherwise(value), "double")


def nullable_number(text: Column, to: str, name: str) -> Column:
    """Like :func:`strict_number`, but the empty string is a null value."""
    return F.when(text == "", F.lit(None).cast(to)).otherwise(_checked(text, to, name))
