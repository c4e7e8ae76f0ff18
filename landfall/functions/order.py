"""Arrival order of landed rows as one fixed-width value.

"Latest (or earliest) by received_at, ties by line_id" is the same as the
maximum (or minimum) of one DECIMAL(38,0) number:
``unix_micros(received_at) * 10^20 + (line_id + 2^63)``. The second term is
in [0, 2^64) < 10^20, so the number orders exactly like the pair, for any
timestamp of years 0001-9999 and any bigint id. Being fixed-width, it lets
Spark keep ``max``/``max_by`` in a hash aggregation with partial aggregates;
a struct-valued ordering would force a sort-based aggregation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEY = "decimal(38,0)"
_SHIFT = Decimal(10 ** 20)
_ID_OFFSET = Decimal(2 ** 63)


def _dec(value: Decimal) -> Column:
    return F.lit(value).cast(_KEY)


def arrival_order(received_at: Column | str = "received_at", line_id: Column | str = "line_id") -> Column:
    """The (received_at, line_id) pair as one orderable DECIMAL(38,0)."""
    received_at = F.col(received_at) if isinstance(received_at, str) else received_at
    line_id = F.col(line_id) if isinstance(line_id, str) else line_id
    micros = F.unix_micros(received_at).cast(_KEY)
    return (micros * _dec(_SHIFT) + (line_id.cast(_KEY) + _dec(_ID_OFFSET))).cast(_KEY)


def arrival_time(order: Column | str) -> Column:
    """``received_at`` back from an :func:`arrival_order` value."""
    order = F.col(order) if isinstance(order, str) else order
    return F.timestamp_micros(F.floor(order / _dec(_SHIFT)).cast("bigint"))


def arrival_line_id(order: Column | str) -> Column:
    """``line_id`` back from an :func:`arrival_order` value."""
    order = F.col(order) if isinstance(order, str) else order
    return (F.pmod(order, _dec(_SHIFT)) - _dec(_ID_OFFSET)).cast("bigint")


def arrival_year(received_at: Column | str = "received_at") -> Column:
    """Calendar year (UTC) of a landing time, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(received_at) / F.lit(86_400)).cast("int")
    return F.year(F.date_from_unix_date(days))
