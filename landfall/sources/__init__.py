"""Readers: landed lines and the typed records parsed from them."""

from landfall.sources.counts import count_records
from landfall.sources.fasta import assign_records, sequence_lines
from landfall.sources.fire import fire_records
from landfall.sources.landing import (
    LANDING_SCHEMA, read_landing, read_landing_stream, read_lines, read_table,
)
from landfall.sources.trade import (
    TRADE_HEADER, is_trade_header, parse_trade_lines, trade_records,
)

__all__ = [
    "LANDING_SCHEMA", "TRADE_HEADER", "assign_records", "count_records",
    "fire_records", "is_trade_header", "parse_trade_lines", "read_landing",
    "read_landing_stream", "read_lines", "read_table", "sequence_lines",
    "trade_records",
]
