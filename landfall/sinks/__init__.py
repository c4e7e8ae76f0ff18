"""Sinks: key<TAB>value text output and its reader."""

from landfall.sinks.keyvalue import read_key_values, write_key_values, write_lines

__all__ = ["read_key_values", "write_key_values", "write_lines"]
