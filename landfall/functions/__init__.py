"""Column expressions shared by the analyses."""

from landfall.functions.parse import field, nullable_number, strict_number
from landfall.functions.render import key_value_line, render_double
from landfall.functions.stats import entropy_term, ignore_nan
from landfall.functions.tokens import code_points, drop_empty, words

__all__ = [
    "code_points", "drop_empty", "entropy_term", "field", "ignore_nan",
    "key_value_line", "nullable_number", "render_double", "strict_number",
    "words",
]
