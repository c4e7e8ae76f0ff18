"""Small numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ignore_nan(value: Column | str) -> Column:
    """NaN becomes null, so that ``max``, ``min`` and ``avg`` skip it."""
    value = F.col(value) if isinstance(value, str) else value
    return F.nanvl(value, F.lit(None).cast("double"))


def entropy_term(p: Column | str) -> Column:
    """Shannon entropy term ``-p * log2(p)`` in bits, taken as ``0.0`` for p of 0 or 1.

    Subtracting from ``0.0`` keeps ``p = 1`` at ``0.0`` rather than ``-0.0``.
    """
    p = F.col(p) if isinstance(p, str) else p
    return F.when((p == 0) | (p == 1), F.lit(0.0)).otherwise(F.lit(0.0) - p * F.log2(p))


def distinct_estimate(text: Column | str, lg_size: int) -> Column:
    """Estimated number of distinct texts, from a HyperLogLog sketch of ``2^lg_size``
    cells. Sketches leave out the empty string, so a letter is put before each text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("."), text), lg_size)).cast("double")
