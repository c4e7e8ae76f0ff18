"""Joining a large table with a small table derived from it.

A side computed by aggregation (maxima per group, totals per file, the files
already loaded) is usually small, but its size is only known once it exists.
Left to adaptive execution, both inputs of a sort-merge join are shuffled
before the join can be turned into a broadcast, so the large table would be
written to shuffle files anyway. Here the small side is written first, its
rows and bytes are measured, and it is broadcast only below both bounds;
above them the plain shuffle join is kept, where adaptive execution splits
skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.session import cut_lineage

# Largest small side that is broadcast: at most this many rows and this many
# bytes of data (strings by their UTF-8 length, other values as 8 bytes).
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 << 20


def measure(df: DataFrame) -> tuple[int, int]:
    """(rows, bytes of data) of ``df``, in one aggregation."""
    widths = [F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0))
              if isinstance(field.dataType, T.StringType) else F.lit(8) for field in df.schema.fields]
    size = F.lit(0)
    for width in widths:
        size = size + width
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(size), F.lit(0)).alias("bytes")).first()
    return row["rows"], row["bytes"]


def join_small_side(big: DataFrame, small: DataFrame, on: list[str] | str, how: str = "inner",
                    name: str = "join_side", max_rows: int = BROADCAST_MAX_ROWS,
                    max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` when it has at most
    ``max_rows`` rows and ``max_bytes`` bytes of data. ``small`` is computed
    once, written under the shared checkpoint folder and read back, so its
    size is measured before planning the join. Batch only."""
    side = cut_lineage(small, name)
    rows, size = measure(side)
    if rows <= max_rows and size <= max_bytes:
        side = F.broadcast(side)
    return big.join(side, on, how)
