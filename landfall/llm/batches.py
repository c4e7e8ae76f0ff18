"""Run a function of whole texts over a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


PIECE_BYTES = 1 << 20


def pieces(batches: Iterator[pa.RecordBatch], size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes at most, so that what is made
    from long texts never fills the memory. A row is never cut."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(size, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_texts(df: DataFrame, make: Callable[[], Callable[[list], Sequence[Sequence]]],
              fields: str, text: str = "text", keep: Sequence[str] | None = None,
              binary: bool = False) -> DataFrame:
    """``df`` with the columns of ``fields`` computed from the text column.

    ``make`` is called once in each task and returns the function that turns a
    list of texts (None for null) into one sequence per new column. ``keep``
    names the columns to carry over (default: all). A new column replaces an
    existing one of the same name. With ``binary`` the texts come as UTF-8
    bytes. No row is moved, added or dropped. Only the texts go to Python, and
    only the new columns come back.
    """
    added = T._parse_datatype_string(fields)
    new_names = {f.name.lower() for f in added}
    kept = [F.col(f"`{f.name}`") for f in df.schema
            if f.name.lower() not in new_names and (keep is None or f.name in keep)]
    arrow = list(to_arrow_schema(added))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = make()
        for texts in batches:
            parts = []
            for part in pieces(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
                values = compute(part.column(0).to_pylist())
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(v, type=f.type) for v, f in zip(values, arrow, strict=True)], fields=arrow))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(arrow))

    # Called non-deterministic so that a later filter never makes it run a second time.
    computed = F.arrow_udf(run, added).asNondeterministic()
    found = df.select(*kept, computed(F.col(text).cast("binary" if binary else "string")).alias("_found"))
    return found.select(*found.columns[:-1], *[F.col(f"_found.`{f.name}`").alias(f.name) for f in added])
