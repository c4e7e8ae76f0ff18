"""``key<TAB>value`` text output, the format of the classic MapReduce jobs.

The writer sorts by the rendered key (Spark compares strings byte by byte, as
the Hadoop ``Text`` comparator does), so part files concatenated in name order
read in key order. An existing output folder is refused, never replaced.
The text sink is used rather than CSV, which would quote an empty key and
trim a key that is a space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.render import key_value_line
from landfall.sources.counts import count_records


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row in byte order; fails if ``path`` exists."""
    (lines.select(F.col(column).alias("value"))
     .orderBy("value")
     .write.mode("errorifexists").text(path))


def write_key_values(df: DataFrame, path: str, key: Column | str, value: Column | str) -> None:
    """Write ``key<TAB>value`` lines sorted by key; fails if ``path`` exists.

    ``key`` and ``value`` are columns or expressions; non-string values are
    rendered with Spark's string cast (doubles as ``2.0`` or ``1.0E7``).
    """
    key_text = _as_column(key).cast("string")
    (df.select(key_text.alias("_k"),
               key_value_line(key_text, _as_column(value)).alias("value"))
     .orderBy("_k")
     .select("value")
     .write.mode("errorifexists").text(path))


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """Read ``key<TAB>count`` text back as ``(key, n)``, splitting at the last tab."""
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
    return count_records(lines, keep=())
