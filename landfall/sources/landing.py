"""Landing tables: one row per line of a landed text file.

A landing table has the columns ``line_id`` (unique id of the line),
``source`` (path of the landed file), ``line_no`` (1-based line number in the
file), ``received_at`` (when the file landed) and ``line`` (the text, without
its terminator). Every analysis in the library starts from such a table, or
from plain text files read with :func:`read_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDING_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing table stored as Parquet (a file, a folder or a glob)."""
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the landing table ``name`` from a folder of ``<name>.parquet`` tables."""
    return read_landing(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_landing_stream(spark: SparkSession, tables_dir: str, name: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the landing table ``name`` as a stream of new Parquet files.

    The source follows the glob ``<tables_dir>/<name>*.parquet``: a table kept
    as one file, as a folder of part files, or as one file or folder per
    delivery (``<name>-0001.parquet``, ...). New files are picked up as they
    appear; ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    base = tables_dir.rstrip("/")
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base}/{name}*.parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain text files (a file, folder or glob; compressed files are
    decoded by their suffix) as ``(source, line)`` rows, one per line."""
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("source"),
                    F.col("value").alias("line")))
