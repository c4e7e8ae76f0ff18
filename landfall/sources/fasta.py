"""FASTA files landed line by line.

A record is a description line starting with ``>`` followed by its sequence
lines, in ``line_no`` order within one ``source``, up to the next ``>`` line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lines per ordering bucket when assigning lines to records. A window sorts
# at most one bucket of one file at a time, so a huge file never lands whole
# in one task.
DEFAULT_BUCKET_LINES = 1 << 17


def is_description(line: Column | str = "line") -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return line.startswith(">")


def sequence_lines(lines: DataFrame) -> DataFrame:
    """Keep the sequence lines of all records, dropping description lines.

    Empty lines and lines with trailing spaces are kept unchanged.
    """
    return lines.where(~is_description("line"))


def accession(line: Column | str = "line") -> Column:
    """Text after ``>`` up to the first space (may be empty)."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract(line, r"^>([^ ]*)", 1)


def description(line: str = "line") -> Column:
    """Text after the first space of a description line, or null without one."""
    after_space = F.expr(f"substr(`{line}`, instr(`{line}`, ' ') + 1)")
    return F.when(F.instr(F.col(line), " ") > 0, after_space)


def assign_records(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Tag every line with ``header_line_no``, the ``line_no`` of the description
    line of the record it belongs to (a description line gets its own number),
    and ``is_header``. Lines before a file's first description line get null.

    This is a prefix maximum over each file in line order, computed in two
    levels so that no task ever holds more than one bucket of one file: a
    running maximum inside each bucket of ``bucket_lines`` lines, then a
    running maximum over the (much smaller) per-bucket maxima carries the last
    description line into buckets that start mid-record.
    """
    header_no = F.when(is_description("line"), F.col("line_no"))
    tagged = (lines
              .withColumn("is_header", is_description("line"))
              .withColumn("_bucket", F.floor((F.col("line_no") - 1) / F.lit(bucket_lines)))
              .withColumn("_hdr", header_no))
    in_bucket = (Window.partitionBy("source", "_bucket").orderBy("line_no")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tagged = tagged.withColumn("_last_in_bucket", F.max("_hdr").over(in_bucket))
    per_bucket = tagged.groupBy("source", "_bucket").agg(F.max("_hdr").alias("_bucket_last"))
    earlier = (Window.partitionBy("source").orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.select("source", "_bucket",
                              F.max("_bucket_last").over(earlier).alias("_carry"))
    return (tagged.join(carry, ["source", "_bucket"], "left")
            .withColumn("header_line_no", F.coalesce("_last_in_bucket", "_carry"))
            .drop("_bucket", "_hdr", "_last_in_bucket", "_carry"))
