"""Symbol-count files: one ``key<TAB>count`` line per key.

The count is the text after the last tab and may exceed 2^31; the key is
everything before it and may be empty or contain tabs, quotes or non-ASCII.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.parse import strict_number


def count_records(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "source")) -> DataFrame:
    """Split each line at its last tab into ``key`` and ``n`` (bigint).

    A line with no tab, or with anything but decimal digits after its last tab,
    fails the job.
    """
    line = F.col("line")
    count_text = F.substring_index(line, "\t", -1)
    valid = (F.instr(line, "\t") > 0) & count_text.rlike(r"\A[0-9]+\z")
    fail = F.raise_error(F.concat(F.lit("not a key<TAB>count line: "), line))
    checked = F.when(valid, count_text).otherwise(fail)
    # The key checks the count too, so selecting by key never hides a bad line.
    key = F.when(valid, F.expr(
        "substring(line, 1, length(line) - length(substring_index(line, '\t', -1)) - 1)"
    )).otherwise(fail)
    cols = [F.col(c) for c in keep if c in lines.columns]
    return lines.select(*cols, key.alias("key"),
                        strict_number(checked, "bigint", "count").alias("n"))
