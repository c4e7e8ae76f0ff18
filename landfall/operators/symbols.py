"""Symbol (character) counts and their Shannon entropy.

The classic two-stage entropy job counts every character of the input plus a
grand total, then turns each count into a share of that total and an entropy
term. Here the grand total is a rollup over the per-symbol counts, so the
skewed ``Total`` key of the MapReduce version never exists as rows, and the
shares are computed from the counts alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.stats import entropy_term
from landfall.functions.tokens import code_points
from landfall.functions.tokens import drop_empty as _drop_empty
from landfall.operators.joins import join_small_side
from landfall.operators.words import shares

TOTAL_KEY = "Total"

def _rows():
    return F.count(F.lit(1))


def explode_symbols(lines: DataFrame, drop_empty: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per code point of each line (an empty line gives ``""``)."""
    symbols = code_points("line")
    if drop_empty:
        symbols = _drop_empty(symbols)
    return lines.select(*keep, F.explode(symbols).alias("symbol"))


def with_total(counts: DataFrame, key: str = "symbol") -> DataFrame:
    """Counts plus one ``Total`` row holding their sum (0 without counts): a
    one-level rollup of the (small) count table."""
    # A rollup of no rows has no grand total, so a zero for it comes along.
    zero = counts.sparkSession.range(1).select(F.lit(TOTAL_KEY).alias(key), F.lit(0).cast("bigint").alias("n"))
    return (counts.select(key, "n").union(zero).rollup(key).agg(F.sum("n").alias("n"), F.grouping(key).alias("_g"))
            .where((F.col("_g") == 1) | (F.col(key) != TOTAL_KEY))
            .select(F.when(F.col("_g") == 1, F.lit(TOTAL_KEY)).otherwise(F.col(key)).alias(key),
                    F.col("n").cast("bigint").alias("n")))


def symbol_counts(lines: DataFrame, drop_empty: bool = False, with_grand_total: bool = True) -> DataFrame:
    """Occurrences per distinct symbol of ``lines`` plus a ``Total`` row.

    Case matters and spaces are symbols. With ``drop_empty`` the empty symbol
    of blank lines is left out (and so not counted in ``Total``).
    """
    counts = explode_symbols(lines, drop_empty).groupBy("symbol").agg(_rows().alias("n"))
    return with_total(counts) if with_grand_total else counts


def entropy_from_counts(counts: DataFrame) -> DataFrame:
    """Second stage: ``(symbol, n)`` rows with or without a ``Total`` row ->
    ``(symbol, n, p, entropy_bits)`` for every symbol, p = n / sum of n."""
    return shares(counts.where(F.col("symbol") != TOTAL_KEY), "symbol")


def entropy_total(lines: DataFrame) -> DataFrame:
    """One row: all symbols, distinct symbols and the Shannon entropy in bits
    per symbol of the lines taken together (all 0 without lines)."""
    terms = entropy_from_counts(symbol_counts(lines, with_grand_total=False))
    return terms.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_symbols"),
                     _rows().alias("n_distinct"),
                     F.coalesce(F.sum("entropy_bits"), F.lit(0.0)).alias("entropy_bits"))


def entropy_by(counts: DataFrame, group: list[str], symbol: str = "symbol") -> DataFrame:
    """Shares and entropy terms within each group of a ``(group..., symbol, n)``
    count table; a window partition holds the distinct symbols of one group."""
    total = F.sum("n").over(Window.partitionBy(*group))
    p = F.col("n") / total
    return counts.select(*group, symbol, "n", p.alias("p"), entropy_term(p).alias("entropy_bits"))


def entropy_per_source(lines: DataFrame) -> DataFrame:
    """Symbol shares and entropy terms for each source file separately."""
    counts = (explode_symbols(lines, keep=("source",))
              .groupBy("source", "symbol").agg(_rows().alias("n")))
    return entropy_by(counts, ["source"])


def entropy_from_count_files(counts: DataFrame) -> DataFrame:
    """Second stage over landed count files ``(source, line_no, key, n)``.

    Per file, p = n / the count of its ``Total`` line (the last one, should a
    file hold several); one row per other line, repeated keys included. Files
    without a ``Total`` line give no rows; a total of 0 gives null shares. The totals are one row per file and
    are joined back, broadcast when their measured size allows.
    """
    totals = (counts.where(F.col("key") == TOTAL_KEY)
              .groupBy("source")
              .agg(F.max_by("n", "line_no").alias("_total")))
    p = F.try_divide("n", "_total")
    return (join_small_side(counts.where(F.col("key") != TOTAL_KEY), totals, "source",
                            name="count_file_totals")
            .select("source", F.col("key").alias("symbol"), "n", p.alias("p"),
                    entropy_term(p).alias("entropy_bits")))


def merge_counts(counts: DataFrame) -> DataFrame:
    """Merge many count files: sum per key over all files (``Total`` lines are
    dropped), then a recomputed ``Total`` row."""
    summed = (counts.where(F.col("key") != TOTAL_KEY)
              .groupBy("key").agg(F.sum("n").alias("n")))
    return with_total(summed, "key")


def check_count_files(counts: DataFrame) -> DataFrame:
    """Per count file: does its single ``Total`` line equal the sum of the others?"""
    is_total = F.col("key") == TOTAL_KEY
    return (counts.groupBy("source")
            .agg(_rows().alias("n_lines"),
                 F.count_if(is_total).alias("n_total_lines"),
                 F.max(F.when(is_total, F.col("n"))).alias("_reported"),
                 F.coalesce(F.sum(F.when(~is_total, F.col("n"))), F.lit(0).cast("bigint"))
                 .alias("total_computed"))
            .select("source", "n_lines", "n_total_lines",
                    F.when(F.col("n_total_lines") == 1, F.col("_reported")).alias("total_reported"),
                    "total_computed")
            .withColumn("ok", F.coalesce(F.col("total_reported") == F.col("total_computed"),
                                         F.lit(False))))
