"""Word statistics over text lines, with the word-count job's tokenising.

Words come from :func:`landfall.functions.tokens.words`; counting is a plain
``groupBy`` so very common words are pre-summed in every scan task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.stats import distinct_estimate, entropy_term
from landfall.functions.tokens import drop_empty as _drop_empty
from landfall.functions.tokens import words as _words
from landfall.operators.joins import join_small_side
from landfall.session import cut_lineage


def _rows():
    return F.count(F.lit(1))


def explode_words(lines: DataFrame, drop_empty: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence, with the columns in ``keep``."""
    tokens = _words("line")
    if drop_empty:
        tokens = _drop_empty(tokens)
    return lines.select(*keep, F.explode(tokens).alias("word"))


def word_count(lines: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Occurrences per distinct word (exact text); with ``drop_empty`` the empty
    words that double or leading spaces and empty lines produce are left out."""
    return explode_words(lines, drop_empty).groupBy("word").agg(_rows().alias("n"))


def word_count_by_source(lines: DataFrame) -> DataFrame:
    """Occurrences per (source, word), the empty word included."""
    return explode_words(lines, keep=("source",)).groupBy("source", "word").agg(_rows().alias("n"))


def shares(counts: DataFrame, key: str) -> DataFrame:
    """Add ``p = n / total`` and the entropy term to a table of counts.

    The total is a scalar subquery over the counts: Spark computes it once and
    inlines it, so neither a single-partition window nor a join is needed.
    """
    total = counts.select(F.sum("n")).scalar()
    p = F.col("n") / total
    return counts.select(key, "n", p.alias("p"), entropy_term(p).alias("entropy_bits"))


def word_frequency_entropy(lines: DataFrame) -> DataFrame:
    """Each word's share of all words and its entropy term."""
    return shares(word_count(lines), "word")


def distinct_words_approx(lines: DataFrame, lg_size: int = 14) -> DataFrame:
    """Per source: exact word count and an estimate of distinct words from a
    HyperLogLog sketch of ``2^lg_size`` cells (14: within 5% for any file, few words included)."""
    return (explode_words(lines, keep=("source",)).groupBy("source")
            .agg(_rows().alias("n_words"), distinct_estimate("word", lg_size).alias("n_distinct")))


def frequent_words(lines: DataFrame, support: float = 0.001) -> DataFrame:
    """Every word whose count is at least ``support`` of all words, with its count.

    The counts are exact, which meets any frequent-items error bound
    (``n - e*N <= n_est <= n``) with e = 0; the cut-off is a scalar subquery.
    """
    counts = word_count(lines)
    total = counts.select(F.sum("n")).scalar()
    return (counts.where(F.col("n") >= F.lit(support) * total)
            .select("word", F.col("n").alias("n_est")))


def keywords_by_source(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each file that tell it best from the others.

    A word scores its occurrences in the file times ``ln(files / files that hold
    it)``, so a word of every file scores 0. Scores are compared to 6 decimals, ties
    go to the word that comes first in code point order. Empty words don't count.

    The words are counted once per file and kept. How many files hold a word is one
    row for each word, joined back as a measured small side or by a shuffle; a very
    common word is at most one row for each file there.
    """
    counts = cut_lineage(explode_words(lines, drop_empty=True, keep=("source",))
                         .groupBy("source", "word").agg(_rows().alias("n")), "words_by_source")
    spread = counts.groupBy("word").agg(_rows().alias("n_sources"))
    n_files = counts.select(F.count_distinct("source")).scalar()
    best = Window.partitionBy("source").orderBy(F.round("score", 6).desc(), F.col("word"))
    return (join_small_side(counts, spread, "word", name="word_spread")
            .withColumn("score", F.col("n") * F.ln(n_files / F.col("n_sources")))
            .withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k)
            .select("source", "rank", "word", "n", "n_sources", "score"))
