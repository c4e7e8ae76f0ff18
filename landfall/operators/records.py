"""Per-record statistics over FASTA files (records from ``sources.fasta``).

Every function takes landing lines ``(source, line_no, line)``, tags them with
their record by :func:`landfall.sources.fasta.assign_records` and aggregates
by ``(source, header_line_no)``. A record's description line is grouped with
its own sequence lines, so records without sequence lines still appear and no
join back to the description lines is needed. All aggregations over lines or
symbols are partial hash aggregations, so one very long record is summed in
many tasks before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.stats import entropy_term
from landfall.functions.tokens import code_points
from landfall.operators.joins import join_small_side
from landfall.sources.fasta import (
    DEFAULT_BUCKET_LINES, accession, assign_records, description, is_description,
)

RECORD_KEY = ["source", "header_line_no"]


def _head() -> Column:
    return F.when(F.col("is_header"), F.col("line"))


def _in_records(lines: DataFrame, bucket_lines: int) -> DataFrame:
    return (assign_records(lines.select("source", "line_no", "line"), bucket_lines)
            .where(F.col("header_line_no").isNotNull()))


def record_lengths(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Per record: accession, description, number of sequence lines, their
    length in code points (spaces count) and lower-case letters among them.

    The description line is a grouping key of the first aggregation (null for
    sequence lines), so that aggregation only sums numbers and stays a hash
    aggregation; the second one sees at most two rows per record.
    """
    seq = ~F.col("is_header")
    lower = F.length("line") - F.length(F.regexp_replace("line", r"\p{Ll}", ""))

    def seq_sum(value):
        return F.coalesce(F.sum(F.when(seq, value)), F.lit(0)).cast("bigint")

    per_line_kind = (_in_records(lines, bucket_lines)
                     .groupBy(*RECORD_KEY, _head().alias("_head"))
                     .agg(F.count_if(seq).alias("n_lines"),
                          seq_sum(F.length("line")).alias("length"),
                          seq_sum(lower).alias("n_masked")))
    return (per_line_kind.groupBy(*RECORD_KEY)
            .agg(F.max("_head").alias("_head"),
                 F.sum("n_lines").cast("bigint").alias("n_lines"),
                 F.sum("length").cast("bigint").alias("length"),
                 F.sum("n_masked").cast("bigint").alias("n_masked"))
            .select(*RECORD_KEY, accession("_head").alias("accession"),
                    description("_head").alias("description"),
                    "n_lines", "length", "n_masked"))


def whole_records(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Every record with its landing time, accession, description and whole sequence: its
    lines joined in order with nothing between them, text kept exactly. A record without
    sequence lines has the empty sequence.

    Each sequence becomes one value, so the longest one has to fit into a task's memory.
    """
    numbered = F.when(~F.col("is_header"), F.struct("line_no", "line"))
    in_order = F.array_sort(F.collect_list(numbered))
    return (assign_records(lines.select("source", "line_no", "received_at", "line"), bucket_lines)
            .where(F.col("header_line_no").isNotNull())
            .groupBy(*RECORD_KEY)
            .agg(F.max("received_at").alias("received_at"), F.max(_head()).alias("_head"),
                 F.array_join(F.transform(in_order, lambda part: part["line"]), "").alias("sequence"))
            .select(*RECORD_KEY, "received_at", accession("_head").alias("accession"),
                    description("_head").alias("description"), "sequence"))


def lines_before_records(lines: DataFrame) -> DataFrame:
    """The lines of each file that stand before its first description line."""
    first = lines.where(is_description()).groupBy("source").agg(F.min("line_no").alias("_first"))
    return (join_small_side(lines, first, "source", "left", name="first_records")
            .where(F.col("_first").isNull() | (F.col("line_no") < F.col("_first")))
            .select(lines.columns))


def gc_content_per_record(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Per record: accession, the letters A, C, G and T (either case) in its
    sequence lines, how many of them are G or C, and that share
    (``gc_content``, null for a record without any of the four letters).

    Letters are counted per line by what a regular-expression removal takes
    away, so no line is split into characters; the two aggregations have the
    same shape as :func:`record_lengths`.
    """
    seq = ~F.col("is_header")

    def letters(pattern: str) -> Column:
        return F.length("line") - F.length(F.regexp_replace("line", pattern, ""))

    def seq_sum(value):
        return F.coalesce(F.sum(F.when(seq, value)), F.lit(0)).cast("bigint")

    per_line_kind = (_in_records(lines, bucket_lines)
                     .groupBy(*RECORD_KEY, _head().alias("_head"))
                     .agg(seq_sum(letters("[ACGTacgt]")).alias("n_acgt"),
                          seq_sum(letters("[CGcg]")).alias("n_gc")))
    return (per_line_kind.groupBy(*RECORD_KEY)
            .agg(F.max("_head").alias("_head"),
                 F.sum("n_acgt").cast("bigint").alias("n_acgt"),
                 F.sum("n_gc").cast("bigint").alias("n_gc"))
            .select(*RECORD_KEY, accession("_head").alias("accession"), "n_acgt", "n_gc",
                    F.when(F.col("n_acgt") > 0, F.col("n_gc") / F.col("n_acgt")).alias("gc_content")))


def _record_symbol_counts(lines: DataFrame, bucket_lines: int) -> DataFrame:
    """(record, symbol, _head, n). Each description line adds one row with a
    null symbol, n = 0 and the line as ``_head``, so records without sequence
    lines are kept; ``_head`` is a grouping key, keeping this a hash aggregation."""
    symbols = (F.when(F.col("is_header"), F.array(F.lit(None).cast("string")))
               .otherwise(code_points("line")))
    return (_in_records(lines, bucket_lines)
            .select(*RECORD_KEY, _head().alias("_head"), F.explode(symbols).alias("symbol"))
            .groupBy(*RECORD_KEY, "symbol", "_head")
            .agg(F.count("symbol").alias("n")))


def symbol_counts_per_record(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Occurrences of each code point in the sequence lines of each record."""
    return (_record_symbol_counts(lines, bucket_lines)
            .where(F.col("symbol").isNotNull())
            .select(*RECORD_KEY, "symbol", "n"))


def entropy_per_record(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Shannon entropy in bits of each record's symbols (null without symbols).

    The record total is a window over the record's distinct symbols only.
    """
    total = F.sum("n").over(Window.partitionBy(*RECORD_KEY))
    term = F.when(F.col("symbol").isNotNull(), entropy_term(F.col("n") / total))
    return (_record_symbol_counts(lines, bucket_lines)
            .withColumn("_term", term)
            .groupBy(*RECORD_KEY)
            .agg(F.max("_head").alias("_head"),
                 F.sum("n").cast("bigint").alias("n_symbols"),
                 F.sum("_term").alias("_h"))
            .select(*RECORD_KEY, accession("_head").alias("accession"), "n_symbols",
                    F.when(F.col("n_symbols") > 0, F.col("_h")).alias("entropy_bits")))


def assembly_stats(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Per file with at least one record: how many records it has, their total,
    smallest, largest and mean length in code points, N50 and L50.

    N50 is the greatest length such that the records at least that long hold at
    least half of all characters; L50 is the smallest number of records that hold
    half together. Both are null for a file without sequence characters.

    Records are first counted by length. The running sums over descending
    lengths then see one row for each distinct length of a file, however many
    records share it, and use whole numbers only.
    """
    lengths = (_in_records(lines, bucket_lines)
               .groupBy(*RECORD_KEY)
               .agg(F.sum(F.when(F.col("is_header"), 0).otherwise(F.length("line"))).alias("length")))
    by_length = lengths.groupBy("source", "length").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("source")
    longer = whole.orderBy(F.col("length").desc()).rowsBetween(Window.unboundedPreceding, -1)
    chars = F.col("_n") * F.col("length")
    # Twice the characters that records longer than this one leave to half of the total.
    missing = F.col("_total") - 2 * F.col("_before")
    is_n50 = (missing > 0) & (missing <= 2 * chars)
    # Records of this length needed to fill the gap, rounded up.
    needed = F.expr("(_total - 2 * _before + 2 * length - 1) div (2 * length)")
    return (by_length
            .withColumn("_total", F.sum(chars).over(whole))
            .withColumn("_before", F.coalesce(F.sum(chars).over(longer), F.lit(0)))
            .withColumn("_n_before", F.coalesce(F.sum("_n").over(longer), F.lit(0)))
            .groupBy("source")
            .agg(F.sum("_n").alias("n_records"),
                 F.sum(chars).alias("total_length"),
                 F.min("length").alias("min_length"),
                 F.max("length").alias("max_length"),
                 (F.sum(chars) / F.sum("_n")).alias("mean_length"),
                 F.max(F.when(is_n50, F.col("length"))).alias("n50"),
                 F.max(F.when(is_n50, F.col("_n_before") + needed)).alias("l50")))


# Longest piece of a line that is cut into substrings at once. Finding a position in
# a string takes time in proportion to it, so a chromosome on one line is cut up first.
PIECE_CHARS = 256


def kmer_counts(lines: DataFrame, k: int = 3, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Occurrences of every run of ``k`` adjacent characters in the sequences of all
    records, overlapping ones included. Line breaks inside a record don't matter,
    and no occurrence spans two records. Case and spaces count as they are.

    Each line is read together with the ``k - 1`` characters before it, so every
    occurrence ends in exactly one line and no sequence is ever put together. Those
    characters come from as many earlier lines as it takes; a description line ends
    the search. As in :func:`landfall.sources.fasta.assign_records`, they are found
    inside buckets of ``bucket_lines`` lines and carried from bucket to bucket.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    first = (lines.where(is_description()).groupBy("source").agg(F.min("line_no").alias("_first")))
    head = is_description()
    pieces = (F.when(head | (F.length("line") <= PIECE_CHARS), F.array("line"))
              .otherwise(F.regexp_extract_all("line", F.lit("(?s).{1,%d}" % PIECE_CHARS), F.lit(0))))
    # A line feed can't occur in a line, so it marks where a record begins.
    parts = (join_small_side(lines.where(F.col("line") != "").select("source", "line_no", "line"), first,
                             "source", name="first_records")
             .where(F.col("line_no") >= F.col("_first"))
             .select("source", "line_no", F.floor((F.col("line_no") - 1) / F.lit(bucket_lines)).alias("_bucket"),
                     head.alias("_head"), F.posexplode(pieces).alias("_piece", "_text"))
             .withColumn("_end", F.when(F.col("_head"), F.lit("\n")).otherwise(F.right("_text", F.lit(k - 1)))))
    # Every part has a character at least, so k - 1 parts are always enough.
    reach = max(k - 1, 1)
    order = Window.partitionBy("source", "_bucket").orderBy("line_no", "_piece")
    before = F.array_join(F.collect_list("_end").over(order.rowsBetween(-reach, -1)), "")
    parts = parts.withColumn("_before", before).withColumn("_last", F.lead("line_no").over(order).isNull())
    ends = (parts.where("_last")
            .select("source", "_bucket", F.right(F.concat("_before", "_end"), F.lit(k - 1)).alias("_end")))
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(-reach, -1)
    carried = ends.select("source", "_bucket", F.array_join(F.collect_list("_end").over(earlier), "").alias("_carried"))
    context = F.right(F.substring_index(F.concat("_carried", "_before"), "\n", -1), F.lit(k - 1))
    kmers = F.expr(f"transform(sequence(1, length(_all) - {k - 1}), i -> substring(_all, i, {k}))")
    return (parts.where(~F.col("_head"))
            .join(carried, ["source", "_bucket"])
            .select(F.concat(context, F.col("_text")).alias("_all"))
            .where(F.length("_all") >= k)
            .select(F.explode(kmers).alias("kmer"))
            .groupBy("kmer").agg(F.count(F.lit(1)).alias("n")))
