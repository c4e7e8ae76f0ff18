"""Symbol-count and entropy jobs over ``fasta_lines``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import records, symbols
from landfall.operators.joins import join_small_side
from landfall.plans.store import VersionedStore
from landfall.session import new_run_dir
from landfall.sinks.keyvalue import read_key_values, write_key_values
from landfall.sources.fasta import sequence_lines
from landfall.sources.landing import read_table

TABLE = "fasta_lines"


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence_lines(lines(spark, tables_dir))


# Code points of the sequence lines (an empty line gives one empty symbol).
SYMBOLS_SQL = """
WITH symbols AS (
  SELECT source, unnest(CASE WHEN line = '' THEN [''] ELSE regexp_extract_all(line, '(?s).') END) AS symbol
  FROM fasta_lines WHERE NOT starts_with(line, '>')
)
"""


def read_fasta_sequence_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, line)`` of every line that is not a description line."""
    return sequences(spark, tables_dir).select("line_id", "line")


READ_FASTA_SEQUENCE_LINES_SQL = "SELECT line_id, line FROM fasta_lines WHERE NOT starts_with(line, '>')"


def symbol_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every symbol of the sequence lines plus ``Total``."""
    return symbols.symbol_counts(sequences(spark, tables_dir))


SYMBOL_COUNTS_SQL = SYMBOLS_SQL + """
SELECT symbol, count(*) AS n FROM symbols GROUP BY symbol
UNION ALL SELECT 'Total', count(*) FROM symbols
"""


def symbol_counts_drop_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol counts and ``Total`` without the empty symbol of blank lines."""
    return symbols.symbol_counts(sequences(spark, tables_dir), drop_empty=True)


SYMBOL_COUNTS_DROP_EMPTY_SQL = SYMBOLS_SQL + """
SELECT symbol, count(*) AS n FROM symbols WHERE symbol <> '' GROUP BY symbol
UNION ALL SELECT 'Total', count(*) FROM symbols WHERE symbol <> ''
"""


def run_fasta_entropy(spark: SparkSession, lines: DataFrame, work_dir: str,
                      output_path: str | None = None) -> DataFrame:
    """The two-stage entropy job.

    Stage one writes the symbol counts and ``Total`` as ``key<TAB>count`` text
    to a new attempt folder under ``work_dir`` (so a rerun after a stop starts
    a fresh intermediate output instead of failing on the old one); stage two
    reads that output back and computes each symbol's share and entropy term.
    With ``output_path`` the ``symbol<TAB>entropy_bits`` lines are written
    there (an existing folder is refused). Returns ``(symbol, n, p, entropy_bits)``.
    """
    intermediate = f"{work_dir.rstrip('/')}/intermediate-{uuid.uuid4().hex}"
    counts = symbols.symbol_counts(sequence_lines(lines))
    write_key_values(counts, intermediate, "symbol", "n")
    stage_two = symbols.entropy_from_counts(
        read_key_values(spark, intermediate).withColumnRenamed("key", "symbol"))
    if output_path:
        write_key_values(stage_two, output_path, "symbol", "entropy_bits")
    return stage_two


def fasta_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end entropy job over all sequence lines, its intermediate counts
    kept in a fresh folder under the shared checkpoint folder."""
    work = new_run_dir(spark, "fasta_entropy")
    return run_fasta_entropy(spark, lines(spark, tables_dir), work)


FASTA_ENTROPY_SQL = SYMBOLS_SQL + """
, c AS (SELECT symbol, count(*) AS n FROM symbols GROUP BY symbol),
s AS (SELECT symbol, n, n / sum(n) OVER () AS p FROM c)
SELECT symbol, n, p, CASE WHEN p = 1 THEN 0.0 ELSE 0.0 - p * log2(p) END AS entropy_bits FROM s
"""


def fasta_entropy_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shannon entropy in bits per symbol of all sequence lines together."""
    return symbols.entropy_total(sequences(spark, tables_dir))


FASTA_ENTROPY_TOTAL_SQL = SYMBOLS_SQL + """
, c AS (SELECT symbol, count(*) AS n FROM symbols GROUP BY symbol),
s AS (SELECT n, n / sum(n) OVER () AS p FROM c)
SELECT CAST(sum(n) AS BIGINT) AS n_symbols, count(*) AS n_distinct,
       sum(CASE WHEN p = 1 THEN 0.0 ELSE 0.0 - p * log2(p) END) AS entropy_bits FROM s
"""


def fasta_entropy_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol shares and entropy terms per FASTA file."""
    return symbols.entropy_per_source(sequences(spark, tables_dir))


FASTA_ENTROPY_PER_FILE_SQL = SYMBOLS_SQL + """
, c AS (SELECT source, symbol, count(*) AS n FROM symbols GROUP BY source, symbol),
s AS (SELECT source, symbol, n, n / sum(n) OVER (PARTITION BY source) AS p FROM c)
SELECT source, symbol, n, p, CASE WHEN p = 1 THEN 0.0 ELSE 0.0 - p * log2(p) END AS entropy_bits FROM s
"""


def key_value_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol counts written as ``key<TAB>count`` text and read back."""
    path = f"{new_run_dir(spark, 'key_value_roundtrip')}/counts"
    write_key_values(symbol_counts(spark, tables_dir), path, "symbol", "n")
    return read_key_values(spark, path).withColumnRenamed("key", "symbol")


KEY_VALUE_ROUNDTRIP_SQL = SYMBOL_COUNTS_SQL


# Records: each line tagged with the line_no of the last description line at
# or before it in its file.
RECORDS_SQL = """
WITH tagged AS (
  SELECT source, line_no, line, starts_with(line, '>') AS is_header,
         max(CASE WHEN starts_with(line, '>') THEN line_no END)
           OVER (PARTITION BY source ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS header_line_no
  FROM fasta_lines
), rec AS (SELECT * FROM tagged WHERE header_line_no IS NOT NULL)
"""


def fasta_record_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequence lines, length and soft-masked letters of each record."""
    return records.record_lengths(lines(spark, tables_dir))


FASTA_RECORD_LENGTHS_SQL = RECORDS_SQL + """
SELECT source, header_line_no,
       regexp_extract(max(CASE WHEN is_header THEN line END), '^>([^ ]*)', 1) AS accession,
       CASE WHEN instr(max(CASE WHEN is_header THEN line END), ' ') > 0
            THEN substr(max(CASE WHEN is_header THEN line END),
                        instr(max(CASE WHEN is_header THEN line END), ' ') + 1) END AS description,
       count(*) FILTER (WHERE NOT is_header) AS n_lines,
       coalesce(sum(length(line)) FILTER (WHERE NOT is_header), 0) AS length,
       coalesce(sum(length(line) - length(regexp_replace(line, '[a-z]', '', 'g')))
                FILTER (WHERE NOT is_header), 0) AS n_masked
FROM rec GROUP BY source, header_line_no
"""


def fasta_gc_content_per_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of G and C among the A, C, G and T letters of each record."""
    return records.gc_content_per_record(lines(spark, tables_dir))


FASTA_GC_CONTENT_PER_RECORD_SQL = RECORDS_SQL + """
, c AS (
  SELECT source, header_line_no,
         max(CASE WHEN is_header THEN line END) AS head,
         CAST(coalesce(sum(length(line) - length(regexp_replace(line, '[ACGTacgt]', '', 'g')))
                       FILTER (WHERE NOT is_header), 0) AS BIGINT) AS n_acgt,
         CAST(coalesce(sum(length(line) - length(regexp_replace(line, '[CGcg]', '', 'g')))
                       FILTER (WHERE NOT is_header), 0) AS BIGINT) AS n_gc
  FROM rec GROUP BY source, header_line_no
)
SELECT source, header_line_no, regexp_extract(head, '^>([^ ]*)', 1) AS accession, n_acgt, n_gc,
       CASE WHEN n_acgt > 0 THEN n_gc / n_acgt END AS gc_content
FROM c
"""


def fasta_symbol_counts_per_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol counts of each record."""
    return records.symbol_counts_per_record(lines(spark, tables_dir))


FASTA_SYMBOL_COUNTS_PER_RECORD_SQL = RECORDS_SQL + """
, s AS (
  SELECT source, header_line_no,
         unnest(CASE WHEN line = '' THEN [''] ELSE regexp_extract_all(line, '(?s).') END) AS symbol
  FROM rec WHERE NOT is_header
)
SELECT source, header_line_no, symbol, count(*) AS n FROM s GROUP BY source, header_line_no, symbol
"""


def fasta_entropy_per_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shannon entropy of the symbols of each record."""
    return records.entropy_per_record(lines(spark, tables_dir))


FASTA_ENTROPY_PER_RECORD_SQL = RECORDS_SQL + """
, s AS (
  SELECT source, header_line_no,
         unnest(CASE WHEN line = '' THEN [''] ELSE regexp_extract_all(line, '(?s).') END) AS symbol
  FROM rec WHERE NOT is_header
), c AS (SELECT source, header_line_no, symbol, count(*) AS n FROM s GROUP BY ALL),
p AS (SELECT source, header_line_no, n, n / sum(n) OVER (PARTITION BY source, header_line_no) AS p FROM c),
h AS (SELECT source, header_line_no, sum(n) AS n_symbols,
             sum(CASE WHEN p = 1 THEN 0.0 ELSE 0.0 - p * log2(p) END) AS entropy_bits FROM p GROUP BY ALL),
heads AS (SELECT source, line_no AS header_line_no, regexp_extract(line, '^>([^ ]*)', 1) AS accession
          FROM fasta_lines WHERE starts_with(line, '>'))
SELECT heads.source, heads.header_line_no, accession, CAST(coalesce(n_symbols, 0) AS BIGINT) AS n_symbols,
       entropy_bits
FROM heads LEFT JOIN h USING (source, header_line_no)
"""


def fasta_kmer_counts(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Occurrences of every substring of ``k`` characters in the records' sequences."""
    return records.kmer_counts(lines(spark, tables_dir), k)


# Whole sequences of the records, in SQL.
SEQUENCES_SQL = RECORDS_SQL + """
, sequences AS (
  SELECT source, header_line_no,
         coalesce(string_agg(line, '' ORDER BY line_no) FILTER (WHERE NOT is_header), '') AS sequence
  FROM rec GROUP BY source, header_line_no
)
"""

FASTA_KMER_COUNTS_SQL = SEQUENCES_SQL + """
, kmers AS (
  SELECT unnest(list_transform(range(1, length(sequence) - 1), lambda i: substr(sequence, i, 3))) AS kmer
  FROM sequences
)
SELECT kmer, count(*) AS n FROM kmers GROUP BY kmer
"""


def fasta_assembly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and lengths of each file's sequences, with N50 and L50."""
    return records.assembly_stats(lines(spark, tables_dir))


FASTA_ASSEMBLY_STATS_SQL = SEQUENCES_SQL + """
, lengths AS (
  SELECT source, length(sequence) AS length,
         row_number() OVER longest AS place,
         sum(length(sequence)) OVER (longest ROWS UNBOUNDED PRECEDING) AS held,
         sum(length(sequence)) OVER (PARTITION BY source) AS total
  FROM sequences WINDOW longest AS (PARTITION BY source ORDER BY length(sequence) DESC, header_line_no)
)
SELECT source, count(*) AS n_records, CAST(max(total) AS BIGINT) AS total_length, min(length) AS min_length,
       max(length) AS max_length, max(total) / count(*) AS mean_length,
       max(length) FILTER (WHERE total > 0 AND 2 * held >= total) AS n50,
       min(place) FILTER (WHERE total > 0 AND 2 * held >= total) AS l50
FROM lengths GROUP BY source
"""


RECORD_SCHEMA = ("source string, header_line_no int, received_at timestamp, accession string, description string, "
                 "sequence string")
STRAY_SCHEMA = "line_id bigint, source string, line_no int, received_at timestamp, line string"


def ingest_fasta(spark: SparkSession, lines: DataFrame, store_dir: str) -> None:
    """Add the records of the files in ``lines`` that the store doesn't hold yet, each with
    its whole sequence, and put lines that belong to no record into quarantine.

    Records, quarantine and the list of files grow in one commit, so an ingest that
    stopped leaves nothing behind and is redone as a whole.
    """
    store = VersionedStore(spark, store_dir)
    new = join_small_side(lines, store.read_added("files", "source string"), "source", "left_anti", name="fasta_files_held")
    store.commit({}, added={"records": records.whole_records(new),
                            "quarantine": records.lines_before_records(new).select("line_id", "source", "line_no", "received_at", "line"),
                            "files": new.select("source").distinct()})


def read_fasta_records(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored records."""
    return VersionedStore(spark, store_dir).read_added("records", RECORD_SCHEMA)


def read_fasta_quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored lines that belong to no record."""
    return VersionedStore(spark, store_dir).read_added("quarantine", STRAY_SCHEMA)


def fasta_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest ``fasta_lines`` into a fresh store under the shared checkpoint folder and
    return the stored records."""
    store_dir = new_run_dir(spark, "fasta_ingest")
    ingest_fasta(spark, lines(spark, tables_dir), store_dir)
    return read_fasta_records(spark, store_dir)


FASTA_INGEST_SQL = SEQUENCES_SQL + """
, heads AS (
  SELECT source, line_no AS header_line_no, received_at, line FROM fasta_lines WHERE starts_with(line, '>')
)
SELECT source, header_line_no, received_at, regexp_extract(line, '^>([^ ]*)', 1) AS accession,
       CASE WHEN instr(line, ' ') > 0 THEN substr(line, instr(line, ' ') + 1) END AS description, sequence
FROM heads JOIN sequences USING (source, header_line_no)
"""
