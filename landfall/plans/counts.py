"""Jobs over landed symbol-count files, ``symbol_count_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import symbols
from landfall.sources.counts import count_records
from landfall.sources.landing import read_table

TABLE = "symbol_count_lines"


def counts(spark: SparkSession, tables_dir: str, keep=("line_id", "source")) -> DataFrame:
    return count_records(read_table(spark, tables_dir, TABLE), keep=keep)


# Lines split at the last tab, in SQL.
COUNTS_SQL = """
WITH counts AS (
  SELECT line_id, source, line_no,
         regexp_extract(line, '^(.*)\t([0-9]+)$', 1) AS key,
         CAST(regexp_extract(line, '^(.*)\t([0-9]+)$', 2) AS BIGINT) AS n
  FROM symbol_count_lines
)
"""


def read_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, source, key, n)`` per count line."""
    return counts(spark, tables_dir)


READ_COUNT_LINES_SQL = COUNTS_SQL + "SELECT line_id, source, key, n FROM counts"


def symbol_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per count file: each key's share of the file's ``Total`` and its entropy term."""
    return symbols.entropy_from_count_files(counts(spark, tables_dir, keep=("source", "line_no")))


SYMBOL_ENTROPY_SQL = COUNTS_SQL + """
, totals AS (SELECT source, arg_max(n, line_no) AS total FROM counts WHERE key = 'Total' GROUP BY source),
s AS (SELECT c.source, c.key AS symbol, c.n, c.n / t.total AS p
      FROM counts c JOIN totals t USING (source) WHERE c.key <> 'Total')
SELECT source, symbol, n, p,
       CASE WHEN p = 0 OR p = 1 THEN 0.0 ELSE 0.0 - p * log2(p) END AS entropy_bits FROM s
"""


def merge_count_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All count files merged into one set of counts with a recomputed ``Total``."""
    return symbols.merge_counts(counts(spark, tables_dir))


MERGE_COUNT_FILES_SQL = COUNTS_SQL + """
SELECT key, CAST(sum(n) AS BIGINT) AS n FROM counts WHERE key <> 'Total' GROUP BY key
UNION ALL SELECT 'Total', CAST(sum(n) AS BIGINT) FROM counts WHERE key <> 'Total'
"""


def count_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per count file, whether its ``Total`` line equals the sum of the others."""
    return symbols.check_count_files(counts(spark, tables_dir))


COUNT_FILE_CHECK_SQL = COUNTS_SQL + """
, g AS (
  SELECT source, count(*) AS n_lines, count(*) FILTER (WHERE key = 'Total') AS n_total_lines,
         max(n) FILTER (WHERE key = 'Total') AS reported,
         CAST(coalesce(sum(n) FILTER (WHERE key <> 'Total'), 0) AS BIGINT) AS total_computed
  FROM counts GROUP BY source
)
SELECT source, n_lines, n_total_lines,
       CASE WHEN n_total_lines = 1 THEN reported END AS total_reported, total_computed,
       coalesce(CASE WHEN n_total_lines = 1 THEN reported END = total_computed, false) AS ok
FROM g
"""
