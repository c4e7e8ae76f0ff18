"""Checks over the landed files of every kind."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.resends import file_resends
from landfall.sources.landing import read_table

TABLES = ("trade_lines", "fire_lines", "text_lines", "fasta_lines", "symbol_count_lines")


def landed_file_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file, and the earlier file that it only repeats, if any."""
    return file_resends(reduce(DataFrame.unionByName, [
        read_table(spark, tables_dir, name).withColumn("table_name", F.lit(name)) for name in TABLES]))


LANDED_FILE_RESENDS_SQL = "WITH lines AS (" + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, source, received_at, line FROM {name}" for name in TABLES) + """
), files AS (
  SELECT table_name, source, max(received_at) AS received_at, count(*) AS n_lines, count(DISTINCT line) AS size
  FROM lines GROUP BY ALL
), held AS (SELECT DISTINCT table_name, source, line FROM lines),
shared AS (
  SELECT a.table_name, a.source, b.source AS holder, count(*) AS n
  FROM held a JOIN held b ON a.table_name = b.table_name AND a.line = b.line AND a.source <> b.source GROUP BY ALL
), resends AS (
  SELECT f.table_name, f.source, arg_min(h.source, (h.received_at, h.source)) AS resend_of
  FROM shared s JOIN files f USING (table_name, source)
       JOIN files h ON h.table_name = s.table_name AND h.source = s.holder
  WHERE s.n = f.size AND (h.received_at, h.source) < (f.received_at, f.source) GROUP BY ALL
)
SELECT table_name, source, received_at, n_lines, resend_of FROM files LEFT JOIN resends USING (table_name, source)
"""
