"""Word and character jobs over ``text_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import symbols, words
from landfall.sources.landing import read_table

TABLE = "text_lines"


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


# Words with the word-count job's split, in SQL.
WORDS_SQL = """
WITH words AS (
  SELECT source, unnest(string_split(rtrim(line, ' '), ' ')) AS word
  FROM text_lines WHERE line = '' OR rtrim(line, ' ') <> ''
)
"""

# Code points of every line (an empty line gives one empty symbol), in SQL.
SYMBOLS_SQL = """
WITH symbols AS (
  SELECT source, unnest(CASE WHEN line = '' THEN [''] ELSE regexp_extract_all(line, '(?s).') END) AS symbol
  FROM text_lines
)
"""


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every space-separated word, the empty word included."""
    return words.word_count(lines(spark, tables_dir))


WORD_COUNT_SQL = WORDS_SQL + "SELECT word, count(*) AS n FROM words GROUP BY word"


def word_count_drop_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count without the empty word."""
    return words.word_count(lines(spark, tables_dir), drop_empty=True)


WORD_COUNT_DROP_EMPTY_SQL = WORDS_SQL + "SELECT word, count(*) AS n FROM words WHERE word <> '' GROUP BY word"


def word_count_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per landed text file."""
    return words.word_count_by_source(lines(spark, tables_dir))


WORD_COUNT_BY_SOURCE_SQL = WORDS_SQL + "SELECT source, word, count(*) AS n FROM words GROUP BY source, word"


def word_frequency_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's share of all words and its entropy term."""
    return words.word_frequency_entropy(lines(spark, tables_dir))


WORD_FREQUENCY_ENTROPY_SQL = WORDS_SQL + """
, c AS (SELECT word, count(*) AS n FROM words GROUP BY word),
s AS (SELECT word, n, n / sum(n) OVER () AS p FROM c)
SELECT word, n, p, CASE WHEN p = 1 THEN 0.0 ELSE 0.0 - p * log2(p) END AS entropy_bits FROM s
"""


def word_distinct_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: exact word count and estimated distinct words."""
    return words.distinct_words_approx(lines(spark, tables_dir))


def word_frequent_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words holding at least 0.1% of all words, with their counts."""
    return words.frequent_words(lines(spark, tables_dir), support=0.001)


def text_character_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code-point frequencies of the prose plus a ``Total`` row."""
    return symbols.symbol_counts(lines(spark, tables_dir))


TEXT_CHARACTER_COUNTS_SQL = SYMBOLS_SQL + """
SELECT symbol, count(*) AS n FROM symbols GROUP BY symbol
UNION ALL SELECT 'Total', count(*) FROM symbols
"""


def text_symbol_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share and entropy term of each code point of the prose."""
    return symbols.entropy_from_counts(symbols.symbol_counts(lines(spark, tables_dir), with_grand_total=False))


TEXT_SYMBOL_ENTROPY_SQL = SYMBOLS_SQL + """
, c AS (SELECT symbol, count(*) AS n FROM symbols GROUP BY symbol),
s AS (SELECT symbol, n, n / sum(n) OVER () AS p FROM c)
SELECT symbol, n, p, CASE WHEN p = 1 THEN 0.0 ELSE 0.0 - p * log2(p) END AS entropy_bits FROM s
"""


def text_keywords_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that best characterise each text file against all the others."""
    return words.keywords_by_source(lines(spark, tables_dir))


TEXT_KEYWORDS_BY_SOURCE_SQL = WORDS_SQL + """
, c AS (SELECT source, word, count(*) AS n FROM words WHERE word <> '' GROUP BY source, word),
s AS (
  SELECT source, word, n, count(*) OVER (PARTITION BY word) AS n_sources,
         n * ln((SELECT count(DISTINCT source) FROM c) / count(*) OVER (PARTITION BY word)) AS score
  FROM c
), r AS (
  SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY round(score, 6) DESC, word) AS INTEGER) AS rank,
         word, n, n_sources, score
  FROM s
)
SELECT * FROM r WHERE rank <= 10
"""
