"""Commodity-trade records from landed ``;``-separated lines.

Layout by position: 0 country_or_area, 1 year, 2 comm_code, 3 commodity,
4 flow, 5 trade_usd, 6 weight_kg, 7 quantity_name, 8 quantity, 9 category,
10 and beyond a free-text footnote. Quotes are ordinary characters. Every
line that starts with the header text is dropped, wherever it occurs, since
exports joined together repeat their header in the middle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.parse import field, nullable_number, strict_number

# The first header field; any line starting with it is a header line.
TRADE_HEADER = "country_or_area"

# Number of fields of a complete record, and the split limit that keeps the
# footnote (which may itself contain ';') in one piece after them.
TRADE_FIELDS = 10
_SPLIT_LIMIT = TRADE_FIELDS + 1



def is_trade_header(line: Column | str = "line") -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return line.startswith(TRADE_HEADER)


def _fields(line: Column) -> Column:
    return F.split(line, ";", _SPLIT_LIMIT)


def _parse_error(f: Column) -> Column:
    """Why the split line ``f`` is no complete record; null when it is one."""
    def bad(i, to, nullable):
        raw = F.get(f, i)
        broken = raw.try_cast(to).isNull()
        return (raw != "") & broken if nullable else broken

    return (F.when(F.size(f) < TRADE_FIELDS, F.lit("too few fields"))
            .when(bad(1, "int", False), F.lit("year is not an integer"))
            .when(bad(5, "double", False), F.lit("trade_usd is not a number"))
            .when(bad(6, "double", True), F.lit("weight_kg is not a number"))
            .when(bad(8, "double", True), F.lit("quantity is not a number")))


def trade_records(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "source", "received_at")) -> DataFrame:
    """Typed trade records; a record that lacks a field, or whose numeric field
    does not parse, fails the job when that field is used.

    Columns: the landing columns in ``keep`` that ``lines`` has, then
    country_or_area, year (int, ``02008`` is 2008), comm_code, commodity, flow,
    trade_usd (double), weight_kg and quantity (double, empty is null),
    quantity_name, category. Text is kept exactly: no trimming or case change.
    """
    line = F.col("line")
    f = F.col("_f")
    cols = [F.col(c) for c in keep if c in lines.columns]
    cols += [field(f, 0, "country_or_area", line).alias("country_or_area"),
             strict_number(field(f, 1, "year", line), "int", "year").alias("year"),
             field(f, 2, "comm_code", line).alias("comm_code"),
             field(f, 3, "commodity", line).alias("commodity"),
             field(f, 4, "flow", line).alias("flow"),
             strict_number(field(f, 5, "trade_usd", line), "double", "trade_usd").alias("trade_usd"),
             nullable_number(field(f, 6, "weight_kg", line), "double", "weight_kg").alias("weight_kg"),
             field(f, 7, "quantity_name", line).alias("quantity_name"),
             nullable_number(field(f, 8, "quantity", line), "double", "quantity").alias("quantity"),
             field(f, 9, "category", line).alias("category")]
    return (lines.where(~is_trade_header(line))
            .withColumn("_f", _fields(line))
            .select(*cols))


def parse_trade_lines(lines: DataFrame) -> DataFrame:
    """Parse every non-header line without failing.

    Returns the landing columns, the typed fields, ``footnote`` (text after the
    tenth ``;``, null when absent or empty) and ``error``: null for a line that
    parses, else the reason it does not (too few fields, or a year, trade_usd,
    weight_kg or quantity that is not a number). A line parses when it has at
    least 10 fields, an integer year, a numeric trade_usd and a weight_kg and
    quantity that are each empty or numeric.
    """
    f = F.col("_f")

    def text(i):
        return F.get(f, i)

    def number(i, to, nullable):
        raw = text(i)
        parsed = raw.try_cast(to)
        return F.when(raw == "", F.lit(None).cast(to)).otherwise(parsed) if nullable else parsed

    footnote = F.get(f, TRADE_FIELDS)
    typed = [text(0).alias("country_or_area"),
             number(1, "int", False).alias("year"),
             text(2).alias("comm_code"), text(3).alias("commodity"), text(4).alias("flow"),
             number(5, "double", False).alias("trade_usd"),
             number(6, "double", True).alias("weight_kg"),
             text(7).alias("quantity_name"),
             number(8, "double", True).alias("quantity"),
             text(9).alias("category"),
             F.when(footnote != "", footnote).alias("footnote")]
    return (lines.where(~is_trade_header("line"))
            .withColumn("_f", _fields(F.col("line")))
            .select("line_id", "source", "line_no", "received_at", "line", *typed,
                    _parse_error(f).alias("error")))
