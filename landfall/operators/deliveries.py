"""Checks and clean-up over landed trade lines, before or beside parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.order import arrival_line_id, arrival_order, arrival_time
from landfall.sources.trade import TRADE_FIELDS, is_trade_header


def _rows():
    return F.count(F.lit(1))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Collapse non-header lines that repeat byte for byte (re-sent files).

    One row per distinct text: ``copies``, the earliest ``received_at`` and the
    smallest ``line_id`` among the copies that arrived then. One hash
    aggregation over the arrival order (see ``functions.order``), so copies are
    merged in the scan tasks before the shuffle.
    """
    first = F.min(arrival_order("received_at", "line_id"))
    return (lines.where(~is_trade_header("line"))
            .groupBy("line")
            .agg(_rows().alias("copies"), first.alias("_first"))
            .select("line", "copies", arrival_time("_first").alias("received_at"),
                    arrival_line_id("_first").alias("line_id")))


def line_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, header lines, records, short records, records
    with an empty quantity or weight, year range and landing time.

    Nothing here fails on bad input: the audit is how bad input is found.
    """
    header = is_trade_header("line")
    fields = F.split(F.col("line"), ";", TRADE_FIELDS + 1)
    complete = ~header & (F.size(fields) >= TRADE_FIELDS)
    year = F.when(~header, F.get(fields, 1).try_cast("int"))
    return (lines.groupBy("source")
            .agg(F.min("received_at").alias("received_at"),
                 _rows().alias("n_lines"),
                 F.count_if(header).alias("n_headers"),
                 F.count_if(~header).alias("n_records"),
                 F.count_if(~header & (F.size(fields) < TRADE_FIELDS)).alias("n_short"),
                 F.count_if(complete & (F.get(fields, 8) == "")).alias("n_empty_quantity"),
                 F.count_if(complete & (F.get(fields, 6) == "")).alias("n_empty_weight"),
                 F.min(year).alias("min_year"),
                 F.max(year).alias("max_year")))
