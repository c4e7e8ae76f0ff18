"""Model-training jobs over the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.learn import category_from_commodity_text
from landfall.plans.trade import records


def trade_category_from_commodity_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's category predicted from its commodity words; held-out records are marked."""
    return category_from_commodity_text(records(spark, tables_dir))
