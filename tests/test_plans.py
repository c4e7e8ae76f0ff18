"""Physical plans: pushdown, pruning, partial aggregation and no Python rows."""

import io
import re
from contextlib import redirect_stdout

from landfall.plans import fasta, reports, text, trade, weather


def plan_of(df):
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_trade_reports_prune_columns_and_aggregate_partially(spark, data_root):
    plan = plan_of(trade.trade_count_by_flow_year(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_count" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_scan_where_they_can(spark, data_root):
    plan = plan_of(trade.trade_count_for_country(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(line), Not(StringStartsWith(line,country_or_area))]" in plan


def test_no_single_partition_exchange_over_rows(spark, data_root):
    for df in (text.word_frequency_entropy(spark, f"{data_root}/sf0.001"),
               fasta.fasta_entropy_total(spark, f"{data_root}/sf0.001"),
               trade.trade_country_share_by_year(spark, f"{data_root}/sf0.001")):
        plan = plan_of(df)
        assert "PythonUDF" not in plan
        # Only aggregated rows meet in one task: no window gathers all rows there.
        for gathered in plan.split("SinglePartition")[1:]:
            assert "Window" not in gathered.split("Exchange")[0]


def test_word_count_explodes_then_aggregates_partially(spark, data_root):
    plan = plan_of(text.word_count(spark, f"{data_root}/sf0.001"))
    assert "(2) Generate" in plan and "partial_count" in plan
    assert plan.index("partial_count") < plan.index("Exchange\n")


def test_report_cube_is_one_scan(spark, data_root):
    records = trade.records(spark, f"{data_root}/sf0.001")
    plan = plan_of(reports.report_cube(records))
    assert len(re.findall(r"Scan parquet\s+\(\d+\)", plan)) == 1


def test_fire_maxima_read_one_column(spark, data_root):
    plan = plan_of(weather.fire_max_by_month(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<line:string>" in plan


def test_records_meet_their_maxima_without_a_shuffle(spark, data_root):
    plan = plan_of(trade.trade_max_value_record_by_unit_year(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    # The maxima are a written table, so the only exchange is the broadcast.
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_small_side_above_the_bound_is_joined_by_shuffle(spark):
    from landfall.operators.joins import join_small_side
    big = spark.range(100).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        broadcast = plan_of(join_small_side(big, small, "k", max_rows=10))
        shuffled = join_small_side(big, small, "k", max_rows=9)
        assert "BroadcastHashJoin" in broadcast
        assert "BroadcastHashJoin" not in plan_of(shuffled)
        assert sorted(r.k for r in shuffled.collect()) == list(range(10))
        by_bytes = join_small_side(big, small, "k", max_bytes=79)
        assert "BroadcastHashJoin" not in plan_of(by_bytes)
        assert "BroadcastHashJoin" in plan_of(join_small_side(big, small, "k", max_bytes=80))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_small_side_size_counts_utf8_bytes(spark):
    from landfall.operators.joins import measure
    df = spark.createDataFrame([("é", 1), (None, 2), ("abc", 3)], "s string, n bigint")
    assert measure(df) == (3, 2 + 8 + 0 + 8 + 3 + 8)
    assert measure(df.where("n > 5")) == (0, 0)
