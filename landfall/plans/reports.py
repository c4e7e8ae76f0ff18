"""The seven classic trade reports, run together and written as text.

Running the reports one by one would scan the landed lines seven times. Here
one scan builds a *report cube*: counts, value sums, quantity sums and value
maxima per (country, year, flow, unit, category), the finest grain any of the
seven reports needs. The cube is checkpointed to the shared checkpoint folder
and every report is a small aggregation of it. Sums of the cube equal the
sums of the records, so each report equals its single-report operator in
``landfall.operators.trade``; the tests check that.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.stats import ignore_nan
from landfall.plans.trade import RECORDS_SQL
from landfall.session import cut_lineage, new_run_dir
from landfall.sinks.keyvalue import write_key_values
from landfall.sources.landing import read_table
from landfall.sources.trade import trade_records

CUBE_KEY = ["country_or_area", "year", "flow", "quantity_name", "category"]

REPORT_NAMES = [
    "trade_count_for_country", "trade_count_by_year", "trade_quantity_by_flow",
    "trade_avg_value_by_year", "trade_avg_value_by_unit_category_year",
    "trade_max_value_by_unit_year", "trade_count_by_flow_year",
]


def report_cube(records: DataFrame) -> DataFrame:
    """One partial-aggregated pass over the records at the reports' finest grain."""
    return (records.groupBy(*CUBE_KEY)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("trade_usd").alias("usd"),
                 F.sum(F.coalesce("quantity", F.lit(0.0))).alias("quantity0"),
                 F.max(ignore_nan("trade_usd")).alias("max_usd")))


def reports_from_cube(cube: DataFrame, country: str = "Brazil", year: int = 2016,
                      flow: str = "Export") -> dict[str, tuple[DataFrame, F.Column, F.Column]]:
    """Each report as ``(rows, key text, value text)`` for the text writer."""
    n = F.sum("n").cast("bigint")
    mean = F.sum("usd") / F.sum("n")
    country_rows = (cube.where(F.col("country_or_area") == F.lit(country))
                    .groupBy("country_or_area").agg(n.alias("n")))
    by_year = cube.groupBy("year").agg(n.alias("n"))
    by_flow = (cube.where(F.col("year") == F.lit(year))
               .groupBy("flow").agg(F.sum("quantity0").alias("total_quantity")))
    avg_year = cube.groupBy("year").agg(mean.alias("avg_trade_usd"))
    unit_cat = (cube.where((F.col("country_or_area") == F.lit(country)) & (F.col("flow") == F.lit(flow)))
                .groupBy("quantity_name", "category", "year")
                .agg(n.alias("n"), mean.alias("avg_trade_usd")))
    max_unit = cube.groupBy("quantity_name", "year").agg(F.max("max_usd").alias("max_trade_usd"))
    flow_year = cube.groupBy("flow", "year").agg(n.alias("n"))
    return {
        "trade_count_for_country": (country_rows, F.col("country_or_area"), F.col("n")),
        "trade_count_by_year": (by_year, F.col("year"), F.col("n")),
        "trade_quantity_by_flow": (by_flow, F.col("flow"), F.col("total_quantity")),
        "trade_avg_value_by_year": (avg_year, F.col("year"), F.col("avg_trade_usd")),
        "trade_avg_value_by_unit_category_year": (
            unit_cat, F.concat_ws(" ", "quantity_name", "category", "year"),
            F.concat_ws(" ", "n", "avg_trade_usd")),
        "trade_max_value_by_unit_year": (
            max_unit, F.concat_ws(" ", "quantity_name", "year"), F.col("max_trade_usd")),
        "trade_count_by_flow_year": (flow_year, flow_year_key(), F.col("n")),
    }


def flow_year_key():
    """``{flow_type=FLOW, year=YEAR}``, the classic flow-and-year key text."""
    return F.format_string("{flow_type=%s, year=%d}", F.col("flow"), F.col("year"))


def flow_year_lines(counts: DataFrame) -> DataFrame:
    """``{flow_type=FLOW, year=YEAR}<TAB>n`` lines from (flow, year, n) rows."""
    return counts.select(F.concat(flow_year_key(), F.lit("\t"), F.col("n").cast("string")).alias("line"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the data source API."""
    try:
        spark.read.format("text").load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def run_trade_reports(spark: SparkSession, records: DataFrame, output_root: str,
                      country: str = "Brazil", year: int = 2016, flow: str = "Export") -> DataFrame:
    """Write the seven reports as ``key<TAB>value`` lines in key order, one
    folder per report under ``output_root``, and return ``(report, n_rows)``.

    Existing report folders are refused before anything is computed. The cube
    is built (and every record parsed) before any report is written, so a bad
    record fails the whole run with no report written.
    """
    root = output_root.rstrip("/")
    taken = [name for name in REPORT_NAMES if path_exists(spark, f"{root}/{name}")]
    if taken:
        raise FileExistsError(f"report folders already exist under {root}: {', '.join(taken)}")
    cube = cut_lineage(report_cube(records), "report_cube")
    built = reports_from_cube(cube, country, year, flow)

    def write(name: str) -> None:
        rows, key, value = built[name]
        write_key_values(rows, f"{root}/{name}", key, value)

    # The reports are small aggregations of the cube; Spark runs the jobs that
    # several driver threads submit side by side.
    with ThreadPoolExecutor(max_workers=len(REPORT_NAMES)) as pool:
        list(pool.map(write, REPORT_NAMES))
    counts = [spark.read.text(f"{root}/{name}").agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("report"), "n_rows") for name in REPORT_NAMES]
    return reduce(DataFrame.unionByName, counts)


def run_trade_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven reports over ``trade_lines``, written to a fresh folder under
    the shared checkpoint folder; returns one ``(report, n_rows)`` row each."""
    records = trade_records(read_table(spark, tables_dir, "trade_lines"))
    return run_trade_reports(spark, records, new_run_dir(spark, "trade_reports"))


def reports_by_country_flow(cube: DataFrame, year: int = 2016) -> DataFrame:
    """The seven reports for every country and flow at once: the name of the report,
    country, flow, the report's own keys (null where it has none), the number of
    records and the value it reports, null for the counts. ``year`` selects the
    records of the quantity report.

    ``cube`` comes from :func:`report_cube`; each report is a small aggregation of it.
    """
    n = F.sum("n").cast("bigint")
    none = F.lit(None).cast("double")
    mean, largest, quantity = F.sum("usd") / F.sum("n"), F.max("max_usd"), F.sum("quantity0")
    reports = {
        "trade_count_for_country": (cube, [], none),
        "trade_quantity_by_flow": (cube.where(F.col("year") == F.lit(year)), [], quantity),
        "trade_count_by_year": (cube, ["year"], none),
        "trade_count_by_flow_year": (cube, ["year"], none),
        "trade_avg_value_by_year": (cube, ["year"], mean),
        "trade_max_value_by_unit_year": (cube, ["quantity_name", "year"], largest),
        "trade_avg_value_by_unit_category_year": (cube, ["quantity_name", "category", "year"], mean),
    }
    own_keys = {"year": "int", "quantity_name": "string", "category": "string"}
    return reduce(DataFrame.unionByName, [
        rows.groupBy("country_or_area", "flow", *keys).agg(n.alias("n"), value.alias("value"))
        .select(F.lit(name).alias("report"), "country_or_area", "flow",
                *[key if key in keys else F.lit(None).cast(kind).alias(key) for key, kind in own_keys.items()],
                "n", "value")
        for name, (rows, keys, value) in reports.items()])


def trade_reports_by_country_flow(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """The seven trade reports for every country and flow, from one pass over ``trade_lines``."""
    cube = report_cube(trade_records(read_table(spark, tables_dir, "trade_lines")))
    return reports_by_country_flow(cut_lineage(cube, "report_cube"), year)


def _report_sql(name: str, keys: str, value: str, where: str = "true") -> str:
    own = ", ".join(key if key in keys else f"NULL AS {key}" for key in ("year", "quantity_name", "category"))
    return (f"SELECT '{name}' AS report, country_or_area, flow, {own}, count(*) AS n, {value} AS value "
            f"FROM records WHERE {where} GROUP BY country_or_area, flow{keys}")


TRADE_REPORTS_BY_COUNTRY_FLOW_SQL = RECORDS_SQL + " UNION ALL ".join([
    _report_sql("trade_count_for_country", "", "CAST(NULL AS DOUBLE)"),
    _report_sql("trade_quantity_by_flow", "", "sum(coalesce(quantity, 0))", "year = 2016"),
    _report_sql("trade_count_by_year", ", year", "NULL"),
    _report_sql("trade_count_by_flow_year", ", year", "NULL"),
    _report_sql("trade_avg_value_by_year", ", year", "avg(trade_usd)"),
    _report_sql("trade_max_value_by_unit_year", ", quantity_name, year",
                "max(CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END)"),
    _report_sql("trade_avg_value_by_unit_category_year", ", quantity_name, category, year", "avg(trade_usd)"),
])
