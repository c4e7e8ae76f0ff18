"""Trade reports over ``trade_lines``: the seven classic reports and the
extended ones built on the same typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import deliveries
from landfall.operators import trade as ops
from landfall.sources.landing import read_table
from landfall.sources.trade import trade_records

TABLE = "trade_lines"


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_records(read_table(spark, tables_dir, TABLE))


# Typed records in SQL, shared by the statements below.
RECORDS_SQL = """
WITH f AS (
  SELECT line_id, source, received_at, string_split(line, ';') AS f
  FROM trade_lines WHERE NOT starts_with(line, 'country_or_area')
), records AS (
  SELECT line_id, source, received_at,
         f[1] AS country_or_area, CAST(f[2] AS INTEGER) AS year, f[3] AS comm_code,
         f[4] AS commodity, f[5] AS flow, CAST(f[6] AS DOUBLE) AS trade_usd,
         CAST(NULLIF(f[7], '') AS DOUBLE) AS weight_kg, f[8] AS quantity_name,
         CAST(NULLIF(f[9], '') AS DOUBLE) AS quantity, f[10] AS category
  FROM f
)
"""


def trade_count_for_country(spark: SparkSession, tables_dir: str, country: str = "Brazil") -> DataFrame:
    """Records of one country (exact text), as the first classic report."""
    return ops.count_for_country(records(spark, tables_dir), country)


TRADE_COUNT_FOR_COUNTRY_SQL = RECORDS_SQL + """
SELECT country_or_area, count(*) AS n FROM records
WHERE country_or_area = 'Brazil' GROUP BY country_or_area
"""


def trade_count_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per exact country text."""
    return ops.count_by_country(records(spark, tables_dir))


TRADE_COUNT_BY_COUNTRY_SQL = RECORDS_SQL + """
SELECT country_or_area, count(*) AS n FROM records GROUP BY country_or_area
"""


def trade_count_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per year."""
    return ops.count_by_year(records(spark, tables_dir))


TRADE_COUNT_BY_YEAR_SQL = RECORDS_SQL + """
SELECT year, count(*) AS n FROM records GROUP BY year
"""


def trade_count_by_flow_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per flow and year."""
    return ops.count_by_flow_year(records(spark, tables_dir))


TRADE_COUNT_BY_FLOW_YEAR_SQL = RECORDS_SQL + """
SELECT flow, year, count(*) AS n FROM records GROUP BY flow, year
"""


def trade_flow_year_key_value_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flow-and-year counts as ``{flow_type=FLOW, year=YEAR}<TAB>n`` lines."""
    from landfall.plans.reports import flow_year_lines
    return flow_year_lines(trade_count_by_flow_year(spark, tables_dir))


TRADE_FLOW_YEAR_KEY_VALUE_LINES_SQL = RECORDS_SQL + """
SELECT '{flow_type=' || flow || ', year=' || CAST(year AS VARCHAR) || '}' || chr(9)
       || CAST(count(*) AS VARCHAR) AS line
FROM records GROUP BY flow, year
"""


def trade_quantity_by_flow(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """Quantity per flow in one year, empty quantities as 0.0."""
    return ops.quantity_by_flow(records(spark, tables_dir), year)


TRADE_QUANTITY_BY_FLOW_SQL = RECORDS_SQL + """
SELECT flow, sum(coalesce(quantity, 0.0)) AS total_quantity FROM records
WHERE year = 2016 GROUP BY flow
"""


def trade_quantity_by_flow_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity per flow and year, empty quantities as 0.0."""
    return ops.quantity_by_flow_year(records(spark, tables_dir))


TRADE_QUANTITY_BY_FLOW_YEAR_SQL = RECORDS_SQL + """
SELECT flow, year, sum(coalesce(quantity, 0.0)) AS total_quantity FROM records GROUP BY flow, year
"""


def trade_avg_value_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trade value per year."""
    return ops.avg_value_by_year(records(spark, tables_dir))


TRADE_AVG_VALUE_BY_YEAR_SQL = RECORDS_SQL + """
SELECT year, avg(trade_usd) AS avg_trade_usd FROM records GROUP BY year
"""


def trade_avg_value_by_unit_category_year(spark: SparkSession, tables_dir: str,
                                          country: str = "Brazil", flow: str = "Export") -> DataFrame:
    """For one country and flow: records and mean value per unit, category and year."""
    return ops.avg_value_by_unit_category_year(records(spark, tables_dir), country, flow)


TRADE_AVG_VALUE_BY_UNIT_CATEGORY_YEAR_SQL = RECORDS_SQL + """
SELECT quantity_name, category, year, count(*) AS n, avg(trade_usd) AS avg_trade_usd
FROM records WHERE country_or_area = 'Brazil' AND flow = 'Export'
GROUP BY quantity_name, category, year
"""


def trade_avg_value_by_country_flow_unit_category_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, total and mean value for every country, flow, unit, category and year."""
    return ops.avg_value_by_country_flow_unit_category_year(records(spark, tables_dir))


TRADE_AVG_VALUE_BY_COUNTRY_FLOW_UNIT_CATEGORY_YEAR_SQL = RECORDS_SQL + """
SELECT country_or_area, flow, quantity_name, category, year, count(*) AS n,
       sum(trade_usd) AS total_trade_usd, sum(trade_usd) / count(*) AS avg_trade_usd
FROM records GROUP BY country_or_area, flow, quantity_name, category, year
"""


def trade_max_value_by_unit_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest trade value per unit and year."""
    return ops.max_value_by_unit_year(records(spark, tables_dir))


TRADE_MAX_VALUE_BY_UNIT_YEAR_SQL = RECORDS_SQL + """
SELECT quantity_name, year, max(CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END) AS max_trade_usd
FROM records GROUP BY quantity_name, year
"""


def trade_max_value_record_by_unit_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records holding the largest value of their unit and year."""
    return ops.max_value_records_by_unit_year(records(spark, tables_dir))


TRADE_MAX_VALUE_RECORD_BY_UNIT_YEAR_SQL = RECORDS_SQL + """
, maxima AS (
  SELECT quantity_name, year, max(CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END) AS m
  FROM records GROUP BY quantity_name, year
)
SELECT r.line_id, r.quantity_name, r.year, r.country_or_area, r.comm_code, r.flow, r.trade_usd
FROM records r JOIN maxima m
  ON r.quantity_name = m.quantity_name AND r.year = m.year AND r.trade_usd = m.m
"""


def trade_value_rollup_by_year_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value and count per year and flow with year subtotals and a grand total."""
    return ops.value_rollup_by_year_flow(records(spark, tables_dir))


TRADE_VALUE_ROLLUP_BY_YEAR_FLOW_SQL = RECORDS_SQL + """
SELECT CASE grouping(year, flow) WHEN 0 THEN 'flow' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       year, flow, count(*) AS n, sum(trade_usd) AS total_trade_usd
FROM records GROUP BY ROLLUP (year, flow)
"""


def trade_country_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's share of the year's trade value."""
    return ops.country_share_by_year(records(spark, tables_dir))


TRADE_COUNTRY_SHARE_BY_YEAR_SQL = RECORDS_SQL + """
, base AS (SELECT year, country_or_area, sum(trade_usd) AS total_trade_usd
           FROM records GROUP BY year, country_or_area)
SELECT year, country_or_area, total_trade_usd,
       CASE WHEN sum(total_trade_usd) OVER (PARTITION BY year) <> 0
            THEN total_trade_usd / sum(total_trade_usd) OVER (PARTITION BY year) END AS share
FROM base
"""


def trade_summary_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, value and quantity per country and year in one pass."""
    return ops.summary_by_country_year(records(spark, tables_dir))


TRADE_SUMMARY_BY_COUNTRY_YEAR_SQL = RECORDS_SQL + """
SELECT country_or_area, year, count(*) AS n, sum(trade_usd) AS total_trade_usd,
       avg(trade_usd) AS avg_trade_usd, max(trade_usd) AS max_trade_usd,
       sum(quantity) AS total_quantity, count(*) FILTER (WHERE quantity IS NULL) AS n_quantity_empty
FROM records GROUP BY country_or_area, year
"""


def trade_flow_balance_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export minus import value per country and year."""
    return ops.flow_balance_by_country_year(records(spark, tables_dir))


TRADE_FLOW_BALANCE_BY_COUNTRY_YEAR_SQL = RECORDS_SQL + """
SELECT country_or_area, year,
       sum(CASE WHEN flow = 'Export' THEN trade_usd ELSE 0.0 END) AS export_usd,
       sum(CASE WHEN flow = 'Import' THEN trade_usd ELSE 0.0 END) AS import_usd,
       sum(CASE WHEN flow = 'Export' THEN trade_usd ELSE 0.0 END)
         - sum(CASE WHEN flow = 'Import' THEN trade_usd ELSE 0.0 END) AS balance_usd
FROM records GROUP BY country_or_area, year
"""


def trade_category_entropy_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entropy of each country's records over categories."""
    return ops.category_entropy_by_country(records(spark, tables_dir))


TRADE_CATEGORY_ENTROPY_BY_COUNTRY_SQL = RECORDS_SQL + """
, c AS (SELECT country_or_area, category, count(*) AS n_c FROM records GROUP BY 1, 2),
t AS (SELECT *, n_c / sum(n_c) OVER (PARTITION BY country_or_area) AS p FROM c)
SELECT country_or_area, sum(n_c) AS n, count(*) AS n_categories,
       sum(CASE WHEN p = 1 THEN 0.0 ELSE 0.0 - p * log2(p) END) AS entropy_bits
FROM t GROUP BY country_or_area
"""


def trade_distinct_commodities_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct commodity codes per country."""
    return ops.distinct_commodities_by_country(records(spark, tables_dir))


TRADE_DISTINCT_COMMODITIES_BY_COUNTRY_SQL = RECORDS_SQL + """
SELECT country_or_area, count(DISTINCT comm_code) AS n_commodities, count(*) AS n
FROM records GROUP BY country_or_area
"""


def trade_top_commodities_by_country_year(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The five (or ``k``) commodity codes of largest trade value per country and year."""
    return ops.top_commodities_by_country_year(records(spark, tables_dir), k)


TRADE_TOP_COMMODITIES_BY_COUNTRY_YEAR_SQL = RECORDS_SQL + """
, totals AS (
  SELECT country_or_area, year, comm_code, count(*) AS n,
         sum(CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END) AS total_trade_usd
  FROM records GROUP BY country_or_area, year, comm_code
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country_or_area, year
                               ORDER BY total_trade_usd DESC NULLS LAST, comm_code) AS rank
  FROM totals
)
SELECT country_or_area, year, CAST(rank AS INTEGER) AS rank, comm_code, n, total_trade_usd
FROM ranked WHERE rank <= 5
"""


def trade_value_change_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's trade value per year against the year before."""
    return ops.value_change_by_country_year(records(spark, tables_dir))


TRADE_VALUE_CHANGE_BY_COUNTRY_YEAR_SQL = RECORDS_SQL + """
, totals AS (
  SELECT country_or_area, year, sum(CASE WHEN isnan(trade_usd) THEN NULL ELSE trade_usd END) AS total_trade_usd
  FROM records GROUP BY country_or_area, year
)
SELECT t.country_or_area, t.year, t.total_trade_usd, p.total_trade_usd AS previous_trade_usd,
       t.total_trade_usd - p.total_trade_usd AS change_usd,
       CASE WHEN p.total_trade_usd <> 0
            THEN (t.total_trade_usd - p.total_trade_usd) / p.total_trade_usd END AS growth
FROM totals t LEFT JOIN totals p ON p.country_or_area = t.country_or_area AND p.year = t.year - 1
"""


def trade_distinct_commodities_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct commodity codes per country."""
    return ops.distinct_commodities_approx(records(spark, tables_dir))


def trade_value_median_by_year_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median trade value per year."""
    return ops.value_median_by_year_approx(records(spark, tables_dir))


def trade_unit_value_by_commodity_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value per unit of quantity per commodity code, unit and year."""
    return ops.unit_value_by_commodity_year(records(spark, tables_dir))


TRADE_UNIT_VALUE_BY_COMMODITY_YEAR_SQL = RECORDS_SQL + """
SELECT comm_code, quantity_name, year, count(*) AS n, sum(trade_usd) AS total_trade_usd,
       sum(quantity) AS total_quantity, sum(trade_usd) / sum(quantity) AS unit_value_usd
FROM records WHERE quantity > 0 GROUP BY comm_code, quantity_name, year
"""


def trade_latest_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest received version of each record by natural key."""
    return ops.latest_revision(records(spark, tables_dir))


TRADE_LATEST_REVISION_SQL = RECORDS_SQL + """
, ranked AS (
  SELECT *, row_number() OVER w AS rn,
         count(*) OVER (PARTITION BY country_or_area, year, comm_code, flow, quantity_name) AS versions
  FROM records
  WINDOW w AS (PARTITION BY country_or_area, year, comm_code, flow, quantity_name
               ORDER BY received_at DESC, line_id DESC)
)
SELECT country_or_area, year, comm_code, flow, quantity_name, line_id, received_at,
       trade_usd, quantity, versions
FROM ranked WHERE rn = 1
"""


def trade_distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-header lines with their copies and first arrival."""
    return deliveries.distinct_lines(read_table(spark, tables_dir, TABLE))


TRADE_DISTINCT_RECORDS_SQL = """
SELECT line, count(*) AS copies, min(received_at) AS received_at,
       arg_min(line_id, (received_at, line_id)) AS line_id
FROM trade_lines WHERE NOT starts_with(line, 'country_or_area') GROUP BY line
"""


def trade_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: line, header, record, short and empty-field counts."""
    return deliveries.line_audit(read_table(spark, tables_dir, TABLE))


TRADE_LINE_AUDIT_SQL = """
WITH l AS (
  SELECT source, received_at, starts_with(line, 'country_or_area') AS h,
         string_split(line, ';') AS f FROM trade_lines
)
SELECT source, min(received_at) AS received_at, count(*) AS n_lines,
       count(*) FILTER (WHERE h) AS n_headers, count(*) FILTER (WHERE NOT h) AS n_records,
       count(*) FILTER (WHERE NOT h AND len(f) < 10) AS n_short,
       count(*) FILTER (WHERE NOT h AND len(f) >= 10 AND f[9] = '') AS n_empty_quantity,
       count(*) FILTER (WHERE NOT h AND len(f) >= 10 AND f[7] = '') AS n_empty_weight,
       min(CASE WHEN NOT h THEN TRY_CAST(f[2] AS INTEGER) END) AS min_year,
       max(CASE WHEN NOT h THEN TRY_CAST(f[2] AS INTEGER) END) AS max_year
FROM l GROUP BY source
"""


def trade_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each record, with the time it was valid."""
    return ops.record_history(records(spark, tables_dir))


TRADE_RECORD_HISTORY_SQL = RECORDS_SQL + """
, stated AS (
  SELECT country_or_area, year, comm_code, flow, quantity_name, received_at,
         arg_max(trade_usd, line_id) AS trade_usd, arg_max_null(quantity, line_id) AS quantity
  FROM records GROUP BY ALL
), marked AS (
  SELECT *, lag(received_at) OVER w IS NULL OR lag(trade_usd) OVER w IS DISTINCT FROM trade_usd
            OR lag(quantity) OVER w IS DISTINCT FROM quantity AS is_new
  FROM stated
  WINDOW w AS (PARTITION BY country_or_area, year, comm_code, flow, quantity_name ORDER BY received_at)
)
SELECT country_or_area, year, comm_code, flow, quantity_name, row_number() OVER w AS version,
       trade_usd, quantity, received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM marked WHERE is_new
WINDOW w AS (PARTITION BY country_or_area, year, comm_code, flow, quantity_name ORDER BY received_at)
"""


def trade_comparative_advantage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each country specialises in exporting each category, per year."""
    return ops.comparative_advantage(records(spark, tables_dir))


TRADE_COMPARATIVE_ADVANTAGE_SQL = RECORDS_SQL + """
, e AS (
  SELECT country_or_area, category, year, sum(trade_usd) AS export_usd
  FROM records WHERE flow = 'Export' GROUP BY ALL
), s AS (
  SELECT *, export_usd / nullif(sum(export_usd) OVER (PARTITION BY country_or_area, year), 0) AS country_share,
         sum(export_usd) OVER (PARTITION BY category, year)
           / nullif(sum(export_usd) OVER (PARTITION BY year), 0) AS world_share
  FROM e
)
SELECT *, country_share / nullif(world_share, 0) AS rca FROM s
"""


def trade_revision_triangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flow and year's total as known at the end of each calendar year."""
    return ops.revision_triangle(records(spark, tables_dir))


TRADE_REVISION_TRIANGLE_SQL = RECORDS_SQL + """
, firsts AS (SELECT flow, year, min(year(received_at)) AS first_year FROM records GROUP BY flow, year),
grid AS (
  SELECT flow, year, unnest(range(first_year, (SELECT max(year(received_at)) FROM records) + 1)) AS as_of_year
  FROM firsts
), known AS (
  SELECT flow, year, as_of_year, trade_usd,
         row_number() OVER (PARTITION BY flow, year, as_of_year, country_or_area, comm_code, quantity_name
                            ORDER BY received_at DESC, line_id DESC) AS place
  FROM grid JOIN records USING (flow, year) WHERE year(received_at) <= as_of_year
)
SELECT flow, year, CAST(as_of_year AS INTEGER) AS as_of_year, count(*) AS n_keys, sum(trade_usd) AS total_trade_usd
FROM known WHERE place = 1 GROUP BY ALL
"""


def trade_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chained price index of each country's imports and exports."""
    return ops.price_index(records(spark, tables_dir))


TRADE_PRICE_INDEX_SQL = RECORDS_SQL + """
, products AS (
  SELECT country_or_area, flow, year, comm_code, quantity_name, sum(quantity) AS q, sum(trade_usd) AS v
  FROM records WHERE quantity <> 0 GROUP BY ALL
), indices AS (
  SELECT country_or_area, flow, now.year, count(*) AS n_products,
         sum(now.v / now.q * old.q) / sum(old.v / old.q * old.q) AS laspeyres,
         sum(now.v / now.q * now.q) / sum(old.v / old.q * now.q) AS paasche
  FROM products now JOIN products old USING (country_or_area, flow, comm_code, quantity_name)
  WHERE old.year = now.year - 1 AND now.v > 0 AND old.v > 0 GROUP BY ALL
), runs AS (
  SELECT *, sqrt(laspeyres * paasche) AS fisher,
         year - row_number() OVER (PARTITION BY country_or_area, flow ORDER BY year) AS run
  FROM indices
)
SELECT country_or_area, flow, year, n_products, laspeyres, paasche, fisher,
       100 * product(fisher) OVER (PARTITION BY country_or_area, flow, run ORDER BY year) AS price_index
FROM runs
"""


def trade_economic_complexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries ranked by their exports' complexity, and commodities by their exporters'."""
    return ops.economic_complexity(records(spark, tables_dir))


TRADE_ECONOMIC_COMPLEXITY_SQL = RECORDS_SQL.replace("WITH f", "WITH RECURSIVE f") + """
, x AS (
  SELECT year, country_or_area AS country, comm_code AS code, sum(trade_usd) AS usd
  FROM records WHERE flow = 'Export' GROUP BY ALL
), shares AS (
  SELECT *, sum(usd) OVER (PARTITION BY year, country) AS of_country, sum(usd) OVER (PARTITION BY year, code) AS of_code,
         sum(usd) OVER (PARTITION BY year) AS of_year
  FROM x
), links AS (
  SELECT year, country, code FROM shares
  WHERE of_country <> 0 AND of_code <> 0 AND (usd / of_country) / (of_code / of_year) >= 1 - 1e-9
), scores AS (
  SELECT 0 AS round, year, country, code, 1.0::DOUBLE AS country_score, 1.0::DOUBLE AS code_score FROM links
  UNION ALL
  SELECT round + 1, year, country, code,
         sum(code_score) OVER (PARTITION BY year, country),
         1 / sum(1 / country_score) OVER (PARTITION BY year, code)
  FROM scores WHERE round < 20
), named AS (
  SELECT DISTINCT ON (year, country) year, 'country' AS side, country AS name, country_score AS score
  FROM scores WHERE round = 20
  UNION ALL
  SELECT DISTINCT ON (year, code) year, 'commodity', code, code_score FROM scores WHERE round = 20
)
SELECT year, side, name, score / avg(score) OVER (PARTITION BY year, side) AS score FROM named
"""
