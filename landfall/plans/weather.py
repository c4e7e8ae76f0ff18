"""Fire-weather jobs over ``fire_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import weather as ops
from landfall.sources.fire import burnt_area_records, fire_records, moisture_records
from landfall.sources.landing import read_table

TABLE = "fire_lines"


def readings(spark: SparkSession, tables_dir: str, with_cell: bool = False) -> DataFrame:
    return fire_records(read_table(spark, tables_dir, TABLE), with_cell=with_cell)


# Typed readings in SQL, shared by the statements below.
READINGS_SQL = """
WITH f AS (SELECT line_id, string_split(line, ',') AS f FROM fire_lines),
readings AS (
  SELECT line_id, CAST(f[1] AS INTEGER) AS x, CAST(f[2] AS INTEGER) AS y, f[3] AS month,
         CAST(f[9] AS DOUBLE) AS temp, CAST(f[11] AS DOUBLE) AS wind
  FROM f
)
"""


def read_fire_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ``(line_id, month, temp, wind)`` per fire-weather line."""
    return readings(spark, tables_dir)


READ_FIRE_RECORDS_SQL = READINGS_SQL + "SELECT line_id, month, temp, wind FROM readings"


def fire_max_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest wind and highest temperature per month text."""
    return ops.max_by_month(readings(spark, tables_dir))


FIRE_MAX_BY_MONTH_SQL = READINGS_SQL + """
SELECT month, max(CASE WHEN isnan(wind) THEN NULL ELSE wind END) AS max_wind,
       max(CASE WHEN isnan(temp) THEN NULL ELSE temp END) AS max_temp
FROM readings GROUP BY month
"""


def fire_month_key_value_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly maxima as ``month<TAB>max_wind max_temp`` lines."""
    return ops.month_key_value_lines(fire_max_by_month(spark, tables_dir))


def fire_max_by_cell_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and maxima per grid cell and month."""
    return ops.max_by_cell_month(readings(spark, tables_dir, with_cell=True))


FIRE_MAX_BY_CELL_MONTH_SQL = READINGS_SQL + """
SELECT x, y, month, count(*) AS n, max(CASE WHEN isnan(temp) THEN NULL ELSE temp END) AS max_temp,
       max(CASE WHEN isnan(wind) THEN NULL ELSE wind END) AS max_wind
FROM readings GROUP BY x, y, month
"""


def fire_stats_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, minimum and maximum of temperature and wind per month."""
    return ops.stats_by_month(readings(spark, tables_dir))


FIRE_STATS_BY_MONTH_SQL = READINGS_SQL + """
, r AS (SELECT month, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS t,
               CASE WHEN isnan(wind) THEN NULL ELSE wind END AS w FROM readings)
SELECT month, count(*) AS n, avg(t) AS avg_temp, min(t) AS min_temp, max(t) AS max_temp,
       avg(w) AS avg_wind, min(w) AS min_wind, max(w) AS max_wind
FROM r GROUP BY month
"""


def fire_wind_temp_correlation_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of wind and temperature per month."""
    return ops.wind_temp_correlation_by_month(readings(spark, tables_dir))


FIRE_WIND_TEMP_CORRELATION_BY_MONTH_SQL = READINGS_SQL + """
, r AS (SELECT month,
               CASE WHEN isfinite(temp) AND isfinite(wind) THEN temp END AS t,
               CASE WHEN isfinite(temp) AND isfinite(wind) THEN wind END AS w FROM readings)
SELECT month, count(t) AS n_pairs,
       CASE WHEN var_pop(t) > 0 AND var_pop(w) > 0 THEN corr(t, w) END AS correlation
FROM r GROUP BY month
"""


def fire_temp_outliers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their month's mean temperature."""
    return ops.temp_outliers_by_month(readings(spark, tables_dir))


FIRE_TEMP_OUTLIERS_BY_MONTH_SQL = READINGS_SQL + """
, usable AS (SELECT * FROM readings WHERE isfinite(temp)),
stats AS (SELECT month, avg(temp) AS mean_temp, stddev_samp(temp) AS sd_temp FROM usable GROUP BY month)
SELECT line_id, month, temp, mean_temp, sd_temp
FROM usable JOIN stats USING (month)
WHERE abs(temp - mean_temp) > 3.0 * sd_temp
"""


def fire_temp_quantiles_by_month_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentiles per month."""
    return ops.temp_quantiles_by_month_approx(readings(spark, tables_dir))


def fire_weather_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings grouped into clusters of similar temperature and wind."""
    from landfall.operators.learn import weather_clusters
    return weather_clusters(readings(spark, tables_dir))


def fire_burnt_area_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear model of the burnt area by the weather, over all readings that state one."""
    return ops.burnt_area_model(burnt_area_records(read_table(spark, tables_dir, TABLE)))


def fire_danger_by_cell_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fire danger map: Fire Weather Index and severity per grid cell and month."""
    return ops.danger_by_cell_month(moisture_records(read_table(spark, tables_dir, TABLE)))


FIRE_DANGER_BY_CELL_MONTH_SQL = """
WITH f AS (SELECT string_split(line, ',') AS f FROM fire_lines),
codes AS (
  SELECT CAST(f[1] AS INTEGER) AS x, CAST(f[2] AS INTEGER) AS y, f[3] AS month,
         CAST(f[6] AS DOUBLE) AS p, CAST(f[7] AS DOUBLE) AS d, CAST(f[8] AS DOUBLE) AS r
  FROM f
), buildup AS (
  SELECT *, CASE WHEN p = 0 AND d = 0 THEN 0
                 WHEN p <= 0.4 * d THEN greatest(0.8 * p * d / (p + 0.4 * d), 0)
                 ELSE greatest(p - (1 - 0.8 * d / (p + 0.4 * d)) * (0.92 + (0.0114 * p) ** 1.7), 0) END AS u
  FROM codes
), intensity AS (
  SELECT *, 0.1 * r * CASE WHEN u <= 80 THEN 0.626 * u ** 0.809 + 2
                           ELSE 1000 / (25 + 108.64 * exp(-0.023 * u)) END AS b
  FROM buildup
), rated AS (
  SELECT x, y, month, CASE WHEN b > 1 THEN exp(2.72 * (0.434 * ln(b)) ** 0.647) ELSE b END AS fwi FROM intensity
)
SELECT x, y, month, count(*) AS n, avg(fwi) AS mean_fwi, max(fwi) AS max_fwi, avg(0.0272 * fwi ** 1.77) AS severity
FROM rated GROUP BY x, y, month
"""
