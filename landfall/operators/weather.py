"""Monthly and per-cell statistics over fire-weather readings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.render import key_value_line, render_double
from landfall.functions.stats import ignore_nan
from landfall.operators.joins import join_small_side


def _rows():
    return F.count(F.lit(1))


def max_by_month(readings: DataFrame) -> DataFrame:
    """Highest wind and highest temperature per month text, each over its own
    column (they may come from different readings), NaN ignored. The true
    maxima are returned, also when negative."""
    return (readings.groupBy("month")
            .agg(F.max(ignore_nan("wind")).alias("max_wind"),
                 F.max(ignore_nan("temp")).alias("max_temp")))


def max_by_cell_month(readings: DataFrame) -> DataFrame:
    """Readings, highest temperature and highest wind per grid cell and month."""
    return (readings.groupBy("x", "y", "month")
            .agg(_rows().alias("n"),
                 F.max(ignore_nan("temp")).alias("max_temp"),
                 F.max(ignore_nan("wind")).alias("max_wind")))


def stats_by_month(readings: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum of temperature and wind per month
    (NaN ignored; means over the other values)."""
    temp, wind = ignore_nan("temp"), ignore_nan("wind")
    return (readings.groupBy("month")
            .agg(_rows().alias("n"),
                 F.avg(temp).alias("avg_temp"), F.min(temp).alias("min_temp"),
                 F.max(temp).alias("max_temp"),
                 F.avg(wind).alias("avg_wind"), F.min(wind).alias("min_wind"),
                 F.max(wind).alias("max_wind")))


def wind_temp_correlation_by_month(readings: DataFrame) -> DataFrame:
    """Pearson correlation of wind and temperature per month.

    Only readings whose temperature and wind are both finite numbers take
    part; ``n_pairs`` counts them. The correlation is null where it is not
    defined: fewer than two such readings, or a month whose temperature or
    wind never changes.
    """
    finite = (~F.isnan("temp") & ~F.isnan("wind")
              & (F.abs("temp") < float("inf")) & (F.abs("wind") < float("inf")))
    temp, wind = F.when(finite, F.col("temp")), F.when(finite, F.col("wind"))
    # Covariance over the product of standard deviations; try_divide gives
    # null for a zero spread, where corr would fail under ANSI mode.
    correlation = F.try_divide(F.covar_pop(temp, wind), F.stddev_pop(temp) * F.stddev_pop(wind))
    return (readings.groupBy("month")
            .agg(F.count(temp).alias("n_pairs"), correlation.alias("correlation")))


def temp_outliers_by_month(readings: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Readings whose temperature lies more than ``deviations`` sample
    standard deviations from the mean temperature of their month, with that
    mean and deviation. Only finite temperatures count, for the statistics
    and as outliers; a month with a single reading has no deviation and no
    outliers.

    The statistics are one row per month, joined back to the readings as a
    measured small side (see :func:`landfall.operators.joins.join_small_side`).
    """
    usable = readings.where(~F.isnan("temp") & (F.abs("temp") < float("inf")))
    stats = usable.groupBy("month").agg(F.avg("temp").alias("mean_temp"), F.stddev("temp").alias("sd_temp"))
    far = F.abs(F.col("temp") - F.col("mean_temp")) > F.lit(deviations) * F.col("sd_temp")
    return (join_small_side(usable, stats, "month", name="month_temperature_stats")
            .where(far)
            .select("line_id", "month", "temp", "mean_temp", "sd_temp"))


def temp_quantiles_by_month_approx(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of temperature per month,
    with rank error at most ``n / accuracy``; n is exact."""
    q = F.percentile_approx(ignore_nan("temp"), [0.1, 0.5, 0.9], accuracy)
    return (readings.groupBy("month")
            .agg(_rows().alias("n"), q.alias("_q"))
            .select("month", "n", F.col("_q")[0].alias("temp_p10"),
                    F.col("_q")[1].alias("temp_p50"), F.col("_q")[2].alias("temp_p90")))


def month_key_value_lines(maxima: DataFrame) -> DataFrame:
    """``month<TAB>max_wind max_temp`` lines from :func:`max_by_month` rows,
    each double in Java's rendering (``14.0``, ``-3.0``, ``1.0E7``). A month without
    any number for one of them, only NaN, has ``null`` there."""
    return maxima.select(key_value_line(F.col("month"), month_maxima_text()).alias("line"))


def month_maxima_text() -> Column:
    """``max_wind max_temp`` as text, a missing one as ``null``."""
    return F.concat_ws(" ", *[F.coalesce(render_double(name), F.lit("null")) for name in ("max_wind", "max_temp")])


AREA_TERMS = ("temp", "rh", "wind", "rain")


def burnt_area_model(readings: DataFrame) -> DataFrame:
    """Least-squares fit of ``ln(1 + area)`` by temperature, humidity, wind and rain
    over all ``readings`` with an area: one row for the intercept and each of the
    four, with the number of readings and the share of the variance explained.

    One aggregation gives the means and covariances, which hold all that the fit
    needs; only the system of four equations is solved outside Spark. A measure that
    never changes, or that others determine, doesn't make it fail: of all best fits
    the one with the smallest coefficients is taken, each measure scaled by its
    deviation. Without readings the coefficients are null; without any spread in the
    area ``r_squared`` is null. A value that is no finite number fails the job.
    """
    used = readings.where(F.col("area").isNotNull()).withColumn("_y", F.log1p("area"))
    names = (*AREA_TERMS, "_y")
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    row = used.agg(F.count(F.lit(1)).alias("n"), *[F.avg(a).alias(a) for a in names],
                   *[F.covar_pop(a, b).alias(f"{a} {b}") for a, b in pairs]).first()
    coefficients, r_squared = dict.fromkeys(("intercept", *AREA_TERMS)), None
    if row["n"]:
        size = len(names)
        spread = np.empty((size, size))
        for a, b in pairs:
            i, j = names.index(a), names.index(b)
            spread[i, j] = spread[j, i] = row[f"{a} {b}"]
        if not np.isfinite(spread).all():
            raise ValueError("a reading with a burnt area has a value that is not a finite number")
        deviation = np.sqrt(np.diag(spread))
        scale = np.where(deviation > 0, deviation, 1.0)[:-1]
        fit = np.linalg.lstsq(spread[:-1, :-1] / np.outer(scale, scale), spread[:-1, -1] / scale, rcond=1e-12)[0] / scale
        coefficients = {name: float(c) for name, c in zip(AREA_TERMS, fit)}
        coefficients = {"intercept": row["_y"] - sum(c * row[name] for name, c in coefficients.items()), **coefficients}
        if spread[-1, -1] > 0:
            r_squared = float(fit @ spread[:-1, -1] / spread[-1, -1])
    return readings.sparkSession.createDataFrame(
        [(term, value, row["n"], r_squared) for term, value in coefficients.items()],
        "term string, coefficient double, n bigint, r_squared double")


def fire_weather_index(dmc: Column, dc: Column, isi: Column) -> Column:
    """The Canadian Fire Weather Index of a day from its duff moisture code, drought code
    and initial spread index. The first two give the fuel that is available (the buildup
    index), the last how fast a fire would spread."""
    fuel = dmc + 0.4 * dc
    share = F.try_divide(0.8 * dc, fuel)
    buildup = F.when(dmc <= 0.4 * dc, share * dmc).otherwise(
        dmc - (1 - share) * (0.92 + F.pow(0.0114 * dmc, F.lit(1.7))))
    # Without any dryness there is nothing to divide by, and no fuel.
    buildup = F.greatest(F.coalesce(buildup, F.lit(0.0)), F.lit(0.0))
    dryness = F.when(buildup <= 80, 0.626 * F.pow(buildup, F.lit(0.809)) + 2).otherwise(
        1000 / (25 + 108.64 * F.exp(-0.023 * buildup)))
    intensity = 0.1 * isi * dryness
    return F.when(intensity > 1, F.exp(2.72 * F.pow(0.434 * F.ln(intensity), F.lit(0.647)))).otherwise(intensity)


def danger_by_cell_month(readings: DataFrame) -> DataFrame:
    """Readings, mean and highest Fire Weather Index and mean daily severity rating of
    each grid cell and month."""
    fwi = fire_weather_index(F.col("dmc"), F.col("dc"), F.col("isi"))
    return (readings.select("x", "y", "month", fwi.alias("_fwi")).groupBy("x", "y", "month")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("_fwi").alias("mean_fwi"), F.max("_fwi").alias("max_fwi"),
                 F.avg(0.0272 * F.pow("_fwi", F.lit(1.77))).alias("severity")))
