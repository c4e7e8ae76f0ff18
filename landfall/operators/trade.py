"""Aggregate reports over typed trade records (see ``sources.trade``).

Every report is one declarative aggregation, so Spark computes a partial
aggregate in each scan task and shuffles only one row per group and task:
a country holding a large share of all records costs no more than any other.
Where a report needs a total over groups (shares, entropies) it is taken from
the already aggregated rows, never from the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.order import arrival_line_id, arrival_order, arrival_time, arrival_year
from landfall.functions.stats import distinct_estimate, entropy_term, ignore_nan
from landfall.operators.joins import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS, join_small_side, measure
from landfall.session import cut_lineage


def _rows():
    return F.count(F.lit(1))


def count_for_country(records: DataFrame, country: str = "Brazil") -> DataFrame:
    """Records whose country text equals ``country`` exactly: one row
    ``(country_or_area, n)``, or no row when nothing matches."""
    return (records.where(F.col("country_or_area") == F.lit(country))
            .groupBy("country_or_area").agg(_rows().alias("n")))


def count_by_country(records: DataFrame) -> DataFrame:
    """Records per exact country text (``Brazil`` and ``brazil`` differ)."""
    return records.groupBy("country_or_area").agg(_rows().alias("n"))


def count_by_year(records: DataFrame) -> DataFrame:
    """Records per year."""
    return records.groupBy("year").agg(_rows().alias("n"))


def count_by_flow_year(records: DataFrame) -> DataFrame:
    """Records per (flow, year), grouped by the real values."""
    return records.groupBy("flow", "year").agg(_rows().alias("n"))


def _quantity_or_zero():
    return F.coalesce(F.col("quantity"), F.lit(0.0))


def _selected_groups(records: DataFrame, selected: Column, keys: tuple[str, ...], *aggregates: Column) -> DataFrame:
    """``aggregates`` by ``keys`` over the ``selected`` records.

    The other records are grouped apart and dropped afterwards. A filter would be
    applied before their fields are parsed, and a bad one would go unnoticed; so
    every field that the report reads is checked in every record, in one pass.
    """
    return (records.groupBy(*keys, selected.alias("_chosen"))
            .agg(*aggregates, F.max(selected).alias("_selected"))
            .where("_selected").drop("_chosen", "_selected"))


def quantity_by_flow(records: DataFrame, year: int = 2016) -> DataFrame:
    """Sum of quantity per flow in one year, all units together; an empty
    quantity counts as 0.0, so a flow with only empty quantities gives 0.0.

    Records of other years are read too, so that a bad quantity never passes; over
    a table partitioned by year, select the year first.
    """
    return _selected_groups(records, F.col("year") == F.lit(year), ("flow",),
                            F.sum(_quantity_or_zero()).alias("total_quantity"))


def quantity_by_flow_year(records: DataFrame) -> DataFrame:
    """Sum of quantity (empty as 0.0) per flow and year."""
    return records.groupBy("flow", "year").agg(F.sum(_quantity_or_zero()).alias("total_quantity"))


def avg_value_by_year(records: DataFrame) -> DataFrame:
    """Unweighted mean trade value per year; a NaN value makes its year NaN."""
    return records.groupBy("year").agg(F.avg("trade_usd").alias("avg_trade_usd"))


def avg_value_by_unit_category_year(records: DataFrame, country: str = "Brazil",
                                    flow: str = "Export") -> DataFrame:
    """For one country and flow: records and mean value per unit, category, year."""
    selected = (F.col("country_or_area") == F.lit(country)) & (F.col("flow") == F.lit(flow))
    return _selected_groups(records, selected, ("quantity_name", "category", "year"),
                            _rows().alias("n"), F.avg("trade_usd").alias("avg_trade_usd"))


def avg_value_by_country_flow_unit_category_year(records: DataFrame) -> DataFrame:
    """Count, total and mean value for every country, flow, unit, category and year."""
    return (records.groupBy("country_or_area", "flow", "quantity_name", "category", "year")
            .agg(_rows().alias("n"), F.sum("trade_usd").alias("total_trade_usd"))
            .withColumn("avg_trade_usd", F.col("total_trade_usd") / F.col("n")))


def max_value_by_unit_year(records: DataFrame) -> DataFrame:
    """Largest trade value per unit and year, ignoring NaN (null if all NaN).
    The true maximum is returned, also when it is 0 or negative."""
    return (records.groupBy("quantity_name", "year")
            .agg(F.max(ignore_nan("trade_usd")).alias("max_trade_usd")))


def max_value_records_by_unit_year(records: DataFrame) -> DataFrame:
    """Every record holding the largest value (NaN ignored) of its unit and year.

    The maxima are a partial aggregate with one row per unit and year; the
    records are then matched to them on (unit, year, value), with the maxima
    broadcast when their measured size allows (see :func:`join_small_side`),
    so the records are not shuffled.
    """
    maxima = (records.groupBy("quantity_name", "year")
              .agg(F.max(ignore_nan("trade_usd")).alias("trade_usd")))
    return (join_small_side(records, maxima, ["quantity_name", "year", "trade_usd"], "left_semi",
                            name="max_value_by_unit_year")
            .select("line_id", "quantity_name", "year", "country_or_area", "comm_code",
                    "flow", "trade_usd"))


def value_rollup_by_year_flow(records: DataFrame) -> DataFrame:
    """Count and value per (year, flow), with a subtotal row per year
    (``level`` = ``year``, flow null) and a grand total (``level`` = ``all``).

    The rollup runs over the (year, flow) aggregate, not over the records.
    """
    base = (records.groupBy("year", "flow")
            .agg(_rows().alias("n"), F.sum("trade_usd").alias("total_trade_usd")))
    level = (F.when(F.grouping_id() == 0, F.lit("flow"))
             .when(F.grouping_id() == 1, F.lit("year"))
             .otherwise(F.lit("all")))
    return (base.rollup("year", "flow")
            .agg(F.sum("n").alias("n"), F.sum("total_trade_usd").alias("total_trade_usd"),
                 level.alias("level"))
            .select("level", "year", "flow", "n", "total_trade_usd"))


def country_share_by_year(records: DataFrame) -> DataFrame:
    """Each country's share of a year's total trade value (null if that total is 0).

    The year total is a window over the (year, country) aggregate, whose
    partitions hold one row per country of a year.
    """
    base = (records.groupBy("year", "country_or_area")
            .agg(F.sum("trade_usd").alias("total_trade_usd")))
    year_total = F.sum("total_trade_usd").over(Window.partitionBy("year"))
    return base.withColumn(
        "share", F.when(year_total != 0, F.col("total_trade_usd") / year_total))


def summary_by_country_year(records: DataFrame) -> DataFrame:
    """Counts, value and quantity per country and year in one pass."""
    return (records.groupBy("country_or_area", "year")
            .agg(_rows().alias("n"),
                 F.sum("trade_usd").alias("total_trade_usd"),
                 F.avg("trade_usd").alias("avg_trade_usd"),
                 F.max("trade_usd").alias("max_trade_usd"),
                 F.sum("quantity").alias("total_quantity"),
                 F.count_if(F.col("quantity").isNull()).alias("n_quantity_empty")))


def flow_balance_by_country_year(records: DataFrame) -> DataFrame:
    """Export value minus import value per country and year; other flows are
    ignored, and a missing side counts as 0.0."""
    def value_of(flow):
        return F.sum(F.when(F.col("flow") == flow, F.col("trade_usd")).otherwise(F.lit(0.0)))
    return (records.groupBy("country_or_area", "year")
            .agg(value_of("Export").alias("export_usd"), value_of("Import").alias("import_usd"))
            .withColumn("balance_usd", F.col("export_usd") - F.col("import_usd")))


def category_entropy_by_country(records: DataFrame) -> DataFrame:
    """Shannon entropy (bits) of each country's records over categories.

    Counts per (country, category) first; the per-country total is a window
    over those counts, so a window partition holds one row per category.
    """
    per_category = records.groupBy("country_or_area", "category").agg(_rows().alias("n_c"))
    country_total = F.sum("n_c").over(Window.partitionBy("country_or_area"))
    return (per_category
            .withColumn("_term", entropy_term(F.col("n_c") / country_total))
            .groupBy("country_or_area")
            .agg(F.sum("n_c").alias("n"), _rows().alias("n_categories"),
                 F.sum("_term").alias("entropy_bits")))


def distinct_commodities_by_country(records: DataFrame) -> DataFrame:
    """Exact number of distinct commodity codes per country, and its records.

    Written as two aggregations (per country and code, then per country) so
    both are partial aggregates and a large country is not one task's work.
    """
    return (records.groupBy("country_or_area", "comm_code").agg(_rows().alias("_n"))
            .groupBy("country_or_area")
            .agg(_rows().alias("n_commodities"), F.sum("_n").alias("n")))


def top_commodities_by_country_year(records: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` commodity codes with the largest total trade value (NaN
    ignored) in each country and year, ranked 1..k; ties in value go to the
    smaller code, and codes whose values are all NaN rank last.

    The records are first summed per (country, year, code) in a partial
    aggregation; the ranking window then sees one row per traded code of a
    country and year, never the records themselves.
    """
    totals = (records.groupBy("country_or_area", "year", "comm_code")
              .agg(_rows().alias("n"), F.sum(ignore_nan("trade_usd")).alias("total_trade_usd")))
    order = Window.partitionBy("country_or_area", "year").orderBy(
        F.col("total_trade_usd").desc_nulls_last(), F.col("comm_code").asc())
    return (totals.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("country_or_area", "year", F.col("rank").cast("int").alias("rank"),
                    "comm_code", "n", "total_trade_usd"))


def value_change_by_country_year(records: DataFrame) -> DataFrame:
    """Per country and year: total trade value (NaN ignored), the same
    country's total of the year before (null when it has no records that
    year), the change between them and that change as a share of the earlier
    total (null when the earlier total is null or zero).

    The totals are a partial aggregation; the window that finds the year
    before runs over one row per country and year.
    """
    totals = (records.groupBy("country_or_area", "year")
              .agg(F.sum(ignore_nan("trade_usd")).alias("total_trade_usd")))
    by_year = Window.partitionBy("country_or_area").orderBy("year")
    earlier = F.lag("year").over(by_year) == F.col("year") - 1
    previous = F.when(earlier, F.lag("total_trade_usd").over(by_year))
    return (totals.withColumn("previous_trade_usd", previous)
            .select("country_or_area", "year", "total_trade_usd", "previous_trade_usd",
                    (F.col("total_trade_usd") - F.col("previous_trade_usd")).alias("change_usd"),
                    F.try_divide(F.col("total_trade_usd") - F.col("previous_trade_usd"),
                                 F.col("previous_trade_usd")).alias("growth")))


def distinct_commodities_approx(records: DataFrame, lg_size: int = 14) -> DataFrame:
    """Estimate of distinct commodity codes per country from a HyperLogLog sketch.

    With ``2^14`` cells the estimate stays within 5% of the exact count.
    """
    return (records.groupBy("country_or_area")
            .agg(_rows().alias("n"), distinct_estimate("comm_code", lg_size).alias("n_commodities")))


def value_median_by_year_approx(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median trade value per year (NaN left out), with rank error
    at most ``n / accuracy``; n is the exact record count."""
    return (records.groupBy("year")
            .agg(_rows().alias("n"),
                 F.percentile_approx(ignore_nan("trade_usd"), 0.5, accuracy).alias("median_trade_usd")))


def unit_value_by_commodity_year(records: DataFrame) -> DataFrame:
    """Average price per unit (total value / total quantity) per commodity code,
    unit and year, over records with a positive quantity."""
    selected = F.coalesce(F.col("quantity") > 0, F.lit(False))
    return (_selected_groups(records, selected, ("comm_code", "quantity_name", "year"),
                             _rows().alias("n"), F.sum("trade_usd").alias("total_trade_usd"),
                             F.sum("quantity").alias("total_quantity"))
            .withColumn("unit_value_usd", F.col("total_trade_usd") / F.col("total_quantity")))


NATURAL_KEY = ("country_or_area", "year", "comm_code", "flow", "quantity_name")


def latest_revision(records: DataFrame) -> DataFrame:
    """The latest received version of each record by its natural key
    (country, year, commodity code, flow, unit); ties go to the greatest
    line_id. ``versions`` counts the records sharing the key.

    One hash aggregation with partial aggregates: the arrival order is a
    single fixed-width key (see ``functions.order``), so keys with many
    revisions are merged in the scan tasks before any shuffle.
    """
    return latest_by_key(records.withColumn("versions", F.lit(1).cast("bigint")))


def latest_by_key(rows: DataFrame, values: tuple[str, ...] = ("trade_usd", "quantity")) -> DataFrame:
    """Per natural key, the ``values`` (numbers) of the row latest by (received_at,
    line_id), and the sum of ``versions``; used for records and for stored tables."""
    order = arrival_order("received_at", "line_id")
    return (rows.groupBy(*NATURAL_KEY)
            .agg(F.max(order).alias("_o"),
                 *[F.max_by(value, order).alias(value) for value in values],
                 F.sum("versions").cast("bigint").alias("versions"))
            .select(*NATURAL_KEY, arrival_line_id("_o").alias("line_id"),
                    arrival_time("_o").alias("received_at"), *values, "versions"))


def record_history(records: DataFrame) -> DataFrame:
    """Every version of each record by its natural key, with the time from which and
    up to which its value and quantity were valid.

    Of several records of a key that arrived together the greatest line_id counts.
    An arrival that repeats the values before it starts no new version, but a return
    to older values does. ``valid_to`` is null for the current version.

    The first aggregation leaves one row for each key and arrival time, so the
    windows sort a key's deliveries, never its repeated records.
    """
    by_time = Window.partitionBy(*NATURAL_KEY).orderBy("received_at")
    stated = (records.groupBy(*NATURAL_KEY, "received_at")
              .agg(F.max_by("trade_usd", "line_id").alias("trade_usd"),
                   F.max_by("quantity", "line_id").alias("quantity")))
    repeated = (F.lag("received_at").over(by_time).isNotNull()
                & F.lag("trade_usd").over(by_time).eqNullSafe(F.col("trade_usd"))
                & F.lag("quantity").over(by_time).eqNullSafe(F.col("quantity")))
    return (stated.withColumn("_repeated", repeated).where(~F.col("_repeated"))
            .select(*NATURAL_KEY, F.row_number().over(by_time).cast("bigint").alias("version"),
                    "trade_usd", "quantity", F.col("received_at").alias("valid_from"),
                    F.lead("received_at").over(by_time).alias("valid_to")))


def comparative_advantage(records: DataFrame) -> DataFrame:
    """Revealed comparative advantage of each country in each category and year: the
    category's share of the country's exports over its share of all exports.

    A share of nothing is null, and so is an advantage that would need it. All four
    totals come from one aggregation of the exports by country, category and year.
    """
    exports = (_selected_groups(records, F.col("flow") == "Export", ("country_or_area", "category", "year"),
                                F.sum("trade_usd").alias("export_usd")))

    def total(*keys: str) -> Column:
        return F.sum("export_usd").over(Window.partitionBy(*keys))

    return (exports
            .withColumn("country_share", F.try_divide("export_usd", total("country_or_area", "year")))
            .withColumn("world_share", F.try_divide(total("category", "year"), total("year")))
            .withColumn("rca", F.try_divide("country_share", "world_share")))


def revision_triangle(records: DataFrame) -> DataFrame:
    """The total of each flow and year as it stood at the end of each calendar year
    (UTC), when only the records received by then were known.

    Of each natural key the latest record received by then counts. Rows go from the
    year in which the first record of a flow and year came to the last one in which
    any record came, also where nothing changed.

    A key's record counts from the year it came up to the year before the next one.
    Values are first summed by these two years. Only those few sums are repeated for
    the years they cover, so no record is, and no total is the difference of others.
    """
    order = arrival_order("received_at", "line_id")
    known = (records.groupBy(*NATURAL_KEY, arrival_year().alias("_from"))
             .agg(F.max_by("trade_usd", order).alias("trade_usd")))
    following = F.lead("_from").over(Window.partitionBy(*NATURAL_KEY).orderBy("_from"))
    spans = (known.withColumn("_to", following - 1)
             .groupBy("flow", "year", "_from", "_to")
             .agg(_rows().alias("_n"), F.sum("trade_usd").alias("_usd")))
    # One row for each flow, year and pair of arrival years is left, few enough for one task.
    last = F.max("_from").over(Window.partitionBy())
    return (spans.withColumn("_to", F.coalesce("_to", last))
            .select("flow", "year", F.explode(F.sequence("_from", "_to")).alias("as_of_year"), "_n", "_usd")
            .groupBy("flow", "year", "as_of_year")
            .agg(F.sum("_n").alias("n_keys"), F.sum("_usd").alias("total_trade_usd")))


def price_index(records: DataFrame) -> DataFrame:
    """Chained price index of each country's flows: how prices changed against the year
    before, apart from changes in what is traded.

    A product is a commodity code in one unit of quantity, its price the value over the
    quantity of a year; records without a quantity, or with 0, state no price. Products
    with a positive value in a year and the calendar year before are compared: by the
    quantities of the year before (``laspeyres``), by those of the year (``paasche``) and
    by the geometric mean of both (``fisher``). ``price_index`` multiplies the latter up
    from 100 in the year before the first row of each unbroken run of years.
    """
    market, product = ("country_or_area", "flow"), ("comm_code", "quantity_name")
    priced = F.coalesce(F.col("quantity") != 0, F.lit(False))
    traded = (_selected_groups(records, priced, (*market, "year", *product),
                               F.sum("quantity").alias("_q1"), F.sum("trade_usd").alias("_v1"))
              .where("_v1 > 0"))
    by_year = Window.partitionBy(*market, *product).orderBy("year")
    compared = (traded.withColumn("_q0", F.lag("_q1").over(by_year)).withColumn("_v0", F.lag("_v1").over(by_year))
                .withColumn("_before", F.lag("year").over(by_year))
                .where(F.col("_before") == F.col("year") - 1))
    indices = (compared.groupBy(*market, "year")
               .agg(_rows().alias("n_products"),
                    F.try_divide(F.sum(F.try_divide(F.col("_v1") * F.col("_q0"), "_q1")), F.sum("_v0")).alias("laspeyres"),
                    F.try_divide(F.sum("_v1"), F.sum(F.try_divide(F.col("_v0") * F.col("_q1"), "_q0"))).alias("paasche"))
               .withColumn("fisher", F.sqrt(F.col("laspeyres") * F.col("paasche"))))
    # The year less its place is the same for all years of an unbroken run.
    run = F.col("year") - F.row_number().over(Window.partitionBy(*market).orderBy("year"))
    so_far = Window.partitionBy(*market, "_run").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return (indices.withColumn("_run", run)
            .withColumn("price_index", F.lit(100.0) * F.product("fisher").over(so_far)).drop("_run"))


ROUNDS_PER_TABLE = 5  # rounds after which the scores are written, so that plans stay short


def economic_complexity(records: DataFrame, rounds: int = 20) -> DataFrame:
    """How capable countries are by what they export, and how demanding commodities are by
    who exports them, per year: ``year``, ``side`` (``country`` or ``commodity``), ``name``
    and ``score``, 1 being the mean of a side.

    A country is linked with the codes whose share of its exports is at least their share
    of all exports. In each round a country's score becomes the sum of its codes' scores,
    and a code's score the reciprocal of the sum of its countries' reciprocal scores, so
    one weak exporter is enough to make a code undemanding. Countries and codes without
    export value are left out.

    The links are written once. Scores, one number for each name and year, are sent to
    them in each round if they are few enough, so that the links are only scanned.
    """
    exports = (_selected_groups(records, F.col("flow") == "Export", ("year", "country_or_area", "comm_code"),
                                F.sum("trade_usd").alias("_usd")))

    def total(*keys: str) -> Column:
        return F.sum("_usd").over(Window.partitionBy("year", *keys))

    advantage = F.try_divide(F.try_divide("_usd", total("country_or_area")), F.try_divide(total("comm_code"), total()))
    # Shares that are equal but for rounding count as equal.
    linked = exports.withColumn("_advantage", advantage).where(F.col("_advantage") >= 1 - 1e-9)
    country = F.struct(F.lit("country").alias("side"), F.col("country_or_area").alias("name"))
    code = F.struct(F.lit("commodity").alias("side"), F.col("comm_code").alias("name"))
    ends = F.array(F.struct(country.alias("to"), code.alias("from")), F.struct(code.alias("to"), country.alias("from")))
    links = cut_lineage(linked.select("year", F.explode(ends).alias("_e"))
                        .select("year", "_e.to.side", "_e.to.name", F.col("_e.from.name").alias("_from")), "export_links")

    # Each side's new scores are proportional to the other side's old ones, so dividing by
    # the mean once at the end gives the same as dividing in every round.
    is_country = F.col("side") == "country"
    scores = cut_lineage(links.select("year", "side", "name").distinct().withColumn("score", F.lit(1.0)), "complexity_scores")
    names, size = measure(scores)
    few = names <= BROADCAST_MAX_ROWS and size <= BROADCAST_MAX_BYTES
    for number in range(1, rounds + 1):
        given = scores.select("year", F.when(is_country, "commodity").otherwise("country").alias("side"),
                              F.col("name").alias("_from"), F.when(is_country, 1 / F.col("score")).otherwise(F.col("score"))
                              .alias("_given"))
        summed = (links.join(F.broadcast(given) if few else given, ["year", "side", "_from"])
                  .groupBy("year", "side", "name").agg(F.sum("_given").alias("_sum")))
        scores = summed.select("year", "side", "name",
                               F.when(is_country, F.col("_sum")).otherwise(1 / F.col("_sum")).alias("score"))
        if number % ROUNDS_PER_TABLE == 0:
            scores = cut_lineage(scores, "complexity_scores")
    mean = F.avg("score").over(Window.partitionBy("year", "side"))
    return scores.withColumn("score", F.col("score") / mean)
