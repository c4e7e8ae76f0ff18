"""Fire-weather readings on made-up lines."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from landfall.operators import weather as ops
from landfall.sources.fire import burnt_area_records, fire_records
from tests.conftest import landing, rows

READINGS = [
    "0,0,mar,0,0,0,0,0,8.5,0,6.5",
    "0,0,mar,0,0,0,0,0,14.0,0,1.5",
    "0,0,aug,0,0,0,0,0,30.5,0,4.0,0,0",
    "0,0,jan,0,0,0,0,0,-3.0,0,2.0",
    "1,2,Mar,0,0,0,0,0,9,0,1,0,0,",
]


@pytest.fixture()
def readings(spark):
    return fire_records(landing(spark, READINGS), with_cell=True)


def test_max_by_month_keeps_true_maxima(readings):
    assert rows(ops.max_by_month(readings)) == [
        ["Mar", 1.0, 9.0], ["aug", 4.0, 30.5], ["jan", 2.0, -3.0], ["mar", 6.5, 14.0]]


def test_month_lines(readings):
    got = rows(ops.month_key_value_lines(ops.max_by_month(readings)))
    assert got == [["Mar\t1.0 9.0"], ["aug\t4.0 30.5"], ["jan\t2.0 -3.0"], ["mar\t6.5 14.0"]]


def test_large_values_render_like_java(spark):
    lines = ops.month_key_value_lines(ops.max_by_month(fire_records(landing(spark, [
        "0,0,jul,0,0,0,0,0,10000000,0,0.0001"]))))
    assert rows(lines) == [["jul\t1.0E-4 1.0E7"]]


def test_stats_and_cells(readings):
    stats = {r[0]: r[1:] for r in rows(ops.stats_by_month(readings))}
    assert stats["mar"] == [2, 11.25, 8.5, 14.0, 4.0, 1.5, 6.5]
    cells = rows(ops.max_by_cell_month(readings))
    assert [1, 2, "Mar", 1, 9.0, 1.0] in cells
    assert [0, 0, "mar", 2, 14.0, 6.5] in cells


def test_nan_is_ignored(spark):
    recs = fire_records(landing(spark, ["0,0,may,0,0,0,0,0,NaN,0,3", "0,0,may,0,0,0,0,0,5,0,NaN"]))
    assert rows(ops.max_by_month(recs)) == [["may", 3.0, 5.0]]
    stats = rows(ops.stats_by_month(recs))[0]
    assert stats[1:] == [2, 5.0, 5.0, 5.0, 3.0, 3.0, 3.0]


def test_short_line_fails(spark):
    with pytest.raises(PySparkException, match="no field 10"):
        fire_records(landing(spark, ["0,0,may,0,0,0,0,0,5,0"])).collect()


def test_bad_temp_fails(spark):
    with pytest.raises(PySparkException, match="temp"):
        ops.max_by_month(fire_records(landing(spark, ["0,0,may,0,0,0,0,0,hot,0,1"]))).collect()


@pytest.mark.parametrize("line", ["0,0,may,0,0,0,0,0,9,0,gale", "0,0,may,0,0,0,0,0,9,0"])
def test_bad_or_missing_wind_fails_the_quantiles_of_temperature(spark, line):
    with pytest.raises(PySparkException, match="wind"):
        ops.temp_quantiles_by_month_approx(fire_records(landing(spark, [line]))).collect()


def test_quantiles_against_exact_ranks(spark):
    temps = [float(t) for t in range(1, 201)]
    recs = fire_records(landing(spark, [f"0,0,jun,0,0,0,0,0,{t},0,1" for t in temps]))
    got = rows(ops.temp_quantiles_by_month_approx(recs))[0]
    n = len(temps)
    assert got[1] == n
    for q, value in zip((0.1, 0.5, 0.9), got[2:]):
        rank = sorted(temps).index(value) + 1
        assert abs(rank - q * n) <= 0.01 * n + 1
    assert got[2] <= got[3] <= got[4]
    assert not any(math.isnan(v) for v in got[2:])


def test_correlation_by_month(spark):
    # Made-up readings: a perfectly correlated month, an anti-correlated one
    # with a NaN reading left out, a month whose wind never changes, and a
    # month with a single reading.
    readings = spark.createDataFrame(
        [("jan", 1.0, 2.0), ("jan", 2.0, 4.0), ("jan", 3.0, 6.0),
         ("feb", 1.0, 3.0), ("feb", 2.0, 2.0), ("feb", 3.0, 1.0), ("feb", float("nan"), 9.0),
         ("mar", 1.0, 5.0), ("mar", 7.0, 5.0),
         ("apr", 4.0, 4.0)],
        "month string, temp double, wind double")
    got = {r[0]: (r[1], r[2]) for r in rows(ops.wind_temp_correlation_by_month(readings))}
    assert got["jan"][0] == 3 and got["jan"][1] == pytest.approx(1.0)
    assert got["feb"][0] == 3 and got["feb"][1] == pytest.approx(-1.0)
    assert got["mar"] == (2, None)
    assert got["apr"] == (1, None)


def test_temperature_outliers_by_month(spark):
    # Made-up readings: ten ordinary days and one very hot one in jul, a NaN
    # reading, and a month with a single reading (no deviation, no outlier).
    temps = [20.0] * 10 + [60.0]
    data = [(i, "jul", t, 1.0) for i, t in enumerate(temps)]
    data += [(50, "jul", float("nan"), 1.0), (60, "aug", 99.0, 1.0)]
    readings = spark.createDataFrame(data, "line_id bigint, month string, temp double, wind double")
    got = rows(ops.temp_outliers_by_month(readings))
    assert [r[:3] for r in got] == [[10, "jul", 60.0]]
    mean = sum(temps) / len(temps)
    assert got[0][3] == pytest.approx(mean)
    sd = math.sqrt(sum((t - mean) ** 2 for t in temps) / (len(temps) - 1))
    assert got[0][4] == pytest.approx(sd)


def test_months_with_only_nan_have_a_line(spark):
    readings = fire_records(landing(spark, ["0,0,mar,0,0,0,0,0,NaN,0,6.5", "0,0,jan,0,0,0,0,0,NaN,0,NaN"]))
    assert rows(ops.month_key_value_lines(ops.max_by_month(readings))) == [["jan\tnull null"], ["mar\t6.5 null"]]


def _burnt(spark, readings):
    lines = [f"1,1,mar,fri,0,0,0,0,{t},{h},{w},{r},{a}" for t, h, w, r, a in readings]
    # Made-up lines without an area: ended early, or with the field left empty.
    return burnt_area_records(landing(spark, lines + ["1,1,mar,fri,0,0,0,0,9,9,9", "1,1,mar,fri,0,0,0,0,9,9,9,9,"]))


def test_burnt_area_model_against_least_squares(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(18, 6, 300), rng.integers(15, 100, 300), rng.exponential(4, 300),
                         rng.binomial(1, 0.02, 300)])
    area = np.round(np.expm1(np.abs(0.4 + x @ [0.05, -0.002, 0.03, -0.3] + rng.normal(0, 0.3, 300))), 2)
    records = _burnt(spark, np.column_stack([x, area]))
    design, y = np.column_stack([np.ones(300), x]), np.log1p(area)
    fit, (errors,), *_ = np.linalg.lstsq(design, y)
    for copies in (1, 2):
        got = {r.term: r for r in ops.burnt_area_model(
            records.unionByName(records) if copies == 2 else records).collect()}
        assert [got[t].coefficient for t in ("intercept", "temp", "rh", "wind", "rain")] == pytest.approx(fit)
        assert {r.n for r in got.values()} == {300 * copies}
        assert got["temp"].r_squared == pytest.approx(1 - errors / np.sum((y - y.mean()) ** 2))


def test_burnt_area_model_without_spread_or_readings(spark):
    # It never rains here, and the temperature alone explains the area.
    dry = {r.term: r for r in ops.burnt_area_model(
        _burnt(spark, [(t, 50, 3, 0, repr(math.expm1(t / 10))) for t in (10, 20, 30)])).collect()}
    assert dry["temp"].coefficient == pytest.approx(0.1) and dry["rain"].coefficient == pytest.approx(0)
    assert dry["wind"].r_squared == pytest.approx(1)
    none = ops.burnt_area_model(_burnt(spark, [])).collect()
    assert len(none) == 5 and all((r.coefficient, r.n, r.r_squared) == (None, 0, None) for r in none)
    with pytest.raises(PySparkException, match="cannot parse rain"):
        ops.burnt_area_model(_burnt(spark, [(1, 2, 3, "wet", 5)]))


def test_danger_by_cell_month(spark):
    from landfall.sources.fire import moisture_records
    # Made-up codes; no fuel at all, little fuel, more than 80 of it.
    lines = landing(spark, ["1,2,mar,fri,0,0,0,5", "1,2,mar,sat,0,30,100,4", "1,2,Mar,sun,0,200,300,10"])
    got = {r[2]: r[3:] for r in rows(ops.danger_by_cell_month(moisture_records(lines)))}
    little = 0.8 * 30 * 100 / (30 + 0.4 * 100)
    spread = 0.1 * 4 * (0.626 * little ** 0.809 + 2)
    index = math.exp(2.72 * (0.434 * math.log(spread)) ** 0.647)
    assert got["mar"] == pytest.approx([2, (1 + index) / 2, index, 0.0272 * (1 + index ** 1.77) / 2])
    much = 200 - (1 - 0.8 * 300 / (200 + 0.4 * 300)) * (0.92 + (0.0114 * 200) ** 1.7)
    spread = 0.1 * 10 * 1000 / (25 + 108.64 * math.exp(-0.023 * much))
    index = math.exp(2.72 * (0.434 * math.log(spread)) ** 0.647)
    assert got["Mar"] == pytest.approx([1, index, index, 0.0272 * index ** 1.77])
    with pytest.raises(PySparkException, match="dc"):
        ops.danger_by_cell_month(moisture_records(landing(spark, ["1,2,mar,fri,0,0,dry,5"]))).collect()
