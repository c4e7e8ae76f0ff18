"""Trade records and reports on small made-up exports (all rows invented)."""

import datetime as dt
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from landfall.operators import deliveries
from landfall.operators import trade as ops
from landfall.sources.trade import parse_trade_lines, trade_records
from tests.conftest import landing, landing_files, rows

HEADER = "country_or_area;year;comm_code;commodity;flow;trade_usd;weight_kg;quantity_name;quantity;category"

# Made-up export: a repeated header, an unbalanced quote, a lower-case
# country, empty quantities and a group with no positive value.
EXPORT = [
    HEADER,
    "Brazil;2016;010111;Horses, live;Export;100;10;Number of items;4;animals",
    "Brazil;2016;010410;Sheep, live;Export;300;30;Number of items;;animals",
    "Brazil;2016;090111;Coffee;Import;50;5;Kilograms;5;coffee",
    "Brazil;2015;090111;Coffee;Export;20000000;900;Kilograms;900;coffee",
    'brazil;2015;730410;"Pipe;Export;40;2;Kilograms;2;steel',
    HEADER,
    "Chile;2016;010111;Horses, live;Export;550;20;Number of items;6;animals",
    "Chile;2016;999999;Other;Re-Export;0;;No Quantity;;other",
]


@pytest.fixture()
def records(spark):
    return trade_records(landing(spark, EXPORT))


def test_records_parse_by_position(records):
    got = rows(records.select("country_or_area", "year", "commodity", "quantity"))
    assert ["brazil", 2015, '"Pipe', 2.0] in got
    assert ["Brazil", 2016, "Sheep, live", None] in got
    assert len(got) == 7


def test_count_for_country(records):
    assert rows(ops.count_for_country(records)) == [["Brazil", 4]]
    assert rows(ops.count_for_country(records, "Peru")) == []


def test_count_by_year(records):
    assert rows(ops.count_by_year(records)) == [[2015, 2], [2016, 5]]


def test_quantity_by_flow(records):
    assert rows(ops.quantity_by_flow(records)) == [["Export", 10.0], ["Import", 5.0], ["Re-Export", 0.0]]


def test_avg_value_by_year(records):
    assert rows(ops.avg_value_by_year(records)) == [[2015, 10000020.0], [2016, 200.0]]


def test_avg_value_by_unit_category_year(records):
    assert rows(ops.avg_value_by_unit_category_year(records)) == [
        ["Kilograms", "coffee", 2015, 1, 20000000.0], ["Number of items", "animals", 2016, 2, 200.0]]


def test_max_value_by_unit_year(records):
    assert rows(ops.max_value_by_unit_year(records)) == [
        ["Kilograms", 2015, 20000000.0], ["Kilograms", 2016, 50.0],
        ["No Quantity", 2016, 0.0], ["Number of items", 2016, 550.0]]


def test_count_by_flow_year(records):
    assert rows(ops.count_by_flow_year(records)) == [
        ["Export", 2015, 2], ["Export", 2016, 3], ["Import", 2016, 1], ["Re-Export", 2016, 1]]


def test_header_only_gives_no_rows(spark):
    recs = trade_records(landing(spark, [HEADER, HEADER]))
    for report in (ops.count_for_country, ops.count_by_year, ops.quantity_by_flow, ops.avg_value_by_year,
                   ops.avg_value_by_unit_category_year, ops.max_value_by_unit_year, ops.count_by_flow_year):
        assert report(recs).count() == 0


def test_short_row_counts_by_year_but_fails_value_reports(spark):
    recs = trade_records(landing(spark, [HEADER, "Brazil;2016"]))
    assert rows(ops.count_by_year(recs)) == [[2016, 1]]
    with pytest.raises(PySparkException, match="no field 5"):
        ops.avg_value_by_year(recs).collect()


def test_empty_trade_usd_fails(spark):
    recs = trade_records(landing(spark, ["Peru;2016;1;x;Export;;1;Kilograms;1;c"]))
    with pytest.raises(PySparkException, match="trade_usd"):
        ops.avg_value_by_year(recs).collect()


def test_nan_value(spark):
    recs = trade_records(landing(spark, ["Peru;2016;1;x;Export;NaN;1;Kilograms;1;c",
                                         "Peru;2016;1;x;Export;5;1;Kilograms;1;c"]))
    assert rows(ops.max_value_by_unit_year(recs)) == [["Kilograms", 2016, 5.0]]
    assert math.isnan(ops.avg_value_by_year(recs).first()["avg_trade_usd"])
    assert rows(ops.max_value_records_by_unit_year(recs).select("trade_usd")) == [[5.0]]


def test_flows_with_equal_java_hashes_stay_apart(spark):
    # "Aa" and "BB" have the same Java hash code.
    recs = trade_records(landing(spark, ["P;2016;1;x;Aa;1;;u;;c", "P;2016;1;x;BB;1;;u;;c"]))
    assert rows(ops.count_by_flow_year(recs)) == [["Aa", 2016, 1], ["BB", 2016, 1]]


def test_zero_padded_year_is_the_same_year(spark):
    recs = trade_records(landing(spark, ["P;2016;1;x;F;1;;u;;c", "P;02016;1;x;F;1;;u;;c"]))
    assert rows(ops.count_by_year(recs)) == [[2016, 2]]


def test_non_numeric_year_fails(spark):
    recs = trade_records(landing(spark, ["P;20x6;1;x;F;1;;u;;c"]))
    with pytest.raises(PySparkException, match="year"):
        ops.count_by_year(recs).collect()


def test_footnote_and_trailing_semicolon(spark):
    parsed = parse_trade_lines(landing(spark, [
        "P;2016;1;x;F;1;;u;;c;see note 4; confidential",
        "P;2016;1;x;F;1;;u;;c;",
        "P;2016;1;x;F;1;;u;;c",
        "P;2016;1;x;F",
        "P;2016;1;x;F;abc;;u;;c",
        "P;2016;1;x;F;1;w;u;;c",
    ]))
    got = rows(parsed.select("line_no", "footnote", "error"), "line_no")
    assert got == [[1, "see note 4; confidential", None], [2, None, None], [3, None, None],
                   [4, None, "too few fields"], [5, None, "trade_usd is not a number"],
                   [6, None, "weight_kg is not a number"]]


def test_extended_reports(records):
    assert rows(ops.count_by_country(records)) == [["Brazil", 4], ["Chile", 2], ["brazil", 1]]
    rollup = rows(ops.value_rollup_by_year_flow(records).where("level = 'all'"))
    assert rollup == [["all", None, None, 7, 20001040.0]]
    years = rows(ops.value_rollup_by_year_flow(records).where("level = 'year'").select("year", "n"))
    assert years == [[2015, 2], [2016, 5]]
    balance = rows(ops.flow_balance_by_country_year(records).where("country_or_area = 'Brazil'"))
    assert balance == [["Brazil", 2015, 20000000.0, 0.0, 20000000.0], ["Brazil", 2016, 400.0, 50.0, 350.0]]
    share = {(r[0], r[1]): r[3] for r in rows(ops.country_share_by_year(records))}
    assert share[(2016, "Brazil")] == pytest.approx(450 / 1000)
    assert share[(2016, "Chile")] == pytest.approx(550 / 1000)


def test_category_entropy(records):
    got = {r[0]: r[1:] for r in rows(ops.category_entropy_by_country(records))}
    assert got["Brazil"][:2] == [4, 2]
    assert got["Brazil"][2] == pytest.approx(1.0)
    assert got["brazil"] == [1, 1, 0.0]


def test_max_value_records_keeps_ties(spark):
    recs = trade_records(landing(spark, ["A;2016;1;x;F;7;;u;;c", "B;2016;2;x;F;7;;u;;c",
                                         "C;2016;3;x;F;3;;u;;c", "A;2016;1;x;F;7;;u;;c"]))
    got = rows(ops.max_value_records_by_unit_year(recs).select("line_id", "country_or_area"))
    assert got == [[1, "A"], [2, "B"], [4, "A"]]


def test_latest_revision_prefers_later_arrival(spark):
    import datetime as dt
    from tests.conftest import landing_files
    early = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
    late = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    lines = landing_files(spark, {
        "a": (["P;2016;1;x;F;10;;u;1;c", "Q;2016;1;x;F;1;;u;;c"], early),
        "b": (["P;2016;1;x;F;12;;u;;c"], late),
    })
    got = rows(ops.latest_revision(trade_records(lines)).select("country_or_area", "line_id", "trade_usd",
                                                                "quantity", "versions"))
    assert got == [["P", 3, 12.0, None, 2], ["Q", 2, 1.0, None, 1]]


def test_unit_value_and_distinct_commodities(records):
    unit = rows(ops.unit_value_by_commodity_year(records).where("comm_code = '090111'"))
    assert unit == [["090111", "Kilograms", 2015, 1, 20000000.0, 900.0, 20000000.0 / 900],
                    ["090111", "Kilograms", 2016, 1, 50.0, 5.0, 10.0]]
    assert rows(ops.distinct_commodities_by_country(records)) == [
        ["Brazil", 3, 4], ["Chile", 2, 2], ["brazil", 1, 1]]


def test_top_commodities_rank_by_total_value(spark):
    # Made-up records: code 2 wins on its summed value, codes 3 and 4 tie and
    # go by code, code 5 has only a NaN value and ranks last.
    recs = trade_records(landing(spark, [
        "A;2016;1;x;F;5;;u;;c", "A;2016;2;x;F;4;;u;;c", "A;2016;2;x;F;4;;u;;c",
        "A;2016;4;x;F;3;;u;;c", "A;2016;3;x;F;3;;u;;c", "A;2016;5;x;F;NaN;;u;;c",
        "A;2017;9;x;F;1;;u;;c"]))
    got = rows(ops.top_commodities_by_country_year(recs, k=5))
    assert got == [["A", 2016, 1, "2", 2, 8.0], ["A", 2016, 2, "1", 1, 5.0],
                   ["A", 2016, 3, "3", 1, 3.0], ["A", 2016, 4, "4", 1, 3.0],
                   ["A", 2016, 5, "5", 1, None], ["A", 2017, 1, "9", 1, 1.0]]
    assert [r[2] for r in rows(ops.top_commodities_by_country_year(recs, k=2))] == [1, 2, 1]


def test_value_change_against_the_year_before(spark):
    # Made-up records: a gap year (2018 has no 2017 to compare with) and a
    # year after a zero total.
    recs = trade_records(landing(spark, [
        "A;2015;1;x;F;0;;u;;c", "A;2016;1;x;F;10;;u;;c", "A;2016;2;x;F;30;;u;;c",
        "A;2018;1;x;F;20;;u;;c", "B;2016;1;x;F;8;;u;;c", "B;2017;1;x;F;6;;u;;c"]))
    got = rows(ops.value_change_by_country_year(recs))
    assert got == [["A", 2015, 0.0, None, None, None], ["A", 2016, 40.0, 0.0, 40.0, None],
                   ["A", 2018, 20.0, None, None, None], ["B", 2016, 8.0, None, None, None],
                   ["B", 2017, 6.0, 8.0, -2.0, -0.25]]


def _received(day):
    return dt.datetime(2020, 1, day, tzinfo=dt.timezone.utc)


def test_record_history(spark):
    # Made-up deliveries of one record: a value, its repeat, two corrections on one day
    # (the greater line_id counts), a return to the first value; and an emptied quantity.
    record = "P;2016;1;x;F;{};;u;{};c".format
    lines = landing_files(spark, {
        "a": ([record(10, 1)], _received(1)), "b": ([record(10, 1)], _received(2)),
        "c": ([record(7, 1), record(12, 1)], _received(3)), "d": ([record(10, 1)], _received(4)),
        "e": ([record(10, "")], _received(5)), "f": ([record(10, "")], _received(6)),
        "g": (["Q;02016;1;x;F;NaN;;u;;c"], _received(1)), "h": (["Q;2016;1;x;F;NaN;;u;;c"], _received(2)),
    })
    got = ops.record_history(trade_records(lines))
    assert got.columns == ["country_or_area", "year", "comm_code", "flow", "quantity_name", "version",
                           "trade_usd", "quantity", "valid_from", "valid_to"]
    days = got.select("country_or_area", "version", "trade_usd", "quantity", F.dayofmonth("valid_from"),
                      F.dayofmonth("valid_to"))
    found = rows(days)
    assert found[:4] == [["P", 1, 10.0, 1.0, 1, 3], ["P", 2, 12.0, 1.0, 3, 4], ["P", 3, 10.0, 1.0, 4, 5],
                         ["P", 4, 10.0, None, 5, None]]
    assert len(found) == 5 and found[4][:2] == ["Q", 1] and found[4][4:] == [1, None]


def test_comparative_advantage(spark):
    # Exports of 2016: A sells 30 of x and 10 of y, B 10 of x and 50 of y; C sells for nothing.
    lines = ["A;2016;1;;Export;10;;u;;x", "A;2016;1;;Export;20;;u;;x", "A;2016;1;;Export;10;;u;;y",
             "B;2016;1;;Export;10;;u;;x", "B;2016;1;;Export;50;;u;;y", "B;2016;1;;Import;99;;u;;x",
             "C;2016;1;;Export;0;;u;;x", "C;2015;1;;Export;0;;u;;x"]
    assert rows(ops.comparative_advantage(trade_records(landing(spark, lines)))) == [
        ["A", "x", 2016, 30.0, 0.75, 0.4, 0.75 / 0.4], ["A", "y", 2016, 10.0, 0.25, 0.6, 0.25 / 0.6],
        ["B", "x", 2016, 10.0, 10 / 60, 0.4, 10 / 60 / 0.4], ["B", "y", 2016, 50.0, 50 / 60, 0.6, 50 / 60 / 0.6],
        ["C", "x", 2015, 0.0, None, None, None], ["C", "x", 2016, 0.0, None, 0.4, None]]


@pytest.mark.parametrize("report", [ops.quantity_by_flow, ops.avg_value_by_unit_category_year,
                                    ops.unit_value_by_commodity_year, ops.comparative_advantage])
def test_reports_check_the_fields_they_read_in_every_record(spark, report):
    def run(line):
        return rows(report(trade_records(landing(spark, ["Brazil;2016;1;x;Export;1;;u;3;c", line]))))

    expected = run("Brazil;2016;1;x;Export;1;;u;3;c")
    # A weight that none of them reads may be wrong; a year, and a quantity or value, may not,
    # also in a record that the report doesn't select.
    assert run("Brazil;2016;1;x;Export;1;heavy;u;3;c") == expected
    with pytest.raises(PySparkException, match="cannot parse year"):
        run("Peru;long ago;1;x;Import;1;;u;;c")
    field = "quantity" if report in (ops.quantity_by_flow, ops.unit_value_by_commodity_year) else "trade_usd"
    with pytest.raises(PySparkException, match=f"cannot parse {field}"):
        run("Peru;2015;1;x;Import;" + ("1;;u;many;c" if field == "quantity" else "much;;u;0;c"))


def test_estimates_count_empty_codes_and_medians_are_exact_on_few_records(spark):
    lines = [f"P;2016;{code};x;F;{usd};;u;;c" for code, usd in [("1", 3), ("", 1), ("1", 8), ("", 2), ("2", 100)]]
    records = trade_records(landing(spark, lines))
    (row,) = ops.distinct_commodities_approx(records).collect()
    assert (row["country_or_area"], row["n"], round(row["n_commodities"])) == ("P", 5, 3)
    assert rows(ops.value_median_by_year_approx(records)) == [[2016, 5, 3.0]]


def test_country_summaries_by_hand(records):
    assert rows(ops.summary_by_country_year(records))[:2] == [
        ["Brazil", 2015, 1, 20000000.0, 20000000.0, 20000000.0, 900.0, 0],
        ["Brazil", 2016, 3, 450.0, 150.0, 300.0, 9.0, 1]]
    assert ["Export", 2016, 10.0] in rows(ops.quantity_by_flow_year(records))
    assert ["Brazil", "Export", "Number of items", "animals", 2016, 2, 400.0, 200.0] in rows(
        ops.avg_value_by_country_flow_unit_category_year(records))


def test_audit_and_distinct_lines_by_hand(spark):
    lines = landing_files(spark, {
        "a": ([HEADER, "P;2016;1;x;F;1;;u;;c", "P;2014;1;x;F;1;5;u;5;c", "P;20"], _received(2)),
        "b": (["P;2016;1;x;F;1;;u;;c", "P;2016;1;x;F;1;;u;;c"], _received(1))})
    audit = rows(deliveries.line_audit(lines).drop("received_at"))
    assert audit == [["a", 4, 1, 3, 1, 1, 1, 20, 2016], ["b", 2, 0, 2, 0, 2, 2, 2016, 2016]]
    distinct = rows(deliveries.distinct_lines(lines).select("line", "copies", "line_id", F.dayofmonth("received_at")))
    assert distinct == [["P;20", 1, 4, 2], ["P;2014;1;x;F;1;5;u;5;c", 1, 3, 2], ["P;2016;1;x;F;1;;u;;c", 3, 5, 1]]


# Made-up records: year;code;flow;value;unit;quantity of one country each.
def _traded(spark, *stated, country="Peru"):
    return trade_records(landing(spark, ["{};{};{};x;{};{};;{};{};c".format(country, *row) for row in stated]))


def test_revision_triangle(spark):
    def when(year):
        return dt.datetime(year, 12, 31, 23, 59, tzinfo=dt.timezone.utc)
    lines = landing_files(spark, {
        "first": (["Peru;2015;1;x;Export;100;;kg;1;c", "Peru;2015;2;x;Export;7;;kg;1;c"], when(2016)),
        "corrected": (["Peru;2015;1;x;Export;40;;kg;1;c", "Peru;2015;1;x;Export;50;;kg;1;c"], when(2018)),
        "other": (["Peru;2017;1;x;Import;3;;kg;1;c"], when(2019)),
    })
    assert rows(ops.revision_triangle(trade_records(lines))) == [
        ["Export", 2015, 2016, 2, 107.0], ["Export", 2015, 2017, 2, 107.0],
        ["Export", 2015, 2018, 2, 57.0], ["Export", 2015, 2019, 2, 57.0],
        ["Import", 2017, 2019, 1, 3.0]]


def test_price_index(spark):
    got = rows(ops.price_index(_traded(
        spark,
        (2010, "a", "Export", 10, "kg", 10), (2010, "b", "Export", 10, "kg", 5), (2010, "c", "Export", 5, "kg", ""),
        # Prices double and stay; much more of the second is sold.
        (2011, "a", "Export", 20, "kg", 10), (2011, "b", "Export", 60, "kg", 30), (2011, "c", "Export", 5, "kg", 5),
        (2012, "a", "Export", 4, "kg", 1), (2012, "a", "Export", 9, "kg", 0), (2012, "a", "Export", 9, "items", 3),
        (2014, "a", "Export", 4, "kg", 1), (2015, "a", "Export", 2, "kg", 1))))
    fisher = math.sqrt(30 / 20 * 80 / 70)
    assert [r[:4] for r in got] == [["Peru", "Export", 2011, 2], ["Peru", "Export", 2012, 1], ["Peru", "Export", 2015, 1]]
    assert [r[4:] for r in got] == [pytest.approx([30 / 20, 80 / 70, fisher, 100 * fisher]),
                                    pytest.approx([2, 2, 2, 200 * fisher]), pytest.approx([0.5, 0.5, 0.5, 50])]


def test_economic_complexity(spark):
    both = _traded(spark, (2010, "rare", "Export", 50, "kg", 1), (2010, "common", "Export", 50, "kg", 1),
                   (2010, "none", "Export", 0, "kg", 1), (2010, "common", "Import", 900, "kg", 1))
    one = _traded(spark, (2010, "common", "Export", 100, "kg", 1), country="Chile")
    got = {(r[1], r[2]): r[3] for r in rows(ops.economic_complexity(both.unionByName(one), rounds=1))}
    # Peru sells more than its share of the rare code only, Chile of the common one.
    assert got == {("country", "Peru"): 1.0, ("country", "Chile"): 1.0, ("commodity", "rare"): 1.0, ("commodity", "common"): 1.0}
    even = _traded(spark, *[(2010, code, "Export", 1, "kg", 1) for code in "ab"])
    more = _traded(spark, (2010, "b", "Export", 1, "kg", 1), country="Chile")
    wide = _traded(spark, (2010, "c", "Export", 1, "kg", 1), (2010, "a", "Export", 1, "kg", 1), country="Cuba")
    got = {r[2]: r[3] for r in rows(ops.economic_complexity(even.unionByName(more).unionByName(wide), rounds=2))}
    # Links: Peru a and b, Chile b, Cuba a and c. After one round 2, 1, 2 and 1/2, 1/2, 1.
    countries, codes = {"Peru": 1.0, "Chile": 0.5, "Cuba": 1.5}, {"a": 1.0, "b": 2 / 3, "c": 2.0}
    assert got == pytest.approx({**{name: score / 1.0 for name, score in countries.items()},
                                 **{name: score / (11 / 9) for name, score in codes.items()}})
