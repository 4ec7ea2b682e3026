"""Known answers for the column functions and small operators, on rows built here."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from arearank.functions.geo import point_latitude, point_longitude, precinct_number
from arearank.functions.ratios import momentum, period_change, trend_columns
from arearank.functions.rubric import parse_number_sql, percent_band_sql, row_mean_sql, tenure_band_sql
from arearank.functions.text import parse_money, title_name, year_from_date
from arearank.operators.names import name_parts
from arearank.operators.ranking import composite, rescale_columns
from arearank.operators.reports import forward_fill
from arearank.operators.sales import market_sales_rows
from arearank.operators.summaries import pivot_years
from arearank.settings import Weights
from arearank.sources.tables import SCHEMAS


def values(df, col):
    return [r[0] for r in df.select(col).collect()]


def test_parse_money(spark):
    df = spark.createDataFrame(
        [("$1,250,000.00 ",), ("-$5",), (" $ -  ",), ("$\t287,634",), (None,), ("abc",)], "s string"
    )
    assert values(df, parse_money("s")) == [1250000.0, 5.0, None, 287634.0, None, None]


def test_title_name_keeps_hyphen_parts_lower(spark):
    df = spark.createDataFrame([("  ALDER  birch-WEST ",), ("BIRCH-WEST",)], "s string")
    assert values(df, title_name("s")) == ["Alder  Birch-west", "Birch-west"]


def test_compound_name_keeps_two_parts(spark):
    df = spark.createDataFrame([("ALDER/BIRCH-WEST/CEDAR",), (None,), ("/",)], "neighborhood string")
    rows = name_parts(df).select("part_no", "part").collect()
    assert [(r.part_no, r.part) for r in rows] == [(1, "Alder"), (2, "Birch-west")]


def test_year_from_date(spark):
    df = spark.createDataFrame([("9/25/2017",), ("05/28/17",), ("2017-10-15",), (None,)], "d string")
    assert values(df, year_from_date("d")) == [2017, 17, None, None]


def test_precinct_number(spark):
    df = spark.createDataFrame(
        [("The 104th Precinct",), ("NYPD 7 Pct.",), ("Call the 34pct. desk line",),
         ("fields (no precinct listed)",), ("12 pct. and 9th precinct",)],
        "line string",
    )
    assert values(df, precinct_number("line")) == [104, 7, 34, None, 12]


def test_tenure_and_percent_bands(spark):
    df = spark.createDataFrame([(4.9,), (5.0,), (10.0,), (15.0,), (None,)], "y double")
    assert values(df, F.expr(tenure_band_sql("y"))) == [1, 2, 3, 4, None]
    df = spark.createDataFrame([(0.0,), (0.25,), (0.26,), (1.1,)], "x double")
    assert values(df, F.expr(percent_band_sql("x"))) == [0, 1, 2, 5]


def test_row_mean_ignores_nulls(spark):
    df = spark.createDataFrame([(4, None, 1), (None, None, None)], "a int, b int, c int")
    assert values(df, F.expr(row_mean_sql(["a", "b", "c"]))) == [2.5, None]


def test_momentum_and_changes(spark):
    df = spark.createDataFrame([(100.0, 120.0, 200.0), (5.0, 0.0, 0.0)], "y1 double, y2 double, y3 double")
    row = df.select(*[c.alias(k) for k, c in trend_columns("y1", "y2", "y3", latest=True).items()]).first()
    assert (row.avg, row.diff) == (110.0, 90.0)
    assert math.isclose(row.momentum, 0.45)
    assert math.isclose(row.prior_change, 1 / 6)
    assert math.isclose(row.latest_change, 0.4)
    assert values(df, period_change("y1", "y2"))[1] is None
    assert values(df, momentum("y1", "y2", "y3"))[1] is None


def test_composite_score(spark):
    df = spark.createDataFrame([(0.2, -0.1, 0.04)], "h double, c double, s double")
    got = values(df, composite(F.col("h"), F.col("c"), F.col("s"), Weights()))[0]
    assert math.isclose(got, 0.12)


def test_rescale_to_0_99(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (3.0,), (None,)], "x double")
    assert values(rescale_columns(df, {"r": "x"}), "r") == [0.0, 24.75, 99.0, None]
    flat = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert values(rescale_columns(flat, {"r": "x"}), "r") == [None, None]


def test_pivot_is_unweighted_mean(spark):
    df = spark.createDataFrame([("a", 2015, 100.0), ("a", 2015, 300.0), ("b", 2009, 5.0)], "k string, y int, v double")
    rows = {r.k: r for r in pivot_years(df, ["k"], "y", "v", [2015, 2016, 2017], "p").collect()}
    assert rows["a"].p2015 == 200.0
    assert rows["b"].p2015 is None and rows["b"].p2017 is None


def test_forward_fill_per_file(spark):
    df = spark.createDataFrame(
        [("a", 1, "1"), ("a", 2, None), ("a", 3, "5"), ("a", 4, " "), ("b", 1, None), ("b", 2, "7")],
        "f string, n int, k string",
    )
    rows = forward_fill(df, "k", "f", "n").orderBy("f", "n").collect()
    assert [r.k for r in rows] == ["1", "1", "5", "5", None, "7"]


def test_price_floor_and_classes(spark):
    # Made-up sale lines for the test; the second copy of line 2 is a re-delivery.
    base = dict.fromkeys(SCHEMAS["property_sales"].fieldNames())
    lines = []
    for line_no, price, klass in [
        (1, "100000", "01 ONE FAMILY DWELLINGS"),
        (2, "$100,001", "01 ONE FAMILY DWELLINGS   "),
        (2, "$100,001", "01 ONE FAMILY DWELLINGS   "),
        (3, "500000", "21 OFFICE BUILDINGS"),
        (4, "500000", None),
        (5, "$ -", "13 CONDOS - ELEVATOR APARTMENTS"),
    ]:
        row = dict(base, source_file="f", line_no=line_no, borough="3", neighborhood="X",
                   building_class_category=klass, sale_price=price, sale_date="1/2/2017")
        lines.append(row)
    df = spark.createDataFrame(lines, SCHEMAS["property_sales"])
    rows = market_sales_rows(df).collect()
    assert [(r.line_no, r.home_type, r.price, r.borough, r.sale_year) for r in rows] == [
        (2, "One_Family", 100001.0, "Southbank", 2017)
    ]


def test_bands_and_numbers_do_not_overflow(spark):
    from arearank.functions.rubric import parse_number

    # Made-up out-of-range rates, as a broken export might deliver them.
    df = spark.createDataFrame([("1e20",), ("N/A",), (" 0.5 ",)], "x string")
    parsed = df.select(parse_number("x").alias("v"))
    assert values(parsed, F.expr(percent_band_sql("v"))) == [None, None, 2]


def test_only_plain_numbers_are_read(spark):
    texts = ["12f", "NaN", "Infinity", "1e3", "$1,200.50 ", ".5", "7.", "0x1F", "1 2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    want = [None, None, None, 1000.0, 1200.5, 0.5, 7.0, None, None]
    assert [r[0] for r in df.select(parse_money("t")).collect()] == want
    assert [r[0] for r in df.select(F.expr(parse_number_sql("t"))).collect()][:4] == [None, None, None, 1000.0]


def test_points_need_two_numbers(spark):
    texts = ["POINT (-73.9 40.7)", "POINT (abc 40.7)", "POINT (1 NaN)", "40.7", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(point_longitude("t"), point_latitude("t")).collect()]
    assert got == [(-73.9, 40.7)] + [(None, None)] * 4


def test_words_after_any_white_space_are_capitalised(spark):
    df = spark.createDataFrame([("  OLD\tMILL row ",)], "t string")
    assert df.select(title_name("t")).first()[0] == "Old\tMill Row"
