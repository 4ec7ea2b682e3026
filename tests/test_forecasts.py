"""Price forecasts, changes of picks and checked loads on small rows with known answers."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from arearank.plans.housing import suggest_areas
from arearank.plans.model import best_areas_in_budget, compare_picks, forecast_levels, monthly_pick_changes, without_latest_month
from arearank.sources.raw_load import compare_load
from tests.helpers import data_dir


def test_forecast_matches_least_squares(spark):
    rng = np.random.default_rng(4)
    areas = {f"a{k}": {y: float(rng.integers(100, 900)) for y in range(2005, 2018) if rng.random() > 0.1} for k in range(30)}
    crimes = {n: {y: float(rng.integers(10, 99)) for y in range(2005, 2018)} for n in list(areas)[:25]}

    def change(series, year):
        before, after = series.get(year - 1), series.get(year)
        return None if before is None or not after else (after - before) / after

    rows = [
        (change(p, y), 1.0, change(p, y - 1), change(crimes.get(n, {}), y - 1)) for n, p in areas.items() for y in range(2007, 2018)
    ]
    used = np.array([r for r in rows if None not in r])
    fit = np.linalg.lstsq(used[:, 1:], used[:, 0], rcond=None)[0]
    levels = spark.createDataFrame([(n, "B", p) for n, p in areas.items()], "name string, borough string, levels map<int,double>")
    totals = spark.createDataFrame(list(crimes.items()), "name string, totals map<int,double>")
    got = {r["name"]: r for r in forecast_levels(levels, totals).collect()}
    assert set(got) == {n for n, p in areas.items() if 2017 in p}
    for n, r in got.items():
        p, c = change(areas[n], 2017), change(crimes.get(n, {}), 2017)
        if p is None or c is None:
            assert r.forecast_change is None and r.forecast_level is None
        else:
            want = float(fit @ [1.0, p, c])
            assert r.forecast_change == pytest.approx(want)
            assert r.forecast_level == pytest.approx(areas[n][2017] / (1 - want))


def test_no_forecast_without_history(spark):
    levels = spark.createDataFrame([("a", "B", {2017: 5.0})], "name string, borough string, levels map<int,double>")
    totals = spark.createDataFrame([], "name string, totals map<int,double>")
    assert [tuple(r) for r in forecast_levels(levels, totals).collect()] == [("a", "B", 5.0, None, None, None, None)]


def test_changes_of_picks(spark):
    schema = "budget double, home_type string, place int, name string"
    before = spark.createDataFrame([(1.0, "t", 1, "a"), (1.0, "t", 3, "a"), (1.0, "t", 2, "b"), (1.0, "t", 4, "c"), (1.0, "t", 5, "e")], schema)
    now = spark.createDataFrame([(1.0, "t", 2, "a"), (1.0, "t", 1, "b"), (1.0, "t", 3, "d"), (1.0, "t", 5, "e")], schema)
    got = {r["name"]: (r.place_before, r.place_now, r.change) for r in compare_picks(before, now).collect()}
    assert got == {
        "a": (1, 2, "down"), "b": (2, 1, "up"), "c": (4, None, "left"), "d": (None, 3, "entered"), "e": (5, 5, "same")
    }


def test_latest_month_is_cut_in_utc(spark):
    times = [datetime(2018, 5, 31, 23, 59, 59, tzinfo=timezone.utc), datetime(2018, 6, 1, tzinfo=timezone.utc), None]
    sales = spark.createDataFrame(list(enumerate(times)), "line_no int, received_at timestamp")
    assert sorted(r.line_no for r in without_latest_month(sales).collect()) == [0, 2]
    assert without_latest_month(sales.where("line_no = 2")).count() == 1


def test_present_places_are_the_picks(spark):
    folder = data_dir("sf0.001")
    changes = monthly_pick_changes(spark, folder).where("place_now IS NOT NULL")
    picks = best_areas_in_budget(spark, folder).groupBy("budget", "home_type", "name").agg(F.min("place"))
    assert set(map(tuple, changes.select("budget", "home_type", "name", "place_now").collect())) == set(map(tuple, picks.collect()))


def test_suggestions_ignore_case_and_take_the_smaller_name(spark):
    lookup = spark.createDataFrame([("Elm Park", "X"), ("Elk Park", "X"), ("Oak", "Y")], "name string, borough string")
    aliases = spark.createDataFrame([("Old Yard", "Elm Park")], "alias string, canonical string")
    names = spark.createDataFrame(
        [("ELX PARK", "X"), ("old yards", "X"), ("Oak", "X"), ("Elm Park", "Z"), ("É", None)], "name string, borough string"
    )
    got = {r["name"]: (r.suggestion, r.distance) for r in suggest_areas(names, aliases, lookup).collect()}
    assert got == {
        "ELX PARK": ("Elk Park", 1), "old yards": ("Elm Park", 1), "Oak": ("Elk Park", 6), "Elm Park": (None, None), "É": (None, None)
    }


def test_load_comparison_counts_repeated_rows(spark):
    schema = "file string, a string, b string"
    given = spark.createDataFrame([("x", None, "1"), ("x", None, "1"), ("x", "", "1"), ("y", " q", None)], schema)
    loaded = spark.createDataFrame([("x", None, "1"), ("x", "1", None), ("x", "", "1"), ("z", "n", "n")], schema)
    got = {tuple(r) for r in compare_load("t", given, loaded, F.col("file")).collect()}
    assert got == {("t", "x", 3, 1, 1), ("t", "y", 0, 1, 0), ("t", "z", 1, 0, 1)}
