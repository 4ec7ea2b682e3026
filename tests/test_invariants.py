"""Laws the jobs must keep, and plan shapes that matter at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from arearank.operators.sales import market_sales_rows
from arearank.plans import housing, model
from arearank.sources.tables import Tables
from tests.helpers import assert_same_rows, data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_known_and_unknown_names_split_every_part(spark):
    folder = data_dir("odd")
    t = Tables(spark, folder)
    parts = housing.resolved_sales(t.property_sales, t.area_alias, t.area_lookup)
    known = housing.canonical_sale_names(spark, folder).count()
    unknown = housing.unknown_area_names(spark, folder).agg(F.sum("line_count")).first()[0] or 0
    assert known + unknown == parts.count()


def test_summary_does_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    t = Tables(spark, folder)
    base = housing.build_recent_prices(t).collect()
    shuffled = Tables(spark, folder)
    sales = shuffled.property_sales.repartition(13, "neighborhood")
    from arearank.operators.names import resolve_area_names
    from arearank.operators.summaries import price_summary

    rows = resolve_area_names(market_sales_rows(sales), shuffled.area_alias, shuffled.area_lookup).where("known")
    other = price_summary(rows, ["name", "borough", "home_type"]).collect()
    assert_same_rows(base, other, ["summary"])


def test_ranks_are_in_range_or_masked(spark):
    detail = model.rank_areas(spark, data_dir("sf0.001"))
    for c in ("rank", "rank_predicted", "rank_testing"):
        bad = detail.where(~((F.col(c) == -1) | F.col(c).between(0, 99))).count()
        assert bad == 0
    unpriced = detail.where(F.col("mean_price") == -1)
    assert unpriced.where((F.col("rank") != -1) | (F.col("score_prediction") != -1)).count() == 0


def test_sale_plan_prunes_columns_and_stays_in_the_jvm(spark):
    t = Tables(spark, data_dir("sf0.001"))
    text = plan_text(housing.build_recent_prices(t))
    assert "EvalPython" not in text
    assert "HashAggregate" in text
    scans = [line for line in plan_text(market_sales_rows(t.property_sales)).splitlines() if "FileScan" in line]
    assert scans and all("address" not in line and "sale_price" in line for line in scans)


def test_budget_window_is_partitioned(spark):
    from arearank.operators.ranking import pick_within_budget

    rows = spark.createDataFrame(
        [("a", "One_Family", 1.0, 50.0, 0.1)], "name string, home_type string, price double, rank double, score double"
    )
    text = plan_text(pick_within_budget(rows))
    windows = [line for line in text.splitlines() if "Window" in line]
    assert windows and all("budget" in line for line in windows)
    assert "Join" not in text and "Cartesian" not in text


def test_hot_area_is_summarised_exactly(spark, tmp_path):
    # Made-up sale lines: one area holds a third of them, and some lines arrive twice.
    import random

    from arearank.operators.summaries import price_summary
    from arearank.sources.tables import SCHEMAS

    rng = random.Random(5)
    base = dict.fromkeys(SCHEMAS["property_sales"].fieldNames())
    rows = []
    for i in range(3000):
        hood = "ALDER PARK" if i % 3 == 0 else rng.choice(["BIRCH ROW", "CEDAR END/ALDER PARK", "ELM"])
        row = dict(base, source_file="f.csv", line_no=i, borough="1", neighborhood=hood,
                   building_class_category="01 ONE FAMILY DWELLINGS",
                   sale_price=f"${rng.randint(90_000, 900_000):,}", sale_date="3/4/2017")
        rows.append(row)
        if i % 50 == 0:
            rows.append(dict(row))
    sales = spark.createDataFrame(rows, SCHEMAS["property_sales"])
    lookup = spark.createDataFrame(
        [(n, "", "Eastmere", 1, 0.0, 0.0) for n in ("Alder Park", "Birch Row", "Elm")], SCHEMAS["area_lookup"]
    )
    aliases = spark.createDataFrame([], SCHEMAS["area_alias"])
    got = {r.name: (r.sale_count, r.min_price, r.max_price) for r in
           price_summary(housing.resolved_sales(sales, aliases, lookup).where("known"),
                         ["name", "borough", "home_type"]).collect()}
    want = {}
    for row in {r["line_no"]: r for r in rows}.values():
        price = float(row["sale_price"].replace("$", "").replace(",", ""))
        if price <= 100000:
            continue
        for part in row["neighborhood"].split("/")[:2]:
            name = part.strip().title()
            if name in ("Alder Park", "Birch Row", "Elm"):
                n, lo, hi = want.get(name, (0, float("inf"), float("-inf")))
                want[name] = (n + 1, min(lo, price), max(hi, price))
    assert got == want
