"""Operators checked against brute force on rows built here and on the test tables."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from arearank.operators.nearest import nearest_centroid
from arearank.operators.ranking import pick_within_budget
from arearank.operators.reports import forward_fill
from arearank.operators.sequence import sequence_ids
from arearank.plans import crime, housing, model, schools
from arearank.plans.places import build_map_layer
from arearank.sources.tables import SCHEMAS, Tables
from tests.helpers import data_dir


def brute_nearest(points, cents):
    out = []
    for x, y in points:
        if x is None or y is None:
            out.append(None)
            continue
        best = min(((x - cx) * (x - cx) + (y - cy) * (y - cy), n) for n, cx, cy in cents)
        out.append(best[1])
    return out


def test_nearest_ties_go_to_smaller_name(spark):
    cents = spark.createDataFrame([("Beta", 0.0, 0.0), ("Alpha", 2.0, 0.0)], "name string, longitude double, latitude double")
    pts = spark.createDataFrame([(1.0, 0.0), (1.9, 0.0), (None, 1.0)], "longitude double, latitude double")
    got = {r.longitude: r.name for r in nearest_centroid(pts, cents).collect()}
    assert got == {1.0: "Alpha", 1.9: "Alpha", None: None}


def test_nearest_agrees_with_brute_force(spark):
    rng = random.Random(7)
    cents = [(f"c{i:03d}", rng.uniform(-74.3, -73.7), rng.uniform(40.5, 40.9)) for i in range(60)]
    cents.append(("c999", cents[0][1], cents[0][2]))  # a duplicate location: tie by name
    pts = [(rng.uniform(-74.5, -73.5), rng.uniform(40.3, 41.1)) for _ in range(400)]
    pts += [(cents[0][1], cents[0][2]), (None, 40.6)] * 2
    pts += [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(200)] + [(1e6, -1e6), (0.0, -0.0)]
    cents += [("far", 500.0, -300.0), ("south", 10.0, -60.0)]
    cdf = spark.createDataFrame(cents, "name string, longitude double, latitude double")
    pdf = spark.createDataFrame(pts, "longitude double, latitude double").withColumn("i", F.monotonically_increasing_id())
    want = brute_nearest(pts, cents)
    assert [r.name for r in nearest_centroid(pdf, cdf).orderBy("i").collect()] == want
    assert {r.name for r in nearest_centroid(pdf, cdf.limit(0)).collect()} == {None}


def test_sequence_ids_are_consecutive_in_order(spark):
    rng = random.Random(3)
    df = spark.range(120_000).select(
        (F.xxhash64("id") % 5000).cast("int").alias("k"),
        F.when(F.col("id") % 3 > 0, (F.col("id") % 3).cast("string")).alias("s"),
        F.repeat(F.lit("x"), 40).alias("extra"),
    ).repartition(7)
    order = [F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first()]
    got = sequence_ids(df, order, "rid", start=1).orderBy("rid").collect()
    assert [r.rid for r in got] == list(range(1, 120_001))
    keys = [(r.k, "" if r.s is None else "~" + r.s) for r in got]
    assert keys == sorted(keys)


def test_budget_pick_keeps_ties_and_budget(spark):
    rows = [(99.0, 500.0), (85.0, 400.0), (85.0, 300.0), (70.0, 100.0), (9.5, 100.0), (-1.0, -1.0)]
    df = spark.createDataFrame(
        [(f"n{i}", "One_Family", p, r, 0.0) for i, (r, p) in enumerate(rows)],
        "name string, home_type string, price double, rank double, score double",
    )
    got = pick_within_budget(df, k=2, budgets=[500.0]).collect()
    assert sorted((r.place, r.rank, r.price) for r in got) == [(1, 85.0, 300.0), (1, 85.0, 400.0), (2, 70.0, 100.0)]


def test_balanced_panel_rules(spark, tmp_path):
    # Made-up school rows: school A lacks 2016; school B has two report kinds each year.
    from arearank.sources.tables import SCHEMAS

    def report(kind, year, dbn, rating):
        row = dict.fromkeys(SCHEMAS["school_reports"].fieldNames())
        row.update(report_file=f"{kind}_{year - 1}_{year}.csv", dbn=dbn, trust=rating)
        return row

    def location(year, dbn, n):
        cell = '["{\\"address\\": \\"1 A ST\\"}", "40.6", "-74.0"]'
        return (year, n, [None] * 9 + [f" {dbn} ", cell])

    reports = [report("ems", y, "A", "Meeting Target") for y in (2015, 2017)]
    reports += [report(k, y, "B", r) for y in (2015, 2016, 2017) for k, r in (("ems", "Meeting Target"), ("hs", "Exceeding Target"))]
    locs = [location(y, d, i) for i, (y, d) in enumerate((y, d) for y in (2015, 2016, 2017) for d in ("A", "B"))]
    base = tmp_path / "data"
    spark.createDataFrame(reports, SCHEMAS["school_reports"]).write.parquet(str(base / "school_reports.parquet"))
    spark.createDataFrame(locs, SCHEMAS["school_location_rows"]).write.parquet(str(base / "school_location_rows.parquet"))
    panel = schools.school_panel(spark, str(base)).collect()
    assert len(panel) == 8
    assert {r.dbn for r in panel} == {"B"}


def test_approx_median_is_a_group_price_within_rank_bound(spark):
    folder = data_dir("sf0.01")
    t = Tables(spark, folder)
    rows = housing.resolved_sales(t.property_sales, t.area_alias, t.area_lookup).where("known")
    prices = {}
    for r in rows.select("name", "borough", "home_type", "price").collect():
        prices.setdefault((r.name, r.borough, r.home_type), []).append(r.price)
    for r in housing.approx_median_price(spark, folder).collect():
        group = sorted(prices[(r.name, r.borough, r.home_type)])
        n = len(group)
        assert r.sale_count == n
        assert r.median_price in group
        ranks = [i + 1 for i, v in enumerate(group) if v == r.median_price]
        target = math.ceil(n / 2)
        assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_fit_weights_match_least_squares(spark):
    folder = data_dir("sf0.01")
    detail = model.rank_areas(spark, folder)
    cols = ["housing_prior_change", "crime_prior_change", "school_prior_change", "housing_latest_change"]
    rows = detail.select("name", "borough", *cols).distinct().dropna(subset=cols).collect()
    x = np.array([[r[c] for c in cols[:3]] for r in rows])
    y = np.array([r[cols[3]] for r in rows])
    coef = np.linalg.lstsq(x, y, rcond=None)[0]
    got = model.fit_score_weights(spark, folder).first()
    assert got.rows_used == len(rows)
    assert np.allclose([got.w_housing, -got.w_crime, got.w_school], coef, rtol=1e-6, atol=1e-9)


def test_walk_forward_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    levels = {}
    for r in housing.price_history(spark, folder).collect():
        levels[(r.name, r.borough, r.year)] = r.level
    pairs = {(n, b) for n, b, _ in levels}
    want = {}
    for end in range(2007, 2018):
        rows = []
        for n, b in pairs:
            l0, l1, l2 = (levels.get((n, b, end - d)) for d in (2, 1, 0))
            if None in (l0, l1, l2) or 0 in (l0, l1, l2):
                continue
            rows.append((n, b, (l1 - l0) / l1, (l2 - l1) / l2))
        for k in (10, 20):
            p = {(n, b) for n, b, _, _ in sorted(rows, key=lambda r: (-r[2], r[0], r[1]))[:k]}
            q = {(n, b) for n, b, _, _ in sorted(rows, key=lambda r: (-r[3], r[0], r[1]))[:k]}
            want[(end, k)] = (len(rows), len(p & q))
    got = {(r.end_year, r.k): (r.areas, r.overlap) for r in model.walk_forward_backtest(spark, folder).collect()}
    assert got == want


def test_weight_sweep_contains_default_overlap(spark):
    folder = data_dir("sf0.01")
    sweep = model.weight_sweep(spark, folder)
    assert sweep.count() == 46
    default = {
        r.k: r.overlap
        for r in sweep.where((F.col("w_housing") == 0.35) & (F.col("w_crime") == 0.4) & (F.col("w_school") == 0.25)).collect()
    }
    direct = {r.k: r.overlap for r in model.top_k_overlap(spark, folder).collect()}
    assert default == direct
    best = model.best_weight_triple(spark, folder).first()
    top10 = max(r.overlap for r in sweep.where("k = 10").collect())
    assert best.overlap_10 == top10


def test_forward_fill_across_slices_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for f in ("a", "b", "c"):
        n = 3000 if f == "a" else 40
        for i in range(n):
            rows.append((f, i, rng.choice([None, "", " ", str(rng.randint(1, 99))]) if i % 97 else None))
    df = spark.createDataFrame(rows, "f string, n int, k string").repartition(5)
    got = {(r.f, r.n): r.k for r in forward_fill(df, "k", "f", "n", block=100).collect()}
    last = {}
    for f, n, k in sorted(rows):
        if k is not None and k.strip() != "":
            last[f] = k
        assert got[(f, n)] == last.get(f), (f, n)


def test_forward_fill_of_a_long_report_with_rare_keys(spark):
    n, every = 200_000, 1777
    df = spark.range(n).select(
        F.lit("f").alias("f"),
        F.col("id").alias("n"),
        F.when(F.col("id") % every == 5, F.col("id").cast("string")).alias("k"),
        F.repeat(F.lit("x"), 30).alias("extra"),
    ).repartition(6)
    filled = forward_fill(df, "k", "f", "n", block=10_000)
    expected = F.when(F.col("n") >= 5, F.floor((F.col("n") - 5) / every) * every + 5).cast("string")
    assert filled.count() == n
    assert filled.where(~F.col("k").eqNullSafe(expected)).count() == 0


def test_map_layer_scores_by_hand(spark):
    features = spark.createDataFrame(
        [(k, '{"neighborhood": "%s"}' % name, "{}") for k, name in enumerate(["Elm", "Oak", "Nowhere"])],
        "feature_no long, properties string, geometry string",
    )
    model = spark.createDataFrame(
        [("Elm", "One_Family", 5.0, 3.0, None), ("Elm", "One_Family", 5.0, 3.0, 0.5), ("Oak", "Condos", 7.0, 1.0, None)],
        "name string, home_type string, price double, rank double, score double",
    )
    got = {r.neighborhood: (r.matched, r.score) for r in build_map_layer(features, model).collect()}
    assert got == {"Elm": (True, 0.5), "Oak": (True, None), "Nowhere": (False, -1.0)}


def test_total_lines_of_a_group_add_up(spark, tmp_path):
    # The report omits the precinct where the second group starts, so both belong to precinct 7.
    counts = [("7", "ARSON", "4"), (None, "THEFT", None), (None, "TOTAL", "4"), (None, "ARSON", "5"), (None, "TOTAL", "6"), ("8", "TOTAL", None)]
    file = "violation-offenses-by-precinct-2000-2017.csv"
    years = SCHEMAS["offense_lines"].names[4:]
    rows = [(file, k, pct, crime, *[n] * len(years)) for k, (pct, crime, n) in enumerate(counts)]
    spark.createDataFrame(rows, SCHEMAS["offense_lines"]).write.parquet(str(tmp_path / "offense_lines.parquet"))
    got = {tuple(r) for r in crime.offense_total_check(spark, str(tmp_path)).where("year = 2010").collect()}
    assert got == {(file, "7", 2010, 10, 9, False), (file, "8", 2010, None, None, True)}


def test_school_ids_lose_all_white_space(spark):
    place = '["{\\"address\\": \\"1  Oak\\\\tSt \\"}", "40.5", "-74.0"]'
    rows = [(2016, 1, [""] * 9 + [" 01\tM 0\r\n15 ", place])]
    got = schools.build_school_locations(spark.createDataFrame(rows, SCHEMAS["school_location_rows"])).first()
    assert (got.dbn, got.street) == ("01M015", "1 Oak St")
