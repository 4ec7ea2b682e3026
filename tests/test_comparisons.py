"""Comparisons between areas against plain searches and fits of whole tables."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from arearank.operators.boundaries import meeting_boundaries
from arearank.plans import comparisons, model_sql
from arearank.plans.comparisons import affordable_alternatives, gaps_to_neighbours, phase_starts, same_home_prices_of, split_phases
from arearank.settings import HOME_TYPES
from tests.helpers import compare_with_sql, data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_alternatives_match_sql(spark, scale):
    folder = data_dir(scale)
    compare_with_sql(affordable_alternatives(spark, folder), folder, model_sql.AFFORDABLE_ALTERNATIVES_SQL)


# ----------------------------------------------------------------------------- the same home


def fitted_prices(rows):
    """Same-home prices from a least-squares fit with a column for every effect."""
    areas = sorted({r[:2] for r in rows})
    known = [[x for x in column if x is not None] for column in zip(*[r[4:] for r in rows])]
    middle = [np.mean(x) if x else 0 for x in known]
    effects = []
    for r in rows:
        row = [float(r[:2] == a) for a in areas] + [float(r[2] == t) for t in HOME_TYPES]
        effects.append(row + [0 if x is None else x - m for x, m in zip(r[4:], middle)] + [float(x is None) for x in r[4:]])
    design, logs = np.array(effects), np.log([r[3] for r in rows])
    fit = np.linalg.lstsq(design, logs, rcond=1e-10)[0]
    rank = np.linalg.matrix_rank(design, tol=1e-7)
    out = {}
    for k, area in enumerate(areas):
        moved = design.mean(0)
        moved[: len(areas)] = np.eye(len(areas))[k]
        certain = np.linalg.matrix_rank(np.vstack([design, moved * 10]), tol=1e-7) == rank
        own = [math.log(r[3]) for r in rows if r[:2] == area]
        out[area] = (len(own), math.exp(np.mean(own)), math.exp(moved @ fit) if certain else None)
    return out


@pytest.mark.parametrize("case", ["usual", "one type apart", "nothing known"])
def test_same_home_prices_match_a_whole_fit(spark, case):
    rng = random.Random(5)

    def measure(low, high):
        return None if case == "nothing known" or rng.random() < 0.2 else rng.uniform(low, high)

    rows = [
        (f"a{k % 9}", rng.choice("xy"), rng.choice(HOME_TYPES[:4]), rng.uniform(1e5, 3e6), measure(6, 9), measure(1900, 2016), measure(17000, 17600))
        for k in range(300)
    ]
    if case == "one type apart":
        rows += [("alone", "x", HOME_TYPES[6], rng.uniform(1e5, 3e6), 7.0, 1950.0, 17100.0) for _ in range(5)]
    df = spark.createDataFrame(rows, "name string, borough string, home_type string, price double, size double, built double, sold double")
    got = {(r.name, r.borough): r[2:] for r in same_home_prices_of(df).collect()}
    want = fitted_prices(rows)
    assert got.keys() == want.keys()
    for area, values in want.items():
        assert [x is None for x in got[area]] == [x is None for x in values]
        assert [x for x in got[area] if x is not None] == pytest.approx([x for x in values if x is not None], rel=1e-7)
    dearer = df.withColumn("price", F.when((F.col("name") == "a1") & (F.col("borough") == "x"), 2 * F.col("price")).otherwise(F.col("price")))
    for r in same_home_prices_of(dearer).collect():
        if r.same_home_price is not None:
            times = 2 if (r.name, r.borough) == ("a1", "x") else 1
            assert r.same_home_price == pytest.approx(times * got[r.name, r.borough][2], rel=1e-7)
    assert same_home_prices_of(df.limit(0)).collect() == []


# ----------------------------------------------------------------------------- phases


def all_cuts(n, start=0):
    """Every way to cut the points from ``start`` on into phases of three points at least."""
    yield [start]
    for cut in range(start + 3, n - 2):
        for rest in all_cuts(n, cut):
            yield [start, *rest]


def test_phases_are_the_best_of_all_cuts():
    rng = random.Random(2)
    for case in range(400):
        n = rng.randint(3, 13)
        years = np.array(sorted(rng.sample(range(2003, 2019), n)), float)
        slope = [rng.choice([-0.1, 0.0, 0.2]) for _ in range(3)]
        logs = np.cumsum([slope[3 * k // n] for k in range(n)]) + (0 if case % 4 == 0 else rng.choice([0.001, 0.1])) * np.array([rng.gauss(0, 1) for _ in range(n)])
        results = []
        for starts in all_cuts(n):
            total = 0.0
            for a, b in zip(starts, [*starts[1:], n]):
                fit = np.polynomial.Polynomial.fit(years[a:b], logs[a:b], 1)
                total += ((logs[a:b] - fit(years[a:b])) ** 2).sum()
            results.append((n * math.log(max(total, 1e-12) / n) + 3 * len(starts) * math.log(n), starts))
        best = min(r for r, _ in results)
        assert phase_starts(years, logs) == min((s for r, s in results if r < best + 1e-9), key=lambda s: (len(s), s))


def test_phases_of_short_and_odd_series(spark):
    rows = [("one", "x", 2010, 5.0), ("two", "x", 2010, 5.0), ("two", "x", 2012, 6.0), ("none", "x", 2010, None), ("none", "x", 2011, 0.0)]
    rows += [("up", None, 2005 + k, 100 * 1.1**k) for k in range(6)] + [("up", None, 2011 + k, 100 * 1.1**5 * 0.9**k) for k in range(1, 6)]
    got = sorted(tuple(r) for r in split_phases(spark.createDataFrame(rows, "name string, borough string, year int, level double")).collect() if r.name != "up")
    assert got == [("one", "x", 1, 2010, 2010, 1, None), ("two", "x", 1, 2010, 2012, 2, None)]
    up = split_phases(spark.createDataFrame(rows, "name string, borough string, year int, level double")).where("name = 'up'").orderBy("phase_no").collect()
    assert [(r.from_year, r.to_year) for r in up] == [(2005, 2010), (2012, 2016)]
    assert [r.yearly_change for r in up] == pytest.approx([0.1, -0.1])


# ----------------------------------------------------------------------------- neighbours

SQUARE = '{"type":"Polygon","coordinates":[[[%s,%s],[%s,%s],[%s,%s],[%s,%s],[%s,%s]]]}'


def box(x0, y0, x1, y1):
    return SQUARE % (x0, y0, x1, y0, x1, y1, x0, y1, x0, y0)


def test_boundaries_that_overlap_or_touch(spark):
    rng = random.Random(3)
    boxes = []
    for k in range(120):
        x, y = rng.randint(-20, 20) / 4, rng.randint(-20, 20) / 4
        boxes.append((k, x, y, x + rng.randint(1, 12) / 8, y + rng.choice([0.125, 0.5, 3.0])))
    boxes.append((500, -100.0, -90.0, 100.0, 90.0))  # holds all others
    df = spark.createDataFrame([(b[0], box(*b[1:])) for b in boxes] + [(900, None), (901, "{}")], "key int, geometry string")
    want = {
        (a[0], b[0]) for a in boxes for b in boxes
        if a[0] != b[0] and a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]
    }
    assert {tuple(r) for r in meeting_boundaries(df, "key").collect()} == want


def test_a_boundary_in_the_hole_of_another(spark):
    ring = '{"type":"MultiPolygon","coordinates":[[[[0,0],[9,0],[9,9],[0,9],[0,0]],[[2,2],[7,2],[7,7],[2,7],[2,2]]]]}'
    rows = [("ring", ring), ("inside", box(3, 3, 4, 4)), ("corner", box(5, 5, 7, 7)), ("in both", box(3.5, 3.5, 8, 4))]
    got = {tuple(r) for r in meeting_boundaries(spark.createDataFrame(rows, "key string, geometry string"), "key").collect()}
    pairs = {("ring", "corner"), ("ring", "in both"), ("inside", "in both")}
    assert got == pairs | {(b, a) for a, b in pairs}


def test_gaps_to_neighbours(spark):
    rng = random.Random(4)
    names = [(f"n{k}", b) for k in range(5) for b in ("x", "y")]
    levels = [(*a, y, rng.choice([0.0, None, *[rng.uniform(1, 9) for _ in range(6)]])) for a in names for y in range(2010, 2015)]
    places = {a: [(rng.randint(0, 6), rng.randint(0, 6)) for _ in range(rng.randint(0, 2))] for a in names}
    features = [(n, b, box(x, y, x + 1, y + 1)) for (n, b), corners in places.items() for x, y in corners] + [(None, "x", box(0, 0, 9, 9))]
    got = {
        tuple(r)[:3]: tuple(r)[3:]
        for r in gaps_to_neighbours(
            spark.createDataFrame(levels, "name string, borough string, year int, level double"),
            spark.createDataFrame(features, "neighborhood string, feature_borough string, geometry string"),
        ).collect()
    }
    level = {r[:3]: r[3] for r in levels}
    change = {
        (*a, y): (level[*a, y] - level[*a, y - 1]) / level[*a, y]
        for a in names for y in range(2011, 2015) if level[*a, y] and level[*a, y - 1] is not None
    }
    near = defaultdict(set)
    for a in names:
        for b in names:
            if a != b and any(abs(p[0] - q[0]) <= 1 and abs(p[1] - q[1]) <= 1 for p in places[a] for q in places[b]):
                near[a].add(b)
    assert got.keys() == change.keys() and any(near.values())
    for (name, borough, year), own in change.items():
        theirs = [change[*b, year] for b in near[name, borough] if (*b, year) in change]
        mean = sum(theirs) / len(theirs) if theirs else None
        want = (own, len(theirs), mean, None if mean is None else mean - own, change.get((name, borough, year + 1)))
        assert got[name, borough, year] == pytest.approx(want)


@pytest.mark.parametrize("job", ["same_home_prices", "neighbour_price_gaps", "price_phases"])
def test_jobs_run_on_odd_tables(spark, job):
    rows = getattr(comparisons, job)(spark, data_dir("odd")).collect()
    keys = [tuple(r[c] for c in ("name", "borough", *({"price_phases": ["phase_no"], "neighbour_price_gaps": ["year"]}.get(job, [])))) for r in rows]
    assert rows and len(set(keys)) == len(keys)
