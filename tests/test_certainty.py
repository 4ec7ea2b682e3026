"""Resamples against their laws, and the resampled ranking against the real one."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from arearank.operators.ranking import pick_within_budget
from arearank.plans.certainty import pick_certainty, resampled_model, resampled_prices, times_drawn
from arearank.plans.housing import annual_history_rows, build_recent_prices
from arearank.plans.model import best_areas_in_budget, build_signals
from arearank.sources.files import materialize
from arearank.sources.tables import Tables
from tests.helpers import assert_same_rows, data_dir


def test_draws_are_poisson(spark):
    pairs = spark.range(400_000).select(times_drawn(F.col("id") % 1000, F.floor(F.col("id") / 1000)).alias("n"))
    counts = {r.n: r["count"] / 400_000 for r in pairs.groupBy("n").count().collect()}
    want = [0.3679, 0.3679, 0.1839, 0.0613, 0.0153]
    assert [counts[k] for k in range(5)] == pytest.approx(want, abs=0.004)


def test_resampled_means_vary_as_resamples_do(spark):
    rng = random.Random(1)
    prices = [rng.uniform(1e5, 9e5) for _ in range(60)]
    rows = [("a", "x", "One_Family", "f", k, p) for k, p in enumerate(prices)] + [("b", "x", "One_Family", "f", 100, 5e5)]
    df = spark.createDataFrame(rows, "name string, borough string, home_type string, source_file string, line_no long, price double")
    got = resampled_prices(df, 2000).collect()
    means = [r.mean_price for r in got if r.name == "a"]
    draws = np.random.default_rng(2).choice(prices, (4000, 60)).mean(1)
    assert np.mean(means) == pytest.approx(draws.mean(), rel=0.01) and np.std(means) == pytest.approx(draws.std(), rel=0.1)
    assert len([r for r in got if r.name == "b"]) / 2000 == pytest.approx(1 - np.exp(-1), abs=0.04)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ranking_of_unchanged_sales_gives_the_real_picks(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    signals = build_signals(t)
    prices = materialize(build_recent_prices(t).withColumn("resample", F.explode(F.array(F.lit(0), F.lit(1)))))
    model = resampled_model(annual_history_rows(t), prices, signals.crime, signals.school, 2)
    got = pick_within_budget(materialize(model), by=["resample"])
    want = best_areas_in_budget(spark, folder)
    for k in range(2):
        assert_same_rows(got.where(F.col("resample") == k).select(*want.columns).collect(), want.collect(), want.columns)


def test_certainty_names_the_picks(spark):
    folder = data_dir("sf0.001")
    rows = pick_certainty(spark, folder, 40).collect()
    best = {}
    for r in best_areas_in_budget(spark, folder).collect():
        key = (r.budget, r.home_type, r.name)
        best[key] = min(r.place, best.get(key, r.place))
    assert {(r.budget, r.home_type, r.name): r.place for r in rows} == best and len(rows) == len(best)
    assert all(0 <= r.certainty <= 1 for r in rows) and len({r.certainty for r in rows}) > 5
