"""Written outputs: restartable stages, streaming tables and GeoJSON lines."""

from __future__ import annotations

import glob
import json
import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from arearank.plans import places, schools
from arearank.plans.housing import build_recent_prices
from arearank.plans.staged import STAGES, StageStore, run_stages, stage_root
from arearank.settings import HOME_TYPES, Weights
from arearank.sources.tables import SCHEMAS, Tables, read_table
from arearank.plans.housing_sql import PRICE_ALERTS_SQL
from arearank.streaming.alerts import find_alerts, run_price_alerts
from arearank.streaming.sales import keep_new_lines, run_price_summary
from tests.helpers import assert_same_rows, compare_with_sql, data_dir


def stage_files(root):
    out = {}
    for stage in STAGES:
        for path in sorted(glob.glob(f"{root}/{stage}/attempt-*/_SUCCESS")):
            out[stage] = path
            break
    return out


def test_resume_after_stop_matches_one_run(spark, tmp_path):
    folder = data_dir("sf0.001")
    whole = StageStore(spark, str(tmp_path / "whole"))
    expected = run_stages(spark, folder, whole)
    cols = expected.columns

    resumed = StageStore(spark, str(tmp_path / "resumed"))
    assert run_stages(spark, folder, resumed, stop_after="crime_trend") is None
    assert [s for s in STAGES if resumed.is_complete(s)] == ["recent_prices", "housing_trend", "crime_trend"]
    # An interrupted write of the next stage leaves an attempt without a success marker.
    partial = tmp_path / "resumed" / "school_trend" / "attempt-0-partial"
    partial.mkdir(parents=True)
    (partial / "part-00000.parquet").write_bytes(b"not a finished file")
    got = run_stages(spark, folder, resumed)
    assert_same_rows(got.select(*cols).collect(), expected.select(*cols).collect(), cols)

    before = stage_files(tmp_path / "resumed")
    again = run_stages(spark, folder, resumed)
    assert stage_files(tmp_path / "resumed") == before
    assert again.count() == expected.count()


def test_other_settings_are_another_run(spark):
    folder = data_dir("sf0.001")
    root = stage_root(spark, folder)
    assert root == stage_root(spark, folder)
    others = {stage_root(spark, folder, Weights(0.5, 0.3, 0.2)), stage_root(spark, folder, budgets=[300_000.0])}
    assert len(others | {root}) == 3


def test_streaming_summary_counts_each_line_once(spark, tmp_path):
    folder = data_dir("sf0.001")
    sales = read_table(spark, folder, "property_sales")
    landing = tmp_path / "landing"
    # Split the lines into three arrival files; the last one re-delivers some lines
    # that already arrived in the first.
    first = sales.where(F.col("line_no") % 3 == 0)
    second = sales.where(F.col("line_no") % 3 != 0)
    first.write.parquet(str(landing / "a"))
    out, ckpt = str(tmp_path / "summary"), str(tmp_path / "ckpt")
    t = Tables(spark, folder)
    run_price_summary(spark, str(landing / "*"), t.area_alias, t.area_lookup, out, ckpt)
    second.write.parquet(str(landing / "b"))
    first.limit(50).write.parquet(str(landing / "c"))
    got = run_price_summary(spark, str(landing / "*"), t.area_alias, t.area_lookup, out, ckpt)
    want = build_recent_prices(t)
    cols = want.columns
    assert_same_rows(got.select(*cols).collect(), want.collect(), cols)


def test_replayed_batch_has_the_same_new_lines(spark, tmp_path):
    def new(rows, batch_id):
        lines = spark.createDataFrame(rows, "source_file string, line_no long, price double")
        return sorted((tuple(r) for r in keep_new_lines(lines, str(tmp_path / "lines"), batch_id).collect()), key=str)

    assert new([("a", 1, 5.0), ("a", 1, 5.0), ("a", None, 6.0)], 0) == [("a", 1, 5.0), ("a", None, 6.0)]
    for _ in range(2):
        assert new([("a", 1, 5.0), ("a", 2, 5.0), ("b", 1, 7.0), ("a", None, 6.0)], 1) == [("a", 2, 5.0), ("b", 1, 7.0)]


@pytest.mark.parametrize("run", [run_price_summary, run_price_alerts])
def test_lines_seen_are_not_held_in_memory(spark, tmp_path, run):
    t = Tables(spark, data_dir("sf0.001"))
    t.property_sales.limit(100).write.parquet(str(tmp_path / "landing" / "a"))
    run(spark, str(tmp_path / "landing" / "*"), t.area_alias, t.area_lookup, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert "commits" in os.listdir(tmp_path / "ckpt") and not os.path.exists(tmp_path / "ckpt" / "state")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_alerts_do_not_depend_on_the_batches(spark, tmp_path, scale):
    folder = data_dir(scale)
    sales = read_table(spark, folder, "property_sales")
    t = Tables(spark, folder)
    landing = tmp_path / "landing"
    late = F.col("line_no") % 5 == 0
    sales.where(~late).write.parquet(str(landing / "a"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    run_price_alerts(spark, str(landing / "*"), t.area_alias, t.area_lookup, out, ckpt)
    sales.where(late).write.parquet(str(landing / "b"))
    sales.limit(50).write.parquet(str(landing / "c"))
    got = run_price_alerts(spark, str(landing / "*"), t.area_alias, t.area_lookup, out, ckpt)
    assert compare_with_sql(got, folder, PRICE_ALERTS_SQL) >= 0
    again = run_price_alerts(spark, str(landing / "*"), t.area_alias, t.area_lookup, out, ckpt)
    assert_same_rows(again.collect(), got.collect(), got.columns)


def test_alert_beyond_the_usual_range(spark):
    months = [("a", "x", "t", date(2017, 1, 1), 10, 100.0, 25.0), ("a", "x", "t", date(2017, 2, 1), 5, 100.0, 0.0)]
    months += [("a", "x", "t", date(2017, 4, 1), 4, 200.0, 0.0), ("b", "x", "t", date(2017, 1, 1), 12, 0.3, 0.0)]
    months += [("b", "x", "t", date(2017, 2, 1), 1, 0.3, 0.0), ("c", "x", "t", date(2017, 1, 1), 9, 1.0, 0.0), ("c", "x", "t", date(2017, 2, 1), 9, 5.0, 0.0)]
    schema = "name string, borough string, home_type string, month date, sale_count long, mean_price double, variance double"
    got = [tuple(r) for r in find_alerts(spark.createDataFrame(months, schema)).collect()]
    assert got == [("a", "x", "t", date(2017, 4, 1), 4, 200.0, 15, 100.0)]


def test_map_layer_writes_valid_features(spark):
    folder = data_dir("sf0.001")
    layer = places.map_layer(spark, folder)
    features = read_table(spark, folder, "boundary_features").count()
    assert layer.count() == features
    out = os.path.join(spark.conf.get("arearank.output.dir"), "map_layer")
    run = sorted(os.listdir(out))[-1]
    lines = []
    for path in glob.glob(f"{out}/{run}/features/part-*"):
        with open(path) as fh:
            lines += [json.loads(line) for line in fh if line.strip()]
    assert len(lines) == features
    for f in lines:
        assert f["type"] == "Feature" and "geometry" in f and "properties" in f
        assert sorted(f["metrics"]) == sorted(HOME_TYPES)
        if not f["matched"]:
            assert f["score"] == -1


def test_school_points_write_point_features(spark):
    folder = data_dir("sf0.001")
    table = schools.school_points(spark, folder)
    out = os.path.join(spark.conf.get("arearank.output.dir"), "school_points")
    run = sorted(os.listdir(out))[-1]
    feats = []
    for path in glob.glob(f"{out}/{run}/features/part-*"):
        with open(path) as fh:
            feats += [json.loads(line) for line in fh if line.strip()]
    assert len(feats) == table.count()
    assert sorted(f["id"] for f in feats) == list(range(len(feats)))
    assert all(f["geometry"]["type"] == "Point" for f in feats)


def test_schemas_cover_every_project_table():
    assert set(SCHEMAS) >= {"property_sales", "housing_annual", "offense_lines", "school_reports"}
