"""Restartable ranking run: each stage is written to its own folder and reused once
complete.

A stage writes into a fresh attempt folder. Spark's output committer creates the
``_SUCCESS`` marker only after every task of the write has committed, so an attempt
with the marker is complete and one without it is a partial write from an interrupted
run. A restart reuses the earliest complete attempt of each stage and writes a new
attempt for the others; partial attempts are never read or appended to. Because inputs
are identified by a fingerprint of their files, and settings and code by a second one, a
repeated run over unchanged tables reuses every stage and leaves every output unchanged,
while other weights or budgets start a new run.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from arearank.operators.ranking import pick_within_budget
from arearank.plans.crime import build_crime_trend
from arearank.plans.housing import build_housing_trend, build_recent_prices
from arearank.plans.model import Signals, build_rank_areas, model_rows
from arearank.plans.schools import build_school_trend
from arearank.settings import DEFAULT_WEIGHTS, Weights
from arearank.sources.files import _fs, list_children, output_root, path_exists
from arearank.sources.tables import SCHEMAS, Tables, table_path

#: Raise this when a stage comes to compute something else.
STAGE_VERSION = 2

STAGES = ("recent_prices", "housing_trend", "crime_trend", "school_trend", "model_detail", "budget_picks")


class StageStore:
    """Complete-or-absent stage outputs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def complete_attempt(self, stage: str) -> str | None:
        folder = f"{self.root}/{stage}"
        for name in list_children(self.spark, folder):
            if name.startswith("attempt-") and path_exists(self.spark, f"{folder}/{name}/_SUCCESS"):
                return f"{folder}/{name}"
        return None

    def is_complete(self, stage: str) -> bool:
        return self.complete_attempt(stage) is not None

    def run(self, stage: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stage's output, computed and written only when no complete attempt exists."""
        done = self.complete_attempt(stage)
        if done is None:
            done = f"{self.root}/{stage}/attempt-{uuid.uuid1().hex}"
            build().write.mode("errorifexists").parquet(done)
        return self.spark.read.parquet(done)


def input_fingerprint(spark: SparkSession, data_dir: str, tables=tuple(SCHEMAS)) -> str:
    """Hash of the path, size and modification time of every input table."""
    parts = []
    for name in sorted(tables):
        path = table_path(data_dir, name)
        fs, jpath = _fs(spark, path)
        if fs.exists(jpath):
            status = fs.getFileStatus(jpath)
            size = fs.getContentSummary(jpath).getLength()
            parts.append(f"{name}:{size}:{status.getModificationTime()}")
    parts.append(data_dir)
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def run_stages(
    spark: SparkSession,
    data_dir: str,
    store: StageStore,
    stop_after: str | None = None,
    weights: Weights = DEFAULT_WEIGHTS,
    budgets: Sequence[float] | None = None,
) -> DataFrame | None:
    """Run the ranking stage by stage, reusing complete stages. ``stop_after`` ends the
    run after the named stage (as an interruption would) and returns None."""
    t = Tables(spark, data_dir)
    out: dict[str, DataFrame] = {}

    def step(stage: str, build: Callable[[], DataFrame]) -> bool:
        out[stage] = store.run(stage, build)
        return stage == stop_after

    if step("recent_prices", lambda: build_recent_prices(t)):
        return None
    if step("housing_trend", lambda: build_housing_trend(t, out["recent_prices"])):
        return None
    if step("crime_trend", lambda: build_crime_trend(t.offense_lines, t.area_lookup)):
        return None
    if step("school_trend", lambda: build_school_trend(t)):
        return None
    signals = Signals(out["recent_prices"], out["housing_trend"], out["crime_trend"], out["school_trend"])
    if step("model_detail", lambda: build_rank_areas(signals, weights)):
        return None
    if step("budget_picks", lambda: pick_within_budget(model_rows(out["model_detail"]), budgets=budgets)):
        return None
    return out["budget_picks"]


def stage_root(
    spark: SparkSession, data_dir: str, weights: Weights = DEFAULT_WEIGHTS, budgets: Sequence[float] | None = None
) -> str:
    """Folder of the run with these inputs and settings under the present stage version."""
    settings = hashlib.sha1(repr((STAGE_VERSION, weights, budgets and tuple(budgets))).encode()).hexdigest()[:16]
    return f"{output_root(spark)}/ranking_stages/{input_fingerprint(spark, data_dir)}-{settings}"


def resume_after_stop(
    spark: SparkSession, data_dir: str, weights: Weights = DEFAULT_WEIGHTS, budgets: Sequence[float] | None = None
) -> DataFrame:
    """The budget picks of a staged ranking run that resumes from complete stages."""
    store = StageStore(spark, stage_root(spark, data_dir, weights, budgets))
    return run_stages(spark, data_dir, store, weights=weights, budgets=budgets)
