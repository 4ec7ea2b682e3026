"""Hard negatives against all pairs of rows, and block products against plain ones."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from arearank.llm import hard_negatives
from arearank.llm.hard_negatives import mine_hard_negatives, multiply


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (101, 67, 45), (40, 5, 40), (0, 64, 50), (130, 130, 130)])
@pytest.mark.parametrize("most", [300, 1 << 40])
def test_products_are_exact(shape, most):
    rng = np.random.default_rng(sum(shape))
    a, b = rng.integers(-most, most, shape[:2]), rng.integers(-400, 400, shape[1:])
    assert (multiply(a, b) == a @ b).all()


def plain_negatives(rows, anchors, positives=5, negatives=10):
    usable = {
        (k, label, tuple(math.floor(256 * x) for x in v))
        for k, v, label in rows
        if k is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = set()
    for k, label, v in (r for r in usable if r[0] in anchors):
        scores = [(-sum(x * y for x, y in zip(v, w)), other, kind) for other, kind, w in usable]
        for p, positive, _ in sorted(s for s in scores if s[2] == label and s[1] != k)[:positives]:
            near = sorted(s for s in scores if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p)
            out |= {(k, positive, rank + 1, n, -p, -s) for rank, (s, n, _) in enumerate(near[:negatives])}
    return out


@pytest.mark.parametrize("small_tiles", [False, True])
def test_negatives_match_all_pairs(spark, monkeypatch, small_tiles):
    if small_tiles:
        monkeypatch.setattr(hard_negatives, "LEAST_TILE_ROWS", 40)
        monkeypatch.setattr(hard_negatives, "ANCHOR_TILE", 15)
    rng = random.Random(8)
    rows = [(k, [rng.gauss(0.1, 0.3) for _ in range(12)], rng.randint(0, 3)) for k in range(400)]
    rows += [(1000 + k, rows[k][1], rng.randint(0, 3)) for k in range(60)]  # equal vectors
    rows += [(2000, [float("nan")] * 12, 1), (2001, [None] * 12, 1), (2002, None, 1), (2003, [float("inf")] * 12, 1)]
    rows += [(None, rows[0][1], 1), (2010, rows[1][1], None), (2020, [], 2), (2030, [0.5, -0.5], 2), (2040, rows[3][1], 77)]
    rows += rows[:5]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, anchor int")
    got = [tuple(r) for r in mine_hard_negatives(df.repartition(3), F.col("vec_id") % 10 == 0).collect()]
    want = plain_negatives(rows, {r[0] for r in rows if r[0] is not None and r[0] % 10 == 0})
    assert len(want) > 1000 and set(got) == want and len(got) == len(want)


def test_no_rows_and_no_anchors(spark):
    df = spark.createDataFrame([(1, [0.5], 1), (2, [0.5], 2)], "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(df, F.lit(False)).collect() == []
    assert mine_hard_negatives(df.limit(0), F.lit(True)).collect() == []
