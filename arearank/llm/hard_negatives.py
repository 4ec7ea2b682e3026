"""Hard negatives for embeddings: rows of another label that score nearly as high as an
anchor's own kind.

A score is the inner product of two vectors of whole numbers. Anchors and candidates are dealt
into tiles, every pair of tiles meets in one task, and their scores come from a recursive
product of whole blocks. Each tile keeps only its best few rows for every anchor; such lists
merge into the best of all tiles. The first pass finds each anchor's positives, the second the
negatives whose scores lie in the window that each positive sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arearank.sources.files import materialize

POSITIVES = 5
NEGATIVES = 10
#: A negative scores between these percentages of its positive's score.
WINDOW = (30, 90)
SCALE = 256
#: Rows of a tile at most. Few rows still make up to ``LEAST_TILES``, so that tasks share them.
CANDIDATE_TILE = 1 << 16
ANCHOR_TILE = 1 << 14
LEAST_TILES, LEAST_TILE_ROWS = 32, 1 << 10
#: Rows of a block, whose scores are held at once, and the size from which blocks are split.
BLOCK = 1 << 11
LEAF = 32

NONE = np.iinfo(np.int64).min


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two matrices of 64-bit integers by seven products of half the size, as Strassen
    found. Odd sizes are filled up with zeros. Sums beyond 64 bits wrap around and back again,
    so an entry is exact if it fits itself."""
    rows, depth, columns = *a.shape, b.shape[1]
    if min(rows, depth, columns) <= LEAF:
        return _multiply_leaf(a, b)
    h, d, w = (rows + 1) // 2, (depth + 1) // 2, (columns + 1) // 2
    a = np.pad(a, ((0, 2 * h - rows), (0, 2 * d - depth)))
    b = np.pad(b, ((0, 2 * d - depth), (0, 2 * w - columns)))
    a11, a12, a21, a22 = a[:h, :d], a[:h, d:], a[h:, :d], a[h:, d:]
    b11, b12, b21, b22 = b[:d, :w], b[:d, w:], b[d:, :w], b[d:, w:]
    both = multiply(a11 + a22, b11 + b22)
    lower = multiply(a21 + a22, b11)
    right = multiply(a11, b12 - b22)
    left = multiply(a22, b21 - b11)
    upper = multiply(a11 + a12, b22)
    out = np.empty((2 * h, 2 * w), np.int64)
    out[:h, :w] = both + left - upper + multiply(a12 - a22, b21 + b22)
    out[:h, w:] = right + upper
    out[h:, :w] = lower + left
    out[h:, w:] = both - lower + right + multiply(a21 - a11, b11 + b12)
    return out[:rows, :columns]


def _multiply_leaf(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Doubles hold whole numbers below 2**53 exactly and multiply faster."""
    if a.size and b.size:
        most = [max(int(x.max()), -int(x.min())) for x in (a, b)]
        if most[0] * most[1] * a.shape[1] < 1 << 53:
            return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def _vectors(table: pa.Table, width: int, scale: float) -> np.ndarray:
    """One row of whole numbers for each vector; shorter ones are filled up with zeros."""
    vectors = table["vector"].combine_chunks()
    sizes = np.asarray(vectors.value_lengths())
    values = np.floor(np.asarray(vectors.flatten(), np.float64) * scale)
    values = np.clip(values, -(2.0**62), 2.0**62).astype(np.int64)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _width(*tables: pa.Table) -> int:
    return max(int(np.asarray(t["vector"].combine_chunks().value_lengths()).max()) for t in tables)


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the ``count`` highest scores and their ids, in order. Columns are in order of
    id, so the first of equal scores is right. ``NONE`` is no score; ``scores`` is used up."""
    rows = np.arange(len(scores))
    top = np.full((len(scores), count), NONE)
    top_ids = np.zeros((len(scores), count), np.int64)
    for k in range(min(count, scores.shape[1])):
        at = scores.argmax(1)
        top[:, k], top_ids[:, k] = scores[rows, at], ids[at]
        scores[rows, at] = NONE
    return top, top_ids


def _merge(lists: list[tuple[np.ndarray, np.ndarray]], count: int) -> tuple[np.ndarray, np.ndarray]:
    """The best of several such lists, row by row."""
    top, ids = (np.concatenate(x, axis=1) for x in zip(*lists))
    order = np.lexsort((ids, ~top), axis=1)[:, :count]
    return np.take_along_axis(top, order, 1), np.take_along_axis(ids, order, 1)


def _as_lists(top: np.ndarray, ids: np.ndarray) -> tuple[pa.ListArray, pa.ListArray]:
    held = top != NONE
    ends = np.r_[0, np.cumsum(held.sum(1))].astype(np.int32)
    return pa.ListArray.from_arrays(ends, top[held]), pa.ListArray.from_arrays(ends, ids[held])


def _tile_task(scale: float, count: int, positives: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Best rows of one tile for each anchor of another. With ``positives`` 0 they are those of
    the anchor's label; else, for each of its positives, those of other labels in its window."""

    def run(anchors: pa.Table, others: pa.Table) -> pa.Table:
        found: dict[str, list] = {"anchor": [], "positive": [], "scores": [], "ids": []}
        if anchors.num_rows and others.num_rows:
            width = _width(anchors, others)
            every = np.column_stack([others["id"], others["label"], _vectors(others, width, scale)])
            every = every[np.argsort(every[:, 0], kind="stable")]
            if (every[1:, 0] == every[:-1, 0]).any():
                every = np.unique(every, axis=0)
            ids, labels, columns = every[:, 0], every[:, 1], every[:, 2:].T
            rows, own_ids, own_labels = _vectors(anchors, width, scale), anchors["id"].to_numpy(), anchors["label"].to_numpy()
            if positives:
                low, high = (
                    np.array([x + [0] * (positives - len(x)) for x in anchors[c].to_pylist()], np.int64) for c in ("low", "high")
                )
                n_positives = np.asarray(anchors["low"].combine_chunks().value_lengths())
            for a in range(0, len(rows), BLOCK):
                part = slice(a, a + BLOCK)
                lists: list[list] = [[] for _ in range(max(positives, 1))]
                for b in range(0, len(ids), BLOCK):
                    scores = multiply(rows[part], columns[:, b : b + BLOCK])
                    same = own_labels[part, None] == labels[None, b : b + BLOCK]
                    for k, held in enumerate(lists):
                        if positives:
                            usable = ~same & (scores >= low[part, k, None]) & (scores <= high[part, k, None])
                        else:
                            usable = same & (own_ids[part, None] != ids[None, b : b + BLOCK])
                        held.append(_best(np.where(usable, scores, NONE), ids[b : b + BLOCK], count))
                for k, held in enumerate(lists):
                    top, top_ids = _merge(held, count)
                    keep = top[:, 0] != NONE
                    if positives:
                        keep &= k < n_positives[part]
                    for name, values in zip(("scores", "ids"), _as_lists(top[keep], top_ids[keep])):
                        found[name].append(values)
                    found["anchor"].append(pa.array(own_ids[part][keep]))
                    found["positive"].append(pa.array(np.full(keep.sum(), k, np.int32)))
        kinds = {"anchor": pa.int64(), "positive": pa.int32(), "scores": pa.list_(pa.int64()), "ids": pa.list_(pa.int64())}
        return pa.table({name: pa.chunked_array(found[name], kind) for name, kind in kinds.items()})

    return run


def _merged(lists: DataFrame, count: int) -> DataFrame:
    """The best ``count`` of all tiles as the array ``best``: structs of ``order``, the negated
    score, and ``id``."""
    entries = F.transform(F.arrays_zip("scores", "ids"), lambda x: F.struct((-x["scores"]).alias("order"), x["ids"].alias("id")))
    every = F.array_sort(F.array_distinct(F.flatten(F.collect_list(entries))))
    return lists.groupBy("anchor", "positive").agg(F.slice(every, 1, count).alias("best"))


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
    scale: float = SCALE,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``: for each row where ``is_anchor`` holds and each of its best other rows of
    the same label, the best rows of other labels within the window. Ties go to the smaller id.

    Components are multiplied by ``scale`` and rounded down. Ids and labels are integers. Rows
    without an id, label or vector, or with a component that is null or not finite, take no part.
    Equal rows count once, and a row with an anchor's own id is never its positive. Vectors of
    different lengths are compared as if the shorter had zeros. Scores must fit into 64 bits."""
    unusable = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.when(~unusable, F.col(vector_col)).alias("vector"),
        is_anchor.alias("is_anchor"),
    ).where("id is not null and label is not null and vector is not null")
    anchors = usable.where("is_anchor").drop("is_anchor")
    others = usable.drop("is_anchor")
    n_anchors, n = usable.agg(F.count_if("is_anchor"), F.count("*")).first()
    tiles = max(-(-n // CANDIDATE_TILE), min(LEAST_TILES, -(-n // LEAST_TILE_ROWS)), 1)
    anchor_tiles = max(-(-n_anchors // ANCHOR_TILE), 1)

    def dealt(df: DataFrame, own: str, own_tiles: int, other: str, other_tiles: int) -> DataFrame:
        """Each row in its own tile, once for every tile of the other side."""
        tile = F.pmod(F.xxhash64("id"), F.lit(own_tiles)).cast("int")
        return df.withColumns({own: tile, other: F.explode(F.sequence(F.lit(0), F.lit(other_tiles - 1)))})

    def best_of_tiles(left: DataFrame, count: int, n_positives: int) -> DataFrame:
        a = dealt(left, "anchor_tile", anchor_tiles, "tile", tiles).groupBy("anchor_tile", "tile")
        b = dealt(others, "tile", tiles, "anchor_tile", anchor_tiles).groupBy("anchor_tile", "tile")
        lists = a.cogroup(b).applyInArrow(
            _tile_task(scale, count, n_positives), "anchor long, positive int, scores array<long>, ids array<long>"
        )
        return _merged(lists, count)

    found = materialize(best_of_tiles(anchors, positives, 0).select("anchor", "best"))

    def share(percent: int, up: int) -> Column:
        """Per positive, this percentage of its score, rounded down or, with ``up`` 99, up."""
        scores = F.transform("best", lambda x: (-x["order"]).cast("decimal(20,0)"))
        return F.transform(scores, lambda s: F.floor((s * percent + up) / F.lit(100).cast("decimal(3,0)")).cast("long"))

    windows = found.select(F.col("anchor").alias("id"), share(window[0], 99).alias("low"), share(window[1], 0).alias("high"))
    chosen = best_of_tiles(materialize(anchors.join(windows, "id")), negatives, positives)
    by_place = found.select("anchor", F.posexplode("best").alias("positive", "p"))
    return (
        chosen.join(by_place, ["anchor", "positive"])
        .select("anchor", "p", F.posexplode("best").alias("place", "n"))
        .select(
            F.col("anchor").alias("anchor_id"),
            F.col("p.id").alias("positive_id"),
            (F.col("place") + 1).alias("rank"),
            F.col("n.id").alias("negative_id"),
            (-F.col("p.order")).alias("positive_score"),
            (-F.col("n.order")).alias("negative_score"),
        )
    )
