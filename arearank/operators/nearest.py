"""Nearest-centroid assignment of points by planar distance in degrees.

Centroids lie in small square cells, and those in wide ones. A point keeps the wide cells, and
then the small ones inside them, that may hold its nearest centroid, judged by the box around
the centroids of each cell. The wide cells are few whatever the data and travel with every
point; the small ones and the centroids are reached by equi-joins on cell keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arearank.functions.geo import squared_distance

#: Cell widths in degrees, exact in binary: at most 4,096 small cells in a wide one.
WIDE, SMALL = 4.0, 0.0625
#: Wide cells are numbered within these limits; what lies beyond counts to the cells at the edge.
MOST_COLUMNS, MOST_ROWS = 45, 23


def _wide_cell() -> Column:
    """The wide cell that a centroid lies in."""

    def held(x: str, most: int) -> Column:
        return F.greatest(F.least(F.floor(F.col(x) / WIDE), F.lit(most)), F.lit(-most))

    return F.struct(held("_cx", MOST_COLUMNS).alias("x"), held("_cy", MOST_ROWS).alias("y"))


def _boxes(cents: DataFrame, cell: str, *inside: str) -> DataFrame:
    """For each value of ``inside``, the array ``_cells`` of cells with the box of their centroids."""
    boxes = cents.groupBy(cell, *inside).agg(
        F.min("_cx").alias("x0"), F.max("_cx").alias("x1"), F.min("_cy").alias("y0"), F.max("_cy").alias("y1")
    )
    box = F.struct(F.col(cell).alias("cell"), "x0", "x1", "y0", "y1")
    return boxes.groupBy(*inside).agg(F.collect_list(box).alias("_cells"))


#: Squared distances from the point to the farthest and to the nearest point of a cell's box.
_FAR = "pow(greatest(abs(_px - c.x0), abs(_px - c.x1)), 2) + pow(greatest(abs(_py - c.y0), abs(_py - c.y1)), 2)"
_GAP = "pow(greatest(c.x0 - _px, _px - c.x1, 0.0D), 2) + pow(greatest(c.y0 - _py, _py - c.y1, 0.0D), 2)"


def _near() -> Column:
    """The ``_cells`` whose box is not farther from the point than all of another's is."""
    # An array of one element binds the least reach, so it is found once. The margin is for rounding.
    reach = f"array(array_min(transform(_cells, c -> {_FAR})) * (1 + 1e-9D))"
    return F.expr(f"transform(flatten(transform({reach}, r -> filter(_cells, c -> {_GAP} <= r))), c -> c.cell)")


def nearest_centroid(
    points: DataFrame, centroids: DataFrame, lon: str = "longitude", lat: str = "latitude"
) -> DataFrame:
    """Add ``name`` and ``distance``: the centroid minimising the squared planar distance
    to (``lon``, ``lat``); ties go to the smaller name. Points with a null coordinate
    get nulls, as do all points if there is no centroid. ``centroids`` needs name, longitude
    and latitude; rows with a null in one of them are ignored."""
    cents = (
        centroids.select(
            F.col("name").alias("_cn"), F.col("longitude").alias("_cx"), F.col("latitude").alias("_cy")
        )
        .dropna()
        .withColumns(
            {"_wide": _wide_cell(), "_small": F.struct(F.floor(F.col("_cx") / SMALL).alias("x"), F.floor(F.col("_cy") / SMALL).alias("y"))}
        )
    )
    keyed = points.withColumns({"_px": F.col(lon).cast("double"), "_py": F.col(lat).cast("double")})
    wide = _boxes(cents, "_wide").scalar()
    best = (
        keyed.select("_px", "_py")
        .dropna()
        .distinct()
        .withColumn("_cells", wide)
        .select("_px", "_py", F.explode(_near()).alias("_wide"))
        .join(_boxes(cents, "_small", "_wide"), "_wide")
        .select("_px", "_py", "_wide", F.explode(_near()).alias("_small"))
        .join(cents, ["_wide", "_small"])
        .groupBy("_px", "_py")
        .agg(
            F.min(
                F.struct(
                    squared_distance(F.col("_px"), F.col("_py"), F.col("_cx"), F.col("_cy")).alias("d2"),
                    F.col("_cn").alias("name"),
                )
            ).alias("_best")
        )
    )
    return (
        keyed.join(best, ["_px", "_py"], "left")
        .withColumns({"name": F.col("_best.name"), "distance": F.sqrt("_best.d2")})
        .drop("_best", "_px", "_py")
    )
