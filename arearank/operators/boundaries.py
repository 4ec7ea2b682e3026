"""Which map boundaries contain a point, in plane coordinates.

A boundary is listed under the square cells that its bounding box touches, at the smallest
cell width that is not below the box's longer side: four cells at most, however large it
is. A point is looked up in one cell of each width, so the search is one equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cell widths in degrees, exact in binary. A box beyond the widest is listed under more cells.
CELL_WIDTHS = (0.0078125, 0.03125, 0.125, 0.5, 2.0, 8.0, 32.0, 128.0, 512.0)

_POLYGON = "array<array<array<double>>>"


def polygon_edges(geometry: str) -> Column:
    """The polygons of GeoJSON text: per polygon its rings, the outline first, and per ring
    its edges (ax, ay, bx, by). Null for text that is neither a Polygon nor a MultiPolygon."""
    kind = F.get_json_object(geometry, "$.type")
    one = F.from_json(geometry, f"struct<coordinates:{_POLYGON}>")["coordinates"]
    many = F.from_json(geometry, f"struct<coordinates:array<{_POLYGON}>>")["coordinates"]
    polygons = F.when(kind == "Polygon", F.array(one)).when(kind == "MultiPolygon", many)

    def edges(ring: Column) -> Column:
        def edge(a: Column, i: Column) -> Column:
            b = F.get(ring, (i + 1) % F.size(ring))
            return F.struct(
                F.get(a, F.lit(0)).alias("ax"),
                F.get(a, F.lit(1)).alias("ay"),
                F.get(b, F.lit(0)).alias("bx"),
                F.get(b, F.lit(1)).alias("by"),
            )

        return F.transform(ring, edge)

    return F.transform(polygons, lambda rings: F.transform(rings, edges))


def _on_edge(ring: Column, x: Column, y: Column) -> Column:
    return F.exists(
        ring,
        lambda e: ((e["bx"] - e["ax"]) * (y - e["ay"]) == (e["by"] - e["ay"]) * (x - e["ax"]))
        & x.between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"]))
        & y.between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"])),
    )


def _inside(ring: Column, x: Column, y: Column) -> Column:
    """Whether a ray from the point crosses the ring an odd number of times."""
    crossed = F.filter(
        ring,
        lambda e: ((e["ay"] > y) != (e["by"] > y))
        & (x < (e["bx"] - e["ax"]) * (y - e["ay"]) / F.nullif(e["by"] - e["ay"], F.lit(0.0)) + e["ax"]),
    )
    return F.size(crossed) % 2 == 1


def contains_point(polygons: Column, x: Column, y: Column) -> Column:
    """Whether any polygon of ``polygon_edges`` holds the point. Points on an outline or on
    the edge of a hole count as held."""

    def holds(rings: Column) -> Column:
        holes = F.slice(rings, F.lit(2), F.size(rings))
        return F.exists(rings, lambda r: _on_edge(r, x, y)) | (
            _inside(F.get(rings, F.lit(0)), x, y) & ~F.exists(holes, lambda r: _inside(r, x, y))
        )

    return F.exists(polygons, holds)


def _boxed(shapes: DataFrame) -> DataFrame:
    """``shapes`` with the bounding box of ``_polygons`` and ``_w``, the smallest cell width not
    below its longer side. Shapes without a point are dropped."""
    corners = F.flatten(F.flatten("_polygons"))
    boxed = shapes.withColumns(
        {
            "_x0": F.array_min(corners["ax"]),
            "_x1": F.array_max(corners["ax"]),
            "_y0": F.array_min(corners["ay"]),
            "_y1": F.array_max(corners["ay"]),
        }
    ).where("_x0 IS NOT NULL AND _y0 IS NOT NULL")
    side = F.greatest(F.col("_x1") - F.col("_x0"), F.col("_y1") - F.col("_y0"))
    wide_enough = F.filter(F.array(*map(F.lit, CELL_WIDTHS)), lambda w: w >= side)
    return boxed.withColumn("_w", F.coalesce(F.array_min(wide_enough), F.lit(CELL_WIDTHS[-1])))


def _cells(low: str, high: str) -> Column:
    return F.explode(F.sequence(F.floor(F.col(low) / F.col("_w")), F.floor(F.col(high) / F.col("_w"))))


def containing_boundaries(
    points: DataFrame, boundaries: DataFrame, lon: str = "longitude", lat: str = "latitude", geometry: str = "geometry"
) -> DataFrame:
    """One row per distinct point (``lon``, ``lat``) and row of ``boundaries`` that contains
    it, with the other columns of ``boundaries``. Points with a null coordinate, and
    boundaries whose geometry is no polygon or cannot be read, give no rows."""
    others = [c for c in boundaries.columns if c != geometry]
    boxed = _boxed(
        boundaries.select(
            F.struct(*[F.col(f"`{c}`") for c in others]).alias("_row"), polygon_edges(geometry).alias("_polygons")
        )
    )
    widths = F.array(*map(F.lit, CELL_WIDTHS))
    listed = boxed.withColumn("_cx", _cells("_x0", "_x1")).withColumn("_cy", _cells("_y0", "_y1"))
    x, y = F.col("_px"), F.col("_py")
    looked_up = (
        points.select(F.col(lon).cast("double").alias("_px"), F.col(lat).cast("double").alias("_py"))
        .where(x.isNotNull() & y.isNotNull())
        .distinct()
        .withColumn("_w", F.explode(widths))
        .withColumns({"_cx": F.floor(x / F.col("_w")), "_cy": F.floor(y / F.col("_w"))})
    )
    in_box = x.between(F.col("_x0"), F.col("_x1")) & y.between(F.col("_y0"), F.col("_y1"))
    return (
        looked_up.join(listed, ["_w", "_cx", "_cy"])
        .where(in_box & contains_point(F.col("_polygons"), x, y))
        .select(x.alias(lon), y.alias(lat), "_row.*")
    )


def polygons_meet(a: Column, b: Column) -> Column:
    """Whether some point lies in both of two values of ``polygon_edges``: a corner of one in the
    other, or two edges that cross."""

    def side(e: Column, x: Column, y: Column) -> Column:
        return F.signum((e["bx"] - e["ax"]) * (y - e["ay"]) - (e["by"] - e["ay"]) * (x - e["ax"]))

    def cross(e: Column, f: Column) -> Column:
        return (side(e, f["ax"], f["ay"]) * side(e, f["bx"], f["by"]) < 0) & (
            side(f, e["ax"], e["ay"]) * side(f, e["bx"], e["by"]) < 0
        )

    edges_a, edges_b = F.flatten(F.flatten(a)), F.flatten(F.flatten(b))
    return (
        F.exists(edges_a, lambda e: contains_point(b, e["ax"], e["ay"]))
        | F.exists(edges_b, lambda e: contains_point(a, e["ax"], e["ay"]))
        | F.exists(edges_a, lambda e: F.exists(edges_b, lambda f: cross(e, f)))
    )


def meeting_boundaries(boundaries: DataFrame, key: str, geometry: str = "geometry") -> DataFrame:
    """Pairs ``a`` and ``b`` of different values of the column ``key`` whose boundaries overlap or
    touch, each pair in both orders. A key may have several boundaries.

    A boundary is looked up at the cell width of its own box and all wider ones, and meets those
    listed there by their own box, so only boundaries that are near each other are compared."""
    boxed = _boxed(boundaries.select(F.col(key).alias("_key"), polygon_edges(geometry).alias("_polygons")))
    box = F.struct("_key", "_polygons", "_x0", "_x1", "_y0", "_y1")
    wider = F.filter(F.array(*map(F.lit, CELL_WIDTHS)), lambda w: w >= F.col("_w"))

    def listed(df: DataFrame, name: str) -> DataFrame:
        cells = df.withColumn("_cx", _cells("_x0", "_x1")).withColumn("_cy", _cells("_y0", "_y1"))
        return cells.select("_w", "_cx", "_cy", box.alias(name))

    near = listed(boxed, "_a").join(listed(boxed.withColumn("_w", F.explode(wider)), "_b"), ["_w", "_cx", "_cy"])
    a, b = F.col("_a"), F.col("_b")
    boxes_meet = (a["_x0"] <= b["_x1"]) & (b["_x0"] <= a["_x1"]) & (a["_y0"] <= b["_y1"]) & (b["_y0"] <= a["_y1"])
    pairs = near.where((a["_key"] != b["_key"]) & boxes_meet).where(polygons_meet(a["_polygons"], b["_polygons"]))
    one_way = pairs.select(a["_key"].alias("a"), b["_key"].alias("b"))
    return one_way.union(one_way.select("b", "a")).distinct()
