"""Boundaries around points, with answers written by hand."""

from __future__ import annotations

import json

from arearank.operators.boundaries import containing_boundaries
from arearank.plans.places import build_schools_by_boundary


def box(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


# Made-up shapes: a box with a hole, two boxes as one shape, an open triangle, a shape far
# larger than the others, and shapes that contain nothing.
SHAPES = {
    "holed": {"type": "Polygon", "coordinates": [box(0, 0, 4, 4), box(1, 1, 2, 2)]},
    "pair": {"type": "MultiPolygon", "coordinates": [[box(3, 3, 5, 5)], [box(-3, -3, -2, -2)]]},
    "triangle": {"type": "Polygon", "coordinates": [[[10, 0], [12, 0], [10, 2]]]},
    "huge": {"type": "Polygon", "coordinates": [box(-700, 50, 700, 80)]},
    "line": {"type": "LineString", "coordinates": box(0, 0, 4, 4)},
    "empty": {"type": "Polygon", "coordinates": []},
    "bare": {"type": "Polygon"},
}
HELD = {
    (0.5, 0.5): {"holed"},
    (1.5, 1.5): set(),
    (1.0, 1.5): {"holed"},
    (2.0, 2.0): {"holed"},
    (0.0, 3.0): {"holed"},
    (3.5, 3.5): {"holed", "pair"},
    (4.0, 4.0): {"holed", "pair"},
    (-2.5, -2.5): {"pair"},
    (11.0, 1.0): {"triangle"},
    (10.5, 0.5): {"triangle"},
    (11.5, 1.0): set(),
    (-650.0, 60.0): {"huge"},
    (650.0, 80.0): {"huge"},
    (20.0, 20.0): set(),
}


def shapes(spark):
    rows = [(n, json.dumps(g)) for n, g in SHAPES.items()] + [("none", None), ("broken", '{"type": "Polygon", "coord')]
    return spark.createDataFrame(rows, "label string, geometry string")


def test_boundaries_that_contain_points(spark):
    places = [*HELD, *HELD, (None, 1.0), (1.0, None)]
    points = spark.createDataFrame(places, "longitude double, latitude double")
    got = sorted((r.longitude, r.latitude, r.label) for r in containing_boundaries(points, shapes(spark)).collect())
    assert got == sorted((x, y, n) for (x, y), names in HELD.items() for n in names)
    assert containing_boundaries(points.limit(0), shapes(spark)).count() == 0
    assert containing_boundaries(points, shapes(spark).limit(0)).count() == 0


def test_schools_keep_a_row_without_boundary(spark):
    schools = spark.createDataFrame(
        [(2016, "A", 3.5, 3.5), (2016, "A", 3.5, 3.5), (2017, None, 20.0, 20.0), (2017, "B", None, 1.0)],
        "year int, dbn string, latitude double, longitude double",
    )
    features = spark.createDataFrame(
        [
            (1, '{"neighborhood": "Alder"}', json.dumps(SHAPES["holed"])),
            (2, '{"neighborhood": "Birch"}', json.dumps(SHAPES["pair"])),
            (3, "{}", json.dumps(SHAPES["pair"])),
        ],
        "feature_no bigint, properties string, geometry string",
    )
    areas = spark.createDataFrame([("Alder", 3.0, 3.0), ("Cedar", 30.0, 30.0)], "name string, longitude double, latitude double")
    got = {tuple(r) for r in build_schools_by_boundary(schools, features, areas).collect()}
    assert got == {
        (2016, "A", 3.5, 3.5, 1, "Alder", "Alder", True),
        (2016, "A", 3.5, 3.5, 2, "Birch", "Alder", False),
        (2016, "A", 3.5, 3.5, 3, None, "Alder", False),
        (2017, None, 20.0, 20.0, None, None, "Cedar", False),
    }
