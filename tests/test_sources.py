"""Readers, sinks and column helpers round-trip on files the tests write."""

from __future__ import annotations

import json

from pyspark.sql import types as T

from arearank.operators.columns import bind_positions
from arearank.sources.files import (
    read_csv_with_source,
    read_features,
    read_headed_csv,
    read_row_arrays,
    write_comma_lines,
    write_feature_collection,
    write_headed_csv,
)


def test_csv_with_source_records_each_file(spark, tmp_path):
    for year, rows in ((2015, ["A,1", "B,2"]), (2016, ['"C, D",3'])):
        (tmp_path / f"{year} Sales-Table 1.csv").write_text("NAME,COUNT\n" + "\n".join(rows) + "\n")
    schema = T.StructType([T.StructField("NAME", T.StringType()), T.StructField("COUNT", T.StringType())])
    df = read_csv_with_source(spark, str(tmp_path / "*.csv"), schema)
    got = sorted((r.NAME, r.COUNT, r.source_file) for r in df.collect())
    assert got == [
        ("A", "1", "2015 Sales-Table 1.csv"),
        ("B", "2", "2015 Sales-Table 1.csv"),
        ("C, D", "3", "2016 Sales-Table 1.csv"),
    ]


def test_headed_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("Chelsea, North", 1.5, 3), (None, None, None)], "name string, p double, n bigint")
    write_headed_csv(df, str(tmp_path / "out"))
    back = read_headed_csv(spark, str(tmp_path / "out"), df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_comma_lines_quote_commas(spark, tmp_path):
    df = spark.createDataFrame([("A, B", 1.0)], "name string, v double")
    write_comma_lines(df, str(tmp_path / "lines"))
    text = "".join(p.read_text() for p in (tmp_path / "lines").glob("part-*"))
    assert text.strip() == '"A, B",1.0'


def test_row_arrays_and_features(spark, tmp_path):
    # Made-up location and boundary documents in the shapes the exports use.
    (tmp_path / "loc").mkdir()
    (tmp_path / "loc" / "2016.json").write_text(json.dumps({"data": [["a", " 01 X "], ["b", None]]}))
    rows = read_row_arrays(spark, str(tmp_path / "loc")).orderBy("row_no").collect()
    assert [(r.row_no, r.cells) for r in rows] == [(0, ["a", " 01 X "]), (1, ["b", None])]
    collection = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "properties": {"neighborhood": "Alder, West"}, "geometry": {"type": "Polygon", "coordinates": []}},
            {"type": "Feature", "properties": {"neighborhood": "Birch"}, "geometry": None},
        ],
    }
    (tmp_path / "geo").mkdir()
    (tmp_path / "geo" / "b.geojson").write_text(json.dumps(collection))
    feats = read_features(spark, str(tmp_path / "geo" / "b.geojson")).orderBy("feature_no").collect()
    assert [f.neighborhood for f in feats] == ["Alder, West", "Birch"]
    assert json.loads(feats[0].geometry)["type"] == "Polygon"


def test_feature_collection_is_one_valid_document(spark, tmp_path):
    df = spark.createDataFrame(
        [(2, '{"type":"Feature","id":2}'), (1, '{"type":"Feature","id":1}')], "feature_no bigint, feature string"
    )
    write_feature_collection(df, str(tmp_path / "fc"))
    text = "".join(p.read_text() for p in (tmp_path / "fc").glob("part-*"))
    doc = json.loads(text)
    assert [f["id"] for f in doc["features"]] == [1, 2]


def test_columns_bind_by_position(spark):
    df = spark.createDataFrame([("1", "x", "2.5"), ("bad", None, "3")], ["TYPE OF HOME", "name", "p"])
    bound = bind_positions(df, T.StructType([T.StructField("code", T.IntegerType()), T.StructField("label", T.StringType())]))
    assert bound.columns == ["code", "label"]
    assert [tuple(r) for r in bound.collect()] == [(1, "x"), (None, None)]


def test_scan_text_property_keeps_commas(spark, tmp_path):
    from arearank.sources.files import scan_text_property

    # Made-up map text with two features on one line and an escaped quote.
    (tmp_path / "map.json").write_text(
        '{"features": [{"properties": {"neighborhood": "Alder, West", "boroughCode": "1"}}, '
        '{"properties": {"neighborhood": "Birch \\"B\\" Park"}}]}\n'
        '{"properties": {"borough": "X"}}\n'
    )
    got = sorted(r.value for r in scan_text_property(spark, str(tmp_path / "map.json"), "neighborhood").collect())
    assert got == ["Alder, West", 'Birch "B" Park']
