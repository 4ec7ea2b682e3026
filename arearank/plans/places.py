"""Places: boundary names, centroid points, precinct mentions, the area lookup and the
map layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arearank.functions.geo import mentions_precinct, point_latitude, point_longitude, precinct_number
from arearank.operators.boundaries import containing_boundaries
from arearank.operators.nearest import nearest_centroid
from arearank.operators.sequence import sequence_ids
from arearank.plans.model import build_rank_areas, build_signals, model_rows
from arearank.plans.schools import build_school_locations
from arearank.settings import HOME_TYPES
from arearank.sources.files import materialize, new_run_dir, write_lines
from arearank.sources.tables import Tables


def feature_names(features: DataFrame) -> DataFrame:
    """Features with ``neighborhood`` and ``feature_borough`` parsed from their
    properties JSON."""
    props = F.from_json("properties", "struct<neighborhood:string,borough:string>")
    return features.withColumn("_p", props).withColumns(
        {"neighborhood": F.col("_p.neighborhood"), "feature_borough": F.col("_p.borough")}
    ).drop("_p")


def build_boundary_names(features: DataFrame) -> DataFrame:
    named = feature_names(features).where(F.col("neighborhood").isNotNull())
    return named.groupBy(F.col("neighborhood").alias("name")).agg(
        F.count(F.lit(1)).alias("feature_count")
    )


def build_centroid_coordinates(centroids: DataFrame) -> DataFrame:
    return centroids.select(
        "centroid_id", "name", "borough",
        point_longitude("the_geom").alias("longitude"),
        point_latitude("the_geom").alias("latitude"),
    )


def build_precinct_mentions(lines: DataFrame) -> DataFrame:
    """Per centroid, the first line (by line_no) that mentions a precinct and the
    number before the mention. One grouped pass: min over (line_no, precinct) of the
    mentioning lines only."""
    pick = F.when(
        mentions_precinct("line"),
        F.struct(F.col("line_no").alias("line_no"), precinct_number("line").alias("precinct")),
    )
    first = lines.groupBy("centroid_id").agg(F.min(pick).alias("_first"))
    return first.select(
        "centroid_id",
        F.col("_first.line_no").alias("line_no"),
        F.col("_first.precinct").alias("precinct"),
    )


def build_reconciled_names(features: DataFrame, centroids: DataFrame) -> DataFrame:
    """Each distinct boundary name matched to a centroid row: an exact match beats one
    equal only ignoring case, and the larger centroid_id wins among equals. Unmatched
    names are numbered from 1 in name order."""
    names = feature_names(features).where(F.col("neighborhood").isNotNull()).select(
        F.col("neighborhood").alias("name")
    ).distinct()
    cents = centroids.select(
        F.col("centroid_id").alias("_cid"), F.col("name").alias("_cname"),
        F.lower("name").alias("_key"),
    )
    candidates = names.withColumn("_key", F.lower("name")).join(cents, "_key", "left")
    best = candidates.groupBy("name").agg(
        F.max(
            F.when(
                F.col("_cid").isNotNull(),
                F.struct((F.col("_cname") == F.col("name")).alias("exact"), "_cid", "_cname"),
            )
        ).alias("_best")
    )
    kind = (
        F.when(F.col("_best").isNull(), "none")
        .when(F.col("_best.exact"), "exact")
        .otherwise("case")
    )
    matched = best.select(
        "name",
        F.col("_best._cid").alias("centroid_id"),
        kind.alias("match_kind"),
        F.col("_best._cname").alias("matched_name"),
    )
    unmatched = sequence_ids(
        matched.where(F.col("match_kind") == "none").select("name"),
        [F.col("name").asc()],
        "unmatched_no",
        start=1,
    )
    return matched.join(unmatched, "name", "left").withColumn(
        "unmatched_no", F.col("unmatched_no").cast("int")
    )


def build_area_lookup(t: Tables) -> DataFrame:
    """Name, borough, precinct and centroid per boundary name."""
    features = feature_names(t.boundary_features).where(F.col("neighborhood").isNotNull())
    borough = features.groupBy(F.col("neighborhood").alias("name")).agg(
        F.min(F.struct("feature_no", "feature_borough")).alias("_f")
    ).select("name", F.col("_f.feature_borough").alias("borough"))
    matched = build_reconciled_names(t.boundary_features, t.centroid_points)
    coords = build_centroid_coordinates(t.centroid_points).select("centroid_id", "longitude", "latitude")
    precincts = build_precinct_mentions(t.search_lines).select("centroid_id", "precinct")
    return (
        matched.join(borough, "name", "left")
        .join(coords, "centroid_id", "left")
        .join(precincts, "centroid_id", "left")
        .select("name", "borough", "precinct", "longitude", "latitude", "match_kind", "unmatched_no")
    )


def build_map_layer(features: DataFrame, model: DataFrame) -> DataFrame:
    """Every boundary feature with, per home type, the (rank, price) of the name's
    lowest-ranked model row (ties to lower price, then lower score, null last), and the score of
    its lowest-ranked row overall. Missing types and unmatched features get -1."""
    per_type = model.groupBy("name", "home_type").agg(
        F.min(F.struct("rank", "price", F.col("score").isNull().alias("unscored"), "score")).alias("_m")
    )
    per_name = per_type.groupBy("name").agg(
        F.map_from_entries(
            F.collect_list(
                F.struct("home_type", F.struct(F.col("_m.rank").alias("rank"), F.col("_m.price").alias("price")))
            )
        ).alias("_types"),
        F.min("_m").alias("_overall"),
    )
    missing = F.struct(F.lit(-1.0).alias("rank"), F.lit(-1.0).alias("price"))
    types = F.array(*[F.lit(t) for t in HOME_TYPES])
    named = feature_names(features)
    joined = named.join(per_name, named["neighborhood"] == per_name["name"], "left")
    metrics = F.map_from_arrays(
        types,
        F.transform(types, lambda ty: F.coalesce(F.try_element_at("_types", ty), missing)),
    )
    return joined.select(
        "feature_no", "neighborhood",
        F.col("name").isNotNull().alias("matched"),
        F.when(F.col("name").isNotNull(), F.col("_overall.score")).otherwise(-1.0).alias("score"),
        metrics.alias("metrics"),
        "properties", "geometry",
    )


def feature_lines(layer: DataFrame) -> DataFrame:
    """One GeoJSON feature per line; properties and geometry are embedded as given and
    the metrics sit beside them."""
    extra = F.to_json(
        F.struct(F.col("matched"), F.col("score"), F.col("metrics")), {"ignoreNullFields": "false"}
    )
    line = F.concat(
        F.lit('{"type":"Feature","id":'), F.col("feature_no").cast("string"),
        F.lit(',"properties":'), F.col("properties"),
        F.lit(',"geometry":'), F.col("geometry"),
        F.lit(","), F.expr("substring(_extra, 2)"),
    )
    return layer.withColumn("_extra", extra).select(line.alias("value"))


def build_schools_by_boundary(locations: DataFrame, features: DataFrame, areas: DataFrame) -> DataFrame:
    """Every distinct school location with each boundary that contains it, or with nulls if
    none does, beside the area whose centroid is nearest. ``agrees`` tells whether the
    boundary carries that area's name."""
    place = ["year", "dbn", "latitude", "longitude"]
    points = materialize(
        locations.select(place).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).distinct()
    )
    around = containing_boundaries(
        points, feature_names(features).select("feature_no", "neighborhood", "geometry")
    )
    return (
        nearest_centroid(points, areas)
        .withColumnRenamed("name", "nearest_name")
        .join(around, ["latitude", "longitude"], "left")
        .select(
            *place, "feature_no", "neighborhood", "nearest_name",
            F.coalesce(F.col("neighborhood") == F.col("nearest_name"), F.lit(False)).alias("agrees"),
        )
    )


# ----------------------------------------------------------------------------- jobs


def boundary_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct neighborhood names of the boundary features, written one per line."""
    names = build_boundary_names(Tables(spark, data_dir).boundary_features)
    folder = new_run_dir(spark, "boundary_names")
    names.write.mode("errorifexists").parquet(folder + "/table")
    table = spark.read.parquet(folder + "/table")
    write_lines(table, folder + "/names", "name")
    return table


def centroid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitude and latitude parsed from each centroid's point text."""
    return build_centroid_coordinates(Tables(spark, data_dir).centroid_points)


def precinct_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The precinct each centroid's saved search text mentions first."""
    return build_precinct_mentions(Tables(spark, data_dir).search_lines)


def reconcile_centroid_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each boundary name matched exactly or ignoring case to a centroid row."""
    t = Tables(spark, data_dir)
    return build_reconciled_names(t.boundary_features, t.centroid_points)


def build_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area lookup built from boundary names, centroid points and search text."""
    return build_area_lookup(Tables(spark, data_dir))


def schools_by_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map boundaries each school lies in, and whether they agree with the area its
    scores are credited to."""
    t = Tables(spark, data_dir)
    return build_schools_by_boundary(
        build_school_locations(t.school_location_rows), t.boundary_features, t.area_lookup
    )


def map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundary features carrying rank, price and score per home type, written as one
    GeoJSON feature per line; every feature is kept, matched or not."""
    t = Tables(spark, data_dir)
    model = materialize(model_rows(build_rank_areas(build_signals(t))))
    layer = build_map_layer(t.boundary_features, model)
    folder = new_run_dir(spark, "map_layer")
    layer.write.mode("errorifexists").parquet(folder + "/table")
    table = spark.read.parquet(folder + "/table")
    write_lines(feature_lines(table), folder + "/features")
    return table
