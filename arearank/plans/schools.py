"""Schools: locations, quality scores, the balanced panel and the school trend per area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arearank.functions.geo import coordinate_pair
from arearank.functions.ratios import momentum, period_change
from arearank.functions.rubric import (
    parse_number,
    parse_number_sql,
    percent_band_sql,
    review_rating_sql,
    row_mean_sql,
    target_rating_sql,
    tenure_band_sql,
)
from arearank.functions.text import nth_four_digit_number, strip_space
from arearank.operators.nearest import nearest_centroid
from arearank.operators.sequence import sequence_ids
from arearank.settings import (
    BANDED_COLUMNS,
    RATE_COLUMNS,
    REVIEW_COLUMNS,
    TARGET_COLUMNS,
    TREND_YEARS,
)
from arearank.sources.files import materialize, new_run_dir, write_comma_lines, write_lines
from arearank.sources.tables import Tables

ADDRESS_SCHEMA = "struct<address:string,city:string,state:string,zip:string>"


# ----------------------------------------------------------------------------- builders


def build_school_locations(rows: DataFrame) -> DataFrame:
    """Geocoded school rows: the id from cell 9 without white space; street, city, state,
    zip, latitude and longitude from the JSON array in the last cell. Rows without an
    address are dropped; repeated rows stay."""
    location = F.from_json(F.try_element_at("cells", F.lit(-1)), "array<string>")
    address_text = F.get(location, 0)
    parsed = rows.select(
        F.col("doc_year").alias("year"),
        F.regexp_replace(F.get("cells", 9), r"\s+", "").alias("dbn"),
        address_text.alias("_address_text"),
        F.from_json(address_text, ADDRESS_SCHEMA).alias("_address"),
        F.get(location, 1).alias("_lat"),
        F.get(location, 2).alias("_lon"),
    )
    return parsed.where(F.col("_address_text").isNotNull()).select(
        "year",
        "dbn",
        strip_space(F.regexp_replace("_address.address", r"\s+", " ")).alias("street"),
        F.col("_address.city").alias("city"),
        F.col("_address.state").alias("state"),
        F.col("_address.zip").alias("zip"),
        parse_number("_lat").alias("latitude"),
        parse_number("_lon").alias("longitude"),
    )


def report_kind(c: str = "report_file"):
    return F.regexp_extract(F.col(c), r"^([^_]*)_", 1)


def build_school_scores(reports: DataFrame) -> DataFrame:
    """One score per report row: the mean of up to twenty encoded terms."""
    terms = (
        [target_rating_sql(c) for c in TARGET_COLUMNS]
        + [review_rating_sql(c) for c in REVIEW_COLUMNS]
        + [percent_band_sql(parse_number_sql(c)) for c in BANDED_COLUMNS]
        + [tenure_band_sql(parse_number_sql("principal_years"))]
    )
    names = [f"_term{i}" for i in range(len(terms))]
    # Terms are projected first so that the mean reads each one as a column instead of
    # re-evaluating every term expression twice.
    encoded = reports.select(
        nth_four_digit_number("report_file", 2).alias("year"),
        "dbn",
        report_kind().alias("report_kind"),
        "school_name",
        "school_type",
        *[F.expr(t).alias(n) for t, n in zip(terms, names)],
    )
    return encoded.select(
        "year", "dbn", "report_kind", "school_name", "school_type",
        F.expr(row_mean_sql(names)).alias("score"),
    )


def build_school_detail(reports: DataFrame) -> DataFrame:
    """Typed report table labelled by the year the school year starts."""
    return reports.select(
        nth_four_digit_number("report_file", 1).alias("start_year"),
        report_kind().alias("report_kind"),
        "dbn",
        "school_name",
        "school_type",
        strip_space("enrollment").try_cast("int").alias("enrollment"),
        *[F.expr(target_rating_sql(c)).alias(c) for c in TARGET_COLUMNS],
        *[F.expr(review_rating_sql(c)).alias(c) for c in REVIEW_COLUMNS],
        *[F.expr(parse_number_sql(c)).alias(c) for c in RATE_COLUMNS],
    )


def build_school_panel(t: Tables, years=TREND_YEARS) -> DataFrame:
    """Balanced panel: every combination of one joined (score, location) row per year
    for schools present in all three years, with the last year's coordinates.

    The score-location join runs once; its distinct rows (one per school, year, score
    and place, far fewer than the raw rows) are written once and the three year slices
    read that table, instead of re-scanning both raw tables per year."""
    y1, y2, y3 = years
    scores = build_school_scores(t.school_reports).select("year", "dbn", "score")
    locations = build_school_locations(t.school_location_rows).select(
        "year", "dbn", "latitude", "longitude"
    )
    joined = scores.join(locations, ["year", "dbn"]).where(F.col("year").isin(*years)).distinct()
    rows = materialize(joined)
    first = rows.where(F.col("year") == y1).select("dbn", F.col("score").alias(f"s{y1}")).distinct()
    second = rows.where(F.col("year") == y2).select("dbn", F.col("score").alias(f"s{y2}")).distinct()
    last = rows.where(F.col("year") == y3).select(
        "dbn", F.col("score").alias(f"s{y3}"), "latitude", "longitude"
    )
    return first.join(second, "dbn").join(last, "dbn").select(
        "dbn", f"s{y1}", f"s{y2}", f"s{y3}", "latitude", "longitude"
    )


def located_panel(t: Tables) -> DataFrame:
    panel = build_school_panel(t).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return nearest_centroid(panel, t.area_lookup)


def build_school_trend(t: Tables, years=TREND_YEARS) -> DataFrame:
    """Mean school score per area and year over panel candidates, with momentum and
    prior change."""
    y1, y2, y3 = years
    per_area = located_panel(t).groupBy("name").agg(
        *[F.avg(f"s{y}").alias(f"s{y}") for y in years]
    )
    return per_area.select(
        "name",
        f"s{y1}",
        f"s{y2}",
        f"s{y3}",
        momentum(f"s{y1}", f"s{y2}", f"s{y3}").alias("momentum"),
        period_change(f"s{y1}", f"s{y2}").alias("prior_change"),
    )


# ----------------------------------------------------------------------------- jobs


def school_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoded school rows from the yearly location documents."""
    return build_school_locations(Tables(spark, data_dir).school_location_rows)


def school_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality score per school report row."""
    return build_school_scores(Tables(spark, data_dir).school_reports)


def school_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed school report table with encoded ratings and numeric rates."""
    return build_school_detail(Tables(spark, data_dir).school_reports)


def school_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced three-year school panel with the last year's coordinates."""
    return build_school_panel(Tables(spark, data_dir))


def nearest_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every geocoded school location with its nearest area centroid."""
    t = Tables(spark, data_dir)
    located = build_school_locations(t.school_location_rows).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    return nearest_centroid(located, t.area_lookup).select(
        "year", "dbn", "latitude", "longitude", "name", "distance"
    )


def school_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """School trend per area, written as comma-joined text lines."""
    folder = new_run_dir(spark, "school_trend")
    build_school_trend(Tables(spark, data_dir)).write.mode("errorifexists").parquet(folder + "/table")
    table = spark.read.parquet(folder + "/table")
    write_comma_lines(table, folder + "/lines")
    return table


def build_school_points(t: Tables) -> DataFrame:
    located = located_panel(t).withColumns(
        {
            "momentum": momentum("s2015", "s2016", "s2017"),
            "coordinates": coordinate_pair("longitude", "latitude"),
        }
    )
    order = [F.col(c).asc_nulls_first() for c in ("dbn", "s2015", "s2016", "s2017", "longitude", "latitude")]
    numbered = sequence_ids(located, order, "feature_id")
    return numbered.select(
        "feature_id", "dbn", "name", "longitude", "latitude",
        "s2015", "s2016", "s2017", "momentum", "coordinates",
    )


def point_feature_json(df: DataFrame) -> DataFrame:
    """One GeoJSON Point feature per row, with its id and the row's values as properties."""
    props = F.struct("dbn", "name", "s2015", "s2016", "s2017", "momentum")
    feature = F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.col("feature_id").alias("id"),
            props.alias("properties"),
            F.struct(
                F.lit("Point").alias("type"),
                F.array("longitude", "latitude").alias("coordinates"),
            ).alias("geometry"),
        ),
        {"ignoreNullFields": "false"},
    )
    return df.select(feature.alias("value"))


def school_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-school momentum with its area, written as numbered GeoJSON point features."""
    points = build_school_points(Tables(spark, data_dir))
    folder = new_run_dir(spark, "school_points")
    points.write.mode("errorifexists").parquet(folder + "/table")
    table = spark.read.parquet(folder + "/table")
    write_lines(point_feature_json(table), folder + "/features")
    return table


def school_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and longest school name of the typed school table."""
    detail = build_school_detail(Tables(spark, data_dir).school_reports)
    return detail.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(detail.columns)).alias("column_count"),
        F.max(F.char_length("school_name")).cast("int").alias("max_name_length"),
    )


MEAN_COLUMNS = (
    "enrollment",
    "student_attendance",
    "pct_chronically_absent",
    "teacher_attendance",
    "pct_teachers_3plus_years",
    "principal_years",
    "economic_need_index",
    "pct_temp_housing",
    "pct_hra_eligible",
)


def school_type_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of enrollment, attendance, need and tenure measures per school type."""
    detail = build_school_detail(Tables(spark, data_dir).school_reports)
    return detail.groupBy("school_type").agg(
        *[F.avg(c).alias(f"avg_{c}") for c in MEAN_COLUMNS]
    )


def school_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows that break basic rules, one row per row and broken rule."""
    detail = build_school_detail(Tables(spark, data_dir).school_reports)
    rules = F.array_compact(
        F.array(
            F.when(
                F.col("start_year").isNull() | ~F.col("start_year").isin(2014, 2015, 2016),
                F.lit("year_out_of_range"),
            ),
            F.when(F.col("dbn").isNull(), F.lit("null_dbn")),
            F.when(F.col("school_name").isNull(), F.lit("null_name")),
        )
    )
    return detail.select(
        "start_year", "report_kind", "dbn", "school_name", F.explode(rules).alias("rule")
    )


def school_extremes(spark: SparkSession, data_dir: str, n: int = 5, year: int = 2016) -> DataFrame:
    """Five largest and smallest schools by enrollment and the five with the highest
    economic need and temporary housing in one year. Each list is a distributed top-n."""
    detail = build_school_detail(Tables(spark, data_dir).school_reports)
    ties = [F.col("start_year").asc(), F.col("report_kind").asc(), F.col("dbn").asc()]

    def top(name: str, rows: DataFrame, measure: str, order):
        picked = rows.orderBy(order, *ties).limit(n)
        # At most n rows remain, so numbering them in one window is bounded.
        place = F.row_number().over(Window.partitionBy(F.lit(name)).orderBy(order, *ties))
        return picked.select(
            F.lit(name).alias("list"), place.alias("position"), "start_year", "report_kind",
            "dbn", "school_name", F.col(measure).cast("double").alias("value"),
        )

    lists = [
        top("enrollment_high", detail, "enrollment", F.col("enrollment").desc_nulls_last()),
        top("enrollment_low", detail, "enrollment", F.col("enrollment").asc_nulls_first()),
        top(
            "economic_need_high",
            detail.where((F.col("start_year") == year) & F.col("economic_need_index").isNotNull()),
            "economic_need_index",
            F.col("economic_need_index").desc(),
        ),
        top(
            "temp_housing_high",
            detail.where((F.col("start_year") == year) & F.col("pct_temp_housing").isNotNull()),
            "pct_temp_housing",
            F.col("pct_temp_housing").desc(),
        ),
    ]
    out = lists[0]
    for other in lists[1:]:
        out = out.unionByName(other)
    return out.select(
        "list", F.col("position").cast("int").alias("position"), "start_year", "report_kind",
        "dbn", "school_name", "value",
    )
