"""Declared schemas of the raw input tables and a reader that applies them.

Every table is read with its declared schema so that a missing or retyped column fails
at planning time instead of silently changing results, and so that Parquet scans read
only the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from arearank.settings import OFFENSE_YEARS


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


SCHEMAS: dict[str, T.StructType] = {
    "area_lookup": T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("long_lat", T.StringType()),
            T.StructField("borough", T.StringType()),
            T.StructField("precinct", T.IntegerType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("latitude", T.DoubleType()),
        ]
    ),
    "area_alias": T.StructType(_strings("alias", "canonical")),
    "boundary_features": T.StructType(
        [T.StructField("feature_no", T.LongType())] + _strings("properties", "geometry")
    ),
    "centroid_points": T.StructType(
        [
            T.StructField("centroid_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("the_geom", T.StringType()),
            T.StructField("borough", T.StringType()),
            T.StructField("stacked", T.IntegerType()),
            T.StructField("annoangle", T.DoubleType()),
        ]
    ),
    "search_lines": T.StructType(
        [
            T.StructField("centroid_id", T.LongType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "housing_annual": T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
        + _strings(
            "neighborhood",
            "type_of_home",
            "number_of_sales",
            "lowest_sale_price",
            "average_sale_price",
            "median_sale_price",
            "highest_sale_price",
            "extra_column",
        )
    ),
    "offense_lines": T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
        + _strings("pct", "crime", *[f"y{y}" for y in OFFENSE_YEARS])
    ),
    "property_sales": T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("borough", T.StringType()),
            T.StructField("neighborhood", T.StringType()),
            T.StructField("building_class_category", T.StringType()),
            T.StructField("tax_class_at_present", T.StringType()),
            T.StructField("block", T.IntegerType()),
            T.StructField("lot", T.IntegerType()),
            T.StructField("easement", T.StringType()),
            T.StructField("building_class_at_present", T.StringType()),
            T.StructField("address", T.StringType()),
            T.StructField("apartment_number", T.StringType()),
            T.StructField("zip_code", T.StringType()),
            T.StructField("residential_units", T.IntegerType()),
            T.StructField("commercial_units", T.IntegerType()),
            T.StructField("total_units", T.IntegerType()),
            T.StructField("land_square_feet", T.StringType()),
            T.StructField("gross_square_feet", T.StringType()),
            T.StructField("year_built", T.IntegerType()),
            T.StructField("tax_class_at_time_of_sale", T.IntegerType()),
            T.StructField("building_class_at_time_of_sale", T.StringType()),
            T.StructField("sale_price", T.StringType()),
            T.StructField("sale_date", T.StringType()),
            T.StructField("received_at", T.TimestampType()),
        ]
    ),
    "school_reports": T.StructType(
        _strings(
            "report_file",
            "dbn",
            "school_name",
            "school_type",
            "enrollment",
            "rigorous_instruction",
            "collaborative_teachers",
            "supportive_environment",
            "effective_leadership",
            "family_community_ties",
            "trust",
            "student_achievement",
            "review_instruction",
            "review_assessment",
            "pct_english_learners",
            "pct_disabilities",
            "pct_self_contained",
            "economic_need_index",
            "pct_temp_housing",
            "pct_hra_eligible",
            "principal_years",
            "pct_teachers_3plus_years",
            "student_attendance",
            "pct_chronically_absent",
            "teacher_attendance",
        )
    ),
    "school_location_rows": T.StructType(
        [
            T.StructField("doc_year", T.IntegerType()),
            T.StructField("row_no", T.LongType()),
            T.StructField("cells", T.ArrayType(T.StringType())),
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the raw tables of one data folder: ``Tables(spark, d).property_sales``.
    Tables given by name stand in for those of the folder."""

    def __init__(self, spark: SparkSession, data_dir: str, **instead: DataFrame):
        self.spark = spark
        self.data_dir = data_dir
        self.__dict__.update(instead)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
