"""Load of the raw inputs from files in their original formats, checked row by row.

A delivery is a folder with one subfolder per input. Below it, the files of each source lie
in a folder ``file=<source>``, in as many parts as it took to write them: CSV for sales,
yearly summaries, offense reports and school reports, whole-file JSON documents of
positional rows for school locations, and one GeoJSON collection for the boundaries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arearank.operators.columns import bind_positions
from arearank.sources.files import (
    read_csv_with_source,
    read_features,
    read_row_arrays,
    scan_text_property,
    write_lines,
)
from arearank.sources.tables import SCHEMAS, Tables

TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
#: Quotes are doubled, null has a mark of its own, and fields may hold line breaks.
CSV_FORMAT = {
    "quote": '"',
    "escape": '"',
    "nullValue": r"\N",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": TIMESTAMPS,
}
#: The column of each CSV input that only the path of its files tells.
CSV_SOURCES = {
    "property_sales": "source_file",
    "housing_annual": "source_file",
    "offense_lines": "source_file",
    "school_reports": "report_file",
}
BOUNDARIES = "boundaries"


def path_source(path: str) -> Column:
    """The source named in a file's path, where characters such as ``/`` are escaped."""
    name = F.regexp_extract(path, r"/file=([^/]*)/[^/]*$", 1)
    return F.try_url_decode(F.regexp_replace(name, r"\+", "%2B"))


def load_csv(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A CSV input in its table's columns and types. Columns are bound by position, as
    header names may differ between files."""
    source = CSV_SOURCES[name]
    columns = [f for f in SCHEMAS[name] if f.name != source]
    with_path = T.StructType([*columns, T.StructField("source_path", T.StringType())])
    rows = read_csv_with_source(spark, f"{folder}/{name}/*", multiLine=True, **CSV_FORMAT)
    return bind_positions(rows, with_path).withColumn(source, path_source("source_path")).drop("source_path")


def load_locations(spark: SparkSession, folder: str) -> DataFrame:
    """School location rows; the first element of each positional row is its number."""
    rows = read_row_arrays(spark, f"{folder}/school_location_rows/*")
    return rows.select(
        path_source("doc_path").cast("int").alias("doc_year"),
        F.get("cells", 0).cast("bigint").alias("row_no"),
        F.slice("cells", 2, F.size("cells")).alias("cells"),
    )


def load_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    features = read_features(spark, f"{folder}/boundary_features")
    return features.select(F.col("feature_id").alias("feature_no"), "properties", "geometry")


def json_value(column: str) -> Column:
    """JSON text in one spelling for equal values; other text stays as it is."""
    return F.coalesce(F.to_json(F.try_parse_json(column)), F.col(column))


def compare_load(name: str, given: DataFrame, loaded: DataFrame, source: Column) -> DataFrame:
    """Per source, how many rows of ``loaded`` there are, how many of ``given`` it lacks and
    how many it has beyond them. Rows are equal in all columns of ``given``; repeated rows
    count as often as they occur."""
    values = F.to_json(F.struct(*given.columns), {"ignoreNullFields": "false", "timestampFormat": TIMESTAMPS})

    def marked(df: DataFrame, read: int) -> DataFrame:
        return df.select(source.cast("string").alias("file"), F.sha2(values, 256).alias("row"), F.lit(read).alias("read"))

    rows = marked(given, 0).union(marked(loaded, 1)).groupBy("file", "row")
    counts = rows.agg(F.sum("read").alias("found"), F.sum(1 - F.col("read")).alias("due"))
    return counts.groupBy(F.lit(name).alias("input"), "file").agg(
        F.sum("found").alias("rows_read"),
        F.sum(F.greatest(F.col("due") - F.col("found"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("found") - F.col("due"), F.lit(0))).alias("extra_rows"),
    )


def load_report(spark: SparkSession, folder: str, tables: Tables, names_folder: str) -> DataFrame:
    """Read a delivery and compare it with ``tables``, one row per source. The neighborhood
    names in the raw text of the boundary file are written to ``names_folder``, one a line."""
    write_lines(scan_text_property(spark, f"{folder}/boundary_features", "neighborhood"), names_folder)
    reports = [
        compare_load(name, getattr(tables, name), load_csv(spark, folder, name), F.col(source))
        for name, source in CSV_SOURCES.items()
    ]
    reports.append(
        compare_load(
            "school_location_rows", tables.school_location_rows, load_locations(spark, folder), F.col("doc_year")
        )
    )
    given, loaded = (
        df.withColumns({c: json_value(c) for c in ("properties", "geometry")})
        for df in (tables.boundary_features, load_boundaries(spark, folder))
    )
    reports.append(compare_load("boundary_features", given, loaded, F.lit(BOUNDARIES)))
    return reduce(DataFrame.unionByName, reports)
