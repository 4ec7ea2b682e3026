"""Housing: market sales, recent price summaries and the yearly price history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arearank.functions.text import (
    blank_to_null,
    borough_from_path,
    lookup_value,
    parse_count,
    parse_money,
    strip_space,
    year_from_file,
)
from arearank.operators.names import resolve_area_names
from arearank.operators.sales import market_sales_rows
from arearank.operators.summaries import (
    add_trend,
    fill_missing,
    pivot_years,
    price_summary,
    replicate_by_types,
)
from arearank.operators.summaries import year_maxima as max_per_key
from arearank.settings import ANNUAL_HOME_TYPES, FAMILY_TYPES, PRICE_FLOOR, RECENT_YEAR, TREND_YEARS, budget_values
from arearank.sources.files import new_run_dir, read_headed_csv, write_headed_csv
from arearank.sources.tables import Tables

SUMMARY_KEYS = ["name", "borough", "home_type"]

RECENT_PRICES_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("home_type", T.StringType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()),
        T.StructField("mean_price", T.DoubleType()),
        T.StructField("sale_count", T.LongType()),
    ]
)


# ----------------------------------------------------------------------------- builders


def resolved_sales(
    sales: DataFrame, aliases: DataFrame, lookup: DataFrame, more: Mapping[str, Column] | None = None
) -> DataFrame:
    """Market sale lines with one row per name part: the market columns, those of ``more``,
    part_no, name and known."""
    return resolve_area_names(market_sales_rows(sales, more=more), aliases, lookup)


def build_canonical_sale_names(t: Tables) -> DataFrame:
    rows = resolved_sales(t.property_sales, t.area_alias, t.area_lookup)
    return rows.where("known").select("source_file", "line_no", "part_no", "name")


def build_recent_prices(t: Tables) -> DataFrame:
    """Price summary per area, borough and home type. A compound line counts in each
    area it names with its full price; resolution and pricing happen in one pass, so the
    sale lines are never joined back to their names."""
    rows = resolved_sales(t.property_sales, t.area_alias, t.area_lookup).where("known")
    return price_summary(rows, SUMMARY_KEYS)


def family_rows(recent: DataFrame) -> DataFrame:
    """Family-home rows of a recent price summary, labelled as the latest history year."""
    return recent.where(F.col("home_type").isin(*FAMILY_TYPES)).select(
        *SUMMARY_KEYS,
        F.lit(RECENT_YEAR).alias("year"),
        "sale_count",
        "mean_price",
    )


def typed_annual(annual: DataFrame) -> DataFrame:
    """Yearly summaries with year and borough from the path and typed counts and prices;
    rows whose data columns are all null (the closing line of each file) are dropped."""
    data_cols = [c for c in annual.columns if c not in ("source_file", "line_no")]
    not_empty = F.lit(False)
    for c in data_cols:
        not_empty = not_empty | F.col(c).isNotNull()
    return annual.where(not_empty).select(
        "source_file",
        "line_no",
        year_from_file("source_file").alias("year"),
        borough_from_path("source_file").alias("borough"),
        blank_to_null("neighborhood").alias("neighborhood"),
        lookup_value(strip_space("type_of_home"), ANNUAL_HOME_TYPES).alias("home_type"),
        parse_count("number_of_sales").alias("number_of_sales"),
        parse_money("lowest_sale_price").alias("lowest_price"),
        parse_money("average_sale_price").alias("average_price"),
        parse_money("median_sale_price").alias("median_price"),
        parse_money("highest_sale_price").alias("highest_price"),
    )


def annual_history_rows(t: Tables) -> DataFrame:
    """Family-home history of the yearly summaries before the lookup filter: one row per line
    and name part. Columns: name, borough, home_type, year, price, sales, known."""
    annual = typed_annual(t.housing_annual).where(F.col("home_type").isNotNull())
    return resolve_area_names(annual, t.area_alias, t.area_lookup).select(
        "name",
        "borough",
        "home_type",
        "year",
        F.col("average_price").alias("price"),
        F.col("number_of_sales").cast("bigint").alias("sales"),
        "known",
    )


def history_rows(t: Tables, recent: DataFrame | None = None) -> DataFrame:
    """:func:`annual_history_rows` plus the recent family rows as the latest year."""
    recent = build_recent_prices(t) if recent is None else recent
    latest = family_rows(recent).select(
        "name",
        "borough",
        "home_type",
        "year",
        F.col("mean_price").alias("price"),
        F.col("sale_count").alias("sales"),
        F.lit(True).alias("known"),
    )
    return annual_history_rows(t).unionByName(latest)


def build_price_history(t: Tables, recent: DataFrame | None = None) -> DataFrame:
    rows = history_rows(t, recent).where("known")
    return rows.groupBy("name", "borough", "year").agg(
        F.avg("price").alias("level"),
        F.count(F.lit(1)).alias("row_count"),
        F.sum("sales").alias("sales"),
    )


def build_year_pivot(t: Tables, recent: DataFrame | None = None) -> DataFrame:
    """p2015, p2016, p2017 per area and borough present in any history year."""
    rows = history_rows(t, recent).where("known")
    return pivot_years(rows, ["name", "borough"], "year", "price", TREND_YEARS, "p")


TREND_VALUES = ["p2015", "p2016", "p2017", "avg", "diff", "momentum", "prior_change", "latest_change"]


def build_housing_trend(t: Tables, recent: DataFrame | None = None) -> DataFrame:
    """Trend of family-home prices per area and borough, zero-filled and copied to every
    home type (the type changes only price and eligibility, never the trend)."""
    pivot = build_year_pivot(t, recent)
    trend = fill_missing(add_trend(pivot, "p2015", "p2016", "p2017", latest=True), TREND_VALUES)
    return replicate_by_types(trend).select("name", "borough", "home_type", *TREND_VALUES)


# ----------------------------------------------------------------------------- jobs


def market_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed residential sale lines above the price floor, each delivered line once."""
    return market_sales_rows(Tables(spark, data_dir).property_sales)


def canonical_sale_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known area names of each market sale line, one row per name part."""
    return build_canonical_sale_names(Tables(spark, data_dir))


def recent_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price summary of recent sales per area, borough and home type, written as one
    headed file and verified by reading it back."""
    t = Tables(spark, data_dir)
    folder = new_run_dir(spark, "recent_prices")
    recent = build_recent_prices(t).persist()
    try:
        write_headed_csv(recent, folder)
        expected = recent.count()
    finally:
        recent.unpersist()
    back = read_headed_csv(spark, folder, RECENT_PRICES_SCHEMA)
    found = back.count()
    if expected != found:
        raise RuntimeError(f"recent prices: wrote {expected} rows, read back {found}")
    return back


def recent_family_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family-home rows of the recent summary as history year 2017, written as a
    history file for that year."""
    rows = family_rows(build_recent_prices(Tables(spark, data_dir)))
    folder = new_run_dir(spark, "recent_family_history") + f"/year={RECENT_YEAR}"
    write_headed_csv(rows, folder)
    schema = T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("borough", T.StringType()),
            T.StructField("home_type", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("sale_count", T.LongType()),
            T.StructField("mean_price", T.DoubleType()),
        ]
    )
    return read_headed_csv(spark, folder, schema)


def housing_annual_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly sale summaries typed, with year and borough taken from the file path."""
    return typed_annual(Tables(spark, data_dir).housing_annual)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form yearly family-home price level per area and borough, 2005 to 2017."""
    return build_price_history(Tables(spark, data_dir))


def housing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing trend per area, borough and home type, written as a table."""
    trend = build_housing_trend(Tables(spark, data_dir))
    folder = new_run_dir(spark, "housing_trend")
    trend.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def year_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and borough, the largest of each year column before nulls are filled."""
    pivot = build_year_pivot(Tables(spark, data_dir))
    return max_per_key(pivot, ["name", "borough"], ["p2015", "p2016", "p2017"])


def unknown_area_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name parts of market sales that resolve to no known area, per borough."""
    t = Tables(spark, data_dir)
    rows = resolved_sales(t.property_sales, t.area_alias, t.area_lookup)
    return (
        rows.where(~F.col("known"))
        .groupBy("name", "borough")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def unmatched_names_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly prices of history names that match no known area."""
    rows = history_rows(Tables(spark, data_dir)).where(~F.col("known"))
    return rows.groupBy("name", "borough", "home_type", "year").agg(
        F.avg("price").alias("mean_price"), F.count(F.lit(1)).alias("row_count")
    )


def calendar_year_summary(spark: SparkSession, data_dir: str, year: int = RECENT_YEAR) -> DataFrame:
    """Count and mean price of family homes sold in one calendar year, written as one
    headed file."""
    t = Tables(spark, data_dir)
    rows = resolved_sales(t.property_sales, t.area_alias, t.area_lookup).where(
        F.col("known") & (F.col("sale_year") == year) & F.col("home_type").isin(*FAMILY_TYPES)
    )
    summary = rows.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("sale_count"), F.avg("price").alias("mean_price")
    )
    folder = new_run_dir(spark, "calendar_year_summary")
    write_headed_csv(summary, folder)
    schema = T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("borough", T.StringType()),
            T.StructField("home_type", T.StringType()),
            T.StructField("sale_count", T.LongType()),
            T.StructField("mean_price", T.DoubleType()),
        ]
    )
    return read_headed_csv(spark, folder, schema)


def sale_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw neighborhood spellings that resolve to each known area, with line counts."""
    t = Tables(spark, data_dir)
    rows = resolved_sales(t.property_sales, t.area_alias, t.area_lookup).where("known")
    return rows.groupBy("name", strip_space("neighborhood").alias("raw_text")).agg(
        F.count(F.lit(1)).alias("line_count")
    )


def approx_median_price(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median recent sale price per area, borough and home type.

    percentile_approx keeps a mergeable quantile sketch per group, so a hot area is
    summarised map-side; its answer is always one of the group's prices and its rank
    error is at most n / accuracy."""
    t = Tables(spark, data_dir)
    rows = resolved_sales(t.property_sales, t.area_alias, t.area_lookup).where("known")
    return rows.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
    )


def roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recent price summary to a fresh folder, read it back with its declared
    schema and compare row counts."""
    recent = build_recent_prices(Tables(spark, data_dir)).persist()
    folder = new_run_dir(spark, "roundtrip_check")
    try:
        write_headed_csv(recent, folder)
        written_rows = recent.count()
    finally:
        recent.unpersist()
    read_rows = read_headed_csv(spark, folder, RECENT_PRICES_SCHEMA).count()
    return spark.createDataFrame(
        [(written_rows, read_rows, written_rows == read_rows)],
        "written_rows bigint, read_rows bigint, equal boolean",
    )


def area_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """How an area's recent sales spread over price bands, to show what a budget buys there.
    The bands lie between the price floor and the budgets; the last one is open."""
    t = Tables(spark, data_dir)
    edges = F.array(*map(F.lit, [PRICE_FLOOR, *budget_values()]))
    sales = resolved_sales(t.property_sales, t.area_alias, t.area_lookup).where("known")
    band = F.array_max(F.filter(edges, lambda e: e <= F.col("price")))
    counts = sales.groupBy("name", "borough", band.alias("band_from")).agg(F.count(F.lit(1)).alias("sale_count"))
    return counts.select(
        "name", "borough", "band_from",
        F.array_min(F.filter(edges, lambda e: e > F.col("band_from"))).alias("band_to"),
        "sale_count",
        (F.col("sale_count") / F.sum("sale_count").over(Window.partitionBy("name", "borough"))).alias("share"),
    )


def suggest_areas(names: DataFrame, aliases: DataFrame, lookup: DataFrame) -> DataFrame:
    """``names`` with ``suggestion`` and ``distance``: the area of the same borough with the
    spelling closest to ``name`` by edit distance, whatever the case; ties go to the smaller
    name. Spellings are area names and their aliases. Null for a borough without areas."""
    own = lookup.select("borough", "name", F.col("name").alias("spelling"))
    other = lookup.join(aliases, lookup["name"] == aliases["canonical"]).select("borough", "name", "alias")
    spellings = own.union(other).groupBy(F.col("borough").alias("_borough")).agg(
        F.collect_set(F.struct("name", F.lower("spelling").alias("spelling"))).alias("_spellings")
    )
    distances = F.transform(
        "_spellings",
        lambda s: F.struct(F.levenshtein(F.lower("name"), s["spelling"]).alias("distance"), s["name"].alias("name")),
    )
    closest = names.join(spellings, names["borough"] == spellings["_borough"], "left").withColumn(
        "_closest", F.array_min(distances)
    )
    return closest.select(
        *names.columns, F.col("_closest.name").alias("suggestion"), F.col("_closest.distance").alias("distance")
    )


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest known area for every name in sales or price history that has none, with
    how many rows carry the name, so that the alias list can grow."""
    t = Tables(spark, data_dir)
    unknown = ~F.col("known")
    none, one = F.lit(0), F.lit(1)
    sales = resolved_sales(t.property_sales, t.area_alias, t.area_lookup).where(unknown)
    rows = sales.select("name", "borough", one.alias("sale"), none.alias("history")).unionByName(
        history_rows(t).where(unknown).select("name", "borough", none.alias("sale"), one.alias("history"))
    )
    names = rows.where("name <> ''").groupBy("name", "borough").agg(
        F.sum("sale").alias("sale_lines"), F.sum("history").alias("history_rows")
    )
    return suggest_areas(names, t.area_alias, t.area_lookup)
