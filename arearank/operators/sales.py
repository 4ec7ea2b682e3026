"""Sale records: typing, validation and market-sale selection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arearank.functions.text import (
    blank_to_null,
    borough_name,
    first_contained,
    parse_money,
    strip_space,
    year_from_date,
)
from arearank.settings import PRICE_FLOOR, SALE_CLASS_TYPES

LINE_KEY = ["source_file", "line_no"]


def once_per_line(df: DataFrame) -> DataFrame:
    """Keep each delivered line once.

    Re-delivered lines are identical copies, and every column here is derived from the
    line alone, so whole-row ``distinct`` keeps exactly one row per (source_file,
    line_no). It runs as a code-generated hash aggregate with map-side de-duplication,
    and its shuffle is keyed by the line itself, which spreads evenly even when one area
    holds a large share of the lines. A stream keeps state per line key instead, so a
    copy arriving in a later batch is recognised by its key alone."""
    if df.isStreaming:
        return df.dropDuplicates(LINE_KEY)
    return df.distinct()


def market_lines(
    sales: DataFrame, floor: float = PRICE_FLOOR, classes=SALE_CLASS_TYPES, more: Mapping[str, Column] | None = None
) -> DataFrame:
    """Residential sale lines above the price floor, as often as they were delivered.

    Columns: source_file, line_no, borough (name), neighborhood (raw), home_type, price,
    sale_year, and those that ``more`` derives from the line."""
    typed = sales.select(
        "source_file",
        "line_no",
        borough_name("borough").alias("borough"),
        "neighborhood",
        first_contained(F.col("building_class_category"), classes).alias("home_type"),
        parse_money("sale_price").alias("price"),
        year_from_date("sale_date").alias("sale_year"),
        *[value.alias(name) for name, value in (more or {}).items()],
    )
    return typed.where(F.col("home_type").isNotNull() & (F.col("price") > F.lit(floor)))


def market_sales_rows(
    sales: DataFrame, floor: float = PRICE_FLOOR, classes=SALE_CLASS_TYPES, more: Mapping[str, Column] | None = None
) -> DataFrame:
    """The rows of :func:`market_lines`, each delivered line once. Filtering happens before
    de-duplication so the shuffle carries only market sales, and only the needed columns are read."""
    return once_per_line(market_lines(sales, floor, classes, more))


_MDY = r"^\d{1,2}/\d{1,2}/\d{4}$"
_MDYY = r"^\d{1,2}/\d{1,2}/\d{2}$"
_ISO = r"^\d{4}-\d{2}-\d{2}$"


def parse_sale_date(c: str | Column) -> Column:
    """A date from 'month/day/four-digit year' text (leading zeros optional), else null."""
    t = strip_space(c)
    return F.when(t.rlike(_MDY), F.try_to_date(t, "M/d/yyyy"))


def sale_date_form(c: str | Column) -> Column:
    """'m/d/yyyy', 'mm/dd/yy', 'iso', 'null' or 'other'."""
    col = F.col(c) if isinstance(c, str) else c
    return (
        F.when(col.isNull(), "null")
        .when(col.rlike(_MDY), "m/d/yyyy")
        .when(col.rlike(_MDYY), "mm/dd/yy")
        .when(col.rlike(_ISO), "iso")
        .otherwise("other")
    )


def parse_area(c: str | Column) -> Column:
    """Square feet text with commas as an integer; '-' or unreadable gives null."""
    cleaned = strip_space(F.regexp_replace(c if isinstance(c, Column) else F.col(c), ",", ""))
    return F.when(cleaned != "", cleaned).try_cast("bigint")


def typed_sales(sales: DataFrame, floor: float = PRICE_FLOOR) -> DataFrame:
    """Every distinct sale line with typed fields, a list of problems and a valid flag.

    Fields are typed before copies are removed, so less text is shuffled. problems lists, in
    order, those that hold: no_name, bad_price, below_floor, bad_date, no_class."""
    typed = sales.select(
        "source_file",
        "line_no",
        "borough",
        F.upper(blank_to_null("neighborhood")).alias("name_key"),
        "building_class_category",
        parse_money("sale_price").alias("price"),
        parse_sale_date("sale_date").alias("sale_date"),
        parse_area("land_square_feet").alias("land_square_feet"),
        parse_area("gross_square_feet").alias("gross_square_feet"),
        "received_at",
    )
    return add_problems(once_per_line(typed), floor)


def add_problems(typed: DataFrame, floor: float = PRICE_FLOOR) -> DataFrame:
    checks = F.array(
        F.when(F.col("name_key").isNull(), F.lit("no_name")),
        F.when(F.col("price").isNull(), F.lit("bad_price")),
        F.when(F.col("price") <= F.lit(floor), F.lit("below_floor")),
        F.when(F.col("sale_date").isNull(), F.lit("bad_date")),
        F.when(F.col("building_class_category").isNull(), F.lit("no_class")),
    )
    problems = F.array_compact(checks)
    return typed.withColumns({"problems": problems, "valid": F.size(problems) == 0})
