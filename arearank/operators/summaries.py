"""Aggregations and reshaping of yearly series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arearank.functions.ratios import trend_columns
from arearank.settings import HOME_TYPES


def price_summary(df: DataFrame, keys: Sequence[str], value: str = "price") -> DataFrame:
    """Min, max, arithmetic mean and row count of ``value`` per key. All four are
    mergeable partial aggregates, so a hot key is reduced map-side before the shuffle."""
    return df.groupBy(*keys).agg(
        F.min(value).alias("min_price"),
        F.max(value).alias("max_price"),
        F.avg(value).alias("mean_price"),
        F.count(F.lit(1)).alias("sale_count"),
    )


def pivot_years(
    df: DataFrame, keys: Sequence[str], year: str, value: str, years: Sequence[int], prefix: str
) -> DataFrame:
    """One column ``<prefix><year>`` per listed year holding the unweighted mean of
    ``value``. Every key present in any year is kept; years without rows are null.
    Passing the year list avoids the extra job that discovers pivot values."""
    pivoted = df.groupBy(*keys).pivot(year, list(years)).agg(F.avg(value))
    return pivoted.select(*keys, *[F.col(str(y)).alias(f"{prefix}{y}") for y in years])


def add_trend(df: DataFrame, y1: str, y2: str, y3: str, latest: bool = False) -> DataFrame:
    """Add avg, diff, momentum, prior_change (and latest_change) from three year columns."""
    return df.withColumns(trend_columns(y1, y2, y3, latest))


def fill_missing(df: DataFrame, columns: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace nulls of the listed columns with ``value``."""
    return df.na.fill(value, subset=list(columns))


def replicate_by_types(df: DataFrame, types: Sequence[str] = HOME_TYPES) -> DataFrame:
    """Copy every row once per home type, adding ``home_type``; no join needed."""
    return df.withColumn("home_type", F.explode(F.array(*[F.lit(t) for t in types])))


def year_maxima(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Largest value of each column per key, nulls ignored."""
    return df.groupBy(*keys).agg(*[F.max(c).alias(f"max_{c}") for c in columns])
