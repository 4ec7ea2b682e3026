"""Exported reports whose key appears only on the first line of each group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arearank.functions.text import strip_space

#: Positions of a report that one task fills.
FILL_BLOCK = 100_000


def forward_fill(
    df: DataFrame, column: str, partition_by: str, order_by: str, block: int = FILL_BLOCK
) -> DataFrame:
    """Replace null or blank ``column`` values with the last non-blank value above them
    within ``partition_by``, in the order of the whole numbers in ``order_by``.

    A single report may be large, so one report is not one task: it is cut into slices of
    ``block`` positions. Each slice is filled locally; the value carried into a slice is
    the last non-blank value of the slices before it in the same report, taken from a
    summary with one row per slice."""
    value = F.when(strip_space(column) != "", F.col(column))
    ranged = df.withColumns({"_value": value, "_slice": F.floor(F.col(order_by) / block)})
    tails = ranged.groupBy(partition_by, "_slice").agg(
        F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col(order_by))).alias("_tail")
    )
    earlier = (
        Window.partitionBy(partition_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = tails.select(
        partition_by, "_slice", F.last("_tail", ignorenulls=True).over(earlier).alias("_carry")
    )
    local = (
        Window.partitionBy(partition_by, "_slice")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = ranged.withColumn("_local", F.last("_value", ignorenulls=True).over(local))
    return (
        filled.join(carry, [partition_by, "_slice"], "left")
        .withColumn(column, F.coalesce("_local", "_carry"))
        .drop("_value", "_slice", "_local", "_carry")
    )


def is_integer_text(c: Column) -> Column:
    return c.rlike(r"^[0-9]+$")


def unpivot_years(df: DataFrame, prefix: str, years, value: str, cast: Column | None = None) -> DataFrame:
    """One row per input row and year, with ``year`` and ``value`` taken from the
    ``<prefix><year>`` columns; the other columns are kept."""
    keep = [c for c in df.columns if not c.startswith(prefix)]
    pairs = F.array(*[F.struct(F.lit(y).alias("year"), F.col(f"{prefix}{y}").alias("v")) for y in years])
    return df.select(*keep, F.explode(pairs).alias("_yv")).select(
        *keep, F.col("_yv.year").alias("year"), F.col("_yv.v").alias(value)
    )
