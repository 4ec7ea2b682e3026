"""Consecutive row numbers in a global order without moving all rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arearank.sources.files import materialize


def sequence_ids(
    df: DataFrame, order_by: Sequence[Column], id_col: str = "row_id", start: int = 0
) -> DataFrame:
    """Number rows ``start``, ``start + 1``, ... in ``order_by`` order.

    Rows are range-partitioned on the order keys, so each task holds one contiguous
    slice of the order. Each slice is numbered locally by a window partitioned on the
    slice, and shifted by the total size of the slices before it; those offsets come
    from a table with one row per slice. Ties in the order keys get distinct numbers in
    an unspecified order among themselves."""
    parts = max(df.sparkSession.sparkContext.defaultParallelism, 1)
    # Written once: a second evaluation would sample other range boundaries.
    ranged = materialize(df.repartitionByRange(parts, *order_by).withColumn("_slice", F.spark_partition_id()))
    sizes = ranged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_slice").orderBy(*order_by)
    numbered = ranged.join(offsets, "_slice").withColumn(
        id_col, (F.col("_offset") + F.row_number().over(local) - 1 + start).cast("bigint")
    )
    return numbered.drop("_slice", "_offset")
