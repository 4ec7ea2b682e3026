"""Binding of columns by position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def bind_positions(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Name and type the first ``len(schema)`` columns by position, so files whose headers
    differ line up; extra columns are dropped."""
    if len(df.columns) < len(schema.fields):
        raise ValueError(f"expected at least {len(schema.fields)} columns, found {len(df.columns)}")
    return df.select(
        *[F.col(f"`{src}`").try_cast(f.dataType).alias(f.name) for src, f in zip(df.columns, schema.fields)]
    )
