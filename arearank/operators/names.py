"""Place-name resolution: split compound names, normalise, apply aliases, match the lookup.

Alias and lookup tables are dimensions of a few hundred rows. They are joined with plain
equi-joins so that Spark broadcasts them when its size estimate is under the broadcast
threshold and falls back to a shuffle join otherwise; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arearank.functions.text import title_name


def name_parts(df: DataFrame, column: str = "neighborhood", max_parts: int = 2) -> DataFrame:
    """One row per '/'-separated part of ``column`` (first ``max_parts`` only), with
    ``part_no`` from 1 and ``part``, the part trimmed and title-cased. Null names give no
    rows; empty parts are dropped. Every part keeps the row's other columns."""
    parts = F.slice(F.split(F.col(column), "/"), 1, max_parts)
    exploded = df.select("*", F.posexplode(parts).alias("_pos", "_raw_part"))
    return (
        exploded.withColumns(
            {"part_no": (F.col("_pos") + 1).cast("int"), "part": title_name("_raw_part")}
        )
        .where(F.col("part") != "")
        .drop("_pos", "_raw_part")
    )


def apply_aliases(df: DataFrame, aliases: DataFrame, column: str = "part") -> DataFrame:
    """Replace values of ``column`` that equal an alias exactly with its canonical name."""
    table = aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical"))
    joined = df.join(table, df[column] == table["_alias"], "left")
    return joined.withColumn(column, F.coalesce("_canonical", column)).drop("_alias", "_canonical")


def mark_known(df: DataFrame, lookup: DataFrame, column: str = "name") -> DataFrame:
    """Add ``known``: whether ``column`` is exactly (case-sensitively) a lookup name."""
    names = lookup.select(F.col("name").alias("_known_name")).distinct()
    joined = df.join(names, df[column] == names["_known_name"], "left")
    return joined.withColumn("known", F.col("_known_name").isNotNull()).drop("_known_name")


def resolve_area_names(
    df: DataFrame,
    aliases: DataFrame,
    lookup: DataFrame,
    column: str = "neighborhood",
    max_parts: int = 2,
) -> DataFrame:
    """Resolve raw neighborhood text to area names.

    Adds ``part_no``, ``name`` (normalised, aliased part) and ``known``. Keep
    ``known`` rows for the areas a job ranks, and the others to review what it loses."""
    parts = name_parts(df, column, max_parts)
    aliased = apply_aliases(parts, aliases, "part").withColumnRenamed("part", "name")
    return mark_known(aliased, lookup, "name")
