"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arearank.sources.files import materialize


def _with_least(links: DataFrame) -> DataFrame:
    """Every link (u, v) with ``m``, the least of u and all its partners."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u")


def component_labels(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id that has a link, from links ``(a, b)``.

    The component is its smallest id. Each round ties larger partners, then smaller ones,
    to the least neighbour; a component is done when it is a star around its smallest id.
    Only sums and equi-joins over links are used, and every round is a written table.
    Links of an id with itself or with null are ignored; an empty table gives no rows.
    """
    stars = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                stars.select("v", "v").distinct()
            )
        seen = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        tied = _with_least(large)
        small = tied.select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("l"))
        stars = materialize(small.select("l.u", F.col("l.m").alias("v")).where("u <> v").distinct())
