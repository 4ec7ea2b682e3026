"""How sure the budget picks are, from repeating the ranking on resampled sales.

In a resample, each sale line counts as often as chance draws it. Lines are dealt into buckets
that are drawn as a whole, by counts that follow from a hash of bucket and resample. So sales
are read once, and what is repeated has a bounded size however many lines there are.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arearank.operators.ranking import composite, pick_within_budget
from arearank.operators.summaries import add_trend, fill_missing
from arearank.plans.housing import SUMMARY_KEYS, TREND_VALUES, annual_history_rows, resolved_sales
from arearank.plans.model import build_rank_areas, build_signals, model_rows
from arearank.settings import DEFAULT_WEIGHTS, FAMILY_TYPES, RANK_HIGH, RANK_LOW, RECENT_YEAR, TREND_YEARS
from arearank.sources.files import materialize
from arearank.sources.tables import Tables

#: A share is then within 0.15 of its true value but for about one in 40,000.
RESAMPLES = 200
BUCKETS = 1 << 12
AREA = ["name", "borough"]


def times_drawn(bucket: Column, resample: Column) -> Column:
    """How often a bucket is drawn in a resample: a Poisson number of mean 1."""
    chance = F.shiftrightunsigned(F.xxhash64(bucket, resample), 11) / F.lit(float(1 << 53))
    total, level, out = 0.0, math.exp(-1), F.lit(0)
    for k in range(1, 13):
        total += level
        level /= k
        out = out + (chance >= total).cast("int")
    return out


def resampled_prices(sales: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Mean price per ``resample``, area and home type of known market sales, which have
    source_file, line_no and price. Groups of which nothing is drawn are missing."""
    bucket = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(BUCKETS)).alias("bucket")
    sums = materialize(sales.groupBy(*SUMMARY_KEYS, bucket).agg(F.sum("price").alias("total"), F.count("*").alias("n")))
    each = sums.withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples - 1))))
    drawn = each.withColumn("times", times_drawn(F.col("bucket"), F.col("resample"))).where("times > 0")
    mean = F.sum(F.col("times") * F.col("total")) / F.sum(F.col("times") * F.col("n"))
    return drawn.groupBy("resample", *SUMMARY_KEYS).agg(mean.alias("mean_price"))


def resampled_model(
    annual: DataFrame, prices: DataFrame, crime: DataFrame, school: DataFrame, resamples: int = RESAMPLES
) -> DataFrame:
    """The priced rows of the model for each resample: name, home_type, price, rank and score.

    ``annual`` is the yearly price history without recent sales, which is the same in all."""
    year, price = F.col("year"), F.col("price")

    def sums(value: Column) -> list[Column]:
        return [f(F.when(year == y, value)).alias(f"{name}{y}") for y in TREND_YEARS for name, f in (("t", F.sum), ("n", F.count))]

    known = annual.where("known").groupBy(*AREA).agg(*sums(price))
    fixed = known.withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(resamples - 1))))
    family = prices.where(F.col("home_type").isin(*FAMILY_TYPES)).withColumn("year", F.lit(RECENT_YEAR))
    drawn = family.groupBy("resample", *AREA).agg(*sums(F.col("mean_price")))
    levels = (
        fixed.unionByName(drawn)
        .groupBy("resample", *AREA)
        .agg(*[F.try_divide(F.sum(f"t{y}"), F.sum(f"n{y}")).alias(f"p{y}") for y in TREND_YEARS])
    )
    trend = fill_missing(add_trend(levels, *[f"p{y}" for y in TREND_YEARS], latest=True), TREND_VALUES)
    joined = (
        trend.select("resample", "name", F.col("momentum").alias("housing"))
        .join(crime.select("name", F.col("momentum").alias("crime")), "name")
        .join(school.select("name", F.col("momentum").alias("school")), "name")
    )
    score = composite(F.col("housing"), F.col("crime"), F.col("school"), DEFAULT_WEIGHTS)
    every = Window.partitionBy("resample")
    low, high = F.min("score").over(every), F.max("score").over(every)
    rank = F.try_divide((RANK_HIGH - RANK_LOW) * (F.col("score") - low), F.nullif(high - low, F.lit(0.0))) + RANK_LOW
    ranked = joined.select("resample", "name", score.alias("score")).withColumn("rank", rank).where("rank is not null")
    own = prices.select("resample", "name", "home_type", F.col("mean_price").alias("price"))
    return ranked.join(own, ["resample", "name"])


def pick_certainty(spark: SparkSession, data_dir: str, resamples: int = RESAMPLES) -> DataFrame:
    """How often each area picked for a budget would still be picked if chance had brought
    other sales."""
    t = Tables(spark, data_dir)
    signals = build_signals(t)
    signals = replace(signals, crime=materialize(signals.crime), school=materialize(signals.school))
    keys = ["budget", "home_type", "name"]
    picks = pick_within_budget(model_rows(build_rank_areas(signals))).groupBy(*keys).agg(F.min("place").alias("place"))
    sales = resolved_sales(t.property_sales, t.area_alias, t.area_lookup).where("known")
    prices = materialize(resampled_prices(sales, resamples))
    model = resampled_model(annual_history_rows(t), prices, signals.crime, signals.school, resamples)
    again = pick_within_budget(materialize(model), by=["resample"])
    times = again.groupBy(*keys).agg(F.countDistinct("resample").alias("times"))
    share = F.coalesce(F.col("times") / resamples, F.lit(0.0))
    return picks.join(times, keys, "left").select(*keys, "place", share.alias("certainty"))
