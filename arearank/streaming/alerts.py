"""Price alerts as sale lines arrive: months in which an area's prices leave their usual range.

A table holds count, mean and variance of the prices of every area, home type and month of
arrival. Each micro-batch adds its new lines to their months, and writes the alerts that follow
from all months so far. An alert can go again while its month is still arriving. Both tables are
versioned by batch, as the price summary is, so a restart goes on after the last complete batch
and neither loses nor repeats an alert, and how the stream is cut into batches makes no
difference in the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arearank.operators.names import resolve_area_names
from arearank.operators.sales import market_lines
from arearank.streaming.sales import SUMMARY_KEYS, keep_new_lines, latest_summary, read_sale_arrivals, write_attempt

LEAST_USUAL = 10
#: How many standard errors a month's mean price must lie away from the usual one.
LEAST_DEVIATION = 3

ALERTS = (
    "name string, borough string, home_type string, month date, sale_count bigint, mean_price double, "
    "usual_count bigint, usual_price double"
)


def arrival_month() -> Column:
    """First day of the month in UTC in which a line was received."""
    day = F.floor(F.unix_seconds("received_at") / 86400).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


def monthly_prices(lines: DataFrame, aliases: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count, mean and variance of prices per area, home type and month of arrival."""
    return resolve_area_names(lines, aliases, lookup).where("known").groupBy(*SUMMARY_KEYS, "month").agg(
        F.count(F.lit(1)).alias("sale_count"), F.avg("price").alias("mean_price"), F.var_pop("price").alias("variance")
    )


def squares_around(parts: Column, center: str) -> Column:
    """Sum of squared distances of all prices from ``center``: within each part, and of the parts' means."""
    return F.aggregate(
        parts,
        F.lit(0.0),
        lambda total, m: total + m["sale_count"] * (m["variance"] + F.pow(m["mean_price"] - F.col(center), 2)),
    )


def add_months(one: DataFrame, other: DataFrame) -> DataFrame:
    """The monthly prices of the sales of two tables of months."""
    n = F.col("sale_count")
    summed = one.unionByName(other).groupBy(*SUMMARY_KEYS, "month").agg(
        F.sum(n).alias("sale_count"),
        (F.sum(n * F.col("mean_price")) / F.sum(n)).alias("mean_price"),
        F.collect_list(F.struct("sale_count", "mean_price", "variance")).alias("parts"),
    )
    return summed.withColumn("variance", squares_around(F.col("parts"), "mean_price") / n).drop("parts")


def find_alerts(months: DataFrame) -> DataFrame:
    """Months whose mean price is unusual after all earlier ones of the same area and home type:
    at least ten sales before, and further from their mean than three times the standard error
    of the difference."""
    before = Window.partitionBy(*SUMMARY_KEYS).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    n, mean = F.col("sale_count"), F.col("mean_price")
    summed = months.withColumns(
        {"usual_count": F.sum("sale_count").over(before), "usual_price": F.sum(n * mean).over(before) / F.sum(n).over(before)}
    )
    earlier = F.collect_list(F.struct("sale_count", "mean_price", "variance")).over(before)
    found = summed.withColumn("squares", squares_around(earlier, "usual_price")).where(F.col("usual_count") >= LEAST_USUAL)
    error = F.sqrt(F.col("squares") / (F.col("usual_count") - 1) * (1 / n + 1 / F.col("usual_count")))
    # The margin is for rounding where all prices are equal.
    unusual = F.abs(mean - F.col("usual_price")) > LEAST_DEVIATION * error + 1e-12 * F.col("usual_price")
    return found.where(unusual).select(*SUMMARY_KEYS, "month", "sale_count", "mean_price", "usual_count", "usual_price")


def keep_alerts(output: str, aliases: DataFrame, lookup: DataFrame):
    """foreachBatch function that renews the tables of months and of alerts under ``output``."""

    def apply(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        updates = monthly_prices(keep_new_lines(lines, f"{output}/lines", batch_id), aliases, lookup)
        previous = latest_summary(spark, f"{output}/months", before=batch_id)
        months = write_attempt(updates if previous is None else add_months(previous, updates), f"{output}/months", batch_id)
        write_attempt(find_alerts(spark.read.parquet(months)), f"{output}/alerts", batch_id)

    return apply


def run_price_alerts(
    spark: SparkSession,
    landing: str,
    aliases: DataFrame,
    lookup: DataFrame,
    output: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Consume every file now in ``landing`` (resuming from ``checkpoint``), keep the alerts under
    ``output`` current, and return their latest version. A line delivered again counts once."""
    query = (
        market_lines(read_sale_arrivals(spark, landing, files_per_batch), more={"month": arrival_month()})
        .writeStream.foreachBatch(keep_alerts(output, aliases, lookup))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = latest_summary(spark, f"{output}/alerts")
    return spark.createDataFrame([], ALERTS) if latest is None else latest
