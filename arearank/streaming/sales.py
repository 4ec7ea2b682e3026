"""Streaming sale intake and price summary with exactly-once table outputs.

Sale lines arrive as Parquet files in a landing folder. A line is known by (source_file,
line_no); a copy arriving in a later micro-batch is still dropped, and no line is dropped
for arriving late.

The intake appends with Spark's file sink and remembers lines in the stream's state, which on
a large cluster should live in the RocksDB state store provider. The summary keeps its lines in
a table instead and joins each micro-batch with it in ``foreachBatch``, so no executor has to
hold all lines in memory; then it adds the new ones to the summary. Each batch writes a fresh
attempt folder named by its batch id; a batch is visible only once its attempt carries
Spark's ``_SUCCESS`` marker, and readers take one complete attempt per batch id. A batch
replayed after a failure therefore produces a second, identical attempt rather than
duplicate rows, and the query checkpoint records progress across restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arearank.operators.names import resolve_area_names
from arearank.operators.sales import LINE_KEY, market_lines, typed_sales
from arearank.operators.summaries import price_summary
from arearank.sources.files import list_children, path_exists
from arearank.sources.tables import SCHEMAS

SUMMARY_KEYS = ["name", "borough", "home_type"]


def read_sale_arrivals(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of sale lines from Parquet files in ``landing``, oldest files first."""
    return (
        spark.readStream.schema(SCHEMAS["property_sales"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def latest_batch(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    """A complete attempt of the newest batch under ``folder``, optionally older than batch
    ``before``; later batches are looked at first and the search ends at the first found."""
    for name in sorted(list_children(spark, folder), reverse=True):
        if name.startswith("batch-") and (before is None or int(name[len("batch-"):]) < before):
            for attempt in list_children(spark, f"{folder}/{name}"):
                if path_exists(spark, f"{folder}/{name}/{attempt}/_SUCCESS"):
                    return f"{folder}/{name}/{attempt}"
    return None


def write_attempt(df: DataFrame, folder: str, batch_id: int) -> str:
    path = f"{folder}/{_batch_name(batch_id)}/attempt-{uuid.uuid1().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def keep_new_lines(lines: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Those of a batch's lines that no earlier batch had, each once. They are added to the table
    under ``folder``, by which later batches know them."""
    spark = lines.sparkSession
    new = lines.dropDuplicates(LINE_KEY)
    # Failed attempts of earlier batches count too: they hold no line that their batch lacks.
    earlier = [f"{folder}/{name}/*" for name in list_children(spark, folder) if name < _batch_name(batch_id)]
    if earlier:
        seen = spark.read.schema(lines.select(*LINE_KEY).schema).parquet(*earlier)
        new = new.join(seen, [new[k].eqNullSafe(seen[k]) for k in LINE_KEY], "left_anti")
    return spark.read.schema(lines.schema).parquet(write_attempt(new, folder, batch_id))


# ----------------------------------------------------------------------------- price summary


def latest_summary(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The newest complete summary version, optionally older than batch ``before``."""
    found = latest_batch(spark, folder, before)
    return spark.read.parquet(found) if found else None


def add_summaries(one: DataFrame, other: DataFrame) -> DataFrame:
    """The price summary of the sales of two summaries."""
    n = F.col("sale_count")
    return one.unionByName(other).groupBy(*SUMMARY_KEYS).agg(
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        (F.sum(n * F.col("mean_price")) / F.sum(n)).alias("mean_price"),
        F.sum(n).alias("sale_count"),
    )


def upsert_summary(folder: str, aliases: DataFrame, lookup: DataFrame):
    """foreachBatch function that adds a batch's new lines to the summary table under ``folder``:
    each batch writes a new version, in which their groups have new values."""

    def apply(lines: DataFrame, batch_id: int) -> None:
        new = keep_new_lines(lines, f"{folder}/lines", batch_id)
        updates = price_summary(resolve_area_names(new, aliases, lookup).where("known"), SUMMARY_KEYS)
        previous = latest_summary(lines.sparkSession, folder, before=batch_id)
        write_attempt(updates if previous is None else add_summaries(previous, updates), folder, batch_id)

    return apply


def run_price_summary(
    spark: SparkSession,
    landing: str,
    aliases: DataFrame,
    lookup: DataFrame,
    output: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Consume every file now in ``landing`` (resuming from ``checkpoint``), keep the
    summary table under ``output`` current, and return its latest version."""
    query = (
        market_lines(read_sale_arrivals(spark, landing, files_per_batch))
        .writeStream.foreachBatch(upsert_summary(output, aliases, lookup))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = latest_summary(spark, output)
    if latest is None:
        return spark.createDataFrame([], price_summary_schema())
    return latest


def price_summary_schema() -> str:
    return (
        "name string, borough string, home_type string, min_price double, max_price double, "
        "mean_price double, sale_count bigint"
    )


# ----------------------------------------------------------------------------- intake


INTAKE_COLUMNS = [
    "source_file", "line_no", "borough", "name_key", "building_class_category", "price",
    "sale_date", "land_square_feet", "gross_square_feet", "received_at", "problems", "valid",
]


def intake_stream(arrivals: DataFrame) -> DataFrame:
    """Typed, validated sale lines, each (source_file, line_no) once across batches."""
    return typed_sales(arrivals).select(*INTAKE_COLUMNS)


def run_sales_quarantine(
    spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Consume every file now in ``landing``, append each line exactly once, and return the
    table under ``output``: valid lines in its partition ``valid=true``, those in quarantine,
    with their problems, in ``valid=false``.

    Spark's file sink logs the files of every batch beside the table and readers follow that
    log, so what a failed or replayed batch wrote is never seen."""
    typed = intake_stream(read_sale_arrivals(spark, landing, files_per_batch))
    query = (
        typed.writeStream.format("parquet")
        .partitionBy("valid")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, f"{output}/_spark_metadata"):
        return spark.createDataFrame([], typed.schema)
    return spark.read.schema(typed.schema).parquet(output).select(*INTAKE_COLUMNS)
