"""File sinks, read-back and output folders.

Outputs go under one shared root folder so that every executor and the driver see the
same files. The root is the session setting ``arearank.output.dir`` when present, else a
folder ``arearank`` beside the session's checkpoint directory. Each job run writes to a
folder of its own, so a run never deletes or appends to another run's files.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_DIR_SETTING = "arearank.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names; a local folder only in local mode."""
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    import tempfile

    local = tempfile.mkdtemp(prefix="arearank-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def output_root(spark: SparkSession) -> str:
    """Shared folder that holds job outputs."""
    configured = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/arearank"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; its name sorts by start time."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def next_run_number(spark: SparkSession, folder: str) -> int:
    """One more than the highest ``run<N>`` entry inside ``folder``."""
    numbers = [
        int(name[3:].split("_")[0])
        for name in list_children(spark, folder)
        if name.startswith("run") and name[3:].split("_")[0].isdigit()
    ]
    return max(numbers, default=0) + 1


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the session's shared checkpoint folder and
    continue from the written table, cutting lineage so later steps never recompute the
    raw scans. One job writes it (an RDD checkpoint would compute it twice), and the
    read-back gets column pruning and file statistics. The tables of an application lie in one
    folder named for it, which can go when it has ended."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/arearank-stages/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def write_headed_csv(df: DataFrame, path: str, *order_by: Column) -> str:
    """Write ``df`` as one CSV file with a header, sorted by ``order_by``; meant for summaries
    whose size is bounded by the number of areas. Only finished rows move to the one task."""
    one = df.repartition(1)
    out = one.sortWithinPartitions(*order_by) if order_by else one
    out.write.mode("errorifexists").option("header", True).csv(path)
    return path


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_headed_csv` back with a declared schema."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def write_lines(df: DataFrame, path: str, column: str = "value") -> str:
    """Write one text line per row from a single string column."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)
    return path


def write_comma_lines(df: DataFrame, path: str) -> str:
    """Write each row as comma-joined text, quoting fields that need it."""
    line = F.to_csv(F.struct(*[F.col(c) for c in df.columns]))
    return write_lines(df.select(line.alias("value")), path)


def read_csv_with_source(
    spark: SparkSession, pattern: str, schema: T.StructType | None = None, header: bool = True, **options: object
) -> DataFrame:
    """Read many CSV files and record, for each row, its file path, file name and the
    start of the file block it came from (file metadata costs no extra scan). Without a
    schema all columns are text, named as in one of the files."""
    reader = spark.read.options(header=header, **options)
    df = (reader.schema(schema) if schema else reader).csv(pattern)
    return df.select(
        "*",
        _decoded(F.col("_metadata.file_path")).alias("source_path"),
        _decoded(F.col("_metadata.file_name")).alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )


def _decoded(uri_text):
    """File metadata is URI-encoded ('%20' for a space); '+' is literal in a URI path, so
    it is protected before decoding."""
    return F.try_url_decode(F.regexp_replace(uri_text, r"\+", "%2B"))


def read_row_arrays(spark: SparkSession, path: str, field: str = "data") -> DataFrame:
    """Turn whole-file JSON documents ``{"data": [[...], ...]}`` into one row per inner
    array, with ``doc_path``, ``row_no`` (position in its document) and ``cells``. Each
    document is one task; parallelism comes from having many documents."""
    docs = spark.read.schema(T.StructType([T.StructField(field, T.ArrayType(T.ArrayType(T.StringType())))])).option(
        "multiLine", True
    ).json(path)
    return docs.select(
        F.col("_metadata.file_path").alias("doc_path"),
        F.posexplode(field).alias("row_no", "cells"),
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """One row per GeoJSON feature of FeatureCollection documents: ``feature_no`` (its
    position), ``feature_id`` (its ``id``, if any), ``neighborhood`` and ``properties``/``geometry`` kept as JSON text."""
    schema = T.StructType(
        [T.StructField("features", T.ArrayType(T.StructType([
            T.StructField("id", T.LongType()), T.StructField("properties", T.StringType()), T.StructField("geometry", T.StringType())
        ])))]
    )
    docs = spark.read.schema(schema).option("multiLine", True).json(path)
    rows = docs.select(F.posexplode("features").alias("feature_no", "f"))
    return rows.select(
        F.col("feature_no").cast("bigint"),
        F.col("f.id").alias("feature_id"),
        F.get_json_object("f.properties", "$.neighborhood").alias("neighborhood"),
        F.col("f.properties").alias("properties"),
        F.col("f.geometry").alias("geometry"),
    )


def write_feature_collection(features: DataFrame, path: str, order_by: str = "feature_no") -> str:
    """Write one FeatureCollection document from rows holding a ``feature`` JSON text.

    A single document is a single file, so the features are gathered into one task;
    use this only for map layers bounded by the number of areas, and write one feature
    per line otherwise."""
    doc = features.groupBy().agg(
        F.sort_array(F.collect_list(F.struct(F.col(order_by), F.col("feature")))).alias("_fs")
    ).select(
        F.concat(
            F.lit('{"type":"FeatureCollection","features":['),
            F.array_join(F.transform("_fs", lambda s: s["feature"]), ","),
            F.lit("]}"),
        ).alias("value")
    )
    doc.write.mode("errorifexists").text(path)
    return path


def scan_text_property(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Every value of a quoted JSON-style property ``"key": "value"`` found in the text
    files at ``path``, one row per occurrence with ``source_file`` and ``value``. Values
    keep inner commas and escaped quotes, so a name with a comma stays whole."""
    pattern = '"' + key + r'"\s*:\s*"((?:[^"\\]|\\.)*)"'
    lines = spark.read.text(path)
    found = lines.select(
        _decoded(F.col("_metadata.file_name")).alias("source_file"),
        F.explode(F.regexp_extract_all("value", F.lit(pattern), 1)).alias("raw"),
    )
    return found.select(
        "source_file", F.regexp_replace("raw", r'\\(["\\/])', "$1").alias("value")
    )
