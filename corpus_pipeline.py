"""From raw documents to token ids, in five stages.

Each stage takes the documents that the stage before it kept, and a folder of tables that
also holds the benchmark items to stay clear of. Between stages the documents are written,
so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arearank.llm.bpe import default_vocabulary, encode_texts
from arearank.llm.decontamination import drop_contaminated
from arearank.llm.language import keep_known_languages
from arearank.llm.line_dedup import dedup_lines
from arearank.llm.simhash import drop_near_duplicates
from arearank.sources.files import materialize


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages."""
    return keep_known_languages(docs).select(docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document."""
    length = F.when(F.col("n_lines_cut") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return dedup_lines(docs).withColumn("n_chars", length).select(docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return drop_near_duplicates(docs).select(docs.columns)


def benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining texts; ids are little-endian unsigned 32-bit integers."""
    return encode_texts(docs, default_vocabulary()).select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("language ID", known_languages),
    ("line dedup", repeated_passages),
    ("SimHash near-dedup", near_copies),
    ("benchmark decontamination", benchmark_text),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents in ``sf_dir`` that pass every stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
