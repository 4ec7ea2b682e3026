"""Text quality rules for documents and for the hosts that they come from.

Each document is measured and judged by two rules of its own. Failures are then counted per
host, and each host's failure rate is drawn towards the rate of all hosts, the more so the
fewer documents it has: hosts share a beta prior fitted to their rates, less the chance that
is in a rate of few documents. Documents of hosts whose rate stays too high go as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arearank.llm.columns import bind
from arearank.sources.files import materialize

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WORDS = 5
#: Hosts go when more than this share of their documents is expected to fail.
MOST_HOST_FAILURES = 0.5
#: How many documents the prior may count for at most, which it reaches if all hosts agree.
MOST_PRIOR_DOCUMENTS = 1e6
SPACE = r"[ \t-\r]+"


def repeated_words(words: Column, size: int = REPEAT_WORDS) -> Column:
    """How many words lie in a window of ``size`` words that occurs twice or more."""
    windows = bind(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(
            F.when(F.size(h) >= size, F.sequence(F.lit(0), F.size(h) - size)).otherwise(F.array().cast("array<int>")),
            lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(size)]),
        ),
    )

    def repeats(hashes: Column) -> Column:
        """Start positions, in order, of the windows that occur again."""
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(rows: Column) -> Column:
            def place(x: Column, k: Column) -> Column:
                same = (F.get(rows, k - 1)["h"] == x["h"]) | (F.get(rows, k + 1)["h"] == x["h"])
                return F.when(same, x["i"])

            return F.sort_array(F.array_compact(F.transform(rows, place)))

        return bind(ordered, twice)

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, k: F.least(F.coalesce(F.get(starts, k + 1) - s, F.lit(size)), F.lit(size)))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    return bind(
        windows,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(bind(repeats(h), covered)),
    )


def measure_texts(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """``id``, ``host`` and the measures of every row's text; a null text has no words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]"))
    measures = bind(
        F.array_remove(F.split(text, SPACE, -1), ""),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )
    n_symbols = F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))
    n_dup_lines = bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return docs.select(
        F.col(id_col).alias("id"),
        F.col(host_col).alias("host"),
        measures.alias("m"),
        n_symbols.cast("long").alias("n_symbols"),
        n_dup_lines.cast("long").alias("n_dup_lines"),
    ).select("id", "host", "m.n_words", "m.word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words")


def judge_by_host(docs: DataFrame, failed_col: str, host_col: str = "host") -> DataFrame:
    """``docs`` with ``host_failure_rate``, the shrunk rate at which ``failed_col`` holds
    among the rows of their host. Rows without a host get null."""
    hosts = materialize(
        docs.where(F.col(host_col).isNotNull())
        .groupBy(F.col(host_col).alias("_host"))
        .agg(F.count("*").alias("n"), F.sum(F.col(failed_col).cast("int")).alias("failed"))
    )
    rate = F.col("failed") / F.col("n")
    mean, spread, chance = hosts.agg(F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n"))).first()
    mean, most = mean or 0.0, (mean or 0.0) * (1 - (mean or 0.0))
    # A host with n documents and rates of variance v shows v + (most - v) / n on average.
    spread = ((spread or 0.0) - most * chance) / (1 - chance) if chance and chance < 1 else 0.0
    weight = most / spread - 1 if spread > 0 else MOST_PRIOR_DOCUMENTS
    weight = min(max(weight, 1.0), MOST_PRIOR_DOCUMENTS)
    shrunk = (F.col("failed") + weight * mean) / (F.col("n") + weight)
    rates = hosts.select("_host", shrunk.alias("host_failure_rate"))
    return docs.join(rates, docs[host_col] == rates["_host"], "left").drop("_host")


def apply_quality_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """One row per row of ``docs``: the id, its measures, ``base_failed`` for the document's
    own rules, ``host_failure_rate``, and ``kept``. A document without a host is judged by
    its own rules alone."""
    measured = measure_texts(docs, id_col, text_col, host_col)
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    judged = judge_by_host(materialize(measured.withColumn("base_failed", failed)), "base_failed")
    host_ok = F.coalesce(F.col("host_failure_rate") <= MOST_HOST_FAILURES, F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & host_ok).withColumnRenamed("id", id_col).drop("host")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdicts for every document, with its source as the host."""
    return apply_quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
