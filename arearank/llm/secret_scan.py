"""Secrets in texts: known forms, and random strings told from ordinary identifiers.

Passwords in assignments, access keys and long hexadecimal strings have forms of their own.
Any other long token is scored by two Markov models of its characters, one learned from
secrets and one from ordinary words: it is a secret if its characters follow each other as
in the first rather than in the second.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arearank.llm.columns import bind, match_spans

ASSIGNMENT = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
LEAST_ASSIGNED = 6
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
TOKEN = "[A-Za-z0-9+/_-]{20,}"
WORD = "[A-Za-z0-9_-]{6,}"
KINDS = ("assign", "access", "hex", "random")

#: Characters with a number of their own, from 1; all others share 0.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/"
STATES = len(ALPHABET) + 1
#: Mean log-likelihood ratio for each pair of characters from which a token is a secret.
LEAST_RATIO = 0.5
SAMPLE_DOCUMENTS = 512
#: Pairs that the overall frequency of a character counts for.
PRIOR_PAIRS = 20


def known_secrets(text: Column) -> Column:
    """Array of kind number, start, end and secret value of all matches of the known forms."""

    def of(kind: int, pattern: str, value) -> Column:
        return F.transform(
            match_spans(text, pattern),
            lambda m: F.struct(
                m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"), value(m["value"]).alias("value")
            ),
        )

    assigned = F.filter(
        of(0, ASSIGNMENT, lambda v: F.regexp_extract(v, ASSIGNMENT, 2)), lambda m: F.length(m["value"]) >= LEAST_ASSIGNED
    )
    return F.concat(assigned, of(1, ACCESS_KEY, lambda v: v), of(2, HEX, lambda v: v))


def _pairs(token: Column) -> Column:
    """The numbers of all pairs of neighbouring characters of a token."""

    numbers = F.transform(F.split(token, ""), lambda c: F.position(c, F.lit(ALPHABET)))

    def pairs(n: Column) -> Column:
        first, second = (F.slice(n, F.lit(k), F.greatest(F.size(n) - 1, F.lit(0))) for k in (1, 2))
        return F.zip_with(first, second, lambda a, b: a * STATES + b)

    return bind(numbers, pairs)


def learn_log_ratios(samples: DataFrame) -> list[float]:
    """For each pair of characters, the log-likelihood ratio of the second after the first in
    secrets against ordinary tokens, from rows of ``value`` and ``is_secret``. All zero unless
    both kinds are there."""
    rows = samples.select("is_secret", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("is_secret", "pair").count()
    counts = {True: [0] * STATES**2, False: [0] * STATES**2}
    for r in rows.collect():
        counts[r["is_secret"]][r["pair"]] += r["count"]
    if not all(map(any, counts.values())):
        return [0.0] * STATES**2
    likely = {kind: _transitions(n) for kind, n in counts.items()}
    return [math.log(a / b) for a, b in zip(likely[True], likely[False])]


def _transitions(counts: list[int]) -> list[float]:
    """Probability of each second character after the first. Characters seldom seen first
    lean on how often the second is seen at all."""
    total = sum(counts)
    alone = [(sum(counts[second::STATES]) + 1) / (total + STATES) for second in range(STATES)]
    out = []
    for first in range(STATES):
        row = counts[first * STATES : (first + 1) * STATES]
        out += [(n + PRIOR_PAIRS * p) / (sum(row) + PRIOR_PAIRS) for n, p in zip(row, alone)]
    return out


def labelled_samples(docs: DataFrame, id_col: str, text_col: str, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``value`` and ``is_secret`` from at most ``documents`` texts with known secrets and as
    many without, spread by a hash of the id: the secrets of the former, the words of the latter."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    any_secret = text.rlike(ASSIGNMENT) | text.rlike(ACCESS_KEY) | text.rlike(HEX)
    bucket = F.pmod(F.xxhash64(id_col), F.lit(documents))
    ids = [
        r.id
        for r in docs.groupBy(any_secret.alias("is_secret"), bucket.alias("bucket"))
        .agg(F.min_by(id_col, F.xxhash64(F.lit(1), id_col)).alias("id"))
        .collect()
    ]
    chosen = docs.where(F.col(id_col).isin(ids)).select(text.alias("t"))
    secrets = known_secrets(F.col("t"))
    return chosen.select(
        bind(
            secrets,
            lambda s: F.when(
                F.size(s) > 0, F.transform(s, lambda m: F.struct(m["value"].alias("value"), F.lit(True).alias("is_secret")))
            ).otherwise(
                F.transform(
                    F.regexp_extract_all("t", F.lit(WORD), F.lit(0)),
                    lambda w: F.struct(w.alias("value"), F.lit(False).alias("is_secret")),
                )
            ),
        ).alias("s")
    ).select(F.explode("s").alias("s")).select("s.*")


def scan_secrets(
    docs: DataFrame, log_ratios: list[float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, secrets)`` for every row: kind number (into ``KINDS``), start, end (exclusive) and
    value of each, by start and kind. Tokens that touch a known form are not scored again. A
    null text has none."""
    ratios = F.split(F.lit(",".join(f"{r:.5f}" for r in log_ratios)), ",").cast("array<double>")
    text = F.coalesce(F.col(text_col), F.lit(""))

    def ratio(token: Column) -> Column:
        total = F.aggregate(_pairs(token), F.lit(0.0), lambda a, p: a + F.get(ratios, p))
        return total / (F.length(token) - 1)

    def all_secrets(known: Column) -> Column:
        apart = F.filter(
            match_spans(text, TOKEN),
            lambda m: ~F.exists(known, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"]))
            & (ratio(m["value"]) >= LEAST_RATIO),
        )
        random = F.transform(
            apart, lambda m: F.struct(m["start"].alias("start"), F.lit(3).alias("kind"), m["end"].alias("end"), m["value"].alias("value"))
        )
        return F.sort_array(F.concat(known, random))

    return docs.select(F.col(id_col), bind(known_secrets(text), all_secrets).alias("secrets"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = scan_secrets(docs, learn_log_ratios(labelled_samples(docs, "doc_id", "text")))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        number(0).alias("n_assign"),
        number(1).alias("n_access"),
        number(2).alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
