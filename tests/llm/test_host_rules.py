"""Text measures against plain Python, and host verdicts on a case worked out by hand."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from arearank.llm.host_rules import apply_quality_rules, judge_by_host


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
    )


def test_measures_match_plain_python(spark):
    rng = random.Random(4)
    parts = ["a", "b", "É😀", "x#*", "<b>", "\n", "\n", "\t", "\x0b", "  ", "\xa0"]
    texts = [None, "", " ", "\n\n", "a b c d e a b c d e", "w " * 30_000]
    texts += [" ".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(80)]
    docs = spark.createDataFrame(
        [(k, t, rng.choice([None, "h1", "h2"]), True) for k, t in enumerate(texts)],
        "doc_id long, text string, source string, base_failed boolean",
    ).repartition(4)
    rows = apply_quality_rules(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_small_hosts_are_drawn_to_the_mean(spark):
    rows = [("big", k < 90) for k in range(100)] + [("small", True)] + [("good", k < 10) for k in range(100)] + [(None, True)]
    docs = spark.createDataFrame(rows, "host string, failed boolean")
    got = {r.host: r.host_failure_rate for r in judge_by_host(docs, "failed").distinct().collect()}
    mean = (0.9 + 1.0 + 0.1) / 3
    spread = ((0.9 - mean) ** 2 + (1 - mean) ** 2 + (0.1 - mean) ** 2) / 2
    chance = (1 / 100 + 1 / 1 + 1 / 100) / 3
    weight = max(1.0, mean * (1 - mean) * (1 - chance) / (spread - mean * (1 - mean) * chance) - 1)
    assert got["big"] == pytest.approx((90 + weight * mean) / (100 + weight))
    assert got["small"] == pytest.approx((1 + weight * mean) / (1 + weight))
    assert got[None] is None and got["good"] < 0.2


def test_many_hosts_of_few_documents_learn_from_each_other(spark):
    rng = random.Random(5)
    rows = []
    for host in range(3000):
        rate = rng.betavariate(4, 16)  # counts for 20 documents
        rows += [(f"h{host}", rng.random() < rate) for _ in range(1 if host % 3 else 12)]
    rows += [("failed once", True), ("passed once", False)]
    got = judge_by_host(spark.createDataFrame(rows, "host string, failed boolean"), "failed").distinct().collect()
    rates = {r.host: r.host_failure_rate for r in got}
    assert rates["failed once"] == pytest.approx((1 + 4) / (1 + 20), abs=0.04)
    assert rates["passed once"] == pytest.approx(4 / (1 + 20), abs=0.04)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert apply_quality_rules(docs).where(F.lit(True)).collect() == []
