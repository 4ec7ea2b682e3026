"""Language prediction on labelled texts that were not learned from."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from arearank.llm.language import document_languages, fit, distinct_runs, keep_known_languages, learn_languages, predict_languages


def test_held_out_accuracy(spark, sf001):
    found = document_languages(spark, sf001)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rows = found.join(docs, "doc_id").where("held_out").select("lang", "lang_pred", "score", "text").collect()
    assert len(rows) > 250
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_scores_equal_the_kernel_written_out():
    texts = [("de", "der hund und die katze"), ("en", "the dog and the cat"), ("en", "another thing of the dog"), ("de", "ein ding")]
    model = fit([(lang, distinct_runs(t)) for lang, t in texts])

    def runs(text):
        return {text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)}

    grams = [runs(t) for _, t in texts]
    new = "the katze xyz"
    mine = runs(new)
    assert len(distinct_runs(new)) == len(mine)
    kernel = np.array([len(mine & g) / np.sqrt(len(mine) * len(g)) for g in grams])
    assert np.allclose(model.score([new]), kernel @ model.weights, atol=1e-5)


def test_odd_texts_have_a_defined_answer(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (4, None, "de"), (5, "", None), (6, "12 !? _", "en")]
    rows += [(7, "the cat", None), (8, "漢字 😀 x", None), (9, "der " * 200_000, None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    model = learn_languages(docs, "doc_id", "text", "lang")
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict_languages(docs, model).collect()}
    assert [got[k] for k in (4, 5, 6)] == [("und", 0.0)] * 3
    assert got[7][0] == "en" and got[9][0] == "de"
    none = learn_languages(docs.where(F.lit(False)), "doc_id", "text", "lang")
    assert {r.lang_pred for r in predict_languages(docs, none).collect()} == {"und"}
    kept = keep_known_languages(docs)
    assert kept.columns == docs.columns and {1, 2, 7, 9} <= {r.doc_id for r in kept.collect()}


def test_languages_of_one_script_are_told_apart(spark):
    words = {"ru": "это что как она был они есть если только меня", "bg": "това какво как тя беше те има ако само мен"}
    rng = random.Random(6)
    rows = [(k, " ".join(rng.choices(words[lang].split(), k=8)), lang) for k in range(200) for lang in [rng.choice(["ru", "bg"])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs.where("doc_id < 120"), "doc_id", "text", "lang")
    tests = docs.where("doc_id >= 120").union(spark.createDataFrame([(1000, "½ ² ①", None)], docs.schema))
    got = {r.doc_id: r.lang_pred for r in predict_languages(tests, model).collect()}
    assert got.pop(1000) == "und"
    assert np.mean([lang == rows[k][2] for k, lang in got.items()]) > 0.97


def test_text_in_a_language_without_labels_goes_and_short_text_stays(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang")
    docs = docs.withColumn("lang", F.when(F.col("lang") != "de", F.col("lang"))).where("length(text) > 300")
    first_words = F.substring_index("text", " ", 2).alias("text")
    short = docs.where("lang is not null").select(F.concat(F.lit("short "), "doc_id").alias("doc_id"), first_words, F.lit(None).alias("lang"))
    rows = docs.withColumn("doc_id", F.col("doc_id").cast("string")).union(short).where("text rlike '[a-z]{2}'")
    kept = {r.doc_id for r in keep_known_languages(rows).collect()}
    groups = {"short": [], "known": [], "foreign": []}
    for r in rows.collect():
        groups["short" if r.doc_id.startswith("short") else "known" if r.lang else "foreign"].append(r.doc_id in kept)
    assert len(groups["foreign"]) > 80
    assert np.mean(groups["foreign"]) < 0.15
    assert np.mean(groups["known"]) > 0.99 and np.mean(groups["short"]) > 0.99
