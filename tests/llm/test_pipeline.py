"""All stages of the corpus pipeline on a small made-up table."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

WORDS = {
    "en": "the of and to in that was his with for they which this from have were their there been would",
    "de": "der die und den von das mit sich des auf für ist im dem nicht ein eine als auch werden",
    "fr": "le la les des est dans que une pour qui sur pas plus par avec tout mais comme ses nous",
}


def test_each_stage_drops_its_own(spark, tmp_path, vocabulary_path):
    rng = random.Random(4)

    def prose(lang, n=120):
        return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))

    rows = [(k, prose(lang), lang) for k, lang in enumerate(["en", "de", "fr"] * 40)]
    passage = prose("en", 30)
    rows += [(200, rows[0][1], "en"), (201, rows[1][1], None)]  # copies
    rows += [(210, f"{prose('en', 50)} {passage} {prose('en', 50)}", "en"), (220, None, "en"), (221, "?! 12", "de")]
    notice = "\n".join(prose("en", 9) for _ in range(4))
    rows += [(230, f"{prose('en')}\n{notice}", "en"), (231, f"{prose('en')}\n{notice}", "en")]
    docs = spark.createDataFrame([(k, t, lang, "host", len(t or "")) for k, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got.keys() == {*range(120), 230, 231}
    texts = {k: t for k, t, _ in rows}
    texts[231] = texts[231].split("\n")[0]
    tokenizer = Tokenizer.from_file(vocabulary_path)
    for k, r in got.items():
        ids = np.frombuffer(bytes(r.token_ids), "<u4").tolist()
        assert r.n_tokens == len(ids) and ids == tokenizer.encode(texts[k], add_special_tokens=False).ids
