"""Benchmark passages in documents against a word-by-word search."""

from __future__ import annotations

import random

import numpy as np

from arearank.llm import decontamination
from arearank.llm.decontamination import WORD, drop_contaminated, find_contamination
from arearank.llm.fm_index import FmIndex
from arearank.sources.files import materialize


def plain_search(text, items, size=13):
    words = [w.encode().lower() for w in WORD.findall(text or "")]
    hit, found = set(), set()
    for item, item_text in items:
        item_words = [w.encode().lower() for w in WORD.findall(item_text or "")]
        for s in range(max(1, len(item_words) - size + 1) if item_words else 0):
            window = item_words[s : s + size]
            for p in range(len(words) - len(window) + 1):
                if words[p : p + len(window)] == window:
                    hit.update(range(p, p + len(window)))
                    if item is not None:
                        found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    for _ in range(30):
        symbols = np.r_[rng.integers(0, 4, rng.integers(1, 200)), 0]
        phrases = np.array([[0] * (4 - n) + rng.integers(1, 5, n).tolist() for n in rng.integers(1, 5, 40)])
        which, position = FmIndex(symbols).search(phrases)
        expected = {
            (k, p)
            for k, row in enumerate(phrases.tolist())
            for p in range(len(symbols))
            if (want := [x for x in row if x]) == symbols[p : p + len(want)].tolist()
        }
        assert sorted(zip(which.tolist(), position.tolist())) == sorted(expected)


def test_documents_match_a_word_by_word_search(spark, monkeypatch):
    rng = random.Random(11)
    words = ["a", "B", "c1", "É", "the", "of"]
    items = [(k, " ".join(rng.choices(words, k=rng.choice([1, 6, 14, 40])))) for k in range(6, 14)]
    items += [(20, None), (21, "..."), (None, "only here it has no name"), (6, items[0][1]), (30, "c1 c1 c1 c1 c1")]
    texts = [None, "", "?!", "x", "Only here, it has no NAME!", items[2][1] * 2]
    for _ in range(60):
        part = rng.choice(items)[1] or ""
        texts.append(", ".join(rng.choices(words + ["zz"], k=rng.randint(0, 60))) + " - " + part)
    docs = spark.createDataFrame(
        [(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, item_id string, n_words int"
    ).repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {k: plain_search(t, items) for k, t in enumerate(texts)}
    for block, at_once, writes in ((1 << 19, 16, False), (45, 16, False), (45, 2, True)):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
        monkeypatch.setattr(decontamination, "BLOCKS_AT_ONCE", at_once)
        written = []
        monkeypatch.setattr(decontamination, "materialize", lambda df: written.append(materialize(df)) or written[-1])
        rows = find_contamination(docs, benchmark).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in rows} == expected
        assert bool(written) == writes
        for r in rows:
            inside = sum(len(WORD.findall(texts[r.doc_id][s.start : s.end])) for s in r.spans)
            assert inside == r.n_hit
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    clean = {k for k, (n, hit, _) in expected.items() if not (hit and 20 * hit >= n)}
    assert {r.doc_id for r in kept.collect()} == clean


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    no_items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_contamination(docs, no_items).collect()] == [(1, 3, 0, [], [])]
    assert find_contamination(docs.limit(0), no_items).collect() == []
