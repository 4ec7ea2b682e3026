"""Removed bytes against a table of every string of a length."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from arearank.llm import repeated_strings
from arearank.llm.repeated_strings import ANCHOR, cut_pieces, cut_repeated_strings, unrepeated_documents


def plain_removal(texts, length):
    """What is left of each text, and the spans removed."""
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - length + 1):
            if times[d[i : i + length]] > 1:
                gone[i + 1 : i + 1 + length] = True
        edges = np.flatnonzero(np.diff(gone)).tolist()
        out.append((bytes(b for b, g in zip(d, gone[1:]) if not g), list(zip(edges[::2], edges[1::2]))))
    return out


def random_texts(seed, length):
    rng = random.Random(seed)

    def prose(n):
        return "".join(rng.choices("abcdefghij é😀\n", k=n))

    shared = [prose(rng.randint(length // 2, 3 * length)) for _ in range(12)]
    texts = [None, "", "a", "a" * (3 * length), "ab" * length, "a" * length, "b" * length, prose(length - 1)]
    for _ in range(120):
        texts.append("".join(rng.choice([prose(rng.randint(0, 2 * length)), rng.choice(shared)]) for _ in range(rng.randint(0, 5))))
    return texts + texts[20:24]


@pytest.mark.parametrize("length, most_pieces", [(48, 64), (48, 3), (400, 64), (32, 64)])
def test_removal_matches_a_table_of_all_strings(spark, monkeypatch, length, most_pieces):
    monkeypatch.setattr(repeated_strings, "MOST_PIECES", most_pieces)
    texts = random_texts(length, length)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, bytes string")
    got = {r.doc_id: r for r in cut_repeated_strings(docs.repartition(4), length=length).collect()}
    assert len(got) == len(texts)
    for k, (kept, spans) in enumerate(plain_removal(texts, length)):
        assert (bytes(got[k].kept), [tuple(s) for s in got[k].spans]) == (kept, spans)
        assert got[k].n_bytes == len((texts[k] or "").encode())


def test_pieces_hold_every_stretch_once(monkeypatch):
    monkeypatch.setattr(repeated_strings, "AT_ONCE", 97)
    rng = np.random.default_rng(1)
    data = rng.integers(0, 3, 3000).astype(np.uint8)
    starts = np.array([0, 0, 10, 700, 700, 2990, 3000])
    held = Counter()
    for parts in cut_pieces(data, starts, 50):
        for text, first, n, anchor, _ in zip(*(p.tolist() for p in parts)):
            assert starts[text] <= first and first + n + 49 <= starts[text + 1]
            assert first + n - 1 <= anchor <= first + 50 - ANCHOR
            held.update(range(first, first + n))
    assert held == Counter(i for a, b in zip(starts, starts[1:]) for i in range(a, b - 49))


def test_equal_rows_and_null_ids(spark, tmp_path):
    long = "".join(map(str, range(300)))
    rows = [(None, long), (None, long), (4, long + "x"), (5, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in cut_repeated_strings(docs).collect())
    assert got == [(0, ""), (0, ""), (4, "x"), (5, "short")]
    docs.where("doc_id is not null").write.parquet(str(tmp_path / "documents.parquet"))
    got = {tuple(r) for r in unrepeated_documents(spark, str(tmp_path)).collect()}
    assert got == {(k, len(t), 0, 0, hashlib.sha256(t.encode()).hexdigest()) for k, t in rows[2:]}


@pytest.mark.parametrize("most_pieces", [64, 1])
def test_equal_rows_are_not_cut_where_another_text_shares_a_part(spark, monkeypatch, most_pieces):
    monkeypatch.setattr(repeated_strings, "MOST_PIECES", most_pieces)
    rng = random.Random(9)
    before, shared, after, other = ("".join(rng.choices("abcdefghij", k=700)) for _ in range(4))
    rows = [(7, f"{before}<{shared}>{after}")] * 2 + [(8, f"{other}({shared})")]
    got = cut_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(bytes(r.kept).decode() for r in got) == sorted([f"{before}<>{after}"] * 2 + [f"{other}()"])


def test_empty_table(spark):
    assert cut_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []
