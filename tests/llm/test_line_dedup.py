"""Repeated passages against a line-by-line removal."""

from __future__ import annotations

import random

from arearank.llm.line_dedup import dedup_lines


def plain_removal(rows, size=3):
    """Texts by row number, with the number of lines cut."""
    windows = {}
    for n, (key, text) in enumerate(rows):
        lines = [(i, x) for i, x in enumerate((text or "").split("\n")) if x.strip(" \t\r\x0b\f")]
        for k in range(len(lines) - size + 1):
            part = lines[k : k + size]
            windows.setdefault(tuple(x for _, x in part), []).append((key, n, part[0][0], part[-1][0]))
    gone = {}
    for places in windows.values():
        for _, n, first, last in sorted(places)[1:]:
            gone.setdefault(n, set()).update(range(first, last + 1))
    out = {}
    for n, (key, text) in enumerate(rows):
        lines = text.split("\n") if text is not None else []
        left = [x for i, x in enumerate(lines) if i not in gone.get(n, ())]
        out[key] = (None if text is None else "\n".join(left), len(lines) - len(left))
    return out


def test_removal_matches_a_line_by_line_search(spark):
    rng = random.Random(2)
    lines = ["alpha", "Beta ", "gamma, x", "é", "", " \t", "delta", "one two"]
    texts = [None, "", "\n\n\n\n", "alpha\nalpha\nalpha\nalpha\nalpha\nalpha\nend\n"]
    texts += ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(60)]
    texts += texts[20:26]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    docs = spark.createDataFrame(
        [(k, t, 5, "h", k) for k, t in rows], "doc_id long, text string, _kept int, _id string, _cuts long"
    ).repartition(4)
    got = dedup_lines(docs)
    assert got.columns == docs.columns + ["n_lines_cut"]
    assert {r.doc_id: (r.text, r.n_lines_cut) for r in got.collect()} == plain_removal(rows)


def test_equal_lines_in_a_row(spark):
    got = dedup_lines(spark.createDataFrame([(1, "\n".join("aaaaa"))], "doc_id long, text string")).first()
    assert (got.text, got.n_lines_cut) == ("a", 4)


def test_equal_rows_and_null_ids_stay(spark):
    text = "one\ntwo\nthree"
    docs = spark.createDataFrame([(None, text), (None, text), (4, text), (4, text)], "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.text) for r in dedup_lines(docs).collect())
    assert got == [(-1, text), (-1, text), (4, ""), (4, "")]


def test_empty_table(spark):
    assert dedup_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
