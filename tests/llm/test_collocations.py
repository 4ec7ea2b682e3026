"""Phrases against counting every run of words in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from arearank.llm import collocations
from arearank.llm.collocations import count_pairs, find_collocations, find_pairs, with_numbers


def plain_collocations(rows, most_words, least, most):
    times, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, most_words + 1):
                times.update((lang, tuple(words[k : k + n])) for k in range(len(words) - n + 1))
    times = {k: a for k, a in times.items() if a >= least}
    found = {}
    for (lang, p), a in times.items():
        if len(p) < 2:
            continue
        longer = [
            q for (own, q), b in times.items()
            if own == lang and b >= a and len(q) > len(p) and any(q[k : k + len(p)] == p for k in range(len(q)))
        ]
        if longer:
            continue
        n = sizes[lang]
        cuts = [(times[lang, p[:k]], times[lang, p[k:]], k) for k in range(1, len(p))]
        score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for x, y, k in cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right, n))
    return {
        (lang, k + 1, p.decode(), -a, left, right, n, -score)
        for lang, ps in found.items()
        for k, (score, a, p, left, right, n) in enumerate(sorted(ps)[:most])
    }


def random_texts(seed):
    rng = random.Random(seed)
    phrases = ["New York City", "machine learning", "é  è", "a b c d e f", "漢字 😀\xa0x"]
    words = ["the", "The", "of", "a", "b", "c", "x.", "y,z", "\n", "\t", "\x0b", "\x00", "end!", "\x85"]
    return [
        (rng.choice(["en", "de", None, "und"]), " ".join(rng.choices(phrases + words, k=rng.randint(0, 60)))) for _ in range(150)
    ]


def test_phrases_match_plain_counting(spark):
    rows = [*random_texts(1), (None, None), ("en", ""), ("fr", "seldom"), ("en", "the of " * 2000)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, times int")
    got = find_collocations(docs.repartition(5), most_words=5, least_count=7, most_phrases=40).collect()
    want = plain_collocations(rows, 5, 7, 40)
    assert len(want) > 100 and {tuple(r) for r in got} == want and len(got) == len(want)


def test_phrases_from_many_chunks_and_slices(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SLICE_WORDS", 500)
    rows = [*random_texts(2), *((lang, "a\tb c") for lang in ["x\ty", "x", "\n"] for _ in range(9))]
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = find_collocations(docs.repartition(7), most_words=4, least_count=7, most_phrases=40).collect()
    want = plain_collocations(rows, 4, 7, 40)
    assert len(want) > 100 and {tuple(r) for r in got} == want and len(got) == len(want)


def test_counts_travel_as_a_few_small_lists():
    rng = np.random.default_rng(5)
    lefts, rights, times = count_pairs(rng.zipf(1.3, 500_000) % 30_000 + 1, rng.zipf(1.3, 500_000) % 30_000 + 1)
    own = (lefts + rights) % 4
    dealt = collocations.deal(9, own, {"left": lefts, "right": rights, "times": times})
    assert dealt["slice"].to_pylist() == [0, 1, 2, 3] and set(dealt["chunk"].to_pylist()) == {9}
    assert len(lefts) > 100_000 and sum(map(len, dealt["part"].to_pylist())) < 5 * len(lefts)
    parts = [collocations.unpack(part) for part in dealt["part"]]
    got = {pair for p in parts for pair in zip(*(p[c].tolist() for c in ("left", "right", "times")))}
    assert got == set(zip(lefts.tolist(), rights.tolist(), times.tolist()))


def test_scores_beyond_64_bits(spark):
    rows = spark.createDataFrame([(4 * 10**15, 10**17, 5 * 10**15, 10**16)], "times long, n long, l long, r long")
    score = rows.select(collocations.F.call_function(
        "div", collocations._exact("times") * 1000 * collocations._exact("n"), collocations._exact("l") * collocations._exact("r")
    ))
    assert score.first()[0] == 4 * 10**15 * 1000 * 10**17 // (5 * 10**15 * 10**16)


def test_pairs_in_full_and_sparse_tiles():
    rng = np.random.default_rng(3)
    left = np.r_[rng.integers(1, 900, 400_000), rng.integers(1, 1 << 50, 3000)]
    right = np.r_[rng.integers(1, 900, 400_000), rng.integers(1, 5000, 3000)]
    a, b, times = count_pairs(left, right)
    want = Counter(zip(left.tolist(), right.tolist()))
    assert dict(zip(zip(a.tolist(), b.tolist()), times.tolist())) == want and len(a) == len(want)
    numbers = np.arange(1, len(a) + 1)
    found = find_pairs(left, right, a[::2], b[::2], numbers[::2])
    known = {(x, y): n for x, y, n in zip(a[::2].tolist(), b[::2].tolist(), numbers[::2].tolist())}
    assert found.tolist() == [known.get(p, 0) for p in zip(left.tolist(), right.tolist())]


def test_numbers_of_chunks_are_not_broadcast(spark, tmp_path):
    # 300,000 numbers, in files of a few KB.
    spark.range(300_000).selectExpr("id % 3 chunk", "struct(1 place, 2L number) number").write.parquet(f"{tmp_path}/named")
    chunks = spark.createDataFrame([(0, [1]), (7, [1])], "chunk long, codes array<int>")
    joined = with_numbers(chunks, spark.read.parquet(f"{tmp_path}/named"), "array<struct<place:int,number:long>>")
    assert {r.chunk: len(r.numbers) for r in joined.collect()} == {0: 100_000, 7: 0}
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_empty_table(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
