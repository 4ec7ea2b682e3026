"""Fingerprints and near-duplicate groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from arearank.llm.components import component_labels
from arearank.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, trie_components


def plain_fingerprint(text, k=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.translate({i: 32 for i in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + k]).encode(), 42) for i in range(max(1, len(words) - k + 1))
    ]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def plain_groups(codes, bits, same=lambda a, b: True):
    """Least index reachable for each code, by comparing all pairs."""
    label = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if same(codes[i], codes[j]) and bin((codes[i] ^ codes[j]) & (2**64 - 1)).count("1") <= bits:
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    return label


def test_fingerprint_follows_its_definition():
    texts = [None, "", " \n", "One", "one two three", "É ß\x0bA b\tC d e", "a b c d " * 40, "x\xa0y z q w"]
    for text in texts:
        assert fingerprint(text) == plain_fingerprint(text)


def test_trie_groups_match_all_pairs():
    rng = random.Random(5)
    for round_ in range(12):
        seeds = [rng.getrandbits(64) for _ in range(12)]
        codes = {0, 2**64 - 1}
        for _ in range(150):
            c = rng.choice(seeds)
            for _ in range(rng.randint(0, 7)):
                c ^= 1 << rng.randrange(64 if round_ % 2 else 20)
            codes.add(c)
        codes = sorted(codes)
        expected = plain_groups(codes, 4, lambda a, b: a >> 52 == b >> 52)
        assert trie_components(np.array(codes, np.uint64), 12, 4).tolist() == expected


def test_groups_of_documents_match_all_pairs(spark):
    rng = random.Random(7)
    words = ["w%d" % i for i in range(300)]
    texts = [None, "", "one", "one"]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(3, 160))
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    ids = rng.sample(range(10_000), len(texts))
    rows = [(i, t, -1, -1) for i, t in zip(ids, texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int, component int").repartition(5)
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    label = plain_groups([plain_fingerprint(t) for t in texts], 4)
    least = {x: min(i for i, y in zip(ids, label) if y == x) for x in set(label)}
    assert got == {i: least[x] for i, x in zip(ids, label)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(least.values())


def test_empty_table_has_no_groups(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 260)]
    links = spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")
    got = {r.id: r.component for r in component_labels(links).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 5: 5, **{i: 5 for i in range(200, 260)}}
