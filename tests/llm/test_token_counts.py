"""Counts after edits against counting the edited text anew."""

from __future__ import annotations

import random

from arearank.llm.bpe import TextEncoder, read_vocabulary
from arearank.llm.token_counts import apply_edits, count_texts, masks, recount, with_token_trees


def total(text, encoder):
    return int(encoder.count(encoder.stretches(text)).sum())


def test_edits_give_the_count_of_the_new_text(vocabulary_path):
    rng = random.Random(3)
    encoder = TextEncoder(read_vocabulary(vocabulary_path))
    parts = ["the", "cat", " ", " ", "\n", "é", "123", "!", "don't", "ing"]
    for _ in range(400):
        text = "".join(rng.choices(parts, k=rng.randint(0, 120)))
        lengths, tree = count_texts([text], encoder, 16)[0]
        assert sum(lengths) == len(text) and tree[1] == total(text, encoder)
        for _ in range(3):  # edits of a text that was edited before
            cuts = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randint(0, 3)))
            edits = [(a, b, "".join(rng.choices(parts, k=rng.randint(0, 4)))) for a, b in zip(cuts[::2], cuts[1::2])]
            expected, at = "", 0
            for a, b, new in edits:
                expected, at = expected + text[at:a] + new, b
            expected += text[at:]
            text, lengths, tree, _ = recount(text, lengths, tree, edits, encoder)
            assert text == expected and sum(lengths) == len(text)
            assert tree[1] == total(text, encoder)
            assert all(tree[k] == tree[2 * k] + tree[2 * k + 1] for k in range(1, len(tree) // 2))


def test_masking_personal_data(spark, vocabulary_path):
    # The address and number are made up for the test.
    long = "word " * 3000
    texts = [None, "", "no data", "ask me@mail.example.com or +1 (017) 555-7713 now", long + "1.2.3.4 " + long]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, edits int")
    trees = with_token_trees(docs, vocabulary_path)
    got = {r.doc_id: r for r in apply_edits(trees, vocabulary_path, masks).collect()}
    assert [got[k].text for k in range(4)] == ["", "", "no data", "ask [email] or [phone] now"]
    encoder = TextEncoder(read_vocabulary(vocabulary_path))
    assert all(r.token_tree[1] == total(r.text, encoder) for r in got.values())
    assert all(r.n_tokens_before == total(texts[k] or "", encoder) for k, r in got.items())
    assert 0 < got[4].n_recounted <= 2 < len(got[4].segment_lengths)


def test_edits_from_a_column(spark, vocabulary_path):
    docs = spark.createDataFrame([(1, "one two"), (2, "three")], "doc_id long, text string")
    edit = "array<struct<start:int,end:int,replacement:string>>"
    edits = spark.createDataFrame([(1, [(4, 7, "2 x"), (0, 1, "O")]), (2, None)], f"doc_id long, edits {edit}")
    trees = with_token_trees(docs, vocabulary_path).join(edits, "doc_id")
    got = {r.doc_id: (r.text, r.n_edits) for r in apply_edits(trees, vocabulary_path).collect()}
    assert got == {1: ("One 2 x", 2), 2: ("three", 0)}
