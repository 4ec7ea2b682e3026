"""Encoding against the tokenizer library on whole texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from arearank.llm.bpe import TextEncoder, encode_stretch, encode_texts, encoded_documents, read_vocabulary

PARTS = ["a", "b", "the", "ing", "'s", "'t", "'", "!", "??", "É", "é", "é", "ß", "Σ", "1", "23", "\t", "\xa0", "漢字", "İ", "ﬁ"]
PARTS += ["😀", "<|endoftext|>", "<|", "<|ENDOFTEXT|>", "\n", " ", "\x00", "\x1f", "\x85", "-", "lll", "aaaaaa"]


def whole(tokenizer, texts):
    ids = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    return ids, [tokenizer.decode(i, skip_special_tokens=False) for i in ids]


def test_texts_encode_and_decode_as_whole(vocabulary_path):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 80))) for _ in range(3000)]
    encoder = TextEncoder(read_vocabulary(vocabulary_path), leaf_chars=8, cached_words=500)
    for start in range(0, len(texts), 100):
        part = texts[start : start + 100]
        ids, decoded = encoder.encode(part)
        assert ([np.frombuffer(i, "<u4").tolist() for i in ids], decoded) == whole(encoder.full, part)


def test_long_unsplit_text_joins_exactly(vocabulary_path):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(vocabulary_path)
    parts = [p for p in PARTS if "<|" not in p]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 400))) for _ in range(600)]
    texts += ["".join(rng.choices("abcdeilnorst'", k=rng.randint(1, 900))) for _ in range(600)]
    texts += ["a" * n for n in range(1, 300)] + ["!" * n + "'sabc" for n in range(1, 200)]

    def encode(parts):
        return tokenizer.encode_batch(parts, add_special_tokens=False)

    for text, ids in zip(texts, whole(tokenizer, texts)[0]):
        assert [t[0] for t in encode_stretch(text, encode, 8)] == ids


@pytest.mark.parametrize(
    "letters",
    [
        "\u05d0\u05d1\u05d2\u05d3\u05e9\u05d5\u05b0\u05b7\u05b8\u05bc\u05c1",  # Hebrew with points
        "a\u0302\u0301\u0323e\u0309o\u031bu\u0303dnh",  # Vietnamese, marks apart
        "\u1100\u1102\u1103\u1161\u1165\u11a8\u11ab",  # Hangul letters
        "\u0e01\u0e02\u0e04\u0e31\u0e34\u0e38\u0e48\u0e49\u0e33",  # Thai
    ],
)
def test_marks_that_combine_across_halves(vocabulary_path, letters):
    rng = random.Random(4)
    encoder = TextEncoder(read_vocabulary(vocabulary_path))
    texts = ["".join(rng.choices(letters, k=900)) for _ in range(150)]
    ids, decoded = encoder.encode(texts)
    assert ([np.frombuffer(i, "<u4").tolist() for i in ids], decoded) == whole(encoder.full, texts)
    assert encoder.count(texts).tolist() == [len(i) // 4 for i in ids]


def test_checksums_of_every_document(spark, vocabulary_path, tmp_path):
    texts = [None, "", "Two  words\n", "caf\u00e9 123"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    ids, decoded = whole(Tokenizer.from_file(vocabulary_path), [t or "" for t in texts])
    for r in encoded_documents(spark, str(tmp_path)).collect():
        packed = b"".join(i.to_bytes(4, "little") for i in ids[r.doc_id])
        assert r.n_tokens == len(ids[r.doc_id]) and r.ids_sha256 == hashlib.sha256(packed).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(decoded[r.doc_id].encode()).hexdigest()


def test_rows_with_odd_texts(spark, vocabulary_path):
    texts = [None, "", " ", "Two words", "Two words", "x" * 50_000]
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, decoded string")
    got = {r.doc_id: r for r in encode_texts(docs, vocabulary_path).collect()}
    ids, decoded = whole(Tokenizer.from_file(vocabulary_path), [t or "" for t in texts])
    for k in range(len(texts)):
        assert np.frombuffer(bytes(got[k].token_ids), "<u4").tolist() == ids[k]
        assert (got[k].n_tokens, got[k].decoded) == (len(ids[k]), decoded[k])
    assert encode_texts(docs.limit(0), vocabulary_path).collect() == []
