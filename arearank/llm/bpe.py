"""Byte-pair encoding of whole texts and decoding back, with a fixed public vocabulary.

White space always separates tokens, so a text is the concatenation of its unsplit
stretches. Stretches are encoded once per task and reused. A long stretch is encoded as a
tree: it is halved until the pieces are short, the pieces are encoded side by side, and
every join is repaired by encoding a growing window around it until the window agrees
with the tokens on its left and on its right. Marks combine across any cut, so a stretch is
normalised before it is halved.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer, normalizers

from arearank.llm.arrow import map_columns

VOCABULARY_FILE = "word_bpe_49k.json"
LEAF_CHARS = 256
CACHED_WORDS = 400_000
WORDS_AT_ONCE = 1000

#: Id, start, end, and how far into its first character's bytes the token begins.
Token = tuple[int, int, int, int]


def read_vocabulary(path: str) -> str:
    """The tokenizer's definition, without padding or truncation."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer.to_str()


def _tokens(encoding: Encoding, offset: int) -> list[Token]:
    out, begun, within = [], -1, 0
    for i, (start, end), token in zip(encoding.ids, encoding.offsets, encoding.tokens):
        if start != begun:
            begun, within = start, 0
        out.append((i, start + offset, end + offset, within))
        within += len(token)  # a letter for each byte
    return out


def _join(text: str, left: list[Token], right: list[Token], start: int, end: int, encode: Callable) -> list[Token]:
    """Tokens of ``text[start:end]`` from those of its two halves. Encoded text is right
    when every pair of neighbours is, so one shared token on each side proves the join."""
    reach = 8
    while True:
        a = left[-reach][1] if reach < len(left) else start
        b = right[reach - 1][2] if reach < len(right) else end
        window = _tokens(encode([text[a:b]])[0], a)
        head, tail = 0, len(window)
        keep_left, keep_right = 0, len(right)
        if a > start:
            at = {t: i for i, t in enumerate(left[-reach:], len(left) - reach)}
            head = next((j for j, t in enumerate(window) if t in at), None)
            keep_left = at[window[head]] if head is not None else 0
        if b < end:
            at = {t: i for i, t in enumerate(right[:reach])}
            tail = next((j for j in range(len(window) - 1, -1, -1) if window[j] in at), None)
            keep_right = at[window[tail]] if tail is not None else 0
        if head is not None and tail is not None and head <= tail:
            return left[:keep_left] + window[head:tail] + right[keep_right:]
        reach *= 2


def encode_stretch(text: str, encode: Callable, leaf_chars: int = LEAF_CHARS) -> list[Token]:
    """Tokens of one long text; ``encode`` takes a list of texts."""
    leaves = 1
    while len(text) > leaves * leaf_chars:
        leaves *= 2
    cuts = [len(text) * k // leaves for k in range(leaves + 1)]
    encoded = encode([text[a:b] for a, b in zip(cuts, cuts[1:])])
    parts = [_tokens(e, a) for e, a in zip(encoded, cuts)]
    while len(parts) > 1:
        parts = [
            _join(text, parts[k], parts[k + 1], cuts[k], cuts[k + 2], encode) for k in range(0, len(parts), 2)
        ]
        cuts = cuts[::2]
    return parts[0]


class TextEncoder:
    """Encodes texts within one task, remembering up to ``cached_words`` stretches."""

    def __init__(self, vocabulary: str, leaf_chars: int = LEAF_CHARS, cached_words: int = CACHED_WORDS):
        self.full = Tokenizer.from_str(vocabulary)
        self.plain = Tokenizer.from_str(vocabulary)
        self.plain.normalizer = normalizers.Sequence([])
        self.added = [t.content for t in self.full.get_added_tokens_decoder().values()]
        self.leaf_chars, self.cached_words = leaf_chars, cached_words
        self.ids: dict[str, bytes] = {}
        self.decoded: dict[str, str] = {}
        self.sizes: dict[str, int] = {}

    def _encode_plain(self, texts: list[str]) -> list[Encoding]:
        return self.plain.encode_batch(texts, add_special_tokens=False)

    def stretches(self, text: str) -> list[str]:
        """The text cut at spaces and line ends. Latin-1 text is lower-cased here, as the
        vocabulary's own rules would, unless that could make up a reserved token."""
        if text.isascii() or _is_latin(text):
            low = text.lower()
            if not any(a in low for a in self.added):
                text = low
        return text.replace("\n", " ").split(" ")

    def _encoded(self, words: set[str]) -> Iterator[tuple[str, Encoding | None]]:
        """Each stretch with its encoding, or with None if it is long."""
        long = [w for w in words if len(w) > self.leaf_chars]
        simple = [w for w in words if len(w) <= self.leaf_chars and w.islower() and w.isascii() and "<|" not in w]
        rest = list(words.difference(long, simple))
        for batch, tokenizer in ((simple, self.plain), (rest, self.full)):
            for start in range(0, len(batch), WORDS_AT_ONCE):
                part = batch[start : start + WORDS_AT_ONCE]
                yield from zip(part, tokenizer.encode_batch(part, add_special_tokens=False))
        for w in long:
            yield w, None

    def _forget(self, new: set[str], *memories: dict) -> None:
        """Drop as many of the latest stretches as there are too many. Frequent ones were met
        early, so they stay."""
        for memory in memories:
            for w in itertools.islice(new, max(0, len(memory) - self.cached_words)):
                del memory[w]

    def _encode_long(self, word: str) -> list[int]:
        text = self.full.normalizer.normalize_str(word) if self.full.normalizer else word
        # Normalising can make up a reserved token.
        if any(a in word or a in text for a in self.added):
            return self.full.encode(word, add_special_tokens=False).ids
        return [t[0] for t in encode_stretch(text, self._encode_plain, self.leaf_chars)]

    def count(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each stretch."""
        new = set(words).difference(self.sizes)
        for w, encoding in self._encoded(new):
            self.sizes[w] = len(encoding or self._encode_long(w))
        counts = np.fromiter(map(self.sizes.__getitem__, words), np.int64, len(words))
        self._forget(new, self.sizes)
        return counts

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """Ids of each text as little-endian unsigned 32-bit integers, and its decoding."""
        words = [self.stretches(t) for t in texts]
        new = set().union(*words).difference(self.ids)
        for w, encoding in self._encoded(new):
            ids = encoding.ids if encoding else self._encode_long(w)
            tokens = encoding.tokens if encoding else map(self.full.id_to_token, ids)
            self.ids[w] = np.array(ids, "<u4").tobytes()
            self.decoded[w] = " ".join(tokens)
        ids = [b"".join(map(self.ids.__getitem__, ws)) for ws in words]
        if self.full.decoder is None:
            decoded = [" ".join(filter(None, map(self.decoded.__getitem__, ws))) for ws in words]
        else:
            decoded = self.full.decode_batch(
                [np.frombuffer(i, "<u4").tolist() for i in ids], skip_special_tokens=False
            )
        self._forget(new, self.ids, self.decoded)
        return ids, decoded


def _is_latin(text: str) -> bool:
    return _BEYOND_LATIN.search(text) is None


_BEYOND_LATIN = re.compile("[^\x00-\xff]")


def encode_texts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``token_ids`` (binary, little-endian unsigned
    32-bit integers), ``n_tokens`` and the ``decoded`` text. A null text counts as empty.
    Other columns of ``docs`` are not read."""
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def task():
        encoder = task_encoder(vocabulary)

        def step(columns):
            ids, decoded = encoder.encode([t or "" for t in columns[1]])
            return {
                id_col: columns[0],
                "n_tokens": [len(i) // 4 for i in ids],
                "token_ids": ids,
                "decoded": decoded,
            }

        return step

    kind = docs.schema[id_col].dataType.simpleString()
    return map_columns(
        docs.select(id_col, text_col), f"`{id_col}` {kind}, n_tokens long, token_ids binary, decoded string", task
    )


_ENCODERS: dict[str, TextEncoder] = {}


def task_encoder(vocabulary) -> TextEncoder:
    """The worker process's encoder: later tasks go on with what earlier ones learned."""
    key = hashlib.sha256(vocabulary.value.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(vocabulary.value)
    return _ENCODERS[key]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and checksums of the ids and of the decoded text, for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_texts(docs, default_vocabulary()).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
