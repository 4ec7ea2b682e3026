"""Benchmark passages inside training documents, found through an index of each shard.

A passage is looked up as windows of consecutive words. Each task indexes its documents
shard by shard, searches all windows backwards at once, locates their occurrences and
merges the words that they cover into removal spans. Documents are not shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import batched, chain, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arearank.llm.arrow import map_columns
from arearank.llm.fm_index import MOST, FmIndex
from arearank.sources.files import materialize

WINDOW_WORDS = 13
#: A document counts as contaminated when at least one word in this many is hit.
WORDS_PER_HIT = 20
#: Words of benchmark text that are looked up together, and how many such blocks one pass over
#: the documents searches; a larger benchmark takes more passes.
BLOCK_WORDS = 1 << 19
BLOCKS_AT_ONCE = 16
SHARD_WORDS = 1 << 19
ROWS_AT_ONCE = 1024

#: ASCII letters (A-Z lowered) and digits and everything beyond ASCII make up words.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class Phrases:
    """The distinct windows of a block of benchmark items."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window_words: int):
        self.window_words = window_words
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, words in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words]
            for start in range(max(1, len(ids) - window_words + 1) if ids else 0):
                owner = owners.setdefault(tuple(ids[start : start + window_words]), set())
                if item is not None:
                    owner.add(item)
        self.windows = np.zeros((len(owners), window_words), np.int32)
        for row, window in zip(self.windows, owners):
            row[window_words - len(window) :] = window
        self.lengths = (self.windows > 0).sum(1)
        # The items of window k are those from place k to k + 1.
        self.places = np.cumsum([0, *map(len, owners.values())])
        self.items = list(chain.from_iterable(owners.values()))

    def find(self, texts: list[list[bytes]], covered: list[np.ndarray], items: list[set[str]]) -> None:
        """Mark, for each text, which of its words are hit, and add the items with windows in it."""
        if not len(self.windows):
            return
        shard, size = [], 0
        for text, words in enumerate(texts):
            ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
            for start in range(0, len(ids), SHARD_WORDS):
                part = ids[start : start + SHARD_WORDS + self.window_words - 1]
                if size + len(part) >= MOST:
                    self._search(shard, covered, items)
                    shard, size = [], 0
                shard.append((text, start, part))
                size += len(part) + 1
        self._search(shard, covered, items)

    def _search(self, shard: list, covered: list[np.ndarray], items: list[set[str]]) -> None:
        if not shard:
            return
        gap = np.zeros(1, np.int64)
        symbols = np.concatenate([x for _, _, part in shard for x in (part, gap)])
        starts = np.cumsum([0] + [len(part) + 1 for _, _, part in shard])
        # Words that no window has are breaks; one break stands for a run of them.
        kept = np.flatnonzero((symbols > 0) | np.r_[True, symbols[:-1] > 0])
        which, position = FmIndex(symbols[kept]).search(self.windows)
        position = kept[position]
        piece = np.searchsorted(starts, position, "right") - 1
        for window, at, p in zip(which.tolist(), position.tolist(), piece.tolist()):
            text, start, _ = shard[p]
            first = start + at - int(starts[p])
            covered[text][first : first + self.lengths[window]] = True
            items[text].update(self.items[self.places[window] : self.places[window + 1]])


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, window_words: int) -> Iterator[Phrases]:
    """Benchmark items in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        words = split_words(row[1])
        if block and size + len(words) > BLOCK_WORDS:
            yield Phrases(block, window_words)
            block, size = [], 0
        block.append((row[0], words))
        size += len(words)
    yield Phrases(block, window_words)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """One row per row of ``docs``: the id, ``n_words``, ``n_hit`` (words inside an occurrence
    of a benchmark window), ``item_ids`` (sorted text) and ``spans`` (start and end, exclusive,
    of merged hits, in characters of the text).

    A null text has no words. An item shorter than a window is looked up whole; one without
    words matches nothing. Hits of an item without an id count, but it isn't listed.
    """
    span = "array<struct<start:int,end:int>>"
    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.array().cast("array<string>").alias("item_ids"),
        F.array().cast(span).alias("spans"),
    )
    context = docs.sparkSession.sparkContext
    blocks = map(context.broadcast, _blocks(benchmark, item_col, item_text_col, window_words))
    passes = batched(blocks, BLOCKS_AT_ONCE)
    following = next(passes)
    while following:
        shared, following = following, next(passes, ())
        more = bool(following)

        def task(shared=shared):
            def step(columns):
                ids, texts, items, spans = columns
                words = [split_words(t) for t in texts]
                covered = [np.zeros(len(w), bool) for w in words]
                new: list[set[str]] = [set() for _ in words]
                for phrases in shared:
                    phrases.value.find(words, covered, new)
                hit = [0] * len(ids)
                for k in range(len(ids)):
                    if spans[k] or covered[k].any():
                        hit[k], spans[k] = _merge(texts[k], covered[k], spans[k])
                        items[k] = sorted(new[k].union(items[k]))
                return {
                    "id": ids, "text": texts, "item_ids": items, "spans": spans,
                    "n_words": list(map(len, words)), "n_hit": hit,
                }

            return step

        schema = f"id {kind}, {'text string, ' if more else ''}item_ids array<string>, spans {span}, n_words long, n_hit long"
        found = map_columns(found.select("id", "text", "item_ids", "spans"), schema, task, ROWS_AT_ONCE)
        if more:
            found = materialize(found)
    return found.select(F.col("id").alias(id_col), "n_words", "n_hit", "item_ids", "spans")


def _merge(text: str, covered: np.ndarray, spans: list[dict]) -> tuple[int, list[dict]]:
    """Number of covered words and their spans, together with the spans found before."""
    places = [m.span() for m in WORD.finditer(text)]
    for s in spans:
        for k, (start, end) in enumerate(places):
            covered[k] |= s["start"] <= start and end <= s["end"]
    edges = np.flatnonzero(np.diff(np.r_[False, covered, False])).tolist()
    merged = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(edges[::2], edges[1::2])]
    return int(covered.sum()), merged


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (F.col("n_hit") * WORDS_PER_HIT >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text every document holds, and whether it counts as contaminated."""
    found = find_contamination(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "spans",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without its contaminated documents; the others stay as they are."""
    found = find_contamination(docs, benchmark, id_col, text_col)
    dropped = materialize(found.where(is_contaminated()).select(id_col).distinct())
    return docs.join(dropped, id_col, "left_anti")
