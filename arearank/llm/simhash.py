"""Near-duplicate documents by SimHash fingerprints and a self-join of binary tries.

Two fingerprints that differ in at most ``k`` bits agree on at least one of ``k + 1``
blocks of bits. Each fingerprint therefore enters ``k + 1`` tries, each with another block
on top; subtrees below different blocks need no comparison, so they are dealt to tasks by
that block. Within a subtree, pairs of nodes are walked down together, adding up the bits
in which they differ, and left as soon as that exceeds ``k``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arearank.llm.arrow import map_columns
from arearank.llm.components import component_labels
from arearank.sources.files import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
WORDS_AT_ONCE = 1 << 16
NODE_PAIRS_AT_ONCE = 1 << 18
LEAF_PAIRS = 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased (A-Z) text's word shingles; zero if it has no word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    counts = np.zeros(64, np.int64)
    total = max(1, len(words) - shingle_words + 1)
    for start in range(0, total, WORDS_AT_ONCE):
        part = words[start : start + WORDS_AT_ONCE + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(min(shingle_words, len(words))))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > total).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fp)`` for every row."""

    def task():
        return lambda columns: {"id": columns[0], "fp": [fingerprint(t, shingle_words) for t in columns[1]]}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_columns(docs.select(id_col, text_col), f"id {kind}, fp long", task)


def _join_labels(labels: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Labels (the least index of each connected set) after linking every x with its y."""
    while True:
        a, b = labels[x], labels[y]
        apart = a != b
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(labels, up := labels[labels]):
            labels = up


def trie_components(codes: np.ndarray, top_bits: int, max_bits: int) -> np.ndarray:
    """For each of the sorted distinct 64-bit ``codes``, the index of the first code that
    it reaches by steps of at most ``max_bits`` bits among codes with equal top bits.

    A node is a range of the sorted codes. Pairs of nodes that are already connected are
    skipped, so a dense group is not compared pair by pair."""
    n = len(codes)
    labels = np.arange(n)
    top = codes >> np.uint64(64 - top_bits)
    lo = np.flatnonzero(np.r_[True, top[1:] != top[:-1]]) if n else np.array([], np.int64)
    hi = np.r_[lo[1:], n] if n else lo
    zero = np.zeros_like(lo)
    stack = [np.stack([lo, hi, lo, hi, zero + 63 - top_bits, zero])]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > NODE_PAIRS_AT_ONCE:
            stack += [pairs[:, NODE_PAIRS_AT_ONCE:]]
            pairs = pairs[:, :NODE_PAIRS_AT_ONCE]
        a0, a1, b0, b1, bit, off = pairs
        change = np.r_[0, np.cumsum(labels[1:] != labels[:-1])]
        joined = (change[a1 - 1] == change[a0]) & (change[b1 - 1] == change[b0]) & (labels[a0] == labels[b0])
        pairs = pairs[:, ~joined]
        size = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2])
        leaf = (size <= LEAF_PAIRS) | (pairs[4] < 0)
        a0, a1, b0, b1 = pairs[:4, leaf]
        size = size[leaf]
        which = np.repeat(np.arange(len(size)), size)
        k = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size)
        width = (b1 - b0)[which]
        x, y = a0[which] + k // np.maximum(width, 1), b0[which] + k % np.maximum(width, 1)
        near = np.bitwise_count(codes[x] ^ codes[y]) <= max_bits
        labels = _join_labels(labels, x[near], y[near])
        a0, a1, b0, b1, bit, off = pairs[:, ~leaf]
        if len(a0):
            am, bm = _split(codes, a0, bit), _split(codes, b0, bit)
            own = a0 == b0
            low = np.stack([a0, am, b0, bm, bit - 1, off])
            high = np.stack([am, a1, bm, b1, bit - 1, off])
            cross = np.stack([a0, am, bm, b1, bit - 1, off + 1])
            back = np.stack([am, a1, b0, bm, bit - 1, off + 1])[:, ~own]
            for found in (np.hstack([cross, back]), np.hstack([low, high])):
                alive = (found[0] < found[1]) & (found[2] < found[3]) & (found[5] <= max_bits)
                if alive.any():
                    stack.append(found[:, alive])
    return labels


def _split(codes: np.ndarray, first: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """Where the codes that have ``bit`` set begin in the nodes that start at ``first``."""
    one = np.uint64(1) << bit.astype(np.uint64)
    target = (codes[first] & ~(one - np.uint64(1))) | one
    return np.maximum(np.searchsorted(codes, target), first)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` at most ``max_bits``
    apart, directly or over others: no more links than fingerprints in each trie."""
    blocks = max_bits + 1
    starts = [64 * k // blocks for k in range(blocks)]
    width = 64 // blocks
    turned = F.array(
        *[
            F.struct(
                F.lit(k).alias("trie"),
                F.shiftleft("fp", s).bitwiseOR(F.shiftrightunsigned("fp", 64 - s) if s else F.lit(0)).alias("code"),
            )
            for k, s in enumerate(starts)
        ]
    )
    entries = prints.select(F.explode(turned).alias("e")).select("e.trie", "e.code")
    dealt = entries.repartition("trie", F.shiftrightunsigned("code", 64 - width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(b.column(0).to_numpy(), b.column(1).to_numpy().view(np.uint64)) for b in batches]
        if not rows:
            return
        tries, codes = (np.concatenate(c) for c in zip(*rows))
        for k, s in enumerate(starts):
            own = np.sort(codes[tries == k])
            first = trie_components(own, width, max_bits)
            linked = first != np.arange(len(own))
            back = (own >> np.uint64(s)) | (own << np.uint64(64 - s)) if s else own
            pair = [pa.array(v[linked].view(np.int64)) for v in (back, back[first])]
            yield pa.RecordBatch.from_arrays(pair, names=["a", "b"])

    return dealt.mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``(id, fp, component_id)`` for every row of ``docs``: its fingerprint and the least
    id that it reaches over fingerprints at most ``max_bits`` apart.

    Equal fingerprints are one trie entry, so copies are never paired. A text without
    words, or null, has fingerprint zero. A null id is never the least unless all are.
    Repeated rows stay repeated; an empty table gives no rows.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    distinct = materialize(prints.groupBy("fp").agg(F.min("id").alias("least")))
    groups = component_labels(near_links(distinct, max_bits)).select(F.col("id").alias("fp"), "component")
    reached = distinct.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = reached.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = materialize(reached.join(least, "component").select("fp", "component_id"))
    return prints.join(classes, "fp").select(F.col("id").alias(id_col), "fp", "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the least id of each near-duplicate group."""
    found = near_duplicates(docs, id_col, text_col)
    extra = materialize(found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct())
    return docs.join(extra, id_col, "left_anti")
