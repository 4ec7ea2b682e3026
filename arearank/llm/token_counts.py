"""Token counts of documents that follow edits without encoding whole texts again.

White space always separates tokens, so a text is cut there into segments, and the token
counts of the segments are the leaves of a tree of sums. An edit touches a few segments;
those, with the segment next to the edit on either side, are counted again and the sums
above them are renewed. The tree is two array columns that are stored with the document.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arearank.llm.arrow import map_columns
from arearank.llm.bpe import TextEncoder, default_vocabulary, read_vocabulary, task_encoder
from arearank.llm.personal_data import KINDS, known_data
from arearank.sources.files import materialize

SEGMENT_CHARS = 512

#: Start, end (exclusive) and replacement.
Edit = tuple[int, int, str]


def count_texts(
    texts: list[str], encoder: TextEncoder, segment_chars: int = SEGMENT_CHARS
) -> list[tuple[list[int], list[int]]]:
    """For each text the lengths of its segments, and its tree: node 1 is the whole text, node k
    has the children 2k and 2k + 1, and the second half of the list are the leaves. The words
    of all texts are counted together, so those that they share are encoded once."""
    words = [encoder.stretches(t) for t in texts]
    counts = encoder.count(list(chain.from_iterable(words)))
    ends = np.cumsum([len(w) for w in words])
    return [_tree(w, c, segment_chars) for w, c in zip(words, np.split(counts, ends[:-1]))] if texts else []


def _tree(words: list[str], word_counts: np.ndarray, segment_chars: int) -> tuple[list[int], list[int]]:
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    ends[-1] -= 1
    last = np.r_[np.flatnonzero(np.diff(ends // segment_chars)), len(words) - 1]
    counts = np.cumsum(word_counts)[last]
    leaves = 1 << max(0, len(last) - 1).bit_length()
    tree = np.zeros(2 * leaves, np.int64)
    tree[leaves : leaves + len(last)] = np.diff(counts, prepend=0)
    while leaves > 1:
        tree[leaves // 2 : leaves] = tree[leaves : 2 * leaves].reshape(-1, 2).sum(1)
        leaves //= 2
    return np.diff(ends[last], prepend=0).tolist(), tree.tolist()


def recount(
    text: str, lengths: list[int], tree: list[int], edits: list[Edit], encoder: TextEncoder
) -> tuple[str, list[int], list[int], int]:
    """Text, lengths and tree after ``edits`` (start, end, replacement; in order, apart from
    each other), and how many segments were counted again. A run of segments that is counted
    again becomes one segment; the others of the run stay as empty leaves."""
    ends = np.cumsum(lengths)
    runs: list[list] = []
    for edit in edits:
        first, last = (
            min(int(np.searchsorted(ends, at, "right")), len(lengths) - 1) for at in (max(edit[0] - 1, 0), edit[1])
        )
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(last, runs[-1][1])
            runs[-1][2].append(edit)
        else:
            runs.append([first, last, [edit]])
    lengths, tree, parts, done = list(lengths), list(tree), [], 0
    for first, last, own in runs:
        at = int(ends[first - 1]) if first else 0
        parts.append(text[done:at])
        region = []
        for start, end, new in own:
            region += [text[at:start], new]
            at = end
        done = int(ends[last])
        region = "".join([*region, text[at:done]])
        parts.append(region)
        lengths[first : last + 1] = [len(region)] + [0] * (last - first)
        count = int(encoder.count(encoder.stretches(region)).sum())
        half = len(tree) // 2
        for leaf in range(first, last + 1):
            node, change = half + leaf, (count if leaf == first else 0) - tree[half + leaf]
            while node and change:
                tree[node] += change
                node //= 2
    return "".join([*parts, text[done:]]), lengths, tree, sum(last - first + 1 for first, last, _ in runs)


def with_token_trees(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, segment_lengths, token_tree)`` for every row; a null text becomes empty.
    The number of tokens is element 1 of the tree, from 0."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def task():
        encoder = task_encoder(vocabulary)

        def step(columns):
            texts = [t or "" for t in columns[1]]
            trees = count_texts(texts, encoder)
            return {
                id_col: columns[0], text_col: texts,
                "segment_lengths": [t[0] for t in trees], "token_tree": [t[1] for t in trees],
            }

        return step

    kind = docs.schema[id_col].dataType.simpleString()
    return map_columns(
        docs.select(id_col, text_col),
        f"`{id_col}` {kind}, `{text_col}` string, segment_lengths array<int>, token_tree array<long>",
        task,
    )


def apply_edits(
    trees: DataFrame,
    vocabulary_path: str,
    edits_of: Callable[[str], list[Edit]] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Rows of :func:`with_token_trees` after edits of start, end (exclusive) and replacement,
    with ``n_tokens_before``, ``n_edits`` and ``n_recounted`` segments. ``edits_of`` gives the
    edits of a text; without it they come from the array column ``edits``, where null stands
    for none. Edits must not overlap."""
    vocabulary = trees.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def task():
        encoder = task_encoder(vocabulary)

        def step(columns):
            ids, texts, lengths, before = columns[:4]
            if edits_of:
                edits = [sorted(edits_of(t)) for t in texts]
            else:
                edits = [sorted((e["start"], e["end"], e["replacement"]) for e in own or []) for own in columns[4]]
            done = [recount(*row, encoder) for row in zip(texts, lengths, before, edits)]
            names = (text_col, "segment_lengths", "token_tree", "n_recounted")
            return {
                id_col: ids, "n_tokens_before": [t[1] for t in before], "n_edits": list(map(len, edits))
            } | {name: [d[k] for d in done] for k, name in enumerate(names)}

        return step

    kind = trees.schema[id_col].dataType.simpleString()
    schema = (
        f"`{id_col}` {kind}, `{text_col}` string, segment_lengths array<int>, token_tree array<long>,"
        " n_tokens_before long, n_edits long, n_recounted long"
    )
    used = [id_col, text_col, "segment_lengths", "token_tree"] + ([] if edits_of else ["edits"])
    return map_columns(trees.select(used), schema, task)


def masks(text: str) -> list[Edit]:
    """Edits that put its kind's name in place of all personal data of a known form; of
    pieces that overlap, the first stays."""
    edits, last = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in known_data(text)):
        if start >= last:
            edits.append((start, end, f"[{KINDS[kind]}]"))
            last = end
    return edits


def masked_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document before and after its personal data is masked."""
    path = default_vocabulary()
    trees = materialize(with_token_trees(spark.read.parquet(f"{data_dir}/documents.parquet"), path))
    return apply_edits(trees, path, masks).select(
        "doc_id",
        F.col("n_tokens_before").alias("n_tokens"),
        "n_edits",
        F.get("token_tree", F.lit(1)).alias("n_tokens_masked"),
        F.size("segment_lengths").cast("long").alias("n_segments"),
        "n_recounted",
    )
