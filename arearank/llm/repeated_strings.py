"""Removal of long strings that occur more than once in a corpus, byte by byte.

Every stretch of ``length`` bytes has an anchor: its run of a few bytes with the least hash.
Equal stretches have the same anchor at the same place, so texts are cut into pieces around
their anchors, and only pieces with the same anchor can share a stretch. Most anchors occur
once, and equal pieces need no closer look.

The other pieces of an anchor are sorted together, column by column from the back: each round
puts one more byte in front of every piece's suffix, and renews the order of the suffixes and
the common prefixes of neighbours. A stretch occurs twice where a common prefix is as long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arearank.sources.files import materialize

LENGTH = 400
#: Bytes of an anchor, a power of two.
ANCHOR = 32
#: Start positions that are looked at together, below 2**23.
AT_ONCE = 1 << 21
#: Pieces sorted together at least; those of one anchor are never parted.
PIECES_AT_ONCE = 1 << 13
#: An anchor with more different pieces than this has its stretches compared one by one instead,
#: so that no task has to hold all of them.
MOST_PIECES = 64

PLACE_MASK = np.uint64((1 << 23) - 1)
#: Bits for a stretch within its piece; a piece has fewer than ``length`` of them.
PLACE_BITS = 9


def _byte_hashes() -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(bytes([k])) for k in range(256)], np.uint64)


_HASHES = _byte_hashes()


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position on."""
    hashes, size, factor = _HASHES[data], 1, 0x9E3779B97F4A7C15
    while size < ANCHOR:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        factor = factor * factor % (1 << 64)
        size *= 2
    hashes ^= hashes >> np.uint64(32)
    return hashes * np.uint64(0xD6E8FEB86659FD93)


def cut_pieces(data: np.ndarray, starts: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Pieces of the texts that lie in ``data`` from ``starts`` on (the last is its end): text
    number, first stretch, number of stretches, place of the anchor and its hash. The stretches
    of a text with the same anchor make up a piece. A text gives the same pieces whatever lies
    around it; one longer than ``AT_ONCE`` is also cut there."""
    text = 0
    while text < len(starts) - 1:
        after = max(text + 1, int(np.searchsorted(starts, starts[text] + AT_ONCE, "right")) - 1)
        for begin in range(starts[text], starts[after] - length + 1, AT_ONCE):
            yield _cut(data[begin : min(begin + AT_ONCE + length - 1, starts[after])], begin, starts, length)
        text = after


def _cut(data: np.ndarray, begin: int, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    reach = length - ANCHOR + 1
    hashes = anchor_hashes(data)
    # The least hash in reach, and the first of equal ones.
    least, size = (hashes & ~PLACE_MASK) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * size <= reach:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if reach > size:
        least = np.minimum(least[: size - reach], least[reach - size :])
    anchor = (least & PLACE_MASK).astype(np.int64)
    at = np.arange(len(anchor)) + begin
    text = np.searchsorted(starts, at, "right") - 1
    whole = at + length <= starts[text + 1]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])] & whole
    first = np.flatnonzero(new)
    ends = np.r_[first[1:], len(at)]
    stretches = np.r_[0, np.cumsum(whole)]
    return text[first], first + begin, stretches[ends] - stretches[first], anchor[first] + begin, hashes[anchor[first]]


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, and where each value starts and the last ends."""
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    starts = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[starts[0] : starts[-1]]
    return data, starts - starts[0]


PIECE = "start long, n int, before int, anchor long, content binary"


def _pieces(texts: DataFrame, length: int) -> DataFrame:
    """``key``, the text's own, with ``start``, ``n`` stretches, bytes ``before`` the anchor, the
    ``anchor``'s hash and a checksum of the ``content`` of each piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = _buffers(batch["bytes"])
            view = memoryview(data)
            for text, first, n, anchor, hashes in cut_pieces(data, starts, length):
                content = [
                    xxhash.xxh3_128_digest(view[a:b]) for a, b in zip(first.tolist(), (first + n + length - 1).tolist())
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["key"].take(pa.array(text)),
                        pa.array(first - starts[text]),
                        pa.array(n.astype(np.int32)),
                        pa.array((anchor - first).astype(np.int32)),
                        pa.array(hashes.view(np.int64)),
                        pa.array(content, pa.binary()),
                    ],
                    ["key", "start", "n", "before", "anchor", "content"],
                )

    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(run, f"key {kind}, {PIECE}")


def shared_stretches(pieces: list[bytes], before: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Which stretches of each piece (columns) stand in another piece of the same group, with the
    anchor at the same place. ``groups`` are numbers in order."""
    width = length - ANCHOR
    shift = width - before
    symbols = np.full((width + length, len(pieces)), -1, np.int16)
    for k, piece in enumerate(pieces):
        symbols[shift[k] : shift[k] + len(piece), k] = np.frombuffer(piece, np.uint8)
    order = np.arange(len(pieces))
    common = np.zeros(len(pieces) + 1, np.int64)
    found = np.zeros((width + 1, len(pieces)), bool)
    for column in range(len(symbols) - 1, -1, -1):
        symbol = symbols[column, order]
        # In order of group, new first byte and former order.
        key = np.sort(((groups[order] << 9 | symbol + 1) << 32) | np.arange(len(order)))
        rank = key & 0xFFFFFFFF
        order, key = order[rank], key >> 32
        same = np.flatnonzero((key[1:] == key[:-1]) & (symbol[rank[1:]] >= 0))
        new = np.zeros_like(common)
        if len(same):
            spans = np.stack([rank[same] + 1, rank[same + 1] + 1], 1).ravel()
            new[same + 1] = np.minimum.reduceat(common, spans)[::2] + 1
        common = new
        if column <= width:
            long = common >= length
            found[column, order] = long[:-1] | long[1:]
    # From columns to the stretches of each piece.
    return found[np.minimum(np.arange(width + 1)[:, None] + shift, width), np.arange(len(pieces))].T


def _compare(pieces: DataFrame, length: int) -> DataFrame:
    """``key``, ``start`` and ``end`` of the runs of bytes that pieces with the same anchor share."""

    def spans(rows: pa.Table) -> pa.RecordBatch:
        anchors = rows["anchor"].to_numpy()
        groups = np.r_[0, np.cumsum(anchors[1:] != anchors[:-1])]
        hit = shared_stretches(rows["bytes"].to_pylist(), rows["before"].to_numpy().astype(np.int64), groups, length)
        hit &= np.arange(hit.shape[1]) < rows["n"].to_numpy()[:, None]
        edges = np.diff(np.pad(hit, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, first = np.nonzero(edges == 1)
        last = np.nonzero(edges == -1)[1]
        start = rows["start"].to_numpy()[row]
        keys = rows["key"].combine_chunks().take(pa.array(row))
        return pa.RecordBatch.from_arrays([keys, pa.array(start + first), pa.array(start + last + length - 1)], ["key", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held else rows
            if held.num_rows < PIECES_AT_ONCE:
                continue
            # The last anchor may go on in the next batch.
            anchors = held["anchor"].to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))
            if whole:
                yield spans(held.slice(0, whole))
                held = held.slice(whole)
        if held and held.num_rows:
            yield spans(held)

    kind = pieces.schema["key"].dataType.simpleString()
    dealt = pieces.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(run, f"key {kind}, start long, end long")


def _compare_one_by_one(pieces: DataFrame, length: int) -> DataFrame:
    """The same for anchors with many pieces: every stretch by its checksum. A stretch is named by
    one number, that of its piece and its place in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch["n"].to_numpy()
            first = np.repeat((batch["piece"].to_numpy() << PLACE_BITS) - np.cumsum(n) + n, n)
            content = []
            for data, size in zip(batch["bytes"], n.tolist()):
                view = memoryview(data.as_buffer())
                content += [xxhash.xxh3_128_digest(view[i : i + length]) for i in range(size)]
            a, b = np.frombuffer(b"".join(content), np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(first + np.arange(len(first))), pa.array(a), pa.array(b)], ["place", "a", "b"])

    stretches = pieces.select("piece", "n", "bytes").mapInArrow(run, "place long, a long, b long")
    repeated = stretches.groupBy("a", "b").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first <> last")
    places = (
        stretches.join(repeated, ["a", "b"], "left_semi")
        .groupBy(F.shiftright("place", PLACE_BITS).alias("piece"))
        .agg(F.array_sort(F.collect_list(F.col("place").bitwiseAND((1 << PLACE_BITS) - 1))).alias("at"))
    )
    # The first and last stretch of a run overlap, so they cover all of it.
    ends = F.filter("at", lambda x, i: ~(F.get("at", i - 1).eqNullSafe(x - 1) & F.get("at", i + 1).eqNullSafe(x + 1)))
    start = F.col("start") + F.col("x")
    return (
        places.select("piece", F.explode(ends).alias("x"))
        .join(pieces.select("piece", "key", "start"), "piece")
        .select("key", start.alias("start"), (start + length).alias("end"))
    )


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``key``, ``start`` and ``end`` (exclusive) of runs of bytes that are covered by strings of
    ``length`` bytes that also start elsewhere; runs may overlap. ``texts`` has a ``key``, which
    tells texts apart, and ``bytes``."""
    pieces = _pieces(texts, length)  # cheaper to cut twice than to write
    own = ["anchor", "before", "content"]
    place = F.struct("key", "start")
    classes = materialize(
        pieces.groupBy(*own).agg(F.min(place).alias("place"), F.max(place).alias("last"), F.max("n").alias("n"))
    )
    repeated = "place <> last"
    end = F.col("start") + F.col("n") + (length - 1)
    whole = pieces.join(classes.where(repeated), own, "left_semi").select("key", "start", end.alias("end"))
    # One piece of each kind, where its anchor has others.
    shared = classes.groupBy("anchor").agg(F.count("*").alias("n_kinds"), F.count_if(F.expr(repeated)).alias("n_repeated"))
    wanted = (
        classes.join(shared.where("n_kinds > 1 and n_repeated < n_kinds"), "anchor")
        .select("place.*", F.struct("place.start", "n", "before", "anchor", "n_kinds").alias("piece"))
        .groupBy("key")
        .agg(F.collect_list("piece").alias("pieces"))
    )
    # Equal rows have one key and are one text.
    found = materialize(
        texts.join(wanted.hint("merge"), "key")
        .groupBy("key")
        .agg(F.any_value("bytes").alias("bytes"), F.any_value("pieces").alias("pieces"))
        .select("key", "bytes", F.explode("pieces").alias("p"))
        .select("key", "p.*", F.substring("bytes", F.col("p.start").cast("int") + 1, F.col("p.n") + (length - 1)).alias("bytes"))
        .withColumn("piece", F.monotonically_increasing_id())
    )
    few = F.col("n_kinds") <= MOST_PIECES
    partly = _compare(found.where(few).drop("piece"), length).union(_compare_one_by_one(found.where(~few), length))
    return whole.union(partly)


def cut_repeated_strings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH
) -> DataFrame:
    """One row per row of ``docs``: the id, ``n_bytes`` of the text, ``kept``, the bytes that are
    left (not always valid text), and ``spans``, start and end (exclusive) of what was removed:
    every byte covered by a string of ``length`` bytes that also starts anywhere else, the same
    text included. All occurrences go, the first too.

    Strings end with their text. A null text counts as empty. Rows equal in id and text count as
    one text, so neither is cut for the other. Other columns of ``docs`` are not read."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(
        F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("version")).alias("key"), text.cast("binary").alias("bytes")
    )
    cuts = (
        repeated_spans(keyed, length)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for data, cuts in zip(batch["bytes"], batch["cuts"].to_pylist()):
                merged: list[dict] = []
                for cut in cuts or ():
                    if merged and cut["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], cut["end"])
                    else:
                        merged.append(cut)
                view = memoryview(data.as_buffer())
                ends = [0, *(c["end"] for c in merged)]
                kept.append(b"".join(view[a:b] for a, b in zip(ends, [*(c["start"] for c in merged), len(view)])))
                spans.append(merged)
            sizes = pa.array([len(b.as_buffer()) for b in batch["bytes"]], pa.int64())
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], sizes, pa.array(kept, pa.binary()), pa.array(spans, span)], ["id", "n_bytes", "kept", "spans"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    # Cuts grow with the corpus, so texts are dealt out at every size.
    joined = keyed.join(cuts.hint("merge"), keyed["key"].eqNullSafe(cuts["key"]), "left").select(
        keyed["key"]["id"].alias("id"), "bytes", "cuts"
    )
    done = joined.mapInArrow(run, f"id {kind}, n_bytes long, kept binary, spans array<struct<start:long,end:long>>")
    return done.select(F.col("id").alias(id_col), "n_bytes", "kept", "spans")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands elsewhere too, and a checksum of the rest."""
    cut = cut_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
