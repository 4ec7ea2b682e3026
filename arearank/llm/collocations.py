"""Phrases whose words stand together more often than their parts would by chance.

Texts are dealt into chunks, and each chunk counts its words. Slices of all words add up the counts
of the chunks, give numbers to the frequent words, the most frequent first, and tell each chunk
those of its own. So the pairs of neighbours in a chunk crowd into few tiles of a table of number by
number. Full tiles are counted in place, one cell for each pair, and sparse ones as sorted lists.
Pairs are added up and numbered like words. Frequent pairs then take the place of words, so the
next round counts phrases of one word more.

What chunks and slices exchange are compressed lists, one for each chunk and slice, not a row for
each word or pair: most pairs stand in a chunk only once, so there are nearly as many as words.

A phrase is at most as frequent as its parts, so no frequent phrase is missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from arearank.sources.files import materialize

MOST_WORDS = 5
LEAST_COUNT = 100
MOST_PHRASES = 2000
UNKNOWN = "und"
CHUNK_BYTES = 1 << 24
#: Words of all texts for each slice; a slice has at most as many counts to add up.
SLICE_WORDS = 1 << 22
#: Numbers along each side of a tile, and the share of its cells from which a tile is full.
TILE = 1 << 10
FULL = 1 / 8

#: A-Z lowered, tabs as spaces, and one sign for all that ends a piece.
_PLAIN = bytes(
    10 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256)
)


#: What slices find: rows with a number for all, and rows with a chunk for that chunk.
_ADDED = pa.schema({
    "chunk": pa.int64(), "part": pa.binary(), "number": pa.int64(), "times": pa.int64(),
    "word": pa.string(), "left": pa.int64(), "right": pa.int64(),
})


def text_words(text: str) -> list[bytes]:
    """Words in order; a line feed stands between pieces, and empty ones may stand anywhere."""
    return text.encode().translate(_PLAIN).replace(b"\n", b" \n ").split(b" ")


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different pairs of numbers and how often each occurs."""
    lefts, a = np.unique(left, return_inverse=True)
    rights, b = np.unique(right, return_inverse=True)
    across = len(rights) // TILE + 1
    tile = a // TILE * across + b // TILE
    sizes = np.bincount(tile)
    full = sizes >= FULL * TILE * TILE
    parts = []
    for t in np.flatnonzero(full):
        mine = tile == t
        cells = np.bincount(a[mine] % TILE * TILE + b[mine] % TILE)
        held = np.flatnonzero(cells)
        parts.append((t // across * TILE + held // TILE, t % across * TILE + held % TILE, cells[held]))
    sparse = ~full[tile]
    codes, times = np.unique(a[sparse] * len(rights) + b[sparse], return_counts=True)
    parts.append((codes // max(len(rights), 1), codes % max(len(rights), 1), times))
    a, b, times = map(np.concatenate, zip(*parts))
    return lefts[a], rights[b], times


def find_pairs(
    left: np.ndarray, right: np.ndarray, known_left: np.ndarray, known_right: np.ndarray, numbers: np.ndarray
) -> np.ndarray:
    """The number of each pair among the known ones, or 0."""
    out = np.zeros(len(left), np.int64)
    if not len(numbers):
        return out
    lefts, a = np.unique(known_left, return_inverse=True)
    rights, b = np.unique(known_right, return_inverse=True)
    codes = a * len(rights) + b
    order = np.argsort(codes)
    codes, numbers = codes[order], numbers[order]
    i = np.minimum(np.searchsorted(lefts, left), len(lefts) - 1)
    j = np.minimum(np.searchsorted(rights, right), len(rights) - 1)
    code = i * len(rights) + j
    at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
    hit = (lefts[i] == left) & (rights[j] == right) & (codes[at] == code)
    out[hit] = numbers[at[hit]]
    return out


def extend(words: np.ndarray, phrases: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a phrase of ``size`` words starts and goes on with a word, and that word."""
    at = np.flatnonzero((phrases[: max(len(phrases) - size, 0)] > 0) & (words[size:] > 0))
    return at, words[at + size]


def shorten(words: np.ndarray, phrases: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Both without the words in no phrase of ``size`` words; one break is left for a run of them."""
    inside = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(phrases)
    np.add.at(inside, at, 1)
    np.add.at(inside, at + size, -1)
    inside = np.cumsum(inside[:-1]) > 0
    keep = inside | np.r_[False, inside[:-1]]
    return np.where(inside, words, 0)[keep], phrases[keep]


def pack(columns: dict[str, np.ndarray | pa.Array]) -> bytes:
    """Columns of equal length as one compressed value. Numpy columns hold no number below 0 and are
    stored in as few bytes as they need."""
    batch = pa.RecordBatch.from_pydict({
        name: c.astype(np.min_scalar_type(c.max(initial=0))) if isinstance(c, np.ndarray) else c for name, c in columns.items()
    })
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def unpack(value: pa.BinaryScalar) -> dict[str, np.ndarray | pa.Array]:
    """The columns of a packed value, numbers as 64-bit integers."""
    batch = pa.ipc.open_stream(value.as_buffer()).read_next_batch()
    return {
        name: c if pa.types.is_string(c.type) else c.to_numpy().astype(np.int64)
        for name, c in zip(batch.schema.names, batch.columns)
    }


def _chunks(docs: DataFrame) -> DataFrame:
    """Chunks of texts: ``sizes``, the number of words in each language, ``words``, the different ones
    with language and count, and the whole as ``codes``, places in that list from 1, with 0 between pieces."""

    def chunk(rows: list[tuple[str, str]]) -> pa.RecordBatch:
        numbers: dict[str, defaultdict] = {}
        after = count(1)
        parts = []
        for lang, text in rows:
            own = numbers.get(lang)
            if own is None:
                own = numbers[lang] = defaultdict(after.__next__, {b"": -1, b"\n": 0})
            words = text_words(text)
            parts += [np.fromiter(map(own.__getitem__, words), np.int32, len(words)), np.zeros(1, np.int32)]
        codes = np.concatenate(parts)
        codes = codes[codes >= 0]
        times = np.bincount(codes, minlength=next(after))[1:]
        names = [""] * len(times)
        sizes = []
        for lang, own in numbers.items():
            places = [k - 1 for k in own.values() if k > 0]
            sizes.append({"lang": lang, "n": int(times[places].sum())})
            for word, k in own.items():
                if k > 0:
                    names[k - 1] = f"{lang}\t{word.decode()}"
        made = {"word": pa.array(names, pa.string()), "times": times}
        return pa.RecordBatch.from_arrays(
            [
                pa.array([sizes], pa.list_(pa.struct({"lang": pa.string(), "n": pa.int64()}))),
                pa.array([pack(made)], pa.binary()),
                pa.array([pack({"codes": codes})], pa.binary()),
            ],
            ["sizes", "words", "codes"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                rows.append((lang.as_py(), text.as_py()))
                size += len(rows[-1][1])
                if size >= CHUNK_BYTES:
                    yield chunk(rows)
                    rows, size = [], 0
        if rows:
            yield chunk(rows)

    made = docs.mapInArrow(run, "sizes array<struct<lang:string,n:long>>, words binary, codes binary")
    return made.withColumn("chunk", F.monotonically_increasing_id())


def deal(chunk: int, own: np.ndarray, columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    """The counts of a chunk, one row for each slice that has any; ``own`` names the slice of each count."""
    order = np.argsort(own, kind="stable")
    slices, starts = np.unique(own[order], return_index=True)
    parts = [pack({name: c.take(at) for name, c in columns.items()}) for at in np.split(order, starts[1:])] if len(own) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(slices, pa.int64()), pa.array([chunk] * len(slices), pa.int64()), pa.array(parts, pa.binary())],
        ["slice", "chunk", "part"],
    )


_DEALT = "slice long, chunk long, part binary"


def _deal_words(chunks: DataFrame, slices: int) -> DataFrame:
    """How often each word stands in each chunk, dealt into slices of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, words in zip(batch["chunk"], batch["words"]):
                held = unpack(words)
                names = held["word"].to_pylist()
                own = np.fromiter((crc32(name.encode()) % slices for name in names), np.int64, len(names))
                yield deal(chunk.as_py(), own, held | {"place": np.arange(1, len(names) + 1)})

    return chunks.select("chunk", "words").mapInArrow(run, _DEALT)


def _deal_pairs(chunks: DataFrame, size: int, slices: int) -> DataFrame:
    """How often each phrase of ``size`` words and the word after it stand in each chunk, dealt into
    slices of pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, held in zip(batch["chunk"], batch["held"]):
                words, phrases = _held(held)
                at, after = extend(words, phrases, size)
                lefts, rights, times = count_pairs(phrases[at], after)
                mixed = lefts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + rights.astype(np.uint64)
                mixed *= np.uint64(0xBF58476D1CE4E5B9)
                own = (mixed >> np.uint64(32)).astype(np.int64) % slices
                yield deal(chunk.as_py(), own, {"left": lefts, "right": rights, "times": times})

    return chunks.mapInArrow(run, _DEALT)


def _held(value: pa.BinaryScalar) -> tuple[np.ndarray, np.ndarray]:
    """Words and phrases of a chunk; words are phrases at first, and then stored once."""
    held = unpack(value)
    return held["words"], held.get("phrases", held["words"])


def _joined(parts: list[dict], name: str) -> np.ndarray:
    return np.concatenate([np.array([], np.int64), *(p[name] for p in parts)])


def _add_up(dealt: DataFrame, slices: int, least_count: int) -> DataFrame:
    """Words or pairs that occur at least ``least_count`` times in all chunks, with ``times`` and a
    ``number`` from 1, lower for more frequent ones of a slice. And a row for each chunk and slice that
    has some of them, with their places or pairs and numbers as ``part``."""

    def add(rows: pa.Table) -> pa.Table:
        parts = [unpack(part) for part in rows["part"]]
        words = "word" in parts[0]
        if words:
            names = pa.concat_arrays([p["word"] for p in parts]).dictionary_encode()
            codes = names.indices.to_numpy()
        else:
            lefts, a = np.unique(_joined(parts, "left"), return_inverse=True)
            rights, b = np.unique(_joined(parts, "right"), return_inverse=True)
            codes = a * len(rights) + b
        codes, ids = np.unique(codes, return_inverse=True)
        totals = np.zeros(len(codes), np.int64)
        np.add.at(totals, ids, _joined(parts, "times"))
        often = np.flatnonzero(totals >= least_count)
        often = often[np.argsort(-totals[often], kind="stable")]
        number = np.zeros(len(codes), np.int64)
        number[often] = np.arange(len(often)) * slices + rows["slice"][0].as_py() + 1
        found = {"number": number[often], "times": totals[often]}
        if words:
            found["word"] = names.dictionary.take(codes[often])
        else:
            found |= {"left": lefts[codes[often] // len(rights)], "right": rights[codes[often] % len(rights)]}
        told = {"chunk": [], "part": []}
        start = 0
        for chunk, part in zip(rows["chunk"], parts):
            own = number[ids[start : start + len(part["times"])]]
            start += len(own)
            hit = np.flatnonzero(own)
            if len(hit):
                told["chunk"].append(chunk.as_py())
                held = {k: part[k][hit] for k in ("place", "left", "right") if k in part}
                told["part"].append(pack(held | {"number": own[hit]}))
        tables = [pa.table(t).cast(pa.schema([f for f in _ADDED if f.name in t])) for t in (told, found)]
        return pa.concat_tables([_ADDED.empty_table(), *tables], promote_options="default")

    return materialize(dealt.groupBy("slice").applyInArrow(add, from_arrow_schema(_ADDED)))


def with_numbers(chunks: DataFrame, named: DataFrame, kind: str) -> DataFrame:
    """Chunks with all of their ``numbers``, of type ``kind``. These may be as many as the different words
    or pairs of all chunks, yet their files are tiny, so Spark would take them for a small table and
    gather them in the driver to broadcast them; a merge join keeps them on the executors."""
    numbers = named.groupBy("chunk").agg(F.collect_list("number").alias("numbers")).hint("merge")
    return chunks.join(numbers, "chunk", "left").withColumn("numbers", F.coalesce("numbers", F.array().cast(kind)))


def _name_phrases(chunks: DataFrame, size: int) -> DataFrame:
    """Chunks with the phrases of ``size`` words that their ``numbers`` name."""

    def name(held: pa.BinaryScalar, numbers: list[dict]) -> dict[str, np.ndarray]:
        if size == 1:
            codes = unpack(held)["codes"]
            named = np.zeros(int(codes.max(initial=0)) + 1, np.int64)
            named[_joined(numbers, "place")] = _joined(numbers, "number")
            return {"words": shorten(named[codes], named[codes], size)[0]}
        words, old = _held(held)
        at, after = extend(words, old, size - 1)
        phrases = np.zeros(len(words), np.int64)
        phrases[at] = find_pairs(old[at], after, *(_joined(numbers, c) for c in ("left", "right", "number")))
        return dict(zip(("words", "phrases"), shorten(words, phrases, size)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, held, numbers in zip(batch["chunk"], batch["held"], batch["numbers"]):
                made = pack(name(held, [unpack(part) for part in numbers.values]))
                yield pa.RecordBatch.from_arrays([pa.array([chunk.as_py()], pa.int64()), pa.array([made])], ["chunk", "held"])

    return materialize(chunks.select("chunk", "held", "numbers").mapInArrow(run, "chunk long, held binary"))


def frequent_phrases(
    docs: DataFrame, text_col: str, lang_col: str, most_words: int, least_count: int
) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``most_words`` words that occur at least ``least_count`` times in a
    language: ``lang``, ``phrase``, ``n_words``, ``times`` and ``heads``, how often the first word,
    the first two and so on occur. And the number of all words, ``n``, for each language."""
    own = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN)).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    chunks = materialize(_chunks(own))
    sizes = chunks.select(F.inline("sizes")).groupBy("lang").agg(F.sum("n").alias("n")).where("n > 0")
    slices = (sizes.agg(F.sum("n")).first()[0] or 0) // SLICE_WORDS + 1
    added = _add_up(_deal_words(chunks, slices), slices, least_count)
    # Languages may hold tabs, words don't.
    words = added.where("number is not null").select(
        "number",
        F.regexp_extract("word", r"(?s)^(.*)\t", 1).alias("lang"),
        F.substring_index("word", "\t", -1).alias("phrase"),
        "times",
        F.array().cast("array<long>").alias("heads"),
    )
    level = words
    found = [level.withColumn("n_words", F.lit(1))]
    rows = chunks.select("chunk", F.col("codes").alias("held"))
    for size in range(1, most_words):
        named = added.where("chunk is not null").select("chunk", F.col("part").alias("number"))
        rows = _name_phrases(with_numbers(rows, named, "array<binary>"), size)
        added = _add_up(_deal_pairs(rows, size, slices), slices, least_count)
        pairs = added.where("number is not null").select(
            "number", F.col("left").alias("lefts"), F.col("right").alias("rights"), "times"
        )
        head = level.select(F.col("number").alias("lefts"), "lang", "phrase", F.array_append("heads", F.col("times")).alias("heads"))
        last = words.select(F.col("number").alias("rights"), F.col("phrase").alias("word"))
        level = materialize(
            pairs.join(head, "lefts").join(last, "rights").select(
                "number", "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "times", "heads"
            )
        )
        found.append(level.withColumn("n_words", F.lit(size + 1)))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every.drop("number"), sizes


def _part(words: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def _exact(c: str) -> Column:
    return F.col(c).cast("decimal(18,0)")


def find_collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    most_words: int = MOST_WORDS,
    least_count: int = LEAST_COUNT,
    most_phrases: int = MOST_PHRASES,
) -> DataFrame:
    """Each language's best phrases: ``lang``, ``rank`` from 1, ``phrase``, ``a``, its count, ``l`` and
    ``r``, those of its two parts, ``n``, the number of all words, and ``score``, 1000 a n / (l r)
    rounded down, for the cut with the lowest score, of equal ones the first.

    Words stand between spaces and tabs, A-Z lowered; phrases don't reach across marks that end
    a clause or line. Phrases inside a longer one that is as frequent are left out. A null text
    counts as empty and a null language as ``und``. Ties go to the more frequent phrase, then the
    smaller one by bytes. Repeated rows count each time."""
    every, sizes = frequent_phrases(docs, text_col, lang_col, most_words, least_count)
    phrases = every.where("n_words > 1")
    words = F.split("phrase", " ")
    inner = (
        phrases.where("n_words > 2")
        .withColumn("size", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("size") + 1)))
        .groupBy("lang", _part(words, F.col("start"), F.col("size")).alias("phrase"))
        .agg(F.max("times").alias("around"))
    )
    kept = phrases.join(inner, ["lang", "phrase"], "left").where("around is null or around < times")
    cuts = kept.select("*", F.posexplode("heads").alias("k", "l")).withColumn(
        "rest", _part(words, F.col("k") + 2, F.col("n_words"))
    )
    rest = every.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r"))
    parts = cuts.join(rest, ["lang", "rest"]).join(sizes, "lang")
    score = F.call_function("div", _exact("times") * 1000 * _exact("n"), _exact("l") * _exact("r"))
    lowest = parts.groupBy("lang", "phrase").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r", "n", F.col("times").alias("a"))).alias("cut")
    )
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("cut.a").desc(), "phrase")
    return (
        lowest.withColumn("rank", F.row_number().over(best).cast("long"))
        .where(F.col("rank") <= most_phrases)
        .select("lang", "rank", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")
    )


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of every language in the documents."""
    return find_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
