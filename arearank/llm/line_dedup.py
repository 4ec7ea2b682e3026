"""Removal of passages that repeat across documents, by overlapping windows of lines.

Every run of three consecutive lines is a window. Windows that occur more than once
anywhere keep their first occurrence, by document id and line number; the lines that later
occurrences cover are merged into ranges and cut. Where a passage overlaps its own repetition,
its first occurrence loses lines too: of five equal lines in a row, one is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from arearank.llm.columns import bind
from arearank.sources.files import materialize

WINDOW_LINES = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _windows(text: Column, size: int) -> Column:
    """Windows over the lines that are not blank: first and last line number and two hashes,
    which together make chance collisions negligible at any corpus size."""
    numbered = F.filter(
        F.transform(_lines(text), lambda line, i: F.struct(i.alias("i"), line.alias("line"))),
        lambda x: x["line"].rlike(r"\S"),
    )

    def over(rows: Column) -> Column:
        def window(k: Column) -> Column:
            lines = [F.get(rows, k + j)["line"] for j in range(size)]
            return F.struct(
                F.get(rows, k)["i"].alias("first"),
                F.get(rows, k + size - 1)["i"].alias("last"),
                F.xxhash64(*lines).alias("h1"),
                F.xxhash64(F.lit(size), *lines).alias("h2"),
            )

        starts = F.when(F.size(rows) >= size, F.sequence(F.lit(0), F.size(rows) - size))
        return F.transform(starts, window)

    # A one-element array binds the numbered lines to a name, so they are made once.
    return F.flatten(F.transform(F.array(numbered), over))


def dedup_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_lines: int = WINDOW_LINES
) -> DataFrame:
    """``docs`` with repeated passages cut from the text, and ``n_lines_cut`` added.

    Lines end at a line feed and are compared exactly; blank lines belong to no window but
    go with the passage around them. Texts shorter than a window, or null, stay as they
    are. Rows equal in id and text count as one document, so neither is cut for the other.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("t"))
    windows = materialize(
        keyed.select("id", "version", F.explode(_windows(F.col("t"), window_lines)).alias("w")).select(
            "id", "version", "w.*"
        )
    )
    place = F.struct("id", "version", "first")
    repeated = (
        windows.groupBy("h1", "h2")
        .agg(F.min(place).alias("origin"), F.max(place).alias("latest"))
        .where("origin <> latest")
        .select("h1", "h2", "origin")
    )
    later = windows.join(repeated, ["h1", "h2"]).where(place > F.col("origin")).select("id", "version", "first", "last")
    before = W.partitionBy("id", "version").orderBy("first").rowsBetween(W.unboundedPreceding, -1)
    start = F.coalesce(F.max("last").over(before) + 1, F.lit(0))
    gaps = later.select("id", "version", "first", "last", start.alias("start"))
    cuts = materialize(
        gaps.groupBy("id", "version").agg(
            F.sort_array(
                F.collect_list(
                    F.when(F.col("first") > F.col("start"), F.struct("start", (F.col("first") - F.col("start")).alias("n")))
                )
            ).alias("kept"),
            (F.max("last") + 1).alias("rest"),
        )
    )
    lines = _lines(F.col("_in.text"))

    def without_cuts(all_lines: Column) -> Column:
        parts = F.flatten(F.transform("_cuts.kept", lambda k: F.slice(all_lines, k["start"] + 1, k["n"])))
        left = F.concat(parts, F.slice(all_lines, F.col("_cuts.rest") + 1, F.size(all_lines)))
        return F.struct(F.array_join(left, "\n").alias("text"), (F.size(all_lines) - F.size(left)).alias("n"))

    cut = F.when(F.col("_cuts").isNotNull(), bind(lines, without_cuts))
    # Each side is one column, so that no name of a document's own columns can clash.
    rows = docs.select(
        F.struct(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text")).alias("_in"),
        F.col(id_col).alias("_id"),
    )
    cuts = cuts.select(F.struct(*cuts.columns).alias("_cuts"))
    # Cuts grow with the corpus, so texts are dealt out by document at every size.
    joined = rows.join(
        cuts.hint("merge"),
        F.col("_id").eqNullSafe(F.col("_cuts.id")) & (F.xxhash64("_in.text") == F.col("_cuts.version")),
        "left",
    ).select("_in", cut.alias("_cut"))
    return joined.select(
        *[
            F.coalesce("_cut.text", "_in.text").alias(c) if c == text_col else F.col(f"_in.row.`{c}`").alias(c)
            for c in docs.columns
            if c != "n_lines_cut"
        ],
        F.coalesce("_cut.n", F.lit(0)).cast("long").alias("n_lines_cut"),
    )


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the passages cut that stand in an earlier one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs)
