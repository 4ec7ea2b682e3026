"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


#: Arrays grow by copying, so long ones are put together from parts of this size.
PART = 256


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of start, end (exclusive) and value, in
    characters. The lengths of matches and of the text between them add up to the places, first
    within parts of the matches, then over the parts."""

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["gap"])
        end = start + F.length(m["value"])
        found = F.struct(start.alias("start"), end.alias("end"), m["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    kind = "array<struct<start:int,end:int,value:string>>"
    none = F.array().cast(kind)
    matches = bind(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda v: F.zip_with(
            v, F.slice(F.split(text, pattern, -1), 1, F.size(v)), lambda a, b: F.struct(a.alias("value"), b.alias("gap"))
        ),
    )

    def part(all_matches: Column, start: Column) -> Column:
        own = F.slice(all_matches, start, F.lit(PART))
        return F.aggregate(own, F.struct(F.lit(0).alias("at"), none.alias("found")), add)

    def moved(parts: Column) -> Column:
        begin = F.aggregate(
            parts, F.array(F.lit(0)), lambda sums, p: F.concat(sums, F.array(F.element_at(sums, -1) + p["at"]))
        )

        def move(p: Column, by: Column) -> Column:
            return F.transform(
                p["found"],
                lambda m: F.struct(
                    (m["start"] + by).alias("start"), (m["end"] + by).alias("end"), m["value"].alias("value")
                ),
            )

        return F.flatten(F.zip_with(parts, F.slice(begin, F.lit(1), F.size(parts)), move))

    parts = bind(matches, lambda m: F.transform(F.sequence(F.lit(1), F.size(m), F.lit(PART)), lambda s: part(m, s)))
    return F.when(text.rlike(pattern), bind(parts, moved)).otherwise(none)
