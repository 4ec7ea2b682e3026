"""Comparisons between areas: prices for the same home, price phases, gaps to neighbours and
alternatives within a budget."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arearank.functions.ratios import period_change
from arearank.operators.boundaries import meeting_boundaries
from arearank.operators.sales import parse_area, parse_sale_date
from arearank.plans.crime import build_crime_trend
from arearank.plans.housing import build_price_history, build_recent_prices, resolved_sales
from arearank.plans.places import feature_names
from arearank.plans.schools import build_school_trend
from arearank.settings import HOME_TYPES, budget_values
from arearank.sources.files import materialize
from arearank.sources.tables import Tables

AREA = ["name", "borough"]

# ----------------------------------------------------------------------------- the same home

#: Measures of a home that shift its price by a constant for each unit.
MEASURES = ("size", "built", "sold")
#: Directions in which the fit is weaker than this, relative to all variation, are undecided.
LEAST_VARIATION = 1e-10


def _products(rows: DataFrame, columns: list[str]) -> np.ndarray:
    """Sums of the products of every two columns over all rows, each counted ``n`` times. Every
    task adds up its own, so that one small table is left of each."""
    size = len(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            values = np.column_stack([batch[c] for c in columns])
            total += values.T @ (values * np.asarray(batch["n"])[:, None])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size**2)), pa.array(total.ravel())], ["place", "value"])

    parts = rows.select(F.col("n").cast("double").alias("n"), *columns).mapInArrow(run, "place long, value double")
    out = np.zeros(size**2)
    for r in parts.groupBy("place").agg(F.sum("value").alias("value")).collect():
        out[r.place] = r.value
    return out.reshape(size, size)


def same_home_prices_of(rows: DataFrame) -> DataFrame:
    """``sale_count``, ``typical_price`` and ``same_home_price`` for every area in ``rows``, which
    have name, borough, home_type, price and the measures, null where unknown.

    The logarithm of the price is fitted by least squares to an effect of the area, one of the
    home type, and a slope and a constant for unknown values of each measure. Area effects drop
    out of sums of products within areas, so the fit needs one row of sums for each area and one
    of all; only the latter, whose size is fixed, leaves Spark. ``same_home_price`` is what the
    homes of all areas would cost on average in this one; null if the fit leaves that open."""
    known = rows.select(*AREA, "home_type", F.ln("price").alias("y"), *MEASURES)
    measured = known.agg(
        F.avg("y").alias("y"),
        *[f(m).alias(f"{m}_{n}") for m in MEASURES for n, f in (("mean", F.avg), ("spread", F.stddev_pop))],
    ).first()

    def terms() -> list[Column]:
        types = [(F.coalesce(F.col("home_type") == t, F.lit(False))).cast("double") for t in HOME_TYPES]
        slopes = [
            F.coalesce((F.col(m) - (measured[f"{m}_mean"] or 0.0)) / (measured[f"{m}_spread"] or 1.0), F.lit(0.0)) for m in MEASURES
        ]
        return types + slopes + [F.col(m).isNull().cast("double") for m in MEASURES]

    names = [f"x{k}" for k in range(len(HOME_TYPES) + 2 * len(MEASURES))]
    y = F.col("y") - (measured.y or 0.0)
    encoded = known.select(*AREA, y.alias("y"), *[t.alias(n) for t, n in zip(terms(), names)])
    areas = materialize(encoded.groupBy(*AREA).agg(F.count("*").alias("n"), *[F.avg(c).alias(c) for c in ("y", *names)]))
    # Within areas: all products less those of the areas' means.
    within = _products(encoded.withColumn("n", F.lit(1)), names + ["y"]) - _products(areas, names + ["y"])
    overall = areas.agg(*[(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in names], F.sum("n").alias("n")).first()
    shift, undecided = F.lit(0.0), F.lit(0.0)
    if overall.n:
        values, vectors = np.linalg.eigh(within[:-1, :-1])
        held = values > LEAST_VARIATION * overall.n
        by = vectors[:, held]
        slopes = by @ ((by.T @ within[:-1, -1]) / values[held])
        away = [F.lit(float(overall[c])) - F.col(c) for c in names]
        shift = sum((a * float(s) for a, s in zip(away, slopes)), F.lit(0.0))
        for direction in vectors[:, ~held].T:
            undecided = F.greatest(undecided, F.abs(sum((a * float(d) for a, d in zip(away, direction)), F.lit(0.0))))
    return areas.select(
        *AREA,
        F.col("n").alias("sale_count"),
        F.exp(F.col("y") + (measured.y or 0.0)).alias("typical_price"),
        F.when(undecided < 1e-6, F.exp(F.col("y") + (measured.y or 0.0) + shift)).alias("same_home_price"),
    )


def same_home_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the same home would cost in each area, so that a different mix of homes sold doesn't
    pass for a difference in price."""
    t = Tables(spark, data_dir)
    size, built = parse_area("gross_square_feet"), F.col("year_built")
    more = {
        "size": F.when(size > 0, F.ln(size.cast("double"))),
        "built": F.when(built > 0, built.cast("double")),
        "sold": F.unix_date(parse_sale_date("sale_date")).cast("double"),
    }
    rows = resolved_sales(t.property_sales, t.area_alias, t.area_lookup, more).where("known")
    return same_home_prices_of(materialize(rows.select(*AREA, "home_type", "price", *MEASURES)))


# ----------------------------------------------------------------------------- phases

LEAST_POINTS = 3
TIE = 1e-9


def phase_starts(years: np.ndarray, logs: np.ndarray) -> list[int]:
    """Where the phases of a series begin: at least three points each, with a straight line
    through each, so that n ln(S / n) + 3 k ln(n) is least for n points, k phases and S, the sum
    of squared distances from the lines. Of equal results the fewest phases, then the earliest
    cut where they first differ."""
    n = len(years)
    if n < 2 * LEAST_POINTS:
        return [0]
    error = np.full((n + 1, n + 1), np.inf)
    for a in range(n):
        for b in range(a + LEAST_POINTS, n + 1):
            x, y = years[a:b] - years[a:b].mean(), logs[a:b] - logs[a:b].mean()
            error[a, b] = ((y - x * (x @ y) / (x @ x)) ** 2).sum()
    # best[k][a]: least sum for the points from a on in k + 1 phases.
    best = [error[:, n]]
    while (len(best) + 1) * LEAST_POINTS <= n:
        best.append((error[:, : n + 1] + best[-1][None, :]).min(1))

    def result(total: float, phases: int) -> float:
        return n * np.log(max(total, 1e-12) / n) + 3 * phases * np.log(n)

    results = [result(b[0], k + 1) for k, b in enumerate(best)]
    phases = next(k for k, r in enumerate(results) if r < min(results) + TIE)
    starts, before = [0], 0.0
    for left in range(phases - 1, -1, -1):
        a = starts[-1]
        for b in range(a + LEAST_POINTS, n):
            if result(before + error[a, b] + best[left][b], phases + 1) < results[phases] + TIE:
                before += error[a, b]
                starts.append(b)
                break
    return starts


def split_phases(levels: DataFrame) -> DataFrame:
    """The phases of rise and fall of each area from rows of name, borough, year and level.
    Levels that are null or not above 0 are left out; an area has one level a year."""
    points = levels.where("level > 0").groupBy(*AREA).agg(
        F.array_sort(F.collect_list(F.struct("year", F.ln("level").alias("log")))).alias("points")
    )

    @F.pandas_udf("array<int>")
    def starts(years: pd.Series, logs: pd.Series) -> pd.Series:
        return pd.Series([phase_starts(np.asarray(x, float), np.asarray(y, float)) for x, y in zip(years, logs)])

    cut = points.withColumn("starts", starts(F.col("points.year"), F.col("points.log")))
    each = cut.select(*AREA, "starts", F.posexplode("points").alias("at", "p"))
    phase = F.size(F.filter("starts", lambda s: s <= F.col("at")))
    slope = F.when(F.count("*") >= LEAST_POINTS, F.regr_slope("p.log", "p.year"))
    return each.groupBy(*AREA, phase.alias("phase_no")).agg(
        F.min("p.year").alias("from_year"),
        F.max("p.year").alias("to_year"),
        F.count("*").cast("int").alias("points"),
        (F.exp(slope) - 1).alias("yearly_change"),
    )


def price_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each area's present price trend began, how steep it is, and the phases before it."""
    return split_phases(build_price_history(Tables(spark, data_dir)))


# ----------------------------------------------------------------------------- neighbours


def gaps_to_neighbours(levels: DataFrame, features: DataFrame) -> DataFrame:
    """For each area and year with a price change, that of the areas it touches and how far it
    lags behind them, beside its change a year later.

    ``levels`` has name, borough, year and level; ``features`` has neighborhood, feature_borough
    and geometry. Areas that touch none stay, with null for what their neighbours did."""
    earlier = levels.select(*AREA, (F.col("year") + 1).alias("year"), F.col("level").alias("before"))
    change = period_change("before", "level")
    changes = materialize(
        levels.join(earlier, [*AREA, "year"]).select(*AREA, "year", change.alias("change")).where("change is not null")
    )
    area = F.struct(F.col("neighborhood").alias("name"), F.col("feature_borough").alias("borough"))
    named = features.where("neighborhood is not null and feature_borough is not null").select(area.alias("area"), "geometry")
    around = meeting_boundaries(named, "area").select("a.*", F.col("b.name").alias("_name"), F.col("b.borough").alias("_borough"))
    theirs = changes.select(F.col("name").alias("_name"), F.col("borough").alias("_borough"), "year", F.col("change").alias("theirs"))
    neighbours = (
        around.join(theirs, ["_name", "_borough"])
        .groupBy(*AREA, "year")
        .agg(F.count("*").cast("int").alias("neighbours"), F.avg("theirs").alias("neighbour_change"))
    )
    later = changes.select(*AREA, (F.col("year") - 1).alias("year"), F.col("change").alias("next_change"))
    return (
        changes.join(neighbours, [*AREA, "year"], "left")
        .join(later, [*AREA, "year"], "left")
        .select(
            *AREA, "year",
            F.col("change").alias("price_change"),
            F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
            "neighbour_change",
            (F.col("neighbour_change") - F.col("change")).alias("gap"),
            "next_change",
        )
    )


def neighbour_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas whose prices lag behind those of the areas around them, and whether such gaps
    closed a year later."""
    t = Tables(spark, data_dir)
    levels = materialize(build_price_history(t).select(*AREA, "year", "level"))
    return gaps_to_neighbours(levels, feature_names(t.boundary_features))


# ----------------------------------------------------------------------------- alternatives


def closest_affordable(areas: DataFrame, prices: DataFrame) -> DataFrame:
    """For each budget and area priced at or above it, the area below it that is most like it.

    ``areas`` has name, borough, crime and school, ``prices`` the same keys with home_type and
    price. Differences count in standard deviations over all areas. Ties go to the lower price,
    then the smaller name. Areas are few, so each is compared with one list per home type."""
    spread = areas.select(F.struct(F.stddev_pop("crime").alias("crime"), F.stddev_pop("school").alias("school"))).scalar()

    def scaled(c: str) -> Column:
        return F.coalesce(F.try_divide(F.col(c), F.nullif(F.col("spread")[c], F.lit(0.0))), F.lit(0.0)).alias(c)

    placed = areas.withColumn("spread", spread).select(*AREA, scaled("crime"), scaled("school"))
    priced = materialize(placed.join(prices, AREA).select("name", "home_type", "price", "crime", "school"))
    others = priced.groupBy("home_type").agg(F.collect_list(F.struct("price", "name", "crime", "school")).alias("others"))

    def candidate(o: Column) -> Column:
        away = F.sqrt(F.pow(F.col("crime") - o["crime"], 2) + F.pow(F.col("school") - o["school"], 2))
        return F.named_struct(F.lit("distance"), away, F.lit("price"), o["price"], F.lit("name"), o["name"])

    budgets = F.array(*map(F.lit, budget_values()))
    rows = priced.join(others, "home_type").select(
        "home_type", "name", "price",
        F.transform("others", candidate).alias("others"),
        F.explode(F.filter(budgets, lambda b: b <= F.col("price"))).alias("budget"),
    )
    best = F.array_min(F.filter("others", lambda o: o["price"] < F.col("budget")))
    return rows.withColumn("best", best).select(
        "budget", "home_type", "name", "price",
        F.col("best.name").alias("alternative"),
        F.col("best.price").alias("alternative_price"),
        F.col("best.distance").alias("distance"),
    )


def affordable_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every area above a budget, the one within it that is most like it in crime and schools."""
    t = Tables(spark, data_dir)
    crime = build_crime_trend(t.offense_lines, t.area_lookup).select(*AREA, F.col("c2017").alias("crime"))
    school = build_school_trend(t).select("name", F.col("s2017").alias("school"))
    areas = materialize(crime.join(school, "name").where("crime is not null and school is not null").select(*AREA, "crime", "school"))
    prices = build_recent_prices(t).select(*AREA, "home_type", F.col("mean_price").alias("price"))
    return closest_affordable(areas, prices)
