"""Model: join the three trends, score and rank areas, pick the best areas per budget,
and backtest the ranking."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arearank.functions.ratios import period_change
from arearank.operators.ranking import (
    budget_type_grid,
    composite,
    fill_and_mask,
    grouped_overlap,
    overlap_at,
    pick_within_budget,
    within_budgets,
    rescale_columns,
)
from arearank.plans.crime import build_crime_trend, totals_by_year
from arearank.plans.housing import build_housing_trend, build_price_history, build_recent_prices
from arearank.plans.schools import build_school_trend
from arearank.settings import BACKTEST_KS, DEFAULT_WEIGHTS, TRIED_WEIGHTS, Weights
from arearank.sources.files import (
    materialize,
    new_run_dir,
    next_run_number,
    output_root,
    write_headed_csv,
)
from arearank.sources.tables import Tables

DETAIL_COLUMNS = [
    "name", "borough", "home_type", "precinct",
    "housing_momentum", "crime_momentum", "school_momentum",
    "housing_prior_change", "crime_prior_change", "school_prior_change", "housing_latest_change",
    "score", "score_prediction", "rank", "rank_predicted", "rank_testing",
    "min_price", "max_price", "mean_price", "sale_count",
]
PICK_COLUMNS = ["budget", "home_type", "place", "name", "rank", "price", "score"]


@dataclass
class Signals:
    """The stage outputs the model reads."""

    recent: DataFrame
    housing: DataFrame
    crime: DataFrame
    school: DataFrame


def build_signals(t: Tables) -> Signals:
    """Recent prices and the three trends. The recent summary feeds both the housing
    history and the price attachment, so it is materialised once; each trend is read
    once, by the joined signal table that the model materialises."""
    recent = materialize(build_recent_prices(t))
    housing = build_housing_trend(t, recent)
    crime = build_crime_trend(t.offense_lines, t.area_lookup)
    school = build_school_trend(t)
    return Signals(recent, housing, crime, school)


def joined_signals(s: Signals, borough_aware: bool = False) -> DataFrame:
    """One row per housing trend row with its area's crime and school figures."""
    h = s.housing.select(
        "name", "borough", "home_type",
        F.col("momentum").alias("housing_momentum"),
        F.col("prior_change").alias("housing_prior_change"),
        F.col("latest_change").alias("housing_latest_change"),
    )
    c = s.crime.select(
        "name", "borough", "precinct",
        F.col("momentum").alias("crime_momentum"),
        F.col("prior_change").alias("crime_prior_change"),
    )
    sc = s.school.select(
        "name",
        F.col("momentum").alias("school_momentum"),
        F.col("prior_change").alias("school_prior_change"),
    )
    crime_keys = ["name", "borough"] if borough_aware else ["name"]
    if not borough_aware:
        c = c.drop("borough")
    return h.join(c, crime_keys, "inner").join(sc, "name", "inner")


def score_and_rank(joined: DataFrame, w: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    scored = joined.withColumns(
        {
            "score": composite(F.col("housing_momentum"), F.col("crime_momentum"), F.col("school_momentum"), w),
            "score_prediction": composite(
                F.col("housing_prior_change"), F.col("crime_prior_change"), F.col("school_prior_change"), w
            ),
        }
    )
    return rescale_columns(
        scored,
        {"rank": "score", "rank_predicted": "score_prediction", "rank_testing": "housing_latest_change"},
    )


def build_rank_areas(s: Signals, w: Weights = DEFAULT_WEIGHTS, borough_aware: bool = False) -> DataFrame:
    """Model detail: scores, 0..99 ranks, recent prices, unpriced rows masked."""
    ranked = score_and_rank(materialize(joined_signals(s, borough_aware)), w)
    price_keys = ["name", "borough", "home_type"] if borough_aware else ["name", "home_type"]
    prices = s.recent.select(*price_keys, "min_price", "max_price", "mean_price", "sale_count")
    return fill_and_mask(ranked.join(prices, price_keys, "left")).select(*DETAIL_COLUMNS)


def model_rows(detail: DataFrame) -> DataFrame:
    return detail.select("name", "home_type", F.col("mean_price").alias("price"), "rank", "score")


def write_model(spark: SparkSession, detail: DataFrame, w: Weights) -> str:
    """Write the model output as one headed file, in a folder named for the weights and
    a run number, with the model detail beside it; rows sorted by rank descending."""
    base = f"{output_root(spark)}/model_output"
    tag = f"h{w.housing}_c{w.crime}_s{w.school}"
    folder = f"{base}/run{next_run_number(spark, base)}_{tag}_{uuid.uuid4().hex[:8]}"
    write_headed_csv(model_rows(detail), f"{folder}/output", F.col("rank").desc())
    write_headed_csv(detail, f"{folder}/detail", F.col("rank").desc())
    return folder


# ----------------------------------------------------------------------------- jobs


def rank_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model detail per area and home type."""
    return build_rank_areas(build_signals(Tables(spark, data_dir)))


def rank_areas_borough_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model detail whose joins keep same-named areas of different boroughs apart."""
    return build_rank_areas(build_signals(Tables(spark, data_dir)), borough_aware=True)


OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("home_type", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("rank", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def model_output(spark: SparkSession, data_dir: str, w: Weights = DEFAULT_WEIGHTS) -> DataFrame:
    """Five-column model output, written with the model detail beside it."""
    detail = materialize(build_rank_areas(build_signals(Tables(spark, data_dir)), w))
    folder = write_model(spark, detail, w)
    return spark.read.schema(OUTPUT_SCHEMA).option("header", True).csv(f"{folder}/output")


def best_areas_in_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the raw tables: the five best-ranked areas per home type and budget, written
    as a table of picks."""
    detail = build_rank_areas(build_signals(Tables(spark, data_dir)))
    picks = pick_within_budget(model_rows(detail))
    folder = new_run_dir(spark, "best_areas_in_budget")
    picks.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def budget_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked, priced model rows and distinct names each budget admits per home type."""
    model = model_rows(build_rank_areas(build_signals(Tables(spark, data_dir))))
    grid = budget_type_grid(spark)
    rows = model.where(F.col("rank") != -1)
    eligible = within_budgets(rows)
    counts = eligible.groupBy("budget", "home_type").agg(
        F.count(F.lit(1)).alias("eligible_rows"), F.countDistinct("name").alias("eligible_names")
    )
    return grid.join(counts, ["budget", "home_type"], "left").select(
        "budget", "home_type",
        F.coalesce("eligible_rows", F.lit(0)).cast("bigint").alias("eligible_rows"),
        F.coalesce("eligible_names", F.lit(0)).cast("bigint").alias("eligible_names"),
    )


def price_only_top_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best areas per home type and budget ranked by housing momentum alone."""
    t = Tables(spark, data_dir)
    recent = materialize(build_recent_prices(t))
    housing = build_housing_trend(t, recent).select("name", "home_type", F.col("momentum").alias("score"))
    joined = materialize(
        housing.join(recent.select("name", "home_type", "mean_price"), ["name", "home_type"], "left")
    )
    ranked = rescale_columns(joined, {"rank": "score"})
    price = F.coalesce("mean_price", F.lit(-1.0))
    rank = F.when(price == -1, F.lit(-1.0)).otherwise(F.coalesce("rank", F.lit(-1.0)))
    model = ranked.select("name", "home_type", price.alias("price"), rank.alias("rank"), "score")
    return pick_within_budget(model)


def backtest_rows(detail: DataFrame) -> DataFrame:
    return detail.where(F.col("rank") != -1).select(
        "name", "borough", "rank_predicted", "rank_testing"
    ).distinct()


def top_k_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many areas of the predicted top 10 and top 20 are in the realised ones."""
    detail = materialize(build_rank_areas(build_signals(Tables(spark, data_dir))))
    return overlap_at(backtest_rows(detail), "rank_predicted", "rank_testing", BACKTEST_KS).select(
        F.col("k").cast("int"), F.col("overlap").cast("bigint")
    )


def weight_table(spark: SparkSession, triples=TRIED_WEIGHTS) -> DataFrame:
    """The tried weight triples with their position in the list."""
    return spark.createDataFrame(
        [(i, float(h), float(c), float(s)) for i, (h, c, s) in enumerate(triples)],
        "triple_no int, w_housing double, w_crime double, w_school double",
    )


def per_weight_triple(df: DataFrame, triples=TRIED_WEIGHTS) -> DataFrame:
    """Copy every row once per weight triple, adding triple_no and the three weights."""
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("triple_no"),
                F.lit(float(h)).alias("w_housing"),
                F.lit(float(c)).alias("w_crime"),
                F.lit(float(s)).alias("w_school"),
            )
            for i, (h, c, s) in enumerate(triples)
        ]
    )
    return df.select("*", F.explode(entries).alias("_w")).select("*", "_w.*").drop("_w")


def build_weight_sweep(spark: SparkSession, s: Signals, triples=TRIED_WEIGHTS) -> DataFrame:
    """top_k_overlap for every weight triple at once: the signal rows are copied per
    triple (a small parameter table), ranks are rescaled per triple with grouped
    bounds, and the overlaps come from grouped top-k windows."""
    weights = weight_table(spark, triples)
    joined = materialize(joined_signals(s))
    per = per_weight_triple(joined, triples)
    w = (F.col("w_housing"), F.col("w_crime"), F.col("w_school"))
    scored = per.withColumns(
        {
            "score": composite(F.col("housing_momentum"), F.col("crime_momentum"), F.col("school_momentum"), w),
            "score_prediction": composite(
                F.col("housing_prior_change"), F.col("crime_prior_change"), F.col("school_prior_change"), w
            ),
        }
    )
    bounds = scored.groupBy("triple_no").agg(
        F.min("score").alias("s_lo"), F.max("score").alias("s_hi"),
        F.min("score_prediction").alias("p_lo"), F.max("score_prediction").alias("p_hi"),
        F.min("housing_latest_change").alias("t_lo"), F.max("housing_latest_change").alias("t_hi"),
    )

    def scale(x: str, lo: str, hi: str):
        return F.try_divide(F.lit(99.0) * (F.col(x) - F.col(lo)), F.when(F.col(hi) != F.col(lo), F.col(hi) - F.col(lo))) + F.lit(0.0)

    ranked = scored.join(bounds, "triple_no").withColumns(
        {
            "rank": scale("score", "s_lo", "s_hi"),
            "rank_predicted": scale("score_prediction", "p_lo", "p_hi"),
            "rank_testing": scale("housing_latest_change", "t_lo", "t_hi"),
        }
    )
    prices = s.recent.select("name", "home_type", "min_price", "max_price", "mean_price", "sale_count")
    detail = fill_and_mask(ranked.join(prices, ["name", "home_type"], "left"))
    rows = detail.where(F.col("rank") != -1).select(
        "triple_no", "name", "borough", "rank_predicted", "rank_testing"
    ).distinct()
    overlaps = grouped_overlap(rows, weights.select("triple_no"), "rank_predicted", "rank_testing", BACKTEST_KS)
    return overlaps.join(weights, "triple_no").select(
        "triple_no", "w_housing", "w_crime", "w_school", "k", "overlap"
    )


def weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest overlap for every tried weight triple."""
    sweep = build_weight_sweep(spark, build_signals(Tables(spark, data_dir)))
    return sweep.drop("triple_no")


def best_weight_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tried triple whose predicted ranking best matches the realised one."""
    sweep = build_weight_sweep(spark, build_signals(Tables(spark, data_dir)))
    wide = sweep.groupBy("triple_no", "w_housing", "w_crime", "w_school").agg(
        F.max(F.when(F.col("k") == 10, F.col("overlap"))).alias("overlap_10"),
        F.max(F.when(F.col("k") == 20, F.col("overlap"))).alias("overlap_20"),
    )
    best = wide.orderBy(F.col("overlap_10").desc(), F.col("overlap_20").desc(), F.col("triple_no").asc()).limit(1)
    return best.select("w_housing", "w_crime", "w_school", "overlap_10", "overlap_20")


def fit_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares weights of the three prior changes for the latest housing change.

    One distributed aggregate produces the 3x3 normal equations; Cramer's rule solves
    them in column arithmetic, so nothing but nine sums ever reaches a single row."""
    detail = build_rank_areas(build_signals(Tables(spark, data_dir)))
    cols = ["housing_prior_change", "crime_prior_change", "school_prior_change", "housing_latest_change"]
    rows = detail.select("name", "borough", *cols).distinct().dropna(subset=cols)
    h, c, s, y = (F.col(x) for x in cols)
    sums = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(h * h).alias("hh"), F.sum(h * c).alias("hc"), F.sum(h * s).alias("hs"),
        F.sum(c * c).alias("cc"), F.sum(c * s).alias("cs"), F.sum(s * s).alias("ss"),
        F.sum(h * y).alias("hy"), F.sum(c * y).alias("cy"), F.sum(s * y).alias("sy"),
    )
    a = {k: F.col(k) for k in ("hh", "hc", "hs", "cc", "cs", "ss", "hy", "cy", "sy")}

    def det3(r1, r2, r3):
        return (
            r1[0] * (r2[1] * r3[2] - r2[2] * r3[1])
            - r1[1] * (r2[0] * r3[2] - r2[2] * r3[0])
            + r1[2] * (r2[0] * r3[1] - r2[1] * r3[0])
        )

    m1 = (a["hh"], a["hc"], a["hs"])
    m2 = (a["hc"], a["cc"], a["cs"])
    m3 = (a["hs"], a["cs"], a["ss"])
    rhs = (a["hy"], a["cy"], a["sy"])
    det = det3(m1, m2, m3)
    det_h = det3((rhs[0], m1[1], m1[2]), (rhs[1], m2[1], m2[2]), (rhs[2], m3[1], m3[2]))
    det_c = det3((m1[0], rhs[0], m1[2]), (m2[0], rhs[1], m2[2]), (m3[0], rhs[2], m3[2]))
    det_s = det3((m1[0], m1[1], rhs[0]), (m2[0], m2[1], rhs[1]), (m3[0], m3[1], rhs[2]))
    # Relative to Hadamard's bound, a vanishing determinant means dependent inputs.
    solvable = (F.col("n") >= 3) & (F.abs(det) > F.lit(1e-12) * a["hh"] * a["cc"] * a["ss"]) & (det != 0)
    return sums.select(
        F.when(solvable, det_h / det).alias("w_housing"),
        F.when(solvable, -(det_c / det)).alias("w_crime"),
        F.when(solvable, det_s / det).alias("w_school"),
        F.col("n").cast("bigint").alias("rows_used"),
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str, first_end: int = 2007, last_end: int = 2017) -> DataFrame:
    """The price backtest for every three-year window of the price history."""
    history = build_price_history(Tables(spark, data_dir)).select("name", "borough", "year", "level")
    # At most one level per year and area: the map holds thirteen entries at most.
    series = history.groupBy("name", "borough").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "level"))).alias("levels")
    )
    ends = F.explode(F.sequence(F.lit(first_end), F.lit(last_end))).alias("end_year")

    def lv(back: int):
        return F.try_element_at("levels", F.col("end_year") - back)

    windows = series.select("name", "borough", "levels", ends).select(
        "name", "borough", "end_year",
        lv(2).alias("l0"), lv(1).alias("l1"), lv(0).alias("l2"),
    )
    usable = windows.where(
        F.col("l0").isNotNull() & F.col("l1").isNotNull() & F.col("l2").isNotNull()
        & (F.col("l0") != 0) & (F.col("l1") != 0) & (F.col("l2") != 0)
    ).select(
        "name", "borough", "end_year",
        period_change("l0", "l1").alias("predicted"),
        period_change("l1", "l2").alias("realised"),
    )
    usable = materialize(usable)
    years = spark.range(first_end, last_end + 1).select(F.col("id").cast("int").alias("end_year"))
    overlaps = grouped_overlap(usable, years, "predicted", "realised", BACKTEST_KS)
    areas = usable.groupBy("end_year").agg(F.count(F.lit(1)).alias("areas"))
    return overlaps.join(areas, "end_year", "left").select(
        F.col("end_year").cast("int"), "k",
        F.coalesce("areas", F.lit(0)).cast("bigint").alias("areas"), "overlap",
    )


def area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every known area: which signals and prices exist, and whether it is ranked."""
    t = Tables(spark, data_dir)
    s = build_signals(t)
    names = t.area_lookup.select("name").distinct()

    def flag(df: DataFrame, col: str) -> DataFrame:
        return df.select("name").distinct().withColumn(col, F.lit(True))

    types = s.recent.groupBy("name").agg(F.countDistinct("home_type").cast("int").alias("priced_types"))
    out = (
        names.join(flag(s.housing, "has_housing"), "name", "left")
        .join(flag(s.crime, "has_crime"), "name", "left")
        .join(flag(s.school, "has_school"), "name", "left")
        .join(types, "name", "left")
    )
    has = {c: F.coalesce(c, F.lit(False)) for c in ("has_housing", "has_crime", "has_school")}
    return out.select(
        "name",
        *[v.alias(k) for k, v in has.items()],
        F.coalesce("priced_types", F.lit(0)).alias("priced_types"),
        (has["has_housing"] & has["has_crime"] & has["has_school"]).alias("in_model"),
    )


def without_latest_month(sales: DataFrame) -> DataFrame:
    """``sales`` but for the lines received in the latest calendar month (UTC) that has any.
    Lines without a time of receipt stay."""
    latest = sales.agg(F.max(F.unix_seconds("received_at"))).first()[0]
    if latest is None:
        return sales
    month = datetime.fromtimestamp(latest, timezone.utc).replace(day=1, hour=0, minute=0, second=0)
    start = F.timestamp_seconds(F.lit(int(month.timestamp())))
    return sales.where(F.col("received_at").isNull() | (F.col("received_at") < start))


def compare_picks(before: DataFrame, now: DataFrame) -> DataFrame:
    """One row per budget, home type and name picked in either table, with its best place in
    both and how that changed."""
    missing = F.lit(None).cast("int")
    keys = ["budget", "home_type", "name"]
    both = before.select(*keys, F.col("place").alias("place_before"), missing.alias("place_now")).unionByName(
        now.select(*keys, missing.alias("place_before"), F.col("place").alias("place_now"))
    )
    places = both.groupBy(*keys).agg(F.min("place_before").alias("place_before"), F.min("place_now").alias("place_now"))
    old, new = F.col("place_before"), F.col("place_now")
    change = (
        F.when(old.isNull(), "entered").when(new.isNull(), "left").when(new < old, "up").when(new > old, "down")
    )
    return places.withColumn("change", change.otherwise("same"))


def monthly_pick_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the latest month of delivered sales changed in the areas picked per budget."""
    t = Tables(spark, data_dir)
    now = build_signals(t)
    now = replace(now, crime=materialize(now.crime), school=materialize(now.school))
    earlier = Tables(spark, data_dir, property_sales=without_latest_month(t.property_sales))
    recent = materialize(build_recent_prices(earlier))
    before = replace(now, recent=recent, housing=build_housing_trend(earlier, recent))
    return compare_picks(*(pick_within_budget(model_rows(build_rank_areas(s))) for s in (before, now)))


def forecast_levels(levels: DataFrame, totals: DataFrame, first: int = 2007, last: int = 2017) -> DataFrame:
    """Next year's price level from how changes of price and crime were followed by changes
    of price.

    ``levels`` has a map from year to price level per name and borough, ``totals`` one from
    year to crime total per name. The change of price is fitted by least squares to those of
    price and crime a year earlier, over all areas and the years ``first`` to ``last``. The
    forecast is null where a change is missing or the fit has no single answer."""

    def change(of: str, year: Column | int) -> Column:
        year = F.lit(year) if isinstance(year, int) else year
        return period_change(F.try_element_at(of, year - 1), F.try_element_at(of, year))

    areas = levels.join(totals, "name", "left")
    years = areas.select("levels", "totals", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year"))
    rows = years.select(
        change("levels", F.col("year")).alias("y"),
        change("levels", F.col("year") - 1).alias("p"),
        change("totals", F.col("year") - 1).alias("c"),
    ).dropna()
    m = rows.agg(
        F.avg("y").alias("y"), F.avg("p").alias("p"), F.avg("c").alias("c"),
        F.var_pop("p").alias("pp"), F.var_pop("c").alias("cc"), F.covar_pop("p", "c").alias("pc"),
        F.covar_pop("p", "y").alias("py"), F.covar_pop("c", "y").alias("cy"),
    ).first()
    price, crime = F.col("price_change"), F.col("crime_change")
    forecast = F.lit(None).cast("double")
    if m.pp and m.cc and (det := m.pp * m.cc - m.pc**2) > 1e-12 * m.pp * m.cc:
        by_price = (m.py * m.cc - m.cy * m.pc) / det
        by_crime = (m.cy * m.pp - m.py * m.pc) / det
        forecast = F.lit(m.y - by_price * m.p - by_crime * m.c) + by_price * price + by_crime * crime
    level = F.try_element_at("levels", F.lit(last))
    return (
        areas.where(level.isNotNull())
        .select(
            "name", "borough", level.alias(f"level_{last}"),
            change("levels", last).alias("price_change"), change("totals", last).alias("crime_change"),
        )
        .withColumn("forecast_change", forecast)
        .withColumn(
            "forecast_level", F.when(F.col("forecast_change") < 1, F.col(f"level_{last}") / (1 - F.col("forecast_change")))
        )
    )


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's family-home price level of 2018, forecast from the changes before it."""
    t = Tables(spark, data_dir)
    history = build_price_history(t).groupBy("name", "borough")
    # At most one level per year and area: the map holds thirteen entries at most.
    levels = materialize(history.agg(F.map_from_entries(F.collect_list(F.struct("year", "level"))).alias("levels")))
    precincts = t.area_lookup.groupBy("name").agg(F.min("precinct").alias("precinct"))
    totals = precincts.join(totals_by_year(t.offense_lines), "precinct").select("name", "totals")
    return forecast_levels(levels, materialize(totals))
