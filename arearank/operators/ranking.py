"""Scoring, rescaling, masking, budget picks and ranking backtests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arearank.settings import HOME_TYPES, RANK_HIGH, RANK_LOW, TOP_AREAS, Weights, budget_values


def composite(housing: Column, crime: Column, school: Column, w: Weights | Sequence[Column]) -> Column:
    """w_housing * housing - w_crime * crime + w_school * school; nulls propagate."""
    if isinstance(w, Weights):
        wh, wc, ws = F.lit(w.housing), F.lit(w.crime), F.lit(w.school)
    else:
        wh, wc, ws = w
    return wh * housing - wc * crime + ws * school


def rescale_columns(
    df: DataFrame, sources: dict[str, str], lo: float = RANK_LOW, hi: float = RANK_HIGH
) -> DataFrame:
    """For each ``out: source`` pair add ``out = lo + (hi - lo) * (x - min) / (max - min)``
    with min and max over all rows of ``df`` (nulls ignored). Equal bounds give null.

    All bounds come from one aggregate, attached as a scalar subquery, so no join or
    driver round trip is needed; callers should materialise ``df`` first when it is
    expensive, because the subquery reads it once more."""
    aggs = []
    for out, src in sources.items():
        aggs += [F.min(src).alias(f"{out}_min"), F.max(src).alias(f"{out}_max")]
    bounds = df.agg(*aggs)
    packed = bounds.select(F.struct(*bounds.columns).alias("b")).scalar()
    with_bounds = df.withColumn("_bounds", packed)
    cols = {}
    for out, src in sources.items():
        low, high = F.col(f"_bounds.{out}_min"), F.col(f"_bounds.{out}_max")
        scaled = F.try_divide(F.lit(hi - lo) * (F.col(src) - low), F.when(high != low, high - low))
        cols[out] = scaled + F.lit(lo)
    return with_bounds.withColumns(cols).drop("_bounds")


def fill_and_mask(df: DataFrame) -> DataFrame:
    """Null prices and ranks become -1; rows without a price get -1 for every rank and
    the predicted score. The score and a null sale count stay."""
    filled = df.na.fill(-1.0, subset=["min_price", "max_price", "mean_price", "rank", "rank_predicted", "rank_testing"])
    unpriced = F.col("mean_price") == -1
    return filled.withColumns(
        {c: F.when(unpriced, F.lit(-1.0)).otherwise(F.col(c))
         for c in ("rank", "rank_predicted", "rank_testing", "score_prediction")}
    )


def within_budgets(rows: DataFrame, budgets: Sequence[float] | None = None) -> DataFrame:
    """Each row once for every budget above its ``price``, as ``budget``. The budgets are a
    short list in the plan, so nothing is joined."""
    values = F.array(*[F.lit(float(b)) for b in (budgets if budgets is not None else budget_values())])
    return rows.withColumn("budget", F.explode(F.filter(values, lambda b: b > F.col("price"))))


def budget_type_grid(spark: SparkSession, budgets: Sequence[float] | None = None) -> DataFrame:
    """Every (budget, home_type) pair."""
    values = list(budgets) if budgets is not None else budget_values()
    return spark.createDataFrame([(float(b), t) for b in values for t in HOME_TYPES], "budget double, home_type string")


def pick_within_budget(
    model: DataFrame, k: int = TOP_AREAS, budgets: Sequence[float] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Per budget and home type, rows priced strictly below the budget whose rank is
    among the k highest distinct ranks; ties all stay, and fewer may remain. Models that the
    columns ``by`` tell apart are picked from on their own.

    The per-group top-k is a dense_rank filter that Spark evaluates with a group limit."""
    rows = model.where((F.col("rank") != -1) & F.col("home_type").isin(*HOME_TYPES))
    eligible = within_budgets(rows, budgets)
    place = F.dense_rank().over(Window.partitionBy(*by, "budget", "home_type").orderBy(F.col("rank").desc()))
    return (
        eligible.withColumn("place", place)
        .where(F.col("place") <= k)
        .select(*by, "budget", "home_type", F.col("place").cast("int"), "name", "rank", "price", "score")
    )


def top_k_pairs(df: DataFrame, order: str, k: int, keys=("name", "borough")) -> DataFrame:
    """The k rows with the highest ``order``, ties by the keys ascending (all rows when
    fewer). A distributed top-k: each task keeps k rows before the merge."""
    return df.orderBy(F.col(order).desc(), *[F.col(c).asc() for c in keys]).limit(k).select(*keys)


def overlap_at(df: DataFrame, predicted: str, realised: str, ks: Sequence[int], keys=("name", "borough")) -> DataFrame:
    """One row per k: how many key pairs are in both the predicted and realised top k."""
    out = None
    for k in ks:
        both = top_k_pairs(df, predicted, k, keys).distinct().join(
            top_k_pairs(df, realised, k, keys).distinct(), list(keys), "inner"
        )
        row = both.agg(F.count(F.lit(1)).alias("overlap")).select(F.lit(k).alias("k"), "overlap")
        out = row if out is None else out.unionByName(row)
    return out


def grouped_overlap(
    df: DataFrame, groups: DataFrame, predicted: str, realised: str, ks: Sequence[int],
    keys=("name", "borough"),
) -> DataFrame:
    """``overlap_at`` for every group at once: per-group top-k by row_number windows
    (evaluated with a group limit), then one join of the two selections."""
    group = groups.columns
    kmax = max(ks)
    order_p = Window.partitionBy(*group).orderBy(F.col(predicted).desc(), *[F.col(c) for c in keys])
    order_r = Window.partitionBy(*group).orderBy(F.col(realised).desc(), *[F.col(c) for c in keys])
    p = df.withColumn("_pp", F.row_number().over(order_p)).where(F.col("_pp") <= kmax)
    r = df.withColumn("_rp", F.row_number().over(order_r)).where(F.col("_rp") <= kmax)
    ks_col = F.explode(F.array(*[F.lit(k) for k in ks])).alias("k")
    p = p.select(*group, *keys, "_pp", ks_col).where(F.col("_pp") <= F.col("k"))
    r = r.select(*group, *keys, "_rp", ks_col).where(F.col("_rp") <= F.col("k"))
    p = p.select(*group, "k", *keys).distinct()
    r = r.select(*group, "k", *keys).distinct()
    both = p.join(r, [*group, "k", *keys], "inner")
    counts = both.groupBy(*group, "k").agg(F.count(F.lit(1)).alias("overlap"))
    all_groups = groups.select(*group, ks_col)
    return all_groups.join(counts, [*group, "k"], "left").select(
        *group, F.col("k").cast("int"), F.coalesce("overlap", F.lit(0)).cast("bigint").alias("overlap")
    )
