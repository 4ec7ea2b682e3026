"""Crime: offense report intake, severity-weighted precinct totals and the crime trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arearank.functions.ratios import momentum, period_change, trend_columns
from arearank.functions.text import base_name, lookup_value, strip_space
from arearank.operators.reports import forward_fill, is_integer_text, unpivot_years
from arearank.settings import OFFENSE_FILE_SUFFIX, OFFENSE_YEARS, SEVERITY_WEIGHTS, TREND_YEARS
from arearank.sources.files import new_run_dir
from arearank.sources.tables import Tables

FILE_WEIGHTS = tuple((f"{sev}{OFFENSE_FILE_SUFFIX}", w) for sev, w in SEVERITY_WEIGHTS)


def filled_lines(offenses: DataFrame) -> DataFrame:
    """Report lines with the precinct carried down each group and trimmed."""
    filled = forward_fill(offenses, "pct", "source_file", "line_no")
    return filled.withColumn("pct", strip_space("pct"))


def count_value(c: str):
    """A yearly count as an integer; blank, null or unreadable text gives null."""
    t = strip_space(c)
    return F.when(t != "", t).try_cast("int")


def build_offense_intake(offenses: DataFrame) -> DataFrame:
    lines = filled_lines(offenses).where(
        (is_integer_text(F.col("pct")) | (F.col("pct") == "DOC"))
        & F.col("crime").isNotNull()
        & (F.col("crime") != "CRIME")
    )
    typed = lines.select(
        "source_file",
        "line_no",
        F.regexp_extract(base_name("source_file"), r"^(.*)-offenses-by-precinct", 1).alias("severity"),
        "pct",
        "crime",
        F.col("crime").contains("TOTAL").alias("is_total"),
        *[count_value(f"y{y}").alias(f"y{y}") for y in OFFENSE_YEARS],
    )
    return unpivot_years(typed, "y", OFFENSE_YEARS, "offense_count")


def build_precinct_totals(offenses: DataFrame) -> DataFrame:
    intake = build_offense_intake(offenses).where(F.col("is_total") & is_integer_text(F.col("pct")))
    weight = lookup_value("severity", SEVERITY_WEIGHTS)
    count = F.coalesce(F.col("offense_count"), F.lit(-1))
    return intake.groupBy(F.col("pct").try_cast("int").alias("precinct"), "year").agg(
        F.sum(count * weight).alias("weighted_total"),
        F.count(F.lit(1)).alias("total_lines"),
    )


def totals_by_year(offenses: DataFrame) -> DataFrame:
    """Per precinct, a map from year to the severity-weighted total. Weights have one
    decimal, so totals are rounded to it."""
    total = F.struct("year", F.round("weighted_total", 1).alias("total"))
    return build_precinct_totals(offenses).groupBy("precinct").agg(F.map_from_entries(F.collect_list(total)).alias("totals"))


def total_count_value(c: str):
    """A yearly count of a TOTAL line as a double: blank or null counts as -1, other
    unreadable text as null."""
    t = strip_space(c)
    return F.when(F.col(c).isNull() | (t == ""), F.lit(-1.0)).otherwise(t.try_cast("double"))


def build_crime_trend(offenses: DataFrame, lookup: DataFrame, years=TREND_YEARS) -> DataFrame:
    """Severity-weighted precinct totals for three years with momentum and prior change,
    spread to every area of the precinct."""
    y1, y2, y3 = years
    totals = filled_lines(offenses).where(
        F.col("crime").contains("TOTAL") & is_integer_text(F.col("pct"))
    )
    weight = lookup_value(base_name("source_file"), FILE_WEIGHTS)
    per_precinct = totals.groupBy(F.col("pct").try_cast("int").alias("precinct")).agg(
        *[F.sum(total_count_value(f"y{y}") * weight).alias(f"c{y}") for y in years]
    )
    trend = per_precinct.withColumns(
        {
            "avg": (F.col(f"c{y1}") + F.col(f"c{y2}")) / 2,
            "diff": F.col(f"c{y3}") - (F.col(f"c{y1}") + F.col(f"c{y2}")) / 2,
            "momentum": momentum(f"c{y1}", f"c{y2}", f"c{y3}"),
            "prior_change": period_change(f"c{y1}", f"c{y2}"),
        }
    )
    areas = lookup.select("name", "borough", "precinct")
    return areas.join(trend, "precinct", "inner").select(
        "name", "borough", "precinct", f"c{y1}", f"c{y2}", f"c{y3}",
        "avg", "diff", "momentum", "prior_change",
    )


# ----------------------------------------------------------------------------- jobs


def offense_report_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense report lines as typed long rows, one per line and year."""
    return build_offense_intake(Tables(spark, data_dir).offense_lines)


def precinct_severity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity-weighted yearly offense totals per precinct, 2000 to 2017."""
    return build_precinct_totals(Tables(spark, data_dir).offense_lines)


def crime_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime trend per area, written sorted by momentum ascending."""
    t = Tables(spark, data_dir)
    trend = build_crime_trend(t.offense_lines, t.area_lookup)
    folder = new_run_dir(spark, "crime_trend")
    trend.orderBy(F.col("momentum").asc_nulls_first(), "name").write.mode("errorifexists").option(
        "header", True
    ).csv(folder)
    return spark.read.schema(trend.schema).option("header", True).csv(folder)


def offense_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, precinct group and year: do the TOTAL lines add up to the detail lines? A group
    has several where the report omits the precinct at the start of the next one."""
    intake = build_offense_intake(Tables(spark, data_dir).offense_lines)
    checked = intake.groupBy("source_file", "pct", "year").agg(
        F.max("is_total").alias("_has_total"),
        F.sum(F.when(F.col("is_total"), F.col("offense_count"))).cast("bigint").alias("total_count"),
        F.sum(F.when(~F.col("is_total"), F.col("offense_count"))).cast("bigint").alias("detail_sum"),
    )
    same = (F.col("total_count").isNull() & F.col("detail_sum").isNull()) | (
        F.col("total_count") == F.col("detail_sum")
    )
    return checked.where("_has_total").select(
        "source_file", "pct", "year", "total_count", "detail_sum",
        F.coalesce(same, F.lit(False)).alias("matches"),
    )


def precinct_trend_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crime trend of every precinct for every window of three years, to compare the
    change that each year predicts with the one that followed."""
    ends = F.explode(F.sequence(F.lit(OFFENSE_YEARS[2]), F.lit(OFFENSE_YEARS[-1]))).alias("end_year")
    windows = totals_by_year(Tables(spark, data_dir).offense_lines).select("precinct", "totals", ends)
    names = ("c_first", "c_middle", "c_last")
    totals = [F.try_element_at("totals", F.col("end_year") - back).alias(c) for c, back in zip(names, (2, 1, 0))]
    return windows.select("precinct", "end_year", *totals).withColumns(trend_columns(*names, latest=True))
