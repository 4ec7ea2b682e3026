"""Domain constants and the parameters a caller may change.

Values here are data, not logic: category labels, weights and budget rules that the
ranking needs to reproduce published results.
"""

from __future__ import annotations

from dataclasses import dataclass

# The seven home types the ranking reports, in the order the map lists them.
HOME_TYPES = (
    "One_Family",
    "Two_Family",
    "Three_Family",
    "Coop_Walkup",
    "Coop_Elevator",
    "Condo_Walkup",
    "Condo_Elevator",
)

# Family home types, the only ones the yearly price history covers.
FAMILY_TYPES = ("One_Family", "Two_Family", "Three_Family")

# Building class labels of sale records and the home type each maps to; the first label
# contained in a class text decides its type.
SALE_CLASS_TYPES = (
    ("01 ONE FAMILY DWELLINGS", "One_Family"),
    ("02 TWO FAMILY DWELLINGS", "Two_Family"),
    ("03 THREE FAMILY DWELLINGS", "Three_Family"),
    ("09 COOPS - WALKUP APARTMENTS", "Coop_Walkup"),
    ("10 COOPS - ELEVATOR APARTMENTS", "Coop_Elevator"),
    ("12 CONDOS - WALKUP APARTMENTS", "Condo_Walkup"),
    ("13 CONDOS - ELEVATOR APARTMENTS", "Condo_Elevator"),
)

# Home type labels of the yearly summaries, with one or two spaces after the code.
ANNUAL_HOME_TYPES = (
    ("01 ONE FAMILY HOMES", "One_Family"),
    ("01  ONE FAMILY HOMES", "One_Family"),
    ("02 TWO FAMILY HOMES", "Two_Family"),
    ("02  TWO FAMILY HOMES", "Two_Family"),
    ("03 THREE FAMILY HOMES", "Three_Family"),
    ("03  THREE FAMILY HOMES", "Three_Family"),
)

# Borough codes of sale records and their names.
BOROUGH_CODES = (
    ("1", "Eastmere"),
    ("2", "Northvale"),
    ("3", "Southbank"),
    ("4", "Westholm"),
    ("5", "Isleport"),
)

# Sales at or below this price are nominal transfers, not market sales.
PRICE_FLOOR = 100000.0

# Offense report files and the severity weight of their counts.
SEVERITY_WEIGHTS = (
    ("seven-major-felony", 1.0),
    ("non-seven-major-felony", 0.9),
    ("misdemeanor", 0.8),
    ("violation", 0.7),
)
OFFENSE_FILE_SUFFIX = "-offenses-by-precinct-2000-2017.csv"
OFFENSE_YEARS = tuple(range(2000, 2018))

# School quality encodings.
TARGET_RATINGS = (
    ("Not Meeting Target", 1),
    ("Approaching Target", 2),
    ("Meeting Target", 3),
    ("Exceeding Target", 4),
)
REVIEW_RATINGS = (
    ("Under Developed", 1),
    ("Developing", 2),
    ("Proficient", 3),
    ("Well Developed", 4),
)
TARGET_COLUMNS = (
    "rigorous_instruction",
    "collaborative_teachers",
    "supportive_environment",
    "effective_leadership",
    "family_community_ties",
    "trust",
    "student_achievement",
)
REVIEW_COLUMNS = ("review_instruction", "review_assessment")
# Fractions scored in bands of 25 points; chronic absence is scored twice by design.
BANDED_COLUMNS = (
    "pct_english_learners",
    "pct_disabilities",
    "pct_self_contained",
    "economic_need_index",
    "pct_temp_housing",
    "pct_hra_eligible",
    "pct_teachers_3plus_years",
    "student_attendance",
    "pct_chronically_absent",
    "pct_chronically_absent",
)
RATE_COLUMNS = (
    "pct_english_learners",
    "pct_disabilities",
    "pct_self_contained",
    "economic_need_index",
    "pct_temp_housing",
    "pct_hra_eligible",
    "principal_years",
    "pct_teachers_3plus_years",
    "student_attendance",
    "pct_chronically_absent",
    "teacher_attendance",
)


@dataclass(frozen=True)
class Weights:
    """Signed weights of the composite score: housing and school add, crime subtracts."""

    housing: float = 0.35
    crime: float = 0.40
    school: float = 0.25


DEFAULT_WEIGHTS = Weights()

# Weight triples (housing, crime, school) tried when the weights were chosen, in the
# order they were tried; the triple (0.35, 0.4, 0.25) was listed twice and counts once.
TRIED_WEIGHTS = (
    (0.45, 0.3, 0.25),
    (0.05, 0.05, 0.9),
    (0.05, 0.9, 0.05),
    (0.1, 0.1, 0.8),
    (0.1, 0.2, 0.7),
    (0.1, 0.6, 0.3),
    (0.1, 0.7, 0.2),
    (0.1, 0.8, 0.1),
    (0.25, 0.45, 0.3),
    (0.2, 0.2, 0.6),
    (0.2, 0.3, 0.5),
    (0.2, 0.4, 0.4),
    (0.2, 0.5, 0.3),
    (0.2, 0.7, 0.1),
    (0.3333, 0.3333, 0.3333),
    (0.34, 0.33, 0.33),
    (0.35, 0.4, 0.25),
    (0.3, 0.45, 0.25),
    (0.3, 0.6, 0.1),
    (0.4, 0.2, 0.4),
    (0.4, 0.45, 0.15),
    (0.4, 0.5, 0.1),
    (0.8, 0.1, 0.1),
)

# Trend years: two earlier years and the latest one.
TREND_YEARS = (2015, 2016, 2017)
HISTORY_YEARS = tuple(range(2005, 2018))
RECENT_YEAR = 2017


def budget_values() -> list[float]:
    """Budgets the map offers: 200,000 to 1,000,000 by 100,000, then 1,500,000 to
    18,500,000 by 500,000 (44 values)."""
    low = [float(v) for v in range(200_000, 1_000_001, 100_000)]
    high = [float(v) for v in range(1_500_000, 18_500_001, 500_000)]
    return low + high


TOP_AREAS = 5
RANK_LOW, RANK_HIGH = 0.0, 99.0
BACKTEST_KS = (10, 20)
