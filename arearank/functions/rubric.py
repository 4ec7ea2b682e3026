"""School rubric: encode ratings, rates and tenure into small integer terms.

Each rule is SQL expression text over a column name, so a twenty-term score is one parsed
expression rather than hundreds of separately built Column objects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arearank.functions.text import NUMBER
from arearank.settings import REVIEW_RATINGS, TARGET_RATINGS


def _quote(name: str) -> str:
    return f"`{name}`" if name.isidentifier() else name


def _case(column: str, pairs) -> str:
    whens = " ".join(f"WHEN '{label}' THEN {value}" for label, value in pairs)
    return f"CAST(CASE {_quote(column)} {whens} END AS INT)"


def target_rating_sql(column: str) -> str:
    """'Not Meeting Target' 1 ... 'Exceeding Target' 4; any other text (even padded) null."""
    return _case(column, TARGET_RATINGS)


def review_rating_sql(column: str) -> str:
    """'Under Developed' 1 ... 'Well Developed' 4; any other text null."""
    return _case(column, REVIEW_RATINGS)


def parse_number_sql(column: str) -> str:
    """Numeric text as a double; empty, 'N/A' and other unreadable text give null."""
    t = f"trim(BOTH ' \\t\\n\\u000b\\u000c\\r' FROM {_quote(column)})"
    return f"try_cast(CASE WHEN {t} RLIKE '^{NUMBER}$' THEN {t} END AS DOUBLE)"


def percent_band_sql(expr: str) -> str:
    """ceil(x * 100 / 25) of a fraction, unclamped: 0 -> 0, 0.25 -> 1, 1.1 -> 5."""
    return f"try_cast(ceil(({expr}) * 100 / 25) AS INT)"


def tenure_band_sql(expr: str) -> str:
    """Under 5 years 1, under 10 2, under 15 3, otherwise 4; null stays null."""
    return (
        f"CAST(CASE WHEN ({expr}) < 5 THEN 1 WHEN ({expr}) < 10 THEN 2 "
        f"WHEN ({expr}) < 15 THEN 3 WHEN ({expr}) IS NOT NULL THEN 4 END AS INT)"
    )


def row_mean_sql(columns: list[str]) -> str:
    """Mean of the non-null columns of a row; null when every one is null."""
    total = " + ".join(f"coalesce(CAST({_quote(c)} AS DOUBLE), 0D)" for c in columns)
    count = " + ".join(f"CASE WHEN {_quote(c)} IS NULL THEN 0 ELSE 1 END" for c in columns)
    return f"CASE WHEN ({count}) > 0 THEN ({total}) / ({count}) END"


def parse_number(column: str) -> Column:
    return F.expr(parse_number_sql(column))
