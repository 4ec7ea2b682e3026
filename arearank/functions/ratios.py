"""Trend ratios over three consecutive yearly values y1, y2, y3."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arearank.functions.text import ColumnOrName, _col


def safe_divide(a: ColumnOrName, b: ColumnOrName) -> Column:
    """a / b, null when b is zero or either side is null."""
    return F.try_divide(_col(a), F.when(_col(b) != 0, _col(b)))


def two_year_mean(y1: ColumnOrName, y2: ColumnOrName) -> Column:
    return (_col(y1) + _col(y2)) / 2


def momentum(y1: ColumnOrName, y2: ColumnOrName, y3: ColumnOrName) -> Column:
    """(y3 - (y1 + y2) / 2) / y3: how far the latest year sits above the two before it,
    relative to the latest year."""
    return safe_divide(_col(y3) - two_year_mean(y1, y2), y3)


def period_change(before: ColumnOrName, after: ColumnOrName) -> Column:
    """(after - before) / after: change between two years relative to the later one."""
    return safe_divide(_col(after) - _col(before), after)


def trend_columns(y1: str, y2: str, y3: str, latest: bool = False) -> dict[str, Column]:
    """avg, diff, momentum and prior_change (and latest_change) of three year columns."""
    avg = two_year_mean(y1, y2)
    cols = {
        "avg": avg,
        "diff": F.col(y3) - avg,
        "momentum": momentum(y1, y2, y3),
        "prior_change": period_change(y1, y2),
    }
    if latest:
        cols["latest_change"] = period_change(y2, y3)
    return cols
