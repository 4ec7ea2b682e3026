"""Points, coordinates and precinct mentions in free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arearank.functions.text import NUMBER, ColumnOrName, _col

_POINT = rf"^\s*POINT\s*\(\s*({NUMBER})\s+({NUMBER})\s*\)\s*$"


def point_longitude(c: ColumnOrName) -> Column:
    """First number inside 'POINT (lon lat)', signed; other text gives null."""
    return F.when(_col(c).rlike(_POINT), F.regexp_extract(_col(c), _POINT, 1)).try_cast("double")


def point_latitude(c: ColumnOrName) -> Column:
    """Second number inside 'POINT (lon lat)', signed; other text gives null."""
    return F.when(_col(c).rlike(_POINT), F.regexp_extract(_col(c), _POINT, 2)).try_cast("double")


def coordinate_pair(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """The text '[lon,lat]' of two doubles."""
    return F.to_json(F.array(_col(lon).cast("double"), _col(lat).cast("double")))


def mentions_precinct(line: ColumnOrName) -> Column:
    """Whether lower-cased text contains 'pct.' or 'precinct'."""
    low = F.lower(_col(line))
    return low.contains("pct.") | low.contains("precinct")


def precinct_number(line: ColumnOrName, window: int = 10) -> Column:
    """Digits among the ``window`` characters just before the first 'pct.' (else the first
    'precinct') of lower-cased text, joined and read as an integer; none gives null."""
    low = F.lower(_col(line))
    at_pct = F.instr(low, "pct.")
    pos = F.when(at_pct > 0, at_pct).otherwise(F.instr(low, "precinct"))
    start = F.greatest(pos - window, F.lit(1))
    before = F.when(pos > 0, F.substring(low, start, pos - start))
    digits = F.regexp_replace(before, r"[^0-9]", "")
    return F.when(digits != "", digits).try_cast("int")


def squared_distance(lon: Column, lat: Column, lon2: Column, lat2: Column) -> Column:
    """Planar squared distance in degrees."""
    dx = lon - lon2
    dy = lat - lat2
    return dx * dx + dy * dy
