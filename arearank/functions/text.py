"""Text cleaning: money, names, dates and file paths."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from arearank.settings import BOROUGH_CODES

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space characters trimmed from text fields: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"

#: A plain decimal number. Casts alone would also take 'NaN', 'Infinity' or '12f'.
NUMBER = r"[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"


def strip_space(c: ColumnOrName) -> Column:
    """Trim leading and trailing white space of every kind (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c: ColumnOrName) -> Column:
    """Trimmed text, or null when nothing is left."""
    t = strip_space(c)
    return F.when(t != "", t)


def parse_money(c: ColumnOrName) -> Column:
    """Money text as a double: '$', ',', '|' and '-' are removed, surrounding white space is
    trimmed, and empty or unreadable text gives null. A minus sign is lost by design."""
    cleaned = strip_space(F.translate(_col(c), "$,|-", ""))
    return F.when(cleaned.rlike(f"^{NUMBER}$"), cleaned).try_cast("double")


def parse_count(c: ColumnOrName) -> Column:
    """An integer count whose text may hold white space anywhere (tabs too)."""
    cleaned = F.regexp_replace(_col(c), r"\s+", "")
    return F.when(cleaned != "", cleaned).try_cast("int")


def title_name(c: ColumnOrName) -> Column:
    """Trim, lower-case, then capitalise the first letter of each word between white space.

    A letter after a hyphen stays lower case ('BIRCH-WEST' -> 'Birch-west'); alias keys
    are written in this form."""
    low = F.lower(strip_space(c))
    parts = F.regexp_extract_all(low, F.lit(r"\s+|\S+"), F.lit(0))
    return F.when(low.rlike(r"[\t-\r]"), F.array_join(F.transform(parts, F.initcap), "")).otherwise(F.initcap(low))


def year_from_date(c: ColumnOrName) -> Column:
    """The third '/'-separated token of a date as an integer, else null."""
    return F.get(F.split(_col(c), "/"), 2).try_cast("int")


def base_name(c: ColumnOrName) -> Column:
    """File name after the last '/'."""
    return F.regexp_extract(_col(c), r"([^/]*)$", 1)


def year_from_file(c: ColumnOrName) -> Column:
    """The four digits opening the file name, as an integer."""
    digits = F.regexp_extract(base_name(c), r"^(\d{4})", 1)
    return F.when(digits != "", digits.cast("int"))


def borough_from_path(c: ColumnOrName) -> Column:
    """Folder name before '_sales_prices', capitalised: 'eastmere_sales_prices/..' -> 'Eastmere'."""
    folder = F.regexp_extract(_col(c), r"(?:^|/)([^/]+)_sales_prices/", 1)
    return F.when(folder != "", F.initcap(F.lower(folder)))


def nth_four_digit_number(c: ColumnOrName, n: int) -> Column:
    """The n-th (1-based) run of exactly four digits in the text, as an integer."""
    found = F.regexp_extract_all(_col(c), F.lit(r"(?<!\d)(\d{4})(?!\d)"), 1)
    return F.try_element_at(found, F.lit(n)).cast("int")


def lookup_value(c: ColumnOrName, pairs: Iterable[tuple[str, object]]) -> Column:
    """Exact lookup of text in a literal mapping; unknown or null text gives null."""
    flat: list[Column] = []
    for key, value in pairs:
        flat += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*flat), _col(c))


def borough_name(code: ColumnOrName) -> Column:
    """Borough name of a sale record's code '1' to '5'."""
    return lookup_value(strip_space(code), BOROUGH_CODES)


def first_contained(c: ColumnOrName, pairs: Iterable[tuple[str, str]]) -> Column:
    """Value of the first (label, value) pair whose label the text contains, case-sensitively."""
    result = None
    for label, value in pairs:
        cond = _col(c).contains(label)
        result = F.when(cond, value) if result is None else result.when(cond, value)
    return result
