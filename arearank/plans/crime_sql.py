"""DuckDB SQL stating what the crime jobs return, over the raw tables as views."""

_YEARS = list(range(2000, 2018))

_FILLED = """
filled AS (
  SELECT * REPLACE (regexp_replace(
      last_value(CASE WHEN regexp_replace(pct, '^\\s+|\\s+$', '', 'g') <> '' THEN pct END IGNORE NULLS)
        OVER (PARTITION BY source_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      '^\\s+|\\s+$', '', 'g') AS pct)
  FROM offense_lines
)"""


def _count(y: int) -> str:
    t = f"regexp_replace(y{y}, '^\\s+|\\s+$', '', 'g')"
    return f"TRY_CAST(NULLIF({t}, '') AS INTEGER)"


_INTAKE = f"""
{_FILLED},
kept AS (
  SELECT * FROM filled
  WHERE (regexp_matches(pct, '^[0-9]+$') OR pct = 'DOC') AND crime IS NOT NULL AND crime <> 'CRIME'
),
intake AS (
  {" UNION ALL ".join(
      f"SELECT source_file, line_no, regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(.*)-offenses-by-precinct', 1) AS severity, pct, crime, contains(crime, 'TOTAL') AS is_total, {y} AS year, {_count(y)} AS offense_count FROM kept"
      for y in _YEARS)}
)"""

OFFENSE_REPORT_INTAKE_SQL = f"WITH {_INTAKE} SELECT * FROM intake"

PRECINCT_SEVERITY_TOTALS_SQL = f"""WITH {_INTAKE}
SELECT TRY_CAST(pct AS INTEGER) AS precinct, year,
  sum(coalesce(offense_count, -1) * CASE severity WHEN 'seven-major-felony' THEN 1.0
    WHEN 'non-seven-major-felony' THEN 0.9 WHEN 'misdemeanor' THEN 0.8 WHEN 'violation' THEN 0.7 END
  )::DOUBLE AS weighted_total,
  count(*) AS total_lines
FROM intake WHERE is_total AND regexp_matches(pct, '^[0-9]+$') GROUP BY ALL"""


def _tc(y: int) -> str:
    t = f"regexp_replace(y{y}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN y{y} IS NULL OR {t} = '' THEN -1.0 ELSE TRY_CAST({t} AS DOUBLE) END)"


CRIME_TREND_CTE = f"""{_FILLED},
totals AS (
  SELECT TRY_CAST(pct AS INTEGER) AS precinct,
    sum({_tc(2015)} * w) AS c2015, sum({_tc(2016)} * w) AS c2016, sum({_tc(2017)} * w) AS c2017
  FROM (SELECT *, CASE regexp_extract(source_file, '([^/]*)$', 1)
      WHEN 'seven-major-felony-offenses-by-precinct-2000-2017.csv' THEN 1.0
      WHEN 'non-seven-major-felony-offenses-by-precinct-2000-2017.csv' THEN 0.9
      WHEN 'misdemeanor-offenses-by-precinct-2000-2017.csv' THEN 0.8
      WHEN 'violation-offenses-by-precinct-2000-2017.csv' THEN 0.7 END AS w
    FROM filled WHERE contains(crime, 'TOTAL') AND regexp_matches(pct, '^[0-9]+$'))
  GROUP BY ALL
),
crime_trend AS (
  SELECT l.name, l.borough, l.precinct, c2015, c2016, c2017,
    (c2015 + c2016) / 2 AS avg, c2017 - (c2015 + c2016) / 2 AS diff,
    (c2017 - (c2015 + c2016) / 2) / NULLIF(c2017, 0) AS momentum,
    (c2016 - c2015) / NULLIF(c2016, 0) AS prior_change
  FROM area_lookup l JOIN totals t ON t.precinct = l.precinct
)"""

CRIME_TREND_SQL = f"WITH {CRIME_TREND_CTE} SELECT * FROM crime_trend"

OFFENSE_TOTAL_CHECK_SQL = f"""WITH {_INTAKE},
g AS (
  SELECT source_file, pct, year, bool_or(is_total) AS has_total,
    CAST(sum(offense_count) FILTER (WHERE is_total) AS BIGINT) AS total_count,
    CAST(sum(offense_count) FILTER (WHERE NOT is_total) AS BIGINT) AS detail_sum
  FROM intake GROUP BY ALL
)
SELECT source_file, pct, year, total_count, detail_sum,
  coalesce((total_count IS NULL AND detail_sum IS NULL) OR total_count = detail_sum, false) AS matches
FROM g WHERE has_total"""

PRECINCT_TREND_LONG_SQL = f"""WITH totals AS ({PRECINCT_SEVERITY_TOTALS_SQL}),
windows AS (
  SELECT c.precinct, c.year AS end_year, round(a.weighted_total, 1) AS c_first,
    round(b.weighted_total, 1) AS c_middle, round(c.weighted_total, 1) AS c_last
  FROM totals c
  LEFT JOIN totals b ON b.precinct = c.precinct AND b.year = c.year - 1
  LEFT JOIN totals a ON a.precinct = c.precinct AND a.year = c.year - 2
  WHERE c.year >= 2002
)
SELECT *, (c_first + c_middle) / 2 AS avg, c_last - (c_first + c_middle) / 2 AS diff,
  (c_last - (c_first + c_middle) / 2) / nullif(c_last, 0) AS momentum,
  (c_middle - c_first) / nullif(c_middle, 0) AS prior_change,
  (c_last - c_middle) / nullif(c_last, 0) AS latest_change
FROM windows"""
