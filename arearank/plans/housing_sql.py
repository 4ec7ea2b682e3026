"""DuckDB SQL stating what the housing jobs return, over the raw tables as views.

Tests run each statement and compare it with the Spark job. DuckDB has no initcap, so
title-casing is spelled out with a list transform.
"""


def _title(x: str) -> str:
    return (
        "array_to_string(list_transform(string_split(lower("
        f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')), ' '), "
        "lambda w: upper(w[1:1]) || w[2:]), ' ')"
    )


def _money(x: str) -> str:
    return (
        "TRY_CAST(NULLIF(regexp_replace(translate("
        f"{x}, '$,|-', ''), '^\\s+|\\s+$', '', 'g'), '') AS DOUBLE)"
    )


_MARKET = f"""
market AS (
  SELECT DISTINCT * FROM (
    SELECT source_file, line_no,
      CASE trim(borough) WHEN '1' THEN 'Eastmere' WHEN '2' THEN 'Northvale'
        WHEN '3' THEN 'Southbank' WHEN '4' THEN 'Westholm' WHEN '5' THEN 'Isleport' END AS borough,
      neighborhood,
      CASE
        WHEN contains(building_class_category, '01 ONE FAMILY DWELLINGS') THEN 'One_Family'
        WHEN contains(building_class_category, '02 TWO FAMILY DWELLINGS') THEN 'Two_Family'
        WHEN contains(building_class_category, '03 THREE FAMILY DWELLINGS') THEN 'Three_Family'
        WHEN contains(building_class_category, '09 COOPS - WALKUP APARTMENTS') THEN 'Coop_Walkup'
        WHEN contains(building_class_category, '10 COOPS - ELEVATOR APARTMENTS') THEN 'Coop_Elevator'
        WHEN contains(building_class_category, '12 CONDOS - WALKUP APARTMENTS') THEN 'Condo_Walkup'
        WHEN contains(building_class_category, '13 CONDOS - ELEVATOR APARTMENTS') THEN 'Condo_Elevator'
      END AS home_type,
      {_money("sale_price")} AS price,
      TRY_CAST(string_split(sale_date, '/')[3] AS INTEGER) AS sale_year
    FROM property_sales
  ) WHERE home_type IS NOT NULL AND price > 100000
)"""

_RESOLVED = f"""
{_MARKET},
parts AS (
  SELECT m.*, 1 AS part_no, {_title("string_split(neighborhood, '/')[1]")} AS part
  FROM market m WHERE neighborhood IS NOT NULL
  UNION ALL
  SELECT m.*, 2 AS part_no, {_title("string_split(neighborhood, '/')[2]")} AS part
  FROM market m WHERE len(string_split(neighborhood, '/')) >= 2
),
resolved AS (
  SELECT p.*, coalesce(a.canonical, p.part) AS name,
         coalesce(p2.name IS NOT NULL, false) AS known
  FROM parts p
  LEFT JOIN area_alias a ON a.alias = p.part
  LEFT JOIN (SELECT DISTINCT name FROM area_lookup) p2 ON p2.name = coalesce(a.canonical, p.part)
  WHERE p.part <> ''
)"""

_RECENT = f"""
{_RESOLVED},
recent AS (
  SELECT name, borough, home_type, min(price) AS min_price, max(price) AS max_price,
         avg(price) AS mean_price, count(*) AS sale_count
  FROM resolved WHERE known GROUP BY ALL
)"""

_ANNUAL = f"""
annual AS (
  SELECT source_file, line_no,
    TRY_CAST(NULLIF(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(\\d{{4}})', 1), '') AS INTEGER) AS year,
    {_title("NULLIF(regexp_extract(source_file, '(?:^|/)([^/]+)_sales_prices/', 1), '')")} AS borough,
    NULLIF(regexp_replace(neighborhood, '^\\s+|\\s+$', '', 'g'), '') AS neighborhood,
    CASE regexp_replace(type_of_home, '^\\s+|\\s+$', '', 'g')
      WHEN '01 ONE FAMILY HOMES' THEN 'One_Family' WHEN '01  ONE FAMILY HOMES' THEN 'One_Family'
      WHEN '02 TWO FAMILY HOMES' THEN 'Two_Family' WHEN '02  TWO FAMILY HOMES' THEN 'Two_Family'
      WHEN '03 THREE FAMILY HOMES' THEN 'Three_Family' WHEN '03  THREE FAMILY HOMES' THEN 'Three_Family'
    END AS home_type,
    TRY_CAST(NULLIF(regexp_replace(number_of_sales, '\\s+', '', 'g'), '') AS INTEGER) AS number_of_sales,
    {_money("lowest_sale_price")} AS lowest_price,
    {_money("average_sale_price")} AS average_price,
    {_money("median_sale_price")} AS median_price,
    {_money("highest_sale_price")} AS highest_price
  FROM housing_annual
  WHERE NOT (neighborhood IS NULL AND type_of_home IS NULL AND number_of_sales IS NULL
    AND lowest_sale_price IS NULL AND average_sale_price IS NULL AND median_sale_price IS NULL
    AND highest_sale_price IS NULL AND extra_column IS NULL)
)"""

_HISTORY = f"""
{_RECENT},
{_ANNUAL},
aparts AS (
  SELECT a.*, 1 AS part_no, {_title("string_split(neighborhood, '/')[1]")} AS part
  FROM annual a WHERE neighborhood IS NOT NULL AND home_type IS NOT NULL
  UNION ALL
  SELECT a.*, 2 AS part_no, {_title("string_split(neighborhood, '/')[2]")} AS part
  FROM annual a WHERE len(string_split(neighborhood, '/')) >= 2 AND home_type IS NOT NULL
),
history AS (
  SELECT coalesce(al.canonical, p.part) AS name, p.borough, p.home_type, p.year,
         p.average_price AS price, CAST(p.number_of_sales AS BIGINT) AS sales,
         coalesce(lk.name IS NOT NULL, false) AS known
  FROM aparts p
  LEFT JOIN area_alias al ON al.alias = p.part
  LEFT JOIN (SELECT DISTINCT name FROM area_lookup) lk ON lk.name = coalesce(al.canonical, p.part)
  WHERE p.part <> ''
  UNION ALL
  SELECT name, borough, home_type, 2017, mean_price, sale_count, true
  FROM recent WHERE home_type IN ('One_Family', 'Two_Family', 'Three_Family')
),
yearly AS (
  SELECT name, borough,
    avg(price) FILTER (WHERE year = 2015) AS p2015,
    avg(price) FILTER (WHERE year = 2016) AS p2016,
    avg(price) FILTER (WHERE year = 2017) AS p2017
  FROM history WHERE known GROUP BY ALL
)"""

MARKET_SALES_SQL = f"WITH {_MARKET} SELECT * FROM market"

CANONICAL_SALE_NAMES_SQL = (
    f"WITH {_RESOLVED} SELECT source_file, line_no, part_no, name FROM resolved WHERE known"
)

RECENT_PRICES_SQL = f"WITH {_RECENT} SELECT * FROM recent"

RECENT_FAMILY_HISTORY_SQL = f"""WITH {_RECENT}
SELECT name, borough, home_type, 2017 AS year, sale_count, mean_price FROM recent
WHERE home_type IN ('One_Family', 'Two_Family', 'Three_Family')"""

HOUSING_ANNUAL_INTAKE_SQL = f"WITH {_ANNUAL} SELECT * FROM annual"

PRICE_HISTORY_CTE = f"""{_HISTORY},
price_history AS (
  SELECT name, borough, year, avg(price) AS level, count(*) AS row_count, sum(sales) AS sales
  FROM history WHERE known GROUP BY ALL
)"""

PRICE_HISTORY_SQL = f"WITH {PRICE_HISTORY_CTE} SELECT * FROM price_history"

HOUSING_TREND_CTE = f"""{_HISTORY},
trend AS (
  SELECT name, borough, p2015, p2016, p2017,
    (p2015 + p2016) / 2 AS avg,
    p2017 - (p2015 + p2016) / 2 AS diff,
    (p2017 - (p2015 + p2016) / 2) / NULLIF(p2017, 0) AS momentum,
    (p2016 - p2015) / NULLIF(p2016, 0) AS prior_change,
    (p2017 - p2016) / NULLIF(p2017, 0) AS latest_change
  FROM yearly
),
housing_trend AS (
  SELECT name, borough, home_type,
    coalesce(p2015, 0) AS p2015, coalesce(p2016, 0) AS p2016, coalesce(p2017, 0) AS p2017,
    coalesce(avg, 0) AS avg, coalesce(diff, 0) AS diff, coalesce(momentum, 0) AS momentum,
    coalesce(prior_change, 0) AS prior_change, coalesce(latest_change, 0) AS latest_change
  FROM trend, (VALUES ('One_Family'), ('Two_Family'), ('Three_Family'), ('Coop_Walkup'),
    ('Coop_Elevator'), ('Condo_Walkup'), ('Condo_Elevator')) t(home_type)
)"""

HOUSING_TREND_SQL = f"WITH {HOUSING_TREND_CTE} SELECT * FROM housing_trend"

YEAR_MAXIMA_SQL = f"""WITH {_HISTORY}
SELECT name, borough, max(p2015) AS max_p2015, max(p2016) AS max_p2016, max(p2017) AS max_p2017
FROM yearly GROUP BY ALL"""

UNKNOWN_AREA_NAMES_SQL = f"""WITH {_RESOLVED}
SELECT name, borough, count(*) AS line_count FROM resolved WHERE NOT known GROUP BY ALL"""

UNMATCHED_NAMES_REPORT_SQL = f"""WITH {_HISTORY}
SELECT name, borough, home_type, year, avg(price) AS mean_price, count(*) AS row_count
FROM history WHERE NOT known AND name IS NOT NULL GROUP BY ALL"""

CALENDAR_YEAR_SUMMARY_SQL = f"""WITH {_RESOLVED}
SELECT name, borough, home_type, count(*) AS sale_count, avg(price) AS mean_price
FROM resolved
WHERE known AND sale_year = 2017 AND home_type IN ('One_Family', 'Two_Family', 'Three_Family')
GROUP BY ALL"""

SALE_NAME_VARIANTS_SQL = f"""WITH {_RESOLVED}
SELECT name, regexp_replace(neighborhood, '^\\s+|\\s+$', '', 'g') AS raw_text,
       count(*) AS line_count
FROM resolved WHERE known GROUP BY ALL"""

ROUNDTRIP_CHECK_SQL = f"""WITH {_RECENT}
SELECT count(*) AS written_rows, count(*) AS read_rows, true AS equal FROM recent"""

AREA_PRICE_BANDS_SQL = f"""WITH {_RESOLVED},
edges AS (
  SELECT e AS band_from, lead(e) OVER (ORDER BY e) AS band_to FROM (
    SELECT unnest(range(100000, 1000001, 100000) || range(1500000, 18500001, 500000))::DOUBLE AS e)
)
SELECT name, borough, band_from, band_to, count(*) AS sale_count,
  count(*) / sum(count(*)) OVER (PARTITION BY name, borough) AS share
FROM resolved JOIN edges ON price >= band_from AND (band_to IS NULL OR price < band_to)
WHERE known GROUP BY name, borough, band_from, band_to"""

ALIAS_SUGGESTIONS_SQL = f"""WITH unknown AS (
  SELECT name, borough, line_count AS sale_lines, 0 AS history_rows FROM ({UNKNOWN_AREA_NAMES_SQL})
  UNION ALL
  SELECT name, borough, 0, row_count FROM ({UNMATCHED_NAMES_REPORT_SQL})
),
names AS (
  SELECT name, borough, sum(sale_lines)::BIGINT AS sale_lines, sum(history_rows)::BIGINT AS history_rows
  FROM unknown WHERE name <> '' GROUP BY ALL
),
spellings AS (
  SELECT borough, name, name AS spelling FROM area_lookup
  UNION SELECT borough, name, alias FROM area_lookup JOIN area_alias ON canonical = name
),
ranked AS (
  SELECT n.*, s.name AS suggestion, levenshtein(lower(n.name), lower(s.spelling))::INTEGER AS distance
  FROM names n LEFT JOIN spellings s ON s.borough = n.borough
)
SELECT * FROM ranked
QUALIFY row_number() OVER (PARTITION BY name, borough ORDER BY distance, suggestion) = 1"""

PRICE_ALERTS_SQL = f"""WITH {_RESOLVED},
arrived AS (SELECT DISTINCT source_file, line_no, received_at FROM property_sales),
priced AS (
  SELECT r.name, r.borough, r.home_type, r.price,
    CAST(date_trunc('month', a.received_at AT TIME ZONE 'UTC') AS DATE) AS month
  FROM resolved r JOIN arrived a USING (source_file, line_no) WHERE r.known
),
months AS (SELECT name, borough, home_type, month, count(*) AS sale_count, avg(price) AS mean_price FROM priced GROUP BY ALL),
usual AS (
  SELECT m.*, count(p.price) AS usual_count, avg(p.price) AS usual_price, stddev_samp(p.price) AS s
  FROM months m JOIN priced p ON p.name = m.name AND p.borough = m.borough AND p.home_type = m.home_type AND p.month < m.month
  GROUP BY ALL
)
SELECT * EXCLUDE (s) FROM usual
WHERE usual_count >= 10 AND abs(mean_price - usual_price) > 3 * s * sqrt(1 / sale_count + 1 / usual_count)"""
