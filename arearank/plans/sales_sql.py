"""DuckDB SQL stating what the sale intake jobs return, over the raw tables as views."""

from arearank.plans.housing_sql import _money

_LINES = "lines AS (SELECT DISTINCT * FROM property_sales)"

SALES_DUPLICATES_SQL = """
SELECT source_file, count(*) AS lines, count(DISTINCT line_no) AS distinct_lines,
       count(*) - count(DISTINCT line_no) AS repeated_lines
FROM property_sales GROUP BY source_file"""

_T = "regexp_replace(sale_date, '^\\s+|\\s+$', '', 'g')"

SALES_INTAKE_SQL = f"""WITH {_LINES},
typed AS (
  SELECT source_file, line_no, borough,
    upper(NULLIF(regexp_replace(neighborhood, '^\\s+|\\s+$', '', 'g'), '')) AS name_key,
    building_class_category, {_money("sale_price")} AS price,
    CASE WHEN regexp_matches({_T}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$')
         THEN CAST(try_strptime({_T}, '%m/%d/%Y') AS DATE) END AS sale_date,
    TRY_CAST(NULLIF(regexp_replace(replace(land_square_feet, ',', ''), '^\\s+|\\s+$', '', 'g'), '') AS BIGINT) AS land_square_feet,
    TRY_CAST(NULLIF(regexp_replace(replace(gross_square_feet, ',', ''), '^\\s+|\\s+$', '', 'g'), '') AS BIGINT) AS gross_square_feet,
    received_at
  FROM lines
),
checked AS (
  SELECT *, list_filter([
      CASE WHEN name_key IS NULL THEN 'no_name' END,
      CASE WHEN price IS NULL THEN 'bad_price' END,
      CASE WHEN price <= 100000 THEN 'below_floor' END,
      CASE WHEN sale_date IS NULL THEN 'bad_date' END,
      CASE WHEN building_class_category IS NULL THEN 'no_class' END], lambda x: x IS NOT NULL) AS problems
  FROM typed
)
SELECT *, len(problems) = 0 AS valid FROM checked"""

SALE_DATE_PROFILE_SQL = f"""WITH {_LINES},
f AS (
  SELECT source_file, received_at, sale_date,
    CASE WHEN sale_date IS NULL THEN 'null'
         WHEN regexp_matches(sale_date, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') THEN 'm/d/yyyy'
         WHEN regexp_matches(sale_date, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{2}}$') THEN 'mm/dd/yy'
         WHEN regexp_matches(sale_date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN 'iso'
         ELSE 'other' END AS date_form
  FROM lines
),
d AS (
  SELECT *,
    CASE date_form WHEN 'm/d/yyyy' THEN CAST(right(sale_date, 4) AS INTEGER)
                   WHEN 'iso' THEN CAST(left(sale_date, 4) AS INTEGER) END AS sale_year,
    CASE date_form WHEN 'm/d/yyyy' THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE)
                   WHEN 'iso' THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS d
  FROM f
)
SELECT source_file, date_form, sale_year, count(*) AS lines,
  count(*) FILTER (WHERE epoch(received_at) > (CAST(d AS DATE) - DATE '1970-01-01' + 90) * 86400) AS late_lines
FROM d GROUP BY ALL"""
