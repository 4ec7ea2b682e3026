"""DuckDB SQL stating what the model jobs return, over the raw tables as views."""

from arearank.plans.crime_sql import CRIME_TREND_CTE
from arearank.plans.housing_sql import HOUSING_TREND_CTE, PRICE_HISTORY_CTE
from arearank.settings import TRIED_WEIGHTS
from arearank.plans.schools_sql import SCHOOL_TREND_CTE


def _detail(borough_aware: bool) -> str:
    crime_on = "c.name = h.name AND c.borough = h.borough" if borough_aware else "c.name = h.name"
    price_on = ("r.name = x.name AND r.borough = x.borough AND r.home_type = x.home_type"
                if borough_aware else "r.name = x.name AND r.home_type = x.home_type")
    return f"""
joined AS (
  SELECT h.name, h.borough, h.home_type, c.precinct,
    h.momentum AS housing_momentum, c.momentum AS crime_momentum, s.momentum AS school_momentum,
    h.prior_change AS housing_prior_change, c.prior_change AS crime_prior_change,
    s.prior_change AS school_prior_change, h.latest_change AS housing_latest_change,
    0.35::DOUBLE * h.momentum - 0.40::DOUBLE * c.momentum + 0.25::DOUBLE * s.momentum AS score,
    0.35::DOUBLE * h.prior_change - 0.40::DOUBLE * c.prior_change + 0.25::DOUBLE * s.prior_change AS score_prediction
  FROM housing_trend h JOIN crime_trend c ON {crime_on} JOIN school_trend s ON s.name = h.name
),
b AS (SELECT min(score) AS s0, max(score) AS s1, min(score_prediction) AS p0, max(score_prediction) AS p1,
             min(housing_latest_change) AS t0, max(housing_latest_change) AS t1 FROM joined),
ranked AS (
  SELECT j.*,
    99.0::DOUBLE * (score - s0) / NULLIF(s1 - s0, 0) + 0.0 AS rank,
    99.0::DOUBLE * (score_prediction - p0) / NULLIF(p1 - p0, 0) + 0.0 AS rank_predicted,
    99.0::DOUBLE * (housing_latest_change - t0) / NULLIF(t1 - t0, 0) + 0.0 AS rank_testing
  FROM joined j, b
),
priced AS (
  SELECT x.*, coalesce(r.min_price, -1) AS min_price, coalesce(r.max_price, -1) AS max_price,
         coalesce(r.mean_price, -1) AS mean_price, r.sale_count
  FROM ranked x LEFT JOIN recent r ON {price_on}
),
detail AS (
  SELECT name, borough, home_type, precinct, housing_momentum, crime_momentum, school_momentum,
    housing_prior_change, crime_prior_change, school_prior_change, housing_latest_change, score,
    CASE WHEN mean_price = -1 THEN -1 ELSE score_prediction END AS score_prediction,
    CASE WHEN mean_price = -1 THEN -1 ELSE coalesce(rank, -1) END AS rank,
    CASE WHEN mean_price = -1 THEN -1 ELSE coalesce(rank_predicted, -1) END AS rank_predicted,
    CASE WHEN mean_price = -1 THEN -1 ELSE coalesce(rank_testing, -1) END AS rank_testing,
    min_price, max_price, mean_price, sale_count
  FROM priced
)"""


_BASE = f"{HOUSING_TREND_CTE},\n{CRIME_TREND_CTE},\n{SCHOOL_TREND_CTE}"
_MODEL = f"""{_BASE},
{_detail(False)},
model AS (SELECT name, home_type, mean_price AS price, rank, score FROM detail)"""

_BUDGETS = """
budgets AS (
  SELECT CAST(b AS DOUBLE) AS budget FROM range(200000, 1000001, 100000) t(b)
  UNION ALL SELECT CAST(b AS DOUBLE) FROM range(1500000, 18500001, 500000) t(b)
),
types AS (SELECT * FROM (VALUES ('One_Family'), ('Two_Family'), ('Three_Family'), ('Coop_Walkup'),
  ('Coop_Elevator'), ('Condo_Walkup'), ('Condo_Elevator')) t(home_type))"""


def _picks(model: str) -> str:
    return f"""
picks AS (
  SELECT * FROM (
    SELECT b.budget, m.home_type, CAST(dense_rank() OVER (PARTITION BY b.budget, m.home_type ORDER BY m.rank DESC) AS INTEGER) AS place,
           m.name, m.rank, m.price, m.score
    FROM {model} m JOIN budgets b ON m.price < b.budget
    WHERE m.rank <> -1 AND m.home_type IN (SELECT home_type FROM types)
  ) WHERE place <= 5
)"""


RANK_AREAS_SQL = f"WITH {_BASE},\n{_detail(False)} SELECT * FROM detail"

RANK_AREAS_BOROUGH_AWARE_SQL = f"WITH {_BASE},\n{_detail(True)} SELECT * FROM detail"

MODEL_OUTPUT_SQL = f"WITH {_MODEL} SELECT * FROM model"

BEST_AREAS_IN_BUDGET_SQL = f"WITH {_MODEL},\n{_BUDGETS},\n{_picks('model')} SELECT * FROM picks"

BUDGET_COVERAGE_SQL = f"""WITH {_MODEL},
{_BUDGETS}
SELECT b.budget, t.home_type,
  count(m.name) AS eligible_rows, count(DISTINCT m.name) AS eligible_names
FROM budgets b CROSS JOIN types t
LEFT JOIN model m ON m.home_type = t.home_type AND m.rank <> -1 AND m.price < b.budget
GROUP BY ALL"""

PRICE_ONLY_TOP_AREAS_SQL = f"""WITH {HOUSING_TREND_CTE},
j AS (
  SELECT h.name, h.home_type, h.momentum AS score, r.mean_price
  FROM housing_trend h LEFT JOIN recent r ON r.name = h.name AND r.home_type = h.home_type
),
b AS (SELECT min(score) AS s0, max(score) AS s1 FROM j),
pm AS (
  SELECT name, home_type, coalesce(mean_price, -1) AS price,
    CASE WHEN mean_price IS NULL THEN -1
         ELSE coalesce(99.0::DOUBLE * (score - s0) / NULLIF(s1 - s0, 0) + 0.0, -1) END AS rank, score
  FROM j, b
),
{_BUDGETS},
{_picks('pm')}
SELECT * FROM picks"""


def _top(src: str, order: str, k: int) -> str:
    return f"(SELECT name, borough FROM {src} ORDER BY {order} DESC, name, borough LIMIT {k})"


TOP_K_OVERLAP_SQL = f"""WITH {_BASE},
{_detail(False)},
bt AS (SELECT DISTINCT name, borough, rank_predicted, rank_testing FROM detail WHERE rank <> -1)
SELECT 10 AS k, (SELECT count(*) FROM (SELECT DISTINCT * FROM {_top('bt', 'rank_predicted', 10)})
    p JOIN (SELECT DISTINCT * FROM {_top('bt', 'rank_testing', 10)}) r USING (name, borough)) AS overlap
UNION ALL
SELECT 20, (SELECT count(*) FROM (SELECT DISTINCT * FROM {_top('bt', 'rank_predicted', 20)})
    p JOIN (SELECT DISTINCT * FROM {_top('bt', 'rank_testing', 20)}) r USING (name, borough))"""

AREA_COVERAGE_SQL = f"""WITH {_BASE}
SELECT l.name,
  l.name IN (SELECT name FROM housing_trend) AS has_housing,
  l.name IN (SELECT name FROM crime_trend) AS has_crime,
  l.name IN (SELECT name FROM school_trend) AS has_school,
  CAST((SELECT count(DISTINCT home_type) FROM recent r WHERE r.name = l.name) AS INTEGER) AS priced_types,
  l.name IN (SELECT name FROM housing_trend) AND l.name IN (SELECT name FROM crime_trend)
    AND l.name IN (SELECT name FROM school_trend) AS in_model
FROM (SELECT DISTINCT name FROM area_lookup) l"""



WALK_FORWARD_BACKTEST_SQL = f"""WITH {PRICE_HISTORY_CTE},
ends AS (SELECT CAST(range AS INTEGER) AS end_year FROM range(2007, 2018)),
w AS (
  SELECT e.end_year, c.name, c.borough,
    (b.level - a.level) / b.level AS predicted, (c.level - b.level) / c.level AS realised
  FROM ends e
  JOIN price_history c ON c.year = e.end_year
  JOIN price_history b ON b.name = c.name AND b.borough = c.borough AND b.year = e.end_year - 1
  JOIN price_history a ON a.name = c.name AND a.borough = c.borough AND a.year = e.end_year - 2
  WHERE a.level <> 0 AND b.level <> 0 AND c.level <> 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY end_year ORDER BY predicted DESC, name, borough) AS rp,
            row_number() OVER (PARTITION BY end_year ORDER BY realised DESC, name, borough) AS rr
  FROM w
)
SELECT e.end_year, CAST(k.k AS INTEGER) AS k,
  (SELECT count(*) FROM w WHERE w.end_year = e.end_year) AS areas,
  (SELECT count(*) FROM ranked r WHERE r.end_year = e.end_year AND r.rp <= k.k AND r.rr <= k.k) AS overlap
FROM ends e, (VALUES (10), (20)) k(k)"""

_TRIPLES = ", ".join(
    f"({i}, {h}::DOUBLE, {c}::DOUBLE, {sc}::DOUBLE)" for i, (h, c, sc) in enumerate(TRIED_WEIGHTS)
)

_SWEEP = f"""{_BASE},
sig AS (
  SELECT h.name, h.borough, h.home_type,
    h.momentum AS hm, c.momentum AS cm, s.momentum AS sm,
    h.prior_change AS hp, c.prior_change AS cp, s.prior_change AS sp, h.latest_change AS hl
  FROM housing_trend h JOIN crime_trend c ON c.name = h.name JOIN school_trend s ON s.name = h.name
),
triples AS (SELECT * FROM (VALUES {_TRIPLES}) t(triple_no, w_housing, w_crime, w_school)),
scored AS (
  SELECT sig.*, t.*,
    t.w_housing * hm - t.w_crime * cm + t.w_school * sm AS score,
    t.w_housing * hp - t.w_crime * cp + t.w_school * sp AS score_prediction
  FROM sig, triples t
),
b AS (
  SELECT triple_no, min(score) AS s0, max(score) AS s1, min(score_prediction) AS p0,
         max(score_prediction) AS p1, min(hl) AS t0, max(hl) AS t1
  FROM scored GROUP BY triple_no
),
ranked AS (
  SELECT x.*,
    coalesce(99.0::DOUBLE * (score - s0) / NULLIF(s1 - s0, 0) + 0.0, -1) AS rank,
    coalesce(99.0::DOUBLE * (score_prediction - p0) / NULLIF(p1 - p0, 0) + 0.0, -1) AS rank_predicted,
    coalesce(99.0::DOUBLE * (hl - t0) / NULLIF(t1 - t0, 0) + 0.0, -1) AS rank_testing
  FROM scored x JOIN b USING (triple_no)
),
masked AS (
  SELECT x.triple_no, x.w_housing, x.w_crime, x.w_school, x.name, x.borough,
    CASE WHEN r.mean_price IS NULL THEN -1 ELSE x.rank END AS rank,
    CASE WHEN r.mean_price IS NULL THEN -1 ELSE x.rank_predicted END AS rank_predicted,
    CASE WHEN r.mean_price IS NULL THEN -1 ELSE x.rank_testing END AS rank_testing
  FROM ranked x LEFT JOIN recent r ON r.name = x.name AND r.home_type = x.home_type
),
bt AS (
  SELECT DISTINCT triple_no, w_housing, w_crime, w_school, name, borough, rank_predicted, rank_testing
  FROM masked WHERE rank <> -1
),
tops AS (
  SELECT *, row_number() OVER (PARTITION BY triple_no ORDER BY rank_predicted DESC, name, borough) AS rp,
            row_number() OVER (PARTITION BY triple_no ORDER BY rank_testing DESC, name, borough) AS rr
  FROM bt
),
sweep AS (
  SELECT t.triple_no, t.w_housing, t.w_crime, t.w_school, CAST(k.k AS INTEGER) AS k,
    (SELECT count(*) FROM tops x WHERE x.triple_no = t.triple_no AND x.rp <= k.k AND x.rr <= k.k) AS overlap
  FROM triples t, (VALUES (10), (20)) k(k)
)"""

WEIGHT_SWEEP_SQL = f"WITH {_SWEEP} SELECT w_housing, w_crime, w_school, k, overlap FROM sweep"

BEST_WEIGHT_TRIPLE_SQL = f"""WITH {_SWEEP},
wide AS (
  SELECT triple_no, w_housing, w_crime, w_school,
    max(overlap) FILTER (WHERE k = 10) AS overlap_10, max(overlap) FILTER (WHERE k = 20) AS overlap_20
  FROM sweep GROUP BY ALL
)
SELECT w_housing, w_crime, w_school, overlap_10, overlap_20 FROM wide
ORDER BY overlap_10 DESC, overlap_20 DESC, triple_no LIMIT 1"""


def _det3(r1, r2, r3) -> str:
    return (
        f"({r1[0]} * ({r2[1]} * {r3[2]} - {r2[2]} * {r3[1]})"
        f" - {r1[1]} * ({r2[0]} * {r3[2]} - {r2[2]} * {r3[0]})"
        f" + {r1[2]} * ({r2[0]} * {r3[1]} - {r2[1]} * {r3[0]}))"
    )


_M1, _M2, _M3, _RHS = ("hh", "hc", "hs"), ("hc", "cc", "cs"), ("hs", "cs", "ss"), ("hy", "cy", "sy")
_DET = _det3(_M1, _M2, _M3)
_DET_H = _det3((_RHS[0], _M1[1], _M1[2]), (_RHS[1], _M2[1], _M2[2]), (_RHS[2], _M3[1], _M3[2]))
_DET_C = _det3((_M1[0], _RHS[0], _M1[2]), (_M2[0], _RHS[1], _M2[2]), (_M3[0], _RHS[2], _M3[2]))
_DET_S = _det3((_M1[0], _M1[1], _RHS[0]), (_M2[0], _M2[1], _RHS[1]), (_M3[0], _M3[1], _RHS[2]))

FIT_SCORE_WEIGHTS_SQL = f"""WITH {_BASE},
{_detail(False)},
pts AS (
  SELECT DISTINCT name, borough, housing_prior_change AS h, crime_prior_change AS c,
    school_prior_change AS s, housing_latest_change AS y
  FROM detail
  WHERE housing_prior_change IS NOT NULL AND crime_prior_change IS NOT NULL
    AND school_prior_change IS NOT NULL AND housing_latest_change IS NOT NULL
),
m AS (
  SELECT count(*) AS n, sum(h * h) AS hh, sum(h * c) AS hc, sum(h * s) AS hs, sum(c * c) AS cc,
    sum(c * s) AS cs, sum(s * s) AS ss, sum(h * y) AS hy, sum(c * y) AS cy, sum(s * y) AS sy
  FROM pts
),
d AS (
  SELECT *, {_DET} AS det, {_DET_H} AS det_h, {_DET_C} AS det_c, {_DET_S} AS det_s FROM m
),
ok AS (SELECT *, n >= 3 AND abs(det) > 1e-12 * hh * cc * ss AND det <> 0 AS solvable FROM d)
SELECT CASE WHEN solvable THEN det_h / det END AS w_housing,
       CASE WHEN solvable THEN -(det_c / det) END AS w_crime,
       CASE WHEN solvable THEN det_s / det END AS w_school,
       n AS rows_used
FROM ok"""

AFFORDABLE_ALTERNATIVES_SQL = f"""WITH {_BASE},
{_BUDGETS},
areas AS (
  SELECT c.name, c.borough, c.c2017, s.s2017 FROM crime_trend c JOIN school_trend s USING (name)
  WHERE c.c2017 IS NOT NULL AND s.s2017 IS NOT NULL
),
spread AS (SELECT stddev_pop(c2017) AS dc, stddev_pop(s2017) AS ds FROM areas),
priced AS (
  SELECT a.name, r.home_type, r.mean_price AS price,
    coalesce(c2017 / NULLIF(dc, 0), 0) AS c, coalesce(s2017 / NULLIF(ds, 0), 0) AS s
  FROM areas a JOIN recent r ON r.name = a.name AND r.borough = a.borough, spread
),
pairs AS (
  SELECT b.budget, a.home_type, a.name, a.price, o.name AS alternative, o.price AS alternative_price,
    sqrt((a.c - o.c) ** 2 + (a.s - o.s) ** 2) AS distance
  FROM priced a JOIN budgets b ON a.price >= b.budget
  LEFT JOIN priced o ON o.home_type = a.home_type AND o.price < b.budget
)
SELECT * FROM pairs
QUALIFY row_number() OVER (PARTITION BY budget, home_type, name ORDER BY distance, alternative_price, alternative) = 1"""
