"""DuckDB SQL stating what the school jobs return, over the raw tables as views."""


def _num(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '') AS DOUBLE)"


def _target(x: str) -> str:
    return (f"(CASE {x} WHEN 'Not Meeting Target' THEN 1 WHEN 'Approaching Target' THEN 2 "
            f"WHEN 'Meeting Target' THEN 3 WHEN 'Exceeding Target' THEN 4 END)")


def _review(x: str) -> str:
    return (f"(CASE {x} WHEN 'Under Developed' THEN 1 WHEN 'Developing' THEN 2 "
            f"WHEN 'Proficient' THEN 3 WHEN 'Well Developed' THEN 4 END)")


def _band(x: str) -> str:
    return f"TRY_CAST(ceil({_num(x)} * 100 / 25) AS INTEGER)"


def _tenure(x: str) -> str:
    v = _num(x)
    return f"(CASE WHEN {v} < 5 THEN 1 WHEN {v} < 10 THEN 2 WHEN {v} < 15 THEN 3 WHEN {v} IS NOT NULL THEN 4 END)"


_TARGETS = ["rigorous_instruction", "collaborative_teachers", "supportive_environment",
            "effective_leadership", "family_community_ties", "trust", "student_achievement"]
_REVIEWS = ["review_instruction", "review_assessment"]
_BANDED = ["pct_english_learners", "pct_disabilities", "pct_self_contained", "economic_need_index",
           "pct_temp_housing", "pct_hra_eligible", "pct_teachers_3plus_years", "student_attendance",
           "pct_chronically_absent", "pct_chronically_absent"]
_RATES = ["pct_english_learners", "pct_disabilities", "pct_self_contained", "economic_need_index",
          "pct_temp_housing", "pct_hra_eligible", "principal_years", "pct_teachers_3plus_years",
          "student_attendance", "pct_chronically_absent", "teacher_attendance"]
_TERMS = ([_target(c) for c in _TARGETS] + [_review(c) for c in _REVIEWS]
          + [_band(c) for c in _BANDED] + [_tenure("principal_years")])
_SUM = " + ".join(f"coalesce({t}, 0)" for t in _TERMS)
_CNT = " + ".join(f"(CASE WHEN {t} IS NOT NULL THEN 1 ELSE 0 END)" for t in _TERMS)

_SCORES = f"""
scores AS (
  SELECT TRY_CAST(regexp_extract_all(report_file, '(\\d{{4}})')[2] AS INTEGER) AS year, dbn,
    regexp_extract(report_file, '^([^_]*)_', 1) AS report_kind, school_name, school_type,
    CASE WHEN ({_CNT}) > 0 THEN CAST(({_SUM}) AS DOUBLE) / ({_CNT}) END AS score
  FROM school_reports
)"""

_LOCATIONS = f"""
locations AS (
  SELECT doc_year AS year, regexp_replace(cells[10], '\\s+', '', 'g') AS dbn,
    regexp_replace(regexp_replace(json_extract_string(json_extract_string(cells[-1], '$[0]'), '$.address'), '\\s+', ' ', 'g'), '^\\s+|\\s+$', '', 'g') AS street,
    json_extract_string(json_extract_string(cells[-1], '$[0]'), '$.city') AS city,
    json_extract_string(json_extract_string(cells[-1], '$[0]'), '$.state') AS state,
    json_extract_string(json_extract_string(cells[-1], '$[0]'), '$.zip') AS zip,
    {_num("json_extract_string(cells[-1], '$[1]')")} AS latitude,
    {_num("json_extract_string(cells[-1], '$[2]')")} AS longitude
  FROM school_location_rows
  WHERE json_extract_string(cells[-1], '$[0]') IS NOT NULL
)"""

_PANEL = f"""
{_SCORES},
{_LOCATIONS},
j AS (SELECT s.year, s.dbn, s.score, l.latitude, l.longitude FROM scores s JOIN locations l
      ON s.year = l.year AND s.dbn = l.dbn),
panel AS (
  SELECT DISTINCT a.dbn, a.score AS s2015, b.score AS s2016, c.score AS s2017, c.latitude, c.longitude
  FROM (SELECT * FROM j WHERE year = 2015) a
  JOIN (SELECT * FROM j WHERE year = 2016) b ON a.dbn = b.dbn
  JOIN (SELECT * FROM j WHERE year = 2017) c ON a.dbn = c.dbn
)"""


def _nearest(src: str) -> str:
    return f"""
      SELECT p.*, arg_min(l.name, struct_pack(d := (p.longitude - l.longitude) * (p.longitude - l.longitude)
               + (p.latitude - l.latitude) * (p.latitude - l.latitude), n := l.name)) AS name,
             sqrt(min((p.longitude - l.longitude) * (p.longitude - l.longitude)
               + (p.latitude - l.latitude) * (p.latitude - l.latitude))) AS distance
      FROM {src} p, area_lookup l
      GROUP BY ALL"""


SCHOOL_SCORES_SQL = f"WITH {_SCORES} SELECT * FROM scores"

SCHOOL_LOCATIONS_SQL = f"WITH {_LOCATIONS} SELECT * FROM locations"

SCHOOL_PANEL_SQL = f"WITH {_PANEL} SELECT * FROM panel"

NEAREST_AREA_SQL = f"""WITH {_LOCATIONS},
pts AS (SELECT row_number() OVER () AS rid, * FROM locations WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT year, dbn, latitude, longitude, name, distance FROM ({_nearest("pts")})"""

SCHOOL_TREND_CTE = f"""{_PANEL},
school_pts AS (SELECT * FROM panel WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
school_near AS ({_nearest("school_pts")}),
school_g AS (SELECT name, avg(s2015) AS s2015, avg(s2016) AS s2016, avg(s2017) AS s2017
             FROM school_near GROUP BY name),
school_trend AS (
  SELECT name, s2015, s2016, s2017,
    (s2017 - (s2015 + s2016) / 2) / NULLIF(s2017, 0) AS momentum,
    (s2016 - s2015) / NULLIF(s2016, 0) AS prior_change
  FROM school_g
)"""

SCHOOL_TREND_SQL = f"WITH {SCHOOL_TREND_CTE} SELECT * FROM school_trend"

SCHOOL_POINTS_SQL = f"""WITH {_PANEL},
pts AS (SELECT * FROM panel WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
near AS ({_nearest("pts")})
SELECT row_number() OVER (ORDER BY dbn NULLS FIRST, s2015 NULLS FIRST, s2016 NULLS FIRST,
         s2017 NULLS FIRST, longitude NULLS FIRST, latitude NULLS FIRST) - 1 AS feature_id,
  dbn, name, longitude, latitude, s2015, s2016, s2017,
  (s2017 - (s2015 + s2016) / 2) / NULLIF(s2017, 0) AS momentum,
  '[' || CAST(longitude AS VARCHAR) || ',' || CAST(latitude AS VARCHAR) || ']' AS coordinates
FROM near"""

_DETAIL = f"""
detail AS (
  SELECT TRY_CAST(regexp_extract_all(report_file, '(\\d{{4}})')[1] AS INTEGER) AS start_year,
    regexp_extract(report_file, '^([^_]*)_', 1) AS report_kind, dbn, school_name, school_type,
    TRY_CAST(NULLIF(regexp_replace(enrollment, '^\\s+|\\s+$', '', 'g'), '') AS INTEGER) AS enrollment,
    {", ".join(f"{_target(c)} AS {c}" for c in _TARGETS)},
    {", ".join(f"{_review(c)} AS {c}" for c in _REVIEWS)},
    {", ".join(f"{_num(c)} AS {c}" for c in _RATES)}
  FROM school_reports
)"""

SCHOOL_DETAIL_SQL = f"WITH {_DETAIL} SELECT * FROM detail"

SCHOOL_PROFILE_SQL = f"""WITH {_DETAIL}
SELECT count(*) AS row_count, 26 AS column_count, CAST(max(length(school_name)) AS INTEGER) AS max_name_length
FROM detail"""

SCHOOL_TYPE_MEANS_SQL = f"""WITH {_DETAIL}
SELECT school_type, avg(enrollment) AS avg_enrollment, avg(student_attendance) AS avg_student_attendance,
  avg(pct_chronically_absent) AS avg_pct_chronically_absent, avg(teacher_attendance) AS avg_teacher_attendance,
  avg(pct_teachers_3plus_years) AS avg_pct_teachers_3plus_years, avg(principal_years) AS avg_principal_years,
  avg(economic_need_index) AS avg_economic_need_index, avg(pct_temp_housing) AS avg_pct_temp_housing,
  avg(pct_hra_eligible) AS avg_pct_hra_eligible
FROM detail GROUP BY school_type"""

SCHOOL_VIOLATIONS_SQL = f"""WITH {_DETAIL}
SELECT start_year, report_kind, dbn, school_name, 'year_out_of_range' AS rule FROM detail
  WHERE start_year IS NULL OR start_year NOT IN (2014, 2015, 2016)
UNION ALL SELECT start_year, report_kind, dbn, school_name, 'null_dbn' FROM detail WHERE dbn IS NULL
UNION ALL SELECT start_year, report_kind, dbn, school_name, 'null_name' FROM detail WHERE school_name IS NULL"""

SCHOOL_EXTREMES_SQL = f"""WITH {_DETAIL},
l AS (
  SELECT 'enrollment_high' AS list, row_number() OVER (ORDER BY enrollment DESC NULLS LAST, start_year, report_kind, dbn) AS position,
    start_year, report_kind, dbn, school_name, CAST(enrollment AS DOUBLE) AS value FROM detail
  UNION ALL
  SELECT 'enrollment_low', row_number() OVER (ORDER BY enrollment ASC NULLS FIRST, start_year, report_kind, dbn),
    start_year, report_kind, dbn, school_name, CAST(enrollment AS DOUBLE) FROM detail
  UNION ALL
  SELECT 'economic_need_high', row_number() OVER (ORDER BY economic_need_index DESC, start_year, report_kind, dbn),
    start_year, report_kind, dbn, school_name, economic_need_index FROM detail
    WHERE start_year = 2016 AND economic_need_index IS NOT NULL
  UNION ALL
  SELECT 'temp_housing_high', row_number() OVER (ORDER BY pct_temp_housing DESC, start_year, report_kind, dbn),
    start_year, report_kind, dbn, school_name, pct_temp_housing FROM detail
    WHERE start_year = 2016 AND pct_temp_housing IS NOT NULL
)
SELECT list, CAST(position AS INTEGER) AS position, start_year, report_kind, dbn, school_name, value
FROM l WHERE position <= 5"""
