"""DuckDB SQL stating what the place jobs return, over the raw tables as views."""

from arearank.plans.schools_sql import NEAREST_AREA_SQL

BOUNDARY_NAMES_SQL = """
SELECT json_extract_string(properties, '$.neighborhood') AS name, count(*) AS feature_count
FROM boundary_features WHERE json_extract_string(properties, '$.neighborhood') IS NOT NULL
GROUP BY 1"""

CENTROID_COORDINATES_SQL = """
SELECT centroid_id, name, borough,
  TRY_CAST(regexp_extract(the_geom, '^\\s*POINT\\s*\\(\\s*(\\S+)\\s+(\\S+)\\s*\\)\\s*$', 1) AS DOUBLE) AS longitude,
  TRY_CAST(regexp_extract(the_geom, '^\\s*POINT\\s*\\(\\s*(\\S+)\\s+(\\S+)\\s*\\)\\s*$', 2) AS DOUBLE) AS latitude
FROM centroid_points"""

_MENTIONS = """
m AS (
  SELECT centroid_id, line_no, lower(line) AS low,
    CASE WHEN strpos(lower(line), 'pct.') > 0 THEN strpos(lower(line), 'pct.')
         ELSE strpos(lower(line), 'precinct') END AS pos
  FROM search_lines
  WHERE contains(lower(line), 'pct.') OR contains(lower(line), 'precinct')
),
first AS (
  SELECT centroid_id, line_no,
    TRY_CAST(NULLIF(regexp_replace(substring(low, greatest(pos - 10, 1), pos - greatest(pos - 10, 1)), '[^0-9]', '', 'g'), '') AS INTEGER) AS precinct
  FROM m QUALIFY row_number() OVER (PARTITION BY centroid_id ORDER BY line_no) = 1
),
mentions AS (
  SELECT c.centroid_id, f.line_no, f.precinct
  FROM (SELECT DISTINCT centroid_id FROM search_lines) c LEFT JOIN first f USING (centroid_id)
)"""

PRECINCT_MENTIONS_SQL = f"WITH {_MENTIONS} SELECT * FROM mentions"

_RECONCILE = """
names AS (SELECT DISTINCT json_extract_string(properties, '$.neighborhood') AS name FROM boundary_features
          WHERE json_extract_string(properties, '$.neighborhood') IS NOT NULL),
cand AS (
  SELECT n.name, c.centroid_id, c.name AS cname, c.name = n.name AS exact
  FROM names n JOIN centroid_points c ON lower(c.name) = lower(n.name)
),
best AS (
  SELECT name, arg_max(centroid_id, (exact, centroid_id)) AS centroid_id,
         arg_max(cname, (exact, centroid_id)) AS matched_name, bool_or(exact) AS any_exact
  FROM cand GROUP BY name
),
rec AS (
  SELECT n.name, b.centroid_id,
    CASE WHEN b.name IS NULL THEN 'none' WHEN b.any_exact THEN 'exact' ELSE 'case' END AS match_kind,
    b.matched_name
  FROM names n LEFT JOIN best b USING (name)
),
reconciled AS (
  SELECT r.*, CAST(CASE WHEN match_kind = 'none' THEN
      row_number() OVER (PARTITION BY match_kind = 'none' ORDER BY name) END AS INTEGER) AS unmatched_no
  FROM rec r
)"""

RECONCILE_CENTROID_NAMES_SQL = f"WITH {_RECONCILE} SELECT * FROM reconciled"

BUILD_LOOKUP_SQL = f"""WITH {_MENTIONS}, {_RECONCILE},
fb AS (
  SELECT json_extract_string(properties, '$.neighborhood') AS name,
         arg_min(json_extract_string(properties, '$.borough'), feature_no) AS borough
  FROM boundary_features WHERE json_extract_string(properties, '$.neighborhood') IS NOT NULL GROUP BY 1
),
coords AS ({CENTROID_COORDINATES_SQL})
SELECT r.name, fb.borough, mt.precinct, co.longitude, co.latitude, r.match_kind, r.unmatched_no
FROM reconciled r LEFT JOIN fb USING (name)
LEFT JOIN coords co ON co.centroid_id = r.centroid_id
LEFT JOIN mentions mt ON mt.centroid_id = r.centroid_id"""

SCHOOLS_BY_BOUNDARY_SQL = f"""
WITH points AS (SELECT DISTINCT year, dbn, latitude, longitude, name AS nearest_name FROM ({NEAREST_AREA_SQL})),
coords AS (SELECT DISTINCT longitude AS x, latitude AS y FROM points),
features AS (
  SELECT feature_no, json_extract_string(properties, '$.neighborhood') AS neighborhood,
    CASE json_extract_string(geometry, '$.type')
      WHEN 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
      WHEN 'MultiPolygon' THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS polygons
  FROM boundary_features
),
polygons AS (SELECT feature_no, unnest(polygons) AS rings, generate_subscripts(polygons, 1) AS p FROM features),
rings AS (SELECT feature_no, p, unnest(rings) AS ring, generate_subscripts(rings, 1) AS r FROM polygons),
ends AS (
  SELECT feature_no, p, r, unnest(ring) AS a, unnest(list_concat(ring[2:], ring[:1])) AS b FROM rings
),
edges AS (SELECT feature_no, p, r, a[1] AS x0, a[2] AS y0, b[1] AS x1, b[2] AS y1 FROM ends),
per_ring AS (
  SELECT x, y, feature_no, p, r,
    bool_or((x1 - x0) * (y - y0) = (y1 - y0) * (x - x0) AND x BETWEEN least(x0, x1) AND greatest(x0, x1)
            AND y BETWEEN least(y0, y1) AND greatest(y0, y1)) AS on_edge,
    count(*) FILTER ((y0 > y) <> (y1 > y) AND x < (x1 - x0) * (y - y0) / nullif(y1 - y0, 0) + x0) % 2 = 1 AS inside
  FROM coords, edges GROUP BY ALL
),
held AS (
  SELECT DISTINCT x, y, feature_no FROM (
    SELECT x, y, feature_no, p FROM per_ring GROUP BY ALL
    HAVING bool_or(on_edge) OR (bool_or(inside AND r = 1) AND NOT bool_or(inside AND r > 1)))
)
SELECT year, dbn, latitude, longitude, held.feature_no, neighborhood, nearest_name,
  coalesce(neighborhood = nearest_name, false) AS agrees
FROM points LEFT JOIN held ON x = longitude AND y = latitude LEFT JOIN features USING (feature_no)"""
