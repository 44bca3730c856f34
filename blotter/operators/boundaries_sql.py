"""Reference SQL (DuckDB dialect) for placing incidents in areas: every point against every edge."""

from blotter.operators.cleaning_sql import AREA_DIMENSION_SQL, AREA_EXPR, WHOLE_RE

LOCATE_INCIDENTS_IN_AREAS_SQL = f"""
WITH boundaries AS (
  SELECT row_number() OVER () AS boundary, TRY_CAST(regexp_extract(area_num_1, {WHOLE_RE}, 1) AS INTEGER) AS area, the_geom
  FROM community_areas),
rings AS (
  SELECT boundary, area, string_split(ring, ',') AS p
  FROM boundaries, unnest(regexp_extract_all(the_geom, '[(]([^()]+)[)]', 1)) AS r(ring) WHERE area IS NOT NULL),
ends AS (
  SELECT boundary, area, string_split(trim(p[i]), ' ') AS a, string_split(trim(p[i + 1]), ' ') AS b
  FROM rings, unnest(range(1, len(p))) AS n(i)),
edges AS (SELECT boundary, area, a[1]::DOUBLE AS xa, a[2]::DOUBLE AS ya, b[1]::DOUBLE AS xb, b[2]::DOUBLE AS yb FROM ends),
incidents AS (
  SELECT DISTINCT id, {AREA_EXPR} AS recorded, TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon
  FROM incident_reports
  WHERE id <> 'ID' AND isfinite(TRY_CAST(latitude AS DOUBLE)) AND isfinite(TRY_CAST(longitude AS DOUBLE))),
inside AS (
  SELECT id, area FROM incidents JOIN edges
    ON (ya > lat) <> (yb > lat) AND lon < (xb - xa) * (lat - ya) / (yb - ya) + xa
  GROUP BY id, boundary, area HAVING count(*) % 2 = 1),
located AS (SELECT id, list_sort(list(DISTINCT area)) AS areas FROM inside GROUP BY id),
known AS (SELECT DISTINCT community_area FROM ({AREA_DIMENSION_SQL}))
SELECT id, k.community_area AS recorded_area, coalesce(areas, []) AS located_areas,
       coalesce(k.community_area, CASE WHEN len(areas) = 1 THEN areas[1] END) AS area
FROM incidents LEFT JOIN known k ON recorded = k.community_area LEFT JOIN located USING (id)
"""
