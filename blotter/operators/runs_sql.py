"""Reference SQL (DuckDB dialect) for runs of incidents at one block and the waits between them."""

from blotter.operators.cleaning_sql import CLEAN_INCIDENTS_DEDUPLICATED_CTE as _C

_INCIDENTS = _C + """
, incidents AS (SELECT DISTINCT id, block, ts, primary_type FROM clean WHERE id IS NOT NULL AND ts IS NOT NULL)
"""

BLOCK_INCIDENT_SESSIONS_SQL = _INCIDENTS + """
, started AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY block ORDER BY ts, id) > INTERVAL 168 HOUR, TRUE) AS starts FROM incidents),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY block ORDER BY ts, id) AS run FROM started)
SELECT block, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n,
       coalesce(list_sort(list(DISTINCT primary_type) FILTER (WHERE primary_type IS NOT NULL)), []) AS primary_types
FROM numbered GROUP BY block, run
"""

TIME_TO_NEXT_INCIDENT_SQL = _INCIDENTS + """
, days AS (SELECT DISTINCT block, ts::DATE AS day FROM incidents),
followed AS (SELECT block, day, lead(day) OVER (PARTITION BY block ORDER BY day) AS next_day FROM days),
waits AS (
  SELECT coalesce(primary_type, '(none)') AS category, primary_type, next_day IS NOT NULL AS ended,
         coalesce(next_day, (SELECT max(day) FROM days)) - day AS days
  FROM incidents i JOIN followed f ON i.block = f.block AND i.ts::DATE = f.day),
ends AS (SELECT category, any_value(primary_type) AS primary_type, days, count(*) AS n_ended FROM waits WHERE ended GROUP BY category, days),
going AS (
  SELECT e.category, e.primary_type, e.days, e.n_ended, count(*) AS n_waiting
  FROM ends e JOIN waits w ON w.category = e.category AND w.days >= e.days GROUP BY ALL)
SELECT primary_type, days::INT AS days, n_waiting, n_ended,
       product(1 - n_ended / n_waiting) OVER (PARTITION BY category ORDER BY days) AS p_quiet
FROM going
"""

OFFENCE_SEQUENCES_PER_BLOCK_SQL = _INCIDENTS + """
, timed AS (SELECT DISTINCT block, ts, primary_type AS t FROM incidents WHERE primary_type IS NOT NULL),
patterns AS (
  SELECT block, t AS a, NULL AS b, NULL AS c FROM timed
  UNION
  SELECT x.block, x.t, y.t, NULL FROM timed x JOIN timed y ON x.block = y.block AND y.ts > x.ts AND y.ts <= x.ts + INTERVAL 8760 HOUR
  UNION
  SELECT x.block, x.t, y.t, z.t FROM timed x JOIN timed y ON x.block = y.block AND y.ts > x.ts
  JOIN timed z ON x.block = z.block AND z.ts > y.ts AND z.ts <= x.ts + INTERVAL 8760 HOUR),
counts AS (SELECT a, b, c, count(*) AS n FROM patterns GROUP BY ALL)
SELECT p.a AS first_type, p.b AS second_type, p.c AS third_type, p.n AS n_blocks, p.n / s.n AS share_continued
FROM counts p JOIN counts s ON p.a = s.a AND s.c IS NULL AND s.b IS NOT DISTINCT FROM CASE WHEN p.c IS NOT NULL THEN p.b END
WHERE p.b IS NOT NULL AND p.n * 10000 >= (SELECT count(DISTINCT block) FROM timed)
"""
