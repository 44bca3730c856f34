"""Reference SQL (DuckDB dialect) for near repeats and surge days."""

from blotter.operators.cleaning_sql import CLEAN_INCIDENTS_DEDUPLICATED_CTE as _C

DISTRICT_SURGE_DAYS_SQL = _C + """
, daily AS (SELECT district, ts::DATE AS d, count(*) AS n FROM clean WHERE ts IS NOT NULL GROUP BY ALL),
first_days AS (SELECT district, min(d) AS first FROM daily GROUP BY district),
baselines AS (
  SELECT a.district, a.d, a.n, coalesce(sum(b.n), 0) AS s, coalesce(sum(b.n * b.n), 0) AS q
  FROM daily a LEFT JOIN daily b ON a.district = b.district AND b.d BETWEEN a.d - 28 AND a.d - 1
  GROUP BY a.district, a.d, a.n)
SELECT district, d AS incident_date, n AS n_day, s / 28 AS baseline_mean
FROM baselines JOIN first_days USING (district)
WHERE d - first >= 28 AND 28 * n > s AND (28 * n - s) * (28 * n - s) > 9 * (28 * q - s * s)
"""

NEAR_REPEAT_INCIDENTS_SQL = _C + """
, incidents AS (
  SELECT DISTINCT id, primary_type, ts, TRY_CAST(x_coordinate AS DOUBLE) AS x, TRY_CAST(y_coordinate AS DOUBLE) AS y
  FROM clean
  WHERE id IS NOT NULL AND primary_type IS NOT NULL AND ts IS NOT NULL
    AND isfinite(TRY_CAST(x_coordinate AS DOUBLE)) AND isfinite(TRY_CAST(y_coordinate AS DOUBLE)))
SELECT a.id, a.primary_type, a.ts, count(b.id) AS n_prior
FROM incidents a LEFT JOIN incidents b
  ON a.primary_type = b.primary_type AND b.ts < a.ts AND b.ts >= a.ts - INTERVAL 336 HOUR
  AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 1000000
GROUP BY a.id, a.primary_type, a.ts
"""

LIVE_SURGE_ALERTS_SQL = _C + """
, daily AS (SELECT district, ts::DATE AS d, count(*) AS n FROM clean WHERE ts IS NOT NULL GROUP BY ALL),
first_days AS (SELECT district, min(d) AS first FROM daily GROUP BY district),
baselines AS (
  SELECT a.district, a.d, coalesce(sum(b.n), 0) AS s, coalesce(sum(b.n * b.n), 0) AS q
  FROM daily a LEFT JOIN daily b ON a.district = b.district AND b.d BETWEEN a.d - 28 AND a.d - 1
  GROUP BY a.district, a.d),
running AS (
  SELECT a.district, a.ts::DATE AS d, a.ts, count(*) AS n
  FROM (SELECT DISTINCT district, ts FROM clean WHERE ts IS NOT NULL) a JOIN clean b
    ON a.district = b.district AND a.ts::DATE = b.ts::DATE AND b.ts <= a.ts
  GROUP BY ALL)
SELECT district, d AS incident_date, min(ts) AS alert_at, min(n) AS n_at_alert
FROM running JOIN baselines USING (district, d) JOIN first_days USING (district)
WHERE d - first >= 28 AND 28 * n > s AND (28 * n - s) * (28 * n - s) > 9 * (28 * q - s * s)
GROUP BY district, d
"""
