"""Reference SQL (DuckDB dialect) for incident versions and restated reports."""

from blotter.operators.cleaning_sql import CLEAN_INCIDENTS_DEDUPLICATED_CTE as _C

_FIELDS = ("primary_type", "location_description", "arrest", "district", "community_area")

_VERSIONS = _C + """
, base AS (
  SELECT id, any_value(year) AS year, """ + ", ".join(f"any_value({f}) AS {f}" for f in _FIELDS) + """
  FROM clean WHERE id IS NOT NULL GROUP BY id),
times AS (
  SELECT id, NULL::TIMESTAMP AS valid_from FROM base
  UNION
  SELECT b.id, u.updated_on FROM base b JOIN incident_updates u ON b.id = CAST(u.id AS VARCHAR)),
versions AS (
  SELECT t.id, t.valid_from, """ + ", ".join(
    f"""coalesce(max({{'t': u.updated_on, 'i': u.update_id, 'v': u.{f}}}) FILTER (WHERE u.{f} IS NOT NULL).v, any_value(b.{f})) AS {f}"""
    for f in _FIELDS
) + """
  FROM times t JOIN base b USING (id)
  LEFT JOIN incident_updates u ON t.id = CAST(u.id AS VARCHAR) AND u.updated_on <= t.valid_from
  GROUP BY t.id, t.valid_from)
"""

INCIDENT_VERSION_HISTORY_SQL = _VERSIONS + f"""
SELECT id, (row_number() OVER w)::INT AS version, valid_from, lead(valid_from) OVER w AS valid_to, {", ".join(_FIELDS)}
FROM versions WINDOW w AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
"""

_REPORTS = (
    ("homicides_per_year", "year", "primary_type = 'HOMICIDE'"),
    ("arrests_per_year", "year", "arrest"),
    ("location_counts", "location_description", "TRUE"),
    ("incidents_per_type", "primary_type", "TRUE"),
    ("incidents_per_district", "district", "TRUE"),
    ("homicides_per_district", "district", "primary_type = 'HOMICIDE'"),
    ("homicides_per_area", "community_area", "primary_type = 'HOMICIDE'"),
)

RESTATED_REPORTS_SQL = _VERSIONS + f"""
, states AS (
  SELECT 0 AS after, * FROM base
  UNION ALL BY NAME
  SELECT 1 AS after, v.id, b.year, {", ".join(f"v.{f}" for f in _FIELDS)}
  FROM (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY valid_from DESC NULLS LAST) = 1) v
  JOIN base b USING (id)),
items AS (""" + "\n  UNION ALL\n".join(
    f"  SELECT '{report}' AS report, CAST({item} AS VARCHAR) AS item, after FROM states WHERE {condition}" for report, item, condition in _REPORTS
) + """)
SELECT report, item, count(*) FILTER (WHERE after = 0) AS n_before, count(*) FILTER (WHERE after = 1) AS n_after
FROM items GROUP BY report, item
"""

FIGURES_AS_KNOWN_EACH_MONTH_SQL = _C + f"""
, base AS (
  SELECT id, any_value(year) AS year, {", ".join(f"any_value({f}) AS {f}" for f in _FIELDS)}
  FROM clean WHERE id IS NOT NULL GROUP BY id),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(received_at)), max(received_at), INTERVAL 1 MONTH))::DATE AS known_month
  FROM incident_updates),
states AS (
  SELECT known_month, b.id, any_value(b.year) AS year, {", ".join(
    f"coalesce(max({{'t': u.updated_on, 'i': u.update_id, 'v': u.{f}}}) FILTER (WHERE u.{f} IS NOT NULL).v, any_value(b.{f})) AS {f}" for f in _FIELDS)}
  FROM base b CROSS JOIN months
  LEFT JOIN incident_updates u ON b.id = CAST(u.id AS VARCHAR) AND u.received_at < known_month + INTERVAL 1 MONTH
  GROUP BY known_month, b.id),
items AS (""" + "\n  UNION ALL\n".join(
    f"  SELECT known_month, '{report}' AS report, CAST({item} AS VARCHAR) AS item FROM states WHERE {condition}" for report, item, condition in _REPORTS
) + """)
SELECT known_month, report, item, count(*) AS n FROM items GROUP BY ALL
"""
