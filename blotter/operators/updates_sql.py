"""Reference SQL (DuckDB dialect) for the correction-feed merge and its side output."""

from blotter.operators.cleaning_sql import CLEAN_INCIDENTS_DEDUPLICATED_CTE as _C

_FIELDS = ("primary_type", "location_description", "arrest", "district", "community_area")


def _latest(field: str) -> str:
    return f"""
{field}_latest AS (
  SELECT id_text, {field} FROM (
    SELECT CAST(id AS VARCHAR) AS id_text, {field},
           row_number() OVER (PARTITION BY id ORDER BY updated_on DESC, update_id DESC) AS rn
    FROM u WHERE {field} IS NOT NULL)
  WHERE rn = 1)"""


APPLY_INCIDENT_UPDATES_SQL = _C + """
, base AS (
  SELECT id, any_value(primary_type) AS primary_type, any_value(location_description) AS location_description,
         any_value(arrest) AS arrest, any_value(district) AS district, any_value(community_area) AS community_area
  FROM clean WHERE id IS NOT NULL GROUP BY id),
u AS (SELECT DISTINCT * FROM incident_updates),
last_change AS (SELECT CAST(id AS VARCHAR) AS id_text, max(updated_on) AS last_updated FROM u GROUP BY id),
""" + ",".join(_latest(f) for f in _FIELDS) + """
SELECT b.id, """ + ", ".join(f"coalesce({f}_latest.{f}, b.{f}) AS {f}" for f in _FIELDS) + """,
       last_change.last_updated
FROM base b
LEFT JOIN last_change ON last_change.id_text = b.id
""" + "\n".join(f"LEFT JOIN {f}_latest ON {f}_latest.id_text = b.id" for f in _FIELDS) + "\n"

ORPHAN_UPDATES_SQL = _C + """
SELECT DISTINCT * FROM incident_updates
WHERE CAST(id AS VARCHAR) NOT IN (SELECT id FROM clean WHERE id IS NOT NULL)
"""

CORRECTION_COUNTS_PER_FIELD_SQL = _C + """
, base AS (
  SELECT id, any_value(primary_type) AS primary_type, any_value(location_description) AS location_description,
         any_value(arrest) AS arrest, any_value(district) AS district, any_value(community_area) AS community_area
  FROM clean WHERE id IS NOT NULL GROUP BY id),
u AS (SELECT DISTINCT * FROM incident_updates),
""" + ",".join(_latest(f) for f in _FIELDS) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS field, CAST(count(*) AS BIGINT) AS n_touched,
       CAST(count(*) FILTER (WHERE l.{f} IS DISTINCT FROM b.{f}) AS BIGINT) AS n_changed
FROM base b JOIN {f}_latest l ON l.id_text = b.id"""
    for f in _FIELDS
) + "\n"

LATE_CORRECTIONS_PER_FIELD_SQL = """
WITH u AS (SELECT DISTINCT * FROM incident_updates),
c AS (
""" + "\nUNION ALL\n".join(
    f"""  SELECT strftime(received_at, '%Y-%m') AS receipt_month, '{f}' AS field,
         (epoch_us(received_at) - epoch_us(updated_on)) // 1000000 > 30 * 86400 AS late
  FROM u WHERE {f} IS NOT NULL"""
    for f in _FIELDS
) + """)
SELECT receipt_month, field, CAST(count(*) AS BIGINT) AS n_corrections,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS n_late,
       CAST(trunc(count(*) FILTER (WHERE late)::DOUBLE / count(*) * 100) AS INTEGER) AS late_ratio
FROM c GROUP BY receipt_month, field
"""
