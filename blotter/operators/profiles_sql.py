"""Reference SQL (DuckDB dialect) for the column profile."""

from blotter.sources.extracts import INCIDENT_COLUMNS

PROFILE_INCIDENT_EXTRACTS_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_full_match({c}, ' *')) AS n_blank, count(DISTINCT {c}) AS n_distinct,
       min(length({c}))::INT AS min_length, max(length({c}))::INT AS max_length,
       (SELECT {c} FROM incident_reports WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top_value,
       coalesce((SELECT count(*) FROM incident_reports WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1), 0) AS n_top
FROM incident_reports"""
    for c in INCIDENT_COLUMNS
)

_CODED = ("beat", "district", "ward", "community_area", "iucr", "fbi_code", "primary_type", "description")

CODE_DEPENDENCIES_SQL = """
WITH codes AS (
  SELECT """ + ", ".join(f"regexp_replace({c}, '^([0-9]+)[.]0$', '\\1') AS {c}" for c in _CODED) + """
  FROM (SELECT DISTINCT * FROM incident_reports) WHERE id IS DISTINCT FROM 'ID'),
""" + "pairs AS (" + " UNION ALL ".join(
    f"SELECT '{a}' AS determinant, '{b}' AS dependent, coalesce(sum(n), 0)::BIGINT AS n_rows, coalesce(sum(n - most), 0)::BIGINT AS n_exceptions FROM ("
    f"SELECT a, sum(n) AS n, max(n) AS most FROM (SELECT {a} AS a, {b} AS b, count(*) AS n FROM codes "
    f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY ALL) GROUP BY a)"
    for a in _CODED for b in _CODED if a != b
) + ") SELECT * FROM pairs"
