"""Reference SQL (DuckDB dialect) for the cleaning steps.

Each constant states, over views named ``incident_reports`` and
``community_areas``, what the matching Spark operator returns.  The tests run
both and compare the rows.  ``CLEAN_INCIDENTS_CTE`` is the clean table as a
``WITH`` prefix, shared by the report SQL.
"""

# Pattern texts, the same as the Spark rules use.
DISTRICT_RE = r"'^([+-]?[0-9]+)([.][0-9]*)?$'"
WHOLE_RE = r"'^([+-]?[0-9]+)([.]0*)?$'"
TIME_RE = r"'[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)'"

DISTRICT_EXPR = f"TRY_CAST(regexp_extract(trim(district), {DISTRICT_RE}, 1) AS INTEGER)"
YEAR_EXPR = f"TRY_CAST(regexp_extract(year, {WHOLE_RE}, 1) AS INTEGER)"
AREA_EXPR = f"TRY_CAST(regexp_extract(community_area, {WHOLE_RE}, 1) AS INTEGER)"
TS_EXPR = (
    f"CASE WHEN regexp_full_match(date_text, {TIME_RE}) "
    "THEN try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') END"
)
TYPE_EXPR = (
    "CASE WHEN primary_type IN ('NON - CRIMINAL', 'NON-CRIMINAL', 'NON-CRIMINAL (SUBJECT SPECIFIED)') "
    "THEN 'NON-CRIMINAL' WHEN contains(primary_type, 'NARCOTIC') THEN 'NARCOTICS' ELSE primary_type END"
)
ARREST_EXPR = "CASE lower(arrest) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END"

AREA_DIMENSION_SQL = f"""
SELECT TRY_CAST(regexp_extract(area_num_1, {WHOLE_RE}, 1) AS INTEGER) AS community_area,
       community AS community_description
FROM community_areas
"""


def _clean_cte(source: str) -> str:
    return f"""
WITH dim AS ({AREA_DIMENSION_SQL}),
typed AS (
  SELECT id, case_number, date_text, {TS_EXPR} AS ts, block, iucr, {TYPE_EXPR} AS primary_type,
         description, location_description, {ARREST_EXPR} AS arrest, domestic, beat,
         {DISTRICT_EXPR} AS district, ward, {AREA_EXPR} AS community_area, fbi_code,
         x_coordinate, y_coordinate, {YEAR_EXPR} AS year, updated_on, latitude, longitude, location
  FROM {source}
),
clean AS (
  SELECT t.*, d.community_description
  FROM typed t JOIN dim d ON t.community_area = d.community_area
  WHERE t.district IS NOT NULL AND t.year BETWEEN 2002 AND 2016
)
"""


CLEAN_INCIDENTS_CTE = _clean_cte("incident_reports")
CLEAN_INCIDENTS_DEDUPLICATED_CTE = _clean_cte("(SELECT DISTINCT * FROM incident_reports)")

CLEAN_INCIDENTS_SQL = CLEAN_INCIDENTS_CTE + "SELECT * FROM clean"
CLEAN_INCIDENTS_DEDUPLICATED_SQL = CLEAN_INCIDENTS_DEDUPLICATED_CTE + "SELECT * FROM clean"

DISTINCT_PRIMARY_TYPES_RAW_SQL = "SELECT DISTINCT primary_type FROM incident_reports"
DISTINCT_PRIMARY_TYPES_CLEAN_SQL = f"SELECT DISTINCT {TYPE_EXPR} AS primary_type FROM incident_reports"
DISTINCT_DISTRICTS_RAW_SQL = "SELECT DISTINCT district FROM incident_reports"
DISTINCT_DISTRICTS_CLEAN_SQL = f"""
SELECT DISTINCT {DISTRICT_EXPR} AS district FROM incident_reports WHERE {DISTRICT_EXPR} IS NOT NULL
"""
DISTINCT_YEARS_RAW_SQL = f"SELECT DISTINCT year FROM incident_reports WHERE {DISTRICT_EXPR} IS NOT NULL"
DISTINCT_YEARS_CLEAN_SQL = f"""
SELECT DISTINCT {YEAR_EXPR} AS year FROM incident_reports
WHERE {DISTRICT_EXPR} IS NOT NULL AND {YEAR_EXPR} BETWEEN 2002 AND 2016
"""

NORMALIZE_PRIMARY_TYPE_SQL = f"SELECT * REPLACE ({TYPE_EXPR} AS primary_type) FROM incident_reports"
CLEAN_DISTRICT_SQL = f"""
SELECT * REPLACE ({DISTRICT_EXPR} AS district) FROM incident_reports WHERE {DISTRICT_EXPR} IS NOT NULL
"""
KEEP_VALID_YEARS_SQL = f"""
SELECT * REPLACE ({YEAR_EXPR} AS year) FROM incident_reports WHERE {YEAR_EXPR} BETWEEN 2002 AND 2016
"""
ATTACH_COMMUNITY_SQL = f"""
WITH dim AS ({AREA_DIMENSION_SQL})
SELECT r.*, d.community_description
FROM (SELECT * REPLACE ({AREA_EXPR} AS community_area) FROM incident_reports) r
JOIN dim d ON r.community_area = d.community_area
"""

DUPLICATE_AUDIT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM incident_reports)) AS BIGINT) AS n_distinct,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM incident_reports)) AS BIGINT) AS n_duplicates
FROM incident_reports
"""
DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM incident_reports"

_REASON_SQL = f"""
WITH keys AS (
  SELECT DISTINCT community_area AS area_key FROM ({AREA_DIMENSION_SQL}) WHERE community_area IS NOT NULL
),
marked AS (
  SELECT r.*,
         CASE WHEN {DISTRICT_EXPR} IS NULL THEN 'district'
              WHEN NOT coalesce({YEAR_EXPR} BETWEEN 2002 AND 2016, FALSE) THEN 'year'
              WHEN k.area_key IS NULL THEN 'community_area' END AS reason,
         ({TS_EXPR}) IS NULL AS bad_date
  FROM incident_reports r LEFT JOIN keys k ON {AREA_EXPR} = k.area_key
)
"""

QUARANTINE_REJECTED_ROWS_SQL = _REASON_SQL + "SELECT * EXCLUDE (bad_date) FROM marked WHERE reason IS NOT NULL"

CLEANING_REJECTION_COUNTS_SQL = _REASON_SQL + """
SELECT reason, CAST(n AS BIGINT) AS n_rows FROM (
  SELECT 'district' AS reason, count(*) FILTER (WHERE reason = 'district') AS n FROM marked
  UNION ALL SELECT 'year', count(*) FILTER (WHERE reason = 'year') FROM marked
  UNION ALL SELECT 'community_area', count(*) FILTER (WHERE reason = 'community_area') FROM marked
  UNION ALL SELECT 'kept', count(*) FILTER (WHERE reason IS NULL) FROM marked
  UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE reason IS NULL AND bad_date) FROM marked
)
"""

MULTI_INCIDENT_CASES_SQL = """
SELECT case_number, CAST(count(DISTINCT id) AS BIGINT) AS n_ids
FROM incident_reports WHERE id IS NOT NULL AND id <> 'ID'
GROUP BY case_number HAVING count(DISTINCT id) >= 2
"""
