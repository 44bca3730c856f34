"""Reference SQL (DuckDB dialect) for the reports.

Each constant reads the clean table from ``CLEAN_INCIDENTS_CTE`` and states
what the matching report returns.  They are written in the plain
join-and-aggregate shape (join back to a group maximum, join of two
aggregates, ``IN`` subquery) so that they check the Spark rewrites
independently.  DuckDB rounds when casting to INTEGER, so truncation is
spelled ``trunc`` first.
"""

from blotter.operators.cleaning_sql import CLEAN_INCIDENTS_CTE as _C
from blotter.operators.cleaning_sql import WHOLE_RE

_HOUR = "strftime(ts, '%H')"

LOCATION_COUNTS_SQL = _C + """
SELECT location_description, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY location_description
"""

SINGLETON_LOCATIONS_SQL = _C + """
SELECT location_description FROM clean GROUP BY location_description HAVING count(*) = 1
"""

SINGLETON_LOCATION_INCIDENTS_SQL = _C + """
SELECT location_description, primary_type, date_text, case_number FROM clean
WHERE location_description IN (
  SELECT location_description FROM clean GROUP BY location_description HAVING count(*) = 1)
"""

TOP_LOCATIONS_SQL = _C + """
SELECT location_description, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY location_description
ORDER BY n DESC, location_description ASC NULLS LAST LIMIT 10
"""

TOP_LOCATIONS_PER_DISTRICT_SQL = _C + """
SELECT district, CAST(place AS INTEGER) AS place, location_description, n FROM (
  SELECT district, location_description, CAST(count(*) AS BIGINT) AS n,
         row_number() OVER (PARTITION BY district
                            ORDER BY count(*) DESC, location_description ASC NULLS LAST) AS place
  FROM clean GROUP BY district, location_description)
WHERE place <= 3
"""

HOMICIDES_PER_YEAR_SQL = _C + """
SELECT year, CAST(count(*) AS BIGINT) AS n FROM clean WHERE primary_type = 'HOMICIDE' GROUP BY year ORDER BY year
"""

INCIDENTS_PER_YEAR_SQL = _C + "SELECT year, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY year ORDER BY year"

ARRESTS_PER_YEAR_SQL = _C + """
SELECT year, CAST(count(*) AS BIGINT) AS n FROM clean WHERE arrest GROUP BY year ORDER BY year
"""


def _arrest_ratio_sql(key: str) -> str:
    # Arrest counts joined to incident counts, as two separate aggregates.
    return _C + f"""
SELECT a.{key}, CAST(trunc(a.hits::DOUBLE / NULLIF(t.total, 0) * 100) AS INTEGER) AS arrest_ratio
FROM (SELECT {key}, count(id) AS hits FROM clean WHERE arrest GROUP BY {key}) a
JOIN (SELECT {key}, count(id) AS total FROM clean GROUP BY {key}) t ON a.{key} IS NOT DISTINCT FROM t.{key}
"""


ARREST_RATIO_PER_YEAR_SQL = _arrest_ratio_sql("year")
ARREST_RATIO_PER_DISTRICT_SQL = _arrest_ratio_sql("district")
ARREST_RATIO_PER_TYPE_SQL = _arrest_ratio_sql("primary_type")
ARREST_RATIO_PER_COMMUNITY_SQL = _arrest_ratio_sql("community_description")
ARREST_RATIO_PER_BEAT_SQL = _arrest_ratio_sql("beat")

ARREST_RATIO_PER_HOUR_SQL = _C + f"""
SELECT a.hour, CAST(trunc(a.hits::DOUBLE / NULLIF(t.total, 0) * 100) AS INTEGER) AS arrest_ratio
FROM (SELECT {_HOUR} AS hour, count(id) AS hits FROM clean WHERE arrest GROUP BY 1) a
JOIN (SELECT {_HOUR} AS hour, count(id) AS total FROM clean GROUP BY 1) t ON a.hour IS NOT DISTINCT FROM t.hour
"""

DOMESTIC_RATIO_PER_YEAR_SQL = _C + """
SELECT d.year, CAST(trunc(d.hits::DOUBLE / t.total * 100) AS INTEGER) AS domestic_ratio
FROM (SELECT year, count(*) AS hits FROM clean WHERE lower(domestic) = 'true' GROUP BY year) d
JOIN (SELECT year, count(*) AS total FROM clean GROUP BY year) t ON d.year = t.year
"""

BEATS_IN_SEVERAL_DISTRICTS_SQL = _C + """
, p AS (SELECT beat, district, count(*) AS n FROM clean WHERE beat IS NOT NULL GROUP BY beat, district)
SELECT beat, CAST(count(*) AS BIGINT) AS n_districts, CAST(sum(n) AS BIGINT) AS n,
       list(struct_pack(district := district, n := CAST(n AS BIGINT)) ORDER BY n DESC, district ASC) AS districts
FROM p GROUP BY beat HAVING count(*) > 1
"""

DOMESTIC_INCIDENTS_BY_TYPE_YEAR_SQL = _C + """
SELECT year, primary_type, CAST(count(*) AS BIGINT) AS n FROM clean
WHERE lower(domestic) = 'true' GROUP BY year, primary_type
"""

INCIDENTS_PER_WARD_YEAR_SQL = _C + f"""
SELECT TRY_CAST(regexp_extract(ward, {WHOLE_RE}, 1) AS INTEGER) AS ward, year, CAST(count(*) AS BIGINT) AS n
FROM clean GROUP BY 1, 2
"""

INCIDENTS_PER_DISTRICT_YEAR_SQL = _C + """
SELECT district, year, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY district, year
"""

INCIDENTS_PER_TYPE_YEAR_SQL = _C + """
SELECT year, primary_type, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY year, primary_type
"""

HOMICIDES_PER_COMMUNITY_YEAR_SQL = _C + """
SELECT community_description, year, CAST(count(*) AS BIGINT) AS n FROM clean
WHERE primary_type = 'HOMICIDE' GROUP BY community_description, year
"""

TYPE_CHANGE_YEAR_OVER_YEAR_SQL = _C + """
, c AS (SELECT primary_type, year, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY primary_type, year)
SELECT c.primary_type, c.year, c.n, p.n AS n_prev, c.n - p.n AS change
FROM c LEFT JOIN c p ON c.primary_type IS NOT DISTINCT FROM p.primary_type AND p.year = c.year - 1
"""

_TYPE_YEAR = "(SELECT year, primary_type, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY year, primary_type)"

MOST_COMMON_TYPE_PER_YEAR_SQL = _C + f"""
SELECT c.year, c.primary_type, c.n FROM {_TYPE_YEAR} c
JOIN (SELECT year, max(n) AS n FROM {_TYPE_YEAR} GROUP BY year) m ON c.year = m.year AND c.n = m.n
ORDER BY c.year
"""

LEAST_COMMON_TYPE_PER_YEAR_SQL = _C + f"""
SELECT c.year, c.primary_type, c.n FROM {_TYPE_YEAR} c
JOIN (SELECT year, min(n) AS n FROM {_TYPE_YEAR} GROUP BY year) m ON c.year = m.year AND c.n = m.n
ORDER BY c.year
"""

TOP_TYPES_BY_YEARLY_AVERAGE_SQL = _C + f"""
SELECT primary_type, CAST(trunc(avg(n)) AS INTEGER) AS avg_n FROM {_TYPE_YEAR}
GROUP BY primary_type ORDER BY avg_n DESC, primary_type ASC NULLS LAST LIMIT 10
"""

TOP_ARREST_TYPES_BY_YEARLY_AVERAGE_SQL = _C + """
SELECT primary_type, CAST(trunc(avg(n)) AS INTEGER) AS avg_n
FROM (SELECT year, primary_type, count(*) AS n FROM clean WHERE arrest GROUP BY year, primary_type)
GROUP BY primary_type ORDER BY avg_n DESC, primary_type ASC NULLS LAST LIMIT 10
"""

AVERAGE_INCIDENTS_BY_HOUR_SQL = _C + f"""
SELECT hour, CAST(trunc(avg(n)) AS INTEGER) AS avg_n
FROM (SELECT CAST(ts AS DATE) AS day, {_HOUR} AS hour, count(*) AS n FROM clean GROUP BY day, hour)
GROUP BY hour
"""

HOURLY_COUNTS_BY_TYPE_SQL = _C + f"""
SELECT primary_type, {_HOUR} AS hour, CAST(count(*) AS BIGINT) AS n FROM clean
WHERE primary_type IN ('HOMICIDE', 'BURGLARY', 'ARSON', 'THEFT') GROUP BY primary_type, hour
"""

MONTHLY_INCIDENT_COUNTS_SQL = _C + """
SELECT strftime(ts, '%Y-%m') AS incident_month, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY incident_month
"""

WEEKDAY_HOUR_PROFILE_SQL = _C + f"""
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, {_HOUR} AS hour, CAST(count(*) AS BIGINT) AS n
FROM clean GROUP BY weekday, hour
"""

DAILY_COUNTS_BY_DISTRICT_SQL = _C + """
SELECT district, CAST(ts AS DATE) AS incident_date, CAST(count(*) AS BIGINT) AS n
FROM clean WHERE ts IS NOT NULL GROUP BY district, incident_date
"""

ROLLING_28_DAY_COUNTS_BY_DISTRICT_SQL = _C + """
, d AS (SELECT district, CAST(ts AS DATE) AS day, count(*) AS n FROM clean WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT a.district, a.day AS incident_date, CAST(a.n AS BIGINT) AS n_day, CAST(sum(b.n) AS BIGINT) AS n_28
FROM d a JOIN d b ON a.district = b.district AND b.day BETWEEN a.day - 27 AND a.day
GROUP BY a.district, a.day, a.n
"""

UNPARSABLE_DATES_SQL = _C + """
SELECT date_text, CAST(count(*) AS BIGINT) AS n FROM clean WHERE ts IS NULL GROUP BY date_text
"""

DISTRICT_SUMMARY_SQL = _C + """
SELECT district, CAST(count(id) AS BIGINT) AS n,
       list_sort(list_distinct(list(community_description))) AS communities
FROM clean GROUP BY district
"""

_DISTRICT_IDS = "(SELECT district, CAST(count(id) AS BIGINT) AS n FROM clean GROUP BY district)"

LOWEST_INCIDENT_DISTRICTS_SQL = _C + f"""
SELECT * FROM {_DISTRICT_IDS} ORDER BY n ASC, district ASC NULLS LAST LIMIT 5
"""

HIGHEST_INCIDENT_DISTRICTS_SQL = _C + f"""
SELECT * FROM {_DISTRICT_IDS} ORDER BY n DESC, district ASC NULLS LAST LIMIT 10
"""


def _homicides_sql(key: str, direction: str, k: int) -> str:
    return _C + f"""
SELECT {key}, CAST(count(*) AS BIGINT) AS n FROM clean WHERE primary_type = 'HOMICIDE'
GROUP BY {key} ORDER BY n {direction}, {key} ASC NULLS LAST LIMIT {k}
"""


LOWEST_HOMICIDE_DISTRICTS_SQL = _homicides_sql("district", "ASC", 5)
HIGHEST_HOMICIDE_DISTRICTS_SQL = _homicides_sql("district", "DESC", 10)
LOWEST_HOMICIDE_COMMUNITIES_SQL = _homicides_sql("community_description", "ASC", 3)
HIGHEST_HOMICIDE_COMMUNITIES_SQL = _homicides_sql("community_description", "DESC", 5)

INCIDENT_SUBTOTALS_SQL = _C + """
SELECT grouping(year) = 0 AS by_year, grouping(district) = 0 AS by_district, grouping(primary_type) = 0 AS by_type,
       year, district, primary_type, count(*) AS n, count(*) FILTER (WHERE arrest) AS n_arrests
FROM clean GROUP BY CUBE (year, district, primary_type) HAVING count(*) > 0
"""

ARREST_RATIO_CHANGE_BY_CAUSE_SQL = _C + """
, counts AS (
  SELECT *, n / sum(n) OVER (PARTITION BY year) AS share FROM (
    SELECT year, coalesce(primary_type, '(none)') AS category, any_value(primary_type) AS primary_type,
           count(*) AS n, count(*) FILTER (WHERE arrest) / count(*) AS rate
    FROM clean WHERE id IS NOT NULL GROUP BY year, category)),
years AS (SELECT DISTINCT a.year FROM counts a JOIN counts b ON b.year = a.year - 1),
pairs AS (SELECT DISTINCT y.year, category, c.primary_type FROM years y JOIN counts c ON c.year IN (y.year, y.year - 1)),
paired AS (
  SELECT p.year, p.primary_type, coalesce(a.share, 0) AS share1, coalesce(b.share, 0) AS share0,
         coalesce(a.rate, b.rate) AS rate1, coalesce(b.rate, a.rate) AS rate0
  FROM pairs p LEFT JOIN counts a ON a.year = p.year AND a.category = p.category
  LEFT JOIN counts b ON b.year = p.year - 1 AND b.category = p.category)
SELECT year, primary_type, 100 * (share1 - share0) * (rate0 + rate1) / 2 AS mix_effect, 100 * (rate1 - rate0) * (share0 + share1) / 2 AS rate_effect
FROM paired
"""
