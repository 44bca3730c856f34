"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs.

A stream that has consumed every row must equal the batch result over the
same rows, so these restate the batch reports.
"""

from blotter.operators.cleaning_sql import CLEAN_INCIDENTS_DEDUPLICATED_CTE
from blotter.operators.reports_sql import (
    DAILY_COUNTS_BY_DISTRICT_SQL,
    INCIDENTS_PER_YEAR_SQL,
    LOCATION_COUNTS_SQL,
)
from blotter.operators.updates_sql import APPLY_INCIDENT_UPDATES_SQL

STREAMING_INCIDENTS_PER_YEAR_SQL = INCIDENTS_PER_YEAR_SQL
STREAMING_LOCATION_COUNTS_SQL = LOCATION_COUNTS_SQL
STREAMING_DAILY_COUNTS_BY_DISTRICT_SQL = DAILY_COUNTS_BY_DISTRICT_SQL
STREAMING_DEDUPLICATED_YEARLY_COUNTS_SQL = CLEAN_INCIDENTS_DEDUPLICATED_CTE + """
SELECT year, CAST(count(*) AS BIGINT) AS n FROM clean GROUP BY year
"""
STREAM_INCIDENT_UPDATES_SQL = APPLY_INCIDENT_UPDATES_SQL
