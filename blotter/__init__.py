"""Incident analytics on Spark.

Loads multi-file incident extracts and an area lookup, cleans categories,
districts, years and timestamps with native Spark expressions, and reports
yearly, hourly, location, type, district and community figures as lazy
DataFrames.  Every function takes and returns DataFrames, so callers decide
where data comes from (CSV, Parquet, a table) and where results go.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
