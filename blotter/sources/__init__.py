"""Readers for incident extracts and the area lookup."""

from blotter.sources.extracts import (
    AREA_COLUMNS,
    INCIDENT_COLUMNS,
    column_name,
    infer_extract_schema,
    read_area_lookup,
    read_incident_extracts,
    read_table,
)

__all__ = [
    "AREA_COLUMNS",
    "INCIDENT_COLUMNS",
    "column_name",
    "infer_extract_schema",
    "read_area_lookup",
    "read_incident_extracts",
    "read_table",
]
