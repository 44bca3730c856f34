"""Column builders for the cleaning rules."""

from blotter.functions.rules import (
    AREA_NUMBER_PATTERN,
    DISTRICT_PATTERN,
    INCIDENT_TIME_PATTERN,
    arrest_flag,
    district_number,
    hour_label,
    incident_time,
    normalized_primary_type,
    whole_number,
)

__all__ = [
    "AREA_NUMBER_PATTERN",
    "DISTRICT_PATTERN",
    "INCIDENT_TIME_PATTERN",
    "arrest_flag",
    "district_number",
    "hour_label",
    "incident_time",
    "normalized_primary_type",
    "whole_number",
]
