"""Column expressions for the cleaning rules.

Every builder is safe on any input text under both ANSI and lenient
evaluation: bad values become NULL instead of raising, so Catalyst may place
filters in any order.  None of them depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

# District text: optional sign, digits, optionally a dot and more digits.
# The value is the integer part ('2.9' is 2, '11.' is 11).
DISTRICT_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?\z"

# Whole-number text for years and area numbers: optional sign and digits,
# optionally a dot followed by zeros only ('2005.0' is 2005, '25.5' is not).
AREA_NUMBER_PATTERN = r"^([+-]?[0-9]+)([.]0*)?\z"

# Incident time as exported: two-digit month, day, hour on the 12-hour clock.
INCIDENT_TIME_PATTERN = "MM/dd/yyyy hh:mm:ss a"
INCIDENT_TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M\z"

# Decimal text for coordinates: digits with an optional sign, dot and power of ten.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Offence category spellings merged into one category.
NON_CRIMINAL_SPELLINGS = ("NON - CRIMINAL", "NON-CRIMINAL", "NON-CRIMINAL (SUBJECT SPECIFIED)")
NON_CRIMINAL = "NON-CRIMINAL"
NARCOTIC_MARKER = "NARCOTIC"
NARCOTICS = "NARCOTICS"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _integer_text(c: Column, pattern: str) -> Column:
    return F.regexp_extract(c, pattern, 1).try_cast("int")


def district_number(c: Column | str, data_type=None) -> Column:
    """Integer district from text; NULL when not a number or outside INT.

    The text is trimmed of blanks; the integer part is kept, so '2.9' is 2 and
    ' 7 ' is 7.  Numeric input is converted with ``try_cast``.
    """
    c = _as_column(c)
    if isinstance(data_type, NumericType):
        return c.try_cast("int")
    return _integer_text(F.trim(c), DISTRICT_PATTERN)


def whole_number(c: Column | str, data_type=None) -> Column:
    """Integer from untrimmed whole-number text ('2005.0' is 2005); else NULL."""
    c = _as_column(c)
    if isinstance(data_type, NumericType):
        return F.when(c == F.floor(c), c.try_cast("int"))
    return _integer_text(c, AREA_NUMBER_PATTERN)


def finite_number(c: Column | str) -> Column:
    """Double from decimal text, blanks around it ignored; NULL for other text and numbers beyond the range."""
    text = F.trim(_as_column(c).cast("string"))
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def normalized_primary_type(c: Column | str) -> Column:
    """Merge the non-criminal spellings and every narcotic category.

    Matching is exact and case sensitive; NULL stays NULL.
    """
    c = _as_column(c)
    return (
        F.when(c.isin(*NON_CRIMINAL_SPELLINGS), F.lit(NON_CRIMINAL))
        .when(c.contains(NARCOTIC_MARKER), F.lit(NARCOTICS))
        .otherwise(c)
    )


def arrest_flag(c: Column | str, data_type=None) -> Column:
    """'true' / 'false' in any letter case to a boolean; anything else NULL."""
    c = _as_column(c)
    if isinstance(data_type, BooleanType):
        return c
    low = F.lower(c)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def incident_time(c: Column | str) -> Column:
    """Wall-clock timestamp (no zone) from the exported time text; NULL if invalid.

    Month, day and time must have two digits each and the year four, without
    signs.  ``try_to_timestamp`` screens the text without raising; the value itself is
    read by ``to_timestamp_ntz`` so that a daylight-saving gap in the session
    zone cannot move it.
    """
    c = _as_column(c)
    pattern = F.lit(INCIDENT_TIME_PATTERN)
    return F.when(
        c.rlike(INCIDENT_TIME_SHAPE) & F.try_to_timestamp(c, pattern).isNotNull(), F.to_timestamp_ntz(c, pattern)
    )


def hour_label(ts: Column | str) -> Column:
    """Two-digit hour of a wall-clock timestamp, '00' to '23'; NULL for NULL."""
    return F.lpad(F.hour(_as_column(ts)).cast("string"), 2, "0")
