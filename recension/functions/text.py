"""SQL literals and string formatting. Each function returns a Spark SQL string.

Timestamps are formatted by casting, because `date_format` converts through the session time zone and would
shift wall-clock times that fall in a daylight saving gap.
"""

from collections.abc import Iterable
from datetime import date, datetime


def string_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def timestamp_literal(timestamp: datetime) -> str:
    """Format a naive datetime as a TIMESTAMP_NTZ literal."""
    if timestamp.tzinfo is not None:
        raise ValueError("stored times have no zone; pass a naive datetime")
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def date_array_literal(days: Iterable[date]) -> str:
    """Format dates as a SQL array literal."""
    return f"CAST(array({', '.join(string_literal(day.isoformat()) for day in days)}) AS ARRAY<DATE>)"


def matches(value: str, pattern: str) -> str:
    """Test whether the regular expression matches the entire value."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({value} RLIKE {string_literal(anchored_pattern)})"


def to_display_string(value: str, data_type: str) -> str:
    """Format a value for reports: timestamps to the second, doubles to nine decimal places, nulls preserved."""
    if data_type == "timestamp_ntz":
        return f"substring_index(CAST({value} AS STRING), '.', 1)"
    if data_type == "double":
        return f"IF({value} IS NULL, NULL, format_string('%.9f', {value}))"
    return f"CAST({value} AS STRING)"


def to_canonical_string(value: str, data_type: str) -> str:
    """Cast to a string that two values share if and only if they are equal. Adding zero normalises -0.0 to 0.0."""
    return (
        f"CAST({value} + 0D AS STRING)"
        if data_type == "double"
        else f"CAST({value} AS STRING)"
    )


def to_iso_timestamp(value: str) -> str:
    """Format a timestamp as ISO 8601 without a time zone, with six fractional digits unless the fraction is zero."""
    iso_string = f"replace(CAST({value} AS STRING), ' ', 'T')"
    return f"IF(contains({iso_string}, '.'), rpad({iso_string}, 26, '0'), {iso_string})"
