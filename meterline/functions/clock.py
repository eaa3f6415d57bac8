"""Date and time functions for wall-clock timestamps (``timestamp_ntz``).

``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These functions do not depend on that zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterline.functions.numeric import array_literal

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return signed seconds from ``start`` to ``end``, truncating both to whole seconds first."""
    return F.unix_timestamp(end) - F.unix_timestamp(start)


def parse_time(text: Column, time_format: str = TIME_FORMAT) -> Column:
    """Parse a string as a timestamp with second precision, returning null if it is invalid."""
    utc_timestamp = F.try_to_timestamp(
        F.concat(text, F.lit(" Z")), F.lit(f"{time_format} X")
    )
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.make_dt_interval(
        secs=F.unix_seconds(utc_timestamp)
    )


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as ``TIME_FORMAT``."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def day_name(timestamp: Column) -> Column:
    """Return the full English name of the weekday."""
    return F.element_at(array_literal(DAY_NAMES, "string"), F.weekday(timestamp) + 1)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )
