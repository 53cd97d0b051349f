"""Lenient, JVM-side parsing of sensor values and timestamps.

Raw readings carry every value as text. These expressions turn that text into
typed columns without Python: anything that does not follow the accepted
forms becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent: "21.5", "-3", "2.1e1".
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An optional sign and "inf" or "infinity", in any case.
INFINITY_PATTERN = r"^[+-]?(?i)(inf|infinity)\z"

# yyyy-MM-dd, "T" or one space, HH:mm:ss, up to six fraction digits, then
# optionally "Z" or an offset +HH:MM / -HH:MM.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sensor(c: Column | str) -> Column:
    """Text to double, or null when the text is not a number.

    Spaces and tabs around the value are ignored. Infinity is accepted in the
    spellings above; "NaN", booleans, type suffixes such as "1d" and empty
    text are missing values.
    """
    text = F.btrim(_col(c), F.lit(" \t"))
    return (
        F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
        .when(
            text.rlike(INFINITY_PATTERN),
            F.when(text.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))),
        )
        .otherwise(F.lit(None).cast("double"))
    )


def parse_timestamp(c: Column | str) -> Column:
    """ISO-8601-like text to a UTC timestamp, or null.

    Text without a zone is read as UTC, whatever the session time zone. An
    impossible date or time (month 13, 24:00) gives null.
    """
    text = _col(c)
    zoned = F.when(text.rlike(ZONE_SUFFIX_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_PATTERN), zoned.try_cast("timestamp")).otherwise(
        F.lit(None).cast("timestamp")
    )


def utc_day(ts: Column | str) -> Column:
    """yyyy-MM-dd of a timestamp (the session time zone is UTC in every job)."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def utc_hour(ts: Column | str) -> Column:
    """Two-digit hour of a timestamp."""
    return F.date_format(_col(ts), "HH")


def hour_start(dt: Column | str, hour: Column | str) -> Column:
    """Start of a landing hour as a timestamp, from its day and hour strings."""
    return F.concat(_col(dt), F.lit("T"), _col(hour), F.lit(":00:00Z")).try_cast("timestamp")


def hour_start_text(dt: Column | str, hour: Column | str) -> Column:
    """Start of a landing hour as ISO-8601 UTC text, e.g. 2024-03-06T05:00:00Z."""
    return F.concat(_col(dt), F.lit("T"), _col(hour), F.lit(":00:00Z"))
