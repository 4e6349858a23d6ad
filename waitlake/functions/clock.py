"""Parse and format clock times, which the source sends as plain strings such as ``10:05``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MALFORMED_MINUTES = -1
LAST_MINUTE = 24 * 60 - 1

_INTEGER_PATTERN = r" *[+-]?[0-9]{1,6} *"
_TIME_PATTERN = rf"\A{_INTEGER_PATTERN}:{_INTEGER_PATTERN}\z"
_HHMM_LIST_PATTERN = r"\A(?:[0-9][0-9]:[0-5][0-9],)*+\z"


def clock_minutes(text: Column) -> Column:
    """Parse ``H:M`` as ``60 * H + M`` without a range check. Return ``MALFORMED_MINUTES`` if parsing fails."""
    hours = F.substring_index(text, ":", 1).cast("int")
    minutes = F.substring_index(text, ":", -1).cast("int")
    return F.when(text.rlike(_TIME_PATTERN), hours * 60 + minutes).otherwise(
        MALFORMED_MINUTES
    )


def all_match_hhmm(times: Column) -> Column:
    """Check that every element of a non-empty array is zero-padded ``HH:MM``, using a single regex match."""
    joined = F.concat(F.array_join(times, ",", "?"), F.lit(","))
    return F.octet_length(F.regexp_extract(joined, _HHMM_LIST_PATTERN, 0)) == len(
        "HH:MM,"
    ) * F.size(times)


def is_time_of_day(minutes: Column) -> Column:
    return minutes.between(0, LAST_MINUTE)


def format_hhmm(minutes: Column) -> Column:
    """Format minutes since midnight as zero-padded ``HH:MM``, or return null if out of range."""
    return F.when(
        is_time_of_day(minutes),
        F.format_string("%02d:%02d", minutes_to_hour(minutes), minutes % 60),
    )


def minutes_to_hour(minutes: Column) -> Column:
    return F.floor(minutes / 60).cast("int")
