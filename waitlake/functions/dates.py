"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Store local time has a fixed UTC offset, with no daylight saving time.
UTC_OFFSET_HOURS = 8

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-mm-dd`` date, or return null if invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def previous_local_day(utc_timestamp: Column) -> Column:
    """Return the previous date in store local time, given a TIMESTAMP_NTZ in UTC."""
    return F.date_sub(
        (utc_timestamp + F.expr(f"INTERVAL {UTC_OFFSET_HOURS} HOURS")).cast("date"), 1
    )


def date_sequence(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or an empty array for a reversed range."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array())


def split_date_range(start: Column, end: Column, chunk_days: Column) -> Column:
    """Split an inclusive date range into an array of ``(chunk_start, chunk_end)``, newest first.

    Chunks are aligned to ``start``, so the newest may be partial. Returns null if the range is reversed or
    ``chunk_days`` is less than 1.
    """
    span_days = F.datediff(end, start)

    def build_chunk(offset: Column) -> Column:
        return F.struct(
            F.date_add(start, offset).alias("chunk_start"),
            F.date_add(
                start, offset + F.least(chunk_days - 1, span_days - offset)
            ).alias("chunk_end"),
        )

    offsets = F.sequence(
        F.lit(0), F.greatest(span_days, F.lit(0)), F.greatest(chunk_days, F.lit(1))
    )
    return F.when(
        (span_days >= 0) & (chunk_days >= 1),
        F.transform(F.reverse(offsets), build_chunk),
    )


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def is_weekend(day: Column) -> Column:
    return iso_weekday(day) >= 6
