"""Clean stored readings for use by all downstream statistics and models."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waitlake.functions.clock import clock_minutes, minutes_to_hour, is_time_of_day
from waitlake.functions.columns import with_pushdown_barrier
from waitlake.functions.values import finite_or_null
from waitlake.operators.skew import deduplicate_hot_groups
from waitlake.schemas import STORE_DAY_KEY, TICKET_COUNT_COLUMNS


def clean_readings(stored: DataFrame) -> DataFrame:
    """Deduplicate to the last stored row per store, day and ``minute``, and add ``hour_of_day``.

    Rows without a valid time of day are dropped, and NaN and infinite values become null. A store-day has at most
    1,440 clean readings regardless of input size, so it is safe to use as a window partition. The result is partitioned
    by store-day and sorted by minute, so such a window needs no further shuffle or sort.
    """
    minute = F.col("minute")
    valid = stored.withColumn(
        "minute", with_pushdown_barrier(clock_minutes(F.col("obs_time")))
    ).filter(is_time_of_day(minute))
    valid = deduplicate_hot_groups(
        valid, STORE_DAY_KEY, [*STORE_DAY_KEY, "minute"], ["row_no"], counted=stored
    )
    next_minute = F.lead(minute).over(
        Window.partitionBy(*STORE_DAY_KEY).orderBy(minute, "row_no")
    )
    latest = (
        valid.withColumn("is_last", ~next_minute.eqNullSafe(minute))
        .filter("is_last")
        .drop("is_last")
    )
    finite_counts = {name: finite_or_null(F.col(name)) for name in TICKET_COUNT_COLUMNS}
    return latest.withColumns(finite_counts | {"hour_of_day": minutes_to_hour(minute)})


def readings_with_announced_wait(stored: DataFrame) -> DataFrame:
    """Return the clean readings with a non-null announced wait."""
    return clean_readings(stored).filter(F.col("wait_data").isNotNull())


def store_day_window() -> WindowSpec:
    """Return a window over clean readings, partitioned by store-day and ordered by minute."""
    return Window.partitionBy(*STORE_DAY_KEY).orderBy("minute")


def cumulative_day_window() -> WindowSpec:
    return store_day_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
