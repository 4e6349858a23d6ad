"""Intraday time series per store. The window functions reuse the partitioning and sort order of cleaned readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlake.analytics.waits import peak_minute
from waitlake.operators.cleaning import cumulative_day_window, store_day_window
from waitlake.schemas import STORE_DAY_KEY

RUSH_WAIT_THRESHOLD = 60
# A gap between readings longer than this many minutes is treated as missing data.
MAX_INTERPOLATION_GAP = 60


def find_rush_periods(waits: DataFrame) -> DataFrame:
    """Find runs of consecutive readings with an announced wait of at least ``RUSH_WAIT_THRESHOLD``."""
    window = store_day_window()
    gap_minutes = F.col("minute") - F.lag("minute").over(window)
    continues_rush = (F.lag("wait_data").over(window) >= RUSH_WAIT_THRESHOLD) & (
        gap_minutes <= MAX_INTERPOLATION_GAP
    )
    return (
        waits.withColumn("begins", ~continues_rush.eqNullSafe(True))
        .filter(F.col("wait_data") >= RUSH_WAIT_THRESHOLD)
        .withColumn("episode_no", F.count_if("begins").over(cumulative_day_window()))
        .groupBy(*STORE_DAY_KEY, "episode_no")
        .agg(
            F.min("minute").alias("start_minute"),
            F.max("minute").alias("end_minute"),
            F.count("*").alias("n_readings"),
            F.max("wait_data").alias("peak_wait"),
            peak_minute().alias("peak_minute"),
        )
        .drop("episode_no")
    )


def resample(waits: DataFrame, step: int = 15) -> DataFrame:
    """Resample waits to multiples of ``step`` minutes between each store-day's first and last reading.

    Each reading is exploded into the grid points up to the next reading, which avoids a range join.
    """
    minute = F.col("minute")
    grid_minute = F.col("grid_minute")
    next_minute = F.col("next_minute")
    wait = F.col("wait_data").cast("double")
    next_wait = F.col("next_wait")
    grid_start = minute + F.pmod(-minute, step)
    grid_end = F.coalesce(next_minute - 1, minute)
    is_measured = grid_minute == minute
    can_interpolate = next_minute - minute <= MAX_INTERPOLATION_GAP
    interpolated_wait = wait + (next_wait - wait) * (grid_minute - minute) / (
        next_minute - minute
    )
    window = store_day_window()
    return (
        waits.withColumns(
            {
                "next_minute": F.lead(minute).over(window),
                "next_wait": F.lead(wait).over(window),
            }
        )
        .withColumn(
            "grid_minute",
            F.explode(
                F.when(
                    grid_start <= grid_end,
                    F.sequence(grid_start, grid_end, F.lit(step)),
                )
            ),
        )
        .select(
            *STORE_DAY_KEY,
            "grid_minute",
            F.when(is_measured, wait)
            .when(can_interpolate, interpolated_wait)
            .alias("wait"),
            F.when(is_measured, "measured")
            .when(can_interpolate, "interpolated")
            .otherwise("missing")
            .alias("origin"),
        )
    )


def compute_backlog(readings: DataFrame) -> DataFrame:
    """Compute outstanding tickets after each reading: tickets issued minus tickets called, clamped at zero.

    Each row folds over the day's changes so far. A running sum would be cheaper, but loses floating-point precision
    after a very large value.
    """
    net_change = F.coalesce("new_tickets_data", F.lit(0.0)) - F.coalesce(
        "calls_data", F.lit(0.0)
    )
    backlog = F.aggregate(
        "changes", F.lit(0.0), lambda acc, delta: F.greatest(acc + delta, F.lit(0.0))
    )
    return readings.withColumn(
        "changes", F.collect_list(net_change).over(cumulative_day_window())
    ).select(
        *STORE_DAY_KEY,
        F.col("minute").alias("minute_of_day"),
        F.round(backlog, 6).alias("backlog"),
    )


def compute_lagged_correlations(
    readings: DataFrame, lags: Sequence[int] = (0, 30, 60, 90)
) -> DataFrame:
    """For each store and lag, correlate new tickets with the wait exactly that many minutes later."""
    future_waits = [
        F.struct(
            F.lit(lag).alias("lag_minutes"),
            F.max("wait_data")
            .over(store_day_window().rangeBetween(lag, lag))
            .alias("wait"),
        )
        for lag in lags
    ]
    pairs = (
        readings.select(
            "store_id",
            F.col("new_tickets_data").alias("tickets"),
            F.array(*future_waits).alias("later"),
        )
        .select("store_id", "tickets", F.inline("later"))
        .dropna()
    )
    has_variance = (F.min("tickets") < F.max("tickets")) & (
        F.min("wait") < F.max("wait")
    )
    correlation = F.try_divide(
        F.covar_pop("tickets", "wait"), F.stddev_pop("tickets") * F.stddev_pop("wait")
    )
    return pairs.groupBy("store_id", "lag_minutes").agg(
        F.count("*").alias("n_pairs"),
        F.when(has_variance, F.round(correlation, 9)).alias("correlation"),
    )
