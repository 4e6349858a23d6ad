"""Quoted wait time statistics by store and day. All transformations expect cleaned readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlake.functions.dates import is_weekend, iso_weekday
from waitlake.operators.skew import first_per_key
from waitlake.schemas import STORE_DAY_KEY

# Inclusive bounds of each meal period, in minutes since midnight.
MEAL_PERIODS = {"lunch": (660, 839), "dinner": (1020, 1259)}
SLOT_MINUTES = 30

# Scale factor and outlier threshold for the modified z-score (Iglewicz and Hoaglin).
MAD_SCALE = 0.6745
OUTLIER_SCORE_THRESHOLD = 3.5


def peak_minute() -> Column:
    """Return an aggregate expression for the earliest minute with the maximum wait."""
    has_wait = F.col("wait_data").isNotNull()
    return -F.max(
        F.when(has_wait, F.struct("wait_data", (-F.col("minute")).alias("earliness")))
    )["earliness"]


def compute_daily_means(waits: DataFrame) -> DataFrame:
    """Compute ``mean_wait``, ``wait_sum`` and ``n_readings`` per store-day."""
    return waits.groupBy(*STORE_DAY_KEY).agg(
        F.avg("wait_data").alias("mean_wait"),
        F.sum(F.col("wait_data").cast("double")).alias("wait_sum"),
        F.count("*").alias("n_readings"),
    )


def compute_daily_stats(readings: DataFrame) -> DataFrame:
    """Compute reporting hours, mean and peak wait, and tickets issued and called per store-day."""
    return readings.groupBy(*STORE_DAY_KEY).agg(
        F.count("*").alias("n_readings"),
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
        F.avg("wait_data").alias("mean_wait"),
        F.max("wait_data").alias("max_wait"),
        peak_minute().alias("peak_minute"),
        F.avg("actual_wait_data").alias("mean_actual_wait"),
        F.sum("calls_data").alias("total_calls"),
        F.sum("new_tickets_data").alias("total_tickets"),
    )


def build_weekly_profile(waits: DataFrame) -> DataFrame:
    """Compute the mean, exact median and 90th percentile wait per store, weekday and hour.

    The collected arrays stay small because each group grows by at most 60 readings per week.
    """
    return (
        waits.groupBy(
            "store_id", iso_weekday(F.col("obs_date")).alias("weekday"), "hour_of_day"
        )
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("wait_data").alias("mean_wait"),
            F.sort_array(F.collect_list("wait_data")).alias("waits"),
        )
        .withColumns(
            {
                "median_wait": _interpolate_quantile(F.col("waits"), 0.5),
                "p90_wait": _interpolate_quantile(F.col("waits"), 0.9),
            }
        )
        .drop("waits")
    )


def _interpolate_quantile(sorted_values: Column, quantile: float) -> Column:
    """Return a quantile of a sorted array using linear interpolation."""
    index = quantile * (F.size(sorted_values) - 1)
    lower, upper = (
        F.get(sorted_values, round_fn(index).cast("int")).cast("double")
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (index - F.floor(index)) * (upper - lower)


def find_best_slots(waits: DataFrame) -> DataFrame:
    """Find the half-hour slot with the lowest mean wait per store and meal, separately for weekdays and weekends."""
    minute = F.col("minute")
    meal = F.coalesce(
        *(
            F.when(minute.between(*bounds), name)
            for name, bounds in MEAL_PERIODS.items()
        )
    )
    keys = ["store_id", "is_weekend", "meal"]
    meal_window = Window.partitionBy(*keys)
    slots = (
        waits.withColumns({"is_weekend": is_weekend(F.col("obs_date")), "meal": meal})
        .filter(F.col("meal").isNotNull())
        .groupBy(*keys, (minute - minute % SLOT_MINUTES).alias("best_slot"))
        .agg(
            F.sum(F.col("wait_data").cast("double")).alias("total"),
            F.count("*").alias("n"),
        )
        .select(
            *keys,
            "best_slot",
            (F.col("total") / F.col("n")).alias("best_wait"),
            (F.sum("total").over(meal_window) / F.sum("n").over(meal_window)).alias(
                "meal_wait"
            ),
        )
    )
    return first_per_key(slots, keys, ["best_wait", "best_slot"])


def compute_quoted_wait_errors(waits: DataFrame) -> DataFrame:
    """Compute error metrics for actual versus quoted waits, per store and quoted wait band."""
    quoted = F.col("wait_data")
    band = (
        F.when(quoted <= 0, "none")
        .when(quoted < 30, "short")
        .when(quoted < 60, "medium")
        .otherwise("long")
    )
    error = F.col("actual_wait_data").cast("double") - quoted
    return (
        waits.filter(F.col("actual_wait_data").isNotNull())
        .groupBy("store_id", band.alias("band"))
        .agg(
            F.count("*").alias("n_readings"),
            F.avg(error).alias("mean_error"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
            F.sqrt(F.avg(error * error)).alias("rms_error"),
            (F.count_if(F.col("actual_wait_data") > quoted) / F.count("*")).alias(
                "share_longer"
            ),
        )
    )


def compute_weekly_trend(waits: DataFrame) -> DataFrame:
    """Compute each store-day's mean wait, rolling mean over seven calendar days and week-over-week ratio."""
    store_window = Window.partitionBy("store_id").orderBy("day_no")
    rolling_7d = store_window.rangeBetween(-6, 0)
    lag_7d = store_window.rangeBetween(-7, -7)
    return (
        compute_daily_means(waits)
        .withColumn("day_no", F.unix_date("obs_date"))
        .select(
            *STORE_DAY_KEY,
            "mean_wait",
            (
                F.sum("wait_sum").over(rolling_7d)
                / F.sum("n_readings").over(rolling_7d)
            ).alias("mean_wait_7d"),
            F.count("*").over(rolling_7d).cast("int").alias("n_days_7d"),
            F.try_divide("mean_wait", F.max("mean_wait").over(lag_7d)).alias(
                "week_ratio"
            ),
        )
    )


def compute_opening_cohort_waits(waits: DataFrame, open_dates: DataFrame) -> DataFrame:
    """Compute the mean wait by opening month and weeks since opening.

    Stores with the earliest opening date are excluded: it marks the start of the source's history, not an opening.
    """
    openings = open_dates.filter(
        F.col("earliest_date") > open_dates.agg(F.min("earliest_date")).scalar()
    )
    age = F.datediff("obs_date", "earliest_date")
    return (
        compute_daily_means(waits)
        .join(openings, "store_id")
        .filter(age >= 0)
        .groupBy(
            F.trunc("earliest_date", "month").alias("cohort_month"),
            F.floor(age / 7).cast("int").alias("week_no"),
        )
        .agg(
            F.count_distinct("store_id").alias("n_stores"),
            F.sum("n_readings").alias("n_readings"),
            (F.sum("wait_sum") / F.sum("n_readings")).alias("mean_wait"),
        )
    )


def find_outlier_days(waits: DataFrame, min_days: int = 5) -> DataFrame:
    """Find store-days whose mean wait is an outlier for that store, scoring weekdays and weekends separately."""
    peer_window = Window.partitionBy("store_id", "is_weekend")
    deviation = F.col("mean_wait") - F.col("usual_wait")
    return (
        compute_daily_means(waits)
        .withColumn("is_weekend", is_weekend(F.col("obs_date")))
        .withColumns(
            {
                "usual_wait": F.median("mean_wait").over(peer_window),
                "n_days": F.count("*").over(peer_window),
            }
        )
        .withColumn("spread", F.median(F.abs(deviation)).over(peer_window))
        .withColumn("score", F.try_divide(MAD_SCALE * deviation, F.col("spread")))
        .filter(
            (F.col("n_days") >= min_days) & (F.abs("score") > OUTLIER_SCORE_THRESHOLD)
        )
        .select(*STORE_DAY_KEY, "mean_wait", "usual_wait", "spread", "score")
    )
