"""Wait time analytics queries. All use cleaned readings; see ``operators.cleaning``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waitlake.analytics import intraday, prediction, profiles, regions, waits
from waitlake.analytics.imputation import impute_daily_waits
from waitlake.queries.inputs import load_clean_readings, load_announced_waits, load

FIRST_PREDICTED_DAY = date(2024, 3, 4)


def store_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each store-day: reporting hours, mean and peak wait, tickets issued and called."""
    return waits.compute_daily_stats(load_clean_readings(spark, data_dir))


def weekly_wait_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's typical and tail wait times by weekday and hour."""
    return waits.build_weekly_profile(load_announced_waits(spark, data_dir))


def best_time_to_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the half-hour lunch and dinner slots with the shortest wait at each store."""
    return waits.find_best_slots(load_announced_waits(spark, data_dir))


def quote_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's announced and actual waits, bucketed by announced wait length."""
    return waits.compute_quoted_wait_errors(load_announced_waits(spark, data_dir))


def wait_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's daily wait with its trailing week and the same weekday of the previous week."""
    return waits.compute_weekly_trend(load_announced_waits(spark, data_dir))


def opening_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track waits at new stores by weeks since opening, in cohorts by opening month."""
    return waits.compute_opening_cohort_waits(
        load_announced_waits(spark, data_dir), load(spark, data_dir, "open_dates")
    )


def wait_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store-days whose waits are outliers relative to the store's baseline."""
    return waits.find_outlier_days(load_announced_waits(spark, data_dir))


def region_wait_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate waits by region and day, with subtotals per region and per day and a grand total."""
    return regions.compute_wait_rollup(load_announced_waits(spark, data_dir))


def longest_wait_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three stores with the longest waits per region and day."""
    return regions.rank_stores_by_wait(
        load_announced_waits(spark, data_dir), load(spark, data_dir, "stores")
    )


def wait_percentile_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile rank of each reading's wait within its region and hour of day."""
    return regions.compute_wait_percentiles(load(spark, data_dir, "observations"))


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail waits per region and hour over the full history."""
    return regions.estimate_wait_quantiles(load_announced_waits(spark, data_dir))


def rush_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in each store-day when the announced wait stayed at an hour or more."""
    return intraday.find_rush_periods(load_announced_waits(spark, data_dir))


def resample_quarter_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all stores to a common 15-minute grid, filling short gaps."""
    return intraday.resample(load_announced_waits(spark, data_dir))


def queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count of outstanding tickets within each day."""
    return intraday.compute_backlog(load_clean_readings(spark, data_dir))


def ticket_wait_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged correlations between new tickets and wait time for each store."""
    return intraday.compute_lagged_correlations(load_clean_readings(spark, data_dir))


def impute_missing_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean wait for every store-day, observed or missing, from a store baseline and a day factor."""
    return impute_daily_waits(load_announced_waits(spark, data_dir))


def similar_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each store, find the five stores across the chain with the most similar intraday wait profiles."""
    return profiles.find_similar_stores(load_announced_waits(spark, data_dir))


def cluster_store_profiles(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Group stores into four clusters by normalized intraday profile, such as lunch-heavy or dinner-heavy."""
    return profiles.cluster_by_shape(load_announced_waits(spark, data_dir), seed=seed)


def predict_actual_wait(
    spark: SparkSession, data_dir: str, cutoff: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Predict the actual wait for each announced wait on or after ``cutoff``."""
    return prediction.predict_actual_waits(
        load_announced_waits(spark, data_dir), cutoff
    )


def forecast_hourly_wait(
    spark: SparkSession, data_dir: str, cutoff: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Forecast each store's hourly wait for the week from ``cutoff``, alongside historical means and actuals."""
    return prediction.forecast_hourly_waits(
        load_announced_waits(spark, data_dir), cutoff
    )


def predict_evening_rush(
    spark: SparkSession, data_dir: str, cutoff: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Predict the probability, as of mid-afternoon, that a store's evening wait reaches an hour, from ``cutoff`` on."""
    return prediction.predict_evening_rushes(
        load_announced_waits(spark, data_dir), cutoff
    )
