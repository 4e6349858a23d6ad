"""Queries that audit stored rows against the source or run data quality checks on them."""

from pyspark.sql import DataFrame, SparkSession

from waitlake.operators import audit, quality
from waitlake.operators.days import obs_date_in
from waitlake.plans.audit import (
    audit_everything,
    audit_sample,
    estimate_failure_rate,
    repair_store_days,
)
from waitlake.queries.inputs import (
    load_clean_readings,
    load_listed_days,
    load,
    create_working_lake,
)


def _load_stored_and_answers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    stored = load(spark, data_dir, "observations")
    return stored, audit.decode_audit_answers(
        load(spark, data_dir, "audit_payloads"), stored
    )


def audit_sampled(
    spark: SparkSession,
    data_dir: str,
    n_days: int = 5,
    n_stores: int = 10,
    seed: int = 2,
) -> DataFrame:
    """Return audit verdicts for a reproducible two-stage sample: first days, then stores within each day."""
    stored = load(spark, data_dir, "observations")
    responses = load(spark, data_dir, "audit_payloads")
    listed_days = load_listed_days(spark, data_dir)
    result = audit_sample(
        listed_days,
        lambda days: stored.filter(obs_date_in(days)),
        responses,
        n_days,
        n_stores,
        seed,
    )
    return result.verdicts.select(
        "obs_date", "store_id", "store_name", "region", "stored_rows", "verdict"
    )


def audit_all_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit verdict and first failure for every stored store-day."""
    result = audit_everything(
        load(spark, data_dir, "observations"), load(spark, data_dir, "audit_payloads")
    )
    return result.verdicts.drop("stored_value", "source_value")


def audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a quick audit, returning the store-days for which the source has no data or a different row count."""
    return audit.find_row_count_mismatches(*_load_stored_and_answers(spark, data_dir))


def audit_cell_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored cell that differs from the source."""
    return audit.cell_diffs(*_load_stored_and_answers(spark, data_dir))


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the store-days tested, passed and failed in a full audit, per day and overall."""
    return audit.summarize_verdicts_by_day(
        audit.verdicts(*_load_stored_and_answers(spark, data_dir))
    )


def reconcile_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store-days that differ from the source when matched on time of day, including those never saved."""
    return audit.reconcile(*_load_stored_and_answers(spark, data_dir))


def audit_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete store-days with no source data, overwrite mismatched ones from the source, and return the changes."""
    return repair_store_days(
        create_working_lake(spark, data_dir, "observations"),
        load(spark, data_dir, "audit_payloads"),
    )


def estimate_audit_failure_rate(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Estimate the fraction of store-days that would fail an audit, using a random sample."""
    stored = load(spark, data_dir, "observations")
    responses = load(spark, data_dir, "audit_payloads")
    return estimate_failure_rate(stored, responses, size, seed)


def clock_text_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored time strings to show which are malformed or split one minute into several keys."""
    return quality.profile_time_strings(load(spark, data_dir, "observations"))


def observation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each day for duplicate keys, invalid times, out-of-order rows, and missing or negative metrics."""
    return quality.daily_profile(load(spark, data_dir, "observations"))


def intraday_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intraday gaps in each store's readings, relative to its own reporting interval."""
    return quality.reporting_gaps(load_clean_readings(spark, data_dir))


def frozen_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which the source repeated the same stale reading with a non-empty queue."""
    return quality.find_constant_runs(load_clean_readings(spark, data_dir))


def copied_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store-days that duplicate an earlier day of the same store, a sign of incorrectly assigned dates."""
    return quality.find_duplicate_days(load(spark, data_dir, "observations"))
