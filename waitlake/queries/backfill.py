"""Queries on backfills, opening dates and the coverage of the stored history."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlake.operators import coverage
from waitlake.operators.backfill import (
    DateRange,
    chunk_grid,
    chunks_to_request,
    earliest_per_store,
    partially_saved_chunks,
    resolve_runs,
    split_runs_into_chunks,
    saved_chunks,
)
from waitlake.plans.backfill import backfill, update_open_dates
from waitlake.plans.reports import report
from waitlake.queries.inputs import (
    HISTORY_RANGE,
    load_dated_responses,
    load,
    create_working_lake,
)


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    date_range: DateRange,
    mode: str,
    **settings: bool
) -> DataFrame:
    lake = create_working_lake(spark, data_dir, "open_dates", "observations")
    return backfill(
        lake, load(spark, data_dir, "payloads"), date_range, mode, **settings
    ).chunks


def _load_observations_and_stores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "observations"), load(spark, data_dir, "stores")


def backfill_full(
    spark: SparkSession, data_dir: str, date_range: DateRange = HISTORY_RANGE
) -> DataFrame:
    """Backfill each store until its first empty chunk, and return the outcome per store and chunk."""
    return _run_backfill(spark, data_dir, date_range, "full")


def backfill_fastscan(
    spark: SparkSession, data_dir: str, date_range: DateRange = HISTORY_RANGE
) -> DataFrame:
    """Backfill using the known opening dates to prune older chunks, and return the outcome per store and chunk."""
    return _run_backfill(spark, data_dir, date_range, "fastscan")


def backfill_cautious(
    spark: SparkSession,
    data_dir: str,
    date_range: DateRange = HISTORY_RANGE,
    mode: str = "full",
) -> DataFrame:
    """Backfill without inferring opening dates from ``failed`` requests. Only complete chunks count as saved."""
    chunks = _run_backfill(
        spark, data_dir, date_range, mode, require_all_days=True, failed_as_empty=False
    )
    return chunks.replace("unanswered", "failed", "outcome")


def backfill_requests(
    spark: SparkSession, data_dir: str, date_range: DateRange = HISTORY_RANGE
) -> DataFrame:
    """Return the multi-day requests for a fastscan backfill: each store's unsaved chunks since its opening date."""
    stored, stores = _load_observations_and_stores(spark, data_dir)
    grid = chunk_grid(
        stores,
        load(spark, data_dir, "open_dates"),
        saved_chunks(stored, date_range),
        date_range,
    )
    return chunks_to_request(grid, "fastscan")


def merge_open_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each store's first stored day as its opening date if earlier, and return the saved dates and changes."""
    lake = create_working_lake(spark, data_dir, "open_dates")
    changes = update_open_dates(
        lake, earliest_per_store(load(spark, data_dir, "observations"), "obs_date")
    )
    return lake.known_open_dates().join(
        changes.select("store_id", "change"), "store_id"
    )


def plan_run_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request chunks for each collection run, newest first. Runs with invalid settings are logged."""
    runs = resolve_runs(load(spark, data_dir, "crawl_runs"))
    report(
        "Invalid run",
        runs.filter(F.col("problem").isNotNull()).select("run_id", "problem"),
        logging.WARNING,
    )
    return split_runs_into_chunks(runs)


def pending_requests(
    spark: SparkSession, data_dir: str, date_range: DateRange = HISTORY_RANGE
) -> DataFrame:
    """Return the unsaved store-days to fetch, excluding days before each store's opening date."""
    return coverage.days_to_request(
        *_load_observations_and_stores(spark, data_dir),
        load(spark, data_dir, "open_dates"),
        date_range
    )


def partly_saved_chunks(
    spark: SparkSession, data_dir: str, date_range: DateRange = HISTORY_RANGE
) -> DataFrame:
    """Return the chunks that a resumed backfill would skip as saved even though some of their days are missing."""
    return partially_saved_chunks(
        *_load_observations_and_stores(spark, data_dir), date_range
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's missing days as date ranges to request. ``ongoing`` flags stores that stopped reporting."""
    return coverage.find_coverage_gaps(load(spark, data_dir, "observations"))


def missing_day_causes(
    spark: SparkSession, data_dir: str, date_range: DateRange = HISTORY_RANGE
) -> DataFrame:
    """Classify the cause of each missing store-day based on the landed responses."""
    return coverage.explain_missing_days(
        *_load_observations_and_stores(spark, data_dir),
        load_dated_responses(spark, data_dir),
        date_range
    )


def region_day_coverage(
    spark: SparkSession, data_dir: str, date_range: DateRange = HISTORY_RANGE
) -> DataFrame:
    """Count how many of the expected stores reported, per region and day."""
    return coverage.coverage_by_region(
        *_load_observations_and_stores(spark, data_dir),
        load(spark, data_dir, "open_dates"),
        date_range
    )


def open_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each store's opening date against the store list and its stored history."""
    return coverage.check_open_dates(
        *_load_observations_and_stores(spark, data_dir),
        load(spark, data_dir, "open_dates")
    )
