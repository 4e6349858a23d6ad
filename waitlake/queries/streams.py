"""Queries that run a stream over all landed data and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlake.queries.inputs import create_working_lake
from waitlake.schemas import METRICS
from waitlake.sources.tables import read_table_stream, table_path
from waitlake.streaming import monitoring
from waitlake.streaming.audit import follow_audits, get_verdict_log
from waitlake.streaming.ingest import (
    follow_open_dates,
    follow_readings,
    open_dates_with_candidates,
)


def _read_landing_stream(
    spark: SparkSession, data_dir: str, name: str = "payloads"
) -> DataFrame:
    return read_table_stream(spark, table_path(data_dir, name), name)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses into an empty daily table and return its rows, each identifying its source response."""
    lake = create_working_lake(spark, data_dir)
    follow_readings(lake, _read_landing_stream(spark, data_dir)).awaitTermination()
    return lake.daily.read().select(
        "obs_date",
        "region",
        "store_id",
        "store_name",
        "obs_time",
        *METRICS,
        "arrival",
        F.col("pos").cast("int")
    )


def stream_open_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update opening dates as responses land and return them with the earliest candidate date seen."""
    lake = create_working_lake(spark, data_dir, "open_dates")
    follow_open_dates(lake, _read_landing_stream(spark, data_dir)).awaitTermination()
    return open_dates_with_candidates(lake)


def stream_crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of valid, empty, failed and unusable responses."""
    lake = create_working_lake(spark, data_dir)
    monitoring.follow_health(
        lake, _read_landing_stream(spark, data_dir)
    ).awaitTermination()
    return monitoring.hourly_health(lake).read()


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest wait reading for each store."""
    lake = create_working_lake(spark, data_dir)
    monitoring.follow_latest_readings(
        lake, _read_landing_stream(spark, data_dir)
    ).awaitTermination()
    return monitoring.latest_readings(lake).read().drop("pos")


def stream_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's streaks of three or more consecutive failures, with the response that ended each."""
    lake = create_working_lake(spark, data_dir)
    monitoring.follow_failure_streaks(
        lake, _read_landing_stream(spark, data_dir)
    ).awaitTermination()
    return monitoring.failure_streaks(lake)


def stream_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit refetched responses against the stored rows as they land and return the verdict log."""
    lake = create_working_lake(spark, data_dir, "observations")
    follow_audits(
        lake, _read_landing_stream(spark, data_dir, "audit_payloads")
    ).awaitTermination()
    return get_verdict_log(lake).read()
