"""Queries on landed responses and their ingestion into the daily table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlake.functions.clock import clock_minutes
from waitlake.functions.columns import or_zero
from waitlake.operators import merge
from waitlake.operators.catalog import join_known_stores
from waitlake.operators.coverage import requests_to_retry
from waitlake.operators.days import distinct_days
from waitlake.operators.redating import redate
from waitlake.operators.responses import (
    dated_readings,
    decode,
    is_rejected,
    explode_response_days,
)
from waitlake.plans.backfill import collect_yesterday
from waitlake.plans.ingest import MergeOptions, materialize_decoded, ingest
from waitlake.plans.maintenance import archive_superseded
from waitlake.plans.nightly import run_nightly
from waitlake.queries.inputs import (
    LAST_RUN_AT,
    load_dated_responses,
    load,
    load_refresh_tables,
    create_working_lake,
)
from waitlake.schemas import METRICS, READING_KEY


def ingest_yesterday(
    spark: SparkSession, data_dir: str, run_at: datetime = LAST_RUN_AT
) -> DataFrame:
    """Run the daily collection for the day before ``run_at`` and return all rows in the written partitions."""
    lake = create_working_lake(spark, data_dir, "observations")
    collection = collect_yesterday(lake, load(spark, data_dir, "payloads"), run_at)
    return merge.in_stored_order(lake.daily.read(distinct_days(collection.days)))


def ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed responses, including late corrections, and return all rows in the written partitions."""
    lake = create_working_lake(spark, data_dir, "observations")
    written_days = ingest(lake, load(spark, data_dir, "payloads"))
    return merge.in_stored_order(lake.daily.read(distinct_days(written_days)))


def ingest_restart(
    spark: SparkSession, data_dir: str, stop_before: date = date(2024, 3, 1)
) -> DataFrame:
    """Run a partial ingest, resume it from the table's state, and return a summary per written day."""
    lake = create_working_lake(spark, data_dir, "observations")
    responses = load(spark, data_dir, "payloads")
    first_run = ingest(lake, responses, MergeOptions(before=stop_before)).withColumn(
        "written_by", F.lit(1)
    )
    second_run = ingest(lake, responses, MergeOptions(resume=True)).withColumn(
        "written_by", F.lit(2)
    )
    written_days = first_run.unionByName(second_run).select(
        "obs_date", "written_by", "incoming_rows"
    )
    counts_before = (
        load(spark, data_dir, "observations")
        .groupBy("obs_date")
        .agg(F.count("*").alias("rows_before"))
    )
    totals_after = lake.daily.read(distinct_days(written_days)).groupBy("obs_date")
    totals_after = totals_after.agg(
        *merge.day_total_aggregates(), F.sum("wait_data").alias("wait_sum")
    )
    return (
        written_days.join(counts_before, "obs_date", "left")
        .join(totals_after, "obs_date")
        .select(
            "obs_date",
            "written_by",
            or_zero("rows_before"),
            "incoming_rows",
            "n_stores",
            "n_rows",
            "wait_sum",
        )
    )


def nightly_run(
    spark: SparkSession, data_dir: str, run_at: datetime = LAST_RUN_AT
) -> DataFrame:
    """Refresh the store list, ingest yesterday's data and validate its row counts. Return one row per store."""
    lake = create_working_lake(spark, data_dir, "stores", "observations")
    responses = load(spark, data_dir, "payloads")
    audits = load(spark, data_dir, "audit_payloads")
    return run_nightly(
        lake, *load_refresh_tables(spark, data_dir), responses, audits, run_at
    ).stores


def landed_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stores, distinct readings and total readings per day in the landed responses for known stores."""
    readings = dated_readings(
        join_known_stores(
            load_dated_responses(spark, data_dir), load(spark, data_dir, "stores")
        )
    )
    key_counts = readings.groupBy(*READING_KEY).count()
    return key_counts.groupBy("obs_date").agg(
        *merge.day_total_aggregates(), F.sum("count").alias("incoming_rows")
    )


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's state and length, quarantining those with ragged arrays or invalid values."""
    decoded = materialize_decoded(
        decode(load(spark, data_dir, "payloads")).drop("times", *METRICS)
    )
    create_working_lake(spark, data_dir).rejected_responses.add(
        decoded.filter(is_rejected())
    )
    return decoded.select("arrival", "store_id", "state", "n_times")


def date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, dated readings from all valid responses, flagging those before the requested range."""
    readings = dated_readings(
        load_dated_responses(spark, data_dir), keep=["chunk_start"]
    )
    before_range = (F.col("obs_date") < F.col("chunk_start")).alias("before_range")
    minutes = clock_minutes(F.col("obs_time")).alias("minutes")
    return readings.select(
        "arrival",
        "pos",
        "store_id",
        "obs_date",
        "obs_time",
        minutes,
        before_range,
        *METRICS
    )


def misdated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses whose day rollovers do not match their range, counting stored keys overwritten outside it."""
    return merge.find_misdated_responses(
        load_dated_responses(spark, data_dir), load(spark, data_dir, "observations")
    )


def redate_gapped_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings from multi-day responses, correcting dates shifted by gaps or out-of-order times."""
    return redate(
        *(
            load(spark, data_dir, name)
            for name in ["payloads", "observations", "open_dates"]
        )
    )


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an ingest, returning the rows it would insert and the existing values it would overwrite."""
    existing = load(spark, data_dir, "observations")
    incoming = materialize_decoded(
        join_known_stores(
            load_dated_responses(spark, data_dir), load(spark, data_dir, "stores")
        )
    )
    return merge.change_feed(
        existing,
        dated_readings(incoming),
        merge.store_day_sizes(existing, explode_response_days(incoming)),
    )


def source_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every metric value that the source revised between consecutive responses."""
    return merge.find_revisions(load(spark, data_dir, "payloads"))


def archive_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive superseded responses and return the status of each response in the kept and archived tables."""
    lake = create_working_lake(spark, data_dir)
    statuses = archive_superseded(lake, load(spark, data_dir, "payloads"))
    stored_responses = lake.kept_responses.read().unionByName(
        lake.archived_responses.read()
    )
    return stored_responses.select("arrival", "store_id").join(statuses, "arrival")


def retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests to retry because no usable response has landed."""
    return requests_to_retry(decode(load(spark, data_dir, "payloads")))
