"""Nightly pipeline: refresh the store list, ingest the previous day and validate row counts."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlake.functions.columns import or_zero
from waitlake.operators.audit import decode_audit_answers
from waitlake.operators.backfill import DateRange
from waitlake.operators.catalog import store_ids
from waitlake.plans.backfill import collect_yesterday
from waitlake.plans.refresh import RefreshResult, refresh_store_list
from waitlake.sources.lake import Lake


@dataclass(frozen=True)
class NightlyResult:
    """The ``refresh`` result, and one row per store in the resulting store list.

    In ``stores``, ``action`` is the ingest outcome and ``n_rows`` is the stored row count. ``complete`` is whether
    that count matches the source's audit response, or null if there was no usable response.
    """

    refresh: RefreshResult
    stores: DataFrame


def run_nightly(
    lake: Lake,
    region_payloads: DataFrame,
    store_payloads: DataFrame,
    responses: DataFrame,
    audit_responses: DataFrame,
    run_at: datetime,
) -> NightlyResult:
    """Run the pipeline for the day before ``run_at``, using the existing store list if the refresh returns none."""
    previous_store_ids = store_ids(lake.stores.read_or_empty()).withColumn(
        "was_listed", F.lit(True)
    )
    refresh = refresh_store_list(lake, region_payloads, store_payloads)
    collection = collect_yesterday(lake, responses, run_at)

    day = DateRange.yesterday(run_at).first
    stored_counts = (
        lake.daily.read([day]).groupBy("store_id").agg(F.count("*").alias("n_rows"))
    )
    source_counts = (
        decode_audit_answers(audit_responses.filter(F.col("obs_date") == day))
        .filter(F.col("state") == "ok")
        .select("store_id", F.col("n_times").cast("bigint").alias("source_rows"))
    )
    stores = (
        collection.chunks.join(previous_store_ids, "store_id", "left")
        .join(stored_counts, "store_id", "left")
        .join(source_counts, "store_id", "left")
        .select(
            "store_id",
            F.col("was_listed").isNull().alias("is_new"),
            F.col("outcome").alias("action"),
            or_zero("n_rows"),
            "source_rows",
        )
        .withColumn("complete", F.col("n_rows") == F.col("source_rows"))
    )
    return NightlyResult(refresh, stores)
