"""Ingest landed responses into the daily table."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlake.operators.catalog import left_join_known_stores
from waitlake.operators.days import distinct_days, obs_date_in
from waitlake.operators.merge import (
    day_totals,
    find_changed_days,
    deduplicate_readings,
    drop_superseded,
    store_day_sizes,
)
from waitlake.operators.responses import (
    decode,
    is_rejected,
    explode_response_days,
    unpack_readings,
    with_day_boundaries,
)
from waitlake.operators.skew import broadcast_if_small
from waitlake.plans.reports import report
from waitlake.schemas import STORE_DAY_KEY
from waitlake.session import materialize
from waitlake.sources.daily_table import to_table_schema
from waitlake.sources.lake import Lake


@dataclass(frozen=True)
class MergeOptions:
    """Options for merging new readings into the daily table.

    ``before``              write only the days before this date, and leave the rest to a later run
    ``resume``              detect partitions that already contain these readings, and skip rewriting them
    ``dedup_new_days``      if false, write new partitions as received, including duplicate keys
    ``replace_unreadable``  discard a partition's corrupt files instead of failing on them
    """

    before: date | None = None
    resume: bool = False
    dedup_new_days: bool = True
    replace_unreadable: bool = False


def ingest(
    lake: Lake, responses: DataFrame, options: MergeOptions = MergeOptions()
) -> DataFrame:
    """Merge every ``ok`` response of a listed store into the daily table, and quarantine rejected responses.

    Returns the report from ``merge_responses``. Ingestion is idempotent.
    """
    dated_responses = with_day_boundaries(decode(responses)).filter(
        (F.col("state") == "ok") | is_rejected()
    )
    dated_responses = materialize_decoded(
        left_join_known_stores(dated_responses, lake.store_list())
    )
    lake.rejected_responses.add(dated_responses.filter(is_rejected()))
    return merge_responses(lake, dated_responses.filter("is_listed"), options)


def drop_non_rejected_bodies(decoded: DataFrame) -> DataFrame:
    """Drop ``numbers``, and keep ``body`` only for rejected responses, which need it for the quarantine."""
    return decoded.drop("numbers").withColumn(
        "body", F.when(is_rejected(), F.col("body"))
    )


def materialize_decoded(dated_responses: DataFrame) -> DataFrame:
    """Materialize decoded responses so that downstream steps do not decode them again."""
    return materialize(drop_non_rejected_bodies(dated_responses))


def merge_responses(
    lake: Lake, dated_responses: DataFrame, options: MergeOptions
) -> DataFrame:
    """Upsert readings from responses enriched with day boundaries, store name and region.

    Only partitions that receive readings are read and rewritten. Repaired store-days are preserved until a newer
    response arrives. Returns one row per written day: ``incoming_rows`` before deduplication, and the day's
    ``n_stores`` and ``n_rows`` after the merge.
    """
    table, response_days = lake.daily, explode_response_days(dated_responses)
    table.finish_stopped_write()
    if options.before:
        response_days = response_days.filter(F.col("obs_date") < options.before)
    if has_repairs := lake.repairs.exists():
        response_days = drop_superseded(response_days, lake.repairs.read())
    incoming_counts = response_days.groupBy("obs_date").agg(
        F.sum("n_readings").alias("incoming_rows")
    )
    incoming_counts, count_rows = report("Readings received", incoming_counts)
    affected_days = {row["obs_date"] for row in count_rows}
    preserved_repairs = (
        _untouched_repaired_store_days(lake, response_days, affected_days)
        if has_repairs
        else None
    )

    def get_incoming_readings(days: set[date]) -> DataFrame:
        selected = response_days.filter(obs_date_in(days))
        return to_table_schema(
            unpack_readings(
                selected, ["arrival", *STORE_DAY_KEY, "store_name", "region"]
            )
        )

    def get_stored_readings(days: set[date]) -> DataFrame:
        rows = table.read(days, skip_unreadable=options.replace_unreadable).drop(
            "row_no"
        )
        return (
            rows.withColumn("settled", F.lit(None))
            if preserved_repairs is None
            else rows.join(preserved_repairs, STORE_DAY_KEY, "left")
        )

    if options.resume and (
        ingested_days := distinct_days(
            get_stored_readings(affected_days).filter(F.col("arrival").isNotNull())
        )
    ):
        stored = get_stored_readings(ingested_days).filter("settled IS NULL")
        sizes = store_day_sizes(
            stored, response_days.filter(obs_date_in(ingested_days))
        )
        affected_days -= ingested_days - find_changed_days(
            stored, get_incoming_readings(ingested_days), sizes
        )
    if affected_days:
        stored = get_stored_readings(affected_days)
        skip_dedup_days = (
            set()
            if options.dedup_new_days
            else affected_days - set(table.days(affected_days))
        )
        keep_duplicates = (
            obs_date_in(skip_dedup_days) | F.col("settled").isNotNull()
            if skip_dedup_days or has_repairs
            else None
        )
        sizes = store_day_sizes(
            stored, response_days.filter(obs_date_in(affected_days))
        )
        rows = stored.unionByName(
            get_incoming_readings(affected_days), allowMissingColumns=True
        )
        table.write_arranged(deduplicate_readings(rows, keep_duplicates, sizes))
    totals = incoming_counts.select("obs_date", "incoming_rows").join(
        day_totals(table.read(affected_days)), "obs_date"
    )
    return report("Day written", totals).frame


def _untouched_repaired_store_days(
    lake: Lake, response_days: DataFrame, affected_days: set[date]
) -> DataFrame:
    """Return the repaired store-days in ``affected_days`` that receive no new readings."""
    repaired = (
        lake.repairs.read()
        .filter(obs_date_in(affected_days))
        .select(*STORE_DAY_KEY)
        .distinct()
    )
    untouched = repaired.join(
        response_days.select(*STORE_DAY_KEY).distinct(), STORE_DAY_KEY, "left_anti"
    )
    return broadcast_if_small(materialize(untouched.withColumn("settled", F.lit(True))))
