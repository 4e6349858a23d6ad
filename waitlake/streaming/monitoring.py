"""Streaming jobs that monitor hourly source health, each store's latest wait time, and consecutive failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waitlake.functions.clock import clock_minutes, is_time_of_day
from waitlake.functions.columns import with_pushdown_barrier
from waitlake.operators.responses import decode, is_rejected, with_day_boundaries
from waitlake.operators.streaks import STREAKS_SCHEMA, extend_streaks
from waitlake.plans.reports import log
from waitlake.schemas import METRICS
from waitlake.session import materialize
from waitlake.sources.lake import Lake
from waitlake.sources.storage import Snapshot
from waitlake.streaming.batches import BatchLog, start

ALERT_FAILURE_THRESHOLD = 3

_HEALTH_SCHEMA = (
    "hour_start TIMESTAMP_NTZ, n_responses BIGINT, n_ok BIGINT, n_empty BIGINT, n_failed BIGINT, "
    "n_rejected BIGINT, failure_share DOUBLE"
)
_BOARD_SCHEMA = (
    "store_id BIGINT, obs_date DATE, minute_of_day INT, arrival BIGINT, pos INT, "
    "wait_data BIGINT, actual_wait_data BIGINT, calls_data DOUBLE, new_tickets_data DOUBLE"
)


def hourly_health(lake: Lake) -> Snapshot:
    return Snapshot(lake.spark, lake.path("hourly_health"), _HEALTH_SCHEMA)


def follow_health(
    lake: Lake, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count responses by ``state`` and UTC fetch hour. The streaming state holds one row per hour."""

    def count_state(state: str) -> Column:
        return F.count_if(F.col("state") == state).alias(f"n_{state}")

    counts_df = (
        decode(responses)
        .groupBy(F.window("fetched_at", "1 hour"))
        .agg(
            F.count("*").alias("n_responses"),
            *map(count_state, ["ok", "empty", "failed"]),
            F.count_if(is_rejected()).alias("n_rejected"),
        )
        .withColumns(
            {
                "hour_start": F.col("window.start"),
                "failure_share": F.col("n_failed") / F.col("n_responses"),
            }
        )
    )

    def process_batch(hourly_df: DataFrame, _: int) -> None:
        # A year produces only 8,760 hourly rows, so a single file is enough.
        hourly_health(lake).replace(hourly_df.repartition(1))

    return start(lake, "health", counts_df, process_batch, every, "complete")


def latest_readings(lake: Lake) -> Snapshot:
    return Snapshot(lake.spark, lake.path("latest_readings"), _BOARD_SCHEMA)


def follow_latest_readings(
    lake: Lake, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain a snapshot of each store's latest announced wait time.

    Readings are ordered by event time and then by arrival, so a late backfill or a correction to an earlier day
    cannot overwrite a more recent reading.
    """
    table = latest_readings(lake)
    reading = F.struct("obs_date", "minute_of_day", "arrival", "pos", *METRICS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        combined_df = _get_latest_reading_per_response(
            with_day_boundaries(decode(batch_df))
        ).unionByName(table.read())
        table.replace(
            combined_df.groupBy("store_id")
            .agg(F.max(reading).alias("latest"))
            .select("store_id", "latest.*")
        )

    return start(lake, "latest_readings", responses, process_batch, every)


def _get_latest_reading_per_response(df: DataFrame) -> DataFrame:
    """Return each response's latest reading that has a valid time of day and a non-null wait time.

    The reading is selected without exploding the arrays, so a task sorts one row per response, not one per reading.
    """

    def get_daily_latest(start_pos: Column, day_index: Column) -> Column:
        def build_sort_key(pos: Column) -> Column:
            minutes = clock_minutes(F.get("times", pos)).alias("minute_of_day")
            return F.struct(
                F.date_add("oldest_date", day_index).alias("obs_date"),
                minutes,
                pos.alias("pos"),
            )

        positions = F.sequence(
            start_pos, F.coalesce(F.get("day_starts", day_index + 1), "n_times") - 1
        )
        sort_keys = F.transform(
            F.filter(positions, lambda pos: F.get("wait_data", pos).isNotNull()),
            build_sort_key,
        )
        return F.array_max(
            F.filter(sort_keys, lambda key: is_time_of_day(key["minute_of_day"]))
        )

    latest_df = df.withColumn(
        "latest",
        with_pushdown_barrier(F.array_max(F.transform("day_starts", get_daily_latest))),
    )
    metrics = (F.get(metric, F.col("latest.pos")).alias(metric) for metric in METRICS)
    return latest_df.filter(F.col("latest").isNotNull()).select(
        "store_id", "arrival", "latest.*", *metrics
    )


def _get_ended_streaks_log(lake: Lake) -> BatchLog:
    return BatchLog(lake.spark, lake.path("failure_streaks/ended"), STREAKS_SCHEMA)


def _get_active_streaks_table(lake: Lake, batch_id: int) -> Snapshot:
    """Return the table of streaks still active after ``batch_id``.

    Batches alternate between two tables, so a replayed batch can still read its input state.
    """
    return Snapshot(
        lake.spark,
        lake.path(f"failure_streaks/lasting_{batch_id % 2}"),
        f"{STREAKS_SCHEMA}, batch_id BIGINT",
    )


def follow_failure_streaks(
    lake: Lake, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track consecutive failures per store and warn while any active streak has reached ``ALERT_FAILURE_THRESHOLD``.

    Files must land in the arrival order of their responses. Order within a batch does not matter. An out-of-order
    batch is processed as if it had arrived last, and an error is logged.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = _get_active_streaks_table(lake, batch_id - 1).read()
        df = materialize(
            extend_streaks(state_df.filter(F.col("store_id").isNotNull()), batch_df)
        )
        has_ended = F.col("recovered_arrival").isNotNull()
        is_alert = F.col("n_failures") >= ALERT_FAILURE_THRESHOLD
        _get_ended_streaks_log(lake).append(df.filter(has_ended & is_alert), batch_id)
        active_df = df.filter(~has_ended).unionByName(
            _build_progress_row(state_df, batch_df), allowMissingColumns=True
        )
        _get_active_streaks_table(lake, batch_id).replace(
            active_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        if n_alerts := df.filter(~has_ended & is_alert).count():
            log.warning(
                "%d stores have failed at least %d times in a row",
                n_alerts,
                ALERT_FAILURE_THRESHOLD,
            )

    return start(lake, "failure_streaks", responses, process_batch, every)


def _build_progress_row(before: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Build a sentinel row, without a store ID, that holds the arrival high-water mark.

    This ensures the batch is recorded even if no streak is active.
    """
    previous_max, batch_min, new_max = (
        batch_df.select("arrival")
        .unionByName(before.select("last_arrival"), allowMissingColumns=True)
        .agg(
            F.max("last_arrival"),
            F.min("arrival"),
            F.max(F.coalesce("arrival", "last_arrival")),
        )
        .first()
    )
    if None not in (previous_max, batch_min) and batch_min <= previous_max:
        log.error(
            "Response %d landed after response %d. The failure streaks around it may be wrong.",
            batch_min,
            previous_max,
        )
    return batch_df.sparkSession.sql(
        "SELECT CAST(:last AS BIGINT) AS last_arrival", {"last": new_max}
    )


def failure_streaks(lake: Lake) -> DataFrame:
    """Return all streaks that reached ``ALERT_FAILURE_THRESHOLD``. ``recovered_arrival`` is null for active streaks."""
    active_df = (
        _get_active_streaks_table(lake, 0)
        .read()
        .unionByName(_get_active_streaks_table(lake, 1).read())
    )
    active_df = active_df.filter(
        F.col("batch_id") == active_df.agg(F.max("batch_id")).scalar()
    ).drop("batch_id")
    return (
        _get_ended_streaks_log(lake)
        .read()
        .unionByName(active_df.filter(F.col("n_failures") >= ALERT_FAILURE_THRESHOLD))
    )
