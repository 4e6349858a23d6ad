"""Upsert new readings into stored readings and track the resulting changes.

A reading is keyed by store, day and exact time string: ``9:05`` and ``09:05`` are distinct, and a null time is a valid
key value. For each key, the last row to arrive replaces the entire row, including nulls. The result does not depend
on merge order, so reruns and replays are idempotent.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlake.functions.columns import any_of, or_zero
from waitlake.functions.values import nan_to_null
from waitlake.operators.days import distinct_days
from waitlake.operators.layout import repartition_by_day_bucket
from waitlake.operators.responses import (
    dated_readings,
    decode,
    explode_response_days,
    unpack_readings,
    with_day_boundaries,
)
from waitlake.operators.skew import (
    ROW_WEIGHT_COLUMN,
    apply_with_bounded_partitions,
    last_per_key,
    join_lookup,
    number_within,
    apply_with_skew_split,
    with_previous,
)
from waitlake.schemas import (
    METRICS,
    READING_KEY,
    REQUEST_KEY,
    STORE_DAY_KEY,
    TICKET_COUNT_COLUMNS,
)
from waitlake.session import materialize

LANDING_ORDER = ["arrival", "pos"]


def replace_nan_with_null(stored: DataFrame) -> DataFrame:
    return stored.withColumns(
        {name: nan_to_null(F.col(name)) for name in TICKET_COUNT_COLUMNS}
    )


def deduplicate_readings(
    rows: DataFrame,
    keep_duplicates: Column | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Keep the latest row per key, except where ``keep_duplicates`` is true. ``rows`` has the daily table schema.

    ``rows`` is fully scanned once. Each day is bucketed and sorted by store, so a single shuffle handles both
    deduplication and file layout. A store-day's rows compress well together, so only skewed store-days are split.
    See ``apply_with_skew_split`` for ``counted``.
    """
    counted = rows if counted is None else counted
    dedup_key = ["obs_date", "store_id", "obs_time"]
    if keep_duplicates is not None:
        rows = rows.withColumn(
            "copy", F.when(keep_duplicates, F.struct(*LANDING_ORDER))
        )
        dedup_key.append("copy")

    def deduplicate_if_hot(df: DataFrame, is_hot: bool) -> DataFrame:
        return (
            last_per_key(df, dedup_key, LANDING_ORDER) if is_hot else df
        ).withColumn("hot", F.lit(is_hot))

    row_hash = F.when(F.col("hot"), F.xxhash64(*dedup_key)).otherwise(
        F.xxhash64(*STORE_DAY_KEY)
    )
    bucketed = repartition_by_day_bucket(
        apply_with_skew_split(rows, STORE_DAY_KEY, deduplicate_if_hot, counted),
        row_hash,
        counted,
    )
    return last_per_key(bucketed, [*dedup_key, "bucket"], LANDING_ORDER).drop(
        "copy", "hot", "bucket"
    )


def drop_superseded(days: DataFrame, repairs: DataFrame) -> DataFrame:
    """Keep the rows from ``explode_response_days`` that arrived after all repairs of their store-day."""
    cutoffs = repairs.groupBy(*STORE_DAY_KEY).agg(
        F.max("superseded_arrival").alias("superseded_arrival")
    )
    newer = join_lookup(days, cutoffs, STORE_DAY_KEY, "left").filter(
        "superseded_arrival IS NULL OR arrival > superseded_arrival"
    )
    return newer.drop("superseded_arrival")


def in_stored_order(stored: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the user-facing columns and add ``seq``, the 0-based row number within each store-day."""
    seq = F.col("seq").cast("int").alias("seq")
    numbered = apply_with_bounded_partitions(
        stored,
        STORE_DAY_KEY,
        lambda rows, is_hot: number_within(
            rows, STORE_DAY_KEY, ["row_no"], "seq", is_hot
        ),
    )
    return numbered.select(
        "obs_date",
        "region",
        "store_id",
        "store_name",
        seq,
        "obs_time",
        *METRICS,
        *extra_cols,
    )


def find_changed_days(
    stored: DataFrame, incoming: DataFrame, counted: DataFrame | None = None
) -> set[date]:
    """Return the days a merge would change: those where a key is new, has a newer response or has stored duplicates.

    See ``apply_with_skew_split`` for ``counted``.
    """
    old = stored.select(
        *READING_KEY, F.col("arrival").alias("old"), F.lit(1).alias("n_stored")
    )
    new = incoming.select(*READING_KEY, F.col("arrival").alias("new"))

    def aggregate_by_key(rows: DataFrame, _: bool) -> DataFrame:
        return rows.groupBy(*READING_KEY).agg(
            F.count("n_stored").alias("n_stored"),
            F.max("old").alias("old"),
            F.max("new").alias("new"),
        )

    key_stats = apply_with_bounded_partitions(
        old.unionByName(new, allowMissingColumns=True),
        STORE_DAY_KEY,
        aggregate_by_key,
        counted,
    )
    return distinct_days(
        key_stats.filter("n_stored != 1 OR NOT greatest(old, new) <=> old")
    )


def day_total_aggregates() -> list[Column]:
    return [
        F.count_distinct("store_id").alias("n_stores"),
        F.count("*").alias("n_rows"),
    ]


def day_totals(stored: DataFrame) -> DataFrame:
    """Count the distinct stores and total rows per day."""
    return stored.groupBy("obs_date").agg(*day_total_aggregates())


def store_day_sizes(stored: DataFrame, days: DataFrame) -> DataFrame:
    """Build row weights for ``counted`` from stored rows and ``explode_response_days``, without unpacking readings."""
    incoming = days.select(*STORE_DAY_KEY, F.col("n_readings").alias(ROW_WEIGHT_COLUMN))
    return incoming.unionByName(
        stored.select(*STORE_DAY_KEY, F.lit(1).alias(ROW_WEIGHT_COLUMN))
    )


def change_feed(
    stored: DataFrame, readings: DataFrame, counted: DataFrame | None = None
) -> DataFrame:
    """Preview merging ``readings``: return an ``insert`` per new key and an ``update`` per key with changed metrics.

    One aggregation finds the latest row on each side, so there is no join and only one shuffle. Most keys have too few
    duplicates to justify a pre-shuffle sort, so only skewed store-days use map-side aggregation. See
    ``apply_with_skew_split`` for ``counted``.
    """
    new = readings.select(*READING_KEY, *LANDING_ORDER, *METRICS)
    old = replace_nan_with_null(stored).select(*READING_KEY, "row_no", *METRICS)
    is_new = F.col("pos").isNotNull()

    def get_latest_per_side(rows: DataFrame, _: bool) -> DataFrame:
        return rows.groupBy(*READING_KEY).agg(
            F.max(F.when(is_new, F.struct(*LANDING_ORDER, *METRICS))).alias("new"),
            F.max(F.when(~is_new, F.struct("row_no", *METRICS))).alias("old"),
        )

    latest = apply_with_bounded_partitions(
        new.unionByName(old, allowMissingColumns=True),
        STORE_DAY_KEY,
        get_latest_per_side,
        counted,
    )
    is_insert = F.col("old").isNull()
    has_changes = any_of(
        ~F.col("new")[metric].eqNullSafe(F.col("old")[metric]) for metric in METRICS
    )
    return latest.filter(F.col("new").isNotNull() & (is_insert | has_changes)).select(
        "obs_date",
        "store_id",
        "obs_time",
        F.when(is_insert, "insert").otherwise("update").alias("change"),
        "new.arrival",
        *(f"new.{metric}" for metric in METRICS),
        *(F.col("old")[metric].alias(f"old_{metric}") for metric in METRICS),
    )


def find_revisions(responses: DataFrame) -> DataFrame:
    """Return one row per metric value that changed between consecutive responses containing the same key."""

    def add_previous_reading(response_subset: DataFrame, is_hot: bool) -> DataFrame:
        readings = dated_readings(with_day_boundaries(decode(response_subset)))
        readings = readings if is_hot else readings.repartition(*READING_KEY)
        readings = last_per_key(readings, [*READING_KEY, "arrival"], ["pos"])
        return with_previous(
            readings,
            READING_KEY,
            ["arrival"],
            F.struct("arrival", *METRICS),
            "previous",
            is_hot,
        )

    pairs = apply_with_skew_split(responses, ["store_id"], add_previous_reading)
    previous = F.col("previous")
    metric_changed = {
        metric: ~previous[metric].eqNullSafe(F.col(metric)) for metric in METRICS
    }
    metric_diffs = [
        F.struct(
            F.lit(metric).alias("metric"),
            previous["arrival"].alias("previous_arrival"),
            previous[metric].cast("double").alias("old_value"),
            F.col(metric).cast("double").alias("new_value"),
            metric_changed[metric].alias("changed"),
        )
        for metric in METRICS
    ]
    revised = pairs.filter(previous.isNotNull() & any_of(metric_changed.values()))
    return (
        revised.select(*READING_KEY, "arrival", F.inline(F.array(*metric_diffs)))
        .filter("changed")
        .drop("changed")
    )


def classify_response_retention(dated_responses: DataFrame) -> DataFrame:
    """Return each ``arrival`` with its retention status and ``n_live``, the number of keys for which it is the latest.

    ``live``        contains the latest reading for at least one key
    ``answer``      is the latest non-failed response to its request, which backfills rely on
    ``unanswered``  all responses to its request failed, so the request still needs a retry
    ``archived``    none of the above
    """
    latest_arrivals = (
        dated_readings(dated_responses)
        .groupBy(*READING_KEY)
        .agg(F.max("arrival").alias("arrival"))
    )
    live_counts = latest_arrivals.groupBy("arrival").agg(F.count("*").alias("n_live"))
    latest_non_failed = (
        dated_responses.filter("state != 'failed'")
        .groupBy(*REQUEST_KEY)
        .agg(F.max("arrival").alias("answer"))
    )
    status = (
        F.when(F.col("n_live") > 0, "live")
        .when(F.col("arrival") == F.col("answer"), "answer")
        .when(F.col("answer").isNull(), "unanswered")
        .otherwise("archived")
    )
    responses = join_lookup(
        dated_responses.select("arrival", *REQUEST_KEY),
        latest_non_failed,
        REQUEST_KEY,
        "left",
    )
    return responses.join(live_counts, "arrival", "left").select(
        "arrival", status.alias("standing"), or_zero("n_live")
    )


def find_misdated_responses(dated_responses: DataFrame, stored: DataFrame) -> DataFrame:
    """Find the ``ok`` responses that contain more (``spill``) or fewer (``short``) days than requested.

    ``n_spilled`` counts readings dated before the requested range; ``n_collisions`` counts how many match a stored key.
    """
    misdated = materialize(
        dated_responses.filter(F.col("oldest_date") != F.col("chunk_start")).drop(
            "body", "numbers"
        )
    )
    early_days = explode_response_days(misdated).filter(
        F.col("obs_date") < F.col("chunk_start")
    )
    join_key = F.struct(*READING_KEY).alias("key")
    early_readings = unpack_readings(early_days, ["arrival", *STORE_DAY_KEY]).select(
        "arrival", join_key
    )
    overlapping_rows = join_lookup(
        stored, early_days.select(*STORE_DAY_KEY).distinct(), STORE_DAY_KEY, "left_semi"
    )
    counts = (
        join_lookup(
            early_readings,
            overlapping_rows.select(join_key, F.lit(1).alias("hit")).distinct(),
            ["key"],
            "left",
        )
        .groupBy("arrival")
        .agg(F.count("*").alias("n_spilled"), F.count("hit").alias("n_collisions"))
    )
    return misdated.join(counts, "arrival", "left").select(
        "arrival",
        "store_id",
        F.when(F.col("oldest_date") < F.col("chunk_start"), "spill")
        .otherwise("short")
        .alias("kind"),
        "oldest_date",
        (F.datediff("chunk_end", "chunk_start") + 1).alias("days_requested"),
        (F.datediff("chunk_end", "oldest_date") + 1).alias("days_found"),
        or_zero("n_spilled"),
        or_zero("n_collisions"),
    )
