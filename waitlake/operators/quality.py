"""Data quality checks that run on stored rows without querying the source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitlake.functions.clock import clock_minutes, format_hhmm, is_time_of_day
from waitlake.functions.columns import any_of, with_pushdown_barrier
from waitlake.operators.cleaning import cumulative_day_window, store_day_window
from waitlake.operators.merge import replace_nan_with_null
from waitlake.operators.skew import (
    broadcast_if_small,
    apply_with_bounded_partitions,
    join_lookup,
    number_within,
    with_previous,
)
from waitlake.schemas import METRICS, READING_KEY, STORE_DAY_KEY
from waitlake.session import materialize

_NULL_COUNTS = dict(
    zip(["null_wait", "null_actual_wait", "null_calls", "null_new_tickets"], METRICS)
)


def profile_time_strings(stored: DataFrame) -> DataFrame:
    """Return each distinct time string with its minutes, canonical form and usage counts. Each is parsed only once."""
    usage = stored.groupBy("obs_time").agg(
        F.count("*").alias("n_rows"), F.count_distinct("store_id").alias("n_stores")
    )
    return usage.withColumn("minutes", clock_minutes(F.col("obs_time"))).select(
        "obs_time",
        "minutes",
        format_hhmm(F.col("minutes")).alias("canonical"),
        "n_rows",
        "n_stores",
    )


def daily_profile(stored: DataFrame) -> DataFrame:
    """Count duplicate keys, invalid times, out-of-order rows, and null and negative metrics per day."""
    minutes = F.col("minutes")
    is_valid_time = F.col("good_clock")
    violations = {
        "n_bad_clock": ~is_valid_time,
        "n_backward": is_valid_time & (minutes < F.col("previous")),
        **{name: F.col(metric).isNull() for name, metric in _NULL_COUNTS.items()},
        "n_negative": any_of(F.col(metric) < 0 for metric in METRICS),
    }

    def count_per_key(rows: DataFrame, hot: bool) -> DataFrame:
        rows = rows.withColumn(
            "minutes", with_pushdown_barrier(clock_minutes(F.col("obs_time")))
        )
        rows = rows.withColumn("good_clock", is_time_of_day(minutes))
        return (
            with_previous(
                rows,
                [*STORE_DAY_KEY, "good_clock"],
                ["row_no"],
                minutes,
                "previous",
                hot,
            )
            .groupBy(*READING_KEY)
            .agg(
                F.count("*").alias("n"),
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in violations.items()
                ),
            )
        )

    key_counts = apply_with_bounded_partitions(
        replace_nan_with_null(stored).select(*READING_KEY, "row_no", *METRICS),
        STORE_DAY_KEY,
        count_per_key,
    )
    return key_counts.groupBy("obs_date").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.col("n") - 1).alias("n_repeats"),
        *(F.sum(name).alias(name) for name in violations),
    )


def reporting_gaps(clean: DataFrame, max_gap_steps: int = 2) -> DataFrame:
    """Find intraday gaps longer than ``max_gap_steps`` times the store's most frequent reporting interval.

    Equal intervals within a day are aggregated first, so the per-store window shuffles only a few rows per day.
    """
    step = F.col("step")
    store_window = Window.partitionBy("store_id")
    frequency = F.sum(F.size("starts")).over(
        store_window.orderBy(step).rangeBetween(0, 0)
    )
    return (
        clean.withColumn(
            "step", F.lead("minute").over(store_day_window()) - F.col("minute")
        )
        .filter(step.isNotNull())
        .groupBy(*STORE_DAY_KEY, step)
        .agg(F.collect_list("minute").alias("starts"))
        .withColumn("frequency", frequency)
        .withColumn(
            "usual_step",
            F.first(step).over(store_window.orderBy(F.desc("frequency"), step)),
        )
        .filter(step > max_gap_steps * F.col("usual_step"))
        .withColumn("from_minute", F.explode("starts"))
        .select(
            *STORE_DAY_KEY,
            "from_minute",
            (F.col("from_minute") + step).alias("to_minute"),
            "usual_step",
        )
    )


def find_constant_runs(clean: DataFrame, min_readings: int = 4) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive readings with identical metrics and a positive wait."""
    values = F.struct(*METRICS)
    return (
        clean.withColumn(
            "begins", ~values.eqNullSafe(F.lag(values).over(store_day_window()))
        )
        .filter(F.col("wait_data") > 0)
        .withColumn("run_no", F.count_if("begins").over(cumulative_day_window()))
        .groupBy(*STORE_DAY_KEY, "run_no")
        .agg(
            F.min("minute").alias("start_minute"),
            F.max("minute").alias("end_minute"),
            F.count("*").alias("n_readings"),
            F.max("wait_data").alias("wait_data"),
        )
        .filter(F.col("n_readings") >= min_readings)
        .drop("run_no")
    )


def find_duplicate_days(stored: DataFrame) -> DataFrame:
    """Find store-days whose times and metrics, in stored order, duplicate an earlier day of the same store.

    To avoid collecting whole series, each row is hashed with its position and a day's hashes are XORed into a 128-bit
    fingerprint. The few days with matching fingerprints are then compared row by row.
    """
    value_columns = ["obs_time", *METRICS]

    def with_sequence_number(rows: DataFrame) -> DataFrame:
        return number_within(
            replace_nan_with_null(rows).select(
                *STORE_DAY_KEY, "row_no", *value_columns
            ),
            STORE_DAY_KEY,
            ["row_no"],
            "seq",
        )

    # xxhash64 skips nulls, so hash each column's null flag as well.
    hash_inputs = [
        "seq",
        *value_columns,
        *(F.col(name).isNull() for name in value_columns),
    ]
    fingerprints = (
        with_sequence_number(stored)
        .groupBy(*STORE_DAY_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.struct(
                *(F.bit_xor(F.xxhash64(F.lit(seed), *hash_inputs)) for seed in (1, 2))
            ).alias("fingerprint"),
        )
    )
    first_seen_date = F.min("obs_date").over(
        Window.partitionBy("store_id", "n_rows", "fingerprint")
    )
    candidates = materialize(
        fingerprints.select(
            *STORE_DAY_KEY, first_seen_date.alias("copy_of"), "n_rows"
        ).filter("copy_of < obs_date")
    )

    # In a true duplicate both days contain the same rows, so each row appears exactly twice.
    paired_days = candidates.select(
        "store_id",
        F.col("obs_date").alias("suspect"),
        F.explode(F.array("obs_date", "copy_of")).alias("obs_date"),
    )
    paired_days = broadcast_if_small(paired_days)
    paired_rows = with_sequence_number(
        join_lookup(stored, paired_days, STORE_DAY_KEY, "left_semi")
    )
    row_counts = (
        join_lookup(paired_rows, paired_days, STORE_DAY_KEY)
        .groupBy("store_id", "suspect", "seq", *value_columns)
        .count()
    )
    false_positives = (
        row_counts.filter("count != 2")
        .select("store_id", F.col("suspect").alias("obs_date"))
        .distinct()
    )
    return candidates.join(false_positives, STORE_DAY_KEY, "left_anti")
