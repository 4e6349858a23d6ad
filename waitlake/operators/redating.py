"""Recover the correct dates of readings in multi-day responses.

Ingest counts days backwards from the end of the range, one for each time the clock goes back. A day without data,
an outlier time, or a malformed time at a day boundary therefore shifts all earlier days. This module corrects that:

1. Days are split on a rolling median of the valid times, which is robust to a single outlier. Days beyond the number
   requested need a backward jump comparable to an overnight one; dates then count back from the end of the range.
2. If there are fewer days than requested, each day is scored against every candidate date using the rows stored for
   that date, empty single-day responses, and the store's opening date.
3. The ascending dates with the best total score are chosen. Without evidence the later date is used, as in ingest.
4. The median smooths away very short days. So if ingest's days fill the range exactly and none starts at a clear
   outlier, ingest's dates are kept unless the new dates match more stored rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlake.functions.clock import clock_minutes, is_time_of_day
from waitlake.functions.columns import with_pushdown_barrier
from waitlake.operators.merge import replace_nan_with_null
from waitlake.operators.responses import (
    decode,
    latest_answers,
    explode_response_days,
    unpack_readings,
    with_day_boundaries,
)
from waitlake.operators.skew import join_lookup
from waitlake.schemas import METRICS, READING_KEY, REQUEST_KEY, STORE_DAY_KEY
from waitlake.session import materialize

# A day matches a stored day if more than this fraction of the shorter one has the same times and metrics.
MATCH_SHARE = 0.5
# Score penalty for assigning readings to a date that was reported empty or precedes the store's opening.
DOUBT = 0.2

_TIE_BREAK = 1e-6


def redate(responses: DataFrame, stored: DataFrame, open_dates: DataFrame) -> DataFrame:
    """Return each reading of the ``ok`` multi-day responses, with ingest's ``rule_date`` and a corrected ``obs_date``.

    ``basis`` records how the date was determined: ``complete`` if the response has every requested day, ``matched``
    if the readings match the stored rows for that date, ``inferred`` if only the other evidence determines it, and
    ``surplus`` if there are more days than requested, so that the first ones fall before the range.
    """
    multi_day = with_day_boundaries(
        decode(responses.filter("chunk_start < chunk_end"))
    ).filter("state = 'ok'")
    series = materialize(_split_into_days(multi_day.drop("body", "numbers")))
    incomplete = series.filter("slack > 0")

    # Day i falls on chunk_start + i + shift, where shift is the number of dates skipped so far.
    candidates = explode_response_days(incomplete).withColumn(
        "shift", F.explode(F.sequence(F.lit(0), "slack"))
    )
    candidates = candidates.withColumn(
        "obs_date", F.date_add("chunk_start", F.col("day_no") + F.col("shift"))
    )
    scores = _score_candidate_dates(candidates, stored, responses, open_dates)
    assignments = materialize(
        scores.groupBy("arrival", "day_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("shift", "score", "matched"))).alias(
                "options"
            )
        )
        .groupBy("arrival")
        .agg(
            F.sort_array(F.collect_list(F.struct("day_no", "options")))[
                "options"
            ].alias("days")
        )
        .select("arrival", _best_date_assignment(F.col("days")).alias("placement"))
    )

    best_candidate = F.get("placement", F.col("day_no"))
    basis = F.when(F.col("slack") == 0, "complete").when(F.col("slack") < 0, "surplus")
    days = explode_response_days(
        series.join(assignments, "arrival", "left")
    ).withColumns(
        {
            "obs_date": F.date_add(
                "chunk_start",
                F.col("day_no") + F.coalesce(best_candidate["shift"], "slack"),
            ),
            "basis": basis.when(best_candidate["matched"], "matched").otherwise(
                "inferred"
            ),
        }
    )
    resolved = _choose_final_dates(
        materialize(_unpack_redated_readings(days.filter("disputed"))), stored
    )
    return _unpack_redated_readings(days.filter("NOT disputed")).unionByName(resolved)


def _unpack_redated_readings(days: DataFrame) -> DataFrame:
    n_later_days = F.size(F.filter("rule_starts", lambda start: start > F.col("pos")))
    return unpack_readings(
        days, ["arrival", *STORE_DAY_KEY, "basis", "chunk_end", "rule_starts"]
    ).select(
        "arrival",
        "pos",
        "store_id",
        "obs_time",
        F.date_sub("chunk_end", n_later_days).alias("rule_date"),
        "obs_date",
        "basis",
        *METRICS,
    )


def _choose_final_dates(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Revert each response to ingest's dates, unless more of its readings match stored rows on the new dates."""
    votes = readings.withColumn("vote", F.lit(1))
    votes = votes.unionByName(
        readings.withColumns({"obs_date": F.col("rule_date"), "vote": F.lit(-1)})
    )
    reading = F.struct(*READING_KEY, *METRICS).alias("reading")
    stored_readings = join_lookup(
        replace_nan_with_null(stored),
        votes.select(*STORE_DAY_KEY).distinct(),
        STORE_DAY_KEY,
        "left_semi",
    ).select(reading)
    matched_votes = join_lookup(
        votes.select("arrival", "vote", reading),
        stored_readings.distinct(),
        ["reading"],
        "left_semi",
    )
    use_new_dates = F.col("lead") > 0
    return (
        readings.join(
            matched_votes.groupBy("arrival").agg(F.sum("vote").alias("lead")),
            "arrival",
            "left",
        )
        .withColumn(
            "obs_date",
            F.when(use_new_dates, F.col("obs_date")).otherwise(F.col("rule_date")),
        )
        .withColumn(
            "basis", F.when(use_new_dates, F.col("basis")).otherwise("complete")
        )
        .drop("lead")
    )


def _split_into_days(dated: DataFrame) -> DataFrame:
    """Replace ``day_starts`` with outlier-resistant boundaries and add ``slack``: requested days minus detected days.

    A response is ``disputed`` if the boundaries differ from ingest's even though ingest's days fill the range and
    none starts at an outlier.
    """
    minutes = F.col("minutes")
    valid_positions = F.col("valid")
    smoothed = F.col("smooth")

    def median_of_three(pos: Column, index: Column) -> Column:
        current = F.get(minutes, pos)
        before, after = (
            F.coalesce(F.get(minutes, F.get(valid_positions, index + offset)), current)
            for offset in (-1, 1)
        )
        return F.greatest(
            F.least(before, current), F.least(F.greatest(before, current), after)
        )

    def measure_backward_jump(pos: Column, index: Column) -> Column:
        return F.struct(
            (F.get(smoothed, index - 1) - F.get(smoothed, index)).alias("depth"),
            pos.alias("pos"),
        )

    n_requested = F.datediff("chunk_end", "chunk_start") + 1
    backward_jumps = F.filter(
        F.transform(valid_positions, measure_backward_jump),
        lambda jump: jump["depth"] > 0,
    )

    def is_day_boundary(jump: Column, rank: Column) -> Column:
        return (rank < n_requested - 1) | (
            2 * jump["depth"] > F.get("falls", 0)["depth"]
        )

    def is_outlier(start: Column) -> Column:
        """Check whether this backward jump involves an invalid time, or is small and lasts only one reading."""
        second_last, last, first, second = (
            F.get(minutes, start + offset) for offset in (-2, -1, 0, 1)
        )
        is_small = 2 * (last - first) < F.array_max(smoothed) - F.array_min(smoothed)
        is_transient = (second_last < first) | (last < second)
        return (
            ~is_time_of_day(last) | ~is_time_of_day(first) | (is_small & is_transient)
        ).eqNullSafe(True) & (start > 0)

    ingest_days_plausible = (F.size("rule_starts") == n_requested) & ~F.exists(
        "rule_starts", is_outlier
    )
    positions = F.sequence(F.lit(0), F.col("n_times") - 1)
    return (
        dated.withColumnRenamed("day_starts", "rule_starts")
        .withColumn(
            "minutes", with_pushdown_barrier(F.transform("times", clock_minutes))
        )
        .withColumn(
            "valid",
            with_pushdown_barrier(
                F.filter(positions, lambda pos: is_time_of_day(F.get(minutes, pos)))
            ),
        )
        .withColumn(
            "smooth",
            with_pushdown_barrier(F.transform(valid_positions, median_of_three)),
        )
        .withColumn(
            "falls", with_pushdown_barrier(F.sort_array(backward_jumps, asc=False))
        )
        .withColumn(
            "day_starts",
            with_pushdown_barrier(
                F.array_prepend(
                    F.sort_array(F.filter("falls", is_day_boundary)["pos"]), 0
                )
            ),
        )
        .withColumn("slack", n_requested - F.size("day_starts"))
        .withColumn(
            "disputed",
            ingest_days_plausible & (F.col("rule_starts") != F.col("day_starts")),
        )
        .drop("minutes", "valid", "smooth", "falls")
    )


def _score_candidate_dates(
    candidates: DataFrame,
    stored: DataFrame,
    responses: DataFrame,
    open_dates: DataFrame,
) -> DataFrame:
    """Score each day against each of its candidate dates: positive for a match, negative for contrary evidence."""
    candidate_key = ["arrival", "day_no", "shift"]
    store_days = candidates.select(*STORE_DAY_KEY).distinct()
    reading = F.struct(*READING_KEY, *METRICS).alias("reading")
    stored_readings = materialize(
        join_lookup(
            replace_nan_with_null(stored), store_days, STORE_DAY_KEY, "left_semi"
        )
        .select(reading)
        .distinct()
    )
    stored_counts = stored_readings.groupBy("reading.store_id", "reading.obs_date").agg(
        F.count("*").alias("n_stored")
    )
    candidate_readings = unpack_readings(
        candidates, [*candidate_key, *STORE_DAY_KEY]
    ).select(*candidate_key, reading)
    match_counts = (
        join_lookup(candidate_readings, stored_readings, ["reading"], "left_semi")
        .groupBy(*candidate_key)
        .agg(F.count("*").alias("n_agreeing"))
    )

    single_day = responses.filter("chunk_start = chunk_end").withColumn(
        "obs_date", F.col("chunk_end")
    )
    latest_responses = latest_answers(
        decode(join_lookup(single_day, store_days, STORE_DAY_KEY, "left_semi")),
        REQUEST_KEY,
    )
    empty_days = latest_responses.filter("state = 'empty'").select(
        *STORE_DAY_KEY, F.lit(True).alias("found_empty")
    )
    evidence = stored_counts.join(empty_days, STORE_DAY_KEY, "full")

    match_ratio = F.coalesce("n_agreeing", F.lit(0)) / F.least("n_readings", "n_stored")
    is_unlikely_date = F.col("found_empty") | (
        F.col("obs_date") < F.col("earliest_date")
    )
    # If two stored days match equally well, prefer the earlier one: the later is a duplicate of it.
    match_score = (
        F.least(match_ratio, F.lit(1.0)) * (1 - F.col("shift") * _TIE_BREAK)
        - MATCH_SHARE
    )
    score = F.when(F.col("n_stored").isNotNull(), match_score).when(
        is_unlikely_date, -DOUBT
    )
    candidates_with_evidence = join_lookup(
        candidates.select(*candidate_key, *STORE_DAY_KEY, "n_readings"),
        evidence,
        STORE_DAY_KEY,
        "left",
    )
    return (
        join_lookup(candidates_with_evidence, open_dates, ["store_id"], "left")
        .join(match_counts, candidate_key, "left")
        .select(*candidate_key, score.otherwise(0.0).alias("score"))
        .withColumn("matched", F.col("score") > 0)
    )


def _best_date_assignment(days: Column) -> Column:
    """Select one candidate per day, with non-decreasing shifts, to maximize the total score (Viterbi algorithm).

    For each shift, the accumulator holds the best path through the days so far that ends on that shift.
    """

    def make_scored_path(total: Column, path: Column) -> Column:
        return F.struct(total.alias("total"), path.alias("path"))

    def add_day(best_paths: Column, candidates: Column) -> Column:
        def extend_path(candidate: Column) -> Column:
            best_prefix = F.array_max(F.slice(best_paths, 1, candidate["shift"] + 1))
            return make_scored_path(
                best_prefix["total"] + candidate["score"],
                F.array_append(best_prefix["path"], candidate),
            )

        return F.transform(candidates, extend_path)

    initial_state = F.transform(
        F.get(days, 0), lambda _: make_scored_path(F.lit(0.0), F.array())
    )
    state_type = "ARRAY<STRUCT<total: DOUBLE, path: ARRAY<STRUCT<shift: INT, score: DOUBLE, matched: BOOLEAN>>>>"
    return F.array_max(F.aggregate(days, initial_state.cast(state_type), add_day))[
        "path"
    ]
