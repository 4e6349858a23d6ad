"""Parse landed responses into typed, dated readings.

A response is a JSON object of parallel arrays: ``times`` holds time strings without dates, and each metric has a
corresponding array. Decoding and date assignment operate within a single row, so neither needs a shuffle and a store
that is polled all day does not cause skew.

A response has exactly one state:

``failed``     a transport failure, an HTTP error, or a body that is not a single JSON object
``empty``      ``times`` is absent, null or ``[]``
``ragged``     ``times`` is not an array, or a metric is present but null, not an array or shorter than ``times``
``bad_value``  a metric contains a non-numeric value, or a wait metric contains a fractional value
``ok``         anything else; absent metrics are null, extra elements and unknown keys are ignored
"""

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlake.functions.clock import MALFORMED_MINUTES, all_match_hhmm, clock_minutes
from waitlake.functions.columns import all_of, any_of, with_pushdown_barrier
from waitlake.functions.json_text import (
    successful_response_body,
    is_json_object,
    get_json_field,
    parse_json_object,
    quote_json_numbers,
)
from waitlake.functions.values import comparable_number, is_bad_value, parse_metric
from waitlake.operators.skew import last_per_key
from waitlake.schemas import METRICS, WAIT_COLUMNS

REJECTED_STATES = ["ragged", "bad_value"]

_BODY_FIELD_TYPES = {"times": "ARRAY<STRING>"} | dict.fromkeys(METRICS, "ARRAY<DOUBLE>")
# A fractional literal that rounds to a small integer as a DOUBLE contains one of these substrings.
_ROUNDING_MARKERS = ["000000", "999999", "e-", "E-"]


def decode(responses: DataFrame) -> DataFrame:
    """Parse the response body of any DataFrame with ``status`` and ``body``, adding these columns.

    ``state``      see the module docstring
    ``n_times``    the length of ``times``; 0 if empty, null if failed or not an array
    ``times``      the time strings
    each metric    its typed array, empty if absent
    ``numbers``    a struct of the metrics as ``comparable_number`` arrays, for audits

    Most arrays hold plain numbers and are parsed once, directly into their type. Only the rest are reparsed as
    strings, which is several times slower but distinguishes quoted numbers, null representations and invalid values.
    """
    for columns in _decoding_steps():
        responses = responses.withColumns(columns)
    return responses.drop("_parsed", "_may_round", "_plain", "_texts")


@cache
def _decoding_steps() -> list[dict[str, Column]]:
    body = successful_response_body()
    state = F.col("state")
    numeric_arrays = F.col("_plain")
    string_arrays = F.col("_texts")

    def parse_as_strings(metric: str) -> Column:
        lossless_body = (
            F.when(F.col("_may_round"), quote_json_numbers(body)).otherwise(body)
            if metric in WAIT_COLUMNS
            else body
        )
        return F.when(
            numeric_arrays[metric].isNull() & (F.size("times") > 0),
            get_json_field(lossless_body, metric, "ARRAY<STRING>"),
        )

    def to_typed_array(metric: str) -> Column:
        fast_path = (
            numeric_arrays[metric].cast("array<bigint>")
            if metric in WAIT_COLUMNS
            else numeric_arrays[metric]
        )
        return F.coalesce(
            fast_path,
            F.transform(string_arrays[metric], partial(parse_metric, metric)),
            F.array(),
        )

    def to_comparable_array(metric: str) -> Column:
        return F.coalesce(
            numeric_arrays[metric],
            F.transform(string_arrays[metric], comparable_number),
        )

    def build_metric_struct(build_field: Callable[[str], Column]) -> Column:
        return F.struct(*(build_field(metric).alias(metric) for metric in METRICS))

    return [
        {
            "_parsed": parse_json_object(body, _BODY_FIELD_TYPES),
            "_may_round": any_of(map(body.contains, _ROUNDING_MARKERS)),
        },
        {
            "times": F.col("_parsed.times"),
            "_plain": build_metric_struct(_plain_numbers),
        },
        {"_texts": build_metric_struct(parse_as_strings)},
        {"state": with_pushdown_barrier(_response_state(body))},
        {
            "n_times": F.when(state == "empty", 0).when(
                state != "failed", F.array_size("times")
            ),
            **{metric: to_typed_array(metric) for metric in METRICS},
            "numbers": build_metric_struct(to_comparable_array),
        },
    ]


def _plain_numbers(metric: str) -> Column:
    """Return the metric's array if it holds only finite numbers (small integers for wait metrics), otherwise null."""
    numbers = F.col("_parsed")[metric]
    if metric in WAIT_COLUMNS:
        return F.when(
            ~F.col("_may_round")
            & (numbers.try_cast("array<int>").cast("array<double>") == numbers),
            numbers,
        )
    return F.when(
        ~F.arrays_overlap(numbers, F.lit([float("inf"), float("-inf")])).eqNullSafe(
            True
        ),
        numbers,
    )


def _response_state(body: Column) -> Column:
    n_times = F.array_size("times")
    numeric_arrays = F.col("_plain")
    string_arrays = F.col("_texts")
    lengths = {
        metric: F.coalesce(
            F.array_size(numeric_arrays[metric]), F.array_size(string_arrays[metric])
        )
        for metric in METRICS
    }

    def is_ragged(metric: str) -> Column:
        return F.coalesce(
            lengths[metric] < n_times,
            F.array_contains(F.json_object_keys(body), metric),
        )

    def has_bad_value(metric: str) -> Column:
        return F.exists(
            F.slice(string_arrays[metric], 1, n_times), partial(is_bad_value, metric)
        )

    return (
        F.when(
            (n_times > 0)
            & all_of(
                F.array_size(numeric_arrays[metric]) >= n_times for metric in METRICS
            ),
            "ok",
        )
        .when(~is_json_object(body), "failed")
        .when(
            F.coalesce(n_times == 0, get_json_field(body, "times", "STRING").isNull()),
            "empty",
        )
        .when(n_times.isNull() | any_of(map(is_ragged, METRICS)), "ragged")
        .when(any_of(map(has_bad_value, METRICS)), "bad_value")
        .otherwise("ok")
    )


def is_rejected() -> Column:
    """Return true for a decoded response that arrived intact but cannot be ingested."""
    return F.col("state").isin(REJECTED_STATES)


def latest_answers(decoded: DataFrame, request_key: Sequence[str]) -> DataFrame:
    """Return the latest non-failed response for each request, by arrival order."""
    return last_per_key(
        decoded.filter(F.col("state") != "failed"), request_key, ["arrival"]
    )


def with_day_boundaries(decoded: DataFrame) -> DataFrame:
    """Add the day boundaries of each ``ok`` response. The new columns are null for other responses.

    The last reading falls on ``chunk_end``, and a new day starts each time the clock goes back. A malformed time
    never starts a day. ``chunk_start`` is ignored, so out-of-order times can push readings before the requested range.

    ``day_starts``   the position of each day's first reading
    ``oldest_date``  the date of the first of those days
    """
    for columns in _dating_steps():
        decoded = decoded.withColumns(columns)
    return decoded.drop("_minutes")


@cache
def _dating_steps() -> list[dict[str, Column]]:
    times = F.col("times")
    minutes = F.col("_minutes")
    is_ok = F.col("state") == "ok"

    def is_day_start(pos: Column) -> Column:
        minutes_decreased = (F.get(minutes, pos - 1) > F.get(minutes, pos)) & (
            F.get(minutes, pos) != MALFORMED_MINUTES
        )
        return (pos == 0) | F.when(
            minutes.isNull(), F.get(times, pos - 1) > F.get(times, pos)
        ).otherwise(minutes_decreased)

    # HH:MM strings already sort chronologically, so only series with other formats need to be parsed.
    return [
        {
            "_minutes": F.when(
                is_ok & ~all_match_hhmm(times), F.transform(times, clock_minutes)
            )
        },
        {
            "day_starts": with_pushdown_barrier(
                F.when(
                    is_ok,
                    F.filter(F.sequence(F.lit(0), F.size(times) - 1), is_day_start),
                )
            )
        },
        {"oldest_date": F.date_sub("chunk_end", F.array_size("day_starts") - 1)},
    ]


def explode_response_days(dated: DataFrame) -> DataFrame:
    """Explode ``with_day_boundaries`` output into days, adding ``obs_date``, ``first_pos`` and ``n_readings``."""
    days = dated.select("*", F.posexplode("day_starts").alias("day_no", "first_pos"))
    next_start = F.coalesce(F.get("day_starts", F.col("day_no") + 1), "n_times")
    return days.withColumns(
        {
            "obs_date": F.date_add("oldest_date", F.col("day_no")),
            "n_readings": next_start - F.col("first_pos"),
        }
    )


def unpack_readings(days: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode ``explode_response_days`` output into readings with ``keep``, ``pos``, ``obs_time`` and the metrics."""
    first_pos = F.col("first_pos")
    length = F.col("n_readings")
    readings = F.arrays_zip(
        F.sequence(first_pos, first_pos + length - 1).alias("pos"),
        F.slice("times", first_pos + 1, length).alias("obs_time"),
        *(F.slice(metric, first_pos + 1, length).alias(metric) for metric in METRICS),
    )
    return days.select(*keep, F.inline(readings))


def dated_readings(dated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each ``ok`` response from ``with_day_boundaries`` into dated readings, without deduplicating."""
    return unpack_readings(
        explode_response_days(dated), ["arrival", "store_id", "obs_date", *keep]
    )


def undated_readings(decoded: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode each ``ok`` response into its readings as received. Use for responses known to cover a single day."""
    length = F.col("n_times")
    readings = F.arrays_zip(
        F.sequence(F.lit(0), length - 1).alias("pos"),
        F.col("times").alias("obs_time"),
        *(F.slice(metric, 1, length).alias(metric) for metric in METRICS),
    )
    return decoded.filter(F.col("state") == "ok").select(*keep, F.inline(readings))
