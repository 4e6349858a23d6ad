"""Response decoding and date assignment. All response bodies, including the malformed ones, are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import body, day, frame, make_response, values
from waitlake.operators.responses import (
    dated_readings,
    decode,
    latest_answers,
    with_day_boundaries,
)
from waitlake.schemas import METRICS, REQUEST_KEY


def decode_bodies(spark, bodies):
    return decode(
        frame(
            spark,
            "payloads",
            [
                make_response(arrival, 1, 3, 3, text)
                for arrival, text in enumerate(bodies)
            ],
        )
    )


def split_series_by_day(spark, series):
    readings = dated_readings(
        with_day_boundaries(decode_bodies(spark, map(body, series)))
    )
    day_numbers = [[] for _ in series]
    for arrival, _, date in values(readings, "arrival", "pos", "obs_date"):
        day_numbers[arrival].append((date - day(0)).days)
    return day_numbers


def test_decode_classifies_response_states(spark):
    cases = {
        None: ("failed", None),
        '{"times": ["10:00"]': ("failed", None),
        '{"times": ["10:00"], "wait_data": [NaN]}': ("failed", None),
        '{"times": [oops]}': ("failed", None),
        body(["10:00"], **dict.fromkeys(METRICS, [1])) + "}": ("failed", None),
        "{}": ("empty", 0),
        '{"times": null, "wait_data": 1}': ("empty", 0),
        '{"times": []}': ("empty", 0),
        '{"Times": ["10:00"]}': ("empty", 0),
        '{"times": ""}': ("ragged", None),
        '{"times": {"a": 1}}': ("ragged", None),
        body(["10:00"], []): ("ragged", 1),
        body(["10:00"], wait_data=None): ("ragged", 1),
        body(["10:00"], ["bad"], calls_data="[1]"): ("ragged", 1),
        body(["10:00"], [16.5]): ("bad_value", 1),
        body(["10:00"], [2**63]): ("bad_value", 1),
        body(["10:00"], calls_data=[True]): ("bad_value", 1),
        body(["10:00"], calls_data=[[1]]): ("bad_value", 1),
        body(["10:00"], calls_data=[""]): ("bad_value", 1),
        body(["10:00"], calls_data=["Infinity"]): ("bad_value", 1),
        '{"times": ["10:00"], "calls_data": [1e400]}': ("bad_value", 1),
        body(["10:00"]): ("ok", 1),
        body([None, 5], [1, 2, "surplus", 0.5]): ("ok", 2),
    }
    actual = values(decode_bodies(spark, cases), "arrival", "state", "n_times")
    assert dict(zip(cases, (row[1:] for row in actual))) == cases


def test_metrics_are_cast_without_precision_loss(spark):
    counts = {"calls_data": ["1.5", "NaN", 2], "new_tickets_data": ["<NA>", None, 3, 4]}
    text = body(["a", "b", "c"], [16.0, "16", 2**53 + 1], **counts)
    assert values(
        dated_readings(with_day_boundaries(decode_bodies(spark, [text]))),
        "obs_time",
        *METRICS,
    ) == [
        ("a", 16, None, 1.5, None),
        ("b", 16, None, None, None),
        ("c", 2**53 + 1, None, 2.0, 3.0),
    ]


def test_each_clock_reset_shifts_earlier_readings_back_one_day(spark):
    cases = [
        (["10:00", "10:05"], [3, 3]),
        (["10:00", "21:55", "10:00", "21:55", "10:00"], [1, 1, 2, 2, 3]),
        (["10:00", "10:00"], [3, 3]),
        (["9:55", "10:00"], [3, 3]),
        (["21:55", "bad", "10:00"], [3, 3, 3]),
        (["10:05", "10:00", "10:10"], [2, 3, 3]),
        (["21:55", "10:00", None], [2, 3, 3]),
        (["bad", "-1:30"], [2, 3]),
    ]
    assert split_series_by_day(spark, [times for times, _ in cases]) == [
        days for _, days in cases
    ]


_TIMES = st.sampled_from(
    [
        "09:30",
        "9:30",
        "10:00",
        "10:75",
        "11:00",
        "21:00",
        "25:99",
        "-1:30",
        "0:-1",
        "",
        None,
    ]
)


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.lists(_TIMES, min_size=1, max_size=8), min_size=40, max_size=60))
def test_date_offset_equals_number_of_later_clock_resets(spark, series):
    def compute_expected_days(times):
        time_matches = (re.fullmatch(r"(-?\d+):(-?\d+)", time or "") for time in times)
        minutes = [
            60 * int(time_match[1]) + int(time_match[2]) if time_match else -1
            for time_match in time_matches
        ]
        resets = [
            current > following != -1
            for current, following in zip(minutes, minutes[1:])
        ]
        return [3 - sum(resets[pos:]) for pos in range(len(times))]

    assert split_series_by_day(spark, series) == list(
        map(compute_expected_days, series)
    )


def test_large_response_is_not_truncated(spark):
    times = [f"{minute // 60}:{minute % 60}" for minute in range(1440)] * 60
    readings = dated_readings(
        with_day_boundaries(
            decode_bodies(spark, [body(times, list(map(str, range(len(times)))))])
        )
    )
    correct_readings = readings.filter(
        "wait_data = pos AND datediff(DATE'2024-03-03', obs_date) = 59 - pos div 1440"
    )
    assert correct_readings.count() == len(times)


def test_latest_answers_selects_last_non_failed_response(spark):
    latest_responses = latest_answers(
        decode_bodies(spark, [body(["10:00"]), "{}", "<html>"]), REQUEST_KEY
    )
    assert values(latest_responses, "arrival", "state") == [(1, "empty")]
