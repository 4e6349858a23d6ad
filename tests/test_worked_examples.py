"""A hand-computed example for each report, covering ties, nulls and thresholds. All rows are synthetic."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from math import nan, sqrt
from typing import NamedTuple

import pytest

from tests.builders import (
    body,
    day,
    make_response,
    make_observation_rows,
    values,
    write_tables,
)
from waitlake.operators.backfill import DateRange
from waitlake.queries.registry import all_queries

# Day 1 is a Friday.
D1, D2, D3, D4, D5, D6, D7, D8, D9 = map(day, range(1, 10))
NOON = datetime(2024, 3, 5, 12)
RAGGED_BODY = body(["10:00"], [])


class Example(NamedTuple):
    tables: dict[str, list]
    expected: list[tuple]
    arguments: tuple = ()


def make_input_tables(
    *rows: tuple, without_region: tuple[int, ...] = (), **other_tables: list
) -> dict[str, list]:
    rows = make_observation_rows(
        *(row if len(row) > 2 else (*row, "10:00") for row in rows)
    )
    overrides = [
        {"region": None} if row["store_id"] in without_region else {} for row in rows
    ]
    return {
        "observations": [row | override for row, override in zip(rows, overrides)],
        **other_tables,
    }


def make_store_day_rows(store_id: int, *rows: tuple) -> list[tuple]:
    return [(store_id, 1, *row) for row in rows]


def make_daily_wait_rows(store_id: int, waits_by_day: dict[int, int]) -> list[tuple]:
    return [
        (store_id, day_number, "10:00", wait)
        for day_number, wait in waits_by_day.items()
    ]


def make_store_rows(*store_ids: int, region: str | None = "north") -> list[tuple]:
    return [(store_id, f"s{store_id}", region) for store_id in store_ids]


def get_fetched_at(arrival_order: int) -> datetime:
    return make_response(arrival_order, 0, 1, 1, None)["fetched_at"]


WAIT_EXAMPLES = {
    "store_day_stats": Example(
        make_input_tables(
            *make_store_day_rows(
                1,
                ("10:00", 99),
                ("10:0", 5, 4, 1.0, nan),
                ("11:00", 9, None, 2.0),
                ("9:00", 9, 8),
                ("24:00", 7),
            ),
            (2, 1),
        ),
        [
            (1, D1, 3, 540, 660, 23 / 3, 9, 540, 6.0, 3.0, None),
            (2, D1, 1, 600, 600, *[None] * 6),
        ],
    ),
    "weekly_wait_profile": Example(
        make_input_tables(
            *make_store_day_rows(1, ("10:00", 10), ("10:59", 20)),
            (1, 8, "10:30", 40),
            (1, 8, "10:40"),
            (1, 3, "11:00", 7),
        ),
        [(1, 5, 10, 3, 70 / 3, 20.0, 36.0), (1, 7, 11, 1, 7.0, 7.0, 7.0)],
    ),
    "region_wait_rollup": Example(
        make_input_tables(
            *make_store_day_rows(1, ("10:00", 10), ("11:00", 20)),
            (2, 2, "10:00", 60),
            (3, 1, "9:00", 2),
            without_region=(3,),
        ),
        [
            ("all", None, None, 3, 4, 23.0, 15.0, 60),
            ("day", None, D1, 2, 3, 32 / 3, 10.0, 20),
            ("day", None, D2, 1, 1, 60.0, 60.0, 60),
            ("region", None, None, 1, 1, 2.0, 2.0, 2),
            ("region", "north", None, 2, 3, 30.0, 20.0, 60),
            ("region_day", None, D1, 1, 1, 2.0, 2.0, 2),
            ("region_day", "north", D1, 1, 2, 15.0, 15.0, 20),
            ("region_day", "north", D2, 1, 1, 60.0, 60.0, 60),
        ],
    ),
    "longest_wait_stores": Example(
        make_input_tables(
            *(
                (store_id, 1, "10:00", wait)
                for store_id, wait in {1: 10, 3: 30, 2: 30, 4: 5, 5: 1, 9: 99}.items()
            ),
            stores=[
                (1, "z", "south"),
                *make_store_rows(1, 2, 3, 4),
                *make_store_rows(5, region=None),
            ],
        ),
        [
            (None, D1, 1, 5, "s5", 1.0, 1),
            ("north", D1, 1, 2, "s2", 30.0, 4),
            ("north", D1, 2, 3, "s3", 30.0, 4),
            ("north", D1, 3, 1, "s1", 10.0, 4),
        ],
    ),
    "best_time_to_visit": Example(
        make_input_tables(
            *make_store_day_rows(
                1,
                ("10:59", 0),
                ("11:00", 10),
                ("12:00", 35),
                ("13:59", 15),
                ("14:00", 0),
            ),
            *[(1, 4, "11:29", 20), (1, 2, "20:59", 8), (1, 2, "21:00", 0)],
        ),
        [(1, False, "lunch", 660, 15.0, 20.0), (1, True, "dinner", 1230, 8.0, 8.0)],
    ),
    "quote_accuracy": Example(
        make_input_tables(
            *make_store_day_rows(
                1,
                ("1:0", 0, 2),
                ("1:1", 1, 4),
                ("1:2", 29, 25),
                ("1:3", 30, 30),
                ("1:4", 60, 50),
                ("1:5", 60),
            )
        ),
        [
            (1, "long", 1, -10.0, 10.0, 10.0, 0.0),
            (1, "medium", 1, 0.0, 0.0, 0.0, 0.0),
            (1, "none", 1, 2.0, 2.0, 2.0, 1.0),
            (1, "short", 2, -0.5, 3.5, sqrt(12.5), 0.5),
        ],
    ),
    "wait_trend": Example(
        make_input_tables(
            (1, 1, "11:00", 20),
            *make_daily_wait_rows(1, {1: 10, 2: 0, 7: 30, 8: 60, 9: 6}),
        ),
        [
            (1, D1, 15.0, 15.0, 1, None),
            (1, D2, 0.0, 10.0, 2, None),
            (1, D7, 30.0, 15.0, 3, None),
            (1, D8, 60.0, 30.0, 3, 4.0),
            (1, D9, 6.0, 32.0, 3, None),
        ],
    ),
    "opening_ramp": Example(
        make_input_tables(
            *make_daily_wait_rows(2, {1: 50, 8: 10, 9: 4}),
            *[(1, 3, "10:00", 50), (3, 5, "10:00", 20), (4, 5, "10:00", 50)],
            open_dates=[(1, day(-30)), (2, D2), (3, D5)],
        ),
        [(D1, 0, 2, 2, 15.0), (D1, 1, 1, 1, 4.0)],
    ),
    "rush_episodes": Example(
        make_input_tables(
            *make_store_day_rows(
                1,
                ("1:00", 60),
                ("1:30",),
                ("2:00", 80),
                ("2:30", 80),
                ("3:31", 70),
                ("3:40", 59),
                ("3:50", 61),
            )
        ),
        [
            (1, D1, 60, 150, 3, 80, 120),
            (1, D1, 211, 211, 1, 70, 211),
            (1, D1, 230, 230, 1, 61, 230),
        ],
    ),
    "resample_quarter_hours": Example(
        make_input_tables(
            *make_store_day_rows(1, ("9:30", 60), ("10:30", 0), ("11:31", 5)),
            *make_store_day_rows(2, ("10:10", 10), ("10:20", 20)),
        ),
        [
            (1, D1, 570, 60.0, "measured"),
            *(
                (1, D1, minute, 630.0 - minute, "interpolated")
                for minute in (585, 600, 615)
            ),
            (1, D1, 630, 0.0, "measured"),
            *((1, D1, minute, None, "missing") for minute in (645, 660, 675, 690)),
            (2, D1, 615, 15.0, "interpolated"),
        ],
    ),
    "wait_percentile_in_region": Example(
        make_input_tables(
            *make_store_day_rows(1, ("10:00", 5), ("10:30", 9), ("11:00", 1)),
            *[(2, 2, "10:59", 5), (3, 1, "10:00", 2)],
            without_region=(3,),
        ),
        [
            (1, D1, 600, "north", 5, 2 / 3),
            (1, D1, 630, "north", 9, 1.0),
            (1, D1, 660, "north", 1, 1.0),
            (2, D2, 659, "north", 5, 2 / 3),
            (3, D1, 600, None, 2, 1.0),
        ],
    ),
    "wait_anomalies": Example(
        make_input_tables(
            *make_daily_wait_rows(1, {2: 500, 4: 10, 5: 11, 6: 12, 7: 13, 8: 50}),
            *make_daily_wait_rows(2, {4: 10, 5: 11, 6: 12, 7: 500}),
            *make_daily_wait_rows(3, {4: 10, 5: 10, 6: 10, 7: 10, 8: 500}),
        ),
        [(1, D8, 50.0, 12.0, 1.0, 0.6745 * 38)],
    ),
    "ticket_wait_lag": Example(
        make_input_tables(
            *make_store_day_rows(
                1,
                ("10:00", 5, 0, 0.0, 1.0),
                ("10:30", 10, 0, 0.0, 2.0),
                ("11:00", 5, 0, 0.0, 3.0),
            ),
            (1, 2, "11:30", 9, 0, 0.0, nan),
        ),
        [(1, 0, 3, 0.0), (1, 30, 2, -1.0), (1, 60, 1, None)],
    ),
    "queue_backlog": Example(
        make_input_tables(
            *make_store_day_rows(
                1,
                ("10:00", 0, 0, 1.0, 3.0),
                ("10:05", 0, 0, 1e17),
                ("10:10", 0, 0, nan, 3.3),
            ),
            (1, 2, "10:00", 0, 0, None, 1.0),
        ),
        [(1, D1, 600, 2.0), (1, D1, 605, 0.0), (1, D1, 610, 3.3), (1, D2, 600, 1.0)],
    ),
    "impute_missing_store_days": Example(
        make_input_tables(
            *make_daily_wait_rows(1, {1: 10, 2: 30}),
            *make_daily_wait_rows(2, {1: 20, 2: 60}),
            *make_daily_wait_rows(3, {1: 0, 2: -1}),
        ),
        [
            *[
                (1, D1, 10.0, 10.0),
                (1, D2, 30.0, 30.0),
                (2, D1, 20.0, 20.0),
                (2, D2, 60.0, 60.0),
            ],
            *[(3, D1, 0.0, 0.0), (3, D2, None, 0.0)],
        ],
    ),
}

QUALITY_EXAMPLES = {
    "observation_quality": Example(
        make_input_tables(
            *make_store_day_rows(
                1,
                ("11:00", 1, 1, 1.0, 1.0),
                (None,),
                (None, -1),
                ("10:00", 2, None, nan),
            ),
            *make_store_day_rows(2, ("9:00", 3), ("24:00", 3)),
        ),
        [(D1, 6, 1, 3, 1, 1, 5, 5, 5, 1)],
    ),
    "intraday_gaps": Example(
        make_input_tables(
            *((1, 1, f"10:{minute}") for minute in (0, 5, 15, 26)),
            *((1, 2, f"12:{minute}") for minute in (0, 5, 15)),
        ),
        [(1, D1, 615, 626, 5)],
    ),
    "frozen_feeds": Example(
        make_input_tables(
            *make_store_day_rows(
                1,
                ("10:00", 5),
                ("10:05", 5, None, nan),
                ("10:10", 5),
                ("15:00", 5),
                ("15:05", 5, 1),
            ),
            *((2, 1, f"10:0{minute}", 0) for minute in range(4)),
            *((3, 1, f"10:0{minute}", 5) for minute in range(3)),
        ),
        [(1, D1, 600, 900, 4, 5)],
    ),
    "copied_store_days": Example(
        make_input_tables(
            *[
                (1, 1, "10:00", 1),
                (1, 1, None),
                (1, 2, "10:00", 1, None, nan),
                (1, 2, None),
            ],
            *[
                (1, 3, None),
                (1, 3, "10:00", 1),
                (1, 4, "10:00", 1),
                (1, 4, None),
                (2, 5, "10:00", 1),
                (2, 5, None),
            ],
        ),
        [(1, D2, D1, 2), (1, D4, D1, 2)],
    ),
    "clock_text_census": Example(
        make_input_tables(
            *(
                (1, 1, text)
                for text in ["9:05", "9:05", " 09 :5", "25:99", "-1:30", "1:2:3", None]
            ),
            (2, 1, "9:05"),
        ),
        [
            (None, -1, None, 1, 1),
            (" 09 :5", 545, "09:05", 1, 1),
            ("-1:30", -30, None, 1, 1),
            ("1:2:3", -1, None, 1, 1),
            ("25:99", 1599, None, 1, 1),
            ("9:05", 545, "09:05", 3, 2),
        ],
    ),
}

COVERAGE_EXAMPLES = {
    "pending_requests": Example(
        make_input_tables(
            (1, 3),
            (2, 1),
            (2, 2),
            (2, 3),
            stores=make_store_rows(1, 1, 2),
            open_dates=[(1, D2)],
        ),
        [(1, D2, 2), (1, D4, 1), (2, D4, 1)],
        (DateRange(D1, D4),),
    ),
    "partly_saved_chunks": Example(
        make_input_tables(
            (1, 1),
            (1, 4),
            (2, 2),
            (3, 1),
            (3, 2),
            (3, 3),
            (9, 1),
            stores=make_store_rows(1, 2, 3),
        ),
        [(1, D1, D3, 2, D2, D3)],
        (DateRange(D1, D4, 3),),
    ),
    "backfill_requests": Example(
        make_input_tables(
            (3, 4), stores=make_store_rows(1, 2, 3), open_dates=[(2, D4), (3, D3)]
        ),
        [(1, D1, D3, 2), (1, D4, D4, 1), (2, D4, D4, 1), (3, D1, D3, 1)],
        (DateRange(D1, D4, 3),),
    ),
    "backfill_cautious": Example(
        make_input_tables(
            *[(1, 3), (2, 3), (2, 4)],
            stores=make_store_rows(1, 2),
            payloads=[
                make_response(1, 1, 3, 4, body(["11:00", "9:00"])),
                make_response(2, 1, 1, 2, None),
                make_response(3, 2, 1, 2, "{}"),
            ],
        ),
        [
            (1, D1, D2, "failed", None, 0, None),
            (1, D3, D4, "ingested", D3, 2, None),
            (2, D1, D2, "empty", None, 0, D3),
            (2, D3, D4, "saved", D3, 0, None),
        ],
        (DateRange(D1, D4, 2),),
    ),
    "coverage_gaps": Example(
        make_input_tables((1, 1), (1, 4, None), (1, 6), (2, 3)),
        [(1, D2, D3, 2, False), (1, D5, D5, 1, False), (2, D4, D6, 3, True)],
    ),
    "missing_day_causes": Example(
        make_input_tables(
            (1, 6),
            stores=make_store_rows(1),
            payloads=[
                make_response(1, 1, 2, 3, body(["10:00"])),
                make_response(2, 1, 3, 4, RAGGED_BODY),
                make_response(3, 1, 4, 5, None),
            ],
        ),
        [
            *[
                (1, D1, 0, "never_requested"),
                (1, D2, 1, "no_data"),
                (1, D3, 2, "not_ingested"),
            ],
            *[(1, D4, 2, "rejected"), (1, D5, 1, "failed")],
        ],
        (DateRange(D1, D6),),
    ),
    "region_day_coverage": Example(
        make_input_tables(
            (1, 1),
            (1, 1),
            (2, 1),
            (2, 2),
            stores=make_store_rows(1, 2) + make_store_rows(3, region=None),
            open_dates=[(2, D2), (3, D2)],
        ),
        [(None, D2, 1, 0, 0.0), ("north", D1, 1, 1, 1.0), ("north", D2, 2, 1, 0.5)],
        (DateRange(D1, D2),),
    ),
    "open_date_conflicts": Example(
        make_input_tables(
            *[(2, 1), (4, 1), (4, 1), (4, 3), (5, 1)],
            stores=make_store_rows(2, 3, 4, 5),
            open_dates=[(1, D1), (3, D1), (4, D3), (5, D1)],
        ),
        [
            *[
                (1, D1, None, 0, "unlisted"),
                (2, None, D1, 0, "no_date"),
                (3, D1, None, 0, "no_rows"),
            ],
            *[(4, D3, D1, 1, "rows_before_date"), (5, D1, D1, 0, "ok")],
        ],
    ),
    "stored_day_calendar": Example(
        make_input_tables(
            *[(1, 1), (1, 1), (1, 4)],
            day_files=[
                (f"{name}.parquet", NOON)
                for name in [f"queue_{D1}", f"queue_{D2}", f"Queue_{D3}"]
            ],
        ),
        [
            (D1, "stored", NOON, 1, 2),
            (D2, "damaged", NOON, 0, 0),
            (D3, "absent", None, 0, 0),
            (D4, "unlisted", None, 1, 1),
        ],
    ),
    "plan_run_chunks": Example(
        {
            "crawl_runs": [
                (1, datetime(2024, 3, 2, 16), None, None, None, "FASTSCAN"),
                (2, NOON, "2024-03-01", "2024-03-05", 3, "fastscan"),
                (3, NOON, "2024-03-02", "2024-03-01"),
                (4, NOON, "2024-02-30"),
                (5, NOON, None, None, 0),
            ]
        },
        [(1, 1, D2, D2, False), (2, 1, D4, D5, True), (2, 2, D1, D3, True)],
    ),
}

RESPONSE_EXAMPLES = {
    "classify_responses": Example(
        {
            "payloads": [
                make_response(
                    1, 1, 1, 1, '{"times":["10:00"]},{"end_of_body":true}] junk'
                ),
                make_response(
                    2,
                    1,
                    1,
                    1,
                    '{"times":["10:00"],"wait_data":[1.00000000000000000001]}',
                ),
                make_response(
                    3,
                    1,
                    1,
                    1,
                    '{"times":["10:00"],"wait_data":["1.00000000000000000001"]}',
                ),
                make_response(
                    4,
                    1,
                    1,
                    1,
                    '{"times":["9:00","9:05"],"wait_data":[1.000000000000000000000,160e-1]}',
                ),
            ]
        },
        [
            (1, 1, "failed", None),
            (2, 1, "bad_value", 1),
            (3, 1, "bad_value", 1),
            (4, 1, "ok", 2),
        ],
    ),
    "retry_queue": Example(
        {
            "payloads": [
                *[
                    make_response(1, 1, 1, 1, "{}", 500),
                    make_response(2, 1, 1, 1, None, None),
                ],
                *[
                    make_response(3, 2, 1, 1, body(["10:00"])),
                    make_response(4, 2, 1, 1, RAGGED_BODY),
                    make_response(5, 2, 1, 1, "{}", 503),
                ],
                *[
                    make_response(6, 3, 1, 1, RAGGED_BODY),
                    make_response(7, 3, 1, 1, "{}"),
                    make_response(8, 4, 1, 1, body(["9:00"], [1.5])),
                ],
            ]
        },
        [
            (1, D1, D1, "failed", 2, get_fetched_at(1), get_fetched_at(2), None),
            (2, D1, D1, "ragged", 3, get_fetched_at(3), get_fetched_at(5), 503),
            (4, D1, D1, "bad_value", 1, get_fetched_at(8), get_fetched_at(8), 200),
        ],
    ),
    "upsert_change_feed": Example(
        make_input_tables(
            *make_store_day_rows(
                1, ("10:00", 9), ("10:00", 5, None, nan), ("11:00", 6)
            ),
            stores=make_store_rows(1),
            payloads=[
                make_response(1, 1, 1, 1, body(["10:00", "11:00"], [0, 0])),
                make_response(
                    2, 1, 1, 1, body(["10:00", "11:00", "12:00"], [5, None, 7])
                ),
                make_response(3, 9, 1, 1, body(["10:00"])),
            ],
        ),
        [
            (D1, 1, "11:00", "update", 2, *[None] * 4, 6, *[None] * 3),
            (D1, 1, "12:00", "insert", 2, 7, *[None] * 7),
        ],
    ),
    "source_revisions": Example(
        {
            "payloads": [
                make_response(1, 1, 1, 1, body(["10:00", "10:00"], [1, 16])),
                make_response(2, 1, 1, 1, body(["11:00"], [3])),
                make_response(3, 1, 1, 1, body(["10:00"], [16.0], calls_data=[2])),
                make_response(4, 1, 1, 1, body(["10:00"], [None], calls_data=[2])),
            ]
        },
        [
            (1, D1, "10:00", 3, "calls_data", 1, None, 2.0),
            (1, D1, "10:00", 4, "wait_data", 3, 16.0, None),
        ],
    ),
    "misdated_responses": Example(
        make_input_tables(
            *make_store_day_rows(1, ("12:00",), ("12:00",)),
            payloads=[
                make_response(1, 1, 2, 2, body(["12:00", "13:00", "10:00"])),
                make_response(2, 1, 1, 3, body(["10:00"])),
                make_response(3, 1, 1, 2, body(["12:00", "10:00"])),
            ],
        ),
        [(1, 1, "spill", D1, 1, 2, 2, 1), (2, 1, "short", D3, 3, 1, 0, 0)],
    ),
    "landed_day_summary": Example(
        {
            "stores": make_store_rows(1, 2),
            "payloads": [
                make_response(1, 1, 1, 1, body(["10:00", "10:00"])),
                make_response(2, 2, 1, 2, body(["11:00", "10:00"])),
                make_response(3, 9, 1, 1, body(["10:00"])),
            ],
        },
        [(D1, 2, 2, 3), (D2, 1, 1, 1)],
    ),
    "archive_responses": Example(
        {
            "payloads": [
                *[
                    make_response(1, 1, 1, 1, body(["10:00"])),
                    make_response(2, 1, 1, 1, body(["10:00", "11:00"])),
                ],
                make_response(3, 1, 1, 2, body(["10:00", "10:00", "11:00", "9:00"])),
                *[
                    make_response(4, 1, 1, 1, None),
                    make_response(5, 2, 1, 1, None),
                    make_response(6, 3, 1, 1, "{}"),
                ],
            ]
        },
        [
            *[(1, 1, "archived", 0), (2, 1, "answer", 0), (3, 1, "live", 3)],
            *[(4, 1, "archived", 0), (5, 2, "unanswered", 0), (6, 3, "answer", 0)],
        ],
    ),
}

COUNT_MISMATCH_TABLES = make_input_tables(
    *[(1, 1), (2, 1), (3, 1), (4, 1), (1, 2)],
    audit_payloads=[
        *[
            make_response(1, 1, 1, 1, "{}"),
            make_response(2, 2, 1, 1, body(["10:00", "11:00"])),
        ],
        *[
            make_response(3, 3, 1, 1, RAGGED_BODY),
            make_response(4, 1, 2, 2, body(["10:00"])),
        ],
    ],
)

AUDIT_EXAMPLES = {
    "reconcile_by_time": Example(
        make_input_tables(
            *make_store_day_rows(
                1, ("10:00", 9), ("11:00", 2), ("10:00", 1), ("12:00", 3)
            ),
            *make_store_day_rows(2, ("11:00", 2), (None, 1)),
            audit_payloads=[
                make_response(1, 1, 1, 1, body(["10:00", "11:00", "13:00"], [1, 5, 4])),
                make_response(2, 2, 1, 1, body([None, "11:00"], [1, 2])),
                make_response(3, 3, 1, 1, body(["10:00"])),
            ],
        ),
        [(D1, 1, False, 1, 1, 1, 1), (D1, 3, True, 1, 0, 0, 0)],
    ),
    "audit_cell_diffs": Example(
        make_input_tables(
            *make_store_day_rows(1, ("9:05", 100_000), ("10:00", 0, None, 1.0)),
            audit_payloads=[
                make_response(
                    1,
                    1,
                    1,
                    1,
                    body(["09:05", "10:00"], [100_001, 1], calls_data=["<NA>", "shut"]),
                )
            ],
        ),
        [
            (D1, 1, 0, "time", "9:05", "09:05", None, None),
            (D1, 1, 1, "calls_data", "10:00", "10:00", 1.0, None),
            (D1, 1, 1, "wait_data", "10:00", "10:00", 0.0, 1.0),
        ],
    ),
    "audit_row_counts": Example(
        COUNT_MISMATCH_TABLES,
        [(D1, 1, 1, 0, "ghost"), (D1, 2, 1, 2, "length_mismatch")],
    ),
    "audit_report": Example(
        COUNT_MISMATCH_TABLES,
        [(None, 5, 1, 4, False), (D1, 4, 0, 4, False), (D2, 1, 1, 0, True)],
    ),
}


def get_refresh_time(refresh_id: int) -> datetime:
    return datetime(2024, 3, refresh_id)


def make_refresh_tables(*refreshes: tuple[list, dict]) -> dict[str, list]:
    """Build payload tables from one (regions, stores by region) pair per refresh. None marks a failed request."""
    region_payloads, store_payloads = [], []
    for refresh_id, (regions, stores_by_region) in enumerate(refreshes, 1):
        region_payloads.append(
            (
                refresh_id,
                get_refresh_time(refresh_id),
                200,
                json.dumps({"regions": regions}),
            )
        )
        for region, stores in stores_by_region.items():
            records = [
                dict(zip(["id", "name", "region", "address"], store))
                for store in stores or []
            ]
            status = 500 if stores is None else 200
            store_payloads.append(
                (
                    len(store_payloads),
                    refresh_id,
                    region,
                    status,
                    json.dumps({"stores": records}),
                )
            )
    return {"region_payloads": region_payloads, "store_payloads": store_payloads}


FIRST = (1, "a", "north", "x")
BLANK = (2, "b", "north", "")
NO_ADDRESS = (2, "b", "north", None)
SAME_NAME = (3, "a", "north", "y")
SAME_ADDRESS = (4, "c", "north", "y")
REFRESH_TABLES = make_refresh_tables(
    ([], {}),
    (["north"], {"north": [FIRST, BLANK]}),
    (["north", "south", "north"], {"north": [NO_ADDRESS, FIRST], "south": None}),
    (["north"], {"north": []}),
    (
        ["north"],
        {"north": [SAME_NAME, SAME_ADDRESS, NO_ADDRESS, NO_ADDRESS], "west": [FIRST]},
    ),
)

CATALOG_EXAMPLES = {
    "refresh_decisions": Example(
        REFRESH_TABLES,
        [
            (1, "aborted", None, 0),
            (2, "replaced", 2, 2),
            (3, "unchanged", 2, 2),
            (4, "no_stores", 2, 2),
            (5, "replaced", 5, 4),
        ],
    ),
    "catalog_summary": Example(
        REFRESH_TABLES,
        [
            *[
                (1, 0, None, 0, 0, 0),
                (2, 1, "north", 0, 2, 2),
                (3, 3, "north, south, north", 1, 2, 2),
            ],
            *[(4, 1, "north", 0, 0, 0), (5, 1, "north", 0, 4, 3)],
        ],
    ),
    "store_versions": Example(
        REFRESH_TABLES,
        [
            (1, 1, "a", "north", "x", get_refresh_time(2), get_refresh_time(5)),
            (2, 1, "b", "north", "", get_refresh_time(2), get_refresh_time(3)),
            (2, 2, "b", "north", None, get_refresh_time(3), None),
            (3, 1, "a", "north", "y", get_refresh_time(5), None),
            (4, 1, "c", "north", "y", get_refresh_time(5), None),
        ],
    ),
    "store_lineage": Example(
        REFRESH_TABLES, [(1, 1, 3), (2, 2, 1), (3, 1, 3), (4, 1, 3)]
    ),
    "store_snapshot_diff": Example(
        REFRESH_TABLES
        | {"stores": [FIRST, BLANK, (3, "A", "north", "y"), SAME_ADDRESS]},
        [
            (*FIRST, "removed", 1, 0, False),
            (*NO_ADDRESS, "added", 1, 2, True),
            (3, "A", "north", "y", "removed", 1, 0, True),
            (*SAME_NAME, "added", 0, 1, True),
        ],
    ),
    "store_identity_drift": Example(
        make_input_tables(
            (1, 1),
            (1, 1),
            (1, 3),
            (2, 2),
            (3, 2),
            stores=[(1, "a", "north"), (1, "old 1", "north"), *make_store_rows(2)],
        ),
        [
            (1, "old 1", "north", D1, D3, 2, 3, "current"),
            (2, "old 2", "north", D2, D2, 1, 1, "outdated"),
            (3, "old 3", "north", D2, D2, 1, 1, "unlisted"),
        ],
    ),
    "chain_growth": Example(
        {
            "stores": make_store_rows(1, 1, 2, 3) + make_store_rows(4, region=None),
            "open_dates": [
                (1, date(2024, 1, 20)),
                (2, D1),
                (3, day(31)),
                (4, D2),
                (9, D1),
            ],
        },
        [(None, D1, 1, 1), ("north", date(2024, 1, 1), 1, 1), ("north", D1, 2, 3)],
    ),
}

LEGACY_FILE_TABLES = make_input_tables(
    *[(1, 1, "10:00", 1), (2, 1, "10:00", 2), (2, 1, "11:00", 3)],
    day_files=[(f"queue_{D1}.parquet", NOON)],
    legacy_files=[
        (f"{D1}/n_1_a.csv", "time,wait_data\n10:00,1\n10:00,1.0\n10:00,1"),
        (f"{D1}/n_2_b_c.csv", "wait_data,time,note\n2,10:00,\n"),
        (f"{D1}/n_3_c.csv", ""),
        (f"{D1}/n_x_c.csv", "time"),
        (f"{D2}/n_1_a.csv", "time\n"),
        ("notes.txt", "time"),
    ],
)

MIGRATION_EXAMPLES = {
    "verify_migration": Example(
        LEGACY_FILE_TABLES, [(D1, 1, 3, 1, 2, 0, False), (D1, 2, 1, 2, 0, 1, True)]
    ),
    "legacy_header_drift": Example(
        LEGACY_FILE_TABLES,
        [
            (D1, "note", False, 1, 1, 0),
            (D1, "time", True, 2, 0, 4),
            (D1, "wait_data", True, 2, 0, 4),
            (D2, "time", True, 1, 0, 0),
        ],
    ),
    "classify_legacy_files": Example(
        LEGACY_FILE_TABLES,
        [
            (f"{D1}/n_1_a.csv", "ok", D1, "n", 1, "a", 3, False),
            (f"{D1}/n_2_b_c.csv", "ok", D1, "n", 2, "b_c", 1, False),
            (f"{D1}/n_3_c.csv", "bad_content", D1, "n", 3, "c", None, False),
            (f"{D1}/n_x_c.csv", "bad_name", *[None] * 5, False),
            (f"{D2}/n_1_a.csv", "ok", D2, "n", 1, "a", 0, True),
            ("notes.txt", "ignored", *[None] * 5, False),
        ],
    ),
}

EXAMPLES = (
    WAIT_EXAMPLES
    | QUALITY_EXAMPLES
    | COVERAGE_EXAMPLES
    | RESPONSE_EXAMPLES
    | AUDIT_EXAMPLES
    | CATALOG_EXAMPLES
    | MIGRATION_EXAMPLES
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future for each selected example. They run concurrently because query planning dominates runtime."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_example(name, data_dir):
        tables, _, arguments = EXAMPLES[name]
        return values(
            all_queries()[name](spark, write_tables(data_dir, **tables), *arguments)
        )

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    expected = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in EXAMPLES[name].expected
    ]
    assert results[name].result() == expected
