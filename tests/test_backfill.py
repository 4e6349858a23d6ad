from datetime import datetime, timedelta, timezone

import pytest

from tests.builders import (
    body,
    read_daily_rows,
    day,
    get_file_mtimes,
    populate_lake,
    frame,
    make_response,
    values,
)
from waitlake.operators.backfill import DateRange
from waitlake.plans.backfill import backfill, plan_requests, update_open_dates

NINE_DAY_RANGE = DateRange(day(1), day(9), chunk_days=3)
CHUNK_STARTS = [7, 4, 1]

# One case per store: (known opening day, chunk specs, expected outcomes, expected opening day).
# Chunk specs are ordered newest first; each is the earliest day in the response or the name of a special case.
BACKFILL_CASES = {
    "full": [
        (None, [7, 4, "empty"], "ingested ingested empty", 4),
        (None, [7, 5, "empty"], "ingested ingested empty", 5),
        (None, ["empty", 4, 1], "empty unvisited unvisited", None),
        (None, ["saved", "empty", 1], "saved empty unvisited", 7),
        (7, [7, 4, 1], "ingested ingested ingested", 7),
        (None, [8, 4, 1], "ingested ingested ingested", 8),
        (2, [7, "empty", 1], "ingested empty unvisited", 2),
        (None, [7, "ragged", 1], "ingested rejected unvisited", None),
        (None, [7, "failed", 1], "ingested empty unvisited", 7),
    ],
    "fastscan": [
        (7, [7, 4, 1], "ingested pruned unvisited", 7),
        (None, [8, 4, 1], "ingested pruned unvisited", 8),
        (6, [7, 4, 1], "ingested ingested pruned", 6),
        (7, [7, "saved", 1], "ingested saved pruned", 7),
    ],
}


def make_multi_day_body(n_days: int) -> str:
    return body([f"{12 - offset}:00" for offset in range(n_days)])


@pytest.mark.parametrize("mode", BACKFILL_CASES)
def test_backfill_chunk_outcomes_and_open_dates(spark, lake, mode):
    special_bodies = {
        "empty": "{}",
        "saved": "{}",
        "ragged": body(["10:00"], []),
        "failed": None,
    }
    responses = []
    existing_rows = []
    known_open_dates = []
    for store_id, (open_day, chunks, _, _) in enumerate(BACKFILL_CASES[mode]):
        known_open_dates += [(store_id, day(open_day))] if open_day else []
        for start, chunk in zip(CHUNK_STARTS, chunks):
            response_body = (
                special_bodies[chunk]
                if chunk in special_bodies
                else make_multi_day_body(start + 3 - chunk)
            )
            responses.append(
                make_response(len(responses), store_id, start, start + 2, response_body)
            )
            existing_rows += [(store_id, start, "10:00")] if chunk == "saved" else []
    populate_lake(lake, range(len(BACKFILL_CASES[mode])), existing_rows)
    lake.open_dates.replace(
        frame(spark, "open_dates", [*known_open_dates, (99, day(5))])
    )

    chunk_results = backfill(
        lake, frame(spark, "payloads", responses), NINE_DAY_RANGE, mode
    ).chunks
    chunk_results = values(
        chunk_results, "store_id", "chunk_start", "outcome", "n_readings"
    )
    open_dates = dict(values(lake.known_open_dates()))
    daily_rows = read_daily_rows(lake)
    for store_id, (_, chunks, expected_outcomes, open_day) in enumerate(
        BACKFILL_CASES[mode]
    ):
        store_chunks = [row for row in reversed(chunk_results) if row[0] == store_id]
        assert " ".join(row[2] for row in store_chunks) == expected_outcomes
        assert open_dates.get(store_id) == (open_day and day(open_day))
        assert sum(row[0] == store_id for row in daily_rows) == sum(
            row[3] for row in store_chunks
        ) + chunks.count("saved")
    assert open_dates[99] == day(5)
    assert lake.rejected_responses.read().count() == (mode == "full")


def test_strict_backfill_skips_saved_chunks_on_rerun(spark, lake):
    populate_lake(lake, [1], rows=[(1, 7, "09:00")])
    responses = frame(
        spark, "payloads", [make_response(1, 1, 7, 9, make_multi_day_body(3))]
    )
    assert values(
        plan_requests(lake, NINE_DAY_RANGE), "chunk_start", "request_rank"
    ) == [(day(1), 2), (day(4), 1)]
    for latest_outcome in ["ingested", "saved"]:
        chunks = backfill(
            lake,
            responses,
            NINE_DAY_RANGE,
            require_all_days=True,
            failed_as_empty=False,
        ).chunks
        assert [outcome for _, outcome in values(chunks, "chunk_start", "outcome")] == [
            "unvisited",
            "unanswered",
            latest_outcome,
        ]
    assert not lake.open_dates.exists()


def test_opening_dates_only_move_earlier(spark, lake):
    def make_open_dates(**days):
        return frame(
            spark,
            "open_dates",
            [(ord(store), day(day_num)) for store, day_num in days.items()],
        )

    update_open_dates(lake, make_open_dates(a=5, b=5, c=5))
    changes = update_open_dates(lake, make_open_dates(a=3, b=9, d=7))
    assert [row[-1] for row in values(changes)] == ["lowered", "kept", "kept", "added"]
    assert values(lake.known_open_dates()) == values(
        make_open_dates(a=3, b=5, c=5, d=7)
    )
    mtimes_before = get_file_mtimes(lake.open_dates.path)
    update_open_dates(lake, make_open_dates(a=3, b=9, d=7))
    assert get_file_mtimes(lake.open_dates.path) == mtimes_before


def test_date_range_validation_and_timezone_handling():
    for invalid_args in [(day(2), day(1)), (day(1), day(2), 0)]:
        with pytest.raises(ValueError):
            DateRange(*invalid_args)
    assert DateRange.yesterday(datetime(2024, 3, 2, 15, 59)).dates() == [day(1)]
    assert DateRange.yesterday(
        datetime(2024, 3, 2, 11, tzinfo=timezone(timedelta(hours=-5)))
    ).dates() == [day(2)]
