from datetime import datetime, timezone

import pytest

from tests.builders import (
    body,
    read_daily_rows,
    write_corrupt_file,
    day,
    get_file_mtimes,
    populate_lake,
    frame,
    make_response,
    make_observation_rows,
    values,
)
from waitlake.analytics.waits import compute_daily_stats
from waitlake.operators.cleaning import clean_readings
from waitlake.plans.backfill import collect_yesterday
from waitlake.plans.ingest import MergeOptions, ingest
from waitlake.plans.maintenance import (
    compact,
    rebuild_unreadable_days,
    write_day_sketches,
)
from waitlake.plans.migrate import migrate_legacy_files
from waitlake.sources.lake import Lake


def create_payloads_df(lake, *rows):
    return frame(lake.spark, "payloads", list(rows))


def test_upsert_replaces_entire_row_and_orders_it_last(lake):
    populate_lake(
        lake,
        rows=[
            (1, 2, "10:00", 5),
            (1, 2, "9:05", 6),
            (2, 2, "10:00", 1),
            (1, 1, "10:00", 2),
        ],
    )
    mtimes_before = get_file_mtimes(lake.daily.folder(day(1)))
    responses = create_payloads_df(
        lake,
        make_response(
            1, 1, 2, 2, body(["09:05", "10:00", "10:10", "10:10"], [4, None, 7, 8])
        ),
        make_response(2, 9, 2, 2, body(["10:00"], [1])),
        make_response(3, 2, 2, 2, body(["10:00"], [])),
    )
    expected = [
        (1, 2, "9:05", 6),
        (1, 2, "09:05", 4),
        (1, 2, "10:00", None),
        (1, 2, "10:10", 8),
        (2, 2, "10:00", 1),
    ]
    for _ in range(2):
        assert values(ingest(lake, responses)) == [(day(2), 4, 2, 5)]
        assert read_daily_rows(lake, [day(2)]) == expected
    assert get_file_mtimes(lake.daily.folder(day(1))) == mtimes_before
    assert values(lake.rejected_responses.read(), "arrival", "state", "body") == [
        (3, "ragged", body(["10:00"], []))
    ]

    stats = compute_daily_stats(clean_readings(lake.daily.read([day(2)])))
    assert values(stats, "store_id", "n_readings", "mean_wait") == [
        (1, 3, 6.0),
        (2, 1, 1.0),
    ]


def test_layered_table_writes_only_affected_partitions(spark, tmp_path):
    history = frame(
        spark,
        "observations",
        make_observation_rows(
            (1, 1, "10:00", 1), (1, 2, "10:00", 2), (2, 2, "10:00", 3)
        ),
    )
    lake = Lake(spark, str(tmp_path), history=history)
    populate_lake(lake)
    ingest(
        lake,
        create_payloads_df(
            lake, make_response(1, 1, 2, 3, body(["10:00", "09:00"], [4, 5]))
        ),
    )
    assert read_daily_rows(lake) == [
        (1, 1, "10:00", 1),
        (1, 2, "10:00", 4),
        (1, 3, "09:00", 5),
        (2, 2, "10:00", 3),
    ]
    assert lake.daily.days() == [day(1), day(2), day(3)]
    assert Lake(spark, lake.root).daily.days() == [day(2), day(3)]


def test_nothing_is_written_without_new_rows(lake):
    populate_lake(lake)
    assert ingest(
        lake, create_payloads_df(lake, make_response(1, 1, 1, 1, "{}"))
    ).isEmpty()
    assert lake.daily.days() == []


def test_resumed_ingest_rewrites_only_changed_partitions(lake):
    populate_lake(lake)
    three_day_response = make_response(
        5, 1, 1, 3, body(["12:00", "11:00", "10:00"], [1, 2, 3])
    )
    ingest(
        lake, create_payloads_df(lake, three_day_response), MergeOptions(before=day(3))
    )
    mtimes_before = get_file_mtimes(lake.daily.folder(day(1)))

    stale_response = make_response(1, 1, 1, 1, body(["12:00"], [0]))
    missed_response = make_response(2, 1, 2, 2, body(["09:00"], [4]))
    summary = ingest(
        lake,
        create_payloads_df(lake, three_day_response, stale_response, missed_response),
        MergeOptions(resume=True),
    )
    assert values(summary, "obs_date") == [(day(2),), (day(3),)]
    assert get_file_mtimes(lake.daily.folder(day(1))) == mtimes_before
    assert read_daily_rows(lake) == [
        (1, 1, "12:00", 1),
        (1, 2, "09:00", 4),
        (1, 2, "11:00", 2),
        (1, 3, "10:00", 3),
    ]


def test_overwriting_corrupt_partition_requires_replace_unreadable(lake):
    populate_lake(lake)
    write_corrupt_file(lake, 1)
    responses = create_payloads_df(
        lake, make_response(1, 1, 1, 1, body(["10:00"], [1]))
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ingest(lake, responses)
    ingest(lake, responses, MergeOptions(replace_unreadable=True))
    assert read_daily_rows(lake) == [(1, 1, "10:00", 1)]


def test_daily_run_skips_ingested_stores_and_keeps_duplicates_in_new_partition(lake):
    populate_lake(lake, rows=[(2, 2, "10:00", 1), (2, 2, "10:00", 2)])
    responses = create_payloads_df(
        lake,
        make_response(1, 1, 2, 2, body(["08:00"], [0])),
        make_response(
            2, 1, 2, 2, body(["12:00", "12:00", "11:00", "11:00"], [3, 4, 5, 6])
        ),
        make_response(3, 2, 2, 2, body(["13:00"], [7])),
    )
    collect_yesterday(lake, responses, datetime(2024, 3, 2, 16, tzinfo=timezone.utc))
    assert read_daily_rows(lake) == [
        (1, 1, "12:00", 3),
        (1, 1, "12:00", 4),
        (1, 2, "11:00", 6),
        (2, 2, "10:00", 2),
    ]


def test_daily_run_requires_store_list(lake):
    with pytest.raises(FileNotFoundError):
        collect_yesterday(lake, create_payloads_df(lake), datetime(2024, 3, 2))


def test_in_place_compaction_is_idempotent(lake):
    populate_lake(lake, rows=[(1, 1, None, 1), (1, 1, "10:00", 2), (1, 1, None, 3)])
    for _ in range(2):
        compact(lake)
        assert read_daily_rows(lake) == [(1, 1, "10:00", 2), (1, 1, None, 3)]


def test_day_sketches_are_overwritten_per_date(lake):
    populate_lake(
        lake, rows=[(1, 1, "10:00"), (1, 1, "10:00"), (1, 2, "10:00"), (1, 2, "10:00")]
    )
    write_day_sketches(lake)
    compact(lake)
    write_day_sketches(lake, lake.daily.read([day(2)]))
    assert values(lake.day_sketches.read(), "obs_date", "n_rows") == [
        (day(1), 2),
        (day(2), 1),
    ]


def test_rebuild_prefers_readable_files_then_responses_then_legacy_files(spark, lake):
    populate_lake(lake, rows=[(1, 1, "10:00", 1), (3, 2, "10:00", 2)])
    mtimes_before = get_file_mtimes(lake.daily.folder(day(1)))
    write_corrupt_file(lake, 2)
    write_corrupt_file(lake, 3)
    responses = create_payloads_df(
        lake, make_response(1, 1, 1, 2, body(["12:00", "11:00"], [3, 4]))
    )
    files = [
        (f"2024-03-02/north_{store_id}_shop.csv", "time,wait_data\n13:00,5\n13:00,6")
        for store_id in (1, 2, 3)
    ]
    result = rebuild_unreadable_days(
        lake, responses, frame(spark, "legacy_files", files)
    )
    assert (result.rebuilt, result.lost) == ([day(2)], [day(3)])
    assert read_daily_rows(lake, [day(2)]) == [
        (1, 2, "11:00", 4),
        (2, 2, "13:00", 6),
        (3, 2, "10:00", 2),
    ]
    assert get_file_mtimes(lake.daily.folder(day(1))) == mtimes_before


def test_migration_converts_each_day_once(spark, lake):
    files = [
        ("2024-03-01/north_1_b.csv", "time,wait_data\n10:00,2\n10:00,2"),
        ("2024-03-01/north_1_a.csv", "note,wait_data,time\nrain,1.0,11:00"),
        ("2024-03-02/north_1_a.csv", "time\n12:00"),
        ("2024-03-03/north_1_a.csv", "time\n"),
        ("2024-03-02/north_x_a.csv", "time\n12:00"),
    ]
    files = frame(spark, "legacy_files", files)
    assert values(migrate_legacy_files(lake, files, before=day(2))) == [(day(1), 2, 3)]
    assert values(migrate_legacy_files(lake, files)) == [(day(2), 1, 1), (day(3), 1, 0)]
    mtimes_before = get_file_mtimes(lake.daily.path)
    assert migrate_legacy_files(lake, files).isEmpty()
    assert get_file_mtimes(lake.daily.path) == mtimes_before
    assert read_daily_rows(lake) == [
        (1, 1, "11:00", 1),
        (1, 1, "10:00", 2),
        (1, 1, "10:00", 2),
        (1, 2, "12:00", None),
    ]
    assert lake.daily.read().filter("obs_time = '11:00'").first().extra_fields == {
        "note": "rain"
    }
    assert values(lake.rejected_files.read()) == [
        ("2024-03-02/north_x_a.csv", "time\n12:00", "bad_name")
    ]
