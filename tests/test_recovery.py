"""Recovery from corrupt files and interrupted jobs. All corruption and crashes are simulated."""

import json
import shutil
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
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
    values,
    write_tables,
)
from waitlake.cli import main
from waitlake.operators import legacy
from waitlake.operators.backfill import DateRange
from waitlake.plans import migrate
from waitlake.plans.audit import audit_everything, repair_store_days
from waitlake.plans.backfill import backfill, update_open_dates
from waitlake.plans.ingest import MergeOptions, ingest
from waitlake.plans.maintenance import archive_superseded, rebuild_unreadable_days
from waitlake.plans.nightly import run_nightly
from waitlake.plans.refresh import refresh_store_list
from waitlake.sources import files, partitions, storage
from waitlake.sources.lake import Lake


class SimulatedCrash(Exception):
    pass


def corrupt_column(path: Path, column: str) -> None:
    """Overwrite a column chunk in the last row group, leaving the footer intact and removing the checksum file."""
    footer = pq.read_metadata(path)
    chunk = footer.row_group(footer.num_row_groups - 1).column(
        footer.schema.names.index(column)
    )
    with path.open("r+b") as file:
        file.seek(chunk.dictionary_page_offset or chunk.data_page_offset)
        file.write(b"\xff" * chunk.total_compressed_size)
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def overwrite_bytes(folder: str) -> None:
    for path in map(Path, get_file_mtimes(folder)):
        path.write_bytes(b"x" * path.stat().st_size)


def break_header(folder: str) -> None:
    for path in map(Path, get_file_mtimes(folder)):
        path.write_bytes(path.read_bytes().replace(b"store_id", b"whatever"))
        path.with_name(f".{path.name}.crc").unlink()


def write_tree(root: Path, contents_by_path: dict[str, bytes]) -> str:
    for path, content in contents_by_path.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


@pytest.mark.parametrize("spoil", [overwrite_bytes, break_header])
def test_jobs_replace_unreadable_state_files(spark, lake, spoil, caplog):
    populate_lake(lake, [1])
    lake.open_dates.replace(frame(spark, "open_dates", [(1, day(1))]))
    spoil(lake.open_dates.path)
    assert values(
        update_open_dates(lake, frame(spark, "open_dates", [(1, day(5))]))
    ) == [(1, day(5), "added")]
    assert "cannot be read" in caplog.text

    spoil(lake.open_dates.path)
    backfill(
        lake,
        frame(spark, "payloads", [make_response(1, 1, 1, 3, body(["10:00"]))]),
        DateRange(day(1), day(3), 3),
    )
    assert values(lake.open_dates.read()) == [(1, day(3))]

    spoil(lake.stores.path)
    store_list_json = json.dumps(
        {"stores": [{"id": 1, "name": "new 1", "region": "north"}]}
    )
    regions = frame(
        spark,
        "region_payloads",
        [(1, datetime(2024, 3, 4), 200, '{"regions": ["north"]}')],
    )
    stores = frame(spark, "store_payloads", [(1, 1, "north", 200, store_list_json)])
    empty_payloads = frame(spark, "payloads", []), frame(spark, "audit_payloads", [])
    assert (
        run_nightly(
            lake, regions, stores, *empty_payloads, datetime(2024, 3, 5)
        ).refresh.outcome
        == "replaced"
    )
    assert values(lake.store_list()) == [(1, "new 1", "north", None)]


def test_nightly_run_fails_without_regions(spark, lake, tmp_path):
    populate_lake(lake)
    data_dir = write_tables(
        tmp_path, region_payloads=[(1, datetime(2024, 3, 4), 503, None)]
    )
    assert main(["nightly", lake.root, data_dir], spark) == 1


@pytest.mark.parametrize("moment", ["old day deleted", "new day half moved"])
def test_ingest_crash_during_partition_swap_loses_no_data(spark, lake, moment):
    def delete_and_crash(*_):
        shutil.rmtree(lake.daily.folder(day(1)))
        raise SimulatedCrash

    def move_partially_and_crash(_, source, target):
        Path(target).mkdir()
        shutil.move(min(get_file_mtimes(source)), target)
        raise SimulatedCrash

    populate_lake(lake, rows=[(1, 1, "10:00", 1), (2, 1, "10:00", 2)])
    responses = frame(
        spark, "payloads", [make_response(1, 1, 1, 2, body(["11:00", "09:00"], [3, 4]))]
    )
    crash_patches = {
        "old day deleted": patch.object(
            partitions, "replacing_partitions", delete_and_crash
        ),
        "new day half moved": patch.object(
            files, "move_folder", move_partially_and_crash
        ),
    }
    with crash_patches[moment], pytest.raises(SimulatedCrash):
        ingest(lake, responses)

    expected_rows = [
        (1, 1, "10:00", 1),
        (1, 1, "11:00", 3),
        (1, 2, "09:00", 4),
        (2, 1, "10:00", 2),
    ]
    assert read_daily_rows(lake) == expected_rows
    ingest(lake, responses, MergeOptions(resume=True))
    assert read_daily_rows(lake) == expected_rows
    assert spark.read.parquet(lake.daily.path).count() == 4
    assert lake.daily.finished_days() == [day(1), day(2)]


def simulate_interrupted_replace(table: storage.Snapshot, df) -> None:
    """Crash a snapshot replacement after the old files are deleted but before the new ones are in place."""

    def delete_and_crash(*_):
        shutil.rmtree(table.folder, ignore_errors=True)
        raise SimulatedCrash

    with patch.object(storage, "replacing_partitions", delete_and_crash), pytest.raises(
        SimulatedCrash
    ):
        table.replace(df)


def test_snapshot_survives_crashes_during_swap_and_recovery(spark, tmp_path):
    table = storage.Snapshot(spark, str(tmp_path / "totals"), "id BIGINT")
    table.replace(spark.range(1))
    simulate_interrupted_replace(table, spark.range(2))
    simulate_interrupted_replace(table, spark.range(3))
    assert table.exists()
    assert values(table.read()) == [(0,), (1,)]
    table.replace(table.read().selectExpr("id + 10 AS id"))
    table.replace(spark.range(0))
    assert (
        values(table.read())
        == values(spark.read.parquet(table.folder))
        == [(10,), (11,)]
    )


def test_jobs_without_changes_complete_interrupted_csv_swap(spark, lake):
    populate_lake(lake, [1])
    lake.open_dates.replace(frame(spark, "open_dates", [(1, day(2))]))
    simulate_interrupted_replace(
        lake.open_dates, frame(spark, "open_dates", [(1, day(1))])
    )
    assert values(
        update_open_dates(lake, frame(spark, "open_dates", [(1, day(5))]))
    ) == [(1, day(1), "kept")]

    simulate_interrupted_replace(
        lake.stores, frame(spark, "stores", [(2, "new", "north", None)])
    )
    assert values(lake.store_list()) == [(2, "new", "north", None)]
    store_list_json = json.dumps(
        {"stores": [{"id": 2, "name": "new", "region": "north"}]}
    )
    regions = frame(
        spark,
        "region_payloads",
        [(1, datetime(2024, 3, 4), 200, '{"regions": ["north"]}')],
    )
    stores = frame(spark, "store_payloads", [(1, 1, "north", 200, store_list_json)])
    assert refresh_store_list(lake, regions, stores).outcome == "unchanged"
    for table, line in [
        (lake.open_dates, "1,2024-03-01"),
        (lake.stores, "2,new,north,"),
    ]:
        assert [
            Path(path).read_text(encoding="utf-8").splitlines()[1:]
            for path in get_file_mtimes(table.folder)
        ] == [[line]]


def test_incomplete_partition_is_migrated_again(spark, lake, tmp_path):
    legacy_files = [
        (f"{day(day_number)}/n_{store}_a.csv", "time\n10:00")
        for store in (1, 2)
        for day_number in (1, 2)
    ]
    other_lake = Lake(spark, str(tmp_path / "other"))
    populate_lake(other_lake, rows=[(1, 2, "10:00")])
    for day_number in (1, 2):
        Path(lake.daily.folder(day(day_number))).mkdir(parents=True)
    shutil.copy(min(get_file_mtimes(other_lake.daily.path)), lake.daily.folder(day(2)))
    migrated_days = migrate.migrate_legacy_files(
        lake, frame(spark, "legacy_files", legacy_files)
    )
    assert values(migrated_days) == [(day(1), 2, 2), (day(2), 2, 2)]
    assert len(read_daily_rows(lake)) == 4
    assert values(
        spark.read.parquet(lake.path("displaced_rows")), "store_id", "obs_date"
    ) == [(1, day(2))]


def test_partition_with_corrupt_column_is_reported_and_rebuilt(spark, lake):
    populate_lake(lake)
    responses = frame(
        spark, "payloads", [make_response(1, 1, 1, 2, body(["11:00", "09:00"], [3, 4]))]
    )
    ingest(lake, responses)
    corrupt_column(Path(min(get_file_mtimes(lake.daily.folder(day(1))))), "wait_data")
    assert values(lake.daily.health()) == [(day(1), False, 0, 0), (day(2), True, 1, 1)]
    assert rebuild_unreadable_days(
        lake, responses, frame(spark, "legacy_files", [])
    ).rebuilt == [day(1)]
    assert read_daily_rows(lake) == [(1, 1, "11:00", 3), (1, 2, "09:00", 4)]


def test_repair_is_overwritten_only_by_newer_responses(spark, lake):
    populate_lake(lake, [1, 2, 3])
    old_responses = [
        make_response(store, store, 1, 1, body(["10:00"], [5])) for store in (1, 2, 3)
    ]
    audits = [
        make_response(70, 1, 1, 1, body(["10:00", "10:00"], [8, 9])),
        make_response(71, 2, 1, 1, "{}"),
        old_responses[2],
    ]
    audits = frame(spark, "audit_payloads", audits)
    ingest(lake, frame(spark, "payloads", old_responses))
    repair_store_days(lake, audits)
    for resume in (True, False):
        ingest(
            lake, frame(spark, "payloads", old_responses), MergeOptions(resume=resume)
        )
    assert read_daily_rows(lake) == [
        (1, 1, "10:00", 8),
        (1, 1, "10:00", 9),
        (3, 1, "10:00", 5),
    ]
    assert audit_everything(lake.daily.read(), audits).all_clear

    ingest(
        lake,
        frame(
            spark,
            "payloads",
            [*old_responses, make_response(4, 1, 1, 1, body(["10:00"], [6]))],
        ),
    )
    assert read_daily_rows(lake) == [(1, 1, "10:00", 6), (3, 1, "10:00", 5)]


def test_import_skips_invalid_day_files_and_retries_them_on_next_run(lake, tmp_path):
    def write_day_file(day_number: int, **columns: list) -> Path:
        path = tmp_path / f"queue_{day(day_number)}.parquet"
        pq.write_table(
            pa.table({"store_id": [1, 1], "time": ["11:00", "10:00"], **columns}),
            path,
            row_group_size=1,
        )
        return path

    write_day_file(1, wait_data=[5.0, float("nan")], **{"a.note": ["rain", None]})
    corrupt_column(write_day_file(2, wait_data=[5, 6], note=["a", "b"]), "note")
    write_day_file(3).write_bytes(b"")
    write_day_file(4, wait_data=[5.0, 6.5])
    first_run = migrate.import_day_files(lake, str(tmp_path))
    assert (values(first_run.days), first_run.unreadable) == (
        [(day(1), 1, 2)],
        [day(2), day(3), day(4)],
    )
    assert values(lake.daily.read(), "pos", "wait_data", "extra_fields") == [
        (0, 5, {"a.note": "rain"}),
        (1, None, {}),
    ]

    write_day_file(2, wait_data=[5, 6])
    second_run = migrate.import_day_files(lake, str(tmp_path))
    assert (values(second_run.days), second_run.unreadable) == (
        [(day(2), 1, 2)],
        [day(3), day(4)],
    )


def test_tree_migration_reports_every_file_and_skips_migrated_directories(
    spark, lake, tmp_path
):
    file_cases = {
        "2024-03-01/.n_4_hidden.csv": (b"time\n", "ok", 0, None),
        "2024-03-01/_2_b.csv": (b"time,wait_data\n10:00,2\n10:00,2", "ok", 2, 4),
        "2024-03-01/n_2_a.csv": (b"time,wait_data\n11:00,1", "ok", 1, 1),
        "2024-03-01/n_3_empty.csv": (b"", "bad_content", 0, None),
        "2024-03-01/n_5_latin.csv": (b"time\n\xe9", "bad_content", 0, None),
        "2024-03-01/notes.txt": (b"", "ignored", 0, None),
        "2024-13-01/n_1_a.csv": (b"time", "bad_name", 0, None),
    }
    skipped_files = dict.fromkeys(
        ["2024-03-02/n_x_a.csv", "backup/n_1_a.csv", "2024.txt"], (b"time",)
    )
    write_tree(
        tmp_path / "tree",
        {name: content for name, (content, *_) in (file_cases | skipped_files).items()},
    )
    populate_lake(lake, rows=[(1, 2, "10:00", 9)])

    report = migrate.migrate_tree(lake, str(tmp_path / "tree"))
    assert values(report) == [
        (name, *outcome, 0) for name, (_, *outcome) in file_cases.items()
    ]
    assert read_daily_rows(lake) == [
        (1, 2, "10:00", 9),
        (2, 1, "10:00", 2),
        (2, 1, "10:00", 2),
        (2, 1, "11:00", 1),
    ]
    assert lake.rejected_files.read().count() == 3

    (tmp_path / "tree/2024-03-01/_6_late.csv").write_text("time\n10:00")
    assert main(["verify-migration", lake.root, str(tmp_path / "tree")], spark) == 1


def test_archiving_recovers_from_crash_and_preserves_ingest_results(
    spark, lake, tmp_path
):
    response_rows = [
        make_response(arrival, 1 + arrival // 3, 1, 1, body(["10:00"], [arrival]))
        for arrival in range(5)
    ]
    all_responses = frame(spark, "payloads", response_rows)
    archive_superseded(lake, frame(spark, "payloads", response_rows[:2]))
    with patch.object(
        partitions.PartitionedTable, "write", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        archive_superseded(lake, all_responses)
    archive_superseded(lake, all_responses)
    assert values(lake.kept_responses.read(), "arrival") == [(2,), (4,)]
    assert values(
        lake.kept_responses.read().union(lake.archived_responses.read())
    ) == values(all_responses)

    mtimes_before = get_file_mtimes(lake.root)
    assert values(archive_superseded(lake, all_responses)) == [
        (2, "live", 1),
        (4, "live", 1),
    ]
    assert get_file_mtimes(lake.root) == mtimes_before
    populate_lake(lake)
    ingest(lake, lake.kept_responses.read())
    assert read_daily_rows(lake) == [(1, 1, "10:00", 2), (2, 1, "10:00", 4)]


def test_verify_migration_fails_when_source_data_is_missing_from_lake(
    spark, lake, tmp_path
):
    valid_csv = b"time,wait_data\n10:00,1\n"
    unclosed_quote_csv = b'time\n"10:00\n'
    first_day_files = {
        "n_1_a.csv": valid_csv,
        "n_2_a.csv": valid_csv,
        "n_3_a.csv": unclosed_quote_csv,
        "n_4_a.csv": b"",
        "n_5_a.csv": b"\xff",
    }
    source_files = {
        f"2024-03-01/{name}": content for name, content in first_day_files.items()
    } | {"2024-03-02/n_1_a.csv": valid_csv}
    legacy_root = write_tree(tmp_path / "tree", source_files)
    migrate.migrate_tree(lake, legacy_root, before=day(2))
    write_tree(
        tmp_path / "tree",
        {
            "2024-03-01/n_2_a.csv": valid_csv + b"10:05,2\n",
            "2024-03-01/n_4_a.csv": unclosed_quote_csv,
        },
    )

    assert (
        main(
            [
                "verify-migration",
                lake.root,
                legacy_root,
                "--output",
                f"{tmp_path}/risks",
            ],
            spark,
        )
        == 1
    )
    assert values(spark.read.parquet(f"{tmp_path}/risks")) == [
        ("2024-03-01/n_2_a.csv", "lines_missing", 1),
        ("2024-03-01/n_4_a.csv", "not_quarantined", None),
        ("2024-03-01/n_5_a.csv", "not_quarantined", None),
        ("2024-03-02/n_1_a.csv", "not_converted", 1),
    ]


def test_rebuild_reads_legacy_directories_only_for_unreadable_days(
    spark, lake, tmp_path
):
    populate_lake(lake, rows=[(1, 1, "10:00", 1)])
    write_corrupt_file(lake, 2)
    legacy_root = write_tree(
        tmp_path / "tree",
        {f"{day(n)}/n_1_a.csv": b"time,wait_data\n11:00,7\n" for n in (1, 2, 3)},
    )
    with patch.object(
        legacy, "with_path_identity", wraps=legacy.with_path_identity
    ) as path_identity_spy:
        assert rebuild_unreadable_days(
            lake, frame(spark, "payloads", []), legacy_root
        ).rebuilt == [day(2)]
    assert values(path_identity_spy.call_args.args[0], "file_path") == [
        ("2024-03-02/n_1_a.csv",)
    ]
    assert read_daily_rows(lake) == [(1, 1, "10:00", 1), (1, 2, "11:00", 7)]
