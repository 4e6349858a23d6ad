from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import (
    build_arrow_table,
    read_daily_rows,
    write_corrupt_file,
    day,
    get_file_mtimes,
    populate_lake,
    frame,
    setting,
    values,
)
from waitlake.plans.migrate import import_day_files
from waitlake.session import CHECKPOINT_DIR, create_scratch_dir
from waitlake.sources.lake import Lake
from waitlake.sources.old_layouts import read_legacy_tree

_TEXTS = st.none() | st.text(' a,"\\\n\r\t#店　', max_size=6)


@settings(max_examples=3, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-3, 30), _TEXTS, _TEXTS, _TEXTS), min_size=40, max_size=60
    )
)
@example(
    [(1, "NA", "null", '""'), (None, None, None, None), (2, "\\", "a\r", "x" * 100_000)]
)
def test_store_list_round_trips_through_csv(spark, tmp_path_factory, rows):
    stores = Lake(spark, str(tmp_path_factory.mktemp("lake"))).stores
    stores.replace(frame(spark, "stores", rows))
    expected_rows = [
        tuple(None if value == "" else value for value in row) for row in rows
    ]
    assert values(stores.read()) == values(frame(spark, "stores", expected_rows))


def test_csv_part_files_are_sorted_and_each_has_bom_and_header(spark, lake):
    rows = [(37 * number % 101, "name", "region", "address") for number in range(101)]
    with setting(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        lake.stores.replace(frame(spark, "stores", rows))
    parts = [
        Path(path).read_text(encoding="utf-8").splitlines()
        for path in sorted(get_file_mtimes(lake.stores.path))
    ]
    assert len(parts) > 1
    assert {lines[0] for lines in parts} == {
        "\N{BYTE ORDER MARK}store_id,store_name,region,address"
    }
    assert [int(line.split(",")[0]) for lines in parts for line in lines[1:]] == list(
        range(101)
    )


def test_store_list_is_required_but_open_dates_are_optional(lake):
    with pytest.raises(FileNotFoundError):
        lake.store_list()
    assert lake.known_open_dates().isEmpty()


def test_unreadable_open_dates_are_treated_as_empty(lake):
    Path(lake.open_dates.folder).mkdir(parents=True)
    # Synthetic bytes that simulate a corrupt CSV file.
    Path(lake.open_dates.folder, "part-0.csv").write_bytes(
        b'\xff\xfe\x00junk\n"1,\x80\nmore,junk,here'
    )
    assert lake.known_open_dates().isEmpty()


def test_failed_write_leaves_partitions_unchanged(lake):
    populate_lake(lake, rows=[(1, 1, "10:00", 5), (1, 2, "10:00", 6)])
    mtimes_before = get_file_mtimes(lake.daily.path)
    shifted_df = lake.daily.read().withColumn("obs_date", F.date_add("obs_date", 1))
    with pytest.raises(PySparkException):
        lake.daily.write_arranged(
            shifted_df.withColumn(
                "wait_data", F.expr("if(wait_data = 6, raise_error('stop'), 0L)")
            )
        )
    assert get_file_mtimes(lake.daily.path) == mtimes_before
    assert lake.daily.days() == [day(1), day(2)]


def test_corruption_is_reported_without_losing_readable_rows(lake):
    populate_lake(
        lake, rows=[(1, 1, "10:00"), (2, 1, "10:00"), (2, 1, "10:00"), (1, 2, "10:00")]
    )
    write_corrupt_file(lake, 2)
    write_corrupt_file(lake, 3)
    Path(lake.daily.folder(day(4))).mkdir()
    for invalid_partition in ["obs_date=2024-02-30", "obs_date=20240305", "2024-03-06"]:
        Path(lake.daily.path, invalid_partition).mkdir()
    assert values(lake.daily.health()) == [
        (day(1), True, 3, 2),
        (day(2), False, 1, 1),
        (day(3), False, 0, 0),
        (day(4), False, 0, 0),
    ]
    assert len(read_daily_rows(lake, [day(1), day(9)])) == 3


def test_flat_day_file_import_preserves_row_order(lake, tmp_path):
    schema = "region STRING, store_id BIGINT, store_name STRING, time STRING, wait_data BIGINT"
    table = build_arrow_table(
        schema,
        [
            ("n", 1, "a", "11:00", 1),
            ("n", 1, "a", "10:00", 2),
            ("n", 1, "a", "10:00", 3),
        ],
    )
    source_dir = tmp_path / "old data"
    source_dir.mkdir()
    for name in [
        "shop_2024-03-01.parquet",
        "shop_2024-03-02.parquet",
        "other_2024-03-04.parquet",
    ]:
        pq.write_table(table, source_dir / name)
    (source_dir / "shop_2024-03-03.parquet").write_text("made-up damage")
    populate_lake(lake, rows=[(2, 2, "12:00", 9)])

    assert values(import_day_files(lake, str(source_dir), "shop").days) == [
        (day(1), 1, 3)
    ]
    assert read_daily_rows(lake) == [
        (1, 1, "11:00", 1),
        (1, 1, "10:00", 2),
        (1, 1, "10:00", 3),
        (2, 2, "12:00", 9),
    ]


def test_read_legacy_tree_preserves_special_character_paths_and_file_contents(
    spark, tmp_path
):
    root = tmp_path / "old 100%"
    contents_by_path = {
        "2024-03-01/北区_7_A B+C_%20#.csv": "\N{BYTE ORDER MARK}time\r\n10:00",
        "backup/x/y.csv": "a",
    }
    for name, content in contents_by_path.items():
        (root / name).parent.mkdir(parents=True)
        (root / name).write_bytes(content.encode())
    assert dict(values(read_legacy_tree(spark, str(root)))) == contents_by_path


def test_scratch_dirs_are_created_under_checkpoint_dir(spark, tmp_path):
    with setting(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with setting(spark, {CHECKPOINT_DIR: str(tmp_path)}):
            first_dir = create_scratch_dir(spark)
            second_dir = create_scratch_dir(spark)
    assert first_dir != second_dir
    assert Path(first_dir).parent == Path(second_dir).parent == tmp_path


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_dir(cluster_session)
