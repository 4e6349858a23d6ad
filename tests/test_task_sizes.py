"""Task counts for full-table sorts and aggregations must scale with row count. All readings are synthetic."""

import re
from collections import Counter
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    body,
    read_daily_rows,
    day,
    get_file_mtimes,
    populate_lake,
    frame,
    make_response,
    setting,
    make_observation_rows,
    values,
)
from waitlake.operators import audit, merge, quality, skew
from waitlake.operators.responses import dated_readings, decode, with_day_boundaries
from waitlake.plans.audit import repair_store_days
from waitlake.plans.ingest import materialize_decoded, ingest
from waitlake.sources.daily_table import to_table_schema
from waitlake.sources.lake import Lake
from waitlake.sources.partitions import PartitionedTable
from waitlake.streaming import monitoring

STORES = range(600)
TIMES = ["10:00", "10:05"]
ROWS = [(store, 1, time, 5) for store in STORES for time in TIMES]
TASK_ROWS = 60


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with setting(spark, {"spark.waitlake.taskRows": str(TASK_ROWS)}):
        yield


@pytest.fixture
def stored(spark):
    return frame(spark, "observations", make_observation_rows(*ROWS))


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def responses(spark, table: str = "payloads"):
    """Build one response per store, revising the second wait value for odd store IDs."""
    return frame(
        spark,
        table,
        [
            make_response(store, store, 1, 1, body(TIMES, [5, 5 + store % 2]))
            for store in STORES
        ],
    )


def make_revised_rows() -> list[tuple]:
    return [
        (store, 1, time, wait)
        for store in STORES
        for time, wait in zip(TIMES, [5, 5 + store % 2])
    ]


def get_store_shuffle_task_counts(plan: str) -> list[int]:
    """Return the number of tasks after each shuffle whose leading key is store_id."""
    return [
        int(n_tasks)
        for n_tasks in re.findall(
            r"Exchange hashpartitioning\(store_id[^)]*, (\d+)\)", plan
        )
    ]


def assert_small_tasks(df) -> None:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert (
        partition_sizes.total() == len(ROWS)
        and max(partition_sizes.values()) <= 2 * TASK_ROWS
    )


def assert_grouped_only_in_small_tasks(plan: str) -> None:
    """Assert that one store_id shuffle, sized for ROWS plus as many readings, precedes any sort or aggregation."""
    (n_tasks,) = get_store_shuffle_task_counts(plan)
    assert n_tasks >= 2 * len(ROWS) / TASK_ROWS
    assert not re.search(
        "Sort|Aggregate", plan.partition("Exchange hashpartitioning(store_id")[2]
    )


def test_audit_shuffles_each_side_once_with_enough_partitions(spark, stored, plan_of):
    changes = audit.repairs(
        stored, audit.decode_audit_answers(responses(spark, "audit_payloads"), stored)
    )
    n_left_tasks, n_right_tasks = get_store_shuffle_task_counts(plan_of(changes))
    assert n_left_tasks == n_right_tasks >= len(ROWS) / TASK_ROWS
    assert changes.count() == len(STORES) / 2


def test_large_repair_shuffles_once_into_small_partitions(
    spark, stored, tmp_path, plan_of
):
    lake = Lake(spark, str(tmp_path), history=stored)
    with (
        patch.object(skew, "_MAX_BROADCAST_KEYS", 10),
        patch.object(
            PartitionedTable, "write", autospec=True, side_effect=PartitionedTable.write
        ) as write_spy,
    ):
        repair_store_days(lake, responses(spark, "audit_payloads"))
    assert plan_of(write_spy.call_args.args[1]).count("Exchange") == 1
    assert_small_tasks(write_spy.call_args.args[1])
    assert read_daily_rows(lake) == make_revised_rows()
    assert lake.daily.read().filter(
        "store_name = concat('old ', store_id) AND region = 'north'"
    ).count() == len(ROWS)


def test_ingest_writes_each_store_day_to_one_file(spark, lake):
    populate_lake(lake, STORES)
    with setting(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ingest(lake, responses(spark))
    stores_per_file = [
        set(pq.read_table(path)["store_id"].to_pylist())
        for path in get_file_mtimes(lake.daily.path)
    ]
    assert sum(map(len, stores_per_file)) == len(STORES)
    assert read_daily_rows(lake) == make_revised_rows()


def test_deduplication_and_row_numbering_keep_partitions_small(stored):
    for result_df in (
        merge.deduplicate_readings(to_table_schema(stored)),
        merge.in_stored_order(stored),
    ):
        assert_small_tasks(result_df)


def test_daily_profile_uses_enough_shuffle_partitions(stored, plan_of):
    profile = quality.daily_profile(stored.union(stored))
    (n_tasks,) = get_store_shuffle_task_counts(plan_of(profile))
    assert n_tasks >= 2 * len(ROWS) / TASK_ROWS
    assert values(profile, "n_rows", "n_repeats", "n_backward") == [
        (2 * len(ROWS), len(ROWS), 0)
    ]


def test_change_feed_sorts_only_within_small_partitions(spark, stored, plan_of):
    feed = merge.change_feed(
        stored,
        dated_readings(
            materialize_decoded(with_day_boundaries(decode(responses(spark))))
        ),
    )
    assert_grouped_only_in_small_tasks(plan_of(feed))
    expected = [(store, "10:05", "update", 6, 5) for store in STORES if store % 2]
    assert (
        values(feed, "store_id", "obs_time", "change", "wait_data", "old_wait_data")
        == expected
    )


def test_latest_readings_aggregates_at_most_one_candidate_per_response(spark, lake):
    two_day_body = body(
        ["22:00", "9:05", "09:05", "09:10", "25:00", "late"], [1, 2, 3, None, 5, 6]
    )
    null_last_wait_body = body(["10:00", "11:00", "09:00"], [7, 8, None])
    bodies = [two_day_body, null_last_wait_body, body(["10:00"]), None]
    batch_df = frame(
        spark,
        "payloads",
        [make_response(store, store, 1, 2, text) for store, text in enumerate(bodies)],
    )
    with (
        patch.object(
            monitoring,
            "start",
            lambda _lake, _name, df, process_batch, _interval: process_batch(df, 0),
        ),
        patch.object(
            type(batch_df), "groupBy", autospec=True, side_effect=type(batch_df).groupBy
        ) as group_by_spy,
    ):
        monitoring.follow_latest_readings(lake, batch_df)
    assert group_by_spy.call_args.args[0].count() == 2
    latest_rows = values(
        monitoring.latest_readings(lake).read(),
        "store_id",
        "obs_date",
        "minute_of_day",
        "wait_data",
    )
    assert latest_rows == [(0, day(2), 545, 3), (1, day(1), 660, 8)]


def test_resumed_ingest_compares_keys_only_within_small_partitions(spark, plan_of):
    readings = dated_readings(
        materialize_decoded(with_day_boundaries(decode(responses(spark))))
    )
    with patch.object(
        merge, "distinct_days", wraps=merge.distinct_days
    ) as distinct_days_spy:
        assert merge.find_changed_days(readings, readings) == set()
    assert_grouped_only_in_small_tasks(plan_of(distinct_days_spy.call_args.args[0]))
    assert merge.find_changed_days(readings.filter("store_id > 0"), readings) == {
        day(1)
    }
