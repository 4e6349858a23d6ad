"""Query plan properties that affect scalability on a large cluster."""

import random
import re
from collections import defaultdict
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    body,
    write_corrupt_file,
    day,
    get_file_mtimes,
    populate_lake,
    frame,
    make_response,
    setting,
    make_observation_rows,
    values,
)
from waitlake.operators import skew
from waitlake.operators.backfill import DateRange
from waitlake.operators.lineage import connected_components
from waitlake.plans import backfill
from waitlake.plans.maintenance import compact
from waitlake.queries.registry import all_queries
from waitlake.sources.lake import Lake


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(spark, data_root, plan_of):
    with setting(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "1000",
        },
    ):
        yield lambda name: plan_of(all_queries()[name](spark, f"{data_root}/sf0.001"))


@pytest.mark.parametrize(
    "name",
    [
        "store_day_stats",
        "rush_episodes",
        "frozen_feeds",
        "queue_backlog",
        "resample_quarter_hours",
    ],
)
def test_store_day_queries_use_one_shuffle(query_plan, name):
    plan = query_plan(name)
    assert plan.count("Exchange") == 1
    assert "store_name" not in plan and "Python" not in plan


def test_date_assignment_avoids_hash_shuffle_and_parses_body_once(query_plan):
    plan = query_plan("date_readings")
    assert not re.search("hashpartitioning|Window|Python", plan)
    assert plan.count("StructField(times,ArrayType") == 1


@pytest.mark.parametrize(
    "name",
    [
        "pending_requests",
        "backfill_requests",
        "region_day_coverage",
        "missing_day_causes",
        "similar_stores",
    ],
)
def test_grid_and_search_queries_avoid_cross_joins(query_plan, name):
    assert not re.search("Cartesian|NestedLoop", query_plan(name))


def test_single_day_read_lists_only_its_partition(lake):
    populate_lake(lake, rows=[(1, 1, "10:00"), (1, 2, "10:00")])
    assert [
        "obs_date=2024-03-02" in path for path in lake.daily.read([day(2)]).inputFiles()
    ] == [True]


def test_daily_run_scans_target_partition_once_and_prunes_others(spark, lake, tmp_path):
    waits_read = spark.sparkContext.accumulator(0)

    @F.arrow_udf("bigint")
    def count_reads(waits):
        waits_read.add(len(waits))
        return waits

    populate_lake(lake, rows=[(2, 2, f"10:{minute}", 5) for minute in range(50)])
    write_corrupt_file(lake, 1)
    history = lake.daily.read().withColumn("wait_data", count_reads("wait_data"))
    overlay_lake = Lake(spark, str(tmp_path), lake.store_list, history)
    responses = frame(
        spark, "payloads", [make_response(1, 1, 2, 2, body(["10:00"], [1]))]
    )
    assert values(
        backfill.collect_yesterday(overlay_lake, responses, datetime(2024, 3, 3)).days
    ) == [(day(2), 1, 2, 51)]
    assert waits_read.value == 50


def test_backfill_skips_decoding_saved_and_pruned_chunks_and_ranks_without_bodies(
    spark, lake
):
    populate_lake(lake, [1], rows=[(1, 3, "10:00")])
    lake.open_dates.replace(frame(spark, "open_dates", [(1, day(2))]))
    responses = frame(
        spark,
        "payloads",
        [
            make_response(number, 1, number, number, body(["9:00"]))
            for number in (1, 2, 3)
        ],
    )
    with (
        patch.object(backfill, "decode", wraps=backfill.decode) as decode_spy,
        patch.object(
            backfill, "latest_answers", wraps=backfill.latest_answers
        ) as latest_answers_spy,
    ):
        chunks = backfill.backfill(
            lake, responses, DateRange(day(1), day(3)), "fastscan"
        ).chunks
    assert [outcome for _, outcome in values(chunks, "chunk_start", "outcome")] == [
        "pruned",
        "ingested",
        "saved",
    ]
    assert values(decode_spy.call_args.args[0], "arrival") == [(2,)]
    assert values(latest_answers_spy.call_args.args[0], "body") == [(None,)]


def test_forward_fill_propagates_across_split_group(spark, every_group_is_hot):
    df = spark.range(300).withColumn("key", F.col("id") < 250)
    filled_df = skew.with_forward_fill(
        df, ["key"], ["id"], F.when(F.col("id") % 100 == 7, F.col("id")), "latest"
    )
    assert values(filled_df, "id", "latest") == [
        (n, n - (n - 7) % 100 if 7 <= n < 250 else None) for n in range(300)
    ]


def test_splitting_groups_preserves_window_results(spark, every_group_is_hot):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, None, "a", str(order % 40)]), order, rng.randrange(3))
        for order in range(600)
    ]
    expected, weights_by_key = [], defaultdict(list)
    for key, order, weight in rows:
        expected.append(
            (
                order,
                sum(weights_by_key[key]) + weight,
                weights_by_key[key][-1] if weights_by_key[key] else None,
            )
        )
        weights_by_key[key].append(weight)

    df = frame(spark, "key STRING, place INT, weight INT", rng.sample(rows, len(rows)))
    df = skew.running_total(df, ["key"], ["place"], F.col("weight"), "total")
    df = skew.with_previous(df, ["key"], ["place"], F.col("weight"), "previous")
    assert values(df, "place", "total", "previous") == expected


@pytest.mark.parametrize("n_hot", [0, 10, 1500])
def test_skew_handling_applies_only_to_hot_groups(spark, every_group_is_hot, n_hot):
    expected = {False: 5000} | ({True: 2 * n_hot} if n_hot else {})
    df = spark.range(-5000, n_hot).union(spark.range(n_hot))
    result_df = skew.apply_with_skew_split(
        df, ["id"], lambda subset_df, hot: subset_df.withColumn("hot", F.lit(hot))
    )
    assert dict(result_df.groupBy("hot").count().collect()) == expected


def test_hot_group_row_numbering_is_distributed_across_tasks(spark, every_group_is_hot):
    numbered_df = skew.number_within(
        spark.range(40_000).withColumn("key", F.col("id") % 1), ["key"], ["id"], "place"
    )
    partition_counts = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("id") == F.col("place"))
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == 40_000 and max(sizes) < 20_000


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, plan_of):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, 0, id % 500) AS key", "md5(string(id)) AS x"
    )
    lookup_df = spark.range(1000).groupBy((F.col("id") % 500).alias("key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with setting(spark, skew_join_conf):
        joined_df = skew.join_lookup(skewed_df, lookup_df, ["key"])
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("n_stores", [1, 200])
def test_large_day_partition_is_written_by_multiple_tasks(spark, lake, n_stores):
    rows = make_observation_rows(
        *((number % n_stores, 1, str(number)) for number in range(400))
    )
    with setting(
        spark,
        {
            skew.HOT_GROUP_ROWS: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        compact(lake, frame(spark, "observations", rows))
    assert len(get_file_mtimes(lake.daily.path)) > 4
    assert lake.daily.read().count() == 400


def test_connected_components_size_estimate_stays_bounded_across_iterations(
    spark, capsys
):
    roots = connected_components(
        spark.range(12).selectExpr("id + 1 AS high", "id AS low")
    )
    roots.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", capsys.readouterr().out)
    assert values(roots) == [(node, 0) for node in range(1, 13)]
