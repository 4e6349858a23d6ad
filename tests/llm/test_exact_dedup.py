import hashlib
from collections import defaultdict

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import setting, values
from tests.comparison import assert_same_rows
from tests.llm.corpora import create_documents_df, make_edge_case_rows, sort_rows
from waitlake.llm.exact_dedup import (
    drop_exact_duplicates,
    flag_exact_duplicates,
    find_frequent_digests,
)
from waitlake.llm.queries import exact_duplicate_groups
from waitlake.queries.equivalents import equivalent_sql

ROWS = [
    *make_edge_case_rows(),
    *((doc_id, "hot text" + " " * (doc_id % 3)) for doc_id in range(100, 160)),
    (101, "hot text  "),
    (None, "hot  text "),
    (1, "éé a"),
    (2, "é é\na"),
    (3, "Éé a"),
    (4, "éé a"),
]


def brute_force_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        digest = hashlib.sha256(b"".join((text or "").encode().split())).hexdigest()
        groups[digest].append((-len(text or ""), doc_id is None, doc_id))
    return [
        (doc_id, min(sort_keys)[2], len(sort_keys), rank == 0, digest)
        for digest, sort_keys in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(sort_keys))
    ]


@pytest.mark.parametrize(("counters", "min_copies"), [(1000, 1), (8, 16), (1000, 1000)])
def test_result_is_independent_of_heavy_hitter_settings(spark, counters, min_copies):
    docs = create_documents_df(spark, ROWS)
    expected = brute_force_exact_dedup(ROWS)
    assert values(flag_exact_duplicates(docs, counters, min_copies)) == sort_rows(
        expected
    )
    deduped_df = drop_exact_duplicates(docs, counters, min_copies)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id") == sort_rows(
        row[:1] for row in expected if row[3]
    )


def test_finds_all_frequent_digests_with_few_counters_and_empty_partitions(spark):
    digest = (
        F.when(F.col("id") % 3 == 0, "third")
        .when(F.col("id") % 7 == 0, "tenth")
        .otherwise(F.hex("id"))
    )
    digests = spark.range(0, 30_000, numPartitions=3).select(digest.alias("digest"))
    with setting(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        frequent_digests = {
            row.digest for row in find_frequent_digests(digests, 100).collect()
        }
    assert {"third", "tenth"} <= frequent_digests and len(frequent_digests) <= 100


def test_plan_uses_broadcast_join_and_no_python_udfs(spark, capsys):
    drop_exact_duplicates(create_documents_df(spark, ROWS)).explain()
    plan = capsys.readouterr().out
    assert (
        "BroadcastHashJoin" in plan and "EvalPython" not in plan and "MapIn" not in plan
    )


def test_empty_input_has_no_duplicates(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        flag_exact_duplicates(empty_df).collect()
        == drop_exact_duplicates(empty_df).collect()
        == []
    )


def test_sample_duplicate_groups_match_equivalent_sql(spark, data_root):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_root}/sf0.01/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(equivalent_sql(exact_duplicate_groups)))
    assert_same_rows(
        exact_duplicate_groups(spark, f"{data_root}/sf0.01").toArrow(), expected
    )
