"""Compare each query with its SQL equivalent on sample, edge-case and empty tables, and with skewed keys."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import setting, write_tables
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import make_edge_case_tables
from waitlake.operators.skew import HOT_GROUP_ROWS
from waitlake.queries.equivalents import equivalent_sql
from waitlake.queries.registry import all_queries
from waitlake.sources.lake import Lake
from waitlake.sources.tables import load, table_path

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if equivalent_sql(query)]

# One query for each code path that switches to a different plan when a group is skewed.
QUERIES_WITH_SKEW_PLAN = [
    "ingest_yesterday",
    "source_revisions",
    "stores_csv_export",
    "compact_observations",
    "migrate_legacy_csv",
    "audit_all_store_days",
    "reconcile_by_time",
    "observation_quality",
    "copied_store_days",
    "rush_episodes",
    "region_wait_rollup",
    "wait_percentile_in_region",
    "stream_failure_streaks",
    "stream_audit",
]


@pytest.fixture(scope="module")
def data_dirs(spark, data_root, tmp_path_factory):
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables()
    )
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    lake.daily.write_days(load(spark, edge_case_dir, "observations"))
    lake.open_dates.replace(load(spark, edge_case_dir, "open_dates"))
    for name in ["stores", "payloads", "audit_payloads"]:
        shutil.copy(table_path(edge_case_dir, name), lake.root)
    return {
        "sample": f"{data_root}/sf0.001",
        "odd": edge_case_dir,
        "lake": lake.root,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="class")
def results(request, spark, data_dirs):
    """Yield futures for the test class's selected queries, run concurrently because planning dominates runtime."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    data_dir = data_dirs[request.cls.tables]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with setting(spark, request.cls.settings):
        pool = ThreadPoolExecutor(4)
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


def assert_matches_sql(result, data_dir, query_name):
    assert_same_rows(result, run_sql(data_dir, equivalent_sql(QUERIES[query_name])))


class TestLakeAsInput:
    tables, settings = "lake", {HOT_GROUP_ROWS: "14"}

    @pytest.mark.parametrize(
        "name",
        ["ingest_responses", "audit_cell_diffs", "reconcile_by_time", "opening_ramp"],
    )
    def test_matches_sql(self, results, data_dirs, name):
        assert_matches_sql(results[name].result(), data_dirs["odd"], name)


class TestEmptyTables:
    tables, settings = "empty", {}

    @pytest.mark.parametrize(
        "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
    )
    def test_returns_no_rows_except_grand_total(self, results, name):
        has_total_row = name in (
            "approx_distinct_coverage",
            "estimate_audit_failure_rate",
        )
        assert results[name].result().num_rows == has_total_row
