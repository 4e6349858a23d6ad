"""Streams must end in the same state however their input is cut, stopped and replayed."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tests.builders import build_arrow_table, make_response, values, write_tables
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import make_edge_case_tables
from waitlake.queries import streams
from waitlake.queries.equivalents import equivalent_sql
from waitlake.queries.inputs import create_working_lake
from waitlake.sources.tables import read_table_stream, table_path
from waitlake.streaming import audit, ingest, monitoring

# For each query: the stream, how to read what it keeps, and the tables that the lake starts with.
STREAMS = {
    streams.stream_ingest: (ingest.follow_readings, lambda lake: lake.daily.read(), []),
    streams.stream_open_dates: (
        ingest.follow_open_dates,
        ingest.open_dates_with_candidates,
        ["open_dates"],
    ),
    streams.stream_crawl_health: (
        monitoring.follow_health,
        lambda lake: monitoring.hourly_health(lake).read(),
        [],
    ),
    streams.stream_latest_reading: (
        monitoring.follow_latest_readings,
        lambda lake: monitoring.latest_readings(lake).read(),
        [],
    ),
    streams.stream_audit: (
        audit.follow_audits,
        lambda lake: audit.get_verdict_log(lake).read(),
        ["observations"],
    ),
}


@pytest.fixture
def crash_after(monkeypatch):
    """A set of batch ids. A stream dies once after writing such a batch, before Spark records it as done."""
    doomed = set()
    original = DataStreamWriter.foreachBatch

    def for_each_batch(writer, handle):
        def handle_and_crash(batch, batch_id):
            handle(batch, batch_id)
            if batch_id in doomed:
                doomed.remove(batch_id)
                raise RuntimeError("simulated crash")

        return original(writer, handle_and_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", for_each_batch)
    return doomed


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_late_input_a_crash_and_a_replay_change_nothing(
    spark, tmp_path, crash_after, query
):
    follow, read, seeded = STREAMS[query]
    data_dir = write_tables(tmp_path, **make_edge_case_tables())
    name = "audit_payloads" if query is streams.stream_audit else "payloads"
    responses = pq.read_table(table_path(data_dir, name)).sort_by("arrival")
    lake = create_working_lake(spark, data_dir, *seeded)
    landing = tmp_path / "landing"
    landing.mkdir()

    def run():
        stream = follow(lake, read_table_stream(spark, str(landing), name))
        stream.awaitTermination()
        return sum(progress.numInputRows for progress in stream.recentProgress)

    pq.write_table(responses[len(responses) // 2 :], landing / "newer.parquet")
    crash_after.add(0)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run()
    pq.write_table(responses[: len(responses) // 2], landing / "older.parquet")
    assert run() > 0
    assert run() == 0

    expected = run_sql(data_dir, equivalent_sql(query))
    columns = [
        F.col(name).cast("int") if name == "pos" else name
        for name in expected.column_names
    ]
    assert_same_rows(read(lake).select(*columns).toArrow(), expected)


def test_streaks_continue_across_batches_and_restarts(
    spark, lake, tmp_path, crash_after, caplog
):
    landing = tmp_path / "landing"
    landing.mkdir()

    def land_and_run(first_arrival: int, outcomes: str):
        statuses = [None if outcome == "x" else 200 for outcome in outcomes]
        rows = [
            make_response(arrival, 1, 1, 1, "{}", status)
            for arrival, status in enumerate(statuses, first_arrival)
        ]
        pq.write_table(
            build_arrow_table("payloads", rows),
            Path(landing, f"{first_arrival}.parquet"),
        )
        monitoring.follow_failure_streaks(
            lake, read_table_stream(spark, str(landing), "payloads")
        ).awaitTermination()
        return values(monitoring.failure_streaks(lake))

    assert land_and_run(0, "xx.xx") == []
    crash_after.add(1)
    with pytest.raises(StreamingQueryException):
        land_and_run(5, "x")
    assert land_and_run(6, "x") == [(1, 3, 6, 4, None)]
    assert "in a row" in caplog.text
    assert land_and_run(7, ".xxx.") == [(1, 3, 6, 4, 7), (1, 8, 10, 3, 11)]
    assert "landed after" not in caplog.text
    land_and_run(-5, ".")
    assert "Response -5 landed after response 11" in caplog.text
