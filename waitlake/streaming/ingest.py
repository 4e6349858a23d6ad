"""Streaming jobs that update the daily table and store opening dates as responses arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waitlake.operators.backfill import earliest_per_store, late_start_date
from waitlake.operators.catalog import store_ids
from waitlake.operators.responses import decode, with_day_boundaries
from waitlake.plans.backfill import update_open_dates
from waitlake.plans.ingest import ingest
from waitlake.schemas import OPEN_DATES_SCHEMA
from waitlake.session import materialize
from waitlake.sources.lake import Lake
from waitlake.sources.storage import Snapshot
from waitlake.streaming.batches import start


def follow_readings(
    lake: Lake, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest each micro-batch of responses into the daily table.

    The table is the only state. Each row records its arrival, so an older reading never overwrites a newer one,
    regardless of batch boundaries, batch order or replays.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingest(lake, batch_df)

    return start(lake, "readings", responses, process_batch, every)


def _get_opening_candidates_table(lake: Lake) -> Snapshot:
    """Return the table of each store's earliest candidate opening date seen by the stream, whether applied or not."""
    return Snapshot(lake.spark, lake.path("opening_candidates"), OPEN_DATES_SCHEMA)


def follow_open_dates(
    lake: Lake, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Move a listed store's opening date earlier, based on series that start after the first requested day."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        dated_df = with_day_boundaries(decode(batch_df)).withColumn(
            "candidate", late_start_date()
        )
        earliest_df = materialize(
            earliest_per_store(dated_df, "candidate").join(
                store_ids(lake.store_list()), "store_id"
            )
        )
        if not earliest_df.isEmpty():
            candidates_table = _get_opening_candidates_table(lake)
            candidates_table.replace(
                earliest_per_store(candidates_table.read().unionByName(earliest_df))
            )
            update_open_dates(lake, earliest_df)

    return start(lake, "open_dates", responses, process_batch, every)


def open_dates_with_candidates(lake: Lake) -> DataFrame:
    """Return the opening dates, each with the ``candidate_date`` found by the stream, if any."""
    candidates_df = (
        _get_opening_candidates_table(lake)
        .read()
        .withColumnRenamed("earliest_date", "candidate_date")
    )
    return lake.known_open_dates().join(candidates_df, "store_id", "left")
