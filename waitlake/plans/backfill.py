"""Date range ingestion: the daily run, backfills, and updates to store opening dates."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlake.operators.backfill import (
    DateRange,
    chunk_grid,
    chunks_to_request,
    earliest_per_store,
    upsert_earliest_open_dates,
    pending_chunks,
    filter_responses_to_range,
    saved_chunks,
    resolve_chunk_outcomes,
)
from waitlake.operators.catalog import join_known_stores
from waitlake.operators.responses import (
    decode,
    is_rejected,
    latest_answers,
    with_day_boundaries,
)
from waitlake.operators.skew import broadcast_if_small
from waitlake.plans.ingest import (
    MergeOptions,
    merge_responses,
    drop_non_rejected_bodies,
)
from waitlake.schemas import REQUEST_KEY
from waitlake.session import materialize
from waitlake.sources.lake import Lake


@dataclass(frozen=True)
class CollectionResult:
    """Result of a run: ``chunks`` holds the outcome per store and chunk, ``days`` the counts per written day."""

    chunks: DataFrame
    days: DataFrame


def _build_chunk_grid(
    lake: Lake, date_range: DateRange, require_all_days: bool
) -> DataFrame:
    days_to_check = (
        date_range.dates() if require_all_days else date_range.chunk_starts()
    )
    saved = saved_chunks(
        lake.daily.read(days_to_check, skip_unreadable=True),
        date_range,
        require_all_days,
    )
    return chunk_grid(lake.store_list(), lake.known_open_dates(), saved, date_range)


def plan_requests(
    lake: Lake,
    date_range: DateRange,
    mode: str = "full",
    require_all_days: bool = False,
) -> DataFrame:
    """Return the requests that a backfill with these settings may need responses for."""
    return chunks_to_request(
        _build_chunk_grid(lake, date_range, require_all_days), mode
    )


def collect_range(
    lake: Lake,
    responses: DataFrame,
    date_range: DateRange,
    mode: str = "full",
    options: MergeOptions = MergeOptions(),
    require_all_days: bool = False,
    failed_as_empty: bool = True,
) -> CollectionResult:
    """Scan each listed store's chunks, newest first, and ingest those that are not saved yet.

    A chunk counts as saved if the store has a row on its first day, or on every day if ``require_all_days`` is set.
    Unreadable days count as not saved. Responses are not decoded for saved chunks or for chunks that fastscan prunes
    as preceding the opening date. See ``resolve_chunk_outcomes`` for the outcomes and ``failed_as_empty``.
    """
    # Chunk outcomes depend on the stored data, so materialize the grid before writing anything.
    grid = materialize(_build_chunk_grid(lake, date_range, require_all_days))
    pending = broadcast_if_small(pending_chunks(grid, mode))
    decoded = drop_non_rejected_bodies(
        decode(
            filter_responses_to_range(date_range, responses).join(
                pending, REQUEST_KEY, "left_semi"
            )
        )
    )
    latest_responses = materialize(
        with_day_boundaries(latest_answers(decoded, REQUEST_KEY))
    )
    outcomes = materialize(
        resolve_chunk_outcomes(grid, latest_responses, mode, failed_as_empty)
    )

    selected_arrivals = outcomes.filter(
        F.col("outcome").isin("ingested", "rejected")
    ).select("arrival")
    selected_responses = materialize(
        join_known_stores(
            latest_responses.join(selected_arrivals, "arrival", "left_semi"),
            lake.store_list(),
        )
    )
    lake.rejected_responses.add(selected_responses.filter(is_rejected()))
    return CollectionResult(
        outcomes.drop("arrival"), merge_responses(lake, selected_responses, options)
    )


def collect_yesterday(
    lake: Lake, responses: DataFrame, run_at: datetime, replace_unreadable: bool = False
) -> CollectionResult:
    """Ingest the day before ``run_at`` for every listed store that has no rows for that day yet.

    New partitions are written as received, without deduplication, so that they pass an audit against the source.
    """
    options = MergeOptions(dedup_new_days=False, replace_unreadable=replace_unreadable)
    return collect_range(lake, responses, DateRange.yesterday(run_at), options=options)


def backfill(
    lake: Lake,
    responses: DataFrame,
    date_range: DateRange,
    mode: str = "full",
    **settings
) -> CollectionResult:
    """Run ``collect_range``, then update the opening dates with any new or earlier dates it found.

    The dates are written last, so that an interrupted run never causes fastscan to skip rows that were not stored.
    """
    collection = collect_range(lake, responses, date_range, mode, **settings)
    update_open_dates(lake, earliest_per_store(collection.chunks, "open_date"))
    return collection


def update_open_dates(lake: Lake, candidates: DataFrame) -> DataFrame:
    """Upsert ``candidates`` into the opening-date file and return each store's ``change``.

    The file is rewritten only if a store was added or an earlier date was found.
    """
    merged = materialize(
        upsert_earliest_open_dates(lake.known_open_dates(), candidates)
    )
    if not merged.filter(F.col("change") != "kept").isEmpty():
        lake.open_dates.replace(merged)
    else:
        lake.open_dates.finish_stopped_write()
    return merged
