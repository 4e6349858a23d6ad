"""Determine which date ranges to ingest for each store, and where each store's history begins.

A run splits its range into chunks and scans them per store from newest to oldest, until it reaches one that predates
the store's history. No loop is needed, because each decision depends only on running minima over the newer chunks.
The scan therefore uses one window partition per store, with one row per chunk.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlake.functions.dates import (
    UTC_OFFSET_HOURS,
    split_date_range,
    date_sequence,
    parse_iso_date,
    previous_local_day,
)
from waitlake.operators.catalog import store_ids
from waitlake.operators.days import obs_date_in
from waitlake.schemas import REQUEST_KEY, STORE_DAY_KEY

MODES = ("full", "fastscan")


@dataclass(frozen=True)
class DateRange:
    """The days from ``first`` to ``last`` inclusive, requested ``chunk_days`` at a time."""

    first: date
    last: date
    chunk_days: int = 1

    def __post_init__(self):
        if self.first > self.last:
            raise ValueError(
                f"The range starts on {self.first}, after its end on {self.last}."
            )
        if self.chunk_days < 1:
            raise ValueError(f"A chunk needs at least one day, not {self.chunk_days}.")

    @classmethod
    def yesterday(cls, instant: datetime) -> "DateRange":
        """Return the day before ``instant`` in the stores' time zone. Naive datetimes are treated as UTC."""
        instant = instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)
        day = instant.astimezone(
            timezone(timedelta(hours=UTC_OFFSET_HOURS))
        ).date() - timedelta(days=1)
        return cls(day, day)

    def dates(self) -> list[date]:
        return [
            self.first + timedelta(days=offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def chunk_starts(self) -> list[date]:
        return self.dates()[:: self.chunk_days]

    def days(self) -> Column:
        return date_sequence(F.lit(self.first), F.lit(self.last))

    def chunks(self) -> Column:
        return split_date_range(
            F.lit(self.first), F.lit(self.last), F.lit(self.chunk_days)
        )

    def contains(self, day: Column) -> Column:
        return day.between(self.first, self.last)

    def chunk_start_of(self, day: Column) -> Column:
        return F.date_sub(day, F.datediff(day, F.lit(self.first)) % self.chunk_days)

    def chunk_end_of(self, chunk_start: Column) -> Column:
        return F.date_add(
            chunk_start,
            F.least(
                F.lit(self.chunk_days - 1), F.datediff(F.lit(self.last), chunk_start)
            ),
        )


def filter_responses_to_range(date_range: DateRange, responses: DataFrame) -> DataFrame:
    """Keep responses that exactly match a chunk of the range. The filter is pushed down to the scan, before decoding."""
    start = F.col("chunk_start")
    return responses.filter(
        date_range.contains(start)
        & (start == date_range.chunk_start_of(start))
        & (F.col("chunk_end") == date_range.chunk_end_of(start))
    )


def stored_days_per_chunk(stored: DataFrame, date_range: DateRange) -> DataFrame:
    """Return ``has_start`` and the ``missing`` days for each store and chunk with at least one stored row."""
    store_days = (
        stored.filter(date_range.contains(F.col("obs_date")))
        .select(*STORE_DAY_KEY)
        .distinct()
    )
    chunks = (
        store_days.groupBy(
            "store_id",
            date_range.chunk_start_of(F.col("obs_date")).alias("chunk_start"),
        )
        .agg(F.collect_list("obs_date").alias("days"))
        .withColumn("chunk_end", date_range.chunk_end_of(F.col("chunk_start")))
    )
    return chunks.select(
        "store_id",
        "chunk_start",
        "chunk_end",
        F.array_contains("days", F.col("chunk_start")).alias("has_start"),
        F.array_except(F.sequence("chunk_start", "chunk_end"), "days").alias("missing"),
    )


def saved_chunks(
    stored: DataFrame, date_range: DateRange, require_all_days: bool = False
) -> DataFrame:
    """Return the chunks to skip per store: those whose first day is stored, or every day if ``require_all_days``."""
    if require_all_days:
        return (
            stored_days_per_chunk(stored, date_range)
            .filter(F.size("missing") == 0)
            .select("store_id", "chunk_start")
        )
    first_days = stored.filter(obs_date_in(date_range.chunk_starts()))
    return first_days.select(
        "store_id", F.col("obs_date").alias("chunk_start")
    ).distinct()


def partially_saved_chunks(
    stored: DataFrame, stores: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return the chunks of listed stores that count as saved because their first day is stored, but have gaps."""
    chunks = stored_days_per_chunk(stored, date_range).filter(
        F.col("has_start") & (F.size("missing") > 0)
    )
    return chunks.join(store_ids(stores), "store_id").select(
        "store_id",
        "chunk_start",
        "chunk_end",
        F.size("missing").alias("n_missing"),
        F.array_min("missing").alias("first_missing"),
        F.array_max("missing").alias("last_missing"),
    )


def chunk_grid(
    stores: DataFrame, open_dates: DataFrame, saved: DataFrame, date_range: DateRange
) -> DataFrame:
    """Build one row per listed store and chunk, with the store's ``earliest_date`` and an ``is_saved`` flag."""
    grid = store_ids(stores).join(earliest_per_store(open_dates), "store_id", "left")
    grid = grid.select("*", F.inline(date_range.chunks()))
    flagged = grid.join(
        saved.withColumn("is_saved", F.lit(True)), ["store_id", "chunk_start"], "left"
    )
    return flagged.fillna({"is_saved": False})


def pending_chunks(grid: DataFrame, mode: str) -> DataFrame:
    """Return the unsaved chunks of ``chunk_grid``. Fastscan mode also prunes those that end before the store opened."""
    pruned = F.lit(_is_fastscan(mode)) & (F.col("chunk_end") < F.col("earliest_date"))
    return grid.filter(~F.col("is_saved") & ~pruned.eqNullSafe(True)).select(
        *REQUEST_KEY
    )


def chunks_to_request(grid: DataFrame, mode: str) -> DataFrame:
    """Return ``pending_chunks`` with a ``request_rank``, starting at 1 for each store's newest chunk.

    A fetcher may stop at the first empty response.
    """
    rank = F.row_number().over(
        Window.partitionBy("store_id").orderBy(F.desc("chunk_start"))
    )
    return pending_chunks(grid, mode).withColumn("request_rank", rank)


def _is_fastscan(mode: str) -> bool:
    if mode not in MODES:
        raise ValueError(f"The mode must be one of {MODES}, not {mode!r}.")
    return mode == "fastscan"


def resolve_chunk_outcomes(
    grid: DataFrame, answers: DataFrame, mode: str, failed_as_empty: bool = True
) -> DataFrame:
    """Determine the ``outcome`` of each chunk of ``chunk_grid`` from the dated answers to its requests.

    ``unvisited``   a newer chunk stopped the scan
    ``saved``       already stored; nothing to do
    ``pruned``      in fastscan mode, it ends before the opening date known so far; stops the scan
    ``empty``       the source has no data; stops the scan
    ``unanswered``  no usable response has landed (reported as ``empty`` if ``failed_as_empty``); stops the scan
    ``rejected``    the answer is ragged or has a bad value; stops the scan
    ``ingested``    its readings are to be stored

    Two cases can move ``open_date`` earlier: an ingested chunk whose readings begin after its first day, and an empty
    chunk, which implies that the store opened on the oldest day of the previously scanned (newer) chunk.
    """
    newest_first = Window.partitionBy("store_id").orderBy(F.desc("chunk_start"))
    preceding_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    running_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_saved = F.col("is_saved")
    state = F.col("state")
    outcome = F.col("outcome")

    late_start = F.when(~is_saved, late_start_date())
    known_open_date = F.least("earliest_date", F.min(late_start).over(preceding_window))
    outcome_if_visited = (
        F.when(is_saved, "saved")
        .when(
            F.lit(_is_fastscan(mode)) & (F.col("chunk_end") < known_open_date), "pruned"
        )
        .when(state.isNull(), "empty" if failed_as_empty else "unanswered")
        .when(state == "empty", "empty")
        .when(state != "ok", "rejected")
        .otherwise("ingested")
    )
    scan_stopped = F.bool_or(~outcome.isin("saved", "ingested")).over(preceding_window)
    oldest_date = F.when(outcome == "saved", F.col("chunk_start")).when(
        outcome == "ingested", F.col("oldest_date")
    )
    candidate = F.when(
        outcome == "empty", F.lag("oldest_date").over(newest_first)
    ).otherwise(late_start)

    answer_metadata = answers.select(
        "store_id", "chunk_start", "arrival", "state", "n_times", "oldest_date"
    )
    return (
        grid.join(answer_metadata, ["store_id", "chunk_start"], "left")
        .withColumn("outcome", outcome_if_visited)
        .withColumn("outcome", F.when(scan_stopped, "unvisited").otherwise(outcome))
        .withColumn("oldest_date", oldest_date)
        .withColumn("candidate", candidate)
        .select(
            "store_id",
            "chunk_start",
            "chunk_end",
            "outcome",
            "oldest_date",
            F.when(outcome == "ingested", F.col("n_times"))
            .otherwise(0)
            .cast("bigint")
            .alias("n_readings"),
            F.least("earliest_date", F.min("candidate").over(running_window)).alias(
                "open_date"
            ),
            "arrival",
        )
    )


def late_start_date() -> Column:
    """Return a dated response's oldest day if it is after the requested start, which suggests the store opened then."""
    return F.when(F.col("oldest_date") > F.col("chunk_start"), F.col("oldest_date"))


def earliest_per_store(dates: DataFrame, column: str = "earliest_date") -> DataFrame:
    """Return the minimum date in ``column`` as ``earliest_date``, for each store that has one."""
    return (
        dates.dropna(subset=["store_id", column])
        .groupBy("store_id")
        .agg(F.min(column).alias("earliest_date"))
    )


def upsert_earliest_open_dates(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Upsert ``candidates`` into the ``existing`` opening dates. Dates only move earlier and are never deleted."""
    old = earliest_per_store(existing).withColumnRenamed("earliest_date", "old")
    new = earliest_per_store(candidates).withColumnRenamed("earliest_date", "new")
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new") < F.col("old"), "lowered")
        .otherwise("kept")
    )
    return old.join(new, "store_id", "full").select(
        "store_id", F.least("old", "new").alias("earliest_date"), change.alias("change")
    )


def resolve_runs(crawl_runs: DataFrame) -> DataFrame:
    """Apply each run's defaults (yesterday, one-day chunks) and report any validation error in ``problem``."""

    def resolve_date(column: str) -> Column:
        default = previous_local_day(F.col("started_at"))
        return F.when(F.col(column).isNull(), default).otherwise(
            parse_iso_date(F.col(column))
        )

    validation_error = (
        F.when(F.col("first").isNull() | F.col("last").isNull(), "invalid_date")
        .when(F.col("first") > F.col("last"), "reversed_range")
        .when(F.col("chunk_days") < 1, "invalid_chunk_size")
    )
    return crawl_runs.select(
        "run_id",
        resolve_date("start_date").alias("first"),
        resolve_date("end_date").alias("last"),
        F.coalesce("chunk_days", F.lit(1)).alias("chunk_days"),
        F.col("scan_mode").eqNullSafe("fastscan").alias("fastscan"),
    ).withColumn("problem", validation_error)


def split_runs_into_chunks(resolved_runs: DataFrame) -> DataFrame:
    """Explode each valid run into its chunks, ranked from 1 for the newest."""
    chunks = split_date_range(F.col("first"), F.col("last"), F.col("chunk_days"))
    return resolved_runs.select(
        "run_id", "fastscan", F.posexplode(chunks).alias("place", "chunk")
    ).select(
        "run_id",
        (F.col("place") + 1).alias("chunk_rank"),
        "chunk.chunk_start",
        "chunk.chunk_end",
        "fastscan",
    )
