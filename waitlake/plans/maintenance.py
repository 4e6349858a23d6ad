"""Lake maintenance: deduplication, rebuilding corrupt partitions, daily summaries and response archiving."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlake.analytics.sketches import summarize_days
from waitlake.operators import legacy
from waitlake.operators.catalog import join_known_stores
from waitlake.operators.days import distinct_days, obs_date_in, parse_day
from waitlake.operators.merge import (
    deduplicate_readings,
    drop_superseded,
    classify_response_retention,
)
from waitlake.operators.responses import (
    decode,
    explode_response_days,
    unpack_readings,
    with_day_boundaries,
)
from waitlake.operators.skew import broadcast_if_small, join_lookup
from waitlake.plans.reports import log
from waitlake.schemas import STORE_DAY_KEY
from waitlake.session import materialize
from waitlake.sources.daily_table import to_table_schema
from waitlake.sources.lake import Lake
from waitlake.sources.old_layouts import read_legacy_tree


@dataclass(frozen=True)
class RebuildResult:
    rebuilt: list[date]
    lost: list[date]


def compact(lake: Lake, history: DataFrame | None = None) -> None:
    """Deduplicate ``history`` (default: the daily table) to the last row per key and write it to the daily table."""
    rows = lake.daily.read() if history is None else history
    lake.daily.write_arranged(deduplicate_readings(to_table_schema(rows)))


def archive_superseded(lake: Lake, landed_responses: DataFrame) -> DataFrame:
    """Split landed and previously retained responses between ``kept_responses`` and ``archived_responses``.

    Ingesting only the retained responses stores the same data as ingesting all of them. The archive is written first,
    so a failure between the two writes leaves some responses in both tables until the next run, but loses none.
    Returns the ``classify_response_retention`` result for all responses except those that were only in the archive.
    """
    retained_table = lake.kept_responses
    archive_table = lake.archived_responses
    retained_table.finish_stopped_write()
    known_arrivals = (
        retained_table.read()
        .select("arrival")
        .union(archive_table.read().select("arrival"))
    )
    new_responses = (
        landed_responses.select(*retained_table.columns)
        .join(known_arrivals, "arrival", "left_anti")
        .withColumn("is_new", F.lit(True))
    )
    responses = new_responses.unionByName(
        retained_table.read().withColumn("is_new", F.lit(False))
    )
    dated_responses = materialize(
        with_day_boundaries(decode(responses)).drop("body", "numbers")
    )
    retention = materialize(classify_response_retention(dated_responses))

    is_superseded = F.col("standing") == "archived"
    changed = dated_responses.join(retention, "arrival").filter(
        F.col("is_new") != is_superseded
    )
    changed_days = distinct_days(changed.select(F.col("chunk_end").alias("obs_date")))
    to_archive = broadcast_if_small(retention.filter(is_superseded).select("arrival"))
    archive_table.add(responses.join(to_archive, "arrival", "left_semi"))
    if changed_days:
        to_retain = responses.filter(F.col("chunk_end").isin(changed_days)).join(
            to_archive, "arrival", "left_anti"
        )
        retained_table.write(to_retain.hint("rebalance", "chunk_end"))
    return retention


def write_day_sketches(lake: Lake, history: DataFrame | None = None) -> None:
    """Upsert the summaries for the days in ``history`` (default: the daily table), leaving other days unchanged."""
    new_sketches = materialize(
        summarize_days(lake.daily.read() if history is None else history)
    )
    lake.day_sketches.replace(
        lake.day_sketches.read()
        .join(new_sketches, "obs_date", "left_anti")
        .unionByName(new_sketches)
    )


def rebuild_unreadable_days(
    lake: Lake, responses: DataFrame, legacy_files: DataFrame | str
) -> RebuildResult:
    """Overwrite each unreadable partition with recoverable data, and report the days that cannot be recovered.

    A store's rows are recovered from the partition's readable files and from landed responses. Legacy CSV files are a
    fallback only for stores that have neither. The last row per key is kept. ``legacy_files`` is either a DataFrame of
    those files or their root directory, in which case only the folders of unreadable days are read.
    """
    corrupt_days = distinct_days(lake.daily.health().filter(~F.col("readable")))
    if not corrupt_days:
        return RebuildResult([], [])

    dated_responses = with_day_boundaries(
        decode(responses.filter(F.col("chunk_end") >= min(corrupt_days)))
    )
    response_days = drop_superseded(
        explode_response_days(dated_responses).filter(obs_date_in(corrupt_days)),
        lake.repairs.read(),
    )
    response_days = join_known_stores(response_days, lake.store_list())
    response_rows = to_table_schema(
        unpack_readings(
            response_days, ["arrival", *STORE_DAY_KEY, "store_name", "region"]
        )
    )
    recovered = materialize(
        response_rows.unionByName(
            to_table_schema(lake.daily.read(corrupt_days, skip_unreadable=True))
        )
    )

    if isinstance(legacy_files, str):
        legacy_files = read_legacy_tree(
            lake.spark, legacy_files, lambda folder: parse_day(folder) in corrupt_days
        )
    files = legacy.with_path_identity(legacy_files).filter(obs_date_in(corrupt_days))
    files = join_lookup(
        files, recovered.select(*STORE_DAY_KEY).distinct(), STORE_DAY_KEY, "left_anti"
    )
    files = materialize(
        legacy.parse_files(files).filter(legacy.is_ok()).drop("content")
    ).filter(F.size("records") > 0)

    rebuilt_days = distinct_days(
        recovered.select("obs_date").union(files.select("obs_date"))
    )
    if rebuilt_days:
        rows = recovered.unionByName(to_table_schema(legacy.to_daily_rows(files)))
        lake.daily.write_arranged(deduplicate_readings(rows))
    for day in sorted(corrupt_days):
        if day in rebuilt_days:
            log.info("Day rebuilt: %s", day)
        else:
            log.warning("Nothing is left to rebuild %s from", day)
    return RebuildResult(sorted(rebuilt_days), sorted(corrupt_days - rebuilt_days))
