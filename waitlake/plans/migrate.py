"""Migrate data from legacy layouts into the lake. Source files are never modified."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlake.operators import legacy
from waitlake.operators.days import distinct_days, obs_date_in, parse_day
from waitlake.operators.merge import day_totals
from waitlake.operators.skew import join_lookup
from waitlake.plans.reports import log, report
from waitlake.schemas import STORE_DAY_KEY
from waitlake.session import materialize
from waitlake.sources.lake import Lake
from waitlake.sources.old_layouts import DAY_FILE_PREFIX, DayFiles, read_legacy_tree


@dataclass(frozen=True)
class ImportResult:
    """Result of an import: ``days`` holds the counts per imported day. Days in ``unreadable`` were skipped."""

    days: DataFrame
    unreadable: list[date]


def migrate_legacy_files(
    lake: Lake,
    files: DataFrame,
    already_converted: Iterable[date] = (),
    before: date | None = None,
) -> DataFrame:
    """Compact the small per-store CSV files into the daily table, one row per line, and quarantine invalid files.

    Days already in the table or in ``already_converted`` are skipped without parsing their files. A day counts as
    migrated only once it is fully written, so rerunning resumes an interrupted migration. ``before`` limits the run
    to earlier days. Returns ``n_files`` and ``n_rows`` per converted day.
    """
    should_convert = ~obs_date_in({*_finished_days(lake), *already_converted})
    if before:
        should_convert &= F.col("obs_date") < before
    return _migrate_parsed_files(
        lake,
        _parse_and_materialize(
            legacy.with_path_identity(files).filter(
                F.col("obs_date").isNull() | should_convert
            )
        ),
    )


def migrate_tree(
    lake: Lake,
    root: str,
    already_converted: Iterable[date] = (),
    before: date | None = None,
) -> DataFrame:
    """Migrate the folders in ``root`` that start with ``202``, as in ``migrate_legacy_files``.

    Folders of skipped days are not read. Returns the ``legacy.reconcile_files`` result for every file in the remaining
    folders, regardless of its name or size.
    """
    skipped_days = {*_finished_days(lake), *already_converted}

    def should_migrate(folder: str) -> bool:
        day = parse_day(folder)
        return (
            _is_legacy_folder(folder)
            and day not in skipped_days
            and not (day and before and day >= before)
        )

    parsed = _parse_and_materialize(
        legacy.with_path_identity(read_legacy_tree(lake.spark, root, should_migrate))
    )
    written = lake.daily.read(distinct_days(_migrate_parsed_files(lake, parsed)))
    reconciliation = materialize(legacy.reconcile_files(parsed, written))
    if not reconciliation.filter("n_lost > 0").isEmpty():
        raise OSError(
            f"The daily table lacks lines that were just written from {root}. Keep the old files."
        )
    return reconciliation


def _is_legacy_folder(name: str) -> bool:
    return name.startswith("202")


def _finished_days(lake: Lake) -> set[date]:
    """Return the days that legacy data must not overwrite: those fully written or containing rows from a response."""
    lake.daily.finish_stopped_write()
    finished = set(lake.daily.finished_days())
    if incomplete_days := set(lake.daily.days()) - finished:
        finished |= distinct_days(
            lake.daily.read(incomplete_days, skip_unreadable=True).filter(
                "arrival IS NOT NULL"
            )
        )
    return finished


def _write_days(lake: Lake, rows: DataFrame, row_counts: dict[date, int]) -> None:
    """Write the days in ``row_counts``, first backing up the readable rows of incomplete partitions they overwrite."""
    if incomplete_days := lake.daily.days(row_counts):
        backup_rows = lake.daily.read(incomplete_days, skip_unreadable=True).drop(
            "row_no"
        )
        backup_rows.write.mode("append").partitionBy("obs_date").parquet(
            lake.path("displaced_rows")
        )
        log.warning(
            "Unfinished days are written again. Their rows so far are in %s",
            lake.path("displaced_rows"),
        )
    lake.daily.write_days(
        rows, emptied=[day for day, count in row_counts.items() if not count]
    )


def _parse_and_materialize(identified_files: DataFrame) -> DataFrame:
    """Parse the files once for all downstream steps. Only rejected files keep their content, for the quarantine."""
    return materialize(
        legacy.parse_files(identified_files).withColumn(
            "content", F.when(legacy.is_rejected(), F.col("content"))
        )
    )


def _migrate_parsed_files(lake: Lake, parsed: DataFrame) -> DataFrame:
    lake.rejected_files.add(parsed.filter(legacy.is_rejected()))
    valid_files = parsed.filter(legacy.is_ok())
    counts = valid_files.groupBy("obs_date").agg(
        F.count("*").alias("n_files"), F.sum(F.size("records")).alias("n_rows")
    )
    counts, count_rows = report("Converting day", counts)
    if count_rows:
        _write_days(
            lake,
            legacy.to_daily_rows(valid_files),
            {row["obs_date"]: row["n_rows"] for row in count_rows},
        )
    return counts


def verify_migration(
    files: DataFrame,
    converted_days: Iterable[date],
    read_days: Callable[[set[date]], DataFrame],
) -> DataFrame:
    """Compare the files for ``converted_days`` with the stored rows, per store-day. Nothing is deleted."""
    identified_files = legacy.with_path_identity(files).filter(
        obs_date_in(converted_days)
    )
    valid_files = materialize(
        legacy.parse_files(identified_files).filter(legacy.is_ok()).drop("content")
    )
    return legacy.compare_with_stored(
        valid_files, read_days(distinct_days(valid_files))
    )


def find_files_unsafe_to_delete(lake: Lake, root: str) -> DataFrame:
    """Return ``file_path``, ``risk`` and ``missing_rows`` for the files under ``root`` that must not be deleted yet.

    ``not_converted``    the file's day is not in the daily table
    ``lines_missing``    ``missing_rows`` lines from the store-day's files are absent from its readable stored rows
    ``not_quarantined``  the file is rejected, and its current content is not in the quarantine

    Ignored files are never migrated. Only their count is logged.
    """
    parsed = _parse_and_materialize(
        legacy.with_path_identity(read_legacy_tree(lake.spark, root, _is_legacy_folder))
    )
    if n_ignored := parsed.filter(F.col("state") == "ignored").count():
        log.warning(
            "%d files below %s are not named like a store's file, and are not checked",
            n_ignored,
            root,
        )

    valid_files = parsed.filter(legacy.is_ok())
    converted_days = lake.daily.days(distinct_days(valid_files))
    comparison = legacy.compare_with_stored(
        valid_files, lake.daily.read(converted_days, skip_unreadable=True)
    )
    unmigrated_files = join_lookup(
        valid_files.select("file_path", *STORE_DAY_KEY),
        comparison.filter(~F.col("safe_to_delete")),
        STORE_DAY_KEY,
    )
    risk = F.when(obs_date_in(converted_days), "lines_missing").otherwise(
        "not_converted"
    )
    unquarantined_files = parsed.filter(legacy.is_rejected()).join(
        lake.rejected_files.read(), ["file_path", "content"], "left_anti"
    )
    return unmigrated_files.select(
        "file_path", risk.alias("risk"), "missing_rows"
    ).unionByName(
        unquarantined_files.select("file_path", F.lit("not_quarantined").alias("risk")),
        allowMissingColumns=True,
    )


def import_day_files(
    lake: Lake, folder: str, prefix: str = DAY_FILE_PREFIX
) -> ImportResult:
    """Import a flat folder of day files into the daily table unchanged, skipping days that are already present.

    A file that cannot be read in full contributes no rows. It is reported, and the next import retries it.
    """
    source = DayFiles(lake.spark, folder, prefix)
    pending_days = set(source.days()) - _finished_days(lake)
    rows, row_counts = source.read_whole(pending_days)
    if row_counts:
        _write_days(lake, rows, row_counts)
    unreadable_days = sorted(pending_days - row_counts.keys())
    for day in unreadable_days:
        log.warning("The file of %s cannot be read whole and is left out", day)
    return ImportResult(
        report("Day imported", day_totals(lake.daily.read(row_counts))).frame,
        unreadable_days,
    )
