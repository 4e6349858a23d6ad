"""Command-line interface: ``python -m waitlake COMMAND ...``. Exits with status 1 if a job detects a problem."""

import argparse
import logging
import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlake import schemas
from waitlake.analytics.sketches import roll_up_summaries
from waitlake.operators import legacy
from waitlake.operators.backfill import MODES, DateRange
from waitlake.operators.merge import in_stored_order
from waitlake.plans import audit, backfill, maintenance, migrate
from waitlake.plans.ingest import MergeOptions, ingest
from waitlake.plans.nightly import run_nightly
from waitlake.plans.refresh import rebuild_store_history, refresh_store_list
from waitlake.plans.reports import log
from waitlake.queries.registry import all_queries
from waitlake.session import build_session, materialize
from waitlake.sources.lake import Lake
from waitlake.sources.old_layouts import DAY_FILE_PREFIX
from waitlake.sources.storage import read_csv
from waitlake.sources.tables import load, no_rows, read_table, read_table_stream
from waitlake.streaming import monitoring
from waitlake.streaming.audit import follow_audits
from waitlake.streaming.ingest import follow_open_dates, follow_readings

Arguments = argparse.Namespace

_STREAMS = {
    "readings": follow_readings,
    "open-dates": follow_open_dates,
    "health": monitoring.follow_health,
    "latest": monitoring.follow_latest_readings,
    "streaks": monitoring.follow_failure_streaks,
    "audit": follow_audits,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        found_problem = args.run(
            Lake(spark, args.lake) if "lake" in args else spark, args
        )
    except (FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 1 if found_problem else 0


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _read_responses(lake: Lake, args: Arguments, table: str = "payloads") -> DataFrame:
    return read_table(lake.spark, args.responses, table)


def _read_refresh_payloads(lake: Lake, args: Arguments) -> tuple[DataFrame, DataFrame]:
    regions = read_table(lake.spark, args.region_responses, "region_payloads")
    return regions, read_table(lake.spark, args.store_responses, "store_payloads")


def _import(lake: Lake, args: Arguments) -> bool:
    """Import an existing store list, opening dates or flat directory of daily files into the lake."""
    if args.stores:
        lake.stores.replace(read_csv(lake.spark, args.stores, schemas.STORES_SCHEMA))
    if args.open_dates:
        backfill.update_open_dates(
            lake, read_csv(lake.spark, args.open_dates, schemas.OPEN_DATES_SCHEMA)
        )
    return bool(
        args.day_files
        and migrate.import_day_files(lake, args.day_files, args.prefix).unreadable
    )


def _migrate(lake: Lake, args: Arguments) -> bool:
    """Compact a directory tree of per-store CSV files into the daily table and list files that contributed no rows."""
    skipped_files = migrate.migrate_tree(lake, args.tree, before=args.before).filter(
        ~legacy.is_ok()
    )
    _write_or_show(skipped_files.select("file_path", "state"), args)
    return not skipped_files.filter(legacy.is_rejected()).isEmpty()


def _verify_migration(lake: Lake, args: Arguments) -> bool:
    """List CSV files that are unsafe to delete because some of their data is missing from the lake."""
    unsafe_files = materialize(migrate.find_files_unsafe_to_delete(lake, args.tree))
    _write_or_show(unsafe_files, args)
    return not unsafe_files.isEmpty()


def _refresh(lake: Lake, args: Arguments) -> bool:
    """Replace the store list with the latest snapshot if it is non-empty and has changed."""
    result = refresh_store_list(
        lake,
        *_read_refresh_payloads(lake, args),
        allow_partial=not args.require_all_regions
    )
    return not result.succeeded


def _store_history(lake: Lake, args: Arguments) -> None:
    """Rebuild each store's name and address history, with validity periods, from all refreshes."""
    rebuild_store_history(lake, *_read_refresh_payloads(lake, args))


def _daily(lake: Lake, args: Arguments) -> None:
    """Ingest yesterday's readings for stores that have no rows for that date yet."""
    backfill.collect_yesterday(
        lake, _read_responses(lake, args), args.at, args.replace_unreadable
    )


def _ingest(lake: Lake, args: Arguments) -> None:
    """Upsert all landed responses, including late-arriving corrections."""
    options = MergeOptions(
        before=args.before,
        resume=args.resume,
        replace_unreadable=args.replace_unreadable,
    )
    ingest(lake, _read_responses(lake, args), options)


def _requests(lake: Lake, args: Arguments) -> None:
    """List the stores and date ranges to fetch for a backfill."""
    date_range = DateRange(args.first, args.last, args.chunk_days)
    _write_or_show(
        backfill.plan_requests(lake, date_range, args.mode, args.require_all_days), args
    )


def _backfill(lake: Lake, args: Arguments) -> None:
    """Backfill a date range as far back as each store's history goes, moving opening dates earlier as needed."""
    result = backfill.backfill(
        lake,
        _read_responses(lake, args),
        DateRange(args.first, args.last, args.chunk_days),
        args.mode,
        options=MergeOptions(replace_unreadable=args.replace_unreadable),
        require_all_days=args.require_all_days,
        failed_as_empty=not args.doubt_failures,
    )
    _write_or_show(result.chunks, args)


def _nightly(lake: Lake, args: Arguments) -> bool:
    """Refresh the store list, ingest yesterday's readings and reconcile row counts with the source."""
    tables = ["region_payloads", "store_payloads", "payloads", "audit_payloads"]
    result = run_nightly(
        lake, *(load(lake.spark, args.data_dir, table) for table in tables), args.at
    )
    _write_or_show(result.stores, args)
    return not (
        result.refresh.succeeded and result.stores.filter(~F.col("complete")).isEmpty()
    )


def _audit(lake: Lake, args: Arguments) -> bool:
    """Audit all store-days, or a random sample, against refetched responses."""
    responses = _read_responses(lake, args, "audit_payloads")
    if args.all:
        result = audit.audit_everything(lake.daily.read(), responses)
    else:
        log.info("Drawing the sample with --seed %d", args.seed)
        result = audit.audit_lake_sample(
            lake, responses, n_days=args.days, n_stores=args.stores, seed=args.seed
        )
    _write_or_show(result.verdicts, args)
    return not result.all_clear


def _repair(lake: Lake, args: Arguments) -> None:
    """Delete store-days absent from the source and overwrite mismatched ones with the source rows."""
    _write_or_show(
        audit.repair_store_days(
            lake, _read_responses(lake, args, "audit_payloads"), args.superseded_arrival
        ),
        args,
    )


def _archive(lake: Lake, args: Arguments) -> None:
    """Archive superseded responses, retaining those still needed for ingestion."""
    _write_or_show(
        maintenance.archive_superseded(lake, _read_responses(lake, args))
        .groupBy("standing")
        .count(),
        args,
    )


def _compact(lake: Lake, _: Arguments) -> None:
    """Deduplicate the daily table, keeping the last row per key."""
    maintenance.compact(lake)


def _rebuild(lake: Lake, args: Arguments) -> bool:
    """Overwrite unreadable daily partitions with data recovered from landed responses and legacy CSV files."""
    legacy_files = args.tree or no_rows(lake.spark, schemas.LEGACY_FILES_SCHEMA)
    return bool(
        maintenance.rebuild_unreadable_days(
            lake, _read_responses(lake, args), legacy_files
        ).lost
    )


def _summarize(lake: Lake, args: Arguments) -> None:
    """Update the daily sketches and estimate distinct stores and keys per day, per week and overall."""
    maintenance.write_day_sketches(
        lake, lake.daily.read(day for day in lake.daily.days() if day >= args.since)
    )
    _write_or_show(
        roll_up_summaries(lake.day_sketches.read()).orderBy("grain", "period_start"),
        args,
    )


def _days(lake: Lake, args: Arguments) -> None:
    """List daily partitions with their row and store counts and whether they are readable."""
    _write_or_show(lake.daily.health().orderBy("obs_date"), args)


def _show(lake: Lake, args: Arguments) -> None:
    """Show one day's readings, with each store's rows in stored order."""
    _write_or_show(
        in_stored_order(lake.daily.read([args.day])).orderBy("store_id", "seq"), args
    )


def _follow(lake: Lake, args: Arguments) -> None:
    """Run a streaming query over the responses that have landed since its last run."""
    table = "audit_payloads" if args.stream == "audit" else "payloads"
    responses = read_table_stream(
        lake.spark, args.responses, table, args.files_per_batch
    )
    _STREAMS[args.stream](lake, responses, args.every).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a registered query on a directory of input tables or on a lake."""
    _write_or_show(all_queries()[args.name](spark, args.data_dir), args)


_ARGUMENTS = {
    "lake": {"help": "the lake's root folder"},
    "responses": {"help": "a Parquet file or folder of landed responses"},
    "region_responses": {"help": "the landed region lists"},
    "store_responses": {"help": "the landed store lists"},
    "data_dir": {"help": "a folder of input tables"},
    "tree": {"help": "the folder that holds the legacy date folders"},
    "day": {"type": date.fromisoformat},
    "first": {"type": date.fromisoformat, "help": "the first day"},
    "last": {"type": date.fromisoformat, "help": "the last day"},
    "stream": {"choices": list(_STREAMS)},
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing its start"
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
    "--before": {
        "type": date.fromisoformat,
        "help": "write only the days before this one",
    },
    "--since": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "leave the days before this one alone",
    },
    "--resume": {
        "action": "store_true",
        "help": "do not rewrite days that hold these responses already",
    },
    "--replace-unreadable": {
        "action": "store_true",
        "help": "give up damaged files instead of failing on them",
    },
    "--chunk-days": {"type": int, "default": 1, "help": "days per request"},
    "--mode": {
        "choices": MODES,
        "default": "full",
        "help": "fastscan trusts the opening dates",
    },
    "--require-all-days": {
        "action": "store_true",
        "help": "a chunk is saved only if all its days are",
    },
    "--doubt-failures": {
        "action": "store_true",
        "help": "do not take a failed request for the start of a history",
    },
    "--require-all-regions": {
        "action": "store_true",
        "help": "keep the old list if any region failed",
    },
    "--superseded-arrival": {
        "type": int,
        "help": "the repair also overrules the responses up to this arrival",
    },
    "--tree": {"help": "the legacy CSV files to fall back on"},
    "--every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "--files-per-batch": {"type": int},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="waitlake")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    output_args = ["--output", "--rows"]
    date_range_args = ["first", "last", "--chunk-days", "--mode", "--require-all-days"]

    def add_command(
        name: str, handler: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        return subparser

    import_parser = add_command("import", _import, "lake")
    import_parser.add_argument("--stores", help="a CSV file with the store list")
    import_parser.add_argument("--open-dates", help="a CSV file with the opening dates")
    import_parser.add_argument(
        "--day-files", help="a folder of files named <prefix>_<yyyy-mm-dd>.parquet"
    )
    import_parser.add_argument("--prefix", default=DAY_FILE_PREFIX)
    add_command("migrate", _migrate, "lake", "tree", "--before", *output_args)
    add_command("verify-migration", _verify_migration, "lake", "tree", *output_args)
    add_command(
        "refresh",
        _refresh,
        "lake",
        "region_responses",
        "store_responses",
        "--require-all-regions",
    )
    add_command(
        "store-history", _store_history, "lake", "region_responses", "store_responses"
    )
    for job_parser in (
        add_command("daily", _daily, "lake", "responses", "--replace-unreadable"),
        add_command("nightly", _nightly, "lake", "data_dir", *output_args),
    ):
        now = datetime.now(timezone.utc)
        job_parser.add_argument(
            "--at",
            type=datetime.fromisoformat,
            default=now,
            help="the run's instant; default now",
        )
    add_command(
        "ingest",
        _ingest,
        "lake",
        "responses",
        "--before",
        "--resume",
        "--replace-unreadable",
    )
    add_command("requests", _requests, "lake", *date_range_args, *output_args)
    backfill_args = ["--doubt-failures", "--replace-unreadable"]
    add_command(
        "backfill",
        _backfill,
        "lake",
        "responses",
        *date_range_args,
        *backfill_args,
        *output_args
    )
    audit_parser = add_command("audit", _audit, "lake", "responses", *output_args)
    audit_parser.add_argument(
        "--all", action="store_true", help="check every store-day"
    )
    audit_parser.add_argument("--days", type=int, default=5, help="days to draw")
    audit_parser.add_argument(
        "--stores", type=int, default=10, help="stores to draw on each day"
    )
    audit_parser.add_argument(
        "--seed",
        type=int,
        default=random.randrange(2**31),
        help="repeats a draw; default random",
    )
    add_command(
        "repair", _repair, "lake", "responses", "--superseded-arrival", *output_args
    )
    add_command("archive", _archive, "lake", "responses", *output_args)
    add_command("compact", _compact, "lake")
    add_command("rebuild", _rebuild, "lake", "responses", "--tree")
    add_command("summarize", _summarize, "lake", "--since", *output_args)
    add_command("days", _days, "lake", *output_args)
    add_command("show", _show, "lake", "day", *output_args)
    add_command(
        "follow", _follow, "lake", "stream", "responses", "--every", "--files-per-batch"
    )
    add_command("query", _query, "name", "data_dir", *output_args)
    return parser
