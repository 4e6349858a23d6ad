"""Queries on daily table storage and the legacy CSV migration."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlake.analytics.sketches import roll_up_summaries
from waitlake.functions.columns import or_zero
from waitlake.operators import legacy
from waitlake.operators.coverage import day_calendar
from waitlake.operators.days import distinct_days, obs_date_in
from waitlake.operators.merge import in_stored_order
from waitlake.plans import migrate
from waitlake.plans.maintenance import compact, write_day_sketches
from waitlake.queries.inputs import load_listed_days, load, create_working_lake


def _load_legacy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy.with_path_identity(load(spark, data_dir, "legacy_files"))


def _converted_days(spark: SparkSession, data_dir: str) -> set[date]:
    return distinct_days(load_listed_days(spark, data_dir))


def read_one_day(
    spark: SparkSession, data_dir: str, day: date = date(2024, 2, 29)
) -> DataFrame:
    """Write the history partitioned by day and read back ``day``, numbering each store's rows in stored order."""
    table = create_working_lake(spark, data_dir).daily
    table.write_days(load(spark, data_dir, "observations"))
    return in_stored_order(table.read([day]))


def stored_day_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each calendar day as stored, corrupt, missing its file, or absent."""
    return day_calendar(
        load(spark, data_dir, "observations"), load_listed_days(spark, data_dir)
    )


def compact_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the full history, keeping the last row per key, and return the written table."""
    lake = create_working_lake(spark, data_dir)
    compact(lake, load(spark, data_dir, "observations"))
    return in_stored_order(lake.daily.read())


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct stores and reading keys per day, week and overall."""
    lake = create_working_lake(spark, data_dir)
    write_day_sketches(lake, load(spark, data_dir, "observations"))
    return roll_up_summaries(lake.day_sketches.read())


def migrate_legacy_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the legacy files for unconverted days into the daily table and return its rows."""
    lake = create_working_lake(spark, data_dir)
    migrate.migrate_legacy_files(
        lake, load(spark, data_dir, "legacy_files"), _converted_days(spark, data_dir)
    )
    migrated = lake.daily.read().withColumn(
        "extra_fields", legacy.extra_fields_text(F.col("extra_fields"))
    )
    return in_stored_order(migrated, "extra_fields")


def migrate_restart(
    spark: SparkSession, data_dir: str, stop_before: date = date(2024, 1, 31)
) -> DataFrame:
    """Run a partial migration, resume it from the table's state, and return file and row counts per day."""
    lake = create_working_lake(spark, data_dir)
    converted_days = _converted_days(spark, data_dir)
    files = load(spark, data_dir, "legacy_files")
    first_run = migrate.migrate_legacy_files(
        lake, files, converted_days, stop_before
    ).withColumn("outcome", F.lit("first_run"))
    second_run = migrate.migrate_legacy_files(lake, files, converted_days).withColumn(
        "outcome", F.lit("second_run")
    )
    skipped = legacy.parse_files(
        _load_legacy_files(spark, data_dir).filter(obs_date_in(converted_days))
    ).filter(legacy.is_ok())
    skipped = skipped.select("obs_date", F.lit("skipped").alias("outcome")).distinct()
    stored_counts = (
        lake.daily.read().groupBy("obs_date").agg(F.count("*").alias("n_rows"))
    )
    return (
        first_run.unionByName(second_run)
        .drop("n_rows")
        .unionByName(skipped, allowMissingColumns=True)
        .join(stored_counts, "obs_date", "left")
        .select("obs_date", "outcome", or_zero("n_files"), or_zero("n_rows"))
    )


def classify_legacy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each legacy file's state, store and row count, and whether it still needs converting."""
    is_ok = legacy.is_ok()
    is_converted = obs_date_in(_converted_days(spark, data_dir))
    return legacy.parse_files(_load_legacy_files(spark, data_dir)).select(
        "file_path",
        "state",
        "obs_date",
        "region",
        "store_id",
        "store_name",
        F.when(is_ok, F.size("records")).cast("bigint").alias("n_rows"),
        (is_ok & ~is_converted).alias("to_convert"),
    )


def legacy_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of columns across each day's legacy files, with each column's completeness."""
    return legacy.header_drift(
        legacy.parse_files(_load_legacy_files(spark, data_dir)).filter(legacy.is_ok())
    )


def verify_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per store-day, that all legacy rows for days marked as converted were stored."""
    files = load(spark, data_dir, "legacy_files")
    stored = load(spark, data_dir, "observations")
    return migrate.verify_migration(
        files,
        _converted_days(spark, data_dir),
        lambda days: stored.filter(obs_date_in(days)),
    )
