"""Shared query helpers: default dates, input loaders and a scratch lake for running jobs."""

from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waitlake.operators.backfill import DateRange
from waitlake.operators.cleaning import readings_with_announced_wait, clean_readings
from waitlake.operators.responses import decode, with_day_boundaries
from waitlake.session import create_scratch_dir
from waitlake.sources import files, tables
from waitlake.sources.lake import Lake
from waitlake.sources.old_layouts import filter_day_files

HISTORY_RANGE = DateRange(date(2024, 1, 29), date(2024, 3, 15), chunk_days=7)
LAST_RUN_AT = datetime(2024, 3, 15, 16, 30, tzinfo=timezone.utc)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load input table ``name``. If its file is missing and ``data_dir`` is a lake, fall back to the lake's table."""
    lake = Lake(spark, data_dir)
    fallback = {
        "observations": lake.daily,
        "stores": lake.stores,
        "open_dates": lake.open_dates,
    }.get(name)
    if (
        fallback
        and not files.exists(spark, tables.table_path(data_dir, name))
        and files.exists(spark, fallback.path)
    ):
        return fallback.read()
    return tables.load(spark, data_dir, name)


def create_working_lake(spark: SparkSession, data_dir: str, *table_names: str) -> Lake:
    """Create a scratch lake seeded with ``table_names``, the input tables that a job will modify.

    ``stores`` and ``open_dates`` are copied to its CSV files, and its daily table is layered on ``observations``.
    If the store list is not copied, it is read from its original location.
    """
    load_table = partial(load, spark, data_dir)
    lake = Lake(
        spark,
        create_scratch_dir(spark),
        read_store_list=(
            None if "stores" in table_names else partial(load_table, "stores")
        ),
        history=load_table("observations") if "observations" in table_names else None,
    )
    if "stores" in table_names:
        lake.stores.create(load_table("stores"))
    if "open_dates" in table_names:
        lake.open_dates.replace(load_table("open_dates"))
    return lake


def load_dated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_day_boundaries(decode(load(spark, data_dir, "payloads")))


def load_refresh_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "region_payloads"), load(
        spark, data_dir, "store_payloads"
    )


def load_listed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_day_files(load(spark, data_dir, "day_files"))


def load_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings(load(spark, data_dir, "observations"))


def load_announced_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings_with_announced_wait(load(spark, data_dir, "observations"))
