"""Queries on the store list and its refreshes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlake.operators import catalog
from waitlake.operators.lineage import compute_lineages
from waitlake.plans.refresh import rebuild_store_history, refresh_store_list
from waitlake.queries.inputs import load, load_refresh_tables, create_working_lake
from waitlake.schemas import STORE_COLUMNS
from waitlake.session import materialize


def refresh_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest refresh and read back the store list, with the refresh ``outcome`` on each row."""
    lake = create_working_lake(spark, data_dir, "stores")
    refresh = refresh_store_list(lake, *load_refresh_tables(spark, data_dir))
    return lake.stores.read().withColumn("outcome", F.lit(refresh.outcome))


def stores_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store list as sorted CSV and read it back, with the rank of each id."""
    lake = create_working_lake(spark, data_dir, "stores")
    return catalog.with_id_rank(lake.stores.read()).select("id_rank", *STORE_COLUMNS)


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the listed regions, failed regions and received stores for each refresh."""
    return catalog.summarize_refreshes(*load_refresh_tables(spark, data_dir))


def decode_store_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed store records from all refreshes, excluding failed or unlisted regions."""
    return catalog.store_records(*load_refresh_tables(spark, data_dir))


def store_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store list rows that the latest refresh would add or remove, or no rows if its snapshot is empty."""
    snapshot = materialize(
        catalog.store_records(
            *catalog.filter_to_latest_refresh(*load_refresh_tables(spark, data_dir))
        )
    )
    diff = catalog.snapshot_diff(load(spark, data_dir, "stores"), snapshot)
    return diff.filter(F.lit(not snapshot.isEmpty()))


def refresh_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all refreshes in order, showing which rewrote the store list and which the pre-write checks blocked."""
    return catalog.replay_refreshes(*load_refresh_tables(spark, data_dir))


def store_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of each store's names and addresses, with their validity periods."""
    lake = create_working_lake(spark, data_dir)
    rebuild_store_history(lake, *load_refresh_tables(spark, data_dir))
    return lake.store_history.read()


def store_identity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every name and region in each store's readings, and whether they still match the store list."""
    return catalog.identity_drift(
        load(spark, data_dir, "observations"), load(spark, data_dir, "stores")
    )


def chain_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stores first seen per region and month, with running totals."""
    return catalog.openings_by_month(
        load(spark, data_dir, "stores"), load(spark, data_dir, "open_dates")
    )


def store_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link reissued store ids that refer to the same physical store, so that their histories can be joined."""
    return compute_lineages(
        catalog.store_records(*load_refresh_tables(spark, data_dir))
    )
