"""Data lake layout: all tables maintained by the jobs, under one root directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from waitlake import schemas
from waitlake.sources.daily_table import DailyTable, LayeredDailyTable
from waitlake.sources.partitions import PartitionedTable
from waitlake.sources.storage import CsvSnapshot, AppendOnlyTable, Snapshot


class Lake:
    """The tables under ``root``. The store list and daily table can be backed by external, read-only data.

    ``read_store_list``  loads the store list for the jobs, overriding the lake's CSV
    ``history``          existing rows to use as the daily table's base layer
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        read_store_list: Callable[[], DataFrame] | None = None,
        history: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        daily_path = self.path("daily")
        self.daily = (
            DailyTable(spark, daily_path)
            if history is None
            else LayeredDailyTable(spark, daily_path, history)
        )
        self.stores = CsvSnapshot(spark, self.path("stores"), schemas.STORES_SCHEMA)
        self.open_dates = CsvSnapshot(
            spark, self.path("open_dates"), schemas.OPEN_DATES_SCHEMA
        )
        self.store_history = Snapshot(
            spark, self.path("store_history"), schemas.STORE_HISTORY_SCHEMA
        )
        self.day_sketches = Snapshot(
            spark, self.path("day_sketches"), schemas.DAY_SKETCHES_SCHEMA
        )
        self.failed_regions = PartitionedTable(
            spark,
            self.path("failed_regions"),
            schemas.FAILED_REGIONS_SCHEMA,
            "refresh_id",
        )
        self.kept_responses = PartitionedTable(
            spark, self.path("kept_responses"), schemas.PAYLOADS_SCHEMA, "chunk_end"
        )

        def make_append_table(
            name: str, schema: str, key: list[str], partition_column: str
        ) -> AppendOnlyTable:
            return AppendOnlyTable(
                spark, self.path(name), schema, key, partition_column
            )

        self.archived_responses = make_append_table(
            "archived_responses", schemas.PAYLOADS_SCHEMA, ["arrival"], "chunk_end"
        )
        self.rejected_responses = make_append_table(
            "rejected_responses",
            schemas.REJECTED_RESPONSES_SCHEMA,
            ["arrival"],
            "state",
        )
        self.rejected_files = make_append_table(
            "rejected_files", schemas.REJECTED_FILES_SCHEMA, ["file_path"], "state"
        )
        self.repairs = make_append_table(
            "repairs",
            schemas.REPAIRS_SCHEMA,
            [*schemas.STORE_DAY_KEY, "superseded_arrival"],
            "obs_date",
        )
        self._read_store_list = read_store_list or self.stores.read

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def store_list(self) -> DataFrame:
        """Return the stores to collect data for. Raises an error if the store list is missing."""
        return self._read_store_list()

    def known_open_dates(self) -> DataFrame:
        """Return opening dates. They only avoid extra requests, so a missing or unreadable file is treated as empty."""
        return self.open_dates.read_or_empty().dropna()
