"""A partitioned Parquet table whose writes can be interrupted at any point without losing a partition.

Once a staging directory is ready, new partitions are moved into the table. Replacements for existing partitions are
copied by Spark's overwrite, so the staged data stays intact until the write finishes. Until then, readers use whichever
copy is complete.
"""

from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter

from waitlake.sources import files
from waitlake.sources.storage import StagedTable, replacing_partitions
from waitlake.sources.tables import no_rows

# Names of the empty marker files.
_REPLACES, _COMPLETE = "_replaces", "_complete-"
_MAX_CONCURRENT_MARKERS = 4


@dataclass(frozen=True)
class PartitionedTable(StagedTable):
    """A table partitioned by ``column``. Partition values are handled as strings and must not need path escaping."""

    column: str

    def folder(self, value: object) -> str:
        return f"{self.path}/{self.column}={value}"

    def partitions(self) -> dict[str, list[str]]:
        """Map each partition value to the directories that hold its files."""
        folders_by_value = {
            value: [self.folder(value)] for value in self._values_in(self.path)
        }
        for staging_path in self._ready_stages():
            for value in self._values_in(staging_path):
                folders = [
                    f"{staging_path}/{self.column}={value}",
                    *folders_by_value.get(value, []),
                ]
                folders_by_value[value] = (
                    folders[:1] if self._is_complete(folders[:1]) else folders
                )
        return folders_by_value

    def unfinished(self) -> set[str]:
        """Return the partitions that have no completion marker or fewer files than the marker records."""
        return {
            value
            for value, folders in self.partitions().items()
            if not self._is_complete(folders)
        }

    def n_files(self, folders: list[str]) -> int:
        """Return a partition's expected data file count: the greater of the actual count and the marker's count."""
        actual_count, recorded_count = self._file_counts(folders)
        return max(actual_count, recorded_count or 0)

    def read(
        self,
        values: Iterable[object] | None = None,
        columns: Iterable[str] = (),
        skip_unreadable: bool = False,
    ) -> DataFrame:
        """Read ``columns`` from the partitions in ``values`` (default: all). No other partition is opened or listed."""
        partitions = self.partitions()
        paths_by_base = defaultdict(list)
        for value in sorted(
            partitions if values is None else partitions.keys() & set(map(str, values))
        ):
            for folder in partitions[value]:
                paths_by_base[folder.rpartition("/")[0]].append(folder)
        reader = self.spark.read.schema(self.schema).option(
            "ignoreCorruptFiles", skip_unreadable
        )
        columns = list(columns) or self.columns
        dfs = [
            reader.option("basePath", base).parquet(*paths).select(*columns)
            for base, paths in paths_by_base.items()
        ]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else no_rows(self.spark, self.schema)
        )

    def _stage_writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.select(*self.columns).write.partitionBy(self.column)

    def _mark_ready(self, staging_path: str) -> None:
        existing_values = self._values_in(self.path)

        def write_markers(value: str) -> None:
            self._mark_complete(
                staged_folder := f"{staging_path}/{self.column}={value}"
            )
            if value in existing_values:
                files.touch(self.spark, f"{staged_folder}/{_REPLACES}")

        with ThreadPoolExecutor(_MAX_CONCURRENT_MARKERS) as pool:
            list(pool.map(write_markers, self._values_in(staging_path)))
        super()._mark_ready(staging_path)

    def _swap_in(self, staging_path: str) -> None:
        replacements = {}
        for value in self._values_in(staging_path):
            staged_folder = f"{staging_path}/{self.column}={value}"
            if files.exists(self.spark, f"{staged_folder}/{_REPLACES}"):
                replacements[value] = staged_folder
            else:
                files.move_folder(self.spark, staged_folder, self.folder(value))
        if replacements:
            df = (
                self.spark.read.schema(self.schema)
                .option("basePath", staging_path)
                .parquet(*replacements.values())
            )
            replacing_partitions(df, self.column).parquet(self.path)
            for value in replacements:
                self._mark_complete(self.folder(value))

    def _values_in(self, path: str) -> set[str]:
        prefix = f"{self.column}="
        return {
            name.removeprefix(prefix)
            for name in files.list_child_names(self.spark, path)
            if name.startswith(prefix)
        }

    def _file_counts(self, folders: list[str]) -> tuple[int, int | None]:
        """Return the actual data file count and the count recorded by the completion marker, if any."""
        names = {
            name
            for folder in folders
            for name in files.list_child_names(self.spark, folder)
        }
        recorded_counts = [
            int(name.removeprefix(_COMPLETE))
            for name in names
            if name.startswith(_COMPLETE)
        ]
        return sum(not name.startswith(("_", ".")) for name in names), max(
            recorded_counts, default=None
        )

    def _is_complete(self, folders: list[str]) -> bool:
        actual_count, recorded_count = self._file_counts(folders)
        return recorded_count is not None and actual_count >= recorded_count

    def _mark_complete(self, folder: str) -> None:
        files.touch(self.spark, f"{folder}/{_COMPLETE}{self._file_counts([folder])[0]}")
