"""Output tables written by the jobs.

Every replacement uses Spark's dynamic partition overwrite, so only the written partitions are affected. Spark deletes a
partition and then renames the new one into place, and an interruption in between would lose both. A write therefore
first stages its rows in ``_pending`` and marks them as ready. Readers use the staged copy until the swap is done, and
the next writer completes any interrupted write. A job may read the table it writes. Concurrent writers to the same
table are not supported.
"""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waitlake.functions.csv_text import BYTE_ORDER_MARK
from waitlake.session import materialize
from waitlake.sources import files
from waitlake.sources.tables import no_rows

log = logging.getLogger(__name__)

# Names of the empty marker files that record the state of a staged write.
_READY, _FINISHED = "_ready", "_finished"
_SNAPSHOT_PARTITION = "edition=current"

# Standard CSV that preserves strings exactly: quotes are escaped by doubling and whitespace is not trimmed.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def replacing_partitions(rows: DataFrame, partition_column: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``rows``."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
    )


def read_csv(spark: SparkSession, path: str, schema: str, **options: str) -> DataFrame:
    """Read CSV with a header, failing on a header mismatch or malformed row."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, **options)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


@dataclass(frozen=True)
class Table:
    spark: SparkSession
    path: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


class StagedTable(Table, ABC):
    """A table whose writes can be interrupted at any point without data loss."""

    def write(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``, which may be read from the table itself."""
        staging_dir = files.ManagedDirectory(self.spark, f"{self.path}/_pending")
        try:
            self._stage_writer(rows).mode("append").parquet(staging_dir.path)
        except Exception:
            staging_dir.remove()
            raise
        self.finish_stopped_write()
        self._mark_ready(staging_dir.path)
        self._publish(staging_dir.path)
        staging_dir.remove()

    def finish_stopped_write(self) -> None:
        """Complete a write that was interrupted after being marked ready. Only the table's writer may call this."""
        for staging_path in self._ready_stages():
            self._publish(staging_path)

    @abstractmethod
    def _stage_writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a writer for ``rows`` that uses the table's partitioning."""

    @abstractmethod
    def _swap_in(self, staging_path: str) -> None:
        """Commit the staged partitions to the table. Safe to retry after an interruption at any point."""

    def _mark_ready(self, staging_path: str) -> None:
        files.touch(self.spark, f"{staging_path}/{_READY}")

    def _publish(self, staging_path: str) -> None:
        self._swap_in(staging_path)
        files.move(
            self.spark, f"{staging_path}/{_READY}", f"{staging_path}/{_FINISHED}"
        )

    def _ready_stages(self) -> list[str]:
        paths = (
            f"{self.path}/_pending/{name}"
            for name in files.list_child_names(self.spark, f"{self.path}/_pending")
        )
        return [path for path in paths if files.exists(self.spark, f"{path}/{_READY}")]


class Snapshot(StagedTable):
    """A Parquet table that is overwritten in full and stored in the single partition ``edition=current``."""

    @property
    def folder(self) -> str:
        return f"{self.path}/{_SNAPSHOT_PARTITION}"

    def exists(self) -> bool:
        return (
            files.exists(self.spark, self.folder)
            or self._staged_rows(self._ready_stages()) is not None
        )

    def read(self) -> DataFrame:
        """Read the latest snapshot, using the staged copy if one is marked ready."""
        staged_df = self._staged_rows(self._ready_stages())
        return self._read_edition() if staged_df is None else staged_df

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. Empty input is a no-op, so it can never truncate the table.

        The first write skips staging because there is no existing data to protect.
        """
        if self.exists():
            self.write(rows)
        else:
            self._write_edition(rows)

    def _read_edition(self) -> DataFrame:
        """Read the published snapshot, or return an empty DataFrame if the table was never written."""
        if not files.exists(self.spark, self.folder):
            return no_rows(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.folder)

    def _write_edition(self, rows: DataFrame) -> None:
        replacing_partitions(self._as_edition(rows), "edition").parquet(self.path)

    def _stage_writer(self, rows: DataFrame) -> DataFrameWriter:
        return self._as_edition(rows).write.partitionBy("edition")

    def _swap_in(self, staging_path: str) -> None:
        if (staged_df := self._staged_rows([staging_path])) is not None:
            self._write_edition(staged_df)

    def _staged_rows(self, staging_paths: list[str]) -> DataFrame | None:
        for staging_path in staging_paths:
            if files.exists(self.spark, f"{staging_path}/{_SNAPSHOT_PARTITION}"):
                return self.spark.read.schema(self.schema).parquet(
                    f"{staging_path}/{_SNAPSHOT_PARTITION}"
                )
        return None

    def _as_edition(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.columns, F.lit("current").alias("edition"))


class CsvSnapshot(Snapshot):
    """A table keyed by ``store_id``, stored as spreadsheet-compatible CSV.

    A small table is a single file. A large one is split into several, each with a byte-order mark and a header. Both
    file names and rows sort in ``store_id`` order. Empty strings are read back as null. ``read`` fails on a missing or
    malformed file.
    """

    def read_or_empty(self) -> DataFrame:
        """Read and materialize the table. Return an empty DataFrame if it is missing or has corrupt or malformed data."""
        if self.exists():
            try:
                return materialize(self.read())
            except (PySparkException, Py4JJavaError) as error:
                if "FAILED_READ_FILE" not in str(error):
                    raise
                log.warning(
                    "The table at %s cannot be read and counts as empty.", self.path
                )
        return no_rows(self.spark, self.schema)

    def create(self, rows: DataFrame) -> None:
        """Like ``replace``, but write a header-only file if ``rows`` is empty and the table does not exist yet."""
        self.replace(rows)
        if not self.exists():
            self._write_csv(
                self._marked(no_rows(self.spark, self.schema)).write, self.folder
            )

    def _read_edition(self) -> DataFrame:
        if not files.exists(self.spark, self.folder):
            raise FileNotFoundError(
                f"There is no table at {self.path}. Import or refresh it first."
            )
        return read_csv(self.spark, self.folder, self.schema, lineSep="\n")

    def _write_edition(self, rows: DataFrame) -> None:
        sorted_df = (
            self._as_edition(rows)
            .repartitionByRange("store_id")
            .sortWithinPartitions("edition", "store_id")
        )
        self._write_csv(
            replacing_partitions(self._marked(sorted_df), "edition"), self.path
        )

    @staticmethod
    def _marked(rows: DataFrame) -> DataFrame:
        return rows.withColumnRenamed("store_id", f"{BYTE_ORDER_MARK}store_id")

    @staticmethod
    def _write_csv(writer: DataFrameWriter, path: str) -> None:
        writer.options(**_CSV_OPTIONS).csv(path, lineSep="\n", emptyValue="")


@dataclass(frozen=True)
class AppendOnlyTable(Table):
    """An append-only Parquet table, partitioned by ``column`` and unique on the ``key`` columns."""

    key: list[str]
    column: str

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return no_rows(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema).parquet(self.path).select(*self.columns)
        )

    def add(self, rows: DataFrame) -> None:
        """Append only rows whose key is not in the table yet, so reruns do not create duplicates."""
        new_df = rows.join(self.read().select(*self.key), self.key, "left_anti").select(
            *self.columns
        )
        new_df.hint("rebalance", self.column).write.mode("append").partitionBy(
            self.column
        ).parquet(self.path)
