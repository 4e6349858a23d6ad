"""Readers for legacy file layouts that predate the data lake.

Spark's file listing skips empty files and names that start with ``_`` or ``.``. Every legacy file has to be accounted
for before it is deleted, so these readers list the directories directly.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import reduce

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, StringType, StructType

from waitlake.functions.columns import all_of, force_column_read
from waitlake.functions.dates import parse_iso_date
from waitlake.functions.values import nan_to_null
from waitlake.operators.days import parse_day
from waitlake.schemas import DAILY_TABLE_SCHEMA, LEGACY_FILES_SCHEMA
from waitlake.sources import files
from waitlake.sources.tables import no_rows

DAY_FILE_PREFIX = "queue"

_DAY_FILE_SCHEMA = (
    "region STRING, store_id BIGINT, store_name STRING, time STRING, "
    "wait_data BIGINT, actual_wait_data BIGINT, calls_data DOUBLE, new_tickets_data DOUBLE"
)
_FILES_PER_BATCH = 256


def filter_day_files(listing_df: DataFrame, prefix: str = DAY_FILE_PREFIX) -> DataFrame:
    """Keep rows whose ``file_name`` is exactly ``<prefix>_<valid date>.parquet`` and add the date as ``obs_date``."""
    date_str = F.regexp_extract(
        "file_name", rf"\A{re.escape(prefix)}_(.{{10}})\.parquet\z", 1
    )
    return listing_df.withColumn("obs_date", parse_iso_date(date_str)).filter(
        F.col("obs_date").isNotNull()
    )


@dataclass(frozen=True)
class DayFiles:
    """A flat directory with one Parquet file per day, ``<prefix>_<yyyy-mm-dd>.parquet``. Other names are ignored."""

    spark: SparkSession
    folder: str
    prefix: str = DAY_FILE_PREFIX

    def path(self, day: date) -> str:
        return f"{self.folder}/{self.prefix}_{day}.parquet"

    def days(self) -> list[date]:
        """Return the dates that have a file, including empty files."""
        pattern = re.compile(rf"{re.escape(self.prefix)}_(.*)\.parquet")
        matches = map(pattern.fullmatch, _list_names(self.spark, self.folder))
        return [day for match in matches if match and (day := parse_day(match[1]))]

    def read_whole(self, days: Iterable[date]) -> tuple[DataFrame, dict[date, int]]:
        """Read the valid files for ``days`` and return their rows and the row count per day.

        A file is valid if all columns are readable for the row count in its footer, every row has a store ID, and all
        values fit their column's type. ``pos`` is the row index within the file. Missing columns are null, and unknown
        columns are stored in ``extra_fields`` as strings.
        """
        days = list(days)
        with ThreadPoolExecutor() as pool:
            schemas = {
                day: schema
                for day, schema in zip(days, pool.map(self._schema, days))
                if schema
            }
        if not schemas:
            return no_rows(self.spark, DAILY_TABLE_SCHEMA), {}
        readable_df = self._scan(schemas, skip_unreadable=True)
        # A count that reads no data columns is answered from the Parquet footers.
        footer_counts = dict(readable_df.groupBy("obs_date").count().collect())
        valid_counts = dict(
            readable_df.filter("fits").groupBy("obs_date").count().collect()
        )
        valid = {
            day: schema
            for day, schema in schemas.items()
            if footer_counts.get(day) == valid_counts.get(day)
        }
        return self._scan(valid, skip_unreadable=False).drop("fits"), {
            day: valid_counts.get(day, 0) for day in valid
        }

    def _schema(self, day: date) -> StructType | None:
        try:
            return self.spark.read.parquet(self.path(day)).schema
        except (PySparkException, Py4JJavaError):
            return None

    def _scan(
        self, schemas: dict[date, StructType], skip_unreadable: bool
    ) -> DataFrame:
        paths_by_schema = defaultdict(list)
        for day, schema in schemas.items():
            paths_by_schema[schema].append(self.path(day))
        reader = self.spark.read.option("ignoreCorruptFiles", skip_unreadable)
        dfs = [
            _cast_to_table_schema(reader.schema(schema).parquet(*paths))
            for schema, paths in paths_by_schema.items()
        ]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else no_rows(self.spark, DAILY_TABLE_SCHEMA)
        )


def _cast_to_table_schema(df: DataFrame) -> DataFrame:
    """Cast rows from day files that share a schema to the declared types, and flag valid rows in ``fits``."""
    dtypes = {
        field.name: field.dataType for field in StructType.fromDDL(_DAY_FILE_SCHEMA)
    }
    cols = {}
    for field in df.schema:
        column = F.col("`" + field.name.replace("`", "``") + "`")
        cols[field.name] = (
            nan_to_null(column)
            if isinstance(field.dataType, FractionalType)
            else column
        )

    def is_safe_cast(value: Column, dtype: DataType) -> Column:
        return value.isNull() | (value.try_cast(dtype) == value.try_cast("double"))

    checks = [
        is_safe_cast(cols[name], dtype)
        for name, dtype in dtypes.items()
        if name in cols and dtype != StringType()
    ]
    has_store = cols.get("store_id", F.lit(None)).isNotNull()
    extras = [
        expr
        for name in cols
        if name not in dtypes
        for expr in (F.lit(name), cols[name].cast("string"))
    ]
    extra_fields = (
        F.map_filter(F.create_map(*extras), lambda _, value: value.isNotNull())
        if extras
        else F.lit(None)
    )
    date_str = F.substring(
        "_metadata.file_name", -len("yyyy-mm-dd.parquet"), len("yyyy-mm-dd")
    )
    return df.select(
        date_str.cast("date").alias("obs_date"),
        F.col("_metadata.row_index").alias("pos"),
        *(
            cols.get(name, F.lit(None)).try_cast(dtype).alias(name)
            for name, dtype in dtypes.items()
        ),
        extra_fields.cast("map<string, string>").alias("extra_fields"),
        all_of(
            [
                force_column_read(*(value.cast("string") for value in cols.values())),
                has_store,
                *checks,
            ]
        ).alias("fits"),
    ).withColumnRenamed("time", "obs_time")


def read_legacy_tree(
    spark: SparkSession, root: str, folder_filter: Callable[[str], bool] = bool
) -> DataFrame:
    """Recursively read the files in the subdirectories of ``root`` whose names pass ``folder_filter``.

    Returns ``file_path`` (relative to ``root``) and ``content``. Listing and reading run on the executors, and no other
    directory is opened. The content is null for a file that does not end in ``.csv`` or is not valid UTF-8.
    """
    file_system, base_path = files.get_task_file_system(spark, root)

    def list_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (
            f"{base_path}/{name}"
            for batch in batches
            for name in batch["folder"].to_pylist()
        ):
            if file_system.get_file_info(folder).type == fs.FileType.Directory:
                entries = file_system.get_file_info(
                    fs.FileSelector(folder, recursive=True)
                )
                paths = [
                    entry.path.removeprefix(f"{base_path}/")
                    for entry in entries
                    if entry.is_file
                ]
                yield pa.record_batch({"file_path": pa.array(paths, pa.string())})

    def read_text(path: str) -> str | None:
        with file_system.open_input_stream(f"{base_path}/{path}") as stream:
            try:
                return stream.read().decode()
            except UnicodeDecodeError:
                return None

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _FILES_PER_BATCH):
                chunk = batch.slice(offset, _FILES_PER_BATCH)
                texts = [
                    read_text(path) if path.endswith(".csv") else None
                    for path in chunk["file_path"].to_pylist()
                ]
                yield chunk.append_column("content", pa.array(texts, pa.string()))

    folder_names = pa.array(
        filter(folder_filter, _list_names(spark, root)), pa.string()
    )
    folders_df = spark.createDataFrame(pa.table({"folder": folder_names})).repartition(
        max(len(folder_names), 1)
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths_df = folders_df.mapInArrow(list_files, "file_path STRING").repartition(
        n_partitions, "file_path"
    )
    return paths_df.mapInArrow(read_files, LEGACY_FILES_SCHEMA)


def _list_names(spark: SparkSession, folder: str) -> list[str]:
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}.")
    return files.list_child_names(spark, folder)
