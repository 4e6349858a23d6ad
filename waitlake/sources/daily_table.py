"""The fact table: readings in Parquet, partitioned by day.

Row order within a store-day matters: deduplication keeps the last row per key, and audits compare by position. Files
do not preserve order, so it is stored in two columns: ``arrival`` identifies the source response and ``pos`` the
position within it. Rows from other sources have a null ``arrival``, sort first, and are ordered by ``pos`` alone.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlake.functions.columns import force_column_read, or_zero
from waitlake.functions.values import nan_to_null
from waitlake.operators.days import days_to_df, distinct_days, obs_date_in, parse_day
from waitlake.schemas import DAILY_COLUMNS, DAILY_TABLE_SCHEMA, TICKET_COUNT_COLUMNS
from waitlake.sources.partitions import PartitionedTable
from waitlake.sources.tables import no_rows


def to_table_schema(df: DataFrame) -> DataFrame:
    """Conform readings to the table schema. A missing ``pos`` column defaults to ``row_no`` to preserve order."""
    defaults = {
        "extra_fields": F.lit(None).cast("map<string, string>"),
        "arrival": F.lit(None).cast("bigint"),
        "pos": F.col("row_no"),
    }
    input_columns = set(df.columns)
    columns = {
        name: F.col(name) if name in input_columns else defaults[name]
        for name in DAILY_COLUMNS
    }
    columns["pos"] = columns["pos"].cast("bigint")
    columns |= {name: nan_to_null(columns[name]) for name in TICKET_COUNT_COLUMNS}
    return df.select(*(column.alias(name) for name, column in columns.items()))


@dataclass(frozen=True)
class DailyTable:
    spark: SparkSession
    path: str

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path, DAILY_TABLE_SCHEMA, "obs_date")

    def folder(self, day: date) -> str:
        return self._table.folder(day)

    def days(self, candidates: Iterable[date] | None = None) -> list[date]:
        """Return the stored days, readable or not, oldest first, optionally restricted to ``candidates``."""
        return sorted(
            self._partitions()
            if candidates is None
            else self._partitions().keys() & set(candidates)
        )

    def finished_days(self) -> list[date]:
        """Return the stored days, excluding those with incomplete partitions."""
        unfinished = self._table.unfinished()
        return [day for day in self.days() if str(day) not in unfinished]

    def read(
        self, days: Iterable[date] | None = None, skip_unreadable: bool = False
    ) -> DataFrame:
        """Read ``days`` (default: all), adding a ``row_no`` sort key for the stored order within each store-day.

        Files in other partitions are never opened or listed. A corrupt file fails the read unless ``skip_unreadable``.
        """
        df = self._scan(days, skip_unreadable).filter(F.col("store_id").isNotNull())
        return df.select(*DAILY_COLUMNS, F.struct("arrival", "pos").alias("row_no"))

    def write_days(self, df: DataFrame, emptied: Iterable[date] = ()) -> None:
        """Overwrite the partitions for the days in ``df`` and ``emptied``, leaving other partitions untouched.

        An emptied partition holds one placeholder row with a null ``store_id``, which ``read`` filters out. This
        distinguishes it from a corrupt partition and lets it be replaced in the same write as the others.
        """
        df = self._with_placeholders(to_table_schema(df), emptied)
        # Rebalancing splits large days across tasks and coalesces small ones. Sorting enables data skipping by store.
        self.write_arranged(
            df.hint("rebalance", "obs_date").sortWithinPartitions(
                "obs_date", "store_id"
            )
        )

    def write_arranged(self, df: DataFrame, emptied: Iterable[date] = ()) -> None:
        """Like ``write_days``, but without a shuffle. Expects the table schema and only a few days per task."""
        self._table.write(self._with_placeholders(df, emptied))

    def finish_stopped_write(self) -> None:
        """Complete an interrupted write. A resuming job calls this first, even if it has nothing left to write."""
        self._table.finish_stopped_write()

    def health(self) -> DataFrame:
        """Return one row per partition with a ``readable`` flag and the ``n_rows`` and ``n_stores`` successfully read.

        A partition is readable if no files are missing and, in each file, all columns can be decoded for the row
        count recorded in the Parquet footer.
        """
        n_files = {
            day: self._table.n_files(dirs) for day, dirs in self._partitions().items()
        }
        if not n_files:
            return no_rows(
                self.spark,
                "obs_date DATE, readable BOOLEAN, n_rows BIGINT, n_stores BIGINT",
            )
        df = self._table.read(
            n_files, [*DAILY_COLUMNS, "_metadata.file_name"], skip_unreadable=True
        )
        # Counts that reference no data columns are served from the Parquet footers.
        footer_counts = df.groupBy("obs_date").agg(
            F.count_distinct("file_name").alias("n_opened"),
            F.count("*").alias("n_promised"),
        )
        all_columns = [
            F.map_entries(name) if name == "extra_fields" else name
            for name in DAILY_COLUMNS
        ]
        decoded_counts = df.groupBy("obs_date").agg(
            F.count_if(force_column_read(*all_columns)).alias("n_decoded"),
            F.count("store_id").alias("n_rows"),
            F.count_distinct("store_id").alias("n_stores"),
        )
        expected_n_files = F.create_map(
            *(F.lit(item) for pair in n_files.items() for item in pair)
        )[F.col("obs_date")]
        is_readable = (F.col("n_opened") == expected_n_files) & (
            F.col("n_decoded") == F.col("n_promised")
        )
        return (
            days_to_df(self.spark, n_files)
            .join(footer_counts, "obs_date", "left")
            .join(decoded_counts, "obs_date", "left")
            .select(
                "obs_date",
                is_readable.eqNullSafe(True).alias("readable"),
                or_zero("n_rows"),
                or_zero("n_stores"),
            )
        )

    def _with_placeholders(self, df: DataFrame, emptied: Iterable[date]) -> DataFrame:
        emptied = list(emptied)
        return (
            df.unionByName(days_to_df(self.spark, emptied), allowMissingColumns=True)
            if emptied
            else df
        )

    def _partitions(self) -> dict[date, list[str]]:
        """Map each stored day to its directories, ignoring partition values that are not valid dates."""
        return {
            day: dirs
            for value, dirs in self._table.partitions().items()
            if (day := parse_day(value))
        }

    def _scan(self, days: Iterable[date] | None, skip_unreadable: bool) -> DataFrame:
        return self._table.read(
            self._partitions() if days is None else days,
            skip_unreadable=skip_unreadable,
        )


@dataclass(frozen=True)
class LayeredDailyTable(DailyTable):
    """A daily table layered over a read-only ``history`` with the ``observations`` schema.

    A day is read from the history until it is first written, and from its own partition afterwards. This lets jobs
    run or be tested against a large existing table without copying the days they do not modify.
    """

    history: DataFrame

    def days(self, candidates: Iterable[date] | None = None) -> list[date]:
        candidates = None if candidates is None else set(candidates)
        return sorted(
            {*super().days(candidates), *distinct_days(self._inherited(candidates))}
        )

    def _inherited(self, days: set[date] | None) -> DataFrame:
        written_days = self._partitions().keys()
        return self.history.filter(
            ~obs_date_in(written_days)
            if days is None
            else obs_date_in(days - written_days)
        )

    def _scan(self, days: Iterable[date] | None, skip_unreadable: bool) -> DataFrame:
        days = None if days is None else set(days)
        return (
            super()
            ._scan(days, skip_unreadable)
            .unionByName(to_table_schema(self._inherited(days)))
        )
