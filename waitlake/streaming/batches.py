"""Helpers for processing a stream in micro-batches.

None of these streams uses a watermark, so late responses are never dropped. Spark's checkpoint tracks the processed
files and replays the last batch after an interruption, so every batch handler must be idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waitlake.sources import files
from waitlake.sources.lake import Lake
from waitlake.sources.storage import Table, replacing_partitions
from waitlake.sources.tables import no_rows


def start(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query on ``stream_df``, resuming from the lake's checkpoint for ``name``.

    By default, the query processes all available data and then stops. If ``every`` specifies a trigger interval (such
    as ``"5 minutes"``), it keeps running.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", lake.path(f"checkpoints/{name}")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()


class BatchLog(Table):
    """A Parquet table with one partition per micro-batch. A replayed batch overwrites its own partition."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        df = df.select(*self.columns, F.lit(batch_id).alias("batch_id")).hint(
            "rebalance"
        )
        replacing_partitions(df, "batch_id").parquet(self.path)

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return no_rows(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema).parquet(self.path).select(*self.columns)
        )
