"""Distribute rows across tasks for date-partitioned writes."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlake.operators.skew import weighted_row_count, required_task_count

_BUCKETS_PER_TASK = 4


def repartition_by_day_bucket(
    df: DataFrame, row_hash: Column, sizing_df: DataFrame
) -> DataFrame:
    """Add a ``bucket`` column and repartition by it, so each task gets a bounded number of rows from only a few days.

    Each day is assigned a contiguous range of offsets based on its row count in ``sizing_df``, and the full range is
    split into equal buckets. ``row_hash`` determines a row's offset within its day, so rows with the same day and hash
    are co-located.
    """
    spark = df.sparkSession
    day_counts = dict(
        sorted(
            sizing_df.groupBy("obs_date")
            .agg(weighted_row_count(sizing_df))
            .dropna()
            .collect()
        )
    )
    n_rows = max(sum(day_counts.values()), 1)
    n_tasks = required_task_count(spark, n_rows)
    n_buckets = n_tasks or _BUCKETS_PER_TASK * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )

    start_offsets = accumulate(day_counts.values(), initial=0)
    map_entries = ", ".join(
        f"DATE'{day}', array({start}L, {day_counts[day]}L)"
        for day, start in zip(day_counts, start_offsets)
    )
    day_span = F.expr(f"CAST(map({map_entries}) AS MAP<DATE, ARRAY<BIGINT>>)[obs_date]")
    row_offset = day_span[0] + F.pmod(row_hash, day_span[1])
    bucketed = df.withColumn("bucket", (row_offset * n_buckets / n_rows).cast("int"))
    return (
        bucketed.repartitionById(n_tasks, "bucket")
        if n_tasks
        else bucketed.repartition("bucket")
    )
