"""Skew-tolerant windows and joins, for when one key holds a large share of all rows.

A window sends each group to one task. That is the cheapest plan while groups are small, as a store-day normally
is, and the worst when a feed's volume spikes. These helpers first count the rows per group, which reads only the key
columns and is partially aggregated before the shuffle. Hot groups then use a plan that splits them across tasks, and
the others keep the cheap one. Both plans return the same rows.

Readings compress so well that a partition of the usual size in bytes holds millions of rows, more than a task can
sort in memory. Full-table shuffles therefore derive their task count from the row count.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from waitlake.session import materialize

HOT_GROUP_ROWS = "spark.waitlake.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 50_000
TASK_ROWS = "spark.waitlake.taskRows"
DEFAULT_TASK_ROWS = 500_000
ROW_WEIGHT_COLUMN = "_stands_for"

# Up to this many hot keys are inlined in an isin filter. Beyond that, a join is used.
_MAX_COLLECTED_HOT_KEYS = 1_000
_MAX_BROADCAST_KEYS = 200_000


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(HOT_GROUP_ROWS, str(DEFAULT_HOT_GROUP_ROWS)))


def weighted_row_count(counted: DataFrame) -> Column:
    """Return an aggregate that counts the rows of ``counted``, weighted by ``ROW_WEIGHT_COLUMN`` if present."""
    return (
        F.sum(ROW_WEIGHT_COLUMN)
        if ROW_WEIGHT_COLUMN in counted.columns
        else F.count("*")
    )


def required_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return a task count that lets each task sort its share of ``n_rows`` in memory, or None if one task is enough."""
    min_tasks = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS, str(DEFAULT_TASK_ROWS)))
    )
    return (
        max(min_tasks, spark.sparkContext.defaultParallelism) if min_tasks > 1 else None
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], n_tasks: int | None
) -> DataFrame:
    """Repartition ``rows`` by ``keys``, using the task count from ``required_task_count`` if there is one."""
    return rows.repartition(n_tasks, *keys) if n_tasks else rows.repartition(*keys)


def apply_with_skew_split(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    counted: DataFrame | None = None,
) -> DataFrame:
    """Return the union of ``transform(rows of normal groups, False)`` and ``transform(rows of hot groups, True)``.

    Pass ``counted`` to compute group sizes from a DataFrame that is cheaper to read than ``rows``. Its rows are
    weighted by ``ROW_WEIGHT_COLUMN`` if present.
    """
    counted = rows if counted is None else counted
    key_hash = F.xxhash64(F.lit(0), *keys)
    group_sizes = counted.groupBy(*keys).agg(weighted_row_count(counted).alias("_size"))
    hot_groups = group_sizes.filter(
        F.col("_size") > get_hot_group_threshold(rows.sparkSession)
    ).select(key_hash.alias("_hot_group"))
    hot_hashes = [row[0] for row in hot_groups.take(_MAX_COLLECTED_HOT_KEYS + 1)]
    if not hot_hashes:
        return transform(rows, False)
    if len(hot_hashes) <= _MAX_COLLECTED_HOT_KEYS:
        normal_rows = rows.filter(~key_hash.isin(hot_hashes))
        hot_rows = rows.filter(key_hash.isin(hot_hashes))
    else:
        hot_groups = broadcast_if_small(materialize(hot_groups))
        normal_rows, hot_rows = (
            rows.join(hot_groups, key_hash == F.col("_hot_group"), how)
            for how in ("anti", "semi")
        )
    return transform(normal_rows, False).unionByName(transform(hot_rows, True))


def apply_with_bounded_partitions(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run ``apply_with_skew_split``, first repartitioning normal groups so ``transform`` can process them in memory."""
    counted = rows if counted is None else counted
    n_tasks = required_task_count(
        rows.sparkSession, counted.agg(weighted_row_count(counted)).first()[0] or 0
    )
    return apply_with_skew_split(
        rows,
        keys,
        lambda subset, hot: transform(
            subset if hot else repartition_by_keys(subset, keys, n_tasks), hot
        ),
        counted,
    )


def deduplicate_hot_groups(
    rows: DataFrame,
    group_keys: Sequence[str],
    dedup_keys: Sequence[str],
    order: Sequence[str],
    counted: DataFrame | None = None,
) -> DataFrame:
    """Apply ``last_per_key`` to hot groups only, so their duplicates cannot skew a later shuffle."""
    return apply_with_skew_split(
        rows,
        group_keys,
        lambda subset, hot: last_per_key(subset, dedup_keys, order) if hot else subset,
        counted,
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark plans this as a window group limit: each task emits at most ``n`` rows per key, however hot the key is.
    """
    ranked = rows.withColumn(rank_column, F.row_number().over(_window(keys, order)))
    return ranked.filter(F.col(rank_column) <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the full row with the lowest ``order`` values in each group. Nulls sort last."""
    return top_per_key(
        rows, keys, [F.asc_nulls_last(name) for name in order], 1, "_rank"
    ).drop("_rank")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest ``order`` values in each group. Null is lower than any value."""
    return top_per_key(
        rows, keys, [F.desc_nulls_last(name) for name in order], 1, "_rank"
    ).drop("_rank")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` table with few rows per key.

    Spark broadcasts the lookup table if its measured size is small. Otherwise adaptive query execution splits the
    skewed partitions, but only when both sides come directly from a shuffle. A table that was just grouped by the
    join key does not, so it is rebalanced first.
    """
    return rows.join(lookup.hint("rebalance"), list(keys), how)


def salt_hot_keys(
    rows: DataFrame, other_side: DataFrame, key: str, salt_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` that splits each hot key's ``rows`` into buckets, and replicate ``other_side`` to each bucket."""
    n_buckets = F.ceil(F.count("*") / get_hot_group_threshold(rows.sparkSession))
    bucket_counts = rows.groupBy(key).agg(n_buckets.alias("_groups"))
    salted = join_lookup(rows, bucket_counts, [key]).withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), "_groups")
    )
    replicated = other_side.join(bucket_counts, key).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("_groups") - 1))
    )
    return salted.drop("_groups"), replicated.drop("_groups")


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Mark a table of ids and dates for broadcast if its row count implies a few megabytes at most.

    This triggers a count, so the table should be cheap to read. Spark estimates the size of such a table from its
    source, and would otherwise shuffle the large side before it learns the actual size.
    """
    return F.broadcast(keys) if keys.count() <= _MAX_BROADCAST_KEYS else keys


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side whose size Spark underestimates due to arrays, fan-out or high compression."""
    return rows.hint("merge")


def running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: Column,
    name: str,
    hot: bool | None = None,
) -> DataFrame:
    """Add column ``name`` with the group's cumulative sum of ``weight``, up to and including the current row.

    In this and the following functions, ``hot`` forces one plan for all rows. By default it is chosen per group.
    """
    if hot is None:
        return apply_with_skew_split(
            rows,
            keys,
            lambda subset, hot: running_total(subset, keys, order, weight, name, hot),
        )

    def cumulative_sum(window: WindowSpec) -> Column:
        return F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    if not hot:
        return rows.withColumn(name, cumulative_sum(_window(keys, order)))
    previous_slices_total = F.sum("_summary").over(
        _window(keys, ["_slice"]).rowsBetween(Window.unboundedPreceding, -1)
    )
    sliced = _partition_into_slices(
        rows, keys, order, F.sum(weight), previous_slices_total
    )
    result = cumulative_sum(_window([*keys, "_slice"], order)) + F.coalesce(
        "_carried", F.lit(0)
    )
    return sliced.select(*rows.columns, result.alias(name))


def number_within(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    hot: bool | None = None,
) -> DataFrame:
    """Add column ``name`` with the 0-based row number within the group, as BIGINT."""
    return running_total(rows, keys, order, F.lit(1), name, hot).withColumn(
        name, F.col(name) - 1
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    hot: bool | None = None,
) -> DataFrame:
    """Add column ``name`` with ``value`` from the group's previous row, or null for the first row."""
    if hot is None:
        return apply_with_skew_split(
            rows,
            keys,
            lambda subset, hot: with_previous(subset, keys, order, value, name, hot),
        )
    if not hot:
        return rows.withColumn(name, F.lag(value).over(_window(keys, order)))
    previous_slice_value = F.lag("_summary").over(_window(keys, ["_slice"]))
    sliced = _partition_into_slices(
        rows, keys, order, F.max_by(value, F.struct(*order)), previous_slice_value
    )
    window = _window([*keys, "_slice"], order)
    result = F.when(F.row_number().over(window) == 1, F.col("_carried")).otherwise(
        F.lag(value).over(window)
    )
    return sliced.select(*rows.columns, result.alias(name))


def with_forward_fill(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    hot: bool | None = None,
) -> DataFrame:
    """Add column ``name`` with the group's last non-null ``value``, up to and including the current row."""
    if hot is None:
        return apply_with_skew_split(
            rows,
            keys,
            lambda subset, hot: with_forward_fill(
                subset, keys, order, value, name, hot
            ),
        )

    def last_non_null(
        column: Column, window: WindowSpec, frame_end: int = Window.currentRow
    ) -> Column:
        return F.last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    if not hot:
        return rows.withColumn(name, last_non_null(value, _window(keys, order)))
    last_in_slice = F.max_by(value, F.when(value.isNotNull(), F.struct(*order)))
    sliced = _partition_into_slices(
        rows,
        keys,
        order,
        last_in_slice,
        last_non_null(F.col("_summary"), _window(keys, ["_slice"]), -1),
    )
    result = F.coalesce(
        last_non_null(value, _window([*keys, "_slice"], order)), "_carried"
    )
    return sliced.select(*rows.columns, result.alias(name))


def _window(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order)


def _partition_into_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    summary: Column,
    carry: Column,
) -> DataFrame:
    """Range-partition the groups into ordered, evenly sized slices, one ``_slice`` per task.

    The ``summary`` aggregate computes a ``_summary`` per group and slice. From those, the ``carry`` window expression
    computes the state carried over from the group's earlier slices, which is joined to the rows as ``_carried``.
    """
    # Range partition bounds are sampled, so materialize the slices to keep them consistent across both uses.
    sliced = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_key = F.struct(*keys, "_slice").alias("_part")
    carried = (
        sliced.groupBy(*keys, "_slice")
        .agg(summary.alias("_summary"))
        .select(slice_key, carry.alias("_carried"))
    )
    # Only the first group in a slice can continue from an earlier slice, so at most one row per slice is broadcast.
    joined = sliced.select("*", slice_key).join(
        F.broadcast(carried.dropna()), "_part", "left"
    )
    return joined.drop("_part").repartitionById(
        max(sliced.rdd.getNumPartitions(), 1), "_slice"
    )
