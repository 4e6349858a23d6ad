"""Exact k-nearest-neighbour join using an inverted file index of spatial cells.

1. Identical vectors are limited to the few ids that can be returned as neighbours, so duplicates cannot overfill a cell.
2. The space is split at quantiles, level by level, until no cell holds more than ``cell_size`` points.
3. The neighbours in a point's own cell give an upper bound on its search radius.
4. The tree is traversed to find every cell whose bounding box is within that radius. Each of those cells contributes
   its closest members as candidates.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlake.operators.skew import join_lookup, salt_hot_keys, top_per_key
from waitlake.session import materialize

_SPLIT_QUANTILES = [0.25, 0.5, 0.75]
# Radii and bounding box distances round differently. This margin keeps floating-point error from dropping ties.
_ROUNDING_MARGIN = 1 + 1e-9


def distance(left: Column, right: Column, dimensions: int) -> Column:
    """Return the Euclidean distance between two array columns."""
    return _euclidean_norm(left[axis] - right[axis] for axis in range(dimensions))


def _euclidean_norm(components: Iterable[Column]) -> Column:
    first, *rest = (F.pow(component, 2) for component in components)
    return F.sqrt(sum(rest, first))


def nearest_neighbours(
    points: DataFrame, dimensions: int, k: int, cell_size: int = 512
) -> DataFrame:
    """Find the ``k`` nearest other rows for each row of ``id`` and ``vector``, breaking ties by the smaller id.

    A point is compared with the members of every cell that could hold a neighbour, so its cost grows with the number
    of candidate cells. Returns ``id``, a 1-based ``neighbour_rank``, ``neighbour_id`` and ``distance``.
    """
    # Each point also matches itself, so search for one extra neighbour.
    n_nearest = k + 1
    points = materialize(points)
    eligible = top_per_key(points, ["vector"], ["id"], n_nearest, "copy_no")
    members, levels = _partition_into_cells(
        eligible, dimensions, max(cell_size, n_nearest)
    )
    probes = members.filter("copy_no = 1").select(
        F.col("id").alias("probe"), "vector", "cell", "reach"
    )

    candidates = _closest_in_cell(probes, members, n_nearest, ["cell"])
    if len(levels) > 1:
        own_cell_radii = candidates.groupBy("probe").agg(
            F.when(F.count("*") >= n_nearest, F.max("distance")).alias("at_home")
        )
        radius = F.least("at_home", "reach") * _ROUNDING_MARGIN
        probes_with_radius = probes.join(own_cell_radii, "probe").withColumn(
            "radius", radius
        )
        candidate_cells = materialize(
            _find_candidate_cells(probes_with_radius, levels, dimensions)
        )
        candidates = _closest_in_cell(
            *salt_hot_keys(candidate_cells, members, "cell", "probe"),
            n_nearest,
            ["cell", "salt"]
        )

    sort_columns = ["distance", "neighbour_id"]
    nearest = top_per_key(candidates, ["probe"], sort_columns, n_nearest, "place")
    nearest = nearest.groupBy("probe").agg(
        F.sort_array(F.collect_list(F.struct(*sort_columns))).alias("nearest")
    )
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate["neighbour_id"] != F.col("id")),
        1,
        k,
    )
    return (
        join_lookup(points, probes.join(nearest, "probe"), ["vector"])
        .select("id", F.posexplode(neighbours).alias("place", "near"))
        .select(
            "id",
            (F.col("place") + 1).alias("neighbour_rank"),
            "near.neighbour_id",
            "near.distance",
        )
    )


def _closest_in_cell(
    probes: DataFrame, members: DataFrame, n_nearest: int, keys: list[str]
) -> DataFrame:
    """Return the ``n_nearest`` closest members of each probe's cell, including ties."""

    def search_cell(probe_table: pa.Table, member_table: pa.Table) -> pa.Table:
        ids = member_table["id"].to_numpy()
        vectors = np.stack(member_table["vector"].to_numpy())
        kth = min(n_nearest, len(ids)) - 1
        results = [
            pa.table(
                {"probe": ids[:0], "neighbour_id": ids[:0], "distance": np.empty(0)}
            )
        ]
        for batch in probe_table.to_batches(max_chunksize=128):
            distances = np.linalg.norm(
                np.array(batch["vector"].to_pylist())[:, None] - vectors, axis=2
            )
            probe_idx, member_idx = np.nonzero(
                distances <= np.partition(distances, kth)[:, [kth]]
            )
            neighbours = {
                "neighbour_id": ids[member_idx],
                "distance": distances[probe_idx, member_idx],
            }
            results.append(
                pa.table({"probe": batch["probe"].take(probe_idx), **neighbours})
            )
        return pa.concat_tables(results)

    grouped_probes = probes.select(
        *(F.col(name).alias(name) for name in [*keys, "probe", "vector"])
    ).groupBy(*keys)
    grouped_members = members.select(*keys, "id", "vector").groupBy(*keys)
    return grouped_probes.cogroup(grouped_members).applyInArrow(
        search_cell, "probe BIGINT, neighbour_id BIGINT, distance DOUBLE"
    )


def _partition_into_cells(
    points: DataFrame, dimensions: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each point a ``cell``, identified by its tree path, and also return each level's bounding boxes.

    ``reach`` is a fallback radius covering more than ``cell_size`` points, for when the point's own cell has too few.
    """
    vector, axes = F.col("vector"), range(dimensions)

    def aggregate_per_axis(aggregate: Callable[[Column], Column]) -> Column:
        return F.array(*(aggregate(vector[axis]) for axis in axes))

    box_aggs = [
        F.count("*").alias("size"),
        aggregate_per_axis(F.min).alias("low"),
        aggregate_per_axis(F.max).alias("high"),
    ]
    widths = F.zip_with("high", "low", lambda high, low: high - low)
    widest_axis = (F.array_position(widths, F.array_max(widths)) - 1).cast("int")
    value, low, high = (
        F.get(name, F.col("axis")) for name in ["vector", "low", "high"]
    )
    # Splitting at the maximum would leave every point on one side, so split at the minimum instead.
    branch = F.size(
        F.filter(
            "cuts", lambda split: value > F.when(split < high, split).otherwise(low)
        )
    )
    is_split = F.col("cuts").isNotNull()
    updated_columns = {
        "cell": F.when(is_split, F.concat("cell", branch.cast("string"))).otherwise(
            F.col("cell")
        ),
        "reach": F.when(
            is_split, distance(F.col("high"), F.col("low"), dimensions)
        ).otherwise(F.col("reach")),
    }

    points = materialize(
        points.withColumns({"cell": F.lit(""), "reach": F.lit(float("inf"))})
    )
    levels = []
    while True:
        boxes = materialize(
            points.filter(F.length("cell") == len(levels))
            .groupBy("cell")
            .agg(*box_aggs)
        )
        levels.append(boxes)
        oversized_cells = boxes.filter(F.col("size") > cell_size).select(
            "cell", "low", "high", widest_axis.alias("axis")
        )
        if oversized_cells.isEmpty():
            return points, levels
        splits = join_lookup(points, oversized_cells, ["cell"]).groupBy(
            *oversized_cells.columns
        )
        splits = splits.agg(
            F.percentile_approx(value, _SPLIT_QUANTILES, 100).alias("cuts")
        )
        points = materialize(
            join_lookup(points, splits, ["cell"], "left")
            .withColumns(updated_columns)
            .select(*points.columns)
        )


def _find_candidate_cells(
    probes: DataFrame, levels: list[DataFrame], dimensions: int
) -> DataFrame:
    """Return the leaf cells whose bounding box is within each probe's ``radius``."""
    vector = F.col("vector")
    low = F.col("low")
    high = F.col("high")
    distance_to_box = _euclidean_norm(
        F.greatest(low[axis] - vector[axis], vector[axis] - high[axis], F.lit(0.0))
        for axis in range(dimensions)
    )
    children = F.collect_list(F.struct(F.col("cell").alias("child"), low, high)).alias(
        "children"
    )
    for depth, boxes in enumerate(levels[1:]):
        if depth == 0:
            probes = probes.withColumn("children", boxes.agg(children).scalar())
        else:
            children_by_parent = boxes.groupBy(
                F.substring("cell", 1, depth).alias("cell")
            ).agg(children)
            probes = join_lookup(probes, children_by_parent, ["cell"], "left")
        probes = (
            probes.select(
                "probe", "vector", "radius", "cell", F.inline_outer("children")
            )
            .filter(F.col("child").isNull() | (distance_to_box <= F.col("radius")))
            .select(
                "probe", "vector", "radius", F.coalesce("child", "cell").alias("cell")
            )
        )
    return probes
