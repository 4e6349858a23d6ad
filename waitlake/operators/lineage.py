"""Entity resolution for stores that have been listed under more than one id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlake.operators.catalog import as_store_list
from waitlake.operators.skew import join_lookup, never_broadcast
from waitlake.session import materialize, materialize_via_parquet


def compute_lineages(records: DataFrame) -> DataFrame:
    """Return each store id with the minimum id (``lineage_id``) and size (``n_ids``) of its connected component.

    Two ids are connected if they were ever listed in the same region with the same name or address.
    Each id gets an edge only to the minimum id sharing a match key, so the edge count is linear rather than quadratic.
    """
    listings = materialize(
        as_store_list(records).filter(F.col("store_id").isNotNull()).distinct()
    )
    match_key = ["region", "kind", "value"]
    attributes = listings.unpivot(
        ["store_id", "region"], ["store_name", "address"], "kind", "value"
    ).dropna()
    min_ids = attributes.groupBy(*match_key).agg(F.min("store_id").alias("low"))
    edges = (
        join_lookup(attributes, min_ids, match_key)
        .select(F.col("store_id").alias("high"), "low")
        .filter("high > low")
    )

    components = connected_components(edges)
    component_sizes = components.groupBy(F.col("low").alias("lineage_id")).agg(
        (F.count("*") + 1).alias("n_ids")
    )
    members = (
        listings.select("store_id")
        .distinct()
        .join(components.withColumnRenamed("high", "store_id"), "store_id", "left")
        .select("store_id", F.coalesce("low", "store_id").alias("lineage_id"))
    )
    return join_lookup(members, component_sizes, ["lineage_id"], "left").select(
        "store_id", "lineage_id", F.coalesce("n_ids", F.lit(1)).alias("n_ids")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges with ``high > low`` to one edge from each non-root node to the minimum node of its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). A chain of n nodes converges in roughly log(n) iterations.
    """
    # Spark estimates join size as the product of its inputs. Compounded over iterations, the estimate alone exhausts memory.
    edges = materialize_via_parquet(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize_via_parquet(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    joined = join_lookup(
        edges.withColumnRenamed("low", "node"),
        never_broadcast(min_neighbours),
        ["node"],
        "left",
    )
    return joined.select("high", F.coalesce("least", "node").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    joined = join_lookup(edges, never_broadcast(min_neighbours), ["high"])
    return joined.select(node.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    adjacency = edges.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )
    degrees = adjacency.groupBy("node").agg(
        F.count("*").alias("degree"), F.min("neighbour").alias("least")
    )
    return degrees.filter("least < node AND degree > 1").isEmpty()
