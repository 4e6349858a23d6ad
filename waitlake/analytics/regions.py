"""Statistics across the stores of a region.

The data may be heavily skewed by region, so these functions never sort or collect a region's readings. Exact ranks
come from histograms of the waits, which are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlake.analytics.waits import compute_daily_means
from waitlake.operators.catalog import deduplicate_stores
from waitlake.operators.cleaning import readings_with_announced_wait
from waitlake.operators.skew import (
    join_lookup,
    running_total,
    apply_with_skew_split,
    top_per_key,
)
from waitlake.schemas import STORE_DAY_KEY
from waitlake.session import materialize

_GRAINS = ["region_day", "region", "day", "all"]


def compute_wait_rollup(waits: DataFrame) -> DataFrame:
    """Roll up store and reading counts and mean, exact median and max wait by region-day, region, day and overall."""
    group_cols = ["region", "obs_date"]
    detail_cols = ["store_id", "wait_data"]
    # One pass over the readings gives both the distinct stores and the wait histogram of each region-day.
    counts = waits.groupingSets(
        [[*group_cols, "store_id"], [*group_cols, "wait_data"]],
        *group_cols,
        *detail_cols
    ).count()
    grain = F.get(F.lit(_GRAINS), 2 * F.grouping("region") + F.grouping("obs_date"))
    grouping_sets = [
        [*grain_cols, *detail_cols]
        for grain_cols in (group_cols, ["region"], ["obs_date"], [])
    ]
    counts = materialize(
        counts.groupingSets(grouping_sets, *group_cols, *detail_cols)
        .agg(grain.alias("grain"), F.sum("count").alias("n"))
        .select(F.struct("grain", *group_cols).alias("group"), *detail_cols, "n")
    )

    wait = F.col("wait_data").cast("double")
    n = F.col("n")
    n_readings = F.sum(F.when(wait.isNotNull(), n))
    totals = counts.groupBy("group").agg(
        F.count("store_id").alias("n_stores"),
        n_readings.alias("n_readings"),
        (F.sum(wait * n) / n_readings).alias("mean_wait"),
        F.max("wait_data").alias("max_wait"),
    )
    histogram = running_total(
        counts.filter(wait.isNotNull()), ["group"], ["wait_data"], n, "up_to"
    )
    # The median falls either inside one histogram bin or exactly on the boundary between two.
    is_median_bin = F.col("n_readings").between(
        2 * (F.col("up_to") - n), 2 * F.col("up_to")
    )
    return (
        join_lookup(histogram, totals, ["group"])
        .filter(is_median_bin)
        .groupBy(*totals.columns)
        .agg(F.avg(wait).alias("median_wait"))
        .select(
            "group.*", "n_stores", "n_readings", "mean_wait", "median_wait", "max_wait"
        )
    )


def rank_stores_by_wait(
    waits: DataFrame, stores: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` listed stores by longest mean wait per region and day, with the number of stores ranked."""
    store_cols = ["store_id", "store_name", "mean_wait"]
    daily_means = compute_daily_means(waits).join(
        deduplicate_stores(stores), "store_id"
    )
    daily_means = materialize(
        daily_means.select(F.struct("region", "obs_date").alias("group"), *store_cols)
    )
    top_stores = top_per_key(
        daily_means, ["group"], [F.desc("mean_wait"), "store_id"], top_n, "wait_rank"
    )
    group_sizes = daily_means.groupBy("group").agg(F.count("*").alias("n_ranked"))
    return top_stores.join(group_sizes, "group").select(
        "group.*", "wait_rank", *store_cols, "n_ranked"
    )


def compute_wait_percentiles(observations: DataFrame) -> DataFrame:
    """Compute the exact cumulative distribution (``cume_dist``) of each cleaned reading's wait by region and hour."""
    region_hour_key = F.struct("region", "hour_of_day").alias("peers")
    readings = readings_with_announced_wait(observations).select(
        *STORE_DAY_KEY, "minute", "wait_data", region_hour_key
    )
    histogram = readings.groupBy("peers", "wait_data").count()
    totals = histogram.groupBy("peers").agg(F.sum("count").alias("n_peers"))

    def add_cumulative_count(bins: DataFrame, is_skewed: bool) -> DataFrame:
        return running_total(
            bins, ["peers"], ["wait_data"], F.col("count"), "up_to", is_skewed
        )

    # The number of distinct waits is an upper bound on the bins per histogram, and counting them needs no cleaning.
    cumulative_counts = apply_with_skew_split(
        histogram,
        [],
        add_cumulative_count,
        counted=observations.select("wait_data").distinct(),
    )
    percentiles = join_lookup(cumulative_counts, totals, ["peers"]).select(
        "peers", "wait_data", (F.col("up_to") / F.col("n_peers")).alias("percentile")
    )
    return join_lookup(readings, percentiles, ["peers", "wait_data"]).select(
        *STORE_DAY_KEY,
        F.col("minute").alias("minute_of_day"),
        "peers.region",
        "wait_data",
        "percentile"
    )


def estimate_wait_quantiles(waits: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 waits per region and hour with mergeable sketches, to within ``rank_error`` in rank."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "wait_data", list(probabilities.values()), int(1 / rank_error)
    )
    return (
        waits.groupBy("region", "hour_of_day")
        .agg(F.count("*").alias("n_readings"), quantiles.alias("quantiles"))
        .withColumns(
            {
                name: F.col("quantiles")[index]
                for index, name in enumerate(probabilities)
            }
        )
        .drop("quantiles")
    )
