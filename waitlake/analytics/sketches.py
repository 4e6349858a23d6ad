"""Approximate distinct counts from daily sketches, so weekly or yearly rollups do not rescan the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlake.schemas import READING_KEY

# 2**14 registers: about 16 KB per sketch, with a standard error of 0.8%.
LOG_REGISTERS = 14


def summarize_days(readings: DataFrame) -> DataFrame:
    """Return one row per day with the exact row count and HyperLogLog sketches of store IDs and reading keys."""
    key_hash = F.xxhash64(*READING_KEY, F.col("obs_time").isNull())
    return readings.groupBy("obs_date").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("store_id", LOG_REGISTERS).alias("store_sketch"),
        F.hll_sketch_agg(key_hash, LOG_REGISTERS).alias("key_sketch"),
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries into estimates per day, per week (starting Monday) and overall."""
    starts = {"day": F.col("obs_date"), "week": F.trunc("obs_date", "week")}
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    metrics = {
        "n_rows": F.sum("n_rows"),
        "approx_stores": F.hll_sketch_estimate(F.hll_union_agg("store_sketch")),
        "approx_keys": F.hll_sketch_estimate(F.hll_union_agg("key_sketch")),
    }
    totals = [
        F.coalesce(metric, F.lit(0)).alias(name) for name, metric in metrics.items()
    ]
    by_period = (
        summaries.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(*totals)
    )
    return by_period.unionByName(
        summaries.agg(F.lit("all").alias("grain"), *totals), allowMissingColumns=True
    )
