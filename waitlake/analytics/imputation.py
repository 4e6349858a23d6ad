"""Impute missing store-days with a multiplicative model: store level times day factor."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlake.analytics.waits import compute_daily_means
from waitlake.session import materialize


def impute_daily_waits(waits: DataFrame, iterations: int = 10) -> DataFrame:
    """Return the observed and expected mean wait for every combination of an observed store and an observed day.

    Store levels and day factors are fitted alternately, each as a ratio of sums. A store's days are collected into
    one row, so its level needs no shuffle and each iteration is a single scan returning one factor per calendar day.
    """
    if iterations < 1:
        raise ValueError("The fit needs at least one iteration.")
    daily_means = compute_daily_means(waits.filter(F.col("wait_data") >= 0))
    observed = F.sort_array(
        F.collect_list(F.struct(F.unix_date("obs_date").alias("day"), "mean_wait"))
    )
    stores = materialize(
        daily_means.groupBy("store_id").agg(
            observed.alias("observed"), F.sum("mean_wait").alias("total")
        )
    )

    day_factors = {}
    for _ in range(iterations):
        store_levels = stores.withColumn("level", _estimate_store_level(day_factors))
        by_day = store_levels.select("level", F.inline("observed")).groupBy("day")
        day_factors = dict(
            by_day.agg(_safe_divide(F.sum("mean_wait"), F.sum("level"))).collect()
        )

    day = F.col("day")
    return (
        store_levels.withColumn("observed", F.map_from_entries("observed"))
        .withColumn("day", F.explode(_array_literal(sorted(day_factors), "INT")))
        .select(
            "store_id",
            F.date_from_unix_date(day).alias("obs_date"),
            F.try_element_at("observed", day).alias("observed_wait"),
            (F.col("level") * _get_day_factor(day_factors, day)).alias("expected_wait"),
        )
    )


def _estimate_store_level(day_factors: dict[int, float]) -> Column:
    exposure = F.aggregate(
        "observed",
        F.lit(0.0),
        lambda acc, entry: acc + _get_day_factor(day_factors, entry["day"]),
    )
    return _safe_divide(F.col("total"), exposure)


def _get_day_factor(day_factors: dict[int, float], day: Column) -> Column:
    """Return the factor for ``day``, or 1 if no factors have been fitted yet."""
    if not day_factors:
        return F.lit(1.0)
    first_day = min(day_factors)
    last_day = max(day_factors)
    return F.get(
        _array_literal(
            [day_factors.get(d, 0.0) for d in range(first_day, last_day + 1)], "DOUBLE"
        ),
        day - first_day,
    )


def _array_literal(values: list, element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"ARRAY<{element_type}>")


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
