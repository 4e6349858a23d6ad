"""Track streaks of consecutive failed responses per store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlake.functions.json_text import successful_response_body, is_json_object
from waitlake.operators.skew import running_total
from waitlake.session import materialize

STREAKS_SCHEMA = "store_id BIGINT, first_arrival BIGINT, last_arrival BIGINT, n_failures BIGINT, recovered_arrival BIGINT"


def extend_streaks(open_streaks: DataFrame, responses: DataFrame) -> DataFrame:
    """Extend ``open_streaks`` with newer ``responses`` and return all failure streaks, regardless of length.

    An open streak is treated as a single failure event weighted by its length. Failures belong to the same streak
    if they follow the same number of successes, and the next success ends the streak.
    """
    is_failure = ~is_json_object(successful_response_body())
    events = responses.select(
        "store_id",
        F.col("arrival").alias("first_arrival"),
        F.col("arrival").alias("last_arrival"),
        is_failure.cast("bigint").alias("n_failures"),
    )
    events = materialize(events.unionByName(open_streaks.select(*events.columns)))

    is_success = F.col("n_failures") == 0
    events_with_totals = running_total(
        events, ["store_id"], ["last_arrival"], is_success.cast("int"), "successes"
    )
    return (
        events_with_totals.groupBy(
            "store_id", (F.col("successes") - is_success.cast("int")).alias("streak_no")
        )
        .agg(
            F.min("first_arrival").alias("first_arrival"),
            F.max(F.when(~is_success, F.col("last_arrival"))).alias("last_arrival"),
            F.sum("n_failures").alias("n_failures"),
            F.max(F.when(is_success, F.col("last_arrival"))).alias("recovered_arrival"),
        )
        .filter("n_failures > 0")
        .drop("streak_no")
    )
