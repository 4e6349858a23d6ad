"""Measure store-day coverage and diagnose missing data.

Stored rows are first reduced to distinct store-days, leaving at most one entry per store and calendar day. Missing
days are then computed as an array difference, which avoids a cross join of stores and days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlake.functions.columns import or_zero
from waitlake.functions.dates import date_sequence
from waitlake.operators.backfill import DateRange
from waitlake.operators.catalog import deduplicate_stores, store_ids
from waitlake.operators.merge import day_totals
from waitlake.operators.responses import is_rejected
from waitlake.schemas import REQUEST_KEY, STORE_DAY_KEY
from waitlake.session import materialize

# Causes of a missing day, ordered from the earliest to the latest pipeline stage reached.
_CAUSES = ["never_requested", "failed", "rejected", "no_data", "not_ingested"]


def distinct_store_days(stored: DataFrame) -> DataFrame:
    return stored.select(*STORE_DAY_KEY).distinct()


def _days_per_store(stored: DataFrame) -> DataFrame:
    return (
        distinct_store_days(stored)
        .groupBy("store_id")
        .agg(F.collect_list("obs_date").alias("stored_days"))
    )


def _with_stored_days(
    stores: DataFrame, stored: DataFrame, date_range: DateRange
) -> DataFrame:
    days = _days_per_store(stored.filter(date_range.contains(F.col("obs_date"))))
    return stores.join(days, "store_id", "left").withColumn(
        "stored_days", F.coalesce("stored_days", F.array())
    )


def _with_expected_days(
    stores: DataFrame, open_dates: DataFrame, date_range: DateRange
) -> DataFrame:
    expected_days = date_sequence(
        F.greatest("earliest_date", F.lit(date_range.first)), F.lit(date_range.last)
    )
    return stores.join(open_dates, "store_id", "left").withColumn(
        "expected_days", expected_days
    )


def days_to_request(
    stored: DataFrame, stores: DataFrame, open_dates: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return each listed store's missing days since it opened, ranked newest first starting at 1."""
    calendar = _with_stored_days(
        _with_expected_days(store_ids(stores), open_dates, date_range),
        stored,
        date_range,
    )
    missing_days = F.sort_array(
        F.array_except("expected_days", "stored_days"), asc=False
    )
    return calendar.select(
        "store_id", F.posexplode(missing_days).alias("place", "obs_date")
    ).select("store_id", "obs_date", (F.col("place") + 1).alias("request_rank"))


def coverage_by_region(
    stored: DataFrame, stores: DataFrame, open_dates: DataFrame, date_range: DateRange
) -> DataFrame:
    """Compute coverage per region and day: the share of listed stores opened by that day that have stored rows."""
    calendar = _with_stored_days(
        _with_expected_days(deduplicate_stores(stores), open_dates, date_range),
        stored,
        date_range,
    )

    def flag_days(days: Column, reported: bool) -> Column:
        return F.transform(
            days,
            lambda day: F.struct(
                day.alias("obs_date"), F.lit(reported).alias("reported")
            ),
        )

    expected_days = F.concat(
        flag_days(F.array_intersect("expected_days", "stored_days"), True),
        flag_days(F.array_except("expected_days", "stored_days"), False),
    )
    return (
        calendar.select("region", F.inline(expected_days))
        .groupBy("region", "obs_date")
        .agg(
            F.count("*").alias("n_expected"), F.count_if("reported").alias("n_reported")
        )
        .withColumn("coverage", F.col("n_reported") / F.col("n_expected"))
    )


def find_coverage_gaps(stored: DataFrame) -> DataFrame:
    """Find each store's missing date ranges between its first stored day and the latest day in the table."""
    last_day = stored.agg(F.max("obs_date")).scalar()
    next_stored_day = F.lead("obs_date").over(
        Window.partitionBy("store_id").orderBy("obs_date")
    )
    return (
        distinct_store_days(stored)
        .withColumn("following", next_stored_day)
        .withColumn("gap_start", F.date_add("obs_date", 1))
        .withColumn("gap_end", F.coalesce(F.date_sub("following", 1), last_day))
        .withColumn("n_days", F.datediff("gap_end", "gap_start") + 1)
        .filter("n_days > 0")
        .select(
            "store_id",
            "gap_start",
            "gap_end",
            "n_days",
            F.col("following").isNull().alias("ongoing"),
        )
    )


def explain_missing_days(
    stored: DataFrame,
    stores: DataFrame,
    dated_responses: DataFrame,
    date_range: DateRange,
) -> DataFrame:
    """Return each listed store's missing days with a response count and a cause based on the furthest stage reached."""
    missing_days = _with_stored_days(store_ids(stores), stored, date_range).select(
        "store_id",
        F.explode(F.array_except(date_range.days(), "stored_days")).alias("obs_date"),
    )
    requested_days = date_sequence(
        F.greatest("chunk_start", F.lit(date_range.first)),
        F.least("chunk_end", F.lit(date_range.last)),
    )
    cause_index = (
        F.when(F.col("obs_date") >= F.col("oldest_date"), _CAUSES.index("not_ingested"))
        .when(F.col("state").isin("ok", "empty"), _CAUSES.index("no_data"))
        .when(is_rejected(), _CAUSES.index("rejected"))
        .otherwise(_CAUSES.index("failed"))
    )
    attempts = (
        dated_responses.select(
            "store_id",
            "state",
            "oldest_date",
            F.explode(requested_days).alias("obs_date"),
        )
        .groupBy(*STORE_DAY_KEY)
        .agg(F.count("*").alias("n_responses"), F.max(cause_index).alias("achieved"))
    )
    return missing_days.join(attempts, STORE_DAY_KEY, "left").select(
        *STORE_DAY_KEY,
        or_zero("n_responses"),
        F.get(F.lit(_CAUSES), F.coalesce("achieved", F.lit(0))).alias("cause")
    )


def requests_to_retry(decoded_responses: DataFrame) -> DataFrame:
    """Return requests that always failed or whose latest non-failed response was rejected. Empty ones are not retried."""
    latest_non_failed_state = F.max_by(
        "state", F.when(F.col("state") != "failed", F.col("arrival"))
    )
    requests = decoded_responses.groupBy(*REQUEST_KEY).agg(
        F.coalesce(latest_non_failed_state, F.lit("failed")).alias("reason"),
        F.count("*").alias("n_attempts"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("status", "arrival").alias("last_status"),
    )
    return requests.filter(~F.col("reason").isin("ok", "empty"))


def check_open_dates(
    stored: DataFrame, stores: DataFrame, open_dates: DataFrame
) -> DataFrame:
    """Validate each store's opening date against its stored rows. A date that is too late makes fastscan skip data."""
    days_before_opening = F.filter(
        "stored_days", lambda day: day < F.col("earliest_date")
    )
    finding = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("earliest_date").isNull(), "no_date")
        .when(F.col("first_stored").isNull(), "no_rows")
        .when(F.col("days_before") > 0, "rows_before_date")
        .otherwise("ok")
    )
    return (
        store_ids(stores)
        .withColumn("listed", F.lit(True))
        .join(open_dates, "store_id", "full")
        .join(_days_per_store(stored), "store_id", "full")
        .withColumn("first_stored", F.array_min("stored_days"))
        .withColumn(
            "days_before",
            F.coalesce(F.array_size(days_before_opening), F.lit(0)).cast("bigint"),
        )
        .select(
            "store_id",
            "earliest_date",
            "first_stored",
            "days_before",
            finding.alias("finding"),
        )
    )


def day_calendar(stored: DataFrame, listed_days: DataFrame) -> DataFrame:
    """Build a date spine over all listed and stored days, classifying each by whether it is listed and has rows."""
    known_days = materialize(
        listed_days.select("obs_date", "modified_at").join(
            day_totals(stored), "obs_date", "full"
        )
    )
    date_spine = known_days.agg(
        date_sequence(F.min("obs_date"), F.max("obs_date")).alias("days")
    )
    is_listed = F.col("modified_at").isNotNull()
    has_rows = F.col("n_rows").isNotNull()
    state = (
        F.when(is_listed & has_rows, "stored")
        .when(is_listed, "damaged")
        .when(has_rows, "unlisted")
    )
    return (
        date_spine.select(F.explode("days").alias("obs_date"))
        .join(known_days, "obs_date", "left")
        .withColumn("state", state.otherwise("absent"))
        .select(
            "obs_date", "state", "modified_at", or_zero("n_stores"), or_zero("n_rows")
        )
    )
