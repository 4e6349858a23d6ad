"""Parse store list refreshes, compare snapshots and track store history.

A refresh requests the region list from the source, then the stores in each region. Its snapshot consists of all store
records returned for the listed regions. Refreshes run roughly nightly, so tables with one row per refresh are small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlake.functions.columns import with_pushdown_barrier, or_zero
from waitlake.functions.json_text import (
    STRICT_JSON,
    successful_response_body,
    is_json_object,
    get_json_field,
)
from waitlake.functions.values import empty_to_null, parse_integer
from waitlake.operators.skew import first_per_key, join_lookup, number_within
from waitlake.schemas import STORE_COLUMNS, STORE_TEXT_COLUMNS

_STORE_RECORD_SCHEMA = "id STRING, name STRING, region STRING, address STRING"
_STORE_REQUEST_KEY = ["refresh_id", "requested_region"]


def deduplicate_stores(stores: DataFrame) -> DataFrame:
    """Return one row per non-null store id, keeping the first when ordered by name and region, nulls last."""
    identities = stores.filter(F.col("store_id").isNotNull()).select(
        "store_id", "store_name", "region"
    )
    return first_per_key(identities, ["store_id"], ["store_name", "region"])


def store_ids(stores: DataFrame) -> DataFrame:
    return stores.select("store_id").dropna().distinct()


def join_known_stores(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Inner join to the deduplicated store list, adding ``store_name`` and ``region``."""
    return join_lookup(df, deduplicate_stores(stores), ["store_id"])


def left_join_known_stores(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Like ``join_known_stores``, but keep all rows. ``is_listed`` is true for known stores and null otherwise."""
    return join_lookup(
        df,
        deduplicate_stores(stores).withColumn("is_listed", F.lit(True)),
        ["store_id"],
        "left",
    )


def with_id_rank(stores: DataFrame) -> DataFrame:
    """Add ``id_rank``, the 1-based dense rank of ``store_id``."""
    ranks = number_within(store_ids(stores), [], ["store_id"], "id_rank").withColumn(
        "id_rank", F.col("id_rank") + 1
    )
    return join_lookup(stores, ranks, ["store_id"], "left")


def _with_parsed_array(responses: DataFrame, field: str) -> DataFrame:
    """Add a ``failed`` flag and parse the JSON array ``field`` into a string array column, empty if missing."""
    elements = get_json_field(F.col("body"), field, "ARRAY<STRING>")
    flagged = responses.withColumn(
        "failed", with_pushdown_barrier(~is_json_object(successful_response_body()))
    )
    return flagged.withColumn(
        field, F.coalesce(F.when(~F.col("failed"), elements), F.array())
    )


def filter_to_latest_refresh(
    region_payloads: DataFrame, store_payloads: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter both tables to the latest refresh in ``region_payloads``, using a literal to allow predicate pushdown."""
    is_latest = F.col("refresh_id") == F.lit(
        region_payloads.agg(F.max("refresh_id")).first()[0]
    )
    return region_payloads.filter(is_latest), store_payloads.filter(is_latest)


def region_lists(region_payloads: DataFrame) -> DataFrame:
    """Return one row per refresh with its ``regions`` in source order, or an empty array if the request failed."""
    parsed = _with_parsed_array(region_payloads, "regions")
    return parsed.select(
        "refresh_id", "fetched_at", F.array_compact("regions").alias("regions")
    )


def requested_regions(region_payloads: DataFrame) -> DataFrame:
    """Return one row per refresh and distinct listed region."""
    regions = F.explode(F.array_distinct("regions")).alias("requested_region")
    return region_lists(region_payloads).select("refresh_id", regions)


def store_records(region_payloads: DataFrame, store_payloads: DataFrame) -> DataFrame:
    """Return the store records of all refreshes, including duplicates. ``region`` comes from the record itself."""
    listed_payloads = join_lookup(
        store_payloads,
        requested_regions(region_payloads),
        _STORE_REQUEST_KEY,
        "left_semi",
    )
    records = F.transform(
        "stores", lambda text: F.from_json(text, _STORE_RECORD_SCHEMA, STRICT_JSON)
    )
    return (
        _with_parsed_array(listed_payloads, "stores")
        .select(
            "arrival", F.posexplode(records).alias("pos", "record"), *_STORE_REQUEST_KEY
        )
        .select(
            "arrival",
            "pos",
            *_STORE_REQUEST_KEY,
            parse_integer(F.col("record.id")).alias("store_id"),
            F.col("record.name").alias("store_name"),
            "record.region",
            "record.address",
        )
    )


def failed_regions(region_payloads: DataFrame, store_payloads: DataFrame) -> DataFrame:
    """Return the regions in each refresh with no store response or at least one failed response."""
    outcomes = (
        _with_parsed_array(store_payloads, "stores")
        .groupBy(*_STORE_REQUEST_KEY)
        .agg(F.bool_or("failed").alias("failed"))
    )
    return requested_regions(region_payloads).join(
        outcomes.filter(~F.col("failed")), _STORE_REQUEST_KEY, "left_anti"
    )


def summarize_refreshes(
    region_payloads: DataFrame, store_payloads: DataFrame
) -> DataFrame:
    """Return each refresh's region list and its counts of regions, failed regions, records and distinct stores."""
    failures = failed_regions(region_payloads, store_payloads)
    failures = failures.groupBy("refresh_id").agg(
        F.count("*").alias("n_failed_regions")
    )
    record_counts = (
        store_records(region_payloads, store_payloads)
        .groupBy("refresh_id")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("store_id").alias("n_stores"),
        )
    )
    n_regions = F.size("regions").cast("bigint")
    return (
        region_lists(region_payloads)
        .join(failures, "refresh_id", "left")
        .join(record_counts, "refresh_id", "left")
        .select(
            "refresh_id",
            n_regions.alias("n_regions"),
            F.when(n_regions > 0, F.array_join("regions", ", ")).alias("region_list"),
            *map(or_zero, ["n_failed_regions", "n_records", "n_stores"]),
        )
    )


def as_store_list(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the store list columns, converting empty strings to null because CSV does not distinguish them."""
    return records.select(
        *extra_cols,
        "store_id",
        *(empty_to_null(F.col(name)).alias(name) for name in STORE_TEXT_COLUMNS),
    )


def _row_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in both store lists, as ``n_old`` and ``n_new``."""
    is_new = F.col("is_new")
    combined = as_store_list(old).withColumn("is_new", F.lit(False))
    combined = combined.unionByName(
        as_store_list(new).withColumn("is_new", F.lit(True))
    )
    return combined.groupBy(*STORE_COLUMNS).agg(
        F.count_if(~is_new).alias("n_old"), F.count_if(is_new).alias("n_new")
    )


def same_store_list(old: DataFrame, new: DataFrame) -> bool:
    """Return whether both lists contain the same rows, counting duplicates and ignoring order."""
    return _row_counts(old, new).filter("n_old != n_new").isEmpty()


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows added or removed between ``old`` and ``new``. An updated store produces one of each."""
    counts = _row_counts(old, new).withColumn("id", F.struct("store_id"))
    id_overlap = counts.groupBy("id").agg(
        ((F.max("n_old") > 0) & (F.max("n_new") > 0)).alias("id_on_both_sides")
    )
    change_type = F.when(F.col("n_new") > F.col("n_old"), "added").otherwise("removed")
    return join_lookup(counts.filter("n_old != n_new"), id_overlap, ["id"]).select(
        *STORE_COLUMNS,
        change_type.alias("change"),
        "n_old",
        "n_new",
        "id_on_both_sides",
    )


def replay_refreshes(
    region_payloads: DataFrame, store_payloads: DataFrame
) -> DataFrame:
    """Replay all refreshes in order, starting with no store list, and return the outcome of each.

    Snapshots are compared exactly without collecting them. Each distinct row references the previous refresh that
    contained it, provided its count is unchanged. Two snapshots are equal if they have the same row count and every row
    of the later one references the earlier one.
    """
    counts = as_store_list(store_records(region_payloads, store_payloads), "refresh_id")
    counts = counts.groupBy("refresh_id", *STORE_COLUMNS).agg(F.count("*").alias("n"))
    record_window = Window.partitionBy(*STORE_COLUMNS).orderBy("refresh_id")
    matching_refresh_id = F.when(
        F.lag("n").over(record_window) == F.col("n"),
        F.lag("refresh_id").over(record_window),
    )
    all_match_same_refresh = (F.count("as_in") == F.count("*")) & (
        F.min("as_in") == F.max("as_in")
    )
    snapshots = (
        counts.withColumn("as_in", matching_refresh_id)
        .groupBy("refresh_id")
        .agg(
            F.sum("n").alias("n_rows"),
            F.when(all_match_same_refresh, F.min("as_in")).alias("contained_in"),
        )
    )

    refresh_window = Window.orderBy("refresh_id")
    snapshot = F.when(F.col("n_rows").isNotNull(), F.struct("refresh_id", "n_rows"))
    previous = F.max(snapshot).over(
        refresh_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    outcome = (
        F.when(F.size("regions") == 0, "aborted")
        .when(snapshot.isNull(), "no_stores")
        .when(
            (previous["refresh_id"] == F.col("contained_in"))
            & (previous["n_rows"] == F.col("n_rows")),
            "unchanged",
        )
        .otherwise("replaced")
    )
    current = F.max(F.when(F.col("outcome") == "replaced", snapshot)).over(
        refresh_window
    )
    return (
        region_lists(region_payloads)
        .join(snapshots, "refresh_id", "left")
        .withColumn("outcome", outcome)
        .select(
            "refresh_id",
            "outcome",
            current["refresh_id"].alias("list_from"),
            F.coalesce(current["n_rows"], F.lit(0)).alias("list_rows"),
        )
    )


def store_history(records: DataFrame, region_payloads: DataFrame) -> DataFrame:
    """Build the SCD Type 2 store history, with one row per store version.

    A version spans consecutive non-empty snapshots that list the store unchanged. ``valid_from`` is the fetch time of
    its first snapshot, and ``valid_to`` is the fetch time of the snapshot after its last, or null if there is none.
    """
    refresh_window = Window.orderBy("refresh_id")
    snapshots = region_payloads.join(
        records.select("refresh_id").distinct(), "refresh_id"
    ).select(
        "refresh_id",
        F.row_number().over(refresh_window).alias("step"),
        "fetched_at",
        F.lead("fetched_at").over(refresh_window).alias("next_fetched_at"),
    )
    listings = records.filter(F.col("store_id").isNotNull()).select(
        "refresh_id", *STORE_COLUMNS
    )
    listings = join_lookup(
        first_per_key(listings, ["store_id", "refresh_id"], STORE_TEXT_COLUMNS),
        snapshots,
        ["refresh_id"],
    )

    def build_listing(step: Column) -> Column:
        return F.struct(step.alias("step"), *STORE_TEXT_COLUMNS)

    store_window = Window.partitionBy("store_id").orderBy("step")
    is_same_version = (
        F.lag(build_listing(F.col("step") + 1))
        .over(store_window)
        .eqNullSafe(build_listing(F.col("step")))
    )
    return (
        listings.withColumn("begins", ~is_same_version)
        .withColumn("version_no", F.count_if("begins").over(store_window).cast("int"))
        .groupBy("store_id", "version_no", *STORE_TEXT_COLUMNS)
        .agg(
            F.min_by("fetched_at", "step").alias("valid_from"),
            F.max_by("next_fetched_at", "step").alias("valid_to"),
        )
    )


def identity_drift(stored: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each name and region in a store's stored rows, and whether they match the current store list."""
    identity_cols = ["store_id", "store_name", "region"]
    stored_identities = stored.groupBy(*identity_cols).agg(
        F.min("obs_date").alias("first_day"),
        F.max("obs_date").alias("last_day"),
        F.count_distinct("obs_date").alias("n_days"),
        F.count("*").alias("n_rows"),
    )
    listed_ids = store_ids(stores).withColumn("listed", F.lit(True))
    listed_identities = stores.select(
        F.struct(*identity_cols).alias("identity"), F.lit(True).alias("current")
    ).distinct()
    status = (
        F.when(F.col("current"), "current")
        .when(F.col("listed"), "outdated")
        .otherwise("unlisted")
    )
    return (
        join_lookup(stored_identities, listed_ids, ["store_id"], "left")
        .withColumn("identity", F.struct(*identity_cols))
        .join(listed_identities, "identity", "left")
        .select(*stored_identities.columns, status.alias("standing"))
    )


def openings_by_month(stores: DataFrame, open_dates: DataFrame) -> DataFrame:
    """Count store openings per region and month, with a running total per region."""
    openings = (
        deduplicate_stores(stores)
        .join(open_dates, "store_id")
        .groupBy("region", F.trunc("earliest_date", "month").alias("month_start"))
        .agg(F.count("*").alias("n_opened"))
    )
    return openings.withColumn(
        "n_total",
        F.sum("n_opened").over(Window.partitionBy("region").orderBy("month_start")),
    )
