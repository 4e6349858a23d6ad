"""Audit stored store-days against refetched single-day responses.

Each response is used as received, without date assignment or deduplication, and compared with the stored rows by
position. Each store-day's rows are first collected into an array, so the join handles one row per store-day and the
comparison runs within that row.

A store-day's verdict is the first of these that applies:

``no_answer``        no usable response has landed
``ghost``            the source has no data for it
``ragged``           the response's arrays are misaligned
``length_mismatch``  the stored row count differs from the number of readings
``cell_mismatch``    a time or metric does not match, see ``functions.values``
``pass``             everything matches
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlake.functions.columns import all_of, with_pushdown_barrier, or_zero
from waitlake.functions.values import finite_or_null, numbers_match, texts_match
from waitlake.operators.layout import repartition_by_day_bucket
from waitlake.operators.merge import LANDING_ORDER, replace_nan_with_null
from waitlake.operators.responses import decode, latest_answers, undated_readings
from waitlake.operators.skew import (
    ROW_WEIGHT_COLUMN,
    broadcast_if_small,
    repartition_by_keys,
    last_per_key,
    join_lookup,
    never_broadcast,
    apply_with_skew_split,
    required_task_count,
)
from waitlake.schemas import METRICS, READING_KEY, STORE_DAY_KEY
from waitlake.session import materialize

COMPARED_COLUMNS = ["time", *METRICS]

# The row types that a repair unions, in their sort order within a store-day.
_CHANGE, _STORED, _SOURCE = range(3)


def decode_audit_answers(
    audit_responses: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Decode the responses and return the latest answer for each store-day that has one.

    If ``stored`` is given, the responses are co-partitioned with it before decoding. A raw body is much smaller than
    its decoded arrays, and the comparison needs no further shuffle.
    """

    def decode_latest(responses: DataFrame) -> DataFrame:
        return latest_answers(decode(responses).drop("body"), STORE_DAY_KEY)

    if stored is None or not (n_tasks := _series_task_count(stored)):
        return decode_latest(audit_responses)
    return apply_with_skew_split(
        audit_responses,
        STORE_DAY_KEY,
        lambda df, is_hot: decode_latest(
            df if is_hot else repartition_by_keys(df, STORE_DAY_KEY, n_tasks)
        ),
    )


def _series_task_count(stored: DataFrame) -> int | None:
    return required_task_count(stored.sparkSession, stored.count())


def _stored_series(stored: DataFrame, decoded: DataFrame) -> DataFrame:
    """Aggregate each store-day into a ``stored_rows`` count and a ``series`` array of its rows in stored order.

    Hot keys are only counted, unless a response has the same number of readings. That response fit in a single row,
    so the series is then safe to collect as well.
    """

    def build_series(df: DataFrame, is_hot: bool) -> DataFrame:
        if not is_hot:
            return _collect_series(
                repartition_by_keys(df, STORE_DAY_KEY, _series_task_count(stored))
            )
        stored_counts = materialize(
            df.groupBy(*STORE_DAY_KEY).agg(F.count("*").alias("stored_rows"))
        )
        source_counts = join_lookup(
            decoded, broadcast_if_small(stored_counts), STORE_DAY_KEY, "left_semi"
        )
        source_counts = source_counts.select(
            *STORE_DAY_KEY, F.col("n_times").alias("stored_rows")
        ).distinct()
        oversized = materialize(
            stored_counts.join(source_counts, stored_counts.columns, "left_anti")
        )
        comparable = join_lookup(
            df, broadcast_if_small(oversized), STORE_DAY_KEY, "left_anti"
        )
        return _collect_series(comparable).unionByName(
            oversized, allowMissingColumns=True
        )

    return apply_with_skew_split(stored, STORE_DAY_KEY, build_series)


def _collect_series(stored: DataFrame) -> DataFrame:
    rows = replace_nan_with_null(stored).select(
        *STORE_DAY_KEY, F.struct("row_no", "obs_time", *METRICS).alias("row")
    )
    return rows.groupBy(*STORE_DAY_KEY).agg(
        F.count("*").alias("stored_rows"),
        F.sort_array(F.collect_list("row")).alias("series"),
    )


def _cell_matches(column: str, pos: Column) -> Column:
    row = F.get("series", pos)
    if column == "time":
        return texts_match(row["obs_time"], F.get("times", pos))
    return numbers_match(row[column], F.get(F.col("numbers")[column], pos))


@cache
def _differing_positions() -> Column:
    """Return the positions at which a series and its response differ, or null if they cannot be aligned."""
    comparable = F.col("state").isin("ok", "bad_value") & (
        F.col("stored_rows") == F.col("n_times")
    )
    positions = F.sequence(F.lit(0), F.col("n_times") - 1)
    differing = F.filter(
        positions,
        lambda pos: ~all_of(_cell_matches(name, pos) for name in COMPARED_COLUMNS),
    )
    # Fast path: most store-days are identical to the source, and array equality is much cheaper than per-cell checks.
    series = F.col("series")
    numbers = F.col("numbers")
    metrics_equal = all_of(
        series[metric].cast("array<double>") == numbers[metric] for metric in METRICS
    )
    identical = (series["obs_time"] == F.col("times")) & metrics_equal
    return with_pushdown_barrier(
        F.when(comparable, F.when(identical, F.array()).otherwise(differing))
    )


@cache
def _differing_cells() -> Column:
    """Return the mismatched cells at the ``differing`` positions, in order."""

    def build_cell_diff(name: str, pos: Column) -> Column:
        row = F.get("series", pos)
        null_double = F.lit(None).cast("double")
        is_time = name == "time"
        return F.struct(
            pos.alias("pos"),
            F.lit(name).alias("column_name"),
            row["obs_time"].alias("stored_time"),
            F.get("times", pos).alias("source_time"),
            (null_double if is_time else row[name].cast("double")).alias(
                "stored_value"
            ),
            (
                null_double
                if is_time
                else finite_or_null(F.get(F.col("numbers")[name], pos))
            ).alias("source_value"),
        )

    def find_diffs_at(pos: Column) -> Column:
        cells = (
            F.when(~_cell_matches(name, pos), build_cell_diff(name, pos))
            for name in COMPARED_COLUMNS
        )
        return F.array_compact(F.array(*cells))

    return F.flatten(F.transform("differing", find_diffs_at))


def _with_verdict(joined: DataFrame) -> DataFrame:
    """Add ``differing`` and ``verdict`` to rows that hold a series and a decoded response."""
    verdict = (
        F.when(F.col("state").isNull(), "no_answer")
        .when(F.col("state") == "empty", "ghost")
        .when(F.col("state") == "ragged", "ragged")
        .when(F.col("differing").isNull(), "length_mismatch")
        .when(F.size("differing") > 0, "cell_mismatch")
        .otherwise("pass")
    )
    return joined.withColumn("differing", _differing_positions()).withColumn(
        "verdict", verdict
    )


def _compare_store_days(stored: DataFrame, answers: DataFrame) -> DataFrame:
    """Join each stored store-day's series to its answer and add the verdict."""
    return _with_verdict(
        _stored_series(stored, answers).join(
            never_broadcast(answers), STORE_DAY_KEY, "left"
        )
    )


def verdicts(stored: DataFrame, answers: DataFrame) -> DataFrame:
    """Return one verdict per stored store-day, with the position, column and both values of the first mismatch."""

    def format_value(side: str) -> Column:
        number = F.col(f"cell.{side}_value").cast("string")
        return F.when(
            F.col("cell.column_name") == "time", F.col(f"cell.{side}_time")
        ).otherwise(number)

    return (
        _compare_store_days(stored, answers)
        .withColumn("differing", F.slice("differing", 1, 1))
        .withColumn("cell", F.get(_differing_cells(), 0))
        .select(
            "obs_date",
            "store_id",
            "stored_rows",
            F.when(F.col("state") != "ragged", F.col("n_times"))
            .cast("bigint")
            .alias("source_rows"),
            "verdict",
            F.get("differing", 0).alias("first_pos"),
            F.col("cell.column_name").alias("first_column"),
            format_value("stored").alias("stored_value"),
            format_value("source").alias("source_value"),
        )
    )


def verdicts_for_store_days(
    store_days: DataFrame, stored: DataFrame, audit_responses: DataFrame
) -> DataFrame:
    """Compute ``verdicts`` for a sample of store-days, decoding only their responses."""
    keys = broadcast_if_small(store_days.select(*STORE_DAY_KEY))
    answers = decode_audit_answers(
        join_lookup(audit_responses, keys, STORE_DAY_KEY, "left_semi")
    )
    return verdicts(join_lookup(stored, keys, STORE_DAY_KEY, "left_semi"), answers)


def response_verdicts(stored: DataFrame, audit_responses: DataFrame) -> DataFrame:
    """Return one verdict per response, including retries.

    Two additional verdicts take precedence over the others: ``source_failed`` and ``not_stored``.
    """
    decoded = decode(audit_responses).drop("body")
    verdict = F.when(F.col("state") == "failed", "source_failed").when(
        F.col("stored_rows").isNull(), "not_stored"
    )
    series = never_broadcast(_stored_series(stored, decoded))
    return _with_verdict(join_lookup(decoded, series, STORE_DAY_KEY, "left")).select(
        "arrival",
        *STORE_DAY_KEY,
        or_zero("stored_rows"),
        verdict.otherwise(F.col("verdict")).alias("verdict"),
    )


def find_row_count_mismatches(stored: DataFrame, answers: DataFrame) -> DataFrame:
    """Return store-days with a ``ghost`` or ``length_mismatch`` verdict, using only the key columns of ``stored``."""
    stored_counts = stored.groupBy("obs_date", "store_id").agg(
        F.count("*").alias("stored_rows")
    )
    source_counts = answers.filter("state != 'ragged'").withColumn(
        "source_rows", F.col("n_times").cast("bigint")
    )
    verdict = F.when(F.col("source_rows") == 0, "ghost").otherwise("length_mismatch")
    mismatches = stored_counts.join(source_counts, STORE_DAY_KEY).filter(
        "stored_rows != source_rows"
    )
    return mismatches.select(
        *stored_counts.columns, "source_rows", verdict.alias("verdict")
    )


def cell_diffs(stored: DataFrame, answers: DataFrame) -> DataFrame:
    """Return one row per mismatched cell, for store-days whose stored and source row counts are equal."""
    return _compare_store_days(stored, answers).select(
        "obs_date", "store_id", F.inline(_differing_cells())
    )


def verdict_aggregates() -> list[Column]:
    """Return aggregates for the number of store-days tested, passed and failed, and whether all passed."""
    passed = F.col("verdict") == "pass"
    return [
        F.count("*").alias("n_tested"),
        F.count_if(passed).alias("n_passed"),
        F.count_if(~passed).alias("n_failed"),
        (F.count_if(~passed) == 0).alias("all_clear"),
    ]


def summarize_verdicts_by_day(store_day_verdicts: DataFrame) -> DataFrame:
    """Return verdict counts per day, plus a grand total row with a null date, even if nothing was tested."""
    per_day = materialize(
        store_day_verdicts.groupBy("obs_date").agg(*verdict_aggregates())
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ["n_tested", "n_passed", "n_failed"]
    )
    overall = per_day.agg(*totals).withColumn("all_clear", F.col("n_failed") == 0)
    return per_day.unionByName(overall, allowMissingColumns=True)


def reconcile(stored: DataFrame, answers: DataFrame) -> DataFrame:
    """Compare by time string instead of position, for every store-day with an ``ok`` answer, stored or not.

    Each side is deduplicated to its last entry per time. Store-days that match completely are omitted.
    """
    stored_readings = replace_nan_with_null(stored).select(
        *READING_KEY, "row_no", *METRICS
    )
    combined = undated_readings(answers, STORE_DAY_KEY).unionByName(
        stored_readings, allowMissingColumns=True
    )
    in_source = F.col("n_source") > 0
    in_storage = F.col("n_stored") > 0
    matches = all_of(
        numbers_match(F.max_by(metric, "pos"), F.max_by(metric, "row_no"))
        for metric in METRICS
    )

    def compare_readings(df: DataFrame, is_hot: bool) -> DataFrame:
        df = df if is_hot else df.repartition(*STORE_DAY_KEY)
        return (
            df.groupBy(*READING_KEY)
            .agg(
                F.count("pos").alias("n_source"),
                F.count("row_no").alias("n_stored"),
                matches.alias("matches"),
            )
            .withColumn("same", F.when(in_source & in_storage, F.col("matches")))
            .groupBy("obs_date", "store_id")
            .agg(
                (~F.bool_or(in_storage)).alias("never_saved"),
                F.count_if(~in_storage).alias("only_source"),
                F.count_if(~in_source).alias("only_stored"),
                F.count_if(~F.col("same")).alias("n_differing"),
                F.count_if("same").alias("n_same"),
                F.bool_or(in_source).alias("answered"),
            )
        )

    store_days = apply_with_skew_split(
        combined, STORE_DAY_KEY, compare_readings, counted=stored
    )
    return store_days.filter(
        "answered AND only_source + only_stored + n_differing > 0"
    ).drop("answered")


def repairs(stored: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the store-days to repair, with their answers and an ``action``.

    The action is ``deleted`` if the source has no data, and ``replaced`` for a mismatch with an ``ok`` answer.
    """
    mismatch = (F.col("state") == "ok") & (F.col("verdict") != "pass")
    action = F.when(F.col("verdict") == "ghost", "deleted").when(mismatch, "replaced")
    changes = (
        _compare_store_days(stored, answers)
        .withColumn("action", action)
        .filter(F.col("action").isNotNull())
    )
    return changes.select(
        *STORE_DAY_KEY, "action", "stored_rows", "state", "n_times", "times", *METRICS
    )


def apply_repairs(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace the store-days in ``changes`` with their source rows, if any, and keep all other stored rows.

    Source rows inherit the store name and region of the last row they replace. ``stored`` and the result have the daily
    table's columns. Any number of changes is applied in the same shuffle that partitions the output files.
    """
    store_columns = ["store_name", "region"]
    weights = changes.select(
        *STORE_DAY_KEY, (F.col("n_times") + 1).alias(ROW_WEIGHT_COLUMN)
    )
    weights = weights.unionByName(
        stored.select(*STORE_DAY_KEY, F.lit(1).alias(ROW_WEIGHT_COLUMN))
    )
    combined = (
        stored.drop("row_no")
        .withColumn("kind", F.lit(_STORED))
        .unionByName(
            changes.select(*STORE_DAY_KEY, F.lit(_CHANGE).alias("kind")),
            allowMissingColumns=True,
        )
        .unionByName(
            undated_readings(changes, STORE_DAY_KEY).withColumn("kind", F.lit(_SOURCE)),
            allowMissingColumns=True,
        )
    )
    kind = F.col("kind")

    def repair_with_joins(df: DataFrame) -> DataFrame:
        existing = df.filter(kind == _STORED)
        incoming = df.filter(kind == _SOURCE).drop(*store_columns)
        changed_keys = broadcast_if_small(
            df.filter(kind == _CHANGE).select(*STORE_DAY_KEY)
        )
        last_stored = last_per_key(
            join_lookup(existing, changed_keys, STORE_DAY_KEY, "left_semi"),
            STORE_DAY_KEY,
            LANDING_ORDER,
        )
        enriched = join_lookup(
            incoming,
            last_stored.select(*STORE_DAY_KEY, *store_columns),
            STORE_DAY_KEY,
            "left",
        )
        repaired = join_lookup(
            existing, changed_keys, STORE_DAY_KEY, "left_anti"
        ).unionByName(enriched)
        return repaired.drop("kind").hint("rebalance", "obs_date")

    def repair_with_window(df: DataFrame) -> DataFrame:
        store_day_window = Window.partitionBy("obs_date", "store_id", "bucket").orderBy(
            kind, *LANDING_ORDER
        )
        running_window = store_day_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        last_stored = F.last(
            F.when(kind == _STORED, F.struct(*store_columns)), ignorenulls=True
        )
        return (
            repartition_by_day_bucket(df, F.xxhash64(*STORE_DAY_KEY), weights)
            .withColumns(
                {
                    "changed": F.first(kind).over(running_window) == _CHANGE,
                    "last": last_stored.over(running_window),
                }
            )
            .filter((kind == _SOURCE) | ~F.col("changed"))
            .withColumns({name: F.col("last")[name] for name in store_columns})
            .drop("kind", "bucket", "changed", "last")
        )

    return apply_with_skew_split(
        combined,
        STORE_DAY_KEY,
        lambda df, is_hot: repair_with_joins(df) if is_hot else repair_with_window(df),
        weights,
    )
