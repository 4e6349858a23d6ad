"""Parse and validate the small legacy CSV files, ``<date>/<region>_<store id>_<store name>.csv``.

The input has one row per file. Each file is assigned exactly one state:

``ignored``      the path does not match the pattern, or the directory name does not start with ``202``
``bad_name``     the directory name is not a valid date, or the store id is not numeric
``bad_content``  missing header, empty or duplicate column name, unclosed quote, too many fields, or invalid value
``ok``           anything else; columns may be missing, unknown or reordered, and lines may omit trailing fields
"""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlake.functions.columns import any_of, with_pushdown_barrier, or_zero
from waitlake.functions.csv_text import csv_fields, split_csv_lines
from waitlake.functions.dates import parse_iso_date
from waitlake.functions.values import empty_to_null, is_bad_value, parse_metric
from waitlake.operators.merge import replace_nan_with_null
from waitlake.operators.skew import running_total
from waitlake.schemas import METRICS, STORE_DAY_KEY, WAIT_COLUMNS

CORE_COLUMNS = ["time", *METRICS]
REJECTED_STATES = ["bad_name", "bad_content"]

# Capture groups: directory, region, store id, store name. The name may contain underscores.
_PATH = r"\A(202[^/]*)/([^/_]*)_([^/_]*)_([^/]*)\.csv\z"
_STORE_ID = r"\A[0-9]{1,18}\z"
# A DOUBLE represents integers of up to 15 digits exactly.
_PLAIN_WAIT = r"-?[0-9]{1,15}+(?:\.0*+)?"
_PLAIN_COUNT = r"-?[0-9]{1,15}+(?:\.[0-9]*+)?"


def with_path_identity(files: DataFrame) -> DataFrame:
    """Extract ``obs_date``, ``region``, ``store_id`` and ``store_name`` from the path; all null if it is invalid.

    File content is not accessed, so callers can filter by date before parsing it.
    """
    directory, region, store_id, store_name = (
        F.regexp_extract("file_path", _PATH, group) for group in range(1, 5)
    )
    day = F.when(store_id.rlike(_STORE_ID), parse_iso_date(directory))
    is_valid = F.col("obs_date").isNotNull()
    return files.withColumn("obs_date", with_pushdown_barrier(day)).withColumns(
        {
            "region": F.when(is_valid, region),
            "store_id": F.when(is_valid, store_id.try_cast("bigint")),
            "store_name": F.when(is_valid, store_name),
        }
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse the content of the files returned by ``with_path_identity``, adding these columns:

    ``state``     see the module docstring
    ``header``    the column names
    ``records``   the fields of each data line
    ``times``     the ``time`` column as an array
    each metric   its values as a typed array

    As a fast path, a column of plain numbers is validated with one regex match and cast as an array. Other columns
    fall back to parsing each field.
    """
    for columns in _parsing_steps():
        files = files.withColumns(columns)
    return files.drop("_lines", "_places", "_texts", "_plain")


@cache
def _parsing_steps() -> list[dict[str, Column]]:
    header = F.col("header")
    raw_values = F.col("_texts")
    plain_flags = F.col("_plain")

    def build_struct(names: list[str], build_field: Callable[[str], Column]) -> Column:
        return with_pushdown_barrier(
            F.struct(*(build_field(name).alias(name) for name in names))
        )

    def extract_column(name: str) -> Column:
        return F.transform(
            "records",
            lambda fields: empty_to_null(F.get(fields, F.col("_places")[name])),
        )

    def is_plain_numeric(metric: str) -> Column:
        number_pattern = _PLAIN_WAIT if metric in WAIT_COLUMNS else _PLAIN_COUNT
        return F.array_join(raw_values[metric], "\n").rlike(
            rf"\A(?:{number_pattern}(?:\n|\z))*+\z"
        )

    def has_bad_value(metric: str) -> Column:
        return ~plain_flags[metric] & F.exists(
            raw_values[metric], partial(is_bad_value, metric)
        )

    def parse_values(metric: str) -> Column:
        doubles = raw_values[metric].try_cast("array<double>")
        fast_path = (
            doubles.try_cast("array<bigint>") if metric in WAIT_COLUMNS else doubles
        )
        return F.when(plain_flags[metric], fast_path).otherwise(
            F.transform(raw_values[metric], partial(parse_metric, metric))
        )

    has_bad_header = (
        header.isNull()
        | F.array_contains(header, "")
        | (F.size(F.array_distinct(header)) < F.size(header))
    )
    has_bad_line = F.exists(
        "records", lambda fields: fields.isNull() | (F.size(fields) > F.size(header))
    )
    state = (
        F.when(~F.col("file_path").rlike(_PATH), "ignored")
        .when(F.col("obs_date").isNull(), "bad_name")
        .when(
            has_bad_header | has_bad_line | any_of(map(has_bad_value, METRICS)),
            "bad_content",
        )
        .otherwise("ok")
    )
    return [
        {
            "_lines": F.when(
                F.col("obs_date").isNotNull(),
                F.transform(split_csv_lines(F.col("content")), csv_fields),
            )
        },
        {
            "header": F.get("_lines", 0),
            "records": F.slice("_lines", 2, F.array_size("_lines")),
        },
        {
            "_places": build_struct(
                CORE_COLUMNS,
                lambda name: (F.array_position(header, name) - 1).cast("int"),
            )
        },
        {"_texts": build_struct(METRICS, extract_column)},
        {"_plain": build_struct(METRICS, is_plain_numeric)},
        {"state": with_pushdown_barrier(state)},
        {
            "times": extract_column("time"),
            **{metric: parse_values(metric) for metric in METRICS},
        },
    ]


def is_ok() -> Column:
    return F.col("state") == "ok"


def is_rejected() -> Column:
    return F.col("state").isin(REJECTED_STATES)


def parse_data_lines(valid_files: DataFrame, *keep: str) -> DataFrame:
    """Return one typed row per data line, indexed by ``line_no``, with unknown columns in the ``extra_fields`` map."""

    def extract_extra_fields(fields: Column) -> Column:
        field_map = F.map_from_entries(F.arrays_zip("header", fields))
        return F.map_filter(
            field_map, lambda name, value: ~name.isin(CORE_COLUMNS) & (value != "")
        )

    has_extra_cols = F.exists("header", lambda name: ~name.isin(CORE_COLUMNS))
    lines = F.arrays_zip(
        F.col("times").alias("obs_time"),
        *METRICS,
        F.when(has_extra_cols, F.transform("records", extract_extra_fields))
        .otherwise(F.array())
        .alias("extra_fields"),
    )
    file_cols = ["obs_date", "region", "store_id", "store_name", *keep]
    exploded = valid_files.select(
        *file_cols, F.posexplode(lines).alias("line_no", "line")
    )
    return exploded.select(*file_cols, "line_no", "line.*")


def to_daily_rows(valid_files: DataFrame, *keep: str) -> DataFrame:
    """Convert data lines to daily table rows. ``pos`` orders each store-day by file path, then line number."""
    n_lines = F.size("records")
    with_offsets = running_total(
        valid_files, STORE_DAY_KEY, ["file_path"], n_lines, "lines_so_far"
    )
    lines = parse_data_lines(
        with_offsets.withColumn("first_pos", F.col("lines_so_far") - n_lines),
        "first_pos",
        *keep,
    )
    return lines.withColumn("pos", F.col("first_pos") + F.col("line_no")).drop(
        "first_pos", "line_no"
    )


def reconcile_files(parsed_files: DataFrame, written_rows: DataFrame) -> DataFrame:
    """Reconcile each file's lines against ``written_rows``, joining on store-day and ``pos``.

    Return each file's ``state`` with the ``n_rows`` and ``wait_sum`` of its matched rows. ``n_lost`` counts the lines
    that are unmatched or whose matched row has a different time or metrics.
    """
    join_keys = [*STORE_DAY_KEY, "pos"]
    values = F.struct("obs_time", *METRICS)
    lines = to_daily_rows(parsed_files.filter(is_ok()), "file_path").select(
        "file_path", *join_keys, values.alias("line")
    )
    file_stats = (
        lines.join(
            written_rows.select(*join_keys, values.alias("row")), join_keys, "left"
        )
        .groupBy("file_path")
        .agg(
            F.count("row").alias("n_rows"),
            F.sum("row.wait_data").alias("wait_sum"),
            F.count_if(~F.col("line").eqNullSafe(F.col("row"))).alias("n_lost"),
        )
    )
    files = parsed_files.select("file_path", "state").join(
        file_stats, "file_path", "left"
    )
    return files.select(
        "file_path", "state", or_zero("n_rows"), "wait_sum", or_zero("n_lost")
    )


def extra_fields_text(extra_fields: Column) -> Column:
    """Serialize the map as ``;``-separated ``name=value`` pairs sorted by name, or null if it is empty."""
    entries = F.sort_array(F.map_entries(extra_fields))
    pairs = F.transform(
        entries, lambda entry: F.concat_ws("=", entry["key"], entry["value"])
    )
    return F.when(F.size(extra_fields) > 0, F.array_join(pairs, ";"))


def header_drift(valid_files: DataFrame) -> DataFrame:
    """Report schema drift: per day and column, count the files with and without it and its non-empty values."""

    def profile_column(name: Column, index: Column) -> Column:
        n_values = F.size(
            F.filter("records", lambda fields: F.get(fields, index) != "")
        )
        return F.struct(
            name.alias("column_name"),
            n_values.alias("n_values"),
            (index == 0).alias("first"),
        )

    column_stats = (
        valid_files.select("obs_date", F.inline(F.transform("header", profile_column)))
        .groupBy("obs_date", "column_name")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("n_values").alias("n_values"),
            F.count_if("first").alias("n_first"),
        )
    )
    # Every file has exactly one first column, so summing n_first gives the day's file count.
    daily_file_count = F.sum("n_first").over(Window.partitionBy("obs_date"))
    return column_stats.select(
        "obs_date",
        "column_name",
        F.col("column_name").isin(CORE_COLUMNS).alias("is_core"),
        "n_files",
        (daily_file_count - F.col("n_files")).alias("n_files_without"),
        "n_values",
    )


def compare_with_stored(valid_files: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the missing and extra stored rows for each store-day with a legacy file, including duplicates."""
    compare_cols = [*STORE_DAY_KEY, "obs_time", *METRICS]
    n_legacy, n_stored = F.col("line"), F.col("row")
    return (
        valid_files.select(*STORE_DAY_KEY, F.lit(1).alias("file"))
        .unionByName(
            parse_data_lines(valid_files).select(*compare_cols, F.lit(1).alias("line")),
            allowMissingColumns=True,
        )
        .unionByName(
            replace_nan_with_null(stored).select(*compare_cols, F.lit(1).alias("row")),
            allowMissingColumns=True,
        )
        .groupBy(*compare_cols)
        .agg(*(F.count(name).alias(name) for name in ["file", "line", "row"]))
        .groupBy("obs_date", "store_id")
        .agg(
            F.sum("file").alias("n_files"),
            F.sum(n_legacy).alias("legacy_rows"),
            F.sum(n_stored).alias("stored_rows"),
            F.sum(n_legacy - F.least(n_legacy, n_stored)).alias("missing_rows"),
            F.sum(n_stored - F.least(n_legacy, n_stored)).alias("extra_rows"),
        )
        .filter("n_files > 0")
        .drop("n_files")
        .withColumn("safe_to_delete", F.col("missing_rows") == 0)
    )
