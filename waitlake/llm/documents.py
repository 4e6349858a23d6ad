"""Row keys for document tables, used to join results computed on narrow tables back to the full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlake.operators.skew import never_broadcast, top_per_key
from waitlake.session import materialize_via_parquet

_KEY_TYPE = "struct<doc_id: bigint, variant: bigint>"
KEY_DDL = f"key {_KEY_TYPE}"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def row_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ID.

    The key has exactly the type it is read back with. Otherwise a join would add a cast and an extra shuffle.
    """
    return F.struct("doc_id", F.xxhash64(text_bytes())).cast(_KEY_TYPE)


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``key`` and its ``text`` as bytes."""
    return docs.select(row_key().alias("key"), text_bytes().alias("text"))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select each row's ``key`` and nest its columns in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))


def tie_break_key() -> Column:
    """Return a deterministic sort key for ``row`` structs with the same ID and text, whatever their other field types."""
    return F.xxhash64(F.col("row").withField("text", F.lit("")).cast("string"))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom number between 0 and 1 that is stable across task retries."""
    return (F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) + 0.5) / (1 << 52)


def sample_prefilter(random_value: Column, sample_size: int, n_rows: Column) -> Column:
    """Return a predicate that keeps about ``2 * sample_size`` of ``n_rows`` rows.

    With high probability, these include the ``sample_size`` rows with the smallest ``random_value``.
    """
    return random_value * n_rows < 2 * sample_size + 50


def keep_one_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one document for each ``key`` in ``keys``."""
    distinct_rows = top_per_key(
        to_keyed_rows(docs), ["key"], [tie_break_key()], 1, "place"
    )
    return distinct_rows.join(never_broadcast(keys), "key", "left_semi").select("row.*")


def drop_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose ``key`` is in ``keys``."""
    return to_keyed_rows(docs).join(keys, "key", "left_anti").select("row.*")


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared directory.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics. Upstream shuffle
    files are released as soon as it is written instead of at the next garbage collection.
    """
    spark = rows.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_via_parquet(rows)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
