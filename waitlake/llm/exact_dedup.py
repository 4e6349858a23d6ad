"""Exact deduplication that drops heavy-hitter duplicates before the shuffle, using only built-in functions.

A Misra-Gries sketch finds candidate frequent digests. An exact count verifies them and selects a survivor for each.
The survivors are broadcast so that each task can drop their duplicates map-side. Only the remaining rows are shuffled
by digest, and no digest accounts for more than a small fraction of the rows.

Texts are compared with ASCII whitespace removed, so null, empty and blank texts form one group. Each group keeps the
row with the most code points, with ties broken by the smallest ID. Identical rows are reduced to one.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlake.llm.documents import stored, tie_break_key
from waitlake.operators.skew import top_per_key

SKETCH_COUNTERS = 10_000
MIN_HEAVY_HITTER_COPIES = 16

_MERGE_TASKS = 64


def flag_exact_duplicates(
    docs: DataFrame,
    n_counters: int = SKETCH_COUNTERS,
    min_copies: int = MIN_HEAVY_HITTER_COPIES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (the survivor's ID), ``group_size``, ``kept`` and ``text_sha256`` for each row.

    ``n_counters`` and ``min_copies`` are passed to ``find_heavy_hitter_survivors``. They affect the query plan but
    never the result.
    """
    digests = stored(docs.select(*_digest_and_sort_key()))
    flagged = _flag_heavy_hitter_duplicates(
        digests, find_heavy_hitter_survivors(digests, n_counters, min_copies)
    )
    heavy_hitter_duplicates = flagged.filter("beaten").withColumn("kept", F.lit(False))

    rank_window = Window.partitionBy("digest").orderBy("claim")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = flagged.filter("NOT beaten").withColumns(
        {
            "winner": F.first("claim").over(group_window),
            "group_size": F.coalesce("group_size", F.count("*").over(group_window)),
            "kept": F.row_number().over(rank_window) == 1,
        }
    )
    return heavy_hitter_duplicates.unionByName(ranked).select(
        "claim.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    n_counters: int = SKETCH_COUNTERS,
    min_copies: int = MIN_HEAVY_HITTER_COPIES,
) -> DataFrame:
    """Drop exact duplicates, preserving all columns. The texts of heavy-hitter duplicates are not shuffled."""
    survivors = find_heavy_hitter_survivors(
        stored(docs.select(*_digest_and_sort_key())), n_counters, min_copies
    )
    rows = docs.select(*_digest_and_sort_key(), F.struct("*").alias("row"))
    remaining = _flag_heavy_hitter_duplicates(rows, survivors).filter("NOT beaten")
    return top_per_key(
        remaining, ["digest"], ["claim", tie_break_key()], 1, "place"
    ).select("row.*")


def find_frequent_digests(digests: DataFrame, n_counters: int) -> DataFrame:
    """Return up to ``n_counters`` candidates, including every ``digest`` in more than ``7 / n_counters`` of the rows.

    Spark's top-k aggregate is the mergeable form of the Misra-Gries sketch (Anderson et al., 2017): when a task's
    counters are full, it decrements them all and evicts those that reach zero. Only sketches are shuffled. They are
    merged in two stages so that no single task receives them all.
    """
    sketches = digests.groupBy(F.spark_partition_id() % _MERGE_TASKS).agg(
        F.expr(f"approx_top_k_accumulate(digest, {n_counters:d})").alias("summary")
    )
    # Group by a constant: in a global aggregate, a task with no rows emits an empty buffer that Spark cannot serialize.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(summary, {n_counters:d})").alias("summary")
    )
    candidates = merged.select(
        F.inline(F.expr(f"approx_top_k_estimate(summary, {n_counters:d})"))
    )
    return candidates.select(F.col("item").alias("digest"))


def find_heavy_hitter_survivors(
    digests: DataFrame, n_counters: int, min_copies: int
) -> DataFrame:
    """Return the exact ``group_size`` and survivor (``winner``) of each frequent digest with at least ``min_copies`` rows."""
    candidates = digests.join(
        F.broadcast(find_frequent_digests(digests, n_counters)), "digest", "left_semi"
    )
    groups = candidates.groupBy("digest").agg(
        F.count("*").alias("group_size"), F.min("claim").alias("winner")
    )
    return stored(groups.filter(F.col("group_size") >= min_copies))


def _digest_and_sort_key() -> tuple[Column, Column]:
    """Return the SHA-256 of the text with whitespace removed, and a sort key that ranks the survivor first."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc_id = F.col("doc_id").cast("long")
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), string.whitespace, text
    )
    sort_key = F.struct(
        (-F.length(text)).alias("shortness"),
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
    )
    return F.sha2(normalized, 256).alias("digest"), sort_key.alias("claim")


def _flag_heavy_hitter_duplicates(rows: DataFrame, survivors: DataFrame) -> DataFrame:
    """Add a ``beaten`` flag for rows that rank below their digest's survivor.

    ``survivors`` has at most one row per sketch counter, so it is safe to broadcast.
    """
    joined = rows.join(F.broadcast(survivors), "digest", "left")
    return joined.withColumn(
        "beaten", F.coalesce(F.col("claim") != F.col("winner"), F.lit(False))
    )
