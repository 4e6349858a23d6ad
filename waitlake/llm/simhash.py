"""Near-duplicate detection by SimHash, using Golay codes to find fingerprints within a small Hamming distance.

Fingerprints are deduplicated and then self-joined on their fuzzy keys. Candidate pairs are verified by Hamming
distance, and the resulting edges are grouped into connected components.

A text without words has fingerprint zero and is matched like any other, so null, empty and blank texts belong to one
component. Duplicate rows also share a component.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlake.llm.blocks import to_byte_strings, iter_text_blocks
from waitlake.llm.documents import KEY_DDL, keep_one_per_key, to_keyed_texts, stored
from waitlake.llm.golay import compute_fuzzy_keys
from waitlake.operators.lineage import connected_components
from waitlake.operators.skew import join_lookup, never_broadcast, top_per_key

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET = 16

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, BIGINT ``fingerprint`` and ``component_id`` (the smallest id in its component)."""
    members = _with_component_roots(docs, shingle_words, max_distance)
    component_ids = members.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return join_lookup(members, never_broadcast(component_ids), ["root"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest id and preserving all columns."""
    members = _with_component_roots(docs, shingle_words, max_distance)
    representatives = top_per_key(
        members, ["root"], [F.asc_nulls_last("key.doc_id"), "key.variant"], 1, "place"
    )
    return keep_one_per_key(docs, representatives.select("key"))


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of ``text``: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased first, and repeated shingles count each time. A text with fewer than
    ``shingle_words`` words is a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``key`` and SimHash ``fingerprint`` of each row."""

    def fingerprint_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            fingerprints = [
                simhash(text, shingle_words) for text in to_byte_strings(block["text"])
            ]
            yield pa.record_batch(
                {"key": block["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
            )

    return to_keyed_texts(docs).mapInArrow(
        fingerprint_blocks, f"{KEY_DDL}, fingerprint long"
    )


def find_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET,
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect all ``fingerprint`` values within ``max_distance`` bits.

    Buckets with more than ``max_bucket_size`` fingerprints are split, without losing matches, instead of self-joined.
    This bounds the work per fingerprint regardless of how dense a cluster of near-duplicates is.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The keys find fingerprints within {MAX_DISTANCE} bits, not {max_distance}."
        )
    # Each row expands into many keys, so set the partition count to keep small partitions from being coalesced.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(num_partitions, F.xxhash64("fingerprint"))
    )
    entries = distinct.mapInArrow(_bucket_entries, "bucket long, fingerprint long")
    bucket_sizes = (
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    # Spark's size estimate ignores the expansion from fingerprints to entries, so it would try to broadcast them.
    candidates = stored(join_lookup(never_broadcast(entries), bucket_sizes, ["bucket"]))

    small_buckets = candidates.filter(F.col("size") <= max_bucket_size)
    left, right = (
        small_buckets.select("bucket", F.col("fingerprint").alias(name))
        for name in ("one", "other")
    )
    pairs = (
        left.join(never_broadcast(right), "bucket").filter("one < other").drop("bucket")
    )
    hot_bucket_members = (
        candidates.filter(F.col("size") > max_bucket_size)
        .select("fingerprint")
        .distinct()
    )
    return pairs.unionByName(_midpoint_star_edges(hot_bucket_members)).filter(
        _hamming_distance("one", "other") <= max_distance
    )


def _bucket_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        row_indices, keys = compute_fuzzy_keys(fingerprints)
        yield pa.record_batch(
            {"bucket": keys, "fingerprint": fingerprints[row_indices]}
        )


def _midpoint_star_edges(fingerprints: DataFrame) -> DataFrame:
    """Group fingerprints by every value within one bit, and connect each group (at most 65 members) to one hub."""
    flip_masks = F.array(
        F.lit(0).cast("long"),
        *(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64)),
    )
    probes = fingerprints.select("fingerprint", F.explode(flip_masks).alias("flip"))
    window = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    hub = F.first("fingerprint").over(window.orderBy(F.col("flip") != 0, "fingerprint"))
    return probes.select(F.col("fingerprint").alias("one"), hub.alias("other")).filter(
        "one != other"
    )


def _hamming_distance(left_col: str, right_col: str) -> Column:
    return F.bit_count(F.col(left_col).bitwiseXOR(F.col(right_col)))


def _with_component_roots(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``root`` (the smallest fingerprint in its component)."""
    fingerprints = stored(compute_fingerprints(docs, shingle_words))
    similar_pairs = find_similarity_edges(fingerprints, max_distance)
    edges = similar_pairs.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    )
    roots = connected_components(edges).select(
        F.col("high").alias("fingerprint"), F.col("low").alias("root")
    )
    members = join_lookup(fingerprints, never_broadcast(roots), ["fingerprint"], "left")
    return members.withColumn("root", F.coalesce("root", "fingerprint"))
