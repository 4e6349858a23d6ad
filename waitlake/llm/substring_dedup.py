"""Remove long repeated substrings using suffix arrays over a prefix-free parse of the corpus.

Suffixes with a long common prefix start in phrases that end with the same trigger. The suffix sort can therefore be
partitioned by trigger, and the work scales with the amount of distinct text rather than the number of duplicates:

1. Parse the texts, and shuffle only the fingerprints of each phrase's trigger and context.
2. Skip sorting for triggers that occur once (no repeats) or always have the same context (all suffixes repeat).
3. For the remaining triggers, fetch each distinct context once. Tasks build the suffix arrays of their dictionary and
   their parse, combine them, and emit the suffixes that match neither neighbour.
4. For hot triggers with too many contexts for one task, e.g. at boilerplate boundaries, shuffle individual suffixes.

Triggers and contexts are treated as equal if both 64-bit fingerprints match. Texts are processed as UTF-8 bytes, null
is treated as empty, and matches never span rows. Duplicate rows count as repeats of each other.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlake.llm.blocks import (
    to_byte_strings,
    concat_with_offsets,
    lengths_to_offsets,
    iter_text_blocks,
    find_true_runs,
)
from waitlake.llm.documents import KEY_DDL, to_keyed_texts, stored
from waitlake.llm.prefix_free import PrefixFreeParser
from waitlake.operators.skew import join_lookup, never_broadcast

MIN_LENGTH = 200
MAX_CONTEXTS = 512

_BLOCK_BYTES = 256 << 10
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH, max_contexts: int = MAX_CONTEXTS
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs at another position, in any row.

    All occurrences are removed, including overlapping ones. Each output row has ``doc_id``, ``n_bytes``, the maximal
    removed ``spans`` as half-open byte ranges, and the ``kept`` bytes. A span may split a multi-byte character.
    ``max_contexts`` caps the contexts per trigger sent to one task; it affects the query plan but never the result.
    """
    parser = PrefixFreeParser(min_length)
    texts = to_keyed_texts(docs)
    candidates = stored(_filter_shared_triggers(_parse_phrases(texts, parser)))
    contexts = _with_text(
        _distinct_contexts(candidates.filter("varies")), texts, min_length
    )
    is_hot = F.col("n_contexts") > max_contexts
    unique_suffixes = _find_unique_suffixes_by_sort(
        contexts.filter(~is_hot), parser
    ).unionByName(
        _find_unique_suffixes_by_grouping(contexts.filter(is_hot), min_length)
    )
    marks = candidates.select("key", "start", "n_suffixes", F.lit(1).alias("sign"))
    marks = marks.unionByName(unique_suffixes.withColumn("sign", F.lit(-1)))
    marks_per_text = marks.groupBy("key").agg(
        F.collect_set(F.struct("start", "n_suffixes", "sign")).alias("marks")
    )
    return _remove_marked_spans(
        texts.join(never_broadcast(marks_per_text), "key", "left"), min_length
    )


def _parse_phrases(texts: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Return one row per phrase with its ``start`` offset, ``n_suffixes``, and ``trigger`` and ``context`` hashes.

    Within a block, the first phrase with a given context holds the occurrence count in ``copies``. Later ones have a
    count of zero and are merged when consecutive, so periodic text produces a few rows instead of one per period.
    """

    def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        slices = map(data.__getitem__, map(slice, memoryview(starts), memoryview(ends)))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, slices), np.uint64, len(starts)
        ).view(np.int64)

    def parse_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            data, offsets = concat_with_offsets(to_byte_strings(block["text"]))
            text_indices, starts, trigger_starts, ends = parser.contexts(data, offsets)
            context_hashes = hash_slices(data, starts, ends)
            copies = np.zeros(len(text_indices), np.int32)
            _, first_indices, counts = np.unique(
                context_hashes, return_index=True, return_counts=True
            )
            copies[first_indices] = counts
            rows = np.flatnonzero(
                (copies > 0)
                | (np.roll(copies, 1) > 0)
                | (text_indices != np.roll(text_indices, 1))
            )
            yield pa.record_batch(
                {
                    "key": block["key"].take(text_indices[rows]),
                    "start": (starts - offsets[text_indices])[rows].astype(np.int32),
                    "n_suffixes": np.add.reduceat(
                        ends - starts - parser.depth + 1, rows
                    ).astype(np.int32),
                    "copies": copies[rows],
                    "trigger": hash_slices(
                        data, trigger_starts[rows], trigger_starts[rows] + parser.window
                    ),
                    "context": context_hashes[rows],
                }
            )

    return texts.mapInArrow(
        parse_blocks,
        f"{KEY_DDL}, start int, n_suffixes int, copies int, trigger long, context long",
    )


def _filter_shared_triggers(phrases: DataFrame) -> DataFrame:
    """Keep phrases whose trigger occurs more than once; ``varies`` flags triggers with multiple distinct contexts."""
    trigger_stats = phrases.groupBy("trigger").agg(
        F.sum("copies").alias("n_phrases"),
        (F.min("context") != F.max("context")).alias("varies"),
    )
    return join_lookup(
        phrases, trigger_stats.filter("n_phrases > 1").drop("n_phrases"), ["trigger"]
    )


def _distinct_contexts(phrases: DataFrame) -> DataFrame:
    """Return one location per distinct context, with its total ``copies`` and its trigger's ``n_contexts``."""
    location = F.min(F.struct("key", "start", "n_suffixes")).alias("place")
    contexts = (
        phrases.filter("copies > 0")
        .groupBy("trigger", "context")
        .agg(F.sum("copies").alias("copies"), location)
    )
    contexts = stored(contexts.select("trigger", "copies", "place.*"))
    return join_lookup(
        contexts,
        contexts.groupBy("trigger").agg(F.count("*").alias("n_contexts")),
        ["trigger"],
    )


def _with_text(contexts: DataFrame, texts: DataFrame, min_length: int) -> DataFrame:
    """Add the ``text`` of each context. This join shares its shuffle of the texts with the final span removal."""
    context_list = F.collect_list(
        F.struct("trigger", "copies", "n_contexts", "start", "n_suffixes")
    ).alias("wanted")
    joined = texts.join(
        never_broadcast(contexts.groupBy("key").agg(context_list)), "key"
    )

    def extract_contexts(full_text: Column) -> Column:
        def with_text(context: Column) -> Column:
            return context.withField(
                "text",
                F.substring(
                    full_text, context.start + 1, context.n_suffixes + min_length - 1
                ),
            )

        return F.transform("wanted", with_text)

    # The one-element array binds the text to a lambda variable, so it is not copied out of its row for each context.
    return joined.select(
        "key", F.inline(F.flatten(F.transform(F.array("text"), extract_contexts)))
    )


def _find_unique_suffixes_by_sort(
    contexts: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    """Find runs of suffixes that occur only once by sorting all suffixes of each trigger together."""

    def sort_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            keys, context_starts, n_suffixes, copies = (
                block["places"].flatten().flatten()
            )
            lengths = n_suffixes.to_numpy() + parser.depth - 1
            data = b"".join(to_byte_strings(block["text"]))
            offsets = lengths_to_offsets(lengths)
            is_unmatched = np.zeros(len(data), bool)
            is_unmatched[parser.unmatched(data, offsets)] = True
            run_starts, run_ends = find_true_runs(
                is_unmatched & np.repeat(copies.to_numpy() == 1, lengths)
            )
            context_indices = np.searchsorted(offsets, run_starts, "right") - 1
            starts = (
                context_starts.to_numpy()[context_indices]
                + run_starts
                - offsets[context_indices]
            )
            columns = [
                keys.take(context_indices),
                starts.astype(np.int32),
                (run_ends - run_starts).astype(np.int32),
            ]
            yield pa.record_batch(columns, ["key", "start", "n_suffixes"])

    members = F.collect_set(
        F.struct("key", "start", "n_suffixes", "copies", "text")
    ).alias("members")
    trigger_groups = contexts.groupBy("trigger").agg(members)
    trigger_groups = trigger_groups.select(
        F.transform("members", lambda member: member.dropFields("text")).alias(
            "places"
        ),
        F.array_join(F.col("members.text").cast("array<string>"), "")
        .cast("binary")
        .alias("text"),
    )
    return trigger_groups.mapInArrow(
        sort_blocks, f"{KEY_DDL}, start int, n_suffixes int"
    )


def _find_unique_suffixes_by_grouping(
    contexts: DataFrame, min_length: int
) -> DataFrame:
    """Find suffixes that occur only once by grouping on the trigger and a hash of their first ``min_length`` bytes."""
    suffixes = contexts.withColumn(
        "skip", F.explode(F.sequence(F.lit(0), F.col("n_suffixes") - 1))
    )
    suffix_groups = suffixes.groupBy(
        "trigger", F.xxhash64(F.substring("text", F.col("skip") + 1, min_length))
    ).agg(
        F.sum("copies").alias("copies"),
        F.min("key.doc_id").alias("doc_id"),
        F.min("key.variant").alias("variant"),
        F.min(F.col("start") + F.col("skip")).alias("start"),
    )
    key = F.struct("doc_id", "variant").alias("key")
    return suffix_groups.filter("copies = 1").select(
        key, "start", F.lit(1).alias("n_suffixes")
    )


def _removed_spans(
    starts: np.ndarray, counts: np.ndarray, signs: np.ndarray, min_length: int
) -> list[tuple[int, int]]:
    """Return the merged byte ranges covered by suffixes whose signed marks have a positive sum."""
    boundaries, boundary_indices = np.unique(
        np.concatenate([starts, starts + counts]), return_inverse=True
    )
    run_starts, run_ends = find_true_runs(
        np.bincount(boundary_indices, np.concatenate([signs, -signs])).cumsum() > 0
    )
    spans = []
    for start, end in zip(
        boundaries[run_starts].tolist(),
        (boundaries[run_ends] - 1 + min_length).tolist(),
    ):
        spans.append(
            (spans.pop()[0] if spans and spans[-1][1] >= start else start, end)
        )
    return spans


def _remove_marked_spans(marked_texts: DataFrame, min_length: int) -> DataFrame:
    def remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            fields = [field.to_numpy() for field in block["marks"].flatten().flatten()]
            offsets = lengths_to_offsets(
                block["marks"].value_lengths().fill_null(0).to_numpy()
            ).tolist()
            all_spans, deduplicated_texts = [], []
            for text, marks_start, marks_end in zip(
                to_byte_strings(block["text"]), offsets, offsets[1:]
            ):
                spans = (
                    _removed_spans(
                        *(field[marks_start:marks_end] for field in fields), min_length
                    )
                    if marks_start < marks_end
                    else []
                )
                bounds = [0, *(bound for span in spans for bound in span), len(text)]
                all_spans.append(spans)
                deduplicated_texts.append(
                    b"".join(
                        text[start:stop]
                        for start, stop in zip(bounds[::2], bounds[1::2])
                    )
                )
            yield pa.record_batch(
                {
                    "doc_id": block["key"].field("doc_id"),
                    "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
                    "spans": pa.array(all_spans, _SPANS),
                    "kept": pa.array(deduplicated_texts, pa.binary()),
                }
            )

    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return marked_texts.mapInArrow(remove_spans, schema)
