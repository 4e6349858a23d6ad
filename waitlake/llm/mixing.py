"""Mix sources to target weights, interleaving them so that the proportions hold throughout the stream.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed word count. The
stream has one slot per block. A golden-ratio sequence, mapped through the cumulative shares of the sources, assigns
each slot to a source, and a source's n-th slot gets its n-th block.

A document's size is its word count, splitting on ASCII whitespace. Documents without words are never selected. A null
source is treated like any other source, and duplicate rows are treated as separate documents.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlake.llm.blocks import to_byte_strings, iter_text_blocks
from waitlake.llm.documents import KEY_DDL, row_key, stored, text_bytes, tie_break_key
from waitlake.operators.skew import (
    get_hot_group_threshold,
    join_lookup,
    number_within,
    running_total,
    top_per_key,
)

Weights = Mapping[str | None, float] | Sequence[float]

_SOURCE_KEY_TYPE = "struct<unnamed: boolean, source: string>"
_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2
_MIN_CELLS = 1 << 16


@dataclass(frozen=True)
class Mix:
    """A mixing plan. It contains no text; use ``take_from`` to join it back to the documents."""

    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def stream(self) -> DataFrame:
        """Return the document spans in each ``slot``: ``n_words`` words from ``first_word``, at ``slot_offset``."""
        columns = [
            "slot",
            "slot_offset",
            "origin.source",
            "key.doc_id",
            "epoch",
            "first_word",
            "n_words",
        ]
        return self.pieces.select(*columns)

    def per_document(self) -> DataFrame:
        """Return word counts for each input row.

        Includes ``doc_id``, ``size``, the words ``taken``, and the ``source`` with its ``source_size`` and ``target``.
        """
        words_taken = self.pieces.groupBy("number").agg(F.sum("n_words").alias("taken"))
        doc_stats = join_lookup(
            self.sizes.join(words_taken, "number", "left").fillna({"taken": 0}),
            self.targets,
            ["origin"],
        )
        return doc_stats.select(
            "key.doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def take_from(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per ``epoch`` that uses it, with its first ``slot`` and words ``taken``.

        Texts are not truncated, so ``taken`` can be less than the document size in the last row of a source. The three
        added columns overwrite any existing columns of the same name.
        """
        doc_usage = self.pieces.groupBy("number", "key", "origin", "epoch").agg(
            F.min("slot").alias("slot"), F.sum("n_words").alias("taken")
        )
        keyed_docs = docs.select(
            row_key().alias("key"), _source_key(), F.struct("*").alias("row")
        )
        deduplicated = top_per_key(
            keyed_docs, ["key", "origin"], [tie_break_key()], 1, "place"
        )
        row = F.col("row")
        for name in ("epoch", "slot", "taken"):
            row = row.withField(name, F.col(name))
        return (
            deduplicated.join(doc_usage, ["key", "origin"])
            .select(row.alias("row"))
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Plan a stream with ``share`` times the word count of ``docs``, which must also have a ``source`` column.

    ``weights`` is either a mapping of source to weight, where missing sources get 0, or a sequence cycled over the
    sources in code point order, nulls last. No source is read more than ``max_epochs`` times; any shortfall is
    redistributed to the others by weight. Each source meets its target to the nearest word, so only its last block may
    be partial. The plan depends on the rows and the ``seed``, not on partitioning.
    """
    if block_words < 1 or max_epochs < 1 or share < 0:
        raise ValueError(
            "block_words and max_epochs must be at least 1, and share must not be negative."
        )
    doc_sizes = stored(
        _count_document_words(docs).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    targets = stored(_compute_source_targets(doc_sizes, weights, share, max_epochs))
    blocks = _build_shuffled_blocks(doc_sizes, targets, block_words, seed)
    return Mix(
        doc_sizes,
        targets,
        blocks.join(_schedule_blocks(targets, block_words), ["origin", "block"]),
    )


def find_golden_ratio_stride(n_slots: int) -> int:
    """Find a stride near the golden section of ``n_slots`` and coprime with it, so its multiples cover every residue.

    The smaller the continued fraction terms of stride / n_slots, the more evenly consecutive multiples are spread.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(n_slots * _GOLDEN_SECTION)
    candidates = range(max(ideal - 64, 1), ideal + 65)
    return min(
        (stride for stride in candidates if math.gcd(stride, n_slots) == 1),
        key=lambda s: (sum_partial_quotients(s), abs(s - ideal)),
    )


def _source_key() -> Column:
    """Return a null-safe join key for ``source`` that sorts nulls last."""
    return (
        F.struct(F.col("source").isNull(), "source")
        .cast(_SOURCE_KEY_TYPE)
        .alias("origin")
    )


def _count_document_words(docs: DataFrame) -> DataFrame:
    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            word_counts = pa.array(
                [len(text.split()) for text in to_byte_strings(block["text"])],
                pa.int64(),
            )
            yield block.drop_columns("text").append_column("size", word_counts)

    texts = docs.select(
        row_key().alias("key"), _source_key(), text_bytes().alias("text")
    )
    return texts.mapInArrow(
        count_words, f"{KEY_DDL}, origin {_SOURCE_KEY_TYPE}, size long"
    )


def _with_weights(
    sources: DataFrame, weights: Weights, has_many_sources: bool
) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative one.")
    if isinstance(weights, Mapping):
        weights_df = sources.sparkSession.createDataFrame(
            list(zip(weights, values)), "source string, weight double"
        )
        return sources.join(
            weights_df.select(_source_key(), "weight"), "origin", "left"
        ).fillna({"weight": 0.0})
    numbered = number_within(sources, [], ["origin"], "place", has_many_sources)
    return numbered.withColumn(
        "weight", F.get(F.lit(values), (F.col("place") % len(values)).cast("int"))
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: its weight times a common level, capped at its capacity.

    Sources saturate in order of capacity per unit weight. Each source gives a candidate level that would use the full
    word budget if only the sources before it were saturated. The actual level is the maximum of these.
    """
    sources = stored(
        doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    has_many_sources = sources.count() > get_hot_group_threshold(doc_sizes.sparkSession)
    weight = F.col("weight")
    capacity = F.col("source_size") * max_epochs
    sources = _with_weights(sources, weights, has_many_sources)
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()

    active_sources = sources.filter(weight > 0).withColumn("dry_at", capacity / weight)
    active_sources = running_total(
        active_sources, [], ["dry_at", "origin"], capacity, "supplied", has_many_sources
    )
    active_sources = running_total(
        active_sources, [], ["dry_at", "origin"], weight, "weighed", has_many_sources
    )
    remaining_words = F.lit(total_words) * float(share) - (F.col("supplied") - capacity)
    remaining_weight = F.greatest(
        F.lit(total_weight) - (F.col("weighed") - weight), weight
    )
    level = (
        active_sources.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = F.least(weight * level, capacity.cast("double"))
    return sources.select(
        "origin",
        "source_size",
        target.alias("target"),
        F.round(target).cast("long").alias("quota"),
    )


def _schedule_blocks(targets: DataFrame, block_words: int) -> DataFrame:
    """Assign each ``slot`` to a source, with the slot's rank within that source as ``block``.

    Slots map to points on a ring with one position per block, where each source owns a range as long as its block
    count. Points are matched to ranges with a range join over equal-width bins. The number of bins grows with the
    number of sources, not with the size of the largest one.
    """
    ranges = targets.filter("quota > 0").withColumn(
        "n_blocks", F.expr(f"(quota - 1) DIV {block_words:d} + 1")
    )
    n_ranges, n_slots = ranges.agg(
        F.count("*"), F.coalesce(F.sum("n_blocks"), F.lit(0))
    ).first()
    bin_width = n_slots // max(n_ranges, _MIN_CELLS) + 1
    ranges = running_total(ranges, [], ["origin"], F.col("n_blocks"), "arc_end")
    ranges = ranges.select(
        "origin", "arc_end", F.expr("arc_end - n_blocks").alias("arc_start")
    )
    bin_ids = F.expr(
        f"sequence(arc_start DIV {bin_width}, (arc_end - 1) DIV {bin_width})"
    )

    ring_size = max(n_slots, 1)
    point = (
        F.col("slot").cast("decimal(19)")
        * find_golden_ratio_stride(ring_size)
        % ring_size
    ).cast("long")
    slots = targets.sparkSession.range(n_slots).toDF("slot").withColumn("point", point)
    slots = slots.withColumn("cell", F.expr(f"point DIV {bin_width}"))
    assigned_slots = slots.join(
        ranges.withColumn("cell", F.explode(bin_ids)).hint("merge"), "cell"
    )
    assigned_slots = assigned_slots.filter(
        "point >= arc_start AND point < arc_end"
    ).select("origin", "slot")
    return number_within(assigned_slots, ["origin"], ["slot"], "block", hot=True)


def _build_shuffled_blocks(
    doc_sizes: DataFrame, targets: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents per epoch and return the document spans that make up each ``block``."""
    eligible_docs = join_lookup(
        doc_sizes.filter("size > 0"),
        targets.filter("quota > 0").drop("target"),
        ["origin"],
    )
    doc_epochs = eligible_docs.withColumn(
        "epoch", F.explode(F.expr("sequence(0, int((quota - 1) DIV source_size))"))
    )
    doc_epochs = doc_epochs.withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "key"))
    doc_offsets = running_total(
        doc_epochs,
        ["origin"],
        ["epoch", "draw", "key", "number"],
        F.col("size"),
        "end",
        hot=True,
    )
    spans = doc_offsets.withColumns(
        {"start": F.expr("end - size"), "end": F.least("end", "quota")}
    ).filter("start < end")

    block_ids = F.expr(
        f"sequence(start DIV {block_words:d}, (end - 1) DIV {block_words:d})"
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest("start", block_start)
    span_end = F.least("end", block_start + block_words)
    return spans.withColumn("block", F.explode(block_ids)).select(
        "origin",
        "block",
        "number",
        "key",
        "epoch",
        (span_start - block_start).alias("slot_offset"),
        (span_start - F.col("start")).alias("first_word"),
        (span_end - span_start).alias("n_words"),
    )
