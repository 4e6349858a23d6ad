"""Detection of benchmark items in training documents, including edited or reworded copies.

The rare word n-grams of each item serve as seeds. Document passages are joined to items on shared seeds, and each
candidate pair is scored by Smith-Waterman alignment. A fixed-size Bloom filter prunes passages without a seed before
the join, so the benchmark can be any size and very little of a clean corpus is shuffled. Identical passages are aligned
once however many documents contain them, and long items are split into parts to bound the size of each alignment.

Word comparison ignores case and ASCII punctuation. The benchmark has the columns ``item_id`` and ``text``. Items that
are null or too short to reach ``min_score`` never match, and duplicate items count once.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlake.llm.alignment import MATCH, Alignment, smith_waterman
from waitlake.llm.blocks import (
    SPLIT_DROP_PUNCTUATION,
    Words,
    assign_buckets,
    to_byte_strings,
    hash_ngrams,
    sum_over_blocks,
    iter_text_blocks,
)
from waitlake.llm.documents import KEY_DDL, drop_by_keys, to_keyed_texts, stored
from waitlake.operators.skew import (
    broadcast_if_small,
    join_lookup,
    never_broadcast,
    top_per_key,
)

_FREQUENCY_BITS = 18
_FILTER_CELL_BITS = 20


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for seed selection and leak detection.

    An n-gram of ``seed_words`` words is a seed if its probability under the corpus unigram distribution is at most
    ``max_seed_chance``, or if it is in the ``rarest_share`` of its item's n-grams. Rarity is estimated from unigrams
    because an item that has leaked a million times would otherwise have no rare n-gram.

    An n-gram found in more than ``template_items`` distinct items is template text. It ranks last, so it is a seed only
    when an item has too few other n-grams to fill its ``rarest_share``. A template prefix or suffix that could reach
    ``min_score`` alone, such as an instruction before each question, is trimmed from the item, provided that the rest
    can also reach that score and makes up at least ``rarest_share`` of the words. Each distinct trimmed template is
    seeded and aligned once as a separate part. A match is attributed to the items that contain the template, with the
    same scoring as if only a few items contained it.

    A passage is a window of ``passage_words`` words that contains a seed, plus that many words of context on each side.
    Items longer than a passage are seeded and aligned in passage-sized parts that overlap by ``passage_words``.

    A matching word scores 2, and a substitution, insertion or deletion -1. An alignment is a leak if it reaches
    ``sure_score`` (13 consecutive words by default), or if it reaches both ``min_score`` and ``min_similarity`` times
    the score of an exact copy.
    """

    seed_words: int = 3
    max_seed_chance: float = 1e-8
    rarest_share: float = 0.25
    template_items: int = 100
    passage_words: int = 128
    sure_score: int = 26
    min_score: int = 10
    min_similarity: float = 0.5


@dataclass(frozen=True)
class _LeakSearchResult:
    """Direct item matches (``leaks``), template matches (``copies``) and the template-to-item mapping (``carriers``).

    A template match applies to the template's items whose ``item_length`` is at most the match's ``longest``, and
    reports the smallest ``item_id`` among them.
    """

    leaks: DataFrame
    copies: DataFrame
    carriers: DataFrame


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the best alignment for each document and leaked item, breaking ties by earliest position in the text.

    The columns are ``doc_id``, ``item_id``, ``score``, ``similarity`` (1 for an exact copy of an item that fits in a
    passage), the number of ``matches``, and the document's word span from ``first_word`` up to ``end_word``.

    Template matches are not expanded to a row per item. ``flag_contaminated`` reports them.
    """
    return (
        _search_leaks(docs, benchmark, rules)
        .leaks.select("key.doc_id", "*")
        .drop("key", "item")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, the leaked item count and the highest-scoring leak for each row.

    Ties are broken by the smallest ``item_id``. Clean rows score 0. A match on a template shared by many items counts
    as a leak of each of them.
    """
    result = _search_leaks(docs, benchmark, rules)
    leak_cols = ["item_id", "score", "similarity"]
    hits = result.leaks.select("key", *leak_cols, F.lit(1).alias("n_items"))
    if not result.carriers.isEmpty():
        hits = hits.drop("n_items").unionByName(result.copies.select("key", *leak_cols))
        hits = hits.unionByName(_count_leaked_items(result), allowMissingColumns=True)
    sort_key = F.when(
        F.col("score").isNotNull(), F.struct(-F.col("score"), "item_id", "similarity")
    )
    best_leak = F.min_by(F.struct(*leak_cols), sort_key)
    contaminated = hits.groupBy("key").agg(
        F.sum("n_items").alias("n_items"), best_leak.alias("best")
    )
    flagged = join_lookup(
        to_keyed_texts(docs).select("key"), contaminated, ["key"], "left"
    )
    flagged = flagged.select(
        "key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "best.*",
    )
    return flagged.fillna(0, ["n_items", "score", "similarity"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop rows that match a benchmark item or template, preserving all columns."""
    result = _search_leaks(docs, benchmark, rules)
    return drop_by_keys(
        docs,
        broadcast_if_small(
            stored(result.leaks.select("key").union(result.copies.select("key")))
        ),
    )


def _search_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> _LeakSearchResult:
    texts = to_keyed_texts(docs)
    parts = stored(_split_benchmark_items(benchmark, rules.passage_words))
    seeded_parts = stored(
        _select_part_seeds(
            _with_templates(parts, rules), _estimate_word_log_probs(texts), rules
        )
    )
    template_links = seeded_parts.filter("cut_from IS NOT NULL").selectExpr(
        "part AS template", "cut_from AS part"
    )
    template_items = join_lookup(parts, template_links, ["part"]).selectExpr(
        "template AS part", "item", "item_length"
    )
    seeded_parts = seeded_parts.drop("cut_from").dropDuplicates(["part"])
    seeds = seeded_parts.select("part", F.explode("seeds").alias("seed"))
    passages = stored(
        _find_candidate_passages(texts, _build_seed_bloom_filter(seeds), rules)
    )

    hits = passages.select("passage", F.explode("seeds").alias("seed")).distinct()
    pairs = join_lookup(
        join_lookup(hits, seeds, ["seed"]).drop("seed").distinct(),
        seeded_parts.drop("seeds"),
        ["part"],
    )
    pairs = pairs.join(
        never_broadcast(
            passages.select("passage", "words").dropDuplicates(["passage"])
        ),
        "passage",
    )

    alignments = stored(
        _align_pairs(pairs).filter(
            F.col("score") >= min(rules.min_score, rules.sure_score)
        )
    )

    def match_items(item_parts: DataFrame) -> DataFrame:
        scored = join_lookup(alignments, item_parts, ["part"])
        scored = scored.withColumn(
            "similarity", F.col("score") / (MATCH * F.expr("item_length - n_trimmed"))
        )
        return scored.filter(
            (F.col("similarity") >= rules.min_similarity)
            | (F.col("score") >= rules.sure_score)
        )

    leaks = join_lookup(
        passages.select("passage", "key", "offset"),
        match_items(parts.drop("part_words")),
        ["passage"],
    )
    leaks = leaks.withColumns(
        {"first_word": F.expr("offset + start"), "end_word": F.expr("offset + end")}
    )
    best_leaks = top_per_key(
        leaks,
        ["key", "item"],
        [F.desc("score"), "first_word", "end_word", "matches"],
        1,
        "place",
    )
    best_leaks = best_leaks.select(
        "key",
        "item",
        F.col("item.doc_id").alias("item_id"),
        "score",
        "similarity",
        "matches",
        "first_word",
        "end_word",
    )

    # Items with the same template and length score identically, so group them to avoid a per-item join fan-out.
    template_hits = match_items(
        template_items.groupBy("part", "item_length").agg(F.min("item").alias("item"))
    )
    first_item = F.min(
        F.struct(F.col("item.doc_id").alias("item_id"), "score", "similarity")
    )
    template_hits = template_hits.groupBy("passage", "part").agg(
        F.max("item_length").alias("longest"), first_item.alias("first")
    )
    template_hits = join_lookup(
        passages.select("passage", "key"), template_hits, ["passage"]
    ).select("key", "part", "longest", "first.*")
    return _LeakSearchResult(best_leaks, template_hits, template_items)


def _count_leaked_items(result: _LeakSearchResult) -> DataFrame:
    """Return partial ``n_items`` counts that sum, per ``key``, to the number of items leaked directly or via a template.

    Template items are counted once for all documents that match the same set of templates.
    """
    template_sets = result.copies.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("part", "longest"))).alias("copied")
    )
    matched_items = (
        template_sets.select("copied").distinct().select("copied", F.inline("copied"))
    )
    matched_items = join_lookup(result.carriers, matched_items, ["part"]).filter(
        "item_length <= longest"
    )
    matched_items = matched_items.select("copied", "item").distinct()
    item_counts = join_lookup(
        template_sets,
        matched_items.groupBy("copied").agg(F.count("*").alias("n_items")),
        ["copied"],
    )
    direct_only = join_lookup(result.leaks, template_sets, ["key"], "left").join(
        matched_items, ["copied", "item"], "left_anti"
    )
    return item_counts.select("key", "n_items").union(
        direct_only.select("key", F.lit(1))
    )


def _estimate_word_log_probs(texts: DataFrame) -> np.ndarray:
    """Estimate the log probability of each word hash bucket from corpus frequencies."""

    def count_buckets(block: pa.RecordBatch) -> np.ndarray:
        hashes = Words.of(block["text"], SPLIT_DROP_PUNCTUATION).folded_hashes()
        return np.bincount(
            assign_buckets(hashes, _FREQUENCY_BITS), minlength=1 << _FREQUENCY_BITS
        )

    counts = (
        sum_over_blocks(texts.select("text"), count_buckets, 1 << _FREQUENCY_BITS) + 1
    )
    return np.log(counts / counts.sum()).astype(np.float32)


def _hash_word_sequences(sequences: list[bytes]) -> pa.Array:
    return pa.array(map(xxhash.xxh3_128_digest, sequences), pa.binary())


def _split_benchmark_items(benchmark: DataFrame, overlap: int) -> DataFrame:
    """Split each ``item`` into overlapping parts, with their word hashes, digest (``part``) and ``item_length``."""

    def split_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = Words.of(block["text"], SPLIT_DROP_PUNCTUATION)
            item_indices = []
            parts = []
            for item_index, item in enumerate(
                np.split(words.folded_hashes(), words.offsets[1:-1])
            ):
                for start in range(0, max(len(item) - overlap, 1), 2 * overlap):
                    item_indices.append(item_index)
                    parts.append(item[start : start + 3 * overlap].tobytes())
            columns = [
                block["key"].take(item_indices),
                words.per_text[item_indices],
                _hash_word_sequences(parts),
                parts,
            ]
            yield pa.record_batch(columns, ["key", "item_length", "part", "part_words"])

    texts = to_keyed_texts(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    ).distinct()
    parts = texts.mapInArrow(
        split_items, f"{KEY_DDL}, item_length long, part binary, part_words binary"
    )
    return parts.filter("item_length > 0").withColumnRenamed("key", "item")


def _hash_all_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    return hash_ngrams(words, np.arange(len(words) - n + 1), n).view(np.int64)


def _with_templates(parts: DataFrame, rules: LeakRules) -> DataFrame:
    """Deduplicate parts and add ``template``: their n-grams that occur in more than ``rules.template_items`` parts."""

    @F.arrow_udf("array<long>")
    def distinct_ngrams(part_words: pa.Array) -> pa.Array:
        hashes = (
            np.unique(
                _hash_all_ngrams(np.frombuffer(part, np.uint64), rules.seed_words)
            )
            for part in to_byte_strings(part_words)
        )
        return pa.array(hashes, pa.list_(pa.int64()))

    distinct_parts = parts.select("part", "part_words").dropDuplicates(["part"])
    ngrams = distinct_parts.select(
        "part", F.explode(distinct_ngrams("part_words")).alias("ngram")
    )
    shared_ngrams = (
        ngrams.groupBy("ngram").count().filter(F.col("count") > rules.template_items)
    )
    templates = (
        join_lookup(ngrams, shared_ngrams, ["ngram"])
        .groupBy("part")
        .agg(F.collect_list("ngram").alias("template"))
    )
    return distinct_parts.join(never_broadcast(templates), "part", "left")


def _find_non_template_span(in_template: np.ndarray, rules: LeakRules) -> slice:
    """Return the slice of n-grams between a part's template prefix and suffix, or all of them if too few would remain."""
    n_ngrams = len(in_template)
    overlap = rules.seed_words - 1
    min_words = rules.min_score / MATCH
    run_lengths = int(in_template.argmin()), int(in_template[::-1].argmin())
    prefix_len, suffix_len = (
        run + overlap if run and run + overlap >= min_words else 0
        for run in run_lengths
    )
    n_words = n_ngrams + overlap
    can_trim = n_words - prefix_len - suffix_len >= max(
        min_words, rules.seed_words, rules.rarest_share * n_words
    )
    return slice(prefix_len, n_ngrams - suffix_len) if can_trim else slice(0, n_ngrams)


def _select_part_seeds(
    parts: DataFrame, word_log_probs: np.ndarray, rules: LeakRules
) -> DataFrame:
    """Return each ``part`` with its ``seeds`` and the words that remain after trimming ``n_trimmed`` template words.

    Each trimmed prefix or suffix is emitted as a separate part, with ``cut_from`` set to its source part.
    """
    schema = "part binary, cut_from binary, part_words binary, n_trimmed long, seeds array<long>"
    names = ["part", "cut_from", "part_words", "n_trimmed", "seeds"]
    types = [pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.list_(pa.int64())]

    def select_seeds(words: np.ndarray, in_template: np.ndarray | bool) -> np.ndarray:
        log_probs = np.convolve(
            word_log_probs[assign_buckets(words, _FREQUENCY_BITS)],
            np.ones(rules.seed_words),
            "valid",
        )
        log_probs += in_template * (1 - log_probs.min())
        threshold = max(
            math.log(rules.max_seed_chance),
            np.quantile(log_probs, rules.rarest_share, method="higher"),
        )
        return np.unique(
            _hash_all_ngrams(words, rules.seed_words)[log_probs <= threshold]
        )

    def iter_seed_rows(
        part: bytes, part_words: bytes, template: list[int] | None
    ) -> Iterator[tuple]:
        words = np.frombuffer(part_words, np.uint64)
        ngrams = _hash_all_ngrams(words, rules.seed_words)
        if not len(ngrams):
            yield part, None, b"", 0, ngrams
            return
        in_template = np.isin(ngrams, np.array(template or [], np.int64))
        span = _find_non_template_span(in_template, rules)
        prefix, body, suffix = np.split(
            words, [span.start, span.stop + rules.seed_words - 1]
        )
        yield part, None, body.tobytes(), len(words) - len(body), select_seeds(
            body, in_template[span]
        )
        for affix in filter(len, (prefix, suffix)):
            # Use a different hash seed so a template does not collide with an item that has identical words.
            yield xxhash.xxh3_128_digest(
                affix.tobytes(), seed=1
            ), part, affix.tobytes(), 0, select_seeds(affix, False)

    def iter_seed_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (row for part in batch.to_pylist() for row in iter_seed_rows(**part))
            yield pa.record_batch(list(map(pa.array, zip(*rows), types)), names)

    return parts.mapInArrow(iter_seed_batches, schema)


def _build_seed_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build an 8 MB blocked Bloom filter. A seed's high bits select a 64-bit cell and its low bits set three bits in it."""
    one = F.lit(1).cast("long")
    mask1, mask2, mask3 = (
        F.call_function("shiftleft", one, F.expr(f"int(seed >> {n} & 63)"))
        for n in (0, 6, 12)
    )
    by_cell = seeds.groupBy(
        F.shiftrightunsigned("seed", 64 - _FILTER_CELL_BITS).alias("cell")
    )
    cell_bits = by_cell.agg(
        F.bit_or(mask1.bitwiseOR(mask2).bitwiseOR(mask3)).alias("bits")
    ).toArrow()
    bloom = np.zeros(1 << _FILTER_CELL_BITS, np.int64)
    bloom[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return bloom.view(np.uint64)


def _probe_bloom_filter(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that pass a filter built by ``_build_seed_bloom_filter``."""
    cells = bloom[assign_buckets(hashes, _FILTER_CELL_BITS)]
    candidates = np.flatnonzero(cells)
    for shift in (0, 6, 12):
        candidates = candidates[
            cells[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates


def _find_candidate_passages(
    texts: DataFrame, bloom: np.ndarray, rules: LeakRules
) -> DataFrame:
    """For each window with candidate ``seeds``, return the surrounding ``words``, their ``offset`` and ``passage`` digest."""
    window_size = rules.passage_words

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = Words.of(block["text"], SPLIT_DROP_PUNCTUATION)
            hashes, ngram_starts = words.folded_hashes(), words.ngram_starts(
                rules.seed_words
            )
            ngrams = hash_ngrams(hashes, ngram_starts, rules.seed_words)
            hits = _probe_bloom_filter(ngrams, bloom)
            text_indices = (
                np.searchsorted(words.offsets, ngram_starts[hits], "right") - 1
            )
            windows = (ngram_starts[hits] - words.offsets[text_indices]) // window_size
            first_hits = np.flatnonzero(
                (np.diff(text_indices, prepend=-1) != 0)
                | (np.diff(windows, prepend=-1) != 0)
            )
            text_indices = text_indices[first_hits]
            windows = windows[first_hits]
            offsets = (windows - 1).clip(min=0) * window_size
            begins = words.offsets[text_indices] + offsets
            ends = np.minimum(
                words.offsets[text_indices] + (windows + 2) * window_size,
                words.offsets[text_indices + 1],
            )
            passages = [hashes[begin:end].tobytes() for begin, end in zip(begins, ends)]
            yield pa.record_batch(
                {
                    "key": block["key"].take(text_indices),
                    "offset": offsets,
                    "passage": _hash_word_sequences(passages),
                    "words": pa.array(passages, pa.binary()),
                    "seeds": pa.ListArray.from_arrays(
                        np.append(first_hits, len(hits)), ngrams[hits].view(np.int64)
                    ),
                }
            )

    return texts.mapInArrow(
        extract_passages,
        f"{KEY_DDL}, offset long, passage binary, words binary, seeds array<long>",
    )


def _align_pairs(pairs: DataFrame) -> DataFrame:
    @F.arrow_udf("score long, matches long, start long, end long")
    def align(items: pa.Array, passages: pa.Array) -> pa.Array:
        alignments = [
            smith_waterman(
                np.frombuffer(item, np.uint64), np.frombuffer(passage, np.uint64)
            )
            for item, passage in zip(to_byte_strings(items), to_byte_strings(passages))
        ]
        return pa.StructArray.from_arrays(
            [pa.array(field) for field in zip(*alignments)], Alignment._fields
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it once for a filter and again for the projection.
    aligned = pairs.withColumn(
        "found", align.asNondeterministic()("part_words", "words")
    )
    return aligned.select("passage", "part", "n_trimmed", "found.*")
