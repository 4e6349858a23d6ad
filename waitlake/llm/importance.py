"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Two generative models over hashed unigrams and bigrams are fitted, one on the target texts and one on all raw texts. A
document's importance weight is its likelihood ratio under the two. Adding Gumbel noise to the log weights and taking
the top k samples k documents without replacement, in proportion to their weights.

A few words, such as insults, can make an otherwise good text unwanted while barely changing its weight. A second pair
of models therefore scores each document against unwanted examples, and excludes it from the sample if any section, of
any length, is far more likely under the unwanted model than under the acceptable one.

Words are compared case-insensitively, and a run of punctuation counts as a separate word.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlake.llm.blocks import (
    SPLIT_KEEP_PUNCTUATION,
    Words,
    assign_buckets,
    hash_ngrams,
    sum_over_blocks,
    iter_text_blocks,
)
from waitlake.llm.documents import (
    KEY_DDL,
    keep_one_per_key,
    to_keyed_texts,
    sample_prefilter,
    stored,
    text_bytes,
    deterministic_uniform,
)
from waitlake.operators.skew import number_within

FEATURE_BITS = 14
WORD_BITS = 20
MAX_TARGET_DOCUMENTS = 50_000
MAX_UNWANTED_WEIGHT = 100

_PRIOR_PER_FEATURE = 10
_MIN_LIFT = 8
# Critical value of the G-test at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83

# Maps a block's (words, word hashes, hash bits) to (text indices, feature ids), with one entry per feature occurrence.
_FeatureExtractor = Callable[[Words, np.ndarray, int], tuple[np.ndarray, np.ndarray]]


def sample_labelled_targets(
    docs: DataFrame, *id_dfs: DataFrame, max_documents: int = MAX_TARGET_DOCUMENTS
) -> list[DataFrame]:
    """Deterministically sample up to ``max_documents`` ids from each of ``id_dfs``, returning ``doc_id`` and ``text``.

    All samples are fetched in a single scan of ``docs``.
    """

    def sample_ids(ids: DataFrame) -> DataFrame:
        ids = ids.select("doc_id").distinct()
        sample_key = deterministic_uniform("doc_id")
        candidates = ids.filter(
            sample_prefilter(sample_key, max_documents, F.lit(ids.count()))
        )
        return stored(candidates.orderBy(sample_key, "doc_id").limit(max_documents))

    samples = list(map(sample_ids, id_dfs))
    sampled_ids = F.broadcast(reduce(DataFrame.union, samples))
    sampled_docs = stored(
        docs.select("doc_id", "text").join(sampled_ids, "doc_id", "left_semi")
    )
    return [
        sampled_docs.join(F.broadcast(sample), "doc_id", "left_semi")
        for sample in samples
    ]


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, bits: int = FEATURE_BITS
) -> np.ndarray:
    """Return the log probability ratio of ``target`` to ``raw`` for each of ``2 ** bits`` features.

    Both DataFrames need only ``text`` and are counted in full. The target model is smoothed towards the raw one, so
    sparse counts give a ratio near 1, and an empty target gives all documents the same weight.
    """
    raw_counts = _count_features(raw, _extract_ngram_features, bits) + 1
    target_counts = _count_features(target, _extract_ngram_features, bits)
    raw_probs = raw_counts / raw_counts.sum()
    smoothed_counts = target_counts + _PRIOR_PER_FEATURE * len(raw_probs) * raw_probs
    return np.log(smoothed_counts / smoothed_counts.sum() / raw_probs)


def fit_unwanted_log_ratios(
    unwanted: DataFrame, acceptable: DataFrame, bits: int = WORD_BITS
) -> np.ndarray:
    """Return the log probability ratio of ``unwanted`` to ``acceptable`` for each of ``2 ** bits`` hashed words.

    Each word is counted once per text. Only words that are significantly, and at least eight times, more frequent in
    unwanted texts get their own probability. All others are pooled so that their noise does not mask that signal. If
    either DataFrame has no words, all log ratios are zero and nothing is flagged.
    """
    unwanted_counts, acceptable_counts = (
        _count_features(df, _extract_distinct_unigrams, bits)
        for df in (unwanted, acceptable)
    )
    if not unwanted_counts.any() or not acceptable_counts.any():
        return np.zeros(1 << bits, np.float32)
    unwanted_share = unwanted_counts.sum() / (
        unwanted_counts.sum() + acceptable_counts.sum()
    )
    totals = np.maximum(unwanted_counts + acceptable_counts, 1)
    g_statistic = sum(
        2 * n * np.log(np.maximum(n, 1) / totals / share)
        for n, share in (
            (unwanted_counts, unwanted_share),
            (acceptable_counts, 1 - unwanted_share),
        )
    )
    is_discriminative = (g_statistic > _CHI_SQUARED_THRESHOLD) & (
        unwanted_counts / unwanted_share
        > _MIN_LIFT * acceptable_counts / (1 - unwanted_share)
    )
    unwanted_counts, acceptable_counts = (
        np.where(is_discriminative, counts, counts[~is_discriminative].sum())
        for counts in (unwanted_counts, acceptable_counts)
    )
    return np.log(
        (unwanted_counts / unwanted_share + 1)
        / (acceptable_counts / (1 - unwanted_share) + 1)
    ).astype(np.float32)


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    k: int,
    seed: int = 0,
    avoidance: np.ndarray | None = None,
) -> DataFrame:
    """Rank documents by Gumbel-perturbed log weight and flag those selected for the sample.

    Returns ``doc_id``, ``n_features``, ``log_weight``, ``sample_key``, ``rank``, ``selected`` and ``unwanted`` per row.

    A row is unwanted if any span of its words has a weight above ``MAX_UNWANTED_WEIGHT`` under the ``avoidance`` log
    ratios. The top ``k`` rows are selected unless unwanted. Texts without words rank last and are never selected. The
    noise depends on the id, the text and the ``seed``, so duplicate rows tie and get consecutive ranks.
    """
    return (
        _rank_documents(docs, log_ratios, k, seed, avoidance)
        .select("key.doc_id", "*")
        .drop("key")
    )


def keep_resampled(
    docs: DataFrame,
    log_ratios: np.ndarray,
    k: int,
    seed: int = 0,
    avoidance: np.ndarray | None = None,
) -> DataFrame:
    """Return the documents selected by ``resample`` with all their columns, deduplicated by id and text."""
    return keep_one_per_key(
        docs,
        _rank_documents(docs, log_ratios, k, seed, avoidance)
        .filter("selected")
        .select("key"),
    )


def _rank_documents(
    docs: DataFrame,
    log_ratios: np.ndarray,
    k: int,
    seed: int,
    avoidance: np.ndarray | None,
) -> DataFrame:
    gumbel_noise = -F.log(-F.log(deterministic_uniform(F.lit(seed), "key")))
    scored = stored(_compute_log_weights(docs, log_ratios, avoidance)).withColumn(
        "sample_key", F.col("log_weight") + gumbel_noise
    )
    scored = scored.withColumns(
        {"wordless": F.col("n_features") == 0, "shortfall": -F.col("sample_key")}
    )
    ranked = number_within(
        scored, [], ["wordless", "shortfall", "key"], "place", hot=True
    )
    return ranked.select(
        "key",
        "n_features",
        "log_weight",
        "sample_key",
        (F.col("place") + 1).alias("rank"),
        ((F.col("place") < k) & ~F.col("wordless") & ~F.col("unwanted")).alias(
            "selected"
        ),
        "unwanted",
    )


def _extract_ngram_features(
    words: Words, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature id of every unigram and bigram."""
    text_indices = words.text_of_word()
    bigram_starts = words.ngram_starts(2)
    features = assign_buckets(
        np.concatenate([hashes, hash_ngrams(hashes, bigram_starts, 2)]), bits
    )
    return np.concatenate([text_indices, text_indices[bigram_starts]]), features


def _extract_distinct_unigrams(
    words: Words, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature id of every unigram, deduplicated within each text."""
    packed_pairs = np.sort(words.text_of_word() << bits | assign_buckets(hashes, bits))
    return np.divmod(packed_pairs[np.diff(packed_pairs, prepend=-1) != 0], 1 << bits)


def _count_features(
    docs: DataFrame, extract_features: _FeatureExtractor, bits: int
) -> np.ndarray:
    def count_block_features(block: pa.RecordBatch) -> np.ndarray:
        words = Words.of(block["text"], SPLIT_KEEP_PUNCTUATION)
        return np.bincount(
            extract_features(words, words.folded_hashes(), bits)[1], minlength=1 << bits
        )

    return sum_over_blocks(
        docs.select(text_bytes().alias("text")), count_block_features, 1 << bits
    )


def _sum_log_ratios(
    log_ratios: np.ndarray, words: Words, hashes: np.ndarray
) -> np.ndarray:
    """Return the log importance weight of each text."""
    text_indices, features = _extract_ngram_features(
        words, hashes, len(log_ratios).bit_length() - 1
    )
    return np.bincount(text_indices, log_ratios[features], len(words.per_text)).astype(
        np.float64
    )


def _has_unwanted_section(
    avoidance: np.ndarray | None, words: Words, hashes: np.ndarray
) -> np.ndarray:
    """Flag texts with a section whose weight exceeds ``MAX_UNWANTED_WEIGHT``. All False if ``avoidance`` is None."""
    is_unwanted = np.zeros(len(words.per_text), bool)
    log_threshold = math.log(MAX_UNWANTED_WEIGHT)
    if avoidance is None:
        return is_unwanted
    features = assign_buckets(hashes, len(avoidance).bit_length() - 1)
    log_ratios = avoidance[features]
    upper_bounds = np.bincount(
        words.text_of_word(), log_ratios.clip(min=0), len(is_unwanted)
    )
    for text_index in np.flatnonzero(upper_bounds > log_threshold):
        span = slice(*words.offsets[text_index : text_index + 2])
        is_unwanted[text_index] = any(
            log_weight > log_threshold
            for log_weight in _iter_section_weights(features[span], log_ratios[span])
        )
    return is_unwanted


def _iter_section_weights(
    features: np.ndarray, log_ratios: np.ndarray
) -> Iterator[float]:
    """Yield log weights of candidate sections of a text, including the maximum. Each word counts once per section.

    It is enough to check sections whose first word has a positive log ratio and does not recur in the section, since
    any other first word adds no weight.
    """
    order = np.argsort(features, kind="stable")
    repeats = np.flatnonzero(np.diff(features[order]) == 0)
    prev_occurrence = np.full(len(order), -1)
    next_occurrence = np.full(len(order), len(order))
    prev_occurrence[order[repeats + 1]], next_occurrence[order[repeats]] = (
        order[repeats],
        order[repeats + 1],
    )
    for start in np.flatnonzero(log_ratios > 0):
        span = slice(start, next_occurrence[start])
        yield log_ratios[span][prev_occurrence[span] < start].cumsum(
            dtype=np.float64
        ).max()


def _compute_log_weights(
    docs: DataFrame, log_ratios: np.ndarray, avoidance: np.ndarray | None
) -> DataFrame:
    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = Words.of(block["text"], SPLIT_KEEP_PUNCTUATION)
            hashes = words.folded_hashes()
            yield pa.record_batch(
                {
                    "key": block["key"],
                    "n_features": (2 * words.per_text - 1).clip(min=0),
                    "log_weight": _sum_log_ratios(log_ratios, words, hashes),
                    "unwanted": _has_unwanted_section(avoidance, words, hashes),
                }
            )

    return to_keyed_texts(docs).mapInArrow(
        score_batches,
        f"{KEY_DDL}, n_features long, log_weight double, unwanted boolean",
    )
