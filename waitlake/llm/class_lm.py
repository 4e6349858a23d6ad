"""Document scoring with a class-based bigram language model (Brown et al., 1992).

A word's probability is P(class | previous word's class) * P(word | class). Classes are learned by exchange clustering,
in which every training word is clustered individually, however rare. Only out-of-vocabulary (OOV) words fall back to a
hashed suffix bucket: they get the class that best fits the known words in that bucket.

The vocabulary table stores the exact count and ID (``unit``) of every training word. Only a bounded head of the most
frequent words is sent to the tasks, which keeps hot keys out of the join that looks up the remaining words. The size of
the head does not affect results.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended, so a null or empty text has one
token. Duplicate rows are all counted in training. With no training rows, the model is uniform.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlake.llm.blocks import (
    Words,
    to_byte_strings,
    concat_with_offsets,
    sum_over_batches,
    iter_text_blocks,
)
from waitlake.llm.documents import KEY_DDL, to_keyed_texts, stored
from waitlake.llm.word_classes import BOUNDARY, Bigrams, exchange_classes
from waitlake.operators.skew import join_lookup, never_broadcast, number_within

_BLOCK_BYTES = 3 << 20
_SUFFIX_BYTES = 2
_MAX_HEAD_WORD_BYTES = 64
_TRANSITION_PRIOR = 0.5


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    A word's weight within its class is its count plus one, and each suffix bucket counts as one OOV word. An OOV word
    is therefore less probable than any known word in its class. ``class_weights`` holds the total weight per class.

    ``vocabulary`` holds each ``word`` with its ``count`` and ID (``unit``), and ``head`` holds its most frequent rows.
    ``classes`` holds the class of each word ID, followed by the class of each suffix bucket.
    """

    vocabulary: DataFrame
    head: pa.Table
    classes: np.ndarray
    class_bigrams: np.ndarray
    class_weights: np.ndarray
    n_distinct_words: int

    @property
    def n_tokens(self) -> int:
        return int(self.class_bigrams.sum())

    @property
    def n_texts(self) -> int:
        return int(self.class_bigrams[BOUNDARY].sum())

    @property
    def transitions(self) -> np.ndarray:
        """Smoothed transition probabilities from the previous class (row) to the next class (column)."""
        return _estimate_transition_probs(self.class_bigrams)


def train_model(
    docs: DataFrame,
    n_classes: int = 64,
    endings: int = 1024,
    sweeps: int = 8,
    head_words: int = 1 << 18,
) -> ClassModel:
    """Train a model on all tokens in ``docs``.

    Each word is clustered by its own bigrams, and OOV words are hashed into ``endings`` suffix buckets. At most
    ``head_words`` words of up to 64 bytes are sent to the tasks.
    """
    texts = to_keyed_texts(docs)
    vocabulary = stored(_assign_word_ids(stored(_count_words(texts.select("text")))))
    vocab_size, total_words = vocabulary.agg(F.count("*"), F.sum("count")).first()
    if vocab_size + endings > np.iinfo(np.int32).max:
        raise ValueError(
            f"{vocab_size} distinct words are too many to number in 32 bits."
        )
    head = vocabulary.filter(
        (F.col("unit") <= head_words) & (F.octet_length("word") <= _MAX_HEAD_WORD_BYTES)
    )
    head = head.toArrow().sort_by("unit").combine_chunks()
    head_ids = head.select(["unit"])

    def count_bigrams(batch: pa.RecordBatch) -> Iterator[Bigrams]:
        for block in iter_text_blocks([batch]):
            word_ids, offsets = _gather_word_field(block, head_ids, "unit")
            tokens = np.insert(word_ids, offsets[1:], BOUNDARY)
            pairs, counts = np.unique(
                np.roll(tokens, 1) << 32 | tokens, return_counts=True
            )
            yield pairs >> 32, pairs & 0xFFFFFFFF, counts

    encoded = _encode_texts(texts, vocabulary, head, F.col("unit")).drop("key")
    classes, class_bigrams = exchange_classes(
        encoded, 1 + vocab_size, n_classes, sweeps, total_words or 0, count_bigrams
    )

    suffix_counts = _count_words_by_suffix_and_class(
        vocabulary, classes, endings, n_classes
    )
    suffix_classes = _assign_suffix_classes(suffix_counts, class_bigrams).astype(
        classes.dtype
    )
    class_weights = (
        class_bigrams.sum(axis=0)
        + suffix_counts.sum(axis=0)
        + np.bincount(suffix_classes, minlength=n_classes)
    )
    class_weights[BOUNDARY] += 1
    return ClassModel(
        vocabulary,
        head,
        np.append(classes, suffix_classes),
        class_bigrams,
        class_weights,
        vocab_size,
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and likelihood scores for each row.

    ``score`` is the text's log10 probability, from which ``perplexity`` is derived. ``base_score`` is a baseline: the
    log10 probability under a unigram model with add-one smoothing and a single OOV word.
    """
    first_suffix_id = 1 + model.n_distinct_words
    word_id = F.coalesce(
        "unit", first_suffix_id + _suffix_bucket(len(model.classes) - first_suffix_id)
    ).alias("unit")
    count = F.coalesce("count", F.lit(0)).alias("count")
    components = _sum_score_components(
        _encode_texts(
            to_keyed_texts(docs), model.vocabulary, model.head, word_id, count
        ),
        model,
    )

    log_weight = F.col("log_weight") + math.log10(model.n_texts + 1)
    end_token_known = int(model.n_texts > 0)
    log_total = math.log10(
        model.n_tokens + model.n_distinct_words + end_token_known + 1
    )
    score = F.col("log_steps") + log_weight
    return components.select(
        "key.doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.col("n_unknown") - 1 + end_token_known).alias("n_known"),
        (log_weight - F.col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _iter_word_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        yield block, Words.of(block["text"], lower_ascii=True)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_per_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _iter_word_blocks(batches):
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.ids)}
            )

    return (
        texts.mapInArrow(count_per_block, "word binary, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _assign_word_ids(counts: DataFrame) -> DataFrame:
    """Assign word IDs starting at 1, in descending order of frequency."""
    ranked = number_within(
        counts.withColumn("rarity", -F.col("count")),
        [],
        ["rarity", "word"],
        "place",
        hot=True,
    )
    return ranked.select("word", "count", (F.col("place") + 1).alias("unit"))


def _suffix_bucket(n_buckets: int) -> Column:
    return F.crc32(F.substring("word", -_SUFFIX_BYTES, _SUFFIX_BYTES)) % n_buckets


def _count_words_by_suffix_and_class(
    vocabulary: DataFrame, classes: np.ndarray, endings: int, n_classes: int
) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        flat_indices = (
            batch["ending"].to_numpy() * n_classes + classes[batch["unit"].to_numpy()]
        )
        return np.bincount(flat_indices, minlength=endings * n_classes)

    words = vocabulary.select("unit", _suffix_bucket(endings).alias("ending"))
    return sum_over_batches(words, count_batch, endings * n_classes).reshape(
        endings, n_classes
    )


def _estimate_transition_probs(class_bigrams: np.ndarray) -> np.ndarray:
    smoothed = class_bigrams + _TRANSITION_PRIOR
    return smoothed / smoothed.sum(axis=1, keepdims=True)


def _assign_suffix_classes(
    suffix_counts: np.ndarray, class_bigrams: np.ndarray
) -> np.ndarray:
    """Assign each suffix bucket the class that maximizes OOV likelihood in the contexts of its known words' classes.

    The majority class is not a safe choice: it may be so narrow that the other words' contexts are all improbable.
    """
    token_counts = class_bigrams.sum(axis=0)
    vocab_sizes = suffix_counts.sum(axis=0)
    log_probs = np.log(
        _estimate_transition_probs(class_bigrams) / (token_counts + vocab_sizes + 1)
    )
    substitution_scores = (
        class_bigrams.T @ log_probs + class_bigrams @ log_probs.T
    ) / np.maximum(token_counts, 1)[:, None]
    # Empty suffix buckets fall back to the class distribution of the whole vocabulary.
    class_scores = (
        suffix_counts + vocab_sizes / max(vocab_sizes.sum(), 1)
    ) @ substitution_scores
    return 1 + np.where(vocab_sizes > 0, class_scores, -np.inf)[:, 1:].argmax(axis=1)


def _encode_texts(
    texts: DataFrame, vocabulary: DataFrame, head: pa.Table, *fields: Column
) -> DataFrame:
    """Encode each ``text`` as packed 4-byte indices into ``head``, using -1 for words that are not in it.

    The ``tail`` array holds the ``fields`` of those remaining words in text order, or is null if there are none.
    """
    head_words = head["word"].combine_chunks()

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words in _iter_word_blocks(batches):
            head_indices = (
                pc.index_in(words.distinct, head_words)
                .fill_null(-1)
                .to_numpy()[words.ids]
            )
            tail_positions = np.flatnonzero(head_indices < 0)
            tail_offsets = np.searchsorted(tail_positions, words.offsets)
            yield pa.record_batch(
                {
                    "key": block["key"],
                    "text": [
                        text.tobytes()
                        for text in np.split(head_indices, words.offsets[1:-1])
                    ],
                    "tail": pa.ListArray.from_arrays(
                        tail_offsets, words.distinct.take(words.ids[tail_positions])
                    ),
                }
            )

    # Duplicate rows share a key, so add a unique row ID and materialize it to keep it stable.
    encoded = texts.mapInArrow(
        encode_batches, f"{KEY_DDL}, text binary, tail array<binary>"
    )
    encoded = stored(encoded.withColumn("row", F.monotonically_increasing_id()))
    words = join_lookup(
        encoded.select("row", F.posexplode("tail").alias("place", "word")),
        vocabulary,
        ["word"],
        "left",
    )
    tails = (
        words.select("row", F.struct("place", *fields).alias("found"))
        .repartition("row")
        .groupBy("row")
    )
    tails = tails.agg(F.sort_array(F.collect_list("found")).alias("tail"))
    return encoded.drop("tail").join(never_broadcast(tails), "row", "left").drop("row")


def _gather_word_field(
    block: pa.RecordBatch, head: pa.Table, field: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return every word's ``field`` and each text's word offset for a block of ``_encode_texts`` output."""
    data, offsets = concat_with_offsets(to_byte_strings(block["text"]))
    head_indices = np.frombuffer(data, np.int32)
    values = np.append(head[field].to_numpy(), 0)[head_indices]
    values[head_indices < 0] = block["tail"].flatten().field(field).to_numpy()
    return values, offsets // head_indices.itemsize


def _sum_score_components(encoded: DataFrame, model: ClassModel) -> DataFrame:
    """Sum each text's log transition scores and log word weights, and count its tokens and OOV words."""
    head = model.head.drop_columns("word")
    classes = model.classes
    log_transitions = np.log10(model.transitions / np.maximum(model.class_weights, 1))

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            (word_ids, offsets), (counts, _) = (
                _gather_word_field(block, head, field) for field in ("unit", "count")
            )
            class_ids = np.insert(classes[word_ids], offsets[1:], BOUNDARY)
            text_indices = np.arange(len(block))
            word_to_text = np.repeat(text_indices, np.diff(offsets))
            yield pa.record_batch(
                {
                    "key": block["key"],
                    "n_tokens": np.diff(offsets) + 1,
                    "n_unknown": np.bincount(
                        word_to_text[counts == 0], minlength=len(block)
                    ),
                    "log_weight": np.bincount(
                        word_to_text, np.log10(counts + 1), len(block)
                    ).astype(np.float64),
                    "log_steps": np.add.reduceat(
                        log_transitions[np.roll(class_ids, 1), class_ids],
                        offsets[:-1] + text_indices,
                    ),
                }
            )

    return encoded.mapInArrow(
        score_batches,
        f"{KEY_DDL}, n_tokens long, n_unknown long, log_weight double, log_steps double",
    )
