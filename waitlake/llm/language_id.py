"""Language identification with a string kernel.

The kernel is the blended-spectrum presence kernel: the number of distinct character n-grams, of all lengths up to a
limit, that two texts share, normalized so that self-similarity is 1. A one-vs-rest kernel ridge regression is fitted
per language. The Nystrom approximation restricts the regressions to kernel values against a few landmark texts, so
training is a sum of small matrices over tasks, and scoring is a matrix product with no shuffle.

A book-length text contains nearly every hashed n-gram and would look equally similar to all languages. Long texts are
therefore split into sections that cover the full text, and the sections' kernel values are averaged.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlake.llm.blocks import to_byte_strings, sum_over_blocks
from waitlake.llm.documents import (
    sample_prefilter,
    stored,
    text_bytes,
    deterministic_uniform,
)
from waitlake.operators.skew import top_per_key

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_TEXT_BATCH_SIZE = 32
_NGRAM_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class SpectrumKernel:
    """Kernel over lowercase character n-grams of length 1 to ``max_length``, hashed to ``2 ** bits`` features."""

    max_length: int = 4
    bits: int = 16
    section_length: int = 4096

    def presence(self, code_points: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashed n-grams that occur in ``code_points``."""
        present = np.zeros(1 << self.bits, bool)
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(self.max_length):
            hashes = (hashes[:-1] + code_points[offset:]) * np.uint32(_NGRAM_MULTIPLIER)
            present[(hashes >> 32 - self.bits).astype(np.intp)] = True
        return present

    def features(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield batches of feature vectors, one per text: the mean of its sections' L2-normalized presence vectors.

        Sections are weighted by their distinct n-gram count, so long repetitive runs do not outweigh real prose.
        """
        for batch_start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = to_byte_strings(texts.slice(batch_start, _TEXT_BATCH_SIZE))
            vectors = np.zeros((len(batch), 1 << self.bits), np.float32)
            for vector, text in zip(vectors, batch):
                total_weight = 0
                for section in self._sections(_to_code_points(text)):
                    feature_ids = np.flatnonzero(self.presence(section))
                    vector[feature_ids] += math.sqrt(len(feature_ids))
                    total_weight += len(feature_ids)
                vector /= total_weight
            yield vectors

    def _sections(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Split evenly into sections of up to ``section_length``, plus an overlap that completes trailing n-grams."""
        step = math.ceil(
            len(code_points) / math.ceil(len(code_points) / self.section_length)
        )
        return (
            code_points[start : start + step + self.max_length - 1]
            for start in range(0, len(code_points), step)
        )


def _to_code_points(text: bytes) -> np.ndarray:
    """Return the code points of the lowercased text, padded with a space on each side."""
    return np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), "<u4"
    )


def l2_normalize_rows(presence: np.ndarray) -> np.ndarray:
    """Scale presence vectors to unit L2 norm. The dot product of two such rows is the kernel value of their texts."""
    norms = np.sqrt([np.count_nonzero(row) for row in presence], dtype=np.float32)
    return presence * (1 / norms)[:, None]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier. ``weights`` is the landmark features times their regression coefficients.

    A single product with a text's features therefore gives the coefficient-weighted sum of its kernel values.
    """

    kernel: SpectrumKernel
    languages: tuple[str, ...]
    weights: np.ndarray

    def prediction(self) -> Column:
        """Return a struct column of ``lang_pred`` and ``score``, computed from the ``text`` column alone.

        The score, from 0 to 1, is the predicted language's share of the positive regression outputs. Ties go to the
        first language in code point order. Texts that are null or have no letters get ``und`` and 0, as do all texts
        if the model has no languages.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined

        @F.arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            outputs = np.vstack(
                [vectors @ self.weights for vectors in self.kernel.features(texts)]
            )
            clipped_outputs = outputs.astype(np.float64).clip(min=1e-9)
            predictions = pa.array(self.languages).take(outputs.argmax(axis=1))
            scores = pa.array(clipped_outputs.max(axis=1) / clipped_outputs.sum(axis=1))
            return pa.StructArray.from_arrays(
                [predictions, scores], ["lang_pred", "score"]
            )

        return F.when(_has_letter(), predict(text_bytes())).otherwise(undetermined)


def train_identifier(
    labelled_docs: DataFrame,
    texts_per_language: int = 1000,
    landmarks: int = 256,
    ridge: float = 0.01,
    kernel: SpectrumKernel = SpectrumKernel(),
) -> LanguageIdentifier:
    """Train a ``lang`` classifier on a deterministic sample of up to ``texts_per_language`` full texts per language.

    Rows with a null ``lang`` or no letters are ignored. The ``landmarks`` are divided evenly among the languages, with
    at least one each. Up to ``MAX_LANGUAGES`` languages are supported.
    """
    sample = stored(_sample_per_language(labelled_docs, texts_per_language))
    languages = tuple(
        sorted(row.lang for row in sample.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageIdentifier(kernel, (), np.zeros((0, 0), np.float32))
    packed_bits = _pack_presence_bits(
        sample.filter(F.col("place") <= max(landmarks // len(languages), 1)), kernel
    )
    n_landmarks = len(packed_bits)

    def compute_normal_equations(block: pa.RecordBatch) -> np.ndarray:
        active_features, basis = _build_landmark_features(packed_bits)
        kernel_values = np.vstack(
            [
                vectors[:, active_features] @ basis.T
                for vectors in kernel.features(block["text"])
            ]
        )
        one_hot_labels = np.equal.outer(
            block["lang"].to_numpy(zero_copy_only=False), np.array(languages, object)
        )
        return (
            kernel_values.T
            @ np.hstack([kernel_values, one_hot_labels], dtype=np.float64)
        ).ravel()

    normal_equations = sum_over_blocks(
        sample, compute_normal_equations, n_landmarks * (n_landmarks + len(languages))
    ).reshape(n_landmarks, -1)
    active_features, basis = _build_landmark_features(packed_bits)
    # Diagonal jitter keeps the system non-singular when there are duplicate landmarks.
    penalty = ridge * (basis @ basis.T) + 1e-6 * np.eye(n_landmarks)
    coefficients = np.linalg.solve(
        normal_equations[:, :n_landmarks] + penalty, normal_equations[:, n_landmarks:]
    )
    weights = np.zeros((1 << kernel.bits, len(languages)), np.float32)
    weights[active_features] = basis.T @ coefficients
    return LanguageIdentifier(kernel, languages, weights)


def keep_identified(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows that contain a letter and score at least ``min_score``, keeping all columns.

    If the identifier has no languages, the score check is skipped and every text with a letter is kept.
    """
    if not identifier.languages:
        return docs.filter(_has_letter())
    return docs.filter(_has_letter() & (identifier.prediction()["score"] >= min_score))


def _has_letter() -> Column:
    return F.col("text").cast("string").rlike(r"\p{L}")


def _sample_per_language(labelled_docs: DataFrame, sample_size: int) -> DataFrame:
    """Return up to the first ``sample_size`` usable rows per language in hash order, with their rank as ``place``."""
    docs_with_lang = labelled_docs.select(
        "doc_id", "text", F.col("lang").cast("string")
    ).filter("lang IS NOT NULL")
    lang_counts = stored(
        docs_with_lang.groupBy("lang").agg(F.count("*").alias("n_texts"))
    )
    if lang_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    sample_key = deterministic_uniform("doc_id", "text").alias("draw")
    usable_docs = docs_with_lang.filter(_has_letter()).select(
        "lang", text_bytes().alias("text"), sample_key
    )
    # Prefilter so that text is only shuffled for rows that have a chance of being sampled.
    candidates = usable_docs.join(F.broadcast(lang_counts), "lang").filter(
        sample_prefilter(F.col("draw"), sample_size, F.col("n_texts"))
    )
    return top_per_key(candidates, ["lang"], ["draw"], sample_size, "place").select(
        "lang", "text", "place"
    )


def _pack_presence_bits(landmarks: DataFrame, kernel: SpectrumKernel) -> np.ndarray:
    """Collect the landmarks' bit-packed presence vectors, which have a fixed size regardless of text length."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            presence = map(
                kernel.presence, map(_to_code_points, to_byte_strings(batch["text"]))
            )
            yield pa.record_batch(
                {
                    "bits": pa.array(
                        [np.packbits(row).tobytes() for row in presence], pa.binary()
                    )
                }
            )

    rows = landmarks.select("text").mapInArrow(pack_batches, "bits binary").collect()
    return np.array(
        [
            np.frombuffer(bits, np.uint8)
            for bits in sorted(bytes(row.bits) for row in rows)
        ]
    )


def _build_landmark_features(packed_bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the n-grams present in any landmark, and the landmark feature matrix restricted to them."""
    active_features = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(packed_bits)))
    return active_features, l2_normalize_rows(
        np.unpackbits(packed_bits, axis=1).view(bool).take(active_features, axis=1)
    )
