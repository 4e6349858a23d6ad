"""Vectorized text processing within a task, in blocks of bounded size."""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20


def _build_byte_class_table(separators: str, punctuation: str = "") -> bytes:
    """Build a byte-to-class lookup table. A word is a run of bytes with the same nonzero class."""
    return bytes(
        0 if chr(byte) in separators else 2 if chr(byte) in punctuation else 1
        for byte in range(256)
    )


SPLIT_ON_WHITESPACE = _build_byte_class_table(string.whitespace)
SPLIT_DROP_PUNCTUATION = _build_byte_class_table(string.whitespace + string.punctuation)
SPLIT_KEEP_PUNCTUATION = _build_byte_class_table(string.whitespace, string.punctuation)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks whose total ``text`` size exceeds ``max_bytes`` by at most one text."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        block_ids = (np.cumsum(lengths) - lengths) // max_bytes
        starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def to_byte_strings(column: pa.Array) -> list[bytes]:
    return column.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_with_offsets(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts and their offsets."""
    return b"".join(texts), lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a block of texts. Text ``i`` is ``distinct[ids[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        class_table: bytes = SPLIT_ON_WHITESPACE,
        lower_ascii: bool = False,
    ) -> "Words":
        data, text_offsets = concat_with_offsets(to_byte_strings(texts))
        byte_classes = np.frombuffer(
            b"\0" + data.translate(class_table) + b"\0", np.uint8
        )
        in_word = byte_classes != 0
        is_boundary = byte_classes[1:] != byte_classes[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        word_bytes = np.frombuffer(data.lower() if lower_ascii else data, np.uint8)[
            in_word[1:-1]
        ]
        return cls.from_offsets(
            word_bytes,
            lengths_to_offsets(ends - starts),
            np.searchsorted(starts, text_offsets),
        )

    @classmethod
    def from_offsets(
        cls, word_bytes: np.ndarray, byte_offsets: np.ndarray, word_offsets: np.ndarray
    ) -> "Words":
        """Build from concatenated word bytes, the byte offset of each word and the word offset of each text."""
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(word_bytes)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(byte_offsets) - 1, buffers
        ).dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.binary()),
            encoded.indices.to_numpy(),
            word_offsets,
        )

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.per_text)

    def sum_per_text(self, vocab_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.text_of_word(), vocab_values[self.ids], len(self.offsets) - 1
        ).astype(np.float64)

    def folded_hashes(self) -> np.ndarray:
        """Return a case-insensitive 64-bit hash of each word."""
        casefolded = (
            word.decode(errors="replace").casefold().encode()
            for word in to_byte_strings(self.distinct)
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, casefolded), np.uint64, len(self.distinct)
        )[self.ids]

    def ngram_starts(self, n: int) -> np.ndarray:
        """Return the start positions of n-grams that do not cross a text boundary."""
        text_ids = self.text_of_word()
        return np.flatnonzero(
            text_ids[n - 1 :] == text_ids[: max(len(text_ids) - n + 1, 0)]
        )


def hash_ngrams(word_hashes: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of the n-gram at each position in ``starts``."""
    hashes = word_hashes[starts]
    for offset in range(1, n):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(
            0x9E3779B97F4A7C15
        ) + word_hashes[starts + offset]
    return hashes


def assign_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Assign 64-bit hashes to ``2 ** bits`` buckets by their high bits."""
    return (hashes >> np.uint64(64 - bits)).astype(np.intp)


def sum_over_batches(
    df: DataFrame, vector_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum per-batch vectors of length ``size`` over ``df``, pre-aggregating each partition before the shuffle."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(vector_fn, batches), np.zeros(size))
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "value": total[indices]})

    totals = (
        df.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    collected = totals.toArrow()
    vector = np.zeros(size)
    vector[collected["cell"].to_numpy()] = collected["value"].to_numpy()
    return vector


def sum_over_blocks(
    df: DataFrame, vector_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Like ``sum_over_batches``, but call ``vector_fn`` on size-bounded blocks. Requires a ``text`` column."""
    return sum_over_batches(
        df, lambda batch: sum(map(vector_fn, iter_text_blocks([batch]))), size
    )
