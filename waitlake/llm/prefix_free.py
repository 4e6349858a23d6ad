"""Prefix-free parsing (Boucher et al., 2019), and suffix array construction from the dictionary and parse.

A trigger is a content-defined window of bytes, selected by a rolling hash. A phrase runs from one trigger to the end
of the next, so identical text is split into identical phrases regardless of position. No phrase suffix longer than a
trigger is a proper prefix of another. Two suffixes of the text are therefore ordered by the remainder of the phrases
they start in, with ties broken by the sequences of phrases that follow.
"""

from dataclasses import dataclass

import numpy as np

from waitlake.llm.blocks import concat_with_offsets, lengths_to_offsets

_GRAM = 8
_GRAM_MULTIPLIER = 0x9E3779B97F4A7C15


def compute_suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of concatenated strings by prefix doubling. Equal suffixes share a rank."""
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(symbols))
    ranks = symbols.astype(np.int64)
    n_classes = 0
    prefix_length = 1
    while True:
        shifted_ranks = np.where(
            suffix_lengths > prefix_length, np.roll(ranks, -prefix_length) + 1, 0
        )
        classes, ranks = np.unique(ranks << 32 | shifted_ranks, return_inverse=True)
        if len(classes) == n_classes:
            return ranks
        n_classes = len(classes)
        prefix_length = 2 * prefix_length


@dataclass(frozen=True)
class PrefixFreeParser:
    """A parser that guarantees every ``depth``-byte substring contains a complete trigger after its first byte."""

    depth: int

    def __post_init__(self):
        if self.depth < _GRAM + 2:
            raise ValueError(f"Repeats must be at least {_GRAM + 2} bytes long.")

    @property
    def window(self) -> int:
        return (self.depth + _GRAM) // 2

    def triggers(
        self, data: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and text index of each trigger in concatenated texts, except at the start of a text.

        A window is a trigger if its first or last 8-gram has the minimum rolling hash in the window. Unlike a
        hash-modulo test, this bounds the phrase length for every input.
        """
        if len(data) < self.window:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        ngrams = np.ndarray(len(data) - _GRAM + 1, "<u8", data, strides=(1,))
        hashes = (ngrams * np.uint64(_GRAM_MULTIPLIER) >> 32).astype(np.uint32)
        rolling_min = hashes
        span = 1
        ngrams_per_window = self.window - _GRAM + 1
        while step := min(span, ngrams_per_window - span):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        positions = np.flatnonzero(
            (hashes[: len(rolling_min)] == rolling_min)
            | (hashes[ngrams_per_window - 1 :] == rolling_min)
        )
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        in_bounds = (positions > offsets[text_indices]) & (
            positions + self.window <= offsets[text_indices + 1]
        )
        return positions[in_bounds], text_indices[in_bounds]

    def contexts(
        self, data: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start, closing trigger position and context end of each phrase.

        A phrase's suffixes are those that start before its closing trigger. Its context is the phrase, extended so
        that those suffixes reach ``depth`` bytes, so every ``depth``-byte substring lies in exactly one context.
        Phrases in which no such substring starts are omitted.
        """
        trigger_starts, text_indices = self.triggers(data, offsets)
        starts = np.maximum(
            np.concatenate([[0], trigger_starts])[:-1], offsets[text_indices]
        )
        ends = np.minimum(trigger_starts - 1 + self.depth, offsets[text_indices + 1])
        long_enough = ends - starts >= self.depth
        return (
            text_indices[long_enough],
            starts[long_enough],
            trigger_starts[long_enough],
            ends[long_enough],
        )

    def suffix_array(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Build the suffix array of concatenated contexts, restricted to suffixes of at least ``depth`` bytes."""
        trigger_starts, _ = self.triggers(data, offsets)
        starts = np.sort(np.concatenate([offsets[:-1], trigger_starts]))
        ends = np.sort(np.concatenate([trigger_starts + self.window, offsets[1:]]))
        phrases = np.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            object,
        )
        dictionary, parse = np.unique(phrases, return_inverse=True)
        parse_offsets = np.searchsorted(starts, offsets)
        parse_ranks = compute_suffix_ranks(parse, parse_offsets)

        # Every suffix of at least ``depth`` bytes starts in the first phrase of its context.
        first_phrase_ids, first_phrase_indices = np.unique(
            parse[parse_offsets[:-1]], return_inverse=True
        )
        phrase_bytes, phrase_offsets = concat_with_offsets(
            dictionary[first_phrase_ids].tolist()
        )
        dictionary_ranks = compute_suffix_ranks(
            np.frombuffer(phrase_bytes, np.uint8), phrase_offsets
        )

        n_suffixes = np.diff(offsets) - self.depth + 1
        context_indices = np.repeat(np.arange(len(n_suffixes)), n_suffixes)
        suffix_offsets = (
            np.arange(len(context_indices))
            - lengths_to_offsets(n_suffixes)[context_indices]
        )
        phrase_suffix_ranks = dictionary_ranks[
            phrase_offsets[first_phrase_indices[context_indices]] + suffix_offsets
        ]
        next_parse_ranks = parse_ranks[parse_offsets[context_indices] + 1]
        return (offsets[context_indices] + suffix_offsets)[
            np.argsort(phrase_suffix_ranks << 32 | next_parse_ranks)
        ]

    def unmatched(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return the positions of suffixes whose ``depth``-byte prefix differs from both suffix array neighbours."""
        positions = self.suffix_array(data, offsets)
        prefixes = np.ndarray(
            len(data) - self.depth + 1, f"S{self.depth}", data, strides=(1,)
        )[positions]
        differs = np.concatenate([[True], prefixes[1:] != prefixes[:-1], [True]])
        return positions[differs[1:] & differs[:-1]]
