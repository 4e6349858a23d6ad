"""Fuzzy hashing of 64-bit fingerprints with the perfect binary Golay code (23, 12, 7).

Every 23-bit word is within Hamming distance 3 of exactly one codeword, whose 12 message bits are its index. With one
bit flipped, the word decodes to the same codeword or, if it was at distance exactly 3, possibly to one of five others.
"""

from itertools import combinations

import numpy as np

# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_MAX_NEARBY_INDICES = 6

# The bit offset and width of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    remainders = words.copy()
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        remainders ^= (remainders >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return remainders


def _build_error_patterns() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits. The lowest-weight one comes first and pads the row."""
    error_positions = (
        bits for weight in range(5) for bits in combinations(range(_WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    patterns_by_syndrome = [[] for _ in range(1 << _CHECK_BITS)]
    for pattern, syndrome in zip(patterns, _compute_syndromes(patterns)):
        patterns_by_syndrome[syndrome].append(pattern)
    return np.array(
        [
            row + row[:1] * (_MAX_NEARBY_INDICES - len(row))
            for row in patterns_by_syndrome
        ]
    )


_ERROR_PATTERNS = _build_error_patterns()


def find_nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per word: the one it decodes to, followed by those reachable with one bit flip."""
    return (words[:, None] ^ _ERROR_PATTERNS[_compute_syndromes(words)]) >> _CHECK_BITS


def compute_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return up to 33 keys per fingerprint, as parallel arrays of fingerprint indices and keys.

    Fingerprints within Hamming distance 2 always share a key: at least one of their three segments is identical, and
    both are within one bit flip of an intermediate fingerprint whose keys they receive. A key combines one exact
    segment with a codeword index for each of the other two, about 45 bits in total, so unrelated fingerprints rarely
    collide even among billions.
    """
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    indices = [find_nearby_indices(segment) for segment in segments]
    key_tables = []
    for exact_index, segment in enumerate(segments):
        left, right = (nearby for i, nearby in enumerate(indices) if i != exact_index)
        decoded = np.hstack(
            [
                left << _INDEX_BITS | right[:, :1],
                left[:, :1] << _INDEX_BITS | right[:, 1:],
            ]
        )
        key_tables.append(
            (exact_index << _WORD_BITS | segment[:, None]) << 2 * _INDEX_BITS | decoded
        )
    keys = np.sort(np.hstack(key_tables), axis=1)
    is_first_occurrence = np.diff(keys, axis=1, prepend=-1) != 0
    return np.nonzero(is_first_occurrence)[0], keys[is_first_occurrence]
