"""Smith-Waterman local alignment of two word sequences."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The score, matching word count and passage word span of the best local alignment."""

    score: int
    matches: int
    start: int
    end: int


def smith_waterman(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment of ``query`` and ``passage``, breaking ties by earliest end position."""
    match_scores = np.where(
        query[:, None] == passage, np.int32(MATCH), np.int32(MISMATCH)
    )
    scores = np.zeros((len(query) + 1, len(passage) + 1), np.int32)
    gap_penalties = GAP * np.arange(len(passage), dtype=np.int32)
    for prev_row, row, match_row in zip(scores, scores[1:], match_scores):
        candidates = np.maximum(
            np.maximum(prev_row[:-1] + match_row, prev_row[1:] + GAP), 0
        )
        # The gap penalty is linear, so a cumulative maximum evaluates all horizontal gap lengths at once.
        row[1:] = np.maximum.accumulate(candidates - gap_penalties) + gap_penalties

    row, end = map(int, np.unravel_index(scores.argmax(), scores.shape))
    best_score = int(scores[row, end])
    column = end
    matches = 0
    while scores[row, column]:
        if (
            scores[row, column]
            == scores[row - 1, column - 1] + match_scores[row - 1, column - 1]
        ):
            row, column = row - 1, column - 1
            matches += int(match_scores[row, column] == MATCH)
        elif scores[row, column] == scores[row - 1, column] + GAP:
            row -= 1
        else:
            column -= 1
    return Alignment(best_score, matches, column, end)
