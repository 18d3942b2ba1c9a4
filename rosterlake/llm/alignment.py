"""Smith-Waterman local alignment of two word sequences, using linear memory."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its alignment's start column into these low bits and its score into the high bits.
_START_BITS = 32


class Alignment(NamedTuple):
    """The best alignment score and the corresponding span of the passage."""

    score: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, breaking ties by the earliest end position in `item`.

    The scoring matrix is filled row by row. Gap scores within a row depend on each other, but with
    a linear gap penalty they reduce to a cumulative maximum.
    """
    zero_score_row = np.arange(len(passage) + 1)
    gap_offsets = zero_score_row * (GAP << _START_BITS)
    row, best = zero_score_row, Alignment(0, 0, 0)
    for word in item:
        match_scores = np.where(
            passage == word, MATCH << _START_BITS, MISMATCH << _START_BITS
        )
        diagonal = row[:-1] + match_scores
        row = np.maximum(row + (GAP << _START_BITS), zero_score_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_offsets) + gap_offsets
        end = int((row >> _START_BITS).argmax())
        score, start = divmod(int(row[end]), 1 << _START_BITS)
        if score > best.score:
            best = Alignment(score, start, end)
    return best
