"""Maximal-scoring segments of a sequence and their statistical significance."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A half-open range of positions [`start`, `end`) and the sum of its scores."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative score `before` and `after` it.

    `lower` is the index of the nearest preceding candidate with a smaller `before`, or -1 if none.
    """

    start: int
    end: int
    before: float
    after: float
    lower: int


def find_maximal_segments(scores: Iterable[float]) -> list[Segment]:
    """Return all maximal-scoring segments, ordered by position.

    Uses the single-pass, linear-time algorithm of Ruzzo and Tompa (1999). Each positive score
    starts a candidate, which is merged with earlier candidates as long as merging lowers its
    starting cumulative score and its ending cumulative score remains the highest.
    """
    candidates: list[_Candidate] = []
    total = 0.0
    for position, score in enumerate(scores):
        start = position
        start_total = total
        total = total + score
        if score <= 0:
            continue
        lower_idx = len(candidates) - 1
        while True:
            while lower_idx >= 0 and candidates[lower_idx].before >= start_total:
                lower_idx = candidates[lower_idx].lower
            if lower_idx < 0 or candidates[lower_idx].after >= total:
                break
            previous = candidates[lower_idx]
            del candidates[lower_idx:]
            start = previous.start
            start_total = previous.before
            lower_idx = previous.lower
        candidates.append(
            _Candidate(start, position + 1, start_total, total, lower_idx)
        )
    return [Segment(c.start, c.end, c.after - c.before) for c in candidates]


@dataclass(frozen=True)
class ChanceModel:
    """Extreme-value null model for segment scores in benign text (Karlin and Altschul, 1990).

    Segments scoring above `level` occur at `rate` per token, and the rate decays by a factor of e
    for each additional `scale` of score. The maximum over n tokens follows a Gumbel distribution.
    """

    level: float
    rate: float
    scale: float

    @classmethod
    def fit(cls, scores: np.ndarray, num_tokens: int) -> "ChanceModel":
        """Fit the model to the upper half of the segment `scores` from `num_tokens` benign tokens.

        Small samples are smoothed with one pseudo-observation of scale 1, the theoretical scale
        for log-odds scores.
        """
        level = float(np.median(scores)) if len(scores) else 0.0
        excess = scores[scores >= level] - level
        return cls(
            level,
            (len(excess) + 1) / (num_tokens + 1),
            (excess.sum() + 1) / (len(excess) + 1),
        )

    def surprise(self, scores: np.ndarray, num_tokens: np.ndarray) -> np.ndarray:
        """Return the negative log p-value of each score in benign text of `num_tokens` tokens."""
        log_expected = (
            np.log(self.rate * num_tokens) - (scores - self.level) / self.scale
        )
        # In the far tail the p-value equals the expected count, so use its log to avoid underflow.
        clipped = np.clip(log_expected, -30, 30)
        return -np.log(-np.expm1(-np.exp(clipped))) + np.maximum(
            clipped - log_expected, 0
        )
