"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """Positions ``first`` to ``last`` inclusive, and the sum of their scores."""

    first: int
    last: int
    score: float


class _CandidateSegment(NamedTuple):
    first: int
    last: int
    total_before: float
    total_after: float
    # Index of the nearest earlier candidate with a lower total_before; these links keep the scan linear.
    lower: int


def maximal_segments(
    hits: Iterable[tuple[int, float]], background_score: float
) -> list[Segment]:
    """Return all maximal-scoring segments, from left to right.

    ``hits`` holds the ``(position, score)`` pairs with a positive score, sorted by position. All
    other positions have the negative ``background_score``, so gaps need not be iterated over.
    """
    candidates: list[_CandidateSegment] = []
    total, prev_position = 0.0, -1
    for position, score in hits:
        first = position
        total_before = total + (position - prev_position - 1) * background_score
        total = total_before + score
        prev_position = position
        lower_idx = len(candidates) - 1
        while True:
            while lower_idx >= 0 and candidates[lower_idx].total_before >= total_before:
                lower_idx = candidates[lower_idx].lower
            if lower_idx < 0 or candidates[lower_idx].total_after >= total:
                break
            merged = candidates[lower_idx]
            del candidates[lower_idx:]
            first = merged.first
            total_before = merged.total_before
            lower_idx = merged.lower
        candidates.append(
            _CandidateSegment(first, position, total_before, total, lower_idx)
        )
    return [
        Segment(seg.first, seg.last, seg.total_after - seg.total_before)
        for seg in candidates
    ]
