"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative scores ``before`` and ``after`` it.

    ``lower`` is the stack index of the nearest earlier candidate with a smaller ``before``, or -1.
    """

    start: int
    end: int
    before: float
    after: float
    lower: int


def maximal_segments(
    positive_scores: Iterable[tuple[int, float]], background_score: float
) -> list[tuple[int, int, float]]:
    """Return ``(start, end, score)`` for the best segment and, recursively, the best on each side.

    ``positive_scores`` holds ``(position, score)`` pairs sorted by position. All other positions
    score ``background_score``, which is negative, so the scan can skip them.
    """
    stack: list[_Candidate] = []
    total, end = 0.0, 0
    for start, score in positive_scores:
        total_before = total + (start - end) * background_score
        total, end = total_before + score, start + 1
        lower_index = len(stack) - 1
        while True:
            while lower_index >= 0 and stack[lower_index].before >= total_before:
                lower_index = stack[lower_index].lower
            if lower_index < 0 or stack[lower_index].after >= total:
                break
            merged = stack[lower_index]
            del stack[lower_index:]
            start = merged.start
            total_before = merged.before
            lower_index = merged.lower
        stack.append(_Candidate(start, end, total_before, total, lower_index))
    return [
        (segment.start, segment.end, segment.after - segment.before)
        for segment in stack
    ]
