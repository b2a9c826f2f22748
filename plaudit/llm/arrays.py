"""NumPy helpers for hashing, run-length encoding and ragged arrays."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a fixed pseudo-random permutation of the 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sliding_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each window of ``width`` symbols, in ``log(width)`` passes."""
    hashes, covered = symbols.astype(np.uint64), 1
    while covered < width:
        step = min(covered, width - covered)
        combined = hashes[:-step] * np.uint64(pow(int(GOLDEN_GAMMA), covered, 1 << 64))
        combined ^= combined >> 32
        combined += hashes[step:]
        hashes, covered = combined, covered + step
    hashes *= GOLDEN_GAMMA
    return hashes


def row_hashes(matrix: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row."""
    return mix64(matrix.astype(np.uint64) @ (mix64(np.arange(matrix.shape[1])) | 1))


def to_byte_matrix(values: np.ndarray) -> np.ndarray:
    """Reinterpret each value, or each row of values, as one row of a byte matrix."""
    width = values.itemsize * math.prod(values.shape[1:])
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), width)


def to_byte_strings(matrix: np.ndarray) -> np.ndarray:
    """Reinterpret each row of a byte matrix as a string, so rows can be sorted and compared."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}")[:, 0]


def extract_windows(symbols: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Extract a window of ``width`` symbols at each start, zero-padding beyond both ends."""
    return sliding_window_view(np.pad(symbols, width), width)[starts + width]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each window of ``width`` values, in ``log(width)`` passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_parent_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs in which every column is constant."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds ``limit`` by at most their last item."""
    starts, _ = find_runs(lengths_to_offsets(sizes)[:-1] // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


class HashIndex:
    """Index of sorted 64-bit hashes with a leading-bits prefilter, for probes that mostly miss."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        bits = min(len(hashes).bit_length() + 6, 26)
        self.shift = 64 - bits
        self.screen = np.zeros(1 << bits, bool)
        self.screen[hashes >> self.shift] = True

    def screened(self, probes: np.ndarray) -> np.ndarray:
        """Return the indices of all matching probes, plus a few false positives."""
        return np.flatnonzero(self.screen[(probes >> self.shift).view(np.int64)])

    def matches(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all index pairs ``(i, j)`` with ``probes[i] == hashes[j]``, ordered by ``i``."""
        candidates = self.screened(probes)
        starts = np.searchsorted(self.hashes, probes[candidates], side="left")
        counts = np.searchsorted(self.hashes, probes[candidates], side="right") - starts
        return np.repeat(candidates, counts), concat_ranges(starts, counts)
