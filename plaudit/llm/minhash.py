"""Shingle sets and their one-permutation MinHash signatures.

Uses one-permutation hashing (Li, Owen and Zhang, 2012) with optimal densification
(Shrivastava, 2017).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from plaudit.llm.arrays import mix64, sliding_hashes
from plaudit.llm.texts import ASCII_CASELESS, Words

BIN_BITS = 8
N_BINS = 1 << BIN_BITS

# Maximum acceptable probability that two sets exactly at the similarity threshold share no band.
MAX_FALSE_NEGATIVE_RATE = 1e-5

_EMPTY_BIN = np.iinfo(np.uint64).max


class Banding(NamedTuple):
    """LSH banding parameters. Sets whose signatures match on an entire band share a bucket."""

    n_bands: int
    band_bins: int

    @classmethod
    def for_similarity(cls, similarity: float) -> Banding:
        """Choose the widest bands within the false negative limit at this Jaccard similarity."""
        options = [cls(N_BINS // width, width) for width in range(N_BINS, 0, -1)]
        valid_options = (
            option
            for option in options
            if option.miss_chance(similarity) <= MAX_FALSE_NEGATIVE_RATE
        )
        return next(valid_options, options[-1])

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity share no bucket."""
        return (1 - similarity**self.band_bins) ** self.n_bands

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one bucket id per signature and band."""
        n_used_bins = self.n_bands * self.band_bins
        bin_hashes = mix64(signatures[:, :n_used_bins] ^ mix64(np.arange(n_used_bins)))
        return bin_hashes.reshape(len(signatures), *self).sum(axis=2).view(np.int64)


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, after lowercasing A-Z.

    A text shorter than ``shingle_words`` uses its entire word sequence as its only shingle.
    """
    words = Words(texts, ASCII_CASELESS)
    hashes = sliding_hashes(words.hashes, shingle_words)
    shingle_sets = []
    for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
        if count < shingle_words:
            shingle_sets.append(
                sliding_hashes(words.hashes[start : start + count], count)
            )
        else:
            sorted_hashes = np.sort(hashes[start : start + count - shingle_words + 1])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return shingle_sets


def compute_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return a MinHash signature of :data:`N_BINS` values for each shingle set.

    The hash acts as the single permutation: its leading bits select a bin, which keeps its minimum.
    Two signatures match in a bin with probability equal to the Jaccard similarity of their sets.
    """
    hashes = np.concatenate(shingle_sets)
    rows = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    min_hashes = np.full(len(shingle_sets) * N_BINS, _EMPTY_BIN, np.uint64)
    np.minimum.at(min_hashes, rows * N_BINS + _bin_index(hashes), hashes)
    return _densify(min_hashes.reshape(-1, N_BINS))


def _densify(min_hashes: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first occupied bin in its own pseudo-random probe sequence."""
    occupied = min_hashes != _EMPTY_BIN
    dense = min_hashes.copy()
    rows, bins = np.nonzero(~occupied & occupied.any(axis=1, keepdims=True))
    probes = np.arange(N_BINS)
    while len(rows):
        probes = mix64(probes)
        source_bins = _bin_index(probes)[bins]
        found = occupied[rows, source_bins]
        dense[rows[found], bins[found]] = min_hashes[rows[found], source_bins[found]]
        rows, bins = rows[~found], bins[~found]
    return dense


def _bin_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - BIN_BITS)).view(np.int64)
