"""Vectorised Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from plaudit.llm.arrays import (
    lengths_to_offsets,
    mix64,
    slice_by_size,
    concat_ranges,
    row_hashes,
    merge_spans,
)

# Per-word match reward, mismatch penalty and gap penalty.
MATCH = 2
MISMATCH = 1
GAP = 1

# Pairs are batched so their concatenated dynamic programming (DP) rows have about this many cells.
ROW_CELLS = 1 << 16

# Pairs that share a DP table can diverge at intervals of this many rows.
STEP_ROWS = 8

# Pairs are prefiltered in batches of about this many query words.
SCREEN_WORDS = 1 << 18

# A DP cell packs its score in the high 32 bits and its alignment's start in the low 32 bits.
_POINT = 1 << 32


class WordSpans(NamedTuple):
    """Non-empty spans ``words[starts[i] : starts[i] + lengths[i]]`` of a shared word array."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray) -> WordSpans:
        return WordSpans(self.words, self.starts[indices], self.lengths[indices])


def align(queries: WordSpans, targets: WordSpans) -> np.ndarray:
    """Return a 3 x n array of each pair's best local score, start and end in ``targets.words``."""
    results = np.zeros((3, len(queries.starts)), np.int64)
    order = np.lexsort((targets.starts, targets.lengths))
    for batch in slice_by_size((targets.lengths + queries.lengths)[order], ROW_CELLS):
        pairs = order[batch][np.argsort(-queries.lengths[order[batch]])]
        results[:, pairs] = _align_batch(queries.take(pairs), targets.take(pairs))
    return results


def align_with_min_scores(
    queries: WordSpans, targets: WordSpans, min_scores: np.ndarray
) -> np.ndarray:
    """Like :func:`align`, but return zeros for pairs below ``min_scores``, which must be positive.

    Only query words present in the target can score, so pairs with too few are skipped. In the
    other pairs the absent words are masked, so queries that differ only in those become identical.
    """
    results = np.zeros((3, len(queries.starts)), np.int64)
    sentinel = ~queries.words.dtype.type(0)
    for batch in slice_by_size(queries.lengths, SCREEN_WORDS):
        lengths = queries.lengths[batch]
        words = queries.words[concat_ranges(queries.starts[batch], lengths)]
        in_target = _words_in_targets(words, lengths, targets.take(batch))
        masked = WordSpans(
            np.where(in_target, words, sentinel),
            lengths_to_offsets(lengths)[:-1],
            lengths,
        )
        candidates = np.flatnonzero(
            _score_upper_bounds(in_target, lengths) >= min_scores[batch]
        )
        pairs = batch.start + candidates
        results[:, pairs] = _align_on_merged_targets(
            masked.take(candidates), targets.take(pairs)
        )
    return np.where(results[0] >= min_scores, results, 0)


def _words_in_targets(
    words: np.ndarray, lengths: np.ndarray, targets: WordSpans
) -> np.ndarray:
    """Check whether each word of the concatenated queries of these ``lengths`` is in its target."""
    starts, ends = merge_spans(targets.starts, targets.starts + targets.lengths)
    positions = concat_ranges(starts, ends - starts)
    stride = len(targets.words)
    vocabulary, codes = np.unique(targets.words[positions], return_inverse=True)
    postings = np.sort(codes * stride + positions)
    query_codes = np.searchsorted(vocabulary, words)
    start_keys = query_codes * stride + np.repeat(targets.starts, lengths)
    lows, highs = np.searchsorted(
        postings, [start_keys, start_keys + np.repeat(targets.lengths, lengths)]
    )
    return (vocabulary.take(query_codes, mode="clip") == words) & (lows < highs)


def _score_upper_bounds(in_target: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Bound each query's score, assuming all ``in_target`` words match and skip no target word."""
    gains = np.where(in_target, MATCH, -min(MISMATCH, GAP))
    # The cumulative sum drops by more than any score between queries, so nothing carries over.
    sums = np.cumsum(gains) - np.repeat(np.arange(len(lengths)), lengths) * _POINT
    return np.maximum.reduceat(
        sums - np.minimum.accumulate(sums - gains), lengths_to_offsets(lengths)[:-1]
    )


def _align_on_merged_targets(queries: WordSpans, targets: WordSpans) -> np.ndarray:
    """Merge near-identical target spans and align, then realign pairs that exceed their span."""
    starts = targets.starts
    ends = targets.starts + targets.lengths
    shifts = np.frexp(targets.lengths // 4)[1]
    bucket_keys = row_hashes(
        np.column_stack([shifts, starts >> shifts, ends >> shifts])
    )
    _, first_indices, groups = np.unique(
        bucket_keys, return_index=True, return_inverse=True
    )
    lows = starts[first_indices]
    highs = ends[first_indices]
    np.minimum.at(lows, groups, starts)
    np.maximum.at(highs, groups, ends)
    results = align(queries, WordSpans(targets.words, lows, highs - lows).take(groups))
    out_of_bounds = np.flatnonzero((results[1] < starts) | (results[2] > ends))
    results[:, out_of_bounds] = align(
        queries.take(out_of_bounds), targets.take(out_of_bounds)
    )
    return results


def _align_batch(queries: WordSpans, targets: WordSpans) -> np.ndarray:
    """Align a batch, sharing one DP table among pairs with the same target and query prefix.

    Queries must be sorted longest first, so that unfinished pairs form a prefix of the batch.
    """
    results = np.zeros((3, len(queries.starts)), np.int64)
    prefix_hashes = row_hashes(np.column_stack([targets.starts, targets.lengths]))
    row = best = concat_ranges(targets.starts, targets.lengths) + 1
    cell_offsets = lengths_to_offsets(targets.lengths)
    for offset in range(0, queries.lengths[0], STEP_ROWS):
        n = np.count_nonzero(queries.lengths > offset)
        lengths = np.minimum(queries.lengths[:n] - offset, STEP_ROWS)
        chunk = WordSpans(queries.words, queries.starts[:n] + offset, lengths)
        prefix_hashes = mix64(prefix_hashes[:n]) + _hash_spans(chunk)
        _, first_indices, groups = np.unique(
            prefix_hashes, return_index=True, return_inverse=True
        )
        unique_pairs, table_ids = np.unique(first_indices[groups], return_inverse=True)
        cells = concat_ranges(cell_offsets[unique_pairs], targets.lengths[unique_pairs])
        row, best = row[cells], best[cells]
        results[:, :n] = _add_rows(
            chunk.take(unique_pairs), targets.take(unique_pairs), row, best
        )[:, table_ids]
        cell_offsets = lengths_to_offsets(targets.lengths[unique_pairs])[table_ids]
    return results


def _hash_spans(spans: WordSpans) -> np.ndarray:
    words, starts, lengths = spans
    positional_hashes = mix64(words[concat_ranges(starts, lengths)]) + concat_ranges(
        0, lengths
    ).view(np.uint64)
    return np.add.reduceat(mix64(positional_hashes), lengths_to_offsets(lengths)[:-1])


def _add_rows(
    queries: WordSpans, targets: WordSpans, row: np.ndarray, best: np.ndarray
) -> np.ndarray:
    """Update the DP tables' last ``row`` and ``best`` cells in place; return the results so far."""
    offsets = lengths_to_offsets(targets.lengths)
    positions = concat_ranges(targets.starts, targets.lengths)
    words = targets.words[positions]
    columns = np.arange(len(positions))
    # Adding this ramp turns the gap recurrence over target words into a running maximum. It jumps
    # by more than any score between pairs, so nothing carries over.
    pair_biases = np.arange(len(targets.lengths)) * (
        row.max() // _POINT + MATCH * queries.lengths[0]
    )
    ramp = (GAP * columns + np.repeat(pair_biases, targets.lengths)) * _POINT
    for i in range(queries.lengths[0]):
        n_pairs = np.count_nonzero(queries.lengths > i)
        first_cols = offsets[:n_pairs]
        n = offsets[n_pairs]
        query_words = np.repeat(
            queries.words[queries.starts[:n_pairs] + i], targets.lengths[:n_pairs]
        )
        diagonal = np.append(0, row[: n - 1])
        diagonal[first_cols] = positions[first_cols]
        diagonal += np.where(
            words[:n] == query_words, MATCH * _POINT, -MISMATCH * _POINT
        )
        cells = np.maximum(
            np.maximum(diagonal, row[:n] - GAP * _POINT), positions[:n] + 1
        )
        row[:n] = np.maximum.accumulate(cells + ramp[:n]) - ramp[:n]
        np.maximum(best[:n], row[:n], out=best[:n])
    scores, end_cols = np.divmod(
        np.maximum.reduceat(best >> 32 << 32 | columns, offsets[:-1]), _POINT
    )
    return np.stack(
        [
            scores,
            np.minimum(best[end_cols] % _POINT, positions[end_cols]),
            positions[end_cols] + 1,
        ]
    )
