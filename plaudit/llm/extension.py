"""Extend shared seeds in both directions into exact duplicate spans, and remove those spans.

Seed occurrences are shuffled together with their left and right context. Sorting by each context
gives the match length between any two occurrences in that direction, without generating pairs. A
window is a duplicate if it fully matches an occurrence in a document with a smaller id.

Each block deduplicates its windows locally before the shuffle, and hot seeds are partitioned by
window instead of by seed. This bounds each group by ``hot_count`` or the number of blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    isnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from plaudit.llm.arrays import (
    lengths_to_offsets,
    to_byte_matrix,
    find_parent_indices,
    concat_ranges,
    row_hashes,
    find_runs,
    extract_windows,
    to_byte_strings,
    merge_spans,
)
from plaudit.llm.blocks import SHARED_SEED_DTYPE, Block, WindowScheme, total_bytes
from plaudit.llm.frames import (
    DOCUMENT_EXPRESSIONS,
    DOCUMENT_KEY,
    evaluate_once,
    unwrap_rows,
    join_document_results,
    wrap_rows,
)
from plaudit.llm.parcels import (
    PAYLOAD_SCHEMA,
    apply_per_address,
    pack_records,
    make_records,
    unpack_records,
)
from plaudit.llm.scratch import ScratchStore, stored

# Seeds are extended in groups that cover at most about this many blocks' worth of windows.
BLOCKS_PER_GROUP = 6

# Byte ranges within a text. They may overlap where the text was split into pieces.
SPAN_SCHEMA = "doc_id bigint, text_key bigint, start bigint, end bigint"

# Record sent to a block to mark ``n`` consecutive windows as duplicates.
_DUPLICATE_RUN_DTYPE = np.dtype([("start", "u4"), ("n", "u4")])


def extend_seeds(
    blocks: DataFrame, shared_seeds: DataFrame, scheme: WindowScheme
) -> DataFrame:
    """Materialize and return the duplicate spans (:data:`SPAN_SCHEMA`) containing a shared seed."""
    n_groups = total_bytes(blocks) // (BLOCKS_PER_GROUP * scheme.block_bytes) + 1

    def emit_occurrences(row: pa.Table, seed_payloads: pa.Table) -> pa.Table:
        return _CandidateWindows(
            Block(row, scheme), seed_payloads
        ).distinct_occurrences(n_groups)

    def resolve_spans(row: pa.Table, payloads: pa.Table) -> pa.Table:
        candidates = _CandidateWindows(
            Block(row, scheme), payloads.filter(~pc.field("is_verdict"))
        )
        return candidates.repeats(
            unpack_records(
                payloads.filter(pc.field("is_verdict")), _DUPLICATE_RUN_DTYPE
            )
        )

    by_block = blocks.groupBy("block")
    occurrences = by_block.cogroup(shared_seeds.groupBy("address")).applyInArrow(
        emit_occurrences, PAYLOAD_SCHEMA
    )
    duplicate_runs = apply_per_address(
        occurrences, lambda payloads: _find_duplicate_windows(payloads, scheme)
    )
    with ScratchStore(blocks.sparkSession) as scratch:
        duplicate_runs = scratch.store(duplicate_runs, "verdicts").withColumn(
            "is_verdict", lit(True)
        )
        payloads = duplicate_runs.unionByName(
            shared_seeds.withColumn("is_verdict", lit(False))
        )
        spans = by_block.cogroup(payloads.groupBy("address")).applyInArrow(
            resolve_spans, SPAN_SCHEMA
        )
        return stored(spans, "repeats")


def remove_spans(
    docs: DataFrame, spans: DataFrame, output_col: str, output_type: str
) -> DataFrame:
    """Add the merged byte ``spans`` as ``removed``, and the remaining text as ``output_col``."""
    endpoints = struct(
        *(sort_array(collect_list(side)).alias(side) for side in ("start", "end"))
    )
    doc_endpoints = (
        spans.distinct().groupBy(*DOCUMENT_KEY).agg(endpoints.alias("edges"))
    )
    merged_spans = doc_endpoints.withColumn(
        "edges", evaluate_once(col("edges"))
    ).select(*DOCUMENT_KEY, _merge_overlapping_spans(col("edges")).alias("removed"))
    full_text = expr("binary(string(row.text))")
    remaining_text = when(isnull("removed"), full_text).otherwise(
        _remaining_text(full_text)
    )
    return unwrap_rows(
        join_document_results(
            wrap_rows(docs, **DOCUMENT_EXPRESSIONS).drop("text"), merged_spans
        ),
        removed="coalesce(removed, array())",
        **{output_col: remaining_text.cast(output_type)},
    )


def _merge_overlapping_spans(endpoints: Column) -> Column:
    """Merge separately sorted starts and ends, splitting where a start exceeds the previous end."""
    starts = endpoints["start"]
    ends = endpoints["end"]
    merged_starts = F.filter(
        starts, lambda pos, i: coalesce(pos > get(ends, i - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda pos, i: coalesce(pos < get(starts, i + 1), lit(True))
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda a, b: struct(a.alias("start"), b.alias("end")),
    )


def _remaining_text(text: Column) -> Column:
    def extract_segment(full_text: Column, segment: Column) -> Column:
        return substring(full_text, segment["first"], segment["n"]).cast("string")

    def make_segment(start: Column, end: Column) -> Column:
        return struct(start + 1, end - start).cast("struct<first: int, n: int>")

    starts = array_prepend("removed.end", lit(0).cast("long"))
    ends = array_append("removed.start", length(text).cast("long"))
    # Reading a binary column copies it, so pass zip_with an array of references to a single copy.
    text_refs = array_repeat(text, size(starts))
    segments = zip_with(
        text_refs, zip_with(starts, ends, make_segment), extract_segment
    )
    return array_join(segments, "").cast("binary")


class _CandidateWindows:
    """The windows in one block that have a shared seed, ordered by position."""

    def __init__(self, block: Block, seed_payloads: pa.Table):
        self.block, self.windows = block, block.windows
        shared_seeds = unpack_records(seed_payloads, SHARED_SEED_DTYPE)
        hashes = row_hashes(to_byte_matrix(block.keys))
        _, seed_codes, seed_counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        shared_codes = seed_codes[
            np.searchsorted(block.seeds, shared_seeds["position"])
        ]
        shared_idx = np.flatnonzero(np.isin(seed_codes, shared_codes))
        counts = block.counts[shared_idx]
        self.starts = concat_ranges(block.starts[shared_idx], counts)
        self.seeds = np.repeat(block.seeds[shared_idx], counts)
        self.is_hot = np.repeat(
            np.isin(seed_codes[shared_idx], shared_codes[shared_seeds["is_hot"]]),
            counts,
        )
        self.doc_ids = np.repeat(block.doc_ids(block.starts[shared_idx]), counts)

        # A window can only have a local duplicate if its seed occurs more than once in the block.
        is_repeated = seed_counts[seed_codes[shared_idx]] > 1
        repeat_idx = shared_idx[is_repeated]
        window_idx = np.flatnonzero(np.repeat(is_repeated, counts))
        occurrences = self._occurrences(
            block.starts[repeat_idx], block.counts[repeat_idx], block.seeds[repeat_idx]
        )
        self.firsts = np.arange(len(self.starts))
        self.firsts[window_idx] = window_idx[_first_equal_windows(occurrences)]

    def distinct_occurrences(self, n_groups: int) -> pa.Table:
        """Pack the first occurrence of each distinct window, keyed to co-locate equal windows."""
        unique_idx = np.flatnonzero(self.firsts == np.arange(len(self.firsts)))
        hot_run_ids = np.cumsum(self.is_hot[unique_idx])
        run_starts, counts = find_runs(
            self.seeds[unique_idx], unique_idx - np.arange(len(unique_idx)), hot_run_ids
        )
        starts = self.starts[unique_idx[run_starts]]
        is_hot = self.is_hot[unique_idx[run_starts]]
        occurrences = self._occurrences(
            starts, counts, self.seeds[unique_idx[run_starts]]
        )
        partition_hashes = row_hashes(to_byte_matrix(occurrences["key"]))
        hot_windows = extract_windows(
            self.block.symbols, starts[is_hot], self.windows.length
        )
        partition_hashes[is_hot] = row_hashes(hot_windows)
        return pack_records(occurrences, partition_hashes % n_groups)

    def repeats(self, duplicate_runs: np.ndarray) -> pa.Table:
        """Return the byte spans of windows also found under a smaller doc_id, in any block."""
        block = self.block
        is_flagged = np.zeros(len(block.symbols), bool)
        is_flagged[concat_ranges(duplicate_runs["start"], duplicate_runs["n"])] = True
        is_duplicate = is_flagged[self.starts[self.firsts]] | (
            self.doc_ids[self.firsts] < self.doc_ids
        )
        starts = self.starts[is_duplicate]
        # Offset spans by their piece index so they do not merge across piece boundaries.
        shifted_starts = starts + find_parent_indices(block.bounds, starts)
        starts, ends = merge_spans(shifted_starts, shifted_starts + self.windows.length)
        piece_idx = find_parent_indices(
            block.bounds + np.arange(len(block.bounds)), starts
        )

        piece_offsets = lengths_to_offsets(
            pc.binary_length(block.pieces["text"]).to_numpy()
        )
        symbol_offsets = np.append(block.first_bytes, piece_offsets[-1])
        text_shifts = (
            block.pieces["offset"].to_numpy()[piece_idx] - piece_offsets[piece_idx]
        )
        spans = {
            "start": symbol_offsets[starts - piece_idx] + text_shifts,
            "end": np.minimum(
                symbol_offsets[ends - piece_idx], piece_offsets[piece_idx + 1]
            )
            + text_shifts,
        }
        return pa.table(
            {key: block.pieces[key].take(piece_idx) for key in DOCUMENT_KEY} | spans
        )

    def _occurrences(
        self, starts: np.ndarray, counts: np.ndarray, seed_positions: np.ndarray
    ) -> np.ndarray:
        """Build one record per run of windows sharing a seed. Context outside the run is zeroed."""
        block = self.block
        context_length = self.windows.reach
        left_lengths = seed_positions - starts
        context_idx = np.arange(context_length)
        left_context = extract_windows(
            block.symbols, seed_positions - context_length, context_length
        )[:, ::-1]
        right_context = extract_windows(
            block.symbols, seed_positions + self.windows.seed_length, context_length
        )
        return make_records(
            _occurrence_dtype(self.windows),
            len(starts),
            key=self.windows.keys(block.symbols, seed_positions),
            before=left_context * (context_idx < left_lengths[:, None]),
            after=right_context
            * (context_idx < (context_length - left_lengths + counts - 1)[:, None]),
            doc_id=block.doc_ids(starts),
            block=block.number,
            start=starts,
            lead=left_lengths,
            n=counts,
        )


def _occurrence_dtype(scheme: WindowScheme) -> np.dtype:
    """Return the dtype for a seed, its context (nearest symbol first) and its ``n`` windows.

    The first window is at ``start`` in its block and begins ``lead`` symbols before the seed.
    """
    context_fields = [
        (side, scheme.symbol_type, (scheme.reach,)) for side in ("before", "after")
    ]
    location_fields = [
        ("doc_id", "i8"),
        ("block", "i8"),
        ("start", "u4"),
        ("lead", "u2"),
        ("n", "u2"),
    ]
    return np.dtype([("key", scheme.key_type), *context_fields, *location_fields])


def _find_duplicate_windows(payloads: pa.Table, scheme: WindowScheme) -> pa.Table:
    """Return the runs of windows also found under a smaller doc_id, keyed by source block."""
    occurrences = unpack_records(payloads, _occurrence_dtype(scheme))
    occurrences = occurrences.take(np.argsort(occurrences["doc_id"], kind="stable"))
    counts = occurrences["n"]
    doc_ids = np.repeat(occurrences["doc_id"], counts)
    duplicate_idx = np.flatnonzero(doc_ids[_first_equal_windows(occurrences)] < doc_ids)
    offsets = lengths_to_offsets(counts)
    occurrence_idx = find_parent_indices(offsets, duplicate_idx)
    run_starts, lengths = find_runs(
        occurrence_idx, duplicate_idx - np.arange(len(duplicate_idx))
    )
    occurrence_idx = occurrence_idx[run_starts]
    starts = (
        occurrences["start"][occurrence_idx]
        + duplicate_idx[run_starts]
        - offsets[occurrence_idx]
    )
    duplicate_runs = make_records(
        _DUPLICATE_RUN_DTYPE, len(starts), start=starts, n=lengths
    )
    return pack_records(duplicate_runs, occurrences["block"][occurrence_idx])


def _first_equal_windows(occurrences: np.ndarray) -> np.ndarray:
    """Return the index of the first equal window for each window in ``occurrences``, in order."""
    offsets = lengths_to_offsets(occurrences["n"])
    first_idx = np.empty(offsets[-1], np.int64)
    if not len(occurrences):
        return first_idx
    context_length = occurrences["before"].shape[1]
    label_left, label_right = (
        _make_prefix_labeler(occurrences, side) for side in ("before", "after")
    )
    max_left = occurrences["lead"].astype(np.int32)
    min_left = max_left - occurrences["n"] + 1
    for n_left in range(context_length + 1):
        rows = np.flatnonzero((min_left <= n_left) & (n_left <= max_left))
        labels = label_left(n_left, rows) * len(occurrences) + label_right(
            context_length - n_left, rows
        )
        order = np.argsort(labels)
        window_idx = (offsets[rows] + max_left[rows] - n_left)[order]
        starts, lengths = find_runs(labels[order])
        first_idx[window_idx] = np.repeat(
            np.minimum.reduceat(window_idx, starts), lengths
        )
    return first_idx


def _make_prefix_labeler(
    occurrences: np.ndarray, side: str
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a function of ``(n, rows)`` that labels rows by seed and ``n`` symbols on ``side``.

    Two sorted rows share a prefix if and only if all adjacent rows between them do.
    """
    keys = to_byte_matrix(occurrences["key"])
    context = occurrences[side]
    sort_keys = np.hstack([keys, to_byte_matrix(context)])
    order = np.argsort(to_byte_strings(sort_keys), kind="stable")
    sort_keys = sort_keys.take(order, axis=0)
    mismatches = np.ones((len(order), sort_keys.shape[1] + 1), bool)
    mismatches[1:, :-1] = sort_keys[1:] != sort_keys[:-1]
    prefix_lengths = (mismatches.argmax(axis=1) - keys.shape[1]) // context.itemsize
    prefix_lengths, ranks = prefix_lengths.astype(np.int32), np.argsort(order)
    return lambda n, rows: np.cumsum(prefix_lengths < n, dtype=np.int32)[
        ranks[rows]
    ].astype(np.int64)
