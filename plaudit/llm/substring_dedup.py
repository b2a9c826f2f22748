"""Word-level exact substring deduplication using seed-and-extend.

Documents are joined on winnowed anchors, about one per four words. Only the text around shared
anchors is shuffled. Those matches are extended in both directions, and the ones that reach the
length threshold are merged into maximal repeats. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plaudit.llm.arrays import sliding_hashes
from plaudit.llm.blocks import (
    BLOCK_BYTES,
    HOT_SEED_COUNT,
    WindowScheme,
    split_into_blocks,
    build_seed_table,
    find_shared_seeds,
    total_bytes,
)
from plaudit.llm.extension import remove_spans, extend_seeds
from plaudit.llm.parcels import apply_per_address, unpack_records
from plaudit.llm.scratch import ScratchStore
from plaudit.llm.texts import Words

MIN_WORDS = 13


class WordWindows(WindowScheme):
    """Word-level windows. Words include their trailing whitespace, and seeds are keyed by hash."""

    symbol_type = key_type = "u8"

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = Words(texts)
        return words.hashes, words.bounds, words.starts

    def keys(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return sliding_hashes(symbols, self.seed_length)[positions]

    def cut(self, text: bytes, target_offset: int) -> tuple[int, int]:
        overlap_pattern = re.compile(
            rb"\S*+\s*+((?:\S++\s*+){0,%d})" % (self.length - 1)
        )
        return overlap_pattern.match(text, target_offset).span(1)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
    hot_count: int = HOT_SEED_COUNT,
) -> DataFrame:
    """Remove every run of ``min_words`` words that also occurs in a document with a smaller id.

    Words are delimited by ASCII whitespace. Duplicates are detected in the original input, not in
    the text left after removal. Adds ``removed``, the maximal repeats as ``(start, end)`` byte
    ranges, and ``kept_text``. Whitespace after a repeat is removed too; the rest is preserved.

    Null texts and texts shorter than the threshold are unchanged. Long texts are searched without
    truncation. Rows with a null id are excluded from matching. Rows that share an id are
    processed independently and never compared with each other.
    """
    scheme = WordWindows(min_words, (min_words + 1) // 2, block_bytes, hot_count)
    with ScratchStore(docs.sparkSession) as scratch:
        blocks = scratch.store(split_into_blocks(docs, scheme), "blocks")
        anchors = build_seed_table(blocks, scheme, scheme.n_shards(total_bytes(blocks)))
        shared_anchors = apply_per_address(
            anchors, lambda payloads: _join_anchors(payloads, scheme)
        )
        spans = extend_seeds(blocks, scratch.store(shared_anchors, "anchors"), scheme)
    return remove_spans(docs, spans, "kept_text", "string")


def _join_anchors(payloads: pa.Table, scheme: WindowScheme) -> pa.Table:
    anchors = unpack_records(payloads, scheme.entry_type)
    sorted_anchors = anchors.take(np.argsort(anchors["key"]))
    return find_shared_seeds(sorted_anchors, np.ones(len(anchors), bool), scheme)
