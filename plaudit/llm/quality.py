"""Quality filters for text that is too short, too repetitive or too random to train on.

Prose of a given length compresses to a narrow band of ratios in any language. Spam and templates
fall below the band; base64 and higher-entropy noise exceed it once longer than about 300 bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from plaudit.functions.sql import double
from plaudit.llm.arrays import mix64, find_parent_indices
from plaudit.llm.frames import unwrap_rows, wrap_rows
from plaudit.llm.texts import WHITESPACE, Words, as_bytes, make_struct, text_udf

SYMBOLS = b"#*$%&|<>"

_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_CHUNK_COUNT_FIELDS = ("n_chunks", "n_repetitive_chunks", "n_incompressible_chunks")
_METRIC_TYPES = dict.fromkeys(_COUNT_FIELDS + _CHUNK_COUNT_FIELDS, "bigint") | {
    "ratio": "double"
}

# Whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = WHITESPACE.encode() + bytes(range(0x80, 0xC0))

_ASCII = bytes(range(0x80))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    A band is ``(bytes, min ratio, max ratio)`` for Zstandard at ``level``. Limits are interpolated
    on log length between bands and clamped beyond the first and last. The defaults allow for
    scripts with three bytes per letter, which compress best, and for Chinese, which compresses
    worst.

    ASCII noise compresses about as well as Chinese, so ASCII text must also satisfy the
    ``(bytes, max ratio)`` pairs in ``ascii_limits``, starting at the first listed length. These
    relax linearly with the fraction of non-ASCII bytes and reach the band at ``foreign_share``.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    level: int = 3
    chunk_bytes: int = 2048
    max_odd_chunk_share: float = 0.3
    bands: tuple[tuple[int, float, float], ...] = (
        (32, 0.50, 1.50),
        (256, 0.30, 1.06),
        (1024, 0.21, 0.82),
        (2048, 0.18, 0.75),
        (16384, 0.13, 0.68),
        (131072, 0.10, 0.62),
    )
    ascii_limits: tuple[tuple[int, float], ...] = (
        (256, 0.91),
        (512, 0.81),
        (1024, 0.74),
        (2048, 0.70),
    )
    foreign_share: float = 0.25

    def sides(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return compression ratios and whether each is below (-1), in (0) or above (1) its band."""
        compress = zstandard.ZstdCompressor(level=self.level).compress
        ratios = np.array(
            [len(compress(text)) / len(text) if text else 1.0 for text in texts]
        )
        band_lengths, *limits = np.transpose(self.bands)
        sizes = np.array([len(text) or 1 for text in texts])
        log_sizes = np.log(sizes)
        lower, upper = (
            np.interp(log_sizes, np.log(band_lengths), limit) for limit in limits
        )
        ascii_lengths, ascii_limits = np.transpose(self.ascii_limits)
        ascii_upper = np.interp(
            log_sizes, np.log(ascii_lengths), ascii_limits, left=np.inf
        )
        non_ascii_shares = (
            np.array([len(text.translate(None, _ASCII)) for text in texts]) / sizes
        )
        upper -= np.maximum(upper - ascii_upper, 0) * np.maximum(
            1 - non_ascii_shares / self.foreign_share, 0
        )
        return ratios, (ratios > upper).astype(np.int64) - (ratios < lower)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, ``base_failed``, the first rejection ``reason``, and ``kept``.

    Text is split into words on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier
    line), ``n_repeat_words`` (words covered by n-grams repeated within the text), the compression
    ``ratio``, and chunk counts (total, below the band and above it). The last chunk overlaps the
    previous one as needed to reach full length; a text shorter than a chunk has no chunks.

    A null text is treated as empty and rejected as too short. Long texts are never truncated. Each
    row is evaluated independently, regardless of its id, so no shuffle is needed.
    """
    fields = ", ".join(f"{name}: {dtype}" for name, dtype in _METRIC_TYPES.items())
    metrics_udf = text_udf(
        lambda texts: _compute_metrics(texts, rules), f"struct<{fields}, side: bigint>"
    )
    wrapped = wrap_rows(docs, text="binary(string(text))")
    too_short = f"n_words < {rules.min_words:d}"
    too_many_repeats = f"100 * n_repeat_words > {rules.max_repeat_percent:d} * n_words"
    max_outlier_chunks = f"{double(rules.max_odd_chunk_share)} * n_chunks"
    reason = f"""CASE
        WHEN {too_short} THEN 'too_short'
        WHEN {too_many_repeats} THEN 'repeated_words'
        WHEN side < 0 THEN 'repetitive'
        WHEN side > 0 THEN 'incompressible'
        WHEN n_repetitive_chunks > {max_outlier_chunks} THEN 'repetitive_chunks'
        WHEN n_incompressible_chunks > {max_outlier_chunks} THEN 'incompressible_chunks' END"""
    return unwrap_rows(
        wrapped.withColumn("measures", metrics_udf("text")).select("row", "measures.*"),
        **{name: name for name in _METRIC_TYPES},
        base_failed=f"{too_short} OR {too_many_repeats}",
        reason=reason,
        kept=f"{reason} IS NULL",
    )


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    words, raw_texts = Words(texts), as_bytes(texts)
    ratios, sides = rules.sides(raw_texts)
    chunks = [_split_chunks(text, rules.chunk_bytes) for text in raw_texts]
    n_chunks = np.array([len(text_chunks) for text_chunks in chunks])
    _, chunk_sides = rules.sides(
        [chunk for text_chunks in chunks for chunk in text_chunks]
    )
    chunk_rows = np.repeat(np.arange(len(raw_texts)), n_chunks)
    return make_struct(
        n_words=words.counts,
        word_chars=[len(text.translate(None, _NON_WORD_BYTES)) for text in raw_texts],
        n_symbols=[
            len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
        ],
        n_dup_lines=[_count_duplicate_lines(text) for text in raw_texts],
        n_repeat_words=_count_repeated_words(words, rules.repeat_window),
        n_chunks=n_chunks,
        n_repetitive_chunks=np.bincount(
            chunk_rows[chunk_sides < 0], minlength=len(raw_texts)
        ),
        n_incompressible_chunks=np.bincount(
            chunk_rows[chunk_sides > 0], minlength=len(raw_texts)
        ),
        ratio=ratios,
        side=sides,
    )


def _split_chunks(text: bytes, size: int) -> list[bytes]:
    last_start = len(text) - size
    return [
        text[start : start + size]
        for start in (*range(0, last_start, size), last_start)
        if start >= 0
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, ngram_size: int) -> np.ndarray:
    row_indices, ngram_starts, hashes = words.ngrams(ngram_size)
    row_ngram_keys = hashes ^ mix64(row_indices)
    order = np.argsort(row_ngram_keys)
    duplicate_indices = np.flatnonzero(np.diff(row_ngram_keys[order]) == 0)
    starts = ngram_starts[
        np.union1d(order[duplicate_indices], order[duplicate_indices + 1])
    ]
    # Count words only up to the next repeated n-gram, so overlaps are not counted twice.
    n_covered = np.minimum(np.diff(starts, append=len(words.hashes)), ngram_size)
    return np.bincount(
        find_parent_indices(words.bounds, starts), n_covered, len(words.counts)
    ).astype(np.int64)
