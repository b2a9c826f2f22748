"""Utilities for processing text batches as flat arrays of bytes and word hashes."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    length,
    lower,
    octet_length,
    translate,
    when,
)

from plaudit.llm.arrays import (
    mix64,
    find_parent_indices,
    slice_by_size,
    concat_ranges,
    sliding_hashes,
)

# Word delimiters: space and the control characters from tab to carriage return.
WHITESPACE = " \t\n\v\f\r"

# Process text in chunks of this size to keep memory usage independent of Spark's batch size.
CHUNK_BYTES = 1 << 19

# Per-row overhead added to the text length when sizing chunks.
ROW_OVERHEAD_BYTES = 256

# Tables for bytes.translate that map every separator to a space.
VERBATIM = re.sub(rb"\s", b" ", bytes(range(256)))
ASCII_CASELESS = VERBATIM.lower()
ALPHANUMERIC = re.sub(rb"[^a-z0-9\x80-\xff]", b" ", ASCII_CASELESS)

_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pM\pN]"

# UTF-8 lead bytes of kana and Chinese characters, which are three bytes each.
_CJK_LEAD_BYTES = range(0xE3, 0xEA)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words:
    """A batch of texts split into words, in order. Text ``i`` spans ``bounds[i]:bounds[i + 1]``.

    A word is a run of bytes that ``translation_table`` does not map to spaces. ``starts`` and
    ``ends`` are byte offsets into ``data``, the concatenated texts. A null text has no words.
    """

    def __init__(
        self,
        texts: pa.Array,
        translation_table: bytes = VERBATIM,
        split_unspaced: bool = False,
    ):
        data, self.text_bounds = flatten(texts)
        padded = b" " + data.translate(translation_table) + b" " * 8
        self.data = np.frombuffer(padded, np.uint8, len(data), offset=1)
        self._octets = np.ndarray(len(data), "<u8", padded, offset=1, strides=(1,))

        in_word = np.frombuffer(padded, np.uint8, len(data) + 2) != ord(" ")
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.text_bounds] = True
        if split_unspaced:
            cjk_starts = np.flatnonzero(
                self.data - _CJK_LEAD_BYTES.start < len(_CJK_LEAD_BYTES)
            )
            is_boundary[cjk_starts] = is_boundary[cjk_starts + 3] = True
        self.starts = np.flatnonzero(is_boundary & in_word[1:])
        self.ends = np.flatnonzero(is_boundary & in_word[:-1])
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.hashes = self._hash_words()

    @classmethod
    def plain(cls, texts: pa.Array) -> Words:
        """Split valid UTF-8 strings in any script into words, ignoring case and punctuation.

        In Chinese and Japanese, which are written without spaces, each character is a word.
        """
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
        )
        return cls(normalized, ALPHANUMERIC, split_unspaced=True)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of every n-gram within each text."""
        counts = np.maximum(self.counts - n + 1, 0)
        start_indices = concat_ranges(self.bounds[:-1], counts)
        row_indices = np.repeat(np.arange(len(counts)), counts)
        return row_indices, start_indices, sliding_hashes(self.hashes, n)[start_indices]

    def stems(self, n_bytes: int) -> np.ndarray:
        """Hash each word's first ``n_bytes`` (at most 8). This never equals its full-word hash."""
        return mix64(
            self._read(self.starts, np.minimum(self.ends, self.starts + n_bytes))
        )

    def char_spans(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert half-open word index ranges to code point offsets within their own texts."""
        continuation_offsets = np.flatnonzero(self.data >> 6 == 2)
        text_starts = self.text_bounds[find_parent_indices(self.bounds, start_indices)]
        byte_offsets = np.stack(
            [text_starts, self.starts[start_indices], self.ends[end_indices - 1]]
        )
        text_starts, starts, stops = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return starts - text_starts, stops - text_starts

    def _read(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each start offset as an integer."""
        return self._octets[starts] & _LOW_BYTE_MASKS.take(ends - starts, mode="clip")

    def _hash_words(self) -> np.ndarray:
        lengths = self.ends - self.starts
        hashes = mix64(self._read(self.starts, self.ends)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_reads = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_reads)
        offsets = 8 * concat_ranges(np.ones_like(long_words), n_reads)
        tail_chunks = self._read(
            self.starts[word_indices] + offsets, self.ends[word_indices]
        )
        np.add.at(hashes, word_indices, mix64(tail_chunks + mix64(offsets)))
        return mix64(hashes)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    # lower() is much faster than translate(), but it also changes non-ASCII characters.
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def flatten(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most about ``chunk_bytes`` in their ``text`` column."""
    for batch in batches:
        yield from (batch[chunk] for chunk in _chunk_slices(batch["text"], chunk_bytes))


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` once per chunk. Its first column must be the text."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = _chunk_slices(columns[0], CHUNK_BYTES)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return arrow_udf(apply_in_chunks, return_type)


def make_struct(**fields: pa.Array | np.ndarray | list) -> pa.StructArray:
    """Build an Arrow struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_into_struct_lists(
    row_indices: np.ndarray, n_rows: int, **fields: pa.Array | np.ndarray
) -> pa.ListArray:
    """Group entries into one list of structs per row by ``row_indices``, which must be sorted."""
    offsets = pa.array(np.searchsorted(row_indices, np.arange(n_rows + 1)), pa.int32())
    return pa.ListArray.from_arrays(offsets, make_struct(**fields))


def _chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES,
        chunk_bytes,
    )
