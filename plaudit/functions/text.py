"""Two tokenisers for comment text.

Hashed features use plain ASCII words, tokenised in the JVM. Named features use accent-stripped
words in any script. Spark has no Unicode normalisation, so those are tokenised in Arrow batches.
"""

from __future__ import annotations

import re
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    lit,
    lower,
    regexp_extract_all,
    split,
)

from plaudit.functions.arrow_lists import group_into_lists

# Token pattern for the hashed models: two or more ASCII letters, after lower-casing.
ASCII_WORD = "[a-z]{2,}"

# Minimum word length for the named models, in code points.
MIN_WORD_LENGTH = 2

_NON_ASCII = re.compile(r"[^\x00-\x7f]")

# A table for bytes.translate that maps ASCII separators to spaces and keeps all other bytes.
_SEPARATORS_TO_SPACES = re.sub(rb"[^\w\x80-\xff]", b" ", bytes(range(256)))


class WordSequence(NamedTuple):
    """Ordered, dictionary-encoded words: word ``i`` is ``words[codes[i]]`` in text ``rows[i]``."""

    words: pa.Array
    rows: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordSequence:
        words, rows = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, rows, encoded.indices.to_numpy())

    def sorted(self) -> WordSequence:
        """Re-encode the texts with a sorted vocabulary, which also sorts the bigrams."""
        order = pc.sort_indices(self.words).to_numpy()
        ranks = np.argsort(order).astype(self.codes.dtype)
        return WordSequence(self.words.take(order), self.rows, ranks[self.codes])

    def terms(self) -> pa.Array:
        """Return the distinct unigrams followed by the distinct bigrams."""
        _, bigrams = self._neighbours()
        bigrams.sort()
        return self._spelled(bigrams[np.diff(bigrams, prepend=-1) > 0])

    def count_terms(self) -> TermMatrix:
        """Count the occurrences of each of :meth:`terms` in each text."""
        bigram_rows, bigrams = self._neighbours()
        unique_bigrams, bigram_codes = np.unique(bigrams, return_inverse=True)

        # Pack each (row, term) into one integer key so a single sort counts the whole batch.
        keys = [
            _pack_int64(self.rows, self.codes),
            _pack_int64(bigram_rows, len(self.words) + bigram_codes),
        ]
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return TermMatrix(
            self._spelled(unique_bigrams), *_unpack_int64(unique_keys), counts
        )

    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(self.rows[:-1] == self.rows[1:])
        return self.rows[starts], _pack_int64(
            self.codes[starts], self.codes[starts + 1]
        )

    def _spelled(self, bigrams: np.ndarray) -> pa.Array:
        left, right = map(self.words.take, _unpack_int64(bigrams))
        return pa.concat_arrays(
            [self.words, pc.binary_join_element_wise(left, right, " ")]
        )


class TermMatrix(NamedTuple):
    """Sparse document-term matrix, sorted by row.

    ``terms[codes[i]]`` occurs ``counts[i]`` times in text ``rows[i]``.
    """

    terms: pa.Array
    rows: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def ascii_words(
    text: Column | str, pattern: str = ASCII_WORD, gaps: bool = False
) -> Column:
    """Extract matches of ``pattern`` from the lower-cased text, or split on it if ``gaps``."""
    if gaps:
        return array_remove(split(lower(text), pattern), "")
    return regexp_extract_all(lower(text), lit(pattern), 0)


def normalized_words(text: Column | str) -> Column:
    """Tokenise text into lower-case, accent-stripped words, preserving order.

    A word is a run of two or more letters, numbers or underscores.
    """

    def list_words(texts: pa.Array) -> pa.Array:
        words, rows = split_words(texts)
        return group_into_lists(rows, len(texts), words=words).field("words")

    return arrow_udf(list_words, "array<string>")(text)


def term_counts(text: Column | str) -> Column:
    """Return the distinct unigrams and bigrams of a text with their term frequencies."""

    def list_terms(texts: pa.Array) -> pa.Array:
        terms, rows, codes, counts = count_terms(texts)
        return group_into_lists(
            rows, len(texts), term=terms.take(codes), tf=counts.astype(np.int32)
        )

    return arrow_udf(list_terms, "struct<term: array<string>, tf: array<int>>")(text)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all normalised words of a batch in order, with the row index of each."""
    normalize = cache(_normalize_char)
    cleaned_texts = []
    for text in texts.fill_null("").to_numpy(zero_copy_only=False):
        normalized = text.lower()
        if not normalized.isascii():
            normalized = _NON_ASCII.sub(lambda match: normalize(match[0]), normalized)
        cleaned_texts.append(normalized.encode().translate(_SEPARATORS_TO_SPACES))
    tokens = pc.ascii_split_whitespace(pa.array(cleaned_texts, pa.string()))
    is_word = pc.greater_equal(pc.utf8_length(tokens.flatten()), MIN_WORD_LENGTH)
    return (
        tokens.flatten().filter(is_word),
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
    )


def count_terms(texts: pa.Array) -> TermMatrix:
    """Count the unigrams and bigrams in each text of a batch."""
    return WordSequence.of(texts).count_terms()


def _normalize_char(character: str) -> str:
    """Apply NFKD normalisation, strip accents and replace separators with spaces."""
    base_chars = (
        c
        for c in unicodedata.normalize("NFKD", character)
        if not unicodedata.combining(c)
    )
    return "".join(c if c.isalnum() or c == "_" else " " for c in base_chars)


def _pack_int64(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low


def _unpack_int64(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return packed >> 32, packed & 0xFFFFFFFF
