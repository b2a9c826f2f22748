"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from plaudit.llm.arrays import lengths_to_offsets, concat_ranges

# Token ids are little-endian unsigned 32-bit integers.
ID_BYTES = 4

# Number of distinct words joined into one string for each tokenizer call.
_WORDS_PER_CALL = 256


def load_tokenizer_json(file_name: str, folder: str | None = None) -> str:
    """Read a vocabulary file's JSON from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The JSON is serialized with the job, so executors do not need a copy of the file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Encodes texts without special tokens, padding or truncation.

    Set ``by_word`` if the tokenizer discards whitespace and its tokens never span it. Each
    distinct word is then encoded only once, which gives the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str, by_word: bool = False):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.by_word = by_word
        if by_word and hasattr(self.tokenizer.model, "_resize_cache"):
            # Disable the model's cache: it would rarely hit, and its memory outlives the task.
            self.tokenizer.model._resize_cache(0)

    @property
    def portion_bytes(self) -> int:
        """The chunk size for encoding, in bytes. Larger chunks contain more repeated words."""
        return 32 << 20 if self.by_word else 1 << 19

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Return the packed token ids of each text. A null text produces no tokens."""
        texts = texts.fill_null("")
        if not self.by_word:
            encodings = self.tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return (np.array(encoding.ids, "<u4").tobytes() for encoding in encodings)
        words, indices_by_text = _distinct_words(texts)
        use_fast_path = pc.match_substring_regex(words, "^[a-z]+$").to_numpy(
            zero_copy_only=False
        )
        use_fast_path &= self._passes_plain_words_on()
        fast_ids, fast_offsets = self._encode_plain(words.filter(use_fast_path))
        other_ids, other_offsets = self._encode_any(words.filter(~use_fast_path))
        ids, (starts, counts) = np.append(fast_ids, other_ids), np.empty(
            (2, len(words)), np.int64
        )
        starts[use_fast_path], starts[~use_fast_path] = (
            fast_offsets[:-1],
            len(fast_ids) + other_offsets[:-1],
        )
        counts[use_fast_path], counts[~use_fast_path] = np.diff(fast_offsets), np.diff(
            other_offsets
        )
        return (
            ids[concat_ranges(starts[indices], counts[indices])].tobytes()
            for indices in indices_by_text
        )

    def _passes_plain_words_on(self) -> bool:
        """Return whether a-z words reach the tokenizer's model without being split or changed."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        probe = (
            normalizer.normalize_str(ascii_lowercase) if normalizer else ascii_lowercase
        )
        pieces = (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(probe)]
            if pre_tokenizer
            else [probe]
        )
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        return pieces == [ascii_lowercase] and not any(
            token.content.isalpha() for token in added_tokens
        )

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode like :meth:`_encode_any`, but call the model directly at a third of the cost."""
        ids, offsets = array("I"), array("q", [0])
        for tokens in map(
            self.tokenizer.model.tokenize, words.to_numpy(zero_copy_only=False)
        ):
            ids.extend([token.id for token in tokens])
            offsets.append(len(ids))
        return np.array(ids, "<u4"), np.array(offsets)

    def _encode_any(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the offsets that delimit each word."""
        ids = [np.empty(0, "<u4")]
        last_char_offsets = [np.empty(0, np.int64)]
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            text = " ".join(
                words.slice(batch_start, _WORDS_PER_CALL).to_numpy(zero_copy_only=False)
            )
            encoding = self.tokenizer.encode(text, add_special_tokens=False)
            ids.append(np.array(encoding.ids, "<u4"))
            token_ends = np.array([end for _, end in encoding.offsets], np.int64)
            last_char_offsets.append(word_starts[batch_start] + token_ends - 1)
        return np.concatenate(ids), np.searchsorted(
            np.concatenate(last_char_offsets), word_starts
        )


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
    """Dictionary-encode the words, returning the distinct words and each text's word indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    return (
        words.dictionary,
        np.split(words.indices.to_numpy(), word_lists.offsets.to_numpy())[1:-1],
    )
