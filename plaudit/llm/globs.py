"""Match many glob patterns at once with a multiword Shift-And automaton.

Each pattern has one start bit and one bit per byte it must consume (Baeza-Yates and Gonnet, 1992).
A wildcard is a self-loop on the preceding bit. Each input byte updates all patterns at once, with
no backtracking: ``state = (state << 1) & advances[byte] | state & stays[byte]``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from plaudit.llm.texts import flatten

# Texts are matched in batches sized to keep their automaton states within this limit.
STATE_BYTES = 1 << 20

_TOKEN = re.compile(rb"\\.|\*\*|.", re.DOTALL)

_BYTES = np.arange(256)
_NOT_SLASH = _BYTES != ord("/")
_IS_UTF8_CONTINUATION = _BYTES >> 6 == 2


def escape(literal: str) -> str:
    """Escape glob metacharacters so the resulting pattern matches only ``literal``."""
    return re.sub(r"[\\*?]", r"\\\g<0>", literal)


class GlobSet:
    """A compiled set of glob patterns, each matched against the entire text.

    ``**`` matches any characters, ``*`` any except ``/``, and ``?`` one character except ``/``.
    A backslash escapes the next character. The transition tables use 64 bytes per pattern byte.
    """

    def __init__(self, patterns: Sequence[str]):
        tokenized = [_TOKEN.findall(pattern.encode()) for pattern in patterns]
        n_words = sum(len(tokens) + 1 for tokens in tokenized) // 64 + 1
        self.advances, self.stays = np.zeros((2, 256, n_words), np.uint64)
        self.initial, self.final = np.zeros((2, n_words), np.uint64)
        self.final_bits = np.zeros(len(patterns), np.int64)
        bit = 0
        for pattern_idx, tokens in enumerate(tokenized):
            _set_bit(self.initial, ..., bit)
            for token in tokens:
                bit = self._add(token, bit)
            _set_bit(self.final, ..., bit)
            self.final_bits[pattern_idx] = bit
            bit += 1

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return each text's first matching pattern index, or -1. Nulls are treated as empty."""
        batch_size = max(STATE_BYTES // self.initial.nbytes, 1)
        batches = (
            texts[start : start + batch_size]
            for start in range(0, len(texts) or 1, batch_size)
        )
        return np.concatenate(
            [self._first_final(self._run(batch)) for batch in batches]
        )

    def _add(self, token: bytes, bit: int) -> int:
        """Add the transitions for ``token`` from state ``bit`` and return the target state bit."""
        if token in (b"*", b"**"):
            _set_bit(self.stays, _NOT_SLASH if token == b"*" else _BYTES, bit)
            return bit
        if token == b"?":
            _set_bit(self.advances, _NOT_SLASH & ~_IS_UTF8_CONTINUATION, bit + 1)
            _set_bit(self.stays, _IS_UTF8_CONTINUATION, bit + 1)
        else:
            _set_bit(self.advances, token[-1], bit + 1)
        return bit + 1

    def _run(self, texts: pa.Array) -> np.ndarray:
        """Run the automaton over each text and return the resulting states."""
        data, offsets = flatten(texts)
        byte_values = np.frombuffer(data, np.uint8)
        lengths = np.diff(offsets)
        # Sort by descending length so the texts with unread bytes always form a prefix.
        order = np.argsort(-lengths)
        starts = offsets[order]
        states = np.tile(self.initial, (len(texts), 1))
        for position, n_active in enumerate(
            len(texts) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            state = states[:n_active]
            input_bytes = byte_values[starts[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self.stays[input_bytes]
            state |= shifted & self.advances[input_bytes]
        return states[np.argsort(order)]

    def _first_final(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self.final
        word_idx = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(word_idx)), word_idx]
        lowest_set_bit = 64 * word_idx + np.bitwise_count(~bits & (bits - 1))
        return np.where(bits != 0, np.searchsorted(self.final_bits, lowest_set_bit), -1)


def _set_bit(masks: np.ndarray, rows, bit: int) -> None:
    masks[rows, bit // 64] |= np.uint64(1 << bit % 64)
