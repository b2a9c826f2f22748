"""Pure-Python reference implementations of the corpus operators, without hashes or indexes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, groupby

from tests.llm.corpora import Document


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def mark_repeated_windows(
    sequences: Sequence[tuple[int | None, Sequence]], window_size: int
) -> list[list[bool]]:
    """Return a mask per sequence, flagging elements in windows that also occur in a smaller id."""
    min_doc_ids = {}
    for doc_id, sequence in sequences:
        for i in range(len(sequence) - window_size + 1 if doc_id is not None else 0):
            key = sequence[i : i + window_size]
            min_doc_ids[key] = min(min_doc_ids.get(key, doc_id), doc_id)
    masks = []
    for doc_id, sequence in sequences:
        masks.append([False] * len(sequence))
        for i in range(len(sequence) - window_size + 1 if doc_id is not None else 0):
            if min_doc_ids[sequence[i : i + window_size]] < doc_id:
                masks[-1][i : i + window_size] = [True] * window_size
    return masks


def without_repeated_bytes(rows: Sequence[Document], window_size: int) -> Counter:
    """Deduplicate byte windows, returning ``(doc_id, kept bytes, removed spans)`` per row."""
    texts = [(doc_id, utf8(text)) for doc_id, text in rows]
    results = Counter()
    for (doc_id, text), mask in zip(texts, mark_repeated_windows(texts, window_size)):
        removed_runs = [
            list(run)
            for is_dup, run in groupby(range(len(text)), mask.__getitem__)
            if is_dup
        ]
        kept_bytes = bytes(byte for byte, is_dup in zip(text, mask) if not is_dup)
        results[
            doc_id, kept_bytes, tuple((run[0], run[-1] + 1) for run in removed_runs)
        ] += 1
    return results


def remove_repeated_words(rows: Sequence[Document], window_size: int) -> Counter:
    """Deduplicate word windows, returning ``(doc_id, kept words, removed span count)`` per row."""
    texts = [(doc_id, tuple(utf8(text).split())) for doc_id, text in rows]
    results = Counter()
    for (doc_id, words), mask in zip(texts, mark_repeated_windows(texts, window_size)):
        kept_words = tuple(word for word, is_dup in zip(words, mask) if not is_dup)
        results[doc_id, kept_words, sum(is_dup for is_dup, _ in groupby(mask))] += 1
    return results


def without_repeated_lines(
    rows: Sequence[Document], min_chars: int, min_docs: int
) -> Counter:
    """Deduplicate lines, returning ``(doc_id, line count, dropped count, kept text)`` per row."""
    doc_ids_by_line = {}
    for doc_id, text in rows:
        for line in utf8(text).split(b"\n"):
            doc_ids_by_line.setdefault(line.strip().lower(), set()).update(
                {doc_id} - {None}
            )

    def should_keep(doc_id: int | None, line: bytes) -> bool:
        key = line.strip().lower()
        is_repeated = (
            len(key.decode()) >= min_chars and len(doc_ids_by_line[key]) >= min_docs
        )
        return doc_id is None or not is_repeated or doc_id == min(doc_ids_by_line[key])

    results = Counter()
    for doc_id, text in rows:
        lines = utf8(text).split(b"\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        kept_text = None if text is None else b"\n".join(kept_lines).decode()
        results[doc_id, len(lines), len(lines) - len(kept_lines), kept_text] += 1
    return results


def shingles(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    words = utf8(text).lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def near_duplicates(
    rows: Sequence[Document], shingle_size: int, threshold: str
) -> Counter:
    """Cluster by Jaccard similarity, returning ``(doc_id, n_shingles, component, kept)`` per row."""
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    component = {doc_id: doc_id for doc_id, _ in rows}
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if shingle_set and doc_id is not None
    ]
    for (left_id, left), (right_id, right) in combinations(candidates, 2):
        n_common = len(left & right)
        if n_common >= Fraction(threshold) * (len(left) + len(right) - n_common):
            low, high = sorted((component[left_id], component[right_id]))
            component = {
                doc_id: low if c == high else c for doc_id, c in component.items()
            }
    return Counter(
        (i, len(shingle_set), component[i], component[i] == i)
        for i, shingle_set in shingle_sets
    )


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word code points, symbols, duplicate lines and words in repeated 8-grams."""
    words = tuple(utf8(text).split())
    lines = [line for line in utf8(text).split(b"\n") if line.split()]
    ngram_counts = Counter(words[i : i + 8] for i in range(len(words) - 7))
    repeat_starts = (
        i for i in range(len(words) - 7) if ngram_counts[words[i : i + 8]] > 1
    )
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(n - 1 for n in Counter(lines).values()),
        len({i + offset for i in repeat_starts for offset in range(8)}),
    )


def smith_waterman(query: Sequence, target: Sequence) -> int:
    """Return the best local alignment score, with 2 for a match and -1 for a mismatch or gap."""
    best_score, prev_row = 0, [0] * (len(target) + 1)
    for query_word in query:
        row = [0]
        for j, target_word in enumerate(target):
            diagonal_score = prev_row[j] + (2 if query_word == target_word else -1)
            row.append(max(0, diagonal_score, prev_row[j + 1] - 1, row[j] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def maximal_segments(
    scores: Sequence[int], start: int, end: int
) -> list[tuple[int, int, int]]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [(i, j) for i in range(start, end) for j in range(i + 1, end + 1)]
    score, _, i, j = max(
        ((sum(scores[i:j]), i - j, i, j) for i, j in spans), default=(0,) * 4
    )
    if score <= 0:
        return []
    return [
        *maximal_segments(scores, start, i),
        (i, j, score),
        *maximal_segments(scores, j, end),
    ]
