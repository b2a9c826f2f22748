"""Detect benchmark items in training documents, including edited or paraphrased copies.

Rare word n-grams from the items serve as seeds. The passage around each seed hit is aligned with
the item using Smith-Waterman, which tolerates word substitutions, insertions and deletions. The
benchmark is sent to the executors in blocks of bounded size to avoid shuffling the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from plaudit.llm.alignment import MATCH, WordSpans, align_with_min_scores
from plaudit.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    find_parent_indices,
    slice_by_size,
    concat_ranges,
    find_runs,
    merge_spans,
)
from plaudit.llm.frames import (
    DOCUMENT_EXPRESSIONS,
    DOCUMENT_KEY,
    unwrap_rows,
    join_document_results,
    wrap_rows,
)
from plaudit.llm.scratch import stored
from plaudit.llm.texts import (
    Words,
    group_into_struct_lists,
    chunk_text_batches,
    text_udf,
)
from plaudit.operators.lookup import Lookup

# The index for a block of items is about six times the size of their text.
BENCHMARK_BLOCK_BYTES = 16 << 20

# Seed hits are joined to their items in chunks of about this many pairs.
HITS_PER_CHUNK = 1 << 19

LEAKS_TYPE = (
    "array<struct<item_id: bigint, similarity: double, start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for seed selection and leak detection.

    An n-gram is a seed if its words carry at least ``min_seed_bits`` of information, based on their
    corpus frequencies. The rarer half of an item's n-grams are always seeds, however often the item
    has leaked. Seeds are selected independently per item, so a copy of text that many items share
    is reported as a leak of each.

    Alignment scores are measured in matching words. The required score is ``min_similarity`` times
    the item's length, clipped to ``[min_words, enough_words]`` and capped at the item's length.
    """

    seed_words: int = 3
    min_seed_bits: float = 20.0
    min_similarity: float = 0.4
    min_words: int = 7
    enough_words: int = 13

    def required_words(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum score, in words, that counts as a leak for each item length."""
        thresholds = np.clip(
            self.min_similarity * lengths, self.min_words, self.enough_words
        )
        return np.minimum(thresholds, lengths)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add ``leaks`` and ``contaminated`` columns for the ``benchmark`` items ``(item_id, text)``.

    Each leak has an ``item_id``, a ``similarity`` (1 for a complete, unedited copy), and ``start``
    and ``end`` offsets in code points. Matching ignores case and punctuation. Each benchmark block
    requires two corpus scans: one to count words and one to search.

    Null and empty texts have no leaks, and texts of any length are searched in full. Results depend
    only on a row's text, not its id. Items that are null or shorter than a seed never match, and
    duplicate items are reported under their smallest id.
    """
    rows = wrap_rows(docs, **DOCUMENT_EXPRESSIONS).withColumn(
        "text", make_valid_utf8("text")
    )
    normalized_items = benchmark.selectExpr(
        "bigint(item_id) AS id", "make_valid_utf8(string(text)) AS text"
    )
    items = Lookup.of(
        normalized_items.groupBy("text").agg(F.min("id").alias("item_id"))
    )
    n_blocks = items.n_bytes // block_bytes + 1

    def search_block(block: int) -> Column:
        block_items = items.rows.filter(pmod(xxhash64("text"), lit(n_blocks)) == block)
        index = _ItemIndex(
            block_items.toArrow().sort_by("text"), rows.select("text"), rules
        )
        return text_udf(index.search, LEAKS_TYPE)("text")

    results = rows.withColumn("leaks", search_block(0))
    if n_blocks > 1:
        block_leaks = [
            _materialize_leaks(rows, search_block(block))
            for block in range(1, n_blocks)
        ]
        leaks_by_doc = reduce(DataFrame.union, block_leaks).groupBy(*DOCUMENT_KEY)
        results = join_document_results(
            results, leaks_by_doc.agg(collect_set("leak").alias("further"))
        )
        results = results.withColumn(
            "leaks", expr("leaks || coalesce(further, array())")
        )
    return unwrap_rows(
        results, leaks="sort_array(leaks)", contaminated="size(leaks) > 0"
    )


def _materialize_leaks(rows: DataFrame, leaks: Column) -> DataFrame:
    return stored(rows.select(*DOCUMENT_KEY, explode(leaks).alias("leak")), "leaks")


class _ItemIndex:
    """An inverted index from seeds to the items in one benchmark block."""

    def __init__(self, items: pa.Table, corpus: DataFrame, rules: LeakRules):
        words = Words.plain(items["text"].combine_chunks())
        self.rules = rules
        self.item_ids = items["item_id"].combine_chunks()
        self.items = WordSpans(words.hashes, words.bounds[:-1], words.counts)

        item_idx, ngram_starts, hashes = words.ngrams(rules.seed_words)
        word_bits = _information_bits(words.hashes, corpus)
        ngram_bits = sum(word_bits[ngram_starts + i] for i in range(rules.seed_words))
        seeds = _select_seeds(item_idx, ngram_bits, rules)
        seeds = seeds[np.argsort(hashes[seeds], kind="stable")]
        # ``uses`` has one posting per (seed, item) pair. If an item repeats a seed, the candidate
        # passages overlap, so only the first and last offsets are needed.
        starts, counts = find_runs(hashes[seeds], item_idx[seeds])
        first_seeds = seeds[starts]
        last_seeds = seeds[starts + counts - 1]
        self.use_items = item_idx[first_seeds]
        offsets = (ngram_starts - words.bounds[item_idx]).astype(np.int32)
        self.first_offsets = offsets[first_seeds]
        self.last_offsets = offsets[last_seeds]
        self.uses = HashIndex(hashes[first_seeds])

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the leaks in each text as :data:`LEAKS_TYPE`."""
        words = Words.plain(texts)
        leak_chunks = [
            self._leaks(item_idx, passages)
            for item_idx, passages in self._candidates(words)
        ]
        leaks = np.hstack([np.zeros((4, 0), np.int64), *leak_chunks])
        item_idx, scores, starts, ends = leaks[:, np.argsort(leaks[2])]
        char_starts, char_ends = words.char_spans(starts, ends)
        return group_into_struct_lists(
            find_parent_indices(words.bounds, starts),
            len(texts),
            item_id=self.item_ids.take(item_idx),
            similarity=scores / (MATCH * self.items.lengths[item_idx]),
            start=char_starts,
            end=char_ends,
        )

    def _leaks(self, item_idx: np.ndarray, passages: WordSpans) -> np.ndarray:
        """Return alignments that meet the threshold as four rows: item index, score, start, end."""
        min_scores = MATCH * self.rules.required_words(self.items.lengths[item_idx])
        alignments = align_with_min_scores(
            self.items.take(item_idx), passages, min_scores
        )
        return np.vstack([item_idx, alignments])[:, alignments[0] >= min_scores]

    def _candidates(self, words: Words) -> Iterator[tuple[np.ndarray, WordSpans]]:
        """Yield the items with a seed hit and their candidate passages, in chunks of items."""
        text_idx, ngram_starts, hashes = words.ngrams(self.rules.seed_words)
        hits = self.uses.screened(hashes)
        hits = hits[np.argsort(hashes[hits])]
        first_hits, n_hits = find_runs(hashes[hits])
        seeds, postings = self.uses.matches(hashes[hits[first_hits]])
        item_order = np.argsort(self.use_items[postings])
        first_postings, n_postings = find_runs(self.use_items[postings[item_order]])
        offsets = lengths_to_offsets(n_postings)
        for chunk in slice_by_size(
            np.add.reduceat(n_hits[seeds[item_order]], first_postings), HITS_PER_CHUNK
        ):
            match_idx = item_order[offsets[chunk.start] : offsets[chunk.stop]]
            counts = n_hits[seeds[match_idx]]
            hit_idx = hits[concat_ranges(first_hits[seeds[match_idx]], counts)]
            yield self._passages(
                words,
                text_idx[hit_idx],
                ngram_starts[hit_idx],
                postings[match_idx].repeat(counts),
            )

    def _passages(
        self,
        words: Words,
        text_idx: np.ndarray,
        hit_starts: np.ndarray,
        postings: np.ndarray,
    ) -> tuple[np.ndarray, WordSpans]:
        """Return item indices and the padded passages around their seed hits, for alignment."""
        item_idx = self.use_items[postings]
        lengths = self.items.lengths[item_idx]
        min_starts = hit_starts - self.last_offsets[postings]
        max_starts = hit_starts - self.first_offsets[postings]
        starts = np.maximum(min_starts - lengths // 2, words.bounds[text_idx])
        ends = np.minimum(
            max_starts + lengths + lengths // 2, words.bounds[text_idx + 1]
        )
        # Offset each (text, item) pair into a disjoint range so spans only merge within a pair.
        stride = len(words.hashes) + 1
        n_items = len(self.item_ids)
        pair_offsets = (text_idx * n_items + item_idx) * stride
        starts, ends = merge_spans(pair_offsets + starts, pair_offsets + ends)
        passages = WordSpans(words.hashes, starts % stride, ends - starts)
        return starts // stride % n_items, passages


def _information_bits(word_hashes: np.ndarray, corpus: DataFrame) -> np.ndarray:
    """Return each word's self-information in bits, based on its frequency in the whole corpus."""
    unique_hashes, codes = np.unique(word_hashes, return_inverse=True)
    vocabulary = HashIndex(unique_hashes)
    total_idx = len(unique_hashes)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(total_idx + 1, np.int64)
        for batch in chunk_text_batches(batches):
            batch_hashes = Words.plain(batch["text"]).hashes
            np.add.at(counts, vocabulary.matches(batch_hashes)[1], 1)
            counts[total_idx] += len(batch_hashes)
        yield pa.record_batch({"code": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = corpus.mapInArrow(count_words, "code bigint, n bigint")
    totals = partial_counts.groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    smoothed_counts = np.ones(total_idx + 1)
    smoothed_counts[totals["code"].to_numpy()] += totals["n"].to_numpy()
    return np.log2(smoothed_counts[total_idx] / smoothed_counts[codes])


def _select_seeds(
    item_idx: np.ndarray, ngram_bits: np.ndarray, rules: LeakRules
) -> np.ndarray:
    """Return the indices of the n-grams that qualify as seeds under :class:`LeakRules`."""
    rarest_first = np.lexsort((-ngram_bits, item_idx))
    starts, counts = find_runs(item_idx[rarest_first])
    rarest_half_idx = rarest_first[concat_ranges(starts, (counts + 1) // 2)]
    return np.union1d(
        rarest_half_idx, np.flatnonzero(ngram_bits >= rules.min_seed_bits)
    )
