"""Tests for byte-, passage- and line-level deduplication."""

import random
from collections import Counter

import numpy as np
import pytest

from plaudit.llm.blocks import split_into_blocks, build_seed_table
from plaudit.llm.line_dedup import remove_repeated_lines
from plaudit.llm.parcels import unpack_records
from plaudit.llm.quality import evaluate_quality
from plaudit.llm.substring_dedup import WordWindows, remove_repeated_passages
from plaudit.llm.suffix_dedup import SuffixIndex, remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_other_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    make_text,
)

# Limits small enough to force split documents, multiple shards and some hot seeds.
SMALL_BLOCK_OPTIONS = {"block_bytes": 2500, "hot_count": 4}


def byte_results(deduped_df):
    rows = deduped_df.select("doc_id", "kept_bytes", "removed").collect()
    return Counter(
        (doc_id, bytes(kept_bytes or b""), tuple(map(tuple, spans)))
        for doc_id, kept_bytes, spans in rows
    )


def word_results(deduped_df):
    rows = deduped_df.selectExpr("doc_id", "kept_text", "size(removed)").collect()
    return Counter(
        (doc_id, tuple(brute_force.utf8(kept_text).split()), n_spans)
        for doc_id, kept_text, n_spans in rows
    )


def random_binary_texts(separator):
    """Generate texts from a two-symbol alphabet to produce overlapping matches of many lengths."""
    rng = random.Random(3)
    ids = rng.sample(range(40), 40)
    return [(i, separator.join(rng.choices("ab", k=rng.randrange(150)))) for i in ids]


@pytest.mark.parametrize(
    "sizes", [{"n_batches": 1}, SMALL_BLOCK_OPTIONS], ids=["roomy", "cramped"]
)
def test_byte_dedup_matches_brute_force(spark, sizes):
    rows = make_edge_case_documents()
    deduped_df = remove_repeated_bytes(make_documents_df(spark, rows), **sizes)
    assert byte_results(deduped_df) == brute_force.without_repeated_bytes(rows, 50)
    assert deduped_df.filter("isnull(text) <> isnull(kept_bytes)").isEmpty()
    assert_other_columns_preserved(deduped_df, ["removed"])


@pytest.mark.parametrize("sizes", [{}, SMALL_BLOCK_OPTIONS], ids=["roomy", "cramped"])
def test_passage_dedup_matches_brute_force(spark, sizes):
    rows = make_edge_case_documents()
    deduped_df = remove_repeated_passages(make_documents_df(spark, rows), **sizes)
    assert word_results(deduped_df) == brute_force.remove_repeated_words(rows, 13)
    assert deduped_df.filter("size(removed) = 0 AND NOT text <=> kept_text").isEmpty()
    assert_other_columns_preserved(deduped_df, ["removed", "kept_text"])


def test_finds_all_overlapping_matches_across_documents(spark):
    block_options = {"block_bytes": 100, "hot_count": 20}
    rows = random_binary_texts("")
    deduped_df = remove_repeated_bytes(
        make_documents_df(spark, rows), 13, n_batches=2, **block_options
    )
    assert byte_results(deduped_df) == brute_force.without_repeated_bytes(rows, 13)
    rows = random_binary_texts(" ")
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows), 13, **block_options
    )
    assert word_results(deduped_df) == brute_force.remove_repeated_words(rows, 13)


def test_index_updates_incrementally_and_merges_equal_sized_levels(spark, tmp_path):
    rng = random.Random(1)
    passages = [make_text(rng, 12) for _ in range(6)]
    rows = [
        (i, f"{make_text(rng, 40)} {rng.choice(passages)} {make_text(rng, 20)}")
        for i in range(16)
    ]
    results, level_sizes = Counter(), []
    for start in range(0, 16, 4):
        index = SuffixIndex(spark, str(tmp_path), block_bytes=300)
        results += byte_results(
            index.deduplicate(make_documents_df(spark, rows[start : start + 4]))
        )
        level_sizes.append([level.number - level.oldest + 1 for level in index.levels])
    assert level_sizes == [[1], [2], [2, 1], [4]]
    assert index.batches[0].n_shards < index.batches[-1].n_shards
    assert results == brute_force.without_repeated_bytes(rows, 50)

    shards = spark.read.parquet(f"{index.levels[0].level}/part=array").toArrow()
    for shard_index in range(len(shards)):
        prefixes = unpack_records(
            shards.slice(shard_index, 1), index.windows.entry_type
        )["key"].tolist()
        assert prefixes == sorted(prefixes)
        assert all(
            any(prefix in text.encode() for _, text in rows) for prefix in prefixes
        )
    with pytest.raises(ValueError, match="50 bytes"):
        SuffixIndex(spark, str(tmp_path), min_bytes=60)


def test_seed_entries_are_deduplicated_within_a_block(spark):
    text = make_text(random.Random(1), 100)
    windows = WordWindows(13, 7)

    def build_seed_entries(n_copies):
        docs_df = make_documents_df(
            spark, [(i, text) for i in range(n_copies)]
        ).coalesce(1)
        seeds_df = build_seed_table(split_into_blocks(docs_df, windows), windows, 1)
        return unpack_records(seeds_df.toArrow(), windows.entry_type)

    assert np.array_equal(build_seed_entries(200)["key"], build_seed_entries(1)["key"])


@pytest.mark.parametrize(("min_chars", "min_docs"), [(10, 2), (0, 3)])
def test_line_dedup_matches_brute_force(spark, many_partitions, min_chars, min_docs):
    rows = make_edge_case_documents()
    deduped_df = remove_repeated_lines(
        make_documents_df(spark, rows), min_chars, min_docs
    )
    actual = deduped_df.selectExpr(
        "doc_id", "n_lines", "size(dropped)", "kept_text"
    ).collect()
    expected = brute_force.without_repeated_lines(rows, min_chars, min_docs)
    assert Counter(map(tuple, actual)) == expected
    assert_other_columns_preserved(deduped_df, ["dropped", "kept_text"])


def test_text_with_many_removed_spans_can_be_filtered_and_processed_downstream(spark):
    shared_passage = " ".join(f"w{i}" for i in range(13))
    text = "".join(f"{i}\n{shared_passage}\n" for i in range(40_000))
    docs_df = make_documents_df(spark, [(1, shared_passage), (2, text)])
    expected_text = "".join(f"{i}\n" for i in range(40_000))
    for deduplicate in remove_repeated_lines, remove_repeated_passages:
        deduped_df = (
            deduplicate(docs_df)
            .filter("kept_text LIKE '0%'")
            .selectExpr("kept_text AS text")
        )
        [row] = evaluate_quality(deduped_df).collect()
        assert (row.text, row.n_words) == (expected_text, 40_000)
