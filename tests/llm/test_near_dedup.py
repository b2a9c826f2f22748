"""Tests for MinHash signatures, connected components and near-duplicate detection."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from plaudit.llm.arrays import mix64
from plaudit.llm.components import connected_components
from plaudit.llm.minhash import Banding, compute_signatures
from plaudit.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from plaudit.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_other_columns_preserved,
    edited,
    make_documents_df,
    make_edge_case_documents,
    words,
)


def collect_duplicate_groups(spark, rows, *args):
    return Counter(
        map(
            tuple, find_near_duplicates(make_documents_df(spark, rows), *args).collect()
        )
    )


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_signatures_estimate_jaccard_similarity(size):
    hash_sets = mix64(np.arange(100 * size)).reshape(100, size)
    full_sigs, subset_sigs = (
        compute_signatures(list(sets))
        for sets in (hash_sets, hash_sets[:, : size * 3 // 4])
    )
    assert (full_sigs == subset_sigs).mean() == pytest.approx(0.75, abs=0.02)
    assert all(
        np.isin(signature, hashes).all()
        for signature, hashes in zip(full_sigs, hash_sets)
    )


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1.0])
def test_banding_is_tuned_to_similarity_threshold(similarity):
    banding = Banding.for_similarity(similarity)
    assert banding.miss_chance(similarity) <= 1e-5
    assert banding.miss_chance(similarity / 10) > 0.7


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(30), 30)
    edges = [*pairwise(chain), *((200, leaf) for leaf in range(100, 140)), (300, 300)]
    actual = connected_components(
        create_local_table(spark, edges, "a bigint, b bigint")
    ).collect()
    star_labels = dict.fromkeys([*range(101, 140), 200], 100)
    assert dict(actual) == dict.fromkeys(range(1, 30), 0) | star_labels


def test_duplicate_groups_match_brute_force(spark):
    rows = make_edge_case_documents()
    assert collect_duplicate_groups(
        spark, rows, 3, 0.85
    ) == brute_force.near_duplicates(rows, 3, "0.85")


def test_finds_pairs_not_covered_by_star_edges(spark, monkeypatch):
    # Force a single LSH bucket, so the only star is centered on the last document, which has no match.
    monkeypatch.setattr(Banding, "for_similarity", lambda similarity: Banding(1, 0))
    rng = random.Random(2)
    original = " ".join(words(rng, 60))
    boundary_words = words(rng, 23)
    rows = [
        (99, "nothing alike"),
        *((i, edited(rng, original, i % 6)) for i in range(1, 40)),
    ]
    # The first two have a Jaccard similarity of exactly 0.85; the third is below that with both.
    rows += enumerate(
        map(" ".join, (boundary_words[:17], boundary_words[:20], boundary_words[2:22])),
        start=50,
    )
    expected = brute_force.near_duplicates(rows, 1, "0.85")
    assert {(51, 20, 50, False), (52, 20, 52, True)} <= set(expected)
    assert collect_duplicate_groups(spark, rows, 1, 0.85) == expected


def test_keeps_one_document_per_duplicate_group(spark):
    rows = make_edge_case_documents()
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows))
    expected = brute_force.near_duplicates(rows, 5, "0.8").elements()
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        e[0] for e in expected if e[3]
    )
    assert_other_columns_preserved(deduped_df, [])


def test_overlapping_documents_of_different_lengths_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(Banding, "for_similarity", lambda similarity: Banding(1, 0))
    rng = random.Random(4)
    original = words(rng, 90)
    excerpts = [
        original[rng.choice([0, 3, 30]) : rng.choice([60, 85, 90])] for _ in range(200)
    ]
    rows = [
        (i, edited(rng, " ".join(excerpt), rng.randint(1, 5)))
        for i, excerpt in enumerate(excerpts)
    ]
    assert collect_duplicate_groups(spark, rows, 2, 0.8) == brute_force.near_duplicates(
        rows, 2, "0.8"
    )
