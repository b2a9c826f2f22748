"""Tests for sequence alignment and benchmark decontamination. Benchmark items are synthetic."""

import random
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plaudit.llm import alignment
from plaudit.llm.alignment import WordSpans, align, align_with_min_scores
from plaudit.llm.arrays import lengths_to_offsets
from plaudit.llm.decontamination import find_leaks
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_other_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    make_text,
    words,
)

SEQUENCE = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def end_to_end(sequences):
    lengths = np.array([len(sequence) for sequence in sequences])
    return WordSpans(
        np.concatenate(sequences), lengths_to_offsets(lengths)[:-1], lengths
    )


def benchmark(spark, items):
    return make_documents_df(spark, items, ("item_id", "text"))


@given(st.lists(st.tuples(SEQUENCE, SEQUENCE), min_size=1, max_size=6))
@settings(deadline=None)
def test_batched_alignment_matches_smith_waterman(pairs):
    queries, targets = map(end_to_end, zip(*pairs))
    for (query, target), (score, start, end) in zip(pairs, align(queries, targets).T):
        assert score == brute_force.smith_waterman(query, target)
        assert score == brute_force.smith_waterman(query, targets.words[start:end])


@given(
    SEQUENCE,
    st.lists(
        st.tuples(SEQUENCE, st.integers(0, 13), st.integers(1, 12)),
        min_size=1,
        max_size=12,
    ),
)
@settings(deadline=None)
def test_align_with_min_scores_matches_thresholded_alignment(text, cases):
    sequences, offsets, min_scores = zip(*cases)
    queries = end_to_end(sequences)
    starts = np.array(offsets) % len(text)
    targets = WordSpans(np.array(text), starts, len(text) - starts)
    unfiltered = align(queries, targets)
    expected = np.where(unfiltered[0] >= min_scores, unfiltered, 0)
    assert (
        align_with_min_scores(queries, targets, np.array(min_scores)).tolist()
        == expected.tolist()
    )


def test_shared_query_prefix_is_aligned_once():
    rng = random.Random(2)
    prefix = rng.choices(range(50), k=160)
    questions = [prefix + rng.choices(range(50), k=8) for _ in range(40)]
    text = questions[0]
    targets = end_to_end([text]).take(np.zeros(len(questions), int))
    with mock.patch.object(
        alignment, "_add_rows", wraps=alignment._add_rows
    ) as add_rows:
        scores, _, _ = align(end_to_end(questions), targets)
    assert scores.tolist() == [
        brute_force.smith_waterman(query, text) for query in questions
    ]
    assert (
        sum(call.args[0].lengths.sum() for call in add_rows.call_args_list)
        == 160 + 40 * 8
    )


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 700], ids=["one block", "several blocks"]
)
def test_flags_only_contaminated_documents(spark, block_bytes):
    rng = random.Random(11)
    item = words(rng, 30)
    other_item = words(rng, 16)
    long_item = words(rng, 120)
    chinese_item = "下列哪一项是光合作用的主要产物"
    reworded = [word if i % 5 else "swapped" for i, word in enumerate(item)]
    cases = {
        1001: (item, [1]),
        1002: (
            [f"“{word.title()}”," for word in other_item if not word.startswith("ß")],
            [2],
        ),
        1003: (reworded, [1]),
        1004: (item[:8] + ["now", "then"] + item[8:15] + item[18:], [1]),
        1005: (long_item[40:55], [3]),
        1006: (other_item + words(rng, 20_000) + item, [1, 2]),
        1007: ([f"问题：{chinese_item}？"], [None]),
        1008: (item[:5] + words(rng, 30) + item[20:25], []),
        1009: (rng.sample(item, len(item)), []),
        1010: (["too", "short"], []),
    }
    items = [
        *enumerate(map(" ".join, (item, other_item, long_item, item)), 1),
        (None, chinese_item),
    ]
    items += [(5, None), (6, ""), (7, "too short")]
    rows = [
        (i, " ".join([make_text(rng, 9), *text, make_text(rng, 9)]))
        for i, (text, _) in cases.items()
    ]
    rows += [(None, rows[0][1]), rows[2], *make_edge_case_documents()]
    result_df = find_leaks(
        make_documents_df(spark, rows), benchmark(spark, items), block_bytes=block_bytes
    )

    expected = {text: cases[i][1] for i, text in rows if i in cases}
    actual = result_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert [leak.item_id for leak in row.leaks] == expected.get(row.text, [])
        assert row.contaminated == bool(row.leaks)
        if row.doc_id == 1001:
            [leak] = row.leaks
            assert (row.text[leak.start : leak.end], leak.similarity) == (
                " ".join(item),
                1,
            )
    assert_other_columns_preserved(result_df, ["leaks"])


def test_detects_item_leaked_into_many_documents(spark):
    rng = random.Random(5)
    item = words(rng, 24)
    leaked_text = " ".join(word if i % 6 else "swapped" for i, word in enumerate(item))
    rows = [(i, leaked_text if i % 3 == 0 else make_text(rng, 50)) for i in range(150)]
    result_df = find_leaks(
        make_documents_df(spark, rows), benchmark(spark, [(1, " ".join(item))])
    )
    assert {row.doc_id for row in result_df.filter("contaminated").collect()} == set(
        range(0, 150, 3)
    )


@pytest.mark.parametrize(
    ("n_items", "block_bytes"),
    [(17, 1 << 20), (80, 30_000)],
    ids=["one block", "several blocks"],
)
def test_shared_text_is_reported_for_every_matching_item(spark, n_items, block_bytes):
    rng = random.Random(3)
    passage = make_text(rng, 60)
    question_prefix = make_text(rng, 5)
    clauses = [make_text(rng, 6) for _ in range(5)]
    questions = [
        f"{passage} {question_prefix} {make_text(rng, 8)}" for _ in range(n_items)
    ]
    *variants, new_variant = (f" name{i} ".join(clauses) for i in range(n_items + 1))
    texts = [passage, new_variant, questions[0], question_prefix]
    rows = [
        (i, f"{make_text(rng, 9)} {text} {make_text(rng, 9)}")
        for i, text in enumerate(texts)
    ]
    benchmark_df = benchmark(spark, [*enumerate(questions + variants)])
    actual = (
        find_leaks(
            make_documents_df(spark, rows), benchmark_df, block_bytes=block_bytes
        )
        .sort("doc_id")
        .collect()
    )

    spans = [
        [(leak.item_id, row.text[leak.start : leak.end]) for leak in row.leaks]
        for row in actual
    ]
    assert [row.contaminated for row in actual] == [True, True, True, False]
    assert spans[0] == [(i, passage) for i in range(n_items)]
    assert spans[1] == [(n_items + i, new_variant) for i in range(n_items)]
    assert spans[2] == [
        *enumerate([questions[0]] + [f"{passage} {question_prefix}"] * (n_items - 1))
    ]
    assert [leak.similarity for leak in actual[2].leaks] == [1] + [65 / 73] * (
        n_items - 1
    )


def test_phrase_repeated_within_one_item_is_used_as_seed(spark):
    rng = random.Random(4)
    repeated_phrase = " ".join(words(rng, 3) * 20)
    benchmark_df = benchmark(spark, [(1, f"{repeated_phrase} {make_text(rng, 8)}")])
    [row] = find_leaks(
        make_documents_df(spark, [(1, f"{make_text(rng, 200)} {repeated_phrase}")]),
        benchmark_df,
    ).collect()
    assert [row.text[leak.start : leak.end] for leak in row.leaks] == [repeated_phrase]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_leaks(
        make_documents_df(spark, make_edge_case_documents()), benchmark(spark, [])
    )
    assert {row.contaminated for row in result_df.collect()} == {False}
