"""Tests for maximal segments and the toxicity model. The insults are synthetic nonsense words."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plaudit.llm.segments import maximal_segments
from plaudit.llm.toxicity import fit_toxicity
from plaudit.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_other_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    make_text,
    words,
)

INSULTS = ["grolk", "snarv", "blorthing", "blorthed", "blorther"]


def generate_text(rng, is_toxic):
    tokens = words(rng, rng.randint(20, 120))
    for _ in range(rng.randint(2, 4) * is_toxic):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def labelled(spark, label_rows):
    return create_local_table(spark, label_rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, generate_text(rng, i % 5 == 0)) for i in range(1000, 1300)]
    labels = [(i, int(i % 5 == 0)) for i, _ in rows] + [
        (i, 0) for i, _ in make_edge_case_documents()
    ]
    labels += [(1000, 0), (1001, None), (None, 1), (5000, 1)]
    return fit_toxicity(
        make_documents_df(spark, rows + make_edge_case_documents()),
        labelled(spark, labels),
    )


@given(st.lists(st.sampled_from([-1, -1, -1, 1, 2, 5]), max_size=25))
@settings(deadline=None, max_examples=300)
def test_maximal_segments_match_recursive_reference(scores):
    positive_scores = [(i, score) for i, score in enumerate(scores) if score > 0]
    assert maximal_segments(positive_scores, -1) == brute_force.maximal_segments(
        scores, 0, len(scores)
    )


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(2)
    scored_rows = model.score(
        make_documents_df(spark, [(i, generate_text(rng, i % 2)) for i in range(200)])
    ).collect()
    assert sum(row.predicted == row.doc_id % 2 for row in scored_rows) >= 196
    assert all(row.predicted == (row.score >= 0.5) for row in scored_rows)


def test_locates_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(3)
    toxic_passages = ["Grolk, you SNARV grolk", "blorthest snarv"]
    text = f"{make_text(rng, 9000)} {toxic_passages[0]}! {make_text(rng, 9000)} «{toxic_passages[1]}»"
    [row] = model.score(make_documents_df(spark, [(1, text)])).collect()
    assert row.predicted == 1
    assert [
        text[passage.start : passage.end] for passage in row.passages
    ] == toxic_passages
    assert row.passages[0].p_value < row.passages[1].p_value < 0.05


def test_edge_case_documents_get_minimum_score(spark, model):
    scored_df = model.score(make_documents_df(spark, make_edge_case_documents()))
    scores = [row.score for row in scored_df.collect()]
    assert (
        len(scores) == len(make_edge_case_documents())
        and 0 < min(scores) == max(scores) < 0.05
    )
    assert_other_columns_preserved(scored_df, ["score"])


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_returns_constant_score(spark, label):
    rng = random.Random(4)
    docs_df = make_documents_df(
        spark, [(i, generate_text(rng, label)) for i in range(30)]
    )
    model = fit_toxicity(docs_df, labelled(spark, [(i, label) for i in range(30)]), 20)
    [(_, predicted)] = (
        model.score(docs_df).select("score", "predicted").distinct().collect()
    )
    assert predicted == label
