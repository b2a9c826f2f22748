"""Tests for well-defined results on inputs with no rows, one class, no training rows or no words."""

import pytest

from plaudit.queries import evaluation, hashed, loading, named, preparation
from tests import awkward_data
from tests import brute_force as brute
from tests.compare import assert_rows
from tests.duck import assert_matches_sql, get_reference_sql


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    comments = awkward_data.make_tables()["forum_comments"][:200]
    test_ids = {row["record_id"] for row in brute.split(brute.prepared(comments))[1]}
    rows_by_case = {
        "empty": [],
        "one_class": [row | {"ups": 9} for row in comments],
        "no_training": [row for row in comments if row["record_id"] in test_ids],
        "no_words": [row | {"body": "?"} for row in comments],
    }
    return {
        name: awkward_data.write(
            tmp_path_factory.mktemp(name), {"forum_comments": rows}
        )
        for name, rows in rows_by_case.items()
    }


@pytest.mark.parametrize(
    "case, query",
    [
        ("empty", preparation.row_counts),
        ("empty", loading.resume_dump_load),
        ("empty", loading.extract_study_period),
        ("empty", evaluation.residual_distribution),
        ("one_class", hashed.naive_bayes),
        ("no_training", hashed.naive_bayes),
        ("no_training", named.scale_numeric),
        ("no_words", hashed.score_linear),
        ("no_words", hashed.per_subreddit_naive_bayes),
    ],
)
def test_query_matches_reference_sql(spark, folders, case, query):
    assert_matches_sql(
        query(spark, folders[case]), get_reference_sql(query), folders[case]
    )


def test_single_class_models_predict_that_class_with_probability_one(spark, folders):
    naive_bayes_df = named.named_naive_bayes(spark, folders["one_class"])
    assert_rows(naive_bayes_df.drop("record_id").distinct(), [(1, None, 1.0, 1)])
    for query in named.balanced_logistic_regression, hashed.logistic_regression:
        scores_df = query(spark, folders["one_class"])
        assert_rows(scores_df.select("prob", "pred").distinct(), [(1.0, 1)])


def test_empty_corpus_has_zero_vocabulary_size(spark, folders):
    assert_rows(
        named.approx_vocabulary_size(spark, folders["empty"]), [("all", "", 0, 0, 0)]
    )
