"""Test tokenisation, feature hashing and TF-IDF on inputs small enough to verify by hand."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from plaudit.functions.text import ascii_words, count_terms
from plaudit.operators.hashed_features import token_counts
from plaudit.operators.lookup import Lookup
from plaudit.operators.vocabulary import fit_vocabulary, explode_tfidf, normalized_tfidf
from plaudit.runtime.settings import MAX_BROADCAST_BYTES
from plaudit.sources.tables import create_local_table
from tests import brute_force as brute
from tests.compare import assert_rows

TRICKY_CHARACTERS = "aB_1 '.\néिً́Σİﬁ™½\U00020000"


def make_text_df(spark, *bodies):
    return create_local_table(
        spark, list(enumerate(bodies)), "number bigint, body string"
    )


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.none() | st.text() | st.text(TRICKY_CHARACTERS)))
@example([])
@example(["one", "two"])
def test_batch_term_counts_match_per_text_counts(batch):
    matrix = count_terms(pa.array(batch, pa.string()))
    actual = [Counter() for _ in batch]
    for row, code, count in zip(matrix.rows, matrix.codes, matrix.counts):
        actual[row][matrix.terms[code].as_py()] += count
    assert actual == [brute.terms(text or "") for text in batch]


def test_ascii_words_extracts_words_and_separators(spark):
    df = make_text_df(spark, "Great post, thanks! I agree 100% café")
    words, separators = df.select(
        ascii_words("body"), ascii_words("body", gaps=True)
    ).first()
    assert words == ["great", "post", "thanks", "agree", "caf"]
    assert separators == [" ", ", ", "! i ", " 100% ", "é"]


def test_tokens_hash_to_standard_murmur_buckets(spark):
    assert_rows(
        token_counts(make_text_df(spark, "The good post, the thanks")),
        [
            ("the", 2, 95889),
            ("good", 1, 113432),
            ("post", 1, 172933),
            ("thanks", 1, 64358),
        ],
    )


@pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES.default, 0], ids=["broadcast", "joined"]
)
def test_tfidf_prunes_rare_and_common_terms_and_keeps_all_comments(
    spark, configure, limit
):
    configure({MAX_BROADCAST_BYTES.key: limit})
    bodies = (
        "the good good post",
        "the good post",
        "the bad post",
        "the bad cafe",
        "the",
    )
    text_df = make_text_df(spark, *bodies)
    vocab = Lookup.of(fit_vocabulary(text_df, n_train=5, min_df=2))
    assert_rows(
        vocab.rows.select("term", "df"),
        [
            ("bad", 2),
            ("good", 2),
            ("good post", 2),
            ("post", 3),
            ("the bad", 2),
            ("the good", 2),
        ],
    )
    assert_rows(
        explode_tfidf(text_df, vocab, "number").filter("number = 0").drop("number"),
        [
            ("good", 0.718326),
            ("good post", 0.424255),
            ("post", 0.352170),
            ("the good", 0.424255),
        ],
        absolute=1e-6,
    )
    assert_rows(
        normalized_tfidf(text_df, vocab, "term", "number").filter("number = 4"),
        [(4, [], [])],
    )
