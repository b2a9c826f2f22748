"""Unigram and bigram vocabulary fitting, and TF-IDF weighting.

The vocabulary has no size cap and grows with the corpus, so it is stored as a table. When it is
small enough for every Python worker to hold, terms are matched map-side without a shuffle.
Otherwise, :mod:`plaudit.operators.term_join` looks up the distinct terms of each comment batch.
Either way, each comment is tokenized only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import StructType

from plaudit.functions.arrow_lists import group_into_lists
from plaudit.functions.sql import to_aliased_columns, double
from plaudit.functions.text import WordSequence, count_terms, term_counts
from plaudit.operators.lookup import Lookup
from plaudit.operators.term_join import argsort_by_bucket, join_terms
from plaudit.runtime.memory import releasing_memory
from plaudit.runtime.parallel import round_up_to_core_multiple

# A term is kept if it is in at least MIN_DF training rows and at most MAX_DF_SHARE of them.
MIN_DF = 5
MAX_DF_SHARE = 0.8

# Size limit for map-side matching, where every Python worker holds a copy of the vocabulary.
MAX_IN_PLACE_BYTES = 4 << 20

# Number of comments whose terms one task can aggregate without spilling.
ROWS_PER_COUNTING_TASK = 80_000

_RUNS = "bucket int, terms string, dfs array<int>"
_TERM_ROWS = "inline(arrays_zip(terms.term, terms.tf)) AS (term, tf)"


class TermMatches(NamedTuple):
    """Vocabulary lookup results for the distinct terms of each of ``n_rows`` comments.

    Term ``i`` occurs ``counts[i]`` times in comment ``rows[i]``. ``places[i]`` is its index in
    ``known``, a subset of the vocabulary, or -1 if it is out of vocabulary. ``rows`` is ascending.
    """

    n_rows: int
    rows: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    known: pa.StructArray


def explode_terms(comments: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per comment and distinct ``term``, with its ``n_words`` and count ``tf``."""
    term_rows = comments.withColumn("terms", term_counts("body")).selectExpr(
        *keep_cols, _TERM_ROWS
    )
    return term_rows.selectExpr(
        *keep_cols, "term", "if(contains(term, ' '), 2, 1) AS n_words", "tf"
    )


def fit_vocabulary(
    train: DataFrame,
    n_train: int,
    min_df: int = MIN_DF,
    max_df_share: float = MAX_DF_SHARE,
) -> DataFrame:
    """Return ``(term, df, idf)`` for the terms within the document frequency bounds."""
    return (
        _group_frequencies_by_term(train.selectExpr("body"), n_train)
        .agg(*to_aliased_columns(df="sum(df)"))
        .filter(f"df BETWEEN {min_df:d} AND {double(max_df_share * n_train)}")
        .selectExpr("term", "df", f"ln({n_train + 1} / (df + 1)) + 1 AS idf")
    )


def normalized_tfidf(
    comments: DataFrame,
    vocabulary: Lookup,
    label_col: str,
    key: str,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``key`` and ``keep_cols`` with the ``labels`` and ``values`` of in-vocabulary terms.

    Labels come from the vocabulary's ``label_col`` column. Values are ``(1 + ln tf) * idf``,
    L2-normalized per comment.
    """

    def compute_tfidf(matches: TermMatches) -> pa.StructArray:
        is_known = matches.places >= 0
        row_indices = matches.rows[is_known]
        terms = matches.known.take(matches.places[is_known])
        tfidf = (1 + np.log(matches.counts[is_known])) * terms.field("idf").to_numpy()
        values = tfidf / np.sqrt(np.bincount(row_indices, tfidf * tfidf))[row_indices]
        return group_into_lists(
            row_indices, matches.n_rows, labels=terms.field(label_col), values=values
        )

    result_ddl = (
        f"labels array<{dict(vocabulary.rows.dtypes)[label_col]}>, values array<double>"
    )
    return match_terms(
        comments,
        [key, *keep_cols],
        vocabulary,
        [label_col, "idf"],
        compute_tfidf,
        result_ddl,
    )


def count_known_terms(
    comments: DataFrame, vocabulary: Lookup, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` with each comment's total ``n_terms`` and in-vocabulary ``n_known``."""

    def count_matches(matches: TermMatches) -> pa.StructArray:
        frequencies = matches.counts, matches.counts * (matches.places >= 0)
        sums = [
            np.bincount(matches.rows, tf, matches.n_rows).astype(np.int64)
            for tf in frequencies
        ]
        return pa.StructArray.from_arrays(sums, ["n_terms", "n_known"])

    return match_terms(
        comments,
        keep_cols,
        vocabulary,
        ["idf"],
        count_matches,
        "n_terms bigint, n_known bigint",
    )


def match_terms(
    comments: DataFrame,
    keep_cols: Sequence[str],
    vocabulary: Lookup,
    wanted: Sequence[str],
    aggregate: Callable[[TermMatches], pa.StructArray],
    result_ddl: str,
) -> DataFrame:
    """Look up each comment's terms in the vocabulary and reduce the matches with ``aggregate``.

    The matches include the vocabulary's ``wanted`` columns. The result has ``keep_cols`` followed
    by the output of ``aggregate``, whose schema is ``result_ddl``.
    """

    def build_output_batch(
        passthrough: pa.RecordBatch, *matches: np.ndarray | pa.StructArray
    ) -> pa.RecordBatch:
        summary = aggregate(TermMatches(len(passthrough), *matches))
        return pa.record_batch([*passthrough.columns, *summary.flatten()], schema.names)

    rows = comments.selectExpr(*keep_cols, "body AS _text")
    schema = StructType([*rows.drop("_text").schema, *StructType.fromDDL(result_ddl)])
    can_broadcast = vocabulary.fits and vocabulary.n_bytes <= MAX_IN_PLACE_BYTES
    join_strategy = _match_with_broadcast if can_broadcast else join_terms
    return join_strategy(rows, vocabulary, wanted, build_output_batch, schema)


def explode_tfidf(comments: DataFrame, vocabulary: Lookup, key: str) -> DataFrame:
    """Explode :func:`normalized_tfidf` to a ``(key, term, value)`` row per comment and known term."""
    vectors = normalized_tfidf(comments, vocabulary, "term", key)
    return vectors.selectExpr(
        key, "inline(arrays_zip(labels, values)) AS (term, value)"
    )


def _group_frequencies_by_term(documents: DataFrame, n_documents: int) -> GroupedData:
    """Compute per-batch document frequencies (``df``) and group them by ``term``.

    Most terms are rare, so map-side aggregation over many documents would fill a task's memory for
    little gain. The counts are shuffled first instead, packed into one row per batch and bucket.
    """
    if n_documents <= ROWS_PER_COUNTING_TASK:
        return documents.mapInArrow(
            _count_document_frequencies, "term string, df bigint"
        ).groupBy("term")
    n_buckets = round_up_to_core_multiple(
        documents.sparkSession, n_documents / ROWS_PER_COUNTING_TASK
    )
    return (
        documents.mapInArrow(partial(_pack_frequencies_by_bucket, n_buckets), _RUNS)
        .repartitionById(n_buckets, "bucket")
        .selectExpr(
            "bucket", "inline(arrays_zip(split(terms, ','), dfs)) AS (term, df)"
        )
        .groupBy("bucket", "term")
    )


@releasing_memory
def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = count_terms(batch["body"])
        yield pa.record_batch({"term": matrix.terms, "df": np.bincount(matrix.codes)})


@releasing_memory
def _pack_frequencies_by_bucket(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch and bucket with comma-joined terms and their document frequencies.

    Terms never contain commas, so the delimiter is safe.
    """
    for batch in batches:
        matrix = WordSequence.of(batch["body"]).sorted().count_terms()
        order, buckets = argsort_by_bucket(matrix.terms, n_buckets)
        bucket_ids, group_indices = np.unique(buckets, return_inverse=True)
        counts = np.bincount(matrix.codes).astype(np.int32)[order]
        grouped = group_into_lists(
            group_indices, len(bucket_ids), terms=matrix.terms.take(order), dfs=counts
        )
        terms = pc.binary_join(grouped.field("terms"), ",")
        doc_freqs = grouped.field("dfs")
        yield pa.record_batch(
            {"bucket": bucket_ids.astype(np.int32), "terms": terms, "dfs": doc_freqs}
        )


def _match_with_broadcast(
    rows: DataFrame,
    vocabulary: Lookup,
    wanted: Sequence[str],
    finish: Callable,
    schema: StructType,
) -> DataFrame:
    vocab_table = vocabulary.collected

    @releasing_memory
    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = pa.StructArray.from_arrays(
            [vocab_table[c].combine_chunks() for c in wanted], wanted
        )
        for batch in batches:
            terms, row_indices, codes, counts = count_terms(batch["_text"])
            vocab_indices = (
                pc.index_in(terms, vocab_table["term"]).fill_null(-1).to_numpy()
            )
            yield finish(
                batch.drop_columns("_text"),
                row_indices,
                counts,
                vocab_indices[codes],
                entries,
            )

    return rows.mapInArrow(match_batches, schema)
