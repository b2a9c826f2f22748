"""Toxicity scoring based on maximal-scoring segments.

Each word is scored by its log-odds of appearing in toxic versus clean text, under a Dirichlet
prior (Monroe, Colaresi and Quinn, 2008). A scan finds all maximal-scoring segments, so an abusive
passage is not diluted by a long surrounding text. In clean text, segment scores have an
exponential tail (Karlin and Altschul, 1990). Fitting this tail to labelled texts gives each passage
a p-value: the probability that a clean text of the same length has a passage scoring at least as
high. These p-values are combined into the text's toxicity score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    log,
    make_valid_utf8,
    xxhash64,
)

from plaudit.functions.probability import sigmoid
from plaudit.functions.sql import double
from plaudit.llm.arrays import HashIndex, mix64, find_parent_indices, find_runs
from plaudit.llm.frames import documents, unwrap_rows, wrap_rows
from plaudit.llm.scratch import ScratchStore
from plaudit.llm.segments import maximal_segments
from plaudit.llm.texts import (
    Words,
    make_struct,
    group_into_struct_lists,
    chunk_text_batches,
    text_udf,
)
from plaudit.operators.lookup import Lookup

MAX_TRAINING_DOCS = 50_000
MAX_LEXICON_TERMS = 200_000

# A term is a word or its stem (a prefix of this many bytes). Stems cover unseen inflections.
STEM_BYTES = 6

# Prior pseudocount per term, split between the classes in proportion to their total term counts.
PRIOR_COUNT = 4.0

# Calibration uses out-of-fold scores: each text is scored by a lexicon fitted on the other folds.
N_FOLDS = 8

# Maximum p-value for a passage to be reported.
SIGNIFICANCE = 0.05

# Soft cap on evidence, so that a single mislabelled text cannot skew the calibration.
MAX_EVIDENCE = 30.0

_SCAN_TYPE = "struct<n_words: bigint, passages: array<struct<start: bigint, end: bigint, score: double>>>"


class Lexicon(NamedTuple):
    """The terms that are significantly more common in toxic texts.

    ``log_odds[k]`` holds the term scores with fold ``k`` held out; the last row uses all folds.
    ``background[k]`` is the score of all other words, which is slightly negative.
    """

    terms: HashIndex
    log_odds: np.ndarray
    background: np.ndarray

    def scan(self, texts: pa.Array, folds: pa.Array) -> pa.Array:
        """Return the word count and all maximal-scoring segments of each text."""
        words, folds = Words.plain(texts), folds.to_numpy()
        scores = np.zeros(len(words.hashes))
        for term_hashes in (words.hashes, words.stems(STEM_BYTES)):
            hits, term_indices = self.terms.matches(term_hashes)
            term_scores = self.log_odds[
                folds[find_parent_indices(words.bounds, hits)], term_indices
            ]
            scores[hits] = np.maximum(scores[hits], term_scores)

        hits = np.flatnonzero(scores)
        rows, scored_hits = find_parent_indices(words.bounds, hits), list(
            zip(hits.tolist(), scores[hits].tolist())
        )
        segments = [
            segment
            for offset, n in zip(*find_runs(rows))
            for segment in maximal_segments(
                scored_hits[offset : offset + n], self.background[folds[rows[offset]]]
            )
        ]
        segment_array = np.array(
            segments, [("first", "i8"), ("end", "i8"), ("score", "f8")]
        )
        start, end = words.char_spans(segment_array["first"], segment_array["end"])
        rows = find_parent_indices(words.bounds, segment_array["first"])
        passages = group_into_struct_lists(
            rows, len(texts), start=start, end=end, score=segment_array["score"]
        )
        return make_struct(n_words=words.counts, passages=passages)

    def scanned(self, df: DataFrame, fold: Column) -> DataFrame:
        """Replace the ``text`` column with ``n_words`` and ``passages``."""
        scan_col = text_udf(self.scan, _SCAN_TYPE)(make_valid_utf8("text"), fold)
        return (
            df.withColumn("scan", scan_col).select("*", "scan.*").drop("scan", "text")
        )


class TailDistribution(NamedTuple):
    """Exponential tail of segment scores in clean text.

    ``rate`` is the number of segments per word that reach ``threshold``, and ``scale`` is their
    mean excess over it.
    """

    threshold: float
    scale: float
    rate: float

    def p_value(self, score: str) -> str:
        """Return SQL for the Gumbel p-value of ``score`` as the maximum in ``n_words`` clean words."""
        excess = f"({score} - {double(self.threshold)}) / {double(self.scale)}"
        return (
            f"greatest(-expm1(-n_words * {double(self.rate)} * exp(-{excess})), 1e-300)"
        )

    @property
    def evidence(self) -> str:
        """SQL for the soft-capped sum of negative log p-values over ``passages`` (0 if empty)."""
        total = (
            f"aggregate(passages, 0D, (sum, p) -> sum - ln({self.p_value('p.score')})"
        )
        return f"{total}, sum -> sum / (1 + sum / {double(MAX_EVIDENCE)}))"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its tail distribution in clean text, and a logistic calibration of the evidence."""

    lexicon: Lexicon
    tail: TailDistribution
    intercept: float
    slope: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the toxicity probability), ``predicted`` and the toxic ``passages``.

        Each passage has ``start`` and ``end`` offsets in code points, a ``score`` and a ``p_value``.
        Null and empty texts get the lowest score, and texts of any length are scanned in full.
        Each row's score depends only on its text, not its id, so no shuffle is needed.
        """
        scanned_df = self.lexicon.scanned(
            wrap_rows(docs, text="string(text)"), lit(N_FOLDS)
        )
        log_odds = (
            f"{double(self.intercept)} + {double(self.slope)} * {self.tail.evidence}"
        )
        passage_sql = f"struct(p.start, p.end, p.score, {self.tail.p_value('p.score')} AS p_value)"
        return unwrap_rows(
            scanned_df.withColumn("log_odds", expr(log_odds)),
            score=sigmoid("log_odds"),
            predicted=f"int({sigmoid('log_odds')} >= 0.5)",
            passages=f"filter(transform(passages, p -> {passage_sql}), p -> p.p_value <= {SIGNIFICANCE})",
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_training_docs: int = MAX_TRAINING_DOCS
) -> ToxicityModel:
    """Fit a toxicity model from ``labels`` with columns ``(doc_id, toxic)``.

    At most ``max_training_docs`` documents are sampled by id hash. Null labels and labels without
    a matching document are ignored. A document with multiple labels is toxic if any label is.
    Identical texts are deduplicated per label. Without examples of both classes, the model gives
    every text the same score, which is below 0.5 unless there are toxic examples.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(int(toxic) > 0) AS toxic"
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = Lookup.of(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_training_docs)
    )
    labelled_docs = documents(docs).join(sampled_labels.join_side, "doc_id")
    docs_with_folds = labelled_docs.selectExpr(
        "text", "toxic", f"int(pmod(text_key, {N_FOLDS})) AS fold"
    )
    with ScratchStore(docs.sparkSession) as scratch:
        examples = scratch.store(docs_with_folds.distinct(), "examples")
        lexicon = _fit_lexicon(scratch.store(_term_counts(examples), "terms"))
        scanned_df = scratch.store(lexicon.scanned(examples, col("fold")), "passages")
        tail = _fit_tail(scanned_df.filter("toxic = 0"))
        levels = (
            scanned_df.groupBy(F.round(expr(tail.evidence), 1), "toxic")
            .count()
            .collect()
        )
    return ToxicityModel(
        lexicon, tail, *_fit_logistic(np.array(sorted(levels)).reshape(-1, 3))
    )


def _term_counts(examples: DataFrame) -> DataFrame:
    """Return ``clean`` and ``toxic`` counts per term and fold, counting each word once per text."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            words = Words.plain(batch["text"])
            rows = np.repeat(np.arange(len(batch)), words.counts)
            _, unique_idx = np.unique(words.hashes ^ mix64(rows), return_index=True)
            terms = np.concatenate(
                [words.hashes[unique_idx], words.stems(STEM_BYTES)[unique_idx]]
            )
            occurrences = batch.select(["toxic", "fold"]).take(
                np.tile(rows[unique_idx], 2)
            )
            occurrences = pa.table(
                occurrences.append_column("term", pa.array(terms.view(np.int64)))
            )
            grouped = occurrences.group_by(occurrences.column_names, use_threads=False)
            yield from grouped.aggregate([([], "count_all")]).to_batches()

    def sum_by_fold(label: int) -> Column:
        sum_exprs = (
            f"sum(if(toxic = {label} AND fold = {k}, count_all, 0))"
            for k in range(N_FOLDS)
        )
        return array(*map(expr, sum_exprs))

    sorted_examples = examples.sortWithinPartitions("toxic", "fold")
    partial_counts = sorted_examples.mapInArrow(
        count_terms, "toxic int, fold int, term bigint, count_all bigint"
    )
    return partial_counts.groupBy("term").agg(
        sum_by_fold(0).alias("clean"), sum_by_fold(1).alias("toxic")
    )


def _fit_lexicon(counts: DataFrame) -> Lexicon:
    classes = ("clean", "toxic")
    sum_exprs = [
        f"coalesce(sum({name}[{k}]), 0)" for name in classes for k in range(N_FOLDS)
    ]
    n_terms, *totals = counts.selectExpr("count(*)", *sum_exprs).first()
    clean_total, toxic_total = (
        _leave_one_fold_out_sums(t) + 1 for t in np.reshape(totals, (2, 1, N_FOLDS))
    )
    toxic_rate = toxic_total / (clean_total + toxic_total)

    # By the Chernoff bound, about one term in the vocabulary reaches this log-likelihood ratio
    # (LLR) by chance.
    min_llr = math.log(n_terms + 1)
    candidates = _filter_candidate_terms(
        counts, toxic_rate[-1, 0], min_llr / 2
    ).toArrow()
    terms = candidates["term"].to_numpy().view(np.uint64)
    clean, toxic = (
        _leave_one_fold_out_sums(
            candidates[name].combine_chunks().flatten().to_numpy().reshape(-1, N_FOLDS)
        )
        for name in classes
    )

    term_freq = clean + toxic
    llr = _divergence(toxic, term_freq * toxic_rate) + _divergence(
        clean, term_freq * (1 - toxic_rate)
    )
    is_significant = (llr > min_llr) & (toxic > term_freq * toxic_rate)
    odds = (toxic / toxic_rate + PRIOR_COUNT) / (clean / (1 - toxic_rate) + PRIOR_COUNT)
    # Significant terms have extra probability mass in toxic text, leaving less for all other words.
    excess_mass = np.sum(
        is_significant * (toxic / toxic_total - clean / clean_total), axis=1
    )
    selected = np.flatnonzero(is_significant.any(axis=0))
    selected = selected[np.argsort(terms[selected])]
    log_odds = (is_significant * np.log(odds))[:, selected]
    return Lexicon(HashIndex(terms[selected]), log_odds, np.log1p(-excess_mass))


def _filter_candidate_terms(
    counts: DataFrame, toxic_rate: float, min_llr: float
) -> DataFrame:
    """Return terms overrepresented enough in toxic texts that they may be significant in some fold."""
    clean, toxic = (
        expr(f"aggregate({c}, 0D, (sum, n) -> sum + n)") for c in ("clean", "toxic")
    )
    term_freq = clean + toxic
    llr = sum(
        observed * log(greatest(observed, lit(1)) / (term_freq * float(class_rate)))
        for observed, class_rate in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    candidates = counts.filter(
        (toxic > term_freq * float(toxic_rate)) & (llr > min_llr)
    )
    return candidates.orderBy(llr.desc(), "term").limit(MAX_LEXICON_TERMS)


def _leave_one_fold_out_sums(counts: np.ndarray) -> np.ndarray:
    """Sum per-fold columns into one row per held-out fold, plus a final row over all folds."""
    return counts.sum(axis=1) - np.pad(counts.T, ((0, 1), (0, 0)))


def _divergence(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-300))


def _fit_tail(clean_df: DataFrame) -> TailDistribution:
    """Fit an exponential tail to the segment scores at or above their median.

    The fit is smoothed with one pseudo-observation at the theoretical mean excess of 1.
    """
    n_words = clean_df.agg(F.sum("n_words")).first()[0] or 0
    scores = clean_df.select(explode("passages.score").alias("score"))
    median = scores.agg(F.median(F.round("score", 2))).first()[0] or 0.0
    tail_scores = scores.filter(F.round("score", 2) >= median)
    n, excess = tail_scores.agg(
        count("*"), F.round(F.sum(col("score") - median), 6)
    ).first()
    return TailDistribution(
        median, (max(excess or 0, 0) + 1) / (n + 1), (n + 1) / (n_words + 1)
    )


def _fit_logistic(levels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression to ``(evidence, label, count)`` rows with weak L2 regularization.

    Return the intercept and the slope, with the slope clipped to be non-negative. One clean
    pseudo-observation with zero evidence determines the result when there are no examples.
    """
    evidence, labels, counts = np.vstack([levels, [0, 0, 1]]).T
    design = np.stack([np.ones_like(evidence), evidence])
    penalty = np.diag([0.01, 1.0])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(coefs @ design / 2)
        gradient = design @ (counts * (probs - labels)) + penalty @ coefs
        hessian = design * counts * probs * (1 - probs) @ design.T + penalty
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1, np.abs(step @ design).max() / 4)
    return float(coefs[0]), max(float(coefs[1]), 0.0)
