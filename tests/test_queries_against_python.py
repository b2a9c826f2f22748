"""Test queries with no SQL equivalent against brute-force references or result invariants."""

import math
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from plaudit.queries import (
    evaluation,
    evaluation_sql,
    hashed,
    hashed_sql,
    live,
    loading,
    named,
    preparation,
)
from tests import brute_force as brute
from tests.compare import assert_rows, collect_dicts
from tests.duck import run_sql

# Absolute tolerance between an iterative fit and the exact minimiser.
SOLVER_TOLERANCE = 5e-4


def test_read_json_multiline(spark, data_dir):
    expected = [
        (file["file_name"], *brute.typed(record).values())
        for file in brute.table(data_dir, "dump_files")
        for record in brute.parse_json_file(file["content"])
    ]
    assert_rows(loading.read_json_multiline(spark, data_dir), expected)


def test_conform_schema(spark, data_dir):
    optional_columns = (
        "controversiality",
        "created_utc",
        "edited",
        "gilded",
        "stickied",
        "subreddit",
    )
    expected = []
    for file in brute.table(data_dir, "dump_files"):
        records = brute.parse_json_file(file["content"])
        missing = [
            ",".join(
                key for key in keys if not any(key in record for record in records)
            )
            for keys in (("body", "ups"), optional_columns)
        ]
        n_prepared = len(brute.prepared(map(brute.typed, records)))
        expected.append(
            (file["file_name"], len(records), *missing, not missing[0], n_prepared)
        )
    assert_rows(loading.conform_schema(spark, data_dir), expected)


def test_bernoulli_sample_selects_about_ten_percent_per_group(spark, data_dir, archive):
    flagged_df = preparation.bernoulli_sample(spark, data_dir)
    sampled = {row.record_id: row.sampled for row in flagged_df.collect()}
    assert len(sampled) == len(archive.comments)
    key_funcs = (
        lambda row: None,
        lambda row: row["target"],
        lambda row: row["lot"] < 8500,
        lambda row: row["time"] and row["time"].year,
    )
    for key_func in key_funcs:
        for rows in brute.group_by(archive.comments, key_func).values():
            n_sampled = sum(sampled[row["record_id"]] for row in rows)
            assert abs(n_sampled - len(rows) / 10) <= 1.5 * math.sqrt(len(rows)) + 1


def test_stratified_split_matches_class_quotas(spark, data_dir, archive):
    rows = collect_dicts(preparation.stratified_split(spark, data_dir))
    n = len(archive.comments)
    n_test = math.ceil(n / 5)
    sizes = Counter(row["target"] for row in archive.comments)
    quotas = Counter({target: n_test * size // n for target, size in sizes.items()})
    quotas[max((0, 1), key=lambda target: n_test * sizes[target] % n)] += (
        n_test - quotas.total()
    )
    assert len(rows) == n
    assert Counter(row["target"] for row in rows if row["split"] == "test") == quotas


def test_logistic_regression_outperforms_subreddit_baseline(spark, data_dir, archive):
    scores = {
        row["record_id"]: row
        for row in collect_dicts(hashed.logistic_regression(spark, data_dir))
    }
    assert len(scores) == len(archive.comments)
    assert all(
        0 <= r["prob"] <= 1 and r["pred"] == (r["prob"] > 0.5) for r in scores.values()
    )

    def log_loss(predict):
        return fmean(
            -math.log(abs(1 - row["target"] - predict(row))) for row in archive.train
        )

    by_subreddit = brute.group_by(archive.train, lambda row: row["subreddit"])
    base_rates = {
        name: fmean(row["target"] for row in rows)
        for name, rows in by_subreddit.items()
    }
    assert log_loss(lambda r: scores[r["record_id"]]["prob"]) <= log_loss(
        lambda r: base_rates[r["subreddit"]]
    )


def test_sgd_has_lower_test_loss_than_five_full_batch_steps(spark, data_dir, archive):
    entries = brute.group_by(
        run_sql(hashed_sql.HASHED_TFIDF, data_dir).to_pylist(),
        lambda entry: entry["record_id"],
    )

    def held_out_loss(weights):
        margins = [
            sum(
                weights.get(e["bucket"], 0) * e["value"]
                for e in entries[r["record_id"]]
            )
            for r in archive.test
        ]
        return np.mean(np.logaddexp(0, margins) - np.array(margins) * targets)

    targets = [row["target"] for row in archive.test]
    sgd_weights = dict(hashed.stochastic_gradient_lr(spark, data_dir).collect())
    full_batch_weights = dict(hashed.gradient_descent_lr(spark, data_dir).collect())
    assert sgd_weights.keys() == full_batch_weights.keys()
    assert held_out_loss(sgd_weights) < min(
        held_out_loss(full_batch_weights), math.log(2)
    )


def test_normalize_tokens(spark, data_dir, archive):
    tokens_by_id = {
        row["record_id"]: brute.words(row["body"]) for row in archive.comments
    }
    expected = [
        (record_id, tokens, len(tokens)) for record_id, tokens in tokens_by_id.items()
    ]
    assert_rows(named.normalize_tokens(spark, data_dir), expected)


def test_word_ngrams(spark, data_dir, archive):
    expected = [
        (row["record_id"], term, len(term.split(" ")), tf)
        for row in archive.comments
        for term, tf in brute.terms(row["body"]).items()
    ]
    assert_rows(named.word_ngrams(spark, data_dir), expected)


def test_approx_vocabulary_size(spark, data_dir, archive):
    groups = brute.group_by(
        archive.comments, lambda row: ("subreddit", row["subreddit"])
    )
    groups.pop(("subreddit", None), None)
    groups["all", ""] = archive.comments
    estimates = collect_dicts(named.approx_vocabulary_size(spark, data_dir))
    assert sorted((row["scope"], row["subreddit"]) for row in estimates) == sorted(
        groups
    )
    for estimate in estimates:
        rows = groups[estimate["scope"], estimate["subreddit"]]
        sizes = Counter(
            " " in term for term in {t for r in rows for t in brute.terms(r["body"])}
        )
        assert estimate["n_rows"] == len(rows)
        for name, exact in ("est_words", sizes[False]), ("est_pairs", sizes[True]):
            assert abs(estimate[name] - exact) <= (max(0.1 * exact, 3) if exact else 0)


def test_pruned_vocabulary(spark, data_dir, archive):
    doc_freq = archive.features.df
    idf = archive.features.idf
    expected = [
        (term, index, doc_freq[term], idf[term])
        for index, term in enumerate(sorted(doc_freq))
    ]
    assert_rows(named.pruned_vocabulary(spark, data_dir), expected)


def test_sublinear_tfidf(spark, data_dir, archive):
    expected = [
        (row["record_id"], name.removeprefix("txt__"), value)
        for row in archive.comments
        for name, value in archive.features(row).items()
        if name.startswith("txt__")
    ]
    assert_rows(named.sublinear_tfidf(spark, data_dir), expected)


def test_assemble_named_features(spark, data_dir, archive):
    expected = [
        (row["record_id"], *entry)
        for row in archive.comments
        for entry in archive.features(row).items()
    ]
    assert_rows(named.assemble_named_features(spark, data_dir), expected)


def test_vocabulary_coverage(spark, data_dir, archive):
    expected = []
    for day, rows in brute.group_by(
        archive.messages, lambda row: row["sent_at"].date()
    ).items():
        counts = [brute.terms(row["body"]) for row in rows]
        in_vocab = [
            sum(tf for t, tf in terms.items() if t in archive.features.df)
            for terms in counts
        ]
        n_terms = sum(terms.total() for terms in counts)
        n_unseen = sum(
            brute.category(row) not in archive.features.categories for row in rows
        )
        coverage = sum(in_vocab) / n_terms if n_terms else None
        expected.append(
            (
                day,
                len(rows),
                n_terms,
                sum(in_vocab),
                coverage,
                in_vocab.count(0),
                n_unseen,
            )
        )
    assert_rows(named.vocabulary_coverage(spark, data_dir), expected)


def scored(model, row):
    return model.log_odds(row), model.prob(row), int(model.prob(row) >= 0.5)


def test_named_naive_bayes(spark, data_dir, archive):
    model = archive.naive_bayes
    expected = [
        (row["record_id"], row["target"], *scored(model, row)) for row in archive.test
    ]
    assert_rows(named.named_naive_bayes(spark, data_dir), expected)


def test_stream_score_comments(spark, data_dir, archive):
    model = archive.naive_bayes
    expected = [
        (row["message_id"], row["id"], *scored(model, row)) for row in archive.messages
    ]
    assert_rows(live.stream_score_comments(spark, data_dir), expected)


def test_balanced_logistic_regression(spark, data_dir, archive):
    scores_df = named.balanced_logistic_regression(spark, data_dir)
    expected = [
        (r["record_id"], r["target"], archive.logistic.prob(r), True)
        for r in archive.test
    ]
    result_df = scores_df.selectExpr(
        "record_id", "target", "prob", "pred = int(prob >= 0.5)"
    )
    assert_rows(result_df, expected, absolute=SOLVER_TOLERANCE)


def test_top_coefficients(spark, data_dir, archive):
    weights = archive.logistic.weights
    sorted_weights = sorted(weights.values())
    rows = collect_dicts(named.top_coefficients(spark, data_dir))
    assert len({(row["side"], row["rank"]) for row in rows}) == len(rows) == 30
    for row in rows:
        expected_weight = sorted_weights[
            row["rank"] - 1 if row["side"] == "low" else -row["rank"]
        ]
        assert row["weight"] == pytest.approx(expected_weight, abs=SOLVER_TOLERANCE)
        assert row["weight"] == pytest.approx(
            weights[row["feature"]], abs=SOLVER_TOLERANCE
        )


def feature_columns(archive):
    vectors = [archive.features(row) for row in archive.test]
    for name in archive.features.names:
        yield name, np.array([vector.get(name, 0.0) for vector in vectors])


def test_feature_attribution(spark, data_dir, archive):
    expected = []
    for name, values in feature_columns(archive):
        weight = archive.logistic.weights[name]
        mean_abs_dev = np.abs(values - values.mean()).mean()
        expected.append(
            (name, values.mean(), mean_abs_dev, weight, abs(weight) * mean_abs_dev)
        )
    result_df = named.feature_attribution(spark, data_dir)
    assert_rows(result_df, expected, absolute=SOLVER_TOLERANCE)
    assert_rows(result_df.select(result_df.columns[:3]), (row[:3] for row in expected))


def test_attribution_beeswarm(spark, data_dir, archive):
    attributions = {
        name: archive.logistic.weights[name] * (values - values.mean())
        for name, values in feature_columns(archive)
    }
    importance = sorted(
        (np.abs(values).mean() for values in attributions.values()), reverse=True
    )
    rows = collect_dicts(named.attribution_beeswarm(spark, data_dir))
    points_by_feature = brute.group_by(rows, lambda row: (row["rank"], row["feature"]))
    assert sorted(rank for rank, _ in points_by_feature) == list(range(1, 21))
    for (rank, name), points in points_by_feature.items():
        actual = np.repeat(
            [p["attribution"] for p in points], [p["n_comments"] for p in points]
        )
        assert np.sort(actual) == pytest.approx(
            np.sort(attributions[name]), abs=10 * SOLVER_TOLERANCE
        )
        assert np.abs(actual).mean() == pytest.approx(
            importance[rank - 1], abs=SOLVER_TOLERANCE
        )


def test_comment_attributions(spark, data_dir, archive):
    model = archive.logistic
    prefixes = ("txt__", "cat__", *(f"num__{name}" for name in brute.NUMERIC_FEATURES))

    def compute_contributions(row):
        values = archive.features(row).items()
        return [
            sum(model.weights[f] * x for f, x in values if f.startswith(p))
            for p in prefixes
        ]

    contributions = np.array([compute_contributions(row) for row in archive.test])
    base_value = fmean(map(model.log_odds, archive.test))
    expected = [
        (row["record_id"], row["target"], model.prob(row), base_value, *attributions)
        for row, attributions in zip(
            archive.test, contributions - contributions.mean(axis=0)
        )
    ]
    result_df = named.comment_attributions(spark, data_dir)
    assert_rows(result_df, expected, absolute=2 * SOLVER_TOLERANCE)
    actual = np.array(result_df.drop("record_id", "target").collect())
    assert actual[:, 0] == pytest.approx(
        1 / (1 + np.exp(-actual[:, 1:].sum(axis=1))), abs=1e-9
    )
    assert actual[:, 2:].mean(axis=0) == pytest.approx(0, abs=1e-9)


def test_roc_auc_binned(spark, data_dir):
    exact = run_sql(evaluation_sql.ROC_AUC, data_dir).to_pylist()
    estimated_df = evaluation.roc_auc_binned(spark, data_dir)
    assert_rows(estimated_df, (row.values() for row in exact), absolute=0.003)


def test_probability_summary_approx(spark, data_dir, archive):
    groups = brute.group_by(
        archive.scores, lambda row: (row["model"], f"{row['scored_at']:%Y-%m}")
    )
    rows = collect_dicts(evaluation.probability_summary_approx(spark, data_dir))
    assert sorted((row["model"], row["month"]) for row in rows) == sorted(groups)
    for row in rows:
        probs = np.array(
            [score["prob"] for score in groups[row["model"], row["month"]]]
        )
        assert (row["n_scores"], row["mean_prob"]) == (
            len(probs),
            pytest.approx(probs.mean()),
        )
        for name, q in ("low_prob", 0.025), ("median_prob", 0.5), ("high_prob", 0.975):
            assert (probs < row[name]).sum() <= (q + 0.001) * len(probs) + 1
            assert (probs <= row[name]).sum() >= (q - 0.001) * len(probs) - 1


def compute_summary_metrics(model, test_rows):
    metrics = brute.evaluate_model(model, test_rows)
    return metrics["accuracy"], metrics["f1"], metrics["auc"]


def test_stream_settle_forecasts(spark, data_dir, archive):
    expected = archive.forecasts(archive.naive_bayes)
    assert_rows(live.stream_settle_forecasts(spark, data_dir), expected)


def test_calibrate_probabilities(spark, data_dir, archive, many_partitions):
    splits = archive.train, archive.test
    train_labels, test_labels = (
        {row["record_id"]: row["target"] for row in rows} for rows in splits
    )
    expected = []
    for model, scores in brute.group_by(
        archive.scores, lambda row: row["model"]
    ).items():
        train_scores = [row for row in scores if row["record_id"] in train_labels]
        probs, codes = np.unique(
            [row["prob"] for row in train_scores], return_inverse=True
        )
        sums = np.bincount(
            codes, [train_labels[row["record_id"]] for row in train_scores]
        )
        curve = brute.fit_isotonic(sums, np.bincount(codes))
        for row in (row for row in scores if row["record_id"] in test_labels):
            calibrated = np.interp(row["prob"], probs, curve) if train_scores else None
            expected.append(
                (
                    row["score_id"],
                    model,
                    test_labels[row["record_id"]],
                    row["prob"],
                    calibrated,
                )
            )
    assert_rows(evaluation.calibrate_probabilities(spark, data_dir), expected)
