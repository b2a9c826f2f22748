"""Brute-force Python reference implementations that share no code with the library."""

from __future__ import annotations

import hashlib
import json
import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import UTC, datetime
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np
import pyarrow.parquet as pq

NUMERIC_FEATURES = (
    "stickied",
    "controversiality",
    "gilded_flag",
    "edit_delay",
    "hour",
    "weekday",
)


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_epoch_seconds(value):
    match = re.fullmatch(r"([0-9]{1,10})(\.[0-9]+)?", str(value))
    return int(match[1]) if match else None


def has_text(row):
    return row["body"] not in (None, "[deleted]", "[removed]")


def prepared(rows, labelled=True):
    return [
        _derive_features(row)
        for row in rows
        if has_text(row) and not (labelled and row["ups"] is None)
    ]


def _derive_features(row):
    created_utc = parse_epoch_seconds(row["created_utc"])
    edited_utc = parse_epoch_seconds(row["edited"])
    created_at = (
        None if created_utc is None else datetime.fromtimestamp(created_utc, UTC)
    )
    digest = hashlib.md5(f"42:{row['id'] or ''}".encode()).hexdigest()
    return row | {
        "time": created_at,
        "stickied": int(row["stickied"] in ("true", "1", True)),
        "controversiality": row["controversiality"] or 0,
        "gilded_flag": int((row["gilded"] or 0) > 0),
        "edit_delay": (
            max(edited_utc - created_utc, 0)
            if None not in (created_utc, edited_utc)
            else 0
        ),
        "hour": created_at.hour if created_at else 0,
        "weekday": created_at.weekday() if created_at else 0,
        "target": int((row["ups"] or 0) >= 5),
        "lot": int(digest[:8], 16) % 10000,
    }


def split(rows):
    return [row for row in rows if row["lot"] < 8500], [
        row for row in rows if row["lot"] >= 8500
    ]


def parse_json_file(text):
    try:
        value, _ = json.JSONDecoder().raw_decode(text.lstrip())
    except ValueError:
        return []
    values = value if isinstance(value, list) else [value]
    return values if all(isinstance(item, dict) for item in values) else []


def parse_json_lines(lines):
    for line in lines:
        try:
            value = json.loads(line)
        except ValueError:
            continue
        if isinstance(value, dict):
            yield value


def typed(record):
    def select_typed_fields(expected_type, *keys):
        return {
            key: record[key] if type(record.get(key)) is expected_type else None
            for key in keys
        }

    bool_values = {"true": True, "1": True, "false": False, "0": False}
    return {
        **select_typed_fields(str, "id", "link_id", "parent_id", "subreddit", "body"),
        **select_typed_fields(int, "ups", "score"),
        "created_utc": parse_epoch_seconds(record.get("created_utc")),
        "edited": parse_epoch_seconds(record.get("edited")),
        **select_typed_fields(int, "gilded"),
        "stickied": bool_values.get(json.dumps(record.get("stickied")).strip('"')),
        **select_typed_fields(int, "controversiality", "retrieved_on"),
    }


def words(text):
    base_chars = [
        c
        for c in unicodedata.normalize("NFKD", text.lower())
        if not unicodedata.combining(c)
    ]
    runs = groupby(base_chars, lambda c: c == "_" or unicodedata.category(c)[0] in "LN")
    tokens = ["".join(run) for is_word, run in runs if is_word]
    return [token for token in tokens if len(token) > 1]


def terms(text):
    tokens = words(text)
    return Counter(tokens + [" ".join(bigram) for bigram in pairwise(tokens)])


def category(row):
    return f"cat__subreddit_{row['subreddit']}"


def sigmoid(z):
    return 0.0 if z < -690.78 else 1 / (1 + math.exp(-z))


class ReferenceFeatures:
    """Extracts named TF-IDF, one-hot and scaled numeric features, fitted on ``train``."""

    def __init__(self, train):
        n_docs = len(train)
        doc_freqs = Counter(term for row in train for term in terms(row["body"]))
        self.df = {
            term: doc_freq
            for term, doc_freq in doc_freqs.items()
            if 5 <= doc_freq <= 0.8 * n_docs
        }
        self.idf = {
            term: math.log((n_docs + 1) / (doc_freq + 1)) + 1
            for term, doc_freq in self.df.items()
        }
        self.categories = set(map(category, train))
        self.spread = {
            name: np.std([row[name] for row in train] or [0]) or 1
            for name in NUMERIC_FEATURES
        }
        self.text_names = [f"txt__{term}" for term in self.df]
        self.metadata_names = [
            *self.categories,
            *(f"num__{name}" for name in NUMERIC_FEATURES),
        ]
        self.names = self.text_names + self.metadata_names

    def __call__(self, row):
        term_freqs = {
            term: tf for term, tf in terms(row["body"]).items() if term in self.idf
        }
        tfidf = {
            term: (1 + math.log(tf)) * self.idf[term] for term, tf in term_freqs.items()
        }
        l2_norm = math.hypot(*tfidf.values())
        values = {f"txt__{term}": value / l2_norm for term, value in tfidf.items()}
        values |= {
            f"num__{name}": row[name] / self.spread[name]
            for name in NUMERIC_FEATURES
            if row[name]
        }
        if category(row) in self.categories:
            values[category(row)] = 1.0
        return values


class ReferenceLinearModel:
    """A linear model over :class:`ReferenceFeatures`."""

    def __init__(self, features, weights, intercept, floor=-math.inf):
        self.features, self.weights = features, weights
        self.intercept, self.floor = intercept, floor

    def log_odds(self, row):
        values = self.features(row).items()
        return self.intercept + math.fsum(
            self.weights[name] * max(x, self.floor) for name, x in values
        )

    def prob(self, row):
        # Round so that floating-point error does not break ties between mathematically equal scores.
        return sigmoid(round(self.log_odds(row), 11))


def naive_bayes(train):
    features = ReferenceFeatures(train)
    feature_sums = [Counter(), Counter()]
    for row in train:
        feature_sums[row["target"]].update(
            {name: max(x, 0) for name, x in features(row).items()}
        )
    smoothed_totals = [
        class_sums.total() + len(features.names) for class_sums in feature_sums
    ]
    weights = {
        name: math.log((feature_sums[1][name] + 1) / smoothed_totals[1])
        - math.log((feature_sums[0][name] + 1) / smoothed_totals[0])
        for name in features.names
    }
    n_popular = sum(row["target"] for row in train)
    with np.errstate(divide="ignore", invalid="ignore"):
        prior_log_odds = float(np.log(n_popular) - np.log(len(train) - n_popular))
    return ReferenceLinearModel(features, weights, prior_log_odds, floor=0)


def balanced_logistic(train, c=1.0, group="names"):
    """Fit class-balanced logistic regression to convergence on the features in attribute ``group``."""
    features = ReferenceFeatures(train)
    feature_index = {name: i for i, name in enumerate(getattr(features, group))}
    vectors = [
        {
            feature_index[name]: x
            for name, x in features(row).items()
            if name in feature_index
        }
        for row in train
    ]
    targets = np.array([row["target"] for row in train])
    sample_weights = len(train) / (2 * np.bincount(targets)[targets])
    *weights, intercept = fit_logistic_newton(
        vectors, targets, sample_weights, len(feature_index), 1 / c
    )
    return ReferenceLinearModel(
        features, defaultdict(float, zip(feature_index, weights)), intercept
    )


def fit_logistic_newton(vectors, targets, sample_weights, n_features, l2_penalty):
    """Fit logistic regression with Newton-CG and return the coefficients, intercept last."""
    entries = [
        (i, j, x)
        for i, row in enumerate(vectors)
        for j, x in (*row.items(), (n_features, 1.0))
    ]
    row_indices, col_indices, values = map(np.array, zip(*entries))
    ridge = np.append(np.full(n_features, float(l2_penalty)), 0)

    def matvec(w):
        return np.bincount(row_indices, values * w[col_indices], len(vectors))

    def weighted_rmatvec(row_values):
        return np.bincount(
            col_indices,
            values * (sample_weights * row_values)[row_indices],
            n_features + 1,
        )

    w = np.zeros(n_features + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-matvec(w)))
        residual = -(weighted_rmatvec(p - targets) + ridge * w)
        if np.abs(residual).max() < 1e-9:
            return w.tolist()
        direction = residual
        residual_norm_sq = residual @ residual
        tolerance = 1e-10 * residual_norm_sq
        while residual_norm_sq > tolerance:
            hessian_product = (
                weighted_rmatvec(p * (1 - p) * matvec(direction)) + ridge * direction
            )
            step = residual_norm_sq / (direction @ hessian_product)
            w, residual = w + step * direction, residual - step * hessian_product
            direction = residual + direction * (residual @ residual) / residual_norm_sq
            residual_norm_sq = residual @ residual
    raise AssertionError("Newton's method did not converge")


def auc(targets, probs):
    targets = np.array(targets)
    probs = np.array(probs)
    positive_probs = probs[targets == 1, None]
    negative_probs = probs[targets == 0]
    if not (positive_probs.size and negative_probs.size):
        return None
    return float(
        np.mean(
            (positive_probs > negative_probs) + (positive_probs == negative_probs) / 2
        )
    )


def fit_isotonic(sums, counts):
    """Fit non-decreasing least-squares values using the max-min formula over interval means."""
    cum_sums = np.append(0, np.cumsum(sums))
    cum_counts = np.append(0, np.cumsum(counts))
    fitted = np.full(len(sums), -np.inf)
    for start in range(len(sums)):
        means = (cum_sums[start + 1 :] - cum_sums[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return fitted


def evaluate_model(model, test):
    """Return the model's accuracy, precision, recall, F1 and AUC on ``test``."""
    return compute_metrics(
        [row["target"] for row in test], [model.prob(row) for row in test]
    )


def compute_metrics(targets, probs):
    confusion = Counter((prob >= 0.5, target) for prob, target in zip(probs, targets))
    tp = confusion[1, 1]
    fp = confusion[1, 0]
    fn = confusion[0, 1]
    tn = confusion[0, 0]
    return {
        "accuracy": (tp + tn) / len(targets),
        "precision": tp and tp / (tp + fp),
        "recall": tp and tp / (tp + fn),
        "f1": tp and 2 * tp / (2 * tp + fp + fn),
        "auc": auc(targets, probs),
    }


class ReferenceArchive:
    """The comments in a data folder, with lazily computed reference models and results."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.comments = prepared(table(data_dir, "forum_comments"))
        self.train, self.test = split(self.comments)

    @cached_property
    def features(self):
        return ReferenceFeatures(self.train)

    @cached_property
    def naive_bayes(self):
        return naive_bayes(self.train)

    @cached_property
    def logistic(self):
        return balanced_logistic(self.train)

    @cached_property
    def messages(self):
        messages_by_id = {
            row["message_id"]: row for row in table(self.data_dir, "comment_feed")
        }
        return prepared(messages_by_id.values(), labelled=False)

    @cached_property
    def current(self):
        """The prepared latest fetch of every comment in the archive or the feed."""
        fetches = table(self.data_dir, "forum_comments") + table(
            self.data_dir, "comment_feed"
        )

        def recency_key(row):
            retrieved_on = row["retrieved_on"]
            sequence = row.get("message_id", row.get("record_id"))
            return retrieved_on is not None, retrieved_on, "message_id" in row, sequence

        return prepared(
            {row["id"]: row for row in sorted(fetches, key=recency_key)}.values()
        )

    def forecasts(self, model):
        """Yield each unarchived comment's first-message forecast and latest subsequent outcome."""
        archived_ids = {row["id"] for row in table(self.data_dir, "forum_comments")}
        sorted_messages = sorted(
            self.messages, key=lambda row: (row["sent_at"], row["message_id"])
        )
        for comment_id, (first_message, *later_messages) in group_by(
            sorted_messages, lambda row: row["id"]
        ).items():
            prob = model.prob(first_message)
            outcome = (None, None, None)
            for row in (row for row in later_messages if row["ups"] is not None):
                outcome = (
                    row["message_id"],
                    row["target"],
                    abs(row["target"] - (prob >= 0.5)),
                )
            if comment_id not in archived_ids:
                yield comment_id, first_message["message_id"], prob, int(
                    prob >= 0.5
                ), *outcome

    @cached_property
    def scores(self):
        scores_by_id = {
            row["score_id"]: row for row in table(self.data_dir, "score_log")
        }
        return [
            row
            for row in scores_by_id.values()
            if row["prob"] is not None and 0 <= row["prob"] <= 1
        ]
