"""Test the metrics and output tables of the end-to-end studies."""

import logging
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plaudit.operators.prepare import MissingColumnsError, prepare
from plaudit.operators.sampling import bernoulli_sample
from plaudit.plans import study
from plaudit.queries import inputs, studies_sql
from plaudit.sources.tables import read_table
from tests import brute_force as brute
from tests.compare import assert_rows
from tests.duck import run_sql

STORED_TABLES = {
    *("classification_report", "score_histogram", "score_density", "score_summary"),
    *("top_coefficients", "feature_attribution", "comment_attributions"),
    *("evaluation_rows", "rmse_r2", "actual_vs_predicted", "residual_histogram"),
    *("residual_density", "error_by_subreddit", "error_by_length", "daily_mae"),
}


def read_stored_tables(folder):
    return {
        path.name: pq.read_table(path).to_pylist() for path in Path(folder).iterdir()
    }


def test_popularity_study_end_to_end(spark, data_root, tmp_path, caplog):
    data_dir = f"{data_root}/sf0.01"
    with caplog.at_level(logging.INFO, "plaudit"):
        result_df = study.run_popularity_study(
            spark, inputs.unpack_dump(spark, data_dir), str(tmp_path)
        )

    lines = (row["line"] for row in brute.table(data_dir, "dump_lines"))
    train, test = brute.split(
        brute.prepared(map(brute.typed, brute.parse_json_lines(lines)))
    )
    sizes = len(train), len(test), sum(row["target"] for row in test)
    reference_models = {
        "named_naive_bayes": brute.naive_bayes(train),
        "balanced_logistic_regression": brute.balanced_logistic(train),
    }
    model_names = (
        "logistic_regression",
        "naive_bayes",
        "gradient_descent_lr",
        *reference_models,
    )
    assert_rows(
        result_df.select(result_df.columns[:4]),
        [(name, *sizes) for name in model_names],
    )
    metrics = {
        name: brute.evaluate_model(model, test)
        for name, model in reference_models.items()
    }
    for name, sql in studies_sql.HELD_OUT_DUMP_SCORES.items():
        metrics[name] = brute.compute_metrics(
            *run_sql(sql, data_dir).to_pydict().values()
        )
    assert_rows(
        result_df.filter(result_df.model.isin(*metrics)),
        [
            (name, *sizes, *model_metrics.values())
            for name, model_metrics in metrics.items()
        ],
        absolute=5e-4,
    )

    tables = read_stored_tables(tmp_path)
    assert tables.keys() == STORED_TABLES | {"prepared", "metrics"}
    assert all(tables.values())
    assert {row["model"] for row in tables["score_density"]} == set(model_names[2:])
    assert f"Loaded {len(train) + len(test)} comments" in caplog.text
    assert "Finished gradient step 5 of 5" in caplog.text


def test_named_models_report_on_sample(spark, awkward_dir, tmp_path):
    archive_df = inputs.archive(spark, awkward_dir)
    report_df = study.named_models_report(
        archive_df, str(tmp_path), sample_fraction=0.8
    )
    tables = read_stored_tables(tmp_path)
    assert tables.keys() == STORED_TABLES

    sample_df = bernoulli_sample(prepare(archive_df, ["record_id"]), "record_id", 0.8)
    sampled_ids = {row.record_id for row in sample_df.collect()}
    test_ids = {row["record_id"] for row in tables["evaluation_rows"]}
    assert test_ids < sampled_ids and len(test_ids) == math.ceil(len(sampled_ids) / 5)

    comments = brute.ReferenceArchive(awkward_dir).comments
    train = [row for row in comments if row["record_id"] in sampled_ids - test_ids]
    test = [row for row in comments if row["record_id"] in test_ids]
    expected = []
    for name, fit in [
        ("named_naive_bayes", brute.naive_bayes),
        ("balanced_logistic_regression", brute.balanced_logistic),
    ]:
        metrics = brute.evaluate_model(fit(train), test)
        support = sum(row["target"] for row in test)
        expected.append(
            (name, "1", metrics["precision"], metrics["recall"], metrics["f1"], support)
        )
    assert report_df.count() == 10
    assert_rows(report_df.filter("label = '1'"), expected)


def test_studies_reject_missing_ups_column_before_writing(spark, awkward_dir, tmp_path):
    dump_path = tmp_path / "dump.jsonl"
    output_dir = tmp_path / "out"
    dump_path.write_text('{"body": "no votes here"}')
    with pytest.raises(MissingColumnsError, match="ups"):
        study.run_popularity_study(spark, str(dump_path), str(output_dir))
    with pytest.raises(MissingColumnsError, match="ups"):
        study.named_models_report(
            inputs.archive(spark, awkward_dir).drop("ups"), str(output_dir)
        )
    assert not output_dir.exists()
