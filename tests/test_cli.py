"""Tests for the command-line interface."""

import inspect
import shutil

import pytest

from plaudit import cli
from plaudit.queries.inputs import unpack_dump
from plaudit.sources.tables import read_result
from tests import brute_force as brute
from tests.compare import assert_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch, caplog):
    """Run commands with the test SparkSession and restore the log level afterwards."""
    caplog.set_level("INFO", "plaudit")
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_parsed_arguments_match_command_signature(name):
    command, arguments = cli.COMMANDS[name]
    required = [
        argument for argument in arguments.split() if not argument.startswith("--")
    ]
    values = [
        next(iter(cli.ARGUMENTS[argument].get("choices", ["path"])))
        for argument in required
    ]
    options = vars(cli.build_parser().parse_args([name, *values]))
    assert options.pop("command") is command
    assert {"spark", *options} == set(inspect.signature(command).parameters)


def test_train_then_score(spark, awkward_dir, tmp_path):
    table_path = f"{awkward_dir}/forum_comments.parquet"
    model_path = str(tmp_path / "model")
    cli.main(["train", table_path, model_path, "--kind", "naive-bayes"])
    with pytest.raises(FileExistsError):
        cli.main(["train", table_path, model_path])
    cli.main(["score", model_path, table_path, str(tmp_path)])
    raw_rows = brute.table(awkward_dir, "forum_comments")
    reference_model = brute.naive_bayes(brute.prepared(raw_rows))
    assert_rows(
        read_result(spark, str(tmp_path), "scores").select("record_id", "prob"),
        [
            (row["record_id"], reference_model.prob(row))
            for row in brute.prepared(raw_rows, labelled=False)
        ],
    )


def test_report_applies_threshold_and_sample_fraction_to_dump(
    spark, awkward_dir, tmp_path
):
    options = ["--min-ups", "3", "--sample-fraction", "0.5"]
    cli.main(["report", unpack_dump(spark, awkward_dir), str(tmp_path), *options])
    prepared_rows = read_result(spark, str(tmp_path), "prepared").collect()
    assert all(row.target == (row.ups >= 3) for row in prepared_rows)
    assert any(3 <= row.ups < 5 for row in prepared_rows)
    n_evaluation_rows = read_result(spark, str(tmp_path), "evaluation_rows").count()
    assert 0.07 < n_evaluation_rows / len(prepared_rows) < 0.13


def test_query_writes_and_prints_result(spark, awkward_dir, tmp_path, capsys):
    cli.main(["query", "row_counts", awkward_dir, str(tmp_path)])
    assert read_result(spark, str(tmp_path), "row_counts").first().n_raw == 700
    assert "n_tombstone" in capsys.readouterr().out


def test_watch_feed_without_interval_processes_backlog_and_exits(
    awkward_dir, tmp_path, capsys
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    shutil.copy(f"{awkward_dir}/comment_feed.parquet", input_dir)
    cli.main(["watch-feed", "popularity", str(input_dir), str(tmp_path / "out")])
    assert "only showing top" in capsys.readouterr().out
