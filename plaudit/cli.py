"""Predict and explain which forum comments become popular."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plaudit.functions.comments import MIN_POPULAR_UPS
from plaudit.models.named import (
    NamedModel,
    TrainingSet,
    fit_balanced_logistic,
    fit_named_naive_bayes,
)
from plaudit.operators.prepare import prepare, prepare_unlabelled
from plaudit.operators.sampling import with_row_key
from plaudit.plans import archive, ingest, promotion, study
from plaudit.queries.catalog import all_queries
from plaudit.runtime.session import build_session
from plaudit.sources.filesystem import glob_paths
from plaudit.sources.tables import write_table
from plaudit.streaming import feed
from plaudit.streaming.dump_loader import DumpLoader
from plaudit.streaming.forecasts import ForecastOutcomes
from plaudit.streaming.jobs import StreamJob, read_stream
from plaudit.streaming.monitor import DailyError

MODELS = {"logistic": fit_balanced_logistic, "naive-bayes": fit_named_naive_bayes}

FEED_JOBS = {
    "prepare": feed.PreparedFeed,
    "popularity": feed.SubredditPopularity,
    "tokens": feed.TokenStatistics,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a new Spark session and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("plaudit").setLevel(logging.INFO)
    options.pop("command")(build_session(), **options).show(truncate=40)


def run_study(
    spark: SparkSession,
    dump: str,
    output: str,
    multiline: bool | None,
    split_by: str,
    min_ups: int,
) -> DataFrame:
    """Train five classifiers on a JSON dump and write their metrics and diagnostics."""
    return study.run_popularity_study(spark, dump, output, multiline, split_by, min_ups)


def run_report(
    spark: SparkSession,
    dump: str,
    output: str,
    multiline: bool | None,
    sample_fraction: float | None,
    min_ups: int,
) -> DataFrame:
    """Evaluate the explainable models per class on a stratified split of a dump or a sample."""
    return study.named_models_dump_report(
        spark, dump, output, multiline, sample_fraction, min_ups
    )


def run_ingest(
    spark: SparkSession, dump: str, output: str, multiline: bool | None, min_ups: int
) -> DataFrame:
    """Clean and label a JSON dump."""
    return ingest.ingest_dump(spark, dump, output, multiline, min_ups).comments


def run_validate(spark: SparkSession, dump: str, output: str) -> DataFrame:
    """Validate every line of a JSON-lines dump and quarantine the malformed ones."""
    return write_table(ingest.validate_dump(spark, dump, output), output, "verdicts")


def run_extract(
    spark: SparkSession, comments: str, output: str, start: date, end: date
) -> DataFrame:
    """Extract a date range from an archive and write it partitioned by month."""
    df = archive.extract_period(spark.read.parquet(comments), output, start, end)
    return archive.describe_months(df)


def run_merge(spark: SparkSession, fetches: str, output: str) -> DataFrame:
    """Merge an archive or stored feed messages into the table of current comments."""
    current = archive.CurrentComments(spark, output)
    df = spark.read.parquet(fetches)
    merge = current.merge_feed if "message_id" in df.columns else current.merge_archive
    merge(df)
    return current.read()


def run_train(
    spark: SparkSession, comments: str, output: str, kind: str, min_ups: int
) -> DataFrame:
    """Fit an explainable model on a full archive and save it to a new folder."""
    if glob_paths(spark, f"{output}/*"):
        raise FileExistsError(f"{output} is not empty")
    train_df = prepare(
        with_row_key(spark.read.parquet(comments)), ["record_id"], min_ups
    )
    model = MODELS[kind](TrainingSet.encode(train_df, "record_id"))
    model.save(output)
    return model.coefficients()


def run_retrain(
    spark: SparkSession, comments: str, messages: str, output: str, min_ups: int
) -> DataFrame:
    """Retrain on the archive and the feed, and promote the new model if it performs better."""
    tables = spark.read.parquet(comments), spark.read.parquet(messages)
    return promotion.retrain_and_promote(*tables, output, min_ups)


def run_score(spark: SparkSession, model: str, comments: str, output: str) -> DataFrame:
    """Score an archive with a saved model."""
    df = prepare_unlabelled(with_row_key(spark.read.parquet(comments)), ["record_id"])
    scores = NamedModel.load(spark, model).score(df, "record_id", ["id"])
    return write_table(scores, output, "scores")


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a predefined query on a data folder and write its result."""
    return write_table(all_queries()[name](spark, data_dir), output, name)


def watch_dumps(
    spark: SparkSession, inbox: str, output: str, every: str | None
) -> DataFrame:
    """Load each incoming JSON-lines file exactly once."""
    loader = DumpLoader(spark, output)
    loader.start(inbox, every).awaitTermination()
    return loader.read()


def watch_feed(
    spark: SparkSession, job: str, inbox: str, output: str, every: str | None
) -> DataFrame:
    """Incrementally update prepared comments, subreddit counts or token stats from the feed."""
    return _run_streaming_job(
        FEED_JOBS[job](spark, output), read_stream(spark, inbox, "comment_feed"), every
    )


def score_feed(
    spark: SparkSession, model: str, inbox: str, output: str, every: str | None
) -> DataFrame:
    """Score incoming feed messages with a saved model."""
    job = feed.ScoredFeed(spark, output, model)
    return _run_streaming_job(job, read_stream(spark, inbox, "comment_feed"), every)


def settle_feed(
    spark: SparkSession,
    model: str,
    comments: str,
    inbox: str,
    output: str,
    every: str | None,
) -> DataFrame:
    """Forecast each comment not in the archive, and record the outcome when its votes arrive."""
    job = ForecastOutcomes(spark, output, model, spark.read.parquet(comments))
    return _run_streaming_job(job, read_stream(spark, inbox, "comment_feed"), every)


def watch_scores(
    spark: SparkSession,
    comments: str,
    inbox: str,
    output: str,
    every: str | None,
    min_ups: int,
) -> DataFrame:
    """Incrementally update each deployed model's daily error from its score log."""

    def load_labelled_comments() -> DataFrame:
        return prepare(spark.read.parquet(comments), ["record_id"], min_ups)

    job = DailyError(spark, output, load_labelled_comments)
    return _run_streaming_job(job, read_stream(spark, inbox, "score_log"), every)


COMMANDS: dict[str, tuple[Callable[..., DataFrame], str]] = {
    "study": (run_study, "dump output --multiline --split-by --min-ups"),
    "report": (run_report, "dump output --multiline --sample-fraction --min-ups"),
    "ingest": (run_ingest, "dump output --multiline --min-ups"),
    "validate": (run_validate, "dump output"),
    "extract": (run_extract, "comments output --start --end"),
    "merge": (run_merge, "fetches output"),
    "train": (run_train, "comments output --kind --min-ups"),
    "retrain": (run_retrain, "comments messages output --min-ups"),
    "score": (run_score, "model comments output"),
    "query": (run_query, "name data_dir output"),
    "watch-dumps": (watch_dumps, "inbox output --every"),
    "watch-feed": (watch_feed, "job inbox output --every"),
    "score-feed": (score_feed, "model inbox output --every"),
    "settle-feed": (settle_feed, "model comments inbox output --every"),
    "watch-scores": (watch_scores, "comments inbox output --every --min-ups"),
}

ARGUMENTS = {
    "dump": {"help": "file, folder or glob of JSON lines or .json exports"},
    "comments": {"help": "Parquet table of comments as fetched"},
    "fetches": {"help": "Parquet table of comments with a record_id or a message_id"},
    "messages": {"help": "Parquet table of feed messages"},
    "data_dir": {"help": "folder of Parquet tables"},
    "inbox": {"help": "folder in which new files arrive"},
    "model": {"help": "folder that the train command wrote"},
    "output": {"help": "folder to write to"},
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": FEED_JOBS},
    "--split-by": {
        "default": "id",
        "help": "rows equal in this column stay on one side",
    },
    "--min-ups": {
        "type": int,
        "default": MIN_POPULAR_UPS,
        "help": "up-votes that count as popular",
    },
    "--sample-fraction": {"type": float, "help": "use only this share of the comments"},
    "--kind": {"choices": MODELS, "default": "logistic"},
    "--start": {
        "type": date.fromisoformat,
        "default": archive.STUDY_START,
        "help": "first day",
    },
    "--end": {
        "type": date.fromisoformat,
        "default": archive.STUDY_END,
        "help": "first day after",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--multiline": {
        "action": argparse.BooleanOptionalAction,
        "help": "read every file whole, or by lines, whatever its ending",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser("plaudit", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def _run_streaming_job(
    job: StreamJob, stream: DataFrame, every: str | None
) -> DataFrame:
    job.start(stream, every).awaitTermination()
    return job.read()
