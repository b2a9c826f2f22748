"""Ingest JSON dumps into the prepared table and report on dropped records."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from plaudit.functions.comments import (
    HAS_VOTES,
    IS_CLEAN,
    IS_TOMBSTONE,
    MIN_POPULAR_UPS,
)
from plaudit.functions.sql import to_aliased_columns
from plaudit.operators.prepare import (
    OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
    prepare,
    require_columns,
)
from plaudit.runtime.workspace import cached, checkpoint
from plaudit.sources import dumps
from plaudit.sources.tables import write_table

log = logging.getLogger(__name__)

# Rules that classify each line of a dump. They are evaluated in order; the first match applies.
VALIDATION_RULES = {
    "blank": r"NOT complete AND text RLIKE r'\A[ \t]*\z'",
    "malformed": "NOT complete",
    "null_body": "body IS NULL",
    "tombstone": IS_TOMBSTONE,
    "missing_ups": f"NOT {HAS_VOTES}",
    "kept": "true",
}


class LoadedDump(NamedTuple):
    """The prepared table as written, and its row count."""

    comments: DataFrame
    n_rows: int


def ingest_dump(
    spark: SparkSession,
    dump_path: str,
    output_dir: str,
    multiline: bool | None = None,
    min_ups: int = MIN_POPULAR_UPS,
) -> LoadedDump:
    """Prepare the comments in ``dump_path`` and write the ``prepared`` table to ``output_dir``.

    A rerun overwrites the table. Source ids can be missing or duplicated, so each row gets a
    surrogate key, ``record_id``. Comments with at least ``min_ups`` upvotes are labelled popular.
    """
    prepared = prepare(dumps.read_dump(spark, dump_path, multiline), min_ups=min_ups)
    keyed = prepared.selectExpr("monotonically_increasing_id() AS record_id", "*")
    comments = write_table(keyed, output_dir, "prepared")
    n_rows = comments.count()
    log.info("Loaded %d comments from %s", n_rows, dump_path)
    return LoadedDump(comments, n_rows)


def require_dump_columns(
    spark: SparkSession, dump_path: str, multiline: bool | None = None
) -> None:
    """Raise if a required key is missing from every record. Stops at the first valid record."""
    records = dumps.read_records(spark, dump_path, multiline)
    if records.dropna(subset=list(REQUIRED_COLUMNS)).isEmpty():
        counts = records.selectExpr(
            *(f"count({key})" for key in REQUIRED_COLUMNS)
        ).first()
        require_columns([key for key, n in zip(REQUIRED_COLUMNS, counts) if n])


def validate_dump(spark: SparkSession, dump_path: str, output_dir: str) -> DataFrame:
    """Count lines by file and validation result, writing malformed lines to ``quarantine``."""
    dumps.require_no_hidden_files(spark, dump_path)
    parsed = dumps.read_lines(spark, dump_path).selectExpr(
        "*", f"{dumps.parse_line('text')} AS record"
    )
    flattened = parsed.selectExpr(
        "file_name", "text", "record IS NOT NULL AS complete", "record.*"
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in VALIDATION_RULES.items()
    )
    classified = dumps.cast_record_fields(flattened).selectExpr(
        "file_name",
        f"CASE {when_clauses} END AS verdict",
        "complete AND created_utc IS NULL AS unknown_time",
        "if(complete, NULL, text) AS line",
    )
    with cached(classified) as lines:
        malformed = lines.filter("verdict = 'malformed'").selectExpr(
            "file_name", "line"
        )
        write_table(malformed, output_dir, "quarantine")
        aggregations = to_aliased_columns(
            n_lines="count(*)", n_unknown_time="count_if(unknown_time)"
        )
        counts = checkpoint(lines.groupBy("file_name", "verdict").agg(*aggregations))
    share_expr = "n_lines / sum(n_lines) OVER (PARTITION BY file_name) AS share"
    return counts.selectExpr(
        "file_name", "verdict", "n_lines", share_expr, "n_unknown_time"
    )


def conform_exports(
    spark: SparkSession,
    exports_path: str,
    output_dir: str,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Report each export's missing columns and write the valid comments to ``prepared``.

    A file without ``body`` or ``ups`` is rejected and has no valid comments. Spark skips empty
    files, so pass a ``manifest`` with a ``file_name`` column to include them in the report.
    """
    keys = (*REQUIRED_COLUMNS, *OPTIONAL_COLUMNS)
    files = dumps.read_exports(spark, exports_path)
    records = files.selectExpr(
        "file_name", f"explode_outer({dumps.parse_file('text')}) AS record"
    )
    presence_flags = [f"record.{key} IS NOT NULL AS has_{key}" for key in keys]
    flagged = records.selectExpr(
        "file_name", "record IS NOT NULL AS is_record", *presence_flags, "record.*"
    )
    aggregations = to_aliased_columns(
        n_records="count_if(is_record)",
        n_prepared=f"count_if({IS_CLEAN})",
        **{f"has_{key}": f"any(has_{key})" for key in keys},
    )
    with cached(dumps.cast_record_fields(flagged)) as rows:
        write_table(
            prepare(rows, ["file_name"]).hint("rebalance"), output_dir, "prepared"
        )
        if manifest is not None:
            rows = rows.unionByName(
                manifest.selectExpr("file_name"), allowMissingColumns=True
            )
        report = checkpoint(rows.groupBy("file_name").agg(*aggregations))
    return report.selectExpr(
        "file_name",
        "n_records",
        f"{_missing_keys_sql(REQUIRED_COLUMNS)} AS missing_required",
        f"{_missing_keys_sql(OPTIONAL_COLUMNS)} AS missing_optional",
        f"{_missing_keys_sql(REQUIRED_COLUMNS)} = '' AS accepted",
        "n_prepared",
    )


def _missing_keys_sql(keys: Sequence[str]) -> str:
    name_exprs = ", ".join(f"if(has_{key}, NULL, '{key}')" for key in keys)
    return f"concat_ws(',', {name_exprs})"
