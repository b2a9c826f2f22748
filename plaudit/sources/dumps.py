"""Readers for JSON comment dumps: plain or compressed JSON Lines, and whole-file exports.

Dumps can contain truncated lines and values of any type, so the declared schema reads each known
key as a variant. Only malformed JSON drops a record; a type mismatch affects only that field, and
a missing key can be distinguished from an explicit null.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from plaudit.functions.json_fields import (
    json_epoch_seconds,
    json_flag,
    json_integer,
    json_string,
)
from plaudit.runtime.parallel import spread
from plaudit.sources.file_names import find_hidden_dumps, unescape_file_name_sql

# Maps each key of a comment record to the function that builds its cast expression.
FIELD_READERS = {
    "id": json_string,
    "link_id": json_string,
    "parent_id": json_string,
    "subreddit": json_string,
    "body": json_string,
    "ups": json_integer,
    "score": json_integer,
    "created_utc": json_epoch_seconds,
    "edited": json_epoch_seconds,
    "gilded": json_integer,
    "stickied": json_flag,
    "controversiality": json_integer,
    "retrieved_on": json_integer,
}

# "edited" holds a boolean or a timestamp. Only the timestamp is kept, so rename the column.
COLUMN_NAMES = {"edited": "edited_at"}

RECORD_SCHEMA = f"struct<{', '.join(f'{key}: variant' for key in FIELD_READERS)}>"

STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

# Spark pushes file name filters down to the file listing, so other files are never opened.
IS_EXPORT = "endswith(_metadata.file_name, '.json')"

# Sentinel id that does not occur in any dump.
_END_SENTINEL = uuid.uuid4().hex


class HiddenFilesError(ValueError):
    """Raised when a dump contains files that Spark would silently skip."""


def read_dump(
    spark: SparkSession, path: str, multiline: bool | None = None
) -> DataFrame:
    """Read a file, folder or glob into one typed row per record, with its source file name.

    Files ending in ``.json`` are read whole and all others line by line. Pass ``multiline`` to
    force one mode for all files, such as ``False`` for JSON Lines files misnamed ``.json``.
    """
    return cast_record_fields(read_records(spark, path, multiline))


def read_records(
    spark: SparkSession, path: str, multiline: bool | None = None
) -> DataFrame:
    """Like :func:`read_dump`, but each field is a variant, null only if its key is absent."""
    require_no_hidden_files(spark, path)
    if multiline:
        files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
        return parse_file_records(select_file_name_and_text(files_df))
    if multiline is not None:
        return parse_line_records(read_lines(spark, path))
    lines_df = read_lines(spark, path, files=f"NOT {IS_EXPORT}")
    return parse_line_records(lines_df).unionByName(
        parse_file_records(read_exports(spark, path))
    )


def require_no_hidden_files(spark: SparkSession, path: str) -> None:
    """Raise if any dump file name starts with ``_`` or ``.``, to prevent a partial read."""
    if hidden_files := find_hidden_dumps(spark, path):
        raise HiddenFilesError(
            f"Rename the {len(hidden_files)} files that Spark hides, like {hidden_files[0]}"
        )


def read_lines(spark: SparkSession, path: str, files: str = "true") -> DataFrame:
    """Read ``(file_name, text)`` for each line under ``path``, filtered by the ``files`` predicate.

    Compressed files may not be splittable, so scans with few partitions are repartitioned to
    parallelize parsing.
    """
    return spread(
        select_file_name_and_text(
            spark.read.text(path, recursiveFileLookup=True).filter(files)
        )
    )


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file_name, text)`` for each ``.json`` file under ``path``."""
    # The binaryFile source opens small files much faster than the text source.
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True).filter(
        IS_EXPORT
    )
    return select_file_name_and_text(files_df, "string(content)")


def select_file_name_and_text(df: DataFrame, text_expr: str = "value") -> DataFrame:
    """Select ``(file_name, text)`` from a batch or streaming file scan."""
    # The name is percent-encoded, but plus signs are literal and must not decode to spaces.
    name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return df.selectExpr(
        f"{unescape_file_name_sql(name_expr)} AS file_name", f"{text_expr} AS text"
    )


def parse_file(text_expr: str) -> str:
    """Build SQL that parses the first JSON value in a text into an array of records.

    The array is empty unless the value is an object or an array of objects.
    """
    return _parse_records(text_expr, "forall(found, record -> record IS NOT NULL)")


def parse_line(line_expr: str) -> str:
    """Build SQL that parses a line, yielding null unless it is exactly one complete JSON object."""
    # The parser ignores trailing content, so wrap the line in an array and append a sentinel
    # record. If the sentinel is parsed as the second element, the whole line was consumed.
    wrapped_expr = f"""concat('[', {line_expr}, ',{{"id":"{_END_SENTINEL}"}}]')"""
    records_expr = _parse_records(
        wrapped_expr,
        f"size(found) = 2 AND string(get(found, 1).id) = '{_END_SENTINEL}'",
    )
    return f"get({records_expr}, 0)"


def parse_line_records(lines_df: DataFrame) -> DataFrame:
    """Parse JSON Lines into records, dropping invalid lines."""
    # Later filters cannot be pushed below a generator, so each line is parsed only once.
    record_expr = f"filter(array({parse_line('text')}), record -> record IS NOT NULL)"
    return lines_df.selectExpr("file_name", f"inline({record_expr})")


def parse_file_records(files_df: DataFrame) -> DataFrame:
    """Parse whole-file exports into records, dropping invalid files."""
    return files_df.selectExpr("file_name", f"inline({parse_file('text')})")


def cast_record_fields(records_df: DataFrame) -> DataFrame:
    """Cast each record field to its target type. Other columns come first, unchanged."""
    passthrough_columns = [
        name for name in records_df.columns if name not in FIELD_READERS
    ]
    cast_exprs = [
        f"{reader(key)} AS {COLUMN_NAMES.get(key, key)}"
        for key, reader in FIELD_READERS.items()
    ]
    return records_df.selectExpr(*passthrough_columns, *cast_exprs)


def _parse_records(text_expr: str, condition: str) -> str:
    """Build SQL that parses ``text_expr`` into a record array, empty unless ``condition`` holds.

    ``condition`` refers to the parsed array as ``found``.
    """
    parsed_expr = f"from_json({text_expr}, 'array<{RECORD_SCHEMA}>', {STRICT_JSON})"
    return f"flatten(filter(array({parsed_expr}), found -> {condition}))"
