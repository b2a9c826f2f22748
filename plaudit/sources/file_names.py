"""Escaping and detection of dump file names that Spark would skip or fail to read.

Spark's readers skip files that start with ``_`` or ``.``, and Hadoop treats a colon as a URI
scheme delimiter.
"""

from __future__ import annotations

import re
from posixpath import basename

from pyspark.sql import SparkSession

from plaudit.sources.filesystem import has_glob_match, glob_paths

# Marks a file name whose unsafe characters are percent-encoded.
ESCAPE_PREFIX = "escaped~"

_UNSAFE_CHARS_PATTERN = r"[:\x00-\x1f]"

_HIDDEN_PREFIXES = ("_", ".")
_DUMP_EXTENSIONS = (".json", ".jsonl", ".ndjson", ".gz", ".bz2", ".zst")


def escape_file_name(name: str) -> str:
    """Escape ``name`` if needed so that Spark can read the file, preserving the extension."""
    if "/" in name:
        raise ValueError(f"{name!r} is a path, not a file name")
    if not (
        name.startswith((*_HIDDEN_PREFIXES, ESCAPE_PREFIX))
        or re.search(_UNSAFE_CHARS_PATTERN, name)
    ):
        return name
    return ESCAPE_PREFIX + re.sub(
        f"{_UNSAFE_CHARS_PATTERN}|[%+]", lambda match: f"%{ord(match[0]):02X}", name
    )


def unescape_file_name_sql(name_expr: str) -> str:
    """Build SQL that reverses :func:`escape_file_name`."""
    decoded_expr = f"try_url_decode(substring({name_expr}, {len(ESCAPE_PREFIX) + 1}))"
    return f"coalesce(if(startswith({name_expr}, '{ESCAPE_PREFIX}'), {decoded_expr}, NULL), {name_expr})"


def find_hidden_dumps(spark: SparkSession, path: str) -> list[str]:
    """List files at or under ``path`` that have a dump extension but are hidden from Spark."""
    hidden_paths = [
        entry
        for entry in glob_paths(spark, path)
        if basename(entry).startswith(_HIDDEN_PREFIXES)
    ]
    while has_glob_match(spark, path):
        hidden_paths += glob_paths(
            spark, f"{path}/[_.]*{{{','.join(_DUMP_EXTENSIONS)}}}"
        )
        path = f"{path}/[^_.]*"
    return [entry for entry in hidden_paths if entry.endswith(_DUMP_EXTENSIONS)]
