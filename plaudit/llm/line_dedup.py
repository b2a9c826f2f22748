"""Deduplicate lines shared by many documents, such as menus, footers and license notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    left,
    length,
    lit,
    posexplode,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from plaudit.llm.frames import (
    DOCUMENT_EXPRESSIONS,
    DOCUMENT_KEY,
    documents,
    evaluate_once,
    unwrap_rows,
    join_document_results,
    wrap_rows,
)
from plaudit.llm.scratch import ScratchStore, stored
from plaudit.llm.skew import with_group_aggregates
from plaudit.llm.texts import WHITESPACE, ascii_lower

MIN_CHARS = 10
MIN_DOCS = 2


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the one with the smallest id.

    Lines are split on ``\\n``, trimmed of ASCII whitespace, lowercased (A-Z only) and compared by
    128-bit hash. Lines shorter than ``min_chars`` code points are always kept. Adds ``n_lines``,
    ``dropped`` (the positions of the removed lines) and ``kept_text``.

    A null or empty text counts as one empty line, and a null text stays null. Texts of any length
    are processed in full. Rows with a null id keep all their lines and are not counted. Rows that
    share an id count as one document, but each gets its own result.
    """
    with ScratchStore(docs.sparkSession) as scratch:
        line_hashes = scratch.store(_hash_lines(docs, min_chars), "lines")
        shared_lines = with_group_aggregates(
            line_hashes,
            ["high", "low"],
            spread_by="doc_id",
            having=f"n_docs >= {min_docs:d}",
            n_docs="count(DISTINCT doc_id)",
            first_doc="min(doc_id)",
        )
        positions = sort_array(collect_set("position")).alias("dropped")
        duplicate_lines = shared_lines.filter("doc_id > first_doc")
        dropped_by_doc = stored(
            duplicate_lines.groupBy(*DOCUMENT_KEY).agg(positions), "dropped-lines"
        )

    rows = join_document_results(
        wrap_rows(docs, **DOCUMENT_EXPRESSIONS).drop("text"), dropped_by_doc
    )
    text = col("row.text").cast("string")
    kept_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i])"
    )
    return unwrap_rows(
        rows.withColumn("lines", evaluate_once(_split_lines(text))),
        n_lines="bigint(size(lines))",
        dropped="coalesce(dropped, array())",
        kept_text=when(isnull("dropped"), text).otherwise(
            array_join(expr(kept_lines_sql), "\n")
        ),
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the position and both 64-bit hash halves of each line of at least ``min_chars``."""
    lines = posexplode(transform(_split_lines(col("text")), _normalize_line)).alias(
        "position", "key"
    )
    hash_cols = xxhash64("key").alias("high"), xxhash64(lit(1), "key").alias("low")
    return (
        documents(docs)
        .filter("doc_id IS NOT NULL")
        .select(*DOCUMENT_KEY, lines)
        .filter(length(left("key", lit(min_chars))) == min_chars)
        .select(*DOCUMENT_KEY, "position", *hash_cols)
    )


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _normalize_line(line: Column) -> Column:
    return btrim(ascii_lower(line), lit(WHITESPACE))
