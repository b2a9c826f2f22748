"""Helpers for adding result columns to an input DataFrame without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, struct

from plaudit.functions.sql import to_aliased_columns
from plaudit.operators.lookup import null_safe_join

# Document columns used by operators. text_key distinguishes different texts with the same id.
DOCUMENT_EXPRESSIONS = {
    "doc_id": "bigint(doc_id)",
    "text_key": "xxhash64(string(text))",
    "text": "string(text)",
}
DOCUMENT_KEY = ("doc_id", "text_key")


def documents(docs: DataFrame) -> DataFrame:
    """Select only the columns defined in :data:`DOCUMENT_EXPRESSIONS`."""
    return docs.select(*to_aliased_columns(**DOCUMENT_EXPRESSIONS))


def wrap_rows(rows: DataFrame, **expressions: str) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``expressions`` as top-level columns."""
    return rows.select(struct("*").alias("row"), *to_aliased_columns(**expressions))


def unwrap_rows(rows: DataFrame, **results: Column | str) -> DataFrame:
    """Restore the original columns and append ``results``, replacing columns of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    columns = {name: col("row").getField(name) for name in names} | results
    return rows.select(
        *(
            (expr(c) if isinstance(c, str) else c).alias(name)
            for name, c in columns.items()
        )
    )


def no_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent broadcasting a DataFrame that grows with the corpus.

    Spark estimates its size from its files, which are misleadingly small for id and position lists.
    """
    return df.hint("merge")


def join_document_results(rows: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per document, on the document key."""
    return null_safe_join(rows, no_broadcast(results), DOCUMENT_KEY, "left")


def evaluate_once(value: Column) -> Column:
    """Force ``value`` to be evaluated once per row, even when a higher-order function uses it.

    Spark inlines a regular column's expression into downstream filters, but never a generator's.
    """
    return explode(array(value))
