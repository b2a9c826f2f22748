"""Helpers for running the library's DuckDB reference SQL against a data directory."""

from __future__ import annotations

import importlib

import duckdb

from plaudit.sources.tables import SCHEMAS
from tests.compare import assert_rows


def get_reference_sql(query):
    """Return the query's SQL constant from its sibling ``_sql`` module, or None if undefined."""
    sql_module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(sql_module, query.__name__.upper(), None)


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_rows(df, (row.values() for row in expected.to_pylist()))
