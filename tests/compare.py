"""Helpers for order-independent DataFrame assertions and query plan inspection."""

from __future__ import annotations

import math


def collect_dicts(df):
    """Collect the rows as a list of dictionaries."""
    return df.toArrow().to_pylist()


def assert_rows(df, expected, rel=1e-8, absolute=1e-10):
    """Assert that ``df`` matches ``expected`` (tuples in column order), ignoring row order."""
    actual_rows = sorted(
        (tuple(row.values()) for row in collect_dicts(df)), key=_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _is_close(a, b, rel, absolute)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"{df.columns}\n     got {actual_row}\nexpected {expected_row}"


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df):
    """Execute ``df`` and count the rows its file scans output, before any post-scan filters."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            total += node.metrics().apply("numOutputRows").value()
        elif node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def _is_close(a, b, rel, absolute):
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
    return a == b


def _sort_key(row):
    return [(x is None, round(x, 7) if isinstance(x, float) else x) for x in row]
