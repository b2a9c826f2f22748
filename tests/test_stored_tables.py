"""Test incrementally updated tables: upserts, merges and version compaction."""

from collections import Counter
from datetime import date

import pytest
from plaudit.sources import versions
from plaudit.sources.tables import read_table, create_local_table
from plaudit.sources.versions import KeyedTable
from tests.compare import assert_rows

TOTALS_SCHEMA = "name string, n bigint"
MERGED_COLUMNS = ("id", "origin", "subreddit", "body", "ups", "retrieved_on", "target")


def test_totals_are_correct_after_compaction_and_replay(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MAX_LIVE_VERSIONS", 3)
    table = KeyedTable(spark, str(tmp_path), TOTALS_SCHEMA, ["name"])
    expected = Counter()
    for version, name in enumerate("abacb"):
        for _ in range(1 + version % 2):
            table.add(
                create_local_table(spark, [(name, version + 1)], TOTALS_SCHEMA), version
            )
        expected[name] += version + 1
        assert_rows(table.read(), expected.items())
    assert_rows(table.read(as_of=1), [("a", 1), ("b", 2)])
    assert_rows(table.versions.read([4]), [("b", 7, 4)])


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MAX_LIVE_VERSIONS", 3)
    table = KeyedTable(spark, str(tmp_path), TOTALS_SCHEMA, ["name"])
    base_df = spark.range(5_000).selectExpr("md5(string(id)) AS name", "0L AS n")
    table.upsert(base_df, 0)
    for version in range(1, 5):
        table.upsert(
            create_local_table(
                spark, [("a", version), (str(version), 1)], TOTALS_SCHEMA
            ),
            version,
        )
        assert (
            0 in table.live_versions(version) and len(table.live_versions(version)) <= 3
        )
    for version in range(5, 8):
        table.upsert(base_df, version)
    assert 0 not in table.live_versions(7)
    assert_rows(table.read().selectExpr("count(*)", "sum(n)"), [(5_005, 8)])


def test_failed_upsert_preserves_previous_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TOTALS_SCHEMA, ["name"])
    table.upsert(create_local_table(spark, [("a", 1)], TOTALS_SCHEMA), 0)
    failing_df = spark.range(4).selectExpr(
        "string(id) name", "if(id < 3, id, raise_error('lost')) n"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df, 1)
    assert table.versions.last() == 0
    assert_rows(table.read(), [("a", 1)])
    with pytest.raises(FileNotFoundError):
        table.read(as_of=1)
