"""Tests for word hashing, salted aggregations and joins, and scratch tables."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from plaudit.llm.scratch import ScratchStore
from plaudit.llm.skew import salted_join, with_group_aggregates
from plaudit.llm.texts import Words


@given(st.lists(st.none() | st.text("ab\0é \n\v\u00a0", max_size=30), min_size=1))
@settings(deadline=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    tokenized = [(text or "").encode().split() for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in tokenized]
    all_words = [word for tokens in tokenized for word in tokens]
    hashes = words.hashes.tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_salting_spreads_hot_key_across_partitions(spark, many_partitions, configure):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 30}
    )
    skewed_df = spark.range(9000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    counts_df = skewed_df.groupBy("key").count().toDF("key", "n")
    for result_df in (
        with_group_aggregates(skewed_df, ["key"], spread_by="id", n="count(*)"),
        salted_join(skewed_df, counts_df, ["key"], spread_by="id"),
    ):
        actual = (
            result_df.selectExpr("*", "spark_partition_id() AS task")
            .toArrow()
            .to_pandas()
        )
        assert len(actual) == 9000 and set(zip(actual.key < 0, actual.n)) == {
            (True, 3000),
            (False, 1),
        }
        assert actual.task.value_counts().max() < 900


def test_scratch_store_deletes_only_its_own_files(spark, tmp_path):
    (tmp_path / "foreign").mkdir()
    with ScratchStore(spark, str(tmp_path)) as scratch:
        assert scratch.store(spark.range(5), "numbers").count() == 5
        scratch.discard(str(tmp_path), str(tmp_path / "foreign"))
        assert len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["foreign"]
