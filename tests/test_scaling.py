"""Test query plan properties that determine scalability on a large cluster."""

import re
from types import SimpleNamespace

import pytest

from plaudit.operators import diagnostics, metrics
from plaudit.operators.lookup import Lookup, null_safe_join
from plaudit.queries import evaluation, hashed, named, preparation
from plaudit.runtime.settings import MAX_BROADCAST_BYTES
from plaudit.runtime.workspace import (
    CHECKPOINT_SETTING,
    cached,
    unique_folder_path,
    get_shared_folder,
)
from tests.compare import assert_rows, get_executed_plan


@pytest.fixture
def skewed_facts(spark):
    """Return rows with skewed join keys: 1/3 'k0', 1/6 null, 1/6 'unknown', the rest distinct."""
    key_expr = """CASE WHEN id % 3 = 0 THEN 'k0' WHEN id % 6 = 1 THEN NULL
                  WHEN id % 6 = 4 THEN 'unknown' ELSE concat('k', id) END"""
    return spark.range(30_000, numPartitions=4).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def dictionary(spark):
    return Lookup.of(
        spark.range(20_000).selectExpr("concat('k', id) AS key", "id * 2 AS payload")
    )


@pytest.mark.parametrize("keep_unknown", [False, True])
def test_lookup_above_broadcast_limit_matches_null_safe_join(
    configure, dictionary, skewed_facts, keep_unknown
):
    configure({MAX_BROADCAST_BYTES.key: 1_000})
    expected_df = null_safe_join(
        skewed_facts, dictionary.rows, ["key"], "left" if keep_unknown else "inner"
    )
    assert_rows(
        dictionary.attach(skewed_facts, ["key"], keep_unknown), expected_df.collect()
    )


def test_large_lookup_join_avoids_hot_key_skew(
    configure, dictionary, skewed_facts, many_partitions
):
    configure({MAX_BROADCAST_BYTES.key: 1_000})
    joined_df = dictionary.attach(skewed_facts, ["key"], keep_unknown=True)
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert max(joined_df.rdd.glom().map(len).collect()) < 30_000 / 5
    with pytest.raises(ValueError, match="too large"):
        dictionary.collected.to_pylist()


@pytest.mark.parametrize(
    "query",
    [
        named.sublinear_tfidf,
        named.vocabulary_coverage,
        hashed.per_subreddit_naive_bayes,
    ],
)
def test_vocabulary_above_broadcast_limit_does_not_rescan_text(
    spark, awkward_dir, configure, query
):
    expected = query(spark, awkward_dir).collect()
    configure({MAX_BROADCAST_BYTES.key: 500})
    joined_df = query(spark, awkward_dir)
    assert_rows(joined_df, expected)
    assert not re.search(
        "FileScan|regexp_extract_all|ArrowEvalPython", get_executed_plan(joined_df)
    )


def test_exact_auc_shuffles_distinct_scores_twice(spark):
    scores_df = spark.range(100).selectExpr(
        "id % 2 model", "id / 100 prob", "0 pred", "id % 3 actual"
    )
    exchanges = re.findall("Exchange .*", get_executed_plan(metrics.roc_auc(scores_df)))
    assert ["prob" in exchange for exchange in exchanges] == [False, True, True]


def test_row_numbers_follow_sort_order_across_partitions(spark, many_partitions):
    sorted_df = spark.range(1_000).selectExpr("-id AS value").orderBy("value")
    lookup = Lookup.numbered(sorted_df, "place")
    assert lookup.rows.rdd.getNumPartitions() > 1
    assert_rows(lookup.rows, [(index - 999, index) for index in range(1_000)])


def test_hot_record_id_triggers_adaptive_skew_join(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    scores_df = spark.range(60_000).selectExpr(
        "id AS score_id",
        "if(id % 3 = 0, 0, id) AS record_id",
        "'m' AS model",
        "id / 6e4 AS prob",
    )
    comments_df = spark.range(60_000).selectExpr(
        "id AS record_id",
        "int(id % 2) AS target",
        "'s' subreddit",
        "'text' body",
        "id created_utc",
    )
    assert "skew=true" in get_executed_plan(
        metrics.rmse_r2(diagnostics.evaluate_log(scores_df, comments_df))
    )


def test_preparation_prunes_columns_and_pushes_down_filters_without_shuffle(
    spark, awkward_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    plan = get_executed_plan(preparation.train_test_split(spark, awkward_dir))
    assert "Exchange" not in plan
    assert "IsNotNull(ups)" in plan and "Not(In(body" in plan
    assert (
        "ReadSchema: struct<record_id:bigint,id:string,body:string,ups:bigint>" in plan
    )


@pytest.mark.parametrize("query", [hashed.naive_bayes, named.named_naive_bayes])
def test_scoring_does_not_shuffle_comments(spark, awkward_dir, configure, query):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    assert not re.search(
        r"(?<!Broadcast)Exchange", get_executed_plan(query(spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "query",
    [evaluation.roc_auc, evaluation.probability_summary, evaluation.model_agreement],
)
def test_evaluation_avoids_single_partition_cross_join_and_python_udf(
    spark, awkward_dir, query
):
    plan = get_executed_plan(query(spark, awkward_dir))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|BatchEvalPython", plan)


def test_top_n_applies_partial_limit_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(evaluation.top_subreddits(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def make_stub_session(master, conf):
    """Create a minimal SparkSession stub for resolving the shared folder."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_folders_and_checkpoints_use_configured_folder():
    session = make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    first = unique_folder_path(session, "job")
    second = unique_folder_path(session, "job")
    assert first != second and first.startswith("hdfs:///shared/job-")
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared"


def test_falls_back_to_temp_folder_only_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_stub_session("local[2]", {})
    assert (
        get_shared_folder(session)
        == get_shared_folder(session)
        == str(next(tmp_path.iterdir()))
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_stub_session("yarn", {}))


def test_cached_unpersists_on_exit_unless_already_cached(spark):
    df = spark.range(3)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
