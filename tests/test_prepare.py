"""Tests for cleaning comments with varying input schemas."""

import pytest

from plaudit.operators.prepare import MissingColumnsError, prepare, prepare_unlabelled
from plaudit.sources.tables import read_table, create_local_table
from tests.compare import assert_rows


def test_error_lists_all_missing_required_columns(spark):
    with pytest.raises(MissingColumnsError, match="body, ups"):
        prepare(spark.range(1))


def test_features_default_to_zero_when_optional_columns_are_missing(spark):
    minimal_df = create_local_table(spark, [("hello", 5)], "body string, ups int")
    assert_rows(
        prepare(minimal_df), [(None, "hello", 5, None, None, 0, 0, 0, 0.0, 0, 0, 1)]
    )


def test_prepare_unlabelled_does_not_require_ups_column(spark):
    unlabelled_df = create_local_table(
        spark, [("hello",), ("[removed]",)], "body string"
    )
    assert_rows(
        prepare_unlabelled(unlabelled_df).select("body", "target"), [("hello", None)]
    )


@pytest.mark.parametrize(
    "types, values, expected",
    [
        (
            ("bigint", "double", "int"),
            (1293843600, 1293843660.9, 1),
            (1293843600, 60.0, 1, 1),
        ),
        (("double", "boolean", "boolean"), (7200.5, True, True), (7200, 0.0, 2, 1)),
        (("bigint", "bigint", "bigint"), (1293843600000, 5, 0), (None, 0.0, 0, 0)),
    ],
)
def test_handles_already_typed_columns(spark, types, values, expected):
    schema = "body string, ups bigint, created_utc {}, edited {}, stickied {}".format(
        *types
    )
    comments_df = prepare(create_local_table(spark, [("hello", 1, *values)], schema))
    assert_rows(
        comments_df.select("created_utc", "edit_delay", "hour", "stickied"), [expected]
    )


def test_label_threshold_is_configurable(spark):
    comments_df = create_local_table(
        spark, [("a", 9), ("b", 10)], "body string, ups bigint"
    )
    assert_rows(
        prepare(comments_df, min_ups=10).select("body", "target"), [("a", 0), ("b", 1)]
    )


def test_output_is_independent_of_ansi_mode_and_session_time_zone(
    spark, awkward_dir, configure
):
    expected = prepare(read_table(spark, awkward_dir, "forum_comments")).collect()
    configure(
        {"spark.sql.ansi.enabled": False, "spark.sql.session.timeZone": "Asia/Tokyo"}
    )
    assert_rows(prepare(read_table(spark, awkward_dir, "forum_comments")), expected)
