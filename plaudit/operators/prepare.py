"""Cleaning and labelling: transform raw comments into the table used for model training.

Everything here is a filter or a projection, so it needs no shuffle and works on streams too.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DataType, NumericType

from plaudit.functions import comments as comment
from plaudit.functions.json_fields import parse_flag
from plaudit.functions.times import EPOCH_SECONDS_END, parse_epoch_seconds

REQUIRED_COLUMNS = ("body", "ups")
OPTIONAL_COLUMNS = (
    "controversiality",
    "created_utc",
    "edited",
    "gilded",
    "stickied",
    "subreddit",
)

# The types that input columns are cast to before preparation.
CONFORMED_TYPES = {
    "id": "string",
    "body": "string",
    "ups": "bigint",
    "subreddit": "string",
    "created_utc": "bigint",
    "edited_at": "bigint",
    "gilded": "bigint",
    "stickied": "boolean",
    "controversiality": "bigint",
}

PREPARED_SCHEMA = (
    "id string, body string, ups bigint, subreddit string, created_utc bigint, stickied int, "
    "controversiality bigint, gilded_flag int, edit_delay double, hour int, weekday int, target int"
)

# Fields that identify a fetched record, leak the label, or are replaced by a derived feature.
IDENTIFIERS = ("id", "link_id", "parent_id", "retrieved_on")
NON_FEATURES = (*IDENTIFIERS, "score", "edited", "edited_at", "gilded")


class MissingColumnsError(ValueError):
    """Raised when the input is missing a required column."""


def require_columns(
    columns: Collection[str], required: Sequence[str] = REQUIRED_COLUMNS
) -> None:
    """Raise :class:`MissingColumnsError` listing any ``required`` columns that are missing."""
    missing = ", ".join(name for name in required if name not in columns)
    if missing:
        raise MissingColumnsError(f"The input lacks required columns: {missing}")


def conform_schema(
    comments: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Cast to ``CONFORMED_TYPES``. Missing optional columns and unparseable values become null."""
    input_types = {field.name: field.dataType for field in comments.schema}
    require_columns(input_types, required)
    source_cols = {name: name for name in CONFORMED_TYPES}
    if "edited_at" not in input_types:
        source_cols["edited_at"] = "edited"
    passthrough_cols = [
        f"`{name}`" for name in input_types if name not in source_cols.values()
    ]
    cast_exprs = [
        f"try_cast({_read(source, input_types.get(source))} AS {CONFORMED_TYPES[name]}) AS {name}"
        for name, source in source_cols.items()
    ]
    return comments.selectExpr(*passthrough_cols, *cast_exprs)


def drop_tombstones(comments: DataFrame) -> DataFrame:
    """Drop comments whose body is deleted or missing."""
    return comments.filter(comment.HAS_TEXT)


def drop_missing_ups(comments: DataFrame) -> DataFrame:
    """Drop comments without a vote count, since they cannot be labelled."""
    return comments.filter(comment.HAS_VOTES)


def drop_non_features(comments: DataFrame) -> DataFrame:
    """Drop any ``NON_FEATURES`` columns that are present."""
    return comments.drop(*NON_FEATURES)


def prepare(
    comments: DataFrame,
    keep: Sequence[str] = (),
    min_ups: int = comment.MIN_POPULAR_UPS,
) -> DataFrame:
    """Return the ``keep`` columns, features and ``target`` for comments with text and votes."""
    return _derive_columns(
        conform_schema(comments).filter(comment.IS_CLEAN), keep, min_ups
    )


def prepare_unlabelled(comments: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Prepare comments for scoring. Like :func:`prepare`, but vote counts may be missing."""
    return _derive_columns(
        drop_tombstones(conform_schema(comments, ["body"])),
        keep,
        comment.MIN_POPULAR_UPS,
    )


def _derive_columns(
    conformed: DataFrame, keep: Sequence[str], min_ups: int
) -> DataFrame:
    return conformed.selectExpr(
        *keep,
        "id",
        "body",
        "ups",
        "subreddit",
        "created_utc",
        f"{comment.STICKIED_FLAG} AS stickied",
        f"{comment.CONTROVERSY_FLAG} AS controversiality",
        f"{comment.GILDED_FLAG} AS gilded_flag",
        f"{comment.EDIT_DELAY} AS edit_delay",
        f"{comment.POST_HOUR} AS hour",
        f"{comment.POST_WEEKDAY} AS weekday",
        f"{comment.popularity_label(min_ups)} AS target",
    )


def _read(name: str, dtype: DataType | None) -> str:
    if dtype is None:
        return "NULL"
    is_numeric = isinstance(dtype, NumericType)
    if name in ("created_utc", "edited", "edited_at"):
        if is_numeric:
            return f"if({name} >= 0 AND {name} < {EPOCH_SECONDS_END}, {name}, NULL)"
        return parse_epoch_seconds(f"string({name})")
    if name == "stickied" and not isinstance(dtype, BooleanType):
        return f"{name} = 1" if is_numeric else parse_flag(f"string({name})")
    return name
