"""A small test dataset covering the edge cases that the tables allow.

All comments, names and malformed JSON are synthetic. The data is skewed: one subreddit, id, file,
scored record and redelivered message each account for about a third of their table.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from plaudit.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

POSITIVE_WORDS = ("thanks", "great", "Lovely", "café", "café", "naïve", "ﬁne")
NEGATIVE_WORDS = (
    "awful",
    "WRONG",
    "don't",
    "mp3",
    "x",
    "snake_case",
    "straße",
    "İstanbul",
)
OTHER_WORDS = ("post", "it", "ΟΔΟΣ", "中文", "™", "½", "Key")

SPECIAL_BODIES = (
    *(
        None,
        "",
        " ",
        "[deleted]",
        "[removed]",
        "[Deleted]",
        " [deleted]",
        "\U0001f602" * 3,
    ),
    *(
        "Thanks!",
        "Thanks!",
        "ha ha ha ha",
        "line\nbreak\r\nhere",
        "the long one " * 3000,
    ),
    "\U00020000\U00020001 \U00020000 हिन्दी 한글",
)
SUBREDDITS = (None, "", "None", "Pics", "pics ", "été", "\U0001f600", "ｚ", "it's")
MALFORMED_TIMESTAMPS = (
    None,
    "",
    "n/a",
    "0",
    "1293840000000",
    "-5",
    " 1293840000",
    "1293840000\n",
    "12.",
)
BOUNDARY_TIMESTAMPS = (
    "1230767999",
    "1230768000",
    "1293839999",
    "1293840000.0",
    "1325375999",
    "1325376000",
)
FILE_NAMES = ("2009 a+b%20.jsonl", "é[1].jsonl.gz", "plain.jsonl", "only-junk.jsonl")
MALFORMED_LINES = (
    *(
        "",
        " \t",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"body": "in array", "ups": 9}]',
        "{",
        "{}",
    ),
    *(
        '{"body": "cut',
        '{"body": "x", "ups": 1',
        '{"body": "x", "ups": 1} tail',
        "<html>",
    ),
    *(
        '{"body": "a", "ups": 1}{"body": "b", "ups": 2}',
        '{"body": "a", "ups": 1},{"ups": 2}',
    ),
    *(
        "{'body': 'single', 'ups': 1}",
        '{"body": "bad \\q", "ups": 1}',
        '{"body": "x", "ups": 1}]',
    ),
    *('{"Body": "case", "UPS": 9}', '{"quoted": {"body": "nested", "ups": 9}}'),
    *(
        '{"body": 5, "ups": 9}',
        '{"body": ["x"], "ups": 9}',
        '{"body": "x", "ups": "9"}',
    ),
    *(
        '{"body": "x", "ups": 9.0}',
        '{"body": "x", "ups": true}',
        '{"body": null, "ups": null}',
    ),
    '{"body": "huge", "ups": 99999999999999999999}',
    ' {"id": 7, "body": "no id", "ups": 6, "gilded": {"a": 1}, "stickied": "TRUE", "edited": []} ',
)


def make_tables():
    """Generate the five tables as lists of dictionaries."""
    rng = random.Random(7)
    comments = [{"record_id": i - 3, **make_comment(rng, i)} for i in range(700)]
    return {
        "forum_comments": comments,
        "comment_feed": _make_feed(rng),
        "score_log": _make_score_log(rng, comments),
        "dump_lines": _make_dump_lines(rng),
        "dump_files": _make_dump_files(rng),
    }


def write(folder, rows_by_table):
    """Write every table as Parquet, empty if not in ``rows_by_table``, and return the folder path."""
    for name, ddl in SCHEMAS.items():
        fields = (field.split() for field in ddl.split(","))
        schema = pa.schema(
            [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        table = pa.Table.from_pylist(rows_by_table.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_comment(rng, index):
    """Generate a comment whose words correlate with its upvotes."""
    is_popular = rng.random() < 0.35
    word_pool = (
        OTHER_WORDS
        + POSITIVE_WORDS * (3 if is_popular else 1)
        + NEGATIVE_WORDS * (1 if is_popular else 3)
    )
    body = rng.choice(", | |\n|-".split("|")).join(
        ["the", *rng.choices(word_pool, k=rng.randint(0, 9))]
    )
    created_utc = rng.randint(1_225_000_000, 1_330_000_000)
    return {
        "id": "busy" if rng.random() < 0.3 else f"c{index - rng.choice([0] * 9 + [1])}",
        "link_id": "t3_a",
        "parent_id": rng.choice(["t1_b", None]),
        "subreddit": rng.choice(
            ["pics", rng.choice(SUBREDDITS), f"r{rng.randint(0, 90)}"]
        ),
        "body": rng.choice(SPECIAL_BODIES) if rng.random() < 0.15 else body,
        "ups": rng.choice(
            [5, 5, 6, 12, 60] if is_popular else [None, -4, 0, 1, 1, 2, 3, 4, 4]
        ),
        "score": rng.randint(-5, 50),
        "created_utc": (
            rng.choice(MALFORMED_TIMESTAMPS + BOUNDARY_TIMESTAMPS)
            if rng.random() < 0.2
            else str(created_utc)
        ),
        "edited": rng.choice(
            [None, "false", "true", "0", f"{created_utc + 90}.5", str(created_utc - 9)]
        ),
        "gilded": rng.choice([None, -1, 0, 0, 3 * is_popular]),
        "stickied": rng.choice(
            [None, "true", "false", "false", "1", "0", "TRUE", "yes"]
        ),
        "controversiality": rng.choice([None, -2, 0, 0, 0, 1]),
        "retrieved_on": rng.choice([None, 100, 200, 200, 300]),
    }


def _make_feed(rng):
    start = datetime(2012, 2, 1, tzinfo=UTC)
    interval = timedelta(minutes=45)
    messages = [
        {
            "message_id": i,
            "sent_at": start + i * interval,
            **make_comment(rng, 650 + i // 2),
        }
        for i in range(200)
    ]
    hot_message = next(
        row for row in messages if row["ups"] and "the" in (row["body"] or "")
    )
    delivered = messages + rng.choices(messages, k=20) + [hot_message] * 110
    rng.shuffle(delivered)
    return delivered


def _make_score_log(rng, comments):
    valid_comments = [
        row for row in comments if row["ups"] and "the" in (row["body"] or "")
    ]
    models = {
        "smooth": lambda row: (rng.random() + 0.4 * ((row["ups"] or 0) >= 5)) / 1.4,
        "Crowded": lambda row: rng.choice(
            [0.0, 1.0, 5e-324, rng.random() ** 300, 1 - 1e-15]
        ),
        "steps": lambda row: rng.choice([0.07, 0.29, 0.35, 0.5, 0.57, 0.58]),
        "flat": lambda row: 0.3,
        "failing": lambda row: rng.choice([None, -1.0, 1.5, float("nan")]),
    }
    predictions = [
        ("lonely", valid_comments[1]["record_id"], 0.9),
        ("orphan", 10**9, 0.2),
    ]
    for model, score_fn in models.items():
        for _ in range(260):
            row = valid_comments[0] if rng.random() < 0.3 else rng.choice(comments)
            predictions.append((model, row["record_id"], score_fn(row)))
    start = datetime(2010, 2, 26, tzinfo=UTC)
    score_log = [
        {
            "score_id": i,
            "record_id": record_id,
            "model": model,
            "prob": prob,
            "scored_at": start + timedelta(hours=rng.randint(0, 120)),
        }
        for i, (model, record_id, prob) in enumerate(predictions)
    ]
    return score_log + rng.choices(score_log, k=60)


def _make_record(rng, index):
    record = make_comment(rng, index)
    for key in ("created_utc", "edited", "stickied"):
        if rng.random() < 0.6 and record[key] not in (
            *MALFORMED_TIMESTAMPS,
            "TRUE",
            "yes",
        ):
            record[key] = json.loads(record[key])
    sampled_fields = [
        (key, value) for key, value in record.items() if rng.random() < 0.96
    ]
    return dict(rng.sample(sampled_fields, len(sampled_fields)))


def _make_dump_lines(rng):
    lines = [
        json.dumps(_make_record(rng, i), ensure_ascii=i % 2 == 0) for i in range(500)
    ]
    file_lines = [
        (rng.choice(FILE_NAMES[:3]), line)
        for line in (*lines, *lines[:9], *MALFORMED_LINES)
    ]
    file_lines.append((FILE_NAMES[3], ""))
    return [
        {"line_id": i, "file_name": name, "line": line}
        for i, (name, line) in enumerate(file_lines)
    ]


def _make_dump_files(rng):
    records = [_make_record(rng, i) for i in range(30)]
    contents = [
        *("", " \n", "[]", "{}", "[{}]", "null", "12", "[1, 2]", "[null]", "not json"),
        *('[{"body": "x", "ups": 1}, 5]', '[[{"body": "x", "ups": 1}]]'),
        *(
            '[{"body": "only text"}, {"ups": 7}]',
            '{"body": null, "ups": null}',
            '{"ups": 8}',
        ),
        '[{"body": "x", "ups": "hidden", "gilded": {"n": 1}}, {"body": "y", "ups": 6}] tail',
        json.dumps(records[:20], indent=2),
        json.dumps(records[20], indent=1, ensure_ascii=False),
        json.dumps(records[21:24] * 2),
        json.dumps(records[24:27])[:-1],
        json.dumps(records[24:27])[:-30],
        "\n".join(map(json.dumps, records[27:])),
    ]
    return [
        {"file_name": f"part #{i}.json", "content": text}
        for i, text in enumerate(contents)
    ]
