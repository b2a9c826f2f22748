"""DuckDB common table expressions (CTEs) shared by the other ``*_sql`` modules."""

HAS_TEXT = "body NOT IN ('[deleted]', '[removed]')"
IS_CLEAN = f"ups IS NOT NULL AND {HAS_TEXT}"
WORDS = "regexp_extract_all(lower(replace(body, 'İ', 'i ')), '[a-z]{2,}')"


def epoch_seconds_sql(column: str) -> str:
    """Return SQL that parses epoch seconds from 1-10 digits, discarding any fractional part."""
    return rf"try_cast(regexp_extract({column}, '^(\d{{1,10}})(\.\d+)?$', 1) AS BIGINT)"


def derived_columns_sql(source: str) -> str:
    """Return SQL that adds the metadata features, label and train/test flag to ``source``."""
    return f"""
        SELECT * EXCLUDE (posted)
                 REPLACE (posted AS created_utc,
                          coalesce(stickied IN ('true', '1'), false)::INT AS stickied,
                          coalesce(controversiality, 0) AS controversiality),
               coalesce(gilded > 0, false)::INT AS gilded_flag,
               (CASE WHEN edited_at > posted THEN edited_at - posted ELSE 0 END)::DOUBLE edit_delay,
               coalesce(hour(make_timestamp(posted * 1000000)), 0)::INT AS hour,
               coalesce(isodow(make_timestamp(posted * 1000000)), 0)::INT AS weekday,
               make_timestamp(posted * 1000000)::DATE AS date,
               length(body)::INT AS length,
               (ups >= 5)::INT AS target,
               ('0x' || md5('42:' || coalesce(id, ''))[:8])::BIGINT % 10000 < 8500 AS training
        FROM (SELECT *, {epoch_seconds_sql("created_utc")} AS posted, {epoch_seconds_sql("edited")} AS edited_at
              FROM {source})"""


def hashed_tokens_cte(source: str, key: str) -> str:
    """Build the ``tokens`` and ``counts`` CTEs: tokens of ``source`` by MurmurHash3 bucket."""

    def multiply_uint32(value: str, factor: int) -> str:
        return f"(({value})::UBIGINT * {factor}::UBIGINT % 4294967296::UBIGINT)"

    def rotate_left(value: str, bits: int) -> str:
        return f"({multiply_uint32(value, 1 << bits)} | ({value} >> {32 - bits}))"

    def mix_block(block: str) -> str:
        return multiply_uint32(
            rotate_left(multiply_uint32(block, 0xCC9E2D51), 15), 0x1B873593
        )

    block_expr = " + ".join(
        f"ascii(token[4 * i + {offset + 1}])::BIGINT * {256**offset}"
        for offset in range(4)
    )
    hash_update_expr = multiply_uint32(
        f"{rotate_left('xor(h, k)', 13)} * 5 + {0xE6546B64}::UBIGINT", 1
    )
    return f"""
        words AS (SELECT {key}, unnest({WORDS}) AS token FROM {source}),
        blocks AS (
            SELECT token,
                   [{mix_block("b")} FOR b IN [{block_expr} FOR i IN range(len(token) // 4 + 1)]] AS b
            FROM (SELECT DISTINCT token FROM words)),
        buckets AS (
            SELECT token,
                   list_reduce([42::UBIGINT] || b[1:len(b) - 1], lambda h, k: {hash_update_expr}) AS h0,
                   xor(xor(h0, b[-1]), len(token)::UBIGINT) AS h1,
                   {multiply_uint32("xor(h1, h1 >> 16)", 0x85EBCA6B)} AS h2,
                   {multiply_uint32("xor(h2, h2 >> 13)", 0xC2B2AE35)} AS h3,
                   (xor(h3, h3 >> 16) % 262144)::INT AS bucket
            FROM blocks),
        tokens AS MATERIALIZED (SELECT {key}, token, bucket FROM words JOIN buckets USING (token)),
        counts AS MATERIALIZED (
            SELECT {key}, bucket, count(*)::INT AS tf FROM tokens GROUP BY ALL)"""


PREPARED_COLUMNS = """id, body, ups, subreddit, created_utc, stickied, controversiality,
    gilded_flag, edit_delay, hour, weekday, target"""

ARCHIVE = f"""
    archive AS ({derived_columns_sql("forum_comments")}),
    comments AS (SELECT * FROM archive WHERE {IS_CLEAN}),
    train AS (SELECT * FROM comments WHERE training)"""

MESSAGES = (
    f"messages AS ({derived_columns_sql('(SELECT DISTINCT * FROM comment_feed)')})"
)

SCORES = """
    scores AS (SELECT DISTINCT *, (prob >= 0.5)::INT AS pred
               FROM score_log WHERE prob BETWEEN 0 AND 1)"""

LABELLED_SCORES = f"""{ARCHIVE}, {SCORES},
    scored AS (
        SELECT scores.*, subreddit, length, date, target AS actual,
               abs(target - pred) AS absolute_error, target - prob AS residual
        FROM scores JOIN comments USING (record_id))"""
