"""SQL expressions for comment validity filters, the popularity label and derived metadata.

They expect the columns produced by :func:`plaudit.operators.prepare.conform_schema`.
"""

from __future__ import annotations

from plaudit.functions.times import utc_date, utc_hour, utc_weekday

# Minimum number of up-votes for a comment to count as popular.
MIN_POPULAR_UPS = 5

# The site's placeholders for deleted text. Variants such as "[Deleted]" count as regular text.
IS_TOMBSTONE = "(body IN ('[deleted]', '[removed]'))"

# Empty bodies and zero or negative vote counts are valid.
HAS_TEXT = f"(body IS NOT NULL AND NOT {IS_TOMBSTONE})"
HAS_VOTES = "(ups IS NOT NULL)"
IS_CLEAN = f"({HAS_TEXT} AND {HAS_VOTES})"

# Flags default to 0 when null.
STICKIED_FLAG = "if(stickied, 1, 0)"
CONTROVERSY_FLAG = "coalesce(controversiality, 0)"
GILDED_FLAG = "if(gilded > 0, 1, 0)"

# Seconds from posting to editing; 0 if either timestamp is null or they are out of order.
EDIT_DELAY = "greatest(double(edited_at - created_utc), 0D)"

# Posting time in UTC. If the timestamp is null, hour and weekday are 0 and the date is null.
POST_HOUR = f"coalesce({utc_hour('created_utc')}, 0)"
POST_WEEKDAY = f"coalesce({utc_weekday('created_utc')}, 0)"
POST_DATE = utc_date("created_utc")

# Length of the untrimmed body, in code points.
COMMENT_LENGTH = "length(body)"

# The subreddit exactly as written, or 'None' when null.
SUBREDDIT_NAME = "coalesce(subreddit, 'None')"


def popularity_label(min_ups: int = MIN_POPULAR_UPS) -> str:
    """Return 1 for at least ``min_ups`` up-votes, 0 for fewer, and null if ``ups`` is null."""
    return f"int(ups >= {min_ups:d})"
