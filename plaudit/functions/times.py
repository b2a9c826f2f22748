"""UTC calendar fields computed from epoch seconds, independent of the session time zone."""

from __future__ import annotations

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Epoch seconds have at most ten digits; longer values are milliseconds or invalid.
EPOCH_SECONDS_END = 10**10
EPOCH_SECONDS_PATTERN = r"\A([0-9]{1,10})(?:\.[0-9]+)?\z"


def parse_epoch_seconds(text: str) -> str:
    """Parse 1-10 digits with an optional fraction as whole seconds. Anything else is null."""
    # Spark handles a failed cast with an exception, which is slow, so validate before casting.
    is_valid = f"{text} RLIKE r'{EPOCH_SECONDS_PATTERN}'"
    return f"if({is_valid}, bigint(substring_index({text}, '.', 1)), NULL)"


def utc_hour(seconds: str) -> str:
    """Return the UTC hour of the day, 0 to 23."""
    return f"int(pmod(floor({seconds} / {SECONDS_PER_HOUR}), 24))"


def utc_date(seconds: str) -> str:
    """Return the UTC date."""
    return f"date_from_unix_date(int(floor({seconds} / {SECONDS_PER_DAY})))"


def utc_weekday(seconds: str) -> str:
    """Return the UTC day of the week, 1 (Monday) to 7 (Sunday)."""
    return f"(weekday({utc_date(seconds)}) + 1)"


def utc_month(seconds: str) -> str:
    """Return the UTC year and month as a string such as ``2010-03``."""
    return f"substring_index(string({utc_date(seconds)}), '-', 2)"
