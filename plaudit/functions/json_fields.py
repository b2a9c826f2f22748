"""Extract typed values from JSON fields stored as variants. Type mismatches become null."""

from __future__ import annotations

from plaudit.functions.times import parse_epoch_seconds


def json_string(field: str) -> str:
    """Extract a JSON string unchanged."""
    return f"if(schema_of_variant({field}) = 'STRING', string({field}), NULL)"


def json_integer(field: str) -> str:
    """Extract an unquoted integer."""
    return (
        f"if(schema_of_variant({field}) = 'BIGINT', try_cast({field} AS bigint), NULL)"
    )


def json_epoch_seconds(field: str) -> str:
    """Extract epoch seconds, quoted or not. A variant is a double only in scientific notation."""
    seconds = parse_epoch_seconds(f"string({field})")
    return (
        f"if(schema_of_variant({field}) NOT IN ('DOUBLE', 'BOOLEAN'), {seconds}, NULL)"
    )


def json_flag(field: str) -> str:
    """Extract a boolean from ``true``/``1`` or ``false``/``0``, quoted or not."""
    flag = parse_flag(f"string({field})")
    return f"if(schema_of_variant({field}) IN ('BOOLEAN', 'BIGINT', 'STRING'), {flag}, NULL)"


def parse_flag(text: str) -> str:
    """Parse exactly ``true``/``1`` or ``false``/``0`` as a boolean. Anything else is null."""
    return (
        f"if({text} IN ('false', '0'), false, if({text} IN ('true', '1'), true, NULL))"
    )
