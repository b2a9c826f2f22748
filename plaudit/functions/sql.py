"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert each SQL expression to a Column aliased to its keyword."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def double(value: float) -> str:
    """Format an exact double literal. SQL would parse a bare ``0.1`` as a decimal."""
    return f"double('{float(value)!r}')"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 when ``denominator`` is 0."""
    return f"if(({denominator}) = 0, 0D, ({numerator}) / ({denominator}))"
