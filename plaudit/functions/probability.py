"""Numerically stable expressions for log-odds, probabilities and losses."""

from __future__ import annotations

from plaudit.functions.sql import double

# Minimum probability for a comment to be predicted as popular.
DEFAULT_THRESHOLD = 0.5

# Smaller probabilities are flushed to 0, which keeps subnormal numbers out of results.
MIN_PROBABILITY = 1e-300

# round_for_ties rounds to multiples of this step, about 1e-12.
ROUNDING_STEP = 2.0**-40


def sigmoid(log_odds: str) -> str:
    """Convert ``log_odds`` to a probability."""
    underflows = f"({log_odds}) < ln({double(MIN_PROBABILITY)})"
    return f"if({underflows}, 0D, 1 / (1 + exp(-({log_odds}))))"


def round_for_ties(value: str) -> str:
    """Round off the low-order bits, which depend on summation order, so that equal sums tie."""
    return f"rint(({value}) / {double(ROUNDING_STEP)}) * {double(ROUNDING_STEP)}"


def log_loss(log_odds: str, target: str = "target") -> str:
    """Compute ``ln(1 + exp(z)) - target * z``, rearranged so the exponential cannot overflow."""
    return f"(greatest({log_odds}, 0D) - {target} * ({log_odds}) + log1p(exp(-abs({log_odds}))))"


def predicted_class(prob: str = "prob", threshold: float = DEFAULT_THRESHOLD) -> str:
    """Return 1 if ``prob`` is at least ``threshold``, else 0."""
    return f"int({prob} >= {double(threshold)})"
