"""Features derived from the payment amount."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.functions.literals import number


def amount_log(amount: Column) -> Column:
    """Return ln(1 + amount), or null if the amount is -1 or less."""
    return F.log1p(amount)


def high_value_flag(amount: Column, cutoff: float | None) -> Column:
    """Return 1 if the amount is at or above the cutoff, otherwise 0 (including null amounts)."""
    return F.when(amount >= number(cutoff), 1).otherwise(0)


def standardize(value: Column, mean: float | None, stddev: float | None) -> Column:
    """Return the z-score. A zero or missing standard deviation is treated as 1."""
    return (value - number(mean)) / (stddev or 1.0)


def total(amount: Column, condition: Column | None = None) -> Column:
    """Sum the signed amounts, optionally filtered by ``condition``. Return 0 if there are none."""
    return F.coalesce(
        F.sum(amount if condition is None else F.when(condition, amount)), F.lit(0.0)
    )
