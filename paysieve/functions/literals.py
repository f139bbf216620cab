"""Helpers for embedding fitted values in a query plan as literals."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def number(value: float | None) -> Column:
    """Return a fitted statistic as a double literal, or null if there was no data to fit it on."""
    return F.lit(None).cast("double") if value is None else F.lit(float(value))


def constant_array(values: list, element_type: str) -> Column:
    """Build a large array from one JSON literal; ``lit`` would create a column per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
