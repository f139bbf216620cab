"""Row-level hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(df: DataFrame) -> Column:
    """Return a 16-byte row hash, consistent with ``distinct`` equality for primitive columns."""
    # Adding zero normalizes -0.0 to 0.0.
    values = (
        F.col(name) + 0.0 if dtype == "double" else F.col(name)
        for name, dtype in df.dtypes
    )
    row_json = F.to_json(F.array(*(value.cast("string") for value in values)))
    return F.unhex(F.substring(F.sha2(row_json, 256), 1, 32))
