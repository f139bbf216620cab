"""Permutation of column values across a whole table, not just within its partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.ordering import with_row_index
from paysieve.session import map_concurrently

BASELINE_VARIANT = "intact"


def build_permuted_variants(
    df: DataFrame, columns: Sequence[str], seed: int
) -> DataFrame:
    """Return the original rows plus one copy per column with only that column permuted.

    ``variant`` names the permuted column. The rows, which should be distinct, are indexed in two
    independent pseudo-random orders and joined on the index to get the replacement values.
    """

    def with_random_index(salt: str) -> DataFrame:
        order_by = [F.xxhash64(F.lit(f"{seed}:{salt}"), *df.columns), *df.columns]
        return with_row_index(df, order_by, "_number")

    target_df, source_df = map_concurrently(
        df.sparkSession, with_random_index, ["takers", "givers"]
    )
    replacements = source_df.select("_number", F.struct(*columns).alias("_gift"))
    permuted_cols = {
        column: F.when(F.col("variant") == column, F.col("_gift")[column]).otherwise(
            F.col(column)
        )
        for column in columns
    }
    return (
        target_df.join(replacements, "_number")
        .withColumn("variant", F.explode(F.lit([BASELINE_VARIANT, *columns])))
        .withColumns(permuted_cols)
        .select("variant", *df.columns)
    )
