"""Distributed running totals and row numbers that split large groups across tasks.

A window sends each group to a single task, and here a group can be a third of the table. Instead,
rows are range-partitioned and each partition is processed independently. Totals from preceding
partitions come from an offset table with one row per partition and group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.literals import constant_array
from paysieve.session import get_shuffle_partitions
from paysieve.workspace import checkpoint

RANGE_PARTITION_ID = "_slice"
_PARTITION_OFFSET = "_carry"


def with_range_partition_id(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``RANGE_PARTITION_ID``, a partition id that is non-decreasing in ``order_by`` order.

    Spark samples the range boundaries and would resample them for a second action. The checkpoint
    ensures that every consumer sees the same partitions.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_PARTITION_ID, F.spark_partition_id()
        )
    )


def repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Repartition by range id for windowing. Hashing would give some tasks several ranges."""
    return df.repartitionById(
        get_shuffle_partitions(df.sparkSession), RANGE_PARTITION_ID
    )


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Column, measures: Sequence[str]
) -> DataFrame:
    """Add the inclusive running total ``<measure>_so_far`` and ``<measure>_total`` per group.

    Rows that tie on ``order_by`` cannot be split across partitions, so aggregate them first.
    """
    partitioned = with_range_partition_id(df, [*by, order_by])

    group_window = Window.partitionBy(*by).orderBy(RANGE_PARTITION_ID)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*by, RANGE_PARTITION_ID)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *by,
            RANGE_PARTITION_ID,
            F.lit(True).alias(_PARTITION_OFFSET),
            *(F.sum(name).over(preceding_window).alias(name) for name in measures),
            *(
                F.sum(name).over(full_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )

    # The offset row sorts first in its partition, so the running sums start from it.
    running_window = (
        Window.partitionBy(*by, RANGE_PARTITION_ID)
        .orderBy(F.asc_nulls_last(_PARTITION_OFFSET), order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        repartition_by_range_id(
            partitioned.unionByName(offsets, allowMissingColumns=True)
        )
        .select(
            *df.columns,
            _PARTITION_OFFSET,
            *(
                F.sum(name).over(running_window).alias(f"{name}_so_far")
                for name in measures
            ),
            *(
                F.first(f"{name}_total").over(running_window).alias(f"{name}_total")
                for name in measures
            ),
        )
        .filter(F.col(_PARTITION_OFFSET).isNull())
        .drop(_PARTITION_OFFSET)
    )


def with_row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    index_col: str,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Add a global, zero-based row index in ``order_by`` order."""
    indexed = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                RANGE_PARTITION_ID: F.spark_partition_id(),
                index_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        indexed.groupBy(RANGE_PARTITION_ID)
        .agg(F.min(index_col), F.count("*"))
        .collect()
    )

    offsets = [0] * (
        partition_stats[-1][RANGE_PARTITION_ID] + 1 if partition_stats else 1
    )
    rows_before = 0
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = rows_before - min_row_id
        rows_before += row_count
    offset = constant_array(offsets, "bigint")[F.col(RANGE_PARTITION_ID)]
    return indexed.withColumn(index_col, F.col(index_col) + offset).drop(
        RANGE_PARTITION_ID
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so a task emits at most ``n`` rows per group.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)
