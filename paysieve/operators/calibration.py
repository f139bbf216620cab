"""Exact isotonic regression of the label on the score, using pool adjacent violators (PAVA).

Adjacent score blocks are pooled until their fraud rates are strictly increasing. The result does
not depend on pooling order, so each range partition is pooled independently, followed by growing
runs of adjacent partitions until one run spans the group. The remaining blocks' rates are distinct
fractions, so n rows yield at most about n^(2/3) blocks and typically about n^(1/3).
Spark's built-in ``IsotonicRegression`` fits one group at a time and collects the partial results.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.operators.curves import count_labels_by_score
from paysieve.operators.ordering import (
    RANGE_PARTITION_ID,
    repartition_by_range_id,
    with_range_partition_id,
)

_SLICES_PER_RUN = 64


def isotonic_calibration(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``scored_rows``, ``frauds`` and ``calibrated`` for each group and distinct score."""
    counts_df = count_labels_by_score(scored_df, by).select(
        *by,
        "score",
        (F.col("frauds") + F.col("legitimate")).alias("scored_rows"),
        "frauds",
    )
    partitioned_df = with_range_partition_id(counts_df, [*by, "score"])
    max_partition_id = partitioned_df.agg(F.max(RANGE_PARTITION_ID)).first()[0] or 0

    partitions_per_run = 1
    blocks_df = _pool_adjacent_violators(
        partitioned_df.withColumn("last_slice", F.col(RANGE_PARTITION_ID)),
        by,
        partitions_per_run,
    )
    while partitions_per_run <= max_partition_id:
        partitions_per_run *= _SLICES_PER_RUN
        blocks_df = _pool_adjacent_violators(blocks_df, by, partitions_per_run)

    # Emit a marker row in every partition that a block overlaps, then forward-fill in score order
    # so that each score takes the rate of the last marker at or before it.
    markers_df = blocks_df.select(
        *by,
        "score",
        F.explode(F.sequence(RANGE_PARTITION_ID, "last_slice")).alias(
            RANGE_PARTITION_ID
        ),
        (F.col("frauds") / F.col("scored_rows")).alias("rate"),
    )
    forward_fill_window = (
        Window.partitionBy(*by, RANGE_PARTITION_ID)
        .orderBy("score", F.asc_nulls_last("rate"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        repartition_by_range_id(
            partitioned_df.unionByName(markers_df, allowMissingColumns=True)
        )
        .withColumn(
            "calibrated", F.last("rate", ignorenulls=True).over(forward_fill_window)
        )
        .where(F.col("rate").isNull())
        .select(*counts_df.columns, "calibrated")
    )


def _pool_adjacent_violators(
    blocks_df: DataFrame, by: Sequence[str], partitions_per_run: int
) -> DataFrame:
    """Pool blocks per run of partitions, keeping each block's minimum score and partition range."""
    columns = blocks_df.columns

    def pool_run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("score", ignore_index=True)
        row_counts = pdf["scored_rows"].to_numpy()
        fraud_counts = pdf["frauds"].to_numpy()

        # A block with no fraud always merges into the previous one, so most can be pooled up front.
        starts = np.union1d([0], np.flatnonzero(fraud_counts))
        row_counts = np.add.reduceat(row_counts, starts)
        fraud_counts = np.add.reduceat(fraud_counts, starts)

        stack: list[tuple[int, int, int]] = []
        for start, row_count, fraud_count in zip(
            starts.tolist(), row_counts.tolist(), fraud_counts.tolist()
        ):
            while stack and stack[-1][2] * row_count >= fraud_count * stack[-1][1]:
                start, prev_row_count, prev_fraud_count = stack.pop()
                row_count = row_count + prev_row_count
                fraud_count = fraud_count + prev_fraud_count
            stack.append((start, row_count, fraud_count))

        starts, row_counts, fraud_counts = np.array(stack).T
        last_partition_ids = np.maximum.reduceat(pdf["last_slice"].to_numpy(), starts)
        return pdf.loc[starts, columns].assign(
            scored_rows=row_counts, frauds=fraud_counts, last_slice=last_partition_ids
        )

    runs_df = blocks_df.withColumn(
        "run", F.floor(F.col(RANGE_PARTITION_ID) / partitions_per_run)
    )
    return runs_df.groupBy(*by, "run").applyInPandas(pool_run, blocks_df.schema)
