"""Approximate threshold curves computed in two scans with no large shuffle.

Scores are binned at quantiles of each group's *fraud* scores. Each edge gets its own bin, so ties
stay exact, and the interval between two edges holds at most about 0.1% of the fraud rows. Only the
ordering within those intervals is lost, regardless of the score distribution. The resulting error
is below 0.001 for ROC AUC, 0.003 for the best F1 and 0.005 for average precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.literals import constant_array
from paysieve.operators.curves import filter_scored_and_labelled, with_confusion_matrix
from paysieve.operators.lookups import Lookup

_SEARCH_STEPS = 10
_NUM_EDGES = 2**_SEARCH_STEPS - 1
_SKETCH_ACCURACY = 10_000


def binned_curve(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a curve in the format of ``build_score_curve``, with at most 2,047 points per group.

    Each point's ``score`` is its bin's minimum. The confusion matrix is exact at that threshold.
    """
    scored_df = filter_scored_and_labelled(scored_df).select(*by, "score", "is_fraud")
    score = F.col("score")
    is_fraud = F.col("is_fraud") == 1

    probabilities = constant_array(
        [i / (_NUM_EDGES - 1) for i in range(_NUM_EDGES)], "double"
    )
    edges_df = (
        scored_df.filter(is_fraud)
        .groupBy(*by)
        .agg(F.percentile_approx(score, probabilities, _SKETCH_ACCURACY).alias("edges"))
    )

    # Binary search for the number of edges at or below the score, using one projection per step.
    binned_df = Lookup.of(edges_df, by).join(scored_df).withColumn("below", F.lit(0))
    edge_count = F.col("below")
    for step in reversed(range(_SEARCH_STEPS)):
        is_at_or_above = F.get("edges", edge_count + (2**step - 1)) <= score
        binned_df = binned_df.withColumn(
            "below", edge_count + F.when(is_at_or_above, 2**step).otherwise(0)
        )

    is_on_edge = F.get("edges", edge_count - 1).eqNullSafe(score)
    bin_counts_df = binned_df.groupBy(*by, edge_count, is_on_edge).agg(
        F.min(score).alias("score"),
        F.count_if(is_fraud).alias("frauds"),
        F.count_if(~is_fraud).alias("legitimate"),
    )

    cumulative_window = Window.partitionBy(*by).orderBy(F.desc("score"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_cols = ("frauds", "legitimate")
    return with_confusion_matrix(
        bin_counts_df.select(
            *by,
            "score",
            *count_cols,
            *(
                F.sum(name).over(cumulative_window).alias(f"{name}_so_far")
                for name in count_cols
            ),
            *(
                F.sum(name).over(total_window).alias(f"{name}_total")
                for name in count_cols
            ),
        )
    )
