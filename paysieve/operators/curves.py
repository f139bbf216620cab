"""Exact threshold curves and the classification metrics derived from them.

The input is any table with ``score``, ``is_fraud`` and at least one grouping column, such as the
model name. Rows with a null score or label are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions import metrics
from paysieve.operators.ordering import with_running_totals

METRIC_COLUMNS = (
    "threshold",
    "precision",
    "recall",
    "f1_score",
    "roc_auc",
    "pr_auc",
    "confusion_matrix",
)
EMPTY_METRICS = (
    metrics.DEFAULT_THRESHOLD,
    0.0,
    0.0,
    0.0,
    None,
    None,
    "[[0, 0], [0, 0]]",
)


def filter_scored_and_labelled(scored: DataFrame) -> DataFrame:
    """Return the rows that have both a score and a label."""
    return scored.filter(F.col("score").isNotNull() & F.col("is_fraud").isNotNull())


def count_labels_by_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``frauds`` and ``legitimate`` per score. Ties are aggregated before the shuffle."""
    return (
        filter_scored_and_labelled(scored)
        .groupBy(*by, "score")
        .agg(
            F.count_if(F.col("is_fraud") == 1).alias("frauds"),
            F.count_if(F.col("is_fraud") == 0).alias("legitimate"),
        )
    )


def build_score_curve(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the label counts per score and the confusion matrix with that score as threshold."""
    return build_curve_from_counts(count_labels_by_score(scored, by), by)


def build_curve_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build the score curve from precomputed ``count_labels_by_score`` output."""
    return with_confusion_matrix(
        with_running_totals(counts, by, F.desc("score"), ["frauds", "legitimate"])
    )


def with_confusion_matrix(totals: DataFrame) -> DataFrame:
    """Add ``tp``, ``fp``, ``fn`` and ``tn`` from running totals in descending score order."""
    return totals.withColumns(
        {
            "tp": F.col("frauds_so_far"),
            "fp": F.col("legitimate_so_far"),
            "fn": F.col("frauds_total") - F.col("frauds_so_far"),
            "tn": F.col("legitimate_total") - F.col("legitimate_so_far"),
        }
    )


def evaluate(
    scored: DataFrame, by: Sequence[str], threshold: float | None = None
) -> DataFrame:
    """Compute ``scored_rows``, ``frauds`` and the ``METRIC_COLUMNS`` for each group.

    Without ``threshold``, each group uses the score that maximizes F1, the lowest on ties. That
    F1 is optimistic, since it is tuned and measured on the same rows.
    """
    return summarize_curve(build_score_curve(scored, by), by, threshold)


def summarize_curve(
    curve: DataFrame, by: Sequence[str], threshold: float | None = None
) -> DataFrame:
    """Compute the same metrics as ``evaluate`` from a precomputed curve.

    ``roc_auc`` gives tied pairs half weight and is null unless both labels occur. ``pr_auc`` is
    step-wise average precision, not the trapezoidal area that Spark's evaluator returns; it is null
    if there are no frauds.
    """
    tp, fp, fn, tn = (F.col(name) for name in ("tp", "fp", "fn", "tn"))
    score, frauds = F.col("score"), F.col("frauds")
    total_frauds = F.sum("frauds")
    total_legitimate = F.sum("legitimate")

    if threshold is None:
        sort_key = F.struct(metrics.f1_score(tp, fp, fn), -score)
        operating_point = F.max_by(F.struct(score.alias("threshold"), tp, fp), sort_key)
    else:
        operating_point = F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.max(F.when(score >= threshold, tp).otherwise(0)).alias("tp"),
            F.max(F.when(score >= threshold, fp).otherwise(0)).alias("fp"),
        )

    concordant_pairs = F.sum(F.col("legitimate") * (tp - frauds / 2))
    precision_sum = F.sum(frauds * metrics.precision(tp, fp))
    totals = curve.groupBy(*by).agg(
        operating_point.alias("point"),
        total_frauds.alias("frauds"),
        total_legitimate.alias("legitimate"),
        F.try_divide(
            concordant_pairs, total_frauds.cast("double") * total_legitimate
        ).alias("roc_auc"),
        F.try_divide(precision_sum, total_frauds).alias("pr_auc"),
    )
    return (
        totals.select("*", "point.*")
        .withColumns({"fn": frauds - tp, "tn": F.col("legitimate") - fp})
        .withColumns(
            {
                "scored_rows": frauds + F.col("legitimate"),
                "precision": metrics.precision(tp, fp),
                "recall": metrics.recall(tp, fn),
                "f1_score": metrics.f1_score(tp, fp, fn),
                "confusion_matrix": metrics.format_confusion_matrix(tn, fp, fn, tp),
            }
        )
        .select(*by, "scored_rows", "frauds", *METRIC_COLUMNS)
    )


def roc_auc_interval(
    curve: DataFrame, by: Sequence[str], confidence_level: float
) -> DataFrame:
    """Compute each group's ROC AUC with its standard error and normal confidence interval.

    The standard error follows DeLong, DeLong and Clarke-Pearson (1988). A row's placement value is
    the fraction of the other class that it is correctly ranked against. The AUC is the mean
    placement value of either class, and its variance is the sum of the variances of those two
    means. The standard error is null unless each label occurs at least twice.
    """
    frauds = F.col("frauds")
    legitimate = F.col("legitimate")
    fraud_placement = F.try_divide(
        F.col("tn") + legitimate / 2, F.col("legitimate_total")
    )
    legitimate_placement = F.try_divide(F.col("tp") - frauds / 2, F.col("frauds_total"))

    def weighted_mean(value: Column, weight: Column) -> Column:
        return F.try_divide(F.sum(value * weight), F.sum(weight))

    def variance_of_mean(value: Column, weight: Column) -> Column:
        var_pop = F.abs(
            weighted_mean(value * value, weight)
            - F.pow(weighted_mean(value, weight), 2)
        )
        return F.try_divide(var_pop, F.sum(weight) - 1)

    def confidence_bound(z_score: float) -> Column:
        bound = F.col("roc_auc") + z_score * F.col("standard_error")
        return F.when(bound < 0, 0.0).when(bound > 1, 1.0).otherwise(bound)

    variance = variance_of_mean(fraud_placement, frauds) + variance_of_mean(
        legitimate_placement, legitimate
    )
    z = NormalDist().inv_cdf((1 + confidence_level) / 2)
    return (
        curve.groupBy(*by)
        .agg(
            F.sum(frauds + legitimate).alias("scored_rows"),
            F.sum(frauds).alias("frauds"),
            weighted_mean(fraud_placement, frauds).alias("roc_auc"),
            F.sqrt(variance).alias("standard_error"),
        )
        .withColumns(
            {"lower_bound": confidence_bound(-z), "upper_bound": confidence_bound(z)}
        )
    )


def find_best_thresholds(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 for each group, the lowest on ties."""
    return summarize_curve(curve, by).select(*by, "threshold")
