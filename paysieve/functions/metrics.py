"""Classification metrics over ``score`` and ``is_fraud`` columns. Fraud is the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 0.5


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def precision(tp: Column, fp: Column) -> Column:
    return ratio(tp, tp + fp)


def recall(tp: Column, fn: Column) -> Column:
    return ratio(tp, tp + fn)


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Compute F1 with a single division of integer counts, so equal fractions tie exactly."""
    return ratio(2 * tp, 2 * tp + fp + fn)


def predicted_fraud(threshold: Column | float) -> Column:
    """Return 1 if the score is at or above the threshold, otherwise 0 (including null scores)."""
    return F.when(F.col("score") >= threshold, 1).otherwise(0)


def outcome(predicted: Column) -> Column:
    """Classify a prediction as ``TP``, ``FP``, ``FN`` or ``TN``. Return null if unlabelled."""
    label = F.col("is_fraud")
    fraud_outcome = F.when(predicted == 1, "TP").otherwise("FN")
    legitimate_outcome = F.when(predicted == 1, "FP").otherwise("TN")
    return F.when(label == 1, fraud_outcome).when(label == 0, legitimate_outcome)


def confusion_conditions(threshold: Column | float) -> dict[str, Column]:
    """Return a predicate per confusion matrix cell. Rows with a null score or label match none."""
    is_flagged = F.col("score") >= threshold
    is_fraud = F.col("is_fraud") == 1
    return {
        "tn": ~is_flagged & ~is_fraud,
        "fp": is_flagged & ~is_fraud,
        "fn": ~is_flagged & is_fraud,
        "tp": is_flagged & is_fraud,
    }


def confusion_counts(threshold: Column | float) -> list[Column]:
    """Return aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``."""
    return [
        F.count_if(cond).alias(name)
        for name, cond in confusion_conditions(threshold).items()
    ]


def format_confusion_matrix(tn: Column, fp: Column, fn: Column, tp: Column) -> Column:
    return F.format_string("[[%d, %d], [%d, %d]]", tn, fp, fn, tp)


def fraud_counts() -> list[Column]:
    """Return aggregate expressions for ``transaction_count`` and ``fraud_count``."""
    return [
        F.count("*").alias("transaction_count"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_count"),
    ]


def fraud_rate() -> Column:
    """Compute the fraud rate from the columns produced by ``fraud_counts``."""
    return ratio(F.col("fraud_count"), F.col("transaction_count"))
