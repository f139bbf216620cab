"""Fraud-rate target encodings that exclude the row's own label.

A plain per-key rate leaks the label for any merchant with a single transaction. Out-of-fold and
point-in-time encoding both prevent this target leakage. Their windows run over pre-aggregated
counts, at most one row per key and fold or calendar day, so hot keys cost no more than others.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.metrics import fraud_counts
from paysieve.operators.lookups import Lookup
from paysieve.workspace import stage

TEST_FOLD = -1


def with_out_of_fold_rate(
    df: DataFrame, key: str, rate_col: str, source: DataFrame
) -> DataFrame:
    """Add the key's fraud rate over the training folds of ``source``, excluding the row's fold.

    Rows must have a ``fold`` column, and those in ``TEST_FOLD`` do not contribute to any rate. The
    rate is null if the key occurs in no other training fold.
    """
    totals = (
        source.filter(F.col(key).isNotNull()).groupBy(key, "fold").agg(*fraud_counts())
    )

    def sum_other_folds(count_col: str) -> Column:
        fold_count = F.when(F.col("fold") == TEST_FOLD, 0).otherwise(F.col(count_col))
        return F.sum(fold_count).over(Window.partitionBy(key)) - fold_count

    rate = F.try_divide(
        sum_other_folds("fraud_count"), sum_other_folds("transaction_count")
    )
    rates = stage(totals.select(key, "fold", rate.alias(rate_col)))
    return Lookup.measure(rates, [key, "fold"]).join(df, source=source)


def with_point_in_time_counts(
    df: DataFrame, key: str, delay_days: int, min_date: date
) -> DataFrame:
    """Add the key's ``known_transactions`` and ``known_frauds`` as of ``delay_days`` earlier.

    Both are 0 for a row with a null date or key. A row dated before ``min_date`` is treated as
    undated: its timestamp comes from a clock reset, so its label may be newer than any other.
    """
    if delay_days < 1:
        raise ValueError(
            "a delay of less than one day would let a row see its own label"
        )
    day = F.to_date("transaction_date")
    dated = df.withColumn("_day", F.when(day >= min_date, F.unix_date(day)))
    daily_counts = (
        dated.dropna(subset=[key, "_day"]).groupBy(key, "_day").agg(*fraud_counts())
    )

    history_window = (
        Window.partitionBy(key)
        .orderBy("_day")
        .rangeBetween(Window.unboundedPreceding, -delay_days)
    )
    count_cols = {
        "known_transactions": "transaction_count",
        "known_frauds": "fraud_count",
    }
    sums = (
        F.sum(column).over(history_window).alias(name)
        for name, column in count_cols.items()
    )
    lookup = Lookup.measure(
        stage(daily_counts.select(key, "_day", *sums)), [key, "_day"]
    )
    return (
        lookup.join(dated).select(*df.columns, *count_cols).fillna(0, list(count_cols))
    )
