"""Approximate aggregations with error bounds, for tables where the exact jobs are too expensive.

Except for the split, these jobs read the raw rows including duplicates, since deduplicating would
itself shuffle the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions import dates
from paysieve.operators.binned_curves import binned_curve
from paysieve.operators.curves import summarize_curve
from paysieve.operators.reshaping import with_overall_scope
from paysieve.operators.splitting import stable_hold_out
from paysieve.sources.tables import read_distinct_history, read_history, read_score_log

__all__ = [
    "approx_active_merchants",
    "approx_amount_quantiles",
    "approx_score_metrics",
    "approx_stratified_split",
    "approx_top_fraud_merchants",
]

# Gives a relative rank error of 1/4,000, well within the documented bound of 1/1,000.
_QUANTILE_ACCURACY = 4_000
# 2^14 HyperLogLog registers give a 0.8% standard error, so a 5% error is six standard deviations.
_LOG2_REGISTERS = 14


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts, overall and per location, within 0.1% rank error."""
    transactions = read_history(spark, data_dir).filter(F.col("amount").isNotNull())
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "amount", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        with_overall_scope(transactions, "location", "location")
        .groupBy("scope", "location")
        .agg(
            F.count("*").alias("amount_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def approx_active_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active merchants and those with fraud per month and location, within 5%.

    Rows with a null location are monthly totals, computed by merging the per-location sketches.
    """
    merchant = F.col("merchant_id")
    id_cols = {
        "active_merchants": merchant,
        "fraud_merchants": F.when(F.col("is_fraud") == 1, merchant),
    }
    sketches = (
        read_history(spark, data_dir)
        .dropna(subset=["transaction_date", "location", "merchant_id"])
        .groupBy(dates.year_month("transaction_date").alias("year_month"), "location")
        .agg(
            *(
                F.hll_sketch_agg(ids, _LOG2_REGISTERS).alias(name)
                for name, ids in id_cols.items()
            )
        )
    )
    return (
        with_overall_scope(sketches, "location", "location")
        .groupBy("year_month", "location")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_cols
            )
        )
    )


def approx_top_fraud_merchants(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find merchants with at least ``min_share`` of all fraud, without grouping by every merchant.

    The first pass finds frequent-item candidates with a fixed number of counters and has no false
    negatives above that share. The second pass computes exact counts for the candidates only.
    """
    merchant = F.col("merchant_id")
    frauds = read_history(spark, data_dir).filter(
        (F.col("is_fraud") == 1) & merchant.isNotNull()
    )
    (candidates,) = frauds.freqItems(["merchant_id"], min_share / 2).first()

    candidate_or_null = F.when(merchant.isin(candidates), merchant).alias("merchant_id")
    counts = frauds.groupBy(candidate_or_null).count()
    counts_with_total = counts.agg(
        F.collect_list(
            F.struct(merchant, F.col("count").alias("fraud_estimate"))
        ).alias("counts"),
        F.sum("count").alias("total_frauds"),
    )
    share = F.col("fraud_estimate") / F.col("total_frauds")
    return counts_with_total.select(F.inline("counts"), "total_frauds").filter(
        merchant.isNotNull() & (share >= min_share)
    )


def approx_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC, average precision and best threshold from binned scores."""
    curve = binned_curve(read_score_log(spark, data_dir), ["model_name"])
    return summarize_curve(curve, ["model_name"]).select(
        "model_name",
        "scored_rows",
        "frauds",
        "roc_auc",
        "pr_auc",
        "threshold",
        "f1_score",
    )


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% of each class. Train/test assignment is stable as the table grows."""
    return read_distinct_history(spark, data_dir).withColumn(
        "is_test", stable_hold_out()
    )
