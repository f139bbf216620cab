"""Evaluation of deployed models from their score log.

Duplicate log entries for a prediction count once. A rescored transaction counts once per
prediction, unless a job states that it uses only the latest score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions import amounts, dates, metrics
from paysieve.functions.metrics import DEFAULT_THRESHOLD
from paysieve.operators import curves
from paysieve.operators.calibration import isotonic_calibration
from paysieve.operators.cleaning import get_latest_scores
from paysieve.operators.lookups import Lookup
from paysieve.operators.ordering import with_running_totals, top_n_per_group
from paysieve.sources.publishing import publish_as_csv
from paysieve.sources.tables import read_history, read_score_log
from paysieve.workspace import checkpoint, stage

__all__ = [
    "calibrate_scores",
    "cost_optimal_threshold",
    "daily_review_queue",
    "evaluate_scores",
    "flag_transactions",
    "fraud_amount_caught",
    "gains_by_decile",
    "metrics_by_location",
    "model_agreement",
    "roc_auc_confidence",
    "threshold_curve",
    "threshold_forward_check",
]

_MODEL_KEYS = ["model_name"]


def evaluate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune each model's threshold for F1, and publish the models' metrics in one table."""
    model_metrics = curves.evaluate(
        _read_labelled_predictions(spark, data_dir), _MODEL_KEYS
    )
    report = model_metrics.drop("scored_rows", "frauds")
    return publish_as_csv(report, output_dir, "evaluate_scores", "model_metrics")


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision-recall, ROC and F1 curves at every distinct score."""
    tp, fp, fn, tn = (F.col(name) for name in ("tp", "fp", "fn", "tn"))
    return curves.build_score_curve(
        _read_labelled_predictions(spark, data_dir), _MODEL_KEYS
    ).select(
        *_MODEL_KEYS,
        F.col("score").alias("threshold"),
        tp,
        fp,
        metrics.precision(tp, fp).alias("precision"),
        metrics.recall(tp, fn).alias("recall"),
        metrics.ratio(fp, fp + tn).alias("false_positive_rate"),
        metrics.f1_score(tp, fp, fn).alias("f1_score"),
    )


def flag_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each model's best-F1 threshold to all its scores and add the TP/FP/FN/TN outcome."""
    predictions = stage(read_score_log(spark, data_dir).drop("scored_at").distinct())
    curve = curves.build_score_curve(predictions, _MODEL_KEYS)
    thresholds = Lookup.of(curves.find_best_thresholds(curve, _MODEL_KEYS), _MODEL_KEYS)
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    predicted = metrics.predicted_fraud(threshold)
    return thresholds.join(predictions).select(
        "score_id",
        "transaction_id",
        *_MODEL_KEYS,
        threshold.alias("threshold"),
        predicted.alias("predicted_fraud"),
        metrics.outcome(predicted).alias("outcome"),
    )


def threshold_forward_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each month with the threshold tuned on the previous month (walk-forward)."""
    keys = [*_MODEL_KEYS, "month"]
    month = F.trunc(F.to_date("scored_at"), "month").alias("month")
    log = curves.filter_scored_and_labelled(read_score_log(spark, data_dir))
    predictions = log.select(
        "score_id", *_MODEL_KEYS, month, "score", "is_fraud"
    ).distinct()
    counts = checkpoint(curves.count_labels_by_score(predictions, keys))
    thresholds = curves.find_best_thresholds(
        curves.build_curve_from_counts(counts, keys), keys
    )
    lagged_thresholds = Lookup.of(
        thresholds.withColumn("month", F.add_months("month", 1)), keys
    )

    flagged = metrics.predicted_fraud(F.col("threshold"))
    return (
        lagged_thresholds.join(counts)
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .groupBy(
            *_MODEL_KEYS, dates.year_month("month").alias("year_month"), "threshold"
        )
        .agg(
            F.sum(F.col("legitimate") * (1 - flagged)).alias("tn"),
            F.sum(F.col("legitimate") * flagged).alias("fp"),
            F.sum(F.col("frauds") * (1 - flagged)).alias("fn"),
            F.sum(F.col("frauds") * flagged).alias("tp"),
        )
        .withColumn("f1_score", metrics.f1_score(F.col("tp"), F.col("fp"), F.col("fn")))
    )


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains and lift per model and score decile. Tied scores share a decile."""
    ranked = curves.build_score_curve(
        _read_labelled_predictions(spark, data_dir), _MODEL_KEYS
    ).withColumns(
        {
            "rows_above": F.col("tp")
            + F.col("fp")
            - F.col("frauds")
            - F.col("legitimate"),
            "all_rows": F.col("frauds_total") + F.col("legitimate_total"),
        }
    )
    decile = F.expr("1 + 10 * rows_above DIV all_rows").cast("int").alias("decile")
    row_count = F.sum(F.col("frauds") + F.col("legitimate"))
    fraud_count = F.sum("frauds")
    total_frauds = F.max("frauds_total")
    return ranked.groupBy(*_MODEL_KEYS, decile).agg(
        row_count.alias("scored_rows"),
        fraud_count.alias("frauds"),
        F.min("score").alias("min_score"),
        F.try_divide(F.max("tp"), total_frauds).alias("captured_share"),
        F.try_divide(fraud_count / row_count, total_frauds / F.max("all_rows")).alias(
            "lift"
        ),
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic mapping from scores to observed fraud rates for each model."""
    return isotonic_calibration(
        _read_labelled_predictions(spark, data_dir), _MODEL_KEYS
    )


def metrics_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and ROC AUC by location to show where each model underperforms.

    A prediction counts once for each distinct location its transaction has in the history.
    """
    log = curves.filter_scored_and_labelled(read_score_log(spark, data_dir))
    history = (
        read_history(spark, data_dir).select("transaction_id", "location").dropna()
    )
    scored_ids = Lookup.of(log.select("transaction_id").distinct(), ["transaction_id"])
    locations = scored_ids.join(history, "semi").distinct()
    predictions = Lookup.measure(stage(locations), ["transaction_id"]).join(
        log.drop("scored_at").distinct(), "inner", source=log
    )
    return curves.evaluate(
        predictions, [*_MODEL_KEYS, "location"], DEFAULT_THRESHOLD
    ).select(
        *_MODEL_KEYS,
        "location",
        "scored_rows",
        "frauds",
        "precision",
        "recall",
        "roc_auc",
    )


def fraud_amount_caught(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's amount-weighted confusion matrix (caught, missed, blocked and passed).

    Each transaction uses the model's latest labelled score and its maximum amount in the history.
    """
    conditions = metrics.confusion_conditions(DEFAULT_THRESHOLD)
    prefixes = {"tp": "caught", "fn": "missed", "fp": "blocked", "tn": "passed"}
    sums = (
        amounts.total(F.col("amount"), conditions[outcome]).alias(f"{prefix}_amount")
        for outcome, prefix in prefixes.items()
    )
    predictions = _read_predictions_with_amounts(spark, data_dir)
    return predictions.groupBy(*_MODEL_KEYS).agg(
        F.count("*").alias("transaction_count"), *sums
    )


def cost_optimal_threshold(
    spark: SparkSession, data_dir: str, cost_per_alert: float = 25.0
) -> DataFrame:
    """Find the threshold that maximizes each model's net saving.

    Unlike F1, this weights frauds by amount: the net saving is the fraud amount caught minus a
    fixed cost per alert. A model with no positive saving gets a null threshold, no alerts and a
    saving of 0. Transactions are counted as in ``fraud_amount_caught``. Sums use integer cents so
    that ties are exact, and ties go to the threshold with fewer alerts.
    """
    cents = F.round(F.col("amount") * 100).cast("long")
    totals_by_score = (
        _read_predictions_with_amounts(spark, data_dir)
        .groupBy(*_MODEL_KEYS, "score")
        .agg(
            F.count("*").alias("alerts"),
            F.sum(cents * F.col("is_fraud")).alias("cents"),
        )
    )
    alerts = F.col("alerts_so_far")
    caught_cents = F.col("cents_so_far")
    saving = caught_cents - alerts * round(cost_per_alert * 100)
    candidate = F.struct(
        "score",
        alerts.alias("alerts"),
        caught_cents.alias("caught"),
        saving.alias("net"),
    )
    best = F.max_by(candidate, F.when(saving > 0, F.struct(saving, "score"))).alias(
        "best"
    )
    return (
        with_running_totals(
            totals_by_score, _MODEL_KEYS, F.desc("score"), ["alerts", "cents"]
        )
        .groupBy(*_MODEL_KEYS)
        .agg(best, F.max("cents_total").alias("at_stake"))
        .select(
            *_MODEL_KEYS,
            F.col("best.score").alias("threshold"),
            F.zeroifnull("best.alerts").alias("alerts"),
            (F.zeroifnull("best.caught") / 100).alias("caught_amount"),
            ((F.col("at_stake") - F.zeroifnull("best.caught")) / 100).alias(
                "missed_amount"
            ),
            (F.zeroifnull("best.net") / 100).alias("net_saving"),
        )
    )


def roc_auc_confidence(
    spark: SparkSession, data_dir: str, level: float = 0.95
) -> DataFrame:
    """Compute each model's ROC AUC with a confidence interval to quantify sampling noise."""
    curve = curves.build_score_curve(
        _read_labelled_predictions(spark, data_dir), _MODEL_KEYS
    )
    return curves.roc_auc_interval(curve, _MODEL_KEYS, level)


def daily_review_queue(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the ``top`` transactions per model and day, ranked by their maximum score that day."""
    keys = [*_MODEL_KEYS, "score_date"]
    max_scores = (
        read_score_log(spark, data_dir)
        .filter(F.col("score").isNotNull())
        .groupBy(
            *_MODEL_KEYS, F.to_date("scored_at").alias("score_date"), "transaction_id"
        )
        .agg(F.max("score").alias("score"))
    )
    queue = top_n_per_group(
        max_scores, keys, [F.desc("score"), "transaction_id"], top, "queue_rank"
    )
    return queue.select(*keys, "queue_rank", "transaction_id", "score")


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise model agreement on shared transactions, using the latest scores.

    Scores are first deduplicated to one per transaction and model, so a transaction never produces
    more pairs than the report has rows. The pairs are aggregated map-side rather than shuffled.
    """
    latest = get_latest_scores(
        read_score_log(spark, data_dir).filter(F.col("score").isNotNull())
    )
    model_scores = latest.groupBy("transaction_id").agg(
        F.sort_array(F.collect_list(F.struct("model_name", "score"))).alias("opinions")
    )
    remaining_scores = F.slice("opinions", F.col("place") + 2, F.size("opinions"))
    pairs = model_scores.select(
        "opinions", F.posexplode("opinions").alias("place", "a")
    ).select("a", F.explode(remaining_scores).alias("b"))

    a, b = F.col("a.score"), F.col("b.score")
    return pairs.groupBy(
        F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b")
    ).agg(
        F.count("*").alias("shared_transactions"),
        F.avg(F.abs(a - b)).alias("mean_abs_diff"),
        F.max(F.abs(a - b)).alias("max_abs_diff"),
        F.count_if((a >= DEFAULT_THRESHOLD) != (b >= DEFAULT_THRESHOLD)).alias(
            "decision_flips"
        ),
    )


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read distinct predictions with a score and label. Rows sharing ``score_id`` are identical."""
    log = curves.filter_scored_and_labelled(read_score_log(spark, data_dir))
    return log.select("score_id", *_MODEL_KEYS, "score", "is_fraud").distinct()


def _read_predictions_with_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each model's latest labelled prediction for each transaction that has an ``amount``.

    Both sides are deduplicated before the join, so each ID matches at most one row per model.
    """
    predictions = get_latest_scores(
        curves.filter_scored_and_labelled(read_score_log(spark, data_dir))
    )
    max_amounts = (
        read_history(spark, data_dir)
        .filter(F.col("amount").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max("amount").alias("amount"))
    )
    return predictions.join(max_amounts, "transaction_id")
