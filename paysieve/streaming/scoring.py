"""Streaming feature enrichment and scoring for deliveries.

Each micro-batch uses the same code as the batch jobs, with statistics fitted in advance on
historical data. Nothing is fitted on the stream, and its labels are not used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from paysieve import schema
from paysieve.functions.metrics import DEFAULT_THRESHOLD
from paysieve.models.bundle import Bundle
from paysieve.models.features import RISK_LOOKUPS
from paysieve.models.key_profiles import KeyProfiles
from paysieve.models.learners import Learner
from paysieve.operators.cleaning import with_derived_columns
from paysieve.plans.serving import SERVING_LOGISTIC, fit_on_all_rows, load_or_train
from paysieve.sources.publishing import find_published_folder, publishing
from paysieve.sources.tables import FEED_TABLE, read_distinct_history
from paysieve.streaming import runtime
from paysieve.workspace import Staging, resolve_output_folder

__all__ = ["stream_risk_features", "stream_score_transactions"]

FEATURES_TABLE = "risk_features"
SCORES_TABLE = "scores"

_FEATURES_SCHEMA = """delivery_id bigint, hour int, day_of_week int, is_weekend int, amount_log double,
    merchant_transaction_count bigint, merchant_fraud_rate double, location_fraud_rate double"""
_SCORES_SCHEMA = (
    "delivery_id bigint, transaction_id bigint, score double, is_alert boolean"
)


def stream_risk_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute calendar, amount and risk features for each delivery.

    The first run saves the historical statistics, and later runs reuse them.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_risk_features")
    if not find_published_folder(spark, folder, "statistics"):
        with publishing(spark, folder, "statistics") as output:
            KeyProfiles.fit(read_distinct_history(spark, data_dir)).save(output.draft)
    profiles = KeyProfiles.load(
        spark, find_published_folder(spark, folder, "statistics")
    )

    feed = runtime.stream_table(spark, data_dir, FEED_TABLE, schema.FEED)
    runtime.await_queries(start_risk_features(feed, profiles, folder))
    return runtime.read_appended(spark, folder, FEATURES_TABLE, _FEATURES_SCHEMA)


def start_risk_features(
    feed: DataFrame, profiles: KeyProfiles, folder: str, every: str | None = None
) -> StreamingQuery:
    columns = StructType.fromDDL(_FEATURES_SCHEMA).names

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = with_derived_columns(
            profiles.attach(batch_df, RISK_LOOKUPS), cutoff=None
        )
        runtime.append_batch(
            enriched_df.select(columns), folder, FEATURES_TABLE, batch_id
        )

    return runtime.start_foreach_batch(
        feed.drop("is_fraud"), enrich_batch, folder, FEATURES_TABLE, every
    )


def stream_score_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
    learner: Learner = SERVING_LOGISTIC,
) -> DataFrame:
    """Score each delivery exactly once with the saved model bundle and flag alerts.

    If no saved bundle exists, one is first trained on the full history.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_score_transactions")

    def train_bundle() -> Bundle:
        with Staging(spark) as staging:
            return fit_on_all_rows(
                staging.table(read_distinct_history(spark, data_dir)), learner
            )

    bundle, _ = load_or_train(spark, bundle_dir or f"{folder}/bundle", train_bundle)
    feed = runtime.stream_table(spark, data_dir, FEED_TABLE, schema.FEED)
    runtime.await_queries(start_scoring(feed, bundle, folder))
    return runtime.read_appended(spark, folder, SCORES_TABLE, _SCORES_SCHEMA)


def start_scoring(
    feed: DataFrame,
    bundle: Bundle,
    folder: str,
    every: str | None = None,
    alert_threshold: float = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_alert = (F.col("score") >= alert_threshold).alias("is_alert")
        scored_df = bundle.score(batch_df).select(
            "delivery_id", "transaction_id", "score", is_alert
        )
        runtime.append_batch(scored_df, folder, SCORES_TABLE, batch_id)

    return runtime.start_foreach_batch(
        feed.drop("is_fraud"), score_batch, folder, SCORES_TABLE, every
    )
