"""Tests for the query plan properties that let jobs scale to very large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from paysieve.operators import cleaning
from paysieve.operators.ordering import RANGE_PARTITION_ID
from paysieve.plans import monitoring, preparation, reports
from paysieve.sources.tables import read_feed

# HotSpot interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "job",
    [
        monitoring.daily_review_queue,
        monitoring.model_agreement,
        reports.top_fraud_merchants,
        lambda spark, data_dir: cleaning.latest_deliveries(read_feed(spark, data_dir)),
    ],
    ids=["queue", "agreement", "merchants", "latest_deliveries"],
)
def test_rank_limit_is_applied_before_shuffle(spark, sample_dir, explain, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", explain(job(spark, sample_dir), "simple")
    )


@pytest.mark.parametrize(
    "job", [monitoring.threshold_curve, monitoring.calibrate_scores]
)
def test_score_windows_are_range_partitioned(spark, sample_dir, explain, job):
    plan = explain(job(spark, sample_dir), "simple")
    assert "SinglePartition" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all(RANGE_PARTITION_ID in window for window in windows)


def test_fitted_split_and_small_lookups_require_no_shuffle(spark, sample_dir, explain):
    plan = explain(preparation.split_and_encode(spark, sample_dir), "simple")
    assert plan.count("BroadcastHashJoin") == 2 and not re.search(r"\bExchange", plan)


@pytest.mark.parametrize("job", [monitoring.threshold_curve, preparation.feature_slots])
def test_job_leaves_no_persisted_rdds(spark, sample_dir, job):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert job(spark, sample_dir).count() > 0
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
