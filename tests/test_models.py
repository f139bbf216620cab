"""Tests for training and validation, using holdout accuracy and a reference solver.

The random forest and boosted models use fewer trees than the defaults to keep the tests fast.
"""

from __future__ import annotations

import ast
import csv

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from paysieve.models.bundle import Bundle
from paysieve.models.features import STANDARD
from paysieve.models.learners import Boosting, Forest, Logistic, TaskSizing
from paysieve.models.training import HoldOut, train
from paysieve.plans import preparation_sql
from paysieve.schema import TRANSACTIONS, conform
from paysieve.sources.tables import read_distinct_history
from tests import brute_force, made_up
from tests.comparison import assert_same_rows, run_sql

SMALL_FOREST = Forest(trees=20)
SHORT_BOOSTING = Boosting(rounds=6)
REQUIRED_AUC = 0.87


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


def dense_matrix(data_dir):
    """Return the reference SQL feature matrix as a pandas DataFrame and a dense feature array."""
    pdf = run_sql(preparation_sql.FEATURE_MATRIX_SQL, data_dir).to_pandas()
    slots = pdf.filter(like="_slot").to_numpy()
    one_hot = [
        (slots == slot).any(axis=1) for slot in range(12, int(np.nanmax(slots)) + 1)
    ]
    return pdf, np.column_stack([pdf.filter(like="num__"), *one_hot])


@pytest.fixture(scope="module")
def matrix(larger_dir):
    return dense_matrix(larger_dir)


@pytest.fixture(scope="module")
def problem(matrix):
    pdf, features = matrix
    return brute_force.LogisticProblem(
        features[~pdf.is_test], pdf.is_fraud[~pdf.is_test].values
    )


@pytest.fixture(scope="module")
def slot_names(larger_dir):
    slots = run_sql(preparation_sql.FEATURE_SLOTS_SQL, larger_dir).sort_by("slot")
    return slots["feature"].to_pylist()


def test_default_hyperparameters():
    assert (Logistic().c, Logistic().max_iterations, Forest().trees) == (1.0, 1000, 300)
    assert (Boosting().rounds, Boosting().depth, Boosting().learning_rate) == (
        300,
        6,
        0.05,
    )


def test_task_count_scales_with_row_count_and_caps_rows_per_task():
    sizing = TaskSizing(overhead_rows=100, max_rows=10_000)
    task_counts = [sizing.count(row_count) for row_count in (2, 1_600, 50_000, 10**9)]
    assert task_counts == [1, 4, 23, 100_000]


@pytest.fixture(scope="module")
def odd_hold_out(spark, odd_dir):
    return HoldOut.of(read_distinct_history(spark, odd_dir))


@pytest.fixture(scope="module")
def odd_bundles(odd_hold_out):
    learners = [
        Logistic(max_iterations=10),
        Forest(trees=3),
        Boosting(rounds=3, depth=3),
    ]
    return odd_hold_out.train(learners)


def test_bundle_scores_are_unchanged_after_save_and_load(
    odd_hold_out, odd_bundles, tmp_path
):
    test_df = odd_hold_out.test_rows
    for bundle in odd_bundles:
        bundle.save(str(tmp_path))
        reloaded = Bundle.load(bundle.spark, str(tmp_path))
        assert reloaded.train_tasks == bundle.train_tasks == 1
        assert reloaded.score(test_df).collect() == bundle.score(test_df).collect()


def test_forest_scores_are_independent_of_parallelism(odd_hold_out, monkeypatch):
    monkeypatch.setattr(Forest, "tasks", TaskSizing(overhead_rows=20, max_rows=1000))
    statistics, scores = odd_hold_out.statistics(), []
    for cores in (2, 7):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        (forest,) = train(
            odd_hold_out.train_rows.repartition(cores), [Forest(3)], statistics
        )
        scores.append(forest.score(odd_hold_out.test_rows).collect())
    assert_same_rows(*scores)


def test_holdout_rows_do_not_leak_into_training(odd_hold_out, odd_bundles):
    # Keep IDs and labels (which determine the split) and amounts (the shared high-value cutoff).
    modified_test_df = odd_hold_out.test_rows.withColumns(
        {"merchant_id": F.lit(7).cast("long"), "location": F.lit("ONLY IN TEST")}
    )
    modified_hold_out = HoldOut(
        odd_hold_out.train_rows.unionByName(modified_test_df), odd_hold_out.split
    )
    (refitted,) = modified_hold_out.train([Logistic(max_iterations=10)])

    expected = odd_bundles[0].classifier.coefficients.toArray()
    assert refitted.classifier.coefficients.toArray() == pytest.approx(
        expected, abs=1e-9
    )


def test_trains_on_two_rows_with_all_null_features(spark):
    train_df = made_up.payments(
        spark, [(n, None, None, None, None, None, n) for n in (0, 1)]
    )
    for bundle in train(train_df, [Logistic(), Forest(trees=2), Boosting(rounds=2)]):
        (scored_row,) = bundle.score(
            made_up.payments(spark, [made_up.make_payment(5)])
        ).collect()
        assert 0 <= scored_row.score <= 1
