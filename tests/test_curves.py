"""Tests for threshold curves, their metrics, and calibration."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from paysieve.operators import calibration, curves
from paysieve.operators.binned_curves import binned_curve
from paysieve.plans.monitoring import calibrate_scores
from paysieve.session import create_small_dataframe
from tests import brute_force

TIED_SCORES = [
    (0.9, 1),
    (0.8, 0),
    (0.8, 1),
    (0.6, 0),
    (0.4, 0),
    (0.4, 1),
    (0.1, 0),
    (0.1, 0),
]


def make_scored_df(spark, **models):
    rows = [
        (name, float(s), int(y)) for name, pairs in models.items() for s, y in pairs
    ]
    return create_small_dataframe(
        spark, rows, "model string, score double, is_fraud int"
    )


def collect_by_model(df):
    return {row.model: row for row in df.collect()}


def test_ties_select_lowest_threshold_and_precision_is_not_interpolated(spark):
    (row,) = curves.evaluate(
        make_scored_df(spark, tied=TIED_SCORES), ["model"]
    ).collect()
    assert (row.threshold, row.precision, row.recall) == (0.4, 0.5, 1.0)
    assert row.confusion_matrix == "[[2, 3], [0, 3]]"
    assert (row.roc_auc, row.pr_auc) == pytest.approx((0.8, 13 / 18))


@pytest.mark.parametrize(
    ("threshold", "matrix"), [(0.8, "[[4, 1], [1, 2]]"), (0.95, "[[5, 0], [3, 0]]")]
)
def test_evaluate_uses_fixed_threshold(spark, threshold, matrix):
    (row,) = curves.evaluate(
        make_scored_df(spark, tied=TIED_SCORES), ["model"], threshold
    ).collect()
    assert (row.threshold, row.confusion_matrix) == (threshold, matrix)


def test_undefined_auc_is_null_for_single_class_input(spark):
    scored_df = make_scored_df(
        spark, clean=[(0.3, 0), (0.2, 0)], crooked=[(0.3, 1), (0.2, 1)]
    )
    no_fraud, all_fraud = sorted(curves.evaluate(scored_df, ["model"]).collect())
    assert (no_fraud.roc_auc, no_fraud.pr_auc, no_fraud.f1_score) == (None, None, 0)
    assert (all_fraud.roc_auc, all_fraud.pr_auc) == (None, 1.0)


SCORES = st.sampled_from([0.0, 0.5, 1.0]) | st.floats(0, 1)


@given(st.lists(st.tuples(SCORES, st.integers(0, 1)), min_size=10, max_size=60))
def test_metrics_match_brute_force(strained, pairs):
    pairs = [*pairs, (0.5, 0), (0.5, 1)]
    scores, labels = zip(*pairs)
    (row,) = curves.evaluate(make_scored_df(strained, drawn=pairs), ["model"]).collect()

    assert row.threshold == brute_force.best_threshold(labels, scores)
    assert row.confusion_matrix == str(
        brute_force.confusion(labels, scores, row.threshold)
    )
    assert row.roc_auc == pytest.approx(brute_force.roc_auc(labels, scores))
    assert row.pr_auc == pytest.approx(brute_force.average_precision(labels, scores))


def test_binned_metrics_stay_within_error_bounds_across_score_distributions(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(30_000) < 0.2).astype(int)
    base_scores = 1 / (1 + np.exp(-rng.normal(1.5 * labels - 1)))
    distributions = {
        "spread": base_scores,
        "near_zero": base_scores**40,
        "narrow": 0.5 + base_scores * 1e-10,
        "few_ties": np.round(base_scores, 1),
        "half_tied": np.where(rng.random(len(labels)) < 0.5, 0.4, base_scores),
        "backwards": 1 - base_scores,
    }
    scored_df = make_scored_df(
        spark, **{name: zip(scores, labels) for name, scores in distributions.items()}
    )
    exact = collect_by_model(curves.evaluate(scored_df, ["model"]))
    binned = collect_by_model(
        curves.summarize_curve(binned_curve(scored_df, ["model"]), ["model"])
    )

    for name, scores in distributions.items():
        assert (
            binned[name].scored_rows == len(labels)
            and binned[name].frauds == labels.sum()
        )
        assert binned[name].roc_auc == pytest.approx(exact[name].roc_auc, abs=0.001)
        assert binned[name].pr_auc == pytest.approx(exact[name].pr_auc, abs=0.005)
        assert binned[name].f1_score == pytest.approx(exact[name].f1_score, abs=0.003)
        assert binned[name].f1_score == brute_force.f1_score(
            labels, scores, binned[name].threshold
        )


def assert_isotonic(points, group_col: str):
    assert len(points)
    for _, model_points in points.sort_values("score").groupby(group_col):
        expected = brute_force.isotonic(
            model_points.frauds.tolist(), model_points.scored_rows.tolist()
        )
        assert model_points.calibrated.tolist() == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("slices_per_run", [2, 64])
def test_calibration_is_exact_across_slices(strained, monkeypatch, slices_per_run):
    monkeypatch.setattr(calibration, "_SLICES_PER_RUN", slices_per_run)
    rng = np.random.default_rng(1)
    scores = np.round(rng.random(400), 2)
    scored_df = make_scored_df(
        strained,
        rising=zip(scores, rng.random(400) < scores),
        falling=zip(scores, rng.random(400) > scores),
        single=[(0.3, 1)],
    )
    points = calibration.isotonic_calibration(scored_df, ["model"]).toPandas()

    assert (
        points.scored_rows.sum() == 801
        and not points.duplicated(["model", "score"]).any()
    )
    assert_isotonic(points, "model")


def test_calibration_handles_edge_case_and_empty_score_logs(spark, odd_dir, empty_dir):
    assert_isotonic(calibrate_scores(spark, odd_dir).toPandas(), "model_name")
    assert calibrate_scores(spark, empty_dir).collect() == []
