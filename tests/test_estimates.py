"""Tests that approximate jobs stay within their documented error bounds."""

from __future__ import annotations

import math

import pytest

from paysieve.plans import estimates
from tests import brute_force
from tests.comparison import run_sql


@pytest.fixture(params=["larger_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def history(data_dir):
    sql = "SELECT *, strftime(transaction_date, '%Y-%m') AS year_month FROM card_transactions"
    return run_sql(sql, data_dir).to_pandas()


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir, history):
    valid_pdf = history.dropna(subset="amount")
    groups = {
        ("location", name): group.amount
        for name, group in valid_pdf.groupby("location")
    }
    groups["all", None] = valid_pdf.amount
    actual = estimates.approx_amount_quantiles(spark, data_dir).collect()

    assert len(actual) == len(groups)
    for scope, location, count, *values in actual:
        amounts = groups[scope, location]
        assert count == len(amounts) and values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            assert (amounts < value).sum() <= (quantile + 0.001) * count + 1
            assert (amounts <= value).sum() >= (quantile - 0.001) * count - 1


def test_approx_merchant_counts_are_within_five_percent(spark, data_dir, history):
    valid_pdf = history.dropna(subset=["year_month", "location", "merchant_id"])
    groups = dict(iter(valid_pdf.groupby(["year_month", "location"])))
    groups |= {(month, None): group for month, group in valid_pdf.groupby("year_month")}
    actual = estimates.approx_active_merchants(spark, data_dir).collect()

    assert len(actual) == len(groups)
    for month, location, *approx_counts in actual:
        group = groups[month, location]
        exact_counts = (
            group.merchant_id.nunique(),
            group.merchant_id[group.is_fraud == 1].nunique(),
        )
        for estimate, exact in zip(approx_counts, exact_counts):
            assert abs(estimate - exact) <= max(0.05 * exact, 3) and (
                estimate == 0
            ) == (exact == 0)


def test_top_fraud_merchants_include_all_above_share_threshold(
    spark, data_dir, history
):
    counts = history.merchant_id[history.is_fraud == 1].value_counts()
    for share in (0.005, 0.05):
        expected = [
            (m, n, counts.sum()) for m, n in counts.items() if n >= share * counts.sum()
        ]
        actual = estimates.approx_top_fraud_merchants(spark, data_dir, share).collect()
        assert sorted(actual) == sorted(expected) != []


def test_approx_score_metrics_are_close_to_exact_values(strained, data_dir):
    score_log = run_sql("FROM deployed_scores", data_dir).to_pandas().dropna()
    metrics_df = estimates.approx_score_metrics(strained, data_dir)
    actual = {row.model_name: row for row in metrics_df.collect()}

    assert set(actual) == set(score_log.model_name)
    for name, group in score_log.groupby("model_name"):
        row, labels, scores = (
            actual[name],
            group.is_fraud.to_numpy(),
            group.score.to_numpy(),
        )
        assert (row.scored_rows, row.frauds) == (len(group), labels.sum())
        best_f1 = brute_force.f1_score(
            labels, scores, brute_force.best_threshold(labels, scores)
        )
        assert row.f1_score == pytest.approx(best_f1, abs=0.01)
        if 0 < row.frauds < row.scored_rows:
            assert row.roc_auc == pytest.approx(
                brute_force.roc_auc(labels, scores), abs=0.005
            )
            assert (
                abs(row.pr_auc - brute_force.average_precision(labels, scores)) <= 0.01
            )
        else:
            assert row.roc_auc is None and (row.pr_auc is None) == (row.frauds == 0)


def test_stable_split_keeps_ids_together_and_covers_every_group(
    spark, data_dir, history
):
    split_pdf = estimates.approx_stratified_split(spark, data_dir).toPandas()
    assert len(split_pdf) == len(history.drop_duplicates())
    assert split_pdf.groupby("transaction_id").is_test.nunique().max() == 1
    for group_key in (
        "is_fraud",
        "location",
        split_pdf.transaction_date.dt.to_period("M"),
    ):
        for _, group in split_pdf.groupby(group_key):
            test_flags = group.groupby("transaction_id").is_test.first()
            assert abs(test_flags.mean() - 0.2) <= 2 / math.sqrt(len(test_flags))


@pytest.mark.parametrize("name", estimates.__all__)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert getattr(estimates, name)(spark, empty_dir).collect() == []
