"""Tests for per-row storage and the number of data passes in training, on synthetic payments."""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from paysieve import workers
from paysieve.models import binning, boosting, newton, preprocessing
from paysieve.models.learners import WEIGHT, Boosting, Forest, Logistic, TaskSizing
from paysieve.models.training import train
from paysieve.models.trees import Tree
from paysieve.sources.tables import read_history
from paysieve.streaming import scoring
from tests import made_up

ROWS = 4000
MAX_BYTES_PER_ROW = 100
MAX_PASSES = 8


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng, history = random.Random(5), []
    for txn_id in range(ROWS):
        amount = round(rng.expovariate(0.01), 2)
        location = rng.randrange(9)
        ts = datetime(2024, 1, 1) + timedelta(seconds=rng.randrange(200 * 86_400))
        txn_type = rng.choice(["purchase", "refund", None])
        is_fraud = int(
            rng.random() < 0.05 + 0.3 * (location % 4 == 1) + 0.3 * (amount > 200)
        )
        history.append(
            (txn_id, ts, amount, rng.randrange(50), txn_type, f"P{location}", is_fraud)
        )
    tmp_dir = tmp_path_factory.mktemp("payments")
    feed = made_up.odd_feed()
    return made_up.write_tables(
        tmp_dir, card_transactions=history, transaction_feed=feed
    )


@pytest.fixture(scope="module")
def cached_per_row(spark, in_background):
    """Return a function that measures a job's peak cached bytes (memory and disk) per payment."""

    def get_rdd_sizes() -> dict[int, int]:
        storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {info.id(): info.memSize() + info.diskSize() for info in storage_info}

    def measure(job: Callable, *args, **kwargs) -> float:
        baseline, peak = get_rdd_sizes(), 0
        future = in_background(job, spark, *args, **kwargs)
        while not future.done():
            peak = max(
                peak,
                sum(size for k, size in get_rdd_sizes().items() if k not in baseline),
            )
            time.sleep(0.02)
        future.result()
        return peak / ROWS

    return measure


def test_split_maximizes_gini_decrease():
    counts = np.random.default_rng(0).integers(1, 50, (2, 6)).astype(float)
    weighted_counts = counts * [[1.0], [3.0]]
    tree = Tree()
    histogram = np.array([[[*counts, 0 * counts[0], counts[1]]]])
    tree.grow(
        binning.Bins([], [6], one_hot=False), np.array([[0]]), histogram, (1.0, 3.0)
    )

    def gini(*children: list[int]) -> float:
        class_totals = [weighted_counts[:, child].sum(axis=1) for child in children]
        return sum(2 * t.prod() / t.sum() for t in class_totals) / weighted_counts.sum()

    subsets = [[c for c in range(6) if mask >> c & 1] for mask in range(1, 63)]
    impurity = {
        tuple(left): gini(left, [c for c in range(6) if c not in left])
        for left in subsets
    }
    assert impurity[tuple(tree.splits[1].left)] == pytest.approx(min(impurity.values()))
    assert 2 * tree.splits[1].gain == pytest.approx(
        gini([*range(6)]) - min(impurity.values())
    )


def test_all_rows_are_binned_and_bootstrap_size_equals_row_count(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(binning, "EDGE_SAMPLE_ROWS", 100)
    monkeypatch.setattr(binning, "BLOCK_ROWS", 700)
    (bundle,) = train(read_history(spark, data_dir), [Forest(2)])
    roots = [tree._java_obj.rootNode() for tree in bundle.classifier.trees]
    assert [root.impurityStats().rawCount() for root in roots] == [ROWS, ROWS]


def test_boosted_trees_match_mllib_across_checkpoints(spark, data_dir, monkeypatch):
    monkeypatch.setattr(Boosting, "tasks", TaskSizing(overhead_rows=500, max_rows=ROWS))
    monkeypatch.setattr(binning, "BLOCK_ROWS", 700)
    monkeypatch.setattr(boosting, "CHECKPOINT_ROUNDS", 2)
    df = read_history(spark, data_dir)
    learner = Boosting(rounds=6, depth=4)
    (bundle,) = train(df, [learner])

    classes = bundle.encoder.statistics.profiles.classes
    vectors_df = bundle.encoder.vectors(df, False).withColumn(
        WEIGHT, learner.weight(classes)
    )
    mllib_model = learner.estimator(classes, bundle.encoder.preprocessor).fit(
        vectors_df
    )
    losses = [
        model.evaluateEachIteration(vectors_df)
        for model in (bundle.classifier, mllib_model)
    ]
    assert list(losses[0]) == pytest.approx(list(losses[1]), rel=1e-9)


@pytest.fixture
def passes(monkeypatch):
    """Count the passes over the training data for each logistic regression fit."""
    counts = Counter()
    original_total = newton.LogLoss.total

    def spy_total(loss, packed_rdd, coefficients):
        counts[packed_rdd.id()] += 1
        return original_total(loss, packed_rdd, coefficients)

    monkeypatch.setattr(newton.LogLoss, "total", spy_total)
    return counts


def test_newton_converges_to_lbfgs_optimum(spark, data_dir, monkeypatch):
    df = read_history(spark, data_dir)
    (newton_bundle,) = train(df, [Logistic()])
    monkeypatch.setattr(newton, "MOST_COEFFICIENTS", 0)
    (lbfgs_bundle,) = train(
        df, [Logistic(tolerance=1e-12)], newton_bundle.encoder.statistics
    )
    assert newton_bundle.objective == pytest.approx(lbfgs_bundle.objective, rel=1e-6)
    expected = lbfgs_bundle.classifier.coefficients.toArray()
    assert newton_bundle.classifier.coefficients.toArray() == pytest.approx(
        expected, abs=1e-3
    )


def test_training_for_stream_scoring_stays_within_max_passes(spark, data_dir, passes):
    scoring.stream_score_transactions(spark, data_dir)
    assert len(passes) == 2 and max(passes.values()) <= MAX_PASSES


def test_training_stores_only_label_features_and_row_hash(spark, data_dir, monkeypatch):
    stored_cols, original_fit = set(), Forest.fit

    def spy_fit(learner, df, *args):
        stored_cols.update(df.columns)
        return original_fit(learner, df, *args)

    monkeypatch.setattr(Forest, "fit", spy_fit)
    train(read_history(spark, data_dir), [Forest(1, 1)])
    feature_cols = {*Forest.features.numeric, *Forest.features.categorical}
    assert stored_cols - feature_cols == {"is_fraud", "_row_hash"}


def test_low_cardinality_indexing_gives_same_indices_without_join(
    spark, monkeypatch, capsys
):
    # Synthetic values: X'ff' and X'fe' are deliberately not valid UTF-8.
    train_values = "'a', 'a', 'A', 'a ', '', 'é', string(X'ff'), string(X'fe'), NULL"
    df = spark.sql(
        f"SELECT posexplode(array({train_values}, 'unseen')) AS (place, text)"
    )
    preprocessor = preprocessing.Preprocessor.fit(
        df.filter("place < 9"), ["place"], ["text"]
    )
    no_join_df = preprocessor.with_indices(df)
    no_join_df.explain()
    assert "Join" not in capsys.readouterr().out

    monkeypatch.setattr(preprocessing, "MOST_LISTED_CATEGORIES", 0)
    for indexed_df in (no_join_df, replace(preprocessor).with_indices(df)):
        indices = [
            index
            for _, index in sorted(indexed_df.select("place", "text_index").collect())
        ]
        assert indices == [2, 2, 1, 3, 0, 4, 6, 5, 2, None]
        assert indexed_df.dtypes == [*df.dtypes, ("text_index", "int")]


def test_numeric_columns_round_trip_through_python_as_single_array(spark, capsys):
    numeric_df = spark.range(50).selectExpr(
        "int(id % 2) AS label", "id", "id / 7 AS share"
    )
    workers.ship_library(spark)
    result_df = workers.map_numeric_batches(
        numeric_df, iter, "label int, id bigint, share double"
    )
    result_df.explain()
    assert re.search(r"MapInArrow .*\(row#\d+\)", capsys.readouterr().out)
    assert result_df.collect() == numeric_df.collect()


def test_every_learner_passes_single_column_to_map_in_arrow(
    spark, data_dir, monkeypatch
):
    df = read_history(spark, data_dir)
    column_counts = []
    original_map_in_arrow = type(df).mapInArrow

    def spy_map_in_arrow(input_df, *args):
        column_counts.append(len(input_df.columns))
        return original_map_in_arrow(input_df, *args)

    monkeypatch.setattr(type(df), "mapInArrow", spy_map_in_arrow)
    train(df, [Logistic(max_iterations=1), Forest(1, 1), Boosting(rounds=1, depth=1)])
    assert column_counts == [1, 1, 1]


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(file_uri).path) for file_uri in df.inputFiles()]


def test_quantiles_of_shared_numeric_features_are_computed_once(
    spark, data_dir, monkeypatch
):
    computed_cols = []
    original_quantiles = preprocessing.exact_quantiles

    def spy_quantiles(df, requested):
        computed_cols.extend(requested)
        return original_quantiles(df, requested)

    monkeypatch.setattr(preprocessing, "exact_quantiles", spy_quantiles)
    learners = [Forest(1, 1), Boosting(rounds=1, depth=1)]
    bundles = train(read_history(spark, data_dir), learners)
    assert sorted(computed_cols) == sorted(Boosting.features.numeric)
    for learner, bundle in zip(learners, bundles):
        preprocessor = bundle.encoder.preprocessor
        assert (
            tuple(column.name for column in preprocessor.numeric)
            == learner.features.numeric
        )
        assert (
            preprocessor["transaction_type"].fill == "Missing"
        ) == learner.features.raw


def test_blocks_preserve_all_rows_with_high_cardinality_and_empty_partitions(spark):
    df = spark.range(0, 25_000, 1, 1).selectExpr(
        "int(id % 7 = 0) AS is_fraud",
        "id % 5 AS n",
        "string(100 + id % 300) AS c",
        "2 * id AS _row_hash",
    )
    preprocessor = preprocessing.Preprocessor.fit(df, ["n"], ["c"], raw=True)
    bins = binning.Bins([np.arange(4.0)], [300], one_hot=False)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(binning, "BLOCK_ROWS", 12_000)
        blocks = bins.blocks(df, preprocessor, 4).collect()
    actual = Counter(
        (row_index >= block.first_fraud, *codes)
        for block in blocks
        for row_index, codes in enumerate(block.codes.T.tolist())
    )
    assert actual == Counter((n % 7 == 0, n % 5, n % 300) for n in range(25_000))
