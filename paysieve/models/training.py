"""Train and compare model bundles on labelled payments."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.models.binning import select_training_columns
from paysieve.models.bundle import Bundle, Encoder
from paysieve.models.features import FeatureStatistics
from paysieve.models.key_profiles import KeyProfiles
from paysieve.models.learners import Learner
from paysieve.models.preprocessing import Preprocessor
from paysieve.operators import curves
from paysieve.operators.cleaning import high_value_cutoff
from paysieve.operators.splitting import SEED, TEST_SHARE, StratifiedSplit
from paysieve.session import map_concurrently, run_concurrently, create_small_dataframe
from paysieve.workspace import Staging, stage


def train(
    df: DataFrame,
    learners: Sequence[Learner],
    statistics: FeatureStatistics | None = None,
) -> list[Bundle]:
    """Fit one bundle per learner on ``df``, which should be deduplicated and materialized.

    Learners run concurrently, and those with the same feature set share a fitted preprocessor.
    """
    spark = df.sparkSession
    statistics = statistics or FeatureStatistics.fit(df)
    class_counts = statistics.profiles.classes
    class_counts.require_both()

    feature_sets = list(dict.fromkeys(learner.features for learner in learners))
    input_cols = [
        name
        for feature_set in feature_sets
        for name in (*feature_set.numeric, *feature_set.categorical)
    ]
    features_df = statistics.derive(df, input_cols, fall_back=False)

    def fit_bundle(learner: Learner) -> Bundle:
        preprocessor = preprocessors[learner.features]
        num_tasks = learner.tasks.count(
            class_counts.rows, spark.sparkContext.defaultParallelism
        )
        if learner.grows_trees:
            preprocessor = preprocessor.unscaled()
        classifier, objective = learner.fit(
            train_df, class_counts, preprocessor, num_tasks
        )
        encoder = Encoder(statistics, preprocessor)
        return Bundle(
            learner.name,
            encoder,
            classifier,
            class_counts.rows,
            train_tasks=num_tasks,
            objective=objective,
        )

    with Staging(spark) as staging:
        train_df = staging.compact_table(
            select_training_columns(features_df, input_cols)
        )
        preprocessors = dict(
            zip(feature_sets, Preprocessor.fit_each(train_df, feature_sets))
        )
        return map_concurrently(spark, fit_bundle, learners)


@dataclass(frozen=True)
class HoldOut:
    """Deduplicated, materialized payments and their train/test split."""

    rows: DataFrame
    split: StratifiedSplit

    @classmethod
    def of(
        cls,
        deduplicated_df: DataFrame,
        test_fraction: float = TEST_SHARE,
        seed: int = SEED,
    ) -> HoldOut:
        staged_df = stage(deduplicated_df)
        return cls(staged_df, StratifiedSplit.fit(staged_df, test_fraction, seed))

    @property
    def train_rows(self) -> DataFrame:
        return self.split.train(self.rows)

    @property
    def test_rows(self) -> DataFrame:
        return self.split.test(self.rows)

    @property
    def marked_rows(self) -> DataFrame:
        return self.split.mark(self.rows)

    def statistics(self) -> FeatureStatistics:
        """Fit key profiles on the training set and the high-value cutoff on the full cleaned table.

        The cutoff is the only statistic that test rows contribute to, and it does not use labels.
        """
        return FeatureStatistics(
            *run_concurrently(
                self.rows.sparkSession,
                lambda: KeyProfiles.fit(self.train_rows),
                lambda: high_value_cutoff(self.rows),
            )
        )

    def train(
        self, learners: Sequence[Learner], statistics: FeatureStatistics | None = None
    ) -> list[Bundle]:
        """Fit on the training set and record the split in each bundle."""
        bundles = train(self.train_rows, learners, statistics or self.statistics())
        return [replace(bundle, split=self.split) for bundle in bundles]


def compare_bundles(bundles: Sequence[Bundle], df: DataFrame) -> DataFrame:
    """Return one row of metrics per bundle, evaluated on ``df`` at its best-F1 threshold there."""
    if len({bundle.name for bundle in bundles}) < len(bundles):
        raise ValueError("bundles that are compared need different names")
    metrics_df = curves.evaluate(
        _score_bundles(bundles, df), ["model"]
    ).withColumnsRenamed({"scored_rows": "test_rows", "frauds": "test_frauds"})
    metrics_by_model = {row.model: row for row in metrics_df.collect()}
    results = [
        metrics_by_model.get(bundle.name, (bundle.name, 0, 0, *curves.EMPTY_METRICS))
        for bundle in bundles
    ]
    return create_small_dataframe(df.sparkSession, results, metrics_df.schema)


def with_tuned_thresholds(
    bundles: Sequence[Bundle], comparison_df: DataFrame
) -> list[Bundle]:
    """Return copies of the bundles with the thresholds selected by ``compare_bundles``."""
    thresholds = {row.model: row.threshold for row in comparison_df.collect()}
    return [replace(bundle, threshold=thresholds[bundle.name]) for bundle in bundles]


def _score_bundles(bundles: Sequence[Bundle], df: DataFrame) -> DataFrame:
    """Score ``df`` with each bundle, returning ``is_fraud``, ``model`` and ``score``.

    Consecutive bundles with the same preprocessor share a single encoding pass.
    """
    scored_dfs = []
    for _, group in groupby(bundles, lambda bundle: id(bundle.encoder.preprocessor)):
        group_bundles = list(group)
        scored_df = group_bundles[0].encoder.vectors(df)
        for i, bundle in enumerate(group_bundles):
            scored_df = bundle.score_vectors(scored_df, f"score_{i}")
        scores = (
            F.struct(
                F.lit(bundle.name).alias("model"), F.col(f"score_{i}").alias("score")
            )
            for i, bundle in enumerate(group_bundles)
        )
        scored_dfs.append(scored_df.select("is_fraud", F.inline(F.array(*scores))))
    return reduce(DataFrame.unionByName, scored_dfs)
