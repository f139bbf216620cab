"""Hyperparameters and training for three class-weighted classifiers that produce MLlib models."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from typing import ClassVar, NamedTuple

from pyspark.ml import classification
from pyspark.sql import Column, DataFrame

from paysieve.models import mllib_models, newton
from paysieve.models.binning import Bins, compute_max_bins
from paysieve.models.boosting import fit_boosted_trees
from paysieve.models.bundle import Classifier
from paysieve.models.features import BOOSTING, SERVING, STANDARD, FeatureSet
from paysieve.models.forest import grow_forest
from paysieve.models.preprocessing import FEATURES, Preprocessor
from paysieve.models.weights import ClassCounts
from paysieve.operators.splitting import SEED

WEIGHT = "weight"
_COLUMNS = {"featuresCol": FEATURES, "labelCol": "is_fraud", "weightCol": WEIGHT}


class FitResult(NamedTuple):
    classifier: Classifier
    objective: float | None = None


@dataclass(frozen=True)
class TaskSizing:
    """Partition sizing for training data, which is scanned by one job per iteration or tree level.

    Scheduling a task costs as much as processing ``overhead_rows`` rows, so the runtime of t tasks
    is t * overhead_rows + rows / t. ``max_rows`` is the most rows that fit in one task's memory. A
    forest samples per partition, so its task count must not depend on the cluster. With
    ``whole_waves``, a count above the number of cores is replaced by the smallest multiple of the
    core count that respects ``max_rows``, which keeps all cores evenly loaded.
    """

    overhead_rows: int
    max_rows: int
    whole_waves: bool = False

    def count(self, num_rows: int, cores: int = 1) -> int:
        min_tasks = math.ceil(num_rows / self.max_rows)
        num_tasks = max(min_tasks, math.ceil(math.sqrt(num_rows / self.overhead_rows)))
        return (
            cores * math.ceil(min_tasks / cores)
            if self.whole_waves and num_tasks > cores
            else num_tasks
        )


@dataclass(frozen=True)
class Logistic:
    """L2-regularised logistic regression, minimising ``0.5 * ||w||^2 + c * weighted log loss``."""

    c: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-6
    features: FeatureSet = STANDARD

    name: ClassVar[str] = "LogisticRegression"
    grows_trees: ClassVar[bool] = False
    tasks: ClassVar[TaskSizing] = TaskSizing(overhead_rows=30_000, max_rows=2_000_000)

    def weight(self, classes: ClassCounts) -> Column:
        return classes.balanced_weight()

    def estimator(
        self, classes: ClassCounts, preprocessor: Preprocessor
    ) -> classification.LogisticRegression:
        # MLlib divides the loss by the total weight, and balanced weights sum to the row count.
        return classification.LogisticRegression(
            regParam=1 / (self.c * classes.rows),
            maxIter=self.max_iterations,
            tol=self.tolerance,
            standardization=False,
            **_COLUMNS,
        )

    def fit(
        self,
        df: DataFrame,
        classes: ClassCounts,
        preprocessor: Preprocessor,
        num_tasks: int,
    ) -> FitResult:
        """Fit with Newton's method, falling back to MLlib's L-BFGS if the Hessian is too large."""
        estimator = self.estimator(classes, preprocessor)
        loss = newton.LogLoss.of(preprocessor, classes, self.c)
        if loss.size > newton.MOST_COEFFICIENTS:
            vectors = (
                preprocessor.transform(df)
                .select("is_fraud", FEATURES)
                .coalesce(num_tasks)
            )
            model = estimator.fit(vectors.withColumn(WEIGHT, self.weight(classes)))
            return FitResult(
                model, model.summary.objectiveHistory[-1] * self.c * classes.rows
            )
        (intercept, *coefficients), objective = newton.fit_coefficients(
            df, classes.rows, preprocessor, loss, self.max_iterations, self.tolerance
        )
        model = mllib_models.build_logistic_model(
            df.sparkSession, estimator, intercept, coefficients
        )
        return FitResult(model, objective)


@dataclass(frozen=True)
class Forest:
    """Random forest with bootstrap sampling and Gini splits over sqrt(slots) random feature slots.

    Each additional level costs another pass over the data and doubles the split statistics.
    """

    trees: int = 300
    max_depth: int = 6
    seed: int = SEED
    features: FeatureSet = STANDARD

    name: ClassVar[str] = "RandomForest"
    grows_trees: ClassVar[bool] = True
    tasks: ClassVar[TaskSizing] = TaskSizing(overhead_rows=12_000, max_rows=1_000_000)

    def weight(self, classes: ClassCounts) -> Column:
        return classes.balanced_weight()

    def estimator(
        self, classes: ClassCounts, preprocessor: Preprocessor
    ) -> classification.RandomForestClassifier:
        return classification.RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            seed=self.seed,
            impurity="gini",
            featureSubsetStrategy="sqrt",
            bootstrap=True,
            **_COLUMNS,
        )

    def fit(
        self,
        df: DataFrame,
        classes: ClassCounts,
        preprocessor: Preprocessor,
        num_tasks: int,
    ) -> FitResult:
        bins = Bins.fit(df, preprocessor, classes.rows, classes.balanced)
        blocks = bins.blocks(df, preprocessor, num_tasks)
        trees = grow_forest(
            blocks, bins, classes.balanced, self.trees, self.max_depth, self.seed
        )
        estimator = self.estimator(classes, preprocessor)
        return FitResult(
            mllib_models.build_forest_model(df.sparkSession, estimator, bins, trees)
        )


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with log loss, treating categorical features as unordered.

    All features share one bin limit, so a cardinality above 32 also gives numeric features more bins.
    """

    rounds: int = 300
    depth: int = 6
    learning_rate: float = 0.05
    min_rows_per_leaf: int = 20
    seed: int = SEED
    features: FeatureSet = BOOSTING

    name: ClassVar[str] = "GradientBoostedTrees"
    grows_trees: ClassVar[bool] = True
    tasks: ClassVar[TaskSizing] = TaskSizing(
        15_000, max_rows=4_000_000, whole_waves=True
    )

    def weight(self, classes: ClassCounts) -> Column:
        return classes.ratio_weight()

    def estimator(
        self, classes: ClassCounts, preprocessor: Preprocessor
    ) -> classification.GBTClassifier:
        return classification.GBTClassifier(
            maxIter=self.rounds,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            minInstancesPerNode=self.min_rows_per_leaf,
            seed=self.seed,
            lossType="logistic",
            maxBins=compute_max_bins(preprocessor),
            **_COLUMNS,
        )

    def fit(
        self,
        df: DataFrame,
        classes: ClassCounts,
        preprocessor: Preprocessor,
        num_tasks: int,
    ) -> FitResult:
        spark = df.sparkSession
        tree_weights = [1.0] + [self.learning_rate] * (self.rounds - 1)
        bins = Bins.fit(df, preprocessor, classes.rows, classes.ratio)
        blocks = bins.blocks(df, preprocessor, num_tasks)
        trees = fit_boosted_trees(
            spark,
            blocks,
            bins,
            classes,
            tree_weights,
            self.depth,
            self.min_rows_per_leaf,
        )
        estimator = self.estimator(classes, preprocessor)
        return FitResult(
            mllib_models.build_boosted_model(
                spark, estimator, bins, trees, tree_weights
            )
        )


Learner = Logistic | Forest | Boosting

ALL_LEARNERS: tuple[Learner, ...] = (Logistic(), Forest(), Boosting())
LEARNERS_BY_NAME = {learner.name: learner for learner in ALL_LEARNERS}


def override_learner(
    default: Learner, name: str | None = None, depth: int | None = None
) -> Learner:
    """Override the type or depth of a job's ``default`` learner. Depth applies only to trees."""
    learner = LEARNERS_BY_NAME[name] if name and name != default.name else default
    if default.features == SERVING:
        learner = replace(learner, features=replace(SERVING, raw=learner.features.raw))
    depth_field = {Forest: "max_depth", Boosting: "depth"}.get(type(learner))
    return (
        replace(learner, **{depth_field: depth}) if depth_field and depth else learner
    )
