"""Model bundles: a fitted model, the state needed to score raw payments, and their persistence."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.errors import BundleNotFoundError
from paysieve.functions import csv_fields, metrics
from paysieve.models.features import FeatureStatistics
from paysieve.models.key_profiles import KeyProfiles
from paysieve.models.preprocessing import FEATURES, Preprocessor
from paysieve.operators.splitting import StratifiedSplit
from paysieve.schema import EXTRA_PREFIX
from paysieve.session import run_concurrently
from paysieve.sources.versions import VersionLog

Classifier = (
    LogisticRegressionModel | RandomForestClassificationModel | GBTClassificationModel
)

_CLASSIFIERS_BY_NAME = {
    model_class.__name__: model_class for model_class in Classifier.__args__
}


@dataclass(frozen=True)
class Encoder:
    """A fitted pipeline that transforms raw payments into feature vectors."""

    statistics: FeatureStatistics
    preprocessor: Preprocessor

    @property
    def extra_columns(self) -> list[str]:
        inputs = (*self.preprocessor.numeric, *self.preprocessor.categorical)
        return [
            column.name for column in inputs if column.name.startswith(EXTRA_PREFIX)
        ]

    def vectors(self, df: DataFrame, fall_back: Column | bool = True) -> DataFrame:
        """Add the ``features`` vector column. See ``KeyProfiles.attach`` for ``fall_back``."""
        return self.encode(df, fall_back).select(*df.columns, FEATURES)

    def encode(self, df: DataFrame, fall_back: Column | bool = True) -> DataFrame:
        """Add the feature vector like ``vectors``, but keep the intermediate columns.

        Missing extra columns are added as nulls, and numeric extras given as strings are parsed.
        """
        numeric_columns = [column.name for column in self.preprocessor.numeric]
        dtypes, extras = dict(df.dtypes), {}
        for name in self.extra_columns:
            if name not in dtypes:
                extras[name] = F.lit(None).cast(
                    "double" if name in numeric_columns else "string"
                )
            elif name in numeric_columns and dtypes[name] == "string":
                extras[name] = csv_fields.parse_amount(F.col(name))
        derived_df = self.statistics.derive(
            df.withColumns(extras), numeric_columns, fall_back
        )
        return self.preprocessor.transform(derived_df)


@dataclass(frozen=True)
class Bundle:
    """A fitted classifier with its encoder and training metadata.

    ``split`` defines the hold-out set excluded from training, or is None if all rows were used.
    ``objective`` is the final objective value of a newly fitted logistic model; it is not saved.
    """

    name: str
    encoder: Encoder
    classifier: Classifier
    train_rows: int
    threshold: float = metrics.DEFAULT_THRESHOLD
    split: StratifiedSplit | None = None
    train_tasks: int | None = None
    objective: float | None = None

    @property
    def spark(self) -> SparkSession:
        return self.encoder.preprocessor.vocabulary.sparkSession

    def score(self, df: DataFrame) -> DataFrame:
        """Add the fraud probability as a ``score`` column, without refitting anything."""
        return self.score_vectors(self.encoder.vectors(df)).drop(FEATURES)

    def score_vectors(self, vectors: DataFrame, name: str = "score") -> DataFrame:
        probability = vector_to_array("probability")[1]
        return self.classifier.transform(vectors).select(
            *vectors.columns, probability.alias(name)
        )

    def flag(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the bundle's ``threshold`` and the resulting ``predicted_fraud`` flag."""
        return self.score(df).withColumns(
            {
                "threshold": F.lit(self.threshold),
                "predicted_fraud": metrics.predicted_fraud(self.threshold),
            }
        )

    def save(self, folder: str) -> None:
        """Save a new version in ``folder``. The previous version is served until the commit."""
        log = VersionLog(self.spark, folder)
        subfolder = log.new_subfolder("bundles")
        path = f"{log.root}/{subfolder}"
        run_concurrently(
            self.spark,
            lambda: self.classifier.write()
            .session(self.spark)
            .save(f"{path}/classifier"),
            lambda: self.encoder.statistics.profiles.save(path),
            lambda: self.encoder.preprocessor.save(path),
        )
        log.commit(
            {
                "name": self.name,
                "path": subfolder,
                "classifier": type(self.classifier).__name__,
                "train_rows": self.train_rows,
                "train_tasks": self.train_tasks,
                "threshold": self.threshold,
                "high_value_cutoff": self.encoder.statistics.high_value_cutoff,
                "split": self.split and asdict(self.split),
            }
        )

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` has a committed bundle. Interrupted saves are ignored."""
        return VersionLog(spark, folder).version > 0

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Bundle:
        log = VersionLog(spark, folder)
        if not log.version:
            raise BundleNotFoundError(f"{folder} holds no complete model bundle")
        manifest = log.manifest
        path = f"{log.root}/{manifest['path']}"
        statistics = FeatureStatistics(
            KeyProfiles.load(spark, path), manifest["high_value_cutoff"]
        )
        reader = _CLASSIFIERS_BY_NAME[manifest["classifier"]].read().session(spark)
        return cls(
            manifest["name"],
            Encoder(statistics, Preprocessor.load(spark, path)),
            reader.load(f"{path}/classifier"),
            manifest["train_rows"],
            manifest["threshold"],
            manifest["split"] and StratifiedSplit(**manifest["split"]),
            manifest.get("train_tasks"),
        )
