"""Imputation, scaling and encoding, fitted on the training data.

Spark's built-in stages behave differently: ``Imputer`` uses an approximate median without
interpolation, ``StandardScaler`` divides by the sample standard deviation, and ``StringIndexer``
collects every category. Fitting is therefore done here, and MLlib only assembles the vectors.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from itertools import batched

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from paysieve.files import Folder
from paysieve.functions.amounts import standardize
from paysieve.functions.literals import number
from paysieve.models.features import FeatureSet
from paysieve.operators.lookups import Lookup, estimate_size_bytes
from paysieve.operators.ordering import with_row_index
from paysieve.operators.quantiles import exact_quantiles
from paysieve.session import run_concurrently, create_small_dataframe
from paysieve.sources.tables import publish_parquet

FEATURES = "features"
MISSING_CATEGORY = "Missing"
NUMERIC_PREFIX, CATEGORY_PREFIX = "num__", "cat__"
# Columns up to this cardinality are indexed with a map literal, which is faster than a join.
MOST_LISTED_CATEGORIES = 64

# With many more columns in one aggregate, Spark no longer compiles it into a single loop.
_MOMENT_COLUMNS = 7
_VOCABULARY = "vocabulary"
_SETTINGS = "preprocessor.json"
_VOCABULARY_SCHEMA = "block int, value string, count bigint, position bigint"
_SLOTS_SCHEMA = """slot int, feature string, fill_value double, mean_value double, std_value double,
    is_mode boolean, column_name string, value_rows bigint"""


@dataclass(frozen=True)
class NumericColumn:
    """A column's median, and its mean and population standard deviation after median imputation."""

    name: str
    median: float | None = None
    mean: float | None = None
    deviation: float | None = None
    value_rows: int = 0

    @classmethod
    def from_moments(cls, name: str, median: float | None, seen: Row) -> NumericColumn:
        """Derive post-imputation statistics from the non-null moments, avoiding a second scan."""
        if median is None:
            return cls(name)
        if seen.variance == 0:
            return cls(name, median, median, 0.0, seen.values)
        null_fraction = seen.nulls / (seen.nulls + seen.values)
        delta = median - seen.mean
        variance = (1 - null_fraction) * (seen.variance + null_fraction * delta * delta)
        return cls(
            name,
            median,
            seen.mean + null_fraction * delta,
            math.sqrt(variance),
            seen.values,
        )

    def filled(self) -> Column:
        return F.coalesce(F.col(self.name).cast("double"), number(self.median))

    def scaled(self) -> Column:
        """Return the imputed, standardised value, or null if all training values were null."""
        return standardize(self.filled(), self.mean, self.deviation)


@dataclass(frozen=True)
class CategoryColumn:
    """A categorical column's null fill value and its range of positions in the vocabulary."""

    name: str
    fill: str | None = None
    first_position: int = 0
    size: int = 0
    size_bytes: int = 0

    @property
    def index_name(self) -> str:
        return f"{self.name}_index"

    def filled(self) -> Column:
        return F.coalesce(self.name, F.lit(self.fill).cast("string"))


@dataclass(frozen=True)
class Preprocessor:
    """Assembles columns into a ``features`` vector, in one of two modes.

    By default, numeric columns are imputed and standardised. Categorical columns are imputed with
    the most frequent value and one-hot encoded in code point order; unseen categories encode as
    all zeros. With ``raw``, which suits boosted trees, numeric columns are only imputed, null
    categories become 'Missing', and each categorical column is a single unordered feature. In both
    modes, a numeric column that was entirely null in training yields 0.
    """

    numeric: Sequence[NumericColumn]
    categorical: Sequence[CategoryColumn]
    vocabulary: DataFrame
    raw: bool = False

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        raw: bool = False,
    ) -> Preprocessor:
        """Fit on ``train_df``, which is scanned several times and so should be materialized."""
        return cls.fit_each(
            train_df, [FeatureSet(tuple(numeric), tuple(categorical), raw)]
        )[0]

    @classmethod
    def fit_each(
        cls, train_df: DataFrame, feature_sets: Sequence[FeatureSet]
    ) -> list[Preprocessor]:
        """Fit one preprocessor per feature set, computing shared numeric statistics only once."""
        numeric = list(
            dict.fromkeys(
                name for feature_set in feature_sets for name in feature_set.numeric
            )
        )

        def fit_vocabulary(
            feature_set: FeatureSet,
        ) -> tuple[DataFrame, list[CategoryColumn]]:
            null_category = MISSING_CATEGORY if feature_set.raw else None
            return _fit_categories(train_df, feature_set.categorical, null_category)

        medians, moments, *vocabularies = run_concurrently(
            train_df.sparkSession,
            lambda: exact_quantiles(train_df, dict.fromkeys(numeric, 0.5)),
            lambda: _compute_moments(train_df, numeric),
            *(partial(fit_vocabulary, feature_set) for feature_set in feature_sets),
        )
        numeric_columns = {
            name: NumericColumn.from_moments(name, medians[name], moments[name])
            for name in numeric
        }
        return [
            cls(
                [numeric_columns[name] for name in feature_set.numeric],
                columns,
                vocabulary_df,
                feature_set.raw,
            )
            for feature_set, (vocabulary_df, columns) in zip(feature_sets, vocabularies)
        ]

    def __getitem__(self, name: str) -> NumericColumn | CategoryColumn:
        return {column.name: column for column in (*self.numeric, *self.categorical)}[
            name
        ]

    def unscaled(self) -> Preprocessor:
        """Return a copy without scaling. Scaling preserves order, so tree splits do not need it.

        Floating-point error in the mean depends on partitioning, and would otherwise decide the
        split direction for a value exactly halfway between two training values.
        """
        return replace(
            self, numeric=[replace(c, mean=0.0, deviation=1.0) for c in self.numeric]
        )

    def with_indices(self, rows: DataFrame) -> DataFrame:
        """Add ``<column>_index``: the imputed category's zero-based index, or null if unseen."""
        for block, column in enumerate(self.categorical):
            if block in self._listed:
                index = F.try_element_at(self._listed[block], column.filled())
                rows = rows.withColumn(column.index_name, index)
                continue
            indices_df = self.vocabulary.filter(F.col("block") == block).select(
                F.col("value").alias("_category"),
                (F.col("position") - column.first_position)
                .cast("int")
                .alias(column.index_name),
            )
            lookup = Lookup(indices_df, ["_category"], column.size_bytes)
            rows = lookup.join(rows.withColumn("_category", column.filled())).drop(
                "_category"
            )
        return rows

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the category indices and the ``features`` vector."""
        indexed_df = self.with_indices(rows)
        inputs_df = indexed_df.select("*", *self._parts)
        numeric_cols = [_part(column) for column in self.numeric]
        categorical_cols = [_part(column) for column in self.categorical if column.size]
        if categorical_cols and not self.raw:
            code_cols, categorical_cols = categorical_cols, [
                f"{name}_one_hot" for name in categorical_cols
            ]
            encoder = OneHotEncoder(inputCols=code_cols, outputCols=categorical_cols)
            inputs_df = encoder.fit(inputs_df).transform(inputs_df)
        assembler = VectorAssembler(
            inputCols=numeric_cols + categorical_cols, outputCol=FEATURES
        )
        return assembler.transform(inputs_df).select(*indexed_df.columns, FEATURES)

    def inputs(self, rows: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Select ``passthrough_cols``, then the unassembled numeric features and category codes."""
        features = [
            *self.numeric,
            *(column for column in self.categorical if column.size),
        ]
        return (
            self.with_indices(rows)
            .select("*", *self._parts)
            .select(*passthrough_cols, *map(_part, features))
        )

    @property
    def category_sizes(self) -> list[int]:
        """The training cardinality of each categorical column in ``inputs``."""
        return [column.size for column in self.categorical if column.size]

    def slot_of(self, name: str) -> Column:
        """Return the index of a categorical column's active one-hot slot in transformed rows."""
        column = self[name]
        return F.col(column.index_name) + (len(self.numeric) + column.first_position)

    def slots(self) -> DataFrame:
        """Return one row per vector slot, with its name, source column, fill value and scaling.

        ``value_rows`` counts the training rows with that ``category`` or, for a numeric slot,
        with a non-null value.
        """
        spark = self.vocabulary.sparkSession
        slot_rows = [
            (
                NUMERIC_PREFIX + c.name,
                c.median,
                c.mean,
                c.deviation,
                None,
                c.name,
                c.value_rows,
            )
            for c in self.numeric
        ]
        if self.raw:
            slot_rows += [
                (CATEGORY_PREFIX + c.name, None, None, None, None, c.name, None)
                for c in self.categorical
            ]
        slots_df = create_small_dataframe(
            spark, [(slot, *row) for slot, row in enumerate(slot_rows)], _SLOTS_SCHEMA
        )
        if self.raw:
            return slots_df

        block, value = F.col("block"), F.col("value")
        name = F.lit([column.name for column in self.categorical])[block]
        mode = F.lit([column.fill for column in self.categorical])[block]
        one_hot_df = self.vocabulary.select(
            (F.col("position") + len(self.numeric)).cast("int").alias("slot"),
            F.concat(F.lit(CATEGORY_PREFIX), name, F.lit("_"), value).alias("feature"),
            (value == mode).alias("is_mode"),
            name.alias("column_name"),
            F.col("count").alias("value_rows"),
            value.alias("category"),
        )
        return slots_df.unionByName(one_hot_df, allowMissingColumns=True)

    def save(self, folder: str) -> None:
        publish_parquet(self.vocabulary, folder, _VOCABULARY)
        settings = {
            "raw": self.raw,
            "numeric": [asdict(column) for column in self.numeric],
            "categorical": [asdict(column) for column in self.categorical],
        }
        settings_json = json.dumps(settings, indent=1)
        Folder(self.vocabulary.sparkSession, folder).write_text(
            _SETTINGS, settings_json
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Preprocessor:
        settings = json.loads(Folder(spark, folder).read_text(_SETTINGS))
        return cls(
            [NumericColumn(**column) for column in settings["numeric"]],
            [CategoryColumn(**column) for column in settings["categorical"]],
            spark.read.schema(_VOCABULARY_SCHEMA).parquet(f"{folder}/{_VOCABULARY}"),
            settings["raw"],
        )

    @cached_property
    def _listed(self) -> dict[int, Column]:
        """Category-to-index map literals for low-cardinality columns, keyed by vocabulary block."""
        small_blocks = [
            b
            for b, c in enumerate(self.categorical)
            if c.size <= MOST_LISTED_CATEGORIES
        ]
        # Collect as binary so that strings with invalid UTF-8 round-trip unchanged.
        categories_df = self.vocabulary.filter(
            F.col("block").isin(small_blocks)
        ).select("block", "position", F.col("value").cast("binary"))
        entries = defaultdict(list)
        for block, position, value in sorted(categories_df.collect()):
            index = position - self.categorical[block].first_position
            entries[block].append(f"string(X'{value.hex()}'), {index}")
        return {
            block: F.expr(f"map({', '.join(pairs)})")
            for block, pairs in entries.items()
        }

    @cached_property
    def _parts(self) -> list[Column]:
        """Expressions for the numeric features and category codes that make up the vector."""
        values = (
            column.filled() if self.raw else column.scaled() for column in self.numeric
        )
        exprs = [
            F.coalesce(v, F.lit(0.0)).alias(_part(c))
            for c, v in zip(self.numeric, values)
        ]
        for column in self.categorical:
            # For one-hot encoding, unseen values map to an extra last category, which the encoder
            # drops. Putting the cardinality in the metadata saves MLlib a scan.
            attribute = {"type": "nominal", "num_vals": column.size + (not self.raw)}
            code = F.coalesce(column.index_name, F.lit(float(column.size)))
            exprs.append(code.alias(_part(column), metadata={"ml_attr": attribute}))
        return exprs


def _part(column: NumericColumn | CategoryColumn) -> str:
    return f"_{column.name}_part"


def _compute_moments(train_df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    def aggregate_moments(value: Column) -> Column:
        return F.struct(
            (F.count("*") - F.count(value)).alias("nulls"),
            F.count(value).alias("values"),
            F.avg(value).alias("mean"),
            F.var_pop(value).alias("variance"),
        )

    moments = {}
    for names in batched(columns, _MOMENT_COLUMNS):
        moments |= zip(
            names,
            train_df.select(
                *(aggregate_moments(F.col(n).cast("double")) for n in names)
            ).first(),
        )
    return moments


def _fit_categories(
    train_df: DataFrame, columns: Sequence[str], null_category: str | None
) -> tuple[DataFrame, list[CategoryColumn]]:
    """Return the vocabulary, indexed across columns in code point order, and per-column stats."""
    categories = F.array(
        *(F.coalesce(name, F.lit(null_category).cast("string")) for name in columns)
    )
    counts_df = (
        train_df.select(F.posexplode(categories).alias("block", "value"))
        .filter(F.col("value").isNotNull())
        .groupBy("block", "value")
        .count()
    )
    vocabulary_df = with_row_index(counts_df, ["block", "value"], "position")
    summary_df = vocabulary_df.groupBy("block").agg(
        F.min_by("value", F.struct(-F.col("count"), "value")),
        F.min("position"),
        F.count("*"),
        estimate_size_bytes(vocabulary_df),
    )
    fitted_columns = [CategoryColumn(name, null_category) for name in columns]
    for block, mode, first_position, size, size_bytes in summary_df.collect():
        fill_value = null_category or mode
        fitted_columns[block] = CategoryColumn(
            columns[block], fill_value, first_position, size, size_bytes
        )
    return vocabulary_df, fitted_columns
