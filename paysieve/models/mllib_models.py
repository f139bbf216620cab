"""Convert custom-trained models to MLlib models for scoring and saving, via MLlib's save format."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.ml import Model, classification
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.ml.param import Params
from pyspark.sql import DataFrame, Row, SparkSession

from paysieve.files import Folder
from paysieve.models.binning import Bins
from paysieve.models.trees import Node, Split, Tree
from paysieve.session import create_small_dataframe
from paysieve.workspace import Staging

# The Spark version whose format is written. Later versions use it to decide how to load the model.
_FORMAT_VERSION = "4.1.0"
_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""
# The Gini impurity of a binary label is twice its variance.
_GINI_PER_VARIANCE = 2


def build_logistic_model(
    spark: SparkSession, params: Params, intercept: float, coefficients: Sequence[float]
) -> classification.LogisticRegressionModel:
    model_row = Row(
        numClasses=2,
        numFeatures=len(coefficients),
        interceptVector=Vectors.dense([intercept]),
        coefficientMatrix=DenseMatrix(
            1, len(coefficients), coefficients, isTransposed=True
        ),
        isMultinomial=False,
    )
    df = spark.createDataFrame(spark.sparkContext.parallelize([model_row], 1))
    df = df.withColumns({name: df[name].cast("int") for name in df.columns[:2]})
    return _load_model(
        spark, classification.LogisticRegressionModel, params, {"data": df}, {}
    )


def build_forest_model(
    spark: SparkSession, params: Params, bins: Bins, trees: Sequence[Tree]
) -> classification.RandomForestClassificationModel:
    def get_node_stats(node: Node, gain: float) -> dict:
        return {
            "prediction": float(node.mean > 0.5),
            "impurity": _GINI_PER_VARIANCE * node.mean * (1 - node.mean),
            "impurityStats": [node.weight - node.total, node.total],
            "gain": _GINI_PER_VARIANCE * gain,
        }

    tree_class = "classification.DecisionTreeClassificationModel"
    tables = _build_tree_tables(
        spark, tree_class, bins, trees, [1.0] * len(trees), get_node_stats
    )
    dimensions = {
        "numFeatures": len(bins.slots),
        "numClasses": 2,
        "numTrees": len(trees),
    }
    return _load_model(
        spark,
        classification.RandomForestClassificationModel,
        params,
        tables,
        dimensions,
    )


def build_boosted_model(
    spark: SparkSession,
    params: Params,
    bins: Bins,
    trees: Sequence[Tree],
    tree_weights: Sequence[float],
) -> classification.GBTClassificationModel:
    """Build a GBT model. Node impurity is left at 0, as scores and importances do not use it."""

    def get_node_stats(node: Node, gain: float) -> dict:
        moments = [node.weight, node.total, node.total * node.mean]
        return {
            "prediction": node.mean,
            "impurity": 0.0,
            "impurityStats": moments,
            "gain": gain,
        }

    tree_class = "regression.DecisionTreeRegressionModel"
    tables = _build_tree_tables(
        spark, tree_class, bins, trees, tree_weights, get_node_stats
    )
    dimensions = {"numFeatures": len(bins.slots), "numTrees": len(trees)}
    return _load_model(
        spark, classification.GBTClassificationModel, params, tables, dimensions
    )


def _build_tree_tables(
    spark: SparkSession,
    tree_class: str,
    bins: Bins,
    trees: Sequence[Tree],
    tree_weights: Sequence[float],
    get_node_stats: Callable[[Node, float], dict],
) -> dict[str, DataFrame]:
    tree_rows = [
        (i, _build_metadata(tree_class, {}, {}), weight)
        for i, weight in enumerate(tree_weights)
    ]
    node_rows = [
        (i, node)
        for i, tree in enumerate(trees)
        for node in _serialize_nodes(bins, tree, get_node_stats)
    ]
    return {
        "treesMetadata": create_small_dataframe(spark, tree_rows, _TREES_SCHEMA),
        "data": create_small_dataframe(spark, node_rows, _NODES_SCHEMA),
    }


def _serialize_nodes(
    bins: Bins, tree: Tree, get_node_stats: Callable[[Node, float], dict]
) -> Iterator[dict]:
    # A node ID's bits encode its path, so sorting by them gives the preorder that MLlib expects.
    mllib_ids = {
        node_id: mllib_id
        for mllib_id, node_id in enumerate(sorted(tree.nodes, key=bin))
    }
    for node_id, mllib_id in mllib_ids.items():
        split = tree.splits.get(node_id)
        split_data = _split_values(bins, split) if split else (-1, [], -1)
        yield get_node_stats(tree.nodes[node_id], split.gain if split else 0.0) | {
            "id": mllib_id,
            "rawCount": int(tree.nodes[node_id].rows),
            "leftChild": mllib_ids.get(2 * node_id, -1),
            "rightChild": mllib_ids.get(2 * node_id + 1, -1),
            "split": split_data,
        }


def _split_values(bins: Bins, split: Split) -> tuple[int, list[float], int]:
    slot = bins.slots[split.slot]
    if slot.unordered:
        return split.slot, split.left, bins.sizes[slot.column]
    threshold = bins.edges[slot.column][split.left] if slot.category is None else 0.5
    return split.slot, [threshold], -1


def _build_metadata(
    class_name: str, param_map: dict, dimensions: dict[str, int]
) -> str:
    metadata = {
        "class": f"org.apache.spark.ml.{class_name}",
        "timestamp": 0,
        "sparkVersion": _FORMAT_VERSION,
        "uid": f"model_{uuid.uuid4().hex}",
        "paramMap": param_map,
        "defaultParamMap": {},
    }
    return json.dumps(metadata | dimensions)


def _load_model(
    spark: SparkSession,
    model_class: type[Model],
    params: Params,
    tables: dict[str, DataFrame],
    dimensions: dict[str, int],
) -> Model:
    param_map = {param.name: value for param, value in params.extractParamMap().items()}
    with Staging(spark) as staging:
        metadata = _build_metadata(
            f"classification.{model_class.__name__}", param_map, dimensions
        )
        Folder(spark, staging.path).write_text("metadata/part-00000", metadata)
        for name, df in tables.items():
            df.write.parquet(f"{staging.path}/{name}")
        return model_class.read().session(spark).load(staging.path)
