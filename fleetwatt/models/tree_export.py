"""Export histogram-based trees as a standard MLlib model for scoring, saving and loading."""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import SparkSession

from fleetwatt.models.histogram_trees import Node
from fleetwatt.sources import files, scratch

_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>,
        rawCount: long, gain: double, leftChild: int, rightChild: int,
        split: struct<
            featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


def to_mllib(
    spark: SparkSession,
    trees: list[list[Node]],
    edges: list[np.ndarray],
    regressor: GBTRegressor,
) -> GBTRegressionModel:
    """Write the trees and the regressor's params in MLlib's format and load them as a model."""
    regressor_params = {
        param.name: value for param, value in regressor.extractParamMap().items()
    }

    def build_metadata(class_name: str, params: dict, **extra_fields: int) -> str:
        header = {"uid": regressor.uid, "timestamp": 0, "sparkVersion": spark.version}
        content = {"paramMap": params, "defaultParamMap": {}, **extra_fields}
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                **header,
                **content,
            }
        )

    tree_metadata = build_metadata("DecisionTreeRegressionModel", {})
    tree_records = [
        (n, tree_metadata, regressor.getStepSize() if n else 1.0)
        for n in range(len(trees))
    ]
    # MLlib's trees after the first predict the gradient, which is twice the residual.
    node_records = [
        (n, _node_data(node_id, node, edges, scale=2 if n else 1))
        for n, tree in enumerate(trees)
        for node_id, node in enumerate(tree)
    ]
    model_metadata = build_metadata(
        "GBTRegressionModel",
        regressor_params,
        numFeatures=len(edges),
        numTrees=len(trees),
    )
    model_dir = scratch.create_scratch_folder(spark)
    files.write_text(
        spark, files.join(model_dir, "metadata", "part-00000"), model_metadata
    )
    tables = {
        "treesMetadata": (tree_records, _TREES_SCHEMA),
        "data": (node_records, _NODES_SCHEMA),
    }
    for name, (records, schema) in tables.items():
        df = spark.createDataFrame(spark.sparkContext.parallelize(records, 1), schema)
        df.write.parquet(files.join(model_dir, name))
    return GBTRegressionModel.load(model_dir)


def _node_data(node_id: int, node: Node, edges: list[np.ndarray], scale: int) -> tuple:
    """Build an MLlib node record. Impurity is set to zero; predictions and importances ignore it."""
    mean = scale * node.mean
    impurity_stats = [float(node.rows), node.rows * mean, node.rows * mean**2]
    common_fields = (node_id, mean, 0.0, impurity_stats, node.rows)
    if node.left is None:
        return (*common_fields, -1.0, -1, -1, (-1, [], -1))
    split = (node.feature, [float(edges[node.feature][node.last_bin])], -1)
    return (*common_fields, scale**2 * node.gain, node.left, node.left + 1, split)
