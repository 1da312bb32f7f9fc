"""Vectorized batch scoring for MLlib gradient-boosted trees.

MLlib builds, serializes and deserializes a vector object for every row, which costs more than
evaluating the trees. This module traverses each tree for a whole Arrow batch at once.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Tree(NamedTuple):
    """Arrays indexed by node ID. The right child is ``left + 1``; a leaf is its own left child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int


def build_batch_scorer(model: GBTRegressionModel) -> Callable[[Column], Column] | None:
    """Return an Arrow UDF that scores feature arrays, or None if any split is categorical."""
    debug_string = model.toDebugString
    if " in {" in debug_string:
        return None
    trees = list(map(_parse_tree, debug_string.split("  Tree ")[1:], model.treeWeights))
    num_features = model.numFeatures

    def tree_prediction(batch: pa.Array) -> pa.Array:
        return pa.array(
            _predict(
                trees, batch.flatten().to_numpy(zero_copy_only=False), num_features
            )
        )

    return arrow_udf(tree_prediction, "double")


def _parse_tree(described: str, weight: float) -> Tree:
    """Parse a tree from MLlib's debug string, which lists nodes in preorder at full precision."""
    nodes = _NODE_PATTERN.findall(described)
    feature, depth = np.zeros((2, len(nodes)), np.intp)
    threshold = np.full(len(nodes), np.inf)
    value = np.zeros(len(nodes))
    left = np.arange(len(nodes))
    stack = [0]
    next_id = 1
    for split_feature, split_threshold, prediction in nodes:
        node = stack.pop()
        if prediction:
            value[node] = weight * float(prediction)
        else:
            feature[node], threshold[node], left[node] = (
                int(split_feature),
                float(split_threshold),
                next_id,
            )
            depth[next_id : next_id + 2] = depth[node] + 1
            stack += [next_id + 1, next_id]
            next_id += 2
    return Tree(feature, threshold, left, value, int(depth.max()))


def _predict(trees: list[Tree], values: np.ndarray, num_features: int) -> np.ndarray:
    """Sum the tree predictions for each row of a flattened, row-major feature matrix."""
    if np.isnan(values).any():
        raise ValueError("A row to score lacks a feature")
    row_offsets = np.arange(0, len(values), num_features)
    predictions = np.zeros(len(row_offsets))
    for tree in trees:
        node = 0
        for _ in range(tree.depth):
            node = tree.left[node] + (
                values[row_offsets + tree.feature[node]] > tree.threshold[node]
            )
        predictions += tree.value[node]
    return predictions
