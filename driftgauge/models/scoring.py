"""Vectorised batch inference for a fitted random forest.

MLlib scores one row at a time by traversing linked node objects. The forest is far larger than the CPU cache, so
traversal is memory-bound. Here each sub-forest is flattened into four arrays, and a block of rows traverses all its
trees at once. Comparisons and sums follow MLlib's order, so the predictions are bit-for-bit identical.
"""

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a split or leaf node in MLlib's `toDebugString`, which lists nodes in preorder and at full precision.
_TREE_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
_ROWS_PER_BLOCK = 256


def _flatten_trees(subforest: RandomForestRegressionModel) -> tuple[np.ndarray, ...]:
    """Return arrays of each node's feature index, threshold, left child index and leaf value.

    Roots come first, and each right child directly follows its left sibling. Leaves point to themselves.
    """
    nodes = _TREE_NODE_PATTERN.findall(subforest.toDebugString)
    n_allocated = subforest.getNumTrees
    if len(nodes) != subforest.totalNumNodes:
        raise ValueError(
            "the forest has nodes that are neither leaves nor splits at a threshold"
        )
    features = np.zeros(len(nodes), np.intp)
    thresholds = np.full(len(nodes), np.inf)
    left_children = np.arange(len(nodes))
    values = np.zeros(len(nodes))
    stack = list(reversed(range(n_allocated)))
    for feature, threshold, value in nodes:
        node_id = stack.pop()
        if value:
            values[node_id] = float(value)
        else:
            features[node_id], thresholds[node_id], left_children[node_id] = (
                int(feature),
                float(threshold),
                n_allocated,
            )
            stack += [n_allocated + 1, n_allocated]
            n_allocated += 2
    return features, thresholds, left_children, values


def build_forest_predictor(
    subforests: Sequence[RandomForestRegressionModel],
) -> Callable[[Column], Column]:
    """Build a UDF that averages the predictions of all trees. Feature values must be finite and in training order."""
    flattened = [
        (subforest.getNumTrees, _flatten_trees(subforest)) for subforest in subforests
    ]
    total_trees = sum(n_trees for n_trees, _ in flattened)

    # Nested functions are pickled by value, so executors do not need this package installed.
    def predict_subforest(
        block: np.ndarray, n_trees: int, nodes: tuple[np.ndarray, ...]
    ) -> np.ndarray:
        features, thresholds, left_children, values = nodes
        row_offsets = np.arange(0, block.size, block.shape[1])
        node_ids = np.arange(n_trees).repeat(len(block)).reshape(n_trees, -1)
        while not np.array_equal(left_ids := left_children.take(node_ids), node_ids):
            node_ids = left_ids + (
                block.take(features.take(node_ids) + row_offsets)
                > thresholds.take(node_ids)
            )
        return sum(values.take(node_ids)) / n_trees

    @F.arrow_udf("double")
    def predict_batch(batch: pa.Array) -> pa.Array:
        totals = np.zeros(len(batch))
        for start in range(0, len(batch), _ROWS_PER_BLOCK):
            block_rows = batch.slice(start, _ROWS_PER_BLOCK)
            block = (
                block_rows.flatten()
                .to_numpy()
                .astype(np.float64)
                .reshape(len(block_rows), -1)
            )
            for n_trees, nodes in flattened:
                totals[start : start + len(block_rows)] += (
                    predict_subforest(block, n_trees, nodes) * n_trees
                )
        return pa.array(totals / total_trees)

    return predict_batch
