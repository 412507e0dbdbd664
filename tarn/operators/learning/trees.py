"""Exact regression trees, one per key and target (Breiman et al. 1984).

MLlib fits one tree per job, on binned values and without a limit on leaves. Class boundaries
need thousands of small trees with exact thresholds, so each key's trees are fitted in one task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarn.functions.numbers import snap_to_zero, literal, rounded
from tarn.operators.frames import aggregate, derive, repartition_across_cores
from tarn.operators.groups import apply_per_group

# Gains (reductions in squared error) tie within this tolerance, and a split's gain must exceed it.
GAIN_TOLERANCE = 1e-8
# The root is 1, and the children of node n are 2n and 2n + 1.
NODE_NUMBER = "int(conv(translate(node_path, 'TLR', '101'), 2, 10))"

_NODE_SCHEMA = """target string, node_path string, feature string, threshold double, n_rows bigint,
    n_left bigint, gain double, mean_value double, mse double"""


@dataclass(frozen=True)
class TreeLimits:
    """Stopping criteria for a tree. By default it grows until no split reduces the error."""

    max_depth: float = math.inf
    max_leaves: float = math.inf
    min_rows_to_split: int = 2
    min_rows_per_leaf: int = 1


class _Split(NamedTuple):
    gain: float
    feature: int
    threshold: float
    left: np.ndarray
    right: np.ndarray


class _Node(NamedTuple):
    target: str
    node_path: str
    n_rows: int
    mean_value: float
    mse: float
    feature: str | None = None
    threshold: float | None = None
    n_left: int | None = None
    gain: float | None = None


def _best_split(
    x: np.ndarray, residuals: np.ndarray, rows: np.ndarray, min_leaf: int
) -> _Split | None:
    """Find the best split of `rows`, breaking ties by first feature, then lowest threshold.

    `x` has shape (n_features, n_rows).
    """
    size = len(rows)
    if size < 2 * min_leaf:
        return None
    values = x[:, rows]
    order = values.argsort(axis=1, kind="stable")
    values.sort(axis=1)
    n_left = np.arange(min_leaf, size - min_leaf + 1)
    gains = residuals[order].cumsum(axis=1)[:, n_left - 1] ** 2 * (
        size / (n_left * (size - n_left))
    )
    gains[(values[:, n_left - 1] == values[:, n_left]) | (gains <= GAIN_TOLERANCE)] = -1
    best_gain = gains.max()
    if best_gain < 0:
        return None
    feature, idx = divmod(
        int((gains >= best_gain - GAIN_TOLERANCE).argmax()), len(n_left)
    )
    split_pos = n_left[idx]
    ordered = rows[order[feature]]
    threshold = (values[feature, split_pos - 1] + values[feature, split_pos]) / 2
    return _Split(
        gains[feature, idx],
        feature,
        threshold,
        ordered[:split_pos],
        ordered[split_pos:],
    )


def _grow(
    x: np.ndarray,
    y: np.ndarray,
    target: str,
    features: Sequence[str],
    limits: TreeLimits,
) -> list[_Node]:
    """Grow a tree best-first: split the highest-gain leaf next, taking the shallowest on ties."""
    nodes, splits = {}, {}

    def add_leaf(path: str, rows: np.ndarray) -> None:
        mean = y[rows].sum() / len(rows)
        residuals = y[rows] - mean
        nodes[path] = _Node(
            target, path, len(rows), mean, residuals @ residuals / len(rows)
        )
        if len(path) <= limits.max_depth and len(rows) >= limits.min_rows_to_split:
            if split := _best_split(x, residuals, rows, limits.min_rows_per_leaf):
                splits[path] = split

    add_leaf("T", np.lexsort((y, *x)))
    while splits and (len(nodes) + 1) // 2 < limits.max_leaves:
        cutoff = max(split.gain for split in splits.values()) - GAIN_TOLERANCE
        path = min(
            (p for p, s in splits.items() if s.gain >= cutoff),
            key=lambda p: (len(p), p),
        )
        gain, feature, threshold, left, right = splits.pop(path)
        nodes[path] = nodes[path]._replace(
            feature=features[feature], threshold=threshold, n_left=len(left), gain=gain
        )
        add_leaf(path + "L", left)
        add_leaf(path + "R", right)
    return list(nodes.values())


def _fit_group(
    models: Sequence[tuple[str, Sequence[str]]],
    limits: TreeLimits,
    key: dict,
    rows: pa.Table,
) -> dict:
    nodes = []
    for target, features in models:
        values = np.array(
            [rows[column].to_numpy() for column in (target, *features)], dtype=float
        )
        complete = values[:, ~np.isnan(values).any(axis=0)]
        if complete.size:
            nodes.extend(_grow(complete[1:], complete[0], target, features, limits))
    return dict(zip(_Node._fields, zip(*nodes)))


def fit_trees(
    df: DataFrame,
    keys: Sequence[str],
    models: Sequence[tuple[str, Sequence[str]]],
    limits: TreeLimits,
) -> DataFrame:
    """Fit a tree per key and (target, features) on complete rows and return one row per node.

    `node_path` is T for the root, to which children append L or R. A threshold is the midpoint of
    adjacent values, and lower values go left. For leaves, `feature`, `threshold`, `n_left` and
    `gain` are NULL. `n_rows`, `mean_value` and `mse` summarize the node's target values.
    """
    models = [(target, sorted(features)) for target, features in models]
    columns = {column for target, features in models for column in (target, *features)}
    partitioned = repartition_across_cores(df.select(*keys, *sorted(columns)), keys)
    nodes = apply_per_group(
        partitioned, keys, partial(_fit_group, models, limits), _NODE_SCHEMA
    )
    return derive(
        nodes,
        **{name: snap_to_zero(name) for name in ("threshold", "mean_value", "mse")},
    )


def predict_from_nodes(
    df: DataFrame,
    keys: Sequence[str],
    models: Sequence[tuple[str, Sequence[str]]],
    nodes: DataFrame,
) -> DataFrame:
    """Return one prediction per row and `target`, where a tree exists and no feature is NULL.

    `nodes` has the keys, `target`, `node_no` as in `NODE_NUMBER`, `feature`, `threshold` and
    `mean_value`. Adds the leaf's `node_no`, its `prediction`, and the row's `observed` value.
    """
    stack_args = ", ".join(
        f"{literal(target)}, {target}, map({', '.join(f'{literal(f)}, {f}' for f in features)})"
        for target, features in models
    )
    stacked = df.selectExpr(
        "*", f"stack({len(models)}, {stack_args}) AS (target, observed, _values)"
    )
    complete = stacked.filter("forall(map_values(_values), value -> value IS NOT NULL)")
    entry = "struct(node_no, struct(feature, threshold, mean_value))"
    trees = aggregate(
        nodes, [*keys, "target"], _tree=f"map_from_entries(collect_list({entry}))"
    )
    goes_right = f"{rounded('_values[_tree[node].feature]')} > {rounded('_tree[node].threshold')}"
    # A leaf's threshold is NULL, so traversal stays at the leaf for the remaining levels.
    levels = "sequence(1, length(bin(array_max(map_keys(_tree)))))"
    leaf = f"aggregate({levels}, 1, (node, level) -> coalesce(2 * node + int({goes_right}), node))"
    routed = derive(complete.join(trees, [*keys, "target"]), node_no=leaf)
    return derive(routed, prediction="_tree[node_no].mean_value").drop(
        "_values", "_tree"
    )
