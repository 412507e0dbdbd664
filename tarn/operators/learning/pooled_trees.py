"""Exact regression trees fitted on all rows of a table of any size.

Each level takes two passes, shared by all trees. The first aggregates the rows into a histogram per
leaf and feature. That gives the gain of every split on a bin boundary, and an upper bound on the
gain of any split within a bin. The second pass searches only the bins whose bound reaches the best
gain: each is sorted independently, with running sums offset by the totals of the preceding bins.

Every midpoint between adjacent values is therefore a candidate, yet few rows are shuffled, no task
sorts more than one bin, and the driver collects only histograms, whose size is set by parameters.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tarn.functions.numbers import snap_to_zero, long_array, rounded
from tarn.functions.statistics import count_below
from tarn.functions.windows import RUNNING_FRAME, over_clause
from tarn.operators.frames import aggregate, broadcast_if_small, derive, create_small_df
from tarn.operators.learning.trees import GAIN_TOLERANCE, TreeLimits
from tarn.session import checkpoint, get_parallelism

# Gains tie within this fraction of the root's squared error, as large float sums are inexact.
RELATIVE_TOLERANCE = 1e-9
MIN_BINS = 256

_BIN_KEYS = ["leaf", "feature", "bin"]
_CANDIDATE_BIN_SCHEMA = """leaf int, feature int, bin int, n_before bigint, sum_before double, next_value double,
    n_all bigint, sum_all double, tolerance double"""
_NODE_SCHEMA = """tree_no int, fold int, node_no int, target string, first_size int, last_size int,
    feature string, threshold double, n_left bigint, gain double"""


class _Split(NamedTuple):
    feature: int
    last_left: float
    threshold: float
    gain: float
    n_left: int
    # Offset of each child's mean from the parent node's mean.
    left_shift: float
    right_shift: float


@dataclass(eq=False)
class _Tree:
    """Training state of one tree. The root is node 1, and the children of n are 2n and 2n + 1."""

    number: int
    target: str
    features: Sequence[str]
    fold: int | None
    centres: dict[int, float] = field(default_factory=dict)
    tolerance: float = GAIN_TOLERANCE
    best: dict[int, _Split | None] = field(default_factory=dict)

    @property
    def is_complete(self) -> str:
        return " AND ".join(
            f"{name} IS NOT NULL" for name in (self.target, *self.features)
        )

    @property
    def is_training(self) -> str:
        return self.is_complete + (
            "" if self.fold is None else f" AND NOT fold <=> {self.fold}"
        )

    def grow(self, limits: TreeLimits) -> tuple[list[int], list[int]]:
        """Grow the tree best-first. Return the split nodes and the leaves not yet searched."""
        split_nodes, leaves = [], [1]
        while len(leaves) < limits.max_leaves:
            gains = {
                leaf: self.best[leaf].gain for leaf in leaves if self.best.get(leaf)
            }
            if not gains:
                break
            cutoff = max(gains.values()) - self.tolerance
            split_nodes.append(
                node := min(leaf for leaf, gain in gains.items() if gain >= cutoff)
            )
            leaves = [
                *(leaf for leaf in leaves if leaf != node),
                2 * node,
                2 * node + 1,
            ]
        splittable = (leaf for leaf in leaves if leaf.bit_length() <= limits.max_depth)
        return split_nodes, [leaf for leaf in splittable if leaf not in self.best]


def fit_pooled_trees(
    df: DataFrame,
    models: Sequence[tuple[str, Sequence[str]]],
    limits: TreeLimits,
    n_bins: int | None = None,
    n_folds: int = 0,
) -> DataFrame:
    """Fit a tree per (target, features) on all its complete rows and return one row per node.

    The output matches `fit_trees`, adding the model's `tree_no` and using `node_no` instead of the
    path. The same split rules apply, except that gains tie within `RELATIVE_TOLERANCE`. Missing
    values must be NULL. `df` is scanned twice. `n_bins` scales with the cluster by default and does
    not affect the splits. A node is a leaf while its tree has `first_size` to `last_size` leaves;
    `last_size` is NULL if the node is never split.

    With `n_folds`, `df` needs a zero-based `fold` column, and the same passes also fit each model
    with each `fold` held out. Per node, `n_held_out` counts that fold's rows and `held_out_mse` is
    their error against the node's mean. `fold` is NULL for the tree fitted on all rows.
    """
    if min(limits.max_depth, limits.max_leaves) > 30:
        raise ValueError(
            "a pooled tree needs a depth or a number of leaves of at most 30"
        )
    n_bins = n_bins or default_bin_count(df.sparkSession)
    trees = [
        _Tree(tree_no, target, sorted(features), fold)
        for tree_no, (target, features) in enumerate(models)
        for fold in (None, *range(n_folds))
    ]
    binned = _bin_features(df, trees, n_bins)
    while leaves := [(tree, node) for tree in trees for node in tree.grow(limits)[1]]:
        exploded = _explode_features(binned, trees, leaves)
        candidate_bins = list(
            _promising_bins(_collect_histograms(exploded), leaves, limits)
        )
        best_splits = (
            _best_splits(exploded, candidate_bins, limits) if candidate_bins else {}
        )
        for leaf_idx, (tree, node) in enumerate(leaves):
            tree.best[node] = split = best_splits.get(leaf_idx)
            if split:
                tree.centres[2 * node] = tree.centres[node] + split.left_shift
                tree.centres[2 * node + 1] = tree.centres[node] + split.right_shift
    return _build_node_table(binned, trees, limits)


def default_bin_count(spark: SparkSession) -> int:
    """Return a bin count that keeps each bin small relative to the rows per task."""
    return max(MIN_BINS, 4 * get_parallelism(spark))


def bin_edges(value: str, n_bins: int) -> str:
    """Build a SQL aggregate for the upper edges of `n_bins` approximate quantile bins."""
    quantiles = long_array((i / n_bins for i in range(1, n_bins + 1)), "double")
    return f"percentile_approx({value}, {quantiles}, {4 * n_bins})"


def bin_number(edges: Sequence[float] | None, value: str, n_bins: int) -> str:
    """Build SQL for the bin index of `value`, given collected `bin_edges` (None if no values)."""
    return count_below(long_array(sorted(set(edges or [])), "double"), value, n_bins)


def _bin_features(df: DataFrame, trees: Sequence[_Tree], n_bins: int) -> DataFrame:
    """Add a bin column per feature and checkpoint the result. Also sets each tree's root mean."""
    features = sorted({name for tree in trees for name in tree.features})
    columns = sorted({tree.target for tree in trees}.union(features))
    fold_columns = {"fold" for tree in trees if tree.fold is not None}
    numeric = df.selectExpr(
        *fold_columns, *(f"double({name}) AS {name}" for name in columns)
    )
    summary = numeric.selectExpr(
        *(f"{bin_edges(name, n_bins)} AS {name}" for name in features),
        *(f"avg(if({tree.is_training}, {tree.target}, NULL))" for tree in trees),
    ).first()
    for tree, mean in zip(trees, summary[len(features) :]):
        tree.centres[1] = mean or 0.0
    bin_exprs = {
        f"_bin_{name}": bin_number(summary[name], name, n_bins) for name in features
    }
    return checkpoint(derive(numeric, **bin_exprs))


def _expand_by_tree(df: DataFrame, trees: Sequence[_Tree]) -> DataFrame:
    """Emit each complete row per tree (`place`), with `y`, `xs`, `bins` and `unseen` (held out)."""
    n_folds = len({tree.fold for tree in trees}) - 1
    structs = ", ".join(
        f"""struct({tree_idx} AS place, {tree.is_complete} AS complete, {tree.target} AS y,
            array({", ".join(tree.features)}) AS xs,
            array({", ".join(f"_bin_{name}" for name in tree.features)}) AS bins)"""
        for tree_idx, tree in enumerate(trees)
        if tree.fold is None
    )
    samples = df.selectExpr(
        "fold" if n_folds else "0 AS fold", f"inline(array({structs}))"
    )
    replicated = derive(
        samples.where("complete"), copy=f"explode(sequence(0, {n_folds}))"
    )
    return derive(
        replicated, place="place + copy", unseen="copy > 0 AND fold <=> copy - 1"
    )


def _route_to_nodes(
    df: DataFrame, trees: Sequence[_Tree], labels: Mapping[tuple, int]
) -> DataFrame:
    """Keep `_expand_by_tree` rows that reach a (tree, node) in `labels`, with its label as `leaf`.

    Splits are looked up in arrays, with one projection per level. Nested conditions for dozens of
    trees would exceed Spark's codegen limits, and a SQL loop over the levels gets no codegen.
    """
    nodes, routes = [(tree, 1) for tree in trees], []
    for tree, node in nodes:
        if (tree, node) not in labels and (split := tree.best.get(node)):
            routes.append((split.feature, split.last_left, split.threshold, len(nodes)))
            nodes += [(tree, 2 * node), (tree, 2 * node + 1)]
        else:
            routes.append((0, math.inf, math.inf, len(routes)))
    arrays = map(long_array, zip(*routes), ("int", "double", "double", "int"))
    feature, last_left, threshold, left_child = (f"{array}[stop]" for array in arrays)
    x = f"xs[{feature}]"
    # Only a held-out value can fall between the left and right training values.
    goes_left = f"{x} <= {last_left} OR unseen AND {rounded(x)} <= {rounded(threshold)}"
    routed = derive(_expand_by_tree(df, trees), stop="place")
    for _ in range(max(node for _, node in nodes).bit_length() - 1):
        routed = derive(routed, stop=f"{left_child} + if({goes_left}, 0, 1)")
    label = f"{long_array((labels.get(key, -1) for key in nodes), 'int')}[stop]"
    return derive(routed, leaf=f"explode(array_remove(array({label}), -1))")


def _explode_features(
    df: DataFrame, trees: Sequence[_Tree], leaves: Sequence[tuple]
) -> DataFrame:
    """Emit `bin`, `value` and `residual` per row, `leaf` (index into `leaves`) and `feature`."""
    routed = _route_to_nodes(
        df, trees, {leaf: leaf_idx for leaf_idx, leaf in enumerate(leaves)}
    )
    means = long_array((tree.centres[node] for tree, node in leaves), "double")
    exploded = routed.where("NOT unseen").selectExpr(
        "leaf",
        "bins",
        f"y - {means}[leaf] AS residual",
        "posexplode(xs) AS (feature, value)",
    )
    return derive(exploded, bin="bins[feature]").drop("bins")


def _collect_histograms(df: DataFrame) -> pd.DataFrame:
    bins = aggregate(
        df,
        _BIN_KEYS,
        n="count(*)",
        total="sum(residual)",
        magnitude="sum(abs(residual))",
        squares="sum(residual * residual)",
        least="min(value)",
    )
    return bins.toArrow().to_pandas().sort_values(_BIN_KEYS)


def _promising_bins(
    histograms: pd.DataFrame, leaves: Sequence[tuple], limits: TreeLimits
) -> Iterator[tuple]:
    """Yield `_CANDIDATE_BIN_SCHEMA` rows for bins that may contain or end at a leaf's best split.

    Also sets each tree's tolerance when processing its root.
    """
    for leaf_idx, bins in histograms.groupby("leaf"):
        tree, node = leaves[leaf_idx]
        first_feature_bins = bins[bins.feature == 0]
        n_all, sum_all = first_feature_bins.n.sum(), first_feature_bins.total.sum()
        if node == 1:
            squared_error = first_feature_bins.squares.sum() - sum_all**2 / n_all
            tree.tolerance = max(GAIN_TOLERANCE, RELATIVE_TOLERANCE * squared_error)
        if n_all < max(limits.min_rows_to_split, 2 * limits.min_rows_per_leaf):
            continue
        by_feature = bins.groupby("feature")
        bins = bins.assign(
            n_before=by_feature.n.cumsum() - bins.n,
            sum_before=by_feature.total.cumsum() - bins.total,
            next_value=by_feature.least.shift(-1, fill_value=math.inf),
        )
        boundary_gain, upper_bounds = _gain_bounds(
            bins, n_all, sum_all, limits.min_rows_per_leaf
        )
        cutoff = max(boundary_gain - 2 * tree.tolerance, tree.tolerance / 2)
        selected = bins[upper_bounds >= cutoff][
            [*_BIN_KEYS, "n_before", "sum_before", "next_value"]
        ]
        yield from (
            (*row, n_all, sum_all, tree.tolerance)
            for row in selected.itertuples(index=False)
        )


def _gain_bounds(
    bins: pd.DataFrame, n_all: int, sum_all: float, min_leaf: int
) -> tuple[float, np.ndarray]:
    """Return the best gain on a bin boundary and an upper bound on the gain within each bin.

    A split's gain is its squared left residual sum, scaled by the imbalance between the sides.
    Within a bin, that sum peaks when it includes all residuals of one sign and none of the other.
    """

    def scale(n_left: pd.Series) -> pd.Series:
        n_left = n_left.clip(min_leaf, n_all - min_leaf)
        return n_all / n_left / (n_all - n_left)

    min_left = bins.n_before + 1
    max_left = bins.n_before + bins.n
    gains = (bins.sum_before + bins.total - max_left * (sum_all / n_all)) ** 2 * scale(
        max_left
    )
    max_abs_sum = (
        (bins.sum_before + bins.total / 2).abs() + bins.magnitude / 2 + abs(sum_all)
    )
    upper_bounds = max_abs_sum**2 * np.maximum(scale(min_left), scale(max_left))
    is_valid = (max_left >= min_leaf) & (min_left <= n_all - min_leaf)
    boundary_gain = gains.where(max_left.between(min_leaf, n_all - min_leaf), 0).max()
    return boundary_gain, np.where(is_valid, upper_bounds, 0)


def _best_splits(
    df: DataFrame, candidate_bins: list[tuple], limits: TreeLimits
) -> dict[int, _Split]:
    """Find each leaf's best split in `candidate_bins`, breaking ties by feature, then threshold."""
    bins = create_small_df(df.sparkSession, candidate_bins, _CANDIDATE_BIN_SCHEMA)
    matched = df.join(broadcast_if_small(bins, len(candidate_bins)), _BIN_KEYS)
    value_stats = aggregate(
        matched, [*bins.columns, "value"], n="count(*)", total="sum(residual)"
    )
    splits = derive(
        value_stats,
        n_left=f"n_before + sum(n) {over_clause(_BIN_KEYS, 'value', RUNNING_FRAME)}",
        sum_left=f"sum_before + sum(total) {over_clause(_BIN_KEYS, 'value', RUNNING_FRAME)}",
        threshold=f"(value + coalesce(lead(value) {over_clause(_BIN_KEYS, 'value')}, next_value)) / 2",
    ).where(f"least(n_left, n_all - n_left) >= {limits.min_rows_per_leaf}")
    scale = "try_divide(n_all / n_left, n_all - n_left)"
    gain = f"pow(sum_left - n_left * (sum_all / n_all), 2) * {scale}"
    splits = derive(splits, gain=gain).where("gain > tolerance")
    # Filter per bin first, so only the few splits tied for best reach the per-leaf window.
    for keys in (_BIN_KEYS, ["leaf"]):
        splits = derive(splits, best=f"max(gain) {over_clause(keys)}").where(
            "gain >= best - tolerance"
        )
    best = """min(struct(feature, value, threshold, gain, n_left,
        sum_left / n_left, (sum_all - sum_left) / (n_all - n_left)))"""
    return {
        leaf: _Split(*split)
        for leaf, split in aggregate(splits, ["leaf"], cut=best).collect()
    }


def _iter_node_rows(tree: _Tree, split_nodes: Sequence[int]) -> Iterator[tuple]:
    """Yield a `_NODE_SCHEMA` row per node, given `split_nodes` in the order they were split."""
    last_size = {node: size for size, node in enumerate(split_nodes, 1)}
    for node in (1, *(2 * parent + side for parent in split_nodes for side in (0, 1))):
        row = tree.number, tree.fold, node, tree.target, last_size.get(node // 2, 0) + 1
        if node in last_size:
            split = tree.best[node]
            feature = tree.features[split.feature]
            row += last_size[node], feature, split.threshold, split.n_left, split.gain
        yield row


def _build_node_table(
    df: DataFrame, trees: Sequence[_Tree], limits: TreeLimits
) -> DataFrame:
    """Join the selected splits to per-node statistics computed in one additional pass."""
    nodes, labels = [], {}
    for tree_idx, tree in enumerate(trees):
        split_nodes, _ = tree.grow(limits)
        nodes += [(tree_idx, *row) for row in _iter_node_rows(tree, split_nodes)]
        leaves = {
            1,
            *(2 * node + side for node in split_nodes for side in (0, 1)),
        } - set(split_nodes)
        labels |= {(tree, leaf): leaf for leaf in leaves}
    ancestor_offsets = "explode(sequence(0, length(bin(leaf)) - 1))"
    with_ancestors = derive(_route_to_nodes(df, trees, labels), steps=ancestor_offsets)
    y_train = "if(unseen, NULL, y)"
    y_held_out = "if(unseen, y, NULL)"
    node_stats = aggregate(
        with_ancestors,
        ["place", "shiftright(leaf, steps) AS node_no"],
        n_rows=f"count({y_train})",
        mean_value=f"avg({y_train})",
        mse=f"var_pop({y_train})",
        n_held_out=f"count({y_held_out})",
        held_out_mse=f"var_pop({y_held_out}) + pow(avg({y_held_out}) - avg({y_train}), 2)",
    )
    splits = broadcast(
        create_small_df(df.sparkSession, nodes, f"place int, {_NODE_SCHEMA}")
    )
    table = (
        node_stats.where("n_rows > 0").join(splits, ["place", "node_no"]).drop("place")
    )
    return derive(
        table,
        **{name: snap_to_zero(name) for name in ("threshold", "mean_value", "mse")},
    )
