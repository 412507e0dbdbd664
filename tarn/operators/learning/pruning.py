"""Cross-validated pruning and prediction for pooled trees.

A tree grown best-first contains every smaller tree: the one with k leaves is its first k - 1
splits. The node table from `fit_pooled_trees` records the sizes at which each node is a leaf and
its held-out error, so all sizes are scored and pruned without another pass over the data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row

from tarn.functions.numbers import literal, rounded
from tarn.functions.windows import over_clause
from tarn.operators.frames import aggregate, derive

_MODEL_KEYS = ["tree_no", "target"]
_SPLIT_COLUMNS = ("feature", "threshold", "n_left", "gain")


def errors_by_size(nodes: DataFrame, max_leaves: int) -> DataFrame:
    """Compute `held_out_mse` over `n_scored` rows per model and `n_leaves`, from nodes with folds.

    `std_error` is the standard error across folds. `chosen` flags the smallest size within one
    standard error of the minimum error (Breiman et al. 1984). A tree that stopped early also counts
    for the larger sizes. Models with rows in only one fold cannot be scored and are omitted.
    """
    sizes = f"explode(sequence(first_size, coalesce(last_size, {max_leaves})))"
    leaves = derive(nodes.filter("n_held_out > 0"), n_leaves=sizes)
    fold_errors = aggregate(
        leaves,
        [*_MODEL_KEYS, "n_leaves", "fold"],
        n="sum(n_held_out)",
        error="sum(n_held_out * held_out_mse)",
    )
    errors = aggregate(
        fold_errors,
        [*_MODEL_KEYS, "n_leaves"],
        n_scored="sum(n)",
        held_out_mse="sum(error) / sum(n)",
        std_error="coalesce(stddev_samp(error / n), 0) / sqrt(count(*))",
    )
    sort_key = f"struct({rounded('held_out_mse')}, n_leaves)"
    errors = derive(
        errors,
        _limit=f"min_by(held_out_mse + std_error, {sort_key}) {over_clause(_MODEL_KEYS)}",
    )
    within_one_se = f"{rounded('held_out_mse')} <= {rounded('_limit')}"
    min_size = f"min(if({within_one_se}, n_leaves, NULL)) {over_clause(_MODEL_KEYS)}"
    return derive(errors, chosen=f"n_leaves = {min_size}").drop("_limit")


def prune(nodes: DataFrame, errors: DataFrame) -> DataFrame:
    """Prune the trees fitted on all rows to the sizes selected by `errors_by_size`.

    A model that could not be scored keeps only its root, since its splits cannot be validated.
    """
    sizes = errors.filter("chosen").select(*_MODEL_KEYS, "n_leaves")
    unpruned = (
        nodes.filter("fold IS NULL")
        .join(sizes, _MODEL_KEYS, "left")
        .fillna({"n_leaves": 1})
    )
    split_exprs = {
        name: f"if(last_size < n_leaves, {name}, NULL)" for name in _SPLIT_COLUMNS
    }
    return derive(unpruned.filter("first_size <= n_leaves"), **split_exprs).select(
        *nodes.columns
    )


def predict_from_pooled_nodes(
    df: DataFrame, models: Sequence[tuple[str, Sequence[str]]], nodes: DataFrame
) -> DataFrame:
    """Predict like `predict_from_nodes`, using one tree per target shared by all rows.

    A join would be heavily skewed, with only one join key per target. Tree size is bounded by the
    limits regardless of the data, so each tree is inlined as one expression, avoiding a shuffle.
    """
    trees, stack_args = collect_trees(nodes), []
    for target, features in models:
        is_complete = " AND ".join(f"{name} IS NOT NULL" for name in features)
        leaf = _leaf_expr(trees[target]) if target in trees else "NULL"
        typed = f"CAST(if({is_complete}, {leaf}, NULL) AS struct<node_no: int, prediction: double>)"
        stack_args.append(f"{literal(target)}, double({target}), {typed}")
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (target, observed, _leaf)"
    predictions = df.selectExpr("*", stack_expr).filter("_leaf IS NOT NULL")
    return predictions.select(*df.columns, "target", "observed", "_leaf.*")


def collect_trees(nodes: DataFrame) -> dict[str, dict[int, Row]]:
    """Collect one pooled tree per target to the driver, with nodes keyed by node number."""
    trees = {}
    for node in nodes.collect():
        trees.setdefault(node.target, {})[node.node_no] = node
    return trees


def is_at_most(value: str, threshold: float) -> str:
    """Build a SQL predicate for `value` <= a stored split threshold, rounding both sides."""
    return f"({rounded(value)} <= {rounded(literal(threshold))})"


def _leaf_expr(tree: Mapping[int, Row], node_no: int = 1) -> str:
    """Build SQL for the node number and mean of the leaf that a row reaches from `node_no`."""
    node = tree[node_no]
    if node.feature is None:
        return f"struct({node_no}, {literal(node.mean_value)})"
    goes_left = is_at_most(node.feature, node.threshold)
    return f"if({goes_left}, {_leaf_expr(tree, 2 * node_no)}, {_leaf_expr(tree, 2 * node_no + 1)})"
