"""Tests for pooled tree cross-validation, pruning and prediction.

Results are compared with single-task trees refit for each size and fold.
"""

import numpy as np
import pandas as pd
import pytest

from tarn.operators.frames import derive, union_all
from tarn.operators.learning.pooled_trees import fit_pooled_trees
from tarn.operators.learning.pruning import (
    errors_by_size,
    predict_from_pooled_nodes,
    prune,
)
from tarn.operators.learning.trees import (
    NODE_NUMBER,
    TreeLimits,
    fit_trees,
    predict_from_nodes,
)
from tarn.plans import pooled
from tarn.plans.boundaries import NODE_MODELS
from tarn.plans.yearly import load_lake_years
from tarn.session import checkpoint
from tests.support import (
    assert_rows,
    assert_same_rows,
    to_pandas,
    get_physical_plan,
    write_tables,
)

MODELS = [("steps", ["a", "b"]), ("noise", ["a"])]
N_FOLDS, MAX_LEAVES = 3, 5
NODE_COLUMNS = (
    "target",
    "node_no",
    "feature",
    "threshold",
    "n_rows",
    "n_left",
    "mean_value",
    "mse",
)


def make_tree_limits(n_leaves):
    return TreeLimits(max_depth=3, max_leaves=n_leaves, min_rows_per_leaf=3)


def fit_single_task_trees(rows, keys, models, n_leaves):
    return derive(
        fit_trees(rows, keys, models, make_tree_limits(n_leaves)), node_no=NODE_NUMBER
    )


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(rng.normal(size=(600, 3)).round(2), columns=["a", "b", "noise"])
    pdf["steps"] = np.where(pdf.a > 0, 5 + 3 * (pdf.b > 0.5), 0) + rng.normal(size=600)
    pdf = pdf.mask(rng.random(pdf.shape) < 0.05).assign(id=range(600), lakes="all")
    return checkpoint(derive(spark.createDataFrame(pdf), fold=f"int(id % {N_FOLDS})"))


@pytest.fixture(scope="module")
def nodes(rows):
    return checkpoint(
        fit_pooled_trees(rows, MODELS, make_tree_limits(MAX_LEAVES), 16, N_FOLDS)
    )


def test_cv_errors_match_refit_per_size_and_fold(rows, nodes):
    other_folds_expr = f"explode(array_remove(sequence(0, {N_FOLDS - 1}), fold))"
    expected = []
    for n_leaves in range(1, MAX_LEAVES + 1):
        trees = fit_single_task_trees(
            derive(rows, fold=other_folds_expr), ["fold"], MODELS, n_leaves
        )
        scored = to_pandas(predict_from_nodes(rows, ["fold"], MODELS, trees)).dropna(
            subset="observed"
        )
        for target, group in scored.groupby("target"):
            squared_errors = (group.observed - group.prediction) ** 2
            std_error = squared_errors.groupby(group.fold).mean().sem()
            expected.append(
                (target, n_leaves, len(group), squared_errors.mean(), std_error)
            )
    assert_rows(errors_by_size(nodes, MAX_LEAVES).drop("tree_no", "chosen"), expected)


def test_pruning_keeps_true_splits_and_removes_noise_splits(rows, nodes):
    errors = errors_by_size(nodes, MAX_LEAVES)
    assert_rows(
        errors.where("chosen").select("target", "n_leaves"),
        [("steps", 3), ("noise", 1)],
    )
    refits = (
        fit_single_task_trees(rows, ["lakes"], [model], size)
        for model, size in zip(MODELS, (3, 1))
    )
    assert_same_rows(
        prune(nodes, errors).select(*NODE_COLUMNS),
        union_all(refits).select(*NODE_COLUMNS),
    )


def test_prunes_to_root_without_cv_errors(rows):
    nodes = checkpoint(
        fit_pooled_trees(derive(rows, fold="0"), MODELS[:1], make_tree_limits(2), 16, 2)
    )
    errors = errors_by_size(nodes, 2)
    assert errors.isEmpty()
    assert_rows(prune(nodes, errors).select("node_no", "feature"), [(1, None)])


def test_prediction_avoids_shuffle_and_skips_targets_without_tree(rows, nodes):
    tree = nodes.where("fold IS NULL AND target = 'steps'").drop("fold")
    result = predict_from_pooled_nodes(rows, MODELS, tree)
    assert "Exchange" not in get_physical_plan(result)
    expected = predict_from_nodes(rows, ["lakes"], MODELS, derive(tree, lakes="'all'"))
    assert_same_rows(result, expected)


def test_survey_predictions_reuse_saved_trees(
    spark, awkward_result, awkward_out, awkward_dir
):
    errors = awkward_result("validate_pooled_trees")
    saved_path = awkward_out.location("pruned_trees")
    result = awkward_result("apply_pooled_trees")
    assert awkward_out.location("pruned_trees") == saved_path
    trees = awkward_out.read("pruned_trees")
    chosen = errors[errors.chosen]
    n_leaves = to_pandas(trees.where("feature IS NULL")).target.value_counts()
    assert (
        chosen.target.is_unique
        and n_leaves[chosen.target].tolist() == chosen.n_leaves.tolist()
    )
    expected = predict_from_nodes(
        load_lake_years(spark, awkward_dir), [], NODE_MODELS, trees
    )
    assert_same_rows(result, expected.select(*result.columns))


def test_empty_survey_returns_no_predictions(spark, tmp_path):
    assert pooled.apply_pooled_trees(spark, write_tables(tmp_path)).isEmpty()
