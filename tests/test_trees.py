"""Check exact regression trees against a reference implementation using exhaustive split search."""

import math

import numpy as np
import pandas as pd

from tarn.plans import boundaries
from tarn.plans.networks import EXPERT_ARCS, EXPERT_PARENTS
from tests.support import assert_rows, assert_same_rows, read_input, run_reference_query

CONSTRAINED_TREE_LIMITS = {"depth": 4, "leaves": 8, "to_split": 6, "per_leaf": 3}
UNCONSTRAINED_TREE_LIMITS = {
    "depth": math.inf,
    "leaves": math.inf,
    "to_split": 2,
    "per_leaf": 1,
}


def sum_squared_errors(y):
    return ((y - y.mean()) ** 2).sum()


def find_best_split(rows, target, features, per_leaf):
    y, candidates = rows[target].to_numpy(), []
    for feature in sorted(features):
        x = rows[feature].to_numpy()
        for threshold in (np.unique(x)[1:] + np.unique(x)[:-1]) / 2:
            left, right = y[x < threshold], y[x > threshold]
            gain = (
                sum_squared_errors(y)
                - sum_squared_errors(left)
                - sum_squared_errors(right)
            )
            if min(len(left), len(right)) >= per_leaf and gain > 1e-8:
                split = {"feature": feature, "threshold": threshold}
                candidates.append(split | {"n_left": len(left), "gain": gain})
    return next(
        (
            c
            for c in candidates
            if c["gain"] >= max(s["gain"] for s in candidates) - 1e-8
        ),
        None,
    )


def fit_reference_tree(rows, target, features, depth, leaves, to_split, per_leaf):
    nodes, candidates = {}, {}

    def add_node(node_no, path, subset):
        y = subset[target]
        nodes[node_no] = dict(
            target=target, node_no=node_no, node_path=path, feature=None
        )
        nodes[node_no] |= dict(n_rows=len(y), mean_value=y.mean(), mse=y.var(ddof=0))
        if len(path) <= depth and len(y) >= to_split:
            if split := find_best_split(subset, target, features, per_leaf):
                candidates[node_no] = split, subset

    if len(complete_cases := rows.dropna(subset=[target, *features])):
        add_node(1, "T", complete_cases)
    while candidates and len(nodes) < 2 * leaves - 1:
        best_gain = max(split["gain"] for split, _ in candidates.values())
        node_no = min(
            n
            for n, (split, _) in candidates.items()
            if split["gain"] >= best_gain - 1e-8
        )
        split, subset = candidates.pop(node_no)
        nodes[node_no] |= split
        goes_left = subset[split["feature"]] < split["threshold"]
        add_node(2 * node_no, nodes[node_no]["node_path"] + "L", subset[goes_left])
        add_node(2 * node_no + 1, nodes[node_no]["node_path"] + "R", subset[~goes_left])
    return nodes.values()


def fit_reference_trees_by_group(pdf, group_key, models, limits):
    return pd.DataFrame(
        {group_key: group, **node}
        for group, rows in pdf.drop_duplicates().groupby(group_key)
        for target, features in models
        for node in fit_reference_tree(rows, target, features, **limits)
    )


def test_constrained_trees_on_all_parents_match_reference(spark, awkward_dir):
    survey_pdf = read_input(awkward_dir, "survey_years")
    expected = fit_reference_trees_by_group(
        survey_pdf, "survey_lake_id", EXPERT_PARENTS.items(), CONSTRAINED_TREE_LIMITS
    )
    result = boundaries.regression_trees(spark, awkward_dir)
    assert_same_rows(result, expected[result.columns])


def test_breakpoints_match_single_feature_tree_splits(spark, awkward_dir):
    models = [(child, [parent]) for parent, child in EXPERT_ARCS]
    expected = fit_reference_trees_by_group(
        read_input(awkward_dir, "survey_years"),
        "survey_lake_id",
        models,
        CONSTRAINED_TREE_LIMITS,
    )
    result = boundaries.tree_breakpoints(spark, awkward_dir)
    assert_same_rows(result, expected.dropna(subset="feature")[result.columns])


def test_site_breakpoints_match_reference(spark, awkward_dir):
    models = [(child, [parent]) for parent, child in EXPERT_ARCS]
    annual_pdf = run_reference_query("annual_matrix", awkward_dir).round(9)
    expected = fit_reference_trees_by_group(
        annual_pdf, "site_id", models, CONSTRAINED_TREE_LIMITS
    )
    result = boundaries.site_breakpoints(spark, awkward_dir)
    assert_same_rows(result, expected.dropna(subset="feature")[result.columns])


def test_unconstrained_temperature_trees_match_reference(spark, awkward_dir):
    seasonal_pdf = run_reference_query("seasonal_matrix", awkward_dir).round(
        {"air_temp": 9}
    )
    models = [("chla_lake", ["air_temp"]), ("cyano", ["air_temp"])]
    result = boundaries.temperature_split_tree(spark, awkward_dir)
    assert_same_rows(
        result,
        fit_reference_trees_by_group(
            seasonal_pdf, "site_id", models, UNCONSTRAINED_TREE_LIMITS
        )[result.columns],
    )


def test_saved_trees_assign_each_complete_row_to_a_leaf(
    spark, awkward_dir, tmp_path, monkeypatch
):
    saved_nodes = boundaries.regression_trees(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    nodes = {
        (node.survey_lake_id, node.target, node.node_no): node for node in saved_nodes
    }
    expected = []
    for row in (
        read_input(awkward_dir, "survey_years").drop_duplicates().to_dict("records")
    ):
        for target, parents in EXPERT_PARENTS.items():
            tree_key = (row["survey_lake_id"], target)
            node_no = 1
            if (*tree_key, 1) in nodes and not any(
                math.isnan(row[name]) for name in parents
            ):
                while (node := nodes[*tree_key, node_no]).feature:
                    node_no = 2 * node_no + (
                        round(row[node.feature], 9) > round(node.threshold, 9)
                    )
                leaf = (node_no, node.mean_value, row[target])
                expected.append((tree_key[0], row["obs_year"], target, *leaf))
    monkeypatch.setattr(boundaries, "fit_trees", None)
    assert_rows(
        boundaries.apply_regression_trees(spark, awkward_dir, str(tmp_path)), expected
    )
