"""Check surrogate splits of pooled trees against exhaustive search and row-by-row traversal."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from tarn.operators import frames
from tarn.operators.frames import derive, create_small_df
from tarn.operators.learning import surrogates
from tarn.operators.learning.surrogates import predict_with_surrogates, surrogate_splits
from tarn.plans import pooled
from tarn.session import checkpoint
from tarn.sources.tables import YEARLY_VARIABLES
from tests.support import (
    assert_rows,
    assert_same_rows,
    to_pandas,
    get_physical_plan,
    read_input,
    write_tables,
)

NODE_SCHEMA = (
    "target string, node_no int, feature string, threshold double, mean_value double"
)
NODE_ROWS = [
    ("y", 1, "a", 0.005, 3.0),
    ("y", 2, None, None, 0.0),
    ("y", 3, "b", 0.505, 6.0),
    ("y", 6, None, None, 5.0),
    ("y", 7, None, None, 8.0),
    ("noise", 1, None, None, 0.1),
]
COLUMNS = ["a", "b", "y", "noise", "mirror", "twin", "steps", "flat", "absent"]


def reference_surrogates(pdf, nodes, columns, max_surrogates=5):
    """Yield the expected `surrogate_splits` rows by scoring every midpoint in both directions."""
    subsets = {(target, 1): pdf for target in nodes.target}
    for node in nodes.dropna(subset="feature").sort_values("node_no").itertuples():
        subset = subsets[node.target, node.node_no].dropna(subset=node.feature)
        goes_left = subset[node.feature].round(9) <= round(node.threshold, 9)
        candidates = []
        subsets[node.target, 2 * node.node_no] = subset[goes_left]
        subsets[node.target, 2 * node.node_no + 1] = subset[~goes_left]
        for name in sorted(set(columns) - {node.target, node.feature}):
            values, left = (
                subset[name].dropna().values,
                goes_left[subset[name].notna()].values,
            )
            splits = [
                (
                    (low + high) / 2,
                    direction,
                    len(left),
                    int((((values <= low) == direction) == left).sum()),
                )
                for low, high in pairwise(np.unique(values))
                for direction in (True, False)
            ]
            if best_split := max(splits, key=lambda split: split[-1], default=None):
                n_minority, n_majority = sorted([left.sum(), (~left).sum()])
                if (len(left) - best_split[-1]) * len(left) < n_minority * n_majority:
                    gain = best_split[-1] - n_majority
                    candidates.append(
                        (
                            node.target,
                            node.node_no,
                            name,
                            *best_split,
                            gain,
                            gain / n_minority,
                        )
                    )
        top_candidates = sorted(candidates, key=lambda row: -row[-2])[:max_surrogates]
        yield from ((*row, rank) for rank, row in enumerate(top_candidates, 1))


def traverse_reference_tree(row, target, splits):
    """Traverse `NODE_ROWS` for a row and return (node_no, mean_value, is_leaf, n_surrogates)."""
    tree, node_no, n_surrogates = (
        {node[1]: node[2:] for node in NODE_ROWS if node[0] == target},
        1,
        0,
    )
    while feature := tree[node_no][0]:
        rules = [
            (*tree[node_no][:2], True),
            *(s[2:5] for s in splits if s[:2] == (target, node_no)),
        ]
        if not (applicable_rules := [rule for rule in rules if pd.notna(row[rule[0]])]):
            break
        name, threshold, lower_goes_left = applicable_rules[0]
        node_no = 2 * node_no + int((row[name] <= threshold) != lower_goes_left)
        n_surrogates += name != feature
    return node_no, tree[node_no][2], feature is None, n_surrogates


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.normal(size=(700, 3)).round(2), columns=["a", "b", "noise"])
    pdf["y"] = np.where(pdf.a > 0, 5 + 3 * (pdf.b > 0.5), 0) + rng.normal(size=700)
    pdf["mirror"] = (rng.normal(0, 0.3, 700) - pdf.a).round(1)
    pdf["steps"], pdf["flat"], pdf["absent"] = (2 * pdf.b).round(), 1.0, np.nan
    pdf = pdf.mask(rng.random(pdf.shape) < 0.25)
    return pdf.assign(twin=pdf.mirror, id=range(700))


@pytest.fixture(scope="module")
def rows(spark, table):
    return checkpoint(spark.createDataFrame(table).repartition(3))


@pytest.fixture(scope="module")
def nodes(spark):
    return create_small_df(spark, NODE_ROWS, NODE_SCHEMA)


@pytest.mark.parametrize(
    "n_bins, max_surrogates, max_broadcast_rows",
    [(1, 5, 500_000), (7, 9, 0), (256, 1, 500_000)],
)
def test_surrogate_splits_match_exhaustive_search(
    table, rows, nodes, monkeypatch, n_bins, max_surrogates, max_broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    actual = to_pandas(surrogate_splits(rows, nodes, COLUMNS, max_surrogates, n_bins))
    assert_rows(
        actual, reference_surrogates(table, to_pandas(nodes), COLUMNS, max_surrogates)
    )
    top_ranked = actual[actual.rank_no == 1][
        ["node_no", "surrogate", "lower_goes_left"]
    ]
    assert_rows(top_ranked, [(1, "mirror", False), (3, "steps", True)])


def test_every_row_is_predicted_without_a_shuffle(table, rows, nodes):
    splits = list(reference_surrogates(table, to_pandas(nodes), COLUMNS))
    actual = predict_with_surrogates(
        rows, nodes, surrogate_splits(rows, nodes, COLUMNS)
    )
    assert "Exchange" not in get_physical_plan(actual)
    expected = [
        (row["id"], target, row[target], *traverse_reference_tree(row, target, splits))
        for row in table.to_dict("records")
        for target in ("y", "noise")
    ]
    assert_rows(actual.drop(*COLUMNS), expected)
    surrogate_pdf = to_pandas(actual.where("n_surrogates > 0"))
    assert (
        (surrogate_pdf.observed - surrogate_pdf.prediction) ** 2
    ).mean() < 0.5 * surrogate_pdf.observed.var()


def test_split_search_prunes_most_bins(spark, nodes, monkeypatch):
    def spy_promising_bins(*args):
        candidate_bins.append(original_promising_bins(*args))
        return candidate_bins[0]

    candidate_bins = []
    original_promising_bins = surrogates._promising_bins
    monkeypatch.setattr(surrogates, "_promising_bins", spy_promising_bins)
    df = derive(
        spark.range(200_000), a="id - 70000", b="double(NULL)", other="hash(id)"
    )
    actual = surrogate_splits(df, nodes, ["id", "other"])
    assert_rows(
        actual.select("surrogate", "threshold", "association"), [("id", 70_000.5, 1.0)]
    )
    assert candidate_bins[0].count() <= 3


def test_predictions_cover_all_survey_years(awkward_result, awkward_out, awkward_dir):
    survey_pdf = read_input(awkward_dir, "survey_years").drop_duplicates()
    splits = awkward_result("pooled_surrogate_splits")
    trees = to_pandas(awkward_out.read("pruned_trees"))
    assert_rows(splits, reference_surrogates(survey_pdf, trees, YEARLY_VARIABLES))

    actual, complete_cases = map(
        awkward_result, ("predict_years_with_gaps", "apply_pooled_trees")
    )
    assert len(actual) == len(survey_pdf) * trees.target.nunique() > len(complete_cases)
    matched_pdf = actual.merge(complete_cases[["survey_lake_id", "obs_year", "target"]])
    assert_same_rows(matched_pdf, complete_cases.assign(is_leaf=True, n_surrogates=0))


def test_empty_survey_has_no_predictions(spark, tmp_path):
    assert pooled.predict_years_with_gaps(spark, write_tables(tmp_path)).isEmpty()


def test_plan_hash_aggregates_on_single_key_without_higher_order_functions(
    rows, nodes, plans
):
    surrogate_splits(rows, nodes, COLUMNS)
    assert "HashAggregate(keys=[cell#" in plans[-1]
    assert not any("lambdafunction" in plan for plan in plans)
