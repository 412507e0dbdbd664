"""Tests for pooled random forests: feature selection, out-of-bag predictions and error curves."""

import numpy as np
import pandas as pd
import pytest
from tarn.plans import pooled
from tarn.sources.tables import YEARLY_VARIABLES
from tests.support import to_pandas, read_input, write_tables

TREE_PARAMS = {"max_depth": 3, "n_bins": 8}


def make_synthetic_rows():
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(600, 3)), columns=["a", "b", "noise"])
    return pdf.assign(
        id=range(600), y=3.0 * (pdf.a > 0) + pdf.b + rng.normal(0, 0.3, 600)
    )


def reference_tree_predictions(x, y, weights, node_mask, depth):
    """Return regression tree predictions for the rows in `node_mask`.

    Each split minimizes weighted squared error, with the octiles of all of `x` as candidates.
    """

    def weighted_sse(mask):
        return (
            weights[mask] @ (y[mask] - np.average(y[mask], weights=weights[mask])) ** 2
        )

    splits = [
        column <= edge
        for column in x.T
        for edge in np.quantile(column, np.arange(1, 8) / 8)
    ]
    splits = [
        left
        for left in splits
        if weights[node_mask & left].any() and weights[node_mask & ~left].any()
    ]
    if not depth or not splits:
        return node_mask * np.average(y[node_mask], weights=weights[node_mask])
    left = min(
        splits,
        key=lambda left: weighted_sse(node_mask & left)
        + weighted_sse(node_mask & ~left),
    )
    return sum(
        reference_tree_predictions(x, y, weights, node_mask & side, depth - 1)
        for side in (left, ~left)
    )


def test_feature_selection_finds_informative_predictors(spark, tmp_path):
    rng = np.random.default_rng(5)
    years = pd.DataFrame(rng.normal(size=(900, 17)), columns=YEARLY_VARIABLES)
    years["cyano_ls"] = (
        3 * (years.temp_ls > 0) + 2 * (years.tp_es > 0) + 0.3 * years.cyano_ls
    )
    rows = years.assign(survey_lake_id=range(900), obs_year=2000).to_dict("records")
    data_dir = write_tables(tmp_path, survey_years=rows)
    result = to_pandas(
        pooled.pooled_predictor_selection(spark, data_dir, n_trees=40, max_depth=3)
    )
    assert result.rank_no.tolist() == list(range(1, 17))
    assert result.feature[result.selected].tolist() == ["temp_ls", "tp_es"]
    assert result.error_rise[1] > 10 * result.error_rise[2:].abs().max()


def test_oob_predictions_on_survey_data(spark, sample_dir):
    complete_cases = read_input(sample_dir, "survey_years").dropna().drop_duplicates()
    result = to_pandas(pooled.pooled_oob_predictions(spark, sample_dir))
    assert (
        len(result) == len(complete_cases)
        and 0.35 < result.n_oob_trees.mean() / 190 < 0.39
    )
    assert result.oob_prediction.between(
        complete_cases.cyano_ls.min(), complete_cases.cyano_ls.max()
    ).all()
    normalized_mse = (
        (result.cyano_ls - result.oob_prediction) ** 2
    ).mean() / result.cyano_ls.var(ddof=0)
    assert (
        result.oob_r2.unique() == pytest.approx([1 - normalized_mse])
        and normalized_mse < 0.5
    )


def test_oob_error_decreases_for_each_max_features(spark, sample_dir):
    curves = to_pandas(
        pooled.pooled_oob_error_curve(spark, sample_dir, n_trees=60, max_depth=3)
    )
    assert len(curves) == 4 * 11 and curves.oob_error.is_unique
    for _, curve in curves.sort_values("n_trees").groupby("max_features"):
        assert (
            curve.n_scored.is_monotonic_increasing
            and (curve.n_scored <= curve.n_rows).all()
        )
        assert curve.oob_error.iloc[-1] < curve.oob_error.iloc[0] < 1
