"""Tests for random forests, with a recursive reference tree and synthetic signals."""

from datetime import date
from operator import itemgetter

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tarn.operators.frames import create_small_df
from tarn.operators.prepare import to_series
from tarn.plans.yearly import pooled_forest
from tarn.sources.store import OutputFolder
from tests.support import assert_same_rows, to_pandas, read_input, run_reference_query

SITE_KEYS = ["site_id"]
PLANTED, FLAT, SHORT = 1, 2, 3


def enumerate_splits(x, y, features):
    """Yield (gain, feature, left-child mask) for every candidate split on `features`."""
    for feature in features:
        for threshold in np.unique(x[feature])[:-1]:
            left = x[feature] <= threshold
            explained = (
                y[left].sum() ** 2 / left.sum() + y[~left].sum() ** 2 / (~left).sum()
            )
            yield round(explained - y.sum() ** 2 / len(y), 9), feature, left


def reference_impurity_decreases(x, y, decreases):
    """Grow a full tree recursively, recording each split's gain and all features tied for it."""
    splits = list(enumerate_splits(x, y, range(len(x))))
    if splits and np.ptp(y) > 0:
        best_gain, _, left = max(splits, key=itemgetter(0))
        decreases.append(
            (best_gain, {feature for gain, feature, _ in splits if gain == best_gain})
        )
        for mask in (left, ~left):
            reference_impurity_decreases(x[:, mask], y[mask], decreases)
    return decreases


@pytest.fixture(scope="module")
def series(spark):
    rng, rows = np.random.default_rng(2), []
    for site, n_years in {PLANTED: 60, FLAT: 8, SHORT: 5}.items():
        for year in range(n_years):
            values = rng.normal(size=6)
            target = 7.0 if site == FLAT else 3 * values[0] + rng.normal(scale=0.3)
            rows.append((site, date(1950 + year, 7, 31), target, *values, 1.0))
    value_schema = ", ".join(
        f"{name} double" for name in ("y", "signal", *"abcde", "constant")
    )
    matrix = create_small_df(
        spark, rows, f"site_id int, period_end date, {value_schema}"
    )
    return to_series(matrix, SITE_KEYS, "y")


def load_model_cells(data_dir, table, keys):
    """Load a model table, add each key's period count as `n_rows` and drop keys with too few."""
    cells = run_reference_query(table, data_dir)
    cells["n_rows"] = cells.groupby(keys).period_end.transform("nunique")
    return cells[cells.n_rows >= 6]


@pytest.fixture(scope="module")
def monthly_cells(tiny_dir):
    return load_model_cells(tiny_dir, "monthly_model_table", SITE_KEYS)


@pytest.fixture(scope="module")
def seasonal_cells(sample_dir):
    return load_model_cells(
        sample_dir, "seasonal_model_table", ["target", "season", "site_id"]
    )


def assert_covers_cells(result, cells, columns):
    assert len(cells)
    assert_same_rows(result[columns], cells[columns].drop_duplicates())


def assert_ranking(result, keys):
    for _, model in result.groupby(keys):
        ranked = model.sort_values(["importance", "feature"], ascending=[False, True])
        assert ranked.rank_no.tolist() == list(range(1, len(model) + 1))
        assert model.importance.min() >= 0 and model.oob_r2.nunique() <= 1
        assert model.importance.sum() == pytest.approx(
            float(model.oob_r2.notna().all())
        )


def test_pooled_forest_beats_mean_baseline_on_holdout_years(
    spark, sample_dir, tmp_path
):
    result = to_pandas(pooled_forest(spark, sample_dir, str(tmp_path)))
    surveys = read_input(sample_dir, "survey_years").drop_duplicates().dropna()
    y_train = surveys.cyano_ls[surveys.obs_year < 2011]
    assert_covers_cells(
        result,
        surveys[surveys.obs_year >= 2011],
        ["survey_lake_id", "obs_year", "cyano_ls"],
    )
    assert result.prediction.between(y_train.min(), y_train.max()).all()
    mse = ((result.prediction - result.cyano_ls) ** 2).mean()
    assert mse < 0.5 * ((y_train.mean() - result.cyano_ls) ** 2).mean()

    out = OutputFolder(spark, str(tmp_path))
    assert out.read("pooled_scores").first().mse == pytest.approx(mse)
    assert to_pandas(out.read("pooled_importances")).importance.sum() == pytest.approx(
        1
    )
    assert (
        PipelineModel.load(out.location("pooled_model")).stages[-1].getNumTrees == 190
    )


def test_pooled_forest_is_independent_of_parallelism(spark, awkward_dir, monkeypatch):
    results = []
    for parallelism in (2, 7):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        results.append(to_pandas(pooled_forest(spark, awkward_dir, n_trees=10)))
    assert_same_rows(*results)


def test_empty_training_set_produces_no_predictions(spark, awkward_dir):
    assert pooled_forest(spark, awkward_dir, first_test_year=1900).count() == 0
