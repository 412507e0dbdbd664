"""Check LOWESS held-out predictions and standard errors against exact leave-one-fold-out refits."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from tarn.operators.forecasting.long_smoothing import errors_by_span, jackknife_lowess
from tarn.operators.frames import create_small_df
from tarn.plans import pooled
from tarn.session import checkpoint
from tests.support import (
    assert_rows,
    assert_same_rows,
    to_pandas,
    run_reference_query,
    write_tables,
)

SPANS = [Fraction(2, 3), Fraction(1, 8)]
RESULT_COLUMNS = ["smoothed", "held_out", "std_error"]


def reference_local_regression(points, robust_weights, span, eval_x):
    """Evaluate an exact local linear fit of `points` at each `eval_x`, or NaN where undefined."""
    x = points.x.values
    y = points.y.values
    fitted = np.full(len(eval_x), np.nan)
    for x0 in np.unique(eval_x) if len(x) else ():
        distances = np.abs(x - x0)
        radius = np.sort(distances)[max(int(span * len(x)), 1) - 1]
        mask = (distances < radius) & (robust_weights > 0)
        if mask.any() and np.ptp(x[mask]) > 0:
            weights = (1 - (distances[mask] / radius) ** 3) ** 3 * robust_weights[mask]
            fitted[eval_x == x0] = np.polyfit(
                x[mask] - x0, y[mask], 1, w=np.sqrt(weights)
            )[1]
    return fitted


def reference_jackknife(points):
    def smooth(span):
        fitted = reference_local_regression(points, robust_weights, span, x)
        return np.where(np.isnan(fitted), y, fitted)

    x, y, robust_weights = points.x.values, points.y.values, np.ones(len(points))
    for _ in range(3):
        residuals = np.abs(y - smooth(max(SPANS)))
        if np.median(residuals) >= 1e-9:
            robust_weights = (
                1 - np.minimum(residuals / (6 * np.median(residuals)), 1) ** 2
            ) ** 2
    folds, fold_indices = np.unique(points.fold, return_inverse=True)
    for span in SPANS:
        train_masks = (fold_indices != fold for fold in range(len(folds)))
        refits = np.array(
            [
                reference_local_regression(points[m], robust_weights[m], span, x)
                for m in train_masks
            ]
        )
        yield points.assign(
            span=float(span),
            smoothed=smooth(span),
            held_out=refits[fold_indices, np.arange(len(x))],
            std_error=np.sqrt(
                ((refits - refits.mean(0)) ** 2).sum(0) * (1 - 1 / len(folds))
            ),
        )


@pytest.fixture(scope="module")
def points():
    rng, n = np.random.default_rng(3), 600
    x = rng.uniform(0, 10, n)
    discrete_x = rng.integers(20, size=n) * 1.0
    folds = rng.integers(4, size=n)
    series = {
        "waves": {
            "x": x,
            "y": np.sin(2 * x) + 0.1 * rng.standard_t(2, n),
            "fold": folds,
        },
        "line": {"x": x, "y": x + rng.normal(size=n), "fold": folds},
        "few values": {
            "x": discrete_x,
            "y": np.sqrt(discrete_x) + rng.normal(size=n),
            "fold": 3 * folds,
        },
        "one fold": {"x": discrete_x, "y": rng.normal(size=n), "fold": 2},
        "one value": {"x": 1.0, "y": rng.normal(size=n), "fold": folds},
    }
    pdf = pd.concat(
        pd.DataFrame(columns).assign(name=name) for name, columns in series.items()
    )
    return pdf.assign(id=range(len(pdf)))


@pytest.fixture(scope="module")
def curves(spark, points):
    df = spark.createDataFrame(points).repartition(3)
    return checkpoint(jackknife_lowess(df, ["name"], SPANS))


def test_jackknife_lowess_matches_exact_refits(points, curves):
    actual = to_pandas(curves)
    for name, series in points.groupby("name"):
        tolerance = 0.002 * series.y.std() if name in ("waves", "line") else 1e-8
        assert_same_rows(
            actual[actual.name == name],
            pd.concat(reference_jackknife(series)),
            tolerance,
        )


def test_selects_narrow_span_for_sinusoid_and_wide_span_for_line(curves):
    errors = to_pandas(errors_by_span(curves, ["name"]))
    best_spans = errors[errors.chosen].set_index("name").span
    assert best_spans.index.is_unique and not {"one fold", "one value"} & set(
        best_spans.index
    )
    assert (best_spans["waves"], best_spans["line"]) == (1 / 8, 2 / 3)


def test_span_with_fewer_predictions_is_not_selected(spark):
    held_out = {0.1: (1.0, None), 0.2: (2.0, 6.0), 0.5: (0.0, 0.0)}
    rows = [
        ("a", span, y, prediction, 0.5)
        for span, predictions in held_out.items()
        for y, prediction in zip((1.0, 3.0), predictions)
    ]
    schema = "name string, span double, y double, held_out double, std_error double"
    assert_rows(
        errors_by_span(create_small_df(spark, rows, schema), ["name"]),
        [
            ("a", 0.1, 1, 0.0, 0.0, 0.5, False),
            ("a", 0.2, 2, 2.0, 5**0.5, 0.5, False),
            ("a", 0.5, 2, 2.0, 5**0.5, 0.5, True),
        ],
    )


def test_every_month_has_error_band_for_selected_span(spark, sample_dir):
    errors = to_pandas(pooled.validate_pooled_lowess(spark, sample_dir))
    bands = to_pandas(pooled.pooled_lowess_bands(spark, sample_dir))
    monthly_pdf = run_reference_query("forecast_monthly_series", sample_dir)
    points = monthly_pdf.melt(
        ["site_id", "ds", "y"], ["air_temp", "pptn"], "predictor", "x"
    ).dropna()
    assert_same_rows(bands.drop(columns=["span", *RESULT_COLUMNS]), points)
    assert len(errors) == 2 * len(pooled.LOWESS_SPANS) and (bands.std_error > 0).all()
    abs_errors = bands.assign(held_out_mae=(bands.y - bands.held_out).abs())
    expected = abs_errors.groupby(
        ["predictor", "span"], as_index=False
    ).held_out_mae.mean()
    assert_same_rows(errors[errors.chosen][expected.columns], expected)


def test_empty_tables_have_no_bands(spark, tmp_path):
    assert pooled.pooled_lowess_bands(spark, write_tables(tmp_path)).isEmpty()
