"""Tests for the temperature regression and its backtest against NumPy least squares."""

import math

import numpy as np
import pandas as pd
import pytest

from tests import plain
from tests.support import assert_rows, assert_same_rows

HORIZON = pd.Timedelta(days=180)


def fit_reference_line(pdf):
    """Regress log(y) on air temperature; return valid rows with `residual` and (intercept, slope).

    If no line can be fitted, return no rows and NaN coefficients.
    """
    pdf = pdf[(pdf.y > 0) & pdf.air_temp.notna()]
    if len(pdf) < 3 or pdf.air_temp.round(9).nunique() < 2:
        return pdf[:0], (math.nan, math.nan)
    slope, intercept = np.polyfit(pdf.air_temp, np.log(pdf.y), 1)
    residual = np.log(pdf.y) - intercept - slope * pdf.air_temp
    return pdf.assign(residual=residual), (intercept, slope)


@pytest.fixture(scope="module")
def fits(awkward_dir):
    fits_by_site = {
        site: fit_reference_line(pdf)
        for site, pdf in plain.forecast_series(awkward_dir).items()
    }
    return [
        (site, pdf, coefs) for site, (pdf, coefs) in fits_by_site.items() if len(pdf)
    ]


@pytest.fixture(scope="module")
def folds(awkward_dir):
    splits = []
    for site, pdf in plain.forecast_series(awkward_dir).items():
        cutoff = pdf.index[-1] - HORIZON
        while (cutoff - pdf.index[0]).days > 3650:
            after_cutoff = pdf[pdf.index > cutoff]
            splits.append(
                (site, cutoff, pdf[:cutoff], after_cutoff[: cutoff + HORIZON])
            )
            cutoff -= pd.Timedelta(days=90)
    return splits


def test_monthly_series(awkward_result, awkward_dir):
    expected = plain.concat_sites(plain.forecast_series(awkward_dir), "ds")
    assert_same_rows(awkward_result("forecast_monthly_series"), expected)


def test_coefficients_standard_errors_and_saved_residuals(
    awkward_result, awkward_out, fits
):
    expected, expected_residuals = [], []
    for site, pdf, coefs in fits:
        design = np.column_stack([np.ones(len(pdf)), pdf.air_temp])
        sigma = math.sqrt((pdf.residual**2).sum() / (len(pdf) - 2))
        std_errors = sigma * np.sqrt(np.diag(np.linalg.inv(design.T @ design)))
        t = coefs / std_errors
        r2 = 1 - pdf.residual.var() / np.log(pdf.y).var()
        expected.append((site, len(pdf), *coefs, *std_errors, *t, t[1] ** 2, r2, sigma))
        expected_residuals += [
            (site, day.date(), value) for day, value in pdf.residual.items()
        ]
    assert_rows(awkward_result("fit_log_linear"), expected)
    saved_residuals = awkward_out.read("log_linear_residuals")
    assert_rows(saved_residuals.select("site_id", "ds", "residual"), expected_residuals)


def test_residual_autocorrelation_and_density(awkward_result, fits):
    expected_acf, expected_density = [], []
    for site, pdf, _ in fits:
        resid, n = pdf.residual.to_numpy(), len(pdf)
        acf = np.correlate(resid, resid, "full")[n - 1 :] / (resid @ resid)
        for lag in range(min(n - 1, math.ceil(10 * math.log10(n))) + 1):
            band = 1.959964 * math.sqrt((1 + 2 * (acf[1:lag] ** 2).sum()) / n)
            expected_acf.append((site, lag, acf[lag], band if lag else 0))
        bandwidth = resid.std(ddof=1) * n**-0.2
        for i, x in enumerate(
            np.linspace(resid.min() - 3 * bandwidth, resid.max() + 3 * bandwidth, 100)
        ):
            density = np.exp(-(((x - resid) / bandwidth) ** 2) / 2).mean() / (
                bandwidth * math.sqrt(2 * math.pi)
            )
            expected_density.append((site, i, x, density, bandwidth))
    assert_rows(awkward_result("residual_autocorrelation"), expected_acf)
    assert_rows(awkward_result("residual_density"), expected_density)


def test_forecast_folds(awkward_result, folds):
    expected = [
        (site, cutoff.date(), len(train), train.y.count(), len(test), test.y.count())
        for site, cutoff, train, test in folds
    ]
    assert_rows(awkward_result("forecast_folds"), expected)


def test_backtest_predictions_and_horizon_metrics(awkward_result, folds):
    expected_predictions = []
    for site, cutoff, train, test in folds:
        _, (intercept, slope) = fit_reference_line(train)
        for day, y, yhat in zip(
            test.index, test.y, np.exp(intercept + slope * test.air_temp)
        ):
            expected_predictions.append(
                (site, cutoff.date(), day.date(), (day - cutoff).days, y, yhat)
            )
    result = awkward_result("backtest_log_linear")
    assert_rows(result, expected_predictions)

    expected_metrics = []
    valid_pdf = (
        pd.DataFrame(expected_predictions, columns=result.columns)
        .query("y > 0")
        .dropna()
    )
    for site, scored in valid_pdf.groupby("site_id"):
        window_size = max(1, len(scored) // 10)
        errors = (scored.yhat - scored.y).abs()
        counts = scored.horizon_days.value_counts().sort_index()
        for horizon in counts.index[counts.cumsum() >= window_size]:
            trailing_counts = counts.loc[:horizon][::-1]
            window_counts = (
                window_size - (trailing_counts.cumsum() - trailing_counts)
            ).clip(0, trailing_counts)
            weights = scored.horizon_days.map(window_counts / trailing_counts).fillna(0)
            mse, mae, mape = np.average(
                [errors**2, errors, errors / scored.y], 1, weights
            )
            expected_metrics.append(
                (site, horizon, counts[horizon], mse, math.sqrt(mse), mae, mape)
            )
    assert_rows(awkward_result("horizon_metrics"), expected_metrics)
