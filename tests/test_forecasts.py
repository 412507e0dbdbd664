"""Tests for forecast models: synthetic trends and seasonality, holdout accuracy and data leakage."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tarn.operators.forecasting import smoothing, trend, trend_fit
from tarn.operators.forecasting.folds import FoldConfig
from tarn.operators.forecasting.trend_fit import changepoint_indices, solve_lasso
from tarn.operators.frames import derive, create_small_df
from tarn.plans import backtests, forecasts
from tarn.plans.forecasts import MONTHLY_MODELS
from tarn.sources.store import OutputFolder
from tests.awkward import ONE_DAY
from tests.support import assert_rows, assert_same_rows, to_pandas, run_reference_query

SITE_KEYS = ["site_id"]
MONTH_ENDS = pd.date_range("1990-01-31", periods=240, freq="ME")
TIME = np.linspace(0, 1, 240)
ANNUAL_CYCLE = np.sin(
    2 * np.pi * MONTH_ENDS.to_numpy("datetime64[D]").astype(int) / 365.25
)
TEMPERATURE = np.random.default_rng(0).normal(10, 3, 240)
NOISE = np.random.default_rng(1).normal(size=240)
PIECEWISE_TREND = 10 + 20 * np.minimum(TIME, 1 - TIME)


def make_series_df(spark, *site_series):
    rows = [
        (site, *row)
        for site, y in enumerate(site_series)
        for row in zip(MONTH_ENDS.date, TEMPERATURE, y)
    ]
    return create_small_df(
        spark, rows, "site_id int, ds date, air_temp double, y double"
    )


def fit_and_predict(df, model_name, **overrides):
    models = {model_name: replace(MONTHLY_MODELS[model_name], **overrides)}
    df = trend.expand_by_model(df, models)
    fits = trend.fit_models(df, SITE_KEYS, models)
    predictions = trend.predict(
        df.join(fits.where("fit IS NOT NULL"), [*SITE_KEYS, "model"]), models
    )
    return fits, to_pandas(predictions.drop("fit")).sort_values([*SITE_KEYS, "ds"])


def test_lasso_solution_satisfies_kkt_conditions():
    rng = np.random.default_rng(2)
    design = rng.normal(size=(50, 12)).cumsum(axis=1)
    gram = design.T @ design
    xty = design.T @ rng.normal(size=50)
    penalty = np.array([0, 0, *[4.0] * 10])
    coefs, converged = solve_lasso(gram, xty, penalty, rng.normal(size=12))
    neg_gradient = xty - gram @ coefs
    active = coefs != 0
    assert converged and 2 < active.sum() < 12
    np.testing.assert_allclose(
        neg_gradient[active], (penalty * np.sign(coefs))[active], atol=1e-8
    )
    assert (np.abs(neg_gradient[~active]) <= penalty[~active]).all()


@pytest.mark.parametrize("n", [2, 3, 5, 33, 34, 200])
def test_changepoints_are_evenly_spaced_over_first_80_percent(n):
    last_index = 4 * n // 5 - 1
    count = min(25, last_index)
    assert changepoint_indices(n, 25).tolist() == [
        int(k * last_index / count + 0.5) for k in range(1, count + 1)
    ]


def test_recovers_synthetic_changepoint_and_seasonality(spark):
    fits, result = fit_and_predict(
        make_series_df(spark, PIECEWISE_TREND + 3 * ANNUAL_CYCLE + 0.3 * NOISE),
        "additive",
    )
    np.testing.assert_allclose(result.trend, PIECEWISE_TREND, atol=0.4)
    np.testing.assert_allclose(result.yearly, 3 * ANNUAL_CYCLE, atol=0.3)
    changepoints = to_pandas(trend.slope_changes(fits, SITE_KEYS, 0.01)).sort_values(
        "change_no"
    )
    assert (
        changepoints.slope_after.tolist()[:-1] == changepoints.slope_before.tolist()[1:]
    )
    assert 1 <= changepoints.is_material.sum() <= 8
    assert changepoints.ds[
        (changepoints.slope_after - changepoints.slope_before).idxmin()
    ].year in (1999, 2000)


def test_doubling_series_doubles_only_multiplicative_trend(spark):
    y = PIECEWISE_TREND * (1 + 0.4 * ANNUAL_CYCLE) + 0.2 * NOISE
    _, result = fit_and_predict(make_series_df(spark, y, 2 * y), "multiplicative")
    original, doubled = (result[result.site_id == site] for site in (0, 1))
    np.testing.assert_allclose(original.yearly, 0.4 * ANNUAL_CYCLE, atol=0.02)
    np.testing.assert_allclose(doubled.yearly, original.yearly)
    np.testing.assert_allclose(doubled.trend, 2 * original.trend)


def test_recovers_synthetic_temperature_effect(spark):
    effect = 0.2 * (TEMPERATURE - TEMPERATURE.mean()) / TEMPERATURE.std()
    df = make_series_df(spark, PIECEWISE_TREND * (1 + effect) + 0.1 * NOISE)
    _, result = fit_and_predict(df, "temp_only", regressors=("air_temp", "5D"))
    np.testing.assert_allclose(result.regressor_effect, effect, atol=0.01)
    assert not result.yearly.any()


def test_logistic_trend_saturates_below_cap(spark):
    curve = 30 / (1 + np.exp(6 - 14 * TIME))
    _, result = fit_and_predict(make_series_df(spark, curve + 0.1 * NOISE), "logistic")
    np.testing.assert_allclose(result.trend, curve, atol=0.5)
    assert result.trend.between(0, result.y.max()).all()


@pytest.mark.parametrize("name", MONTHLY_MODELS)
def test_degenerate_series_are_fitted_or_skipped(spark, name):
    nulls = [None] * 200
    _, result = fit_and_predict(
        make_series_df(spark, nulls, [3, *nulls], [1, 9, *nulls], [4] * 30, [0] * 30),
        name,
    )
    assert set(result.site_id) == ({2, 3} if name == "logistic" else {2, 3, 4})
    assert np.isfinite(result[["trend", "yhat", "yhat_lower", "yhat_upper"]]).all(
        axis=None
    )
    np.testing.assert_allclose(result.yhat[result.site_id == 3], 4, rtol=0.01)


def test_non_converged_fits_are_reported(spark, monkeypatch):
    df = make_series_df(spark, PIECEWISE_TREND + NOISE, [3.0])
    assert_rows(
        trend.find_fit_problems(fit_and_predict(df, "logistic")[0]),
        [(1, "logistic", 1, "too short")],
    )
    monkeypatch.setattr(trend_fit, "MAX_STEPS", 2)
    problems = trend.find_fit_problems(fit_and_predict(df, "logistic")[0])
    assert_rows(
        problems.select(*SITE_KEYS, "problem"), [(0, "not converged"), (1, "too short")]
    )


def test_backtest_does_not_leak_data_after_cutoff(spark):
    def run_backtest(df):
        result = trend.backtest(
            df, SITE_KEYS, "m", MONTHLY_MODELS["logistic"], FoldConfig(3650, 180, 360)
        )
        return to_pandas(result.where("cutoff < DATE'2004-08-01'").drop("y"))

    df = make_series_df(spark, PIECEWISE_TREND + NOISE)
    original = run_backtest(df)
    assert original.ds.max() > date(2004, 8, 1)
    perturbed = run_backtest(derive(df, y="if(ds > DATE'2004-08-01', 100 * y, y)"))
    assert_same_rows(perturbed, original, tolerance=0)


def assert_fits_history(result):
    assert np.isfinite(result.drop(columns="y").select_dtypes(float)).all(axis=None)
    observed = result.dropna(subset="y")
    deviations = observed.y - observed.groupby("site_id").y.transform("mean")
    assert ((observed.y - observed.yhat) ** 2).sum() < (deviations**2).sum()
    if "yhat_lower" in observed:
        assert (
            0.75
            < observed.y.between(observed.yhat_lower, observed.yhat_upper).mean()
            < 0.85
        )


def filter_fittable_sites(pdf):
    return pdf[pdf.groupby("site_id").y.transform("count") >= 2]


@pytest.fixture(scope="module")
def sample_months(sample_dir):
    return run_reference_query("forecast_monthly_series", sample_dir)


def test_monthly_additive_and_multiplicative_models(spark, sample_dir, sample_months):
    additive = to_pandas(forecasts.forecast_monthly_additive(spark, sample_dir))
    multiplicative = to_pandas(
        forecasts.forecast_monthly_multiplicative(spark, sample_dir)
    )
    np.testing.assert_allclose(additive.yhat, additive.trend + additive.yearly)
    np.testing.assert_allclose(
        multiplicative.yhat, multiplicative.trend * (1 + multiplicative.yearly)
    )
    for result in (additive, multiplicative):
        assert_fits_history(result)
        assert_same_rows(
            result[[*SITE_KEYS, "ds", "y"]],
            filter_fittable_sites(sample_months)[[*SITE_KEYS, "ds", "y"]],
        )


def test_temperature_models(spark, sample_dir, sample_months):
    monthly = filter_fittable_sites(sample_months.dropna(subset="air_temp"))
    result = to_pandas(forecasts.forecast_with_temperature(spark, sample_dir))
    results_by_model = dict(list(result.groupby("model")))
    results_by_model["logistic"] = to_pandas(
        forecasts.forecast_logistic(spark, sample_dir)
    ).assign(yearly=0)
    assert sorted(results_by_model) == [
        "exp_temp_yearly",
        "logistic",
        "temp_only",
        "temp_yearly",
    ]
    for pdf in results_by_model.values():
        assert_fits_history(pdf)
        assert_same_rows(pdf[[*SITE_KEYS, "ds", "y"]], monthly[[*SITE_KEYS, "ds", "y"]])
        np.testing.assert_allclose(
            pdf.yhat, pdf.trend * (1 + pdf.yearly + pdf.temp_effect)
        )
        assert pdf.dropna().groupby("site_id").temp_effect.mean().abs().max() < 1e-9
    assert results_by_model["logistic"].cap.equals(
        results_by_model["logistic"].groupby("site_id").y.transform("max")
    )


def test_daily_model_forecasts_one_year_and_reports_short_series(
    spark, awkward_dir, tmp_path
):
    result = to_pandas(forecasts.forecast_daily_chla(spark, awkward_dir, str(tmp_path)))
    daily = run_reference_query("daily_matrix", awkward_dir)
    daily = daily.rename(columns={"obs_date": "ds", "chla_lake": "y"})
    history = result[~result.is_future]
    future = result[result.is_future]
    assert_same_rows(
        history[[*SITE_KEYS, "ds", "y"]],
        filter_fittable_sites(daily)[[*SITE_KEYS, "ds", "y"]],
    )
    assert (
        future.y.isna().all() and (future.groupby("site_id").ds.nunique() == 365).all()
    )
    horizons = future.groupby("site_id").ds.max() - history.groupby("site_id").ds.max()
    assert {horizon.days for horizon in horizons} == {365}
    np.testing.assert_allclose(
        result.yhat, result.trend + result.yearly + result.weekly
    )
    assert_fits_history(result)
    report = OutputFolder(spark, str(tmp_path)).read("daily_problems")
    assert_rows(report.select("site_id", "problem"), [(ONE_DAY, "too short")])


def test_longer_horizon_reuses_saved_fits(spark, tiny_dir, tmp_path, monkeypatch):
    short_forecast = to_pandas(
        forecasts.forecast_daily_chla(spark, tiny_dir, str(tmp_path), days_ahead=1)
    )
    monkeypatch.setattr(trend, "fit_models", None)
    extended = to_pandas(
        forecasts.forecast_daily_chla(spark, tiny_dir, str(tmp_path), days_ahead=2)
    )
    assert_same_rows(
        extended[extended.ds < extended.groupby("site_id").ds.transform("max")],
        short_forecast,
    )


def test_most_sample_changepoints_are_not_material(spark, sample_dir):
    assert (
        0
        < to_pandas(forecasts.trend_changepoints(spark, sample_dir)).is_material.mean()
        < 0.25
    )


def test_changepoints_match_forecast_trend_for_each_model(spark, tiny_dir):
    changepoints = to_pandas(forecasts.compare_trend_turns(spark, tiny_dir))
    additive = changepoints[changepoints.model == "additive"].drop(columns="model")
    assert_same_rows(additive, forecasts.trend_changepoints(spark, tiny_dir))

    with_temperature = to_pandas(forecasts.forecast_with_temperature(spark, tiny_dir))
    results_by_model = dict(list(with_temperature.groupby("model")))
    results_by_model["daily"] = to_pandas(
        forecasts.forecast_daily_chla(spark, tiny_dir)
    )
    results_by_model["multiplicative"] = to_pandas(
        forecasts.forecast_monthly_multiplicative(spark, tiny_dir)
    )
    results_by_model["logistic"] = to_pandas(
        forecasts.forecast_logistic(spark, tiny_dir)
    )
    assert set(changepoints.model) == {"additive", *results_by_model}
    for model, result in results_by_model.items():
        for site, pdf in result.dropna(subset="y").sort_values("ds").groupby("site_id"):
            scaled_trend = (pdf.trend / pdf.y.abs().max()).to_numpy()
            scaled_trend = (
                np.log(scaled_trend / (1 - scaled_trend))
                if model == "logistic"
                else scaled_trend
            )
            days = np.array([day.toordinal() for day in pdf.ds])
            slopes = np.diff(scaled_trend) / np.diff(days) * np.ptp(days)
            indices = changepoint_indices(len(pdf), 25)
            actual = changepoints[
                (changepoints.model == model) & (changepoints.site_id == site)
            ]
            expected = zip(pdf.ds.iloc[indices], slopes[indices - 1], slopes[indices])
            assert_rows(
                actual[["ds", "slope_before", "slope_after"]], expected, tolerance=1e-6
            )


def test_additive_backtest_beats_mean_baseline(spark, sample_dir, tmp_path):
    result = to_pandas(backtests.backtest_additive(spark, sample_dir, str(tmp_path)))
    folds = run_reference_query("fold_rows", sample_dir).dropna(subset="y")
    train_stats = (
        folds[folds.is_training]
        .groupby([*SITE_KEYS, "cutoff"])
        .y.agg(["mean", "count"])
    )
    holdout = folds[~folds.is_training].merge(
        train_stats[train_stats["count"] >= 2].reset_index()
    )
    assert_same_rows(
        result[[*SITE_KEYS, "cutoff", "ds", "y"]],
        holdout[[*SITE_KEYS, "cutoff", "ds", "y"]],
    )
    assert (result.y - result.yhat).abs().median() < (
        holdout.y - holdout["mean"]
    ).abs().median()
    assert result.yhat.between(result.yhat_lower, result.yhat_upper).all()
    errors = to_pandas(
        OutputFolder(spark, str(tmp_path)).read("additive_errors_by_horizon")
    )
    assert 0.6 < errors.coverage_frac.mean() < 0.9


def compute_percent_errors(data_dir):
    pdf = run_reference_query("backtest_log_linear", data_dir).dropna().query("y > 0")
    months = pd.to_datetime(pdf.ds).dt.month.rename("month_no")
    return (100 * (pdf.yhat - pdf.y).abs() / pdf.y).groupby([pdf.site_id, months])


def test_models_are_compared_on_same_holdout_rows(
    spark, sample_dir, tmp_path, monkeypatch
):
    result = to_pandas(
        backtests.compare_forecast_models(spark, sample_dir, str(tmp_path))
    )
    errors = compute_percent_errors(sample_dir)
    expected = errors.agg(n_predictions="count", median_pct="median").reset_index()
    assert_same_rows(result[result.model == "log_linear"][expected.columns], expected)
    assert result.coverage_frac.isna().equals(result.model == "log_linear")
    for _, scores in result.groupby([*SITE_KEYS, "month_no"]):
        assert scores.n_predictions.nunique() == 1
        assert scores.sort_values(["median_pct", "model"]).rank_no.tolist() == list(
            range(1, 8)
        )

    monkeypatch.setattr(trend, "backtest", None)
    assert_same_rows(
        backtests.compare_forecast_models(spark, sample_dir, str(tmp_path)), result
    )


def test_bootstrap_intervals_match_larger_reference_bootstrap(spark, awkward_dir):
    result = to_pandas(backtests.mape_by_month(spark, awkward_dir)).set_index(
        [*SITE_KEYS, "month_no"]
    )
    groups = compute_percent_errors(awkward_dir)
    rng = np.random.default_rng(4)
    assert len(result) == len(groups) > 0
    for key, errors in groups:
        row = result.loc[key]
        assert row.iloc[:3].tolist() == pytest.approx(
            [len(errors), errors.median(), errors.mean()]
        )
        medians = np.median(rng.choice(errors, (50_000, len(errors))), axis=1)
        bounds = np.quantile(medians, [0.005, 0.06, 0.94, 0.995]) + [
            -1e-9,
            1e-9,
            -1e-9,
            1e-9,
        ]
        assert (
            bounds[0] <= row.ci_low <= bounds[1]
            and bounds[2] <= row.ci_high <= bounds[3]
        )


def reference_lowess(x, y):
    robust_weights = np.ones(len(x))
    smoothed = y.copy()
    for _ in range(4):
        for i, distances in enumerate(np.abs(x - x[:, None])):
            radius = np.sort(distances)[2 * len(x) // 3 - 1]
            in_window = (distances < radius) & (robust_weights > 0)
            weights = (1 - (distances[in_window] / radius) ** 3) ** 3 * robust_weights[
                in_window
            ]
            smoothed[i] = y[i]
            if len(set(x[in_window])) > 1:
                smoothed[i] = np.polyfit(
                    x[in_window] - x[i], y[in_window], 1, w=np.sqrt(weights)
                )[1]
        errors = np.abs(y - smoothed)
        if (median_error := np.median(errors)) < 1e-9:
            break
        robust_weights = np.where(
            errors < 6 * median_error, (1 - (errors / (6 * median_error)) ** 2) ** 2, 0
        )
    return smoothed


def test_lowess_matches_pointwise_reference(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(smoothing, "BLOCK_PAIRS", 1000)
    monthly = run_reference_query("forecast_monthly_series", awkward_dir)
    expected = []
    for predictor in ("air_temp", "pptn"):
        for site, pdf in monthly.dropna(subset=[predictor, "y"]).groupby("site_id"):
            x, y = pdf[predictor].to_numpy(), pdf.y.to_numpy()
            if len(pdf) >= 12:
                points = zip(pdf.ds, x, y, reference_lowess(x, y))
                expected += [(site, predictor, *point) for point in points]
    assert_rows(forecasts.lowess_chla(spark, awkward_dir), expected)
