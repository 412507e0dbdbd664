"""Rolling-origin backtests of the chlorophyll models over a six-month forecast horizon."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarn.operators.forecasting import evaluation, trend
from tarn.operators.forecasting.folds import FoldConfig, rolling_origin_folds
from tarn.operators.forecasting.regression import MIN_ROWS, log_linear_backtest
from tarn.operators.frames import derive, rank_within, union_all
from tarn.plans.forecasts import MONTHLY_MODELS, SERIES_TABLES, forecast_monthly_series
from tarn.plans.lakes import SITE_KEYS
from tarn.session import checkpoint
from tarn.sources.store import OutputFolder
from tarn.sources.tables import compute_tables_signature

LOG_LINEAR = "log_linear"
ALL_MODELS = (*MONTHLY_MODELS, LOG_LINEAR)
BACKTEST_SPANS = FoldConfig(initial=3650, horizon=180, period=90)


def forecast_folds(
    spark: SparkSession, data_dir: str, spans: FoldConfig = BACKTEST_SPANS
) -> DataFrame:
    """Return each site's backtest cutoffs with the number of training and test months."""
    return rolling_origin_folds(
        forecast_monthly_series(spark, data_dir).select(*SITE_KEYS, "ds", "y"),
        SITE_KEYS,
        spans,
        training={"n_train": "count(r)", "n_train_observed": "count(r.y)"},
        test={"n_test": "count(r)", "n_test_observed": "count(r.y)"},
    )


def backtest_log_linear(
    spark: SparkSession, data_dir: str, spans: FoldConfig = BACKTEST_SPANS
) -> DataFrame:
    """Refit the temperature regression at each cutoff and predict the following months."""
    return log_linear_backtest(
        forecast_monthly_series(spark, data_dir), SITE_KEYS, "air_temp", spans
    )


def horizon_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature regression's error metrics by forecast horizon."""
    return evaluation.metrics_by_horizon(
        backtest_log_linear(spark, data_dir), SITE_KEYS
    )


def mape_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature regression's percentage error by calendar month, with a 95% CI."""
    monthly_errors = evaluation.errors_by_month(
        backtest_log_linear(spark, data_dir),
        SITE_KEYS,
        n_rows="count(*)",
        median_pct="median(error_pct)",
        mean_pct="avg(error_pct)",
        errors="collect_list(error_pct)",
    )
    return evaluation.bootstrap_median_interval(monthly_errors, "errors")


def _unconverged_cutoffs(predictions: DataFrame, *keys: str) -> DataFrame:
    return (
        predictions.filter("NOT converged")
        .select(*SITE_KEYS, *keys, "cutoff")
        .distinct()
    )


def backtest_additive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    spans: FoldConfig = BACKTEST_SPANS,
) -> DataFrame:
    """Backtest the additive baseline and save its predictions, plus errors and coverage by horizon.

    Also writes a report of the cutoffs at which the fit did not converge.
    """
    out = OutputFolder(spark, out_dir)
    series = forecast_monthly_series(spark, data_dir)
    predictions = trend.backtest(
        series, SITE_KEYS, "additive", MONTHLY_MODELS["additive"], spans
    )
    saved_predictions = out.save("additive_predictions", predictions)
    out.write(
        "additive_errors_by_horizon",
        evaluation.metrics_by_horizon(saved_predictions, SITE_KEYS),
    )
    out.write("additive_unconverged", _unconverged_cutoffs(saved_predictions))
    return saved_predictions.drop("converged")


def _common_cutoffs(series: DataFrame, spans: FoldConfig) -> DataFrame:
    """Return the cutoffs and test months on which every model can be fitted and evaluated."""
    is_valid = "r.y > 0 AND r.air_temp IS NOT NULL"
    folds = rolling_origin_folds(
        series,
        SITE_KEYS,
        spans,
        training={"temperatures": f"collect_set(if({is_valid}, r.air_temp, NULL))"},
        test={"months": f"collect_list(if({is_valid}, r.ds, NULL))"},
    )
    eligible_folds = folds.filter(f"size(temperatures) >= {MIN_ROWS}")
    return eligible_folds.selectExpr(*SITE_KEYS, "cutoff", "explode(months) AS ds")


def _backtest(series: DataFrame, spans: FoldConfig, name: str) -> DataFrame:
    if name == LOG_LINEAR:
        predictions = log_linear_backtest(series, SITE_KEYS, "air_temp", spans)
        null_bounds = dict.fromkeys(("yhat_lower", "yhat_upper"), "double(NULL)")
        predictions = derive(predictions, **null_bounds, converged="true")
    else:
        predictions = trend.backtest(
            series, SITE_KEYS, name, MONTHLY_MODELS[name], spans
        )
    return derive(predictions, model=f"'{name}'")


def compare_forecast_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: Sequence[str] = ALL_MODELS,
    initial_days: int = BACKTEST_SPANS.initial,
    horizon_days: int = BACKTEST_SPANS.horizon,
    period_days: int = BACKTEST_SPANS.period,
) -> DataFrame:
    """Rank the models per site and calendar month by their median percentage error in backtests.

    All models are scored on the same evaluation set. Each backtest is saved as a stage and reused
    on restart. Series too short for any cutoff and fits that did not converge are reported.
    """
    if unknown := set(models) - set(ALL_MODELS):
        raise ValueError(f"unknown models {sorted(unknown)}; choose from {ALL_MODELS}")
    spans = FoldConfig(initial_days, horizon_days, period_days)
    input_signature = compute_tables_signature(spark, data_dir, *SERIES_TABLES)
    out = OutputFolder(spark, out_dir, f"{input_signature};{spans};{MONTHLY_MODELS}")
    series = out.stage(
        "monthly_series", partial(forecast_monthly_series, spark, data_dir)
    )
    eval_set = checkpoint(_common_cutoffs(series, spans))
    out.write(
        "backtest_too_short",
        series.select(*SITE_KEYS).distinct().join(eval_set, SITE_KEYS, "left_anti"),
    )

    backtests = (
        out.stage(f"backtest_{model}", partial(_backtest, series, spans, model))
        for model in models
    )
    predictions = union_all(backtests)
    out.write("backtest_unconverged", _unconverged_cutoffs(predictions, "model"))
    errors = evaluation.errors_by_month(
        predictions.join(eval_set, [*SITE_KEYS, "cutoff", "ds"]),
        [*SITE_KEYS, "model"],
        n_predictions="count(*)",
        median_pct="median(error_pct)",
        coverage_frac=f"avg({evaluation.IN_INTERVAL_EXPR})",
    )
    return rank_within(errors, [*SITE_KEYS, "month_no"], "median_pct, model")
