"""Per-site chlorophyll models: trend and yearly seasonality, with or without air temperature."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tarn.functions.calendars import MONTHS
from tarn.operators.clean import slice_time
from tarn.operators.forecasting import regression, trend
from tarn.operators.forecasting.smoothing import lowess
from tarn.operators.forecasting.trend_fit import TrendModel
from tarn.operators.frames import repartition_across_cores, to_long, union_all
from tarn.operators.resample import resample
from tarn.plans.daily import daily_measurements
from tarn.plans.lakes import SITE_KEYS
from tarn.session import checkpoint
from tarn.sources.store import OutputFolder
from tarn.sources.tables import compute_tables_signature

SERIES_TABLES = ("weather_daily", "lake_samples")
SERIES_START = date(1981, 1, 1)
SERIES_END = date(2016, 12, 31)
FORECAST_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")

_TEMPERATURE_MODEL = TrendModel(multiplicative=True, regressors=("air_temp",))
MONTHLY_MODELS = {
    "additive": TrendModel(),
    "multiplicative": TrendModel(multiplicative=True),
    "temp_yearly": _TEMPERATURE_MODEL,
    "temp_only": replace(_TEMPERATURE_MODEL, yearly_order=0),
    "exp_temp_yearly": replace(_TEMPERATURE_MODEL, regressors=("exp(air_temp)",)),
    "logistic": replace(
        _TEMPERATURE_MODEL, yearly_order=0, logistic=True, change_prior=0.5
    ),
}
DAILY_MODELS = {"daily": TrendModel(yearly_order=10, weekly_order=3)}


def forecast_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's monthly mean rain, temperature and chlorophyll (`y`) for 1981-2016."""
    columns = ("pptn", "air_temp", "chla_lake")
    # Load all dates: days outside the range still set a series' bounds, and so its empty months.
    daily_df = daily_measurements(spark, data_dir, columns, start=None)
    monthly_df = resample(daily_df, SITE_KEYS, MONTHS, means=columns)
    series = monthly_df.withColumnsRenamed({"period_end": "ds", "chla_lake": "y"})
    return slice_time(series, SERIES_START, SERIES_END, time="ds")


def _model_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None, models: trend.Models
) -> OutputFolder:
    """Return an output folder that reuses saved fits until the input tables or models change."""
    signature = compute_tables_signature(spark, data_dir, *SERIES_TABLES)
    return OutputFolder(spark, out_dir, f"{signature};{models}")


def _save_fits(
    out: OutputFolder, name: str, model_inputs: DataFrame, models: trend.Models
) -> DataFrame:
    """Save the fits, and a report of the series that are too short or did not converge."""
    fits = out.stage(
        f"{name}_fits", lambda: trend.fit_models(model_inputs, SITE_KEYS, models)
    )
    out.write(f"{name}_problems", trend.find_fit_problems(fits))
    return fits.filter("fit IS NOT NULL")


def _forecast(
    out: OutputFolder,
    name: str,
    series: DataFrame,
    models: trend.Models,
    n_partitions: int = 0,
) -> DataFrame:
    """Predict `series` from its saved fits, repartitioning first if `n_partitions` is set."""
    model_inputs = trend.expand_by_model(series, models)
    join_keys = [*SITE_KEYS, "model"]
    fits = _save_fits(out, name, model_inputs, models)
    model_inputs = (
        model_inputs.repartition(n_partitions, *join_keys)
        if n_partitions
        else model_inputs
    )
    return trend.predict(model_inputs.join(fits, join_keys), models)


def _daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    daily_df = daily_measurements(spark, data_dir, ["chla_lake"])
    return daily_df.withColumnsRenamed({"obs_date": "ds", "chla_lake": "y"})


def _monthly_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    name: str,
    models: Sequence[str],
) -> DataFrame:
    series = checkpoint(forecast_monthly_series(spark, data_dir))
    selected_models = {model: MONTHLY_MODELS[model] for model in models}
    return _forecast(
        _model_folder(spark, data_dir, out_dir, selected_models),
        name,
        series,
        selected_models,
    )


def forecast_daily_chla(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days_ahead: int = 365,
) -> DataFrame:
    """Forecast daily chlorophyll `days_ahead` days with a trend and yearly and weekly seasonality.

    Reruns on the same input data reuse the saved fits, even with a different `days_ahead`.
    """
    daily_df = checkpoint(_daily_series(spark, data_dir))
    series = trend.add_future_days(daily_df, SITE_KEYS, days_ahead)
    out = _model_folder(spark, data_dir, out_dir, DAILY_MODELS)
    # Daily rows compress so well that sizing partitions by shuffle bytes would leave each task
    # sorting millions of rows.
    forecast = _forecast(
        out, "daily", series, DAILY_MODELS, daily_df.rdd.getNumPartitions()
    )
    return forecast.select(
        *SITE_KEYS,
        "ds",
        "is_future",
        "y",
        "trend",
        "yearly",
        "weekly",
        *FORECAST_COLUMNS,
    )


def forecast_monthly_additive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each site's monthly baseline: a piecewise linear trend plus yearly seasonality."""
    forecast = _monthly_forecast(spark, data_dir, out_dir, "additive", ["additive"])
    return forecast.select(*SITE_KEYS, "ds", "y", "trend", "yearly", *FORECAST_COLUMNS)


def forecast_monthly_multiplicative(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast with multiplicative yearly seasonality; `yearly` is a fraction of the trend."""
    forecast = _monthly_forecast(
        spark, data_dir, out_dir, "multiplicative", ["multiplicative"]
    )
    return forecast.select(*SITE_KEYS, "ds", "y", "trend", "yearly", *FORECAST_COLUMNS)


def forecast_with_temperature(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast with a temperature regressor: with seasonality, without it, and exponentiated."""
    models = ["temp_yearly", "temp_only", "exp_temp_yearly"]
    return _monthly_forecast(
        spark, data_dir, out_dir, "temperature", models
    ).selectExpr(
        *SITE_KEYS,
        "model",
        "ds",
        "y",
        "regressors[0] AS regressor",
        "trend",
        "yearly",
        "regressor_effect AS temp_effect",
        "yhat",
    )


def forecast_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast with a logistic trend capped at the site maximum, scaled by a temperature effect."""
    return _monthly_forecast(
        spark, data_dir, out_dir, "logistic", ["logistic"]
    ).selectExpr(
        *SITE_KEYS,
        "ds",
        "y",
        "fit.cap",
        "trend",
        "regressor_effect AS temp_effect",
        "yhat",
    )


def trend_changepoints(
    spark: SparkSession, data_dir: str, threshold: float = 0.01
) -> DataFrame:
    """Return the baseline model's candidate changepoints, flagging material slope changes."""
    models = {"additive": MONTHLY_MODELS["additive"]}
    model_inputs = trend.expand_by_model(
        forecast_monthly_series(spark, data_dir), models
    )
    return trend.slope_changes(
        trend.fit_models(model_inputs, SITE_KEYS, models), SITE_KEYS, threshold
    )


def compare_trend_turns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: Sequence[str] = (*DAILY_MODELS, *MONTHLY_MODELS),
    threshold: float = 0.01,
) -> DataFrame:
    """Compare each site's trend changepoints across the chlorophyll models.

    A changepoint found by several models is unlikely to be a model artefact. Slopes are in units of
    the series maximum per series duration; the logistic model's are those inside its sigmoid. Saves
    the fits, and a report of the series that are too short or did not converge.
    """
    selected_models = {name: (DAILY_MODELS | MONTHLY_MODELS)[name] for name in models}
    grains = ((_daily_series, DAILY_MODELS), (forecast_monthly_series, MONTHLY_MODELS))
    model_inputs = union_all(
        trend.expand_by_model(load_series(spark, data_dir), grain_models).drop(
            "pptn", "air_temp"
        )
        for load_series, available_models in grains
        if (
            grain_models := {
                name: model
                for name, model in selected_models.items()
                if name in available_models
            }
        )
    )
    fits = _save_fits(
        _model_folder(spark, data_dir, out_dir, selected_models),
        "turn",
        model_inputs,
        selected_models,
    )
    return trend.slope_changes(fits, [*SITE_KEYS, "model"], threshold)


def _residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    series = forecast_monthly_series(spark, data_dir)
    return regression.log_linear_residuals(series, SITE_KEYS, "air_temp")


def fit_log_linear(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Regress log chlorophyll on air temperature; save the coefficients and monthly residuals."""
    out = OutputFolder(spark, out_dir)
    residuals = out.save("log_linear_residuals", _residuals(spark, data_dir))
    return out.save(
        "log_linear_fits",
        regression.log_linear_summary(residuals, SITE_KEYS, "air_temp"),
    )


def residual_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of the temperature regression's residuals over sampled months."""
    residuals = _residuals(spark, data_dir).filter("sigma > 0")
    return regression.autocorrelation(residuals, SITE_KEYS, "residual")


def residual_density(
    spark: SparkSession, data_dir: str, points: int = 100
) -> DataFrame:
    """Estimate the kernel density of the temperature regression's residuals to check normality."""
    residuals = repartition_across_cores(
        _residuals(spark, data_dir).filter("sigma > 0"), SITE_KEYS
    )
    return regression.kernel_density(residuals, SITE_KEYS, "residual", points)


def weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot monthly temperature and rain into `predictor` and `x`, alongside chlorophyll `y`."""
    series = forecast_monthly_series(spark, data_dir)
    return to_long(
        series, [*SITE_KEYS, "ds", "y"], ["air_temp", "pptn"], "predictor", "x"
    )


def lowess_chla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit LOWESS curves of chlorophyll against temperature and against rain, per site."""
    return lowess(weather_responses(spark, data_dir), [*SITE_KEYS, "predictor"])
