"""Trend and seasonality models for many series: fitted in tasks, stored as rows, scored in SQL.

Each fitted model is a self-describing struct, `fit`. Fits of different models can therefore share
a table, and forecasting from saved fits needs only a join and native Spark expressions.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, sort_array
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tarn.functions.numbers import literal
from tarn.operators.forecasting.folds import FoldConfig, rolling_origin_folds
from tarn.operators.forecasting.trend_fit import (
    WEEK_DAYS,
    YEAR_DAYS,
    TrendModel,
    fit_many,
)
from tarn.operators.frames import aggregate, derive, repartition_across_cores

Models = Mapping[str, TrendModel]

# Days count from the Unix epoch. `change_days` holds the candidate changepoints, and `turns` the
# nonzero slope changes. Seasonal arrays hold each harmonic's sine and then its cosine coefficient.
FIT_FIELDS = """first_day int, span_days double, scale double, cap double, multiplicative boolean,
    level double, slope double, change_days array<int>, turns array<struct<day: int, by: double>>,
    yearly array<double>, weekly array<double>, regressor_centres array<double>,
    regressor_weights array<double>, below double, above double, forecast_error double,
    drift double, converged boolean"""
NORMAL_90_PERCENT = 1.2815516


def _regressor_array(model: TrendModel) -> str:
    """Return SQL for an array of the model's regressors, which is NULL if any of them is NULL."""
    array_expr = f"CAST(array({', '.join(model.regressors)}) AS array<double>)"
    return f"nvl2({' + '.join(('0', *model.regressors))}, {array_expr}, NULL)"


def expand_by_model(series: DataFrame, models: Models) -> DataFrame:
    """Explode each row into one per `model`, dropping those with missing `regressors`."""
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN {_regressor_array(m)}" for name, m in models.items()
    )
    exploded_df = series.selectExpr("*", f"explode({literal(models)}) AS model")
    return derive(exploded_df, regressors=f"CASE model {when_clauses} END").where(
        "regressors IS NOT NULL"
    )


def _fit_batch(
    models: Models, names: list[str], histories: pa.Array
) -> tuple[list, list[int]]:
    """Fit each distinct (model name, history) pair; return the fits and each row's index into them.

    Pairs are deduplicated because consecutive cutoffs in an unsampled winter share a history.
    """
    rows = histories.flatten()
    days = rows.field("ds").cast(pa.int32()).to_numpy()
    y = rows.field("y").to_numpy()
    x = rows.field("regressors").flatten().to_numpy()
    series_by_model = {name: {} for name in models}
    fit_keys = []
    start = 0
    start_x = 0
    for name, n_rows in zip(names, histories.value_lengths().to_pylist()):
        n_regressors = len(models[name].regressors)
        end = start + n_rows
        end_x = start_x + n_rows * n_regressors
        series = (
            days[start:end],
            y[start:end],
            x[start_x:end_x].reshape(n_rows, n_regressors),
        )
        dedup_key, unique_series = (
            b"".join(array.tobytes() for array in series),
            series_by_model[name],
        )
        fit_keys.append(
            (name, unique_series.setdefault(dedup_key, (len(unique_series), series))[0])
        )
        start, start_x = end, end_x
    fits, offsets = [], {}
    for name, unique_series in series_by_model.items():
        offsets[name] = len(fits)
        fits += fit_many(models[name], [series for _, series in unique_series.values()])
    return fits, [offsets[name] + idx for name, idx in fit_keys]


def _fit_column(models: Models, history: str) -> Column:
    """Fit each row's `model` to its `history` column, an array of (`ds`, `y`, `regressors`)."""
    fit_type = StructType.fromDDL(FIT_FIELDS)
    arrow_type = to_arrow_type(fit_type)

    @arrow_udf(fit_type)
    def fit(names: pa.Array, histories: pa.Array) -> pa.Array:
        fits, indices = _fit_batch(models, names.to_pylist(), histories)
        return pa.array(fits, arrow_type).take(pa.array(indices, pa.int64()))

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF in downstream filters.
    return fit.asNondeterministic()("model", sort_array(history))


def fit_models(rows: DataFrame, keys: Sequence[str], models: Models) -> DataFrame:
    """Return `n_observed` and `fit` (NULL if too short) per key and model of `expand_by_model` rows."""
    observation = "nvl2(y, struct(ds, y, regressors), NULL)"
    group_keys = [*keys, "model"]
    histories_df = aggregate(
        rows, group_keys, n_observed="count(y)", history=f"collect_list({observation})"
    )
    return (
        repartition_across_cores(histories_df, group_keys)
        .withColumn("fit", _fit_column(models, "history"))
        .drop("history")
    )


def find_fit_problems(fits: DataFrame) -> DataFrame:
    """Return the `fit_models` rows with a missing or unconverged fit, with the reason in `problem`.

    A fit that hit the iteration limit is still the best one found, and is used like any other.
    """
    problem = "if(fit IS NULL, 'too short', if(fit.converged, NULL, 'not converged'))"
    return derive(fits, problem=problem).where("problem IS NOT NULL").drop("fit")


def _fourier_series(weights: str, period: float, order: int) -> str:
    """Return SQL for a Fourier series of `order` harmonics, treating missing `weights` as zero."""
    angles = (
        f"_day * {literal(2 * math.pi * k / period)}" for k in range(1, order + 1)
    )
    features = (f"{func}({angle})" for angle in angles for func in ("sin", "cos"))
    terms = (
        f"coalesce(get({weights}, {i}) * {feature}, 0)"
        for i, feature in enumerate(features)
    )
    return f"({' + '.join(terms) or '0D'})"


def predict(rows: DataFrame, models: Models) -> DataFrame:
    """Add components, `yhat` and its 80% interval to `expand_by_model` rows joined to their `fit`.

    In a multiplicative model `yearly`, `weekly` and `regressor_effect` are fractions of `trend`.
    Up to the last observation, the interval comes from the residual quantiles. After that, it
    combines forecast error with trend drift, assuming slope changes continue at the historical rate.
    """
    yearly = _fourier_series(
        "fit.yearly", YEAR_DAYS, max(model.yearly_order for model in models.values())
    )
    weekly = _fourier_series(
        "fit.weekly", WEEK_DAYS, max(model.weekly_order for model in models.values())
    )
    trend_growth = """aggregate(fit.turns, fit.slope * (_day - fit.first_day),
        (total, turn) -> total + turn.by * greatest(_day - turn.day, 0))"""
    regressor_effect = """aggregate(
        transform(regressors, (x, i) -> (x - fit.regressor_centres[i]) * fit.regressor_weights[i]),
        0D, (total, part) -> total + part)"""
    horizon = "((_day - fit.first_day) / fit.span_days - 1)"
    std_error = f"hypot(fit.forecast_error, fit.drift * pow({horizon}, 1.5D))"

    components_df = derive(
        derive(
            rows, _day="unix_date(ds)", _unit="if(fit.multiplicative, 1D, fit.scale)"
        ),
        _line=f"fit.level + ({trend_growth}) / fit.span_days",
        _reach=f"if({horizon} > 0, {literal(NORMAL_90_PERCENT)} * {std_error}, NULL)",
        yearly=f"_unit * {yearly}",
        weekly=f"_unit * {weekly}",
        regressor_effect=f"_unit * {regressor_effect}",
    )
    components_df = derive(
        components_df, trend="coalesce(fit.cap / (1 + exp(-_line)), fit.scale * _line)"
    )
    effects = "(yearly + weekly + regressor_effect) * if(fit.multiplicative, trend, 1)"
    return derive(
        derive(components_df, yhat=f"trend + {effects}"),
        yhat_lower="yhat + fit.scale * coalesce(-_reach, fit.below)",
        yhat_upper="yhat + fit.scale * coalesce(_reach, fit.above)",
    ).drop("_day", "_unit", "_line", "_reach")


def add_future_days(series: DataFrame, keys: Sequence[str], days: int) -> DataFrame:
    """Extend each series by `days` daily rows with NULL `y`, and add an `is_future` flag."""
    future_dates_df = aggregate(series, keys, last="max(ds)").selectExpr(
        *keys,
        f"explode(slice(sequence(last, date_add(last, {days})), 2, {days})) AS ds",
    )
    past_df = derive(series, is_future="false")
    future_df = derive(future_dates_df, is_future="true")
    return past_df.unionByName(future_df, allowMissingColumns=True)


def slope_changes(fits: DataFrame, keys: Sequence[str], threshold: float) -> DataFrame:
    """Return one row per candidate changepoint, with the scaled slopes before and after it."""

    def build_slope_expr(condition: str) -> str:
        return f"aggregate(fit.turns, fit.slope, (s, turn) -> s + if({condition}, turn.by, 0))"

    changepoints_df = fits.selectExpr(
        "*", "posexplode(fit.change_days) AS (place, day)"
    ).selectExpr(
        *keys,
        "place + 1 AS change_no",
        "date_from_unix_date(day) AS ds",
        f"{build_slope_expr('turn.day < day')} AS slope_before",
        f"{build_slope_expr('turn.day <= day')} AS slope_after",
    )
    return derive(
        changepoints_df,
        is_material=f"abs(slope_after - slope_before) >= {literal(threshold)}",
    )


def backtest(
    series: DataFrame,
    keys: Sequence[str],
    name: str,
    model: TrendModel,
    fold_config: FoldConfig,
) -> DataFrame:
    """Refit `model` on each cutoff's training rows only, and predict its observed test rows."""
    models = {name: model}
    input_df = series.selectExpr(
        *keys, "ds", "y", f"{_regressor_array(model)} AS regressors"
    )
    collect_expr = (
        "collect_list(if(r.y IS NOT NULL AND r.regressors IS NOT NULL, r, NULL))"
    )
    folds_df = rolling_origin_folds(
        input_df, keys, fold_config, {"history": collect_expr}, {"tests": collect_expr}
    )
    testable_df = derive(
        folds_df.where("size(tests) > 0"), model=literal(name), n_known="size(history)"
    )
    fits_df = repartition_across_cores(testable_df, [*keys, "n_known"]).withColumn(
        "fit", _fit_column(models, "history")
    )
    valid_fits_df = fits_df.where("fit IS NOT NULL")
    return predict(
        valid_fits_df.selectExpr(*keys, "cutoff", "fit", "inline(tests)"), models
    ).selectExpr(
        *keys,
        "cutoff",
        "ds",
        "datediff(ds, cutoff) AS horizon_days",
        "y",
        "yhat",
        "yhat_lower",
        "yhat_upper",
        "fit.converged",
    )
