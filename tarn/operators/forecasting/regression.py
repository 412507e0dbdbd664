"""Log-linear regression, ln(y) = intercept + slope * x, and residual diagnostics."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tarn.functions.numbers import snap_to_zero, is_constant, literal
from tarn.functions.windows import over_clause
from tarn.operators.forecasting.folds import FoldConfig, rolling_origin_folds
from tarn.operators.frames import aggregate, derive

MIN_ROWS = 3
NORMAL_97_5_PERCENT = 1.959964

_CAN_FIT = f"n_rows >= {MIN_ROWS} AND NOT {is_constant('_least', '_greatest')}"


def _ols_aggregates(x: str, y: str) -> dict[str, str]:
    """Return the SQL aggregates for the OLS fit. Non-positive y is ignored, as its log is NULL."""
    valid_x = f"if({y} > 0, {x}, NULL)"
    return {
        "intercept": f"regr_intercept(ln({y}), {x})",
        "slope": f"regr_slope(ln({y}), {x})",
        "n_rows": f"count({valid_x})",
        "_least": f"min({valid_x})",
        "_greatest": f"max({valid_x})",
    }


def log_linear_residuals(series: DataFrame, keys: Sequence[str], x: str) -> DataFrame:
    """Return the valid rows of each fittable series, with `fitted` and `residual` on the log scale.

    Each row also includes its series' `n_rows`, `intercept`, `slope` and residual `sigma`.
    """
    window = over_clause(keys)
    valid_df = series.filter(f"y > 0 AND {x} IS NOT NULL").select(*keys, "ds", x, "y")
    coefs_df = derive(
        valid_df,
        **{name: f"{expr} {window}" for name, expr in _ols_aggregates(x, "y").items()},
    )
    fitted_df = derive(coefs_df.filter(_CAN_FIT), fitted=f"intercept + slope * {x}")
    residuals_df = derive(
        fitted_df.drop("_least", "_greatest"), residual="ln(y) - fitted"
    )
    sigma_df = derive(
        residuals_df, sigma=f"sqrt(sum(residual * residual) {window} / (n_rows - 2))"
    )
    return derive(sigma_df, sigma=snap_to_zero("sigma"))


def log_linear_summary(residuals: DataFrame, keys: Sequence[str], x: str) -> DataFrame:
    """Return each fit's coefficients, standard errors, t and F statistics, and R-squared."""
    moments_df = aggregate(
        residuals,
        [*keys, "n_rows", "intercept", "slope", "sigma"],
        mean_x=f"avg({x})",
        sxx=f"regr_sxx(ln(y), {x})",
        r2=f"if({is_constant('min(y)', 'max(y)')}, NULL, regr_r2(ln(y), {x}))",
    )
    std_errors_df = derive(
        moments_df,
        se_intercept="sigma * sqrt(1 / n_rows + mean_x * mean_x / sxx)",
        se_slope="sigma / sqrt(sxx)",
    )
    return std_errors_df.selectExpr(
        *keys,
        "n_rows",
        "intercept",
        "slope",
        "se_intercept",
        "se_slope",
        "try_divide(intercept, se_intercept) AS t_intercept",
        "try_divide(slope, se_slope) AS t_slope",
        "pow(try_divide(slope, se_slope), 2) AS f_stat",
        "r2",
        "sigma",
    )


def log_linear_backtest(
    series: DataFrame, keys: Sequence[str], x: str, fold_config: FoldConfig
) -> DataFrame:
    """Fit on each cutoff's training rows and predict `yhat` for its test rows."""
    folds_df = rolling_origin_folds(
        series.select(*keys, "ds", x, "y"),
        keys,
        fold_config,
        training=_ols_aggregates(f"r.{x}", "r.y"),
        test={"tests": "collect_list(r)"},
    )
    return folds_df.selectExpr("*", "inline(tests)").selectExpr(
        *keys,
        "cutoff",
        "ds",
        "datediff(ds, cutoff) AS horizon_days",
        "y",
        f"if({_CAN_FIT}, exp(intercept + slope * {x}), NULL) AS yhat",
    )


def autocorrelation(series: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute `acf` and Bartlett's 95% `band` per `lag_no` (in rows), up to 10 * log10(n)."""
    centred_df = derive(series, _value=f"{column} - avg({column}) {over_clause(keys)}")
    collected_df = aggregate(
        centred_df,
        keys,
        n="int(count(*))",
        e="sort_array(collect_list(struct(ds, _value)))._value",
    )
    lags_df = collected_df.selectExpr(
        "*", "explode(sequence(0, least(n - 1, int(ceil(10 * log10(n)))))) AS lag_no"
    )
    product_sum = "aggregate(sequence(lag_no, n - 1), 0D, (total, i) -> total + e[i] * e[i - lag_no])"
    sums_df = lags_df.selectExpr(*keys, "lag_no", "n", f"{product_sum} AS products")
    acf_df = derive(
        sums_df,
        acf=f"try_divide(products, first(products) {over_clause(keys, 'lag_no')})",
    )
    prior_lags_window = over_clause(
        keys, "lag_no", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    variance = (
        f"coalesce(sum(acf * acf * if(lag_no = 0, 1, 2)) {prior_lags_window}, 0) / n"
    )
    return acf_df.selectExpr(
        *keys,
        "lag_no",
        "acf",
        f"{literal(NORMAL_97_5_PERCENT)} * sqrt({variance}) AS band",
    )


def kernel_density(
    series: DataFrame, keys: Sequence[str], column: str, n_points: int
) -> DataFrame:
    """Estimate a Gaussian kernel `density` at evenly spaced `x`, with `bandwidth` by Scott's rule."""
    window = over_clause(keys)
    stats_df = derive(
        series,
        _width=f"stddev_samp({column}) {window} * pow(count({column}) {window}, -0.2D)",
        _least=f"min({column}) {window}",
        _greatest=f"max({column}) {window}",
    ).filter("_width > 0")
    grid_df = derive(
        stats_df.selectExpr("*", f"explode(sequence(0, {n_points - 1})) AS point_no"),
        x=f"_least - 3 * _width + point_no * (_greatest - _least + 6 * _width) / {n_points - 1}",
    )
    z = f"((x - {column}) / _width)"
    density = f"avg(exp(-{z} * {z} / 2) / _width) / {literal(math.sqrt(2 * math.pi))}"
    return aggregate(
        grid_df,
        [*keys, "point_no"],
        x="min(x)",
        density=density,
        bandwidth="min(_width)",
    )
