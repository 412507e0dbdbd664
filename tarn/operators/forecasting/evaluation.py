"""Error metrics for backtest predictions (keys, `ds`, `horizon_days`, `y`, `yhat`)."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from tarn.functions.windows import RUNNING_FRAME, FULL_PARTITION_FRAME, over_clause
from tarn.operators.frames import aggregate, derive

SCORABLE_CONDITION = "y > 0 AND yhat IS NOT NULL"
PERCENT_ERROR_EXPR = "100 * abs(yhat - y) / y"
IN_INTERVAL_EXPR = "double(y BETWEEN yhat_lower AND yhat_upper)"


def metrics_by_horizon(
    predictions: DataFrame, keys: Sequence[str], window_divisor: int = 10
) -> DataFrame:
    """Compute `mse`, `rmse`, `mae`, `mape_frac` and, given intervals, `coverage_frac` by horizon.

    Metrics use a rolling window of 1 / `window_divisor` of the key's predictions. The window covers
    the current horizon and the next shorter ones, with the shortest weighted only by the number of
    rows needed to fill it.
    """
    metrics = {
        "mse": "pow(yhat - y, 2)",
        "mae": "abs(yhat - y)",
        "mape_frac": "abs(yhat - y) / y",
    }
    if "yhat_lower" in predictions.columns:
        metrics["coverage_frac"] = IN_INTERVAL_EXPR
    horizon_keys = [*keys, "horizon_days"]
    running_window = over_clause(keys, "horizon_days", RUNNING_FRAME)
    means = {name: f"avg({expr})" for name, expr in metrics.items()}
    horizon_stats = derive(
        aggregate(
            predictions.where(SCORABLE_CONDITION),
            horizon_keys,
            n_rows="count(*)",
            **means,
        ),
        reached=f"sum(n_rows) {running_window}",
        width=f"greatest(1, sum(n_rows) {over_clause(keys, 'horizon_days', FULL_PARTITION_FRAME)} div {window_divisor})",
    )
    stats_struct = f"struct(reached, n_rows, {', '.join(metrics)})"
    rolling = derive(
        horizon_stats, earlier=f"collect_list({stats_struct}) {running_window}"
    )
    window_rows = rolling.where("reached >= width").selectExpr(
        *horizon_keys,
        "n_rows",
        "width",
        "reached - width AS start",
        "explode(filter(earlier, h -> h.reached > reached - width)) AS part",
    )
    weight = "least(part.n_rows, part.reached - start) / width"
    weighted_means = {name: f"sum(part.{name} * {weight})" for name in metrics}
    return aggregate(
        window_rows, [*horizon_keys, "n_rows"], **weighted_means
    ).selectExpr(
        *horizon_keys, "n_rows", "mse", "sqrt(mse) AS rmse", *list(metrics)[1:]
    )


def errors_by_month(
    predictions: DataFrame, keys: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Compute named aggregates per key and `month_no`. They may use each row's `error_pct`."""
    scored = derive(
        predictions.where(SCORABLE_CONDITION),
        error_pct=PERCENT_ERROR_EXPR,
        month_no="month(ds)",
    )
    return aggregate(scored, [*keys, "month_no"], **agg_exprs)


def bootstrap_median_interval(
    df: DataFrame,
    column: str,
    n_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Replace array `column` with `ci_low` and `ci_high`, a bootstrap interval for its median.

    A resample's median depends only on its middle ranks, so the ranks are drawn once per sample
    size and each sample needs just a lookup.
    """
    quantile_levels = [(1 - confidence) / 2, (1 + confidence) / 2]

    def sample_median_ranks(size: int) -> np.ndarray:
        ranks = np.random.default_rng([seed, size]).integers(
            size, size=(n_resamples, size)
        )
        return np.sort(ranks, axis=1)[:, [(size - 1) // 2, size // 2]]

    @pandas_udf("array<double>")
    def compute_interval(samples: pd.Series) -> pd.Series:
        ranks_by_size = {
            size: sample_median_ranks(size) for size in set(samples.map(len))
        }
        medians = [
            np.sort(sample)[ranks_by_size[len(sample)]].mean(axis=1)
            for sample in samples
        ]
        return pd.Series(
            np.quantile(medians, quantile_levels, axis=1, method="nearest").T.tolist()
        )

    intervals = df.withColumn(column, compute_interval(column))
    return derive(intervals, ci_low=f"{column}[0]", ci_high=f"{column}[1]").drop(column)
