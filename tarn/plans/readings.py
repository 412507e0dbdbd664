"""Per-site analysis of raw readings and samples, before daily aggregation.

Row counts are not bounded by the number of days, so the data can be skewed: a large lake with many
gauges and sampling points may account for much of a table. These jobs count rows per site and
distribute the large sites across all tasks.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tarn.operators.forecasting.long_smoothing import (
    MAX_EXACT_POINTS,
    lowess_any_length,
)
from tarn.operators.profile import MAX_COLLECTED_ROWS, QUARTILES, describe_skewed
from tarn.plans.lakes import SITE_KEYS, SITE_DAY_KEYS
from tarn.session import checkpoint
from tarn.sources.tables import read_table

GAUGE_VARIABLES = ("rr", "tg", "wind", "pet")
QUANTILES_WITH_TAILS = {
    "min_value": 0.0,
    "q01": 0.01,
    **QUARTILES,
    "q99": 0.99,
    "max_value": 1.0,
}


def describe_gauge_readings(
    spark: SparkSession, data_dir: str, max_gathered: int = MAX_COLLECTED_ROWS
) -> DataFrame:
    """Compute count, mean, spread, exact quartiles and tail quantiles of gauge readings per site.

    Readings are not cleaned, so negative rainfall and other errors show in the tails and extremes.
    Identical reports from a gauge are deduplicated. `max_gathered` does not affect the results.
    """
    reports = read_table(spark, data_dir, "weather_daily")
    deduplicated = reports.select(
        *SITE_DAY_KEYS, "gauge_id", *GAUGE_VARIABLES
    ).distinct()
    readings = checkpoint(deduplicated.select(*SITE_KEYS, *GAUGE_VARIABLES))
    return describe_skewed(
        readings, SITE_KEYS, GAUGE_VARIABLES, QUANTILES_WITH_TAILS, max_gathered
    )


def phosphorus_response_curves(
    spark: SparkSession,
    data_dir: str,
    span: float = 2 / 3,
    max_paired: int = MAX_EXACT_POINTS,
) -> DataFrame:
    """Fit a robust LOWESS curve of chlorophyll against phosphorus to each site's samples.

    The fit is on a log-log scale and needs at least twelve samples per site with both values
    positive. `yield_ratio` is `chla` divided by the fitted `expected_chla`; a value well below 1
    means that something other than phosphorus limited algal growth. Samples are deduplicated.
    For sites with more than `max_paired` samples, the curve is `interpolated` on a fine grid.
    """
    samples = read_table(spark, data_dir, "lake_samples").filter("tp > 0 AND chla > 0")
    points = samples.selectExpr(
        "sample_id", *SITE_KEYS, "obs_date AS ds", "ln(tp) x", "ln(chla) y"
    )
    span_fraction = Fraction(span).limit_denominator(1000)
    return lowess_any_length(
        points.distinct(), SITE_KEYS, span_fraction, max_paired=max_paired
    ).selectExpr(
        *SITE_KEYS,
        "ds AS obs_date",
        "exp(x) AS tp",
        "exp(y) AS chla",
        "exp(smoothed) AS expected_chla",
        "exp(y - smoothed) AS yield_ratio",
        "interpolated",
    )
