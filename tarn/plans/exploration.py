"""Exploratory data analysis reports: thresholds, missing values, distributions and correlations."""

from pyspark.sql import DataFrame, SparkSession

from tarn.functions.numbers import literal, rounded
from tarn.operators import profile
from tarn.operators.clean import slice_time
from tarn.operators.frames import derive, numeric_columns, rank_within, union_all
from tarn.operators.prepare import target_matrix
from tarn.plans.daily import (
    MEASUREMENTS,
    RECORD_START,
    NON_RIVER_MEASUREMENTS,
    clean_weather,
    daily_measurements,
)
from tarn.plans.lakes import SITE_KEYS
from tarn.plans.monthly import (
    STATUS_COLUMNS,
    WIND_FLAGS,
    build_monthly_features,
    build_monthly_status,
)
from tarn.plans.seasonal import FLAG_COLUMNS, SUMMER_SEASONS, seasonal_features
from tarn.plans.training import (
    MONTHLY_EXCLUDED_FEATURES,
    SEASONAL_EXCLUDED_FEATURES,
    select_monthly_training_data,
    select_seasonal_training_data,
)
from tarn.session import checkpoint
from tarn.sources.tables import read_table

WIND_PERCENTILES = tuple(range(10, 100, 10))
RAIN_PERCENTILES = (90,)
WINTER_WIND = "wind_over_q50_wintersum"
# Cyanobacteria and the suspected drivers of their blooms.
BLOOM_VARIABLES = (
    "cyano",
    "chla_lake",
    "tp_lake",
    "colour_lake",
    "cyano_lag1",
    "cyano_prevsummer",
    "wind_under_q40",
    "wind_speed",
    "air_temp",
    "pet_wintersum",
)


def weather_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's wind deciles and 90th rain percentile, counting days above and below."""
    percentiles = {"wind_speed": WIND_PERCENTILES, "pptn": RAIN_PERCENTILES}
    daily_df = daily_measurements(spark, data_dir, list(percentiles))
    thresholds = profile.percentile_exceedance(daily_df, SITE_KEYS, percentiles)
    return thresholds.withColumnRenamed("n_values", "n_days")


def approx_weather_thresholds(
    spark: SparkSession, data_dir: str, rank_error: float = 0.002
) -> DataFrame:
    """Estimate wind and rain percentiles in one pass over raw gauge readings, not daily means."""
    percentiles = {"wind": WIND_PERCENTILES, "rr": RAIN_PERCENTILES}
    probabilities = {
        column: [pct / 100 for pct in pcts] for column, pcts in percentiles.items()
    }
    readings = clean_weather(
        slice_time(read_table(spark, data_dir, "weather_daily"), RECORD_START)
    )
    estimates = derive(
        profile.approx_quantiles(readings, SITE_KEYS, probabilities, rank_error),
        pcts=f"if(var_name = 'wind', {literal(WIND_PERCENTILES)}, {literal(RAIN_PERCENTILES)})",
    )
    return estimates.selectExpr(
        "*", "posexplode(quantiles) AS (place, threshold)"
    ).selectExpr(
        "site_id",
        "var_name",
        "pcts[place] AS pct",
        "n_values AS n_readings",
        "threshold",
    )


def weather_histograms(spark: SparkSession, data_dir: str, bins: int = 15) -> DataFrame:
    """Compute histograms of daily rain and wind speed per site."""
    columns = ["pptn", "wind_speed"]
    counts = profile.histogram(
        daily_measurements(spark, data_dir, columns), SITE_KEYS, columns, bins
    )
    return counts.withColumnRenamed("n_values", "n_days")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's daily measurements by missing value count, highest first."""
    counts = profile.missing_counts(
        daily_measurements(spark, data_dir), SITE_KEYS, MEASUREMENTS
    )
    return rank_within(counts, SITE_KEYS, "n_missing DESC, var_name")


def describe_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, spread and quartiles of each numeric monthly feature, per site."""
    matrix = build_monthly_features(spark, data_dir)
    summary = profile.describe(
        matrix, SITE_KEYS, numeric_columns(matrix, exclude=SITE_KEYS)
    )
    return summary.withColumnRenamed("var_name", "feature")


def season_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per site, season and variable."""
    redundant_columns = ("biovolume", "wind_over_q60", "temp_subzero")
    columns = [
        column
        for column in (*MEASUREMENTS, *FLAG_COLUMNS)
        if column not in redundant_columns
    ]
    return profile.box_stats(
        seasonal_features(spark, data_dir), [*SITE_KEYS, "season"], columns
    )


def season_pair_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute pairwise 2D histograms of cyanobacteria and their likely drivers over all seasons."""
    matrix = seasonal_features(spark, data_dir, NON_RIVER_MEASUREMENTS)
    return profile.pairwise_histograms(matrix, SITE_KEYS, BLOOM_VARIABLES, bins)


def _correlations(matrices: dict[str, DataFrame], keys: list[str]) -> DataFrame:
    return union_all(
        profile.target_correlations(
            matrix, keys, target, numeric_columns(matrix, exclude=[*keys, target])
        ).selectExpr(f"{literal(target)} AS target", "*")
        for target, matrix in matrices.items()
    )


def monthly_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each monthly feature with each lake target, per site.

    Winter wind is included as a fifth target to show which weather may confound its effect.
    """
    matrix = checkpoint(build_monthly_features(spark, data_dir))
    matrices = {
        target: select_monthly_training_data(matrix, target)
        for target in MONTHLY_EXCLUDED_FEATURES
    }
    matrices[WINTER_WIND] = target_matrix(
        matrix, WINTER_WIND, ["wind_speed", *WIND_FLAGS]
    )
    return _correlations(matrices, SITE_KEYS)


def seasonal_top_correlations(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each target's most correlated seasonal features, overall and per summer season."""
    summers_expr = literal(SUMMER_SEASONS)
    sliced_df = checkpoint(seasonal_features(spark, data_dir)).selectExpr(
        "*",
        f"explode(array('all') || array_intersect(array(season), {summers_expr})) AS season_slice",
    )
    keys = [*SITE_KEYS, "season_slice"]
    matrices = {
        target: select_seasonal_training_data(sliced_df, target)
        for target in SEASONAL_EXCLUDED_FEATURES
    }
    valid_correlations = _correlations(matrices, keys).filter("pearson_r IS NOT NULL")
    abs_corr_expr = rounded("abs(pearson_r)", decimals=6)
    ranked_df = rank_within(
        valid_correlations, ["target", *keys], f"{abs_corr_expr} DESC, feature", top
    )
    return ranked_df.select(
        "target", *keys, "rank_no", "feature", "n_pairs", "pearson_r"
    )


def status_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count months per site and status class to reveal rare classes, which are hard to predict."""
    balance = profile.class_balance(
        build_monthly_status(spark, data_dir), SITE_KEYS, STATUS_COLUMNS
    )
    return balance.withColumnsRenamed({"label": "status", "n_rows": "n_months"})
