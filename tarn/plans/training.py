"""Build a training matrix for each lake target, restricted to that target's candidate predictors."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tarn.functions.calendars import SEASON_NAMES
from tarn.functions.classes import STATUS_LEVELS, ordinal_code
from tarn.functions.numbers import literal, rounded
from tarn.operators.frames import derive, repartition_across_cores, to_long, union_all
from tarn.operators.prepare import (
    drop_sparsest,
    impute_monthly_median,
    impute_monthly_mode,
    one_hot,
    standardize,
    target_matrix,
    to_series,
)
from tarn.operators.profile import missing_counts_and_means
from tarn.plans.daily import MEASUREMENTS
from tarn.plans.lakes import ECOLOGY_COLUMNS, SITE_KEYS
from tarn.plans.monthly import (
    SITE_PERIOD_KEYS,
    STATUS_COLUMNS,
    build_monthly_features,
    build_monthly_status,
)
from tarn.plans.seasonal import (
    EARLY_SUMMER,
    LATE_SUMMER,
    SEASON_NAME_EXPR,
    SUMMER_SEASONS,
    seasonal_features,
)
from tarn.session import checkpoint
from tarn.sources.matrices import read_matrix
from tarn.sources.store import CSV, OutputFolder

# Feature groups excluded from each target's matrix to avoid target leakage: they either respond to
# the target rather than drive it, or are proxies for it.
_PLANKTON_COLUMNS = ("biovolume", "pti")
MONTHLY_EXCLUDED_FEATURES = {
    target: (*_PLANKTON_COLUMNS, *STATUS_COLUMNS, *feature_groups)
    for target, feature_groups in {
        "tp_lake": ("chla_lake", "colour_lake", "cyano", "chla_up", "colour_up"),
        "chla_lake": ("cyano", "rel_res_time"),
        "cyano": ("rel_res_time",),
        "colour_lake": ("chla_lake", "cyano", "chla_up"),
    }.items()
}
SEASONAL_EXCLUDED_FEATURES = {
    "cyano": _PLANKTON_COLUMNS,
    "chla_lake": (*_PLANKTON_COLUMNS, "cyano"),
    "tp_lake": (*_PLANKTON_COLUMNS, "cyano", "chla_lake", "colour_lake"),
    "colour_lake": (
        *_PLANKTON_COLUMNS,
        "season",
        "cyano",
        "chla_lake",
        "tp_lake",
        "tp_catch",
    ),
}
WARM_SEASON_THRESHOLD = 11.0

BLOOM_TARGETS = ("chla_lake", "cyano")
# Previous-season lag features that are too sparse to use, keyed by (target, season).
_SPRING_LAKE_FEATURES = (
    "chla_lake_lag1",
    "colour_lake_lag1",
    "tp_lake_lag1",
    "cyano_lag1",
)
RARELY_SAMPLED_FEATURES = {
    ("chla_lake", EARLY_SUMMER): _SPRING_LAKE_FEATURES,
    ("chla_lake", LATE_SUMMER): ("colour_lake_lag1",),
    ("cyano", EARLY_SUMMER): _SPRING_LAKE_FEATURES,
}
CASE = ["target", "season", "site_id"]


def select_monthly_training_data(matrix: DataFrame, target: str) -> DataFrame:
    """Filter the monthly matrix to rows with a `target` value and select its candidate predictors."""
    return target_matrix(matrix, target, MONTHLY_EXCLUDED_FEATURES[target])


def load_monthly_training_data(
    spark: SparkSession, data_dir: str, target: str
) -> DataFrame:
    """Build the monthly training data for `target`, skipping non-target plankton measurements."""
    variables = [
        name for name in MEASUREMENTS if name == target or name not in ECOLOGY_COLUMNS
    ]
    return select_monthly_training_data(
        build_monthly_features(spark, data_dir, variables), target
    )


def select_seasonal_training_data(matrix: DataFrame, target: str) -> DataFrame:
    """Filter the seasonal matrix to rows with a `target` value and select its candidate predictors."""
    training_df = target_matrix(
        matrix, target, SEASONAL_EXCLUDED_FEATURES[target]
    ).drop("temp_subzero")
    if target != "chla_lake":
        return training_df
    is_warm = f"{rounded('air_temp')} > {literal(WARM_SEASON_THRESHOLD)}"
    return derive(training_df, temp_class=f"if({is_warm}, 'warm', 'cold')")


def save_matrix(out: OutputFolder, name: str, matrix: DataFrame) -> DataFrame:
    """Write a training matrix as CSV and read it back with its declared schema."""
    return read_matrix(out.spark, out.write(name, matrix, CSV), matrix.schema)


def _build_missing_value_report(
    out: OutputFolder, grain: str, matrices: Mapping[str, DataFrame]
) -> DataFrame:
    reports = []
    for target, matrix in matrices.items():
        saved_df = save_matrix(out, f"{grain}_{target}", matrix)
        features = [
            column for column in saved_df.columns if column not in SITE_PERIOD_KEYS
        ]
        report_df = missing_counts_and_means(saved_df, SITE_KEYS, features)
        reports.append(report_df.selectExpr(f"{literal(target)} AS target", "*"))
    return union_all(reports)


def monthly_target_matrices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a monthly training matrix for each lake target and return a missing-value report."""
    # Persist only the rows and columns that a target needs; columnar storage compresses the counts.
    monthly_df = build_monthly_features(spark, data_dir).dropna(
        how="all", subset=list(MONTHLY_EXCLUDED_FEATURES)
    )
    used_columns = {
        c
        for target in MONTHLY_EXCLUDED_FEATURES
        for c in select_monthly_training_data(monthly_df, target).columns
    }
    matrix = OutputFolder(spark).save(
        "sampled_months", monthly_df.drop(*set(monthly_df.columns) - used_columns)
    )
    matrices = {
        target: select_monthly_training_data(matrix, target)
        for target in MONTHLY_EXCLUDED_FEATURES
    }
    return _build_missing_value_report(
        OutputFolder(spark, out_dir), "monthly", matrices
    )


def seasonal_target_matrices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a seasonal training matrix for each lake target and return a missing-value report."""
    matrix = checkpoint(seasonal_features(spark, data_dir))
    matrices = {
        target: select_seasonal_training_data(matrix, target)
        for target in SEASONAL_EXCLUDED_FEATURES
    }
    return _build_missing_value_report(
        OutputFolder(spark, out_dir), "seasonal", matrices
    )


def impute_status_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing monthly status classes with the mode for the calendar month.

    `status_code` is an ordinal encoding from 0 (poor or bad) to 2 (high or good).
    """
    status_df = build_monthly_status(spark, data_dir)
    long_df = to_long(
        status_df, SITE_PERIOD_KEYS, STATUS_COLUMNS, "feature", value_type="string"
    )
    return impute_monthly_mode(long_df, SITE_KEYS, STATUS_LEVELS).selectExpr(
        *SITE_PERIOD_KEYS,
        "feature AS var_name",
        "value AS status",
        f"{ordinal_code('value', STATUS_LEVELS[::-1])} AS status_code",
        "imputed",
    )


def encode_monthly_series(matrix: DataFrame, target: str) -> DataFrame:
    """Convert a target's monthly matrix to feature series, one-hot encoding month and season."""
    encoded_df = one_hot(matrix, SITE_KEYS, "month_no", range(1, 13), prefix="month")
    return to_series(
        one_hot(encoded_df, SITE_KEYS, "season", SEASON_NAMES, prefix="season"),
        SITE_KEYS,
        target,
    )


def monthly_series(matrix: DataFrame, target: str, n_sparsest: int = 1) -> DataFrame:
    """Return the output of `encode_monthly_series` with missing values imputed or dropped.

    Missing values are imputed with the median for the calendar month. Where some remain, the
    `n_sparsest` sparsest features are dropped, followed by any months that are still incomplete.
    """
    return drop_sparsest(
        impute_monthly_median(encode_monthly_series(matrix, target)),
        SITE_KEYS,
        n_sparsest,
    )


def build_seasonal_series(
    matrices: Mapping[str, DataFrame], seasons: Sequence[str]
) -> DataFrame:
    """Build imputed feature series per target, season and site from the seasonal matrices."""
    series_dfs = []
    for target, matrix in matrices.items():
        target_df = derive(matrix, target=literal(target), season=SEASON_NAME_EXPR)
        series_dfs.append(
            to_series(target_df.filter(target_df.season.isin(*seasons)), CASE, target)
        )
    is_rarely_sampled = " OR ".join(
        f"(target = '{target}' AND season = '{season}' AND feature = '{feature}')"
        for (target, season), features in RARELY_SAMPLED_FEATURES.items()
        for feature in features
    )
    return impute_monthly_median(
        repartition_across_cores(
            union_all(series_dfs).filter(f"NOT ({is_rarely_sampled})"), CASE
        )
    )


def monthly_model_table(
    spark: SparkSession, data_dir: str, target: str = "tp_lake"
) -> DataFrame:
    """Return a target's monthly matrix in long format, encoded, imputed and standardised per site."""
    matrix = load_monthly_training_data(spark, data_dir, target)
    return standardize(monthly_series(matrix, target), SITE_KEYS)


def load_summer_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build early- and late-summer series for chlorophyll and cyanobacteria from the input tables."""
    matrix = checkpoint(seasonal_features(spark, data_dir))
    matrices = {
        target: select_seasonal_training_data(matrix, target)
        for target in BLOOM_TARGETS
    }
    return build_seasonal_series(matrices, SUMMER_SEASONS)


def seasonal_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summer chlorophyll and cyanobacteria series, imputed and standardised per site."""
    return standardize(load_summer_series(spark, data_dir), CASE)
