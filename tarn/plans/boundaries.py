"""Regression tree split thresholds, used as candidate class boundaries."""

from pyspark.sql import DataFrame, SparkSession

from tarn.functions.calendars import LAKE_SEASONS
from tarn.functions.numbers import rounded
from tarn.operators.frames import derive
from tarn.operators.learning.trees import (
    NODE_NUMBER,
    TreeLimits,
    fit_trees,
    predict_from_nodes,
)
from tarn.operators.resample import period_totals
from tarn.plans.daily import NON_RIVER_MEASUREMENTS, daily_measurements
from tarn.plans.lakes import SITE_KEYS
from tarn.plans.networks import EXPERT_NETWORK
from tarn.plans.seasonal import (
    seasonal_features,
    round_yearly_variables,
    pivot_seasons_to_years,
)
from tarn.plans.yearly import LAKE_KEYS, LAKE_YEAR_KEYS, load_lake_years
from tarn.sources.store import OutputFolder
from tarn.sources.tables import compute_tables_signature

SMALL_TREE_LIMITS = TreeLimits(
    max_depth=4, max_leaves=8, min_rows_to_split=6, min_rows_per_leaf=3
)
NODE_SUMMARY_COLUMNS = ("threshold", "n_rows", "mean_value", "mse")
SPLIT_SUMMARY_COLUMNS = ("threshold", "n_rows", "n_left", "gain")
NODE_MODELS = [
    (node, parents) for node, parents in EXPERT_NETWORK.parents.items() if parents
]
ARC_MODELS = [(child, [parent]) for parent, child in EXPERT_NETWORK.arcs]


def regression_trees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a small tree per surveyed lake and network node, using the node's parents as features.

    The node table is saved and reused until the survey data changes.
    """

    def build_node_table() -> DataFrame:
        return fit_trees(
            load_lake_years(spark, data_dir), LAKE_KEYS, NODE_MODELS, SMALL_TREE_LIMITS
        ).selectExpr(
            *LAKE_KEYS,
            "target",
            f"{NODE_NUMBER} AS node_no",
            "feature",
            *NODE_SUMMARY_COLUMNS,
        )

    out = OutputFolder(
        spark, out_dir, compute_tables_signature(spark, data_dir, "survey_years")
    )
    return out.stage("regression_trees", build_node_table)


def apply_regression_trees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each lake-year's summer values from the saved `regression_trees`.

    This also imputes years where the target is missing but all its predictors were measured.
    """
    nodes = regression_trees(spark, data_dir, out_dir)
    predictions = predict_from_nodes(
        load_lake_years(spark, data_dir), LAKE_KEYS, NODE_MODELS, nodes
    )
    return predictions.select(
        *LAKE_YEAR_KEYS, "target", "node_no", "prediction", "observed"
    )


def _breakpoints(yearly_df: DataFrame, keys: list[str]) -> DataFrame:
    splits = fit_trees(yearly_df, keys, ARC_MODELS, SMALL_TREE_LIMITS).filter(
        "feature IS NOT NULL"
    )
    return splits.selectExpr(
        *keys, "target", "feature", f"{NODE_NUMBER} AS node_no", *SPLIT_SUMMARY_COLUMNS
    )


def tree_breakpoints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive candidate class boundaries from a single-feature tree per lake and network arc."""
    splits = _breakpoints(load_lake_years(spark, data_dir), LAKE_KEYS)
    return OutputFolder(spark, out_dir).save("tree_breakpoints", splits)


def site_breakpoints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive candidate class boundaries for the monitored sites from raw weather and samples."""
    yearly_df = pivot_seasons_to_years(
        seasonal_features(spark, data_dir, NON_RIVER_MEASUREMENTS)
    )
    return OutputFolder(spark, out_dir).save(
        "site_breakpoints", _breakpoints(round_yearly_variables(yearly_df), SITE_KEYS)
    )


def temperature_split_tree(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit full-depth trees of seasonal chlorophyll and cyanobacteria on air temperature, per site.

    The root splits suggest a threshold between warm and cold seasons.
    """
    targets = ("chla_lake", "cyano")
    columns = ("air_temp", *targets)
    daily_df = daily_measurements(spark, data_dir, columns)
    seasonal_df = period_totals(daily_df, SITE_KEYS, LAKE_SEASONS, means=columns)
    models = [(target, ["air_temp"]) for target in targets]
    nodes = fit_trees(
        derive(seasonal_df, air_temp=rounded("air_temp")),
        SITE_KEYS,
        models,
        TreeLimits(),
    )
    return OutputFolder(spark, out_dir).save(
        "temperature_trees",
        nodes.select(*SITE_KEYS, "target", "node_path", *NODE_SUMMARY_COLUMNS),
    )
