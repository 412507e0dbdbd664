"""Yearly lake survey data and its discretisation into the classes used by the network models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tarn.functions.classes import get_class_levels, ordinal_code
from tarn.operators.clean import drop_missing
from tarn.operators.frames import (
    aggregate,
    derive,
    create_small_df,
    repartition_across_cores,
    to_long,
)
from tarn.operators.learning.forests import Forest
from tarn.operators.learning.pooled import (
    fit_pooled_forest,
    pooled_importances,
    prediction_scores,
)
from tarn.operators.prepare import discretize, discretize_by_quantiles
from tarn.operators.profile import approx_quantiles, missing_counts, quantile_bounds
from tarn.session import checkpoint, checkpoint_with_counts
from tarn.sources.store import CSV, OutputFolder
from tarn.sources.tables import YEARLY_VARIABLES, read_table

LAKE_KEYS = ["survey_lake_id"]
LAKE_YEAR_KEYS = ["survey_lake_id", "obs_year"]

# Fixed class boundaries, taken from water status thresholds or regression tree splits.
CLASS_BOUNDS = {
    "tp_es": (29.5, 39.0),
    "tp_ls": (20.0, 29.5, 39.0),
    "tp_prev": (26.4, 31.5),
    "chla_es": (10.5, 20.0),
    "chla_ls": (10.5, 20.0),
    "chla_prev": (16.8,),
    "colour_es": (27.9, 49.6),
    "colour_ls": (27.9, 49.6),
    "colour_prev": (26.9, 36.5, 60.4),
    "cyano_es": (1.0, 2.0),
    "cyano_ls": (1.0, 2.0),
    "cyano_prev": (0.531,),
    "rain_es": (220.0,),
    "rain_days_winter": (144.0,),
    "temp_ls": (10.9,),
    "windy_days_ls": (33.5,),
    "calm_days_ls": (43.5,),
}
CLASS_LEVELS = {name: get_class_levels(bounds) for name, bounds in CLASS_BOUNDS.items()}
TERCILES = (0.333, 0.667)
TERCILE_LEVELS = get_class_levels(TERCILES)
COLOUR_TERCILES = {"lower_bound": 0.33, "upper_bound": 0.66}


def load_lake_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated survey data, with one row per lake and year."""
    return read_table(spark, data_dir, "survey_years").distinct()


def load_lake_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the survey data, discretise each variable using `CLASS_BOUNDS`, and deduplicate."""
    return discretize(
        read_table(spark, data_dir, "survey_years"), CLASS_BOUNDS
    ).distinct()


def discretize_fixed_bounds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bounds: Mapping[str, Sequence[float]] = CLASS_BOUNDS,
) -> DataFrame:
    """Discretise yearly variables by fixed bounds; save the classes, bounds and missing counts."""
    out = OutputFolder(spark, out_dir)
    classes_df = out.save(
        "fixed_classes", discretize(load_lake_years(spark, data_dir), bounds), CSV
    )
    bounds_rows = [
        (name, thresholds, get_class_levels(thresholds))
        for name, thresholds in bounds.items()
    ]
    schema = "var_name string, bounds array<double>, levels array<string>"
    out.write("fixed_bounds", create_small_df(spark, bounds_rows, schema).coalesce(1))
    out.write("missing_classes", missing_counts(classes_df, [], list(bounds)), CSV)
    return classes_df


def load_tercile_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per lake, year and variable, discretised by per-lake terciles."""
    yearly_df = repartition_across_cores(load_lake_years(spark, data_dir), LAKE_KEYS)
    classes_df = discretize_by_quantiles(
        yearly_df, LAKE_KEYS, "obs_year", YEARLY_VARIABLES, TERCILES
    )
    bound_exprs = ("bounds[0] AS lower_bound", "bounds[1] AS upper_bound")
    return classes_df.selectExpr(
        *LAKE_YEAR_KEYS, "var_name", *bound_exprs, "class_label"
    )


def pivot_classes_by_year(classes_df: DataFrame) -> DataFrame:
    """Pivot the output of `load_tercile_classes` to one row per lake and year."""
    label_exprs = {
        name: f"max(if(var_name = '{name}', class_label, NULL))"
        for name in YEARLY_VARIABLES
    }
    return aggregate(classes_df, LAKE_YEAR_KEYS, **label_exprs)


def discretize_terciles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Discretise yearly variables by per-lake terciles; save the classes and bounds."""
    classes_df = checkpoint(load_tercile_classes(spark, data_dir))
    out = OutputFolder(spark, out_dir)
    out.write("tercile_classes", pivot_classes_by_year(classes_df), CSV)
    out.write("tercile_bounds", classes_df.drop("obs_year", "class_label").distinct())
    return derive(classes_df, class_code=ordinal_code("class_label", TERCILE_LEVELS))


def pooled_colour_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-lake colour terciles, pooling early and late summer so both share class bounds."""
    pooled_df = to_long(
        load_lake_years(spark, data_dir),
        LAKE_KEYS,
        ["colour_es", "colour_ls"],
        value="colour",
    )
    return quantile_bounds(pooled_df, LAKE_KEYS, ["colour"], COLOUR_TERCILES).drop(
        "var_name"
    )


def approx_survey_terciles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate tercile boundaries across all surveyed lakes using mergeable quantile sketches."""
    probabilities = dict.fromkeys(YEARLY_VARIABLES, TERCILES)
    return approx_quantiles(
        load_lake_years(spark, data_dir), [], probabilities, rank_error
    ).selectExpr(
        "var_name",
        "n_values",
        "quantiles[0] AS lower_bound",
        "quantiles[1] AS upper_bound",
    )


def pooled_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str = "cyano_ls",
    first_test_year: int = 2011,
    n_trees: int = 190,
    max_depth: int = 6,
    seed: int = 0,
    n_partitions: int = 16,
) -> DataFrame:
    """Train one random forest across all lakes and return its test-set predictions.

    Complete rows are split into training and test sets at `first_test_year`. Saves the model,
    feature importances, predictions and test scores. Bootstrap samples are drawn per partition, so
    `n_partitions` affects the model just as `seed` does: increase it as the data grows, and keep it
    fixed to reproduce the same forest on any cluster.
    """
    complete_df = drop_missing(load_lake_years(spark, data_dir), YEARLY_VARIABLES)
    partitioned_df = complete_df.repartition(
        n_partitions, *LAKE_YEAR_KEYS
    ).sortWithinPartitions(*LAKE_YEAR_KEYS)
    is_training = f"obs_year < {first_test_year}"
    yearly_df, n_training = checkpoint_with_counts(partitioned_df, is_training)
    test_df = yearly_df.filter(f"NOT {is_training}")
    if not n_training:
        return test_df.selectExpr(
            *LAKE_YEAR_KEYS, target, "double(NULL) AS prediction"
        ).filter("false")

    features = [name for name in YEARLY_VARIABLES if name != target]
    forest = Forest(n_trees, "log2", seed)
    model = fit_pooled_forest(
        yearly_df.filter(is_training), target, features, forest, max_depth
    )
    out = OutputFolder(spark, out_dir)
    out.write_model("pooled_model", model)
    out.write("pooled_importances", pooled_importances(spark, model).coalesce(1), CSV)
    predictions_df = model.transform(test_df).select(
        *LAKE_YEAR_KEYS, target, "prediction"
    )
    saved_predictions_df = out.save("pooled_predictions", predictions_df)
    out.write("pooled_scores", prediction_scores(saved_predictions_df, target), CSV)
    return saved_predictions_df
