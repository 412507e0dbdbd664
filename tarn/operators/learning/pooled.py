"""Distributed training of a single MLlib random forest on all rows of a DataFrame."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from tarn.operators.frames import aggregate, create_small_df
from tarn.operators.learning.forests import Forest


def fit_pooled_forest(
    train_df: DataFrame,
    target: str,
    features: Sequence[str],
    forest: Forest,
    max_depth: int,
) -> PipelineModel:
    """Fit a random forest pipeline that adds a `prediction` of `target` from `features`."""
    regressor = RandomForestRegressor(
        labelCol=target,
        numTrees=forest.n_trees,
        featureSubsetStrategy=str(forest.n_tried(len(features))),
        maxDepth=max_depth,
        seed=forest.seed,
    )
    assembler = VectorAssembler(
        inputCols=list(features), outputCol=regressor.getFeaturesCol()
    )
    return Pipeline(stages=[assembler, regressor]).fit(train_df)


def pooled_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return one row per `feature` with its `importance`."""
    assembler, regressor = model.stages
    rows = zip(
        assembler.getInputCols(), regressor.featureImportances.toArray().tolist()
    )
    return create_small_df(spark, list(rows), "feature string, importance double")


def prediction_scores(predictions: DataFrame, target: str) -> DataFrame:
    """Compute `n_rows`, `mse` and `r2` for the `prediction` column against `target`."""
    mse_expr = f"avg(pow(prediction - {target}, 2))"
    r2_expr = f"1 - try_divide({mse_expr}, var_pop({target}))"
    return aggregate(predictions, [], n_rows="count(*)", mse=mse_expr, r2=r2_expr)
