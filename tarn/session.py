"""Spark session defaults and helpers for checkpointing intermediate results to shared storage."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The default Arrow batch limit of 10,000 rows is too large when rows hold text or file contents.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column slows down plan construction for wide DataFrames.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults; if unset, `master` comes from spark-submit."""
    builder = SparkSession.builder.appName("tarn").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override session config values, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores.

    A cluster may scale up, so its `spark.sql.shuffle.partitions` is used as a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        context.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tarn-"))
    return context.getCheckpointDir()


def make_run_dir_path(spark: SparkSession) -> str:
    """Return a unique run path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss.

    The upstream shuffle files are no longer needed, so Spark is configured to delete them
    immediately instead of waiting for garbage collection.
    """
    get_checkpoint_dir(df.sparkSession)
    with configured(df.sparkSession, {SHUFFLE_CLEANUP_KEY: True}):
        # A DataFrame reads this setting at creation rather than execution, hence the `select("*")`.
        return _reset_inflated_size_estimate(df.select("*").checkpoint())


def _reset_inflated_size_estimate(checkpointed_df: DataFrame) -> DataFrame:
    """Discard a checkpoint's size estimate if it exceeds the signed 64-bit range.

    Spark estimates a join's size as the product of its input sizes, and a checkpoint inherits that
    estimate. With iterative self-joins, the number of digits doubles on every iteration, until
    query planning takes longer than execution.
    """
    spark = checkpointed_df.sparkSession
    plan = checkpointed_df._jdf.logicalPlan()
    if plan.stats().sizeInBytes() < 2**63:
        return checkpointed_df
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        plan.rdd(), checkpointed_df._jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


def checkpoint_with_counts(
    df: DataFrame, *conditions: str
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Checkpoint `df` and count the rows matching each of `conditions` in the same pass."""
    observation = Observation()
    count_exprs = (
        expr(f"count_if({condition}) AS n{i}") for i, condition in enumerate(conditions)
    )
    checkpointed_df = checkpoint(df.observe(observation, *count_exprs))
    return checkpointed_df, *(observation.get[f"n{i}"] for i in range(len(conditions)))
