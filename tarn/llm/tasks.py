"""Helpers for running NumPy and Arrow code on size-limited batches in Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 4 << 20

Columns = Mapping[str, Iterable] | pa.Table


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size in bytes, unless the session already sets a limit.

    Word codes and hashes use tens of times as much memory as the source text, so Spark's default
    of 10,000 rows per batch is too large for documents. A row over the limit is still passed intact.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def arrow_schema(columns: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(columns))


def to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table by selecting, ordering and casting `columns` to match `schema`."""
    return pa.table({name: columns[name] for name in schema.names}, schema=schema)


def map_partitions(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    columns: str,
) -> DataFrame:
    """Apply `work` to each partition's batch iterator. `columns` is the output DDL schema."""
    limit_arrow_batch_size(df.sparkSession)
    schema = arrow_schema(columns)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in work(batches):
            yield from to_arrow_table(result, schema).to_batches()

    return df.mapInArrow(apply, columns)


def map_batches(
    df: DataFrame, work: Callable[[pa.RecordBatch], Columns], columns: str
) -> DataFrame:
    """Apply `work` to each record batch. `columns` is the output DDL schema."""
    return map_partitions(df, lambda batches: map(work, batches), columns)


def map_groups(
    df: DataFrame, key: str, work: Callable[[pa.Table], Columns], columns: str
) -> DataFrame:
    """Group by `key` and apply `work` to each group. `columns` is the output DDL schema.

    Each group is loaded into memory, so its size must be bounded.
    """
    schema = arrow_schema(columns)
    return df.groupBy(key).applyInArrow(
        lambda group: to_arrow_table(work(group), schema), columns
    )


def add_columns(
    df: DataFrame, input_col: str, work: Callable[[pa.Array], Columns], columns: str
) -> DataFrame:
    """Add or replace `columns` by applying `work` to `input_col`, with one result per input row.

    Only `input_col` is sent to Python. All other columns pass through unchanged.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = arrow_schema(columns)

    @arrow_udf(StructType.fromDDL(columns))
    def apply(values: pa.Array) -> pa.Array:
        return pa.record_batch(work(values), schema=schema).to_struct_array()

    result = apply(input_col)
    return df.withColumns({name: result[name] for name in schema.names})


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter that calls `factory` once per Python worker and caches the result across tasks.

    `factory` is broadcast with its closure, which must capture only a fixed-size model.
    """
    state_bc = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        state = state_bc.value
        if "made" not in state:
            state["made"] = pickle.loads(state["recipe"])()
        return state["made"]

    return get_or_create
