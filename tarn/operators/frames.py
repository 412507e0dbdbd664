"""Generic DataFrame transformations shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from tarn.functions.numbers import literal
from tarn.functions.windows import RUNNING_FRAME, over_clause
from tarn.session import checkpoint_with_counts, get_parallelism

MAX_BROADCAST_ROWS = 500_000


def derive(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression over the columns of `df`."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in columns.items()}
    )


def aggregate(df: DataFrame, keys: Sequence[str], /, **columns: str) -> DataFrame:
    """Group by `keys`, which may be aliased expressions, and compute the aggregate `columns`."""
    agg_exprs = [
        F.expr(f"{expression} AS `{name}`") for name, expression in columns.items()
    ]
    return df.groupBy(*map(F.expr, keys)).agg(*agg_exprs)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def to_long(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str] | Mapping[str, str],
    name: str = "var_name",
    value: str = "value",
    value_type: str = "double",
) -> DataFrame:
    """Unpivot to long format, with one row per input row and column, including NULL values.

    `columns` may map names to expressions. Unlike `DataFrame.unpivot`, this preserves the
    partitioning of `df`, so aggregating by key and column needs no further shuffle.
    """
    exprs = (
        columns
        if isinstance(columns, Mapping)
        else {column: column for column in columns}
    )
    values_sql = ", ".join(f"CAST({expr} AS {value_type})" for expr in exprs.values())
    long_df = df.selectExpr(
        *id_columns, f"posexplode(array({values_sql})) AS (_column, {value})"
    )
    return long_df.selectExpr(
        *long_df.columns[:-2], f"{literal(exprs)}[_column] AS {name}", value
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order` values.

    Partial aggregation removes duplicates within each partition before the shuffle.
    """
    value_columns = ", ".join(column for column in df.columns if column not in keys)
    latest_expr = f"max_by(struct({value_columns}), struct({', '.join(order)}))"
    return aggregate(df, keys, _row=latest_expr).selectExpr(*keys, "_row.*")


def rank_within(
    df: DataFrame, keys: Sequence[str], order: str, top: int | None = None
) -> DataFrame:
    """Add a 1-based `rank_no` within each key, optionally keeping only the `top` rows per key."""
    ranked_df = derive(df, rank_no=f"row_number() {over_clause(keys, order)}")
    return ranked_df if top is None else ranked_df.where(f"rank_no <= {top}")


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], block: str, order: str, name: str
) -> DataFrame:
    """Add 0-based row numbers per key in `order`, without sorting a whole key in one task.

    `block` is a coarse bucketing expression that must be non-decreasing in `order`. Rows are
    numbered within each block, then offset by the cumulative size of the preceding blocks.
    """
    block_keys = [*keys, "_block"]
    rows = derive(df, _block=block)
    block_sizes = aggregate(rows, block_keys, _size="count(*)")
    offsets = block_sizes.selectExpr(
        *block_keys,
        f"sum(_size) {over_clause(keys, '_block', RUNNING_FRAME)} - _size AS _offset",
    )
    row_number = f"int(_offset + row_number() {over_clause(block_keys, order)} - 1)"
    return derive(rows.join(offsets, block_keys), **{name: row_number}).drop(
        "_block", "_offset"
    )


def repartition_across_cores(
    df: DataFrame, keys: Sequence[str], per_core: int = 1
) -> DataFrame:
    """Repartition by `keys` across all cores before a step that is expensive for its input size.

    Adaptive query execution (AQE) coalesces partitions by size, which would leave very few tasks
    to explode a small table or fit models on it. Using several tasks `per_core` balances the load
    when the cost per group is skewed.
    """
    return df.repartition(per_core * get_parallelism(df.sparkSession), *keys)


def can_broadcast(n_rows: int) -> bool:
    """Return whether a narrow numeric table with `n_rows` rows is small enough to broadcast."""
    return n_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow numeric table if `n_rows`, an upper bound on its row count, allows it.

    Otherwise hint a sort-merge join, where AQE can split skewed partitions.
    """
    return broadcast(df) if can_broadcast(n_rows) else df.hint("merge")


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups of at most `max_rows` rows and larger groups (None if there are none).

    NULL is treated as a regular key. Counting scans `df` again, so it should be materialized first.
    """
    keyed = derive(df, _key=f"struct({', '.join(keys)})")
    sizes = aggregate(keyed, ["_key"], n="count(*)")
    large, n_large = checkpoint_with_counts(
        sizes.where(f"n > {max_rows}").drop("n"), "true"
    )
    if not n_large:
        return df, None
    large = broadcast_if_small(large, n_large)
    return tuple(
        keyed.join(large, "_key", how).drop("_key")
        for how in ("left_anti", "left_semi")
    )


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns of `df`, except those in `exclude`."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], columns: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or model terms, via Arrow to avoid Python tasks."""
    schema = to_arrow_schema(StructType.fromDDL(columns))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))
