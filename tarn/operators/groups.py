"""Apply a NumPy fitting function to each group of a DataFrame."""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

GroupFit = Callable[[dict, pa.Table], Mapping[str, Sequence]]


def apply_per_group(
    df: DataFrame, keys: Sequence[str], fit: GroupFit, columns: str
) -> DataFrame:
    """Call `fit(key, rows)` per group and return the keys plus the output `columns` (a DDL string).

    Each group is loaded into memory, so its size must be bounded, e.g. one site's monthly records.
    `fit` returns equal-length sequences by column name, or an empty result to skip the group.
    """
    schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(columns)]
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_group(key_values: tuple, rows: pa.Table) -> pa.Table:
        key = {name: value.as_py() for name, value in zip(keys, key_values)}
        result = fit(key, rows)
        if not result:
            return arrow_schema.empty_table()
        size = len(next(iter(result.values())))
        return pa.table(
            {**{k: [v] * size for k, v in key.items()}, **result}, schema=arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(fit_group, schema)
