"""Helpers for building small inputs and for comparing results."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarn.duckdb_sql import load_sql
from tarn.sources.store import VersionedFolder
from tarn.sources.tables import SCHEMAS, get_table_path

# Defaults for non-nullable columns that are irrelevant to most tests.
COLUMN_DEFAULTS = {
    "site_id": 1,
    "lake_id": 1,
    "gauge_id": 1,
    "provider": "agency",
    "received_at": datetime(2017, 1, 1),
    "polygon_no": 0,
    "ring_no": 0,
    "is_root": False,
}
AUTO_INCREMENT_COLUMNS = ("sample_id", "file_id", "slice_id", "seq_no")


def make_input_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table. Omitted columns are auto-incremented, defaulted or left null."""
    records = [
        {**COLUMN_DEFAULTS, **dict.fromkeys(AUTO_INCREMENT_COLUMNS, i), **row}
        for i, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to `data_dir` and return its path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_input_table(name, tables.get(name, [])),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def read_input(data_dir: str, name: str) -> pd.DataFrame:
    """Read an input table into pandas without using Spark."""
    return pq.read_table(get_table_path(data_dir, name)).to_pandas()


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    """Run the library's reference SQL query `name` in DuckDB."""
    return run_sql(load_sql(name), data_dir)


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    """Run `sql` in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        for table in SCHEMAS:
            if Path(get_table_path(data_dir, table)).exists():
                connection.register(
                    "loaded", pq.read_table(get_table_path(data_dir, table))
                )
                connection.execute(f"CREATE TABLE {table} AS FROM loaded")
        return connection.sql(sql).to_arrow_table().to_pandas()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df` as text (the final plan if it has been executed)."""
    return df._jdf.queryExecution().executedPlan().toString()


def to_pandas(df: DataFrame | pd.DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas. Return a pandas DataFrame unchanged."""
    return df.toArrow().to_pandas() if isinstance(df, DataFrame) else df


def column(df: DataFrame, name: str, order: str = "period_end") -> list:
    """Collect the values of column `name`, sorted by column `order`."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order])]


def assert_same_rows(
    actual: DataFrame | pd.DataFrame,
    expected: DataFrame | pd.DataFrame,
    tolerance: float = 1e-8,
) -> None:
    """Assert that columns and rows match, ignoring order. Floats are compared within `tolerance`."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert sorted(actual.columns) == sorted(expected.columns)
    assert len(actual) == len(expected)
    float_cols = [
        c for c in actual if "f" in (actual[c].dtype.kind, expected[c].dtype.kind)
    ]
    sort_cols = [name for name in actual if name not in float_cols] + float_cols
    actual, expected = (
        pdf.sort_values(sort_cols, ignore_index=True) for pdf in (actual, expected)
    )
    for name in sort_cols:
        if name in float_cols:
            values = (pdf[name].astype(float) for pdf in (actual, expected))
            np.testing.assert_allclose(
                *values, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            actual_values, expected_values = (
                [None if pd.isna(value) else value for value in pdf[name]]
                for pdf in (actual, expected)
            )
            assert actual_values == expected_values, name


def assert_rows(
    actual: DataFrame | pd.DataFrame, expected: Iterable[tuple], tolerance: float = 1e-8
) -> None:
    """Assert that `actual` has exactly the `expected` rows, given as tuples in its column order."""
    assert_same_rows(
        actual, pd.DataFrame(list(expected), columns=actual.columns), tolerance
    )


def interrupt_before_commit(monkeypatch, table_name: str, job) -> None:
    """Run `job`, failing it after it writes the table's data files but before the manifest."""
    original_commit = VersionedFolder.commit

    def failing_commit(folder, save, *args):
        def save_and_raise(path):
            save(path)
            raise RuntimeError("stopped for the test")

        return original_commit(
            folder, save_and_raise if folder.path.endswith(table_name) else save, *args
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(VersionedFolder, "commit", failing_commit)
        job()
