"""Check each job against the DuckDB reference query of the same name, where one exists."""

import pytest

from tarn.duckdb_sql import SQL_FILES
from tarn.jobs import JOBS
from tests.support import assert_same_rows, run_reference_query


@pytest.mark.parametrize("name", [name for name in JOBS if name in SQL_FILES])
def test_job_matches_reference_query_on_edge_cases(awkward_result, awkward_dir, name):
    assert_same_rows(awkward_result(name), run_reference_query(name, awkward_dir))
