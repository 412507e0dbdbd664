import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from inspect import signature
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tarn.jobs import JOBS
from tarn.session import CHECKPOINT_DIR_KEY, build_session
from tarn.sources.store import OutputFolder
from tests.awkward import make_edge_case_tables
from tests.support import to_pandas, get_physical_plan, write_tables

# Matches Cartesian products, nested loop joins, row-at-a-time Python UDFs and single-partition
# shuffles, except shuffles that receive only a few rows from each task.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython"
    r"|SinglePartition.*\n(?!.*(?:partial_|Limit|MapInArrow))"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample dataset, with about 16 sites and 80 surveyed lakes."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Path to the smallest sample dataset, with three sites."""
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Path to a small edge-case dataset with gaps, duplicates, ties and constant values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def awkward_out(spark, tmp_path_factory) -> OutputFolder:
    """Output folder for the jobs run by `awkward_result`."""
    return OutputFolder(spark, str(tmp_path_factory.mktemp("results")))


@pytest.fixture(scope="session")
def awkward_result(spark, awkward_dir, awkward_out) -> Callable[[str], pd.DataFrame]:
    """Return a function that runs a named job on the edge-case dataset and caches the result."""

    @cache
    def run_job(name: str) -> pd.DataFrame:
        accepts_out_dir = "out_dir" in signature(JOBS[name]).parameters
        result = to_pandas(
            JOBS[name](spark, awkward_dir, *[awkward_out.path] * accepts_out_dir)
        )
        assert len(result)
        return result

    return run_job


@pytest.fixture(autouse=True)
def plans() -> Iterator[list[str]]:
    """Capture the physical plans of DataFrames that a test checkpoints, writes or converts to Arrow.

    Fails if any plan matches `UNSCALABLE_PLAN_PATTERN`.
    """
    captured_plans = []

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(df, *args):
            captured_plans.append(get_physical_plan(df))
            return action(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", with_plan_capture(DataFrame.checkpoint))
        patch.setattr(DataFrame, "toArrow", with_plan_capture(DataFrame.toArrow))
        patch.setattr(
            DataFrame, "write", property(with_plan_capture(DataFrame.write.fget))
        )
        yield captured_plans
    assert not [plan for plan in captured_plans if UNSCALABLE_PLAN_PATTERN.search(plan)]
