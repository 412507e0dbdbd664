"""Tests that jobs shuffle daily rows only once, into partitions of bounded size."""

import re
from datetime import date, timedelta

import pytest

from tarn.jobs import JOBS
from tarn.operators import align
from tarn.operators.frames import create_small_df
from tarn.plans.daily import daily_measurements
from tests.support import assert_rows, to_pandas, write_tables

START_DATE = date(1990, 1, 1)
SITE_DAY_SHUFFLE_PATTERN = re.compile(
    r"Exchange hashpartitioning\(site_id#\d+L, obs_date#"
)


def readings(n_sites, step=1, **values):
    days = [START_DATE + timedelta(day) for day in range(0, 100, step)]
    return [
        {"site_id": site, "obs_date": day, **values}
        for site in range(n_sites)
        for day in days
    ]


def write_single_gauge_tables(data_dir, n_sites):
    return write_tables(
        data_dir,
        weather_daily=readings(n_sites, rr=1.0, tg=2.0, wind=3.0, pet=4.0),
        discharge_daily=readings(n_sites, q=5.0),
        river_samples=readings(n_sites, 10, tp=6.0),
        lake_samples=readings(n_sites, 10, chla=7.0, tp=8.0, colour=9.0),
        ecology_samples=readings(n_sites, 10, cyano=0.5),
    )


@pytest.mark.parametrize(
    "name",
    [
        "monthly_flux_features",
        "backtest_additive",
        "forecast_folds",
        "trend_changepoints",
        "impute_status_mode",
        "status_class_balance",
        "daily_matrix",
        "seasonal_matrix",
        "monthly_target_matrices",
        "stream_monthly_weather",
        "monthly_matrix",
        "forecast_daily_chla",
    ],
)
def test_single_gauge_readings_are_not_shuffled_by_day(spark, tmp_path, plans, name):
    to_pandas(JOBS[name](spark, write_single_gauge_tables(tmp_path, 2)))
    assert plans and not any(map(SITE_DAY_SHUFFLE_PATTERN.search, plans))


def test_partition_size_stays_bounded_as_site_count_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(align, "READINGS_PER_TASK", 1000)
    for n_sites in (30, 300):
        data_dir = write_single_gauge_tables(tmp_path / str(n_sites), n_sites)
        daily_df = daily_measurements(spark, data_dir, ["chla_lake"])
        partition_sizes = to_pandas(
            daily_df.selectExpr("spark_partition_id() AS task")
        ).task.value_counts()
        assert partition_sizes.sum() == 100 * n_sites and partition_sizes.max() <= 2000


def test_site_with_many_gauges_is_averaged_before_copartitioning(spark):
    next_day = START_DATE + timedelta(1)
    key_schema = "site_id bigint, obs_date date"
    rain = [(1, START_DATE, float(gauge)) for gauge in range(101)]
    rain += [(2, START_DATE, 1.0), (2, START_DATE, 2.0), (2, next_day, None)]
    flow = [
        (1, START_DATE, 3.0),
        (1, START_DATE, 5.0),
        (1, next_day, 9.0),
        (3, START_DATE, 9.0),
    ]
    tables = (
        (rain, f"{key_schema}, rain double"),
        (flow, f"{key_schema}, flow double"),
    )
    spine_df, flow_df = align.copartition_series(
        [create_small_df(spark, *t) for t in tables], ["site_id"]
    )
    assert_rows(spine_df.where("site_id = 1"), [(1, START_DATE, 50.0)])
    assert_rows(
        align.align_to_spine(spine_df, [flow_df], ["site_id", "obs_date"]),
        [
            (1, START_DATE, 50.0, 4.0),
            (2, START_DATE, 1.5, None),
            (2, next_day, None, None),
        ],
    )
