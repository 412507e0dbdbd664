"""Tests for cleaning, resampling, history features and data preparation on small time series."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tarn.functions.calendars import LAKE_SEASONS, MONTHS
from tarn.functions.classes import class_label, classify_status, ordinal_code
from tarn.functions.numbers import literal
from tarn.functions.windows import over_clause
from tarn.operators import history, prepare
from tarn.operators.clean import clip_lower, mask_outliers
from tarn.operators.flags import ThresholdRule, add_quantile_flags, add_threshold_flags
from tarn.operators.forecasting.folds import FoldConfig, rolling_origin_folds
from tarn.operators.frames import derive, add_row_numbers, create_small_df
from tarn.operators.profile import box_stats
from tarn.operators.resample import resample
from tarn.plans.exploration import approx_weather_thresholds
from tarn.plans.yearly import approx_survey_terciles
from tests.support import assert_rows, column, read_input

SITE_KEYS = ["site"]
_ = None


def days(spark, values, start=date(1980, 1, 1)):
    rows = [(1, start + timedelta(i), value) for i, value in enumerate(values)]
    return create_small_df(spark, rows, "site int, obs_date date, v double")


def months(spark, values, start="2000-01-31"):
    """Create a monthly series for site 1, plus a second site to detect cross-site leakage."""
    month_ends = pd.date_range(start, periods=len(values), freq="ME").date
    rows = [
        row
        for end, v in zip(month_ends, values)
        for row in ((1, end, v), (2, end, 1e6))
    ]
    return create_small_df(spark, rows, "site int, period_end date, v double")


def collect_first_site_column(df, column_name):
    return column(df.where("site = 1"), column_name)


def evaluate_expression(spark, values, expression):
    return column(derive(days(spark, values), result=expression), "result", "obs_date")


def test_resample_ends_seasons_in_january_and_keeps_partial_periods(spark):
    seasonal_df = resample(days(spark, [1] * 366), SITE_KEYS, LAKE_SEASONS, sums=["v"])
    assert column(seasonal_df, "v") == [31, 90, 92, 92, 61]
    assert column(seasonal_df, "period_end")[::4] == [
        date(1980, 1, 31),
        date(1981, 1, 31),
    ]


def test_resample_empty_month_has_zero_sum_and_null_mean(spark):
    daily_df = derive(days(spark, [2] * 61).where("month(obs_date) != 2"), w="v")
    assert_rows(
        resample(daily_df, SITE_KEYS, MONTHS, sums=["v"], means=["w"]).drop("site"),
        [
            (date(1980, 1, 31), 62, 2),
            (date(1980, 2, 29), 0, _),
            (date(1980, 3, 31), 2, 2),
        ],
    )


def test_interpolation_fills_only_the_start_of_a_long_gap(spark):
    filled_df = history.interpolate_linear(
        days(spark, [_, 0, _, _, _, 4, _, _, _]), SITE_KEYS, "v", 2
    )
    by_day = {row.obs_date.day: row.v_interp for row in filled_df.collect()}
    assert [by_day.get(day) for day in range(1, 10)] == [_, 0, 1, 2, _, 4, 4, 4, _]


def test_fill_limited_fills_one_row_forward_and_backward(spark):
    filled_df = history.fill_limited(
        months(spark, [1, _, _, _, 5]), SITE_KEYS, ["v"], 1, 1
    )
    assert collect_first_site_column(filled_df, "v") == [1, 1, _, 5, 5]


def test_trailing_windows_exclude_current_month_and_require_all_values(spark):
    df = months(spark, [1, 2, _, 4, 5, 6])
    result = history.trailing_features(df, SITE_KEYS, {"v": [2]}, {"v": [2]})
    assert collect_first_site_column(result, "v_lag2m_sum") == [_, _, 3, _, _, 9]
    assert collect_first_site_column(result, "v_lag2m_av") == [_, _, 1.5, _, _, 4.5]


@pytest.mark.parametrize(("start", "total"), [("1999-10-31", 6), ("1999-11-30", None)])
def test_winter_sum_requires_data_from_start_of_winter(spark, start, total):
    result = history.winter_sums(
        months(spark, [1] * 12, start), SITE_KEYS, ["v"], (10, 3), "period_end"
    )
    assert set(
        collect_first_site_column(
            result.where("year(period_end) = 2000"), "v_wintersum"
        )
    ) == {total}
    assert set(
        collect_first_site_column(
            result.where("year(period_end) = 1999"), "v_wintersum"
        )
    ) == {None}


def test_finished_only_winter_sum_is_null_until_winter_ends(spark):
    df = months(spark, [1] * 8, "1999-10-31")
    result = history.winter_sums(
        df, SITE_KEYS, ["v"], (10, 3), "period_end", finished_only=True
    )
    assert collect_first_site_column(result, "v_wintersum") == [_] * 6 + [6, 6]


@pytest.mark.parametrize(("columns", "mean"), [(["v"], 2), ({"v": "n"}, 2.5)])
def test_previous_summer_mean_is_optionally_weighted_by_day_count(spark, columns, mean):
    df = derive(months(spark, [1, _, 3, 9, 9, 9, 9, 9], "2000-06-30"), n="v")
    result = history.previous_summer_means(df, SITE_KEYS, columns, (6, 8))
    assert collect_first_site_column(result, "v_prevsummer") == [_] * 7 + [mean]


def test_masking_and_clipping_preserve_boundary_values_and_nulls(spark):
    df = days(spark, [-1, _, 25, 25.1])
    assert column(mask_outliers(df, ["v"], 25.0), "v", "obs_date") == [-1, _, 25, _]
    assert column(clip_lower(df, ["v"], 0.0), "v", "obs_date") == [0, _, 25, 25.1]


def test_flags_use_strict_comparison_and_ignore_rounding_error(spark):
    df = days(spark, [_, 8.2, 8.2 + 1e-14, 8.3, 1])
    flagged_df = add_threshold_flags(df, {"wet": ThresholdRule("v", ">", 8.2)})
    flagged_df = add_quantile_flags(
        flagged_df, SITE_KEYS, {"low": ThresholdRule("v", "<", 0.5)}
    )
    assert column(flagged_df, "wet", "obs_date") == [0, 0, 0, 1, 0]
    assert column(flagged_df, "low", "obs_date") == [0, 0, 0, 0, 1]


def test_boundary_value_is_assigned_to_upper_class(spark):
    assert evaluate_expression(
        spark, [_, 19.9, 20, 39], classify_status("v", "tp")
    ) == [_, "HG", "M", "PB"]
    label = class_label("v", (20.0, 29.5, 39.0))
    assert evaluate_expression(spark, [19, 20, 29.5, 39], label) == [
        "VL",
        "L",
        "M",
        "H",
    ]
    assert evaluate_expression(spark, [19, 20, 39, _], ordinal_code(label, "LMH")) == [
        _,
        0,
        2,
        _,
    ]


def test_discretize_rejects_invalid_class_boundaries(spark):
    for bounds in ((2, 1), (), (1, 2, 3, 4, 5)):
        with pytest.raises(ValueError):
            prepare.discretize(days(spark, [1]), {"v": bounds})


def test_string_literal_escapes_quotes_and_backslashes(spark):
    assert evaluate_expression(spark, [1], literal("it's \\d")) == ["it's \\d"]


def test_over_clause_rejects_unpartitioned_window():
    with pytest.raises(ValueError):
        over_clause([])


def test_row_numbers_are_consecutive_across_blocks(spark):
    numbered_df = add_row_numbers(
        months(spark, [7, -3, 25, 8, 11]), SITE_KEYS, "floor(v / 10)", "v", "n"
    )
    assert collect_first_site_column(numbered_df, "n") == [1, 0, 4, 2, 3]


@pytest.mark.parametrize(
    ("count", "features", "n_months"),
    [(0, "abcd", 1), (1, "bcd", 1), (2, "cd", 2), (4, "d", 3)],
)
def test_sparsest_features_are_dropped_before_incomplete_months(
    spark, count, features, n_months
):
    values = {"a": [_, _, 1], "b": [_, _, 1], "c": [_, 1, 1], "d": [1, 1, 1]}
    rows = [
        (1, date(2000, m, 1), 5, _, *row)
        for m, row in enumerate(zip(*values.values()), 1)
    ]
    schema = "site int, period_end date, y int, empty int, a int, b int, c int, d int"
    series = prepare.to_series(create_small_df(spark, rows, schema), SITE_KEYS, "y")
    result = prepare.standardize(
        prepare.drop_sparsest(series, SITE_KEYS, count), SITE_KEYS
    ).collect()
    assert sorted(row.feature for row in result) == sorted(features * n_months)


def test_value_on_zero_iqr_fence_is_not_an_outlier(spark):
    (stats,) = box_stats(days(spark, [0, 0.9, 1, 1.5, 9]), SITE_KEYS, ["v"]).collect()
    assert (stats.whisker_low, stats.whisker_high, stats.n_outliers) == (0, 1.5, 1)


def assert_within_rank_error(values, estimate, quantile, rank_error):
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_approx_weather_thresholds_are_within_rank_error(spark, awkward_dir):
    readings = read_input(awkward_dir, "weather_daily")
    readings = readings[readings.obs_date >= date(1980, 1, 1)].assign(
        rr=lambda pdf: pdf.rr.clip(0)
    )
    rows = approx_weather_thresholds(spark, awkward_dir).collect()
    site_counts = readings.groupby("site_id")[["wind", "rr"]].count().gt(0).sum()
    assert len(rows) == 9 * site_counts.wind + site_counts.rr
    for row in rows:
        values = (
            readings.loc[readings.site_id == row.site_id, row.var_name]
            .dropna()
            .to_numpy()
        )
        assert row.n_readings == len(values)
        assert_within_rank_error(values, row.threshold, row.pct / 100, 0.002)


def test_approx_survey_terciles_are_within_rank_error(spark, sample_dir):
    survey_pdf = read_input(sample_dir, "survey_years").drop_duplicates()
    rows = approx_survey_terciles(spark, sample_dir).collect()
    assert len(rows) == 17
    for row in rows:
        values = np.array([v for v in survey_pdf[row.var_name] if not math.isnan(v)])
        assert row.n_values == len(values)
        assert_within_rank_error(values, row.lower_bound, 0.333, 0.0005)
        assert_within_rank_error(values, row.upper_bound, 0.667, 0.0005)


def test_resample_sum_is_null_below_min_count(spark):
    readings = [(1, 1, 2.0), (1, 2, 3.0), (3, 1, 4.0), (3, 2, None)]
    rows = [(1, date(2000, month, day), rain) for month, day, rain in readings]
    daily_df = create_small_df(spark, rows, "site_id int, obs_date date, rain double")
    monthly_df = resample(daily_df, ["site_id"], MONTHS, ["rain"], min_count=2)
    assert column(monthly_df, "rain") == [5, None, None]


@pytest.mark.parametrize("include_cutoff, n_test", [(False, 2), (True, 3)])
def test_cutoff_row_is_in_test_set_only_with_include_cutoff(
    spark, include_cutoff, n_test
):
    rows = [(1, date(2000, 1, day)) for day in range(1, 8)]
    df = create_small_df(spark, rows, "site_id int, ds date")
    config = FoldConfig(3, 2, 9, include_cutoff)
    folds = rolling_origin_folds(
        df, ["site_id"], config, {"a": "count(r)"}, {"b": "count(r)"}
    )
    assert_rows(folds, [(1, date(2000, 1, 5), 5, n_test)])
