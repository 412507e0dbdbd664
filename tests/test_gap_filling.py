"""Tests that calendar-month imputation fills nulls without a per-element search."""

from datetime import date

from tarn.operators.frames import create_small_df
from tarn.operators.prepare import impute_monthly_median
from tests.support import column, get_physical_plan


def test_imputation_detects_nulls_without_per_element_lambda(spark):
    periods = [date(year, month, 31) for year in (2000, 2001, 2002) for month in (1, 3)]
    complete = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    with_nulls = [1.0, None, None, None, 5.0, None]
    rows = [
        ("a", periods, complete),
        ("b", periods, with_nulls),
        ("c", periods, [*complete[:5], None]),
    ]
    series_df = create_small_df(
        spark, rows, "feature string, periods array<date>, series array<double>"
    )
    imputed_df = impute_monthly_median(series_df.repartition(2))
    expected = [complete, [1.0, None, 3.0, None, 5.0, None], [*complete[:5], 3.0]]
    assert column(imputed_df, "series", order="feature") == expected
    assert "exists(" not in get_physical_plan(imputed_df)
