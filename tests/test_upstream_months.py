"""Check that joining upstream site values to monthly rows keeps partition sizes bounded."""

from datetime import date

from tarn.operators.frames import create_small_df
from tarn.plans import monthly
from tests.support import assert_rows, to_pandas


def test_upstream_join_keeps_partition_size_bounded(spark, monkeypatch):
    monkeypatch.setattr(monthly, "MONTHS_PER_TASK", 100)
    month_ends = [date(year, 1, 31) for year in range(2000, 2006)]
    tp_by_key = {
        (site, end): site + end.year / 8
        for site in range(400)
        for end in month_ends[site % 3 :]
    }
    rows = [(*key, value) for key, value in tp_by_key.items()]
    monthly_df = create_small_df(
        spark, rows, "site_id bigint, period_end date, tp_lake double"
    )
    upstream_ids = {site: site // 2 or None for site in range(300)}
    stations_df = create_small_df(
        spark, list(upstream_ids.items()), "site_id bigint, upstream_site_id bigint"
    )
    result = monthly.join_upstream_columns(
        monthly_df, stations_df, {"tp_up": "tp_lake"}
    )
    assert_rows(
        result,
        [
            (s, end, tp, tp_by_key.get((upstream_ids.get(s), end)))
            for s, end, tp in rows
        ],
    )
    partitions_pdf = to_pandas(result.selectExpr("*", "spark_partition_id() AS task"))
    assert partitions_pdf.task.value_counts().max() <= 200
    assert partitions_pdf.groupby("site_id").task.nunique().max() == 1
