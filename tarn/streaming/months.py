"""Incrementally update monthly aggregates without rescanning historical readings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tarn.functions.calendars import MONTHS
from tarn.operators.frames import aggregate, derive, repartition_across_cores
from tarn.operators.resample import period_totals
from tarn.sources.yearly_tables import KeyedTable, DateRange


def merge_readings(
    table: KeyedTable,
    readings: DataFrame,
    date_ranges: Sequence[DateRange],
    mean_cols: Mapping[str, str],
    monthly_aggs: Mapping[str, str],
    load_id: str,
) -> None:
    """Upsert the months affected by `readings` into a table whose keys include `period_end`.

    `monthly_aggs` are evaluated over daily rows, which contain `n_readings` and the daily means of
    `mean_cols` (a mapping of output name to source column). Each month stores its daily sums and
    counts in `days`, so the means can be recomputed exactly when more readings arrive. Only stored
    months within `date_ranges` are read, so the ranges must cover all of `readings`.
    """
    keys = [key for key in table.keys if key != "period_end"]
    partials = {"n_readings": "1L"}
    for name, column in mean_cols.items():
        partials |= {f"{name}_sum": column, f"{name}_count": f"nvl2({column}, 1L, 0L)"}
    df = derive(readings, **partials).select(*keys, "obs_date", *partials)
    if table.exists():
        affected_months = readings.selectExpr(
            *keys, f"{MONTHS.period_end('obs_date')} AS period_end"
        )
        existing = table.lookup(affected_months.distinct(), date_ranges)
        df = df.unionByName(existing.selectExpr(*keys, "inline(days)"))
    # Repartition by month so the daily and monthly aggregations share one shuffle.
    month_keys = [*keys, "_month"]
    df = repartition_across_cores(
        derive(df, _month=MONTHS.period_end("obs_date")), month_keys
    )
    daily = derive(
        aggregate(
            df, [*month_keys, "obs_date"], **{name: f"sum({name})" for name in partials}
        ),
        **{name: f"try_divide({name}_sum, {name}_count)" for name in mean_cols},
    )
    state_aggs = {"days": f"collect_list(struct(obs_date, {', '.join(partials)}))"}
    monthly = period_totals(
        daily, month_keys, MONTHS, others={**monthly_aggs, **state_aggs}
    )
    table.upsert(monthly.drop("_month"), load_id)
