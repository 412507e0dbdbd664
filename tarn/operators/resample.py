"""Resampling of daily data to months, seasons and years."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tarn.functions.calendars import Calendar, month_index
from tarn.functions.numbers import literal
from tarn.functions.windows import over_clause
from tarn.operators.frames import aggregate, derive


def period_totals(
    daily: DataFrame,
    keys: Sequence[str],
    calendar: Calendar,
    sums: Sequence[str] = (),
    means: Sequence[str] = (),
    others: Mapping[str, str] | None = None,
    min_count: int = 0,
) -> DataFrame:
    """Aggregate to one row per key and non-empty period, labelled by its last day, `period_end`.

    A sum of fewer than `min_count` values is NULL, so by default the sum of no values is 0. The
    mean of no values is NULL. `others` maps output columns to additional aggregate expressions.
    """
    sum_template = (
        "if(count({0}) < {1}, NULL, nvl(sum({0}), 0))"
        if min_count
        else "coalesce(sum({0}), 0)"
    )
    return aggregate(
        daily,
        [*keys, f"{calendar.period_end('obs_date')} AS period_end"],
        **{column: sum_template.format(column, min_count) for column in sums},
        **{column: f"avg({column})" for column in means},
        **(others or {}),
    )


def resample(
    daily: DataFrame,
    keys: Sequence[str],
    calendar: Calendar,
    sums: Sequence[str] = (),
    means: Sequence[str] = (),
    others: Mapping[str, str] | None = None,
    min_count: int = 0,
) -> DataFrame:
    """Compute `period_totals` and fill in missing periods between each key's first and last.

    This keeps row-based lags correct. Each period is exploded into the empty periods that follow
    it, which avoids a join with a calendar table.
    """
    totals = period_totals(daily, keys, calendar, sums, means, others, min_count)
    empty_sum = "NULL" if min_count else "0"
    month = month_index("period_end")
    months_to_next = (
        f"coalesce(lead({month}) {over_clause(keys, 'period_end')} - {month}, 1)"
    )
    padded = derive(totals, _gap=months_to_next).selectExpr(
        "*", f"explode(sequence(0, _gap - 1, {calendar.months})) AS _offset"
    )
    return padded.selectExpr(
        *keys,
        "last_day(add_months(period_end, _offset)) AS period_end",
        *(f"if(_offset = 0, {column}, {empty_sum}) AS {column}" for column in sums),
        *(
            f"if(_offset = 0, {column}, NULL) AS {column}"
            for column in (*means, *(others or ()))
        ),
    )


def seasons_to_wide(
    seasons: DataFrame, keys: Sequence[str], columns: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Pivot to one row per key. `columns` maps each output name to a (season, column) pair."""
    pivot_exprs = {
        name: f"double(max(if(season = {literal(season)}, {column}, NULL)))"
        for name, (season, column) in columns.items()
    }
    return aggregate(seasons, keys, **pivot_exprs)
