"""Time series features: lags, trailing windows, seasonal aggregates and gap filling.

Period tables must have a row for every period, like the output of `resample`. All windows are
partitioned by the same keys, so building a full feature matrix takes at most one shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tarn.functions.calendars import in_months, month_index
from tarn.functions.windows import FULL_PARTITION_FRAME, over_clause
from tarn.operators.frames import derive


def lag_features(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    suffix: str,
    offset: int = 1,
) -> DataFrame:
    """Add `<column><suffix>`, the value `offset` periods earlier."""
    window = over_clause(keys, "period_end")
    return derive(
        df, **{f"{c}{suffix}": f"lag({c}, {offset}) {window}" for c in columns}
    )


def lead_features(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    suffix: str,
    offset: int = 1,
) -> DataFrame:
    """Add `<column><suffix>`, the value `offset` periods later."""
    return lag_features(df, keys, columns, suffix, -offset)


def trailing_features(
    monthly_df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Sequence[int]],
    means: Mapping[str, Sequence[int]],
) -> DataFrame:
    """Add `<column>_lag<n>m_sum` and `<column>_lag<n>m_av` for each column's window sizes `n`.

    Each covers the `n` months before the current one and is NULL if any value is missing.
    Each lag is computed once as a struct and shared by all features that use it.
    """
    row_struct = f"struct({', '.join({**sums, **means})})"
    max_lag = max(
        max(window_sizes) for window_sizes in (*sums.values(), *means.values())
    )
    window = over_clause(keys, "period_end")
    lag_exprs = {
        f"_back{k}": f"lag({row_struct}, {k}) {window}" for k in range(1, max_lag + 1)
    }

    def sum_lags(column: str, window_size: int) -> str:
        return " + ".join(f"_back{k}.{column}" for k in range(window_size, 0, -1))

    return derive(
        derive(monthly_df, **lag_exprs),
        **{f"{c}_lag{n}m_sum": sum_lags(c, n) for c in sums for n in sums[c]},
        **{
            f"{c}_lag{n}m_av": f"({sum_lags(c, n)}) / {n}"
            for c in means
            for n in means[c]
        },
    ).drop(*lag_exprs)


def _year_window(keys: Sequence[str], years_back: int) -> str:
    """Return an OVER clause covering the calendar year `years_back` before the current row's."""
    bound = f"{years_back} PRECEDING" if years_back else "CURRENT ROW"
    return over_clause(keys, "_year", f"RANGE BETWEEN {bound} AND {bound}")


def winter_sums(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    months: tuple[int, int],
    first_day: str,
    finished_only: bool = False,
) -> DataFrame:
    """Add `<column>_wintersum` to every period of the year in which that winter ends.

    `months` gives the winter's first and last month, and `first_day` names the column with each
    period's first observed day. The total is NULL if the winter starts before the series does.
    Unless `finished_only` is set, periods within the winter get its full total, which leaks
    future values.
    """
    start_month, end_month = months
    series_start = f"min({month_index(first_day)}) {over_clause(keys, '_year', FULL_PARTITION_FRAME)}"
    is_available = f"_month > {end_month}" if finished_only else "true"
    temp_cols = {
        "_whole": f"{series_start} <= (_year - 1) * 12 + {start_month} AND {is_available}"
    }
    for column in columns:
        prev_year_sum = (
            f"sum(if(_month >= {start_month}, {column}, NULL)) {_year_window(keys, 1)}"
        )
        curr_year_sum = (
            f"sum(if(_month <= {end_month}, {column}, NULL)) {_year_window(keys, 0)}"
        )
        temp_cols |= {f"_old_{column}": prev_year_sum, f"_new_{column}": curr_year_sum}
    totals = {
        f"{c}_wintersum": f"if(_whole, coalesce(_old_{c} + _new_{c}, _old_{c}, _new_{c}), NULL)"
        for c in columns
    }
    dated_df = derive(df, _year="year(period_end)", _month="month(period_end)")
    return derive(derive(dated_df, **temp_cols), **totals).drop(
        "_year", "_month", *temp_cols
    )


def previous_summer_means(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | Mapping[str, str],
    months: tuple[int, int],
) -> DataFrame:
    """Add `<column>_prevsummer`: the mean over the previous year's periods ending within `months`.

    Periods are weighted equally unless `columns` maps each column to a day-count column, in which
    case the mean is weighted by the number of days in each period's value.
    """
    weights = columns if isinstance(columns, Mapping) else dict.fromkeys(columns, "1")
    prev_year_window = _year_window(keys, 1)
    means = {
        f"{c}_prevsummer": f"try_divide(sum(if(_summer, {c} * {weight}, NULL)) {prev_year_window}, "
        f"sum(if(_summer AND {c} IS NOT NULL, {weight}, NULL)) {prev_year_window})"
        for c, weight in weights.items()
    }
    dated_df = derive(
        df, _year="year(period_end)", _summer=in_months("period_end", *months)
    )
    return derive(dated_df, **means).drop("_year", "_summer")


def interpolate_linear(
    samples_df: DataFrame, keys: Sequence[str], column: str, limit_days: int
) -> DataFrame:
    """Linearly interpolate a daily series for at most `limit_days` after each sample.

    Returns one row per key and sampled or filled day. `column` is set on sampled days only, and
    `<column>_interp` is interpolated toward the next sample, regardless of the gap length. The last
    sample is forward-filled. Only the sparse samples are sorted; the dense series is generated
    from them.
    """
    window = over_clause(keys, "obs_date")
    intervals_df = samples_df.filter(f"{column} IS NOT NULL").selectExpr(
        *keys,
        "obs_date AS _start",
        f"{column} AS _value",
        f"datediff(lead(obs_date) {window}, obs_date) AS _days",
        f"lead({column}) {window} - {column} AS _rise",
    )
    daily_df = intervals_df.selectExpr(
        "*", f"explode(sequence(0, least(_days - 1, {limit_days}))) AS _age"
    )
    return daily_df.selectExpr(
        *keys,
        "date_add(_start, _age) AS obs_date",
        f"if(_age = 0, _value, NULL) AS {column}",
        f"_value + coalesce(_rise * _age / _days, 0) AS {column}_interp",
    )


def fill_limited(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    forward: int,
    backward: int,
) -> DataFrame:
    """Forward-fill NULLs up to `forward` rows, then backward-fill the rest up to `backward` rows."""
    before = over_clause(
        keys, "period_end", f"ROWS BETWEEN {forward} PRECEDING AND CURRENT ROW"
    )
    after = over_clause(
        keys, "period_end", f"ROWS BETWEEN CURRENT ROW AND {backward} FOLLOWING"
    )
    return derive(
        df,
        **{
            c: f"coalesce(last({c}, true) {before}, first({c}, true) {after})"
            for c in columns
        },
    )
