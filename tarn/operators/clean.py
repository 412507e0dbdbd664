"""Row filters and value masks for raw readings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tarn.functions.numbers import literal
from tarn.operators.frames import derive


def slice_time(
    df: DataFrame,
    start: date | None = None,
    end: date | None = None,
    time: str = "obs_date",
) -> DataFrame:
    """Filter to rows between `start` and `end`, inclusive. Either bound may be omitted."""
    if start:
        df = df.filter(f"{time} >= {literal(start)}")
    if end:
        df = df.filter(f"{time} <= {literal(end)}")
    return df


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`.

    `DataFrame.dropna` tests them in a single predicate, from which the optimizer derives a
    constraint for every subset of the columns. With 17 columns that takes longer than the job.
    """
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def mask_period(
    df: DataFrame, columns: Sequence[str], until: date, time: str = "obs_date"
) -> DataFrame:
    """Set `columns` to null for dates up to and including `until`."""
    return derive(
        df, **{c: f"if({time} > {literal(until)}, {c}, NULL)" for c in columns}
    )


def mask_outliers(df: DataFrame, columns: Sequence[str], max_value: float) -> DataFrame:
    """Set values above `max_value` to null without dropping their rows."""
    return derive(
        df, **{c: f"if({c} <= {literal(max_value)}, {c}, NULL)" for c in columns}
    )


def mask_unobserved(
    df: DataFrame, column: str, required_columns: Sequence[str]
) -> DataFrame:
    """Set a total to null where any required column is null, since no measurement supports it."""
    is_observed = " AND ".join(f"{c} IS NOT NULL" for c in required_columns)
    return derive(df, **{column: f"if({is_observed}, {column}, NULL)"})


def clip_lower(df: DataFrame, columns: Sequence[str], min_value: float) -> DataFrame:
    """Clip values to a lower bound of `min_value`, preserving nulls."""
    bound = literal(min_value)
    return derive(df, **{c: f"if({c} < {bound}, {bound}, {c})" for c in columns})
