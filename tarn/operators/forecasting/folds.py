"""Rolling-origin backtest folds, with cutoffs generated backwards from the end of each series."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tarn.functions.windows import over_clause
from tarn.operators.frames import derive


@dataclass(frozen=True)
class FoldConfig:
    """Initial training period, forecast horizon and spacing between cutoffs, all in days.

    With `include_cutoff`, a row dated on a cutoff is in both the training and test sets. This
    leakage overstates accuracy, and is supported for comparison with backtests that do the same.
    """

    initial: int
    horizon: int
    period: int
    include_cutoff: bool = False

    def __post_init__(self):
        if self.initial < 0 or self.horizon < 1 or self.period < 1:
            raise ValueError(f"backtest spans must be positive: {self}")


def rolling_origin_folds(
    series: DataFrame,
    keys: Sequence[str],
    config: FoldConfig,
    training: Mapping[str, str],
    test: Mapping[str, str],
) -> DataFrame:
    """Return one row per key and `cutoff`, with named aggregates over its training and test rows.

    Training rows fall on or before the cutoff, and test rows within the horizon after it. The
    aggregates access each series row as the struct `r`, and must ignore NULL. Cutoffs are
    interleaved with the rows and evaluated with window functions, which avoids joining every row
    to every cutoff.
    """
    with_bounds = derive(
        series,
        _first=f"min(ds) {over_clause(keys)}",
        _last=f"max(ds) {over_clause(keys)}",
    )
    max_cutoff = f"unix_date(_last) - {config.horizon}"
    min_cutoff = f"unix_date(_first) + {config.initial + 1}"
    cutoff_sequence = f"sequence({max_cutoff}, {min_cutoff}, -{config.period})"
    cutoffs = (
        f"if(ds = _last AND {max_cutoff} >= {min_cutoff}, {cutoff_sequence}, array())"
    )
    row_struct = f"struct({', '.join(column for column in series.columns if column not in keys)})"
    timeline = with_bounds.selectExpr(
        "*", f"posexplode(array(unix_date(ds)) || {cutoffs}) AS (_slot, _day)"
    ).selectExpr(*keys, "_day", f"if(_slot = 0, {row_struct}, NULL) AS r")
    training_window = over_clause(
        keys, "_day", "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )
    test_start = "CURRENT ROW" if config.include_cutoff else "1 FOLLOWING"
    test_window = over_clause(
        keys, "_day", f"RANGE BETWEEN {test_start} AND {config.horizon} FOLLOWING"
    )
    folds = derive(
        timeline,
        **{name: f"{expr} {training_window}" for name, expr in training.items()},
        **{name: f"{expr} {test_window}" for name, expr in test.items()},
    )
    return folds.filter("r IS NULL").selectExpr(
        *keys, "date_from_unix_date(_day) AS cutoff", *training, *test
    )
