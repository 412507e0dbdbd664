"""Profiling of daily, period and yearly tables: nulls, spread, class balance and correlations."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from tarn.functions.classes import bin_number
from tarn.functions.numbers import (
    EPSILON,
    snap_to_zero,
    is_constant,
    literal,
    nan_to_null,
    rounded,
)
from tarn.functions.statistics import array_mean, sorted_quantile, sum_of_squares
from tarn.functions.windows import over_clause
from tarn.operators.frames import (
    aggregate,
    derive,
    numeric_columns,
    split_by_group_size,
    to_long,
)
from tarn.operators.selection import exact_quantiles

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
FIVE_NUMBERS = {"min_value": 0.0, **QUARTILES, "max_value": 1.0}
WHISKER_IQR_FACTOR = 1.5
# Keeps each collected array under 1 MB.
MAX_COLLECTED_ROWS = 100_000


def _aggregate_per_column(
    df: DataFrame, keys: Sequence[str], statistics: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return one row per key and `var_name` with that column's named aggregates.

    Aggregation runs on the wide table, so only the results are unpivoted.
    """
    structs = ", ".join(
        f"struct({literal(column)} AS var_name, "
        + ", ".join(f"{expression} AS {name}" for name, expression in fields.items())
        + ")"
        for column, fields in statistics.items()
    )
    return aggregate(df, keys, _records=f"array({structs})").selectExpr(
        *keys, "inline(_records)"
    )


def _collect_sorted_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Collect each column's values into a sorted array per key, for computing exact quantiles.

    Intended for tables with one row per key and day, period or year, where group size is bounded.
    Use `describe_skewed` or `approx_quantiles` for raw readings and for pooled samples.
    """
    collected = _aggregate_per_column(
        df, keys, {c: {"_values": f"collect_list(double({c}))"} for c in columns}
    )
    return derive(
        collected, _values="sort_array(_values)", n_values="bigint(size(_values))"
    )


def _quantile_exprs(probabilities: Mapping[str, float]) -> dict[str, str]:
    return {name: sorted_quantile("_values", p) for name, p in probabilities.items()}


def missing_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute `n_missing`, `n_present` and `missing_frac` per column of a tall, narrow table."""
    statistics = {
        column: {
            "n_missing": f"count(*) - count({column})",
            "n_present": f"count({column})",
        }
        for column in columns
    }
    counts = _aggregate_per_column(df, keys, statistics)
    return derive(counts, missing_frac="try_divide(n_missing, n_missing + n_present)")


def missing_counts_and_means(
    matrix: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute `n_rows`, `n_missing`, `missing_pct` and, if numeric, `mean_value` per `feature`.

    Intended for matrices too wide to aggregate column by column with whole-stage codegen.
    """
    numeric_cols = numeric_columns(matrix)
    value_exprs = {
        c: c if c in numeric_cols else f"nvl2({c}, double('NaN'), NULL)"
        for c in columns
    }
    return aggregate(
        to_long(matrix, keys, value_exprs, "feature"),
        [*keys, "feature"],
        n_rows="count(*)",
        n_missing="count(*) - count(value)",
        missing_pct="100 * (count(*) - count(value)) / count(*)",
        mean_value=nan_to_null("avg(value)"),
    )


def observed_date_range(
    daily: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the `first_date`, `last_date` and day count of each column's non-null values."""
    statistics = {
        column: {
            "first_date": f"min(nvl2({column}, obs_date, NULL))",
            "last_date": f"max(nvl2({column}, obs_date, NULL))",
            "n_days": f"count({column})",
        }
        for column in columns
    }
    return _aggregate_per_column(daily, keys, statistics)


def describe(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Mapping[str, float] = FIVE_NUMBERS,
) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation and named exact quantiles."""
    with_mean = derive(
        _collect_sorted_values(df, keys, columns), _mean=array_mean("_values")
    )
    sum_squares = sum_of_squares("_values", "_mean")
    statistics = {
        "mean_value": "_mean",
        "std_value": f"if(n_values > 1, sqrt({sum_squares} / (n_values - 1)), NULL)",
        **_quantile_exprs(probabilities),
    }
    return derive(with_mean, **statistics).selectExpr(
        *keys,
        "var_name",
        "n_values",
        *(f"{snap_to_zero(name)} AS {name}" for name in statistics),
    )


def describe_skewed(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Mapping[str, float] = FIVE_NUMBERS,
    max_collected_rows: int = MAX_COLLECTED_ROWS,
) -> DataFrame:
    """Compute the same statistics as `describe` for a materialized table with skewed keys.

    Groups of up to `max_collected_rows` rows are sorted as arrays, regardless of how many such
    groups there are. Larger groups are never collected: their quantiles are found by counting, and
    are also exact.
    """
    small_groups, large_groups = split_by_group_size(
        df.select(*keys, *columns), keys, max_collected_rows
    )
    small_stats = describe(small_groups, keys, columns, probabilities)
    if large_groups is None:
        return small_stats
    long_df = derive(
        to_long(large_groups, keys, columns),
        _series=f"struct({', '.join(keys)}, var_name)",
    )
    moments = aggregate(
        long_df,
        ["_series"],
        n_values="count(value)",
        mean_value=snap_to_zero("avg(value)"),
        std_value=snap_to_zero("stddev_samp(value)"),
    )
    quantiles = exact_quantiles(
        long_df, ["_series"], list(probabilities.values())
    ).selectExpr(
        "_series",
        *(
            f"{snap_to_zero(f'quantiles[{i}]')} AS {name}"
            for i, name in enumerate(probabilities)
        ),
    )
    large_stats = (
        moments.join(quantiles, "_series", "left")
        .select("_series.*", "*")
        .drop("_series")
    )
    return small_stats.unionByName(large_stats)


def quantile_bounds(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute each column's `n_values` and named exact quantiles (NULL if it has no values)."""
    bounds = derive(
        _collect_sorted_values(df, keys, columns), **_quantile_exprs(probabilities)
    )
    return bounds.drop("_values")


def percentile_exceedance(
    df: DataFrame, keys: Sequence[str], percentiles: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Count each column's values strictly below and above the exact `threshold` at each `pct`."""
    when_clauses = " ".join(
        f"WHEN {literal(c)} THEN {literal(pcts)}" for c, pcts in percentiles.items()
    )
    thresholds = f"transform(_pcts, pct -> {sorted_quantile('_values', 'pct / 100D')})"
    samples = _collect_sorted_values(df, keys, list(percentiles)).filter("n_values > 0")
    samples = derive(samples, _pcts=f"CASE var_name {when_clauses} END")
    with_thresholds = derive(samples, _thresholds=thresholds).selectExpr(
        *keys,
        "var_name",
        "n_values",
        "_values",
        "inline(arrays_zip(_pcts, _thresholds))",
    )
    return aggregate(
        with_thresholds.selectExpr("*", "explode(_values) AS _value"),
        [*keys, "var_name", "_pcts AS pct", "_thresholds AS threshold", "n_values"],
        n_below=f"count_if({rounded('_value')} < {rounded('_thresholds')})",
        n_above=f"count_if({rounded('_value')} > {rounded('_thresholds')})",
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, Sequence[float]],
    relative_error: float,
) -> DataFrame:
    """Compute each column's `n_values` and `quantiles` array, to within `relative_error` in rank.

    Bounded-size sketches are built before the shuffle, so a key may have any number of rows.
    """
    accuracy = round(1 / relative_error)
    statistics = {
        column: {
            "n_values": f"count({column})",
            "quantiles": f"percentile_approx({column}, {literal(column_probs)}, {accuracy})",
        }
        for column, column_probs in probabilities.items()
    }
    return _aggregate_per_column(df, keys, statistics).filter("n_values > 0")


def box_stats(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of each column that has values."""
    quartiles = derive(
        _collect_sorted_values(df, keys, columns).filter("n_values > 0"),
        **_quantile_exprs(QUARTILES),
    )
    fence_offset = f"{literal(WHISKER_IQR_FACTOR)} * (q75 - q25)"
    with_fences = derive(
        quartiles, _low=f"q25 - {fence_offset}", _high=f"q75 + {fence_offset}"
    )
    # A value on a fence is not an outlier, even if the fence is zero up to rounding error.
    low_tol, high_tol = (
        f"{EPSILON} * greatest(abs({fence}), q75 - q25)" for fence in ("_low", "_high")
    )
    is_inlier = f"v >= _low - {low_tol} AND v <= _high + {high_tol}"
    return derive(with_fences, _inside=f"filter(_values, v -> {is_inlier})").selectExpr(
        *keys,
        "var_name",
        "n_values",
        *QUARTILES,
        "least(array_min(_inside), q25) AS whisker_low",
        "greatest(array_max(_inside), q75) AS whisker_high",
        "n_values - size(_inside) AS n_outliers",
    )


def _bin_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], bins: int
) -> DataFrame:
    """Replace each value with its bin in the key's range, `_low_<column>` to `_high_<column>`."""
    with_ranges = derive(
        df,
        **{f"_low_{c}": f"double(min({c}) {over_clause(keys)})" for c in columns},
        **{f"_high_{c}": f"double(max({c}) {over_clause(keys)})" for c in columns},
    )
    return derive(
        with_ranges,
        **{c: bin_number(c, f"_low_{c}", f"_high_{c}", bins) for c in columns},
    )


def histogram(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], bins: int
) -> DataFrame:
    """Count `n_values` in `bins` equal-width bins over each column's range, including empty bins."""
    statistics = {
        c: {
            "_low": f"min(_low_{c})",
            "_width": f"(max(_high_{c}) - min(_low_{c})) / {bins}",
            "_counts": f"array({', '.join(f'count_if({c} = {b + 1})' for b in range(bins))})",
        }
        for c in columns
    }
    counts = _aggregate_per_column(
        _bin_values(df, keys, columns, bins), keys, statistics
    )
    exploded = counts.filter("_low IS NOT NULL").selectExpr(
        "*", "posexplode(_counts) AS (_bin, _n)"
    )
    return exploded.selectExpr(
        *keys,
        "var_name",
        "_bin + 1 AS bin_no",
        "_low + _bin * _width AS bin_low",
        "_low + (_bin + 1) * _width AS bin_high",
        "_n AS n_values",
    )


def pairwise_histograms(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], bins: int
) -> DataFrame:
    """Compute a 2D histogram for each pair of columns, as input for a scatter matrix."""
    pair_structs = ", ".join(
        f"struct({literal(a)} AS var_a, {literal(b)} AS var_b, {a} AS bin_a, {b} AS bin_b)"
        for a, b in combinations(sorted(columns), 2)
    )
    bin_pairs = _bin_values(df, keys, columns, bins).selectExpr(
        *keys, f"inline(array({pair_structs}))"
    )
    return aggregate(
        bin_pairs.dropna(subset=["bin_a", "bin_b"]),
        bin_pairs.columns,
        n_rows="count(*)",
    )


def target_correlations(
    matrix: DataFrame, keys: Sequence[str], target: str, features: Sequence[str]
) -> DataFrame:
    """Compute `n_pairs` and `pearson_r` between each `feature` and the target, over non-null pairs.

    The correlation is NULL if either side is constant.
    """
    long_df = to_long(
        matrix, [*keys, f"{target} AS _target"], features, "feature", "_value"
    )
    pairs = derive(
        long_df, _x="nvl2(_target, _value, NULL)", _y="nvl2(_value, _target, NULL)"
    )
    either_constant = (
        f"{is_constant('min(_x)', 'max(_x)')} OR {is_constant('min(_y)', 'max(_y)')}"
    )
    corr_expr = "try_divide(covar_pop(_x, _y), stddev_pop(_x) * stddev_pop(_y))"
    correlations = aggregate(
        pairs,
        [*keys, "feature"],
        n_pairs="count(_x)",
        pearson_r=f"if(NOT ({either_constant}), greatest(-1D, least(1D, {corr_expr})), NULL)",
    )
    return derive(correlations, pearson_r=snap_to_zero("pearson_r"))


def class_balance(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute `n_rows` and `class_frac` for each `label` that occurs in each column."""
    labels = to_long(df, keys, columns, value="label", value_type="string").dropna(
        subset="label"
    )
    counts = aggregate(labels, labels.columns, n_rows="count(*)")
    return derive(
        counts, class_frac=f"n_rows / sum(n_rows) {over_clause([*keys, 'var_name'])}"
    )
