"""Feature matrix preprocessing: encoding, imputation, standardization and discretization.

The retained features differ from site to site, so after encoding the matrix is reshaped into
*feature series*: one row per key and `feature`, with the aligned arrays `periods`, `targets` and
`series`. Dropping a feature is then a filter, and its statistics need no sort or shuffle. The
arrays hold at most one value per month of history.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tarn.functions.classes import class_label
from tarn.functions.numbers import EPSILON, snap_to_zero, is_constant, literal, rounded
from tarn.functions.statistics import array_mean, sorted_quantile, sum_of_squares
from tarn.functions.windows import over_clause
from tarn.operators.frames import (
    aggregate,
    derive,
    numeric_columns,
    rank_within,
    to_long,
)

HISTORY_SUFFIXES = ("_lag", "_wintersum", "_prevsummer")
# `arrays_overlap` returns NULL for disjoint arrays if either contains a NULL. Unlike `exists`, it
# evaluates no lambda per element. A series containing NaN is a harmless false positive.
HAS_GAPS = "arrays_overlap(series, array(double('NaN'))) IS NOT FALSE"


def base_column(column: str) -> str:
    """Return the source column name of a lagged, winter or previous-summer column."""
    for suffix in HISTORY_SUFFIXES:
        column = column.partition(suffix)[0]
    return column


def target_matrix(matrix: DataFrame, target: str, exclude: Sequence[str]) -> DataFrame:
    """Keep rows with a non-null target, and drop excluded columns and those derived from them."""
    columns_to_drop = [
        c for c in matrix.columns if base_column(c) in exclude and c != target
    ]
    return matrix.filter(f"{target} IS NOT NULL").drop(*columns_to_drop)


def one_hot(
    matrix: DataFrame,
    keys: Sequence[str],
    column: str,
    levels: Sequence[str | int],
    prefix: str,
) -> DataFrame:
    """Replace `column` with one 0/1 indicator column `<prefix>_<level>` per level.

    Each key's smallest level is its reference level. The indicators for that level and for levels
    that never occur in the key are NULL in all of the key's rows, so that `to_series` drops them.
    """
    with_levels = derive(matrix, _seen=f"collect_set({column}) {over_clause(keys)}")
    indicators = {
        f"{prefix}_{level}": f"if(array_contains(_seen, {literal(level)}) "
        f"AND {literal(level)} > array_min(_seen), int({column} = {literal(level)}), NULL)"
        for level in levels
    }
    return derive(with_levels, **indicators).drop("_seen", column)


def to_series(matrix: DataFrame, keys: Sequence[str], target: str) -> DataFrame:
    """Convert numeric columns to time-ordered feature series, dropping all-null series."""
    features = numeric_columns(matrix, exclude=[*keys, target])
    row_struct = f"struct(period_end, {target}, {', '.join(features)})"
    collected = aggregate(
        matrix, keys, _rows=f"sort_array(collect_list({row_struct}))"
    ).selectExpr(
        *keys, "_rows.period_end AS periods", f"_rows.{target} AS targets", "_rows"
    )
    columns = {feature: f"_rows.{feature}" for feature in features}
    series = to_long(
        collected, collected.columns[:-1], columns, "feature", "series", "array<double>"
    )
    return series.filter("array_max(series) IS NOT NULL")


def impute_monthly_median(series: DataFrame) -> DataFrame:
    """Impute nulls with the feature's median for the same calendar month, if there is one."""
    month_values = (
        "sort_array(filter(series, (v, i) -> _months[i] = m AND v IS NOT NULL))"
    )
    values_by_month = f"transform(_wanted, m -> {month_values})"
    medians = f"transform({values_by_month}, known -> {sorted_quantile('known', 0.5)})"
    with_months = derive(
        series, _months=f"if({HAS_GAPS}, transform(periods, p -> month(p)), NULL)"
    )
    with_null_months = derive(
        with_months,
        _wanted="array_distinct(filter(_months, (m, i) -> series[i] IS NULL))",
    )
    with_medians = derive(
        with_null_months, _usual=f"map_from_arrays(_wanted, {medians})"
    )
    impute_expr = "nvl2(_usual, transform(series, (v, i) -> coalesce(v, _usual[_months[i]])), series)"
    return derive(with_medians, series=impute_expr).drop("_months", "_wanted", "_usual")


def drop_sparsest(series: DataFrame, keys: Sequence[str], n_features: int) -> DataFrame:
    """Drop each key's `n_features` features with the most nulls, then any periods still incomplete.

    Features without nulls are always kept. On a tie, the first feature by name is dropped.
    """
    indices = "sequence(0, size(series) - 1)"
    with_gaps = derive(
        series,
        _gaps=f"if({HAS_GAPS}, filter({indices}, i -> series[i] IS NULL), array())",
    )
    ranked = rank_within(with_gaps, keys, "size(_gaps) DESC, feature")
    retained = derive(
        ranked.filter(f"size(_gaps) = 0 OR rank_no > {n_features}"),
        _whole=f"array_except({indices}, flatten(collect_set(_gaps) {over_clause(keys)}))",
    )
    filtered_arrays = {
        name: f"if(size(_whole) < size({name}), transform(_whole, i -> {name}[i]), {name})"
        for name in ("periods", "targets", "series")
    }
    return derive(retained.filter("size(_whole) > 0"), **filtered_arrays).drop(
        "_gaps", "_whole", "rank_no"
    )


def standardize(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per period and feature, with `target_value`, `filled_value` and `z_value`.

    The z-score uses the population standard deviation, and is 0 for a constant feature.
    """
    with_mean = derive(series, _mean=array_mean("series"))
    constant_check = is_constant("array_min(series)", "array_max(series)")
    stddev = f"sqrt({sum_of_squares('series', '_mean')} / size(series))"
    exploded = derive(
        with_mean, _deviation=f"if({constant_check}, NULL, {stddev})"
    ).selectExpr(
        "*",
        "inline(arrays_zip(periods, targets, series)) AS (period_end, target_value, _value)",
    )
    return exploded.selectExpr(
        *keys,
        "period_end",
        "feature",
        "target_value",
        f"{snap_to_zero('_value')} AS filled_value",
        f"{snap_to_zero('coalesce((_value - _mean) / _deviation, 0)')} AS z_value",
    )


def impute_monthly_mode(
    long_df: DataFrame, keys: Sequence[str], levels: Sequence[str]
) -> DataFrame:
    """Impute null labels with the mode for the same calendar month, and flag them as `imputed`.

    `long_df` has one row per key, `period_end` and `feature`, with the label in `value`.
    Ties are broken by the order of `levels`.
    """
    month_window = over_clause([*keys, "feature", "_month"])
    counts = ", ".join(
        f"count_if(value = {literal(level)}) {month_window}" for level in levels
    )
    with_counts = derive(
        derive(long_df, _month="month(period_end)"), _counts=f"array({counts})"
    )
    mode_position = "int(array_position(_counts, nullif(array_max(_counts), 0)))"
    return derive(
        with_counts,
        value=f"coalesce(value, try_element_at({literal(levels)}, {mode_position}))",
        imputed="value IS NULL AND array_max(_counts) > 0",
    ).drop("_month", "_counts")


def discretize(matrix: DataFrame, bounds: Mapping[str, Sequence[float]]) -> DataFrame:
    """Bin each column named in `bounds` into class labels, using its ascending boundaries."""
    for column, edges in bounds.items():
        if list(edges) != sorted(edges):
            raise ValueError(f"the boundaries of {column} do not rise: {edges}")
    return derive(matrix, **{c: class_label(c, edges) for c, edges in bounds.items()})


def discretize_by_quantiles(
    matrix: DataFrame,
    keys: Sequence[str],
    time_column: str,
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Unpivot `columns` to `var_name` and assign a `class_label` from per-key quantile `bounds`."""
    long_df = to_long(matrix, [*keys, time_column], columns)
    quantiles = f"percentile(value, {literal(probabilities)}) {over_clause([*keys, 'var_name'])}"
    edges = [rounded(f"bounds[{i}]") for i in range(len(probabilities))]
    label = class_label(rounded("value"), edges)
    return derive(derive(long_df, bounds=quantiles), class_label=label).drop("value")


def quantiles_per_key(
    matrix: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Return one row per key with each column's exact quantiles, or NULL if it has no values."""
    return aggregate(
        matrix,
        keys,
        **{c: f"percentile({c}, {literal(probabilities)})" for c in columns},
    )


def discretize_per_key(
    matrix: DataFrame, keys: Sequence[str], bounds: DataFrame, levels: Sequence[str]
) -> DataFrame:
    """Bin columns into class labels, using the `bounds` returned by `quantiles_per_key`.

    A value within `EPSILON * max(1, abs(bound))` of a bound does not count as below it.
    """
    columns = [column for column in bounds.columns if column not in keys]
    apply_tolerance = f"bound -> bound - {EPSILON} * greatest(1, abs(bound))"
    edges = bounds.selectExpr(
        *keys, *(f"transform({c}, {apply_tolerance}) AS _{c}" for c in columns)
    )
    labels = {
        column: class_label(
            column, [f"_{column}[{i}]" for i in range(len(levels) - 1)], levels
        )
        for column in columns
    }
    return derive(matrix.join(edges, list(keys)), **labels).select(*matrix.columns)
