"""Distributed robust LOWESS for series that are too large for a single task.

The x axis is binned into a fixed grid of cells. Each pass aggregates the points into weighted
moments per cell, fits local regressions at the cell endpoints from those moments, and interpolates
each point within its cell. Every pass uses all points, at a cost linear in their number.

A window covering over half the points contains the median and the surrounding quantiles, so it is
at least as wide as that quantile range, and as its distance from the median. Cell widths grow in
the same way, so a cell is always small relative to any window that overlaps it, regardless of skew
or outliers in x. For narrower windows, the axis is first split into segments of half a window's
points. Every window fully contains one segment, and each segment has its own grid around its
median. Cells that still hold too many points, as in a dense cluster, are subdivided.

Moments are additive, so one extra pass that groups them by fold yields the leave-one-fold-out
curves for any number of spans. These give each span's out-of-sample error and standard error.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarn.functions.numbers import EPSILON, nan_to_null, rounded
from tarn.functions.statistics import count_below
from tarn.functions.windows import over_clause
from tarn.operators.forecasting.smoothing import BLOCK_PAIRS, MIN_POINTS, lowess
from tarn.operators.frames import (
    aggregate,
    broadcast_if_small,
    derive,
    split_by_group_size,
    repartition_across_cores,
)
from tarn.operators.groups import apply_per_group
from tarn.operators.selection import exact_quantiles
from tarn.session import checkpoint, checkpoint_with_counts

# Approximate number of cells per window radius. A segment has at most 110 times this many cells.
RESOLUTION = 256
# Up to this many points, exact pairwise weighting costs about the same as weighting all cell pairs.
MAX_EXACT_POINTS = 2000
MAX_SUBDIVISIONS = 3
MIN_SPAN = Fraction(1, 100)
# Minimum scale as a fraction of the x range. Bounds the number of cells on each side of a median.
_MIN_SCALE = 1e-15

_CELL_COLUMNS = ["_cell", "_low", "_high"]
_CELL_FRACTION_EXPR = "coalesce(try_divide(x - _low, _high - _low), 0)"
_MOMENT_AGGREGATES = {
    "n": "count(*)",
    "weight": "sum(_trust)",
    "sum_x": "sum(_trust * (x - _low))",
    "sum_xx": "sum(_trust * (x - _low) * (x - _low))",
    "sum_y": "sum(_trust * y)",
    "sum_xy": "sum(_trust * (x - _low) * y)",
    "first": "min(if(_trust > 0, x, NULL))",
    "last": "max(if(_trust > 0, x, NULL))",
}


def approximate_lowess(
    points: DataFrame,
    keys: Sequence[str],
    span: Fraction = Fraction(2, 3),
    reweightings: int = 3,
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Add `smoothed` to the non-null (`x`, `y`) points of each key that has enough of them.

    The result matches `lowess` to about 0.1% of the standard deviation of y, and is exact when each
    distinct x has its own cell. Other columns are preserved. Keys must not be NULL. Smaller spans
    need more cells, and `span` must be at least `MIN_SPAN`.
    """
    smoothed_df = _fit_robust_lowess(points, keys, [span], reweightings, resolution)
    return smoothed_df.select(
        *(name for name in points.columns if name != "smoothed"), "smoothed"
    )


def lowess_any_length(
    points: DataFrame,
    keys: Sequence[str],
    span: Fraction = Fraction(2, 3),
    reweightings: int = 3,
    max_paired: int = MAX_EXACT_POINTS,
) -> DataFrame:
    """Apply exact or approximate LOWESS to each series, depending on its length.

    Series of up to `max_paired` non-null points are smoothed exactly, in parallel with one shuffle.
    Longer series use `approximate_lowess`, so no task holds an entire long series, and their rows
    are flagged as `interpolated`. Keys must not be NULL.
    """
    _validate_spans([span])
    valid_df = checkpoint(
        points.select(*keys, "ds", "x", "y").dropna(subset=["x", "y"])
    )
    short_df, long_df = split_by_group_size(valid_df, keys, max_paired)
    exact_df = derive(lowess(short_df, keys, span, reweightings), interpolated="false")
    if long_df is None:
        return exact_df
    approx_df = approximate_lowess(long_df, keys, span, reweightings)
    return exact_df.unionByName(derive(approx_df, interpolated="true"))


def jackknife_lowess(
    points: DataFrame,
    keys: Sequence[str],
    spans: Sequence[Fraction],
    reweightings: int = 3,
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Return the `approximate_lowess` points once per `span`, with leave-one-fold-out estimates.

    `fold` is an integer column and should have low cardinality. Correlated points, such as those
    from one site, belong in the same fold. `held_out` is the fit excluding the point's own fold,
    and `std_error` is the jackknife standard error of `smoothed`. Both are NULL where the remaining
    folds yield no fit. All curves share the robustness weights of the widest span, fit on all folds.
    """
    spans = sorted(set(spans))
    curve_keys = [*keys, "_span_no"]
    smoothed_df = checkpoint(
        _fit_robust_lowess(points, keys, spans, reweightings, resolution)
    )
    cells_df = aggregate(
        smoothed_df, [*keys, *_CELL_COLUMNS, "fold"], **_MOMENT_AGGREGATES
    )
    cells_df = repartition_across_cores(
        derive(cells_df, _span_no=f"explode(sequence(0, {len(spans) - 1}))"), curve_keys
    )
    result_columns = ("smoothed", "held_out", "std_error")
    endpoint_fields = ", ".join(
        f"_{name}_{end} double" for name in result_columns for end in ("low", "high")
    )
    schema = f"_cell bigint, fold bigint, _span double, {endpoint_fields}"
    fits_df = apply_per_group(
        cells_df, curve_keys, partial(_fit_excluding_folds, spans), schema
    )
    fits_df = broadcast_if_small(*checkpoint_with_counts(fits_df, "true"))
    output_exprs = {
        "span": "_span",
        **{name: nan_to_null(_interpolate_in_cell(name)) for name in result_columns},
    }
    output_exprs["smoothed"] = f"coalesce({output_exprs['smoothed']}, y)"
    result_df = derive(
        smoothed_df.join(fits_df, [*keys, "_cell", "fold"]), **output_exprs
    )
    return result_df.select(
        *(name for name in points.columns if name not in output_exprs), *output_exprs
    )


def errors_by_span(curves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the held-out errors from `jackknife_lowess` per key and `span`.

    `n_scored` counts the points with a held-out prediction. The `chosen` span has the highest
    count, with ties broken by lowest MAE and then widest span. Spans with no predictions are omitted.
    """
    errors_df = aggregate(
        curves.filter("held_out IS NOT NULL"),
        [*keys, "span"],
        n_scored="count(*)",
        held_out_mae="avg(abs(y - held_out))",
        held_out_rmse="sqrt(avg(pow(y - held_out, 2)))",
        mean_std_error="avg(std_error)",
    )
    order_by = f"n_scored DESC, {rounded('held_out_mae')}, span DESC"
    return derive(errors_df, chosen=f"row_number() {over_clause(keys, order_by)} = 1")


def _validate_spans(spans: Sequence[Fraction]) -> None:
    if not spans or min(spans) < MIN_SPAN or max(spans) > 1:
        raise ValueError(
            f"a span is needed, and each must lie between {MIN_SPAN} and 1"
        )


def _fit_robust_lowess(
    points: DataFrame,
    keys: Sequence[str],
    spans: Sequence[Fraction],
    reweightings: int,
    resolution: int,
) -> DataFrame:
    """Bin points for all `spans`; add the widest span's `smoothed` and robustness weight `_trust`."""
    _validate_spans(spans)
    valid_df = points.dropna(subset=["x", "y"])
    span = max(spans)
    df, n_series, n_cells = _assign_cells(valid_df, list(keys), min(spans), resolution)
    df = _run_smoothing_pass(derive(df, _trust="1D"), keys, span, n_cells)
    for _ in range(reweightings):
        df = checkpoint(df)
        abs_residuals_df = df.selectExpr(*keys, "abs(y - smoothed) AS value")
        medians_df = exact_quantiles(abs_residuals_df, keys, [0.5]).selectExpr(
            *keys, "quantiles[0] AS _typical"
        )
        joined_df = df.join(
            broadcast_if_small(checkpoint(medians_df), n_series), list(keys)
        )
        # A series with a near-zero median residual keeps its weights, so its fit is unchanged.
        bisquare = "pow(1 - pow(least(abs(y - smoothed) / (6 * _typical), 1), 2), 2)"
        reweighted_df = derive(
            joined_df, _trust=f"if(_typical < {EPSILON}, _trust, {bisquare})"
        )
        df = _run_smoothing_pass(reweighted_df.drop("_typical"), keys, span, n_cells)
    return df


def _assign_cells(
    points: DataFrame, keys: list[str], span: Fraction, resolution: int
) -> tuple[DataFrame, int, int]:
    """Add `_cell` and its x bounds `_low` and `_high`. Also return the series and cell counts."""
    points = checkpoint(points)
    df, n_series = _assign_initial_cells(points, keys, span, resolution)
    cell_keys = [*keys, "_size", "_cell"]
    max_subcells = 8 * resolution
    needs_split = (
        f"min(x) < max(x) AND count(*) > greatest(2, _size / {2 * resolution})"
    )
    n_subcells = (
        f"if({needs_split}, ceil({max_subcells} * least(count(*) / _size, 1)), 0)"
    )
    for depth in range(MAX_SUBDIVISIONS + 1):
        if depth:
            df = derive(
                df,
                _cell=f"_cell * {max_subcells + 1} + floor(_parts * {_CELL_FRACTION_EXPR})",
            )
        df = df.select(*points.columns, "_size", "_cell")
        cells_df = aggregate(
            df, cell_keys, _low="min(x)", _high="max(x)", _parts=n_subcells
        )
        cells_df, n_cells, n_oversized = checkpoint_with_counts(
            cells_df, "true", "_parts > 0"
        )
        df = df.join(broadcast_if_small(cells_df, n_cells), cell_keys)
        if not n_oversized:
            break
    return df.drop("_size", "_parts"), n_series, n_cells


def _assign_initial_cells(
    points: DataFrame, keys: list[str], span: Fraction, resolution: int
) -> tuple[DataFrame, int]:
    """Add `_cell` and `_size`, which sets the split threshold. Also return the series count.

    Each point uses the grid of the segment it can cover with the smallest radius.
    """
    n_segments = 1 if span > 0.5 else math.ceil(2 / span)
    # Quantiles for each segment's bounds and median, placed between the overall min and max.
    probabilities = (
        [1 - span, 0.5, span] if span > 0.5 else np.linspace(0, 1, 2 * n_segments + 1)
    )
    quantiles_df = exact_quantiles(
        points.selectExpr(*keys, "x AS value"), keys, [0, *probabilities, 1]
    )
    boundaries = (
        f"(quantiles[{i}] + quantiles[{i + 4}]) / 2"
        for i in range(1, len(probabilities) - 3, 2)
    )
    grids_df = quantiles_df.filter(f"n_values >= {MIN_POINTS}").selectExpr(
        *keys,
        f"ceil(n_values * {min(1.5 * span, 1.0)}D) AS _size",
        "quantiles AS _marks",
        f"CAST(array({', '.join(boundaries)}) AS array<double>) AS _borders",
    )
    grids_df, n_series = checkpoint_with_counts(grids_df, "true")
    df = points.join(broadcast_if_small(grids_df, n_series * n_segments), keys)
    low, median, high = (f"_marks[2 * _stretch + {i}]" for i in (1, 2, 3))
    x_range = "(element_at(_marks, -1) - _marks[0])"
    scale = f"greatest(({high} - {low}) / 2, {_MIN_SCALE} * {x_range}, 1e-300)"
    cell_offset = f"int(sign(x - {median})) * ceil({resolution} * asinh(abs(x - {median}) / {scale}))"
    cells_per_segment = 2 * math.ceil(resolution * math.asinh(1 / _MIN_SCALE)) + 1
    df = derive(df, _stretch=count_below("_borders", "x", n_segments))
    return (
        derive(df, _cell=f"{cells_per_segment}L * _stretch + {cell_offset}"),
        n_series,
    )


def _run_smoothing_pass(
    df: DataFrame, keys: Sequence[str], span: Fraction, n_cells: int
) -> DataFrame:
    """Run one pass with the robustness weights `_trust`, falling back to y where there is no fit."""
    cells_df = repartition_across_cores(
        aggregate(df, [*keys, *_CELL_COLUMNS], **_MOMENT_AGGREGATES), keys
    )
    schema = "_cell bigint, _at_low double, _at_high double"
    fits_df = checkpoint(
        apply_per_group(cells_df, keys, partial(_fit_cell_endpoints, span), schema)
    )
    return derive(
        df.join(broadcast_if_small(fits_df, n_cells), [*keys, "_cell"]),
        smoothed=f"nanvl({_interpolate_in_cell('at')}, y)",
    ).drop("_at_low", "_at_high")


def _interpolate_in_cell(name: str) -> str:
    """Return SQL that linearly interpolates `name` between the endpoints of a point's cell."""
    return f"_{name}_low + {_CELL_FRACTION_EXPR} * (_{name}_high - _{name}_low)"


def _fit_cell_endpoints(span: Fraction, key: dict, table: pa.Table) -> dict:
    table = table.sort_by("_cell")
    low, high = _evaluate_local_fits(
        {
            name: table[name].to_numpy()
            for name in (*_CELL_COLUMNS, *_MOMENT_AGGREGATES)
        },
        span,
    )
    return {"_cell": table["_cell"], "_at_low": low, "_at_high": high}


def _fit_excluding_folds(spans: Sequence[Fraction], key: dict, table: pa.Table) -> dict:
    """Compute the jackknife results at the endpoints of each cell and fold of one series and span."""
    columns = {
        name: table[name].to_numpy()
        for name in (*_CELL_COLUMNS, "fold", *_MOMENT_AGGREGATES)
    }
    _, first_row_idx, cell_idx = np.unique(
        columns["_cell"], return_index=True, return_inverse=True
    )
    folds, fold_idx = np.unique(columns["fold"], return_inverse=True)
    span = spans[key["_span_no"]]

    def fit_curve(mask: np.ndarray) -> np.ndarray:
        cells = {name: columns[name][first_row_idx] for name in _CELL_COLUMNS}
        for name in _MOMENT_AGGREGATES:
            reducer = {"first": np.fmin, "last": np.fmax}.get(name, np.add)
            cells[name] = np.full_like(
                columns[name][first_row_idx], 0 if reducer is np.add else np.nan
            )
            reducer.at(cells[name], cell_idx[mask], columns[name][mask])
        return _evaluate_local_fits(cells, span)

    refits = np.array(
        [fit_curve(fold_idx != held_out_idx) for held_out_idx in range(len(folds))]
    )
    results = {
        "smoothed": fit_curve(fold_idx >= 0)[:, cell_idx],
        "held_out": refits[fold_idx, :, cell_idx].T,
        "std_error": np.sqrt((len(folds) - 1) * refits.var(axis=0))[:, cell_idx],
    }
    fits = {
        "_cell": columns["_cell"],
        "fold": columns["fold"],
        "_span": [float(span)] * len(table),
    }
    for name, (low, high) in results.items():
        fits |= {f"_{name}_low": low, f"_{name}_high": high}
    return fits


def _evaluate_local_fits(cells: dict[str, np.ndarray], span: Fraction) -> np.ndarray:
    """Return the fitted values at the low and high endpoints of the sorted `cells`, as two rows."""
    if not cells["weight"].any():
        return np.full((2, len(cells["n"])), np.nan)
    endpoints = np.column_stack([cells["_low"], cells["_high"]]).ravel()
    counts = np.column_stack([cells["n"] - cells["n"] // 2, cells["n"] // 2]).ravel()
    radii = _knn_radii(endpoints, counts, max(1, int(span * int(counts.sum()))))
    weighted_cells = {
        name: values[cells["weight"] > 0] for name, values in cells.items()
    }
    block_size = max(1, BLOCK_PAIRS // len(cells["n"]))
    blocks = (
        slice(start, start + block_size)
        for start in range(0, len(endpoints), block_size)
    )
    values = np.concatenate(
        [_lines(weighted_cells, endpoints[block], radii[block]) for block in blocks]
    )
    return values.reshape(-1, 2).T


def _knn_radii(positions: np.ndarray, counts: np.ndarray, k: int) -> np.ndarray:
    """Return the k-th nearest neighbour distance for sorted `positions` holding `counts` points.

    The nearest neighbours form a contiguous window; the one with the closest centre is optimal.
    """
    cum_counts = counts.cumsum()
    end_idx = cum_counts.searchsorted(cum_counts - counts + k)
    left = positions[end_idx < len(positions)]
    right = positions[end_idx[end_idx < len(positions)]]
    next_window = ((left + right) / 2).searchsorted(positions)
    candidates = np.clip([next_window - 1, next_window], 0, len(left) - 1)
    return np.maximum(
        np.abs(positions - left[candidates]), np.abs(right[candidates] - positions)
    ).min(axis=0)


def _lines(
    cells: dict[str, np.ndarray], query_x: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Evaluate local linear fits at `query_x`, returning NaN where all weighted points share one x."""
    start = cells["_high"].searchsorted((query_x - radii).min())
    end = cells["_low"].searchsorted((query_x + radii).max(), "right")
    cells = {name: values[start:end] for name, values in cells.items()}
    has_x_range = cells["first"] < cells["last"]
    mean_offset = cells["sum_x"] / cells["weight"]
    mean_y = cells["sum_y"] / cells["weight"]
    cell_sxx = np.where(
        has_x_range, np.maximum(cells["sum_xx"] - cells["sum_x"] * mean_offset, 0), 0
    )
    cell_sxy = np.where(has_x_range, cells["sum_xy"] - cells["sum_x"] * mean_y, 0)
    offsets = (
        np.where(has_x_range, cells["_low"] + mean_offset, cells["first"])
        - query_x[:, None]
    )

    in_window = np.abs(offsets) < radii[:, None]
    can_fit = in_window @ (1 + has_x_range) > 1
    offsets, scaled_distances = offsets[can_fit], np.minimum(
        np.abs(offsets[can_fit]) / radii[can_fit, None], 1
    )
    tricube_base = 1 - scaled_distances * scaled_distances * scaled_distances
    kernel = tricube_base * tricube_base * tricube_base
    weights = kernel * cells["weight"]
    total_weight = weights.sum(axis=1)
    centre_x = np.vecdot(weights, offsets) / total_weight
    centre_y = weights @ mean_y / total_weight
    centred = offsets - centre_x[:, None]
    sxx = np.vecdot(weights * centred, centred) + kernel @ cell_sxx
    sxy = np.vecdot(weights * centred, mean_y - centre_y[:, None]) + kernel @ cell_sxy
    values = np.full(len(query_x), np.nan)
    values[can_fit] = centre_y - centre_x * sxy / np.where(sxx > 0, sxx, np.inf)
    return values
