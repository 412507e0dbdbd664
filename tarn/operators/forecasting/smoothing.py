"""Robust locally weighted regression (Cleveland 1979)."""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarn.functions.numbers import EPSILON
from tarn.operators.frames import repartition_across_cores
from tarn.operators.groups import apply_per_group

MIN_POINTS = 12
# Number of pairwise weights computed per block.
BLOCK_PAIRS = 1 << 20


def _fit_local_regressions(
    x: np.ndarray, y: np.ndarray, robustness_weights: np.ndarray, kth: int, block: slice
) -> np.ndarray:
    """Return the local linear fit at each point in `block`, or y if weighted points share one x."""
    offsets = x - x[block, None]
    distances = np.abs(offsets)
    radius = np.partition(distances, kth, axis=1)[:, [kth]]
    scaled_distances = np.divide(
        distances, radius, out=np.ones_like(distances), where=distances < radius
    )
    weights = (1 - scaled_distances**3) ** 3 * robustness_weights
    has_weight = weights > 0
    can_fit = offsets.max(1, where=has_weight, initial=-np.inf) > offsets.min(
        1, where=has_weight, initial=np.inf
    )
    norm_weights = weights[can_fit] / weights[can_fit].sum(axis=1, keepdims=True)
    centre_x = np.vecdot(norm_weights, offsets[can_fit])
    centre_y = norm_weights @ y
    centred = offsets[can_fit] - centre_x[:, None]
    weighted_centred = norm_weights * centred
    slope = np.vecdot(weighted_centred, y - centre_y[:, None]) / np.vecdot(
        weighted_centred, centred
    )
    values = y[block].copy()
    values[can_fit] = centre_y - slope * centre_x
    return values


def _smooth_group(
    span: Fraction, reweightings: int, key: dict, points: pa.Table
) -> dict:
    if points.num_rows < MIN_POINTS:
        return {}
    points = points.sort_by("ds")
    x = points["x"].to_numpy()
    y = points["y"].to_numpy()
    kth = max(1, int(span * len(x))) - 1
    block_size = max(1, BLOCK_PAIRS // len(x))

    def smooth(robustness_weights: np.ndarray) -> np.ndarray:
        blocks = (
            slice(start, start + block_size) for start in range(0, len(x), block_size)
        )
        return np.concatenate(
            [
                _fit_local_regressions(x, y, robustness_weights, kth, block)
                for block in blocks
            ]
        )

    smoothed = smooth(np.ones(len(x)))
    for _ in range(reweightings):
        abs_residuals = np.abs(y - smoothed)
        median_residual = np.median(abs_residuals)
        if median_residual < EPSILON:
            break
        smoothed = smooth(
            (1 - np.minimum(abs_residuals / (6 * median_residual), 1) ** 2) ** 2
        )
    return {"ds": points["ds"], "x": x, "y": y, "smoothed": smoothed}


def lowess(
    points: DataFrame,
    keys: Sequence[str],
    span: Fraction = Fraction(2, 3),
    reweightings: int = 3,
) -> DataFrame:
    """Return (`ds`, `x`, `y`) and `smoothed` for each key with enough non-null (`x`, `y`) points.

    Each value comes from a linear fit to the `span` fraction of points nearest in x. A key's
    pairwise weights are computed in blocks within one task, so runtime is quadratic in its size.
    Use `lowess_any_length` when series length is not bounded by a date range.
    """
    valid_df = repartition_across_cores(
        points.select(*keys, "ds", "x", "y").dropna(subset=["x", "y"]), keys
    )
    schema = "ds date, x double, y double, smoothed double"
    return apply_per_group(
        valid_df, keys, partial(_smooth_group, span, reweightings), schema
    )
