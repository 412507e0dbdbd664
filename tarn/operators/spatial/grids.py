"""Operators for daily weather grids, stored as slices: one row per tile, variable and day.

Slices are by far the largest input. Jobs that need only a subset of cells therefore look up the
tile of each target cell first and join at tile level, rather than exploding to one row per cell
and day. Batch jobs read slices from a `GridStore`; streaming jobs process them as they arrive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tarn.functions.numbers import cell_index, nan_to_null
from tarn.functions.windows import over_clause
from tarn.operators.frames import (
    aggregate,
    derive,
    can_broadcast,
    latest_per_key,
    repartition_across_cores,
)
from tarn.operators.spatial.projection import DEGREES, MAP, reproject_points
from tarn.session import checkpoint, checkpoint_with_counts

CELL_KEYS = ["ix", "iy"]
TILE_KEYS = ["ix0", "iy0"]
GRID_DAY_KEYS = ["var_name", "obs_date"]
SLICE_KEYS = [*GRID_DAY_KEYS, *TILE_KEYS]
# The spatial join of bounding boxes to cells uses bins of 1/16 degree, a few kilometres wide.
SQUARES_PER_DEGREE = 16
# Salt each tile into this many buckets by day to avoid skew from tiles that overlap many basins.
DAY_BUCKETS = 16
TILE_BUCKET_KEYS = [*TILE_KEYS, "_bucket"]


def latest_slices(slices: DataFrame) -> DataFrame:
    """Deduplicate slices, keeping the latest version even if an older one has more values."""
    return latest_per_key(
        slices.selectExpr(*SLICE_KEYS, "slice_id", "cell_values"),
        SLICE_KEYS,
        ["slice_id"],
    )


def grid_to_cells(slices: DataFrame) -> DataFrame:
    """Explode slices to one row per variable, day and cell, dropping null and NaN values."""
    rows = slices.selectExpr(*SLICE_KEYS, "posexplode(cell_values) AS (j, row_values)")
    cells = rows.selectExpr("*", "posexplode(row_values) AS (i, cell_value)")
    return cells.filter(f"{nan_to_null('cell_value')} IS NOT NULL").selectExpr(
        *GRID_DAY_KEYS, "ix0 + i AS ix", "iy0 + j AS iy", "cell_value"
    )


def with_extent(slices: DataFrame) -> DataFrame:
    """Add the `height` and `width` of each slice, in cells."""
    widths = "transform(cell_values, row -> array_size(row))"
    return derive(
        slices, height="array_size(cell_values)", width=f"array_max({widths})"
    )


def tile_shapes(measured: DataFrame) -> DataFrame:
    """Return each non-empty tile's maximum `height` and `width` from `with_extent` output."""
    shapes = aggregate(measured, TILE_KEYS, height="max(height)", width="max(width)")
    return shapes.filter("height > 0 AND width > 0")


def tile_cells(shapes: DataFrame) -> DataFrame:
    """Explode `tile_shapes` output into a cell-to-tile lookup."""
    columns = shapes.selectExpr("*", "explode(sequence(ix0, ix0 + width - 1)) AS ix")
    return columns.selectExpr(
        *TILE_KEYS, "ix", "explode(sequence(iy0, iy0 + height - 1)) AS iy"
    )


def with_tiles(cells: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add tile keys to `cells`, drop cells outside the grid and checkpoint the result."""
    return checkpoint(cells.join(tile_cells(shapes), CELL_KEYS))


def newest_values(slices: DataFrame, target_cells: DataFrame) -> DataFrame:
    """Look up each target cell's `cell_value` in the latest slices, skipping missing values.

    Deduplication and the join share a single partitioning and sort. `target_cells` holds cell and
    tile keys; it is read twice, so it should be materialized.
    """
    slices = slices.select(*SLICE_KEYS, "slice_id", "cell_values")
    tiles, n_tiles = checkpoint_with_counts(
        target_cells.select(*TILE_KEYS).distinct(), "true"
    )
    # Without a broadcast, prefiltering would add a shuffle; the join below drops other tiles anyway.
    if can_broadcast(n_tiles):
        slices = slices.join(broadcast(tiles), TILE_KEYS, "left_semi")
    salted_slices, salted_cells = salt_by_day(slices, target_cells)
    next_slice_id = (
        f"lead(slice_id) {over_clause([*TILE_BUCKET_KEYS, *GRID_DAY_KEYS], 'slice_id')}"
    )
    versions = derive(salted_slices.repartition(*TILE_BUCKET_KEYS), _next=next_slice_id)
    return extract_cell_values(
        versions.filter("_next IS NULL")
        .drop("_next")
        .join(salted_cells, TILE_BUCKET_KEYS)
    )


def salt_by_day(
    slices: DataFrame, target_cells: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt slices by day and replicate cells per bucket for a merge join on `TILE_BUCKET_KEYS`."""
    salted_slices = derive(slices, _bucket=f"pmod(unix_date(obs_date), {DAY_BUCKETS})")
    return salted_slices, derive(
        target_cells, _bucket=f"explode(sequence(0, {DAY_BUCKETS - 1}))"
    ).hint("merge")


def extract_cell_values(joined: DataFrame) -> DataFrame:
    """Extract each cell's `cell_value` from its joined slice, dropping null and NaN values."""
    value_expr = nan_to_null("get(get(cell_values, iy - iy0), ix - ix0)")
    values = derive(joined, cell_value=value_expr).drop("cell_values", "_bucket")
    return values.filter("cell_value IS NOT NULL")


def cells_in_boxes(
    cells: DataFrame, boxes: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Join each cell to the keys of every lon/lat bounding box that contains its centre."""

    def bin_index(degrees: str) -> str:
        return f"floor({degrees} * {SQUARES_PER_DEGREE})"

    centre = (f"(ix + 0.5D) * {size}", f"(iy + 0.5D) * {size}")
    centres = reproject_points(cells, centre, MAP, ("lon", "lat"), DEGREES)
    centres = derive(centres, _column=bin_index("lon"), _row=bin_index("lat"))
    box_bins = boxes.selectExpr(
        "*", f"explode(sequence({bin_index('west')}, {bin_index('east')})) AS _column"
    ).selectExpr(
        "*", f"explode(sequence({bin_index('south')}, {bin_index('north')})) AS _row"
    )
    is_in_box = "lon BETWEEN west AND east AND lat BETWEEN south AND north"
    # Checkpoint to stop the optimizer from inlining the reprojection into every predicate.
    candidates = checkpoint(centres).join(box_bins.hint("merge"), ["_column", "_row"])
    return candidates.filter(is_in_box).selectExpr(*keys, *cells.columns)


def grid_windows(
    rectangles: DataFrame, keys: Sequence[str], size: int, margin: int
) -> DataFrame:
    """Return the cells of each envelope padded by `margin` cells, numbered in column-major order."""
    bounds = rectangles.selectExpr(
        *keys,
        f"{cell_index('min_x', size)} - {margin} AS _west",
        f"{cell_index('min_y', size)} - {margin} AS _south",
        f"int(ceil(max_x / {size})) + {margin - 1} AS _east",
        f"int(ceil(max_y / {size})) + {margin - 1} AS _north",
    )
    rows = repartition_across_cores(
        bounds.selectExpr("*", "explode(sequence(_south, _north)) AS iy"), [*keys, "iy"]
    )
    return rows.selectExpr("*", "explode(sequence(_west, _east)) AS ix").selectExpr(
        *keys,
        *CELL_KEYS,
        "bigint(ix - _west) * (_north - _south + 1) + (iy - _south) AS cell_no",
        f"ix * {size}L + {size // 2} AS x_centre",
        f"iy * {size}L + {size // 2} AS y_centre",
    )


def weighted_totals(values: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute additive partial aggregates of `cell_value` weighted by `area_m2`."""
    return aggregate(
        values,
        group_keys,
        amount="sum(cell_value * area_m2)",
        area="sum(area_m2)",
        cells="count(*)",
    )


def area_weighted_means(
    totals: DataFrame, weights: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute area-weighted means per key, variable and day from `weighted_totals` output.

    `weighted_value` averages over the key's total area, treating missing cells as zero.
    `covered_value` averages over cells that have a value; `coverage` is their fraction of the area.
    """
    total_areas = aggregate(weights, keys, _area="sum(area_m2)", _cells="count(*)")
    covered = derive(
        totals.join(total_areas, list(keys)), area="if(cells = _cells, _area, area)"
    )
    return covered.selectExpr(
        *keys,
        *GRID_DAY_KEYS,
        "amount / _area AS weighted_value",
        "amount / area AS covered_value",
        "area / _area AS coverage",
    )
