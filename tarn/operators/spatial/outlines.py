"""Polygonize raster basins into polygons with holes.

Only corners where the boundary changes direction are kept. Each is linked to the next along its
grid line, with the basin on the right, and `follow_paths` assembles the links into rings. No step
needs an entire basin, or even an entire ring, in a single task.

`filled` is a bitmask of the four cells around a corner, anticlockwise from north-east. Headings
run anticlockwise from east, so an edge leaving in heading h has bit h on its left and bit h - 1 on
its right.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tarn.functions.windows import RUNNING_FRAME, over_clause
from tarn.operators.frames import aggregate, derive, add_row_numbers
from tarn.operators.spatial.drainage import Basins
from tarn.operators.spatial.paths import follow_paths
from tarn.operators.spatial.polygons import VERTICES_PER_CHUNK
from tarn.operators.spatial.rivers import OUTLET_KEYS
from tarn.session import checkpoint

NORTH = 1
ALL_FILLED = 0b1111
STRAIGHT_EDGES = (0b0011, 0b0110, 0b1100, 0b1001)
CORNER_KEYS = ["cx", "cy"]


def _is_filled(bitmask: str, quadrant: str) -> str:
    return f"(getbit({bitmask}, pmod({quadrant}, 4)) = 1)"


def _edge_node(cx: str, cy: str, heading: str) -> tuple[str, str]:
    """Return the first cell edge's midpoint in half-cell units, unique even where rings touch."""
    return (
        f"2 * {cx} + array(1, 0, -1, 0)[{heading}]",
        f"2 * {cy} + array(0, 1, 0, -1)[{heading}]",
    )


def _turning_corners(basins: Basins) -> DataFrame:
    corners = basins.sub_basins.selectExpr(
        *OUTLET_KEYS,
        """inline(array(
            struct(ix + 0L, iy + 0L, 1), struct(ix + 1L, iy + 0L, 2),
            struct(ix + 1L, iy + 1L, 4), struct(ix + 0L, iy + 1L, 8))) AS (cx, cy, filled)""",
    )
    sub_basin_corners = aggregate(
        corners, [*OUTLET_KEYS, *CORNER_KEYS], filled="bit_or(filled)"
    )
    basin_corners = basins.gather(
        sub_basin_corners,
        CORNER_KEYS,
        f"filled != {ALL_FILLED}",
        filled="bit_or(filled)",
    )
    return basin_corners.filter(f"filled NOT IN {STRAIGHT_EDGES}")


def _build_sides(corners: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build straight boundary segments, each with a start corner, `heading` and `next` corner."""
    corner = "struct(cx, cy, filled)"
    row_window = over_clause([*keys, "cy"], "cx")
    column_window = over_clause([*keys, "cx"], "cy")
    neighbours = derive(
        corners,
        ahead=f"array(lead({corner}) {row_window}, lead({corner}) {column_window}, "
        f"lag({corner}) {row_window}, lag({corner}) {column_window})",
    )
    segments = neighbours.selectExpr(
        *keys, *CORNER_KEYS, "filled", "posexplode(ahead) AS (heading, next)"
    )
    return segments.filter(
        f"{_is_filled('filled', 'heading - 1')} AND NOT {_is_filled('filled', 'heading')}"
    )


def _trace_rings(
    sides: DataFrame, keys: Sequence[str], tile_size: int, is_self_touch: str = "false"
) -> DataFrame:
    """Label each side with its ring (`to_x`, `to_y`) and the `steps` to that ring's reference side.

    Where two cells touch only at a corner, the boundary turns right, around the current cell,
    unless the `is_self_touch` predicate holds for that corner.
    """
    turns_left = f"{_is_filled('next.filled', 'heading - 1')} OR {is_self_touch}"
    x, y = _edge_node("cx", "cy", "heading")
    to_x, to_y = _edge_node(
        "next.cx", "next.cy", f"pmod(heading + if({turns_left}, 1, -1), 4)"
    )
    links = derive(sides, x=x, y=y, to_x=to_x, to_y=to_y, steps="1")
    return follow_paths(links, keys, 2 * tile_size)


def _trace_simple_rings(
    sides: DataFrame, keys: Sequence[str], tile_size: int
) -> DataFrame:
    """Trace rings, then retrace with the opposite turn at self-touching corners to split them."""
    first_pass = _trace_rings(sides, keys, tile_size)
    visit_counts = aggregate(first_pass, [*keys, "to_x", "to_y", "next"], n="count(*)")
    self_touches = visit_counts.filter("n = 2").selectExpr(
        *keys, "next", "true AS pinched"
    )
    flagged_sides = first_pass.selectExpr(*sides.columns).join(
        self_touches, [*keys, "next"], "left"
    )
    return _trace_rings(flagged_sides, keys, tile_size, "pinched IS NOT NULL")


def _number_from_min_vertex(traced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each ring's minimum vertex as `start` and number its sides from there as `seq_no`."""
    ring_keys = [*keys, "to_x", "to_y"]
    chunk_keys = [*ring_keys, "stretch"]
    sides = derive(traced, stretch=f"steps div {VERTICES_PER_CHUNK}")
    chunk_stats = aggregate(
        sides, chunk_keys, n_sides="count(*)", least="min(struct(cx, cy, steps))"
    )
    ring_stats = derive(
        chunk_stats,
        n_sides=f"sum(n_sides) {over_clause(ring_keys)}",
        least=f"min(least) {over_clause(ring_keys)}",
    )
    return sides.join(ring_stats, chunk_keys).selectExpr(
        *keys,
        *CORNER_KEYS,
        "heading",
        "next",
        "struct(least.cx, least.cy) AS start",
        "int(pmod(least.steps - steps, n_sides)) AS seq_no",
    )


def _assign_polygons(
    sides: DataFrame, keys: Sequence[str], tile_size: int
) -> DataFrame:
    """Map each ring's start (`x`, `y`) to the start of its polygon's outer ring (`to_x`, `to_y`).

    A ray cast west from a hole's start stays inside its polygon until it hits the outer ring or
    another hole of that polygon. Outer rings leave their start northward, holes eastward.
    """
    northward_edges = sides.filter(f"heading = {NORTH}").selectExpr(
        *keys, "cx", "explode(sequence(cy, next.cy - 1)) AS cy", "start AS wall"
    )
    ring_starts = sides.filter("seq_no = 0").selectExpr(*keys, *CORNER_KEYS)
    nearest_ring = f"last(wall, true) {over_clause([*keys, 'cy'], 'cx, wall IS NULL', RUNNING_FRAME)}"
    ray_hits = derive(
        northward_edges.unionByName(ring_starts, allowMissingColumns=True),
        met=nearest_ring,
    )
    links = ray_hits.filter("wall IS NULL").selectExpr(
        *keys, "cx AS x", "cy AS y", "met.cx AS to_x", "met.cy AS to_y", "1 AS steps"
    )
    return follow_paths(links, keys, tile_size)


def trace_outlines(basins: Basins, tile_size: int = 1024) -> DataFrame:
    """Return the vertex table (keys, `polygon_no`, `ring_no`, `seq_no`, `x`, `y`) of each basin.

    Polygons use 4-connectivity: cells must share an edge, not just a corner. Outer rings run
    clockwise and holes anticlockwise, each starting at its minimum vertex. Rings may touch each
    other but never themselves. Polygons, and the holes within each, are numbered by first vertex.
    """
    keys = basins.keys
    traced = _trace_simple_rings(
        _build_sides(_turning_corners(basins), keys), keys, tile_size
    )
    sides = checkpoint(_number_from_min_vertex(traced, keys))

    rings = _assign_polygons(sides, keys, tile_size)
    polygon_keys = [*keys, "to_x", "to_y"]
    x_bucket = f"floor(x / {tile_size})"
    outer_rings = rings.filter("x = to_x AND y = to_y")
    polygons = add_row_numbers(
        outer_rings, keys, x_bucket, "x, y", "polygon_no"
    ).select(*polygon_keys, "polygon_no")
    numbered_rings = add_row_numbers(
        rings, polygon_keys, x_bucket, "x, y", "ring_no"
    ).join(polygons, polygon_keys)
    numbered_rings = derive(numbered_rings, start="struct(x AS cx, y AS cy)")
    return sides.join(numbered_rings, [*keys, "start"]).selectExpr(
        *keys,
        "polygon_no",
        "ring_no",
        "seq_no",
        f"cx * {basins.cell_size} AS x",
        f"cy * {basins.cell_size} AS y",
    )
