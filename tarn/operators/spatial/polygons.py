"""Compute areas, bounding boxes, grid overlaps and GeoJSON of multipolygons from their edges.

A vertex table has the keys, `polygon_no`, `ring_no` (0 for the outer ring), `seq_no`, `x` and `y`.
Rings may use either winding order and need not be explicitly closed. Duplicate rows are allowed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tarn.functions.numbers import cell_index, literal, rounded
from tarn.functions.windows import RUNNING_FRAME, over_clause
from tarn.operators.frames import aggregate, derive
from tarn.operators.spatial.projection import DEGREES, MAP, reproject_points

RING_KEYS = ["polygon_no", "ring_no"]
# Rings are processed in chunks of this many sequence numbers.
VERTICES_PER_CHUNK = 4096
SEGMENTS_PER_CORNER = 8
GEOJSON_DECIMALS = 7
# Positive for a clockwise ring. Heights are relative to the first vertex to preserve precision.
_CLOCKWISE_AREA = "sum((next.x - x) * (y + next.y - 2 * origin.y)) / 2"


def ring_edges(vertices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate vertices and add the `next` vertex, chunk index (`stretch`) and ring `origin`.

    The origin is the ring's first vertex. Chunks are sorted independently and connected using only
    their first vertices, so a very long ring does not end up in a single task.
    """
    ring_keys = [*keys, *RING_KEYS]
    chunk_keys = [*ring_keys, "stretch"]
    chunked = derive(vertices, stretch=cell_index("seq_no", VERTICES_PER_CHUNK))
    ring_window = over_clause(ring_keys, "stretch", RUNNING_FRAME)
    chunk_links = aggregate(
        chunked, chunk_keys, _x="min_by(x, seq_no)", _y="min_by(y, seq_no)"
    ).selectExpr(
        *chunk_keys,
        f"lead(struct(_x AS x, _y AS y)) {over_clause(ring_keys, 'stretch')} AS _joint",
        f"first(struct(_x AS x, _y AS y)) {ring_window} AS origin",
    )
    next_vertex = f"coalesce(lead(struct(x, y)) {over_clause(chunk_keys, 'seq_no')}, _joint, origin)"
    # A sort-merge join produces the partitioning that the window needs.
    joined = chunked.distinct().join(chunk_links.hint("merge"), chunk_keys)
    return derive(joined, next=next_vertex).drop("_joint")


def _signed_edges(vertices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `sign` to `ring_edges`: 1 for clockwise outer rings and anticlockwise holes, else -1."""
    ring_keys = [*keys, *RING_KEYS]
    chunk_keys = [*ring_keys, "stretch"]
    edges = ring_edges(vertices, keys)
    sign_expr = f"signum(sum(area) {over_clause(ring_keys)}) * if(ring_no = 0, 1, -1)"
    signs = aggregate(edges, chunk_keys, area=_CLOCKWISE_AREA).selectExpr(
        *chunk_keys, f"{sign_expr} AS sign"
    )
    return edges.join(signs.hint("merge"), chunk_keys)


def polygon_areas(vertices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `n_polygons`, `n_holes`, planar `area_m2` (net of holes) and `hole_area_m2` per key."""
    rings = aggregate(
        ring_edges(vertices, keys), [*keys, *RING_KEYS], area=f"abs({_CLOCKWISE_AREA})"
    )
    return aggregate(
        rings,
        keys,
        n_polygons="count_if(ring_no = 0)",
        n_holes="count_if(ring_no != 0)",
        area_m2="sum(if(ring_no = 0, area, -area))",
        hole_area_m2="sum(if(ring_no = 0, 0, area))",
    )


def envelopes(vertices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bounding box (`min_x`, `min_y`, `max_x`, `max_y`) of each key's vertices."""
    return aggregate(
        vertices, keys, min_x="min(x)", min_y="min(y)", max_x="max(x)", max_y="max(y)"
    )


def degree_boxes(
    rectangles: DataFrame, keys: Sequence[str], buffer: float
) -> DataFrame:
    """Buffer envelopes with round corners and return `west`, `south`, `east`, `north` in degrees."""
    arcs = rectangles.selectExpr("*", "explode(sequence(0, 3)) AS _corner").selectExpr(
        "*", f"explode(sequence(0, {SEGMENTS_PER_CORNER})) AS _step"
    )
    angle = f"radians(90 * (_corner + _step / {SEGMENTS_PER_CORNER}))"
    point = (
        f"if(_corner IN (0, 3), max_x, min_x) + {literal(buffer)} * cos({angle})",
        f"if(_corner IN (0, 1), max_y, min_y) + {literal(buffer)} * sin({angle})",
    )
    outline = reproject_points(arcs, point, MAP, ("_lon", "_lat"), DEGREES)
    return aggregate(
        outline,
        keys,
        west="min(_lon)",
        south="min(_lat)",
        east="max(_lon)",
        north="max(_lat)",
    )


def _split_edges_by_cell(
    edges: DataFrame, keys: Sequence[str], cell_size: int
) -> DataFrame:
    """Split edges at grid lines into segments with a signed `width` and mean in-cell `height`."""
    first_column = cell_index("least(x, next.x)", cell_size)
    column_range = (
        f"sequence({first_column}, int(ceil(greatest(x, next.x) / {cell_size})) - 1)"
    )
    edge_columns = edges.filter("x != next.x").selectExpr(
        "*", f"explode({column_range}) AS ix"
    )

    def clamp_to_column(x: str) -> str:
        return f"greatest(ix * {cell_size}D, least((ix + 1D) * {cell_size}, {x}))"

    def interpolate_y(x: str) -> str:
        return f"y + (next.y - y) * (({x} - x) / (next.x - x))"

    clipped = derive(
        edge_columns, _xa=clamp_to_column("x"), _xb=clamp_to_column("next.x")
    )
    clipped = derive(clipped, _ya=interpolate_y("_xa"), _yb=interpolate_y("_xb"))
    clipped = derive(clipped, _low="least(_ya, _yb)", _high="greatest(_ya, _yb)")
    row_range = (
        f"sequence({cell_index('_low', cell_size)}, {cell_index('_high', cell_size)})"
    )
    segments = derive(
        clipped.selectExpr("*", f"explode({row_range}) AS iy"),
        _from=f"greatest(_low - iy * {cell_size}D, 0)",
        _to=f"least(_high - iy * {cell_size}D, {cell_size})",
    )
    fraction = "if(_high > _low, (_to - _from) / (_high - _low), 1)"
    return segments.selectExpr(
        *keys,
        "ix",
        "iy",
        f"sign * (_xb - _xa) * {fraction} AS width",
        "(_from + _to) / 2 AS height",
    )


def cell_overlaps(
    vertices: DataFrame, keys: Sequence[str], cell_size: int, min_area: float = 1.0
) -> DataFrame:
    """Compute the exact intersection `area_m2` of each key's polygons with each square grid cell.

    A polygon's area is the sum of the signed areas beneath its edges. Each edge segment contributes
    a trapezoid to its own cell and a strip of its width to every cell below, computed as a running
    sum down the grid column. This handles concave shapes and holes without cell-in-polygon tests.
    Overlaps of at most `min_area` are dropped as slivers.
    """
    segments = _split_edges_by_cell(_signed_edges(vertices, keys), keys, cell_size)
    boundary_cells = aggregate(
        segments,
        [*keys, "ix", "iy"],
        own="sum(width * height)",
        strip=f"sum(width) * {cell_size}",
    )
    window = [*keys, "ix"], "iy DESC"
    running_totals = derive(
        boundary_cells,
        below=f"sum(strip) {over_clause(*window, RUNNING_FRAME)}",
        stop=f"lead(iy) {over_clause(*window)}",
    )
    min_row = f"if(below > {literal(min_area)} AND stop IS NOT NULL, stop + 1, iy)"
    cells = running_totals.selectExpr(
        "*", f"explode(sequence({min_row}, iy)) AS _row"
    ).selectExpr(
        *keys,
        "ix",
        "_row AS iy",
        "if(_row = iy, own + below - strip, below) AS area_m2",
    )
    return cells.filter(f"area_m2 > {literal(min_area)}")


def _with_position(df: DataFrame, point_column: str) -> DataFrame:
    """Serialize a struct of map coordinates to a GeoJSON `position` column."""
    reprojected = reproject_points(
        df, (f"{point_column}.x", f"{point_column}.y"), MAP, ("lon", "lat"), DEGREES
    )
    lon, lat = (rounded(name, GEOJSON_DECIMALS) for name in ("lon", "lat"))
    return derive(reprojected, position=f"concat('[', {lon}, ',', {lat}, ']')")


def _serialize_rings(vertices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Serialize each ring's edge start points and closing origin as `text`, with `n_positions`."""
    ring_keys = [*keys, *RING_KEYS, "origin"]
    edges = derive(
        _signed_edges(vertices, keys),
        way="if(sign < 0, -1L, 1L)",
        begins="if(sign < 0, next, struct(x, y))",
        moves="x != next.x OR y != next.y",
    )
    chunks = aggregate(
        _with_position(edges, "begins"),
        [*ring_keys, "way", "stretch"],
        n="count_if(moves)",
        text="listagg(if(moves, position, NULL), ',') WITHIN GROUP (ORDER BY way * seq_no)",
    )
    rings = aggregate(
        chunks,
        ring_keys,
        n="sum(n)",
        text="listagg(text, ',') WITHIN GROUP (ORDER BY way * stretch)",
    )
    return derive(
        _with_position(rings, "origin"),
        n_positions="greatest(n, 1) + 1",
        text="concat('[', coalesce(text, position), ',', position, ']')",
    )


def geojson_geometries(vertices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a lon/lat MultiPolygon `geometry` per key, with polygon, ring and position counts.

    Outer rings run clockwise and holes anticlockwise. Points are reprojected, sorted and serialized
    per chunk; only the final output text is combined per key.
    """
    polygons = aggregate(
        _serialize_rings(vertices, keys),
        [*keys, "polygon_no"],
        n_rings="count(*)",
        n_positions="sum(n_positions)",
        text="listagg(text, ',') WITHIN GROUP (ORDER BY ring_no)",
    )
    coordinates = "listagg('[' || text || ']', ',') WITHIN GROUP (ORDER BY polygon_no)"
    return aggregate(
        polygons,
        keys,
        n_polygons="count(*)",
        n_rings="sum(n_rings)",
        n_positions="sum(n_positions)",
        geometry=f"""'{{"type":"MultiPolygon","coordinates":[' || {coordinates} || ']}}'""",
    )


def geojson_features(
    geometries: DataFrame, label: str, properties: Sequence[str]
) -> DataFrame:
    """Replace `geometry` with a GeoJSON `feature` that has a label and the `properties` columns."""
    fields = f"'Feature' AS type, {label} AS label, struct({', '.join(properties)}) AS properties"
    fields_json = (
        f"substr(to_json(struct({fields}), map('ignoreNullFields', 'false')), 2)"
    )
    return derive(
        geometries, feature=f"""'{{"geometry":' || geometry || ',' || {fields_json}"""
    ).drop("geometry")
