"""Tests for basin delineation and outlines against a cell-by-cell reference implementation."""

import json
import math
import random
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest

from tarn.operators import frames
from tarn.operators.frames import create_small_df
from tarn.operators.spatial import paths
from tarn.operators.spatial.drainage import Basins, delineate
from tarn.operators.spatial.outlines import trace_outlines
from tarn.operators.spatial.polygons import degree_boxes, envelopes, polygon_areas
from tarn.operators.spatial.rivers import Rivers
from tarn.plans import gridded, stations
from tarn.session import configured
from tarn.sources.store import OutputFolder
from tests.support import (
    assert_rows,
    assert_same_rows,
    to_pandas,
    get_physical_plan,
    read_input,
    run_reference_query,
)

SITE_KEYS = ["site_id"]
D8_OFFSETS = dict(
    enumerate([(1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1)], 1)
)
SIDE_OFFSETS = [(1, 0), (0, 1), (-1, 0), (0, -1)]


def reference_basins(raster: dict, outlets: dict) -> list[tuple]:
    """Return (site, ix, iy, steps) rows by breadth-first search upstream from each outlet."""
    rows = []
    for site, outlet in outlets.items():
        steps = {outlet: 0} if outlet in raster else {}
        for x, y in (queue := list(steps)):
            for code, (dx, dy) in D8_OFFSETS.items():
                if raster.get(cell := (x - dx, y - dy)) == code and cell not in steps:
                    steps[cell] = steps[x, y] + 1
                    queue.append(cell)
        rows += [(site, *cell, n) for cell, n in steps.items()]
    return rows


def find_connected_components(cells: set) -> list[set]:
    """Return the 4-connected components of `cells`, ordered by their minimum cell."""
    components, unvisited = [], set(cells)
    while unvisited:
        unvisited.remove(start := min(unvisited))
        for x, y in (queue := [start]):
            neighbours = unvisited & {(x + dx, y + dy) for dx, dy in SIDE_OFFSETS}
            unvisited -= neighbours
            queue += neighbours
        components.append(set(queue))
    return components


def clockwise_corners(solid: set) -> list[tuple]:
    """Return the corners of a component without holes, clockwise from the minimum vertex."""
    edges = set()
    for x, y in solid:
        square = [(x, y), (x, y + 1), (x + 1, y + 1), (x + 1, y), (x, y)]
        edges |= set(zip(square, square[1:]))
    next_vertex = {a: b for a, b in edges if (b, a) not in edges}
    path = [min(next_vertex)]
    while next_vertex[path[-1]] != path[0]:
        path.append(next_vertex[path[-1]])
    triples = zip(path[-1:] + path, path, path[1:] + path[:1])
    return [point for a, point, b in triples if a[0] != b[0] and a[1] != b[1]]


def reference_outlines(site: int, cells: set) -> list[tuple]:
    rows = []
    for polygon_no, polygon in enumerate(find_connected_components(cells)):
        xs, ys = (range(min(values) - 1, max(values) + 2) for values in zip(*polygon))
        _, *holes = find_connected_components(
            {(x, y) for x in xs for y in ys} - polygon
        )
        rings = [clockwise_corners(polygon.union(*holes))]
        rings += [ring[:1] + ring[:0:-1] for ring in map(clockwise_corners, holes)]
        for ring_no, ring in enumerate(rings):
            for seq_no, (x, y) in enumerate(ring):
                rows.append((site, polygon_no, ring_no, seq_no, 200 * x, 200 * y))
    return rows


def run_delineation(spark, raster, outlets, tile_size):
    cells = [(*cell, code) for cell, code in raster.items()]
    flow_df = create_small_df(
        spark, cells + cells[::3], "ix int, iy int, direction int"
    )
    points = [(site, 200 * x + 50, 200 * y) for site, (x, y) in outlets.items()]
    outlets_df = create_small_df(
        spark, [*points, (-1, None, None)], "site_id int, x double, y double"
    )
    return delineate(flow_df, outlets_df, SITE_KEYS, 200, tile_size)


def assert_basins_match_reference(basins, raster, outlets):
    """Check both basin cells (computed from outlet pairs) and sizes (computed without them)."""
    expected_cells = reference_basins(raster, outlets)
    assert_rows(basins.cells(), expected_cells)
    expected_sizes = Counter(site for site, *_ in expected_cells)
    assert_rows(basins.extents().select(*SITE_KEYS, "n_cells"), expected_sizes.items())


@pytest.mark.parametrize("tile_size", [3, 512])
def test_delineates_random_raster_with_cycles_gaps_and_unknown_codes(spark, tile_size):
    rng = random.Random(tile_size)
    grid = [(x, y) for x in range(-30, 30) for y in range(-6, 6)]
    codes = [None, -1, 0, 9, *list(D8_OFFSETS) * 4, *[4, 5, 6] * 40]
    raster = {cell: rng.choice(codes) for cell in grid if rng.random() > 0.02}
    outlets = dict(enumerate([*rng.choices(grid, k=150), (99, 99), grid[0], grid[0]]))
    assert_basins_match_reference(
        run_delineation(spark, raster, outlets, tile_size), raster, outlets
    )


def test_many_outlets_on_one_river_avoid_outlet_pairs_and_oversized_tasks(
    spark, monkeypatch
):
    def shortcut_with_size_check(tile):
        assert len(tile) <= 16 * 16
        return original_shortcut(tile)

    original_shortcut, n = paths._shortcut_tile, 3000
    monkeypatch.setattr(paths, "_shortcut_tile", shortcut_with_size_check)
    raster = {(x, y): 7 if y else 1 for x in range(n) for y in range(2)}
    basins = run_delineation(spark, raster, {x: (x, 0) for x in range(n)}, 16)
    lakes = create_small_df(
        spark, [(x, x // 2000) for x in range(n)], "site_id int, lake_id int"
    )
    areas = basins.merged(lakes, ["lake_id"]).areas()
    assert_rows(areas.drop("area_km2"), [(0, 4000, 3998), (1, 6000, 5998)])

    monkeypatch.setattr(Rivers, "upstream", None)
    expected = [(x - 1, 2 * x, 0.08 * x, 0, 0, 200 * x, 400) for x in range(1, n + 1)]
    assert_rows(basins.extents(), expected)


def test_outlet_on_missing_raster_cell_has_no_basin(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    raster = {(x, 0): 1 for x in range(5)}
    outlets = {1: (3, 0), 2: (5, 0)}
    assert_rows(
        run_delineation(spark, raster, outlets, 4).cells(),
        [(1, x, 0, 3 - x) for x in range(4)],
    )


def test_large_sub_basin_uses_skew_join_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    raster = {(x, y): 7 if y else 1 for x in range(100) for y in range(100)}
    cells = run_delineation(spark, raster, {y: (99, y) for y in range(50)}, 32).cells()
    skew_join_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
    }
    with configured(spark, skew_join_conf):
        assert len(cells.collect()) == 100 * 100 + sum(range(51, 100))
    assert "SortMergeJoin(skew=true) [outlet_x" in get_physical_plan(cells)


@pytest.mark.parametrize("every", [1, 7, 100])
def test_delineates_flow_cycle_through_outlets(spark, every):
    eastward = {(x, 0): 1 for x in range(20)}
    westward = {(x, 1): 5 for x in range(20)}
    cycle = eastward | westward | {(19, 0): 3, (0, 1): 7}
    cycle_without_outlets = {(x, y + 3): code for (x, y), code in cycle.items()}
    raster = cycle | cycle_without_outlets
    outlets = dict(enumerate(list(cycle)[::every]))
    assert_basins_match_reference(
        run_delineation(spark, raster, outlets, 4), raster, outlets
    )


@pytest.mark.parametrize("tile_size", [3, 1024])
def test_traces_outlines_of_random_shapes_with_islands_and_touching_holes(
    spark, tile_size
):
    rng = random.Random(tile_size)
    grid = [(x, y) for x in range(18) for y in range(14)]
    densities = enumerate([0.3, 0.5, 0.6, 0.7, 0.8, 0.9])
    shapes = {
        site: {cell for cell in grid if rng.random() < density}
        for site, density in densities
    }
    shapes[10] = {
        (x, y) for x, y in grid if max(abs(x - 6), abs(y - 6)) in (0, 2, 4, 6)
    }
    shapes[11] = {(x, y) for x, y in grid if (x + y) % 2}
    cells = [(x, y, site, x % 3, 0) for site, shape in shapes.items() for x, y in shape]
    sub_basins = [(site, site, strip, 0) for site in shapes for strip in range(3)]
    basins = Basins(
        SITE_KEYS,
        200,
        create_small_df(
            spark, cells, "ix int, iy int, outlet_x int, outlet_y int, steps int"
        ),
        create_small_df(
            spark, sub_basins, "site_id int, outlet_x int, outlet_y int, basin int"
        ),
        Rivers(len(sub_basins)),
    )
    expected = [
        row for site, shape in shapes.items() for row in reference_outlines(site, shape)
    ]
    assert_rows(trace_outlines(basins, tile_size), expected)


@pytest.fixture(scope="module")
def sample_cells(spark, sample_dir) -> pd.DataFrame:
    flow = read_input(sample_dir, "flow_cells")
    outlets = {
        row.site_id: (math.floor(row.x / 200), math.floor(row.y / 200))
        for row in stations.station_outlets(spark, sample_dir)
        .dropna(subset="x")
        .collect()
    }
    rows = reference_basins(dict(zip(zip(flow.ix, flow.iy), flow.direction)), outlets)
    cells = pd.DataFrame(rows, columns=["site_id", "ix", "iy", "n_steps"])
    return cells.merge(read_input(sample_dir, "stations")[["site_id", "lake_id"]])


def test_sample_basins_match_reference(spark, sample_dir, sample_cells):
    expected = sample_cells.drop(columns="lake_id")
    assert_same_rows(stations.delineate_basins(spark, sample_dir), expected)


def test_sample_outlines_match_reference(spark, sample_dir, sample_cells):
    shapes = {
        site: set(zip(cells.ix, cells.iy))
        for site, cells in sample_cells.groupby("site_id")
    }
    expected = [
        row for site, shape in shapes.items() for row in reference_outlines(site, shape)
    ]
    assert_rows(stations.basin_outlines(spark, sample_dir), expected)


def test_merged_lake_basins_deduplicate_shared_cells(spark, sample_dir, sample_cells):
    expected = []
    for lake, cells in sample_cells.groupby("lake_id"):
        cell_counts = Counter(zip(cells.ix, cells.iy))
        n_shared = sum(n > 1 for n in cell_counts.values())
        expected.append(
            (
                lake,
                cells.site_id.nunique(),
                len(cell_counts),
                n_shared,
                0.04 * len(cell_counts),
            )
        )
    assert_rows(stations.merge_lake_basins(spark, sample_dir), expected)


def test_map_layers_are_consistent(spark, sample_dir, sample_cells, tmp_path):
    layers = stations.basin_layers(spark, sample_dir, str(tmp_path))
    out = OutputFolder(spark, str(tmp_path))
    assert_rows(
        layers.select("site_id", "n_cells"), sample_cells.site_id.value_counts().items()
    )
    areas = polygon_areas(out.read("outlines"), SITE_KEYS).selectExpr(
        *SITE_KEYS, "area_m2 / 1e6 AS area_km2"
    )
    boxes = degree_boxes(envelopes(out.read("outlines"), SITE_KEYS), SITE_KEYS, 2000)
    for expected in (areas, boxes, out.read("boxes"), out.read("outlets")):
        assert_same_rows(layers.select(*expected.columns), expected)
    files = Path(out.location("geojson")).glob("*.txt")
    features = [
        feature
        for file in files
        for feature in json.loads(file.read_bytes())["features"]
    ]
    labels = [
        (feature["properties"]["site_id"], feature["label"]) for feature in features
    ]
    assert_rows(layers.select("site_id", "station_name"), labels)
    n_stations = len(read_input(sample_dir, "stations"))
    assert layers.count() + out.read("unusable_outlets").count() == n_stations


def test_catchment_weather_matches_reference_and_resumes(
    spark, sample_dir, sample_cells, tmp_path, monkeypatch
):
    cells = sample_cells[["lake_id", "ix", "iy"]].drop_duplicates()
    cells = cells.assign(ix=cells.ix // 5, iy=cells.iy // 5)
    grid = run_reference_query("grid_cell_table", sample_dir)
    values = cells.merge(grid[grid.var_name.isin(["RR", "TG"])])
    cell_counts = cells.lake_id.value_counts()
    expected = []
    for key, daily in values.groupby(["lake_id", "var_name", "obs_date"]).cell_value:
        n_cells = cell_counts[key[0]]
        offset = 273.15 * (key[1] == "TG")
        expected.append(
            (
                *key,
                daily.sum() / n_cells - offset,
                daily.mean() - offset,
                len(daily) / n_cells,
            )
        )
    assert_rows(gridded.catchment_weather(spark, sample_dir, str(tmp_path)), expected)
    monkeypatch.setattr(gridded, "station_basins", None)
    assert_rows(gridded.catchment_weather(spark, sample_dir, str(tmp_path)), expected)


def test_completed_grid_extracts_are_skipped(spark, awkward_dir, tmp_path, monkeypatch):
    first_run = to_pandas(gridded.basin_grid_extract(spark, awkward_dir, str(tmp_path)))
    monkeypatch.setattr(gridded.grids, "newest_values", None)
    assert_same_rows(
        gridded.basin_grid_extract(spark, awkward_dir, str(tmp_path)), first_run
    )
