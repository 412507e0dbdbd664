"""Spatially partitioned grid store: partition pruning and monthly catchment features."""

import re
from datetime import date, timedelta
from itertools import product
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tarn.operators.spatial import grid_store
from tarn.operators.spatial.grid_store import (
    MAX_RECTANGLES,
    Rectangle,
    coalesce_rectangles,
)
from tarn.plans import gridded
from tarn.plans.catchments import grids_to_monthly_features
from tarn.session import configured
from tarn.sources.store import OutputFolder
from tests import plain
from tests.support import (
    assert_rows,
    assert_same_rows,
    to_pandas,
    make_input_table,
    interrupt_before_commit,
    write_tables,
)

# Two days in November and three in January, so that December is an empty month.
DAYS = [date(2017, 11, 29) + timedelta(days) for days in (0, 1, 40, 41, 42)]
# Origins of 2x2-cell tiles. The first two lie on opposite sides of a block boundary.
BASIN_CORNERS = [
    (62, 10),
    (64, 10),
    *((x, y) for x in range(-200, 900, 100) for y in (300, 500)),
]


def value(var_name, day, x):
    return (x % 7 - 2 + 3 * DAYS.index(day)) + 273.15 * (var_name == "TG")


def slices():
    rows = [
        {
            "var_name": var_name,
            "obs_date": day,
            "ix0": x,
            "iy0": y,
            "cell_values": [cells, cells],
        }
        for (x, y), var_name, day in product(BASIN_CORNERS, ("RR", "TG"), DAYS)
        for cells in (
            [99.0, 99.0],
            [value(var_name, day, x), value(var_name, day, x + 1)],
        )
        if (x, var_name, day) != (64, "TG", DAYS[-1])
    ]
    return rows + [rows[-1] | {"slice_id": len(rows) - 1}]


def make_square_basin(basin_id, x, y, size):
    corners = [(x, y), (x + size, y), (x + size, y + size), (x, y + size)]
    return [
        {"basin_id": basin_id, "x": 1000 * east, "y": 1000 * north}
        for east, north in corners
    ]


def make_station(site_id, lake_id, cell=None, upstream_id=None):
    outlet = cell and {
        "longitude": 200 * cell[0] + 9,
        "latitude": 200 * cell[1] + 9,
        "epsg": 3035,
    }
    return {
        "site_id": site_id,
        "lake_id": lake_id,
        "upstream_site_id": upstream_id,
        "station": outlet,
    }


INPUT_TABLES = {
    "stations": [
        make_station(1, 1, (320, 50), 3),
        make_station(2, 1),
        make_station(3, 2, (1500, 1500)),
    ],
    "discharge_daily": [
        {"obs_date": DAYS[0], "q": 4.0},
        {"obs_date": date(2017, 12, 5), "q": 9.0},
    ],
    "lake_samples": [
        {"site_id": site, "obs_date": DAYS[2], "tp": 15.0 * site} for site in (1, 3)
    ],
}
GAUGE_READINGS = [
    dict(obs_date=day, rr=50, tg=50, wind=i, pet=1) for i, day in enumerate(DAYS[1:])
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("map"),
        grid_slices=slices(),
        basin_vertices=[
            *make_square_basin(1, 63, 10, 2),
            *make_square_basin(2, 300, 300, 1),
            *make_square_basin(3, -200, 500, 1),
        ],
        flow_cells=[
            dict(ix=x, iy=y, direction=1)
            for x, y in [(319, 50), (320, 50), (1500, 1500)]
        ],
        weather_daily=[*GAUGE_READINGS, {"obs_date": date(2017, 12, 5), "wind": 30.0}],
        **INPUT_TABLES,
    )


def corrupt_blocks_except(grid_dir, *blocks):
    """Overwrite the files of all other blocks with invalid bytes so that reading them fails."""
    files = list(Path(grid_dir, "grid_tiles").rglob("*.parquet"))
    intact = [
        f
        for f in files
        if any(f"block_x={x}/block_y={y}/" in str(f) for x, y in blocks)
    ]
    for file in set(files) - set(intact):
        file.write_bytes(b"spoiled for the test")
    return len(intact), len(files)


def test_store_deduplicates_to_latest_slice(spark, data_dir):
    blocks = to_pandas(gridded.store_weather_grid(spark, data_dir))
    assert blocks.n_slices.sum() == len(BASIN_CORNERS) * 2 * len(DAYS) - 1
    assert_rows(
        blocks[blocks.n_slices < len(DAYS)], [("TG", 1, 0, DAYS[0], DAYS[3], 1, 4, 38)]
    )


@pytest.mark.parametrize(
    "job", [gridded.surveyed_basin_weather, gridded.basin_grid_extract]
)
def test_small_basin_prunes_partitions_and_pushes_filters(
    spark, data_dir, tmp_path, plans, job
):
    baseline = to_pandas(job(spark, data_dir, grid_dir=str(tmp_path)))
    assert set(baseline.basin_id) == {1, 2, 3}
    assert corrupt_blocks_except(tmp_path, (0, 0), (1, 0)) == (4, 48)
    plans.clear()
    with configured(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        assert_same_rows(
            job(spark, data_dir, None, [1], str(tmp_path)),
            baseline[baseline.basin_id == 1],
        )
    scans = re.findall("FileScan.*cell_values.*", "".join(plans))
    for pattern in (
        r"PartitionFilters: \[[^]]*block_x",
        r"PushedFilters: \[[^]]*OrEqual\(ix0",
    ):
        assert scans and all(re.search(pattern, scan) for scan in scans)


def test_prunes_blocks_between_scattered_basins(spark, data_dir, tmp_path, monkeypatch):
    baseline = to_pandas(gridded.surveyed_basin_weather(spark, data_dir, str(tmp_path)))
    assert corrupt_blocks_except(tmp_path, (0, 0), (1, 0), (4, 4), (-4, 7)) == (8, 48)
    monkeypatch.setattr(grid_store, "MAX_RECTANGLES", 2)
    assert_same_rows(
        gridded.surveyed_basin_weather(spark, data_dir, str(tmp_path)), baseline
    )


class IncrementalGridFixture:
    """A data directory with one single-cell basin that receives rainfall files incrementally."""

    def __init__(self, spark, base_dir):
        self.data = base_dir / "data"
        self.out = OutputFolder(spark, str(base_dir / "out"))
        (self.data / "grid_slices.parquet").mkdir(parents=True)
        vertices = make_input_table("basin_vertices", make_square_basin(1, 0, 0, 1))
        pq.write_table(vertices, self.data / "basin_vertices.parquet")

    def deliver(self, slice_id, rain_by_date):
        tile = {"slice_id": slice_id, "var_name": "RR", "ix0": 0, "iy0": 0}
        rows = [
            tile | {"obs_date": day, "cell_values": [[mm]]}
            for day, mm in rain_by_date.items()
        ]
        file = self.data / "grid_slices.parquet" / f"{slice_id}.parquet"
        pq.write_table(make_input_table("grid_slices", rows), file)

    def rain(self, **date_range):
        paths = str(self.data), self.out.path
        weather_df = gridded.surveyed_basin_weather(
            self.out.spark, *paths, **date_range
        )
        return {
            row.obs_date: round(row.weighted_value, 6) for row in weather_df.collect()
        }

    def n_writes(self):
        decades = Path(self.out.path, "grid_tiles").iterdir()
        return {
            decade.name: len(list(decade.glob("*/_manifest.json")))
            for decade in decades
        }


def test_rewrites_only_decades_with_changed_files(spark, tmp_path, monkeypatch):
    grids, (old, new) = IncrementalGridFixture(spark, tmp_path), (
        date(2009, 12, 31),
        date(2010, 1, 1),
    )
    grids.deliver(1, {old: 1.0})
    grids.deliver(2, {new: 2.0})
    assert grids.rain() == {old: 1, new: 2}

    grids.deliver(3, {new: 3.0})
    interrupt_before_commit(monkeypatch, "grid_tiles/2010s", grids.rain)
    assert grids.rain() == {old: 1, new: 3} and grids.n_writes() == {
        "2000s": 1,
        "2010s": 2,
    }

    grids.deliver(1, {old: 4.0})
    assert grids.rain() == {old: 4, new: 3} and grids.n_writes() == {
        "2000s": 2,
        "2010s": 2,
    }

    grids.deliver(1, {})
    assert grids.rain() == {new: 3} and grids.n_writes() == {"2000s": 2, "2010s": 2}


def test_date_range_writes_only_overlapping_decades(spark, tmp_path):
    grids = IncrementalGridFixture(spark, tmp_path)
    days = [
        date(1989, 6, 1),
        date(1999, 12, 30),
        date(1999, 12, 31),
        date(2000, 1, 1),
        DAYS[0],
    ]
    for slice_id, day in enumerate(days):
        grids.deliver(slice_id, {day: float(slice_id)})
    assert grids.rain(first_day=days[2], last_day=days[3]) == {days[2]: 2, days[3]: 3}
    assert grids.rain(last_day=date(1979, 12, 31)) == {}
    assert grids.n_writes() == {"1990s": 1, "2000s": 1}


def test_coalesced_rectangles_stay_within_limit_and_cover_inputs():
    tiles = [
        Rectangle(x, y, x + 5, y)
        for x in range(-640, 640, 64)
        for y in range(0, 640, 64)
    ]
    coalesced = coalesce_rectangles(
        [*tiles, outlier := Rectangle(9000, 9000, 9000, 9000)]
    )
    assert len(coalesced) <= MAX_RECTANGLES and outlier in coalesced
    assert all(any(bbox.joined(tile) == bbox for bbox in coalesced) for tile in tiles)


def test_monthly_features_from_catchment_weather(spark, data_dir, tmp_path):
    def generate_daily_weather(site, cells):
        gauges = {row["obs_date"]: row for row in GAUGE_READINGS if site == 1}
        for day in DAYS:
            rain = [value("RR", day, x) for x in cells]
            temps = [
                value("TG", day, x) - 273.15
                for x in cells
                if (x, day) != (64, DAYS[-1])
            ]
            means = {"rr": sum(rain) / len(rain), "tg": sum(temps) / len(temps)}
            yield gauges.get(day, {}) | {"site_id": site, "obs_date": day} | means

    catchments = {1: (63, 64), 2: (63, 64), 3: (300,)}
    weather_rows = [
        row for item in catchments.items() for row in generate_daily_weather(*item)
    ]
    months = plain.concat_sites(
        plain.months(write_tables(tmp_path, weather_daily=weather_rows, **INPUT_TABLES))
    )
    expected = months.assign(
        n_days=[2, 0, 3] * 3, min_coverage=pd.Series([1, None, 0.5] * 2 + [1, None, 1])
    )
    out = OutputFolder(spark, str(tmp_path / "out"))
    assert_same_rows(grids_to_monthly_features(spark, data_dir, out.path), expected)
    assert out.read("catchment_days").count() == len(weather_rows)
    assert_rows(out.read("unusable_outlets").select("site_id"), [(2,)])

    corrupt_blocks_except(out.path, (0, 0), (1, 0), (4, 4))
    single_lake_df = grids_to_monthly_features(spark, data_dir, out.path, lakes=[1])
    assert_same_rows(single_lake_df, expected[expected.site_id < 3])
