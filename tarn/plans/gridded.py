"""Store gridded weather as cells, crop it to basins, and aggregate it to one series per catchment.

Jobs that need only part of the grid read a spatially partitioned copy, which the first run creates
in `grid_dir` or its output folder. Later runs rewrite only the decades whose grids have changed,
and a run with `first_day` and `last_day` touches only the decades in that range.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarn.functions.hydrology import kelvin_to_celsius
from tarn.functions.numbers import literal
from tarn.operators.frames import aggregate, derive, union_all
from tarn.operators.spatial import grids
from tarn.operators.spatial.grid_store import BLOCK_KEYS, GridStore
from tarn.plans.outlines import BASIN_KEYS, GRID_CELL_M, basin_boxes, overlap_weights
from tarn.plans.stations import (
    LAKE_KEYS,
    read_site_lakes,
    station_basins,
    unusable_outlets,
)
from tarn.sources.store import CSV, OutputFolder
from tarn.sources.tables import read_table, compute_tables_signature

RAIN, TEMPERATURE = "RR", "TG"
GRID_VARIABLES = (RAIN, TEMPERATURE)
GRID_YEARS = (1970, 2019)


def filter_rain_and_temperature(slices: DataFrame) -> DataFrame:
    """Filter grid slices to rain and temperature, the two variables the lake models use."""
    return slices.filter(f"var_name IN {GRID_VARIABLES}")


def convert_to_celsius(series: DataFrame) -> DataFrame:
    """Convert the temperatures in an area-weighted series from kelvin to degrees Celsius."""
    conversion_exprs = {
        column: f"if(var_name = '{TEMPERATURE}', {kelvin_to_celsius(column)}, {column})"
        for column in ("weighted_value", "covered_value")
    }
    return derive(series, **conversion_exprs)


def filter_by_ids(df: DataFrame, key: str, ids: Sequence[int]) -> DataFrame:
    """Return the rows whose `key` is in `ids`, or all rows if `ids` is empty."""
    return df.filter(df[key].isin(*ids)) if ids else df


def _grid_store(
    out: OutputFolder, data_dir: str, grid_dir: str | None, *period: date
) -> GridStore:
    spark = out.spark
    signature = compute_tables_signature(spark, data_dir, "grid_slices")
    slices = filter_rain_and_temperature(read_table(spark, data_dir, "grid_slices"))
    return GridStore(
        OutputFolder(spark, grid_dir or out.path, signature), slices, *period
    )


def store_weather_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store rain and temperature grids by spatial block, and return a summary of each block.

    Other jobs can use the output as their `grid_dir`. `n_missing` counts the slices missing from a
    block's tiles between its first and last day.
    """
    blocks = aggregate(
        _grid_store(OutputFolder(spark, out_dir), data_dir, None).slices,
        ["var_name", *BLOCK_KEYS],
        first_day="min(obs_date)",
        last_day="max(obs_date)",
        n_tiles="count(DISTINCT ix0, iy0)",
        n_slices="count(*)",
    )
    return derive(
        blocks, n_missing="n_tiles * (datediff(last_day, first_day) + 1) - n_slices"
    )


def grid_cell_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the latest value per cell, variable and day, partitioned by variable and year."""
    slices = grids.latest_slices(read_table(spark, data_dir, "grid_slices"))
    # Rebalance by day before exploding to cells, or every task would write a small file per year.
    cells = grids.grid_to_cells(slices.hint("rebalance", *grids.GRID_DAY_KEYS))
    stored_df = OutputFolder(spark, out_dir).save(
        "grid_cells",
        derive(cells, obs_year="year(obs_date)"),
        partition_by=["var_name", "obs_year"],
    )
    return stored_df.drop("obs_year")


def surveyed_basin_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    basins: Sequence[int] = (),
    grid_dir: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Compute area-weighted daily rain and temperature for all or selected surveyed basins.

    Writes CSV partitioned by variable. Cell weights are saved and reused until the outlines change.
    """
    out = OutputFolder(
        spark, out_dir, compute_tables_signature(spark, data_dir, "basin_vertices")
    )
    weights = out.stage("basin_weights", lambda: overlap_weights(spark, data_dir))
    store = _grid_store(out, data_dir, grid_dir, first_day, last_day)
    series = store.area_weighted_series(
        filter_by_ids(weights, "basin_id", basins), BASIN_KEYS
    )
    return out.save(
        "basin_series", convert_to_celsius(series), CSV, partition_by=["var_name"]
    )


def lake_weights(out: OutputFolder, data_dir: str) -> DataFrame:
    """Load or compute each lake's catchment area per grid cell; report stations without a basin."""
    spark = out.spark
    out = out.depending_on(
        compute_tables_signature(spark, data_dir, "stations", "flow_cells")
    )

    def compute_weights() -> DataFrame:
        outlets, basins = station_basins(spark, data_dir)
        out.write("unusable_outlets", unusable_outlets(outlets, basins))
        return basins.merged(read_site_lakes(spark, data_dir), LAKE_KEYS).grid_weights(
            GRID_CELL_M
        )

    return out.stage("lake_weights", compute_weights)


def lake_series(
    out: OutputFolder,
    data_dir: str,
    weights: DataFrame,
    grid_dir: str | None,
    *period: date,
) -> DataFrame:
    """Return daily rain and temperature for the lakes in `weights` over an optional date range."""
    store = _grid_store(out, data_dir, grid_dir, *period)
    return convert_to_celsius(store.area_weighted_series(weights, LAKE_KEYS))


def catchment_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lakes: Sequence[int] = (),
    grid_dir: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Compute daily catchment rain and temperature for all or selected lakes.

    Reads stations, flow directions and grids. Writes the stations without a basin, the lakes' cell
    weights, and the series as CSV partitioned by variable. Reruns on the same inputs resume after
    the last completed stage.
    """
    signature = compute_tables_signature(
        spark, data_dir, "stations", "flow_cells", "grid_slices"
    )
    out = OutputFolder(
        spark, out_dir, f"{signature};{sorted(lakes)};{first_day};{last_day}"
    )
    weights = filter_by_ids(lake_weights(out, data_dir), "lake_id", lakes)
    build_series = partial(
        lake_series, out, data_dir, weights, grid_dir, first_day, last_day
    )
    return out.stage("lake_series", build_series, CSV, partition_by=["var_name"])


def basin_grid_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    basins: Sequence[int] = (),
    grid_dir: str | None = None,
    first_day: date = date(GRID_YEARS[0], 1, 1),
    last_day: date = date(GRID_YEARS[1], 12, 31),
) -> DataFrame:
    """Crop rain and temperature grids to all or selected basins' bounding boxes; summarise by day.

    Each variable is extracted in a separate stage, so a restart skips those already completed.
    """
    signature = compute_tables_signature(
        spark, data_dir, "basin_vertices", "grid_slices"
    )
    out = OutputFolder(
        spark, out_dir, f"{signature};{sorted(basins)};{first_day};{last_day}"
    )
    store = _grid_store(out, data_dir, grid_dir, first_day, last_day)

    def find_box_cells() -> DataFrame:
        boxes = filter_by_ids(basin_boxes(spark, data_dir), "basin_id", basins)
        return grids.cells_in_boxes(
            grids.tile_cells(store.shapes), boxes, BASIN_KEYS, GRID_CELL_M
        )

    cell_values = store.cell_values(out.stage("box_cells", find_box_cells))

    def extract_variable(variable: str) -> DataFrame:
        return cell_values.filter(f"var_name = {literal(variable)}").drop(
            *grids.TILE_KEYS
        )

    extracts = (
        out.stage(f"extract_{name}", partial(extract_variable, name))
        for name in GRID_VARIABLES
    )
    return aggregate(
        union_all(extracts),
        [*BASIN_KEYS, *grids.GRID_DAY_KEYS],
        n_cells="count(*)",
        min_value="min(cell_value)",
        max_value="max(cell_value)",
        mean_value="avg(cell_value)",
    )
