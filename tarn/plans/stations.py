"""Drainage basin delineation from monitoring stations and flow directions."""

from pyspark.sql import DataFrame, SparkSession

from tarn.functions.numbers import literal, nan_to_null
from tarn.operators.frames import aggregate, derive
from tarn.operators.spatial.drainage import Basins, delineate
from tarn.operators.spatial.outlines import trace_outlines
from tarn.operators.spatial.polygons import (
    degree_boxes,
    geojson_features,
    geojson_geometries,
)
from tarn.operators.spatial.projection import DEGREES, MAP, UTM_33, reproject_points
from tarn.plans.lakes import SITE_KEYS
from tarn.plans.outlines import BOX_BUFFER_M
from tarn.session import checkpoint
from tarn.sources.geojson import write_feature_collections
from tarn.sources.store import SEMICOLON_CSV, OutputFolder
from tarn.sources.tables import read_table

LAKE_KEYS = ["lake_id"]
FLOW_CELL_M = 200
# Buffer value for stations whose search area is defined by `limits` instead.
NO_BUFFER_SENTINEL = -9999.0
DECIMAL_PATTERN = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"


def flatten_stations(stations: DataFrame) -> DataFrame:
    """Flatten station records, giving each outlet in both geographic and projected coordinates."""
    has_buffer = f"station.buffer RLIKE {literal(DECIMAL_PATTERN)}"
    has_position = f"{nan_to_null('station.longitude + station.latitude')} IS NOT NULL"
    flattened = stations.selectExpr(
        "site_id",
        "station.station_name",
        f"if({has_buffer}, try_cast(station.buffer AS double), {literal(NO_BUFFER_SENTINEL)}) AS buffer",
        f"if({has_buffer}, '', station.limits) AS limits",
        "station.longitude AS east",
        "station.latitude AS north",
        f"if({has_position}, station.epsg, NULL) AS epsg",
    )
    epsg_codes = (DEGREES, MAP, UTM_33)
    for epsg in epsg_codes:
        candidate_columns = (f"lon{epsg}", f"lat{epsg}")
        flattened = reproject_points(
            flattened, ("east", "north"), epsg, candidate_columns, DEGREES
        )
    lon_lat_exprs = {
        axis: f"CASE epsg {' '.join(f'WHEN {epsg} THEN {axis}{epsg}' for epsg in epsg_codes)} END"
        for axis in ("lon", "lat")
    }
    projected = reproject_points(
        derive(flattened, **lon_lat_exprs), ("lon", "lat"), DEGREES, ("x", "y"), MAP
    )
    coordinate_exprs = {
        "lon": "lon",
        "lat": "lat",
        "x": f"if(epsg = {MAP}, east, x)",
        "y": f"if(epsg = {MAP}, north, y)",
    }
    return projected.selectExpr(
        "site_id",
        "station_name",
        "buffer",
        "limits",
        *(
            f"{nan_to_null(expression)} AS {name}"
            for name, expression in coordinate_exprs.items()
        ),
    )


def station_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's name, search area and outlet, reprojected from any of three CRSs.

    A numeric buffer overrides the limits. The position is NULL if the CRS is unknown or a
    coordinate is missing.
    """
    return flatten_stations(read_table(spark, data_dir, "stations"))


def station_basins(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Basins]:
    """Return the station outlets and their upstream basins."""
    outlets = checkpoint(station_outlets(spark, data_dir).drop("buffer", "limits"))
    return outlets, delineate(
        read_table(spark, data_dir, "flow_cells"), outlets, SITE_KEYS, FLOW_CELL_M
    )


def read_site_lakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the site-to-lake mapping."""
    return read_table(spark, data_dir, "stations").select(*SITE_KEYS, *LAKE_KEYS)


def unusable_outlets(outlets: DataFrame, basins: Basins) -> DataFrame:
    """Return the stations that have no basin, with the reason for each."""
    return outlets.join(basins.outlets, SITE_KEYS, "left_anti").selectExpr(
        "site_id",
        "station_name",
        "if(x IS NULL, 'no position', 'off the raster') AS reason",
    )


def delineate_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raster cell that drains to each station, with its flow path length in cells."""
    _, basins = station_basins(spark, data_dir)
    return basins.cells()


def basin_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve each station's basin into polygons with holes, returning one row per vertex."""
    _, basins = station_basins(spark, data_dir)
    return trace_outlines(basins)


def merge_lake_basins(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each lake's station basins into one catchment, counting shared cells once."""
    _, basins = station_basins(spark, data_dir)
    site_lakes = read_site_lakes(spark, data_dir)
    catchments = basins.merged(site_lakes, LAKE_KEYS)
    site_counts = aggregate(
        site_lakes.join(basins.outlets, SITE_KEYS, "left_semi"),
        LAKE_KEYS,
        n_sites="count(*)",
    )
    areas = catchments.areas().join(site_counts, LAKE_KEYS)
    out = OutputFolder(spark, out_dir)
    out.write("lake_cells", catchments.cells())
    return out.save(
        "lake_areas",
        areas.select(*LAKE_KEYS, "n_sites", "n_cells", "n_shared_cells", "area_km2"),
    )


def basin_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each station's basin area and weather download bounding box, and export map layers.

    Writes the outlines as a vertex table and as GeoJSON, the bounding boxes and outlets as
    semicolon-delimited CSV, and a report of the stations that have no basin.
    """
    out = OutputFolder(spark, out_dir)
    outlets, basins = station_basins(spark, data_dir)
    out.write("unusable_outlets", unusable_outlets(outlets, basins))

    attribute_columns = ["site_id", "station_name", "lon", "lat", "n_cells", "area_km2"]
    extents = basins.extents().join(outlets, SITE_KEYS)
    layers = out.save(
        "basin_layers", degree_boxes(extents, attribute_columns, BOX_BUFFER_M)
    )
    out.write("boxes", layers.drop("lon", "lat", "n_cells", "area_km2"), SEMICOLON_CSV)
    out.write(
        "outlets", layers.select(*attribute_columns).drop("n_cells"), SEMICOLON_CSV
    )

    geometries = geojson_geometries(
        out.save("outlines", trace_outlines(basins)), SITE_KEYS
    )
    features = geojson_features(
        geometries.join(layers, SITE_KEYS), "station_name", attribute_columns
    )
    write_feature_collections(out, "geojson", features)
    return layers
