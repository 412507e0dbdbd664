"""Areas, bounding boxes, GeoJSON features and weather grid weights for surveyed basin polygons."""

from pyspark.sql import DataFrame, SparkSession

from tarn.operators.frames import aggregate, derive
from tarn.operators.spatial import polygons
from tarn.operators.spatial.grids import CELL_KEYS, grid_windows
from tarn.operators.spatial.projection import DEGREES, MAP, UTM_33, reproject_points
from tarn.session import checkpoint
from tarn.sources.geojson import write_feature_collections
from tarn.sources.store import TEXT, OutputFolder
from tarn.sources.tables import read_table

BASIN_KEYS = ["basin_id"]
GRID_CELL_M = 1000
# Buffer around a basin when fetching weather data, so that boundary cells are not clipped.
BOX_BUFFER_M = 2000


def _read_basin_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basin_vertices")


def basin_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the planar area of each surveyed basin, excluding holes."""
    return polygons.polygon_areas(_read_basin_vertices(spark, data_dir), BASIN_KEYS)


def reproject_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject each distinct surveyed vertex to longitude/latitude and UTM zone 33."""
    vertices = _read_basin_vertices(spark, data_dir).distinct()
    lon_lat_vertices = reproject_points(
        vertices, ("x", "y"), MAP, ("lon", "lat"), DEGREES
    ).drop("x", "y")
    return reproject_points(
        lon_lat_vertices, ("lon", "lat"), DEGREES, ("utm_x", "utm_y"), UTM_33
    )


def basin_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basin's buffered bounding box in degrees, for gridded weather requests."""
    envelopes = polygons.envelopes(_read_basin_vertices(spark, data_dir), BASIN_KEYS)
    return polygons.degree_boxes(envelopes, BASIN_KEYS, BOX_BUFFER_M)


def basins_geojson(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return a labelled GeoJSON feature per basin and write them as feature collections."""
    geometries = polygons.geojson_geometries(
        _read_basin_vertices(spark, data_dir), BASIN_KEYS
    )
    features = checkpoint(
        polygons.geojson_features(geometries, "string(basin_id)", BASIN_KEYS)
    )
    write_feature_collections(
        OutputFolder(spark, out_dir), "surveyed_geojson", features
    )
    return features


def overlap_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact intersection area of each surveyed basin with each 1 km grid cell."""
    return polygons.cell_overlaps(
        _read_basin_vertices(spark, data_dir), BASIN_KEYS, GRID_CELL_M
    )


def weight_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a dense, indexed weight grid around each basin, with zeros outside the basin.

    The grids are also written as text, one line per grid row: the basin ID, `iy`, the first `ix`
    and then the weights from west to east.
    """
    envelopes = polygons.envelopes(_read_basin_vertices(spark, data_dir), BASIN_KEYS)
    cells = grid_windows(
        envelopes, BASIN_KEYS, GRID_CELL_M, margin=BOX_BUFFER_M // GRID_CELL_M
    )
    weighted_cells = cells.join(
        overlap_weights(spark, data_dir), [*BASIN_KEYS, *CELL_KEYS], "left"
    )
    grid = checkpoint(derive(weighted_cells, area_m2="coalesce(area_m2, 0)"))
    weights_expr = "listagg(string(area_m2), ' ') WITHIN GROUP (ORDER BY ix)"
    line_expr = f"concat_ws(' ', basin_id, iy, min(ix), {weights_expr})"
    lines = aggregate(grid, [*BASIN_KEYS, "iy"], value=line_expr)
    OutputFolder(spark, out_dir).write("weight_grids", lines.select("value"), TEXT)
    return grid
