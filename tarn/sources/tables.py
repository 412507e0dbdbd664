"""Input table schemas and the shared reader that applies them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from tarn.functions.numbers import nan_to_null
from tarn.sources.files import FileSystem

# Suffixes: `_es` is early summer, `_ls` is late summer and `_prev` is the previous summer.
YEARLY_VARIABLES = (
    *(
        f"{name}_{period}"
        for name in ("tp", "chla", "colour", "cyano")
        for period in ("es", "ls", "prev")
    ),
    "rain_es",
    "rain_days_winter",
    "temp_ls",
    "windy_days_ls",
    "calm_days_ls",
)

SCHEMAS = {
    "weather_daily": """
        site_id bigint, gauge_id bigint, obs_date date, rr double, tg double, wind double,
        pet double, received_at timestamp_ntz""",
    "discharge_daily": "site_id bigint, obs_date date, q double",
    "river_samples": """
        site_id bigint, obs_date date, tp double, tdp double, srp double, ss double,
        ss_min double""",
    "lake_samples": """
        sample_id bigint, site_id bigint, provider string, obs_date date, colour double,
        chla double, tp double, ss_min double, ss double, toc double, tdp double, remark string,
        received_at timestamp_ntz""",
    "ecology_samples": "site_id bigint, obs_date date, pti double, biovolume double, cyano double",
    "inbox_files": """
        file_id bigint, site_id bigint, file_name string, received_at timestamp_ntz,
        content binary""",
    "stations": """
        site_id bigint, lake_id bigint, upstream_site_id bigint,
        station struct<station_name: string, longitude: double, latitude: double,
                       buffer: string, epsg: int, limits: string>""",
    "flow_cells": "ix int, iy int, direction int",
    "basin_vertices": """
        basin_id bigint, polygon_no int, ring_no int, seq_no int, x double, y double""",
    "grid_slices": """
        slice_id bigint, var_name string, obs_date date, ix0 int, iy0 int,
        cell_values array<array<double>>, received_at timestamp_ntz""",
    "catalog_pages": "url string, is_root boolean, html string",
    "survey_years": "survey_lake_id bigint, obs_year int, "
    + ", ".join(f"{name} double" for name in YEARLY_VARIABLES),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name`, either a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with NULL in every double column so missing values have one representation."""
    return df.selectExpr(
        *(
            (
                f"{nan_to_null(f'`{field.name}`')} AS `{field.name}`"
                if field.dataType == DoubleType()
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, replacing NaN with NULL."""
    return replace_nan_with_null(
        spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))
    )


def compute_tables_signature(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Compute a signature from the path, size and modification time of the named tables' files."""
    return ";".join(
        _compute_path_signature(spark, get_table_path(data_dir, name)) for name in names
    )


def _compute_path_signature(spark: SparkSession, path: str) -> str:
    filesystem = FileSystem(spark, path)
    if not filesystem.is_folder(path):
        return filesystem.stamp(path)
    # A folder may hold millions of files, so hash the listing in Spark. File contents are not read.
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    (digest,) = listing_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{path}:{digest}"
