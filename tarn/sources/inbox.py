"""Helpers for incoming files, read from the inbox table or directly from a folder."""

from pyspark.sql import DataFrame, SparkSession

from tarn.functions.numbers import literal
from tarn.sources.listing import list_folder, add_file_content

FILE_KIND_EXPR = """CASE WHEN endswith(lower(file_name), '.csv') THEN 'csv'
                    WHEN endswith(lower(file_name), '.xlsx') THEN 'xlsx' ELSE 'other' END"""
SITE_FOLDER_PATTERN = r"[/=](\d+)/[^/]*\z"


def read_inbox_folder(
    spark: SparkSession, folder: str, site_pattern: str = SITE_FOLDER_PATTERN
) -> DataFrame:
    """Read the files under `folder` into a DataFrame with the inbox table schema.

    The first capture group of `site_pattern` extracts `site_id` from the file path; by default it
    matches the numeric name of the parent folder. `file_id` is a hash of the path, so it is stable
    across runs. All files are included, even empty ones and those starting with `_` or `.`.
    """
    files_df = add_file_content(list_inbox_folder(spark, folder, site_pattern), folder)
    return files_df.drop("path", "length")


def list_inbox_folder(
    spark: SparkSession, folder: str, site_pattern: str = SITE_FOLDER_PATTERN
) -> DataFrame:
    """List the same files as `read_inbox_folder`, with `path` and `length` instead of `content`."""
    return list_folder(spark, folder).selectExpr(
        "xxhash64(path) AS file_id",
        f"try_cast(regexp_extract(path, {literal(site_pattern)}) AS bigint) AS site_id",
        "substring_index(path, '/', -1) AS file_name",
        "convert_timezone('UTC', CAST(timestamp_millis(changed) AS timestamp_ntz)) AS received_at",
        "path",
        "length",
    )


def filter_files_by_kind(files_df: DataFrame, kind: str) -> DataFrame:
    """Filter files to one `kind` (`csv`, `xlsx` or `other`) by case-insensitive extension."""
    return files_df.filter(f"{FILE_KIND_EXPR} = {literal(kind)}")
