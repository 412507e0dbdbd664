"""Distributed listing and reading of folders that contain very many files.

Spark's built-in file sources collect the full listing on the driver, and skip files that are empty
or whose names start with `_` or `.`. This module runs one job per level of the folder tree, and the
driver receives only a subfolder count. Tasks access storage through Arrow file systems.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tarn.functions.numbers import literal
from tarn.operators.frames import create_small_df, repartition_across_cores, union_all
from tarn.session import checkpoint_with_counts
from tarn.sources.files import FileSystem

_ENTRY_SCHEMA = "name string, is_folder boolean, length bigint, changed bigint"


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Eagerly list all files under `folder`: `path`, `length` and `changed` (mtime in epoch ms)."""
    prefix, uri = _resolve_folder_uris(spark, folder)
    path_expr = f"{literal(prefix)} || name AS path"
    return _list_files(spark, uri).selectExpr(path_expr, "length", "changed")


def add_file_content(files_df: DataFrame, folder: str) -> DataFrame:
    """Add the `content` of each `path` under `folder`, or NULL if it was deleted after listing.

    Files are read lazily, only if the query needs both the row and its `content`. If a task cannot
    access the folder itself, the job fails rather than treating every file as deleted.
    """
    prefix, uri = _resolve_folder_uris(files_df.sparkSession, folder)

    @arrow_udf("binary")
    def read_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for path in (path for paths in batches for path in paths.to_pylist()):
            yield pa.array(
                [_read_file_bytes(filesystem, root, path.removeprefix(prefix))],
                pa.binary(),
            )

    return repartition_across_cores(files_df, ["path"]).withColumn(
        "content", read_content("path")
    )


def _resolve_folder_uris(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Return the fully qualified Spark path and the Arrow-compatible URI of `folder`."""
    filesystem = FileSystem(spark, folder)
    return filesystem.full_name(folder), re.sub(
        r"^s3[an]:", "s3:", filesystem.resolved_uri(folder)
    )


def _read_file_bytes(
    filesystem: fs.FileSystem, root: str, relative_path: str
) -> bytes | None:
    try:
        with filesystem.open_input_file(root + relative_path) as source:
            return source.read()
    except FileNotFoundError:
        if filesystem.get_file_info(root).type == fs.FileType.NotFound:
            raise
        return None


def _list_files(spark: SparkSession, uri: str) -> DataFrame:
    """List the files under `uri` breadth-first, with `name` as the path relative to `uri`."""

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for folder in (name for batch in batches for name in batch["name"].to_pylist()):
            entries = [
                {
                    "name": f"{folder}/{entry.base_name}",
                    "is_folder": not entry.is_file,
                    "length": entry.size or 0,
                    "changed": (entry.mtime_ns or 0) // 1_000_000,
                }
                for entry in filesystem.get_file_info(fs.FileSelector(root + folder))
                if entry.type in (fs.FileType.File, fs.FileType.Directory)
            ]
            if entries:
                yield pa.RecordBatch.from_pylist(entries)

    folders_df = create_small_df(spark, [("",)], "name string")
    n_folders = 1
    level_dfs = []
    while n_folders:
        level_df, n_folders = checkpoint_with_counts(
            folders_df.mapInArrow(list_entries, _ENTRY_SCHEMA), "is_folder"
        )
        level_dfs.append(level_df)
        folders_df = repartition_across_cores(
            level_df.filter("is_folder").select("name"), ["name"]
        )
    return union_all(level_dfs).filter("NOT is_folder")
