"""Versioned storage for job outputs.

Each write goes to a new version folder (`<name>/v000001` and so on) and is committed by writing a
small manifest next to the data. As a result, readers never see partial output, an interrupted job
can safely be rerun, and no data is ever deleted or overwritten. The `<name>/CURRENT` file points
external tools to the latest committed version. Concurrent writes to the same output are not
supported.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarn.session import make_run_dir_path
from tarn.sources.files import FileSystem

MANIFEST_FILE = "_manifest.json"
POINTER_FILE = "CURRENT"


class InputChangedError(RuntimeError):
    """Raised when an input that saved progress depends on has changed."""


@dataclass(frozen=True)
class Format:
    """A Spark data source format and the options shared by its reader and writer."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)


_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
PARQUET = Format("parquet")
TEXT = Format("text")
MLLIB = Format("mllib")
CSV = Format("csv", _CSV_OPTIONS)
SEMICOLON_CSV = Format("csv", {**_CSV_OPTIONS, "sep": ";", "multiLine": "true"})


@dataclass(frozen=True)
class Version:
    """A committed version. `label` identifies its inputs; `state` holds writer-defined metadata."""

    path: str
    label: str
    fmt: Format
    schema: StructType
    state: dict | None


class VersionedFolder:
    """A folder of numbered versions, where `latest` is the most recently committed one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.files = FileSystem(spark, path)
        names = self.files.names(path)
        version_numbers = sorted(
            int(name[1:]) for name in names if re.fullmatch(r"v\d{6,}", name)
        )
        self.next_number = max(version_numbers, default=0) + 1
        self.latest = next(
            filter(None, map(self._finished, reversed(version_numbers))), None
        )

    def version_path(self, version_number: int) -> str:
        return f"{self.path}/v{version_number:06d}"

    def _finished(self, version_number: int) -> Version | None:
        folder = self.version_path(version_number)
        if not self.files.exists(f"{folder}/{MANIFEST_FILE}"):
            return None
        manifest = json.loads(self.files.read_text(f"{folder}/{MANIFEST_FILE}"))
        fmt = Format(manifest["format"], manifest["options"])
        schema = StructType.fromJson(manifest["schema"])
        return Version(folder, manifest["label"], fmt, schema, manifest.get("state"))

    def current(self) -> Version:
        """Return the latest committed version, or raise `FileNotFoundError` if there is none."""
        if self.latest is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self.latest

    def commit(
        self,
        write_fn: Callable[[str], dict | None],
        label: str,
        fmt: Format,
        schema: StructType,
    ) -> None:
        """Write the next version with `write_fn` and commit it, storing the return value as state."""
        path = self.version_path(self.next_number)
        self.next_number += 1
        version = Version(path, label, fmt, schema, write_fn(path))
        manifest = {
            "label": label,
            "format": fmt.name,
            "options": dict(fmt.options),
            "schema": schema.jsonValue(),
            "state": version.state,
        }
        self.files.create_text(f"{path}/{MANIFEST_FILE}", json.dumps(manifest))
        self.latest = version

    def publish(self) -> str:
        """Point the `CURRENT` file at the latest committed version and return that version's path."""
        path = self.current().path
        self.files.write_text(
            f"{self.path}/{POINTER_FILE}", f"{path.rpartition('/')[2]}\n"
        )
        return path

    def write(
        self,
        df: DataFrame,
        label: str,
        fmt: Format = PARQUET,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Write and publish `df` as the next version."""
        writer = df.write.format(fmt.name).options(**fmt.options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self.commit(writer.save, label, fmt, df.schema)
        return self.publish()

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the latest version, or `paths` if given, using its format, schema and column order."""
        version = self.current()
        reader = self.spark.read.format(version.fmt.name).options(**version.fmt.options)
        df = reader.schema(version.schema).load(
            [version.path] if paths is None else list(paths)
        )
        return (
            df
            if df.columns == version.schema.names
            else df.select(*version.schema.names)
        )


class OutputFolder:
    """The named, versioned outputs of a job.

    `path` defaults to a new folder under the session's checkpoint directory. `signature` identifies
    the job's inputs and settings: a saved stage is reused only if its signature matches.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, signature: str = ""
    ):
        self.spark = spark
        self.path = path or make_run_dir_path(spark)
        self.signature = signature

    def folder(self, name: str) -> VersionedFolder:
        """Return the versioned folder for output `name`."""
        return VersionedFolder(self.spark, f"{self.path}/{name}")

    def write(
        self,
        name: str,
        df: DataFrame,
        fmt: Format = PARQUET,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Replace result `name` with `df`, and return the folder that holds its files."""
        return self.folder(name).write(df, self.signature, fmt, partition_by)

    def write_model(self, name: str, model: MLWritable) -> str:
        """Write an MLlib model as a new version of output `name` and return its path."""
        folder = self.folder(name)
        folder.commit(model.save, self.signature, MLLIB, StructType())
        return folder.publish()

    def save(
        self,
        name: str,
        df: DataFrame,
        fmt: Format = PARQUET,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write `df` as a new version of output `name` and read it back."""
        folder = self.folder(name)
        folder.write(df, self.signature, fmt, partition_by)
        return folder.read()

    def stage(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        fmt: Format = PARQUET,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read output `name`, building and saving it first if it is missing or its signature differs."""
        folder = self.folder(name)
        if folder.latest is None or folder.latest.label != self.signature:
            folder.write(build_fn(), self.signature, fmt, partition_by)
        else:
            folder.publish()
        return folder.read()

    def note(
        self, name: str, compute_fn: Callable[[], dict[str, str]]
    ) -> dict[str, str]:
        """Return cached input metadata, computing it if it is missing or its signature differs."""
        folder = self.folder(name)
        if folder.latest is None or folder.latest.label != self.signature:
            folder.commit(lambda path: compute_fn(), self.signature, TEXT, StructType())
        return folder.current().state

    def read(self, name: str) -> DataFrame:
        """Read the latest version of output `name`."""
        return self.folder(name).read()

    def location(self, name: str) -> str:
        """Return the path of the latest version of output `name`, for use outside Spark."""
        return self.folder(name).current().path

    def depending_on(self, signature: str) -> "OutputFolder":
        """Return a copy with the same path and a new `signature`, for stages with other inputs."""
        return OutputFolder(self.spark, self.path, signature)

    def pin(self, name: str, signature: str) -> None:
        """Record the signature of input `name`; raise `InputChangedError` if it later changes."""
        filesystem = FileSystem(self.spark, self.path)
        path = f"{self.path}/_pinned/{name}"
        if not filesystem.exists(path):
            filesystem.create_text(path, signature)
        elif (pinned_signature := filesystem.read_text(path)) != signature:
            raise InputChangedError(
                f"the results in {self.path} were built from {pinned_signature}, which is now {signature}; "
                "start again in a new output folder"
            )
