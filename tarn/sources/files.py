"""Small-file I/O on any Hadoop-compatible file system (local, HDFS or an object store)."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `root`, used for listings and marker files."""

    def __init__(self, spark: SparkSession, root: str):
        context = spark.sparkContext
        self._path = getattr(context._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(
            context._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of `path`, with the scheme that non-Hadoop libraries need."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def resolved_uri(self, path: str) -> str:
        """Return the URI of an existing `path` in the underlying store, resolving mount points."""
        return self._system.resolvePath(self._path(path)).toUri().toASCIIString()

    def full_name(self, path: str) -> str:
        """Return the fully qualified `path` in the format used by Spark's file sources."""
        return self._system.makeQualified(self._path(path)).toString()

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, path: str) -> int:
        """Return the total size of a file or folder in bytes."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def stamp(self, path: str) -> str:
        """Return a file signature made up of its full path, size and modification time."""
        status = self._system.getFileStatus(self._path(path))
        return f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}"

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write `text` to `path`, overwriting any existing file."""
        stream = self._system.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        self.write_text(f"{path}.draft", text)
        if not self._system.rename(self._path(f"{path}.draft"), self._path(path)):
            raise OSError(f"could not create {path}")
