"""Path utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

from podtally.errors import PodtallyError


class Location:
    """A file or directory path with operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_finished(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def values(self, prefix: str) -> list[str]:
        """Return the suffixes of entry names starting with ``prefix``, such as partition values."""
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def has_files(self) -> bool:
        """Return whether this directory tree contains a non-hidden file that Spark would read."""
        fs, path = self._resolve()
        file_iterator = fs.listFiles(path, True) if fs.exists(path) else None
        while file_iterator and file_iterator.hasNext():
            if not file_iterator.next().getPath().getName().startswith(("_", ".")):
                return True
        return False

    def matches(self) -> list[str]:
        """Expand this path as a glob and return the fully qualified URIs."""
        fs, path = self._resolve()
        return [status.getPath().toString() for status in fs.globStatus(path) or ()]

    def read_text(self) -> str:
        """Read a small file into a string."""
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def replace_text(self, text: str) -> None:
        """Atomically replace the contents of a small file."""
        temp_file = Location(self.spark, f"{self.path}.draft")
        fs, path = temp_file._resolve()
        # Skip the checksum sidecar, which cannot be renamed atomically with the file.
        if is_local := fs.getUri().getScheme() == "file":
            fs = fs.getRawFileSystem()
        with closing(fs.create(path, True)) as stream:
            stream.write(text.encode())
        # A local rename overwrites its target. Other file systems need an explicit option.
        if not (is_local and fs.rename(path, self._resolve()[1])):
            temp_file.publish_as(self)

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def write_empty_file(self) -> None:
        fs, path = self._resolve()
        fs.create(path, True).close()

    def publish_as(self, target: "Location") -> None:
        """Atomically rename this completed file to ``target``, overwriting any existing file."""
        fs, path = self._resolve()
        _, target_path = target._resolve()
        if not fs.exists(target_path) and fs.rename(path, target_path):
            return
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(fs.makeQualified(path), fs.makeQualified(target_path), options)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class WorkFolder(Location):
    """A uniquely named temporary directory under ``parent``.

    It is deleted when its ``with`` block ends, or otherwise on application exit. This package
    deletes no other directories.
    """

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        fs, path = self._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def __enter__(self) -> "WorkFolder":
        return self

    def __exit__(self, *exc_info) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def claim_output_path(spark: SparkSession, output_root: str, name: str) -> str:
    """Reserve and return ``<output_root>/<name>`` for a result that reruns may overwrite.

    The first run writes a marker file next to it. A non-empty directory without a marker raises
    ``PodtallyError`` to avoid overwriting unrelated data.
    """
    output_dir = Location(spark, output_root)
    result = output_dir / name
    marker = output_dir / f".podtally-{name}"
    if not marker.exists():
        if result.names():
            raise PodtallyError(f"{result.path} holds files that no earlier run wrote.")
        marker.write_empty_file()
    return result.path
