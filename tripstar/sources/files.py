"""File system utilities that Spark's readers and writers don't provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Return a stream reader for all new files, with at most ``max_files`` per micro-batch.

    By default Spark ignores files modified more than a week before the newest one, which
    could skip backfill files that are moved into the source folder.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune the session for many small files, without overriding explicit settings.

    By default Spark lists each path in a separate task and packs scan partitions as if every
    file were at least 4 MB.
    """
    listing_parallelism = 2 * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
        "spark.sql.files.openCostInBytes": "64k",
    }
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class SharedPath:
    """A path on any Hadoop-compatible file system configured for the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.path = self._new_path(path)
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self.file_system.makeQualified(self.path).toString()

    def uri(self) -> str:
        """Return the absolute path, URL-encoded to match the input file paths Spark reports."""
        return self.file_system.makeQualified(self.path).toUri().toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self.file_system.exists(self.path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self.file_system.isFile(self.path)

    def names(self) -> list[str]:
        """Return the entry names in the folder, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.path)
        ]

    def hidden_entries(self) -> list[str]:
        """Recursively list the URIs of hidden entries that Spark ignores under a folder or glob.

        Excludes the ``_SUCCESS`` markers and ``.crc`` checksums that Spark itself writes.
        """
        hidden_uris, pattern = [], self.path
        while self.file_system.globStatus(pattern):
            for entry in (
                self.file_system.globStatus(self._new_path(pattern, "[._]*")) or []
            ):
                name = entry.getPath().getName()
                is_partition = name.startswith("_") and "=" in name
                if not (is_partition or name == "_SUCCESS" or name.endswith(".crc")):
                    hidden_uris.append(entry.getPath().toUri().toString())
            pattern = self._new_path(pattern, "[^._]*")
        return hidden_uris

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self.file_system.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small file, raising ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self.path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self.file_system.rename(temp_path, self.path):
            raise FileExistsError(self.absolute())
