"""File metadata via the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

import posixpath
from collections import defaultdict
from collections.abc import Iterator
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory on any file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(self._settings)

    def has(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists under this directory."""
        return self._files.exists(self._path.suffix(f"/{relative_path}"))

    def matching(self, pattern: str) -> Iterator[str]:
        """Yield the names of this directory's direct children that match a glob pattern, in descending order."""
        statuses = self._files.globStatus(self._path.suffix(f"/{pattern}")) or ()
        for index in reversed(range(len(statuses))):
            yield statuses[index].getPath().getName()

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, failing if it already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Read the whole file as text. Intended for small files."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def qualified(self) -> str:
        """Return the fully qualified path with its scheme, matching how Spark reports file paths."""
        return self._files.makeQualified(self._path).toString()

    def parquet_columns(self) -> list[str]:
        """Read column names from one Parquet file's footer without a Spark job, or return ``[]`` if there are no files."""
        statuses = self._files.listStatusIterator(self._path)
        while statuses.hasNext():
            status = statuses.next()
            if status.isFile() and not status.getPath().getName().startswith(
                ("_", ".")
            ):
                reader = getattr(
                    self._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
                )
                schema = (
                    reader.readFooter(self._settings, status)
                    .getFileMetaData()
                    .getSchema()
                )
                return [
                    schema.getFieldName(index)
                    for index in range(schema.getFieldCount())
                ]
        return []


def scanned_bytes(rows: DataFrame) -> int:
    """Estimate the size of the input files of ``rows``. A directory with several input files is counted in full."""
    files_by_dir = defaultdict(list)
    for file in map(unquote, rows.inputFiles()):
        files_by_dir[posixpath.dirname(file)].append(file)
    paths = (
        files[0] if len(files) == 1 else directory
        for directory, files in files_by_dir.items()
    )
    return sum(Location(rows.sparkSession, path).size() for path in paths)
