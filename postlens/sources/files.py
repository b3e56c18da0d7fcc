"""Path utilities for any file system available through Spark's Hadoop configuration."""

import re
from contextlib import closing

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path for Python workers, which cannot use the Hadoop API."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def get_parquet_stats(df: DataFrame, max_files: int) -> list[tuple[int, int]]:
    """Return the byte size and row group count of each Parquet input file, or [] if there are over `max_files`."""
    # `DataFrame.inputFiles` fetches each name from the JVM separately, which takes minutes for a large table.
    uris = df._jdf.inputFiles()
    if len(uris) > max_files:
        return []
    return [
        _get_parquet_file_stats(df.sparkSession, uri)
        for uri in uris
        if uri.endswith(".parquet")
    ]


def _get_parquet_file_stats(spark: SparkSession, uri: str) -> tuple[int, int]:
    filesystem, hadoop_path = _resolve_hadoop_path(
        spark, _get_jvm_class(spark, "java.net.URI")(uri)
    )
    reader_class = _get_jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(reader_class.open(filesystem.getConf(), hadoop_path)) as reader:
        return (
            filesystem.getFileStatus(hadoop_path).getLen(),
            reader.getRowGroups().size(),
        )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fails if it exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.create(hadoop_path, False).close()


class NewFolder:
    """A directory that must not exist yet, so that a run only ever deletes directories it created."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _resolve_hadoop_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)

    def discard(self) -> None:
        self._system.delete(self._location, True)
