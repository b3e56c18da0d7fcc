"""Binary file I/O from within Spark tasks, on any file system that PyArrow supports.

Each task emits rows describing its file, which Spark commits as the folder's manifest. Readers only open files listed
in the manifest, so orphaned output from failed or duplicate task attempts is never read.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from postlens.sources import files


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI as resolved by Spark, percent-encoded for PyArrow."""
    return quote(files.qualify_path(spark, folder), safe="/:@")


def resolve_new_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the URI for a new folder, raising `FileExistsError` if it already exists."""
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    return resolve_folder_uri(spark, folder)


def commit_manifest(manifest_df: DataFrame, folder: str) -> DataFrame:
    """Write the folder's manifest as Parquet and read it back."""
    manifest_df.write.parquet(f"{folder}/manifest")
    return read_manifest(manifest_df.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


@contextmanager
def task_file(uri: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Create a file unique to the current task attempt and yield its URI and output stream."""
    file_name = (
        f"tokens-{TaskContext.get().partitionId():06d}-{uuid4().hex[:12]}{suffix}"
    )
    filesystem, folder = files.resolve_arrow_path(uri)
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        f"{folder}/{file_name}", compression=None
    ) as stream:
        yield f"{uri}/{file_name}", stream


def read_range(uri: str, offset: int, n_bytes: int) -> pa.Buffer:
    """Read a byte range from a file. Locally mounted files are memory-mapped, so only accessed pages are loaded."""
    filesystem, path = files.resolve_arrow_path(uri)
    open_file = (
        pa.memory_map if urlsplit(uri).scheme == "file" else filesystem.open_input_file
    )
    with open_file(path) as source:
        source.seek(offset)
        data = source.read_buffer(n_bytes)
    if data.size != n_bytes:
        raise OSError(f"{uri} ends before byte {offset + n_bytes}.")
    return data
