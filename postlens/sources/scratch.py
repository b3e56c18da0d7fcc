"""Intermediate tables in storage shared by all executors, so they survive executor loss."""

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from functools import cache
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from postlens.session import temporary_setting
from postlens.sources.files import NewFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchDirectory:
    """A fresh folder under `spark.checkpoint.dir`, which is discarded when the process ends at the latest."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = NewFolder(
            spark, f"{get_checkpoint_dir(spark)}/postlens-{uuid4().hex}"
        )
        atexit.register(self._discard_if_reachable)

    def path(self, name: str) -> str:
        return f"{self._folder.path}/{name}"

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, so it is computed once and downstream plans have size statistics."""
        path = self.path(uuid4().hex)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        """Delete the directory. This invalidates any DataFrame read from it."""
        atexit.unregister(self._discard_if_reachable)
        self._folder.discard()

    def _discard_if_reachable(self) -> None:
        with suppress(Py4JError, ConnectionError):
            self._folder.discard()


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[ScratchDirectory]:
    """Yield a scratch directory and delete it on exit. Results used afterwards must not depend on it."""
    scratch = ScratchDirectory(spark)
    try:
        yield scratch
    finally:
        scratch.discard()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete shuffle files when each query ends, instead of waiting for garbage collection."""
    return temporary_setting(spark, _SHUFFLE_CLEANUP, "true")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="postlens-", ignore_cleanup_errors=True)
