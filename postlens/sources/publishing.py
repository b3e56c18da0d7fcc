"""Locking that prevents two writers from publishing changes to the same table concurrently."""

import threading
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from postlens.sources import files

_LOCK_NOTICE_SECONDS = 60  # Publishing takes only a few file operations, so an older lock is from a crashed writer.

_locks: dict[tuple[str, str], threading.RLock] = {}


class WriteConflictError(RuntimeError):
    """Raised when another job modified a table concurrently. No changes from this step were published."""


def get_process_lock(root: str, purpose: str) -> threading.RLock:
    """Return the process-wide lock for the given store and purpose."""
    return _locks.setdefault((root, purpose), threading.RLock())


@contextmanager
def sole_publisher(
    spark: SparkSession, root: str, tables: Sequence[str]
) -> Iterator[None]:
    """Lock `tables`. Lock files are written before checking for conflicts, so two writers cannot both proceed."""
    with get_process_lock(root, "publishing"):
        lock_dir = files.NewFolder(
            spark, f"{root}/_publishing/{int(time.time())}-{uuid4().hex}"
        )
        try:
            for table in tables:
                files.touch(spark, f"{lock_dir.path}/{table}")
            for path in files.glob_paths(spark, f"{root}/_publishing/*/*"):
                *_, lock_id, table = path.split("/")
                is_active = (
                    int(lock_id.partition("-")[0]) > time.time() - _LOCK_NOTICE_SECONDS
                )
                if (
                    table in tables
                    and is_active
                    and not lock_dir.path.endswith(lock_id)
                ):
                    raise WriteConflictError(
                        f"Another job is publishing {table}; run this one again."
                    )
            yield
        finally:
            lock_dir.discard()
