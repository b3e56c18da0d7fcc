"""Versioned Parquet storage for the jobs' tables.

A job only writes new directories, and commits them atomically as one step by creating an empty marker file:

    ROOT/TABLE/step=N/kind=full       the full table as of step N, together with any `kind=kept`
    ROOT/TABLE/step=N/kind=compacted  the full table, unchanged; clean posts are partitioned by `created_day=D`
    ROOT/TABLE/step=N/kind=added      rows with new keys
    ROOT/TABLE/step=N/kind=changes    rows whose `change` is 'insert', 'update' or 'delete'
    ROOT/_steps/N-NAME                commit marker for step N
    ROOT/_buckets-B                   the post tables have B buckets

Readers only see committed steps, so a failed run leaves every table unchanged, and a daily run writes
its batch instead of the full table. If two steps modify a table concurrently, the second to commit fails
with `WriteConflictError`; see `publishing`.
"""

from __future__ import annotations

import logging
import random
import re
import threading
import time
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import count
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.times import to_utc, utc_day
from postlens.placement import MAX_BROADCAST_ROWS, broadcast_if_small
from postlens.sources import files
from postlens.sources.buckets import read_bucketed, write_bucketed
from postlens.sources.publishing import (
    WriteConflictError,
    get_process_lock,
    sole_publisher,
)
from postlens.sources.snapshot import Snapshot
from postlens.sources.tables import POST_TABLES, POSTS_CLEAN, Table

log = logging.getLogger(__name__)

type Tables = Snapshot | Store
type Period = tuple[date | None, date | None]

_PART_PATH = re.compile(r"/step=(\d+)/kind=(\w+)$")
_FULL_TABLE_KINDS = ("full", "compacted")
_COPIED_KINDS = ("kept", "compacted")
_METADATA_COLUMNS = {"change": "string", "step": "bigint", "kind": "string"}
_IS_NOT_DELETED = "NOT change <=> 'delete'"
_ANY_DAY = -(
    2**31
)  # Sentinel `created_day` (normally days since the epoch) for files not partitioned by day.
_MAX_PARTS = 64
_MAX_ATTEMPTS = 20


@dataclass(frozen=True)
class WriteResult:
    """The result of a table write: the row count and the written rows, read back from their files."""

    count: int
    rows: DataFrame


@dataclass(frozen=True, order=True)
class _Part:
    step: int
    kind: str
    path: str


def open_tables(spark: SparkSession, path: str) -> Tables:
    """Open `path` as a store if it has a `_steps` directory, otherwise as a snapshot."""
    return (
        Store(spark, path)
        if files.exists(spark, f"{path}/_steps")
        else Snapshot(spark, path)
    )


class Store:
    """Versioned tables under `root`. An optional `base` supplies their initial rows, which are read in place."""

    def __init__(self, spark: SparkSession, root: str, base: Tables | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.base = base
        markers = files.glob_paths(spark, f"{self.root}/_buckets-*")
        self.n_buckets = int(markers[0].rpartition("-")[2]) if markers else None
        self._numbering = threading.Lock()
        self._last_number = 0
        self._n_replaced: dict[tuple[_Part, ...], int] = {}

    @classmethod
    def bucketed(cls, spark: SparkSession, root: str, n_buckets: int) -> Store:
        """Create a store whose post tables are bucketed by post ID, so they can be joined without a shuffle.

        The bucket count cannot be changed later and limits join parallelism. Aim for about 1 GB of posts per bucket.
        """
        store = cls(spark, root)
        if store.n_buckets != n_buckets:
            if store.n_buckets or store.finished_steps():
                raise ValueError(f"{root} already holds a store with another layout.")
            files.touch(spark, f"{root}/_buckets-{n_buckets:d}")
        return cls(spark, root)

    def read(
        self,
        table: Table,
        *,
        before: int | None = None,
        with_change: bool = False,
        created: Period = (None, None),
    ) -> DataFrame:
        """Read the current table, or its state prior to step `before`. A missing table reads as empty.

        `with_change` adds each row's `change` type, which is null unless a merge in this store wrote the row.
        `created` prunes day partitions outside that creation date range; it does not filter individual rows.
        """
        steps = {
            number
            for number in self.finished_steps()
            if before is None or number < before
        }
        rows = self._current_rows(table, steps, created)
        return rows if with_change else rows.drop("change")

    def appended(self, table: Table, after: int = 0, **extra_columns: str) -> DataFrame:
        """Return all rows appended after the given step, including extra columns of the given SQL types."""
        parts = [
            part
            for part in self._parts(table, self.finished_steps())
            if part.kind == "added"
        ]
        return self._scan(
            table, [part for part in parts if part.step > after], **extra_columns
        ).drop(*_METADATA_COLUMNS)

    def written_by(self, step: int, table: Table) -> DataFrame:
        """Return the rows inserted or replaced by the given step."""
        parts = [
            part
            for part in self._parts(table, {step})
            if part.kind not in _COPIED_KINDS
        ]
        return self._scan(table, parts).filter(_IS_NOT_DELETED).drop(*_METADATA_COLUMNS)

    def deleted_by(self, step: int, table: Table) -> DataFrame:
        """Return the keys deleted by the given step."""
        parts = [part for part in self._parts(table, {step}) if part.kind == "changes"]
        return self._scan(table, parts).filter("change = 'delete'").select(*table.key)

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return bool(self.versions(table)) or self._in_base(table)

    def versions(self, table: Table) -> list[int]:
        """Return the numbers of the committed steps that wrote to the table, oldest first."""
        return sorted({part.step for part in self._parts(table, self.finished_steps())})

    def changing_steps(self, table: Table) -> dict[int, str]:
        """Return the `finished_steps` that changed the table's data, which excludes compactions."""
        steps = self.finished_steps()
        return {
            part.step: steps[part.step]
            for part in self._parts(table, steps)
            if part.kind != "compacted"
        }

    def finished_steps(self) -> dict[int, str]:
        """Return a mapping of step number to name for all committed steps, oldest first."""
        markers = [
            path.rpartition("/")[2]
            for path in files.glob_paths(self.spark, f"{self.root}/_steps/*-*")
        ]
        steps = (marker.split("-", 1) for marker in markers)
        return dict(sorted((int(number), unquote(name)) for number, name in steps))

    def is_bucketed(self, table: Table) -> bool:
        return self.n_buckets is not None and table in POST_TABLES

    @contextmanager
    def step(self, name: str) -> Iterator[Step]:
        """Open a step that commits writes to any number of tables atomically. A step with no writes is not recorded."""
        steps_at_start = self.finished_steps()
        step = Step(self, self._next_number(steps_at_start))
        yield step
        if step.has_written:
            with sole_publisher(
                self.spark, self.root, [table.name for table in step.exclusive_tables]
            ):
                new_steps = self.finished_steps().keys() - steps_at_start.keys()
                if conflicts := [
                    table.name
                    for table in step.exclusive_tables
                    if self._parts(table, new_steps)
                ]:
                    raise WriteConflictError(
                        f"Another job wrote {', '.join(conflicts)} during '{name}'; run it again."
                    )
                files.touch(
                    self.spark,
                    f"{self.root}/_steps/{step.number}-{quote(name, safe='')}",
                )

    def in_turn[Result](self, name: str, write_fn: Callable[[Step], Result]) -> Result:
        """Run `write_fn` as a step under a process-local lock, retrying with random backoff on write conflicts."""
        for attempt in count(1):
            try:
                with get_process_lock(self.root, "turn"), self.step(name) as step:
                    return write_fn(step)
            except WriteConflictError:
                if attempt == _MAX_ATTEMPTS:
                    raise
                time.sleep(random.uniform(0, attempt))

    def compact(self, table: Table) -> None:
        """Compact a table into one directory, so reads need no join and open fewer files."""
        self.in_turn(f"compact {table.name}", lambda step: step.compact(table))

    def needs_compaction(self, table: Table) -> bool:
        """Return whether the table spans too many directories or has too many updates and deletes to broadcast."""
        parts = _parts_since_full_write(self._parts(table, self.finished_steps()))
        return (
            len(parts) > _MAX_PARTS
            or self._replacements(table, parts)[1] > MAX_BROADCAST_ROWS
        )

    def _next_number(self, committed_steps: Collection[int]) -> int:
        # Step numbers are timestamp-based, so a retry never collides with the directories of an aborted attempt.
        with self._numbering:
            self._last_number = 1 + max(
                time.time_ns() // 1000, self._last_number, *committed_steps
            )
            return self._last_number

    def _in_base(self, table: Table) -> bool:
        return self.base is not None and self.base.exists(table)

    def _parts(self, table: Table, steps: Collection[int]) -> list[_Part]:
        paths = (
            files.glob_paths(self.spark, f"{self.root}/{table.name}/step=*/kind=*")
            if steps
            else []
        )
        parts = (
            _Part(int(match[1]), match[2], match.string)
            for match in map(_PART_PATH.search, paths)
        )
        return sorted(part for part in parts if part.step in steps)

    def _current_rows(
        self, table: Table, steps: Collection[int], created: Period = (None, None)
    ) -> DataFrame:
        """Return the table's state after applying the given steps, including the `change` column."""
        parts = _parts_since_full_write(self._parts(table, steps))
        rows = self._scan(table, parts, created)
        if not any(part.kind in _FULL_TABLE_KINDS for part in parts) and self._in_base(
            table
        ):
            rows = (
                self.base.read(table)
                .selectExpr("*", "0L AS step")
                .unionByName(rows, allowMissingColumns=True)
            )
        replacements, n_replaced = self._replacements(table, parts)
        if n_replaced:
            rows = _anti_join_on_key(
                rows.filter(_IS_NOT_DELETED),
                replacements,
                n_replaced,
                table,
                only_if_later=True,
            )
        return rows.drop("step", "kind")

    def _replacements(
        self, table: Table, parts: list[_Part]
    ) -> tuple[DataFrame | None, int]:
        """Return the updates and deletes in `parts` and their count. Parts are immutable, so the count is cached."""
        if not (
            change_parts := tuple(part for part in parts if part.kind == "changes")
        ):
            return None, 0
        rows = self._scan(table, list(change_parts)).filter("change <> 'insert'")
        if change_parts not in self._n_replaced:
            self._n_replaced[change_parts] = rows.count()
        return rows, self._n_replaced[change_parts]

    def _scan(
        self,
        table: Table,
        parts: list[_Part],
        created: Period = (None, None),
        **extra: str,
    ) -> DataFrame:
        scan_table = Table(
            table.name,
            {**table.columns, **extra, **_METADATA_COLUMNS, "created_day": "int"},
        )
        table_path = f"{self.root}/{table.name}"
        day_paths = {part: self._days(table, part) for part in parts}
        if not parts:
            rows = scan_table.empty(self.spark)
        elif self.is_bucketed(table):
            locations = {
                part: paths_by_day or {_ANY_DAY: part.path}
                for part, paths_by_day in day_paths.items()
            }
            partitions = {
                (part.step, part.kind, day): path
                for part in parts
                for day, path in locations[part].items()
            }
            rows = read_bucketed(
                self.spark, table_path, scan_table.ddl, self.n_buckets, partitions
            )
        else:
            # Spark requires all paths in a scan to have the same partition depth.
            path_groups = (
                [part.path for part in parts if bool(day_paths[part]) == by_day]
                for by_day in (False, True)
            )
            reader = self.spark.read.schema(scan_table.ddl).option(
                "basePath", table_path
            )
            rows = reduce(
                DataFrame.unionByName,
                [reader.parquet(*paths) for paths in path_groups if paths],
            )
        if any(day_paths.values()) and any(created):
            rows = rows.filter(_build_partition_filter(created))
        return rows.drop("created_day")

    def _days(self, table: Table, part: _Part) -> dict[int, str]:
        paths = (
            files.glob_paths(self.spark, f"{part.path}/created_day=*")
            if _is_partitioned_by_day(table, part.kind)
            else []
        )
        return {int(path.rpartition("=")[2]): path for path in paths}


class Step:
    """A transaction for one job run, with at most one write per table. See `Store.step`."""

    def __init__(self, store: Store, number: int):
        self.store = store
        self.number = number
        self.has_written = False
        self.exclusive_tables: set[Table] = set()

    def read(self, table: Table) -> DataFrame:
        """Read the table, including this step's uncommitted writes."""
        return self.store._current_rows(
            table, {*self.store.finished_steps(), self.number}
        ).drop("change")

    def replace(self, table: Table, rows: DataFrame) -> WriteResult:
        """Overwrite the table with `rows`, which may be empty."""
        return self._write(table, "full", table.validated(rows))

    def append(
        self, table: Table, rows: DataFrame, extra_columns: tuple[str, ...] = ()
    ) -> WriteResult:
        """Append rows, whose keys must be new. `extra_columns` are stored but are not part of the table schema."""
        return self._write(table, "added", table.validated(rows, extra_columns))

    def merge(self, table: Table, changes: DataFrame) -> WriteResult:
        """Apply a change set with one row per key, where `change` is 'insert', 'update' or 'delete'.

        'insert' requires a new key, which lets readers skip a lookup. 'update' and 'delete' are valid for any key.
        """
        return self._write(table, "changes", table.validated(changes, ("change",)))

    def upsert(self, table: Table, rows: DataFrame) -> WriteResult:
        """Insert or replace one row per key, without reading the table."""
        return self.merge(table, rows.selectExpr("*", "'update' AS change"))

    def delete(self, table: Table, rows: DataFrame) -> WriteResult:
        """Delete rows by writing tombstones that retain only the key and required columns."""
        tombstones = table.conform(
            rows.select(*dict.fromkeys(table.key + table.required))
        )
        return self.merge(table, tombstones.selectExpr("*", "'delete' AS change"))

    def rewrite(self, table: Table, rows: DataFrame) -> WriteResult:
        """Upsert with copy-on-write, for when most rows change. Unchanged rows are copied, so reads need no join."""
        existing = self.read(table)
        anti_join = (
            _anti_join_wide_rows if "embedding" in table.columns else _anti_join_on_key
        )
        result = self.replace(table, rows)
        self._write(
            table, "kept", anti_join(existing, result.rows, result.count, table)
        )
        return result

    def compact(self, table: Table) -> WriteResult:
        """Write a compacted copy of the table without changing its data."""
        return self._write(table, "compacted", self.read(table))

    def _write(self, table: Table, kind: str, rows: DataFrame) -> WriteResult:
        spark = self.store.spark
        output_dir = files.NewFolder(
            spark, f"{self.store.root}/{table.name}/step={self.number}/kind={kind}"
        )
        partition_cols = ["created_day"] if _is_partitioned_by_day(table, kind) else []
        day = F.coalesce(F.unix_date(utc_day("created_at")), F.lit(_ANY_DAY))
        output = rows.withColumn("created_day", day) if partition_cols else rows
        if self.store.is_bucketed(table):
            write_bucketed(
                output, output_dir.path, self.store.n_buckets, partition_cols
            )
        else:
            (
                output.hint("rebalance", *partition_cols) if partition_cols else rows
            ).write.parquet(output_dir.path, partitionBy=partition_cols)
        written = (
            spark.read.schema(rows.schema).parquet(output_dir.path).drop("created_day")
        )
        n_rows = written.count()
        log.info("%s: %d rows written (%s)", table.name, n_rows, kind)
        if n_rows == 0 and kind not in _FULL_TABLE_KINDS:
            output_dir.discard()
            return WriteResult(0, written.limit(0))
        self.has_written = True
        if table.key or kind != "added":
            self.exclusive_tables.add(table)
        return WriteResult(n_rows, written)


def _parts_since_full_write(parts: list[_Part]) -> list[_Part]:
    last_full_step = max(
        (part.step for part in parts if part.kind in _FULL_TABLE_KINDS), default=0
    )
    return [part for part in parts if part.step >= last_full_step]


def _is_partitioned_by_day(table: Table, kind: str) -> bool:
    """Return True for compacted clean posts, which span all days. For daily batches, file statistics are enough."""
    return table is POSTS_CLEAN and kind == "compacted"


def _build_partition_filter(period: Period) -> Column:
    day = F.coalesce("created_day", F.lit(_ANY_DAY))
    start, end = (
        day if bound is None else F.lit((to_utc(bound).date() - date(1970, 1, 1)).days)
        for bound in period
    )
    return (day == _ANY_DAY) | day.between(start, end)


def _anti_join_wide_rows(
    rows: DataFrame, newer: DataFrame, n_newer: int, table: Table
) -> DataFrame:
    """Like `_anti_join_on_key`, for wide rows when few remain. Joins keys first to avoid shuffling dropped rows."""
    if n_newer <= MAX_BROADCAST_ROWS:
        return _anti_join_on_key(rows, newer, n_newer, table)
    unmatched_keys = _anti_join_on_key(rows.select(*table.key), newer, n_newer, table)
    join_keys = unmatched_keys.selectExpr(
        *[f"{name} AS left_{name}" for name in table.key]
    )
    join_condition = F.expr(
        " AND ".join(f"{name} <=> left_{name}" for name in table.key)
    )
    return rows.join(broadcast_if_small(join_keys), join_condition, "left_semi")


def _anti_join_on_key(
    rows: DataFrame,
    newer: DataFrame,
    n_newer: int,
    table: Table,
    *,
    only_if_later: bool = False,
) -> DataFrame:
    """Return the rows whose key is not in `newer`. With `only_if_later`, only matches from a later `step` count."""
    operators = {name: "=" if name in table.required else "<=>" for name in table.key}
    if only_if_later:
        operators["step"] = "<"
    join_keys = newer.selectExpr(*[f"{name} AS newer_{name}" for name in operators])
    join_condition = F.expr(
        " AND ".join(f"{name} {op} newer_{name}" for name, op in operators.items())
    )
    return rows.join(
        broadcast_if_small(join_keys, n_newer), join_condition, "left_anti"
    )
