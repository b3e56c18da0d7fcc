"""Shared query inputs: the fixed run time, table readers, and scratch stores that leave source tables unchanged."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from postlens.operators.explorer import AnalyzedPosts
from postlens.plans import reports
from postlens.sources.scratch import ScratchDirectory
from postlens.sources.store import Store, open_tables
from postlens.sources.tables import Table

# Queries use a fixed run time instead of the system clock so that results are deterministic.
RUN_TIME = datetime(2024, 1, 31, tzinfo=UTC)


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    return open_tables(spark, folder).read(table)


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    return list(map(open_tables(spark, folder).read, tables))


def analyzed_posts(spark: SparkSession, folder: str) -> AnalyzedPosts:
    return reports.read_analyzed_posts(open_tables(spark, folder))


def create_scratch_store(spark: SparkSession, folder: str | None = None) -> Store:
    """Create a scratch store on top of the tables in `folder`, or an empty one if no folder is given."""
    return Store(
        spark,
        ScratchDirectory(spark).path("store"),
        base=open_tables(spark, folder) if folder else None,
    )


def reopen_store(store: Store) -> Store:
    """Reopen the store from its persisted state only, as after a process restart."""
    return Store(store.spark, store.root, store.base)


def table_with_actions(store: Store, table: Table, update_label: str) -> DataFrame:
    """Read a scratch store's table after one merge, with `action` set to 'inserted', 'kept' or `update_label`."""
    action_sql = f"CASE change WHEN 'insert' THEN 'inserted' WHEN 'update' THEN '{update_label}' ELSE 'kept' END"
    return store.read(table, with_change=True).selectExpr(
        "* EXCEPT (change)", f"{action_sql} AS action"
    )
