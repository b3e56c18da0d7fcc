"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from postlens.sources.store import Step
from postlens.sources.tables import Table

NOW = datetime(2024, 1, 31, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


class Stop(Exception):
    """Raised by tests to inject a failure."""


def ago(**interval) -> datetime:
    return NOW - timedelta(**interval)


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of `table`, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}),
    )


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def patch_write_failure(table: Table):
    """Return a patch that makes writes to `table` fail after the files have been written."""
    original_write = Step._write

    def write_and_fail(step: Step, target_table: Table, *args):
        result = original_write(step, target_table, *args)
        if target_table is table:
            raise Stop
        return result

    return mock.patch.object(Step, "_write", write_and_fail)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_post_id(df: DataFrame, column: str | None = None) -> dict:
    """Map each `post_id` to its row, or to its `column` value if given. Fails on duplicate post IDs."""
    records = collect_records(df)
    by_post_id = {
        row["post_id"]: row if column is None else row[column] for row in records
    }
    assert len(by_post_id) == len(records)
    return by_post_id


def make_vector(*values: float) -> list[float]:
    return [*values, *[0.0] * (300 - len(values))]


def item(
    uri: str | None, cid: str | None = "a", text: str = "some words of a post", **fields
) -> dict:
    return {"uri": uri, "cid": cid, "record": {"text": text}, **fields}


def make_page(
    fetch_id: str, page_no: int, content: list[dict] | dict | str | None, **fields
) -> dict:
    """Build a landed page record whose body comes from a list of posts, a JSON object or raw text."""
    body = {"posts": content} if isinstance(content, list) else content
    return {
        "fetch_id": fetch_id,
        "page_no": page_no,
        "endpoint": "feed.getTimeline",
        "category": "timeline",
        "fetched_at": ago(hours=1),
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **fields,
    }


@contextmanager
def session_options(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    original_options = {name: spark.conf.get(name) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_options.items():
            spark.conf.set(name, value)


def open_snapshot(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    """Copy a snapshot's tables into an in-memory DuckDB database that tests can safely modify."""
    connection = duckdb.connect()
    for path in Path(snapshot_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create(path.stem)
    return connection


def run_sql(sql: str, snapshot_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(snapshot_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to six significant digits."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        pairs = {name: (value, expected_row[name]) for name, value in row.items()}
        differences = {
            name: pair for name, pair in pairs.items() if not _is_close(*pair)
        }
        assert (
            not differences
        ), f"{differences} in the row that starts with {list(row.values())[:3]}"


def _sort_key(row: dict) -> tuple:
    exact_values, rounded_floats = [], []
    for value in row.values():
        if isinstance(value, float):
            rounded_floats.append(float(f"{value:.6g}"))
        elif not isinstance(value, list):
            exact_values.append(
                repr(value.timestamp() if isinstance(value, datetime) else value)
            )
    return exact_values, rounded_floats


def _is_close(value, wanted) -> bool:
    if isinstance(value, list) and isinstance(wanted, list):
        return len(value) == len(wanted) and all(map(_is_close, value, wanted))
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-6, abs_tol=1e-9)
    return type(value) is type(wanted) and value == wanted
