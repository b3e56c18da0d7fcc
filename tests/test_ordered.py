"""Tests for running aggregates over skewed groups that are split into slices."""

import random

import pyarrow as pa
import pytest

from postlens.operators import ordered
from postlens.operators.ordered import (
    preceding_first,
    slice_skewed_groups,
    preceding_last,
    preceding_sum,
    with_preceding_aggregates,
)
from tests.helpers import collect_records


@pytest.fixture
def skewed(spark, monkeypatch):
    monkeypatch.setattr(ordered, "LEAST_ROWS_PER_SLICE", 40)
    rng = random.Random(5)
    rows = [
        {
            "key": rng.choice(["hot", "hot", "warm", None, f"key{rng.randrange(400)}"]),
            "day": rng.choice([None, 1, 2]),
            "place": position,
            "value": rng.choice([None, None, rng.randrange(100)]),
        }
        for position in range(3000)
    ]
    return rows, spark.createDataFrame(pa.Table.from_pylist(rows))


def test_sliced_aggregates_match_sequential_reference(skewed):
    rows, df = skewed
    aggregates = {
        "total": preceding_sum("value"),
        "oldest": preceding_first("value"),
        "newest": preceding_last("value"),
    }
    slices = slice_skewed_groups(df, "key", ["day", "place"])
    actual = collect_records(
        with_preceding_aggregates(df, ["key"], ["day", "place"], aggregates, slices)
    )

    expected, values_by_key = {}, {}
    for row in sorted(rows, key=lambda row: (row["day"] or 0, row["place"])):
        preceding = values_by_key.setdefault(row["key"], [])
        expected[row["place"]] = (
            sum(preceding),
            *((preceding[0], preceding[-1]) if preceding else (None, None)),
        )
        if row["value"] is not None:
            preceding.append(row["value"])
    assert len(actual) == len(rows)
    assert {
        row["place"]: (row["total"], row["oldest"], row["newest"]) for row in actual
    } == expected


def test_only_large_groups_are_sliced(skewed):
    _, df = skewed
    slice_sizes = collect_records(
        df.groupBy(
            "key", slice_skewed_groups(df, "key", ["day", "place"]).alias("slice")
        ).count()
    )
    assert max(row["count"] for row in slice_sizes) < 300
    assert {row["key"] for row in slice_sizes if row["slice"] is not None} == {
        "hot",
        "warm",
        None,
    }


def test_slicing_is_skipped_without_skew(spark):
    assert (
        slice_skewed_groups(
            spark.range(50_000).selectExpr("id AS key", "id AS place"), "key", ["place"]
        )
        is None
    )
