"""Connected components of an edge list, for any number of edges and any component size.

In each iteration, every task contracts a bounded partition of the edges into stars. Between iterations, a large-star
and a small-star step (Kiveris et al., 2014) merge stars across tasks. Each step is an aggregation and a join, so no
task has to collect a node's adjacency list.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import sorted_distinct
from postlens.placement import skew_join
from postlens.sources.scratch import ScratchDirectory

EDGE_SCHEMA = "node long, other long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, scratch: ScratchDirectory, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given (`node`, `other`) edges, map each non-root `node` to `root`, the smallest node in its component."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_to_stars(
            (
                (batch["node"].to_numpy(), batch["other"].to_numpy())
                for batch in batches
            ),
            links_per_task,
        )

    edges_df = scratch.materialize(edges_df.select("node", "other"))
    while True:
        n_partitions = max(1, math.ceil(edges_df.count() / links_per_task))
        stars_df = scratch.materialize(
            edges_df.repartition(n_partitions).mapInArrow(
                contract_partition, EDGE_SCHEMA
            )
        )
        if _are_disjoint_stars(stars_df):
            return stars_df.select("node", F.col("other").alias("root"))
        edges_df = scratch.materialize(
            _small_star(_large_star(stars_df, scratch), scratch)
        )


def contract_to_stars(
    edges: Iterable[tuple[np.ndarray, np.ndarray]], batch_size: int = EDGES_PER_TASK
) -> Iterator[pa.RecordBatch]:
    """Contract each batch of roughly `batch_size` edges into stars rooted at the smallest node of each component."""
    buffer, n_buffered = [], 0
    for endpoints in edges:
        buffer.append(np.stack(endpoints))
        n_buffered += len(endpoints[0])
        if n_buffered >= 2 * batch_size:
            yield _build_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _build_star_edges(np.hstack(buffer))


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union `left` with `right` in the forest `roots` and return the smallest index in each node's component."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _build_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    nodes = sorted_distinct(endpoints.ravel())
    roots = nodes[
        union_components(np.arange(len(nodes)), *np.searchsorted(nodes, endpoints))
    ]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
    )


def _are_disjoint_stars(stars_df: DataFrame) -> bool:
    """Return whether every leaf occurs exactly once and is not also the centre of a star."""
    roles_df = stars_df.selectExpr(
        "inline(array(struct(node, true), struct(other AS node, false))) AS (node, is_leaf)"
    )
    nodes_df = roles_df.groupBy("node").agg(
        (F.bool_or("is_leaf") & (F.count("*") > 1)).alias("is_shared")
    )
    return nodes_df.filter("is_shared").count() == 0


def _large_star(edges_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour or itself. Edges point from larger to smaller."""
    neighbours_df = edges_df.union(edges_df.selectExpr("other AS node", "other"))
    joined_df = skew_join(
        edges_df.selectExpr("other AS hub", "node"),
        _find_min_neighbours(neighbours_df, scratch),
        "hub",
        "degree",
    )
    return scratch.materialize(
        joined_df.selectExpr("node", "smallest AS other").distinct()
    )


def _small_star(edges_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    hubs_df = _find_min_neighbours(edges_df, scratch)
    joined_df = skew_join(
        edges_df.selectExpr("node AS hub", "other"), hubs_df, "hub", "degree"
    )
    new_edges_df = (
        joined_df.select("other", "smallest")
        .union(hubs_df.select("hub", "smallest"))
        .toDF("node", "other")
    )
    return new_edges_df.filter("node != other").distinct()


def _find_min_neighbours(edges_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    edges_by_hub = edges_df.groupBy(F.col("node").alias("hub"))
    return scratch.materialize(
        edges_by_hub.agg(F.min("other").alias("smallest"), F.count("*").alias("degree"))
    )
