"""Hamming-distance self-join using a Gray-order hierarchical index (based on Tang et al., 2015).

Fingerprints that are adjacent in Gray order share most of their leading bits. Each index node covers a contiguous
range of fingerprints and stores, as a masked pattern, their common bits that no ancestor already stores. A search
accumulates mismatches against these patterns as it descends, and prunes a subtree once they exceed the threshold.

The sorted fingerprints are range-partitioned into pages of bounded size. The index levels above the pages are
DataFrames, which Spark traverses to find candidate page pairs. Tasks build and search the levels within a page.

Fingerprints within distance `d` differ in at most `d // 2` bits in one of their halves. Each is therefore indexed
twice, once with each half leading, and a search allows only that many mismatches in the leading half. For the typical
`d` of 3, this keeps the number of candidates per page logarithmic in the page count.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.components import EDGE_SCHEMA, contract_to_stars
from postlens.placement import broadcast_if_small, target_parallelism
from postlens.sources.scratch import ScratchDirectory

FINGERPRINTS_PER_PAGE = 200_000

_TABLE_FAN_OUT = 64
_PAGE_FAN_OUT = 4
_VISITS_PER_BATCH = 1 << 14


def find_near_duplicate_edges(
    nodes: DataFrame,
    max_distance: int,
    scratch: ScratchDirectory,
    page_size: int = FINGERPRINTS_PER_PAGE,
) -> DataFrame:
    """Return edges with the same connected components as the graph of all `node` pairs within `max_distance`.

    The fingerprints in the `bits` column must be distinct.
    """
    n_pages = max(
        target_parallelism(nodes.sparkSession), math.ceil(2 * nodes.count() / page_size)
    )
    pages = scratch.materialize(_build_pages(nodes, n_pages))
    pairs = scratch.materialize(
        _find_candidate_page_pairs(pages, n_pages, max_distance)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return contract_to_stars(_search_pages(batches, max_distance))

    probes = pages.selectExpr("turn", "page AS probe", "bits", "nodes")
    probes = probes.join(broadcast_if_small(pairs), ["turn", "probe"])
    by_page = probes.repartition(n_pages, "turn", "page").sortWithinPartitions(
        "turn", "page", F.desc("probe")
    )
    return by_page.mapInArrow(search_partition, EDGE_SCHEMA)


def _build_pages(nodes: DataFrame, n_pages: int) -> DataFrame:
    """Range-partition fingerprints by Gray rank into pages, with their bitwise AND (`in_all`) and OR (`in_any`)."""
    swapped_halves = "shiftleft(bits, 32) | shiftrightunsigned(bits, 32)"
    ranked = nodes.selectExpr(
        "node", f"posexplode(array(bits, {swapped_halves})) AS (turn, bits)"
    )
    ranked = ranked.withColumn("rank", F.col("bits"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    unsigned_order = ranked.withColumn("rank", F.expr("rank ^ shiftleft(1L, 63)"))
    return (
        unsigned_order.repartitionByRange(n_pages, "turn", "rank")
        .withColumn("page", F.spark_partition_id())
        .groupBy("turn", "page")
        .agg(
            F.bit_and("bits").alias("in_all"),
            F.bit_or("bits").alias("in_any"),
            F.sort_array(F.collect_list(F.struct("rank", "bits", "node"))).alias("run"),
        )
        .selectExpr(
            "turn", "page", "in_all", "in_any", "run.bits AS bits", "run.node AS nodes"
        )
    )


def _find_candidate_page_pairs(
    pages: DataFrame, n_pages: int, max_distance: int
) -> DataFrame:
    """Traverse both indexes top-down to find page pairs (`probe <= page`) whose patterns are within the threshold."""
    spans = [1]
    while spans[-1] * _TABLE_FAN_OUT < n_pages:
        spans.append(spans[-1] * _TABLE_FAN_OUT)
    diff_bits = "(page_all & ~probe_any) | (probe_all & ~page_any)"
    within_distance = (
        f"bit_count({diff_bits}) <= {max_distance:d} "
        f"AND bit_count(shiftrightunsigned({diff_bits}, 32)) <= {max_distance // 2:d}"
    )
    pairs = pages.sparkSession.range(2).selectExpr(
        "int(id) AS turn", "0L AS page", "0L AS probe"
    )
    for span in reversed(spans):
        level = pages.groupBy("turn", F.expr(f"page div {span}").alias("child"))
        level = level.agg(F.bit_and("in_all"), F.bit_or("in_any")).selectExpr(
            "*", f"child div {_TABLE_FAN_OUT}"
        )
        for side in ("page", "probe"):
            children = level.toDF(
                "turn", f"{side}_child", f"{side}_all", f"{side}_any", side
            )
            pairs = pairs.join(
                broadcast_if_small(children, n_pages // span + 2), ["turn", side]
            )
        pairs = pairs.filter(f"probe_child <= page_child AND {within_distance}")
        pairs = pairs.selectExpr("turn", "page_child AS page", "probe_child AS probe")
        pairs = pairs.repartition(math.ceil(n_pages / max(span, _TABLE_FAN_OUT)))
    return pairs


def _search_pages(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index and probe each page, yielding matching node pairs. A page's own row must precede its other probes."""
    for batch in batches:
        for page, probe, bits, nodes in zip(
            *batch.select(["page", "probe", "bits", "nodes"]).columns, strict=True
        ):
            bits = bits.values.to_numpy().view(np.uint64)
            nodes = nodes.values.to_numpy()
            if page.as_py() == probe.as_py():
                index, indexed_nodes = PageIndex(bits), nodes
            for query_idx, match_idx in index.search(bits, max_distance):
                is_distinct = nodes[query_idx] != indexed_nodes[match_idx]
                yield nodes[query_idx[is_distinct]], indexed_nodes[
                    match_idx[is_distinct]
                ]


class PageIndex:
    """In-memory tree of masked bit patterns over fingerprints sorted by Gray rank."""

    def __init__(self, fingerprints: np.ndarray):
        self._size = len(fingerprints)
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        and_bits = or_bits = fingerprints
        while not self._levels or len(and_bits) > 1:
            # Pad the last node to the full fan-out by repeating its last child.
            padded = np.pad(
                [and_bits, or_bits],
                ((0, 0), (0, -len(and_bits) % _PAGE_FAN_OUT)),
                "edge",
            )
            child_and, child_or = padded.reshape(2, -1, _PAGE_FAN_OUT)
            and_bits = np.bitwise_and.reduce(child_and, axis=1)
            or_bits = np.bitwise_or.reduce(child_or, axis=1)
            masks = ~(child_and ^ child_or)
            if len(and_bits) > 1:
                masks &= (and_bits ^ or_bits)[:, None]
            self._levels.insert(0, (masks, child_and & masks))

    def search(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, fingerprint) indices within `max_distance`, with at most half of it in the leading 32 bits."""
        level_sizes = [*(len(masks) for masks, _ in self._levels[1:]), self._size]
        stack = [
            (
                0,
                np.arange(len(queries)),
                np.zeros(len(queries), np.int64),
                np.zeros_like(queries),
            )
        ]
        while stack:
            depth, query_idx, node_idx, diff_bits = stack.pop()
            if depth == len(self._levels):
                yield query_idx, node_idx
            elif len(query_idx) > _VISITS_PER_BATCH:
                for half in (
                    slice(len(query_idx) // 2),
                    slice(len(query_idx) // 2, None),
                ):
                    stack.append(
                        (depth, query_idx[half], node_idx[half], diff_bits[half])
                    )
            elif len(query_idx):
                masks, patterns = (
                    level.take(node_idx, axis=0) for level in self._levels[depth]
                )
                diff_bits = (
                    diff_bits[:, None] | (queries[query_idx, None] & masks) ^ patterns
                ).ravel()
                within_distance = np.bitwise_count(diff_bits) <= max_distance
                matches = np.flatnonzero(
                    within_distance
                    & (np.bitwise_count(diff_bits >> 32) <= max_distance // 2)
                )
                visit_idx, child_idx = np.divmod(matches, _PAGE_FAN_OUT)
                child_idx += node_idx[visit_idx] * _PAGE_FAN_OUT
                exists = child_idx < level_sizes[depth]
                stack.append(
                    (
                        depth + 1,
                        query_idx[visit_idx[exists]],
                        child_idx[exists],
                        diff_bits[matches[exists]],
                    )
                )
