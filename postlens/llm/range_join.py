"""Near-duplicate embedding detection using an exact metric range join.

On the unit sphere, a cosine similarity of at least `t` equals a distance of at most `sqrt(2 - 2t)`, the join radius.
Each vector is assigned to the Voronoi cell of its nearest pivot (its home cell). The segment between two matching
vectors in different cells crosses the boundary of those cells, so by the triangle inequality their distances to the
boundary sum to at most the radius, and one of them lies within half the radius of it. That vector is replicated to the
other's cell, so each cell can be joined independently.

Vectors within half the radius of a pivot form its core. They all match each other without comparison, and are only
compared with vectors within 1.5 radii of the pivot. A very large group of near-duplicates therefore takes linear time.

Large cells are split into tiles of bounded size. Each tile emits link counts and a spanning forest instead of all pairs.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import bounded_slices, cache_per_worker, concat_ranges
from postlens.llm.components import connected_components, union_components
from postlens.llm.documents import deduplicate_by_key
from postlens.llm.words import mix64
from postlens.models.arrays import squared_norms, to_matrix
from postlens.placement import skew_join, target_parallelism
from postlens.sources.scratch import ScratchDirectory

MIN_COSINE = 0.95
VECTORS_PER_PIVOT = 2048
TILE_VALUES = 1 << 19

_LEAST_PIVOTS, _MAX_PIVOTS = 8, 2048
_ROWS_PER_BATCH = 128
_TILES_PER_TASK = 16
# Unit vectors are quantized to this step for partitioning. Their dot products are then exact, so cell assignment is
# deterministic across tasks and retries.
_QUANTIZATION_STEP = 2.0**-20


class _CellAssignments(NamedTuple):
    """Cell and zone assignments, one row per vector.

    `homes` holds the home cell, and `visits` is a mask of that cell and the cells the vector is replicated to.
    A zone is either a cell excluding its core, or a core; core zones are numbered after all non-core zones.
    `seats` holds the vector's primary zone, and `joins` is a mask of all zones in which it is joined.
    """

    homes: np.ndarray
    visits: np.ndarray
    seats: np.ndarray
    joins: np.ndarray


class _PivotCells:
    """Voronoi cells around the pivot `candidates`, skipping any within the join radius of an earlier candidate."""

    def __init__(self, candidates: pa.Table, min_cosine: float, width: int):
        radius = math.sqrt(max(0, 2 - 2 * min_cosine))
        tolerance = 4 * _QUANTIZATION_STEP * math.sqrt(width)
        vectors = candidates["embedding"].combine_chunks()
        pivots = _to_quantized_unit_vectors(vectors, width)
        distances = np.sqrt(
            squared_norms(pivots)[:, None]
            + squared_norms(pivots)
            - 2 * pivots @ pivots.T
        )
        is_selected = ~np.tril(distances <= radius + tolerance, -1).any(axis=1)
        self.nodes = candidates["node"].to_numpy()[is_selected]
        self._pivots = pivots[is_selected]
        self._widths = vectors.value_lengths().to_numpy()[is_selected]
        # A vector is near the boundary of two cells if its dot products with their pivots differ by at most this margin.
        self._close_leads = (
            distances[np.ix_(is_selected, is_selected)] * (radius + tolerance) / 2
        ).astype(np.float32)
        self._core_radius = radius / 2 - tolerance
        self._core_reach = 1.5 * radius + tolerance

    def __len__(self) -> int:
        return len(self.nodes)

    def locate(self, vectors: pa.Array) -> _CellAssignments:
        unit_vectors = _to_quantized_unit_vectors(vectors, self._pivots.shape[1])
        rows = np.arange(len(vectors))
        dot_products = unit_vectors @ self._pivots.T
        home_cells = dot_products.argmax(axis=1)
        cell_mask = (
            dot_products[rows, home_cells, None] - dot_products
            <= self._close_leads[home_cells]
        )
        distances = np.sqrt(
            squared_norms(unit_vectors)[:, None]
            + squared_norms(self._pivots)
            - 2 * dot_products
        )
        has_same_width = vectors.value_lengths().to_numpy() == self._widths[home_cells]
        in_core = (distances[rows, home_cells] <= self._core_radius) & has_same_width
        zone_mask = np.hstack([cell_mask, cell_mask & (distances <= self._core_reach)])
        zone_mask[rows, home_cells] = ~in_core
        return _CellAssignments(
            home_cells, cell_mask, home_cells + len(self) * in_core, zone_mask
        )


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    vectors_per_pivot: int = VECTORS_PER_PIVOT,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return each `vec_id` with its `n_links`, `component_id`, and a `kept` flag marking the group's representative.

    Two rows are linked if and only if the double-precision cosine similarity of their `embedding`s is at least
    `min_cosine`. `component_id` is the smallest `vec_id` in the connected component. Vectors that are null, empty or
    zero, or contain a null or non-finite value, are never linked; nor are rows with a null `vec_id` or vectors of
    different lengths. Rows are deduplicated by `vec_id`, keeping the greatest embedding. Other columns are ignored.
    The result does not depend on `vectors_per_pivot` or `tile_values` (the number of vector elements per tile side).
    """
    scratch = ScratchDirectory(embeddings.sparkSession)
    vectors = deduplicate_by_key(
        embeddings.select(F.col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )
    is_valid = F.expr(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    ).eqNullSafe(True)
    digest = F.struct(
        F.xxhash64("embedding").alias("low"),
        F.xxhash64(F.lit(1), "embedding").alias("high"),
    )
    valid_vectors = vectors.filter(is_valid).withColumn("digest", digest)
    nodes = scratch.materialize(
        valid_vectors.groupBy("digest").agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("n_copies"),
            F.first("embedding").alias("embedding"),
        )
    )

    edges = scratch.materialize(
        _join_cells(nodes, min_cosine, vectors_per_pivot, tile_values)
    )
    roots = connected_components(edges.filter("node != other"), scratch)
    linked_nodes = (
        edges.groupBy("node")
        .agg(F.sum("n_links").alias("n_others"))
        .join(roots, "node", "left")
    )
    components = nodes.join(linked_nodes, "node", "left").selectExpr(
        "digest",
        "n_copies",
        "coalesce(n_others, 0) + n_copies - 1 AS n_links",
        "coalesce(root, node) AS component_id",
    )
    members = skew_join(
        valid_vectors.select("vec_id", "digest"), components, "digest", "n_copies"
    )
    invalid_rows = vectors.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return (
        members.select(invalid_rows.columns)
        .union(invalid_rows)
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _join_cells(
    nodes: DataFrame, min_cosine: float, vectors_per_pivot: int, tile_values: int
) -> DataFrame:
    """Return a row per tile and linked `node`, with its tile-local `n_links` and component representative (`other`)."""
    spark = nodes.sparkSession
    output_schema = "node long, other long, n_links long"
    n_nodes, width = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n_nodes:
        return spark.createDataFrame([], output_schema)

    n_pivots = min(_MAX_PIVOTS, max(_LEAST_PIVOTS, n_nodes // vectors_per_pivot))
    candidates = nodes.selectExpr(
        "xxhash64(node) / power(2, 64) + 0.5 AS draw", "node", "embedding"
    )
    candidates = (
        candidates.filter(F.col("draw") * n_nodes <= 8 * n_pivots)
        .orderBy("draw")
        .limit(n_pivots)
    )
    cells = _PivotCells(candidates.toArrow(), min_cosine, width)
    get_cells = cache_per_worker(spark, lambda: cells)
    vectors = nodes.select("node", "n_copies", "embedding")
    zone_sizes = _compute_zone_sizes(vectors, get_cells)
    n_chunks = np.ceil(zone_sizes[:, :2] / max(1, tile_values // width)).astype(
        np.int64
    )

    def replicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            yield from _replicate_to_tiles(batch, get_cells(), n_chunks)

    def process_tile(tile: pa.Table) -> pa.Table:
        zone, low, high = (tile[name][0].as_py() for name in ("zone", "low", "high"))
        is_core, cell = divmod(zone, len(get_cells()))
        if not (is_core and low == high):
            return _join_tile(tile, cell, low, high, get_cells(), min_cosine)
        n_links = zone_sizes[zone, 2] - tile["n_copies"].to_numpy()
        pivots = np.full(len(tile), get_cells().nodes[cell])
        return pa.table({"node": tile["node"], "other": pivots, "n_links": n_links})

    n_primary_chunks, n_replica_chunks = n_chunks.T
    n_tiles = int(
        n_primary_chunks @ (n_replica_chunks + 1)
        + (n_primary_chunks[: len(cells)] ** 2).sum() // 2
    )
    n_tasks = max(
        min(n_tiles, target_parallelism(spark)), math.ceil(n_tiles / _TILES_PER_TASK)
    )
    replicated = vectors.mapInArrow(
        replicate_batches,
        f"{vectors.schema.toDDL()}, home long, chunk long, zone long, low long, high long",
    )
    tiles = replicated.withColumn("width", F.size("embedding")).repartition(
        n_tasks, "zone", "low", "high"
    )
    return tiles.groupBy("zone", "low", "high", "width").applyInArrow(
        process_tile, output_schema
    )


def _compute_zone_sizes(
    nodes: DataFrame, get_cells: Callable[[], _PivotCells]
) -> np.ndarray:
    """Count each zone's primary vectors, its replicas, and the input rows that its primary vectors represent."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_primary, n_total, n_copies = np.zeros((3, 2 * len(get_cells())), np.int64)
        for batch in _split_batches(batches):
            assignments = get_cells().locate(batch["embedding"])
            np.add.at(n_primary, assignments.seats, 1)
            np.add.at(n_copies, assignments.seats, batch["n_copies"].to_numpy())
            n_total += assignments.joins.sum(axis=0)
        zones = np.arange(len(n_total))
        n_replicas = n_total - n_primary
        yield pa.record_batch(
            {
                "zone": zones,
                "residents": n_primary,
                "visitors": n_replicas,
                "copies": n_copies,
            }
        )

    counts = nodes.mapInArrow(
        count_partition, "zone long, residents long, visitors long, copies long"
    )
    return np.array(
        sorted(counts.groupBy("zone").sum("residents", "visitors", "copies").collect())
    )[:, 1:]


def _replicate_to_tiles(
    batch: pa.RecordBatch, cells: _PivotCells, n_chunks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Replicate each row to every tile it belongs to.

    A zone's primary vectors are hash-partitioned into chunks, followed by its replicas. A tile pairs primary chunk
    `low` with chunk `high`, where `high >= low`. Different primary chunks of a core do not need to be compared.
    """
    assignments = cells.locate(batch["embedding"])
    row, zone = np.nonzero(assignments.joins)
    is_primary, (n_primary_chunks, n_replica_chunks) = (
        assignments.seats[row] == zone,
        n_chunks[zone].T,
    )
    node_hash = (mix64(batch["node"].to_numpy().view(np.uint64)) >> 1).astype(np.int64)[
        row
    ]
    chunk = np.where(
        is_primary,
        node_hash % n_primary_chunks.clip(min=1),
        n_primary_chunks + node_hash % n_replica_chunks.clip(min=1),
    )
    in_core = is_primary & (zone >= len(cells))
    first_paired_chunk = np.where(in_core, n_primary_chunks - 1, 0)
    n_paired_chunks = (
        n_primary_chunks + n_replica_chunks * is_primary - first_paired_chunk
    )
    for part in bounded_slices(n_paired_chunks, 32 * _ROWS_PER_BATCH):
        indices = np.repeat(np.arange(part.start, part.stop), n_paired_chunks[part])
        paired_chunk = concat_ranges(first_paired_chunk[part], n_paired_chunks[part])
        paired_chunk = np.where(
            in_core[indices] & (paired_chunk == first_paired_chunk[indices]),
            chunk[indices],
            paired_chunk,
        )
        low = np.minimum(chunk[indices], paired_chunk)
        high = np.maximum(chunk[indices], paired_chunk)
        routing_columns = {
            "home": assignments.homes[row[indices]],
            "chunk": chunk[indices],
            "zone": zone[indices],
            "low": low,
            "high": high,
        }
        yield pa.record_batch(
            dict(zip(batch.column_names, batch.take(row[indices]).columns, strict=True))
            | routing_columns
        )


def _join_tile(
    tile: pa.Table,
    cell: int,
    low: int,
    high: int,
    cells: _PivotCells,
    min_cosine: float,
) -> pa.Table:
    nodes, n_copies, home_cells, chunks = (
        tile[name].to_numpy() for name in ("node", "n_copies", "home", "chunk")
    )
    vectors = tile["embedding"].combine_chunks()
    points = _rescale_rows(to_matrix(vectors))
    norms = np.sqrt(squared_norms(points))
    low_rows = np.flatnonzero(chunks == low)
    high_rows = np.flatnonzero(chunks == high)
    unit_vectors_f32 = (points / norms[:, None]).astype(np.float32)
    high_vectors_f32 = unit_vectors_f32[high_rows].T
    prefilter_threshold = min_cosine - (points.shape[1] + 8) * 2.0**-23

    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for start in range(0, len(low_rows), _ROWS_PER_BATCH):
        # The float32 prefilter allows for worst-case rounding error, so it only prunes rows and columns with no links.
        is_candidate = (
            unit_vectors_f32[low_rows[start : start + _ROWS_PER_BATCH]]
            @ high_vectors_f32
            >= prefilter_threshold
        )
        left = low_rows[start + np.flatnonzero(is_candidate.any(axis=1))]
        right = high_rows[is_candidate.any(axis=0)]
        if not len(left):
            continue
        is_linked = (
            points[left] @ points[right].T / np.outer(norms[left], norms[right])
            >= min_cosine
        )
        if low == high:
            is_linked &= left[:, None] < right
        elif (home_cells[right] > cell).any():
            # Vectors replicated to each other's cells are compared twice; count the pair only in the higher-numbered cell.
            is_linked &= (home_cells[right] <= cell) | ~cells.locate(
                vectors.take(left)
            ).visits[:, home_cells[right]]
        n_links[left] += is_linked @ n_copies[right]
        n_links[right] += n_copies[left] @ is_linked
        rows, columns = np.nonzero(is_linked & (roots[left, None] != roots[right]))
        roots = union_components(roots, left[rows], right[columns])
    has_links = n_links > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "other": nodes[roots[has_links]],
            "n_links": n_links[has_links],
        }
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batch_size = 4 * _ROWS_PER_BATCH
    return (
        batch[start : start + batch_size]
        for batch in batches
        for start in range(0, len(batch), batch_size)
    )


def _rescale_rows(points: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two to avoid overflow or underflow when squaring."""
    return np.ldexp(
        points.astype(np.float64),
        -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1],
    )


def _to_quantized_unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Zero-pad vectors to `width`, normalize them to unit length and quantize them."""
    lengths = vectors.value_lengths().to_numpy()
    points = np.zeros((len(vectors), width))
    points[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    points = _rescale_rows(points)
    return (
        np.rint(
            points
            / np.sqrt(np.cumsum(points * points, axis=1)[:, -1:])
            / _QUANTIZATION_STEP
        )
        * _QUANTIZATION_STEP
    )
