"""Substring deduplication: remove exact and near-duplicate passages of earlier documents using seed-chain-align.

1. Join each document's seeds (by default, all its word 4-grams) to the first document that contains them.
2. Chain the matches between a document and each such source. Most chains are a single short, spurious match, and are
   kept only if a sketch of the surrounding words shows that the source may share enough of them.
3. Fetch the words around each chain from both documents, as pages of short hash codes, and align them.
4. A passage has no chain if its seeds all first occur in different documents. So wherever a long seed is shared but
   nothing was aligned, join again with every n-gram of the full passage length as a seed. Short seeds cannot locate
   these regions: the larger the corpus, the more texts share all their short seeds by chance.
5. Documents that contain only part of a passage may mask the one that contains all of it. So join the remaining shared
   seeds again in pairs, as span endpoints, and compare each span with earlier spans that have the same endpoints.

Step 4 makes the result exact for verbatim duplicates: no sequence of `min_words` words remains in two documents. Step 5
requires shared seeds that span `min_words * min_identity` words. No step generates all pairs within a group of
duplicates, and each step cleans up its shuffle files before the next begins.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlens.llm.batches import (
    bounded_slices,
    lengths_to_offsets,
    python_values,
    concat_ranges,
    to_bytes_and_offsets,
    run_starts,
    limit_arrow_batch_size,
    text_batches,
    text_slices,
    to_binary_array,
)
from postlens.llm.chaining import (
    Alignment,
    Match,
    align_chain,
    find_best_chains,
    completed,
    edit_distance,
    multiset_intersection_size,
    edit_budget,
)
from postlens.llm.documents import deduplicate_by_key, text_column, select_texts
from postlens.llm.packs import (
    PACK_SCHEMA,
    repartition_by_bucket,
    group_chunks_by_size,
    pack_by_bucket,
    build_records,
    pack_records,
    unpack_records,
    iter_buckets,
)
from postlens.llm.seeds import (
    ANCHOR_DTYPE,
    anchors,
    estimate_bucket_count,
    filter_shared_seeds,
    find_text_anchors,
)
from postlens.llm.sketches import SKETCH_BYTES, BigramSketches, pair_marks
from postlens.llm.words import hash_ngrams, mix64, split_on_whitespace
from postlens.placement import broadcast_if_small, skew_join, spread, target_parallelism
from postlens.sources.scratch import (
    ScratchDirectory,
    eager_shuffle_cleanup,
    temporary_scratch,
)

_WORDS_PER_PAGE = 64
_CODE_DTYPE = np.dtype(
    "<u4"
)  # A single matching word can qualify a passage, so hash collisions must be very rare.
_BIGRAM_DTYPE = np.dtype(f"<u{2 * _CODE_DTYPE.itemsize}")
_PAGES_PER_BATCH = 4096
_SPANS_PER_BATCH = 1 << 18
_SHORT_MATCH_WORDS = 12

_SPAN_FIELDS = [("doc_id", "<i8"), ("start", "<i4"), ("stop", "<i4")]
_REMOVED_SPAN_DTYPE = np.dtype(_SPAN_FIELDS)
_SEGMENT_DTYPE = np.dtype(
    [*_SPAN_FIELDS, ("source_id", "<i8"), ("source_start", "<i4")]
)
_PROBE_DTYPE = np.dtype(
    [*_SEGMENT_DTYPE.descr, ("rank", "<i4"), ("sketch", "u1", SKETCH_BYTES)]
)
_CANDIDATE_SPAN_DTYPE = np.dtype([("seed", "<i8"), *_SPAN_FIELDS])
_START_SEGMENT_DTYPE = np.dtype(
    [*_SPAN_FIELDS, ("hash", "<u8"), ("first_tail", "<i4"), ("n_tails", "<i4")]
)

_PAGE_KEY_SCHEMA = "struct<owner: long, page: int>"
_CHAINS_SCHEMA = """doc_id long, regions array<array<int>>,
    chains array<struct<source_id: long, rank: int, matches: array<array<int>>>>"""
_DRAFT_PLAN_SCHEMA = f"{_CHAINS_SCHEMA}, bucket int, probes binary, segments binary"
_PLAN_SCHEMA = f"{_CHAINS_SCHEMA}, wanted array<{_PAGE_KEY_SCHEMA}>"
_PAGE_SCHEMA = f"key {_PAGE_KEY_SCHEMA}, n_requests long, codes binary"
_PASSAGE_STRUCT_SCHEMA = "struct<start: int, stop: int, source_id: long, source_start: int, identity: double>"
_ALIGNMENT_SCHEMA = f"doc_id long, passages array<{_PASSAGE_STRUCT_SCHEMA}>, seed array<long>, place array<int>, stop array<int>"
_CANDIDATE_SPAN_SCHEMA = "ends long, doc_id long, start int, stop int"
_SPAN_WITH_CODES_SCHEMA = f"{_CANDIDATE_SPAN_SCHEMA}, codes binary"
_PASSAGE_ROW_SCHEMA = "doc_id long, start int, stop int, source_id long, source_start int, identity double"


@dataclass(frozen=True)
class PassageRule:
    """A repeated passage has at least `min_words` words, at least a `min_identity` fraction of which match its source.

    Seeds have `seed_words` words, and one is sampled from every `window` consecutive seeds. Ten edits in fifty words
    always leave four consecutive words intact, so with the defaults every passage shares a seed with its source.
    Longer or sparser seeds reduce recall.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 4
    window: int = 1

    def __post_init__(self):
        if self.seed_words < 2 or self.seed_words + self.window - 1 > self.min_words:
            raise ValueError(
                "Seeds need two words, and a passage must be long enough to be sure of one."
            )

    def min_shared_pairs(self, n_words: int) -> float:
        """Return a lower bound on the bigrams a passage shares with its source. Each edit changes at most two."""
        return n_words - 1 - 2 * (1 - self.min_identity) * n_words - 1e-9

    @property
    def margin(self) -> int:
        """Maximum number of words an alignment may extend beyond its chain."""
        return self.min_words + self.window

    def with_long_seeds(self) -> "PassageRule":
        """Return a rule with sparse seeds that are too long to match by chance.

        Every verbatim passage still shares a seed with its source.
        """
        window = math.ceil(self.min_words / 3)
        return replace(self, seed_words=self.min_words - window + 1, window=window)


def find_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Find passages that also occur in a document with a smaller `doc_id`. Passages may overlap.

    Returns `doc_id`, the word range [`start`, `stop`), `source_id`, `source_start` and `identity`. Words are split on
    ASCII whitespace, and A to Z are lowercased. Repeats within a single document are not detected. Null or empty texts
    and rows with a null `doc_id` produce no passages and are never sources. Rows are deduplicated by `doc_id`, keeping
    the greatest text. Other columns are ignored.
    """
    return _find_passages(deduplicate_by_key(documents, "doc_id", "text"), rule)


def remove_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove repeated passages from every document except the first one that contains them.

    Returns `document` (a struct of the input columns), the deduplicated `text`, `n_removed_words` and the removed
    `passages`. A document without repeated passages keeps its text unchanged, even if it is null.
    See `find_repeated_passages` for how null and duplicate ids are handled.
    """
    documents = deduplicate_by_key(documents, "doc_id", "text")
    passages = _find_passages(documents, rule)
    passages_by_doc = passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct(*passages.columns[1:]))).alias("passages")
    )
    rows = spread(documents).select(F.struct("*").alias("document"))
    joined = rows.join(
        broadcast_if_small(passages_by_doc, passages.count()),
        F.col("document.doc_id") == F.col("doc_id"),
        "left",
    )

    text = text_column("document.text")
    # Mark the UDF nondeterministic so Catalyst doesn't copy it into a later filter, which would need a second Python worker.
    remove_udf = F.arrow_udf(
        _remove_passages, "text string, n_words long"
    ).asNondeterministic()
    return joined.withColumn(
        "cut", remove_udf(F.when(F.col("passages").isNotNull(), text), "passages")
    ).select(
        "document",
        F.coalesce("cut.text", text).alias("text"),
        F.col("cut.n_words").alias("n_removed_words"),
        F.coalesce("passages", F.array()).alias("passages"),
    )


def _find_passages(documents: DataFrame, rule: PassageRule) -> DataFrame:
    spark = documents.sparkSession
    texts = select_texts(documents).where("doc_id IS NOT NULL")

    with eager_shuffle_cleanup(spark), limit_arrow_batch_size(spark), temporary_scratch(
        spark
    ) as scratch:
        n_buckets = estimate_bucket_count(texts)
        plans, segments = _build_plans_and_segments(texts, rule, n_buckets, scratch)
        with temporary_scratch(spark) as page_scratch:
            plans_with_pages = _with_pages(plans, texts, page_scratch)
            aligned = scratch.materialize(
                _map_to_rows(
                    plans_with_pages, partial(_align_batches, rule), _ALIGNMENT_SCHEMA
                )
            )

        full_length_seeds = aligned.selectExpr(
            "doc_id", "inline(arrays_zip(seed, place, stop))"
        )
        verbatim = _find_verbatim_passages(anchors(full_length_seeds, scratch), rule)
        passages = scratch.materialize(
            aligned.selectExpr("doc_id", "inline(passages)").unionByName(verbatim)
        )

        spans = _find_shared_spans(segments, passages, rule, n_buckets, scratch)
        span_passages = _drop_nested_passages(
            _find_passages_in_spans(spans, texts, rule)
        )
        return ScratchDirectory(spark).materialize(passages.unionByName(span_passages))


def _map_to_rows(
    df: DataFrame, func: Callable[..., Iterator[list[dict]]], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields lists of row dictionaries."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows, arrow_schema) for rows in func(batches)
        )

    return df.mapInArrow(convert, schema)


def _build_plans_and_segments(
    texts: DataFrame, rule: PassageRule, n_buckets: int, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame]:
    """Return each document's alignment plan (dense regions, chains and required pages) and all packed segments."""
    spark = texts.sparkSession
    rules = (rule, rule.with_long_seeds())
    with temporary_scratch(spark) as mark_scratch:
        with temporary_scratch(spark) as anchor_scratch:
            anchor_dfs = [
                find_text_anchors(
                    texts,
                    seed_rule.seed_words,
                    seed_rule.window,
                    n_buckets,
                    anchor_scratch,
                )
                for seed_rule in rules
            ]
            bigram_marks = mark_scratch.materialize(pair_marks(texts, n_buckets))
            drafts = _map_to_rows(
                repartition_by_bucket(n_buckets, bigram_marks, *anchor_dfs),
                partial(_build_draft_plans, rule, n_buckets),
                _DRAFT_PLAN_SCHEMA,
            )
            drafts = scratch.materialize(drafts)
        probes, segments = (
            drafts.selectExpr("bucket", f"{name} AS pack").dropna()
            for name in ("probes", "segments")
        )
        probe_chains = _map_to_rows(
            repartition_by_bucket(n_buckets, bigram_marks, probes),
            partial(_filter_probes, rule),
            _CHAINS_SCHEMA,
        )
        partial_plans = (
            drafts.where("doc_id IS NOT NULL")
            .select(probe_chains.columns)
            .unionByName(probe_chains)
        )
        agg_exprs = [
            F.flatten(F.collect_list(name)).alias(name)
            for name in ("regions", "chains")
        ]
        plans = (
            partial_plans.groupBy("doc_id")
            .agg(*agg_exprs)
            .mapInArrow(partial(_add_required_pages, rule), _PLAN_SCHEMA)
        )
        return scratch.materialize(plans), segments


def _load_bigram_sketches(packs: list[bytes], rule: PassageRule) -> BigramSketches:
    """Load bigram sketches whose excerpts cover every word an alignment around a short match can reach."""
    return BigramSketches(packs, rule.margin, 2 * rule.margin + _SHORT_MATCH_WORDS - 1)


def _build_draft_plans(
    rule: PassageRule, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[dict]]:
    """Yield region and chain rows, plus packed probes and segments, from bigram marks and short and long anchors.

    A probe is a chain of one short match plus a sketch of the surrounding words. Probes are bucketed by source.
    """
    for mark_packs, short_packs, long_packs in iter_buckets(batches, 3):
        bigram_sketches = _load_bigram_sketches(mark_packs, rule)
        short_anchors = unpack_records(short_packs, ANCHOR_DTYPE)
        short_anchors = short_anchors.take(
            np.argsort(
                bigram_sketches.positions(
                    short_anchors["doc_id"], short_anchors["place"]
                )
            )
        )
        segments = _anchors_to_segments(short_anchors, rule)
        chains, probes = _build_chains(_segments_to_matches(segments, rule), rule)
        probes["sketch"] = bigram_sketches.sketches(
            bigram_sketches.positions(probes["doc_id"], probes["start"])
        )
        yield _group_by_document(
            chains,
            _find_dense_regions(
                unpack_records(long_packs, ANCHOR_DTYPE), rule.with_long_seeds()
            ).tolist(),
        )
        for name, records, key in (
            ("probes", probes, "source_id"),
            ("segments", segments, "doc_id"),
        ):
            for batch in pack_by_bucket([records], key, n_buckets):
                yield batch.rename_columns(["bucket", name]).to_pylist()


def _filter_probes(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[dict]]:
    """Yield chains for the probes whose source may share enough surrounding bigrams to form a passage."""
    min_shared_ratio = 2 * rule.min_identity - 1
    for mark_packs, probe_packs in iter_buckets(batches, 2):
        bigram_sketches = _load_bigram_sketches(mark_packs, rule)
        for probes in (
            unpack_records(chunks, _PROBE_DTYPE)
            for chunks in group_chunks_by_size(probe_packs)
        ):
            positions = bigram_sketches.positions(
                probes["source_id"], probes["source_start"]
            )
            surplus = bigram_sketches.surplus(
                positions, probes["sketch"], rule.min_words - 1, min_shared_ratio
            )
            yield _group_by_document(
                _probes_to_chains(probes[surplus >= rule.min_shared_pairs(1)]), []
            )


def _add_required_pages(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        batch.append_column("wanted", _get_required_pages(batch, rule))
        for batch in batches
    )


def _group_by_document(chains: list[tuple], regions: list[list[int]]) -> list[dict]:
    plans = defaultdict(lambda: {"regions": [], "chains": []})
    for doc_id, *region in regions:
        plans[doc_id]["regions"].append(region)
    for doc_id, source_id, rank, matches in chains:
        plans[doc_id]["chains"].append(
            {"source_id": source_id, "rank": rank, "matches": matches}
        )
    return [{"doc_id": doc_id, **plan} for doc_id, plan in plans.items()]


def _anchors_to_segments(found: np.ndarray, rule: PassageRule) -> np.ndarray:
    """Merge each run of seeds that always co-occur into a segment. The anchors must be in document order."""
    doc_ids, positions, source_ids, source_positions, holders = (
        found[name] for name in ANCHOR_DTYPE.names
    )
    run_ids = np.cumsum(np.diff(positions, prepend=0) > rule.window)
    group_starts = run_starts(
        doc_ids, source_ids, source_positions - positions, holders, run_ids
    )
    stops = np.maximum.reduceat(positions, group_starts) + rule.seed_words
    return build_records(
        _SEGMENT_DTYPE,
        doc_ids[group_starts],
        positions[group_starts],
        stops,
        source_ids[group_starts],
        source_positions[group_starts],
    )


def _find_dense_regions(found: np.ndarray, rule: PassageRule) -> np.ndarray:
    """Return (doc_id, start, stop) for regions with an anchor in every window, which may contain a verbatim passage."""
    order = np.lexsort([found["place"], found["doc_id"]])
    doc_ids = found["doc_id"][order]
    positions = found["place"][order]
    group_starts = run_starts(
        doc_ids, np.cumsum(np.diff(positions, prepend=0) > rule.window)
    )
    starts = (positions[group_starts] - (rule.window - 1)).clip(min=0)
    stops = (
        np.maximum.reduceat(positions, group_starts) + rule.seed_words + rule.window - 1
    )
    return np.column_stack([doc_ids[group_starts], starts, stops])[
        stops - starts >= rule.min_words
    ]


def _segments_to_matches(segments: np.ndarray, rule: PassageRule) -> np.ndarray:
    """Merge nearby segments on the same diagonal into matches, sorted by document and source."""
    candidates = segments[segments["doc_id"] != segments["source_id"]]
    candidates = candidates.take(
        np.lexsort(
            [
                candidates["source_start"] - candidates["start"],
                candidates["source_id"],
                candidates["doc_id"],
            ]
        )
    )
    run_ids = np.cumsum(
        candidates["start"] - np.roll(candidates["stop"], 1) + rule.seed_words
        > rule.window
    )
    group_starts = run_starts(
        candidates["doc_id"],
        candidates["source_id"],
        candidates["source_start"] - candidates["start"],
        run_ids,
    )
    matches = candidates.take(group_starts)
    matches["stop"] = np.maximum.reduceat(candidates["stop"], group_starts)
    return matches


def _build_chains(
    matches: np.ndarray, rule: PassageRule
) -> tuple[list[tuple], np.ndarray]:
    """Build (doc_id, source_id, rank, matches) chains. Chains of one short match are returned separately as probes.

    The rank breaks ties between equally long chains for the same pair of documents.
    """
    doc_ids, starts, stops, source_ids, source_starts = (
        matches[name] for name in _SEGMENT_DTYPE.names
    )
    group_starts = run_starts(doc_ids, source_ids)
    overlap = rule.seed_words - 1
    counts = np.diff(group_starts, append=len(matches))
    table = np.column_stack([starts, source_starts, stops - starts])
    # If all matches overlap in the source (e.g. a single match or a tandem repeat), each forms its own chain.
    min_source_stops = np.minimum.reduceat(source_starts + stops - starts, group_starts)
    can_chain = (
        min_source_stops <= np.maximum.reduceat(source_starts, group_starts) + overlap
    )

    chains = []
    ranks = starts.copy()
    is_singleton = np.repeat(~can_chain, counts)
    for first, count in zip(
        group_starts[can_chain].tolist(), counts[can_chain].tolist(), strict=True
    ):
        row_by_match = {
            Match(*match): row
            for row, match in enumerate(table[first : first + count].tolist(), first)
        }
        for rank, chain in enumerate(find_best_chains(list(row_by_match), overlap)):
            if len(chain) > 1:
                chains.append(
                    (int(doc_ids[first]), int(source_ids[first]), rank, chain)
                )
            else:
                ranks[row_by_match[chain[0]]], is_singleton[row_by_match[chain[0]]] = (
                    rank,
                    True,
                )

    probes = build_records(
        _PROBE_DTYPE,
        doc_ids,
        starts,
        stops,
        source_ids,
        source_starts,
        ranks,
        np.uint8(0),
    )
    is_short = stops - starts <= _SHORT_MATCH_WORDS
    return (
        chains + _probes_to_chains(probes[is_singleton & ~is_short]),
        probes[is_singleton & is_short],
    )


def _probes_to_chains(probes: np.ndarray) -> list[tuple]:
    return [
        (doc_id, source_id, rank, [Match(start, source_start, stop - start)])
        for doc_id, start, stop, source_id, source_start, rank in probes[
            [*_SEGMENT_DTYPE.names, "rank"]
        ].tolist()
    ]


def _excerpts(
    doc_id: int, chain: dict, rule: PassageRule
) -> list[tuple[int, int, int]]:
    """Return the (doc_id, start, stop) word ranges used to align a chain, for the document and its source."""
    (*starts, _), (*last_starts, length) = chain["matches"][0], chain["matches"][-1]
    sides = zip((doc_id, chain["source_id"]), starts, last_starts, strict=True)
    return [
        (owner, max(0, start - rule.margin), last_start + length + rule.margin)
        for owner, start, last_start in sides
    ]


def _page_keys_for_span(owner: int, start: int, stop: int) -> list[tuple[int, int]]:
    return [
        (owner, page)
        for page in range(start // _WORDS_PER_PAGE, (stop - 1) // _WORDS_PER_PAGE + 1)
    ]


def _get_required_pages(plans: pa.RecordBatch, rule: PassageRule) -> pa.Array:
    """Return the distinct page keys that cover each plan's regions and the `_excerpts` of its chains."""
    doc_ids = plans["doc_id"].to_numpy()
    chains = plans["chains"].flatten()
    region_rows, chain_rows = (
        plans[name].value_parent_indices().to_numpy() for name in ("regions", "chains")
    )
    regions = plans["regions"].flatten().flatten().to_numpy().reshape(-1, 2)
    matches = chains.field("matches").flatten().flatten().to_numpy().reshape(-1, 3)
    offsets = lengths_to_offsets(chains.field("matches").value_lengths().to_numpy())
    first_matches = matches[offsets[:-1]].T
    last_matches = matches[offsets[1:] - 1].T

    rows = np.concatenate([region_rows, chain_rows, chain_rows])
    owners = np.concatenate(
        [
            doc_ids[region_rows],
            doc_ids[chain_rows],
            chains.field("source_id").to_numpy(),
        ]
    )
    first_pages = (
        np.concatenate([regions[:, 0], *(first_matches[:2] - rule.margin).clip(min=0)])
        // _WORDS_PER_PAGE
    )
    counts = (
        (
            np.concatenate(
                [regions[:, 1], *(last_matches[:2] + last_matches[2] + rule.margin)]
            )
            - 1
        )
        // _WORDS_PER_PAGE
        + 1
        - first_pages
    )
    table = np.stack(
        [
            np.repeat(rows, counts),
            np.repeat(owners, counts),
            concat_ranges(first_pages, counts),
        ]
    )
    table = table[:, np.lexsort(table[::-1])]
    rows, owners, pages = table[:, run_starts(*table)]
    keys = pa.StructArray.from_arrays(
        [owners, pages.astype(np.int32)], ["owner", "page"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(plans) + 1)).astype(np.int32), keys
    )


def _with_pages(
    plans: DataFrame, texts: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Join each plan to its required `pages`. Each page is built once, however many documents request it."""
    requests = plans.select("doc_id", F.explode("wanted").alias("key"))
    request_counts = requests.groupBy("key.owner", "key.page").count()
    pages_agg = F.collect_list(F.struct("page", "count")).alias("pages")
    requests_by_owner = (
        request_counts.groupBy(F.col("owner").alias("doc_id"))
        .agg(pages_agg)
        .select("doc_id", "pages.page", "pages.count")
    )
    pages = scratch.materialize(
        texts.join(requests_by_owner, "doc_id").mapInArrow(_build_pages, _PAGE_SCHEMA)
    )

    joined = skew_join(requests, pages, "key", "n_requests")
    grouped = joined.repartition(
        target_parallelism(plans.sparkSession), "doc_id"
    ).groupBy("doc_id")
    pages_by_doc = grouped.agg(
        F.collect_list(F.struct("key.owner", "key.page", "codes")).alias("pages")
    )
    return pages_by_doc.join(plans.drop("wanted"), "doc_id")


def _build_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        words = split_on_whitespace(batch["text"])
        pages = batch["page"].flatten()
        doc_indices = np.repeat(
            np.arange(len(batch)), batch["page"].value_lengths().to_numpy()
        )
        starts = words.bounds[doc_indices] + pages.to_numpy() * _WORDS_PER_PAGE
        lengths = (words.bounds[doc_indices + 1] - starts).clip(0, _WORDS_PER_PAGE)
        codes = to_binary_array(
            words.hashes()[concat_ranges(starts, lengths)].astype(_CODE_DTYPE),
            lengths_to_offsets(lengths),
        )
        keys = pa.StructArray.from_arrays(
            [batch["doc_id"].take(doc_indices), pages], ["owner", "page"]
        )
        yield pa.record_batch(
            {
                "key": keys,
                "n_requests": batch["count"].flatten(),
                "codes": codes.cast(pa.binary()),
            }
        )


def _align_batches(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[dict]]:
    for batch in batches:
        for rows in bounded_slices(
            batch["pages"].value_lengths().to_numpy(), _PAGES_PER_BATCH
        ):
            yield [
                _align_document(plan, rule)
                for plan in python_values(batch[rows].to_struct_array())
            ]


def _align_document(plan: dict, rule: PassageRule) -> dict:
    """Align a document's chains into passages, and build full-length seeds for the rest of its dense regions."""
    doc_id = plan["doc_id"]
    pages = {(page["owner"], page["page"]): page["codes"] for page in plan["pages"]}

    def read_codes(owner: int, start: int, stop: int) -> bytes:
        byte_offset = start % _WORDS_PER_PAGE * _CODE_DTYPE.itemsize
        codes = b"".join(
            map(pages.__getitem__, _page_keys_for_span(owner, start, stop))
        )
        return codes[byte_offset : byte_offset + (stop - start) * _CODE_DTYPE.itemsize]

    n_pages = 1 + max(page for owner, page in pages if owner == doc_id)
    passages = []
    removed_mask = bytearray(n_pages * _WORDS_PER_PAGE)
    is_removed = np.frombuffer(removed_mask, bool)
    align_cached = lru_cache(maxsize=1)(
        _align_excerpts
    )  # In a tandem repeat, consecutive chains have identical excerpts.
    for chain in sorted(plan["chains"], key=_chain_sort_key):
        if not any(
            0 in removed_mask[start : start + length]
            for start, _, length in chain["matches"]
        ):
            continue
        doc_excerpt, source_excerpt = _excerpts(doc_id, chain, rule)
        matches = tuple(
            Match(start - doc_excerpt[1], source_start - source_excerpt[1], length)
            for start, source_start, length in chain["matches"]
        )
        for alignment in align_cached(
            read_codes(*doc_excerpt), read_codes(*source_excerpt), matches, rule
        ):
            start, stop = (
                doc_excerpt[1] + alignment.start,
                doc_excerpt[1] + alignment.stop,
            )
            passages.append(
                (
                    start,
                    stop,
                    chain["source_id"],
                    source_excerpt[1] + alignment.source_start,
                    alignment.identity,
                )
            )
            is_removed[start:stop] = True

    remaining = [
        (start, stop)
        for start, stop in plan["regions"]
        if 0 in removed_mask[start:stop]
    ]
    regions = [
        (start, np.frombuffer(read_codes(doc_id, start, stop), _CODE_DTYPE))
        for start, stop in remaining
    ]
    return {
        "doc_id": doc_id,
        "passages": passages,
        **_build_full_length_seeds(regions, is_removed, rule.min_words),
    }


def _chain_sort_key(chain: dict) -> tuple[int, int, int]:
    return (
        -sum(match[2] for match in chain["matches"]),
        chain["source_id"],
        chain["rank"],
    )


def _align_excerpts(
    ours: bytes, theirs: bytes, matches: tuple[Match, ...], rule: PassageRule
) -> tuple[Alignment, ...]:
    """Run `align_chain` on two encoded excerpts, skipping short chains with too few shared words around them."""
    text = np.frombuffer(ours, _CODE_DTYPE).tolist()
    source = np.frombuffer(theirs, _CODE_DTYPE).tolist()
    min_shared_words = int(rule.min_words * rule.min_identity)
    first = matches[0]
    last = matches[-1]
    if sum(match.length for match in matches) < min_shared_words:
        shared_in_prefix = multiset_intersection_size(
            text[: last.start + last.length], source[: last.source_start + last.length]
        )
        if (
            shared_in_prefix
            + multiset_intersection_size(
                text[first.start :], source[first.source_start :]
            )
            < min_shared_words
        ):
            return ()
        if _count_shared_bigrams(
            _encode_bigrams(ours), set(_encode_bigrams(theirs))
        ) < rule.min_shared_pairs(rule.min_words):
            return ()
    return tuple(align_chain(text, source, matches, rule.min_identity, rule.min_words))


def _encode_bigrams(codes: bytes) -> list[int]:
    """Encode each pair of adjacent word codes as one integer."""
    n_bigrams = max(0, len(codes) // _CODE_DTYPE.itemsize - 1)
    return np.ndarray(
        n_bigrams, _BIGRAM_DTYPE, codes, strides=(_CODE_DTYPE.itemsize,)
    ).tolist()


def _count_shared_bigrams(bigrams: list[int], source_bigrams: set[int]) -> int:
    return sum(map(source_bigrams.__contains__, bigrams))


def _build_full_length_seeds(
    regions: list[tuple[int, np.ndarray]], is_removed: np.ndarray, n_words: int
) -> dict:
    """Return the `seed`, `place` and `stop` of each `n_words`-gram in the regions that is not fully removed.

    In a tandem repeat, occurrences of the same n-gram overlap. They are merged into one seed that ends with the last.
    """
    if not regions:
        return {"seed": [], "place": [], "stop": []}
    seeds = []
    positions = []
    remaining_before = lengths_to_offsets(~is_removed)
    for start, codes in regions:
        ngram_hashes = hash_ngrams(mix64(codes.astype(np.uint64)), n_words).view(
            np.int64
        )
        starts = np.arange(start, start + len(ngram_hashes), dtype=np.int32)
        has_remaining_words = (
            remaining_before[starts + n_words] > remaining_before[starts]
        )
        seeds.append(ngram_hashes[has_remaining_words])
        positions.append(starts[has_remaining_words])
    order = np.argsort(np.concatenate(seeds), kind="stable")
    seeds = np.concatenate(seeds)[order]
    positions = np.concatenate(positions)[order]
    group_starts = run_starts(seeds, np.cumsum(np.diff(positions, prepend=0) > n_words))
    return {
        "seed": seeds[group_starts],
        "place": positions[group_starts],
        "stop": np.maximum.reduceat(positions, group_starts) + n_words,
    }


def _find_verbatim_passages(found: DataFrame, rule: PassageRule) -> DataFrame:
    """Merge consecutive full-length seeds from the same source into passages. These need no alignment."""
    run_id_expr = (
        "place - row_number() OVER (PARTITION BY doc_id, source_id ORDER BY place)"
    )
    return (
        found.where("doc_id != source_id")
        .withColumn("stretch", F.expr(run_id_expr))
        .groupBy("doc_id", "source_id", "stretch")
        .agg(
            F.min("place").alias("start"),
            F.max("stop").alias("stop"),
            F.min_by("source_place", "place").alias("source_start"),
            F.lit(1.0).alias("identity"),
        )
        .drop("stretch")
    )


def _find_shared_spans(
    segments: DataFrame,
    passages: DataFrame,
    rule: PassageRule,
    n_buckets: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Find spans between segments not covered by `passages` whose endpoint hash (`ends`) occurs in multiple documents.

    The denser the segments, the more spans start at each one. The join runs in enough passes to keep each bucket small.
    """

    def pack_removed_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        removed_spans = (
            build_records(
                _REMOVED_SPAN_DTYPE, *(column.to_numpy() for column in batch.columns)
            )
            for batch in batches
        )
        return pack_by_bucket(removed_spans, "doc_id", n_buckets)

    def find_start_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        for segment_packs, removed_packs in iter_buckets(batches, 2):
            remaining = _find_remaining_start_segments(
                unpack_records(segment_packs, _SEGMENT_DTYPE),
                unpack_records(removed_packs, _REMOVED_SPAN_DTYPE),
                rule,
            )
            yield [
                {
                    "pack": pack_records(remaining),
                    "n_stretches": int(remaining["n_tails"].sum()),
                }
            ]

    def pack_candidate_spans(
        pass_index: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        unpacked = (
            unpack_records([pack.as_py()], _START_SEGMENT_DTYPE)
            for batch in batches
            for pack in batch["pack"]
        )
        return pack_by_bucket(
            (
                spans
                for records in unpacked
                for spans in _iter_candidate_spans(records, pass_index, n_passes)
            ),
            "seed",
            n_buckets,
        )

    def filter_shared_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (packs,) in iter_buckets(batches, 1):
            shared = filter_shared_seeds(unpack_records(packs, _CANDIDATE_SPAN_DTYPE))
            yield pa.record_batch(
                [shared[name].copy() for name in _CANDIDATE_SPAN_DTYPE.names],
                ["ends", *_REMOVED_SPAN_DTYPE.names],
            )

    copartitioned = repartition_by_bucket(
        n_buckets,
        segments,
        passages.select(*_REMOVED_SPAN_DTYPE.names).mapInArrow(
            pack_removed_spans, PACK_SCHEMA
        ),
    )
    start_segments = scratch.materialize(
        _map_to_rows(
            copartitioned, find_start_segments, "pack binary, n_stretches long"
        )
    )
    n_spans = start_segments.selectExpr("coalesce(sum(n_stretches), 0)").first()[0]
    n_passes = max(1, math.ceil(n_spans / (n_buckets * _SPANS_PER_BATCH)))
    pass_dfs = (
        repartition_by_bucket(
            n_buckets,
            start_segments.mapInArrow(
                partial(pack_candidate_spans, pass_index), PACK_SCHEMA
            ),
        )
        for pass_index in range(n_passes)
    )
    return reduce(
        DataFrame.unionByName,
        [
            scratch.materialize(
                df.mapInArrow(filter_shared_spans, _CANDIDATE_SPAN_SCHEMA)
            )
            for df in pass_dfs
        ],
    )


def _find_passages_in_spans(
    spans: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Find passages by aligning `spans` from different documents that have the same endpoints."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.array("ends", "start", "stop")).alias("stretches")
    )
    texts_with_spans = texts.join(
        broadcast_if_small(spans_by_doc, spans.count()), "doc_id"
    )
    spans_with_codes = texts_with_spans.mapInArrow(
        partial(_add_word_codes, rule), _SPAN_WITH_CODES_SCHEMA
    ).repartition("ends")
    return _map_to_rows(
        spans_with_codes.sortWithinPartitions("ends", "doc_id", "start"),
        partial(_align_candidate_spans, rule),
        _PASSAGE_ROW_SCHEMA,
    )


def _find_remaining_start_segments(
    segments: np.ndarray, removed_spans: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return the segments that are not fully removed, each with the range of segments where a span from it may end."""
    # Concatenate the documents with enough padding that no span can cross a document boundary.
    doc_ids, doc_indices = np.unique(segments["doc_id"], return_inverse=True)
    extents = np.zeros(len(doc_ids), np.int32)
    min_span_words = int(rule.min_words * rule.min_identity)
    np.maximum.at(extents, doc_indices, segments["stop"])
    offsets = lengths_to_offsets(extents + 2 * rule.min_words)
    removed_doc_indices = np.searchsorted(doc_ids, removed_spans["doc_id"])
    is_removed = np.zeros(offsets[-1], bool)
    for doc_index, (_, start, stop) in zip(
        removed_doc_indices, removed_spans.tolist(), strict=True
    ):
        is_removed[offsets[doc_index] : offsets[doc_index + 1]][start:stop] = True
    starts = offsets[doc_indices] + segments["start"]
    stops = offsets[doc_indices] + segments["stop"]
    remaining_before = lengths_to_offsets(~is_removed)
    order = np.argsort(starts, kind="stable")
    remaining = order[(remaining_before[stops] > remaining_before[starts])[order]]
    segments, starts, stops = (
        segments.take(remaining),
        starts[remaining],
        stops[remaining],
    )
    hashes = mix64(
        mix64(segments["source_id"].view(np.uint64))
        + segments["source_start"].astype(np.uint64)
    )

    # In a tandem repeat, a segment recurs without a gap. Keep only its first and last occurrences as representatives.
    run_ids = np.cumsum(starts > np.roll(stops, 1))
    order = np.argsort(hashes, kind="stable")
    repeat_starts = run_starts(
        hashes[order],
        run_ids[order],
        np.cumsum(np.diff(starts[order], prepend=0) >= min_span_words),
    )
    selected = np.union1d(order[repeat_starts], order[repeat_starts - 1])
    starts, stops = starts[selected], stops[selected]

    first_end_indices = np.searchsorted(stops, starts + min_span_words).clip(
        min=np.arange(len(selected))
    )
    counts = (
        np.searchsorted(starts, stops + 2 * rule.min_words) - first_end_indices
    ).clip(min=0)
    return build_records(
        _START_SEGMENT_DTYPE,
        *(segments[name][selected] for name in _REMOVED_SPAN_DTYPE.names),
        hashes[selected],
        first_end_indices,
        counts,
    )


def _iter_candidate_spans(
    segments: np.ndarray, pass_index: int, n_passes: int
) -> Iterator[np.ndarray]:
    """Yield the spans that start in one hash partition of the `_find_remaining_start_segments` output.

    Each span's `seed` is a hash of both its endpoints.
    """
    doc_ids, starts, stops, hashes, first_end_indices, counts = (
        segments[name] for name in _START_SEGMENT_DTYPE.names
    )
    selected = np.flatnonzero(hashes % n_passes == pass_index)
    for chunk in (
        selected[rows] for rows in bounded_slices(counts[selected], _SPANS_PER_BATCH)
    ):
        start_indices = np.repeat(chunk, counts[chunk])
        end_indices = concat_ranges(first_end_indices[chunk], counts[chunk])
        seeds = (mix64(hashes[start_indices]) + hashes[end_indices]).view(np.int64)
        yield build_records(
            _CANDIDATE_SPAN_DTYPE,
            seeds,
            doc_ids[start_indices],
            starts[start_indices],
            stops[end_indices],
        )


def _add_word_codes(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each span with the `codes` of its words, including a margin on both sides."""
    for batch in text_batches(batches):
        words = split_on_whitespace(batch["text"])
        doc_indices = np.repeat(
            np.arange(len(batch)), batch["stretches"].value_lengths().to_numpy()
        )
        endpoint_hashes, starts, stops = (
            batch["stretches"].flatten().flatten().to_numpy().reshape(-1, 3).T
        )
        range_columns = {
            "start": starts.astype(np.int32),
            "stop": stops.astype(np.int32),
        }
        spans = pa.record_batch(
            {
                "ends": endpoint_hashes,
                "doc_id": batch["doc_id"].take(doc_indices),
                **range_columns,
            }
        )
        codes = words.hashes().astype(_CODE_DTYPE)
        excerpt_starts = words.bounds[doc_indices] + (starts - rule.margin).clip(min=0)
        lengths = (
            np.minimum(
                words.bounds[doc_indices] + stops + rule.margin,
                words.bounds[doc_indices + 1],
            )
            - excerpt_starts
        )
        for rows in bounded_slices(lengths, _PAGES_PER_BATCH * _WORDS_PER_PAGE):
            excerpts = to_binary_array(
                codes[concat_ranges(excerpt_starts[rows], lengths[rows])],
                lengths_to_offsets(lengths[rows]),
            )
            yield spans[rows].append_column("codes", excerpts.cast(pa.binary()))


class _Stretch:
    """A candidate span. `words` is `text[start:stop]`, where `text` is the document excerpt starting at `offset`."""

    def __init__(self, row: dict, rule: PassageRule):
        self.doc_id = row["doc_id"]
        self.offset = max(0, row["start"] - rule.margin)
        self.text = np.frombuffer(row["codes"], _CODE_DTYPE).tolist()
        self.start, self.stop = row["start"] - self.offset, row["stop"] - self.offset
        self.words = self.text[self.start : self.stop]
        self.pairs = _encode_bigrams(
            row["codes"][
                self.start * _CODE_DTYPE.itemsize : self.stop * _CODE_DTYPE.itemsize
            ]
        )
        self.distinct_pairs = set(self.pairs)

    def neighbours(self, rule: PassageRule) -> set[int]:
        """Return the words around the span. An alignment must match one of them to extend beyond it."""
        radius = edit_budget(rule.min_identity, rule.min_words) + 1
        return {
            *self.text[max(0, self.start - radius) : self.start],
            *self.text[self.stop : self.stop + radius],
        }

    def passage_from(self, source: "_Stretch", rule: PassageRule) -> dict | None:
        core = Alignment(
            self.start,
            self.stop,
            source.start,
            source.stop,
            abs(len(self.words) - len(source.words)),
        )
        if source.doc_id == self.doc_id or core.identity < rule.min_identity:
            return None
        if _count_shared_bigrams(
            self.pairs, source.distinct_pairs
        ) < rule.min_shared_pairs(len(self.words)):
            return None
        core = core._replace(edits=edit_distance(self.words, source.words))
        if not (
            alignment := completed(
                self.text, source.text, core, rule.min_identity, rule.min_words
            )
        ):
            return None
        source_fields = {
            "source_id": source.doc_id,
            "source_start": source.offset + alignment.source_start,
        }
        span = {
            "start": self.offset + alignment.start,
            "stop": self.offset + alignment.stop,
        }
        return {
            "doc_id": self.doc_id,
            **span,
            **source_fields,
            "identity": alignment.identity,
        }


def _align_candidate_spans(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[dict]]:
    """Align each span with earlier spans that have the same endpoints.

    A span that aligns is a duplicate and is not used as a source for later spans.
    """
    endpoint_hash, sources, by_neighbour = None, {}, defaultdict(list)
    for batch in batches:
        passages = []
        for row in python_values(batch.to_struct_array()):
            if row["ends"] != endpoint_hash:
                endpoint_hash, sources, by_neighbour = (
                    row["ends"],
                    {},
                    defaultdict(list),
                )
            span = _Stretch(row, rule)
            candidates, neighbours = sources.values(), sorted(span.neighbours(rule))
            if len(span.text) < rule.min_words:
                candidates = []
            elif len(span.words) < rule.min_words:
                candidates = dict.fromkeys(
                    source
                    for word in neighbours
                    for source in by_neighbour.get(word, [])
                )
            if passage := next(
                filter(
                    None, (span.passage_from(source, rule) for source in candidates)
                ),
                None,
            ):
                passages.append(passage)
            elif (
                sources.setdefault((row["codes"], span.start, span.stop), span) is span
            ):
                for word in neighbours:
                    by_neighbour[word].append(span)
        yield passages


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages that are fully contained in another passage of the same document."""
    order_by = "start, stop DESC, identity DESC, source_id, source_start"
    max_previous_stop = f"max(stop) OVER (PARTITION BY doc_id ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        passages.withColumn("reached", F.expr(max_previous_stop))
        .where("stop > coalesce(reached, 0)")
        .drop("reached")
    )


def _remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Return each text with its passages removed, and the number of words removed. Null texts stay null."""
    results = []
    for rows in text_slices(texts):
        words, (_, offsets) = split_on_whitespace(texts[rows]), to_bytes_and_offsets(
            texts[rows]
        )
        base_offsets = offsets[words.owners()]
        starts = words.starts - base_offsets
        stops = words.stops - base_offsets
        word_ranges = pairwise(words.bounds.tolist())
        for text, spans, (first, last) in zip(
            texts[rows], passages[rows], word_ranges, strict=True
        ):
            word_offsets = starts[first:last], stops[first:last]
            result = (
                _remove_passages_from_text(
                    text.as_buffer().to_pybytes(), *word_offsets, spans.as_py()
                )
                if text.is_valid
                else (None, 0)
            )
            results.append(result)
    return pa.array(results, pa.struct({"text": pa.string(), "n_words": pa.int64()}))


def _remove_passages_from_text(
    text: bytes, starts: np.ndarray, stops: np.ndarray, passages: list[dict]
) -> tuple[bytes, int]:
    """Return the text with its passages removed, and the number of words removed.

    The remaining parts are joined with a newline if the passage began or ended a line, and with a space otherwise.
    """
    keep_mask = np.ones(len(starts), bool)
    for passage in passages:
        keep_mask[passage["start"] : passage["stop"]] = False
    gap_starts = np.concatenate([[0], stops])
    gap_stops = np.concatenate([starts, [len(text)]])
    padded = np.concatenate([[False], keep_mask, [False]])

    parts, trailing_whitespace = [], b""
    for start, stop in (
        np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2).tolist()
    ):
        if parts:
            parts.append(
                b"\n"
                if b"\n"
                in trailing_whitespace + text[gap_starts[start] : gap_stops[start]]
                else b" "
            )
        parts.append(
            text[
                gap_stops[start] if start else 0 : (
                    gap_starts[stop] if stop < len(keep_mask) else len(text)
                )
            ]
        )
        trailing_whitespace = text[gap_starts[stop] : gap_stops[stop]]
    return b"".join(parts), int(np.count_nonzero(~keep_mask))
