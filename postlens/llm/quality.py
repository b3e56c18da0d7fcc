"""Document quality classifier using weighted k-nearest neighbours in a latent semantic space.

Document frequencies are computed over the full corpus. The latent components come from a truncated SVD of a bounded
sample of labelled documents, whose vectors are broadcast. Scoring is a single scan that multiplies each block of texts
by all of those vectors, so the neighbour search is exact.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.defaults import SEED
from postlens.llm.batches import text_slices
from postlens.llm.documents import deduplicate_by_key, text_column, select_texts
from postlens.llm.quality_terms import N_TERMS, count_terms, apply_tfidf
from postlens.models.arrays import squared_norms, to_list_array, to_matrix
from postlens.models.blocks import Block, cached_blocks
from postlens.models.sparse import SparseRows
from postlens.placement import broadcast_if_small, spread
from postlens.sources.scratch import temporary_scratch

log = logging.getLogger(__name__)

MAX_EXAMPLES = 16_384
RANK = 48
N_NEIGHBOURS = 15
SHARPNESS = 8  # Exponent on the cosine weights, so distant examples don't outvote a rare type of low-quality text.
MIN_SCORE = 0.7

_N_OVERSAMPLES = 16
_POWER_ITERATIONS = 3
_EXAMPLES_PER_TASK = 2048
_TEXTS_PER_MATMUL = 128
_MIN_SIMILARITY = 1e-6


@dataclass(frozen=True)
class QualityModel:
    """Fitted k-NN model: per-term `idf`, SVD components (`axes`), and the examples' unit `vectors` and `labels`."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def with_scores(
        self, documents: DataFrame, neighbours: int = N_NEIGHBOURS
    ) -> DataFrame:
        """Add or replace `score`, the cosine-weighted mean label of the examples nearest to the full `text`.

        Examples tied with the k-th neighbour are all included. A text with no similar examples, such as a null or
        blank one, falls back to the smoothed positive rate, which is 0.5 if the model has no examples. The score
        depends only on the text, so nulls and duplicates in other columns have no effect.
        """
        return spread(documents).withColumn(
            "score", self._scorer(documents, neighbours)
        )

    def accepted(self, documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter to rows scoring at least `min_score`, preserving the schema. Without examples, keep all rows."""
        if not len(self.labels):
            log.warning("No document has a quality label, so none is rejected.")
            return documents
        return spread(documents).filter(
            self._scorer(documents, N_NEIGHBOURS) >= min_score
        )

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the weighted k-NN score for each latent vector."""
        scores = np.full(len(vectors), (self.labels.sum() + 1) / (len(self.labels) + 2))
        kth = len(self.labels) - min(neighbours, len(self.labels))
        for start in range(
            0, len(vectors) if len(self.labels) else 0, _TEXTS_PER_MATMUL
        ):
            cosines = vectors[start : start + _TEXTS_PER_MATMUL] @ self.vectors.T
            thresholds = np.partition(cosines, kth, axis=1)[:, kth, None].clip(
                min=_MIN_SIMILARITY
            )
            text_idx, example_idx = np.divmod(
                np.flatnonzero(cosines >= thresholds), len(self.labels)
            )
            weights = cosines[text_idx, example_idx].astype(np.float64) ** SHARPNESS
            positive, total = (
                np.bincount(text_idx, weights * y, len(cosines))
                for y in (self.labels[example_idx], 1)
            )
            np.divide(
                positive,
                total,
                out=scores[start : start + _TEXTS_PER_MATMUL],
                where=total > 0,
            )
        return scores

    def _scorer(self, documents: DataFrame, neighbours: int) -> Column:
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (self.idf, self.axes, self.vectors, self.labels)
        )

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            model = QualityModel(*broadcast_model.value)
            scores = np.zeros(len(texts))
            for rows in text_slices(texts):
                scores[rows] = model.vote(
                    compute_latent_vectors(texts[rows], model.idf, model.axes),
                    neighbours,
                )
            return pa.array(scores)

        # Mark as nondeterministic so Catalyst doesn't inline the UDF into a later filter and score every text twice.
        return score.asNondeterministic()(text_column())


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    rank: int = RANK,
) -> QualityModel:
    """Fit the model on documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Training samples the `max_examples` documents with the lowest `doc_id` hashes, which limits the model size to
    `4 * rank * max_examples` bytes plus the SVD components. Null and other label values are ignored, multiple labels
    for one document are averaged, and examples are deduplicated by `doc_id`.
    """
    texts = select_texts(documents)
    idf = _compute_idf(texts)
    labelled = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    labelled = labelled.join(documents.select("doc_id").distinct(), "doc_id")

    with temporary_scratch(documents.sparkSession) as scratch:
        labelled = scratch.materialize(
            labelled.selectExpr("*", "xxhash64(doc_id) / power(2, 64) + 0.5 AS draw")
        )
        candidates = labelled.filter(
            F.col("draw") * labelled.count() <= 2 * max_examples + 100
        )
        sampled = broadcast_if_small(
            candidates.orderBy("draw").limit(max_examples), max_examples
        )
        examples = deduplicate_by_key(
            scratch.materialize(texts.join(sampled, "doc_id")), "doc_id", "text"
        )
        axes = _fit_svd_components(examples, idf, rank)

        @F.arrow_udf("array<float>")
        def embed(batch: pa.Array) -> pa.Array:
            return to_list_array(
                np.vstack(
                    [
                        compute_latent_vectors(batch[rows], idf, axes)
                        for rows in text_slices(batch)
                    ]
                )
            )

        embedded = (
            examples.select("draw", "label", embed("text").alias("vector"))
            .toArrow()
            .sort_by("draw")
        )
    return QualityModel(
        idf, axes, to_matrix(embedded["vector"]), embedded["label"].to_numpy()
    )


def compute_latent_vectors(
    texts: pa.Array, idf: np.ndarray, axes: np.ndarray
) -> np.ndarray:
    """Project texts onto the SVD components and L2-normalise. A text with no terms maps to the zero vector."""
    vectors = apply_tfidf(count_terms(texts), idf).dot(axes)
    return vectors / np.sqrt(squared_norms(vectors)).clip(min=1e-12)[:, None]


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each term's smoothed IDF. A sentinel term, counted once per text, gives the total document count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_TERMS + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for rows in text_slices(batch["text"]):
                counts[:-1] += np.bincount(
                    count_terms(batch["text"][rows]).columns, minlength=N_TERMS
                )
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "n_texts": counts[counts > 0]}
        )

    doc_freqs = (
        texts.select("text")
        .mapInArrow(count_doc_freqs, "term long, n_texts long")
        .groupBy("term")
        .sum("n_texts")
        .toArrow()
    )
    counts = np.bincount(doc_freqs[0].to_numpy(), doc_freqs[1].to_numpy(), N_TERMS + 1)
    return (np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1).astype(np.float32)


def _fit_svd_components(examples: DataFrame, idf: np.ndarray, rank: int) -> np.ndarray:
    """Compute the top right singular vectors of the examples' TF-IDF matrix by distributed subspace iteration."""

    def build_tfidf_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
        return (
            apply_tfidf(count_terms(batch["text"][rows]), idf)
            for rows in text_slices(batch["text"])
        )

    def add_gram_product(acc: np.ndarray, block: Block) -> None:
        rows = SparseRows(*block)
        rows.transposed(N_TERMS).dot(rows.dot(basis), add_to=acc)

    sketch = np.random.default_rng(SEED).standard_normal(
        (N_TERMS, rank + _N_OVERSAMPLES), np.float32
    )
    with cached_blocks(
        examples.select("text"),
        build_tfidf_blocks,
        math.ceil(examples.count() / _EXAMPLES_PER_TASK),
    ) as matrix:
        matrix.fill_cache()
        for _ in range(_POWER_ITERATIONS):
            basis = np.linalg.qr(sketch).Q
            sketch = matrix.sum(add_gram_product, basis.shape, np.float32)
    return basis @ np.linalg.eigh(basis.T @ sketch).eigenvectors[:, -rank:]
