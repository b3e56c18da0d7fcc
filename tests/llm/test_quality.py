"""Test the quality classifier against a brute-force k-NN vote and on held-out labels."""

import zlib

import numpy as np
import pytest

from postlens.llm import queries
from postlens.llm.quality import SHARPNESS, QualityModel, fit_quality_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    read_table_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    return make_random_text(seed, 80).upper().replace(" ", "!!! ")


def test_blockwise_knn_vote_matches_brute_force():
    rng = np.random.default_rng(0)
    train_vectors = rng.standard_normal((500, 8))
    query_vectors = rng.standard_normal((300, 8))
    labels = rng.integers(0, 2, 500)
    scores = QualityModel(np.zeros(0), np.zeros(0), train_vectors, labels).vote(
        query_vectors, neighbours=7
    )
    for score, cosines in zip(scores, query_vectors @ train_vectors.T, strict=True):
        nearest = np.argsort(cosines)[-7:]
        assert score == pytest.approx(
            np.average(labels[nearest], weights=cosines[nearest] ** SHARPNESS)
        )


def test_edge_case_scores_depend_only_on_full_text(spark):
    rows = [
        (n, make_random_text(n, 80) if n % 3 else make_corrupted_text(n))
        for n in range(100, 190)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(100, 190)] + [
        (100, 1),
        (0, None),
        (None, 0),
        (1, 7),
        (999, 0),
    ]
    text_with_corrupted_suffix = (
        make_random_text(1, 300)
        + " "
        + " ".join(make_corrupted_text(n) for n in range(200))
    )
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        rows[0],
        (None, make_corrupted_text(7)),
        (50, make_corrupted_text(7)),
        (51, make_random_text(7, 80)),
        (52, text_with_corrupted_suffix),
    ]
    docs_df = documents(spark, rows, score="s", label="l", draw="d")
    model = fit_quality_model(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=80
    )
    assert len(model.labels) == 80

    scored_rows = model.with_scores(docs_df).select("doc_id", "score").collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        scores[None] == pytest.approx(scores[50])
        and max(scores[50], scores[52]) < 0.3 < 0.9 < scores[51]
    )
    assert scores[0] == scores[1] == scores[2] == (model.labels.sum() + 1) / 82
    accepted_df = model.accepted(docs_df)
    assert accepted_df.columns == docs_df.columns and accepted_df.count() == sum(
        row.score >= 0.7 for row in scored_rows
    )


def test_model_without_labels_scores_one_half_and_accepts_all_rows(spark):
    docs_df = documents(spark, ["some text", None])
    model = fit_quality_model(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert [row.score for row in model.with_scores(docs_df).collect()] == [0.5, 0.5]
    assert model.accepted(docs_df).count() == 2


def test_query_meets_minimum_recall_on_held_out_labels(spark, large_snapshot):
    predictions = {
        row.doc_id: row
        for row in queries.quality_classifier(spark, large_snapshot).collect()
    }
    assert len(predictions) == len(read_table_rows(large_snapshot, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in predictions.values())
    held_out = [
        row
        for row in read_table_rows(large_snapshot, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    for quality, min_recall in ((0, 0.95), (1, 0.99)):
        is_correct = [
            predictions[row["doc_id"]].predicted == quality
            for row in held_out
            if row["quality"] == quality
        ]
        assert np.mean(is_correct) >= min_recall
