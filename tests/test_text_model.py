"""Tests for vocabulary fitting, truncated SVD and the embedding job against exact reference results."""

import numpy as np
import pytest
from postlens.operators.backlog import filter_embeddable
from postlens.operators.terms import fit_vocabulary, compute_tfidf_weights
from postlens.queries import embeddings, embeddings_sql
from postlens.sources.tables import LSA_TERMS, POST_VECTORS, POSTS_CLEAN, STOP_WORDS
from tests.helpers import (
    assert_same_rows,
    collect_by_post_id,
    make_df,
    collect_records,
    run_sql,
    make_vector,
)


def make_corpus_df(spark, *texts):
    return make_df(
        spark,
        POSTS_CLEAN,
        [{"post_id": f"p{n}", "text_clean": text} for n, text in enumerate(texts)],
    )


@pytest.fixture(scope="module", params=["small", "medium", "awkward"])
def exact(request):
    """Return a snapshot, the TF-IDF matrix of its posts with terms, and exact top singular values and projections."""
    snapshot = request.getfixturevalue(f"{request.param}_snapshot")
    weights = run_sql(embeddings_sql.TFIDF_WEIGHTS, snapshot).to_pandas()
    matrix = weights.pivot(index="post_id", columns="term", values="weight").fillna(0)
    n_posts = run_sql("FROM posts_clean WHERE text_clean <> ''", snapshot).num_rows
    rank = min(300, n_posts - 1, matrix.shape[1])
    padded_matrix = np.pad(matrix.to_numpy(), ((0, n_posts - len(matrix)), (0, 0)))
    left_vectors, singular_values, _ = np.linalg.svd(padded_matrix, full_matrices=False)
    return (
        snapshot,
        matrix,
        singular_values[:rank],
        left_vectors[: len(matrix), :rank] * singular_values[:rank],
    )


def test_singular_values_are_close_to_exact_svd(spark, exact):
    snapshot, matrix, singular_values, _ = exact
    components = collect_records(embeddings.fit_lsa(spark, snapshot))
    actual = np.array([row["singular_value"] for row in components])
    assert [row["component"] for row in components] == list(range(len(singular_values)))
    assert list(actual) == sorted(actual, reverse=True)
    assert actual == pytest.approx(
        singular_values, rel=0.1, abs=0.001 * singular_values[0]
    )
    assert (actual**2).sum() >= 0.97 * (singular_values**2).sum()
    assert all(
        len(set(row["top_terms"]) & set(matrix.columns)) == 10 for row in components
    )


def test_cosine_similarities_are_close_to_exact_svd(spark, exact):
    snapshot, matrix, _, projections = exact
    rows = collect_by_post_id(embeddings.refit_embeddings(spark, snapshot))
    rows_with_terms = [rows.pop(post_id) for post_id in matrix.index]
    actual = np.array([row["embedding"] for row in rows_with_terms])
    expected = projections / np.linalg.norm(projections, axis=1, keepdims=True)
    shared_term_mask = matrix.to_numpy() @ matrix.to_numpy().T > 0
    assert (
        np.abs(actual @ actual.T - expected @ expected.T)[shared_term_mask].mean()
        <= 0.04
    )
    assert np.linalg.norm(actual, axis=1) == pytest.approx(1, abs=1e-6)
    assert [row["n_terms"] for row in rows_with_terms] == list((matrix > 0).sum(axis=1))
    assert all(
        (row["n_terms"], row["embedding"]) == (0, make_vector())
        for row in rows.values()
    )


def test_vocabulary_excludes_rare_and_common_terms(spark):
    corpus_df = make_corpus_df(
        spark, "aa bb cc", "aa bb cc cc", "aa bb", "aa bb", "aa dd"
    )
    vocabulary_df = fit_vocabulary(corpus_df, STOP_WORDS.empty(spark), 5)
    assert {row.term: row.idf for row in vocabulary_df.collect()} == pytest.approx(
        {"bb": 1.1823, "cc": 1.6931}, abs=1e-4
    )
    weights = {
        row.term: row.weight
        for row in compute_tfidf_weights(corpus_df, vocabulary_df)
        .where("post_id = 'p1'")
        .collect()
    }
    assert weights == pytest.approx({"bb": 0.3813, "cc": 0.9245}, abs=1e-4)


def test_max_terms_keeps_most_frequent_and_breaks_ties_alphabetically(spark):
    corpus_df = make_corpus_df(spark, "zz zz bb aa", "zz bb aa", "other")
    vocabulary_df = fit_vocabulary(corpus_df, STOP_WORDS.empty(spark), 3, max_terms=2)
    assert {row.term: row.term_index for row in vocabulary_df.collect()} == {
        "aa": 0,
        "zz": 1,
    }


def test_vectorize_job_embeds_pending_posts_without_refit(spark, small_snapshot):
    expected_sql = f"SELECT post_id, false AS refit, embedding FROM ({embeddings_sql.PENDING_EMBEDDINGS})"
    assert_same_rows(
        embeddings.vectorize_job(spark, small_snapshot).toArrow(),
        run_sql(expected_sql, small_snapshot),
    )
