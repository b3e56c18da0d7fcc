"""Queries for term counts, TF-IDF weights, LSA components, embeddings and vector format conversion."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from postlens.models.lsa import FittedTextModel, TextModel, fit_text_model
from postlens.operators import backlog, term_reports, terms
from postlens.operators.vectors import normalize_and_pad, with_width_and_norm
from postlens.placement import spread
from postlens.plans import upserts, vectorize
from postlens.queries.inputs import (
    RUN_TIME,
    read_table,
    read_tables,
    table_with_actions,
    create_scratch_store,
)
from postlens.sources import vector_files
from postlens.sources.scratch import ScratchDirectory
from postlens.sources.tables import (
    EMBEDDINGS,
    LSA_TERMS,
    POST_VECTORS,
    POSTS_CLEAN,
    STOP_WORDS,
    VOCABULARY,
)


def vectorize_job(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the vectorize job and return the upserted embeddings, flagging whether the text model was refitted."""
    run = vectorize.vectorize_job(create_scratch_store(spark, folder), run_time)
    return run.rows.selectExpr("post_id", f"{run.refit} AS refit", "embedding")


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return term frequencies per clean post, excluding stop words."""
    return terms.count_terms(*read_tables(spark, folder, POSTS_CLEAN, STOP_WORDS))


def fit_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a vocabulary on the clean corpus, save it and return the saved rows without `n_fit`."""
    corpus = _read_corpus(spark, folder)
    stop_words = read_table(spark, folder, STOP_WORDS)
    with create_scratch_store(spark).step("fit vocabulary") as step:
        write_result = step.replace(
            VOCABULARY, terms.fit_vocabulary(corpus, stop_words, corpus.count())
        )
    return write_result.rows.drop("n_fit")


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights per clean post using a newly fitted vocabulary."""
    return terms.compute_tfidf_weights(
        _read_corpus(spark, folder), fit_vocabulary(spark, folder)
    )


def fit_lsa(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a text model, then return its LSA components with their highest-weighted terms."""
    model = _fit_model(spark, folder)
    if model is None:
        return spark.createDataFrame(
            [], "component int, singular_value double, top_terms array<string>"
        )
    with create_scratch_store(spark).step("fit text model") as step:
        step.replace(LSA_TERMS, model.to_table(spark))
    return spark.createDataFrame(model.components())


def refit_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the text model and embed the whole clean corpus."""
    model = _fit_model(spark, folder)
    if model is None:
        return spark.createDataFrame(
            [], "post_id string, n_terms int, embedding array<float>"
        )
    return model.embed(_read_corpus(spark, folder))


def embed_pending_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Embed clean posts that have no vector yet, using the saved text model."""
    vectors, lsa_terms = read_tables(spark, folder, POST_VECTORS, LSA_TERMS)
    return TextModel.from_table(lsa_terms).embed(
        backlog.filter_pending(_read_corpus(spark, folder), vectors)
    )


def upsert_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute missing, null and zero vectors with the saved text model and return the table after the upsert."""
    store = create_scratch_store(spark, folder)
    posts_to_embed = backlog.find_posts_without_valid_vector(
        _read_corpus(spark, folder), store.read(POST_VECTORS)
    )
    upserts.upsert_vectors(
        store, TextModel.from_table(store.read(LSA_TERMS)).embed(posts_to_embed)
    )
    return table_with_actions(store, POST_VECTORS, "replaced")


def vocabulary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily out-of-vocabulary rate, which indicates when the saved vocabulary needs a refit."""
    return term_reports.vocabulary_drift(
        *read_tables(spark, folder, POSTS_CLEAN, STOP_WORDS, LSA_TERMS)
    )


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent terms per language to identify stop word candidates."""
    return term_reports.frequent_terms(
        *read_tables(spark, folder, POSTS_CLEAN, STOP_WORDS)
    )


def pad_normalize_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """L2-normalize external embeddings and term loadings, and zero-pad them to at least the storage dimension."""
    external_df, lsa_terms = read_tables(spark, folder, EMBEDDINGS, LSA_TERMS)
    vectors = external_df.selectExpr(
        "'embeddings' AS origin", "string(vec_id) AS id", "embedding AS vector"
    ).union(lsa_terms.selectExpr("'lsa_terms'", "term", "loadings"))
    return normalize_and_pad(spread(vectors), "vector")


def export_vectors_text(spark: SparkSession, folder: str) -> DataFrame:
    """Export embeddings to CSV in the bracketed format a vector database loads, and return the exported rows."""
    return vector_files.read_vector_texts(spark, _export_vectors(spark, folder))


def import_vectors_text(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip embeddings through CSV and return them as numeric arrays with their dimension and norm."""
    vectors = vector_files.import_vectors(spark, _export_vectors(spark, folder))
    return with_width_and_norm(vectors, "embedding").select(
        "post_id", "width", "norm", "embedding"
    )


def _read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return backlog.filter_embeddable(read_table(spark, folder, POSTS_CLEAN))


def _fit_model(spark: SparkSession, folder: str) -> FittedTextModel | None:
    return fit_text_model(
        _read_corpus(spark, folder), read_table(spark, folder, STOP_WORDS)
    )


def _export_vectors(spark: SparkSession, folder: str) -> str:
    export_path = ScratchDirectory(spark).path("vectors")
    vector_files.export_vectors(
        spread(read_table(spark, folder, POST_VECTORS)), export_path
    )
    return export_path
