"""Pending work for each stage. Backlogs are computed by key, not timestamp, so late-arriving posts are never missed."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.defaults import REFIT_GROWTH
from postlens.functions.columns import exprs
from postlens.functions.vectors import is_zero


def filter_embeddable(clean_posts: DataFrame) -> DataFrame:
    """Return posts with non-empty cleaned text, which form the text model's corpus."""
    return clean_posts.filter("text_clean <> ''")


def filter_scorable(posts: DataFrame) -> DataFrame:
    """Return posts with non-empty raw text, which is the input to the scoring models."""
    return posts.filter("text_raw <> ''")


def filter_pending(df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return the rows whose `post_id` is not in `processed_df`."""
    return df.join(processed_df.select("post_id"), "post_id", "left_anti")


def find_pending_work(
    posts: DataFrame,
    clean_posts: DataFrame,
    vectors: DataFrame,
    clusters: DataFrame,
    sentiment: DataFrame,
    credibility: DataFrame,
) -> DataFrame:
    """Return a (`stage`, `post_id`) row for each post that a stage has yet to process."""
    backlogs = {
        "clean": filter_pending(posts, clean_posts),
        "vectorize": filter_pending(filter_embeddable(clean_posts), vectors),
        "cluster": filter_pending(vectors, clusters),
        "sentiment": filter_pending(filter_scorable(clean_posts), sentiment),
        "credibility": filter_pending(filter_scorable(clean_posts), credibility),
    }
    stage_dfs = [
        df.selectExpr(f"'{stage}' AS stage", "post_id")
        for stage, df in backlogs.items()
    ]
    return reduce(DataFrame.unionByName, stage_dfs)


def find_edited_since_cleaning(
    posts: DataFrame, clean_posts: DataFrame, *, include_new: bool = False
) -> DataFrame:
    """Return raw posts whose content id changed since cleaning, optionally including posts not yet cleaned."""
    cleaned_cids = clean_posts.selectExpr(
        "post_id", "cid AS cleaned_cid", "true AS is_clean"
    )
    condition = (
        "cid <> cleaned_cid OR is_clean IS NULL"
        if include_new
        else "cid <> cleaned_cid"
    )
    return (
        posts.join(cleaned_cids, "post_id", "left")
        .filter(condition)
        .drop("cleaned_cid", "is_clean")
    )


def find_posts_without_valid_vector(
    clean_posts: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Return cleaned posts whose embedding is missing, null or all zeros."""
    return filter_pending(clean_posts, vectors.filter(~is_zero("embedding")))


def check_refit_needed(
    corpus: DataFrame, model: DataFrame, threshold: float = REFIT_GROWTH
) -> DataFrame:
    """Return one row whose `refit` flag is true if the model is missing or the corpus grew by at least `threshold`.

    `model` is a saved model's table, where `n_fit` is the size of its training corpus.
    """
    combined = corpus.selectExpr("1 AS is_post", "bigint(NULL) AS n_fit").union(
        model.selectExpr("NULL", "n_fit")
    )
    corpus_sizes = combined.agg(
        *exprs(
            "count(n_fit) > 0 AS has_model",
            "count(is_post) AS n_now",
            "coalesce(max(n_fit), 0) AS n_fit",
        )
    )
    growth_stats = corpus_sizes.selectExpr(
        "*", "if(n_fit > 0, (n_now - n_fit) / n_fit, 1D) AS growth"
    )
    return growth_stats.withColumn(
        "refit", F.expr("n_fit <= 0") | (F.col("growth") >= threshold)
    )
