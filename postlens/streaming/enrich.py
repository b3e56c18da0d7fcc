"""Streaming enrichment: assign topics and scores to incoming posts, and flag suspect posts."""

from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.defaults import MIN_CLEAN_LENGTH
from postlens.functions.text import tokens
from postlens.models.kmeans import Centroids
from postlens.models.lsa import TextModel
from postlens.models.scoring import ASPECTS, Classifier
from postlens.operators.cleaning import readable
from postlens.plans.score import write_scores
from postlens.session import run_concurrently
from postlens.sources.store import Store
from postlens.streaming.running import run_foreach_batch, run_to_parquet

# Schemas of the two append-only streaming output tables.
TOPIC_ASSIGNMENTS_SCHEMA = (
    "post_id string, n_terms int, cluster_id bigint, sq_distance double"
)
SUSPECT_POSTS_SCHEMA = "post_id string, profile_name string, sentiment_score float, credibility_score float, flagged_at timestamp"


def score_stream(
    store: Store,
    clean_posts: DataFrame,
    checkpoint: str,
    classifiers: Mapping[str, Classifier] | None = None,
    clock: Callable[[], datetime] = partial(datetime.now, UTC),
) -> None:
    """Write sentiment and credibility scores for incoming clean posts. Existing scores are not overwritten."""

    def score_batch(batch: DataFrame) -> None:
        posts = batch.groupBy("post_id").agg(
            F.expr("max(struct(cleaned_at, text_raw)).text_raw AS text_raw")
        )
        with store.step("stream scores") as step:
            write_tasks = [
                partial(
                    write_scores,
                    step,
                    posts,
                    aspect,
                    (classifiers or {}).get(aspect.name),
                    clock(),
                )
                for aspect in ASPECTS
            ]
            run_concurrently(store.spark, *write_tasks)

    run_foreach_batch(clean_posts, checkpoint, score_batch)


def assign_topics(
    posts: DataFrame,
    text_model: TextModel,
    centroids: Centroids,
    min_length: int = MIN_CLEAN_LENGTH,
) -> DataFrame:
    """Clean, embed and assign topics to raw posts using saved models. Stateless, so `posts` may be a stream."""
    project = text_model.projector(posts.sparkSession)

    # Embed and assign in a single UDF, so the embeddings never leave the Python worker.
    @F.arrow_udf("n_terms int, located struct<cluster_id bigint, sq_distance double>")
    def embed_and_assign(token_lists: pa.Array) -> pa.Array:
        n_terms, embeddings = project(token_lists).flatten()
        return pa.StructArray.from_arrays(
            [n_terms, centroids.locate(embeddings)], ["n_terms", "located"]
        )

    eligible_posts = readable(posts, min_length).filter(F.lit(len(centroids.ids) > 0))
    assignments = eligible_posts.select(
        "post_id", embed_and_assign(tokens("text_clean")).alias("placed")
    )
    return assignments.selectExpr("post_id", "placed.n_terms", "placed.located.*")


def topic_stream(
    posts: DataFrame,
    text_model: TextModel,
    centroids: Centroids,
    checkpoint: str,
    path: str,
) -> None:
    """Run `assign_topics` on incoming raw posts and append the results to the table at `path`."""
    run_to_parquet(assign_topics(posts, text_model, centroids), checkpoint, path)


def find_suspect_posts(
    sentiment: DataFrame, credibility: DataFrame, clean_posts: DataFrame
) -> DataFrame:
    """Return posts labeled both negative and fake, with the author from `clean_posts` where available.

    The scores may be streams. The delay between them is unbounded, so the join state is never evicted.
    Both sides are filtered before the join, so the state holds only negative and fake scores.
    """
    negative = sentiment.filter("label = 'negative'").selectExpr(
        "post_id", "score AS sentiment_score", "analyzed_at AS negative_at"
    )
    fake = credibility.filter("label = 'fake'").selectExpr(
        "post_id", "score AS credibility_score", "analyzed_at AS fake_at"
    )
    joined = negative.join(fake, "post_id").join(
        clean_posts.select("post_id", "profile_name"), "post_id", "left"
    )
    flagged_at = "greatest(negative_at, fake_at) AS flagged_at"
    return joined.selectExpr(
        "post_id", "profile_name", "sentiment_score", "credibility_score", flagged_at
    )


def suspect_stream(
    sentiment: DataFrame,
    credibility: DataFrame,
    clean_posts: DataFrame,
    checkpoint: str,
    path: str,
) -> None:
    """Append each post from `find_suspect_posts` to the table at `path` as soon as both its scores have arrived."""
    run_to_parquet(
        find_suspect_posts(sentiment, credibility, clean_posts), checkpoint, path
    )
