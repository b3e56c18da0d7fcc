"""Term reports: trending terms, frequent terms and vocabulary drift."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.defaults import N_TOP_WORDS
from postlens.functions.columns import exprs
from postlens.functions.text import tokens
from postlens.functions.times import timestamp_literal, utc_day
from postlens.operators.backlog import filter_embeddable
from postlens.operators.ordered import top_n_per_group
from postlens.operators.terms import remove_stop_words
from postlens.placement import broadcast_if_small, spread

_WEEK = timedelta(days=7)


def trending_terms(
    posts: DataFrame,
    stop_words: DataFrame,
    today: date,
    n: int = N_TOP_WORDS,
    min_posts: int = 2,
) -> DataFrame:
    """Return each topic's top `n` terms by week-over-week growth for the seven days before `today`.

    `rise` is the ratio of the term's weekly post counts, with add-one smoothing to keep it finite for new terms.
    """
    created_at = F.col("created_at")
    recent = posts.filter(
        (created_at >= timestamp_literal(today - 2 * _WEEK))
        & (created_at < timestamp_literal(today))
    )
    post_terms = spread(recent).select(
        "cluster_id",
        (created_at >= timestamp_literal(today - _WEEK)).alias("is_now"),
        F.explode(F.array_distinct(tokens("text_clean"))).alias("term"),
    )
    weekly_counts = post_terms.groupBy("cluster_id", "term").agg(
        *exprs("count_if(is_now) AS n_now", "count_if(NOT is_now) AS n_before")
    )
    trending = remove_stop_words(
        weekly_counts.filter(f"n_now >= {min_posts:d} AND n_now > n_before"), stop_words
    )
    scored = trending.selectExpr("*", "(n_now + 1) / (n_before + 1) AS rise")
    ranked = top_n_per_group(scored, "cluster_id", "rise DESC, n_now DESC, term", n)
    return ranked.selectExpr("cluster_id", "rank", "term", "n_now", "n_before", "rise")


def frequent_terms(
    clean_posts: DataFrame, stop_words: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return stop word candidates: terms that make up at least `min_share` of their language's tokens.

    Map-side aggregation makes exact counts cheap, so `estimate` holds the exact count.
    """
    labelled = spread(clean_posts.filter("lang_detected IS NOT NULL"))
    occurrences = labelled.select(
        "lang_detected", F.explode(tokens("text_clean")).alias("term")
    )
    raw_counts = occurrences.groupBy("lang_detected", "term").agg(
        F.expr("count(*) AS estimate")
    )
    counts = remove_stop_words(raw_counts, stop_words)
    totals = counts.groupBy("lang_detected").agg(F.expr("sum(estimate) AS n_tokens"))
    # At most 1 / min_share terms can reach the threshold, so join only those candidates to the totals.
    candidates = top_n_per_group(
        counts, "lang_detected", "estimate DESC, term", int(1 / min_share) + 1
    )
    frequent = candidates.join(totals, "lang_detected").filter(
        F.col("estimate") >= F.col("n_tokens") * min_share
    )
    return frequent.selectExpr("lang_detected", "term", "n_tokens", "estimate")


def vocabulary_drift(
    clean_posts: DataFrame, stop_words: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return the out-of-vocabulary rate and the most frequent unknown term for each UTC fetch date.

    `n_blank` counts the posts with no in-vocabulary terms, whose embedding is therefore zero.
    """
    entries = stop_words.selectExpr("word AS term", "true AS is_stop").union(
        vocabulary.selectExpr("term", "false")
    )
    lookup = entries.groupBy("term").agg(F.expr("any(is_stop) AS is_stop"))

    posts = spread(filter_embeddable(clean_posts).filter("fetched_at IS NOT NULL"))
    occurrences = posts.select(
        utc_day("fetched_at").alias("day"),
        "post_id",
        F.posexplode_outer(tokens("text_clean")).alias("pos", "term"),
    ).join(broadcast_if_small(lookup, entries.count()), "term", "left")
    # Compute both counts in one pass: group in-vocabulary tokens by post and unknown tokens by term.
    counts = occurrences.groupBy(
        *exprs(
            "day",
            "if(NOT is_stop, post_id, NULL) AS covered_post",
            "if(is_stop IS NULL, term, NULL) AS unknown",
        )
    ).agg(*exprs("count(*) AS n", "count_if(pos IS NULL OR pos = 0) AS n_posts"))

    is_unknown = "unknown IS NOT NULL"
    daily_stats = counts.groupBy("day").agg(
        *exprs(
            "sum(n_posts) AS n_posts",
            f"sum(if({is_unknown} OR covered_post IS NOT NULL, n, 0)) AS n_tokens",
            f"sum(if({is_unknown}, n, 0)) AS n_unknown",
            "sum(n_posts) - count(covered_post) AS n_blank",
            f"min_by(unknown, struct(-n, unknown)) FILTER (WHERE {is_unknown}) AS top_unknown",
        )
    )
    share = "try_divide(n_unknown, n_tokens) AS unknown_share"
    return daily_stats.selectExpr(
        "day", "n_posts", "n_tokens", "n_unknown", share, "n_blank", "top_unknown"
    )
