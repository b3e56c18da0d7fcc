"""Reports on the authors and content of low-credibility posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.columns import exprs
from postlens.operators.backlog import filter_embeddable
from postlens.operators.explorer import with_credibility, with_sentiment
from postlens.operators.topics import MEAN_METRICS

_NUM_SALT_BUCKETS = 1024


def author_profiles(
    clean_posts: DataFrame, clusters: DataFrame, credibility: DataFrame
) -> DataFrame:
    """Return each author's latest handle, post count, total likes, main topic and credibility metrics."""
    authored_posts = clean_posts.filter("profile_id IS NOT NULL").join(
        clusters, "post_id", "left"
    )
    recency_key = "struct(created_at IS NULL AS untimed, -unix_micros(created_at) AS age, post_id, profile_name)"
    author_topic_stats = (
        with_credibility(authored_posts, credibility)
        .groupBy("profile_id", "cluster_id")
        .agg(
            *exprs(
                f"min({recency_key}) AS newest",
                "count(*) AS n",
                "sum(like_count) AS likes",
                "count(fakenews_label) AS scored",
                "count_if(fakenews_label = 'fake') AS fake",
                "sum(credibility_score) AS credibility",
            )
        )
    )
    return author_topic_stats.groupBy("profile_id").agg(
        *exprs(
            "min(newest).profile_name AS profile_name",
            "sum(n) AS n_posts",
            "coalesce(sum(likes), 0) AS total_likes",
            "min_by(cluster_id, struct(cluster_id IS NULL, -n, cluster_id)) AS main_cluster",
            "sum(scored) AS n_scored",
            "sum(fake) AS n_fake",
            "try_divide(sum(credibility), sum(scored)) AS avg_credibility",
        )
    )


def find_duplicate_texts(clean_posts: DataFrame, credibility: DataFrame) -> DataFrame:
    """Return cleaned texts shared by multiple posts, with their author count, time range and 'fake' label count."""
    candidates = with_credibility(
        _find_duplicate_candidates(filter_embeddable(clean_posts)),
        credibility.filter("label = 'fake'"),
    )
    text_stats = candidates.groupBy("text_clean").agg(
        *exprs(
            "count(*) AS n_posts",
            "count(DISTINCT profile_id) AS n_authors",
            "count(DISTINCT cleaned_at) AS n_runs",
            "min(created_at) AS first_created",
            "max(created_at) AS last_created",
            "coalesce(sum(like_count), 0) AS total_likes",
            "count(fakenews_label) AS n_fake",
        )
    )
    return text_stats.filter("n_posts >= 2")


def signals_by_verdict(
    clean_posts: DataFrame, sentiment: DataFrame, credibility: DataFrame
) -> DataFrame:
    """Average the engagement and text metrics by credibility and sentiment label, with subtotals under 'all'."""
    label_columns = ["fakenews_label", "sentiment_label"]
    metrics = {
        name: column
        for name, (column, _) in MEAN_METRICS.items()
        if name != "avg_replies"
    }
    posts = with_credibility(
        with_sentiment(clean_posts, sentiment), credibility
    ).fillna("unscored", label_columns)
    # Pre-aggregate by label pair so the cube does not replicate every post for each grouping set.
    partial_aggs = [
        f"struct(sum({column}) AS total, count({column}) AS n) AS {column}"
        for column in metrics.values()
    ]
    label_stats = posts.groupBy(*label_columns).agg(
        *exprs("count(*) AS n", *partial_aggs)
    )
    mean_exprs = [
        f"try_divide(sum({column}.total), sum({column}.n)) AS {name}"
        for name, column in metrics.items()
    ]
    return (
        label_stats.cube(*label_columns)
        .agg(*exprs("sum(n) AS n_posts", *mean_exprs))
        .fillna("all", label_columns)
    )


def _find_duplicate_candidates(posts: DataFrame) -> DataFrame:
    """Return posts whose text hash occurs more than once. This prunes most texts without missing any duplicates.

    The join key is salted by post id so that heavily duplicated texts do not skew the join.
    """
    hashed_posts = posts.selectExpr(
        "*",
        "xxhash64(text_clean) AS text_hash",
        f"pmod(hash(post_id), {_NUM_SALT_BUCKETS}) AS salt",
    )
    counts = hashed_posts.groupBy("text_hash", "salt").agg(F.expr("count(*) AS n"))
    duplicate_hashes = counts.selectExpr(
        "*", "sum(n) OVER (PARTITION BY text_hash) AS copies"
    ).filter("copies >= 2")
    return hashed_posts.join(duplicate_hashes, ["text_hash", "salt"], "left_semi").drop(
        "text_hash", "salt"
    )
