"""Topic reports. Input posts must already have `cluster_id` and any scores the report needs.

Topic sizes can be heavily skewed, so posts are always aggregated before window functions are applied.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.defaults import N_EXAMPLES, N_TOP_WORDS
from postlens.functions.columns import exprs
from postlens.functions.display import SENTIMENT_MARKERS, post_badges, rounded_mean
from postlens.functions.times import utc_day
from postlens.operators.explorer import NEWEST_FIRST
from postlens.operators.ordered import top_n_per_group
from postlens.operators.terms import compute_tfidf_weights

# Per-topic averages: output name -> (source column, decimal places to report).
MEAN_METRICS = {
    "avg_likes": ("like_count", 1),
    "avg_reposts": ("repost_count", 1),
    "avg_replies": ("reply_count", 1),
    "avg_urls": ("nb_urls", 2),
    "avg_exclamations": ("nb_exclamations", 2),
    "avg_uppercase": ("ratio_uppercase", 3),
}

_EXAMPLE_FIELDS = (
    "post_id, profile_name, text_raw, created_at, sentiment_label, credibility_score"
)
_PERCENT_FAKE = "100 * int(fakenews_label = 'fake')"

_HLL_LG_CONFIG_K = 14
_QUANTILE_ACCURACY = 2000


def top_words(
    posts: DataFrame, vocabulary: DataFrame, n: int = N_TOP_WORDS
) -> DataFrame:
    """Return each topic's top `n` terms by total TF-IDF weight, using a saved vocabulary."""
    weights = compute_tfidf_weights(posts, vocabulary, "cluster_id")
    scores = weights.groupBy("cluster_id", "term").agg(F.expr("sum(weight) AS score"))
    # Compare at nine decimal places so that floating-point summation order cannot break ties.
    ranked = top_n_per_group(scores, "cluster_id", "rint(score * 1e9) DESC, term", n)
    return ranked.selectExpr("cluster_id", "rank", "term", "score")


def latest_examples(posts: DataFrame, n: int = N_EXAMPLES) -> DataFrame:
    """Return the latest `n` posts per topic, ranked in `example_no`."""
    return top_n_per_group(posts, "cluster_id", NEWEST_FIRST, n, rank="example_no")


def examples_with_badges(posts: DataFrame, n: int = N_EXAMPLES) -> DataFrame:
    """Return the latest posts per topic with time, sentiment and credibility badges."""
    badges = post_badges("created_at", "sentiment_label", "credibility_score")
    examples = latest_examples(posts, n).withColumns(badges)
    return examples.selectExpr(
        "cluster_id", "example_no", "post_id", "profile_name", "text_raw", *badges
    )


def topic_statistics(posts: DataFrame) -> DataFrame:
    """Aggregate post count, sentiment, credibility and engagement per topic, rounded for display."""
    sentiments = sorted(SENTIMENT_MARKERS)
    count_cols = [f"n_{label}" for label in sentiments]
    statistics = posts.groupBy("cluster_id").agg(
        *exprs(
            "count(*) AS n_posts",
            *[
                f"count_if(sentiment_label = '{label}') AS n_{label}"
                for label in sentiments
            ],
            "count(fakenews_label) AS n_scored",
        ),
        rounded_mean(_PERCENT_FAKE, 1).alias("pct_fake"),
        rounded_mean("credibility_score", 3).alias("avg_credibility"),
        *[
            rounded_mean(column, decimals).alias(name)
            for name, (column, decimals) in MEAN_METRICS.items()
        ],
    )
    when_clauses = " ".join(f"WHEN n_{label} THEN '{label}'" for label in sentiments)
    dominant = f"CASE nullif(greatest({', '.join(count_cols)}), 0) {when_clauses} END"
    return statistics.selectExpr("*", f"{dominant} AS dominant_sentiment")


def topic_report(
    posts: DataFrame,
    vocabulary: DataFrame,
    n_words: int = N_TOP_WORDS,
    n_examples: int = N_EXAMPLES,
) -> DataFrame:
    """Extend `topic_statistics` with a `languages` map and `top_words`, `top_scores` and `examples` arrays.

    `posts` is scanned four times.
    """
    language_counts = (
        posts.filter("lang_detected IS NOT NULL")
        .groupBy("cluster_id", "lang_detected")
        .count()
    )
    histograms = language_counts.groupBy("cluster_id").agg(
        F.expr(
            "map_from_entries(sort_array(collect_list(struct(lang_detected, count)))) AS languages"
        )
    )
    words = top_words(posts, vocabulary, n_words).groupBy("cluster_id")
    examples = latest_examples(posts, n_examples).groupBy("cluster_id")
    word_lists = words.agg(
        F.expr("sort_array(collect_list(struct(rank, term, score))) AS words")
    )
    example_lists = examples.agg(
        F.expr(
            f"sort_array(collect_list(struct(example_no, {_EXAMPLE_FIELDS}))) AS examples"
        )
    )
    report = topic_statistics(posts)
    for section in (histograms, word_lists, example_lists):
        report = report.join(section, "cluster_id", "left")
    return report.selectExpr(
        "* EXCEPT (languages, words, examples)",
        "coalesce(languages, map()) AS languages",
        "coalesce(words.term, array()) AS top_words",
        "coalesce(words.score, array()) AS top_scores",
        "coalesce(examples, array()) AS examples",
    )


def label_distribution(posts: DataFrame) -> DataFrame:
    """Return language and sentiment histograms per topic, flagging each one's most frequent label as `dominant`."""
    counts = posts.groupBy("cluster_id", "lang_detected", "sentiment_label").agg(
        F.expr("count(*) AS n")
    )
    facets = "stack(2, 'language', lang_detected, 'sentiment', sentiment_label) AS (facet, label)"
    unpivoted = counts.selectExpr("cluster_id", "n", facets).filter("label IS NOT NULL")
    histograms = unpivoted.groupBy("cluster_id", "facet", "label").agg(
        F.expr("sum(n) AS n_posts")
    )
    return histograms.selectExpr(
        "*",
        "n_posts / sum(n_posts) OVER (PARTITION BY cluster_id, facet) AS share",
        "row_number() OVER (PARTITION BY cluster_id, facet ORDER BY n_posts DESC, label) = 1 AS dominant",
    )


def credibility(posts: DataFrame) -> DataFrame:
    """Return each topic's mean credibility and percentage of scored posts labelled fake."""
    return posts.groupBy("cluster_id").agg(
        *exprs(
            "count(*) AS n_posts",
            "count(fakenews_label) AS n_scored",
            "avg(credibility_score) AS avg_credibility",
            f"avg({_PERCENT_FAKE}) AS pct_fake",
        )
    )


def topic_engagement(posts: DataFrame) -> DataFrame:
    """Return each topic's post count, size rank and unrounded `MEAN_METRICS`."""
    mean_exprs = [
        f"avg({column}) AS {name}" for name, (column, _) in MEAN_METRICS.items()
    ]
    topic_stats = posts.groupBy("cluster_id").agg(
        *exprs("count(*) AS n_posts", *mean_exprs)
    )
    size_rank = "row_number() OVER (ORDER BY n_posts DESC, cluster_id) AS size_rank"
    return topic_stats.selectExpr("cluster_id", "n_posts", size_rank, *MEAN_METRICS)


def daily_trend(posts: DataFrame) -> DataFrame:
    """Return volume, daily share, rolling 7-day volume, sentiment and credibility by topic and UTC creation date."""
    daily_stats = (
        posts.filter("created_at IS NOT NULL")
        .groupBy("cluster_id", utc_day("created_at").alias("day"))
        .agg(
            *exprs(
                "count(*) AS n_posts",
                "avg(int(sentiment_label = 'negative')) AS negative_share",
                "avg(credibility_score) AS avg_credibility",
            )
        )
    )
    rolling_window = "PARTITION BY cluster_id ORDER BY unix_date(day) RANGE BETWEEN 6 PRECEDING AND CURRENT ROW"
    return daily_stats.selectExpr(
        "cluster_id",
        "day",
        "n_posts",
        "n_posts / sum(n_posts) OVER (PARTITION BY day) AS day_share",
        f"sum(n_posts) OVER ({rolling_window}) AS n_last_7_days",
        "negative_share",
        "avg_credibility",
    )


def source_distribution(posts: DataFrame) -> DataFrame:
    """Return each topic's `share` of each source, and its `lift` over the topic's share of all sources."""
    counts = (
        posts.filter("source IS NOT NULL")
        .groupBy("source", "cluster_id")
        .agg(F.expr("count(*) AS n_posts"))
    )
    topic_totals = counts.groupBy("cluster_id").agg(F.expr("sum(n_posts) AS n"))
    overall_shares = topic_totals.selectExpr(
        "cluster_id", "n / sum(n) OVER () AS overall_share"
    )
    source_shares = counts.selectExpr(
        "*", "n_posts / sum(n_posts) OVER (PARTITION BY source) AS share"
    )
    return source_shares.join(overall_shares, "cluster_id").selectExpr(
        "source", "cluster_id", "n_posts", "share", "share / overall_share AS lift"
    )


def author_reach(posts: DataFrame) -> DataFrame:
    """Estimate distinct authors per topic for each UTC day and overall (`period` = 'all').

    Uses HyperLogLog sketches with a standard error under 1%. Daily sketches are merged for the overall count,
    so shuffle size does not grow with the number of authors.
    """
    daily_sketches = (
        posts.filter("profile_id IS NOT NULL AND created_at IS NOT NULL")
        .groupBy("cluster_id", utc_day("created_at").alias("day"))
        .agg(
            *exprs(
                "count(*) AS n",
                f"hll_sketch_agg(xxhash64(profile_id), {_HLL_LG_CONFIG_K}) AS authors",
            )
        )
    )
    period_sketches = daily_sketches.selectExpr(
        "*", "explode(array(string(day), 'all')) AS period"
    )
    return period_sketches.groupBy("cluster_id", "period").agg(
        *exprs(
            "sum(n) AS n_posts",
            "hll_sketch_estimate(hll_union_agg(authors)) AS n_authors",
        )
    )


def engagement_quantiles(posts: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of likes, reposts and replies per topic, with at most 0.05% rank error."""
    summaries = [
        f"""struct('{metric}' AS metric, count({metric}) AS n_values, max({metric}) AS max_value,
            percentile_approx({metric}, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS p)"""
        for metric in ("like_count", "repost_count", "reply_count")
    ]
    topic_stats = posts.groupBy("cluster_id").agg(
        F.expr(f"array({', '.join(summaries)}) AS metrics")
    )
    metric_stats = topic_stats.selectExpr("cluster_id", "inline(metrics)").filter(
        "n_values > 0"
    )
    return metric_stats.selectExpr(
        "* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
    )
