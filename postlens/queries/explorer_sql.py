"""DuckDB reference SQL for the explorer queries."""

from postlens.queries.embeddings_sql import token_counts

ENRICHED_POSTS = """
SELECT post_id, profile_name, text_clean, text_raw, created_at, lang_detected, like_count, repost_count,
    reply_count, nb_urls, nb_exclamations, ratio_uppercase, cluster_id,
    s.label AS sentiment_label, s.score AS sentiment_score, c.label AS fakenews_label, c.score AS credibility_score
FROM posts_clean JOIN post_clusters USING (post_id)
    LEFT JOIN post_sentiment s USING (post_id) LEFT JOIN post_credibility c USING (post_id)
WHERE text_clean IS NOT NULL
"""


def _latest_posts_sql(condition: str, limit: int = 10_000) -> str:
    return f"""
SELECT (row_number() OVER (ORDER BY created_at DESC NULLS FIRST, post_id))::INT AS rank, *
FROM ({ENRICHED_POSTS}) WHERE {condition} QUALIFY rank <= {limit}"""


def top_words_sql(relation: str) -> str:
    """Build a query for the top ten terms per cluster by total TF-IDF weight over the posts in `relation`."""
    return f"""
SELECT cluster_id, (row_number() OVER (PARTITION BY cluster_id ORDER BY round(score, 9) DESC, term))::INT AS rank,
    term, score
FROM (
    SELECT cluster_id, term, sum(weight) AS score
    FROM (
        SELECT post_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY post_id)) AS weight
        FROM (SELECT *, (1 + ln(tf)) * idf AS raw FROM {token_counts(relation)} JOIN lsa_terms USING (term))
    ) JOIN {relation} USING (post_id)
    GROUP BY cluster_id, term
)
QUALIFY rank <= 10"""


LAST_WEEK = _latest_posts_sql("created_at >= TIMESTAMPTZ '2024-01-24 00:00:00+00'")

ONE_TOPIC_BETWEEN_DATES = _latest_posts_sql(
    """cluster_id = 0
    AND created_at BETWEEN TIMESTAMPTZ '2024-01-10 00:00:00+00' AND TIMESTAMPTZ '2024-01-20 00:00:00+00'"""
)

KEYWORD_MATCHES = _latest_posts_sql(
    "created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND text_clean ILIKE '%ST_RM%'"
)

SUSPECT_POSTS = _latest_posts_sql(
    "sentiment_label IN ('negative', 'neutral') AND credibility_score::DOUBLE <= 0.3::DOUBLE",
    limit=500,
)

OVERVIEW = f"""
WITH found AS ({LAST_WEEK}),
counts AS (
    SELECT 'total' AS section, 'posts' AS item, count(*) AS n FROM found
    UNION ALL SELECT 'total', 'clusters', count(DISTINCT cluster_id) FROM found
    UNION ALL SELECT 'cluster', cluster_id::VARCHAR, count(*) FROM found GROUP BY cluster_id
    UNION ALL SELECT 'sentiment', sentiment_label, count(sentiment_label) FROM found GROUP BY sentiment_label
)
SELECT *, (row_number() OVER (PARTITION BY section ORDER BY n DESC, item))::INT AS rank FROM counts WHERE n > 0
"""

FILTER_COUNTS = f"""
WITH matches AS (
    SELECT days_back::INT AS days_back, pct::INT AS max_credibility_pct, lang_detected, sentiment_label,
        unnest(if(cluster_id < 0, [-1], [-1, cluster_id])) AS cluster_setting
    FROM ({ENRICHED_POSTS})
        JOIN range(1, 31) AS days (days_back)
            ON created_at >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - to_hours(24 * days_back)
        JOIN range(0, 101, 5) AS levels (pct) ON pct = 100 OR credibility_score::DOUBLE <= pct / 100
)
SELECT days_back, cluster_setting, max_credibility_pct, facet, label, count(*) AS n_posts
FROM (
    SELECT *, unnest(['total', 'language', 'sentiment']) AS facet,
        unnest(['all', lang_detected, sentiment_label]) AS label
    FROM matches
)
WHERE label IS NOT NULL GROUP BY ALL
"""

EXAMPLES = f"""
SELECT cluster_id, (row_number() OVER (PARTITION BY cluster_id ORDER BY rank))::INT AS example_no,
    post_id, profile_name, text_raw, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS time_text,
    coalesce(sentiment_label, '—') AS tone,
    CASE sentiment_label WHEN 'positive' THEN '🟢' WHEN 'neutral' THEN '⚪' WHEN 'negative' THEN '🔴' ELSE '' END
        AS marker,
    coalesce(round_even(credibility_score::DOUBLE * 100, 0)::INT || '%', '—') AS credibility_text,
    coalesce(credibility_score < 0.5, false) AS warning
FROM ({LAST_WEEK}) QUALIFY example_no <= 3
"""


def _rounded_mean_sql(expr: str, decimals: int) -> str:
    return f"round_even(sum(({expr})::DOUBLE) * {10**decimals} / count({expr}), 0) / {10**decimals}"


TOPIC_REPORT = f"""
WITH found AS ({LAST_WEEK}),
words AS (
    SELECT cluster_id, list(term ORDER BY rank) AS terms, list(score ORDER BY rank) AS scores
    FROM ({top_words_sql("found")}) GROUP BY cluster_id
),
tones AS (
    SELECT cluster_id, sentiment_label AS tone FROM found WHERE sentiment_label IS NOT NULL
    GROUP BY cluster_id, sentiment_label
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, sentiment_label) = 1
)
SELECT cluster_id, count(*) AS n_posts, coalesce(terms, []) AS top_words, coalesce(scores, []) AS top_scores,
    list(post_id ORDER BY rank)[:5] AS example_ids,
    count(*) FILTER (lang_detected = 'en') AS n_en,
    count(*) FILTER (lang_detected = 'fr') AS n_fr,
    count(*) FILTER (sentiment_label = 'negative') AS n_negative,
    count(*) FILTER (sentiment_label = 'neutral') AS n_neutral,
    count(*) FILTER (sentiment_label = 'positive') AS n_positive,
    tone AS dominant_sentiment,
    count(fakenews_label) AS n_scored,
    {_rounded_mean_sql("100 * (fakenews_label = 'fake')::INT", 1)} AS pct_fake,
    {_rounded_mean_sql("credibility_score", 3)} AS avg_credibility,
    {_rounded_mean_sql("like_count", 1)} AS avg_likes,
    {_rounded_mean_sql("repost_count", 1)} AS avg_reposts,
    {_rounded_mean_sql("reply_count", 1)} AS avg_replies,
    {_rounded_mean_sql("nb_urls", 2)} AS avg_urls,
    {_rounded_mean_sql("nb_exclamations", 2)} AS avg_exclamations,
    {_rounded_mean_sql("ratio_uppercase", 3)} AS avg_uppercase
FROM found LEFT JOIN words USING (cluster_id) LEFT JOIN tones USING (cluster_id)
GROUP BY cluster_id, terms, scores, tone
"""
