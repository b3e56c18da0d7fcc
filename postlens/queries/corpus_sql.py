"""DuckDB reference SQL for the corpus reports."""

from postlens.queries.embeddings_sql import TERMS_CTE
from postlens.queries.explorer_sql import ENRICHED_POSTS, top_words_sql

TOP_WORDS = f"WITH enriched AS ({ENRICHED_POSTS}) {top_words_sql('enriched')}"

LABEL_DISTRIBUTION = f"""
WITH enriched AS ({ENRICHED_POSTS}),
facets AS (
    SELECT cluster_id, 'language' AS facet, lang_detected AS label FROM enriched
    UNION ALL SELECT cluster_id, 'sentiment', sentiment_label FROM enriched
)
SELECT cluster_id, facet, label, count(*) AS n_posts,
    count(*) / sum(count(*)) OVER (PARTITION BY cluster_id, facet) AS share,
    row_number() OVER (PARTITION BY cluster_id, facet ORDER BY count(*) DESC, label) = 1 AS dominant
FROM facets WHERE label IS NOT NULL GROUP BY cluster_id, facet, label
"""

TOPIC_CREDIBILITY = f"""
SELECT cluster_id, count(*) AS n_posts, count(fakenews_label) AS n_scored,
    avg(credibility_score::DOUBLE) AS avg_credibility,
    100 * count(*) FILTER (fakenews_label = 'fake') / nullif(n_scored, 0) AS pct_fake
FROM ({ENRICHED_POSTS}) GROUP BY cluster_id
"""

TOPIC_ENGAGEMENT = f"""
SELECT cluster_id, count(*) AS n_posts, (row_number() OVER (ORDER BY count(*) DESC, cluster_id))::INT AS size_rank,
    avg(like_count) AS avg_likes, avg(repost_count) AS avg_reposts, avg(reply_count) AS avg_replies,
    avg(nb_urls) AS avg_urls, avg(nb_exclamations) AS avg_exclamations,
    avg(ratio_uppercase::DOUBLE) AS avg_uppercase
FROM ({ENRICHED_POSTS}) GROUP BY cluster_id
"""

DAILY_TREND = f"""
WITH days AS (
    SELECT cluster_id, (created_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_posts,
        count(*) FILTER (sentiment_label = 'negative') / nullif(count(sentiment_label), 0) AS negative_share,
        avg(credibility_score::DOUBLE) AS avg_credibility
    FROM ({ENRICHED_POSTS}) WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT cluster_id, day, n_posts, n_posts / sum(n_posts) OVER (PARTITION BY day) AS day_share,
    (SELECT sum(e.n_posts)::BIGINT FROM days e
        WHERE e.cluster_id = d.cluster_id AND e.day BETWEEN d.day - 6 AND d.day) AS n_last_7_days,
    negative_share, avg_credibility
FROM days d
"""

TRENDING_TERMS = f"""
WITH {TERMS_CTE},
weeks AS (
    SELECT cluster_id, term,
        count(*) FILTER (day BETWEEN '2024-01-24' AND '2024-01-30') AS n_now,
        count(*) FILTER (day BETWEEN '2024-01-17' AND '2024-01-23') AS n_before,
        (n_now + 1) / (n_before + 1) AS rise
    FROM (SELECT post_id, (created_at AT TIME ZONE 'UTC')::DATE AS day FROM posts_clean)
        JOIN post_clusters USING (post_id) JOIN terms USING (post_id)
    GROUP BY cluster_id, term
)
SELECT cluster_id, (row_number() OVER (PARTITION BY cluster_id ORDER BY rise DESC, n_now DESC, term))::INT AS rank,
    term, n_now, n_before, rise
FROM weeks WHERE n_now >= 2 AND rise > 1 QUALIFY rank <= 10
"""

SOURCE_DISTRIBUTION = """
SELECT source, cluster_id, count(*) AS n_posts, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share,
    share / (sum(count(*)) OVER (PARTITION BY cluster_id) / sum(count(*)) OVER ()) AS lift
FROM posts_clean JOIN post_clusters USING (post_id) WHERE source IS NOT NULL GROUP BY source, cluster_id
"""

AUTHOR_PROFILES = """
WITH main_topics AS (
    SELECT profile_id, cluster_id AS main_cluster FROM posts_clean JOIN post_clusters USING (post_id)
    GROUP BY profile_id, cluster_id
    QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY count(*) DESC, cluster_id) = 1
)
SELECT profile_id, first(profile_name ORDER BY created_at DESC NULLS LAST, post_id) AS profile_name,
    count(*) AS n_posts, sum(coalesce(like_count, 0))::BIGINT AS total_likes, main_cluster,
    count(label) AS n_scored, count(*) FILTER (label = 'fake') AS n_fake, avg(score::DOUBLE) AS avg_credibility
FROM posts_clean LEFT JOIN post_credibility USING (post_id) LEFT JOIN main_topics USING (profile_id)
WHERE profile_id IS NOT NULL GROUP BY profile_id, main_cluster
"""

DUPLICATE_TEXTS = """
SELECT text_clean, count(*) AS n_posts, count(DISTINCT profile_id) AS n_authors,
    count(DISTINCT cleaned_at) AS n_runs, min(created_at) AS first_created, max(created_at) AS last_created,
    sum(coalesce(like_count, 0))::BIGINT AS total_likes, count(*) FILTER (label = 'fake') AS n_fake
FROM posts_clean LEFT JOIN post_credibility USING (post_id)
WHERE text_clean <> '' GROUP BY text_clean HAVING count(*) >= 2
"""

SIGNALS_BY_VERDICT = """
WITH labelled AS (
    SELECT posts_clean.*, coalesce(c.label, 'unscored') AS verdict, coalesce(s.label, 'unscored') AS tone
    FROM posts_clean LEFT JOIN post_credibility c USING (post_id) LEFT JOIN post_sentiment s USING (post_id)
)
SELECT coalesce(verdict, 'all') AS fakenews_label, coalesce(tone, 'all') AS sentiment_label, count(*) AS n_posts,
    avg(like_count) AS avg_likes, avg(repost_count) AS avg_reposts, avg(nb_urls) AS avg_urls,
    avg(nb_exclamations) AS avg_exclamations, avg(ratio_uppercase::DOUBLE) AS avg_uppercase
FROM labelled GROUP BY CUBE (verdict, tone) HAVING count(*) > 0
"""
