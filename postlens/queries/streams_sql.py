"""Expected final results of the streaming queries in DuckDB SQL."""

from postlens.queries.cleaning_sql import CLEANED_CTE
from postlens.queries.clusters_sql import nearest_centroids
from postlens.queries.embeddings_sql import embedding_ctes
from postlens.queries.energy_sql import RUNS_CTE
from postlens.queries.scores_sql import NEW_CREDIBILITY, NEW_SENTIMENT

NEW_SCORES = f"""
SELECT 'sentiment' AS kind, post_id, label, score FROM ({NEW_SENTIMENT})
UNION ALL SELECT 'credibility', post_id, label, score FROM ({NEW_CREDIBILITY})
"""

TOPIC_ASSIGNMENTS = f"""
WITH {CLEANED_CTE},
kept AS (FROM cleaned WHERE length(text_clean) >= 12 AND regexp_matches(text_clean, '[a-z]')),
{embedding_ctes("kept")}
SELECT post_id, n_terms, cluster_id, sq_distance FROM embedded JOIN {nearest_centroids("embedded")} USING (post_id)
"""

FLAGGED_POSTS = """
SELECT post_id, profile_name, s.score AS sentiment_score, c.score AS credibility_score,
    greatest(s.analyzed_at, c.analyzed_at) AS flagged_at
FROM post_sentiment s JOIN post_credibility c USING (post_id) LEFT JOIN posts_clean USING (post_id)
WHERE s.label = 'negative' AND c.label = 'fake'
"""

HOURLY_VOLUME = """
SELECT source, date_trunc('hour', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS n_posts, sum(coalesce(like_count, 0))::BIGINT AS total_likes,
    sum(coalesce(repost_count, 0))::BIGINT AS total_reposts
FROM posts WHERE created_at IS NOT NULL GROUP BY ALL
"""

DAILY_ENERGY = f"""
WITH {RUNS_CTE}
SELECT project_name, (run_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_runs,
    coalesce(sum(energy_consumed), 0) AS energy_kwh, coalesce(sum(emissions), 0) * 1000 AS co2_g
FROM runs WHERE project_name IS NOT NULL GROUP BY ALL
"""
