"""Expected result of a restarted run in DuckDB SQL, which is the same as that of an uninterrupted run."""

from postlens.queries.cleaning_sql import ACCEPTED_POSTS
from postlens.queries.scores_sql import sentiment_sql

CLEANED_AND_SCORED = f"""
WITH clean AS (
    SELECT post_id, text_raw, cleaned_at FROM posts_clean
    UNION ALL
    SELECT post_id, text_raw, cleaned_at FROM ({ACCEPTED_POSTS})
),
scores AS (
    FROM post_sentiment UNION ALL BY NAME {sentiment_sql("(FROM clean ANTI JOIN post_sentiment USING (post_id))")}
)
SELECT post_id, cleaned_at, label AS sentiment_label, analyzed_at FROM clean LEFT JOIN scores USING (post_id)
"""
