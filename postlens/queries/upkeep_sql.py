"""Expected results of the maintenance queries in DuckDB SQL."""

from postlens.sources.tables import POST_TABLES

TABLE_SIZES = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, {len(table.columns)} AS n_columns, count(*) AS n_rows,
        {" + ".join(f"count(*) - count({name})" for name in table.columns)} AS n_null_cells
    FROM {table.name}"""
    for table in POST_TABLES
)


def _orphan_count_sql(parent_table: str) -> str:
    return f"count(post_id) FILTER (NOT EXISTS (FROM {parent_table} parent WHERE parent.post_id = child.post_id))"


_RULES = [
    *[(table.name, "null_key", "count(*) - count(post_id)") for table in POST_TABLES],
    *[
        (table.name, "repeated_key", "count(post_id) - count(DISTINCT post_id)")
        for table in POST_TABLES
    ],
    ("post_vectors", "orphan", _orphan_count_sql("posts_clean")),
    ("post_clusters", "orphan", _orphan_count_sql("post_vectors")),
    ("post_sentiment", "orphan", _orphan_count_sql("posts_clean")),
    ("post_credibility", "orphan", _orphan_count_sql("posts_clean")),
    ("post_clusters", "null_value", "count(*) FILTER (cluster_id IS NULL)"),
    (
        "post_sentiment",
        "null_value",
        "count(*) FILTER (label IS NULL OR score IS NULL)",
    ),
    (
        "post_credibility",
        "null_value",
        "count(*) FILTER (label IS NULL OR score IS NULL)",
    ),
    ("post_vectors", "wrong_width", "count(*) FILTER (len(embedding) <> 300)"),
]

VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS n_rows, {count_sql} AS n_violations
    FROM {table} child"""
    for table, rule, count_sql in _RULES
)

RETAINED_POSTS = """
WITH expired AS (FROM posts WHERE coalesce(created_at, fetched_at) < TIMESTAMPTZ '2024-01-01 00:00:00+00'),
raw AS (SELECT post_id FROM posts ANTI JOIN expired USING (post_id)),
clean AS (SELECT post_id FROM posts_clean ANTI JOIN expired USING (post_id)),
vectors AS (SELECT post_id FROM post_vectors SEMI JOIN clean USING (post_id))
SELECT post_id, post_id IN (FROM raw) AS in_posts, post_id IN (FROM clean) AS is_clean,
    post_id IN (FROM vectors) AS has_vector,
    post_id IN (FROM vectors SEMI JOIN post_clusters USING (post_id)) AS has_cluster,
    post_id IN (FROM clean SEMI JOIN post_sentiment USING (post_id)) AS has_sentiment,
    post_id IN (FROM clean SEMI JOIN post_credibility USING (post_id)) AS has_credibility
FROM (FROM raw UNION FROM clean)
"""

BACKLOG = """
SELECT 'clean' AS stage, post_id FROM posts ANTI JOIN posts_clean USING (post_id)
UNION ALL
SELECT 'vectorize', post_id FROM posts_clean ANTI JOIN post_vectors USING (post_id) WHERE text_clean <> ''
UNION ALL
SELECT 'cluster', post_id FROM post_vectors ANTI JOIN post_clusters USING (post_id)
UNION ALL
SELECT 'sentiment', post_id FROM posts_clean ANTI JOIN post_sentiment USING (post_id) WHERE text_raw <> ''
UNION ALL
SELECT 'credibility', post_id FROM posts_clean ANTI JOIN post_credibility USING (post_id) WHERE text_raw <> ''
"""

REFIT_DECISIONS = """
WITH models AS (
    SELECT 'lsa' AS model, count(*) > 0 AS has_model,
        (SELECT count(*) FROM posts_clean WHERE text_clean <> '') AS n_now, coalesce(max(n_fit), 0) AS n_fit
    FROM lsa_terms
    UNION ALL
    SELECT 'kmeans', count(*) > 0, (SELECT count(*) FROM post_vectors), coalesce(max(n_fit), 0)
    FROM cluster_centroids
)
SELECT *, if(n_fit > 0, (n_now - n_fit) / n_fit, 1) AS growth, NOT has_model OR growth >= 0.2 AS refit FROM models
"""
