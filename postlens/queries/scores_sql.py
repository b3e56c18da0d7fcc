"""Expected results of the scoring queries in DuckDB SQL."""

_RUN_TIME = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"

_SENTIMENT_INPUT = """array_to_string(list_transform(string_split(text_raw, ' '), lambda piece:
    CASE WHEN piece LIKE '@_%' THEN '@user' WHEN piece LIKE 'http%' THEN 'http' ELSE piece END), ' ')"""
_CREDIBILITY_INPUT = "'<title><content>' || text_raw || '<end>'"


def _weight_sums_sql(relation: str, model_input: str, *classes: str) -> str:
    return rf"""(
    SELECT post_id, {", ".join(f"coalesce(sum(w_{name}), 0) AS s_{name}" for name in classes)}
    FROM {relation} LEFT JOIN (
        SELECT post_id, unnest(regexp_extract_all(lower({model_input}), '[\p{{L}}\p{{N}}_]+')[:512]) AS token
        FROM {relation}
    ) USING (post_id) LEFT JOIN scorer_weights USING (token)
    WHERE text_raw <> '' GROUP BY post_id
)"""


def sentiment_sql(relation: str) -> str:
    """Build the SQL that scores the sentiment of the posts in `relation`."""
    return f"""
SELECT post_id,
    CASE WHEN s_neutral >= greatest(s_negative, s_positive) THEN 'neutral'
        WHEN s_negative >= s_positive THEN 'negative' ELSE 'positive' END AS label,
    exp(greatest(s_negative, s_neutral, s_positive)) / (exp(s_negative) + exp(s_neutral) + exp(s_positive))
        AS score,
    {_RUN_TIME} AS analyzed_at
FROM {_weight_sums_sql(relation, _SENTIMENT_INPUT, "negative", "neutral", "positive")}"""


def credibility_sql(relation: str) -> str:
    """Build the SQL that scores the credibility of the posts in `relation`."""
    return f"""
SELECT post_id, if(s_real >= s_fake, 'real', 'fake') AS label, 1 / (1 + exp(s_fake - s_real)) AS score,
    {_RUN_TIME} AS analyzed_at
FROM {_weight_sums_sql(relation, _CREDIBILITY_INPUT, "fake", "real")}"""


def _merge_scores_sql(kind: str, scores_sql: str) -> str:
    return f"""
SELECT '{kind}' AS kind, post_id, coalesce(n.label, o.label) AS label,
    coalesce(n.score::FLOAT, o.score) AS score, coalesce(n.analyzed_at, o.analyzed_at) AS analyzed_at,
    CASE WHEN n.post_id IS NULL THEN 'kept' WHEN o.post_id IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM ({scores_sql}) n FULL JOIN post_{kind} o USING (post_id)"""


NEW_SENTIMENT = sentiment_sql(
    "(FROM posts_clean ANTI JOIN post_sentiment USING (post_id))"
)
NEW_CREDIBILITY = credibility_sql(
    "(FROM posts_clean ANTI JOIN post_credibility USING (post_id))"
)

SCORER_INPUTS = f"""
SELECT post_id, {_SENTIMENT_INPUT} AS sentiment_input, {_CREDIBILITY_INPUT} AS credibility_input FROM posts_clean WHERE text_raw <> ''
"""

RESCORED_TABLES = f"""
WITH edited AS (SELECT post_id, p.text_raw FROM posts p JOIN posts_clean c USING (post_id) WHERE p.cid <> c.cid)
{_merge_scores_sql("sentiment", sentiment_sql("edited"))}
UNION ALL
{_merge_scores_sql("credibility", credibility_sql("edited"))}
"""
