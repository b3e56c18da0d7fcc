"""DuckDB reference SQL for the term and embedding queries."""


def token_counts(relation: str) -> str:
    """Build a subquery returning `post_id`, `term` and `tf` for the posts in `relation`, including stop words."""
    return rf"""(
    SELECT post_id, term, count(*) AS tf
    FROM (
        SELECT post_id, unnest(regexp_extract_all(lower(text_clean), '[\p{{L}}\p{{N}}_]{{2,}}')) AS term
        FROM {relation}
    )
    GROUP BY post_id, term
)"""


def embedding_ctes(relation: str) -> str:
    """Build CTEs that embed the posts in `relation` with the saved text model. The final CTE is `embedded`."""
    return f"""
coordinates AS (
    SELECT post_id, axis, count(*) AS n_terms, sum((1 + ln(tf)) * idf * loading) AS value
    FROM (
        SELECT post_id, tf, idf, unnest(loadings) AS loading, generate_subscripts(loadings, 1) AS axis
        FROM {token_counts(relation)} JOIN lsa_terms USING (term)
    )
    GROUP BY post_id, axis
),
scaled AS (
    SELECT *, coalesce(value / nullif(sqrt(sum(value * value) OVER (PARTITION BY post_id)), 0), 0) AS unit
    FROM coordinates
),
embedded AS (
    SELECT post_id, coalesce(n_terms, 0)::INT AS n_terms,
        coalesce(embedding, list_resize([]::FLOAT[], 300, 0)) AS embedding
    FROM {relation} LEFT JOIN (
        SELECT post_id, n_terms, list(unit::FLOAT ORDER BY axis) AS embedding FROM scaled GROUP BY ALL
    ) USING (post_id)
)"""


# Defines the `terms` CTE: `post_id`, `term` and `tf` for the clean posts, excluding stop words.
TERMS_CTE = f"""
terms AS (SELECT * FROM {token_counts("posts_clean")} WHERE term NOT IN (SELECT word FROM stop_words))"""

_VOCABULARY_CTE = f"""{TERMS_CTE},
usage AS (
    SELECT term, count(*) AS df, sum(tf)::BIGINT AS total,
        (SELECT count(*) FROM posts_clean WHERE text_clean <> '') AS n
    FROM terms GROUP BY term
),
vocabulary AS (
    SELECT *, ln((1 + n) / (1 + df)) + 1 AS idf FROM usage
    WHERE df >= 2 AND df <= 0.8 * n ORDER BY total DESC, term LIMIT 50000
)"""

TERM_COUNTS = f"WITH {TERMS_CTE} SELECT * FROM terms"

VOCABULARY = f"""
WITH {_VOCABULARY_CTE}
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, df, total, idf FROM vocabulary
"""

TFIDF_WEIGHTS = f"""
WITH {_VOCABULARY_CTE}
SELECT post_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY post_id)) AS weight
FROM (SELECT post_id, term, (1 + ln(tf)) * idf AS raw FROM terms JOIN vocabulary USING (term))
"""

PENDING_EMBEDDINGS = f"""
WITH pending AS (SELECT * FROM posts_clean ANTI JOIN post_vectors USING (post_id) WHERE text_clean <> ''),
{embedding_ctes("pending")}
SELECT * FROM embedded
"""

REPAIRED_VECTORS = f"""
WITH broken AS (
    SELECT post_id, text_clean FROM posts_clean LEFT JOIN post_vectors USING (post_id)
    WHERE text_clean <> '' AND coalesce(len(list_filter(embedding, lambda value: value <> 0)), 0) = 0
),
{embedding_ctes("broken")}
SELECT post_id, coalesce(e.embedding, v.embedding) AS embedding,
    CASE WHEN e.post_id IS NULL THEN 'kept' WHEN v.post_id IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM embedded e FULL JOIN post_vectors v USING (post_id)
"""

VOCABULARY_DRIFT = f"""
WITH {TERMS_CTE},
marked AS (
    SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS day, post_id, term, tf, idf IS NOT NULL AS known
    FROM posts_clean LEFT JOIN terms USING (post_id) LEFT JOIN lsa_terms USING (term)
    WHERE fetched_at IS NOT NULL AND text_clean <> ''
),
leaders AS (
    SELECT day, term AS top_unknown FROM marked WHERE term IS NOT NULL AND NOT known GROUP BY day, term
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY sum(tf) DESC, term) = 1
)
SELECT day, count(DISTINCT post_id) AS n_posts, coalesce(sum(tf), 0)::BIGINT AS n_tokens,
    coalesce(sum(tf) FILTER (NOT known), 0)::BIGINT AS n_unknown,
    n_unknown / nullif(n_tokens, 0) AS unknown_share,
    n_posts - count(DISTINCT post_id) FILTER (known) AS n_blank, top_unknown
FROM marked LEFT JOIN leaders USING (day) GROUP BY day, top_unknown
"""

FREQUENT_TERMS = f"""
WITH {TERMS_CTE}
SELECT lang_detected, term, (sum(sum(tf)) OVER (PARTITION BY lang_detected))::BIGINT AS n_tokens,
    sum(tf)::BIGINT AS estimate
FROM terms JOIN posts_clean USING (post_id) WHERE lang_detected IS NOT NULL
GROUP BY lang_detected, term QUALIFY estimate >= 0.0015 * n_tokens
"""

UNIT_VECTORS = """
WITH vectors AS (
    SELECT 'embeddings' AS origin, vec_id::VARCHAR AS id, embedding::DOUBLE[] AS vector FROM embeddings
    UNION ALL SELECT 'lsa_terms', term, loadings::DOUBLE[] FROM lsa_terms
),
measured AS (
    SELECT *, sqrt(coalesce(list_sum(list_transform(vector, lambda value: value * value)), 0)) AS norm
    FROM vectors WHERE len(list_filter(vector, lambda value: isfinite(value))) = len(vector)
)
SELECT origin, id, len(vector)::INT AS width, norm,
    list_resize(list_transform(vector, lambda value: if(norm = 0, 0, value / norm)),
        greatest(len(vector), 300), 0) AS unit_vector
FROM measured
"""

_DECIMAL_TEXTS = """(
    SELECT post_id, list_transform(embedding, lambda value: printf('%.8f', value::DOUBLE)) AS texts
    FROM post_vectors WHERE embedding IS NOT NULL
)"""

VECTOR_TEXTS = f"SELECT post_id, '[' || array_to_string(texts, ',') || ']' AS embedding_text FROM {_DECIMAL_TEXTS}"

IMPORTED_VECTORS = f"""
SELECT post_id, len(embedding)::INT AS width, sqrt(list_dot_product(embedding, embedding)) AS norm, embedding
FROM (SELECT post_id, texts::DOUBLE[] AS embedding FROM {_DECIMAL_TEXTS})
"""
