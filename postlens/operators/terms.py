"""Term counts, vocabulary fitting and TF-IDF weights for cleaned text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.defaults import MAX_DOCUMENT_FRACTION, MAX_TERMS, MIN_DOCUMENT_COUNT
from postlens.functions.columns import exprs
from postlens.functions.text import tokens
from postlens.placement import broadcast_if_small, top_n_by_frequency, spread


def token_counts(posts: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `keep_cols`, `term` and `tf` for each distinct token in each post.

    Tokens are counted within each row by run-length encoding a sorted array, which avoids a shuffle.
    """
    sorted_tokens = posts.select(
        *keep_cols, F.sort_array(tokens("text_clean")).alias("words")
    )
    runs = sorted_tokens.selectExpr(
        "*",
        "filter(sequence(1, size(words)), i -> NOT get(words, i) <=> get(words, i - 1)) AS run_ends",
    )
    exploded_runs = runs.selectExpr(
        "*", "posexplode_outer(run_ends) AS (run, run_end)"
    ).filter("run IS NOT NULL")
    return exploded_runs.selectExpr(
        *keep_cols,
        "words[run_end - 1] AS term",
        "bigint(run_end - coalesce(get(run_ends, run - 1), 0)) AS tf",
    )


def remove_stop_words(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop rows whose `term` matches a `word` in `stop_words`."""
    return df.join(broadcast_if_small(stop_words), F.expr("term = word"), "left_anti")


def count_terms(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return `post_id`, `term` and `tf` for each term in each post, excluding stop words."""
    return remove_stop_words(token_counts(spread(posts), "post_id"), stop_words)


def fit_vocabulary(
    corpus: DataFrame,
    stop_words: DataFrame,
    n_posts: int,
    *,
    max_terms: int = MAX_TERMS,
    min_count: int = MIN_DOCUMENT_COUNT,
    max_share: float = MAX_DOCUMENT_FRACTION,
) -> DataFrame:
    """Build a vocabulary of the `max_terms` most frequent eligible terms.

    A term's document frequency must be between `min_count` and `max_share * n_posts`. Each term gets a
    `term_index` in code-point order and a smoothed `idf`. See `tables.VOCABULARY`.
    """
    term_stats = (
        token_counts(spread(corpus))
        .groupBy("term")
        .agg(*exprs("count(*) AS df", "sum(tf) AS total"))
    )
    eligible = remove_stop_words(
        term_stats.filter(F.col("df").between(min_count, max_share * n_posts)),
        stop_words,
    )
    top_terms = top_n_by_frequency(eligible, "total", "term", max_terms)
    return top_terms.selectExpr(
        "term",
        "row_number() OVER (ORDER BY term) - 1 AS term_index",
        "df",
        "total",
        f"ln({n_posts + 1:d} / (df + 1)) + 1 AS idf",
        f"bigint({n_posts:d}) AS n_fit",
    )


def count_vocabulary_terms(
    posts: DataFrame, vocabulary: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return the `count_tokens` rows for in-vocabulary terms, with their `idf`.

    Posts are partitioned by `post_id` before exploding, so a later grouping by post does not shuffle term rows.
    """
    counts = token_counts(spread(posts.repartition("post_id"), "post_id"), *keep_cols)
    return counts.join(broadcast_if_small(vocabulary.select("term", "idf")), "term")


def compute_tfidf_weights(
    posts: DataFrame, vocabulary: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return `post_id`, `keep_cols`, `term` and `weight` for each in-vocabulary term in each post.

    Weights are (1 + ln tf) * idf, L2-normalized per post.
    """
    counts = count_vocabulary_terms(posts, vocabulary, "post_id", *keep_cols)
    raw_weights = counts.selectExpr(
        "post_id", *keep_cols, "term", "(1 + ln(tf)) * idf AS raw"
    )
    # Post ids share a long prefix, so rows sort much faster by the hash of the id than by the id alone.
    l2_norm = "sqrt(sum(raw * raw) OVER (PARTITION BY xxhash64(post_id), post_id))"
    return raw_weights.selectExpr(
        "post_id", *keep_cols, "term", f"raw / {l2_norm} AS weight"
    )
