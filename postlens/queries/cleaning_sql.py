"""DuckDB reference SQL for the cleaning queries."""

import unicodedata

from postlens.sources.tables import COUNTERS, POSTS_CLEAN

_MAX_COMPATIBILITY_CODE_POINT = 0x1FBFF


def _compatibility_forms() -> str:
    """Return tab-separated entries, each a character followed by its compatibility decomposition.

    DuckDB supports NFC but not NFKC. Applying these replacements before NFC is equivalent to NFKC.
    """
    characters = map(chr, range(_MAX_COMPATIBILITY_CODE_POINT + 1))
    forms = (
        (character, unicodedata.normalize("NFKD", character))
        for character in characters
    )
    return "\t".join(
        character + form
        for character, form in forms
        if form != unicodedata.normalize("NFD", character)
    )


_WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"
_WORD_CHARS = r"\p{L}\p{N}_"
_EMOJI_CHARS = r"\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}"

# The `cleaned` CTE adds `text_clean` to every raw post.
CLEANED_CTE = rf"""
forms AS (
    SELECT entry[1] AS sign, entry[2:] AS form
    FROM unnest(string_split('{_compatibility_forms().replace("'", "''")}', chr(9))) AS entries(entry)
),
signs AS (
    SELECT post_id, unnest(string_split(text_raw, '')) AS sign,
        generate_subscripts(string_split(text_raw, ''), 1) AS place
    FROM posts
),
stages AS (
    SELECT post_id, lower(nfc_normalize(string_agg(coalesce(form, sign), '' ORDER BY place))) AS folded,
        regexp_replace(folded, '(http|www)[^{_WHITESPACE_CHARS}]+', '', 'g') AS no_links,
        regexp_replace(no_links, '@[{_WORD_CHARS}]+', '', 'g') AS no_mentions,
        regexp_replace(no_mentions, '#([{_WORD_CHARS}])', '\1', 'g') AS no_hashtags,
        regexp_replace(no_hashtags, '[{_EMOJI_CHARS}]', '', 'g') AS no_emoji,
        regexp_replace(no_emoji, '[^{_WORD_CHARS}{_WHITESPACE_CHARS}!?.]', ' ', 'g') AS no_symbols,
        trim(regexp_replace(no_symbols, '[{_WHITESPACE_CHARS}]+', ' ', 'g')) AS tidy
    FROM signs LEFT JOIN forms USING (sign) GROUP BY post_id
),
cleaned AS (SELECT posts.*, coalesce(tidy, '') AS text_clean FROM posts LEFT JOIN stages USING (post_id))"""

# The `pending` CTE holds the cleaned backlog; `copy_no` = 1 marks the first occurrence of each text.
_PENDING_CTE = f"""{CLEANED_CTE},
pending AS (
    SELECT *, row_number() OVER (PARTITION BY text_clean ORDER BY fetched_at NULLS LAST, post_id) AS copy_no
    FROM cleaned ANTI JOIN posts_clean USING (post_id)
)"""

TEXT_SIGNALS = rf"""
SELECT post_id,
    len(regexp_extract_all(text, '(http|www)[^{_WHITESPACE_CHARS}]+'))::INT AS nb_urls,
    len(regexp_extract_all(text, '!'))::INT AS nb_exclamations,
    len(regexp_extract_all(text, '\?'))::INT AS nb_questions,
    length(text)::INT AS text_length,
    len(regexp_extract_all(text, '[^{_WHITESPACE_CHARS}]+'))::INT AS word_count,
    coalesce(len(regexp_extract_all(text, '[A-Z]')) / nullif(len(regexp_extract_all(text, '[A-Za-z]')), 0),
        0)::FLOAT AS ratio_uppercase,
    coalesce(text_length / nullif(word_count, 0), 0)::FLOAT AS avg_word_length
FROM (SELECT post_id, coalesce(text_raw, '') AS text FROM posts ANTI JOIN posts_clean USING (post_id))
"""

CLEAN_TEXTS = f"WITH {_PENDING_CTE} SELECT post_id, text_clean FROM pending"

# Rows added by a cleaning run, excluding `lang_detected`, which comes from a trained model.
ACCEPTED_POSTS = f"""
WITH {_PENDING_CTE}
SELECT {", ".join(name for name in POSTS_CLEAN.columns if name != "lang_detected")}
FROM (SELECT *, TIMESTAMPTZ '2024-01-31 00:00:00+00' AS cleaned_at FROM pending)
    JOIN ({TEXT_SIGNALS}) USING (post_id)
WHERE length(text_clean) >= 12 AND regexp_matches(text_clean, '[a-z]') AND copy_no = 1
"""

DUPLICATE_GROUPS = f"""
WITH {_PENDING_CTE}
SELECT text_clean, arg_min(post_id, copy_no) AS post_id, count(*) AS n_copies,
    coalesce(text_clean IN (SELECT text_clean FROM posts_clean), false) AS already_stored
FROM pending WHERE length(text_clean) >= 12 GROUP BY text_clean
"""

QUALITY_FILTER_COUNTS = f"""
WITH {_PENDING_CTE},
judged AS (
    SELECT source, CASE WHEN length(text_clean) < 12 THEN 'short'
        WHEN NOT regexp_matches(text_clean, '[a-z]') THEN 'no language'
        WHEN copy_no > 1 THEN 'copy' ELSE 'kept' END AS verdict
    FROM pending
)
SELECT source, count(*) AS n_pending,
    count(*) FILTER (verdict = 'short') AS n_too_short,
    count(*) FILTER (verdict = 'no language') AS n_no_language,
    count(*) FILTER (verdict = 'copy') AS n_copies,
    count(*) FILTER (verdict = 'kept') AS n_kept
FROM judged GROUP BY source
"""

MERGED_CLEAN_POSTS = f"""
WITH {CLEANED_CTE},
batch AS (
    SELECT p.*, TIMESTAMPTZ '2024-01-31 00:00:00+00' AS cleaned_at, NULL::VARCHAR AS lang_detected
    FROM cleaned p LEFT JOIN posts_clean c USING (post_id) WHERE c.post_id IS NULL OR p.cid <> c.cid
)
SELECT {", ".join(POSTS_CLEAN.columns)}, 'kept' AS action FROM posts_clean ANTI JOIN batch USING (post_id)
UNION ALL BY NAME
SELECT c.* REPLACE (
    {", ".join(f"b.{name} AS {name}" for name in ("text_clean", "lang_detected", "cleaned_at", *COUNTERS))}
), 'updated' AS action FROM posts_clean c JOIN batch b USING (post_id)
UNION ALL BY NAME
SELECT *, 'inserted' AS action FROM batch ANTI JOIN posts_clean USING (post_id)
"""
