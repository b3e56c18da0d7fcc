"""Expected results of the feed queries in DuckDB SQL. Ingestion is modeled sequentially, one item at a time."""

from postlens.sources.tables import COUNTERS, POSTS

_PAGES_CTE = """
landed AS (SELECT *, count(*) AS n_landed FROM feed_pages GROUP BY ALL),
objects AS (
    SELECT *,
        CASE endpoint WHEN 'feed.getAuthorFeed' THEN 'author_feed' WHEN 'feed.getTimeline' THEN 'timeline'
            ELSE 'search_' || replace(param, ' ', '_') END AS source,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS page
    FROM landed
),
listed AS (
    SELECT *,
        CASE WHEN json_array_length(page, '$.posts') > 0 THEN json_extract(page, '$.posts[*]')
            ELSE json_extract(page, '$.feed[*]') END AS items
    FROM objects
),
parsed AS (
    SELECT *, coalesce(len(items), 0)::INT AS n_items, page ->> '$.cursor' AS next_cursor,
        CASE WHEN page IS NULL THEN 'unreadable' WHEN len(items) > 0 THEN 'ok'
            WHEN json_type(page, '$.error') <> 'NULL' THEN 'error' ELSE 'empty' END AS status
    FROM listed
)"""


def _json_field_sql(path: str, default: str) -> str:
    return f"CASE WHEN json_exists(post, '$.{path}') THEN post ->> '$.{path}' ELSE '{default}' END"


_COUNTER_FIELDS = ", ".join(
    f"({_json_field_sql(name.replace('_c', 'C'), '0')})::INT AS {name}"
    for name in COUNTERS
)

_ITEMS_CTE = rf"""{_PAGES_CTE},
positioned AS (
    SELECT fetch_id, page_no, category, source, fetched_at,
        (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS item
    FROM parsed
),
unwrapped AS (
    SELECT *, CASE WHEN json_type(item, '$.post') = 'OBJECT' THEN item -> '$.post' ELSE item END AS post,
        regexp_extract(post ->> '$.record.createdAt',
            '^(\d\d\d\d-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d)(?:(\.\d{{1,6}})\d*)?(Z|[+-]\d\d:\d\d)?$',
            ['seconds', 'fraction', 'zone']) AS created
    FROM positioned
),
items AS (
    SELECT fetch_id, page_no, pos, post ->> '$.uri' AS post_id, post ->> '$.cid' AS cid, source, fetched_at,
        post ->> '$.author.did' AS profile_id,
        {_json_field_sql("author.handle", "unknown")} AS profile_name,
        coalesce(nullif(post ->> '$.author.displayName', ''), 'Unknown') AS profile_display_name,
        {_json_field_sql("record.text", "")} AS text_raw,
        try_cast(created.seconds || created.fraction || coalesce(nullif(created.zone, ''), 'Z')
            AS TIMESTAMPTZ) AS created_at,
        {_COUNTER_FIELDS}, category
    FROM unwrapped
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY page_no, pos) AS item_no FROM items
)"""

# `states` holds each post's content ID and text after each occurrence (`turn`); turn 0 is the stored row, if any.
_OUTCOMES_CTE = f"""{_ITEMS_CTE},
turns AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at, fetch_id, page_no, pos) AS turn
    FROM numbered WHERE item_no <= 100000
),
states(post_id, turn, outcome, cid, text_raw) AS (
    SELECT post_id, 0::BIGINT, CASE WHEN posts.post_id IS NULL THEN 'absent' ELSE 'stored' END, cid, text_raw
    FROM (SELECT DISTINCT post_id FROM turns) LEFT JOIN posts USING (post_id)
    UNION ALL
    SELECT t.post_id, t.turn,
        CASE WHEN s.outcome = 'absent' THEN 'inserted' WHEN s.cid <> t.cid THEN 'updated'
            ELSE 'unchanged' END,
        CASE WHEN s.outcome = 'absent' OR s.cid <> t.cid THEN t.cid ELSE s.cid END,
        CASE WHEN s.outcome = 'absent' OR s.cid <> t.cid THEN t.text_raw ELSE s.text_raw END
    FROM states s JOIN turns t ON t.post_id = s.post_id AND t.turn = s.turn + 1
),
outcomes AS (
    SELECT turns.*, coalesce(outcome, 'rejected') AS outcome FROM turns LEFT JOIN states USING (post_id, turn)
)"""

_POST_COLUMNS = ", ".join(POSTS.columns)

INGESTED_POSTS = f"""
WITH RECURSIVE {_OUTCOMES_CTE},
versions AS (
    SELECT {_POST_COLUMNS}, 0 AS turn FROM posts
    UNION ALL SELECT {_POST_COLUMNS}, turn FROM outcomes WHERE outcome IN ('inserted', 'updated')
)
SELECT * EXCLUDE (turn) REPLACE (
    first_value(profile_id) OVER history AS profile_id,
    first_value(profile_name) OVER history AS profile_name,
    first_value(created_at) OVER history AS created_at)
FROM versions
WINDOW history AS (PARTITION BY post_id ORDER BY turn)
QUALIFY turn = max(turn) OVER (PARTITION BY post_id)
"""

PAGE_STATUSES = f"""
WITH {_PAGES_CTE} SELECT fetch_id, page_no, source, n_landed, status, n_items, next_cursor FROM parsed
"""

FEED_ITEMS = f"WITH {_ITEMS_CTE} SELECT * EXCLUDE (category) FROM items"
AUTHOR_ITEMS = f"{FEED_ITEMS} WHERE source = 'author_feed'"
TIMELINE_ITEMS = f"{FEED_ITEMS} WHERE source = 'timeline'"
SEARCH_ITEMS = f"{FEED_ITEMS} WHERE source IS NULL OR starts_with(source, 'search_')"

FIRST_FIVE_ITEMS = f"""
WITH {_ITEMS_CTE}
SELECT fetch_id, item_no::INT AS item_no, page_no, pos, post_id, source,
    greatest(count(*) OVER (PARTITION BY fetch_id) - 5, 0) AS n_cut
FROM numbered QUALIFY item_no <= 5
"""

PAGE_OUTCOMES = f"""
WITH RECURSIVE {_OUTCOMES_CTE}
SELECT fetch_id, page_no, parsed.source, count(outcome) AS n_read,
    count(*) FILTER (outcome = 'inserted') AS n_inserted,
    count(*) FILTER (outcome = 'updated') AS n_updated,
    count(*) FILTER (outcome = 'unchanged') AS n_unchanged,
    count(*) FILTER (outcome = 'rejected') AS n_rejected,
    (sum(count(outcome)) OVER (PARTITION BY fetch_id ORDER BY page_no))::BIGINT AS total_read
FROM parsed LEFT JOIN outcomes USING (fetch_id, page_no)
GROUP BY fetch_id, page_no, parsed.source
"""

FEED_OUTCOMES = f"""
SELECT source, sum(COLUMNS('^n_'))::BIGINT FROM ({PAGE_OUTCOMES}) WHERE n_read > 0 GROUP BY source
"""

EDIT_HISTORY = f"""
WITH RECURSIVE {_OUTCOMES_CTE}
SELECT o.post_id, (row_number() OVER (PARTITION BY o.post_id ORDER BY o.turn))::INT AS update_no,
    s.cid AS old_cid, o.cid AS new_cid, s.text_raw AS old_text, o.text_raw AS new_text, source, fetched_at
FROM outcomes o JOIN states s ON s.post_id = o.post_id AND s.turn = o.turn - 1
WHERE o.outcome = 'updated'
"""

COUNTER_GAPS = f"""
WITH {_ITEMS_CTE},
latest AS (
    SELECT *, count(*) OVER (PARTITION BY post_id) AS n_seen FROM items
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at, fetch_id, page_no, pos) = n_seen
)
SELECT post_id, n_seen, l.fetched_at AS last_seen,
    {", ".join(f"l.{name}::BIGINT - p.{name} AS {name.replace('count', 'gap')}" for name in COUNTERS)}
FROM latest l JOIN posts p USING (post_id)
WHERE {" OR ".join(f"l.{name} <> p.{name}" for name in COUNTERS)}
"""

FEED_YIELD = f"""
WITH {_ITEMS_CTE},
volume AS (
    SELECT category, source, count(DISTINCT fetch_id) AS n_fetches, count(*) AS n_pages FROM parsed GROUP BY ALL
),
exclusive AS (SELECT post_id FROM items GROUP BY post_id HAVING count(DISTINCT [source]) = 1)
SELECT v.category, v.source, n_fetches, n_pages, count(pos) AS n_items, count(DISTINCT post_id) AS n_posts,
    count(DISTINCT post_id) FILTER (post_id NOT IN (SELECT post_id FROM posts)) AS n_new,
    count(DISTINCT post_id) FILTER (post_id IN (SELECT post_id FROM exclusive)) AS n_exclusive
FROM volume v LEFT JOIN items i ON v.category = i.category AND v.source IS NOT DISTINCT FROM i.source
GROUP BY v.category, v.source, n_fetches, n_pages
"""

FEED_OVERLAP = f"""
WITH {_ITEMS_CTE},
finds AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS n
    FROM (SELECT DISTINCT source, post_id FROM items WHERE post_id IS NOT NULL)
)
SELECT a.source AS source_a, b.source AS source_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM finds a JOIN finds b ON a.post_id = b.post_id AND a.source < b.source
GROUP BY a.source, b.source, a.n, b.n
"""

FETCH_COMPLETENESS = f"""
WITH {_PAGES_CTE}
SELECT fetch_id, min(source) AS source, count(*) AS n_pages, max(page_no) AS last_page,
    max(page_no) - count(*) + 1 AS n_missing, sum(n_items)::BIGINT AS n_items,
    arg_max(CASE WHEN status IN ('unreadable', 'error') THEN 'failed'
        WHEN status = 'ok' AND next_cursor <> '' THEN 'cut_short' ELSE 'finished' END, page_no) AS ending,
    ending = 'finished' AND n_missing = 0 AND bool_and(status IN ('ok', 'empty')) AS complete
FROM parsed GROUP BY fetch_id
"""
