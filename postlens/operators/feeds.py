"""Parse landed feed pages and flatten them to one row per fetched post."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.columns import prevent_filter_pushdown, exprs
from postlens.functions.times import parse_feed_time
from postlens.operators.ordered import preceding_sum, with_preceding_aggregates
from postlens.placement import spread
from postlens.sources.scratch import ScratchDirectory
from postlens.sources.tables import POSTS

PAGE_KEY = ["fetch_id", "page_no"]

# Feed API endpoints, and the API's field names for a post's engagement counters.
AUTHOR_ENDPOINT = "feed.getAuthorFeed"
TIMELINE_ENDPOINT = "feed.getTimeline"
SEARCH_ENDPOINT = "feed.searchPosts"
_COUNTER_FIELDS = {
    "like_count": "likeCount",
    "repost_count": "repostCount",
    "quote_count": "quoteCount",
    "bookmark_count": "bookmarkCount",
    "reply_count": "replyCount",
}

# Fields with a default are read as variants, because only a variant distinguishes a JSON null from a missing field.
_POST_FIELDS = ", ".join(
    [
        "uri string",
        "cid string",
        "author struct<did string, handle variant, displayName string>",
        "record struct<text variant, createdAt string>",
        *[f"{field} variant" for field in _COUNTER_FIELDS.values()],
    ]
)
_ID_FIELD = "uri string"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

_SENTINEL = f"mark_{uuid4().hex}"
_PAGES_PER_SLICE = 1024


def filter_author_pages(pages: DataFrame, *handles: str) -> DataFrame:
    """Return author feed pages for the given handles, or for all authors if none are given."""
    return _filter_by_endpoint(pages, AUTHOR_ENDPOINT, handles)


def filter_timeline_pages(pages: DataFrame) -> DataFrame:
    """Return the home timeline pages."""
    return _filter_by_endpoint(pages, TIMELINE_ENDPOINT, ())


def filter_search_pages(pages: DataFrame, *queries: str) -> DataFrame:
    """Return search result pages for the given queries, or for all queries if none are given."""
    return _filter_by_endpoint(pages, SEARCH_ENDPOINT, queries)


def source_tag() -> Column:
    """Return an expression for a page's feed name, used as the `source` of its posts."""
    return F.expr(f"""CASE endpoint WHEN '{AUTHOR_ENDPOINT}' THEN 'author_feed'
                          WHEN '{TIMELINE_ENDPOINT}' THEN 'timeline'
                          ELSE concat('search_', replace(param, ' ', '_')) END""")


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Return one row per distinct page, with its `source`, `status`, `n_items`, `next_cursor` and `n_landed`.

    The status is 'ok' if the page has items, and otherwise 'unreadable', 'error' or 'empty'. Bodies are parsed
    before deduplication, so only unreadable bodies are shuffled.
    """
    parsed_pages = _parse_pages(spread(pages), _ID_FIELD).drop("items")
    agg_exprs = [
        f"any_value({name}) AS {name}"
        for name in parsed_pages.columns
        if name not in PAGE_KEY
    ]
    return parsed_pages.groupBy(*PAGE_KEY).agg(
        *exprs(*agg_exprs, "count(*) AS n_landed")
    )


def parse_feed_entries(pages: DataFrame) -> DataFrame:
    """Deduplicate pages and explode them to one row per item. A page without items yields one row with null `pos`.

    The result contains everything ingestion needs, so each page is parsed only once.
    """
    page_columns = [*PAGE_KEY, "status", "n_items", "unreadable_body"]
    items = _parse_pages(pages.dropDuplicates(PAGE_KEY), _POST_FIELDS).selectExpr(
        *page_columns, "source", "fetched_at", "posexplode_outer(items) AS (pos, item)"
    )
    posts = items.withColumn(
        "post", F.coalesce("item.post", F.col("item").dropFields("post"))
    )
    flattened_posts = posts.selectExpr(
        *page_columns,
        "pos",
        "post.uri AS post_id",
        "post.cid AS cid",
        "source",
        "fetched_at",
        "post.author.did AS profile_id",
        _cast_with_default("profile_name", "post.author.handle", "unknown"),
        "coalesce(nullif(post.author.displayName, ''), 'Unknown') AS profile_display_name",
        _cast_with_default("text_raw", "post.record.text", ""),
        "post.record.createdAt AS created_at",
        *[
            _cast_with_default(name, f"post.{field}", 0)
            for name, field in _COUNTER_FIELDS.items()
        ],
    )
    return flattened_posts.withColumn("created_at", parse_feed_time("created_at"))


def parse_id_entries(pages: DataFrame) -> DataFrame:
    """Like `parse_feed_entries`, but include `category` and parse only post ids. Page bodies are not shuffled."""
    page_columns = [*PAGE_KEY, "category", "source", "n_items"]
    ids_expr = "transform(items, item -> if(item.post IS NULL, item.uri, item.post.uri)) AS ids"
    distinct_pages = (
        _parse_pages(spread(pages), _ID_FIELD)
        .selectExpr(*page_columns, ids_expr)
        .dropDuplicates(PAGE_KEY)
    )
    return distinct_pages.selectExpr(
        *page_columns, "posexplode_outer(ids) AS (pos, post_id)"
    )


def extract_items(entries: DataFrame) -> DataFrame:
    """Return the fetched posts from feed entries, with `fetch_id`, `page_no`, `pos` and the post columns."""
    return entries.filter("pos IS NOT NULL").drop(
        "status", "n_items", "unreadable_body"
    )


def extract_pages(entries: DataFrame) -> DataFrame:
    """Return one row per page from feed entries."""
    return entries.filter("pos IS NULL OR pos = 0").selectExpr(
        *PAGE_KEY, "source", "n_items"
    )


def with_item_offset(pages: DataFrame) -> DataFrame:
    """Add `items_before` to deduplicated pages: the number of items on preceding pages of the same fetch."""
    slice_id = F.expr(f"page_no DIV {_PAGES_PER_SLICE}")
    return with_preceding_aggregates(
        pages,
        ["fetch_id"],
        ["page_no"],
        {"items_before": preceding_sum("n_items")},
        slice_id,
    )


def number_items(entries: DataFrame, cap: int) -> DataFrame:
    """Return the first `cap` items of each fetch, with a 1-based `item_no`."""
    pages_within_cap = with_item_offset(extract_pages(entries)).filter(
        f"items_before < {cap:d}"
    )
    items = extract_items(entries).join(
        pages_within_cap.select(*PAGE_KEY, "items_before"), PAGE_KEY
    )
    numbered_items = items.selectExpr(
        "*", "int(items_before + pos + 1) AS item_no"
    ).drop("items_before")
    return numbered_items.filter(f"item_no <= {cap:d}")


def find_fetches_over_cap(entries: DataFrame, cap: int) -> DataFrame:
    """Return `fetch_id` and the excess item count, `n_cut`, for each fetch that exceeds `cap`."""
    totals = (
        extract_pages(entries)
        .groupBy("fetch_id")
        .agg(*exprs(f"sum(n_items) - {cap:d} AS n_cut"))
    )
    return totals.filter("n_cut > 0")


def fetch_cuts(pages: DataFrame, cap: int) -> DataFrame:
    """Return the position (`cut_page_no`, `cut_pos`) of the first excess item in each fetch that exceeds `cap`."""
    cutoff_pages = with_item_offset(pages).filter(
        f"items_before <= {cap:d} AND items_before + n_items > {cap:d}"
    )
    return cutoff_pages.selectExpr(
        "fetch_id", "page_no AS cut_page_no", f"int({cap:d} - items_before) AS cut_pos"
    )


def cap_items_per_fetch(
    entries: DataFrame, cap: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return the first `cap` items of each fetch.

    Items are numbered, and the result materialized for cheap reuse, only if a fetch exceeds the cap.
    """
    if find_fetches_over_cap(entries, cap).isEmpty():
        return extract_items(entries)
    return scratch.materialize(number_items(entries, cap).drop("item_no"))


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Build quarantine rows for unreadable pages, with the raw body. Accepts page summaries or feed entries."""
    return pages.filter("status = 'unreadable'").selectExpr(
        "'unreadable_page' AS reason",
        *PAGE_KEY,
        "int(NULL) AS pos",
        "source",
        "fetched_at",
        "unreadable_body AS body",
    )


def quarantined_entries(entries: DataFrame) -> DataFrame:
    """Build quarantine rows for unreadable pages and for items without an id, which are serialized as JSON."""
    items_without_id = entries.filter("pos IS NOT NULL AND post_id IS NULL").selectExpr(
        "'missing_uri' AS reason",
        *PAGE_KEY,
        "pos",
        "source",
        "fetched_at",
        f"to_json(struct({', '.join(POSTS.columns)})) AS body",
    )
    return unreadable_pages(entries).unionByName(items_without_id)


def _filter_by_endpoint(
    pages: DataFrame, endpoint: str, params: tuple[str, ...]
) -> DataFrame:
    pages = pages.filter(F.col("endpoint") == endpoint)
    return pages.filter(F.col("param").isin(*params)) if params else pages


def _parse_pages(pages: DataFrame, post_fields: str) -> DataFrame:
    """Parse each page's JSON body, reading only `post_fields` from its items."""
    items_schema = f"array<struct<{post_fields}, post struct<{post_fields}>>>"
    page_schema = f"struct<cursor string, error string, posts {items_schema}, feed {items_schema}>"
    # Spark ignores content after the first JSON value, so wrap the body in an envelope array that ends with a sentinel
    # element. A body cannot close the envelope early and still pass validation without knowing the random sentinel.
    wrapped_body = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), "body", F.lit(f',{{"cursor":"{_SENTINEL}"}}]}}')
    )
    envelope = F.from_json(
        wrapped_body,
        f"{_SENTINEL} array<{page_schema}>, damage string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = (
        f"frame.damage IS NULL AND get(frame.{_SENTINEL}, 1).cursor = '{_SENTINEL}'"
    )

    page_columns = [*PAGE_KEY, "category", "source", "fetched_at"]
    parsed_pages = pages.withColumns(
        {"source": source_tag(), "frame": prevent_filter_pushdown(envelope)}
    ).selectExpr(
        *page_columns,
        "body",
        f"if({is_valid}, get(frame.{_SENTINEL}, 0), NULL) AS page",
    )
    pages_with_items = parsed_pages.selectExpr(
        "*", "if(size(page.posts) > 0, page.posts, page.feed) AS items"
    )
    return pages_with_items.selectExpr(
        *page_columns,
        """CASE WHEN page IS NULL THEN 'unreadable'
                WHEN size(items) > 0 THEN 'ok'
                WHEN page.error IS NOT NULL THEN 'error'
                ELSE 'empty' END AS status""",
        "coalesce(array_size(items), 0) AS n_items",
        "page.cursor AS next_cursor",
        "if(page IS NULL, body, NULL) AS unreadable_body",
        "items",
    )


def _cast_with_default(column: str, variant: str, default: str | int) -> str:
    return f"if({variant} IS NULL, {default!r}, try_cast({variant} AS {POSTS.columns[column]})) AS {column}"
