"""Snapshot builders for tests. All posts, authors and malformed pages are synthetic."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from postlens.sources import tables
from postlens.sources.tables import COUNTERS, Table
from tests.helpers import ago, make_arrow_table, make_page, make_vector

_SNAPSHOT_TABLES = (
    *tables.POST_TABLES,
    tables.FEED_PAGES,
    tables.EMISSION_RUNS,
    tables.STOP_WORDS,
    tables.LSA_TERMS,
    tables.CLUSTER_CENTROIDS,
    tables.SCORER_WEIGHTS,
    tables.DOCUMENTS,
    tables.EMBEDDINGS,
)

_ABSENT = object()
_NAN = float("nan")

_KNOWN_TERMS = [
    "storm",
    "stürm",
    "rain",
    "été",
    "vote",
    "x_1",
    "42",
    "𐐨𐐩",
    "ｚｚ",
    "the",
]
_TEXT_FRAGMENTS = [
    *_KNOWN_TERMS,
    *[
        "and",
        "les",
        "de",
        "Storm",
        "ÉTÉ",
        "e\u0301te\u0301",
        "ﬁn…",
        "ＡＢ",
        "½",
        "a",
        "雨雨",
        "hail",
        "awww!",
        "WOW!!",
    ],
    *[
        "@",
        "@sam.example",
        "#Vote",
        "#",
        "#@x",
        "http",
        "https://x.example/a?b",
        "HTTP://X",
        "a😀b🤔c",
        "?",
        "it's",
    ],
]
_SEPARATORS = [" ", " ", " ", "  ", "\n", "\t", "\u00a0", "\u2028", "\x1c", ", "]
_POST_IDS = [
    "",
    " p1",
    "P1",
    'p,"2"',
    "p\n3",
    "é",
    "𐐨",
    "ｚ",
    *[f"p{i}" for i in range(300)],
]
_MULTILINE_TEXTS = ["two\nlines", "two\r\nlines", "two\rlines", "ends\r"]
_SOURCES = [None, "", "timeline", "Timeline", "search_été"]
_COUNTS = [None, 0, 1, 2, 3, 7, -1, 2**31 - 1, -(2**31)]
_TIMES = [
    None,
    *[ago(days=days) for days in (-400, 0, 1, 2, 7, 11, 14, 21, 30, 20_000)],
    *[
        ago(days=days, microseconds=offset)
        for days in (0, 7, 11, 14, 20_000)
        for offset in (1, -1)
    ],
]
_FEED_TIMES = [
    *[
        "2024-01-29T20:01:18.123456789Z",
        "2024-01-29T20:01:18",
        "2024-01-29T20:01:18.5-03:30",
        "2024-03-10T02:30:00",
    ],
    *[
        "2024-02-30T00:00:00Z",
        "2024-01-29T24:00:00Z",
        "2024-01-29 20:01:18",
        "2024-01-29",
        "2024-01-29T20:01:18Z\n",
    ],
    "",
]
_FEEDS = [
    {"endpoint": "feed.getTimeline", "category": "timeline"},
    {"endpoint": "feed.getAuthorFeed", "category": "author", "param": "sam.example"},
    {"endpoint": "feed.searchPosts", "category": "weather", "param": "big  storm"},
    {"endpoint": "feed.searchPosts", "category": "civic", "param": "big__storm"},
    {"endpoint": "feed.searchPosts", "category": "civic", "param": "été"},
]
_BODIES_WITHOUT_ITEMS = [
    *[
        None,
        "",
        "null",
        "[]",
        '[{"posts": [{"uri": "x"}]}]',
        "<html>",
        '{"posts": [{"uri": "x"}]',
        "{'cursor': 'c'}",
    ],
    *[
        '{"posts": [{"uri": "x"}]} more',
        '{"posts": [{"uri": "x"}]}]}',
        "{}{}",
        "{},{}",
        '{"cursor": "a\nb"}',
        "7",
    ],
    *[
        "{}",
        ' {"error": null, "cursor": ""}\n',
        '{"error": "Slow", "cursor": "c"}',
        '{"posts": [], "feed": []}',
    ],
]


def write_snapshot(snapshot_dir: Path, rows_by_table: dict[Table, list[dict]]) -> str:
    """Write a Parquet snapshot. Tables missing from `rows_by_table` are written empty."""
    for table in _SNAPSHOT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            snapshot_dir / f"{table.name}.parquet",
        )
    return str(snapshot_dir)


def write_edge_case_snapshot(snapshot_dir: Path, seed: int = 1) -> str:
    """Write a small snapshot with many nulls, ties, extreme values, duplicates and orphaned rows."""
    return write_snapshot(snapshot_dir, _EdgeCaseRowGenerator(seed).tables())


def make_topic_corpus(n_posts: int) -> list[dict]:
    """Generate cleaned posts on three topics with disjoint vocabularies. Each post id is prefixed with its topic."""
    rng = random.Random(2)
    topics = ["rain", "vote", "goal"] * n_posts
    texts = (
        " ".join([topic, *[f"{topic}{n}" for n in rng.sample(range(8), 5)]])
        for topic in topics
    )
    return [
        {"post_id": f"{topic}-{i}", "text_clean": text, "text_raw": text}
        for i, topic, text in zip(range(n_posts), topics, texts, strict=False)
    ]


class _EdgeCaseRowGenerator(random.Random):
    def tables(self) -> dict[Table, list[dict]]:
        pages = [page for i in range(40) for page in self.fetch(f"f{i}")]
        feed_without_param = {**_FEEDS[-1], "param": None}
        pages += [
            make_page("mixed", 0, [self.item()], **_FEEDS[-1]),
            make_page("mixed", 1, [{"uri": "rare"}], **feed_without_param),
        ]
        runs = [self.metered_run() for _ in range(120)]
        return {
            tables.FEED_PAGES: pages + self.choices(pages, k=30),
            tables.POSTS: self.for_posts(260, self.post),
            tables.POSTS_CLEAN: self.for_posts(190, self.clean_post),
            tables.POST_VECTORS: self.for_posts(200, self.stored_vector),
            tables.POST_CLUSTERS: self.for_posts(250, self.assignment),
            tables.POST_SENTIMENT: self.for_posts(
                200, lambda: self.score("negative", "neutral", "positive")
            ),
            tables.POST_CREDIBILITY: self.for_posts(
                200, lambda: self.score("fake", "real")
            ),
            tables.EMISSION_RUNS: runs + runs[:10],
            tables.STOP_WORDS: [
                {"word": word, "lang": lang}
                for word in ("the", "de")
                for lang in ("en", "fr")
            ],
            tables.LSA_TERMS: [
                {
                    "term": term,
                    "idf": self.uniform(1, 4),
                    "loadings": self.point(),
                    "n_fit": self.one(10, 900),
                }
                for term in _KNOWN_TERMS
            ],
            tables.CLUSTER_CENTROIDS: [
                {
                    "cluster_id": cluster_id,
                    "centroid": make_vector(*centroid),
                    "n_fit": 900,
                }
                for cluster_id, centroid in {
                    9: (1, 0),
                    2: (1, 0),
                    5: (0, 1),
                    -3: (-1, -1),
                    2**40: (0, -1),
                }.items()
            ],
            tables.SCORER_WEIGHTS: [
                self.weights(token)
                for token in [*_KNOWN_TERMS, "user", "http", "a", "end"]
            ],
            tables.EMBEDDINGS: [
                {"vec_id": vec_id, "embedding": embedding}
                for vec_id, embedding in enumerate(
                    [
                        None,
                        [],
                        [0, 0],
                        [3, 4],
                        [1, None],
                        [None],
                        [_NAN],
                        [1, float("inf")],
                        [-float("inf")],
                        [2] * 301,
                    ]
                )
            ],
        }

    def one(self, *options):
        return self.choice(options)

    def for_posts(self, n_posts: int, row_factory) -> list[dict]:
        return [
            {"post_id": post_id, **row_factory()}
            for post_id in self.sample(_POST_IDS, n_posts)
        ]

    def text(self) -> str | None:
        n_fragments = self.one(1, 2, 4, 4, 8, 8, 8, 15, 15, 700)
        random_text = "".join(
            self.choice(_TEXT_FRAGMENTS) + self.choice(_SEPARATORS)
            for _ in range(n_fragments)
        )
        near_duplicates = ["The storm and the vote", "the STORM and the #vote"]
        return self.one(
            None, "", " ", "1234567890123", *near_duplicates, *[random_text] * 12
        )

    def point(self) -> list[float]:
        return make_vector(
            *[
                self.one(0, 1, -1, 2**-9, -3 * 2**-9, -1e-10, 12.5, self.gauss())
                for _ in range(4)
            ]
        )

    def stored_vector(self) -> dict:
        return {"embedding": self.one(None, make_vector(), *[self.point()] * 5)}

    def post(self) -> dict:
        return {
            "cid": self.one(None, "a", "a", "b"),
            "source": self.choice(_SOURCES),
            "fetched_at": self.choice(_TIMES),
            "profile_id": self.one(
                None, "", "sam", "kim", f"author{self.randrange(30)}"
            ),
            "profile_name": self.one(None, "old.example", "new.example"),
            "text_raw": self.text(),
            "created_at": self.choice(_TIMES),
            **{counter: self.choice(_COUNTS) for counter in COUNTERS},
        }

    def clean_post(self) -> dict:
        return {
            **self.post(),
            "cleaned_at": self.choice(_TIMES),
            "text_clean": self.text(),
            "lang_detected": self.one(None, "en", "fr"),
            "nb_urls": self.one(None, 0, 1),
            "nb_exclamations": self.one(None, 0, 5),
            "ratio_uppercase": self.one(None, 0.0625, 0.3),
        }

    def assignment(self) -> dict:
        cluster_id = self.one(0, 0, 2, 2, 10, 2**40, self.randrange(20, 40))
        return {"cluster_id": cluster_id, "assigned_at": self.choice(_TIMES)}

    def score(self, *labels: str) -> dict:
        score = self.one(0, 0.125, 0.25, 0.3, 0.375, 0.5, 1, self.random())
        return {
            "label": self.choice(labels),
            "score": score,
            "analyzed_at": self.choice(_TIMES),
        }

    def weights(self, token: str) -> dict:
        return {
            **{name: self.one(0, 0.25, -0.5) for name in tables.SCORER_WEIGHTS.columns},
            "token": token,
        }

    def metered_run(self) -> dict:
        texts = (
            None,
            "",
            " ",
            " padded ",
            'with, "quotes"',
            "back\\slash",
            "Valdorée",
            "#1",
            "null",
            *_MULTILINE_TEXTS,
        )
        timestamps = (
            None,
            "",
            "pending",
            "2024-01-32T07:00:00",
            "2024-01-30T07:00:00Z",
            " 2024-01-30T07:00:00",
        )
        return {
            **{
                name: self.choice(texts)
                for name in ("run_id", "cpu_model", "gpu_model", "country_name")
            },
            **{
                name: self.one(None, _NAN, 0.0, self.random(), self.random() * 1e-7)
                for name, data_type in tables.EMISSION_RUNS.columns.items()
                if data_type == "double"
            },
            "timestamp": self.one(
                *timestamps,
                "1969-12-31T23:59:59",
                *[f"2024-01-{day}T23:59:59" for day in range(24, 31)],
            ),
            "project_name": self.one(
                *texts, "ml", "ml", "ML", "all", "data_engineering", "__default__"
            ),
        }

    def fetch(self, fetch_id: str) -> list[dict]:
        feed = self.choice(_FEEDS)
        page_numbers = (
            self.sample([0, 1, 2, 3, 5000], self.randint(1, 4))
            if self.random() < 0.7
            else [0]
        )
        timestamps = [ago(hours=hours) for hours in (1, 2, 25)]
        return [
            make_page(
                fetch_id,
                page_number,
                self.body(),
                fetched_at=self.choice(timestamps),
                **feed,
            )
            for page_number in page_numbers
        ]

    def body(self) -> str | None:
        if self.random() < 0.35:
            return self.choice(_BODIES_WITHOUT_ITEMS)
        arrays = {name: self.one(_ABSENT, self.items()) for name in ("posts", "feed")}
        payload = self.present(
            **arrays, cursor=self.leaf("", "next"), other={"posts": [1]}
        )
        return json.dumps(
            payload, ensure_ascii=self.one(True, False), indent=self.one(None, 1)
        )

    def items(self) -> list[dict]:
        return [self.item() for _ in range(self.randrange(9))]

    def item(self) -> dict:
        author = self.present(
            did=self.leaf("sam"),
            handle=self.leaf("", "h"),
            displayName=self.leaf("", "Sam"),
        )
        record = self.present(
            text=self.leaf("null", self.text(), self.text()),
            createdAt=self.leaf(*_FEED_TIMES),
        )
        post = self.present(
            uri=self.leaf(
                *_POST_IDS[:12], *[f"new{i}" for i in range(8)], self.choice(_POST_IDS)
            ),
            cid=self.leaf("a", "a", "b", "b", "c", ""),
            author=self.one(_ABSENT, author, author),
            record=self.one(_ABSENT, record, record),
            **{counter.replace("_c", "C"): self.leaf(*_COUNTS) for counter in COUNTERS},
        )
        return self.one(
            post, {"post": post}, {"post": post, "uri": "outer", "likeCount": 9}
        )

    def leaf(self, *values):
        return self.one(_ABSENT, None, *values)

    @staticmethod
    def present(**fields) -> dict:
        return {name: value for name, value in fields.items() if value is not _ABSENT}
