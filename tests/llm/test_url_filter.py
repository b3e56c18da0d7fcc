"""Test Bloom filter cascades against exact sets, and verdicts against a linear rule scan. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlens.llm import queries
from postlens.llm.bloom_cascade import build_cascade
from postlens.llm.queries_sql import URL_VERDICTS_SQL
from postlens.llm.url_filter import apply_url_rules
from tests.helpers import assert_same_rows, run_sql

RULES_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "https://example.org",
    "https://example.org?next=/es/",
    "https://example.org#/es/",
    "HTTP://WWW.Example.ORG/es/Ü?x#y",
    "https://example.org/ES/",
    "https://badexample.org/es/",
    "https://example.org.evil.test/es/",
    "https://example.org:8080/es/",
    "https://ÉX.example.org/en/1\n0",
    "a://org/://example.org/es/",
    "https://.org/",
    "https:///es/",
    "https://" + "a." * 5000 + "example.org/es/" + "b" * 50_000,
]


def reference_url_verdict(url: str | None, rules: list[tuple]) -> tuple:
    _, separator, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = host.encode().lower().decode()
    matching_rules = [
        (len(suffix + prefix), len(suffix), suffix + prefix, verdict)
        for suffix, prefix, verdict in rules
        if separator and f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_multilevel_cascade_is_exact_on_its_universe(spark):
    universe_df = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id)) AS key"
    )
    members_df = spark.range(1, 90_000, 9).selectExpr("string(id) AS key")
    cascade = build_cascade(members_df, universe_df)
    assert len(cascade.levels) > 3
    assert (
        universe_df.filter(
            cascade.contains(F.col("key")) != (F.col("id") % 9 == 1)
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="more than 100 bytes"):
        build_cascade(members_df, universe_df, max_bytes=100)


@pytest.mark.parametrize("rules_per_pass", [1000, 60])
def test_longest_matching_rule_takes_precedence(spark, rules_per_pass):
    rng = random.Random(0)

    def make_host_and_path() -> tuple[str, str]:
        path = "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))
        return ".".join(rng.choices("abc", k=rng.randint(1, 3))), rng.choice(
            [path] * 9 + [""]
        )

    rules = [
        (*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(100)
    ]
    rules += [
        ("org", "/", "allow"),
        ("example.org", "/es/", "block"),
        ("example.org", "/en/1", "block"),
    ]
    ignored_rules = [(None, "/", "block"), ("", "", "block"), ("test", "/", None)]
    urls = EDGE_CASE_URLS * 2 + [
        "https://" + "".join(make_host_and_path()) for _ in range(1500)
    ]
    pages_df = spark.createDataFrame(
        [(url, "h", "r", "k") for url in urls], ["url", "host", "rule", "key"]
    )

    result_df = apply_url_rules(
        pages_df,
        spark.createDataFrame(rules + ignored_rules, RULES_SCHEMA),
        rules_per_pass=rules_per_pass,
    )
    rows = result_df.select("url", "host", "path", "rule", "verdict").collect()
    assert Counter(map(tuple, rows)) == Counter(
        (url, *reference_url_verdict(url, rules)) for url in urls
    )


def test_handles_empty_tables_and_rejects_invalid_rules(spark):
    pages_df = spark.sql("SELECT 'https://a.org/' AS url")
    rules_df = spark.sql(queries.URL_RULES_SQL)
    assert apply_url_rules(pages_df.limit(0), rules_df).count() == 0
    assert apply_url_rules(pages_df, rules_df.limit(0), default="block").first()[
        -2:
    ] == (None, "block")
    with pytest.raises(Exception, match="Not a valid URL rule"):
        apply_url_rules(pages_df, rules_df.withColumn("path", F.lit("no-slash")))


def test_query_matches_sql_without_joins_shuffles_or_python_udfs(spark, large_snapshot):
    result_df = queries.url_filter(spark, large_snapshot)
    assert not re.search(
        "Join|Exchange|Python",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert_same_rows(result_df.toArrow(), run_sql(URL_VERDICTS_SQL, large_snapshot))
