"""URL allowlists and blocklists, applied without a join.

A rule is a host and a path prefix, concatenated to form its key: `example.org/es/`. A URL's candidate keys are all the
rule keys that would match it. Bloom filter cascades built over the whole corpus's candidate keys give exact tests for
which keys have a rule and which of those rules block. Pages are therefore evaluated without being shuffled, so host
skew is not a problem.
"""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.bloom_cascade import build_cascade
from postlens.sources.scratch import ScratchDirectory

RULES_PER_PASS = 5_000_000

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"
_MATCH_SCHEMA = "struct<length: int, host_length: int, rule: string, blocks: boolean>"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?`, `#` or the end. Empty if absent."""
    return _lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from after the host up to `?`, `#` or the end. Empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` columns to `pages`, replacing any existing columns with those names.

    `rules` has columns `host`, `path` and `verdict` ('allow' or 'block'). A rule matches its host and all subdomains
    when its path is a prefix of the `url` path. The longest match takes precedence, with ties broken by longer host,
    then by 'block' over 'allow'. A null rule path is treated as empty, and rules without a host or verdict are
    ignored. If no rule matches, e.g. for a null URL or one without `://`, `rule` is null and the verdict is
    `default`. Duplicate rows get the same verdict. Rule sets larger than `rules_per_pass` are applied in multiple
    passes to bound the size of each cascade.
    """
    rule_keys = _build_rule_keys(rules)
    n_rules, label_counts, path_lengths = rule_keys.agg(
        F.count("*"), F.collect_set("n_labels"), F.collect_set("path_length")
    ).first()
    url = F.col("url").cast("string")
    result_df = pages.withColumns(
        {
            "host": url_host(url),
            "path": url_path(url),
            "rule": F.lit(None).cast(_MATCH_SCHEMA),
        }
    )
    keys = _candidate_keys(F.col("host"), F.col("path"), label_counts, path_lengths)

    n_passes = math.ceil(n_rules / rules_per_pass)
    for pass_index in range(n_passes):
        if pass_index:
            result_df = ScratchDirectory(pages.sparkSession).materialize(result_df)
        pass_rules = rule_keys.filter(
            F.pmod(F.xxhash64("key"), F.lit(n_passes)) == pass_index
        )
        best_match = _best_match(
            keys, pass_rules, result_df.select(F.explode(keys).alias("key"))
        )
        result_df = result_df.withColumn(
            "rule", F.greatest("rule", best_match.cast(_MATCH_SCHEMA))
        )

    verdict = (
        F.when(F.col("rule.blocks"), "block")
        .when(~F.col("rule.blocks"), "allow")
        .otherwise(default)
    )
    return result_df.withColumns({"rule": F.col("rule.rule"), "verdict": verdict})


def _best_match(keys: Column, rule_keys: DataFrame, corpus_keys: DataFrame) -> Column:
    has_rule = build_cascade(rule_keys, corpus_keys).contains
    is_blocked = build_cascade(rule_keys.filter("blocks"), rule_keys).contains
    return F.array_max(
        F.transform(
            F.filter(keys, has_rule),
            lambda key: F.struct(
                F.length(key), _host_length(key), key, is_blocked(key)
            ),
        )
    )


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        F.col("verdict").isin("allow", "block")
        & ~host.contains("/")
        & ((path == "") | path.startswith("/"))
    )
    validation_error = F.raise_error(
        F.concat_ws(" ", F.lit("Not a valid URL rule:"), "verdict", "host", "path")
    )
    has_required_fields = F.expr("host != '' AND verdict IS NOT NULL")
    return rules.filter(has_required_fields).select(
        F.when(has_required_fields & ~is_valid, validation_error)
        .otherwise(F.concat(host, path))
        .alias("key"),
        (F.col("verdict") == "block").alias("blocks"),
        F.size(F.split(host, r"\.")).alias("n_labels"),
        F.length(path).alias("path_length"),
    )


def _candidate_keys(
    host: Column, path: Column, label_counts: list[int], path_lengths: list[int]
) -> Column:
    """Combine every host suffix with every path prefix, limited to the label counts and path lengths in the rules."""
    label_counts, path_lengths = (
        F.lit(sorted(lengths)).cast("array<int>")
        for lengths in (label_counts, path_lengths)
    )
    suffixes = F.transform(
        label_counts, lambda n: F.call_function("substring_index", host, F.lit("."), -n)
    )
    prefixes = F.array_distinct(F.transform(path_lengths, lambda n: F.left(path, n)))
    return F.flatten(
        F.transform(
            F.array_distinct(suffixes),
            lambda suffix: F.transform(prefixes, lambda p: F.concat(suffix, p)),
        )
    )


def _host_length(key: Column) -> Column:
    return F.length(F.substring_index(key, "/", 1))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
