"""Licence detection by sentence matching (German, Manabe and Inoue, 2010), using only column expressions.

Each text is split into sentences. Those containing a legal keyword are normalised and mapped to known sentence ids,
and ordered rules are matched against the resulting id sequence. This runs in a single scan with no shuffle.
"""

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.documents import select_texts
from postlens.llm.license_rules import (
    LEGAL_STEMS,
    RULES,
    SENTENCE_PATTERNS,
    LICENSE_CATEGORIES,
    LicenseRule,
)

UNKNOWN = "unknown"

# A sentence ends at a blank line or at terminal punctuation followed by whitespace, except for "v." (version).
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)[\"')\]]*+\s|\n\s*\n"


def scan_licenses(
    documents: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    legal_stems: Sequence[str] = LEGAL_STEMS,
) -> DataFrame:
    """Detect the licences declared anywhere in each document's `text`, returning one row per input row.

    The output columns are `doc_id`, `has_license`, `licenses` (distinct and sorted), `terms` (the most restrictive
    category, or null), `sentence_ids` (in text order) and `n_unknown`, the number of sentences that contain a legal
    keyword but match no pattern. An unknown sentence breaks a rule match because it may modify the licence; ordinary
    prose does not. All licences joined by "and" or "or" in one grant are reported, so `terms` is conservative. A null
    or empty text has no licence. Rows with a null or duplicate `doc_id` are scanned normally, and other columns are
    ignored.
    """
    keyword_regex = "|".join(legal_stems)
    lowercased = select_texts(documents).select("doc_id", F.lower("text").alias("text"))
    legal_sentences = F.filter(
        F.split("text", _SENTENCE_END), lambda sentence: sentence.rlike(keyword_regex)
    )
    sentence_ids = F.flatten(
        F.transform(
            legal_sentences,
            lambda s: _match_sentence_ids(_normalise_sentence(s), patterns),
        )
    )
    sentence_ids = F.when(F.col("text").rlike(keyword_regex), sentence_ids).otherwise(
        F.array().cast("array<string>")
    )
    return (
        lowercased.select("doc_id", sentence_ids.alias("sentence_ids"))
        .withColumn("found", _match_rules(F.col("sentence_ids"), rules))
        .select(
            "doc_id",
            (F.size("found") > 0).alias("has_license"),
            F.array_sort(F.array_distinct("found.license")).alias("licenses"),
            F.get(
                F.lit(list(LICENSE_CATEGORIES)), F.array_max("found.strictness")
            ).alias("terms"),
            "sentence_ids",
            F.size(
                F.filter("sentence_ids", lambda sentence_id: sentence_id == UNKNOWN)
            ).alias("n_unknown"),
        )
    )


def _normalise_sentence(sentence: Column) -> Column:
    cleaned = F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
    return F.replace(cleaned, F.lit("licence"), F.lit("license"))


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the ids of the patterns found in `sentence`, or `[UNKNOWN]`. An unpunctuated notice can match several."""

    def lookup_id(match: Column) -> Column:
        return F.coalesce(
            *(
                F.when(match.rlike(f"^(?:{pattern})$"), name)
                for name, pattern in patterns.items()
            )
        )

    matches = F.regexp_extract_all(
        sentence, F.lit(rf"\b(?:{'|'.join(patterns.values())})\b"), 0
    )
    return F.aggregate(
        matches,
        F.array().cast("array<string>"),
        lambda acc, match: F.array_append(acc, lookup_id(match)),
        lambda acc: F.when(F.size(acc) > 0, acc).otherwise(F.array(F.lit(UNKNOWN))),
    )


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the rules that match the ids, serialised as `<first><second>`. Each match consumes its sentences."""
    rules_schema = "array<struct<license: string, strictness: int, pattern: string>>"
    rows = [
        {
            "license": r.license,
            "strictness": LICENSE_CATEGORIES.index(r.terms),
            "pattern": _rule_to_regex(r),
        }
        for r in rules
    ]
    no_matches = F.array().cast(rules_schema)

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = F.regexp_replace(acc["rest"], rule["pattern"], F.lit("<>"))
        updated = F.struct(
            remaining.alias("rest"), F.array_append(acc["found"], rule).alias("found")
        )
        return F.when(F.regexp_like(acc["rest"], rule["pattern"]), updated).otherwise(
            acc
        )

    serialised_ids = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    initial = F.struct(serialised_ids.alias("rest"), no_matches.alias("found"))
    matches = F.aggregate(
        F.from_json(F.lit(json.dumps(rows)), rules_schema),
        initial,
        apply_rule,
        lambda acc: acc["found"],
    )
    return F.when(
        F.exists(sentence_ids, lambda sentence_id: sentence_id != UNKNOWN), matches
    ).otherwise(no_matches)


def _rule_to_regex(rule: LicenseRule) -> str:
    groups = [
        (token.removesuffix("?").replace("+", "><"), token.endswith("?"))
        for token in rule.sentences.split()
    ]
    return "".join(
        f"(?:<{re.escape(ids)}>){'?' * is_optional}" for ids, is_optional in groups
    )
