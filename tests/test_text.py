"""Tests for the text, time and display column expressions. All texts are synthetic."""

import unicodedata
from datetime import UTC, date, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.functions import display, text, times


def apply_column_function(spark, function, values, arrow_type=None):
    df = spark.createDataFrame(
        pa.table({"value": pa.array(values, arrow_type or pa.string())})
    )
    return df.select(function("value")).toArrow()[0].to_pylist()


def test_clean_text(spark):
    cases = {
        None: "",
        "   ": "",
        "GO! #Vote https://x.example/a?b": "go! vote",
        "@sam.social.example hi": ".social.example hi",
        "awww! ok": "a ok",
        "HTTP://X.IO ok": "ok",
        "L'Été, déjà?": "l été déjà?",
        "Été": "été",
        "a😀b🤔c": "ab c",
        "ＡＢ ﬁn…": "ab fin...",
        "a b\nc\x1cd": "a b c d",
        "x#@ab c#😀d e##f": "x c d e f",
        "@abhttp://x.example z": "z",
        "http www": "http www",
        "ΟΔΟΣ": "οδος",
    }
    assert apply_column_function(spark, text.clean_text, list(cases)) == list(
        cases.values()
    )


_STABLE_UNICODE_CHARS = st.characters(codec="utf-8", max_codepoint=0x1D7FF).filter(
    lambda character: unicodedata.ucd_3_2_0.category(character) != "Cn"
    and character != "Σ"
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(_STABLE_UNICODE_CHARS, max_size=8), min_size=40, max_size=40))
def test_fold_unicode_matches_lowercased_nfkc(spark, texts):
    assert apply_column_function(spark, text.fold_unicode, texts) == [
        unicodedata.normalize("NFKC", raw).lower() for raw in texts
    ]


def test_token_length_is_measured_in_code_points(spark):
    assert apply_column_function(spark, text.tokens, ["A b_c ÉTÉ 42 𐐨 𐐨𐐩 été", ""]) == [
        ["b_c", "été", "42", "𐐨𐐩", "été"],
        [],
    ]


def test_sentiment_input_masks_only_whole_space_delimited_tokens(spark):
    cases = {
        "@sam, @ https://x www.x": "@user @ http www.x",
        " a@b  xhttp HTTP://x ": " a@b  xhttp HTTP://x ",
        "@a\nb c\thttp://x http\ny": "@user c\thttp://x http",
    }
    assert apply_column_function(spark, text.sentiment_input, list(cases)) == list(
        cases.values()
    )


def test_parse_feed_time(spark):
    cases = {
        "2024-01-29T20:01:18": datetime(2024, 1, 29, 20, 1, 18, tzinfo=UTC),
        "2024-01-29T20:01:18.1234569999Z": datetime(
            2024, 1, 29, 20, 1, 18, 123456, UTC
        ),
        "2024-01-29T23:00:00.5-03:30": datetime(2024, 1, 30, 2, 30, 0, 500000, UTC),
        **dict.fromkeys(
            [
                None,
                "",
                "2024-01-29",
                "2023-02-29T00:00:00Z",
                "2024-01-29T20:01:60",
                "2024-1-29T20:01:18",
            ]
        ),
    }
    assert apply_column_function(spark, times.parse_feed_time, list(cases)) == list(
        cases.values()
    )


def test_day_and_minute_expressions_use_utc(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
        None,
    ]
    arrow_type = pa.timestamp("us", "UTC")
    assert apply_column_function(spark, times.utc_day, timestamps, arrow_type) == [
        date(2024, 3, 10),
        date(1969, 12, 31),
        None,
    ]
    assert apply_column_function(
        spark, times.utc_minute_text, timestamps, arrow_type
    ) == ["2024-03-10 02:30", "1969-12-31 23:59", None]


def test_percentages_round_half_to_even(spark):
    assert apply_column_function(
        spark, display.percent_text, [0.125, 0.375, 1, None], pa.float32()
    ) == ["12%", "38%", "100%", "—"]


@pytest.mark.parametrize(
    ("values", "decimals", "mean"),
    [([2, 2, 2, 3], 1, 2.2), ([2] * 3 + [1] * 197, 2, 1.02)],
)
def test_means_round_half_to_even(spark, values, decimals, mean):
    assert apply_column_function(
        spark,
        lambda column: display.rounded_mean(column, decimals),
        [*values, None],
        pa.int32(),
    ) == [mean]
