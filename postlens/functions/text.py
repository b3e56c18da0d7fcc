"""Text cleaning, feature extraction and tokenization for posts. All expressions run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.columns import ColumnOrName, as_column

# Character classes and regex patterns for text processing. Java's built-in \w and \s match ASCII only.
WORD_CHARACTERS = r"\p{L}\p{N}_"
WORD = f"[{WORD_CHARACTERS}]"
NON_SPACE = r"[^\t-\r\x1c-\x1f\x85\p{Z}]"
URL = f"(?:http|www){NON_SPACE}+"
MENTION = f"@{WORD}+"
HASHTAG_SIGN = f"#(?={WORD})"
EMOJI = r"[\x{1F1E0}-\x{1F1FF}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]"


def fold_unicode(text: ColumnOrName) -> Column:
    """Normalize text to NFKC and lowercase it, treating null as empty.

    Spark has no NFKC function, but it bundles ICU for collations. Spark treats Java method calls as
    non-deterministic, so select the result before using it in a join or aggregation.
    """
    compose_method = (F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"))
    text = _null_to_empty(text)
    is_ascii = F.octet_length(text) == F.length(text)
    return F.lower(
        F.when(is_ascii, text).otherwise(
            F.java_method(*compose_method, text, F.lit(True))
        )
    )


def strip_urls(text: ColumnOrName) -> Column:
    """Remove URLs, matching from 'http' or 'www' (even mid-word) up to the next whitespace."""
    return F.regexp_replace(text, URL, "")


def strip_markup(text: ColumnOrName) -> Column:
    """Remove mentions, emoji and the leading '#' of hashtags."""
    return F.regexp_replace(text, f"{MENTION}|{HASHTAG_SIGN}|{EMOJI}", "")


def collapse_separators(text: ColumnOrName) -> Column:
    """Replace each run of whitespace and symbols other than '!', '?' and '.' with one space, then trim."""
    return F.trim(F.regexp_replace(text, f"[^{WORD_CHARACTERS}!?.]+", " "))


def clean_text(text: ColumnOrName) -> Column:
    """Normalize text for deduplication and topic modeling. The result is never null."""
    return collapse_separators(strip_markup(strip_urls(fold_unicode(text))))


def has_latin_letter(text: ColumnOrName) -> Column:
    """Check whether the text contains an ASCII letter, which language detection requires."""
    return as_column(text).rlike("[A-Za-z]")


def text_style_features(text: ColumnOrName) -> dict[str, Column]:
    """Return writing style features of raw text, keyed by column name. Null is treated as empty."""
    text = _null_to_empty(text)
    return {
        "nb_urls": F.regexp_count(text, F.lit(URL)),
        "nb_exclamations": _count_char(text, "!"),
        "nb_questions": _count_char(text, "?"),
        "text_length": F.length(text),
        "word_count": F.regexp_count(text, F.lit(f"{NON_SPACE}+")),
        "ratio_uppercase": ratio_or_zero(
            _count_ascii(text, "A-Z"), _count_ascii(text, "A-Za-z")
        ),
    }


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a 32-bit float, or 0 if `denominator` is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0)).cast("float")


def tokens(text: ColumnOrName, min_length: int = 2) -> Column:
    """Extract lowercase tokens of at least `min_length` word characters, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{WORD}{{{min_length},}}"), 0)


def sentiment_input(text: ColumnOrName) -> Column:
    """Mask space-delimited mentions and URLs to match the training data of tweet models."""
    return _mask_tokens(
        _mask_tokens(text, "@", "[^ ]+", "@user"), "http", "[^ ]*", "http"
    )


def format_credibility_input(text: ColumnOrName) -> Column:
    """Format a post as a news article with an empty title."""
    return F.concat(F.lit("<title><content>"), text, F.lit("<end>"))


def _mask_tokens(
    text: ColumnOrName, prefix: str, suffix_pattern: str, mask: str
) -> Column:
    # Running the lookbehind only after the prefix matches is twice as fast as running it at every character.
    return F.regexp_replace(text, f"{prefix}(?<![^ ]{prefix}){suffix_pattern}", mask)


def _null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def _count_char(text: Column, char: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))


def _count_ascii(text: Column, char_class: str) -> Column:
    return F.octet_length(F.regexp_replace(text, f"[^{char_class}]+", ""))
