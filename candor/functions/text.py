"""Text tokenization and normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
)

# A word spans the first to the last letter, digit or underscore between ASCII whitespace, so
# inner punctuation is preserved. Leading and trailing punctuation runs become separate tokens.
WORD_PATTERN = r"[\p{L}\p{N}_](?:\S*[\p{L}\p{N}_])?"
WORD_OR_PUNCTUATION_PATTERN = WORD_PATTERN + r"|[^\s\p{L}\p{N}_]+"

# Normalization removes everything except spaces, underscores and alphanumerics (ASCII or Unicode, respectively).
# Java matches the ASCII pattern ten times faster than the equivalent class [^ A-Za-z0-9_].
ASCII_CLEANUP_PATTERN = r"\W(?<! )"
UNICODE_CLEANUP_PATTERN = r"[^\p{L}\p{N} _]+"


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string, as downstream stages expect."""
    return coalesce(text, lit(""))


def tokenize(text: Column | str, pattern: str = WORD_OR_PUNCTUATION_PATTERN) -> Column:
    """Split text into an ordered array of tokens without normalizing them."""
    return regexp_extract_all(text_or_empty(text), lit(pattern), 0)


def extract_words(text: Column | str) -> Column:
    """Extract word tokens, skipping punctuation-only tokens since they cannot become terms."""
    return tokenize(text, WORD_PATTERN)


def normalize(
    text: Column | str, cleanup_pattern: str = ASCII_CLEANUP_PATTERN
) -> Column:
    """Remove matches of `cleanup_pattern`, then lowercase. The pattern must not match spaces."""
    return lower(regexp_replace(text, cleanup_pattern, ""))


def normalize_all(
    tokens: Column | str, cleanup_pattern: str = ASCII_CLEANUP_PATTERN
) -> Column:
    """Normalize an array of tokens and drop empty results. Joining them first avoids one regex call per token."""
    return array_remove(
        split(normalize(array_join(tokens, " "), cleanup_pattern), " "), ""
    )


def split_lines(text: Column | str) -> Column:
    """Split text on runs of LF and CR characters."""
    return split(text, r"[\r\n]+")


def has_content(text: Column | str) -> Column:
    """Check whether the text contains anything other than spaces, tabs and line breaks."""
    return text_or_empty(text).rlike(r"[^ \t\r\n]")
