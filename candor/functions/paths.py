"""Column expressions that parse review metadata from corpus file paths.

The corpus is laid out as `<polarity>_polarity/<class>_from_<Origin>/fold<k>/<c>_<hotel>_<i>.txt`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_like,
    split,
    substring_index,
    try_element_at,
    when,
)

# Patterns for the corpus layout. Each must match the entire string.
REVIEW_PATH_PATTERN = r"(negative|positive)_polarity/(deceptive|truthful)_from_([A-Za-z]+)/fold[^/]*/[^/.][^/]*\.txt"
FOLD_FOLDER_PATTERN = r"fold([0-9]{1,9})"
VALID_FOLD_FOLDER_PATTERN = r"fold[1-5]"
REVIEW_NAME_PATTERN = r"([dt])_([a-z]+)_([0-9]+)\.txt"
REVIEW_NAME_BIGINT_PATTERN = r"([dt])_([a-z]+)_([0-9]{1,18})\.txt"

# Relative paths that are valid on every file system and cannot escape their root directory.
PORTABLE_PATH_PATTERN = r"(?:[A-Za-z]\w*/)*[\w .-]+\.[A-Za-z]+"
MAX_PORTABLE_PATH_LENGTH = 255


def is_full_match(value: Column | str, pattern: str) -> Column:
    """Check whether the entire value matches. Unlike a `$` anchor, this rejects a trailing newline."""
    return regexp_like(value, lit(rf"\A(?:{pattern})\z"))


def extract_group(value: Column | str, pattern: str, group_index: int) -> Column:
    """Extract a capture group if the entire value matches, otherwise return null."""
    return nullif(regexp_extract(value, rf"\A(?:{pattern})\z", group_index), lit(""))


def file_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def folder_name(path: Column | str) -> Column:
    """Return the parent directory name, or null for a file at the root."""
    return try_element_at(split(path, "/"), lit(-2))


def is_review_path(path: Column | str) -> Column:
    return is_full_match(path, REVIEW_PATH_PATTERN)


def is_portable_path(path: Column | str) -> Column:
    return when(
        length(path) <= MAX_PORTABLE_PATH_LENGTH,
        is_full_match(path, PORTABLE_PATH_PATTERN),
    ).otherwise(False)


def review_class(path: Column | str) -> Column:
    """Extract the review class from the path: `deceptive` or `truthful`."""
    return extract_group(path, REVIEW_PATH_PATTERN, 2)


def partition_values(path: Column | str) -> list[Column]:
    """Derive the `reviewpolarity`, `source` and `label` partition columns from a review's path."""
    return [
        extract_group(path, REVIEW_PATH_PATTERN, 1).alias("reviewpolarity"),
        lower(extract_group(path, REVIEW_PATH_PATTERN, 3)).alias("source"),
        when(review_class(path) == "deceptive", "fake")
        .otherwise("real")
        .alias("label"),
    ]


def strip_fold_folder(path: Column | str) -> Column:
    """Remove the fold directory from a review's path."""
    return concat_ws("/", substring_index(path, "/", 2), file_name(path))


def path_fields(path: Column | str) -> list[Column]:
    """Parse `fold`, `class_code`, `hotel` and `seq` from any path. Fields that cannot be parsed are null."""
    name = file_name(path)
    return [
        extract_group(folder_name(path), FOLD_FOLDER_PATTERN, 1)
        .cast("int")
        .alias("fold"),
        extract_group(name, REVIEW_NAME_BIGINT_PATTERN, 1).alias("class_code"),
        extract_group(name, REVIEW_NAME_BIGINT_PATTERN, 2).alias("hotel"),
        extract_group(name, REVIEW_NAME_BIGINT_PATTERN, 3).cast("bigint").alias("seq"),
    ]
