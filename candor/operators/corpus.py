"""Parse and validate corpus files, given as rows of `file_path` and `file_text`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, substring, when

from candor.cluster import broadcast_dictionary, broadcast_if_small
from candor.functions import paths
from candor.functions.text import has_content, split_lines

PARTITION_COLUMNS = ("reviewpolarity", "source", "label")
REVIEW_LINE_SCHEMA = "file_path string, review string, reviewpolarity string, source string, label string"
OK = "ok"


def extract_review_lines(files_df: DataFrame) -> DataFrame:
    """Return one unmodified `review` per non-blank line of each review file, with partition values from its path."""
    reviews_df = files_df.filter(paths.is_review_path("file_path")).select(
        "*", *paths.partition_values("file_path")
    )
    lines_df = reviews_df.select(
        "file_path",
        explode(split_lines("file_text")).alias("review"),
        *PARTITION_COLUMNS,
    )
    return lines_df.filter(has_content("review"))


def validate_files(files_df: DataFrame, hotels_df: DataFrame) -> DataFrame:
    """Add a `status` column with the first corpus layout check that each file fails, or `ok`."""
    file_name = paths.file_name("file_path")
    parsed_df = files_df.withColumns(
        {
            "hotel": paths.extract_group(file_name, paths.REVIEW_NAME_PATTERN, 2),
            "merged_path": paths.strip_fold_folder("file_path"),
        }
    )
    known_hotels_df = hotels_df.selectExpr("hotel", "true AS is_listed")
    path_counts_df = (
        parsed_df.filter(paths.is_review_path("file_path"))
        .groupBy("merged_path")
        .count()
    )
    duplicate_paths_df = path_counts_df.filter("count > 1").selectExpr(
        "merged_path", "true AS clashes"
    )
    joined_df = parsed_df.join(broadcast_dictionary(known_hotels_df), "hotel", "left")
    joined_df = joined_df.join(
        broadcast_if_small(duplicate_paths_df), "merged_path", "left"
    )

    class_prefix = substring(paths.review_class("file_path"), 1, 1)
    status = (
        when(~paths.is_review_path("file_path"), "not_review")
        .when(
            ~paths.is_full_match(
                paths.folder_name("file_path"), paths.VALID_FOLD_FOLDER_PATTERN
            ),
            "bad_fold",
        )
        .when(col("hotel").isNull(), "bad_name")
        .when(~file_name.startswith(class_prefix), "class_mismatch")
        .when(col("is_listed").isNull(), "unknown_hotel")
        .when(~has_content("file_text"), "no_text")
        .when(col("clashes"), "name_clash")
        .otherwise(OK)
    )
    return joined_df.select(*files_df.columns, status.alias("status"))
