"""Bronze-layer jobs that number, append, upsert and version the reviews."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from candor.cluster import run_concurrently
from candor.functions.months import year_month
from candor.operators.feed import deduplicate_posts
from candor.operators.ranking import number_rows
from candor.sources.catalog import BRONZE_ORDER
from candor.sources.numbered_table import Batch, NumberedTable, BatchSplit
from candor.sources.review_table import ReviewTable
from candor.sources.tables import read_table
from candor.sources.versions import Versions
from candor.storage import Folder, materialize, work_folder

__all__ = [
    "numbered_working_set",
    "bronze_append",
    "bronze_upsert",
    "bronze_version_history",
]

logger = logging.getLogger(__name__)

_REVIEW_ORDER = (*BRONZE_ORDER, "review_id")


def numbered_working_set(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Number all reviews 1..N by polarity, label, source and review ID, and export them in that order.

    The exported files, read in name order, are sorted by `sno`. The row count is logged and saved as metadata.
    """
    reviews = read_table(spark, data_dir, "reviews").select("review", *_REVIEW_ORDER)
    numbered, n_rows = number_rows(reviews, _REVIEW_ORDER)
    working_set = numbered.select("sno", "review_id", "review", "label")

    def export(folder: Folder) -> None:
        folder.write(working_set)
        folder.write_note(n_rows=n_rows)

    exported = Versions(
        work_folder(spark, "working_set", work_dir) / "working_set"
    ).replace(export)
    logger.info("exported %d reviews to %s", n_rows, exported.path)
    return exported.read(working_set.schema)


def bronze_append(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the numbered reviews, then append feed posts in monthly batches, continuing the row number sequence.

    The posts add `post_id` to the schema. Reruns are incremental: they append only reviews and posts not yet
    in `work_dir`, including those for a partially loaded month.
    """
    table = NumberedTable(
        work_folder(spark, "bronze_append", work_dir) / "numbered_reviews"
    )
    reviews = table.unstored(
        read_table(spark, data_dir, "reviews"), "review_id"
    ).select("review", *_REVIEW_ORDER)
    feed = read_table(spark, data_dir, "review_feed").drop("hotel", "posted_at")
    posts = table.unstored(deduplicate_posts(feed), "post_id")
    is_new_table = table.read().columns == ["sno"]

    def append_reviews() -> None:
        if is_new_table:
            table.append(Batch("first reviews", reviews, _REVIEW_ORDER))
        elif (min_review_id := reviews.agg(F.min("review_id")).first()[0]) is not None:
            table.append(Batch(f"reviews from {min_review_id}", reviews, _REVIEW_ORDER))

    _, monthly_batches = run_concurrently(
        spark, append_reviews, lambda: _build_monthly_batches(posts)
    )
    table.append(monthly_batches, allow_new_columns=True)
    bronze_df = table.read()
    if "post_id" not in bronze_df.columns:
        bronze_df = bronze_df.withColumn("post_id", lit(None).cast("bigint"))
    return bronze_df.select("sno", "review_id", "post_id", "review", *BRONZE_ORDER)


def _build_monthly_batches(posts: DataFrame) -> Batch:
    """Batch posts by the month they were received, materializing them so the sort does not compute them twice."""
    with_month = materialize(posts.withColumn("month", year_month("received_at")))
    return Batch(
        "posts",
        with_month,
        ["received_at", "post_id"],
        ["month", "received_at"],
        BatchSplit("month", "post_id"),
    )


def bronze_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge updates, inserts and deletes into the review table, then compact it with a full rewrite.

    The latest change for each review takes precedence. Changes of unknown type are quarantined.
    """
    table = ReviewTable(work_folder(spark, "bronze_upsert", work_dir) / "reviews")
    table.create(read_table(spark, data_dir, "reviews"))
    table.merge(read_table(spark, data_dir, "review_changes"))
    table.compact()
    return table.read().drop("last_change_id")


def bronze_version_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create one version of the review table per month with changes, and return the audit trail.

    The base snapshot is written once and each month stores only its delta. `ReviewTable.read(n)` time travels
    to version n, for example to retrain on historical data. Late-arriving changes for a month that is already
    written go into the next version; if there is no new month, a later run creates a version just for them.
    """
    table = ReviewTable(
        work_folder(spark, "bronze_history", work_dir) / "monthly_reviews"
    )
    table.create(read_table(spark, data_dir, "reviews"))
    table.merge_by_month(read_table(spark, data_dir, "review_changes"))
    return table.record_audit()
