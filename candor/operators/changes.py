"""Change data capture (CDC) for reviews: applying upserts and deletes that may arrive out of order.

A *revision* is one state of a review: its columns, a `deleted` flag, and the `changed_at` and `change_id`
of the change that produced it, both null for the initial load. Deleted reviews are kept as tombstones,
so that a late-arriving older change cannot restore them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, struct, when

from candor.cluster import broadcast_if_small
from candor.functions.labels import FAKE

UPSERT = "upsert"
DELETE = "delete"

REVIEW_VALUES = ("review", "reviewpolarity", "source", "label", "hotel", "fold")
REVISION_SCHEMA = (
    "review_id bigint, changed_at timestamp_ntz, change_id bigint, deleted boolean, "
    "review string, reviewpolarity string, source string, label string, hotel string, fold int"
)


def has_known_change_type() -> Column:
    return col("change_type").isin(UPSERT, DELETE)


def _revision_struct() -> Column:
    """Pack a revision into a struct, ordered so that the latest revision is the maximum."""
    return struct("changed_at", "change_id", "deleted", *REVIEW_VALUES)


def to_initial_revisions(reviews: DataFrame) -> DataFrame:
    defaults = (
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "CAST(NULL AS bigint) AS change_id",
        "false AS deleted",
    )
    return reviews.selectExpr("review_id", *defaults, *REVIEW_VALUES)


def to_revisions(changes: DataFrame) -> DataFrame:
    """Convert upserts and deletes to revisions, ignoring other change types."""
    deleted = (col("change_type") == DELETE).alias("deleted")
    return changes.filter(has_known_change_type()).select(
        "review_id", "changed_at", "change_id", deleted, *REVIEW_VALUES
    )


def get_latest_revisions(revisions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest revision by `changed_at`, then `change_id`, for each review and `per` group.

    Uses an aggregate instead of a window, so reviews with many changes are partially aggregated before the shuffle.
    """
    latest = revisions.groupBy("review_id", *per).agg(
        F.max(_revision_struct()).alias("revision")
    )
    return latest.select("review_id", *per, "revision.*")


def filter_newer_revisions(incoming: DataFrame, applied: DataFrame) -> DataFrame:
    """Drop incoming revisions that were already applied or are superseded by an applied revision."""
    sequence_key = struct("changed_at", "change_id")
    latest_applied = broadcast_if_small(
        applied.groupBy("review_id").agg(F.max(sequence_key).alias("newest"))
    )
    joined = incoming.join(latest_applied, "review_id", "left")
    return joined.filter(col("newest").isNull() | (sequence_key > col("newest"))).drop(
        "newest"
    )


def apply_revisions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert revisions into `stored` (one row per review), without shuffling it if the incoming keys are broadcast."""
    changed_keys = broadcast_if_small(incoming.select("review_id"))
    # Any change supersedes an initial revision, so only previously changed rows need to be compared.
    conflicts = stored.filter("change_id IS NOT NULL").join(
        changed_keys, "review_id", "left_semi"
    )
    return stored.join(changed_keys, "review_id", "left_anti").unionByName(
        get_latest_revisions(conflicts.unionByName(incoming))
    )


def get_active_reviews(revisions: DataFrame) -> DataFrame:
    """Return the reviews that are not deleted, each with its `last_change_id`."""
    return revisions.filter("NOT deleted").selectExpr(
        "review_id", *REVIEW_VALUES, "change_id AS last_change_id"
    )


def get_changed_texts(
    reviews: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the `review_id` and `review` of the changed reviews, before and after the changes."""
    incoming = to_revisions(changes)
    # Deduplicate the join keys, because AQE cannot split a skewed key on the right side of a semi join.
    before = reviews.join(
        broadcast_if_small(incoming.select("review_id").distinct()),
        "review_id",
        "left_semi",
    )
    return before.select("review_id", "review"), get_active_reviews(
        get_latest_revisions(incoming)
    ).select("review_id", "review")


def diff_versions(initial: DataFrame, updates: DataFrame) -> DataFrame:
    """Compare each version with the previous one, for all versions in a single pass.

    `initial` holds the revisions of version 0, and `updates` at most one revision per review and
    `version_no`. Only reviews that change are shuffled. Returns one row per version with its latest
    `changed_at`, `n_added`, `n_removed`, `n_changed`, and `fake_growth` (the net change in fake reviews).
    """
    affected = initial.join(
        broadcast_if_small(updates.select("review_id")), "review_id", "left_semi"
    )
    history = affected.withColumn("version_no", lit(0)).unionByName(updates)
    window = Window.partitionBy("review_id").orderBy("version_no")
    effective = history.select(
        "review_id",
        "version_no",
        F.max(_revision_struct()).over(window).alias("revision"),
    )
    content = when(
        ~col("revision.deleted"),
        struct(*(f"revision.{name}" for name in REVIEW_VALUES)),
    )
    transitions = effective.select(
        "version_no",
        "revision.changed_at",
        lag(content).over(window).alias("old"),
        content.alias("new"),
    )
    version_stats = (
        transitions.filter("version_no > 0")
        .groupBy("version_no")
        .agg(
            F.max("changed_at").alias("changed_at"),
            expr("count_if(old IS NULL AND new IS NOT NULL) AS n_added"),
            expr("count_if(old IS NOT NULL AND new IS NULL) AS n_removed"),
            expr("count_if(old <> new) AS n_changed"),
            expr(
                f"count_if(new.label = '{FAKE}') - count_if(old.label = '{FAKE}') AS fake_growth"
            ),
        )
    )
    initial_stats = initial.selectExpr(
        "0 AS version_no",
        "count(*) AS n_added",
        "0L AS n_removed",
        "0L AS n_changed",
        f"count_if(label = '{FAKE}') AS fake_growth",
    )
    return version_stats.unionByName(initial_stats, allowMissingColumns=True)
