"""Deduplicate the review feed, resolve moderator verdicts and route scored posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from candor.functions.labels import FAKE, LABELS, REAL, is_labelled, predicted_label
from candor.operators.lexicon import Lexicon
from candor.operators.scoring import TermModel

FLAGGED = "flagged"
KEPT = "kept"
ROUTED_POST_SCHEMA = "post_id bigint, review string, p_fake double, predicted_label string, model_id bigint"


def deduplicate_posts(feed_df: DataFrame) -> DataFrame:
    """Deduplicate by `post_id`. Redelivered posts are exact copies, so it does not matter which is kept."""
    return feed_df.dropDuplicates(["post_id"])


def get_last_verdict_times(verdicts_df: DataFrame) -> DataFrame:
    """Return the times of the latest fake (`fake_at`) and real (`real_at`) verdicts for each post."""
    latest_times = (
        F.max(when(col("label") == label, col("labelled_at"))).alias(f"{label}_at")
        for label in LABELS
    )
    return verdicts_df.filter(is_labelled()).groupBy("post_id").agg(*latest_times)


def latest_label(fake_at: Column, real_at: Column) -> Column:
    """Return the most recent label, or null if both times are null. Ties resolve to fake."""
    return when(fake_at == greatest(fake_at, real_at), FAKE).when(
        real_at.isNotNull(), REAL
    )


def get_latest_verdicts(verdicts_df: DataFrame) -> DataFrame:
    """Return the latest `label` for each `post_id` that has a valid verdict."""
    label = latest_label(col("fake_at"), col("real_at"))
    return get_last_verdict_times(verdicts_df).select("post_id", label.alias("label"))


def label_posts(posts_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Join each post to its latest `label`, dropping posts without a verdict."""
    # Without the sort-merge hint, Spark may broadcast the posts with their text, or lose their partitioning by key.
    return posts_df.join(get_latest_verdicts(verdicts_df).hint("merge"), "post_id")


def route_posts(posts_df: DataFrame, lexicon: Lexicon, model: TermModel) -> DataFrame:
    """Score deduplicated posts and assign each a `route` (flagged or kept), retaining the review text."""
    scored_df = model.score(
        posts_df.selectExpr("post_id", "review", "review AS text"), lexicon, "text"
    )
    return scored_df.select(
        "*",
        predicted_label(threshold=model.threshold),
        lit(model.model_id).cast("bigint").alias("model_id"),
        when(model.flags(), FLAGGED).otherwise(KEPT).alias("route"),
    )
