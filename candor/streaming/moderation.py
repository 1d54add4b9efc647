"""Streaming jobs that score incoming posts.

Each has a builder that takes streaming DataFrames and returns a `StreamJob` to start with any trigger, and
an entry point that backfills it from the input tables and returns the stored output. Each post is scored
once, using the model that is current when it first arrives.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_from_unix_date, expr, when

from candor.functions.labels import FAKE, LABELS, is_labelled
from candor.functions.metrics import CONFUSION_CELLS, confusion_indicators
from candor.operators.feed import (
    FLAGGED,
    KEPT,
    ROUTED_POST_SCHEMA,
    route_posts,
    latest_label,
)
from candor.operators.lexicon import Lexicon
from candor.operators.scoring import TermModel
from candor.plans.inputs import Inputs
from candor.sources.versions import IncrementalTable, Versions
from candor.storage import Folder, work_folder
from candor.streaming.backfill import Backfill
from candor.streaming.maxima import track_maxima_changes
from candor.streaming.runner import StreamJob, store_batches, store_deduplicated_batches

__all__ = ["stream_filter_feed", "stream_hotel_daily_flags", "stream_live_confusion"]

_DAILY_FLAGS_SCHEMA = (
    "hotel string, posted_day date, n_posts bigint, n_flagged bigint, sum_p_fake double"
)
_CONFUSION_SCHEMA = "received_day date, tp bigint, fp bigint, fn bigint, tn bigint"


def _make_sum_merger(
    key_columns: Sequence[str],
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a merge function that sums all non-key columns by key and sorts each output partition by key."""

    def merge(snapshot_df: DataFrame, increments_df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name)
            for name in snapshot_df.columns
            if name not in key_columns
        )
        return (
            snapshot_df.unionByName(increments_df)
            .groupBy(*key_columns)
            .agg(*sum_exprs)
            .sortWithinPartitions(*key_columns)
        )

    return merge


def route_feed(
    feed_df: DataFrame, lexicon: Lexicon, model: TermModel, folder: Folder
) -> StreamJob:
    """Build a job that appends each post exactly once to the `flagged` or `kept` subdirectory."""

    def write_batch(posts_df: DataFrame, version: int) -> bool:
        with folder.staging() as staging:
            staging.write(route_posts(posts_df, lexicon, model), ["route"])
            for route in (FLAGGED, KEPT):
                (staging / f"route={route}").hand_over(
                    Versions(folder / route).at(version)
                )
        return True

    return store_deduplicated_batches(
        feed_df.select("post_id", "review"), "post_id", folder / "routing", write_batch
    )


def routed_posts(folder: Folder, route: str) -> DataFrame:
    return Versions(folder / route).read_all(ROUTED_POST_SCHEMA)


def stream_filter_feed(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    state_partitions: int | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Score incoming posts and route each exactly once to the `flagged` or `kept` output."""
    inputs = Inputs(spark, data_dir, work_dir)
    job_folder = work_folder(spark, "stream_filter", work_dir)
    backfill = Backfill(data_dir, job_folder, in_place)
    backfill.run(
        route_feed(
            backfill.stream("review_feed"), inputs.lexicon, inputs.model, job_folder
        ),
        state_partitions,
    )
    routed_df = routed_posts(job_folder, FLAGGED).unionByName(
        routed_posts(job_folder, KEPT)
    )
    return routed_df.select("post_id", "p_fake", "predicted_label")


def daily_flags(folder: Folder) -> IncrementalTable:
    return IncrementalTable(
        folder, _DAILY_FLAGS_SCHEMA, _make_sum_merger(["hotel", "posted_day"])
    )


def count_daily_flags(
    feed_df: DataFrame,
    lexicon: Lexicon,
    model: TermModel,
    flags_table: IncrementalTable,
) -> StreamJob:
    """Build a job that deduplicates posts and updates flag counts by hotel and posting date."""

    def write_batch(posts_df: DataFrame, version: int) -> bool:
        counts_df = (
            model.score(posts_df, lexicon)
            .groupBy("hotel", "posted_day")
            .agg(
                count("*").alias("n_posts"),
                count_if(model.flags()).alias("n_flagged"),
                F.sum("p_fake").alias("sum_p_fake"),
            )
        )
        return flags_table.add(version, counts_df)

    dated_df = feed_df.selectExpr(
        "post_id", "review", "hotel", "date(posted_at) AS posted_day"
    )
    return store_deduplicated_batches(
        dated_df.filter("posted_day IS NOT NULL"),
        "post_id",
        flags_table.folder,
        write_batch,
    )


def stream_hotel_daily_flags(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    state_partitions: int | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Maintain daily counts of flagged posts per hotel to surface spikes in fake reviews."""
    inputs = Inputs(spark, data_dir, work_dir)
    job_folder = work_folder(spark, "stream_daily_flags", work_dir)
    flags_table = daily_flags(job_folder / "daily_flags")
    backfill = Backfill(data_dir, job_folder, in_place)
    feed_df = backfill.stream("review_feed")
    backfill.run(
        count_daily_flags(feed_df, inputs.lexicon, inputs.model, flags_table),
        state_partitions,
    )
    return flags_table.read().selectExpr(
        "hotel",
        "posted_day",
        "n_posts",
        "n_flagged",
        "sum_p_fake / n_posts AS mean_p_fake",
    )


class LiveConfusion:
    """Maintains a daily confusion matrix from posts and labels that may arrive in either order.

    A stream-stream join cannot retract a row when a newer label arrives. Instead, the stream keeps
    per-post state, and each micro-batch writes its deltas to the counts. A micro-batch looks up state
    only for its own posts, regardless of how late they are or how long the stream has been running.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._counts = IncrementalTable(
            folder / "counts", _CONFUSION_SCHEMA, _make_sum_merger(["received_day"])
        )

    def read(self) -> DataFrame:
        return self._counts.read()

    def follow(
        self,
        feed_df: DataFrame,
        labels_df: DataFrame,
        lexicon: Lexicon,
        model: TermModel,
    ) -> StreamJob:
        scored_df = model.score(
            feed_df.selectExpr(
                "post_id", "review", "unix_date(date(received_at)) AS day"
            ),
            lexicon,
        )
        posts_df = scored_df.select("post_id", "day", model.flags().alias("flagged"))
        labelled_at_micros = expr(
            "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', labelled_at)"
        )
        label_times = (
            when(col("label") == label, labelled_at_micros).alias(f"{label}_at")
            for label in LABELS
        )
        events_df = posts_df.unionByName(
            labels_df.filter(is_labelled()).select("post_id", *label_times),
            allowMissingColumns=True,
        )

        def write_batch(changes_df: DataFrame, version: int) -> bool:
            return self._counts.add(version, _compute_confusion_deltas(changes_df))

        return store_batches(
            track_maxima_changes(events_df, "post_id"), self._folder, write_batch
        )


def _compute_confusion_deltas(changes_df: DataFrame) -> DataFrame:
    """Compute daily confusion matrix deltas: -1 for each changed post's previous cell and +1 for its new cell."""
    posts_df = changes_df.withColumn(
        "received_day", date_from_unix_date(col("day").cast("int"))
    )
    label = latest_label(col("fake_at"), col("real_at"))
    indicators = confusion_indicators(label == FAKE, col("flagged") == 1)
    return (
        posts_df.filter(col("received_day").isNotNull() & label.isNotNull())
        .groupBy("received_day")
        .agg(
            *(
                F.sum(when(indicators[name], col("sign")).otherwise(0)).alias(name)
                for name in CONFUSION_CELLS
            )
        )
    )


def stream_live_confusion(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    state_partitions: int | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Match incoming posts with their labels and maintain the model's daily confusion matrix."""
    inputs = Inputs(spark, data_dir, work_dir)
    job_folder = work_folder(spark, "stream_confusion", work_dir)
    confusion = LiveConfusion(job_folder / "confusion")
    backfill = Backfill(data_dir, job_folder, in_place)
    feed_df = backfill.stream("review_feed")
    labels_df = backfill.stream("feed_labels")
    backfill.run(
        confusion.follow(feed_df, labels_df, inputs.lexicon, inputs.model),
        state_partitions,
    )
    return confusion.read()
