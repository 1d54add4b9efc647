"""Streaming jobs that maintain the review tables and their term statistics.

Each has a builder that takes streaming DataFrames and returns a `StreamJob` to start with any trigger, and
an entry point that backfills it from the input tables and returns the stored output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candor.operators.corpus import (
    PARTITION_COLUMNS,
    REVIEW_LINE_SCHEMA,
    extract_review_lines,
)
from candor.operators.lexicon import Lexicon
from candor.operators.term_stats import (
    TERM_STATS_SCHEMA,
    VOCABULARY_SIZE,
    sum_stats,
    term_stats,
    build_idf_vocabulary,
)
from candor.plans.inputs import Inputs
from candor.sources.review_table import ReviewTable
from candor.sources.tables import read_table
from candor.sources.versions import IncrementalTable
from candor.storage import Folder, work_folder
from candor.streaming.backfill import Backfill
from candor.streaming.runner import (
    StreamJob,
    store_batches,
    store_deduplicated_batches,
    read_tree_stream,
)

__all__ = ["incremental_file_ingest", "stream_bronze_upsert", "stream_term_stats"]


def ingest_files(files_df: DataFrame, folder: Folder) -> StreamJob:
    """Build a job that appends corpus file reviews to a partitioned table, exactly once via the file sink log."""
    writer = (
        extract_review_lines(files_df)
        .writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
    )
    return StreamJob(writer.option("path", (folder / "reviews").path), folder)


def read_ingested_reviews(folder: Folder) -> DataFrame:
    return (folder / "reviews").read(REVIEW_LINE_SCHEMA)


def incremental_file_ingest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    corpus_dir: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Ingest new review files into the review table exactly once, even across restarts.

    Files are read from `corpus_dir` if given, otherwise from the `corpus_files` table.
    """
    job_folder = work_folder(spark, "file_ingest", work_dir)
    if corpus_dir:
        ingest_files(read_tree_stream(Folder(spark, corpus_dir)), job_folder).catch_up()
    else:
        backfill = Backfill(data_dir, job_folder, in_place)
        backfill.run(ingest_files(backfill.stream("corpus_files"), job_folder))
    return read_ingested_reviews(job_folder)


def merge_changes(changes_df: DataFrame, table: ReviewTable) -> StreamJob:
    """Build a job that merges each micro-batch of changes into `table`, which tracks the latest change per review."""
    return store_batches(changes_df, table.folder, table.merge)


def stream_bronze_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Apply a change stream to the review table, handling late, duplicate and out-of-order changes."""
    job_folder = work_folder(spark, "stream_upsert", work_dir)
    table = ReviewTable(job_folder / "reviews")
    backfill = Backfill(data_dir, job_folder, in_place)
    table.create(read_table(spark, data_dir, "reviews"))
    backfill.run(merge_changes(backfill.stream("review_changes"), table))
    return table.read()


def running_term_stats(folder: Folder) -> IncrementalTable:
    """Return the term statistics table. It tracks all terms, since any may later enter the vocabulary."""
    return IncrementalTable(
        folder,
        TERM_STATS_SCHEMA,
        lambda snapshot_df, increments_df: sum_stats(
            snapshot_df.unionByName(increments_df)
        ),
    )


def count_terms(
    feed_df: DataFrame, lexicon: Lexicon, stats_table: IncrementalTable
) -> StreamJob:
    """Build a job that deduplicates posts and adds their term statistics to `stats_table`."""

    def write_batch(posts_df: DataFrame, version: int) -> bool:
        return stats_table.add(version, term_stats(lexicon.term_bags(posts_df)))

    return store_deduplicated_batches(
        feed_df.select("post_id", "review"), "post_id", stats_table.folder, write_batch
    )


def stream_term_stats(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    size: int = VOCABULARY_SIZE,
    state_partitions: int | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Incrementally update the vocabulary and its inverse document frequencies from incoming posts."""
    job_folder = work_folder(spark, "stream_term_stats", work_dir)
    stats_table = running_term_stats(job_folder / "term_stats")
    backfill = Backfill(data_dir, job_folder, in_place)
    backfill.run(
        count_terms(
            backfill.stream("review_feed"), Inputs(spark, data_dir).lexicon, stats_table
        ),
        state_partitions,
    )
    return build_idf_vocabulary(stats_table.read(), size).select(
        "term_index", "term", "n_occurrences", "doc_freq", "idf"
    )
