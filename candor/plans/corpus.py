"""Jobs that ingest the corpus from a directory tree of text files into tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from candor.cluster import broadcast_dictionary, session_settings, repartition_if_small
from candor.functions.paths import path_fields
from candor.operators.corpus import OK, PARTITION_COLUMNS, validate_files
from candor.sources.catalog import CorpusCatalog
from candor.sources.file_tree import read_tree, write_tree
from candor.sources.tables import read_table
from candor.sources.versions import Versions
from candor.storage import Folder, materialize, work_folder

__all__ = [
    "setup_raw_table",
    "build_bronze_table",
    "recover_new_partitions",
    "compact_corpus_files",
    "path_metadata",
    "validate_corpus_files",
]


def setup_raw_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    database: str = "review_corpus",
) -> DataFrame:
    """Land the review files partitioned by polarity, source and label, and create the raw table over them.

    Every run clears the landing zone, recreates `database` and sets it as the current database.
    Returns the raw table: one row per non-blank line, including duplicates.
    """
    catalog = CorpusCatalog(work_folder(spark, "raw_table", work_dir), database)
    catalog.set_up(read_table(spark, data_dir, "corpus_files"))
    return catalog.raw_reviews()


def build_bronze_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the review files into the Parquet bronze table via the raw table, assigning row IDs.

    If `work_dir` already contains a complete bronze table, it is returned unchanged.
    """
    catalog = CorpusCatalog(work_folder(spark, "bronze_table", work_dir), database)
    if not catalog.has_bronze():
        catalog.set_up(read_table(spark, data_dir, "corpus_files"))
    return catalog.bronze_reviews()


def recover_new_partitions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    second_landing_from: str = "2024-05-01",
) -> DataFrame:
    """Land the corpus in two batches: create the raw table from the first, then register the second's partitions.

    Returns the table's row count per partition after each batch.
    """
    files = read_table(spark, data_dir, "corpus_files")
    cutoff = lit(datetime.fromisoformat(second_landing_from).isoformat()).cast(
        "timestamp_ntz"
    )
    catalog = CorpusCatalog(work_folder(spark, "partition_recovery", work_dir))

    def count_rows(alias: str) -> DataFrame:
        return (
            catalog.raw_reviews()
            .groupBy(*PARTITION_COLUMNS)
            .agg(count("*").alias(alias))
        )

    catalog.set_up(files.filter(col("modified_at") < cutoff))
    counts_before = materialize(count_rows("rows_before"))
    catalog.land_more(files.filter(col("modified_at") >= cutoff))
    catalog.register_partitions()
    return counts_before.join(
        count_rows("rows_after"), list(PARTITION_COLUMNS), "right"
    ).fillna({"rows_before": 0})


def compact_corpus_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    corpus_dir: str | None = None,
) -> DataFrame:
    """Compact a nested directory of small text files into a single Parquet table, one row per file.

    Reads from `corpus_dir` if given. Otherwise, the `corpus_files` table is first written out as text files.
    """
    job_folder = work_folder(spark, "compaction", work_dir)
    if corpus_dir:
        corpus_root = Folder(spark, corpus_dir)
    else:
        files = repartition_if_small(
            read_table(spark, data_dir, "corpus_files"), "file_path"
        )
        corpus_root = Versions(job_folder / "tree").replace(
            lambda root: write_tree(files, root)
        )
    # Spark's default file open cost of 4 MB would create a task for every 32 reviews.
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "64k"}):
        return Versions(job_folder / "corpus").replace_table(
            read_tree(corpus_root).hint("rebalance")
        )


def path_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fold, class code, hotel and sequence number from each file path, and look up the hotel name."""
    fields = read_table(spark, data_dir, "corpus_files").select(
        "file_path", *path_fields("file_path")
    )
    hotels = broadcast_dictionary(read_table(spark, data_dir, "hotels"))
    return fields.join(hotels, "hotel", "left").select(*fields.columns, "hotel_name")


def validate_corpus_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate every corpus file against the expected layout, and quarantine invalid files.

    Each file's text and status are written to the `route=accepted` or `route=quarantine` partition.
    """
    validated = validate_files(
        read_table(spark, data_dir, "corpus_files"),
        read_table(spark, data_dir, "hotels"),
    )
    routed = validated.withColumn(
        "route", when(col("status") == OK, "accepted").otherwise("quarantine")
    )
    output = Versions(work_folder(spark, "validation", work_dir) / "checked_files")
    return output.replace_table(routed, partition_by=["route"]).select(
        "file_path", "status"
    )
