"""Shared helpers for reading, filtering and sampling the documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from candor.cluster import MEGABYTE, estimate_input_bytes
from candor.sources.tables import table_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Spark's minimum file split size. Less input than this per core leaves some cores idle.
_MIN_SPLIT_BYTES = 4 * MEGABYTE


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the `documents` table in `data_dir`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def drop_null_ids(docs: DataFrame) -> DataFrame:
    return docs.filter(col("doc_id").isNotNull())


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `doc_id`, a non-null `text` and `extra_cols`, repartitioning small batch inputs across all cores."""
    text = coalesce(col("text").cast("string"), lit(""))
    texts = drop_null_ids(docs).select(
        col("doc_id").cast("bigint"), text.alias("text"), *extra_cols
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    is_small = (
        not texts.isStreaming
        and estimate_input_bytes(texts) < parallelism * _MIN_SPLIT_BYTES
    )
    return texts.repartition(parallelism, "doc_id") if is_small else texts


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose id is marked `kept` in `keep_flags`, deduplicated by id and text."""
    kept_ids = keep_flags.filter("kept").select(col("doc_id").alias("kept_id"))
    return docs.join(
        kept_ids, docs["doc_id"] == kept_ids["kept_id"], "left_semi"
    ).dropDuplicates(["doc_id", "text"])


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Deterministically sample at most `max_rows` rows for model fitting, using a hash of `keys`."""
    n_rows = df.count()
    if n_rows <= max_rows:
        return df
    hash_bucket = pmod(xxhash64(*keys), lit(n_rows))
    # Prefilter to slightly more than the sample size to bound the input of the task that applies the limit.
    return (
        df.filter(hash_bucket < max_rows + 4 * max_rows**0.5)
        .orderBy(hash_bucket, xxhash64(*keys))
        .limit(max_rows)
    )
