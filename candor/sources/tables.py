"""Input table schemas and readers. Each table is a file or directory named `<table>.parquet` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Timestamps are UTC, stored as timestamp_ntz so the session time zone cannot shift day or month boundaries.
SCHEMAS = {
    "corpus_files": "file_path string, file_text string, modified_at timestamp_ntz",
    "reviews": (
        "review_id bigint, review string, reviewpolarity string, source string, label string, hotel string, fold int"
    ),
    "review_changes": (
        "change_id bigint, review_id bigint, change_type string, changed_at timestamp_ntz, "
        "review string, reviewpolarity string, source string, label string, hotel string, fold int"
    ),
    "review_feed": (
        "post_id bigint, review string, reviewpolarity string, source string, hotel string, "
        "posted_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "feed_labels": "post_id bigint, label string, labelled_at timestamp_ntz",
    "hotels": "hotel string, hotel_name string",
    "stop_words": "word string",
    "lemmas": "form string, lemma string",
    "saved_models": "model_id bigint, run_name string, saved_at timestamp_ntz, intercept double",
    "model_terms": "model_id bigint, term string, idf double, coefficient double",
    "documents": "doc_id bigint, text string, lang string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
