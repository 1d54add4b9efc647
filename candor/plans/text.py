"""Jobs that output each text preprocessing stage: tokenization, stop word removal, normalization and lemmatization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    count_distinct,
    expr,
    size,
)

from candor.cluster import create_small_dataframe
from candor.functions.text import normalize_all, tokenize
from candor.operators.inflections import derive_lemmas
from candor.operators.lexicon import LEMMAS_SCHEMA, Lexicon
from candor.plans.inputs import Inputs
from candor.sources.versions import Versions
from candor.storage import materialize, work_folder

__all__ = [
    "tokenize_reviews",
    "remove_stop_words",
    "normalize_tokens",
    "lemmatize_reviews",
    "derive_lemma_dictionary",
    "text_stage_profile",
]

STAGES = ("tokens", "clean_tokens", "normalized", "lemmatized")


def _tokenize_reviews(inputs: Inputs) -> DataFrame:
    tokens = inputs.reviews().select("review_id", tokenize("review").alias("tokens"))
    return tokens.select("review_id", size("tokens").alias("n_tokens"), "tokens")


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review into word and punctuation tokens, returned in order as a space-separated string."""
    return _tokenize_reviews(Inputs(spark, data_dir)).withColumn(
        "tokens", array_join("tokens", " ")
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words by case-insensitive, whole-token match, leaving other tokens unchanged."""
    inputs = Inputs(spark, data_dir)
    return inputs.lexicon.drop_stop_words(_tokenize_reviews(inputs)).selectExpr(
        "review_id",
        "size(tokens) AS n_kept",
        "n_tokens - size(tokens) AS n_dropped",
        "array_join(tokens, ' ') AS clean_tokens",
    )


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words, then normalize tokens to lowercase ASCII letters, digits and underscores."""
    inputs = Inputs(spark, data_dir)
    normalized = inputs.lexicon.drop_stop_words(_tokenize_reviews(inputs)).withColumn(
        "tokens", normalize_all("tokens")
    )
    return normalized.selectExpr(
        "review_id", "size(tokens) AS n_tokens", "array_join(tokens, ' ') AS normalized"
    )


def lemmatize_reviews(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Lemmatize each review, preserving token order.

    The lemmas are stored in the array column `terms` and returned as a space-separated string.
    """
    inputs = Inputs(spark, data_dir)
    output = Versions(work_folder(spark, "lemmatize", work_dir) / "review_terms")
    stored = output.replace_table(inputs.lexicon.lemmatize(inputs.reviews()))
    return stored.selectExpr(
        "review_id",
        "size(terms) AS n_terms",
        "n_changed",
        "array_join(terms, ' ') AS lemmatized",
    )


def derive_lemma_dictionary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Derive a lemma dictionary of regular English inflections from the reviews, for use when none is available.

    Only words matching `^[a-z]+$` are considered. The output table can replace the `lemmas` input table.
    """
    inputs = Inputs(spark, data_dir)
    lexicon_without_lemmas = Lexicon(
        inputs.table("stop_words"), create_small_dataframe(spark, [], LEMMAS_SCHEMA)
    )
    tokens = lexicon_without_lemmas.token_totals(inputs.reviews().select("review"))
    words = materialize(tokens.groupBy("form").agg(F.sum("n").alias("n"))).filter(
        col("form").rlike("^[a-z]+$")
    )
    return Versions(
        work_folder(spark, "derived_lemmas", work_dir) / "lemmas"
    ).replace_table(derive_lemmas(words))


def text_stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report corpus and vocabulary size after each text preprocessing stage.

    A single pass collects the distinct tokens and a histogram of review lengths. All metrics are derived from
    that summary, since each stage maps equal tokens to equal output and lemmatization preserves the token count.
    """
    inputs = Inputs(spark, data_dir)
    tokenized = _tokenize_reviews(inputs).selectExpr("*", "tokens AS kept")
    lengths = array("n_tokens", size("kept"), size(normalize_all("kept"))).alias(
        "lengths"
    )
    with_lengths = inputs.lexicon.drop_stop_words(tokenized, "kept").select(
        "tokens", lengths
    )
    summary = materialize(
        with_lengths.selectExpr(
            "lengths", "posexplode_outer(tokens) AS (position, token)"
        )
        .groupBy(
            "token",
            expr("CASE WHEN coalesce(position, 0) = 0 THEN lengths END AS lengths"),
        )
        .agg(count("*").alias("n"))
    )

    length_counts = summary.filter("lengths IS NOT NULL").selectExpr(
        "n", "posexplode(array_append(lengths, lengths[2])) AS (step, length)"
    )
    length_stats = length_counts.groupBy("step").agg(
        expr("sum(n * length) AS n_tokens"),
        expr("sum(if(length = 0, n, 0)) AS n_empty_reviews"),
        expr("bigint(max(length)) AS max_tokens"),
    )
    processed = inputs.lexicon.add_terms(summary).selectExpr(
        "stack(3, 1, token, 2, form, 3, term) AS (step, token)"
    )
    stage_tokens = summary.selectExpr("0 AS step", "token").unionByName(processed)
    vocabulary_sizes = stage_tokens.groupBy("step").agg(
        count_distinct("token").alias("n_distinct")
    )

    stages = spark.sql(f"SELECT posexplode(array{STAGES}) AS (step, stage)")
    profile = (
        stages.join(length_stats, "step", "left")
        .join(vocabulary_sizes, "step", "left")
        .fillna(0)
    )
    return profile.select(
        "stage", "n_tokens", "n_distinct", "n_empty_reviews", "max_tokens"
    )
