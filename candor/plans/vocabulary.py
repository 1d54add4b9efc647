"""Jobs that build vocabularies, compute IDF weights, and report term statistics by class and hotel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, explode, expr, lit

from candor.cluster import (
    broadcast_if_small,
    create_small_dataframe,
    repartition_if_small,
)
from candor.functions.labels import (
    FAKE,
    FOLDS,
    REAL,
    TEST_FOLD,
    TRAINING_FOLDS,
    in_folds,
)
from candor.functions.metrics import chi_square, round_score, idf
from candor.functions.text import UNICODE_CLEANUP_PATTERN, normalize_all, extract_words
from candor.functions.vectors import stored_indices, stored_values
from candor.operators import changes as revisions
from candor.operators import sketches
from candor.operators.features import Vocabulary
from candor.operators.ranking import top_per_group
from candor.operators.term_stats import (
    TERM_STATS_SCHEMA,
    VOCABULARY_SIZE,
    sum_stats,
    count_documents,
    rank_with_totals,
    compute_stats_delta,
    term_stats,
    top_terms,
    build_idf_vocabulary,
)
from candor.plans.inputs import Inputs
from candor.sources.versions import Versions
from candor.storage import materialize, work_folder

__all__ = [
    "vocabulary_topk",
    "inverse_doc_frequency",
    "per_fold_vocabulary",
    "vocabulary_per_language",
    "vocabulary_size_coverage",
    "class_term_contrast",
    "hotel_top_terms",
    "refresh_term_stats",
    "approx_distinct_terms",
    "approx_frequent_terms",
]


def vocabulary_topk(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Select the most frequent terms. The result is deterministic across clusters."""
    inputs = Inputs(spark, data_dir)
    tokens = inputs.lexicon.token_totals(inputs.reviews().select("review"))
    counts = tokens.groupBy("term").agg(F.sum("n").alias("n_occurrences"))
    return top_terms(counts, size).select("term_index", "term", "n_occurrences")


def inverse_doc_frequency(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Compute the document frequency and inverse document frequency (IDF) of each vocabulary term."""
    inputs = Inputs(spark, data_dir)
    stats = term_stats(inputs.lexicon.term_bags(inputs.reviews()))
    return build_idf_vocabulary(stats, size).select("term", "doc_freq", "idf")


def per_fold_vocabulary(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Fit a vocabulary and IDF weights for each cross-validation fold, excluding that fold's reviews.

    The text is read once: statistics are computed per fold, then summed for each training set.
    """
    inputs = Inputs(spark, data_dir)
    fold_stats = term_stats(
        inputs.lexicon.term_bags(inputs.reviews("fold").filter(in_folds(*FOLDS))),
        by=["fold"],
    )
    train_stats = fold_stats.withColumn(
        "held_out_fold", explode(array_remove(lit(list(FOLDS)), col("fold")))
    )
    vocabularies = build_idf_vocabulary(
        sum_stats(train_stats, by=["held_out_fold"]), size, by=["held_out_fold"]
    )
    return vocabularies.select("held_out_fold", "term_index", "term", "doc_freq", "idf")


def vocabulary_per_language(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Build one vocabulary per language in `documents`, preserving non-ASCII letters.

    English stop words and lemmas do not apply, so each document is tokenized within its partition.
    """
    documents = repartition_if_small(
        Inputs(spark, data_dir).table("documents"), "doc_id"
    )
    term_bags = documents.select(
        "lang",
        normalize_all(extract_words("text"), UNICODE_CLEANUP_PATTERN).alias("terms"),
    )
    vocabularies = top_terms(term_stats(term_bags, by=["lang"]), size, by=["lang"])
    return vocabularies.select(
        "lang", "term_index", "term", "n_occurrences", "doc_freq"
    )


def vocabulary_size_coverage(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (1_000, 2_000, 5_000, 10_000, 20_000),
) -> DataFrame:
    """Compute token coverage of the held-out fold for each vocabulary size.

    Each smaller vocabulary is a prefix of the largest, so one fit and one pass cover all sizes.
    """
    inputs = Inputs(spark, data_dir)
    reviews = inputs.reviews("fold")
    vocabulary = Vocabulary.fit(
        inputs.lexicon.term_bags(reviews.filter(in_folds(*TRAINING_FOLDS))), max(sizes)
    )
    held_out = vocabulary.vectorize(
        inputs.lexicon.term_bags(reviews.filter(in_folds(TEST_FOLD)))
    ).select(
        F.size("terms").alias("n_terms"),
        stored_indices("counts").alias("slots"),
        stored_values("counts").alias("counts"),
    )
    by_size = held_out.selectExpr(
        "*", f"explode(array({', '.join(map(str, sizes))})) AS vocab_size"
    ).selectExpr(
        "vocab_size",
        "n_terms",
        "aggregate(filter(counts, (n, i) -> slots[i] < vocab_size), 0L, (total, n) -> total + bigint(n)) AS n_covered",
    )
    coverage = by_size.groupBy("vocab_size").agg(
        F.sum("n_covered").alias("n_covered"),
        expr("try_divide(sum(n_covered), sum(n_terms)) AS coverage"),
        expr("count_if(n_covered = 0) AS n_empty_reviews"),
    )
    size_rows = (
        {"vocab_size": size, "n_terms": min(size, len(vocabulary.terms))}
        for size in sizes
    )
    report = create_small_dataframe(
        spark, size_rows, "vocab_size int, n_terms int"
    ).join(coverage, "vocab_size", "left")
    return report.fillna(0, ["n_covered", "n_empty_reviews"])


def class_term_contrast(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Measure how strongly each vocabulary term separates fake from real reviews.

    `rate_ratio` is the fraction of fake reviews containing the term divided by that of real reviews,
    with add-one smoothing. `chi_square` measures the statistical significance of the difference.
    """
    inputs = Inputs(spark, data_dir)
    label_stats = term_stats(
        inputs.lexicon.term_bags(inputs.labelled_reviews()), by=["label"]
    )
    stats = label_stats.groupBy("term").agg(
        F.sum("n_occurrences").alias("n_occurrences"),
        expr(f"sum(if(label = '{FAKE}', doc_freq, 0)) AS n_fake"),
        expr(f"sum(if(label = '{REAL}', doc_freq, 0)) AS n_real"),
    )
    vocabulary = rank_with_totals(
        stats, size, totals={"all_fake": "n_fake", "all_real": "n_real"}
    )
    contingency_cells = map(
        expr, ("n_fake", "n_real", "all_fake - n_fake", "all_real - n_real")
    )
    return vocabulary.select(
        "term",
        "n_fake",
        "n_real",
        expr(
            "((n_fake + 1) / (all_fake + 2)) / ((n_real + 1) / (all_real + 2)) AS rate_ratio"
        ),
        chi_square(*contingency_cells).alias("chi_square"),
    )


def hotel_top_terms(
    spark: SparkSession, data_dir: str, terms_per_hotel: int = 10
) -> DataFrame:
    """Return each hotel's top terms by TF-IDF, which a classifier could learn instead of deception signals."""
    inputs = Inputs(spark, data_dir)
    stats = materialize(
        term_stats(inputs.lexicon.term_bags(inputs.reviews("hotel")), by=["hotel"])
    )
    idf_weights = stats.groupBy("term").agg(
        idf(lit(count_documents(stats)), F.sum("doc_freq")).alias("idf")
    )
    stats_with_idf = stats.filter("hotel IS NOT NULL").join(
        broadcast_if_small(idf_weights), "term"
    )
    scores = stats_with_idf.selectExpr(
        "hotel", "term", "n_occurrences", "n_occurrences * idf AS score"
    )
    ranked = top_per_group(
        scores,
        ["hotel"],
        [round_score("score").desc(), "term"],
        terms_per_hotel,
        "term_rank",
    )
    return ranked.select("hotel", "term_rank", "term", "n_occurrences", "score")


def refresh_term_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored term statistics, reading only the text of changed reviews.

    Baseline statistics are stored once per `work_dir`. Counts from the old text of changed reviews are
    then subtracted and counts from the new text added, which is equivalent to a full recompute.
    """
    inputs = Inputs(spark, data_dir)
    versions = Versions(work_folder(spark, "term_stats", work_dir) / "term_stats")
    versions.at(0).publish_table(term_stats(inputs.lexicon.term_bags(inputs.reviews())))
    baseline_stats = versions.at(0).read(TERM_STATS_SCHEMA)

    old, new = revisions.get_changed_texts(
        inputs.table("reviews"), inputs.table("review_changes")
    )
    updated_stats = versions.replace_table(
        sum_stats(
            baseline_stats.unionByName(compute_stats_delta(old, new, inputs.lexicon))
        )
    )

    joined = baseline_stats.selectExpr("term", "doc_freq AS doc_freq_before").join(
        updated_stats, "term", "full"
    )
    terms = (
        joined.filter("term IS NOT NULL")
        .fillna(0)
        .select("term", "doc_freq_before", "doc_freq", "n_occurrences")
    )
    return terms.withColumn(
        "idf", idf(lit(count_documents(updated_stats)), col("doc_freq"))
    )


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct term counts for the corpus and for each hotel, to help size the vocabulary."""
    inputs = Inputs(spark, data_dir)
    estimates = sketches.estimate_distinct_terms(
        inputs.lexicon.term_rows(inputs.reviews("hotel")), by="hotel"
    )
    return estimates.selectExpr(
        "if(is_total, 'corpus', 'hotel') AS scope",
        "hotel",
        "n_documents AS n_reviews",
        "n_occurrences",
        "approx_terms",
    )


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, min_share: float = 0.0002
) -> DataFrame:
    """Find terms that make up at least `min_share` of the corpus, without keeping a count for every term."""
    inputs = Inputs(spark, data_dir)
    return sketches.find_frequent_terms(
        inputs.lexicon.term_rows(inputs.reviews()), min_share
    )
