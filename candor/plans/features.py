"""Jobs that prepare model inputs: splits, label indices, TF-IDF vectors and one-hot encodings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, count, inline

from candor.cluster import run_concurrently
from candor.functions.labels import (
    LABELS,
    TRAINING_FOLDS,
    in_folds,
    is_labelled,
    label_number,
)
from candor.functions.sampling import SEED, TRAIN, TRAIN_FRACTION, random_split
from candor.functions.vectors import explode_vector, stored_indices, stored_values
from candor.operators.categories import (
    CategoryIndex,
    sort_by_frequency,
    categorical_columns,
    count_labels,
)
from candor.operators.features import Featurizer, Vocabulary
from candor.operators.term_stats import VOCABULARY_SIZE
from candor.plans.inputs import Inputs
from candor.sources.tables import read_table, table_path
from candor.sources.versions import Versions
from candor.storage import Folder, work_folder

__all__ = [
    "prepare_training_sets",
    "attach_labels",
    "label_index",
    "category_index",
    "one_hot_encode",
    "term_counts",
    "tfidf_vectors",
    "fit_text_features",
    "assemble_features",
]

logger = logging.getLogger(__name__)

# `source` is excluded to avoid target leakage: where a review was collected reveals its label.
FEATURE_CATEGORIES = ("reviewpolarity", "hotel")


def prepare_training_sets(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the labelled reviews into train and test, and index the labels by frequency in the train split.

    Writes the `texts` and `labels` tables, both partitioned by split and keyed by `review_id`, and
    returns each text with its label and label index.
    """
    labelled = read_table(spark, data_dir, "reviews").filter(is_labelled())
    split_reviews = labelled.select(
        "review_id", random_split("review_id", train_share, seed), "review", "label"
    )
    label_counts = (
        split_reviews.groupBy("split", "label").agg(count("*").alias("n")).collect()
    )
    labels = sort_by_frequency(
        {row.label: row.n for row in label_counts if row.split == TRAIN}
    )
    indexed = split_reviews.select("*", label_number(labels))
    n_rows = sum(row.n for row in label_counts)

    def write_outputs(folder: Folder) -> None:
        folder.write_note(n_rows=n_rows, labels=labels)
        run_concurrently(
            spark,
            lambda: (folder / "texts").write(
                indexed.select("review_id", "review", "split"), ["split"]
            ),
            lambda: (folder / "labels").write(indexed.drop("review"), ["split"]),
        )

    output_folder = Versions(
        work_folder(spark, "training_sets", work_dir) / "training_sets"
    ).replace(write_outputs)
    logger.info("delivered %d labelled reviews to %s", n_rows, output_folder.path)
    return indexed


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each post to its latest moderator label to build a training set from the feed."""
    labelled = Inputs(spark, data_dir).labelled_posts()
    return labelled.select(
        "*", label_number(sort_by_frequency(count_labels(labelled, LABELS)))
    )


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the training folds' labels, including nonstandard spellings, then encode and decode all review labels."""
    reviews = read_table(spark, data_dir, "reviews")
    labels = CategoryIndex.fit(reviews.filter(in_folds(*TRAINING_FOLDS)), ["label"])
    return labels.decode(labels.index(reviews), "label").select(
        "review_id", "label_index", "decoded_label"
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the categorical review columns from the Parquet schema, and index each column's values."""
    reviews = spark.read.parquet(table_path(data_dir, "reviews"))
    return CategoryIndex.fit(reviews, categorical_columns(reviews)).dictionary


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode every review's polarity and hotel, using categories from the training folds.

    Each vector is represented by its `vector_size` and `active_slot`, which is null for an all-zero vector.
    """
    reviews = read_table(spark, data_dir, "reviews")
    categories = CategoryIndex.fit(
        reviews.filter(in_folds(*TRAINING_FOLDS)), FEATURE_CATEGORIES
    )
    stack_args = ", ".join(
        f"'{column}', {column}_index, {categories.vector_size(column)}"
        for column in FEATURE_CATEGORIES
    )
    encoded = categories.index(reviews).selectExpr(
        "review_id",
        f"stack({len(FEATURE_CATEGORIES)}, {stack_args}) AS (column_name, value_index, vector_size)",
    )
    return encoded.selectExpr(
        "*", "CASE WHEN value_index < vector_size THEN value_index END AS active_slot"
    )


def term_counts(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Build the sparse document-term matrix of vocabulary term counts per review."""
    inputs = Inputs(spark, data_dir)
    bags = inputs.stored_bags(inputs.reviews())
    entries = (
        Vocabulary.fit(bags, size)
        .vectorize(bags)
        .select("review_id", explode_vector("counts", "term_index", "n"))
    )
    return entries.selectExpr("review_id", "term_index", "bigint(n) AS n_occurrences")


def tfidf_vectors(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Compute each review's TF-IDF weights and L2-normalize them."""
    inputs = Inputs(spark, data_dir)
    bags = inputs.stored_bags(inputs.reviews())
    vocabulary = Vocabulary.fit(bags, size)
    zipped = arrays_zip(
        stored_indices("tfidf"), stored_values("tfidf"), stored_values("weights")
    )
    entries = vocabulary.vectorize(bags).select(
        "review_id", inline(zipped).alias("term_index", "tfidf", "weight")
    )
    return vocabulary.name_terms(entries).select("review_id", "term", "tfidf", "weight")


def fit_text_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Fit the text feature pipeline on the training folds, and apply it to all reviews.

    Saves the fitted `featurizer`, readable with `Featurizer.load`, and one sparse vector per review.
    Returns the non-zero entries of those vectors.
    """
    inputs = Inputs(spark, data_dir)
    bags = inputs.stored_bags(inputs.reviews("fold"))
    featurizer = Featurizer.fit(
        bags.filter(in_folds(*TRAINING_FOLDS)), inputs.lexicon, size
    )
    vectors = featurizer.transform_bags(bags.drop("fold"))

    def write_outputs(folder: Folder) -> None:
        run_concurrently(
            spark,
            lambda: featurizer.save(folder / "featurizer"),
            lambda: (folder / "vectors").write(vectors),
        )

    output_folder = Versions(
        work_folder(spark, "text_features", work_dir) / "text_features"
    ).replace(write_outputs)
    saved_vectors = (output_folder / "vectors").read(vectors.schema)
    entries = saved_vectors.select(
        "review_id", explode_vector("features", "term_index", "weight")
    ).filter("weight <> 0")
    return featurizer.vocabulary.name_terms(entries).select(
        "review_id", "term_index", "term", "weight"
    )


def assemble_features(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Assemble each review's text weights, polarity and hotel into one sparse vector; return its non-zero entries."""
    inputs = Inputs(spark, data_dir)
    bags = inputs.stored_bags(inputs.reviews(*FEATURE_CATEGORIES))
    vectors = Featurizer.fit(
        bags, inputs.lexicon, size, FEATURE_CATEGORIES
    ).transform_bags(bags)
    return vectors.select("review_id", explode_vector("features")).filter("value <> 0")
