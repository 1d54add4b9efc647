"""Data quality checks to run on the labelled reviews before training."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    expr,
    greatest,
    grouping_id,
    least,
    length,
    lit,
)

from candor.functions.labels import FAKE, FOLDS, LABELS, POLARITIES, REAL, is_labelled
from candor.operators.categories import categorical_columns
from candor.sources.tables import read_table

__all__ = [
    "corpus_census",
    "corpus_balance_check",
    "fold_integrity_check",
    "category_label_leak",
]

ROLLUP_LEVELS = ("reviewpolarity", "label", "source", "hotel")


def corpus_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by polarity, label, source and hotel, with subtotals and the grand total.

    `depth` is the number of columns a row is grouped by, which distinguishes a null value from a subtotal.
    """
    # Pre-aggregate at the finest grain so the rollup does not expand every review into five rows.
    base_counts = (
        read_table(spark, data_dir, "reviews")
        .groupBy(*ROLLUP_LEVELS)
        .agg(
            count("*").alias("n"),
            count("review").alias("n_texts"),
            F.sum(length("review")).alias("n_chars"),
        )
    )
    measures = [
        expr("coalesce(sum(n), 0) AS n_reviews"),
        expr("try_divide(sum(n_chars), sum(n_texts)) AS mean_chars"),
    ]
    grouping_sets = [
        ROLLUP_LEVELS[:depth] for depth in range(1, len(ROLLUP_LEVELS) + 1)
    ]
    depth = (len(ROLLUP_LEVELS) - bit_count(grouping_id())).alias("depth")
    subtotals = base_counts.groupingSets(grouping_sets, *ROLLUP_LEVELS).agg(
        depth, *measures
    )
    # Compute the grand total separately because a rollup omits it for an empty table.
    grand_total = base_counts.agg(lit(0).alias("depth"), *measures)
    rollup = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return rollup.select("depth", *ROLLUP_LEVELS, "n_reviews", "mean_chars")


def corpus_balance_check(
    spark: SparkSession, data_dir: str, reviews_per_cell: int = 20
) -> DataFrame:
    """Compare each listed hotel's review count per polarity and label with the target, including zero counts."""
    cells = {
        f"n_{polarity}_{label}": (polarity, label)
        for polarity, label in product(POLARITIES, LABELS)
    }
    count_exprs = (
        expr(f"count_if(reviewpolarity = '{polarity}' AND label = '{label}') AS {cell}")
        for cell, (polarity, label) in cells.items()
    )
    counts = read_table(spark, data_dir, "reviews").groupBy("hotel").agg(*count_exprs)
    hotels = (
        read_table(spark, data_dir, "hotels")
        .join(counts, "hotel", "left")
        .fillna(0, list(cells))
    )

    is_balanced = (least(*cells) == greatest(*cells)) & (least(*cells) > 0)
    stack_args = ", ".join(
        f"'{polarity}', '{label}', {cell}" for cell, (polarity, label) in cells.items()
    )
    unpivoted = hotels.select(
        "hotel",
        expr(
            f"stack({len(cells)}, {stack_args}) AS (reviewpolarity, label, n_reviews)"
        ),
        is_balanced.alias("hotel_balanced"),
    )
    shortfall = greatest(reviews_per_cell - col("n_reviews"), lit(0)).alias("shortfall")
    return unpivoted.select(
        "hotel", "reviewpolarity", "label", "n_reviews", shortfall, "hotel_balanced"
    )


def fold_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each hotel belongs to exactly one valid fold, to prevent train/test leakage in cross-validation."""
    fold_counts = array(*(expr(f"count_if(fold = {fold})") for fold in FOLDS)).alias(
        "per_fold"
    )
    hotels = (
        read_table(spark, data_dir, "reviews")
        .filter("hotel IS NOT NULL")
        .groupBy("hotel")
        .agg(
            count("*").alias("n_reviews"),
            expr(f"count_if(fold IN {FOLDS}) AS n_valid"),
            fold_counts,
        )
    )
    return hotels.selectExpr(
        "hotel",
        "n_reviews",
        "n_reviews - n_valid AS n_invalid",
        "size(array_remove(per_fold, 0L)) AS n_folds",
        "CASE WHEN n_valid > 0 THEN int(array_position(per_fold, array_max(per_fold))) END AS main_fold",
        "n_valid - array_max(per_fold) AS n_stray",
        "array_max(per_fold) = n_reviews AS is_sound",
    )


def category_label_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect label leakage in categorical columns before they are used as features.

    `lookup_accuracy` is the accuracy of predicting the majority label for each value. A column that
    scores close to 1, far above `majority_accuracy`, lets a model predict the label without learning from the text.
    """
    reviews = read_table(spark, data_dir, "reviews").filter(is_labelled())
    values = reviews.unpivot(
        "label",
        categorical_columns(reviews, exclude=["review", "label"]),
        "column_name",
        "value",
    )
    label_counts = values.groupBy("column_name", "value").agg(
        expr(f"count_if(label = '{FAKE}') AS n_fake"),
        expr(f"count_if(label = '{REAL}') AS n_real"),
    )
    return label_counts.groupBy("column_name").agg(
        count("*").alias("n_values"),
        expr("count_if(least(n_fake, n_real) = 0) AS n_pure_values"),
        expr("sum(greatest(n_fake, n_real)) / sum(n_fake + n_real) AS lookup_accuracy"),
        expr(
            "greatest(sum(n_fake), sum(n_real)) / sum(n_fake + n_real) AS majority_accuracy"
        ),
    )
