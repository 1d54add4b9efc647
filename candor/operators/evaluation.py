"""Evaluate a classifier on rows with a ground-truth `label` and a `p_fake` score."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor, rint, try_divide, when

from candor.functions.labels import FAKE, FLAG_THRESHOLD
from candor.functions.metrics import CONFUSION_CELLS, confusion_counts, weighted_f1
from candor.functions.sampling import SEED, TEST, TRAIN

BOOTSTRAP_RESAMPLES = 20_000
_SCORE_BUCKETS = 1_000


class ConfusionMatrix(NamedTuple):
    """Confusion counts with fake as the positive class, and their weighted F1 (None for empty input)."""

    tp: int = 0
    fp: int = 0
    fn: int = 0
    tn: int = 0
    weighted_f1: float | None = None

    @property
    def n_rows(self) -> int:
        return self.tp + self.fp + self.fn + self.tn

    @property
    def n_fake(self) -> int:
        return self.tp + self.fn


def confusion_table(
    scored_df: DataFrame,
    group_columns: Sequence[str] = (),
    threshold: float = FLAG_THRESHOLD,
) -> DataFrame:
    """Return the confusion counts and `weighted_f1`, grouped by `group_columns`."""
    return (
        scored_df.groupBy(*group_columns)
        .agg(*confusion_counts(threshold))
        .select(*group_columns, *CONFUSION_CELLS, weighted_f1())
    )


def evaluate(
    scored_df: DataFrame, threshold: float = FLAG_THRESHOLD
) -> ConfusionMatrix:
    return ConfusionMatrix(*confusion_table(scored_df, threshold=threshold).first())


def evaluate_groups(
    scored_df: DataFrame,
    column: str,
    values: Sequence[str],
    threshold: float = FLAG_THRESHOLD,
) -> dict[str, ConfusionMatrix]:
    """Compute a confusion matrix for each of the given values of `column` in a single pass."""
    confusion_df = confusion_table(
        scored_df.filter(col(column).isin(*values)), [column], threshold
    )
    matrices = {
        value: ConfusionMatrix(*counts) for value, *counts in confusion_df.collect()
    }
    return {value: matrices.get(value, ConfusionMatrix()) for value in values}


def evaluate_splits(
    scored_df: DataFrame, threshold: float = FLAG_THRESHOLD
) -> dict[str, ConfusionMatrix]:
    return evaluate_groups(scored_df, "split", (TRAIN, TEST), threshold)


def sweep_thresholds(scored_df: DataFrame) -> DataFrame:
    """Return the confusion counts at each `threshold_pct` from 1 to 99.

    The input is pre-aggregated by the highest threshold each score exceeds, reducing it to about 100 rows.
    """
    nearest_pct = rint(col("p_fake") * 100).cast("int")
    exceeded_pct = (
        when(col("p_fake") > nearest_pct / 100, nearest_pct)
        .otherwise(nearest_pct - 1)
        .alias("exceeded")
    )
    is_fake = col("label") == FAKE
    histogram_df = scored_df.groupBy(exceeded_pct).agg(
        count_if(is_fake).alias("n_fake"), count_if(~is_fake).alias("n_real")
    )
    zero_counts_df = scored_df.sparkSession.sql(
        "SELECT 0 AS exceeded, 0L AS n_fake, 0L AS n_real"
    )
    per_threshold_df = histogram_df.unionByName(zero_counts_df).selectExpr(
        "*", "explode(sequence(1, 99)) AS threshold_pct"
    )
    return per_threshold_df.groupBy("threshold_pct").agg(
        expr("sum(if(exceeded >= threshold_pct, n_fake, 0)) AS tp"),
        expr("sum(if(exceeded >= threshold_pct, n_real, 0)) AS fp"),
        expr("sum(if(exceeded < threshold_pct, n_fake, 0)) AS fn"),
        expr("sum(if(exceeded < threshold_pct, n_real, 0)) AS tn"),
    )


def find_lowest_threshold(
    scored_df: DataFrame, max_fpr: float
) -> tuple[int, ConfusionMatrix]:
    """Return the lowest threshold with a false positive rate of at most `max_fpr`, and its confusion matrix.

    The threshold is an integer percentage. With no real reviews the rate is undefined, so the default is used.
    """
    matrices = {
        percent: ConfusionMatrix(*counts)
        for percent, *counts in sweep_thresholds(scored_df).collect()
    }
    n_fake = matrices[1].n_fake
    n_real = matrices[1].fp + matrices[1].tn
    matrices[100] = ConfusionMatrix(fn=n_fake, tn=n_real)
    valid_thresholds = [
        percent
        for percent in matrices
        if matrices[percent].fp <= Fraction(str(max_fpr)) * n_real
    ]
    percent = min(valid_thresholds) if n_real else round(100 * FLAG_THRESHOLD)
    return percent, matrices[percent]


def compute_roc_auc(histogram_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Sum the confusion counts of a table with one row per group and `score`, and add the exact `roc_auc`.

    The AUC is the fraction of (fake, real) pairs that the scores rank correctly, with ties counting as
    half. Pairs are counted with cumulative sums, first within narrow score buckets and then across
    buckets, so that no task has to sort all the scores of a group.
    """
    sum_exprs = [F.sum(name).alias(name) for name in CONFUSION_CELLS]
    n_fake = expr("double(tp + fn)")
    n_real = expr("double(fp + tn)")

    def count_real_below(order_column: str, *partition_columns: str):
        return (
            F.sum(n_real).over(
                Window.partitionBy(*group_columns, *partition_columns).orderBy(
                    order_column
                )
            )
            - n_real
        )

    scores_df = histogram_df.withColumn("band", floor(col("score") * _SCORE_BUCKETS))
    scores_df = scores_df.withColumn(
        "wins", n_fake * (count_real_below("score", "band") + n_real / 2)
    )
    buckets_df = scores_df.groupBy(*group_columns, "band").agg(
        *sum_exprs, F.sum("wins").alias("wins")
    )
    buckets_df = buckets_df.withColumn(
        "wins", col("wins") + n_fake * count_real_below("band")
    )
    totals_df = buckets_df.groupBy(*group_columns).agg(
        *sum_exprs, F.sum("wins").alias("wins")
    )
    return totals_df.select(
        *group_columns,
        *CONFUSION_CELLS,
        try_divide("wins", n_fake * n_real).alias("roc_auc"),
    )


def bootstrap_f1(
    matrix: ConfusionMatrix,
    confidence: float = 0.95,
    n_resamples: int = BOOTSTRAP_RESAMPLES,
    seed: int = SEED,
) -> tuple[float, float]:
    """Return the percentile bootstrap confidence interval of the weighted F1.

    F1 depends only on the four confusion counts, which are multinomial when rows are resampled with
    replacement. The counts can therefore be sampled directly, regardless of the dataset size.
    """
    proportions = np.array(matrix[: len(CONFUSION_CELLS)]) / matrix.n_rows
    tp, fp, fn, tn = (
        np.random.default_rng(seed)
        .multinomial(matrix.n_rows, proportions, n_resamples)
        .T.astype(float)
    )
    fake_f1, real_f1 = (
        2 * n_correct / np.maximum(2 * n_correct + fp + fn, 1) for n_correct in (tp, tn)
    )
    resampled_f1 = (fake_f1 * (tp + fn) + real_f1 * (tn + fp)) / matrix.n_rows
    low, high = np.quantile(resampled_f1, [(1 - confidence) / 2, (1 + confidence) / 2])
    return float(low), float(high)
