"""Jobs that evaluate the saved models against moderator labels on the feed.

These jobs are read-only. If `work_dir` is set, they also load the models and thresholds saved there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    least,
    lit,
    when,
)

from candor.cluster import broadcast_dictionary, create_small_dataframe
from candor.functions.labels import FAKE, LABELS, REAL, is_flagged
from candor.functions.metrics import (
    round_score,
    f1_score,
    confusion_indicators,
    sigmoid,
    weighted_f1,
)
from candor.operators.categories import count_labels
from candor.operators.evaluation import (
    bootstrap_f1,
    confusion_table,
    evaluate,
    compute_roc_auc,
    sweep_thresholds,
)
from candor.operators.ranking import top_per_group
from candor.operators.scoring import sum_contributions_by_model
from candor.plans.inputs import Inputs

__all__ = [
    "weighted_f1_report",
    "f1_by_slice",
    "f1_bootstrap_interval",
    "threshold_sweep",
    "calibration_bins",
    "confident_errors",
    "compare_saved_models",
]

SLICES = ("hotel", "source", "reviewpolarity")


def _score_labelled_posts(inputs: Inputs, *columns: str) -> DataFrame:
    """Score the labelled posts with the current model. Unlabelled posts are never tokenized."""
    return inputs.score(inputs.labelled_posts(*columns))


def weighted_f1_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the current model's per-class confusion counts and F1, plus the support-weighted F1."""
    inputs = Inputs(spark, data_dir, work_dir)
    confusion = confusion_table(
        _score_labelled_posts(inputs), threshold=inputs.model.threshold
    )
    return confusion.withColumns(
        {"fake_f1": f1_score("tp"), "real_f1": f1_score("tn")}
    ).selectExpr(
        f"stack(2, '{FAKE}', tp + fn, tp, fp, fn, fake_f1, '{REAL}', tn + fp, tn, fn, fp, real_f1)"
        " AS (label, support, tp, fp, fn, f1)",
        "coalesce(weighted_f1, 0D) AS weighted_f1",
    )


def f1_by_slice(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report weighted F1 by hotel, source and polarity to find slices where the current model underperforms."""
    inputs = Inputs(spark, data_dir, work_dir)
    slices = _score_labelled_posts(inputs, *SLICES).unpivot(
        ["label", "p_fake"], SLICES, "column_name", "value"
    )
    return confusion_table(
        slices, ["column_name", "value"], inputs.model.threshold
    ).selectExpr(
        "column_name",
        "value",
        "tp + fp + fn + tn AS n_posts",
        "tp + tn AS n_correct",
        "weighted_f1",
    )


def f1_bootstrap_interval(
    spark: SparkSession,
    data_dir: str,
    confidence: float = 0.95,
    work_dir: str | None = None,
) -> DataFrame:
    """Bootstrap a confidence interval for the current model's weighted F1; empty if no posts are labelled."""
    inputs = Inputs(spark, data_dir, work_dir)
    observed = evaluate(_score_labelled_posts(inputs), inputs.model.threshold)
    records = []
    if observed.n_rows:
        low, high = bootstrap_f1(observed, confidence)
        records.append(
            {
                "n_posts": observed.n_rows,
                **observed._asdict(),
                "ci_low": low,
                "ci_high": high,
            }
        )
    return create_small_dataframe(
        spark,
        records,
        "n_posts bigint, weighted_f1 double, ci_low double, ci_high double",
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report confusion counts and fake-class precision and recall at each threshold from 1% to 99%."""
    return sweep_thresholds(
        _score_labelled_posts(Inputs(spark, data_dir, work_dir))
    ).selectExpr(
        "*",
        "try_divide(tp, tp + fp) AS fake_precision",
        "try_divide(tp, tp + fn) AS fake_recall",
    )


def calibration_bins(
    spark: SparkSession, data_dir: str, n_bins: int = 10, work_dir: str | None = None
) -> DataFrame:
    """Compare the current model's predicted probabilities with the observed fake rate in each score bin."""
    score_bin = (
        least(floor(col("p_fake") * n_bins), lit(n_bins - 1))
        .cast("int")
        .alias("score_bin")
    )
    is_fake = col("label") == FAKE
    return (
        _score_labelled_posts(Inputs(spark, data_dir, work_dir))
        .groupBy(score_bin)
        .agg(
            count("*").alias("n_posts"),
            count_if(is_fake).alias("n_fake"),
            avg("p_fake").alias("mean_p_fake"),
            avg(F.pow(col("p_fake") - is_fake.cast("double"), 2)).alias(
                "mean_squared_error"
            ),
        )
    )


def confident_errors(
    spark: SparkSession,
    data_dir: str,
    errors_per_label: int = 100,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the highest-scoring false positives and lowest-scoring false negatives, for error analysis."""
    inputs = Inputs(spark, data_dir, work_dir)
    is_fake = col("label") == FAKE
    errors = _score_labelled_posts(inputs).filter(is_fake != inputs.model.flags())
    sort_key = when(is_fake, round_score("p_fake")).otherwise(-round_score("p_fake"))
    ranked = top_per_group(
        errors, ["label"], [sort_key, "post_id"], errors_per_label, "error_rank"
    )
    return ranked.select("label", "error_rank", "post_id", "p_fake")


def compare_saved_models(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score the labelled posts with every saved model in one pass, and compare weighted F1 and ROC AUC.

    Posts are joined to models only on shared terms. Each model's histogram initially counts all posts at the
    intercept-only score; -1/+1 adjustments then move each post with matching terms to its actual score.
    All models use the default threshold so that their results are comparable.
    """
    inputs = Inputs(spark, data_dir, work_dir)
    posts = inputs.labelled_posts()
    intercepts = inputs.model_store.models.select("model_id", "intercept")
    class_sizes = ", ".join(
        f"'{label}', {n}L" for label, n in count_labels(posts, LABELS).items()
    )
    baseline = intercepts.selectExpr(
        "model_id", "intercept AS log_odds", f"stack(2, {class_sizes}) AS (label, n)"
    )
    contributions = sum_contributions_by_model(
        posts, inputs.lexicon, inputs.model_store.terms
    )
    adjustments = contributions.join(
        broadcast_dictionary(intercepts), "model_id"
    ).selectExpr(
        "model_id",
        "label",
        "stack(2, intercept, -1L, intercept + evidence, 1L) AS (log_odds, n)",
    )

    scored = baseline.unionByName(adjustments).withColumn(
        "p_fake", sigmoid(col("log_odds"))
    )
    indicators = confusion_indicators(col("label") == FAKE, is_flagged())
    histogram = scored.groupBy("model_id", round_score("p_fake").alias("score")).agg(
        *(
            F.sum(when(indicator, col("n")).otherwise(0)).alias(name)
            for name, indicator in indicators.items()
        )
    )
    metrics = compute_roc_auc(histogram, ["model_id"])
    return metrics.select(
        "model_id", expr("tp + fp + fn + tn AS n_posts"), weighted_f1(), "roc_auc"
    )
