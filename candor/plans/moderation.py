"""Jobs that apply the current saved model to the feed of newly posted reviews.

The current model is the latest across the input tables and `work_dir`. It uses the threshold tuned there, if any.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    least,
    lit,
    percentile_approx,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from candor.cluster import broadcast_dictionary
from candor.functions.labels import POLARITIES, is_labelled, predicted_label
from candor.functions.metrics import round_score
from candor.operators.evaluation import find_lowest_threshold
from candor.operators.feed import deduplicate_posts, route_posts
from candor.operators.ranking import top_per_group
from candor.operators.scoring import score_models
from candor.plans.inputs import Inputs
from candor.sources.versions import Versions
from candor.storage import materialize, work_folder

__all__ = [
    "filter_review_feed",
    "tune_threshold_and_filter",
    "rescore_with_new_model",
    "explain_flags",
    "most_suspect_per_hotel",
    "hotel_fake_rates",
    "hotel_burst_days",
    "approx_score_quantiles",
    "vocabulary_drift",
]

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def filter_review_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score every post, and store it with its text under `route=flagged` or `route=kept`.

    Each run publishes a complete new version of the output, which takes the place of the last one.
    """
    inputs = Inputs(spark, data_dir, work_dir)
    routed = route_posts(inputs.posts(), inputs.lexicon, inputs.model)
    output = Versions(work_folder(spark, "feed_filter", work_dir) / "routed_posts")
    return output.replace_table(routed, partition_by=["route"]).select(
        "post_id", "p_fake", "predicted_label"
    )


def tune_threshold_and_filter(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_false_alarms: float = 0.05,
) -> DataFrame:
    """Find and save the model's lowest threshold within a false positive rate limit, then filter the feed with it.

    The threshold is an integer percentage whose false positive rate on moderator-labelled posts is at most
    `max_false_alarms`; `tp` and `fp` are its true and false positive counts. Later jobs in the same
    `work_dir` reuse it for as long as the model is current, without needing labels.
    """
    inputs = Inputs(spark, data_dir, work_folder(spark, "tuned_filter", work_dir).path)
    percent, confusion = find_lowest_threshold(
        inputs.score(inputs.labelled_posts()), max_false_alarms
    )
    inputs.model_store.save_threshold(inputs.model.model_id, percent / 100)
    routed = filter_review_feed(spark, data_dir, inputs.work_dir)
    return routed.selectExpr(
        "*",
        f"{percent} AS threshold_pct",
        f"{confusion.tp}L AS tp",
        f"{confusion.fp}L AS fp",
    )


def rescore_with_new_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite the previous model's stored scores with the current model's and return posts whose flag changed."""
    inputs = Inputs(spark, data_dir, work_dir)
    latest_models = inputs.model_store.newest(2)
    # If only one model exists, it is compared with itself and no flags change.
    models = {"p_old": latest_models[-1], "p_new": latest_models[0]}
    scored = materialize(
        deduplicate_posts(score_models(inputs.deliveries(), inputs.lexicon, models))
    )

    output = Versions(work_folder(spark, "rescore", work_dir) / "post_scores")
    for column, model in models.items():
        output.replace_table(
            scored.selectExpr(
                "post_id", f"{column} AS p_fake", f"{model.model_id}L AS model_id"
            )
        )
    flipped = scored.filter(
        models["p_old"].flags("p_old") != models["p_new"].flags("p_new")
    )
    return flipped.withColumn(
        "new_label", predicted_label("p_new", models["p_new"].threshold)
    )


def explain_flags(
    spark: SparkSession,
    data_dir: str,
    terms_per_post: int = 5,
    work_dir: str | None = None,
) -> DataFrame:
    """Return the terms with the largest positive contributions to each flagged post's score, for moderator review."""
    inputs = Inputs(spark, data_dir, work_dir)
    contributions = inputs.model.explain(inputs.posts(), inputs.lexicon)
    positive_contributions = contributions.filter(
        inputs.model.flags() & (col("contribution") > 0)
    )
    order_by = [round_score("contribution").desc(), "term"]
    ranked = top_per_group(
        positive_contributions, ["post_id"], order_by, terms_per_post, "term_rank"
    )
    return ranked.select("post_id", "term_rank", "term", "contribution")


def most_suspect_per_hotel(
    spark: SparkSession,
    data_dir: str,
    queue_length: int = 10,
    work_dir: str | None = None,
) -> DataFrame:
    """Build a moderation queue of each hotel's highest-scoring flagged posts that are still unlabelled."""
    inputs = Inputs(spark, data_dir, work_dir)
    labelled_ids = (
        inputs.table("feed_labels").filter(is_labelled()).select("post_id").distinct()
    )
    unlabelled = (
        inputs.posts("hotel")
        .filter("hotel IS NOT NULL")
        .join(labelled_ids, "post_id", "left_anti")
    )
    flagged = inputs.score(unlabelled).filter(inputs.model.flags())
    queue = top_per_group(
        flagged,
        ["hotel"],
        [round_score("p_fake").desc(), "post_id"],
        queue_length,
        "queue_rank",
    )
    return queue.select("hotel", "queue_rank", "post_id", "p_fake")


def hotel_fake_rates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report each hotel's share of flagged posts, and its share of positive posts before and after filtering."""
    inputs = Inputs(spark, data_dir, work_dir)
    polarity = col("reviewpolarity")
    is_positive = when(
        polarity.isin(*POLARITIES), (polarity == "positive").cast("int")
    ).alias("positive")
    rates = (
        inputs.scored_posts("hotel", is_positive)
        .groupBy("hotel")
        .agg(
            count("*").alias("n_posts"),
            count_if(inputs.model.flags()).alias("n_flagged"),
            avg(inputs.model.flags().cast("int")).alias("flagged_share"),
            avg("positive").alias("positive_share"),
            avg(when(~inputs.model.flags(), col("positive"))).alias(
                "positive_share_kept"
            ),
        )
    )
    with_hotel_names = rates.join(
        broadcast_dictionary(inputs.table("hotels")), "hotel", "left"
    )
    return with_hotel_names.select("hotel", "hotel_name", *rates.columns[1:])


def hotel_burst_days(
    spark: SparkSession,
    data_dir: str,
    baseline_days: int = 28,
    min_history_days: int = 7,
    min_score: float = 3.0,
    work_dir: str | None = None,
) -> DataFrame:
    """Detect spikes in each hotel's daily count of flagged posts, which may indicate a paid campaign.

    `usual_flagged` is the hotel's rolling daily mean over the preceding `baseline_days`, including days with
    no posts but excluding days before its first post. Days with under `min_history_days` of history are skipped.
    `burst_score` is a Poisson z-score, with 1 added to the variance so that a single post for a low-volume
    hotel does not count as a burst. Posts with a null hotel or date are excluded.
    """
    inputs = Inputs(spark, data_dir, work_dir)
    daily_counts = (
        inputs.scored_posts("hotel", expr("date(posted_at) AS posted_day"))
        .filter("hotel IS NOT NULL AND posted_day IS NOT NULL")
        .groupBy("hotel", "posted_day")
        .agg(
            count("*").alias("n_posts"),
            count_if(inputs.model.flags()).alias("n_flagged"),
        )
    )
    # Already aggregated to one row per hotel and day, so window partitions stay small for high-volume hotels.
    hotel_window = Window.partitionBy("hotel").orderBy(unix_date("posted_day"))
    history_days = least(
        datediff("posted_day", F.min("posted_day").over(hotel_window)),
        lit(baseline_days),
    )
    prior_flagged = zeroifnull(
        F.sum("n_flagged").over(hotel_window.rangeBetween(-baseline_days, -1))
    )
    baseline = when(
        history_days >= min(min_history_days, baseline_days),
        try_divide(prior_flagged, history_days),
    )
    with_baseline = daily_counts.withColumn("usual_flagged", baseline)
    scored = with_baseline.selectExpr(
        "*", "(n_flagged - usual_flagged) / sqrt(usual_flagged + 1) AS burst_score"
    )
    return scored.filter(col("burst_score") >= min_score)


def approx_score_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (50, 75, 90, 95, 99),
    work_dir: str | None = None,
) -> DataFrame:
    """Estimate score quantiles per source, to set a threshold that fits the moderators' capacity."""
    inputs = Inputs(spark, data_dir, work_dir)
    quantiles = percentile_approx(
        "p_fake", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    by_source = (
        inputs.scored_posts("source")
        .groupBy("source")
        .agg(
            count("*").alias("n_posts"),
            arrays_zip(lit(list(percents)), quantiles).alias("quantiles"),
        )
    )
    exploded = by_source.selectExpr(
        "source", "n_posts", "inline(quantiles) AS (pct, approx_p_fake)"
    )
    return exploded.select("source", "pct", "n_posts", "approx_p_fake")


def vocabulary_drift(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the current model's monthly out-of-vocabulary rate, to help decide when to retrain."""
    inputs = Inputs(spark, data_dir, work_dir)
    posts = inputs.posts(trunc("posted_at", "month").alias("posted_month"))
    token_counts = inputs.lexicon.token_totals(posts.drop("post_id"))
    term_counts = token_counts.groupBy("posted_month", "term").agg(
        expr("sum(if(token IS NULL, n, 0)) AS n_posts"),
        expr("sum(if(term IS NULL, 0, n)) AS n_terms"),
    )
    monthly_counts = (
        inputs.model.attach_weights(term_counts)
        .groupBy("posted_month")
        .agg(
            F.sum("n_posts").alias("n_posts"),
            F.sum("n_terms").alias("n_terms"),
            expr("sum(if(idf IS NULL, n_terms, 0)) AS n_unknown"),
            expr("count_if(idf IS NULL AND term IS NOT NULL) AS n_distinct_unknown"),
        )
    )
    return monthly_counts.withColumn(
        "unknown_share", try_divide("n_unknown", "n_terms")
    )
