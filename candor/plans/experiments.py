"""Jobs that train multiple classifiers to compare hyperparameters or measure how well the model generalizes.

Each job reads and preprocesses the text once, then fits its models concurrently on the materialized terms.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from candor.cluster import (
    MAX_CONCURRENT_JOBS,
    broadcast_if_small,
    map_concurrently,
    create_small_dataframe,
    repartition_if_small,
)
from candor.functions.labels import (
    FAKE,
    FOLDS,
    POLARITIES,
    TEST_FOLD,
    TRAINING_FOLDS,
    in_folds,
    is_labelled,
)
from candor.functions.metrics import CONFUSION_CELLS, log_loss
from candor.functions.months import year_month
from candor.functions.sampling import SEED, TEST, TRAIN, train_only_split, random_split
from candor.operators.classifier import Settings, TrainingSet
from candor.operators.evaluation import (
    ConfusionMatrix,
    evaluate,
    evaluate_groups,
    evaluate_splits,
)
from candor.operators.features import Featurizer, Vocabulary
from candor.operators.feed import label_posts
from candor.operators.scoring import TermModel
from candor.operators.search import SearchSpace, propose_candidates
from candor.operators.validation import Folds, score_held_out, split_folds, validate
from candor.plans.features import FEATURE_CATEGORIES
from candor.plans.inputs import Inputs
from candor.plans.training import RUN_NAME
from candor.sources.review_table import ReviewTable
from candor.sources.run_log import Run, RunLog
from candor.storage import materialize, work_folder

__all__ = [
    "log_training_trials",
    "score_feed_with_best_run",
    "fold_cross_validation",
    "grid_search",
    "adaptive_parameter_search",
    "cross_polarity_transfer",
    "learning_curve",
    "split_leakage_check",
    "retrain_after_corrections",
    "monthly_retraining_backtest",
]

GRID = (
    Settings(),
    Settings(reg_param=0.01),
    Settings(reg_param=0.1),
    Settings(reg_param=0.01, l1_share=1.0),
)

_HELD_OUT_SCHEMA = "n_train bigint, n_test bigint, n_test_fake bigint, tp bigint, fp bigint, weighted_f1 double"


def _load_fold_reviews(inputs: Inputs, *columns: str) -> DataFrame:
    return inputs.labelled_reviews("fold", *columns).filter(in_folds(*FOLDS))


def _load_fold_bags(inputs: Inputs, *columns: str) -> DataFrame:
    """Return materialized bags of words for the labelled reviews in the predefined folds."""
    return inputs.stored_bags(_load_fold_reviews(inputs, *columns))


def _build_folds(inputs: Inputs) -> Folds:
    return Folds.count_texts(_load_fold_reviews(inputs), inputs.lexicon)


def _build_held_out_record(training: TrainingSet, matrix: ConfusionMatrix) -> dict:
    return {
        "n_train": training.n_train,
        "n_test": matrix.n_rows,
        "n_test_fake": matrix.n_fake,
        **matrix._asdict(),
    }


def log_training_trials(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_iters: Sequence[int] = (5, 15, 30),
) -> DataFrame:
    """Train with several iteration limits, and record each trial's parameters, metrics and model in the run log.

    Trials already logged in `work_dir` are skipped.
    """
    inputs = Inputs(spark, data_dir)
    training = TrainingSet.learn(
        split_folds(_load_fold_bags(inputs), TRAINING_FOLDS, [TEST_FOLD]),
        inputs.lexicon,
    )
    log = RunLog(work_folder(spark, "trials", work_dir) / "runs")
    trials = {
        settings: Run.of(RUN_NAME, training, settings)
        for settings in map(Settings, max_iters)
    }
    pending = [settings for settings, run in trials.items() if not log.has(run)]
    map_concurrently(
        spark, lambda settings: log.train(RUN_NAME, training, settings), pending
    )
    metrics = log.metrics(*trials.values())
    return metrics.selectExpr(
        "run_id",
        "run_name",
        "int(params.max_iter) AS max_iter",
        "metric",
        "n_rows",
        "value",
    )


def score_feed_with_best_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score the feed with the logged model that has the highest weighted F1 against moderator labels.

    Logged metrics may come from different datasets, so every model is re-evaluated on the labelled posts;
    the logged metrics only break ties. `work_dir` can be the working directory of any job that logs runs.
    If it contains no models, the default training trials are run first.
    """
    inputs = Inputs(spark, data_dir)
    job_folder = work_folder(spark, "best_run", work_dir)
    log = RunLog(job_folder / "runs")
    if not (run_ids := log.model_run_ids()):
        log_training_trials(spark, data_dir, job_folder.path)
        run_ids = log.model_run_ids()
    labelled_posts = materialize(inputs.labelled_posts(*FEATURE_CATEGORIES))

    def evaluate_run(run_id: str) -> float:
        classifier = log.load_model(run_id)
        return (
            evaluate(classifier.score(labelled_posts), classifier.threshold).weighted_f1
            or 0.0
        )

    run_id = run_ids[np.argmax(map_concurrently(spark, evaluate_run, run_ids))]
    scored = log.load_model(run_id).score(inputs.posts(*FEATURE_CATEGORIES))
    return scored.select(
        "post_id", "p_fake", "predicted_label", lit(run_id).alias("run_id")
    )


def fold_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the full pipeline over the predefined folds to estimate performance on unseen hotels."""
    folds = _build_folds(Inputs(spark, data_dir))

    def evaluate_fold(fold: int) -> dict:
        training = folds.hold_out(fold)
        return {"fold": fold, **_build_held_out_record(training, validate(training))}

    results = map_concurrently(spark, evaluate_fold, folds.occurring())
    records = [
        result | {"mean_f1": fmean(row["weighted_f1"] for row in results)}
        for result in results
    ]
    return create_small_dataframe(
        spark, records, f"fold int, {_HELD_OUT_SCHEMA}, mean_f1 double"
    )


def grid_search(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    grid: Sequence[Settings] = GRID,
) -> DataFrame:
    """Cross-validate a grid of regularization settings, then refit the best on all folds and save the model.

    Settings are numbered from 1, and the lowest number wins ties. Each fold's features are fitted once and
    shared by all settings, and fold concurrency is capped to leave capacity for each fold's fits. Logs one
    run per setting, plus a `grid_search_best` run with the model and its cross-validated score.
    """
    schema = "setting int, fold int, n_test bigint, weighted_f1 double, mean_f1 double, is_best boolean"
    folds = _build_folds(Inputs(spark, data_dir))
    fold_ids = folds.occurring()
    if not fold_ids:
        return create_small_dataframe(spark, [], schema)

    full_training_set = folds.hold_out()
    log = RunLog(work_folder(spark, "grid_search", work_dir) / "runs")
    runs = {
        settings: Run.of("grid_search", full_training_set, settings)
        for settings in grid
    }
    pending = [settings for settings, run in runs.items() if not log.has(run)]
    metric_names = [f"fold_{fold}_f1" for fold in fold_ids]

    def evaluate_fold(fold: int) -> list[ConfusionMatrix]:
        training = folds.hold_out(fold)
        return map_concurrently(
            spark, lambda settings: validate(training, settings), pending
        )

    def record_and_load_scores(settings: Settings) -> list[ConfusionMatrix]:
        if settings in pending:
            matrices = (
                fold_matrices[pending.index(settings)] for fold_matrices in fold_results
            )
            log.record(runs[settings], dict(zip(metric_names, matrices, strict=True)))
        return list(map(log.scores(runs[settings]).get, metric_names))

    fold_results = (
        map_concurrently(
            spark, evaluate_fold, fold_ids, max(1, MAX_CONCURRENT_JOBS // len(pending))
        )
        if pending
        else []
    )
    logged_scores = dict(
        zip(runs, map_concurrently(spark, record_and_load_scores, runs), strict=True)
    )
    results = [logged_scores[settings] for settings in grid]
    mean_f1s = [
        fmean(matrix.weighted_f1 for matrix in matrices) for matrices in results
    ]
    best_index = mean_f1s.index(max(mean_f1s))
    totals = (
        sum(getattr(matrix, cell) for matrix in results[best_index])
        for cell in CONFUSION_CELLS
    )
    log.train(
        "grid_search_best",
        full_training_set,
        grid[best_index],
        validation=ConfusionMatrix(*totals, mean_f1s[best_index]),
    )

    records = (
        {
            "setting": index + 1,
            "fold": fold,
            "n_test": matrix.n_rows,
            "weighted_f1": matrix.weighted_f1,
        }
        | {"mean_f1": mean_f1s[index], "is_best": index == best_index}
        for index, matrices in enumerate(results)
        for fold, matrix in zip(fold_ids, matrices, strict=True)
    )
    return create_small_dataframe(spark, records, schema)


def adaptive_parameter_search(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    waves: int = 3,
    trials_per_wave: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """Tune vocabulary size, regularization and iteration limit in waves of parallel trials; save the best model.

    Each wave's candidates are proposed from earlier scores. Trials train on folds 1 to 3 and validate
    on fold 4. The best configuration is refitted on all four and tested on fold 5, which is held out from
    the search, so its `test_f1` has no selection bias. Returns one row per trial. A rerun in the same
    `work_dir` reuses completed trials from the run log.
    """
    folds = _build_folds(Inputs(spark, data_dir))
    space = SearchSpace()
    rng = np.random.default_rng(seed)
    *search_folds, validation_fold = TRAINING_FOLDS
    log = RunLog(work_folder(spark, "parameter_search", work_dir) / "runs")
    training_by_size: dict[int, TrainingSet] = {}

    def vectorize(size: int) -> TrainingSet:
        return folds.split(search_folds, [validation_fold], size)

    def run_trial(trial_spec: tuple[int, tuple[int, Settings]]) -> dict:
        trial, (size, settings) = trial_spec
        run = Run.of(
            "parameter_search",
            training_by_size[size],
            settings,
            vocab_size=size,
            trial=trial,
        )
        matrix = (
            log.scores(run)["validation_f1"]
            if log.has(run)
            else validate(training_by_size[size], settings)
        )
        log.record(run, {"validation_f1": matrix})
        return {
            **run.params,
            "run_id": run.run_id,
            "validation_f1": matrix.weighted_f1,
            "is_best": False,
        }

    points, trials = [], []
    for wave in range(1, waves + 1):
        candidates = propose_candidates(
            points,
            [trial["validation_f1"] or 0.0 for trial in trials],
            trials_per_wave,
            rng,
        )
        configs = [space.at(point) for point in candidates]
        new_sizes = sorted({size for size, _ in configs} - set(training_by_size))
        training_by_size.update(
            zip(new_sizes, map_concurrently(spark, vectorize, new_sizes), strict=True)
        )
        wave_results = map_concurrently(
            spark, run_trial, enumerate(configs, start=len(trials) + 1)
        )
        points.extend(candidates)
        trials.extend(trial | {"wave": wave} for trial in wave_results)

    best_index = int(np.argmax([trial["validation_f1"] or 0.0 for trial in trials]))
    size, settings = space.at(points[best_index])
    run, _ = log.train(
        "parameter_search_best",
        folds.split(TRAINING_FOLDS, [TEST_FOLD], size),
        settings,
    )
    trials[best_index] |= {
        "is_best": True,
        "model_run_id": run.run_id,
        "test_f1": log.scores(run)["test_f1"].weighted_f1,
    }
    return create_small_dataframe(
        spark,
        trials,
        "trial int, wave int, run_id string, vocab_size int, reg_param double, l1_share double, max_iter int, "
        "validation_f1 double, is_best boolean, model_run_id string, test_f1 double",
    )


def cross_polarity_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether a classifier trained on positive reviews also detects fake negative ones, and vice versa."""
    inputs = Inputs(spark, data_dir)
    bags = _load_fold_bags(inputs, "reviewpolarity")

    def train_and_evaluate(
        polarity: str,
    ) -> tuple[TrainingSet, dict[str, ConfusionMatrix]]:
        eligible = bags.filter(
            (col("reviewpolarity") == polarity) | in_folds(TEST_FOLD)
        )
        training = TrainingSet.learn(
            split_folds(eligible, TRAINING_FOLDS, [TEST_FOLD]), inputs.lexicon
        )
        return training, evaluate_groups(
            score_held_out(training), "reviewpolarity", POLARITIES
        )

    results = dict(
        zip(
            POLARITIES,
            map_concurrently(spark, train_and_evaluate, POLARITIES),
            strict=True,
        )
    )
    records = (
        {
            "train_polarity": train_polarity,
            "test_polarity": test_polarity,
            **_build_held_out_record(training, matrices[test_polarity]),
        }
        for (train_polarity, (training, matrices)), test_polarity in product(
            results.items(), POLARITIES
        )
    )
    return create_small_dataframe(
        spark,
        records,
        f"train_polarity string, test_polarity string, {_HELD_OUT_SCHEMA}",
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first one to four folds and test on the fifth, to show overfitting and the gain from more labels."""
    folds = _build_folds(Inputs(spark, data_dir))

    def train_and_evaluate(n_folds: int) -> dict:
        training = folds.split(TRAINING_FOLDS[:n_folds], [TEST_FOLD])
        scores = evaluate_splits(training.fit().score_vectors(training.vectors))
        sizes = {
            "n_folds": n_folds,
            "n_train": scores[TRAIN].n_rows,
            "n_test": scores[TEST].n_rows,
        }
        if not training.has_every_class:
            return sizes
        return sizes | {
            "training_f1": scores[TRAIN].weighted_f1,
            "test_f1": scores[TEST].weighted_f1,
        }

    records = map_concurrently(
        spark, train_and_evaluate, range(1, len(TRAINING_FOLDS) + 1)
    )
    return create_small_dataframe(
        spark,
        records,
        "n_folds int, n_train bigint, n_test bigint, training_f1 double, test_f1 double",
    )


def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much data leakage in a random 80/20 split inflates the classifier's score.

    Splitting by `review_id` can put duplicate texts, and reviews of the same hotel, in both train and test,
    so a model can memorize them instead of detecting deception. Splitting by `review` or `hotel` keeps each
    group in one split. Returns one row per `split_key`; a drop in F1 from the first row quantifies the leakage.
    """
    inputs = Inputs(spark, data_dir)
    keys = ("review_id", "review", "hotel")
    bags = inputs.stored_bags(
        inputs.labelled_reviews(
            *(random_split(key).alias(f"split_by_{key}") for key in keys)
        )
    )

    def evaluate_split_key(key: str) -> dict:
        split_bags = bags.selectExpr(
            "review_id", "terms", "label", f"split_by_{key} AS split"
        )
        training = TrainingSet.learn(split_bags, inputs.lexicon)
        return {
            "split_key": key,
            **_build_held_out_record(training, validate(training)),
        }

    return create_small_dataframe(
        spark,
        map_concurrently(spark, evaluate_split_key, keys),
        f"split_key string, {_HELD_OUT_SCHEMA}",
    )


def retrain_after_corrections(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train on the original and corrected versions of the review table to measure the impact of the corrections.

    Both models are tested on the corrected version's held-out fold, and neither trains on a review that
    a correction moved into that fold. Unchanged reviews are preprocessed once and shared by both.
    """
    inputs = Inputs(spark, data_dir)
    table = ReviewTable(work_folder(spark, "corrections", work_dir) / "reviews")
    table.create(inputs.table("reviews"))
    table.merge(inputs.table("review_changes"))

    def materialize_bags(reviews: DataFrame) -> DataFrame:
        eligible = repartition_if_small(
            reviews.filter(is_labelled() & in_folds(*FOLDS)), "review_id"
        )
        return inputs.stored_bags(
            eligible.select("review_id", "review", "label", "fold", "last_change_id")
        )

    corrected, replaced = map_concurrently(
        spark, materialize_bags, [table.read(), table.replaced()]
    )
    changed_test_ids = (
        corrected.filter(in_folds(TEST_FOLD))
        .filter("last_change_id IS NOT NULL")
        .select("review_id")
    )
    shared = corrected.filter(in_folds(TEST_FOLD) | col("last_change_id").isNull())
    restored = replaced.filter(in_folds(*TRAINING_FOLDS)).join(
        broadcast_if_small(changed_test_ids), "review_id", "left_anti"
    )
    versions = {"original": shared.unionByName(restored), "corrected": corrected}

    def train_and_evaluate(version: str) -> dict:
        training = TrainingSet.learn(
            split_folds(versions[version], TRAINING_FOLDS, [TEST_FOLD]), inputs.lexicon
        )
        return {
            "trained_on": version,
            **_build_held_out_record(training, validate(training)),
        }

    return create_small_dataframe(
        spark,
        map_concurrently(spark, train_and_evaluate, versions),
        f"trained_on string, {_HELD_OUT_SCHEMA}",
    )


def _compute_monthly_losses(
    bags: DataFrame, model: TermModel
) -> dict[int, tuple[int, float]]:
    """Return the post count and the model's mean log loss for each `month`."""
    scored = bags.select("month", "label", model.log_odds.alias("log_odds"))
    losses = scored.groupBy("month").agg(
        count("*"), avg(log_loss(col("log_odds"), col("label") == FAKE))
    )
    return {month: (n_posts, loss) for month, n_posts, loss in losses.collect()}


def monthly_retraining_backtest(
    spark: SparkSession,
    data_dir: str,
    reg_param: float = 0.001,
    work_dir: str | None = None,
) -> DataFrame:
    """Backtest monthly retraining of the current model against leaving it unchanged.

    Each month's refit uses only the posts and labels available before that month. Both models are
    evaluated by log loss on that month's posts, using the latest labels.
    `refit_loss` is null if a class is missing from the training data. No model is saved.
    """
    inputs = Inputs(spark, data_dir, work_dir)
    bags = inputs.stored_bags(
        inputs.labelled_posts(year_month("received_at").alias("month"))
    )
    featurizer = Featurizer(
        inputs.lexicon, Vocabulary.from_table(inputs.model.terms, order_by="term")
    )
    baseline_losses = _compute_monthly_losses(bags, inputs.model)

    def backtest_month(month: int) -> dict:
        prior_labels = inputs.table("feed_labels").filter(
            year_month("labelled_at") < month
        )
        prior_posts = label_posts(
            bags.filter(col("month") < month).drop("label"), prior_labels
        )
        training, (n_test, loss) = (
            TrainingSet.build(prior_posts.select("*", train_only_split()), featurizer),
            baseline_losses[month],
        )
        record = {
            "year": month // 100,
            "month": month % 100,
            "n_train": training.n_train,
            "n_test": n_test,
        }
        if training.has_every_class:
            refitted = training.fit(Settings.converged(reg_param)).to_term_model()
            _, record["refit_loss"] = _compute_monthly_losses(
                bags.filter(col("month") == month), refitted
            )[month]
        return record | {"saved_loss": loss}

    schema = "year int, month int, n_train bigint, n_test bigint, saved_loss double, refit_loss double"
    results = create_small_dataframe(
        spark, map_concurrently(spark, backtest_month, baseline_losses), schema
    )
    return results.selectExpr(
        "make_date(year, month, 1) AS test_month", *results.columns[2:]
    )
