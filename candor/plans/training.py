"""Jobs that train a single classifier.

Unless stated otherwise, the model is an unregularized logistic regression, limited to 30
iterations, on L2-normalized TF-IDF vectors of the 10,000 most frequent training terms.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from candor.cluster import (
    map_concurrently,
    run_concurrently,
    create_small_dataframe,
    repartition_if_small,
)
from candor.functions.labels import (
    FAKE,
    FOLDS,
    LABELS,
    POLARITIES,
    REAL,
    TRAINING_FOLDS,
    in_folds,
    is_labelled,
)
from candor.functions.sampling import (
    SEED,
    TEST,
    TRAIN_FRACTION,
    train_only_split,
    random_split,
    split_by,
)
from candor.operators.classifier import UNREGULARIZED, Classifier, Settings, TrainingSet
from candor.operators.evaluation import evaluate
from candor.operators.features import Featurizer, Vocabulary
from candor.operators.feed import get_latest_verdicts
from candor.operators.portable import to_pipeline
from candor.operators.scoring import score_models
from candor.operators.term_stats import VOCABULARY_SIZE
from candor.plans.corpus import build_bronze_table
from candor.plans.features import FEATURE_CATEGORIES
from candor.plans.inputs import Inputs
from candor.sources.catalog import CorpusCatalog
from candor.sources.file_tree import read_tree
from candor.sources.run_log import RunLog
from candor.sources.versions import Versions
from candor.storage import Folder, materialize, work_folder

__all__ = [
    "train_review_classifier",
    "files_to_model_run",
    "train_from_table",
    "retrain_from_bronze",
    "reload_model_and_score",
    "export_portable_model",
    "train_with_categories",
    "four_class_classifier",
    "ridge_logistic_fit",
    "sparse_term_model",
    "class_weighted_fit",
    "refit_saved_model",
    "promote_better_model",
]

RUN_NAME = "logistic_regression"
TRIALS = (UNREGULARIZED, Settings(reg_param=0.1, threshold=0.6))
_PREDICTION_COLUMNS = ("review_id", "split", "label", "p_fake", "predicted_label")


def train_review_classifier(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_name: str = RUN_NAME,
    settings: Settings = UNREGULARIZED,
    vocabulary_size: int = VOCABULARY_SIZE,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Train the fake-review classifier on a split of the labelled reviews (80% by default) and score all of them.

    The parameters, `training_f1`, `test_f1` and the full model are written to the run log in `work_dir`.
    Rerunning with different parameters appends a new run.
    """
    inputs = Inputs(spark, data_dir)
    bags = inputs.stored_bags(
        inputs.labelled_reviews(random_split("review_id", train_share, seed))
    )
    training = TrainingSet.learn(bags, inputs.lexicon, vocabulary_size)
    run_log = RunLog(work_folder(spark, "classifier", work_dir) / "runs")
    _, classifier = run_log.train(
        run_name, training, settings, train_share=train_share, seed=seed
    )
    return classifier.score_vectors(training.vectors).select(*_PREDICTION_COLUMNS)


def _build_bronze_training_set(
    inputs: Inputs, bronze: DataFrame, vocabulary_size: int
) -> TrainingSet:
    reviews = repartition_if_small(bronze.filter(is_labelled()), "sno").select(
        "sno", "review", "label", random_split("sno")
    )
    return TrainingSet.learn(
        inputs.stored_bags(reviews), inputs.lexicon, vocabulary_size
    )


def files_to_model_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_name: str = RUN_NAME,
    corpus_dir: str | None = None,
    settings: Settings = UNREGULARIZED,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Ingest corpus files into the landing area, raw and bronze tables, then train, save and evaluate a model.

    Files are read from `corpus_dir` if set, otherwise from the `corpus_files` table. Returns the run's two
    logged metrics. The job is idempotent: rerunning on the same files reuses the logged run.
    """
    inputs = Inputs(spark, data_dir)
    job_folder = work_folder(spark, "files_to_model", work_dir)
    catalog = CorpusCatalog(job_folder)
    catalog.set_up(
        read_tree(Folder(spark, corpus_dir))
        if corpus_dir
        else inputs.table("corpus_files")
    )
    training = _build_bronze_training_set(
        inputs, catalog.bronze_reviews(), vocabulary_size
    )
    run_log = RunLog(job_folder / "runs")
    run, _ = run_log.train(run_name, training, settings)
    return run_log.metrics(run).select(
        "run_name", "metric", "value", "tp", "fp", "fn", "tn"
    )


def _run_trials(
    inputs: Inputs,
    table: str,
    run_log: RunLog,
    trials: Sequence[Settings],
    run_name: str,
    vocabulary_size: int,
) -> DataFrame:
    """Train and log one run per trial on shared features, and return the scores joined to the review text."""
    bronze = inputs.spark.table(table)
    training = _build_bronze_training_set(inputs, bronze, vocabulary_size)
    unique_trials = list(dict.fromkeys(trials))
    models = map_concurrently(
        inputs.spark,
        lambda settings: run_log.train(run_name, training, settings)[1],
        unique_trials,
    )
    scores = (
        models[unique_trials.index(settings)]
        .score_vectors(training.vectors)
        .withColumn("trial", lit(trial))
        for trial, settings in enumerate(trials, 1)
    )
    with_texts = reduce(DataFrame.unionByName, scores).join(
        bronze.select("sno", "review").hint("merge"), "sno"
    )
    return with_texts.select(
        "trial", "sno", "review", "label", "split", "p_fake", "predicted_label"
    )


def train_from_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    table: str | None = None,
    run_name: str = RUN_NAME,
    settings: Settings = UNREGULARIZED,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Train on an existing bronze table, log the run in `work_dir`, and score the table.

    `table` names any table with `sno`, `review` and `label` columns, and defaults to the bronze table written
    to `work_dir` by an earlier job. The only input tables read are the stop words and lemmas.
    """
    job_folder = work_folder(spark, "table_training", work_dir)
    if table is None:
        catalog = CorpusCatalog(job_folder)
        if not catalog.has_bronze():
            raise LookupError(
                f"{job_folder.path} holds no bronze table; name a table, or run build_bronze_table there"
            )
        catalog.bronze_reviews()
        table = catalog.bronze_name
    inputs = Inputs(spark, data_dir)
    run_log = RunLog(job_folder / "runs")
    return _run_trials(
        inputs, table, run_log, [settings], run_name, vocabulary_size
    ).drop("trial")


def retrain_from_bronze(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trials: Sequence[Settings] = TRIALS,
) -> DataFrame:
    """Build the bronze table if it does not exist in `work_dir`, then train on it with each trial's settings.

    Each trial's parameters, metrics and full model are logged alongside earlier runs.
    Returns one row per review and `trial` (numbered from 1). Use `train_from_table` to add another trial.
    """
    job_folder = work_folder(spark, "retraining", work_dir)
    build_bronze_table(spark, data_dir, job_folder.path)
    table = CorpusCatalog(job_folder).bronze_name
    run_log = RunLog(job_folder / "runs")
    return _run_trials(
        Inputs(spark, data_dir), table, run_log, trials, RUN_NAME, VOCABULARY_SIZE
    )


def reload_model_and_score(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train on all labelled reviews, save the model, reload it from storage, and score the feed.

    `p_before_save` is the in-memory model's score, used to verify that the save/load round trip is lossless.
    """
    inputs = Inputs(spark, data_dir)
    bags = inputs.stored_bags(inputs.labelled_reviews(train_only_split()))
    fitted = TrainingSet.learn(bags, inputs.lexicon).fit()
    loaded = Classifier.load(
        Versions(work_folder(spark, "saved_classifier", work_dir) / "model").replace(
            fitted.save
        )
    )

    scored_before_save = fitted.score(
        inputs.posts().withColumn("text", col("review")), "text"
    )
    return loaded.score(
        scored_before_save.selectExpr("post_id", "review", "p_fake AS p_before_save")
    )


def export_portable_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the current model as a standard `PipelineModel`, reload it, and score the reviews.

    The export includes the text stages and both dictionaries. It depends only on Spark and works in any Spark language.
    """
    inputs = Inputs(spark, data_dir, work_dir)
    job_folder = work_folder(spark, "portable_model", work_dir)
    pipeline = to_pipeline(inputs.model, inputs.lexicon)
    exported = Versions(job_folder / "portable_model").replace(
        lambda staging_dir: pipeline.save(staging_dir.path)
    )
    scored = PipelineModel.load(exported.path).transform(inputs.reviews())
    return scored.select(
        "review_id",
        "model_id",
        vector_to_array("probability")[1].alias("p_fake"),
        "predicted_label",
    )


def train_with_categories(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_name: str = "text_and_categories",
) -> DataFrame:
    """Train the classifier on text features plus one-hot encoded polarity and hotel.

    The category dictionaries are saved with the model. Null and unseen values are encoded as all zeros.
    """
    inputs = Inputs(spark, data_dir)
    bags = inputs.stored_bags(
        inputs.labelled_reviews(*FEATURE_CATEGORIES, random_split("review_id"))
    )
    training = TrainingSet.learn(
        bags, inputs.lexicon, category_columns=FEATURE_CATEGORIES
    )
    _, classifier = RunLog(
        work_folder(spark, "category_classifier", work_dir) / "runs"
    ).train(run_name, training)
    return classifier.score_vectors(training.vectors).select(*_PREDICTION_COLUMNS)


def four_class_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly predict polarity and the fake/real label on the held-out fold using multinomial regression."""
    inputs = Inputs(spark, data_dir)
    reviews = inputs.labelled_reviews("reviewpolarity", "fold")
    valid_reviews = reviews.filter(
        col("reviewpolarity").isin(*POLARITIES) & in_folds(*FOLDS)
    ).select(
        "review_id",
        "review",
        concat_ws("_", "reviewpolarity", "label").alias("label"),
        split_by(in_folds(*TRAINING_FOLDS)),
    )
    classes = [f"{polarity}_{label}" for polarity, label in product(POLARITIES, LABELS)]
    training = TrainingSet.learn(
        inputs.stored_bags(valid_reviews), inputs.lexicon, classes=classes
    )
    predictions = training.fit().classify_vectors(
        training.vectors.filter(col("split") == TEST)
    )
    return predictions.selectExpr(
        "review_id", "label AS true_class", "predicted_class", "confidence"
    )


def ridge_logistic_fit(
    spark: SparkSession, data_dir: str, reg_param: float = 0.001
) -> DataFrame:
    """Fit an L2-regularized classifier on the training folds to convergence, and score every review.

    The objective has a unique minimum, so the scores are reproducible across clusters. Returns an empty
    DataFrame if a class is missing from the training folds.
    """
    inputs = Inputs(spark, data_dir)
    reviews = inputs.reviews(
        "label", split_by(is_labelled() & in_folds(*TRAINING_FOLDS))
    )
    training = TrainingSet.learn(inputs.stored_bags(reviews), inputs.lexicon)
    if not training.has_every_class:
        return create_small_dataframe(spark, [], "review_id bigint, p_fake double")
    return (
        training.fit(Settings.converged(reg_param))
        .score_vectors(training.vectors)
        .select("review_id", "p_fake")
    )


def sparse_term_model(
    spark: SparkSession, data_dir: str, reg_param: float = 0.001
) -> DataFrame:
    """Fit an L1-regularized classifier to select a sparse set of terms that distinguish fake from real reviews.

    Positive coefficients indicate the fake class. `objective` is the mean log loss plus the penalty.
    """
    inputs = Inputs(spark, data_dir)
    bags = inputs.stored_bags(inputs.labelled_reviews(train_only_split()))
    training = TrainingSet.learn(bags, inputs.lexicon)
    if not training.has_every_class:
        return create_small_dataframe(
            spark,
            [],
            "term string, coefficient double, intercept double, objective double",
        )
    classifier = training.fit(Settings.converged(reg_param, l1_share=1.0))
    model = classifier.to_term_model()
    objective = classifier.regression.summary.objectiveHistory[-1]
    return model.terms.filter("coefficient <> 0").select(
        "term",
        "coefficient",
        lit(model.intercept).alias("intercept"),
        lit(objective).alias("objective"),
    )


def class_weighted_fit(
    spark: SparkSession, data_dir: str, reg_param: float = 0.001
) -> DataFrame:
    """Train on moderator labels with balanced class weights, with and without an intercept.

    Fake is the minority class, so an unweighted fit has low recall on it. Returns scores for all posts,
    labelled or not, for each value of `fit_intercept`, or an empty DataFrame if a class is missing.
    """
    inputs = Inputs(spark, data_dir)
    posts = inputs.posts().join(
        get_latest_verdicts(inputs.table("feed_labels")).hint("merge"),
        "post_id",
        "left",
    )
    training = TrainingSet.learn(
        inputs.stored_bags(posts.select("*", split_by(is_labelled()))), inputs.lexicon
    )
    if not training.has_every_class:
        return create_small_dataframe(
            spark, [], "fit_intercept boolean, post_id bigint, p_fake double"
        )
    fake_weight = training.class_sizes[REAL] / training.class_sizes[FAKE]

    def fit_and_score(fit_intercept: bool) -> DataFrame:
        settings = replace(
            Settings.converged(reg_param),
            fake_weight=fake_weight,
            fit_intercept=fit_intercept,
        )
        scored = training.fit(settings).score_vectors(training.vectors)
        return scored.select(
            lit(fit_intercept).alias("fit_intercept"), "post_id", "p_fake"
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, fit_and_score, (True, False))
    )


def refit_saved_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    reg_param: float = 0.001,
) -> DataFrame:
    """Refit the current model's coefficients on moderator labels, keeping its vocabulary and IDF weights.

    The result is saved under the next `model_id` in `work_dir` and becomes the current model for later jobs there.
    Returns its scores for the labelled posts. If a class is missing, saves nothing and returns an empty DataFrame.
    """
    inputs = Inputs(spark, data_dir, work_folder(spark, "refit", work_dir).path)
    bags, vocabulary = run_concurrently(
        spark,
        lambda: inputs.stored_bags(
            inputs.labelled_posts().select("*", train_only_split())
        ),
        lambda: Vocabulary.from_table(inputs.model.terms, order_by="term"),
    )
    training = TrainingSet.build(bags, Featurizer(inputs.lexicon, vocabulary))
    if not training.has_every_class:
        return create_small_dataframe(
            spark, [], "post_id bigint, label string, p_fake double"
        )
    classifier = training.fit(Settings.converged(reg_param))
    inputs.model_store.save_successor(classifier.to_term_model(), "refit_on_verdicts")
    return classifier.score_vectors(training.vectors).select(
        "post_id", "label", "p_fake"
    )


def promote_better_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    reg_param: float = 0.0001,
) -> DataFrame:
    """Train a candidate on the labelled reviews and promote it if its weighted F1 exceeds the current model's.

    Both are evaluated on moderator labels, which are held out from the candidate. A promoted candidate is
    saved under the next `model_id` in `work_dir`, where later jobs use it for scoring and as the baseline for new
    candidates. Returns one row per `role`; the candidate is omitted if a class is missing from the reviews.
    """
    inputs = Inputs(spark, data_dir, work_folder(spark, "promotion", work_dir).path)
    models = {"current": inputs.model}
    training = TrainingSet.learn(
        inputs.stored_bags(inputs.labelled_reviews(train_only_split())), inputs.lexicon
    )
    if training.has_every_class:
        models["candidate"] = training.fit(
            Settings.converged(reg_param)
        ).to_term_model()

    scored = materialize(score_models(inputs.labelled_posts(), inputs.lexicon, models))
    results = {
        role: evaluate(scored.withColumnRenamed(role, "p_fake"), models[role].threshold)
        for role in models
    }
    # max() returns the first entry on a tie, so the current model is kept.
    best_role = max(results, key=lambda role: results[role].weighted_f1 or 0.0)
    model_ids = {"current": models["current"].model_id}
    if best_role == "candidate":
        model_ids[best_role] = inputs.model_store.save_successor(
            models[best_role], RUN_NAME
        )

    records = (
        {
            "role": role,
            "model_id": model_ids.get(role),
            "in_service": role == best_role,
            **result._asdict(),
        }
        for role, result in results.items()
    )
    metrics_schema = "tp bigint, fp bigint, fn bigint, tn bigint, weighted_f1 double"
    return create_small_dataframe(
        spark,
        records,
        f"role string, model_id bigint, {metrics_schema}, in_service boolean",
    )
