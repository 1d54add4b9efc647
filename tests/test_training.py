"""Trained models have no reference SQL query, so they are validated with dense solvers, held-out data and reloads."""

from collections import defaultdict
from math import sqrt

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from candor.functions.sampling import train_only_split
from candor.operators.classifier import Classifier, Settings, TrainingSet
from candor.operators.evaluation import evaluate
from candor.plans import (
    corpus_sql,
    features_sql,
    moderation,
    quality,
    quality_sql,
    training,
)
from candor.plans.common_sql import (
    LABELLED,
    LABELLED_POSTS,
    POSTS,
    REVIEW_TERMS,
    WEIGHTS,
    terms,
    vocabulary,
)
from candor.plans.inputs import Inputs
from candor.sources.run_log import RunLog
from candor.sources.versions import Versions
from candor.streaming.moderation import routed_posts, stream_filter_feed
from tests.datasets import EDGE_CASE_TABLES, at, write_tables
from tests.helpers import (
    ReferenceLogisticRegression,
    f1_from_counts,
    get_file_mtimes,
    run_sql,
    collect_sorted_tuples,
    weighted_f1,
)


def build_reference_regression(
    data_dir: str, train_predicate: str
) -> ReferenceLogisticRegression:
    train_ids_sql = f"SELECT review_id FROM reviews WHERE {train_predicate}"
    return ReferenceLogisticRegression(
        data_dir,
        f"SELECT review_id AS id, (label = 'fake') IS TRUE AS y, ({train_predicate}) IS TRUE AS fitted FROM reviews",
        f"WITH {REVIEW_TERMS}, {vocabulary(train_ids_sql)}, {WEIGHTS} SELECT * FROM weights",
    )


def assert_equal_inputs_score_equally(scores: dict, inputs: dict) -> None:
    scores_by_input = defaultdict(set)
    for key, score in scores.items():
        scores_by_input[inputs[key]].add(score)
    assert len(scores_by_input) < len(scores)
    assert all(
        len(distinct_scores) == 1 for distinct_scores in scores_by_input.values()
    )


def test_classifier_meets_min_f1_and_logs_run_once(spark, medium_dir, folder):
    rows = training.train_review_classifier(spark, medium_dir, folder.path).collect()
    expected = run_sql(medium_dir, features_sql.TRAINING_SETS).to_pylist()
    assert sorted(row[:3] for row in rows) == sorted(
        (row["review_id"], row["split"], row["label"]) for row in expected
    )
    assert all(
        0 <= row.p_fake <= 1 and (row.p_fake > 0.5) == (row.predicted_label == "fake")
        for row in rows
    )
    scores = {row.review_id: row.p_fake for row in rows}
    assert_equal_inputs_score_equally(
        scores, {row["review_id"]: row["review"] for row in expected}
    )

    label_pairs = defaultdict(list)
    for row in rows:
        label_pairs[row.split].append((row.label, row.predicted_label))
    assert abs(len(label_pairs["test"]) - 0.2 * len(rows)) <= 2 * sqrt(len(rows))
    assert weighted_f1(label_pairs["test"]) >= 0.7
    assert collect_sorted_tuples(
        RunLog(folder / "runs").metrics().select("run_name", "metric", "value")
    ) == [
        (
            "logistic_regression",
            "test_f1",
            pytest.approx(weighted_f1(label_pairs["test"])),
        ),
        (
            "logistic_regression",
            "training_f1",
            pytest.approx(weighted_f1(label_pairs["train"])),
        ),
    ]

    mtimes_before = get_file_mtimes(folder.path)
    rerun_df = training.train_review_classifier(spark, medium_dir, folder.path)
    assert dict(collect_sorted_tuples(rerun_df.select("review_id", "p_fake"))) == scores
    assert get_file_mtimes(folder.path) == mtimes_before


def test_training_from_files_logs_metrics_and_is_idempotent(spark, medium_dir, folder):
    result = training.files_to_model_run(
        spark, medium_dir, folder.path, run_name="nightly"
    )
    test, train = sorted(result.collect(), key=lambda row: row.metric)
    labels = run_sql(medium_dir, corpus_sql.RAW_TABLE)["label"].to_pylist()
    assert [row[:2] for row in (test, train)] == [
        ("nightly", "test_f1"),
        ("nightly", "training_f1"),
    ]
    assert sum(test[3:]) + sum(train[3:]) == len(labels)
    assert test.tp + test.fn + train.tp + train.fn == labels.count("fake")
    assert abs(sum(test[3:]) - 0.2 * len(labels)) <= 2 * sqrt(len(labels))
    assert test.value == pytest.approx(f1_from_counts(*test[3:]))
    assert test.value >= 0.65

    assert collect_sorted_tuples(
        training.files_to_model_run(spark, medium_dir, folder.path, run_name="nightly")
    ) == collect_sorted_tuples(result)
    assert RunLog(folder / "runs").metrics().count() == 2


def test_reloaded_model_preserves_scores_and_agrees_with_moderator_labels(
    spark, medium_dir
):
    rows = training.reload_model_and_score(spark, medium_dir).collect()
    posts = run_sql(
        medium_dir, "SELECT DISTINCT post_id, review FROM review_feed"
    ).to_pydict()
    assert sorted(row.post_id for row in rows) == sorted(posts["post_id"])
    assert all(abs(row.p_fake - row.p_before_save) <= 1e-9 for row in rows)
    texts = dict(zip(posts["post_id"], posts["review"], strict=True))
    assert_equal_inputs_score_equally({row.post_id: row.p_fake for row in rows}, texts)

    predicted = {row.post_id: row.predicted_label for row in rows}
    labelled_posts = run_sql(medium_dir, features_sql.POSTS_WITH_LABELS).to_pylist()
    recalls = [
        np.mean(
            [
                predicted[post["post_id"]] == label
                for post in labelled_posts
                if post["label"] == label
            ]
        )
        for label in ("fake", "real")
    ]
    assert np.mean(recalls) >= 0.7


def test_categorical_features_are_used_and_saved_with_model(spark, medium_dir, folder):
    rows = training.train_with_categories(spark, medium_dir, folder.path).collect()
    assert len(rows) == run_sql(medium_dir, features_sql.TRAINING_SETS).num_rows
    assert (
        np.mean(
            [row.label == row.predicted_label for row in rows if row.split == "test"]
        )
        >= 0.7
    )

    run_log = RunLog(folder / "runs")
    loaded = run_log.load_model(run_log.metrics().first().run_id)
    assert list(loaded.featurizer.categories.n_values) == ["reviewpolarity", "hotel"]
    assert loaded.regression.coefficients.toArray()[
        len(loaded.featurizer.vocabulary.terms) :
    ].any()
    rescored_df = loaded.score(
        Inputs(spark, medium_dir).labelled_reviews("reviewpolarity", "hotel")
    )
    assert dict(collect_sorted_tuples(rescored_df.select("review_id", "p_fake"))) == {
        row.review_id: row.p_fake for row in rows
    }


def test_four_class_classifier_meets_min_accuracy(spark, medium_dir):
    rows = training.four_class_classifier(spark, medium_dir).collect()
    expected = run_sql(
        medium_dir,
        f"""SELECT review_id, reviewpolarity || '_' || label FROM reviews
            WHERE {LABELLED} AND reviewpolarity IN ('negative', 'positive') AND fold = 5""",
    )
    assert sorted(row[:2] for row in rows) == sorted(
        zip(*expected.to_pydict().values(), strict=True)
    )
    assert all(0.25 <= row.confidence <= 1 for row in rows)
    assert np.mean([row.true_class == row.predicted_class for row in rows]) >= 0.5


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_ridge_scores_match_reference_solver(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    reference = build_reference_regression(
        data_dir, f"{LABELLED} AND fold BETWEEN 1 AND 4"
    )
    expected = dict(
        zip(
            reference.ids,
            reference.probabilities(*reference.solve(l2=0.001)),
            strict=True,
        )
    )
    assert dict(
        collect_sorted_tuples(training.ridge_logistic_fit(spark, data_dir))
    ) == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_sparse_model_objective_matches_its_loss_and_reference_minimum(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    rows = training.sparse_term_model(spark, data_dir).collect()
    reference = build_reference_regression(data_dir, LABELLED)
    coefficients = {row.term: row.coefficient for row in rows}
    w = np.array([coefficients.get(term, 0.0) for term in reference.terms])
    assert np.count_nonzero(w) == len(rows) < len(reference.terms)
    assert rows[0].objective == pytest.approx(
        reference.loss(w, rows[0].intercept) + 0.001 * np.abs(w).sum(), rel=1e-9
    )

    best_w, best_b = reference.solve(l1=0.001)
    assert rows[0].objective == pytest.approx(
        reference.loss(best_w, best_b) + 0.001 * np.abs(best_w).sum(), rel=1e-4
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_refit_matches_reference_solver_and_becomes_current_model(
    spark, request, tables, folder
):
    data_dir = request.getfixturevalue(tables)
    reference = ReferenceLogisticRegression(
        data_dir,
        f"WITH {LABELLED_POSTS} SELECT post_id AS id, label = 'fake' AS y, true AS fitted FROM posts",
        f"""WITH {LABELLED_POSTS}, {terms("posts", "post_id")},
            vocabulary AS (
                SELECT *, NULL AS term_index FROM model_terms WHERE model_id = (SELECT max(model_id) FROM saved_models)
            ), {WEIGHTS} SELECT * FROM weights""",
    )
    expected = dict(
        zip(
            reference.ids,
            reference.probabilities(*reference.solve(l2=0.001)),
            strict=True,
        )
    )
    scores = dict(
        collect_sorted_tuples(
            training.refit_saved_model(spark, data_dir, folder.path).select(
                "post_id", "p_fake"
            )
        )
    )
    assert scores == pytest.approx(expected, rel=1e-3)

    inputs = Inputs(spark, data_dir)
    new_model, old_model = Inputs(spark, data_dir, folder.path).model_store.newest(2)
    assert (
        new_model.model_id - 1
        == old_model.model_id
        == inputs.model_store.current().model_id
    )
    assert collect_sorted_tuples(
        new_model.terms.select("term", "idf")
    ) == collect_sorted_tuples(old_model.terms.select("term", "idf"))
    rescored_df = new_model.score(inputs.labelled_posts(), inputs.lexicon).select(
        "post_id", "p_fake"
    )
    assert dict(collect_sorted_tuples(rescored_df)) == pytest.approx(scores)


@pytest.mark.parametrize(
    ("coefficient", "winner"), [(-1.0, "candidate"), (1.0, "current")]
)
def test_candidate_is_promoted_only_if_strictly_better(
    spark, tmp_path, folder, coefficient, winner
):
    examples = list(enumerate([("luxury", "fake"), ("noisy", "real")] * 3))
    tables = {
        "reviews": [(key, text, None, None, label) for key, (text, label) in examples],
        "review_feed": [
            (key, text, None, None, None, None, at("2024-01-01"))
            for key, (text, _) in examples
        ],
        "feed_labels": [(key, label, at("2024-01-02")) for key, (_, label) in examples],
        "model_terms": [(30, "luxury", 1.0, coefficient)],
    }
    inputs = Inputs(spark, write_tables(tmp_path / "data", EDGE_CASE_TABLES | tables))
    rows_by_role = {
        row.role: row
        for row in training.promote_better_model(
            spark, inputs.data_dir, folder.path
        ).collect()
    }
    current_f1 = run_sql(inputs.data_dir, quality_sql.F1_PER_CLASS)["weighted_f1"][
        0
    ].as_py()
    assert rows_by_role["current"].weighted_f1 == pytest.approx(current_f1)
    assert [role for role, row in rows_by_role.items() if row.in_service] == [winner]

    serving_model = Inputs(spark, inputs.data_dir, folder.path).model
    assert (
        serving_model.model_id
        == rows_by_role[winner].model_id
        == {"current": 30, "candidate": 31}[winner]
    )
    serving_metrics = evaluate(
        serving_model.score(inputs.labelled_posts(), inputs.lexicon)
    )
    assert serving_metrics.weighted_f1 == rows_by_role[winner].weighted_f1 == 1


def test_promoted_model_is_served_and_not_replaced_by_worse_candidate(
    spark, tmp_path, folder
):
    examples = list(
        enumerate(
            [
                ("luxury", "fake"),
                ("superb", "fake"),
                ("noisy", "real"),
                ("dirty", "real"),
            ]
            * 3
        )
    )
    reviews = [(key, text, None, None, label) for key, (text, label) in examples]
    tables = EDGE_CASE_TABLES | {
        "review_feed": [
            (key, text, None, None, None, None, at("2024-01-01"))
            for key, (text, _) in examples
        ],
        "feed_labels": [(key, label, at("2024-01-02")) for key, (_, label) in examples],
        "model_terms": [(30, "luxury", 1.0, -1.0)],
    }
    good_dir = write_tables(tmp_path / "good", tables | {"reviews": reviews})
    worse_dir = write_tables(
        tmp_path / "worse",
        tables | {"reviews": [row for row in reviews if row[1] != "superb"]},
    )
    _, original = collect_sorted_tuples(
        training.promote_better_model(spark, good_dir, folder.path).select(
            "role", "weighted_f1"
        )
    )
    candidate, current = sorted(
        training.promote_better_model(spark, worse_dir, folder.path).collect()
    )
    assert original[1] < candidate.weighted_f1 < current.weighted_f1 == 1
    assert (current.model_id, current.in_service, candidate.in_service) == (
        31,
        True,
        False,
    )

    moderation.filter_review_feed(spark, good_dir, folder.path)
    stream_filter_feed(spark, good_dir, folder.path)
    batch_flagged_df = (
        Versions(folder / "routed_posts").current() / "route=flagged"
    ).read()
    for flagged_df in (batch_flagged_df, routed_posts(folder, "flagged")):
        assert collect_sorted_tuples(
            flagged_df.select("review", "model_id").distinct()
        ) == [("luxury", 31), ("superb", 31)]
    assert (
        quality.weighted_f1_report(spark, good_dir, folder.path).first().weighted_f1
        == 1
    )


def test_tuned_threshold_matches_sweep_and_is_reused_without_labels(
    spark, medium_dir, folder, tmp_path
):
    tuned_df = moderation.tune_threshold_and_filter(
        spark, medium_dir, folder.path, max_false_alarms=0.02
    )
    ((threshold_pct, tp, fp),) = collect_sorted_tuples(
        tuned_df.select("threshold_pct", "tp", "fp").distinct()
    )
    sweep = {
        row.threshold_pct: row
        for row in quality.threshold_sweep(spark, medium_dir).collect()
    }
    assert threshold_pct != 50 and (tp, fp) == sweep[threshold_pct][1:3]
    assert fp <= 0.02 * (fp + sweep[threshold_pct].tn) < sweep[threshold_pct - 1].fp
    assert quality.weighted_f1_report(spark, medium_dir, folder.path).first()[2:4] == (
        tp,
        fp,
    )

    for name in ("review_feed", "stop_words", "lemmas", "saved_models", "model_terms"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{medium_dir}/{name}.parquet")
    rerun_df = moderation.filter_review_feed(spark, str(tmp_path), folder.path)
    assert collect_sorted_tuples(rerun_df) == collect_sorted_tuples(
        tuned_df.select(*rerun_df.columns)
    )


def test_retraining_needs_only_bronze_table_and_preserves_trial_thresholds(
    spark, medium_dir, folder, tmp_path
):
    with pytest.raises(LookupError, match="no bronze table"):
        training.train_from_table(spark, medium_dir, folder.path)
    trials_df = training.retrain_from_bronze(spark, medium_dir, folder.path)
    raw_table = run_sql(medium_dir, corpus_sql.RAW_TABLE)
    first_trial, second_trial = (
        sorted(trials_df.filter(f"trial = {trial}").collect()) for trial in (1, 2)
    )
    assert [row[1:5] for row in first_trial] == [row[1:5] for row in second_trial]
    assert [row.sno for row in first_trial] == list(range(1, raw_table.num_rows + 1))
    assert sorted(row.review for row in first_trial) == sorted(
        raw_table["review"].to_pylist()
    )
    for trial, threshold in ((first_trial, 0.5), (second_trial, 0.6)):
        assert all(
            (row.predicted_label == "fake") == (row.p_fake > threshold) for row in trial
        )
        assert (
            np.mean(
                [
                    row.label == row.predicted_label
                    for row in trial
                    if row.split == "test"
                ]
            )
            >= 0.65
        )

    run_log = RunLog(folder / "runs")
    logged_metric = (
        run_log.metrics()
        .filter("metric = 'test_f1' AND params.threshold = '0.6'")
        .first()
    )
    assert logged_metric.value == pytest.approx(
        weighted_f1(
            (r.label, r.predicted_label) for r in second_trial if r.split == "test"
        )
    )
    assert run_log.load_model(logged_metric.run_id).threshold == 0.6

    for name in ("stop_words", "lemmas"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{medium_dir}/{name}.parquet")
    mtimes_before = get_file_mtimes(folder.path)
    third_trial_df = training.train_from_table(
        spark, str(tmp_path), folder.path, settings=Settings(max_iter=3)
    )
    assert [row[:4] for row in sorted(third_trial_df.collect())] == [
        row[1:5] for row in first_trial
    ]
    assert run_log.metrics().count() == 6
    assert all(
        "/runs/" in file
        for file, _ in get_file_mtimes(folder.path).items() ^ mtimes_before.items()
    )


def test_exported_model_has_only_builtin_stages_and_scores_raw_text(
    spark, awkward_dir, folder
):
    Inputs(spark, awkward_dir, folder.path).model_store.save_threshold(30, 0.9)
    training.export_portable_model(spark, awkward_dir, folder.path)
    loaded = PipelineModel.load(Versions(folder / "portable_model").current().path)
    assert all(
        type(stage).__module__.startswith("pyspark.ml.") for stage in loaded.stages
    )
    scored_df = loaded.transform(
        spark.createDataFrame(
            [("The AMAZING!",), ("superb",), (None,)], "review string"
        )
    )
    assert scored_df.columns == [
        "review",
        "probability",
        "prediction",
        "predicted_label",
        "model_id",
    ]
    actual = [(row.probability[1], row.predicted_label) for row in scored_df.collect()]
    assert actual == [
        (pytest.approx(0.952574), "fake"),
        (pytest.approx(0.880797), "real"),
        (0.5, "real"),
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_class_weighted_fit_matches_reference_solver_with_and_without_intercept(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    labelled_cte = f"judged AS (WITH {LABELLED_POSTS} SELECT * FROM posts)"
    reference = ReferenceLogisticRegression(
        data_dir,
        f"""WITH {labelled_cte}, {POSTS}
            SELECT post_id AS id, (label = 'fake') IS TRUE AS y,
                (label IS NOT NULL)::INTEGER / count(*) OVER (PARTITION BY label) AS fitted
            FROM posts LEFT JOIN judged USING (post_id)""",
        f"""WITH {labelled_cte}, {POSTS}, {terms("posts", "post_id")}, {vocabulary("SELECT post_id FROM judged")}, {WEIGHTS}
            SELECT * FROM weights""",
    )
    expected = {
        (fit_intercept, key): p_fake
        for fit_intercept in (True, False)
        for solution in [reference.solve(l2=0.001, fit_intercept=fit_intercept)]
        for key, p_fake in zip(
            reference.ids, reference.probabilities(*solution), strict=True
        )
    }
    actual = {
        row[:2]: row.p_fake
        for row in training.class_weighted_fit(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, rel=3e-3)


def test_ridge_converges_in_few_iterations_despite_skewed_term_frequencies(
    spark, medium_dir
):
    inputs = Inputs(spark, medium_dir)
    training_set = TrainingSet.learn(
        inputs.stored_bags(inputs.labelled_reviews(train_only_split())), inputs.lexicon
    )
    assert (
        training_set.fit(Settings.converged(0.001)).regression.summary.totalIterations
        <= 25
    )


@pytest.mark.parametrize("commoner", ["fake", "real"])
def test_no_test_set_leakage_with_either_majority_class(spark, lexicon, commoner):
    texts = {"fake": "amazing luxury room", "real": "small noisy room"}
    rows = [
        (key, texts[label], label, "train")
        for key, label in enumerate(["fake", "real", commoner] * 3)
    ]
    rows += [
        (20, "luxury unseen", "real", "test"),
        (21, "noisy unseen", "fake", "test"),
    ]
    bags = lexicon.term_bags(
        spark.createDataFrame(
            rows, "id long, review string, label string, split string"
        )
    )
    training_set = TrainingSet.learn(bags, lexicon)
    classifier = training_set.fit()
    assert "unseen" not in classifier.featurizer.vocabulary.terms
    assert classifier.labels[0] == commoner
    predictions_df = (
        classifier.score_vectors(training_set.vectors)
        .filter("split = 'test'")
        .select("id", "predicted_label")
    )
    assert collect_sorted_tuples(predictions_df) == [(20, "fake"), (21, "real")]
    assert (
        classifier.to_term_model().terms.filter("term = 'luxury'").first().coefficient
        > 0
    )


def test_single_class_input_yields_constant_model_or_empty_result(
    spark, tmp_path, folder
):
    reviews = [
        (key, "nice rooms", "positive", "web", "fake", "alder", key % 5 + 1)
        for key in range(10)
    ]
    fake_only_tables = {
        "reviews": reviews,
        "feed_labels": EDGE_CASE_TABLES["feed_labels"][:2],
    }
    data_dir = write_tables(tmp_path / "data", EDGE_CASE_TABLES | fake_only_tables)
    scores_df = training.reload_model_and_score(spark, data_dir, folder.path)
    assert collect_sorted_tuples(scores_df.drop("post_id").distinct()) == [
        (1.0, 1.0, "fake")
    ]
    with pytest.raises(ValueError, match="fake and real"):
        Classifier.load(folder / "model" / "v000000").to_term_model()
    for job in (
        training.ridge_logistic_fit,
        training.sparse_term_model,
        training.refit_saved_model,
    ):
        assert job(spark, data_dir).count() == 0


def test_texts_without_terms_are_scored_by_class_priors(spark, tmp_path):
    reviews = [
        (key, "the ... and", None, None, "fake" if key < 2 else "real", None, 1)
        for key in range(8)
    ]
    data_dir = write_tables(tmp_path, EDGE_CASE_TABLES | {"reviews": reviews})
    assert [
        row.p_fake for row in training.ridge_logistic_fit(spark, data_dir).collect()
    ] == pytest.approx([0.25] * 8)


@pytest.mark.parametrize(
    "job", [training.train_review_classifier, training.train_with_categories]
)
def test_all_edge_case_reviews_are_scored(spark, awkward_dir, job):
    rows = job(spark, awkward_dir).collect()
    expected = run_sql(awkward_dir, features_sql.TRAINING_SETS)["review_id"].to_pylist()
    assert sorted(row.review_id for row in rows) == sorted(expected)
    assert all(0 <= row.p_fake <= 1 for row in rows)


@pytest.mark.parametrize(
    "name", [name for name in training.__all__ if name != "train_from_table"]
)
def test_training_jobs_handle_empty_tables(spark, empty_dir, name):
    expected_row_counts = {"files_to_model_run": 2, "promote_better_model": 1}
    assert getattr(training, name)(spark, empty_dir).count() == expected_row_counts.get(
        name, 0
    )
