from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from candor.cluster import MAX_CONCURRENT_JOBS
from candor.operators.classifier import Settings, TrainingSet
from candor.operators.features import Vocabulary
from candor.operators.search import DIMENSIONS, SearchSpace, propose_candidates
from candor.operators.validation import Folds
from candor.plans import experiments
from candor.plans.common_sql import (
    CORRECTED_REVIEWS,
    LABELLED,
    LABELLED_POSTS,
    WEIGHTS,
    terms,
)
from candor.plans.inputs import Inputs
from candor.plans.training import train_review_classifier, train_with_categories
from candor.sources.run_log import RunLog
from tests.datasets import EDGE_CASE_TABLES, at, write_tables
from tests.helpers import (
    ReferenceLogisticRegression,
    f1_from_counts,
    get_file_mtimes,
    run_sql,
    collect_sorted_tuples,
)


def count_reviews(data_dir: str, condition: str) -> int:
    return run_sql(
        data_dir, f"SELECT review_id FROM reviews WHERE {LABELLED} AND {condition}"
    ).num_rows


def assert_held_out_row(
    row, data_dir: str, train_filter: str, test_filter: str
) -> None:
    assert row.n_train == count_reviews(data_dir, train_filter)
    assert row.n_test == count_reviews(data_dir, test_filter)
    assert row.n_test_fake == count_reviews(
        data_dir, f"{test_filter} AND label = 'fake'"
    )
    fn = row.n_test_fake - row.tp
    tn = row.n_test - row.n_test_fake - row.fp
    assert row.weighted_f1 == pytest.approx(f1_from_counts(row.tp, row.fp, fn, tn))


def test_interrupted_experiment_resumes_only_missing_trials(
    spark, medium_dir, folder, monkeypatch
):
    original_fit = TrainingSet.fit

    def fail_longest_trial(training_set, settings):
        if settings.max_iter == 30:
            raise InterruptedError
        return original_fit(training_set, settings)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TrainingSet, "fit", fail_longest_trial)
        experiments.log_training_trials(spark, medium_dir, folder.path)
    run_log = RunLog(folder / "runs")
    mtimes_before = get_file_mtimes(folder.path)
    assert run_log.metrics().count() == 4

    rows = experiments.log_training_trials(spark, medium_dir, folder.path).collect()
    assert get_file_mtimes(folder.path).items() > mtimes_before.items()
    assert run_log.metrics().count() == 6
    sizes = {
        "training_f1": count_reviews(medium_dir, "fold BETWEEN 1 AND 4"),
        "test_f1": count_reviews(medium_dir, "fold = 5"),
    }
    assert {(row.max_iter, row.metric, row.n_rows) for row in rows} == {
        (max_iter, *size) for max_iter in (5, 15, 30) for size in sizes.items()
    }
    assert min(row.value for row in rows) >= 0.7
    max_iter_by_run = {row.run_id: row.max_iter for row in rows}
    assert len(max_iter_by_run) == 3
    assert {
        run_id: run_log.load_model(run_id).regression.getMaxIter()
        for run_id in max_iter_by_run
    } == max_iter_by_run


def test_new_parameters_add_runs_and_best_run_scores_feed(spark, medium_dir, folder):
    train_review_classifier(
        spark, medium_dir, folder.path, "wide", Settings(max_iter=10, reg_param=0.1)
    )
    train_review_classifier(
        spark,
        medium_dir,
        folder.path,
        "narrow",
        Settings(max_iter=2),
        vocabulary_size=3,
    )
    run_log = RunLog(folder / "runs")
    wide, narrow = (
        run_log.metrics().filter("metric = 'test_f1'").orderBy("recorded_at").collect()
    )
    assert (wide.params["reg_param"], narrow.params["n_terms"]) == ("0.1", "3")
    assert wide.value > narrow.value

    mtimes_before = get_file_mtimes(folder.path)
    expected = collect_sorted_tuples(
        run_log.load_model(wide.run_id).score(Inputs(spark, medium_dir).posts())
    )
    scored_df = experiments.score_feed_with_best_run(spark, medium_dir, folder.path)
    assert collect_sorted_tuples(scored_df) == [(*row, wide.run_id) for row in expected]
    assert get_file_mtimes(folder.path) == mtimes_before


def test_scoring_without_logged_model_runs_trials_and_scores_all_edge_case_posts(
    spark, awkward_dir, folder
):
    rows = experiments.score_feed_with_best_run(
        spark, awkward_dir, folder.path
    ).collect()
    assert sorted(row.post_id for row in rows) == sorted(
        {post[0] for post in EDGE_CASE_TABLES["review_feed"]}
    )
    assert all(0 <= row.p_fake <= 1 for row in rows)
    assert RunLog(folder / "runs").metrics().count() == 6


def test_best_run_reads_categorical_features_from_feed(spark, awkward_dir, folder):
    train_with_categories(spark, awkward_dir, folder.path)
    run_log = RunLog(folder / "runs")
    posts_df = Inputs(spark, awkward_dir).posts("reviewpolarity", "hotel")
    expected_df = (
        run_log.load_model(*run_log.model_run_ids())
        .score(posts_df)
        .select("post_id", "p_fake")
    )
    scored_df = experiments.score_feed_with_best_run(spark, awkward_dir, folder.path)
    assert collect_sorted_tuples(
        scored_df.select("post_id", "p_fake")
    ) == collect_sorted_tuples(expected_df)


def test_vocabulary_from_summed_fold_counts_matches_direct_fit(spark, medium_dir):
    inputs = Inputs(spark, medium_dir)
    bags = inputs.stored_bags(inputs.labelled_reviews("fold"))
    assert Folds.count(bags, inputs.lexicon).vocabulary([1, 3, 4]) == Vocabulary.fit(
        bags.filter("fold IN (1, 3, 4)")
    )


def test_cross_validation_holds_out_each_fold(spark, medium_dir):
    rows = experiments.fold_cross_validation(spark, medium_dir).collect()
    assert sorted(row.fold for row in rows) == [1, 2, 3, 4, 5]
    for row in rows:
        assert_held_out_row(
            row,
            medium_dir,
            f"fold BETWEEN 1 AND 5 AND fold <> {row.fold}",
            f"fold = {row.fold}",
        )
        assert row.weighted_f1 >= 0.7
        assert row.mean_f1 == pytest.approx(
            fmean(fold_row.weighted_f1 for fold_row in rows)
        )


def test_grid_search_saves_model_with_best_mean_f1(spark, medium_dir, folder):
    result = experiments.grid_search(spark, medium_dir, folder.path)
    rows = result.collect()
    fold_sizes = {
        fold: count_reviews(medium_dir, f"fold = {fold}") for fold in range(1, 6)
    }
    assert sorted(row[:3] for row in rows) == [
        (n, *size) for n in range(1, 5) for size in fold_sizes.items()
    ]
    mean_f1s = {
        setting: fmean(row.weighted_f1 for row in rows if row.setting == setting)
        for setting in range(1, 5)
    }
    best_setting = max(mean_f1s, key=mean_f1s.get)
    assert all(row.mean_f1 == pytest.approx(mean_f1s[row.setting]) for row in rows)
    assert all(row.is_best == (row.setting == best_setting) for row in rows)
    assert mean_f1s[best_setting] >= 0.75

    run_log = RunLog(folder / "runs")
    assert run_log.metrics().filter("run_name = 'grid_search'").count() == 20
    refit = (
        run_log.metrics()
        .filter("run_name = 'grid_search_best' AND metric = 'training_f1'")
        .first()
    )
    assert refit.n_rows == sum(fold_sizes.values())
    model = run_log.load_model(refit.run_id).regression
    best_params = experiments.GRID[best_setting - 1]
    assert (model.getRegParam(), model.getElasticNetParam()) == (
        best_params.reg_param,
        best_params.l1_share,
    )

    mtimes_before = get_file_mtimes(folder.path)
    assert collect_sorted_tuples(
        experiments.grid_search(spark, medium_dir, folder.path)
    ) == collect_sorted_tuples(result)
    assert get_file_mtimes(folder.path) == mtimes_before

    assert run_log.metrics().filter(
        "metric = 'validation_f1'"
    ).first().value == pytest.approx(mean_f1s[best_setting])
    train_review_classifier(spark, medium_dir, folder.path, "narrow", vocabulary_size=3)
    assert (
        experiments.score_feed_with_best_run(spark, medium_dir, folder.path)
        .first()
        .run_id
        == refit.run_id
    )


def test_large_grid_limits_concurrent_fits_and_runs_folds_sequentially(
    spark, awkward_dir, monkeypatch
):
    fit = LogisticRegression.fit
    hold_out = Folds.hold_out
    running = []
    counts = {"fit": [], "fold": []}

    def counting_fit(estimator, df):
        running.append(estimator.uid)
        counts["fit"].append(len(running))
        model = fit(estimator, df)
        running.remove(estimator.uid)
        return model

    monkeypatch.setattr(LogisticRegression, "fit", counting_fit)
    monkeypatch.setattr(
        Folds,
        "hold_out",
        lambda *args: counts["fold"].append(len(running)) or hold_out(*args),
    )
    experiments.grid_search(
        spark,
        awkward_dir,
        grid=[Settings(2, n / 100) for n in range(MAX_CONCURRENT_JOBS + 2)],
    )
    assert 1 < max(counts["fit"]) <= MAX_CONCURRENT_JOBS and set(counts["fold"]) == {0}


def test_backtest_matches_dense_refit_on_labels_known_before_each_month(
    spark, medium_dir
):
    latest_model = "model_id = (SELECT max(model_id) FROM saved_models)"
    weights_sql = f"""WITH {LABELLED_POSTS}, {terms("posts", "post_id")},
        vocabulary AS (SELECT *, NULL AS term_index FROM model_terms WHERE {latest_model}), {WEIGHTS} FROM weights"""
    model = run_sql(
        medium_dir,
        f"FROM model_terms JOIN saved_models USING (model_id) WHERE {latest_model}",
    ).to_pydict()
    coefficients = dict(zip(model["term"], model["coefficient"], strict=True))

    rows = sorted(experiments.monthly_retraining_backtest(spark, medium_dir).collect())
    assert (rows[0].n_train, rows[0].refit_loss) == (0, None) and len(rows) > 3
    for row in rows[1::2]:
        cutoff = f"DATE '{row.test_month}'"
        as_of_cte = LABELLED_POSTS.replace("WHERE", f"WHERE labelled_at < {cutoff} AND")
        train, test = (
            ReferenceLogisticRegression(
                medium_dir,
                f"WITH earlier AS (WITH {as_of_cte} FROM posts), {LABELLED_POSTS} {split_sql}",
                weights_sql,
            )
            for split_sql in (
                f"""SELECT post_id AS id, (earlier.label = 'fake') IS TRUE AS y,
                    (earlier.received_at < {cutoff}) IS TRUE AS fitted FROM posts LEFT JOIN earlier USING (post_id)""",
                f"SELECT post_id id, label = 'fake' y, date_trunc('month', received_at) = {cutoff} fitted FROM posts",
            )
        )
        assert (row.n_train, row.n_test) == (train.fitted.sum(), test.fitted.sum())
        saved_params = (
            np.array([coefficients[term] for term in test.terms]),
            model["intercept"][0],
        )
        assert row.saved_loss == pytest.approx(test.loss(*saved_params))
        assert row.refit_loss == pytest.approx(
            test.loss(*train.solve(l2=0.001)), rel=1e-3
        )


def test_grid_search_picks_first_setting_on_tie(spark, awkward_dir):
    # Both L1 penalties are strong enough to zero every coefficient, leaving intercept-only models.
    grid = [
        Settings(reg_param=100.0, l1_share=1.0),
        Settings(reg_param=200.0, l1_share=1.0),
    ]
    result = experiments.grid_search(spark, awkward_dir, grid=grid)
    assert collect_sorted_tuples(result.select("setting", "is_best").distinct()) == [
        (1, True),
        (2, False),
    ]


def test_adaptive_search_saves_best_model_that_generalizes_to_test_fold(
    spark, medium_dir, folder
):
    result = experiments.adaptive_parameter_search(
        spark, medium_dir, folder.path, waves=2, trials_per_wave=3
    )
    rows = result.collect()
    assert [(row.trial, row.wave) for row in rows] == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 2),
        (6, 2),
    ]
    (best,) = (row for row in rows if row.is_best)
    assert best.validation_f1 == max(row.validation_f1 for row in rows)
    assert best.test_f1 >= 0.75
    model = RunLog(folder / "runs").load_model(best.model_run_id)
    assert (model.regression.getRegParam(), model.regression.getMaxIter()) == (
        best.reg_param,
        best.max_iter,
    )
    assert len(model.featurizer.vocabulary.terms) <= best.vocab_size

    mtimes_before = get_file_mtimes(folder.path)
    rerun_result = experiments.adaptive_parameter_search(
        spark, medium_dir, folder.path, waves=2, trials_per_wave=3
    )
    assert collect_sorted_tuples(rerun_result) == collect_sorted_tuples(result)
    assert get_file_mtimes(folder.path) == mtimes_before


def test_adaptive_search_outperforms_random_search():
    def find_best_score(seed: int, adaptive: bool) -> float:
        rng = np.random.default_rng(seed)
        points = []
        scores = []
        for _ in range(5):
            candidates = (
                propose_candidates(points, scores, 4, rng)
                if adaptive
                else rng.random((4, DIMENSIONS))
            )
            points.extend(candidates)
            scores.extend(-((candidates - [0.8, 0.2, 0.7, 0.3]) ** 2).sum(axis=1))
        return max(scores)

    adaptive_error, random_error = (
        -fmean(find_best_score(seed, adaptive) for seed in range(30))
        for adaptive in (True, False)
    )
    assert adaptive_error < random_error / 2


def test_search_space_spans_its_bounds():
    assert SearchSpace().at([0, 0, 0, 0]) == (1_000, Settings(10, 0.001, 0.0))
    assert SearchSpace().at([1, 1, 1, 1]) == (20_000, Settings(40, 1.0, 1.0))


def test_cross_polarity_transfer_evaluates_all_train_test_pairs(spark, medium_dir):
    rows = experiments.cross_polarity_transfer(spark, medium_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 4
    for row in rows:
        train_filter = (
            f"fold BETWEEN 1 AND 4 AND reviewpolarity = '{row.train_polarity}'"
        )
        assert_held_out_row(
            row,
            medium_dir,
            train_filter,
            f"fold = 5 AND reviewpolarity = '{row.test_polarity}'",
        )
        assert row.weighted_f1 >= 0.65 or row.train_polarity != row.test_polarity


def test_splitting_by_hotel_detects_group_leakage(spark, tmp_path):
    # Synthetic reviews where the hotel name is the only signal; each hotel has a single class.
    reviews = [
        (
            key,
            f"inn{key % 60} visit{key}",
            None,
            None,
            "fake" if key % 2 else "real",
            f"inn{key % 60}",
        )
        for key in range(600)
    ]
    result = experiments.split_leakage_check(
        spark, write_tables(tmp_path, {"reviews": reviews})
    )
    rows_by_split = {row.split_key: row for row in result.collect()}
    assert all(row.n_train + row.n_test == 600 for row in rows_by_split.values())
    assert rows_by_split["hotel"].n_test % 10 == 0
    assert (
        rows_by_split["review_id"].weighted_f1
        == rows_by_split["review"].weighted_f1
        == 1
    )
    assert rows_by_split["hotel"].weighted_f1 < 0.7


def test_corrected_labels_improve_f1_and_review_moved_to_test_fold_is_excluded_from_training(
    spark, tmp_path
):
    # Synthetic reviews. The training fold starts with flipped labels, which the upserts correct.
    texts = ("luxury", "noisy")
    correct = ("fake", "real")
    flipped = ("real", "fake")
    reviews = [
        (key, texts[key % 2], None, None, flipped[key % 2], None, 1) for key in range(8)
    ]
    reviews += [
        (key, texts[key % 2], None, None, correct[key % 2], None, 5) for key in (8, 9)
    ]
    changes = [
        (
            key,
            key,
            "upsert",
            at("2024-01-01"),
            texts[key % 2],
            None,
            None,
            correct[key % 2],
            None,
            1 if key else 5,
        )
        for key in range(7)
    ]
    tables = {
        "reviews": reviews,
        "review_changes": [*changes, (7, 7, "delete", at("2024-01-01"))],
    }
    result = experiments.retrain_after_corrections(
        spark, write_tables(tmp_path, tables)
    )
    assert collect_sorted_tuples(
        result.select("trained_on", "n_train", "n_test", "weighted_f1")
    ) == [
        ("corrected", 6, 3, 1.0),
        ("original", 7, 3, 0.0),
    ]


def test_both_models_use_corrected_test_fold_on_edge_case_tables(spark, awkward_dir):
    corrected, original = sorted(
        experiments.retrain_after_corrections(spark, awkward_dir).collect()
    )
    folds = run_sql(
        awkward_dir,
        f"WITH {CORRECTED_REVIEWS} SELECT fold FROM corrected WHERE {LABELLED}",
    ).to_pydict()
    assert corrected.n_test == original.n_test == folds["fold"].count(5)
    assert corrected.n_train == sum(fold in (1, 2, 3, 4) for fold in folds["fold"])
    assert original.n_train == count_reviews(awkward_dir, "fold BETWEEN 1 AND 4")


def test_learning_curve_adds_one_training_fold_per_step(spark, medium_dir):
    rows = experiments.learning_curve(spark, medium_dir).collect()
    assert sorted(row.n_folds for row in rows) == [1, 2, 3, 4]
    for row in rows:
        assert row.n_train == count_reviews(
            medium_dir, f"fold BETWEEN 1 AND {row.n_folds}"
        )
        assert row.n_test == count_reviews(medium_dir, "fold = 5")
        assert row.n_train < 1000 or (row.training_f1 >= 0.8 and row.test_f1 >= 0.7)


@pytest.mark.parametrize(
    ("job", "n_rows", "score"),
    [
        (experiments.log_training_trials, 6, "value"),
        (experiments.score_feed_with_best_run, 0, "p_fake"),
        (experiments.fold_cross_validation, 0, "weighted_f1"),
        (experiments.grid_search, 0, "weighted_f1"),
        (experiments.adaptive_parameter_search, 12, "validation_f1"),
        (experiments.cross_polarity_transfer, 4, "weighted_f1"),
        (experiments.learning_curve, 4, "test_f1"),
        (experiments.split_leakage_check, 3, "weighted_f1"),
        (experiments.retrain_after_corrections, 2, "weighted_f1"),
    ],
)
def test_empty_input_produces_no_scores(spark, empty_dir, job, n_rows, score):
    assert (
        collect_sorted_tuples(job(spark, empty_dir).select(score)) == [(None,)] * n_rows
    )
