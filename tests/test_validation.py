"""Tests that cross-validation reuses computation across folds and limits concurrent fits to available memory."""

import pytest
from pyspark.ml.classification import LogisticRegression

from candor.cluster import cache_bytes, map_concurrently, create_small_dataframe
from candor.functions.text import ASCII_CLEANUP_PATTERN, UNICODE_CLEANUP_PATTERN
from candor.operators import classifier, term_blocks
from candor.operators.classifier import Settings, TrainingSet
from candor.operators.features import Vocabulary
from candor.operators.lexicon import Lexicon
from candor.operators.term_stats import term_stats
from candor.operators.validation import Folds, split_folds
from candor.plans import experiments
from tests.helpers import collect_sorted_tuples

# Synthetic review texts, including control and non-ASCII characters.
TEXTS = [
    None,
    "",
    " \t ",
    "The ... AND, -- !!",
    " Rooms, rooms;ROOMS (room) don't _x_ 4.5 ",
    "rooms\x0bnoisy\x0csmall\r\nbed\x1cview\x85pool\xa0spa bar",
    "Café ΟΔΟΣ İstanbul 北京 🙂 a🙂b rooms",
    " ".join(f"w{n % 256}" for n in range(700)),
    " ".join(f"W{n}," for n in range(255)),
]


@pytest.fixture(scope="module")
def reviews(spark):
    records = (
        {
            "id": key,
            "review": TEXTS[key % 9],
            "label": ["fake", "real"][key % 2],
            "fold": [1, 2, 3, 7, None][key % 5],
        }
        for key in range(90)
    )
    return create_small_dataframe(
        spark, records, "id bigint, review string, label string, fold int"
    )


@pytest.fixture(scope="module")
def training(reviews, lexicon):
    return Folds.count(lexicon.term_bags(reviews), lexicon).hold_out(3)


def assert_matches_row_by_row(reviews, lexicon, train_folds, test_folds, vocab_size):
    folds = Folds.count_texts(reviews, lexicon)
    bags = lexicon.term_bags(reviews)
    assert collect_sorted_tuples(folds.stats) == collect_sorted_tuples(
        term_stats(bags.filter("fold BETWEEN 1 AND 5"), ["fold"])
    )
    actual = folds.split(train_folds, test_folds, vocab_size)
    expected = TrainingSet.learn(
        split_folds(bags, train_folds, test_folds), lexicon, vocab_size
    )
    assert actual.featurizer.vocabulary == expected.featurizer.vocabulary
    assert (
        actual.vectors.orderBy("id").collect()
        == expected.vectors.orderBy("id").collect()
    )
    assert (actual.fingerprint, actual.class_sizes) == (
        expected.fingerprint,
        expected.class_sizes,
    )


@pytest.mark.parametrize(
    ("cleanup", "block_size", "train", "size"),
    [
        (ASCII_CLEANUP_PATTERN, 10**6, [1, 2], 200),
        (UNICODE_CLEANUP_PATTERN, 5, [1, 2], 10**4),
        (ASCII_CLEANUP_PATTERN, 5, [4], 10),
    ],
    ids=["cut vocabulary", "small blocks", "no training rows"],
)
def test_block_vectorization_matches_row_by_row(
    reviews, lexicon, monkeypatch, cleanup, block_size, train, size
):
    monkeypatch.setattr(term_blocks, "TERMS_PER_BLOCK", block_size)
    assert_matches_row_by_row(
        reviews,
        Lexicon(lexicon.stop_words, lexicon.lemmas, cleanup),
        train,
        [3, 7],
        size,
    )


def test_block_vectorization_handles_zero_idf_terms_and_long_reviews(spark, lexicon):
    texts = ["room", "rooms room", "room " + " ".join(f"w{n}" for n in range(70_000))]
    records = (
        {"id": key, "review": text, "label": "fake", "fold": 1}
        for key, text in enumerate(texts)
    )
    reviews = create_small_dataframe(
        spark, records, "id bigint, review string, label string, fold int"
    )
    assert_matches_row_by_row(reviews, lexicon, [1], [], 70_001)


def test_blocks_respect_size_limit_and_preserve_all_reviews(
    reviews, lexicon, monkeypatch
):
    monkeypatch.setattr(term_blocks, "TERMS_PER_BLOCK", 700)
    blocks = term_blocks.build_blocks_from_text(
        reviews.filter("id % 9 = 7").coalesce(1), lexicon, "fold"
    )
    assert collect_sorted_tuples(blocks.selectExpr("size(documents)")) == [(1,)] * 10


def test_grid_search_does_not_vectorize_folds_row_by_row(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        Vocabulary,
        "vectorize",
        lambda *_: pytest.fail("a fold was vectorized row by row"),
    )
    assert experiments.grid_search(spark, awkward_dir, grid=[Settings(2)]).count() > 0


@pytest.mark.parametrize("side", ["train", "test"])
def test_filtering_by_split_prunes_partitions(training, side):
    assert (
        training.vectors.filter(f"split = '{side}'").rdd.getNumPartitions()
        < training.vectors.rdd.getNumPartitions()
    )


@pytest.mark.parametrize(("room", "at_once"), [(0.1, 1), (3, 2)])
def test_concurrent_fits_are_limited_by_available_memory(
    spark, training, monkeypatch, room, at_once
):
    original_fit = LogisticRegression.fit
    active_fits = []
    concurrency_counts = []

    def fit_and_track_concurrency(estimator, df):
        active_fits.append(estimator.uid)
        concurrency_counts.append(len(active_fits))
        model = original_fit(estimator, df)
        active_fits.remove(estimator.uid)
        return model

    assert (
        0
        < training.solver_bytes
        < cache_bytes(spark)
        < spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    )
    monkeypatch.setattr(LogisticRegression, "fit", fit_and_track_concurrency)
    monkeypatch.setattr(
        classifier, "cache_bytes", lambda _: room * training.solver_bytes
    )
    map_concurrently(spark, training.fit, [Settings(2)] * 4)
    assert (len(concurrency_counts), max(concurrency_counts)) == (4, at_once)


def test_solver_tasks_use_all_cores_and_scale_with_row_count(spark, training):
    def get_task_count(n_rows: int) -> int:
        return TrainingSet(
            training.featurizer, training.vectors, {"fake": n_rows}, "", 40 * n_rows
        ).solver_tasks

    assert (get_task_count(100), get_task_count(500_000)) == (
        1,
        spark.sparkContext.defaultParallelism,
    )
    assert 500 * 10**9 / get_task_count(10**9) == pytest.approx(
        classifier.MAX_BYTES_PER_SOLVER_TASK, rel=0.01
    )
