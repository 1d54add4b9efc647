"""Check reports against hand-computed results on small tables. All review texts are synthetic."""

from datetime import timedelta
from math import exp, log, sqrt

import pytest

from candor.operators.lexicon import Lexicon
from candor.plans import audits, moderation, quality, text, vocabulary
from candor.plans.inputs import Inputs
from tests.datasets import EDGE_CASE_TABLES, at, write_tables
from tests.helpers import collect_sorted_tuples

REVIEWS = [
    (1, "spa spa view", "positive", "gigs", "fake", "alder", 1),
    (2, "spa", "positive", "gigs", "fake", "alder", 1),
    (3, "view noise", "negative", "web", "real", "alder", 2),
    (4, "noise", "positive", "web", "real", "birch", 3),
]


@pytest.fixture(scope="module")
def four_reviews(tmp_path_factory) -> str:
    hotels = [("alder", "The Alder"), ("birch", "The Birch")]
    return write_tables(
        tmp_path_factory.mktemp("four"), {"reviews": REVIEWS, "hotels": hotels}
    )


def approx_rows(rows: list[tuple]) -> list:
    return [pytest.approx(row) for row in rows]


def make_flagged_posts(daily_counts: dict[str, dict[int, int]]) -> list[tuple]:
    """Build flagged feed posts from `{hotel: {day offset: post count}}`, with offsets relative to 2024-01-01."""
    hotel_days = [
        (hotel, day)
        for hotel, counts in daily_counts.items()
        for day, n in counts.items()
        for _ in range(n)
    ]
    events = ((hotel, at("2024-01-01") + timedelta(day)) for hotel, day in hotel_days)
    return [
        (key, "luxury", None, None, hotel, timestamp, timestamp)
        for key, (hotel, timestamp) in enumerate(events)
    ]


def test_burst_detection_flags_spikes_and_ignores_steady_volume(spark, tmp_path):
    daily_counts = {
        "quiet": dict.fromkeys(range(60), 1),
        "busy": dict.fromkeys(range(60), 400),
        "opened late": dict.fromkeys(range(35, 60), 50),
        "spiking": dict.fromkeys(range(60), 3) | {10: 13},
        "too new to tell": {57: 1, 59: 90},
    }
    data_dir = write_tables(
        tmp_path,
        EDGE_CASE_TABLES | {"review_feed": make_flagged_posts(daily_counts) * 2},
    )
    assert collect_sorted_tuples(moderation.hotel_burst_days(spark, data_dir)) == [
        ("spiking", at("2024-01-11").date(), 13, 13, 3, 5)
    ]


def test_burst_baseline_uses_four_week_window_including_days_without_posts(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        EDGE_CASE_TABLES
        | {"review_feed": make_flagged_posts({"alder": {0: 56, 28: 8, 57: 3}})},
    )
    bursts_df = moderation.hotel_burst_days(spark, data_dir).select(
        "n_flagged", "usual_flagged", "burst_score"
    )
    assert collect_sorted_tuples(bursts_df) == approx_rows(
        [(3, 0, 3), (8, 2, 6 / sqrt(3))]
    )


def test_review_count_rollup(spark, four_reviews):
    rollup_df = audits.corpus_census(spark, four_reviews).drop("source")
    assert collect_sorted_tuples(rollup_df.filter("depth IN (0, 1, 4)")) == [
        (0, None, None, None, 4, 30 / 4),
        (1, "negative", None, None, 1, 10),
        (1, "positive", None, None, 3, 20 / 3),
        (4, "negative", "real", "alder", 1, 10),
        (4, "positive", "fake", "alder", 2, 15 / 2),
        (4, "positive", "real", "birch", 1, 5),
    ]


def test_class_balance(spark, four_reviews):
    assert collect_sorted_tuples(
        audits.corpus_balance_check(spark, four_reviews, reviews_per_cell=2).filter(
            "hotel = 'alder'"
        )
    ) == [
        ("alder", "negative", "fake", 0, 2, False),
        ("alder", "negative", "real", 1, 1, False),
        ("alder", "positive", "fake", 2, 0, False),
        ("alder", "positive", "real", 0, 2, False),
    ]


def test_fold_integrity(spark, four_reviews):
    expected = [("alder", 3, 0, 2, 1, 1, False), ("birch", 1, 0, 1, 3, 0, True)]
    assert (
        collect_sorted_tuples(audits.fold_integrity_check(spark, four_reviews))
        == expected
    )


def test_label_leakage(spark, four_reviews):
    expected = [
        ("hotel", 2, 1, 0.75, 0.5),
        ("reviewpolarity", 2, 1, 0.75, 0.5),
        ("source", 2, 2, 1, 0.5),
    ]
    assert (
        collect_sorted_tuples(audits.category_label_leak(spark, four_reviews))
        == expected
    )


def test_vocabulary_drift(spark, tmp_path):
    posts = [
        ("The dirty rooms", "2024-01-31"),
        ("dirty sauna, sauna pool", "2024-02-01"),
        (None, "2024-02-29"),
    ]
    feed = [
        (key, review, None, None, None, at(day), at(day))
        for key, (review, day) in enumerate(posts)
    ]
    drift_df = moderation.vocabulary_drift(
        spark, write_tables(tmp_path, EDGE_CASE_TABLES | {"review_feed": feed * 2})
    )
    assert collect_sorted_tuples(drift_df) == [
        (at("2024-01-01").date(), 1, 2, 0, 0, 0),
        (at("2024-02-01").date(), 2, 4, 3, 2, 0.75),
    ]


def test_class_term_contrast(spark, four_reviews):
    expected = [("noise", 0, 2, 1 / 3, 4), ("spa", 2, 0, 3, 4), ("view", 1, 1, 1, 0)]
    assert collect_sorted_tuples(
        vocabulary.class_term_contrast(spark, four_reviews)
    ) == approx_rows(expected)


def test_top_terms_per_hotel(spark, four_reviews):
    ranked = [
        ("alder", 1, "spa", 3),
        ("alder", 2, "view", 2),
        ("alder", 3, "noise", 1),
        ("birch", 1, "noise", 1),
    ]
    expected = [(*row, row[3] * log(5 / 3)) for row in ranked]
    assert collect_sorted_tuples(
        vocabulary.hotel_top_terms(spark, four_reviews)
    ) == approx_rows(expected)


def test_calibration(spark, tmp_path):
    examples = list(
        enumerate(
            [
                ("superb", "fake"),
                ("superb", "real"),
                ("dirty", "real"),
                ("unknown", "fake"),
            ]
        )
    )
    tables = {
        "review_feed": [
            (key, review, None, None, None, None, at("2024-01-01"))
            for key, (review, _) in examples
        ],
        "feed_labels": [(key, label, at("2024-01-02")) for key, (_, label) in examples],
    }
    p_high = 1 / (1 + exp(-2))
    p_low = 1 / (1 + exp(2))
    expected = [
        (1, 1, 0, p_low, p_low**2),
        (5, 1, 1, 0.5, 0.25),
        (8, 2, 1, p_high, (p_low**2 + p_high**2) / 2),
    ]
    assert collect_sorted_tuples(
        quality.calibration_bins(
            spark, write_tables(tmp_path, EDGE_CASE_TABLES | tables)
        )
    ) == approx_rows(expected)


def test_derived_lemmas_use_most_frequent_candidate_and_work_in_lexicon(
    spark, tmp_path
):
    review = "Cities, city; running run hoped hope hope hop glass glas boxes box bed bookings booking book 7s"
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path, {"reviews": [(1, f"{review} shes she")], "stop_words": [("she",)]}
        ),
    )
    lemmas_df = text.derive_lemma_dictionary(spark, inputs.data_dir)
    assert collect_sorted_tuples(lemmas_df) == [
        ("booking", "book", 1, 1),
        ("bookings", "booking", 1, 1),
        ("boxes", "box", 1, 1),
        ("cities", "city", 1, 1),
        ("hoped", "hope", 1, 2),
        ("running", "run", 1, 1),
    ]
    lemmatized_df = Lexicon(inputs.table("stop_words"), lemmas_df).lemmatize(
        inputs.reviews()
    )
    assert collect_sorted_tuples(lemmatized_df)[0][1][:5] == [
        "city",
        "city",
        "run",
        "run",
        "hope",
    ]
