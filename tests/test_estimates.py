"""Tests that approximate results stay within their documented error bounds of the exact values."""

import numpy as np
import pytest

from candor.operators.evaluation import ConfusionMatrix, bootstrap_f1
from candor.operators.sketches import find_frequent_terms
from candor.plans import moderation, moderation_sql, quality, vocabulary, vocabulary_sql
from candor.plans.common_sql import LABELLED_POSTS, SCORES
from tests.helpers import run_sql, weighted_f1


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_terms_are_within_five_percent(spark, data_dir):
    exact_rows = run_sql(data_dir, vocabulary_sql.EXACT_DISTINCT_TERMS).to_pylist()
    exact_by_group = {(row["scope"], row["hotel"]): row for row in exact_rows}
    rows = vocabulary.approx_distinct_terms(spark, data_dir).collect()
    assert len(rows) == len(exact_by_group)
    for row in rows:
        expected = exact_by_group.pop((row.scope, row.hotel))
        assert (row.n_reviews, row.n_occurrences) == (
            expected["n_reviews"],
            expected["n_occurrences"],
        )
        assert abs(row.approx_terms - expected["n_terms"]) <= max(
            0.05 * expected["n_terms"], 3
        )
        assert row.approx_terms == 0 or expected["n_terms"] > 0


def test_approx_frequent_terms_includes_all_frequent_and_excludes_rare_terms(
    spark, data_dir
):
    exact_counts = dict(
        zip(
            *run_sql(data_dir, vocabulary_sql.EXACT_TERM_OCCURRENCES)
            .to_pydict()
            .values(),
            strict=True,
        )
    )
    total = sum(exact_counts.values())
    rows = vocabulary.approx_frequent_terms(spark, data_dir).collect()
    assert {row.term for row in rows} >= {
        term for term, count in exact_counts.items() if count >= 0.0002 * total
    }
    for row in rows:
        assert row.total_occurrences == total
        assert exact_counts[row.term] >= 0.0001 * total
        assert abs(row.approx_occurrences - exact_counts[row.term]) <= 0.0001 * total


def test_finds_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    terms_df = spark.range(200_000, numPartitions=7).selectExpr(
        "CASE WHEN id % 50 = 0 THEN 'common' WHEN id % 100 = 1 THEN 'just enough'"
        " WHEN id % 250 = 2 THEN 'too rare' ELSE string(id) END AS term"
    )
    approx_counts = {
        row.term: row.approx_occurrences
        for row in find_frequent_terms(terms_df, min_share=0.01).collect()
    }
    assert approx_counts == pytest.approx(
        {"common": 4000, "just enough": 2000}, abs=500
    )


def test_approx_quantiles_are_observed_scores_within_rank_error(spark, data_dir):
    scores_by_source = dict(
        zip(
            *run_sql(data_dir, moderation_sql.SORTED_SCORES_BY_SOURCE)
            .to_pydict()
            .values(),
            strict=True,
        )
    )
    rows = moderation.approx_score_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in rows} == {
        (source, pct) for source in scores_by_source for pct in (50, 75, 90, 95, 99)
    }
    for row in rows:
        scores = scores_by_source[row.source]
        ranks = 1 + np.flatnonzero(
            np.isclose(scores, row.approx_p_fake, rtol=0, atol=1e-12)
        )
        assert row.n_posts == len(scores)
        assert (
            np.abs(ranks - len(scores) * row.pct / 100).min() <= 0.005 * len(scores) + 1
        )


def test_bootstrap_interval_matches_row_level_resampling(spark, data_dir):
    sql = f"WITH {LABELLED_POSTS}, {SCORES} SELECT label, if(p_fake > 0.5, 'fake', 'real') FROM scored ORDER BY post_id"
    pairs = list(zip(*run_sql(data_dir, sql).to_pydict().values(), strict=True))
    rows = quality.f1_bootstrap_interval(spark, data_dir).collect()
    assert len(rows) == bool(pairs)
    for row in rows:
        resamples = np.random.default_rng(7).integers(
            len(pairs), size=(2000, len(pairs))
        )
        low, high = np.quantile(
            [weighted_f1(pairs[index] for index in resample) for resample in resamples],
            [0.025, 0.975],
        )
        assert (row.n_posts, row.weighted_f1) == (
            len(pairs),
            pytest.approx(weighted_f1(pairs)),
        )
        assert (row.ci_low, row.ci_high) == pytest.approx(
            (low, high), abs=(high - low) / 10
        )


def test_bootstrap_is_deterministic_and_cost_is_independent_of_row_count():
    large_counts = ConfusionMatrix(tp=3 * 10**11, fp=10**11, fn=10**11, tn=3 * 10**11)
    assert (
        bootstrap_f1(large_counts)
        == bootstrap_f1(large_counts)
        == pytest.approx((0.75, 0.75), abs=1e-5)
    )
    assert bootstrap_f1(ConfusionMatrix(tn=5)) == (1.0, 1.0)
