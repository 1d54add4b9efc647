"""Tests that near-duplicate detection finds the same connected components as an all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from candor.llm import jobs, near_dedup
from candor.llm.components import find_connected_components
from candor.llm.minhash import LshBanding, JaccardSimilarity
from candor.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_numbered_documents,
    prose,
    with_clashing_columns,
    split_words,
)

LOWER_CASE = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def smallest_reachable(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def dedup_by_all_pairs(
    texts_by_id: dict, shingle_words: int, min_percent: int = 80
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts_by_id.items():
        words = split_words((text or "").translate(LOWER_CASE))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words, 0) + 1)
        } - {()}

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= min_percent * (
            len(left) + len(right) - overlap
        )

    component_ids = smallest_reachable(
        shingles,
        (
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ),
    )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in sorted(shingles)
    ]


def assert_matches_all_pairs(
    spark, texts, similarity: JaccardSimilarity, banding: LshBanding | None = None
) -> None:
    expected = dedup_by_all_pairs(
        dict(enumerate(texts)), similarity.shingle_words, similarity.min_percent
    )
    assert (
        collect_sorted_tuples(
            find_near_duplicates(
                make_numbered_documents(spark, texts), similarity, banding
            )
        )
        == expected
    )


@pytest.fixture
def compared_pairs(monkeypatch):
    """Return a list that records the number of distinct candidate pairs passed to each `_confirm` call."""
    counts, original_confirm = [], near_dedup._confirm

    def count_and_confirm(pairs_df, *args):
        counts.append(pairs_df.distinct().count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirm", count_and_confirm)
    return counts


def test_job_matches_all_pairs_reference(spark, medium_dir, sample_texts):
    assert collect_sorted_tuples(
        jobs.near_copies(spark, medium_dir)
    ) == dedup_by_all_pairs(sample_texts, 2)


@pytest.mark.parametrize(
    "similarity",
    [JaccardSimilarity(2), JaccardSimilarity(5), JaccardSimilarity(3, 60)],
    ids=str,
)
def test_handles_clusters_near_threshold_and_transitive_chains(spark, similarity):
    variants = [
        replace_words(prose(seed % 6, 100), seed % 13, seed) for seed in range(180)
    ]
    chain = [prose(99, 150)]
    for seed in range(40):
        chain.append(replace_words(chain[-1], 3, seed))
    texts = variants + chain
    Random(0).shuffle(texts)
    assert_matches_all_pairs(spark, texts, similarity)


def test_similarity_threshold_is_inclusive(spark):
    result_df = find_near_duplicates(
        make_numbered_documents(spark, ["a b c d e", "A B C D", "f g h i", "f g h"]),
        JaccardSimilarity(1),
    )
    assert collect_sorted_tuples(result_df.select("doc_id", "component_id")) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_exact_join_finds_all_matches_when_all_documents_share_a_bucket(spark):
    class SingleBucketBanding(LshBanding):
        def half_keys(self, hashes):
            return np.arange(2)

    texts = [
        prose(1000),
        *(
            replace_words(prose(seed % 5, 60 + seed % 7), seed % 9, seed)
            for seed in range(150)
        ),
    ]
    assert_matches_all_pairs(spark, texts, JaccardSimilarity(2), SingleBucketBanding(2))


def test_large_cluster_and_shared_boilerplate_need_few_comparisons(
    spark, compared_pairs
):
    large_cluster = [
        replace_words(prose(0, 120), 1 if seed % 50 else 9, seed) for seed in range(500)
    ]
    with_boilerplate = [f"{prose(1, 80)} {prose(seed, 25)}" for seed in range(2, 500)]
    assert_matches_all_pairs(
        spark, large_cluster + with_boilerplate, JaccardSimilarity(2)
    )
    assert sum(compared_pairs) < 20 * 1000


def test_template_variants_just_below_threshold_avoid_all_pairs_comparison(
    spark, compared_pairs
):
    assert_matches_all_pairs(
        spark,
        [replace_words(prose(0, 200), 8, seed) for seed in range(600)],
        JaccardSimilarity(2),
    )
    assert compared_pairs[-1] < 5 * 600


def test_handles_edge_case_texts(spark):
    assert_matches_all_pairs(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            "ONE",
            "É",
            "é",
            replace_words(EDGE_CASE_TEXTS[-1], 9, 0),
        ],
        JaccardSimilarity(),
    )


def test_handles_empty_and_duplicate_free_input(spark):
    assert_matches_all_pairs(spark, [], JaccardSimilarity())
    assert_matches_all_pairs(spark, [prose(1), prose(2)], JaccardSimilarity())


def test_keeps_one_row_with_smallest_id_per_component_and_preserves_columns(spark):
    text = prose(0, 200)
    rows = [
        (-3, text),
        (-3, text),
        (2**62, replace_words(text, 1, 0)),
        (None, text),
        (4, None),
        (5, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        docs.filter("doc_id in (-3, 4, 5)").distinct()
    )


def test_heavily_duplicated_rows_are_compared_once(spark, monkeypatch):
    original_confirm = near_dedup._confirm
    text_counts = []
    text = prose(0, 200)
    monkeypatch.setattr(
        near_dedup,
        "_confirm",
        lambda *args: text_counts.append(args[1].count()) or original_confirm(*args),
    )
    result_df = find_near_duplicates(
        documents(spark, [(1, text), (2, replace_words(text, 1, 0))] * 500)
    )
    assert collect_sorted_tuples(
        result_df.groupBy("doc_id", "component_id").count()
    ) == [(1, 1, 500), (2, 1, 500)]
    assert text_counts == [2]


def test_observed_lsh_miss_rate_matches_theoretical_probability():
    rng = np.random.default_rng(0)
    banding = LshBanding(n_half_keys=6)
    n_collisions = 0
    for _ in range(4000):
        hashes = rng.integers(1 << 64, size=100, dtype=np.uint64)
        n_collisions += (
            banding.half_keys(hashes[:90]) == banding.half_keys(hashes[10:])
        ).sum() >= 2
    assert 1 - n_collisions / 4000 == pytest.approx(
        banding.miss_probability(0.8), abs=0.02
    )
    assert LshBanding.for_similarity(JaccardSimilarity()) == LshBanding(
        n_half_keys=28, hashes_per_half=4
    )


def test_finds_connected_components_of_path_star_and_random_graphs(spark):
    rng = Random(0)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(500, 700)),
    ]
    edges += [rng.sample(range(1000, 1400), 2) for _ in range(250)]
    component_ids = smallest_reachable({node for edge in edges for node in edge}, edges)
    components_df = find_connected_components(
        spark.createDataFrame(
            [tuple(sorted(edge)) for edge in edges], "low bigint, high bigint"
        )
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (low, high) for high, low in component_ids.items() if low != high
    )
