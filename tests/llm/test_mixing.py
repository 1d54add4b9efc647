"""Tests that source mixing meets its targets, stays balanced throughout the schedule and is deterministic."""

import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from candor.cluster import session_settings
from candor.llm import jobs
from candor.llm.mixing import mix_sources
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    make_numbered_documents,
    plan,
    prose,
    with_clashing_columns,
    split_words,
)

SOURCES = ["hot"] * 12 + ["Zed", "a", "a", "a", "é", "é", None, None, "🙂", "￮"]


def compute_reference_targets(
    sizes: dict, weights: dict, total: float, max_epochs: int = 3
) -> dict:
    """Allocate `total` by weight, capping sources and redistributing the excess until none exceeds `max_epochs`."""
    targets = {}
    while uncapped := [source for source in sizes if source not in targets]:
        scale = (total - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        targets |= {
            source: min(scale * weights[source], max_epochs * sizes[source])
            for source in over_cap or uncapped
        }
    return targets


def assert_meets_targets(rows: list, slack: int) -> None:
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_reference_targets(
        sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))), sizes.total()
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        assert abs(sampled_words[row.source] - row.target) <= slack


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (doc_id, prose(doc_id, 5 + doc_id % 90), SOURCES[doc_id % len(SOURCES)])
        for doc_id in range(600)
    ]
    return documents(
        spark,
        [
            *rows,
            (1000, "very few words", "Tiny"),
            (1001, None, "blank"),
            (1002, " ", "hot"),
        ],
    )


def test_job_meets_targets(spark, medium_dir, sample_texts):
    usage_by_id = index_by_doc_id(jobs.source_mix(spark, medium_dir))
    assert [row.size for row in usage_by_id.values()] == [
        len(split_words(text)) for text in sample_texts.values()
    ]
    assert_meets_targets(list(usage_by_id.values()), slack=50)


def test_redistributes_shortfall_from_small_sources(docs):
    usage_df = mix_sources(docs).usage()
    assert_meets_targets(usage_df.collect(), slack=6)
    assert collect_sorted_tuples(
        usage_df.where("doc_id >= 1000").select("doc_id", "size")
    ) == [(1000, 3), (1001, 0), (1002, 0)]
    assert not re.search(
        "Python|Arrow|Pandas|CartesianProduct|NestedLoop", plan(usage_df)
    )


def test_slots_are_full_single_source_blocks_and_every_prefix_is_balanced(
    docs, monkeypatch
):
    monkeypatch.setattr("candor.llm.mixing.MIN_SLOTS", 1)
    monkeypatch.setattr("candor.llm.mixing.MIN_BLOCKS", 0)
    mix = mix_sources(docs, {"hot": 3, "a": 2, None: 1}, share=0.5, block_words=40)
    docs_by_id = index_by_doc_id(mix.sizes)
    spans_by_slot = defaultdict(list)
    for span in sorted(mix.schedule.collect()):
        spans_by_slot[span.slot].append(span)
    assert list(spans_by_slot) == list(range(len(spans_by_slot)))

    slot_counts, word_usage = Counter(), Counter()
    for slot, spans in spans_by_slot.items():
        (source,) = {docs_by_id[span.doc_id].source for span in spans}
        assert [span.place for span in spans] + [40] == [0] + [
            span.place + span.n_words for span in spans
        ]
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - (slot + 1) * weight / 6) <= 4
            for name, weight in [("hot", 3), ("a", 2), (None, 1)]
        )
        word_usage.update(
            (span.doc_id, span.epoch, span.first_word + i)
            for span in spans
            for i in range(span.n_words)
        )
    assert set(slot_counts) == {"hot", "a", None}
    assert set(word_usage.values()) == {1} and all(
        offset < docs_by_id[doc_id].size for doc_id, _, offset in word_usage
    )


def test_meets_targets_when_sources_are_small_relative_to_block_size(docs, monkeypatch):
    monkeypatch.setattr("candor.llm.mixing.MIN_SLOTS", 1)
    mix = mix_sources(docs, block_words=1000)
    assert_meets_targets(mix.usage().collect(), slack=1)
    docs_by_id = index_by_doc_id(mix.sizes)
    sources_by_slot = defaultdict(set)
    for span in mix.schedule.collect():
        sources_by_slot[span.slot].add(docs_by_id[span.doc_id].source)
    assert all(len(sources) == 1 for sources in sources_by_slot.values())


def test_many_sources_are_numbered_and_capped_across_partitions(spark):
    rows = [
        (i, prose(i, 1 + i**3 % 97), f"host {i}" if i % 3 else "hot")
        for i in range(1500)
    ]
    settings = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        assert_meets_targets(
            mix_sources(documents(spark, rows)).usage().collect(), slack=1
        )


def test_oversized_mix_is_capped_at_max_epochs(docs):
    usage_rows = (
        mix_sources(docs, {"hot": 0.7, "a": 0.1}, share=10, max_epochs=2)
        .usage()
        .collect()
    )
    assert all(
        row.target == (2 * row.source_size if row.source in ("hot", "a") else 0)
        for row in usage_rows
    )
    assert all(row.taken <= 2 * row.size for row in usage_rows)


def test_schedule_depends_on_seed_but_not_row_order_or_partitioning(spark, docs):
    baseline = collect_sorted_tuples(mix_sources(docs).schedule)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert (
            collect_sorted_tuples(mix_sources(docs.orderBy("text")).schedule)
            == baseline
        )
    assert collect_sorted_tuples(mix_sources(docs, seed=1).schedule) != baseline


def test_resamples_whole_documents_and_preserves_columns(docs):
    input_df = with_clashing_columns(docs.union(docs.limit(50)))
    mix = mix_sources(input_df)
    mixed_df = mix.repeat(input_df)
    usage_by_id = index_by_doc_id(mix.usage())
    assert mixed_df.columns == input_df.columns
    assert set(collect_sorted_tuples(mixed_df)) < set(collect_sorted_tuples(input_df))
    doc_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert {doc_counts[doc_id] for doc_id in usage_by_id} == {0, 1, 2, 3}
    assert all(
        abs(doc_counts[doc_id] * row.size - row.taken) <= row.size / 2
        for doc_id, row in usage_by_id.items()
    )


def test_single_source_with_edge_case_texts_is_sampled_exactly_once(spark):
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no id")])
    usage_by_id = index_by_doc_id(mix_sources(docs).usage())
    assert [row.taken for row in usage_by_id.values()] == [
        len(split_words(text)) for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize("contents", [[], [None, ""]], ids=["no rows", "no words"])
def test_empty_corpus_has_zero_usage(spark, contents):
    usage_df = mix_sources(make_numbered_documents(spark, contents)).usage()
    assert collect_sorted_tuples(usage_df.select("size", "target", "taken")) == [
        (0, 0.0, 0)
    ] * len(contents)


def test_rejects_negative_weights(docs):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, [1, -1])
