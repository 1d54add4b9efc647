"""Tests that exact deduplication matches a plain group-by, regardless of the trie size limit."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from candor.llm import exact_dedup, jobs, jobs_sql
from candor.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from candor.llm.patricia import PatriciaTrie
from tests.helpers import assert_same_table, run_sql, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    make_numbered_documents,
    prose,
    with_clashing_columns,
)


@given(st.lists(st.lists(st.sampled_from([0, 1, 255]), max_size=6).map(bytes)))
def test_trie_behaves_like_a_sorted_dictionary(keys):
    trie, expected = PatriciaTrie(), {}
    for value, key in enumerate(keys):
        assert trie.setdefault(key, value) == expected.setdefault(key, value)
    assert trie.n_bytes == sum(map(len, expected))
    assert list(trie.drain()) == sorted(expected.items())
    assert list(trie.drain()) == []


def test_deep_trie_does_not_hit_recursion_limit():
    trie = PatriciaTrie()
    for length in range(1500):
        trie.setdefault(b"a" * length, length)
    assert [value for _, value in trie.drain()] == list(range(1500))


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_table(
        jobs.exact_copies(spark, data_dir),
        run_sql(data_dir, jobs_sql.EXACT_DUPLICATES_SQL),
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (5, "ab c"),
        (9, "a b\tc"),
        (7, "a\nb c"),
        (1, "abc"),
        (2, "ABC"),
        (3, "a bc"),
    ]
    result_df = find_exact_duplicates(documents(spark, rows)).select(
        "doc_id", "keep_id", "group_size"
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 7, 4),
        (2, 2, 1),
        (3, 3, 1),
        (5, 7, 4),
        (7, 7, 4),
        (9, 7, 4),
    ]


def test_groups_null_empty_and_blank_texts_and_compares_long_texts_in_full(spark):
    rows_by_id = index_by_doc_id(
        find_exact_duplicates(
            make_numbered_documents(
                spark,
                [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1][:-1] + "!", EDGE_CASE_TEXTS[-1]],
            )
        )
    )
    long_text_id = len(EDGE_CASE_TEXTS) - 1
    assert [row.keep_id for row in rows_by_id.values()] == [
        2,
        2,
        2,
        *range(3, long_text_id + 2),
        long_text_id,
    ]


@pytest.mark.parametrize("trie_bytes", [1, 3_000, exact_dedup.MAX_TRIE_BYTES])
def test_skewed_group_size_is_correct_regardless_of_trie_spills(spark, trie_bytes):
    texts = [
        prose(0) if doc_id % 3 == 0 else prose(1 + doc_id % 200)
        for doc_id in range(900)
    ]
    rows_by_id = index_by_doc_id(
        find_exact_duplicates(make_numbered_documents(spark, texts), trie_bytes)
    )
    expected = [(texts.index(text), texts.count(text)) for text in texts]
    assert [(row.keep_id, row.group_size) for row in rows_by_id.values()] == expected
    assert all(row.kept == (row.doc_id == row.keep_id) for row in rows_by_id.values())


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "hash", lambda _: lit(0))
    rows_by_id = index_by_doc_id(
        find_exact_duplicates(
            make_numbered_documents(spark, [f"text {i % 50:02}" for i in range(150)]),
            trie_bytes=1,
        )
    )
    assert [(row.keep_id, row.group_size) for row in rows_by_id.values()] == [
        (i % 50, 3) for i in range(150)
    ]


def test_deduplicates_identical_rows_and_preserves_columns(spark):
    docs = with_clashing_columns(
        documents(spark, [(1, "a b"), (1, "a b"), (2, "ab"), (None, "a  b"), (3, None)])
    )
    result_df = find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
    ]
    assert drop_exact_duplicates(docs).columns == docs.columns
    assert collect_sorted_tuples(drop_exact_duplicates(docs)) == collect_sorted_tuples(
        docs.filter("doc_id in (1, 3)").distinct()
    )
