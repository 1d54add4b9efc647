"""Tests that compare suffix arrays and substring deduplication with brute-force reference implementations."""

import hashlib
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candor.llm import jobs, substring_dedup
from candor.llm.minimizers import find_anchor_runs
from candor.llm.substring_dedup import ShardingConfig, remove_duplicate_substrings
from candor.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    replace_words,
    make_numbered_documents,
    prose,
    with_clashing_columns,
)


def dedup_by_all_windows(
    texts_by_id: dict, window_size: int = 50
) -> dict[int, tuple[list, bytes]]:
    """Deduplicate by brute force and return each document's removed ranges and remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts_by_id):
        data = (texts_by_id[doc_id] or "").encode()
        windows, duplicate_mask = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ], bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        seen.update(windows)
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        result[doc_id] = (
            [run.span() for run in re.finditer(b"x+", duplicate_mask)],
            deduplicated,
        )
    return result


def assert_matches_all_windows(
    spark, texts, window_size: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> None:
    rows_by_id = index_by_doc_id(
        remove_duplicate_substrings(
            make_numbered_documents(spark, texts), window_size, sharding
        )
    )
    actual = {
        doc_id: (list(map(tuple, row.removed)), row.kept)
        for doc_id, row in rows_by_id.items()
    }
    assert actual == dedup_by_all_windows(dict(enumerate(texts)), window_size)


def assert_valid_suffix_and_lcp_arrays(content: bytes) -> None:
    data = np.frombuffer(content, np.uint8)
    expected = sorted(range(len(content)), key=lambda start: content[start:])
    suffixes = build_suffix_array(data)
    assert suffixes.tolist() == expected
    permuted_lcp = compute_permuted_lcp(data, suffixes)
    for prev_start, start in zip([len(content), *expected], expected, strict=False):
        lcp = permuted_lcp[start]
        assert (
            start + lcp <= len(content)
            and content[start : start + lcp] == content[prev_start : prev_start + lcp]
        )
        assert (
            content[start + lcp : start + lcp + 1]
            != content[prev_start + lcp : prev_start + lcp + 1]
        )


@settings(max_examples=300)
@given(
    st.binary(max_size=40)
    | st.lists(st.sampled_from([b"a", b"b", b"ab", b"\0", b"\xff", b"aab"])).map(
        b"".join
    )
)
def test_suffix_array_of_short_strings(content):
    assert_valid_suffix_and_lcp_arrays(content)


def fibonacci_word(min_length: int) -> bytes:
    previous, current = b"a", b"ab"
    while len(current) < min_length:
        previous, current = current, current + previous
    return current


@pytest.mark.parametrize(
    "content",
    [
        (prose(0, 1500) * 2).encode(),
        bytes(Random(0).choices(b"ab\0", k=12_000)),
        b"\0" * 5000,
        b"abc" * 2000,
        fibonacci_word(6000),
    ],
    ids=["prose twice", "three symbols", "one symbol", "periodic", "deepest recursion"],
)
def test_suffix_array_of_long_strings(content):
    assert_valid_suffix_and_lcp_arrays(content)


@pytest.mark.parametrize("width", [8, 32, 50])
def test_runs_cover_each_window_once_and_identical_windows_share_an_anchor(width):
    texts = [
        b"",
        prose(0, 6000).encode(),
        b"short",
        b"x" * 50,
        prose(0, 6000).encode()[777:],
        b"tail",
    ]
    data = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    runs = find_anchor_runs(np.frombuffer(data, np.uint8), offsets, 50, width)
    anchor_by_window = {}
    covered_windows = []
    for start, stop, text_index, anchor in zip(*runs, strict=True):
        covered_windows += [
            (text_index, pos - offsets[text_index]) for pos in range(start, stop)
        ]
        assert all(
            anchor_by_window.setdefault(data[pos : pos + 50], anchor) == anchor
            for pos in range(start, stop)
        )
    assert covered_windows == [
        (text_index, pos)
        for text_index, text in enumerate(texts)
        for pos in range(len(text) - 49)
    ]


def test_job_matches_brute_force_deduplication(spark, medium_dir, sample_texts):
    expected = []
    for doc_id, (ranges, deduplicated) in dedup_by_all_windows(sample_texts).items():
        n_bytes = len(sample_texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(deduplicated),
                len(ranges),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert collect_sorted_tuples(jobs.repeated_passages(spark, medium_dir)) == expected


def test_duplicate_requires_full_window_match_in_single_earlier_document(spark):
    text = Random(0).randbytes(50).hex()
    texts = [
        text[:30],
        text[30:60],
        text[:60],
        f"<{text[:49]}>",
        f"<{text[5:55]}>",
        f"{text[50:]} {text[50:]}",
    ]
    rows_by_id = index_by_doc_id(
        remove_duplicate_substrings(make_numbered_documents(spark, texts))
    )
    assert [row.kept.decode() for row in rows_by_id.values()] == [
        *texts[:4],
        "<>",
        texts[5],
    ]


@pytest.mark.parametrize("window", [8, 21, 50])
def test_high_frequency_passages_are_sharded_and_resolved_in_multiple_passes(
    spark, monkeypatch, window
):
    search_calls = []
    original_search = substring_dedup._search
    monkeypatch.setattr(
        substring_dedup,
        "_search",
        lambda *args: search_calls.append(1) or original_search(*args),
    )
    boilerplate, rng = prose(0, 20), Random(0)
    texts = [
        f"{prose(seed, 8)} {boilerplate[rng.randrange(30) :]} {prose(-seed, 8)}"
        for seed in range(1, 250)
    ]
    texts += [replace_words(prose(777), 1, seed) for seed in range(100)] + [
        boilerplate * 12,
        "la " * 200,
    ] * 20
    rng.shuffle(texts)
    sharding = ShardingConfig(
        block_anchors=1000, shard_bytes=1000, max_holders=32, portion_bytes=500
    )
    assert_matches_all_windows(spark, texts, window, sharding)
    assert len(search_calls) > 1


def test_handles_edge_cases_and_splits_inside_multibyte_characters(spark):
    assert_matches_all_windows(
        spark,
        [
            *EDGE_CASE_TEXTS,
            "é" * 30 + "à",
            "©" + "é" * 30 + "á",
            *EDGE_CASE_TEXTS[::-1],
        ],
    )


def test_long_periodic_texts_are_sorted_in_chunks(spark):
    texts = [
        "-" + "la" * 150_000,
        "al" * 120_001 + prose(0),
        prose(0, 500) * 70,
        "=" + prose(0, 500) * 40,
    ]
    assert_matches_all_windows(
        spark, texts, sharding=ShardingConfig(portion_bytes=100_000)
    )


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert_matches_all_windows(spark, [])
    assert_matches_all_windows(spark, ["same", "same", None])


def test_rows_with_same_doc_id_are_not_deduplicated_against_each_other(spark):
    text, max_doc_id = prose(0), 2**63 - 1
    rows = [
        (None, text),
        (-(2**63), text),
        (-(2**63), text),
        (max_doc_id, text + "!"),
        (max_doc_id, text + "!"),
    ]
    deduplicated_df = remove_duplicate_substrings(
        with_clashing_columns(documents(spark, rows))
    ).select("doc_id", "kept")
    assert (
        collect_sorted_tuples(deduplicated_df)
        == [(-(2**63), text.encode())] * 2 + [(max_doc_id, b"!")] * 2
    )
