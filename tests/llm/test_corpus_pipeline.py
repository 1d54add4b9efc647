"""Tests that each pipeline stage is applied, handles edge cases and is skipped once complete."""

from collections import Counter

import pytest

import corpus_pipeline
from candor.llm.sentence_pieces import decode_documents
from tests.helpers import get_file_mtimes, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_numbered_documents,
    prose,
    with_clashing_columns,
)

CLEAN_DOCS = [
    (doc_id, prose(doc_id, 200), "books" if doc_id < 10 else "web")
    for doc_id in range(40)
]
LOW_QUALITY_DOCS = [(100, None, "web"), (101, prose(101).upper(), "web")]
EXACT_DUPLICATE = (200, CLEAN_DOCS[0][1].replace("\n", " "), "web")
NEAR_DUPLICATE = (300, replace_words(CLEAN_DOCS[1][1], 2, 0), "web")


def test_pipeline_chains_stages_and_resumes_after_interruption(
    spark, folder, piece_model, monkeypatch
):
    docs = documents(
        spark, [*CLEAN_DOCS, *LOW_QUALITY_DOCS, EXACT_DUPLICATE, NEAR_DUPLICATE]
    )
    work_dir = folder / "work"
    (folder / "documents.parquet").write(docs)

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corpus_pipeline, "mix_sources", interrupt)
        corpus_pipeline.run(spark, folder.path, work_dir.path)
    mtimes_before_resume = get_file_mtimes(work_dir.path)
    encoded_df = corpus_pipeline.run(spark, folder.path, work_dir.path)
    assert get_file_mtimes(work_dir.path).items() > mtimes_before_resume.items()

    *filtered_dfs, mixed_df = (
        (work_dir / name).read() for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(df.columns == docs.columns for df in (*filtered_dfs, mixed_df))
    rows_per_stage = [
        collect_sorted_tuples(df.select("doc_id", "text", "source"))
        for df in filtered_dfs
    ]
    assert rows_per_stage == [
        [*CLEAN_DOCS, EXACT_DUPLICATE, NEAR_DUPLICATE],
        [*CLEAN_DOCS, NEAR_DUPLICATE],
        CLEAN_DOCS,
    ]
    assert Counter(row.source for row in mixed_df.collect()) == {
        "books": round(40 * 5 / 7),
        "web": round(40 * 2 / 7),
    }
    assert collect_sorted_tuples(
        decode_documents(encoded_df, piece_model)
    ) == collect_sorted_tuples(mixed_df.select("doc_id", "text"))


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.quality_rules, [10, 20, 20]),
        (corpus_pipeline.exact_dedup, [*range(2, 11), 20]),
        (corpus_pipeline.near_dedup, [*range(11), 20]),
        (corpus_pipeline.source_mix, [*range(3, 11), 20]),
        (corpus_pipeline.sentence_pieces, [*range(11), 20, 20]),
    ],
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
@pytest.mark.usefixtures("tokenizer_dir")
def test_stage_handles_edge_case_rows_and_empty_input(spark, stage, kept):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(20)),
        (20, prose(20)),
        (None, prose(21)),
    ]
    result_df = stage(spark, with_clashing_columns(documents(spark, rows)), "unused")
    assert sorted(row.doc_id for row in result_df.collect()) == kept
    assert stage(spark, make_numbered_documents(spark, []), "unused").count() == 0


@pytest.mark.usefixtures("tokenizer_dir")
def test_output_is_empty_when_all_documents_are_low_quality(spark, folder):
    (folder / "documents.parquet").write(documents(spark, LOW_QUALITY_DOCS))
    encoded_df = corpus_pipeline.run(spark, folder.path)
    assert (encoded_df.columns, encoded_df.count()) == (
        ["doc_id", "token_ids", "n_tokens", "round_trip"],
        0,
    )
