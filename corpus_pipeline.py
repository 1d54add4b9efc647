"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output documents and the data directory.
All stages except the last preserve their input columns. This module is part of `candor.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candor.llm.documents import read_documents
from candor.llm.exact_dedup import drop_exact_duplicates
from candor.llm.jobs import PIECE_MODEL, tokenizer_path
from candor.llm.mixing import mix_sources
from candor.llm.near_dedup import drop_near_duplicates
from candor.llm.quality_rules import RuleCascade
from candor.llm.sentence_pieces import SentencePieceModel, encode_documents
from candor.storage import work_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null or empty texts. Duplicate rows get the same result."""
    return RuleCascade.plan(docs).keep(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the first. Identical rows are kept once."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (80% five-word shingle overlap) and all texts with no words."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampled documents keep their ids."""
    return mix_sources(docs).repeat(docs)


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and verify round-trip decoding. Empty text yields no token ids."""
    return encode_documents(
        docs, SentencePieceModel.load(tokenizer_path(PIECE_MODEL)), verify=True
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output as Parquet.

    Each output is published atomically. Rerunning with the same `work_dir` resumes after the last
    completed stage, so use a different `work_dir` for different input documents.
    """
    job_folder = work_folder(spark, "corpus_pipeline", work_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not (job_folder / name).exists():
            (job_folder / name).publish_table(stage(spark, docs, sf_dir))
        docs = (job_folder / name).read()
    return docs
