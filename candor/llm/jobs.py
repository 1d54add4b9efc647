"""Jobs that run the corpus operators on the `documents` table in a data directory and return compact reports."""

from __future__ import annotations

import os
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from candor.llm.documents import read_documents
from candor.llm.exact_dedup import find_exact_duplicates
from candor.llm.minhash import JaccardSimilarity
from candor.llm.mixing import mix_sources
from candor.llm.near_dedup import find_near_duplicates
from candor.llm.personal_data import PATTERN_KINDS, find_pii, train_tagger
from candor.llm.quality_rules import BASE_RULES, REPORTED_METRICS, RuleCascade
from candor.llm.secret_scan import SecretScanner, build_dictionary
from candor.llm.sentence_pieces import SentencePieceModel, encode_documents
from candor.llm.substring_dedup import WINDOW_BYTES, remove_duplicate_substrings
from candor.llm.token_files import TokenFiles, with_checksums
from candor.llm.toxicity import train_toxicity_model
from candor.sources.tables import table_path
from candor.storage import work_folder

__all__ = [
    "quality_report",
    "toxicity_scores",
    "personal_data_scan",
    "secret_scan",
    "exact_copies",
    "near_copies",
    "repeated_passages",
    "source_mix",
    "sentence_pieces",
    "export_token_files",
]

BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
TOXICITY_FOLDS = 5


def tokenizer_path(name: str) -> str:
    """Resolve a file name against the directory in the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, whether it fails either base rule and whether it passes the cascade."""
    docs = read_documents(spark, data_dir)
    metrics = {name: col(name) for name in REPORTED_METRICS}
    base_failed = reduce(or_, (rule.rejects(metrics) for rule in BASE_RULES))
    flag_cols = {"base_failed": base_failed, "kept": col("rejected_by").isNull()}
    return RuleCascade.plan(docs).judge(docs).withColumns(flag_cols).drop("rejected_by")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on four fifths of the `labels` table and score all documents, including the holdout set."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    held_out = crc32(col("doc_id").cast("string")) % TOXICITY_FOLDS == 0
    scores = train_toxicity_model(docs, labels.filter(~held_out)).score(docs)
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def build_pii_report(docs: DataFrame, labelled_spans: DataFrame) -> DataFrame:
    """Train on labelled spans and list each document's PII spans, with counts and a digest for `PATTERN_KINDS`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.stop)
            ),
            ",",
        )

    return find_pii(docs, train_tagger(labelled_spans)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(serialize_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in every document, using a tagger trained on the `labelled_spans` table."""
    labelled_spans = spark.read.parquet(table_path(data_dir, "labelled_spans"))
    return build_pii_report(read_documents(spark, data_dir), labelled_spans)


def build_secret_report(
    docs: DataFrame, labelled_findings: DataFrame, path: str = "source"
) -> DataFrame:
    """Train on labelled findings and score every candidate secret. Values are reported only as digests."""
    findings = SecretScanner.train(labelled_findings, build_dictionary(docs)).scan(
        docs, path
    )
    return findings.select(
        "doc_id",
        "start",
        "stop",
        sha2("value", 256).alias("value_sha256"),
        "score",
        "is_secret",
    )


def secret_scan(spark: SparkSession, data_dir: str, path: str = "source") -> DataFrame:
    """Score candidate secrets in the documents, using a random forest trained on the `labelled_findings` table."""
    labelled_findings = spark.read.parquet(table_path(data_dir, "labelled_findings"))
    return build_secret_report(read_documents(spark, data_dir), labelled_findings, path)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the canonical document in each group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def near_copies(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, min_percent: int = 80
) -> DataFrame:
    """Cluster near-duplicates into connected components and keep the first document in each cluster."""
    return find_near_duplicates(
        read_documents(spark, data_dir), JaccardSimilarity(shingle_words, min_percent)
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = WINDOW_BYTES
) -> DataFrame:
    """Remove substrings that appear in earlier documents; report the amount removed and a digest of the remaining text."""
    return remove_duplicate_substrings(read_documents(spark, data_dir), window).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources according to their weights and report the number of words used from each document."""
    usage = mix_sources(read_documents(spark, data_dir)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def sentence_pieces(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and verify that they round-trip to the original text."""
    model = SentencePieceModel.load(model_file or tokenizer_path(PIECE_MODEL))
    return encode_documents(read_documents(spark, data_dir), model, verify=True)


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Write all documents to token files, then read back each document's position, size and checksum."""
    output_dir = work_folder(spark, "export_token_files", work_dir) / "token_files"
    tokenizer_file = tokenizer_file or tokenizer_path(BYTE_PAIR_TOKENIZER)
    return with_checksums(
        TokenFiles.write(
            read_documents(spark, data_dir), output_dir, tokenizer_file, end_id
        ).documents()
    )
