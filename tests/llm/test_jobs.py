"""Tests for running corpus jobs from the CLI, on a stream and on executors without the package installed."""

import runpy
import sys
import zipfile
from pathlib import Path

import pyarrow.parquet as pq
from pyspark import SparkFiles

from candor.llm.quality_rules import RuleCascade
from candor.llm.sentence_pieces import encode_documents
from candor.llm.tasks import ship_package
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import SCHEMA, make_numbered_documents, prose


def test_cli_passes_options_to_job(spark, folder, monkeypatch):
    (folder / "documents.parquet").write(
        make_numbered_documents(spark, ["ten bytes!", "more: ten bytes!"])
    )
    arguments = [
        "repeated_passages",
        folder.path,
        "--window",
        "10",
        "--output",
        (folder / "report").path,
    ]
    monkeypatch.setattr("candor.cli.build_session", lambda *_: spark)
    monkeypatch.setattr(sys, "argv", ["candor.llm", *arguments])
    runpy.run_module("candor.llm")
    assert sorted(pq.read_table((folder / "report").path)["n_removed"].to_pylist()) == [
        0,
        10,
    ]


def test_row_wise_operators_support_streaming(spark, folder, piece_model):
    docs = make_numbered_documents(spark, [prose(0), None, prose(1)])
    (folder / "inbox").write(docs)
    stream_df = spark.readStream.schema(SCHEMA).parquet((folder / "inbox").path)
    writer = encode_documents(
        RuleCascade().keep(stream_df), piece_model
    ).writeStream.trigger(availableNow=True)
    writer.start(
        (folder / "ids").path, checkpointLocation=(folder / "checkpoint").path
    ).awaitTermination()
    assert collect_sorted_tuples((folder / "ids").read()) == collect_sorted_tuples(
        encode_documents(docs.filter("doc_id != 1"), piece_model)
    )


def test_ship_package_is_idempotent(spark):
    for _ in range(2):
        ship_package(spark)
    (archive,) = Path(SparkFiles.getRootDirectory()).glob("candor-*.zip")
    assert "candor/llm/suffix_array.py" in zipfile.ZipFile(archive).namelist()
