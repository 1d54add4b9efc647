"""Tests that streaming jobs produce the same tables regardless of arrival order or crash timing."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from candor.cluster import session_settings
from candor.functions.sampling import train_only_split
from candor.operators.classifier import Classifier, Settings, TrainingSet
from candor.operators.lexicon import Lexicon
from candor.plans.inputs import Inputs
from candor.storage import Folder
from candor.streaming import moderation, moderation_sql, tables, tables_sql
from candor.streaming.backfill import Backfill
from candor.streaming.runner import StreamJob, read_inbox_stream, read_tree_stream
from tests.datasets import EDGE_CASE_TABLES, make_arrow_table, at, write_tables
from tests.helpers import assert_same_table, run_sql, collect_sorted_tuples

# (job, SQL for the expected result, first folder published while writing the second micro-batch)
STREAMS = [
    (
        tables.stream_bronze_upsert,
        tables_sql.REVIEWS_WITH_LAST_CHANGE,
        "increments/v000002",
    ),
    (tables.stream_term_stats, tables_sql.FEED_VOCABULARY, "increments/v000002"),
    (moderation.stream_filter_feed, moderation_sql.ROUTED_POSTS, "flagged/v000002"),
    (
        moderation.stream_hotel_daily_flags,
        moderation_sql.DAILY_FLAGS,
        "increments/v000002",
    ),
    (
        moderation.stream_live_confusion,
        moderation_sql.DAILY_CONFUSION,
        "counts/increments/v000002",
    ),
]


@pytest.fixture(scope="module")
def reversed_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("reversed"),
        {name: rows[::-1] for name, rows in EDGE_CASE_TABLES.items()},
    )


@pytest.mark.parametrize(
    ("job", "sql", "crash_after"),
    STREAMS,
    ids=[stream[0].__name__ for stream in STREAMS],
)
def test_recovers_from_crash_between_write_and_commit(
    spark, awkward_dir, reversed_dir, folder, monkeypatch, job, sql, crash_after
):
    original_move_to = Folder.move_to

    def move_then_crash(source: Folder, target: Folder) -> None:
        original_move_to(source, target)
        if target.path.endswith(crash_after):
            raise InterruptedError("crashed on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed on purpose"
    ):
        patch.setattr(Folder, "move_to", move_then_crash)
        job(spark, reversed_dir, folder.path)
    assert_same_table(job(spark, reversed_dir, folder.path), run_sql(awkward_dir, sql))
    assert spark.streams.active == []


@pytest.mark.parametrize("sink_log_written", [False, True])
def test_file_ingest_resumes_after_mid_batch_crash(
    spark, awkward_dir, folder, monkeypatch, sink_log_written
):
    original_catch_up = StreamJob.catch_up
    logs_to_roll_back = (
        ["checkpoint/commits"]
        if sink_log_written
        else ["checkpoint/commits", "reviews/_spark_metadata"]
    )

    def crash_in_second_batch(job: StreamJob, *args) -> None:
        """Simulate a crash before commit by deleting the batch's log entries and keeping its data files."""
        original_catch_up(job, *args)
        if Path(folder.path, "checkpoint/commits/1").exists():
            for entry in [
                entry
                for log in logs_to_roll_back
                for entry in Path(folder.path, log).glob("*1*")
            ]:
                entry.unlink()
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StreamJob, "catch_up", crash_in_second_batch)
        tables.incremental_file_ingest(spark, awkward_dir, folder.path)
    resumed_df = tables.incremental_file_ingest(spark, awkward_dir, folder.path)
    assert_same_table(resumed_df, run_sql(awkward_dir, tables_sql.INGESTED_REVIEWS))


@pytest.mark.parametrize(("asked", "expected"), [(None, 7), (4, 4)])
def test_small_backfill_uses_configured_state_partition_count(
    spark, awkward_dir, folder, asked, expected
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        moderation.stream_filter_feed(
            spark, awkward_dir, folder.path, state_partitions=asked
        )
    assert len((folder / "routing/checkpoint/state/0").names()) == expected


def test_stream_reads_growing_input_table_in_place(
    spark, awkward_dir, folder, tmp_path
):
    feed_dir = tmp_path / "review_feed.parquet"
    job = moderation.stream_live_confusion
    for table in set(EDGE_CASE_TABLES) - {"review_feed"}:
        (tmp_path / f"{table}.parquet").symlink_to(f"{awkward_dir}/{table}.parquet")
    feed_dir.mkdir()
    for part_index in range(2):
        pq.write_table(
            make_arrow_table(
                "review_feed", EDGE_CASE_TABLES["review_feed"][part_index::2]
            ),
            feed_dir / f"part-{part_index}.parquet",
        )
        counts_df = job(spark, str(tmp_path), folder.path, in_place=True)
    assert_same_table(counts_df, run_sql(awkward_dir, moderation_sql.DAILY_CONFUSION))
    assert not (folder / "inbox").exists()
    with pytest.raises(ValueError, match="in_place=True"):
        job(spark, str(tmp_path), folder.path)


def test_streams_sharing_work_folder_receive_all_input_tables(
    spark, awkward_dir, folder
):
    moderation.stream_filter_feed(spark, awkward_dir, folder.path)
    counts_df = moderation.stream_live_confusion(spark, awkward_dir, folder.path)
    assert_same_table(counts_df, run_sql(awkward_dir, moderation_sql.DAILY_CONFUSION))
    ingested_df = tables.incremental_file_ingest(spark, awkward_dir, folder.path)
    assert_same_table(ingested_df, run_sql(awkward_dir, tables_sql.INGESTED_REVIEWS))


def test_late_label_updates_only_matching_state_row(spark, folder, tmp_path):
    posts = [
        (key, "luxury", None, None, None, None, at("2024-01-01"))
        for key in range(0, 300_000, 100)
    ]
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path / "data",
            EDGE_CASE_TABLES | {"review_feed": posts, "feed_labels": []},
        ),
    )
    assert (
        moderation.stream_live_confusion(spark, inputs.data_dir, folder.path).count()
        == 0
    )

    late_labels = [
        (posts[0][0], "real", at("2024-06-01")),
        (posts[-1][0], "fake", at("2024-06-01")),
    ]
    pq.write_table(
        make_arrow_table("feed_labels", late_labels),
        Path(folder.path, "inbox/feed_labels/late.parquet"),
    )
    confusion = moderation.LiveConfusion(folder / "confusion")
    streams = (
        read_inbox_stream(folder / "inbox" / table, table)
        for table in ("review_feed", "feed_labels")
    )
    query = confusion.follow(*streams, inputs.lexicon, inputs.model).start(
        availableNow=True
    )
    query.awaitTermination()
    (state_metrics,) = query.lastProgress.stateOperators
    assert (query.lastProgress.numInputRows, state_metrics.numRowsUpdated) == (
        2,
        2,
    ) and state_metrics.numRowsTotal > 250
    assert collect_sorted_tuples(confusion.read().drop("received_day")) == [
        (1, 1, 0, 0)
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (tables.incremental_file_ingest, tables_sql.INGESTED_REVIEWS),
        (moderation.stream_hotel_daily_flags, moderation_sql.DAILY_FLAGS),
        (moderation.stream_live_confusion, moderation_sql.DAILY_CONFUSION),
    ],
    ids=["files", "daily_flags", "confusion"],
)
def test_stream_processes_new_rows_after_backfill(
    spark, awkward_dir, folder, tmp_path, job, sql
):
    late_post = (999, "luxury", None, None, "alder", at("2001-01-01"), at("2025-01-01"))
    new_rows_by_table = {
        "corpus_files": [
            (
                "positive_polarity/truthful_from_New/fold1/t_alder_1.txt",
                "late\n",
                at("2001-01-01"),
            )
        ],
        "review_feed": [late_post, *EDGE_CASE_TABLES["review_feed"]],
        "feed_labels": [
            (58, "fake", at("2025-01-01")),
            (57, "real", at("2001-01-01")),
            (60, "real", at("2001-01-01")),
        ],
    }
    job(spark, awkward_dir, folder.path)
    for inbox in Path(folder.path, "inbox").iterdir():
        pq.write_table(
            make_arrow_table(inbox.name, new_rows_by_table[inbox.name]),
            inbox / "live.parquet",
        )
    updated_tables = {
        name: EDGE_CASE_TABLES[name] + rows for name, rows in new_rows_by_table.items()
    }
    updated_dir = write_tables(tmp_path / "all", EDGE_CASE_TABLES | updated_tables)
    for _ in range(2):
        assert_same_table(
            job(spark, awkward_dir, folder.path), run_sql(updated_dir, sql)
        )


@pytest.mark.parametrize("n_more_entries", [0, 200_001])
def test_saved_classifier_streaming_scores_match_batch_scores(
    spark, awkward_dir, folder, n_more_entries
):
    inputs = Inputs(spark, awkward_dir)
    backfill = Backfill(awkward_dir, folder)
    extra_entries_df = spark.range(n_more_entries).selectExpr(
        "concat('form', id)", "concat('lemma', id) AS word"
    )
    lexicon = Lexicon(
        inputs.table("stop_words").union(extra_entries_df.select("word")),
        inputs.table("lemmas").union(extra_entries_df),
    )
    training_set = TrainingSet.learn(
        inputs.stored_bags(inputs.labelled_reviews(train_only_split())), lexicon
    )
    training_set.fit(Settings(max_iter=5)).save(folder / "model")
    classifier = Classifier.load(folder / "model")
    scores_folder = folder / "scores"
    writer = (
        classifier.score(backfill.stream("review_feed"))
        .writeStream.format("parquet")
        .option("path", scores_folder.path)
    )
    backfill.run(StreamJob(writer, folder))
    assert scores_folder.read().count() == len(EDGE_CASE_TABLES["review_feed"])
    assert_same_table(
        scores_folder.read(), classifier.score(inputs.table("review_feed")).toArrow()
    )


def test_tree_stream_ingests_text_files_exactly_once_regardless_of_age(folder):
    def write_source_file(name: str, content: str) -> Path:
        file = Path(folder.path, "tree/negative_polarity/truthful_from_Web/fold1", name)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(content)
        return file

    def ingest_and_collect() -> list[tuple]:
        tables.ingest_files(read_tree_stream(folder / "tree"), folder).catch_up()
        return collect_sorted_tuples(
            tables.read_ingested_reviews(folder).selectExpr(
                "substring_index(file_path, '/', -1)", "review"
            )
        )

    write_source_file("t_alder_1.txt", "twice\n\ntwice\n")
    write_source_file("notes.md", "no review")
    assert (
        ingest_and_collect() == ingest_and_collect() == [("t_alder_1.txt", "twice")] * 2
    )
    os.utime(
        write_source_file("t_alder_2 - Copy.txt", "from the archive"), (10**9, 10**9)
    )
    assert ingest_and_collect() == [("t_alder_1.txt", "twice")] * 2 + [
        ("t_alder_2 - Copy.txt", "from the archive")
    ]
