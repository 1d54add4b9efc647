"""Tests for persisted job output: storage layout, idempotency, crash recovery and versioning."""

from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, udf

from candor.cluster import session_settings
from candor.operators.features import Featurizer
from candor.plans import (
    bronze,
    bronze_sql,
    corpus,
    corpus_sql,
    features,
    moderation,
    text,
    vocabulary,
    vocabulary_sql,
)
from candor.plans.inputs import Inputs
from candor.sources.catalog import CorpusCatalog
from candor.sources.file_tree import read_tree, write_tree
from candor.sources.numbered_table import (
    Batch,
    BatchNameConflict,
    NumberedTable,
    SchemaMismatch,
    BatchSplit,
)
from candor.sources.review_table import ReviewTable
from candor.sources.tables import read_table
from candor.sources.versions import IncrementalTable, Versions
from candor.storage import SHARED_FOLDER_SETTING, Folder, materialize, shared_folder
from tests.datasets import EDGE_CASE_TABLES, at, write_tables
from tests.helpers import (
    assert_same_table,
    get_file_mtimes,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture
def stop_at(monkeypatch):
    """Simulate a crash on the next attempt to publish a folder whose path has the given suffix."""

    def inject_failure(path_suffix: str) -> None:
        original_move_to = Folder.move_to

        def move_or_fail(source: Folder, target: Folder) -> None:
            if target.path.endswith(path_suffix):
                monkeypatch.setattr(Folder, "move_to", original_move_to)
                raise InterruptedError
            original_move_to(source, target)

        monkeypatch.setattr(Folder, "move_to", move_or_fail)

    return inject_failure


def test_publish_is_atomic_and_never_overwrites(spark, folder):
    def write_then_fail(staging_folder: Folder) -> None:
        staging_folder.write(spark.range(3))
        raise InterruptedError

    with pytest.raises(InterruptedError):
        (folder / "table").publish(write_then_fail)
    assert get_file_mtimes(folder.path) == {}
    assert (folder / "table").publish_table(spark.range(2))
    assert not (folder / "table").publish_table(spark.range(5))
    assert collect_sorted_tuples((folder / "table").read()) == [(0,), (1,)]


def test_materialize_writes_to_configured_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files
    )


def test_shared_folder_is_required_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(session)


def test_incremental_table_reads_every_version_across_compactions(spark, folder):
    def sum_ids(stored_df, increment_df):
        return stored_df.union(increment_df).agg(F.sum("id").alias("id"))

    table = IncrementalTable(folder, "id bigint", sum_ids, compact_every=2)
    assert table.read().count() == 0
    for version in range(1, 6):
        assert table.add(version, spark.range(version, version + 1))
    assert not table.add(3, spark.range(100))
    assert [table.read(version).first().id for version in range(1, 6)] == [
        1,
        3,
        6,
        10,
        15,
    ]
    assert Versions(folder / "snapshots").numbers() == [2, 4]
    with pytest.raises(LookupError):
        table.add(7, spark.range(1))


def test_large_table_skips_compaction_for_small_increment(spark, folder):
    table = IncrementalTable(
        folder, "id bigint", lambda acc, df: acc.union(df), compact_every=1
    )
    table.create(spark.range(100_000))
    table.add(1, spark.range(10))
    table.add(2, spark.range(50_000))
    assert Versions(folder / "snapshots").numbers() == [0, 2]
    assert table.read().count() == 150_010


def test_delete_survives_compaction_and_stale_upsert(spark, awkward_dir, folder):
    inputs = Inputs(spark, awkward_dir)
    table = ReviewTable(folder, compact_every=1)
    table.create(inputs.table("reviews"))
    table.merge(inputs.table("review_changes").filter("changed_at >= '2024-03-01'"))
    assert Versions(folder / "snapshots").numbers() == [0, 1]
    table.merge(inputs.table("review_changes").filter("changed_at < '2024-03-01'"))
    assert_same_table(
        table.read().drop("last_change_id"),
        run_sql(awkward_dir, bronze_sql.MERGED_TABLE),
    )


def test_raw_table_is_external_and_supports_partition_pruning(
    spark, awkward_dir, folder
):
    raw_df = corpus.setup_raw_table(
        spark, awkward_dir, folder.path, database="described"
    )
    table = spark.catalog.getTable("reviews_raw")
    assert (table.namespace, table.tableType) == (["described"], "EXTERNAL")
    assert table.description
    assert list(
        Path(folder.path).glob(
            "landing/*/reviewpolarity=positive/source=gigfarm/label=fake/*.txt"
        )
    )
    plan = (
        raw_df.filter("label = 'fake'")._jdf.queryExecution().executedPlan().toString()
    )
    assert "PartitionFilters: [isnotnull(label" in plan


def test_repeated_setup_resets_database_without_deleting_files(
    spark, awkward_dir, small_dir, folder
):
    corpus.setup_raw_table(spark, small_dir, folder.path, database="twice")
    spark.range(3).write.saveAsTable("twice.added_by_hand")
    mtimes_before = get_file_mtimes(folder.path)

    recreated_df = corpus.setup_raw_table(
        spark, awkward_dir, folder.path, database="twice"
    )
    assert_same_table(recreated_df, run_sql(awkward_dir, corpus_sql.RAW_TABLE))
    assert [table.name for table in spark.catalog.listTables("twice")] == [
        "reviews_raw"
    ]
    assert get_file_mtimes(folder.path).items() > mtimes_before.items()


def test_catalog_rejects_sql_injection_in_database_name(folder):
    with pytest.raises(ValueError, match="database name"):
        CorpusCatalog(folder, "other CASCADE --")


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_bronze_assigns_consecutive_row_numbers_in_group_order(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    bronze_df = corpus.build_bronze_table(spark, data_dir)
    rows = collect_sorted_tuples(bronze_df)
    raw_lines = run_sql(data_dir, corpus_sql.RAW_TABLE).select(bronze_df.columns[1:])
    assert bronze_df.columns == ["sno", "review", "reviewpolarity", "label", "source"]
    assert [row[0] for row in rows] == list(range(1, raw_lines.num_rows + 1))
    assert [row[2:] for row in rows] == sorted(row[2:] for row in rows)
    assert Counter(row[1:] for row in rows) == Counter(
        zip(*raw_lines.to_pydict().values(), strict=True)
    )


def test_bronze_build_is_idempotent_after_crash_or_dropped_database(
    spark, awkward_dir, small_dir, folder, stop_at
):
    catalog = CorpusCatalog(folder)
    stop_at("bronze/v000000")
    with pytest.raises(InterruptedError):
        corpus.build_bronze_table(spark, awkward_dir, folder.path)
    assert not spark.catalog.tableExists(catalog.bronze_name)

    bronze_rows = collect_sorted_tuples(
        corpus.build_bronze_table(spark, awkward_dir, folder.path)
    )
    mtimes_before = get_file_mtimes(folder.path)
    assert bronze_rows == collect_sorted_tuples(
        corpus.build_bronze_table(spark, awkward_dir)
    )
    assert (
        collect_sorted_tuples(corpus.build_bronze_table(spark, small_dir, folder.path))
        == bronze_rows
    )
    spark.sql(f"DROP DATABASE {catalog.database} CASCADE")
    assert (
        collect_sorted_tuples(corpus.build_bronze_table(spark, small_dir, folder.path))
        == bronze_rows
    )
    assert get_file_mtimes(folder.path) == mtimes_before


def test_landing_is_append_only_and_new_partitions_require_registration(
    spark, awkward_dir, folder
):
    files_df = read_table(spark, awkward_dir, "corpus_files")
    catalog = CorpusCatalog(folder)
    catalog.set_up(files_df.filter("file_path LIKE 'negative%'"))
    mtimes_before = get_file_mtimes(folder.path)
    catalog.land_more(files_df.filter("file_path LIKE 'positive%'"))
    assert catalog.raw_reviews().filter("reviewpolarity = 'positive'").count() == 0
    for _ in range(2):
        catalog.register_partitions()
        assert_same_table(
            catalog.raw_reviews(), run_sql(awkward_dir, corpus_sql.RAW_TABLE)
        )
    assert get_file_mtimes(folder.path).items() > mtimes_before.items()


def test_write_tree_preserves_bytes_and_writes_only_under_root(
    spark, awkward_dir, folder
):
    root = folder / "tree"
    files_df = read_table(spark, awkward_dir, "corpus_files")
    n_files = write_tree(files_df, root)
    content_by_path = {
        path: content for path, content, _ in EDGE_CASE_TABLES["corpus_files"]
    }
    written_files = [Path(file) for file in get_file_mtimes(folder.path)]
    assert len(written_files) == n_files
    assert all(
        file.read_bytes() == content_by_path[str(file.relative_to(root.path))].encode()
        for file in written_files
    )
    assert collect_sorted_tuples(
        corpus.compact_corpus_files(spark, "unused", corpus_dir=root.path)
    ) == collect_sorted_tuples(read_tree(root))
    with pytest.raises(FileExistsError):
        write_tree(files_df, root)


def test_validation_quarantines_invalid_files(spark, awkward_dir, folder):
    corpus.validate_corpus_files(spark, awkward_dir, folder.path)
    output_folder = Versions(folder / "checked_files").current()
    accepted, quarantined = (
        (output_folder / f"route={route}").read().collect()
        for route in ("accepted", "quarantine")
    )
    assert {row.status for row in accepted} == {"ok"}
    assert (
        len({row.status for row in quarantined} - {"ok"})
        == len({row.status for row in quarantined})
        == 7
    )
    assert {row[:2] for row in accepted + quarantined} == {
        row[:2] for row in EDGE_CASE_TABLES["corpus_files"]
    }


def test_export_is_globally_sorted_across_part_files(spark, medium_dir, folder):
    settings = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        bronze.numbered_working_set(spark, medium_dir, folder.path)
    output_folder = Versions(folder / "working_set").current()
    part_files = sorted(Path(output_folder.path).glob("*.parquet"))
    assert len(part_files) == 12
    row_numbers = [
        sno for file in part_files for sno in pq.read_table(file)["sno"].to_pylist()
    ]
    assert row_numbers == list(range(1, output_folder.read_note()["n_rows"] + 1))


def test_numbered_table_enforces_schema(spark, folder):
    table = NumberedTable(folder)
    df = spark.range(2).withColumn("note", lit("a"))
    table.append(Batch("first", df, ["id"]))
    mtimes_before = get_file_mtimes(folder.path)
    wider_batch = Batch("wider", df.withColumn("stars", lit(5)), ["id"])
    with pytest.raises(SchemaMismatch, match="id is int"):
        table.append(
            wider_batch,
            Batch("retyped", df.selectExpr("int(id)"), ["id"]),
            allow_new_columns=True,
        )
    with pytest.raises(SchemaMismatch, match="new column stars"):
        table.append(wider_batch)
    with pytest.raises(BatchNameConflict, match="first"):
        table.append(Batch("first", df.withColumn("note", lit("b")), ["id"]))
    table.append(Batch("first", df, ["id"]))
    assert get_file_mtimes(folder.path) == mtimes_before

    table.append(
        Batch("empty", df.limit(0), ["id"]),
        wider_batch,
        wider_batch,
        allow_new_columns=True,
    )
    table.append(Batch("narrower", spark.range(1), ["id"]))
    assert collect_sorted_tuples(table.read()) == [
        (1, 0, "a", None),
        (2, 1, "a", None),
        (3, 0, "a", 5),
        (4, 1, "a", 5),
        (5, 0, None, None),
    ]
    assert get_file_mtimes(folder.path).items() > mtimes_before.items()


def test_initial_load_scans_reviews_only_for_range_bounds_and_sort(
    spark, awkward_dir, folder, monkeypatch
):
    n_rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row() -> bool:
        n_rows_read.add(1)
        return True

    def read_table_with_counter(spark, data_dir, name):
        df = read_table(spark, data_dir, name)
        return df.filter(count_row.asNondeterministic()()) if name == "reviews" else df

    monkeypatch.setattr(bronze, "read_table", read_table_with_counter)
    appended_df = bronze.bronze_append(spark, awkward_dir, folder.path)
    assert_same_table(appended_df, run_sql(awkward_dir, bronze_sql.APPENDED_TABLE))
    assert n_rows_read.value == 2 * len(EDGE_CASE_TABLES["reviews"])


def test_write_time_digests_handle_nulls_duplicates_and_empty_batches(spark, folder):
    records = [
        (1, "a", 7),
        (1, "a", 7),
        (1, "", 8),
        (2, None, None),
        (None, "b", 9),
        (None, None, None),
    ]
    table = NumberedTable(folder)
    df = spark.createDataFrame(records, "id bigint, note string, day int")
    batches = [
        Batch("odd", df, ["day"], omit=["day"]),
        Batch("empty", df.filter("id < 0"), ["day"], omit=["day"]),
    ]
    conflicting_batch = batches[0]._replace(rows=df.withColumn("day", col("day") + 1))
    with pytest.raises(BatchNameConflict, match="odd"):
        table.append(*batches, conflicting_batch)
    assert get_file_mtimes(folder.path) == {}

    table.append(*batches)
    mtimes_before = get_file_mtimes(folder.path)
    hash_sum = sum(row[0] for row in df.selectExpr("xxhash64(*)").collect())
    digests = Versions(folder).current().read_note()["digests"]
    assert digests == {"odd": f"6-{hash_sum % 2**64:016x}", "empty": f"0-{0:016x}"}
    table.append(*batches)
    with pytest.raises(BatchNameConflict, match="odd"):
        table.append(conflicting_batch)
    assert get_file_mtimes(folder.path) == mtimes_before


def test_append_preserves_null_keys_null_text_and_duplicate_reviews(
    spark, folder, tmp_path
):
    reviews = [(None, "no key"), (1, None), (2, ""), (2, "")]
    posts = [
        (key, None, None, None, None, None, at(day))
        for key, day in ((None, "2024-01-05"), (1, "2024-02-05"))
    ]
    data_dir = write_tables(
        tmp_path / "odd", {"reviews": reviews, "review_feed": posts * 2}
    )
    expected = [(sno, *review, None) for sno, review in enumerate(reviews, 1)]
    expected += [(5, None, None, None), (6, None, None, 1)]
    for _ in range(2):
        appended_df = bronze.bronze_append(spark, data_dir, folder.path)
        assert (
            collect_sorted_tuples(
                appended_df.select("sno", "review_id", "review", "post_id")
            )
            == expected
        )


def test_append_job_count_does_not_grow_with_month_count(spark, folder, tmp_path):
    def count_jobs(n_months: int) -> int:
        posts = [
            (key, "", None, None, None, None, at(f"2024-{1 + key % n_months:02d}-05"))
            for key in range(24)
        ]
        job_group = f"{n_months} months"
        sc = spark.sparkContext
        data_dir = write_tables(
            tmp_path / str(n_months), {"reviews": [(1, "")], "review_feed": posts}
        )
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            appended_df = bronze.bronze_append(
                spark, data_dir, (folder / job_group).path
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert_same_table(appended_df, run_sql(data_dir, bronze_sql.APPENDED_TABLE))
        assert (
            len(Versions(folder / job_group / "numbered_reviews").numbers())
            == 1 + n_months
        )
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_jobs(6) <= count_jobs(1)


def test_split_batch_append_matches_separate_batches(spark, folder):
    edge_case_rows = [
        (None, None, 1),
        (None, "a", 2),
        (3, "", 2),
        (3, "", 2),
        (5, None, -1),
        (4, "b", 10),
    ]
    df = spark.createDataFrame(
        [*edge_case_rows, *((key, "hot", 9) for key in range(200))],
        "id bigint, note string, day int",
    )
    split_batch = Batch("rows", df, ["id"], ["day"], BatchSplit("day", "id"))
    daily_batches = [
        Batch(
            f"rows of {day} from {first_id}",
            df.filter(col("day") == day),
            ["id"],
            ["day"],
        )
        for day, first_id in [(-1, 5), (1, None), (2, 3), (9, 0), (10, 4)]
    ]

    def append_and_read_versions(name: str, *batches: Batch) -> list[tuple]:
        table = NumberedTable(folder / name)
        versions = Versions(folder / name)
        table.append(daily_batches[2])
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            table.append(*batches)
        return [
            (version.read_note(), collect_sorted_tuples(version.read()))
            for version in map(versions.at, versions.numbers())
        ]

    assert append_and_read_versions("split", split_batch) == append_and_read_versions(
        "one by one", *daily_batches
    )
    table = NumberedTable(folder / "split")
    mtimes_before = get_file_mtimes(folder.path)
    null_day_df = df.withColumn("day", lit(None).cast("int"))
    for noop_df in (df, df.limit(0), null_day_df):
        table.append(split_batch._replace(rows=noop_df))
    with pytest.raises(BatchNameConflict, match="rows of -1 from 5"):
        table.append(split_batch._replace(rows=df.withColumn("note", lit("other"))))
    with pytest.raises(SchemaMismatch, match="id is int"):
        table.append(
            split_batch._replace(rows=df.withColumn("id", col("id").cast("int")))
        )
    with pytest.raises(ValueError, match="no day"):
        table.append(split_batch._replace(rows=df.union(null_day_df)))
    assert get_file_mtimes(folder.path) == mtimes_before


def test_model_fit_and_transform_work_after_append(spark, folder):
    NumberedTable(folder).append(Batch("first", spark.range(2), ["id"]))
    train_df = spark.createDataFrame(
        [(label, Vectors.dense(label)) for label in (0.0, 1.0)], ["label", "features"]
    )
    scored_df = LogisticRegression(maxIter=2).fit(train_df).transform(train_df)
    assert collect_sorted_tuples(scored_df.select("label", "prediction")) == [
        (0, 0),
        (1, 1),
    ]


def test_append_resumes_after_crash_without_gaps_or_duplicates(
    spark, awkward_dir, folder, stop_at
):
    stop_at("v000002")
    with pytest.raises(InterruptedError):
        bronze.bronze_append(spark, awkward_dir, folder.path)
    assert "post_id" not in Versions(folder / "numbered_reviews").at(0).read().columns
    expected = run_sql(awkward_dir, bronze_sql.APPENDED_TABLE)
    assert (
        len(EDGE_CASE_TABLES["reviews"])
        < NumberedTable(folder / "numbered_reviews").read().count()
        < expected.num_rows
    )
    for _ in range(2):
        assert_same_table(
            bronze.bronze_append(spark, awkward_dir, folder.path), expected
        )
    assert set(NumberedTable(folder / "numbered_reviews").read().columns) == set(
        expected.column_names
    )


def test_late_arriving_rows_are_appended_exactly_once(spark, folder, tmp_path):
    days = {1: "2024-01-05", 2: "2024-01-20", 3: "2024-02-01", 4: "2023-12-31"}
    posts = [
        (key, f"post {key}", None, None, None, None, at(day))
        for key, day in days.items()
    ]
    reviews = [(7, "first review"), (6, "later review")]
    initial_dir = write_tables(
        tmp_path / "earlier", {"reviews": reviews[:1], "review_feed": posts[:1]}
    )
    updated_dir = write_tables(
        tmp_path / "grown", {"reviews": reviews, "review_feed": posts * 2}
    )
    bronze.bronze_append(spark, initial_dir, folder.path)

    expected = list(
        enumerate(
            ["first review", "post 1", "later review", "post 4", "post 2", "post 3"], 1
        )
    )
    assert (
        collect_sorted_tuples(
            bronze.bronze_append(spark, updated_dir, folder.path).select(
                "sno", "review"
            )
        )
        == expected
    )
    mtimes_before = get_file_mtimes(folder.path)
    assert (
        collect_sorted_tuples(
            bronze.bronze_append(spark, updated_dir, folder.path).select(
                "sno", "review"
            )
        )
        == expected
    )
    assert get_file_mtimes(folder.path) == mtimes_before


def test_upsert_is_atomic_and_idempotent(spark, awkward_dir, folder, stop_at):
    table = ReviewTable(folder / "reviews")
    stop_at("increments/v000001")
    with pytest.raises(InterruptedError):
        bronze.bronze_upsert(spark, awkward_dir, folder.path)
    assert_same_table(
        table.read().drop("last_change_id"),
        run_sql(awkward_dir, "SELECT * FROM reviews"),
    )
    expected = run_sql(awkward_dir, bronze_sql.MERGED_TABLE)
    for _ in range(2):
        assert_same_table(
            bronze.bronze_upsert(spark, awkward_dir, folder.path), expected
        )
    assert collect_sorted_tuples(
        table.set_aside().select("change_id", "change_type")
    ) == [(15, "touch"), (19, "Upsert")]


def test_time_travel_reads_every_monthly_version(spark, awkward_dir, folder, tmp_path):
    bronze.bronze_version_history(spark, awkward_dir, folder.path)
    table = ReviewTable(folder / "monthly_reviews")
    for version, cutoff in enumerate(
        ["2024-01-01", "2024-02-01", "2024-04-01", "2024-07-01"]
    ):
        changes = [
            change
            for change in EDGE_CASE_TABLES["review_changes"]
            if change[3] < at(cutoff)
        ]
        as_of_dir = write_tables(
            tmp_path / cutoff, EDGE_CASE_TABLES | {"review_changes": changes}
        )
        assert_same_table(
            table.read(version).drop("last_change_id"),
            run_sql(as_of_dir, bronze_sql.MERGED_TABLE),
        )
    with pytest.raises(LookupError):
        table.read(4)


def test_version_history_is_append_only_and_includes_late_changes(
    spark, awkward_dir, folder, tmp_path
):
    initial_changes = [
        row
        for row in EDGE_CASE_TABLES["review_changes"]
        if row[3] < at("2024-04-01") and row[0] not in (11, 22)
    ]
    initial_dir = write_tables(
        tmp_path / "earlier", EDGE_CASE_TABLES | {"review_changes": initial_changes}
    )
    initial_history = collect_sorted_tuples(
        bronze.bronze_version_history(spark, initial_dir, folder.path)
    )
    mtimes_before = get_file_mtimes(folder.path)
    updated_history = collect_sorted_tuples(
        bronze.bronze_version_history(spark, awkward_dir, folder.path)
    )
    assert updated_history[:3] == initial_history and len(updated_history) == 4
    assert get_file_mtimes(folder.path).items() > mtimes_before.items()
    current_df = ReviewTable(folder / "monthly_reviews").read().drop("last_change_id")
    assert_same_table(current_df, run_sql(awkward_dir, bronze_sql.MERGED_TABLE))
    assert updated_history[-1][2:4] == (
        current_df.count(),
        current_df.filter("label = 'fake'").count(),
    )


def test_late_changes_create_new_version_for_existing_month(spark, folder, tmp_path):
    reviews = [(key, "text") for key in range(3)]
    days = {0: "2024-01-20", 1: "2024-01-10"}
    deletes = [(10 + key, key, "delete", at(day)) for key, day in days.items()]
    stale_upsert = (20, 0, "upsert", at("2024-01-15"), "too late")
    initial_dir = write_tables(
        tmp_path / "earlier", {"reviews": reviews, "review_changes": deletes[:1]}
    )
    updated_dir = write_tables(
        tmp_path / "grown",
        {"reviews": reviews, "review_changes": [*deletes, stale_upsert]},
    )
    bronze.bronze_version_history(spark, initial_dir, folder.path)

    january = at("2024-01-01").date()
    expected = [
        (0, None, 3, 0, 3, 0, 0),
        (1, january, 2, 0, 0, 1, 0),
        (2, january, 1, 0, 0, 1, 0),
    ]
    assert (
        collect_sorted_tuples(
            bronze.bronze_version_history(spark, updated_dir, folder.path)
        )
        == expected
    )
    mtimes_before = get_file_mtimes(folder.path)
    assert (
        collect_sorted_tuples(
            bronze.bronze_version_history(spark, updated_dir, folder.path)
        )
        == expected
    )
    assert get_file_mtimes(folder.path) == mtimes_before


def test_term_stats_refresh_skips_unchanged_reviews(
    spark, awkward_dir, folder, tmp_path
):
    vocabulary.refresh_term_stats(spark, awkward_dir, folder.path)
    changed_ids = {change[1] for change in EDGE_CASE_TABLES["review_changes"]}
    # Give unchanged reviews sentinel text that would appear in the result if they were reprocessed.
    tampered_reviews = [
        review if review[0] in changed_ids else (review[0], "tampered")
        for review in EDGE_CASE_TABLES["reviews"]
    ]
    tampered_dir = write_tables(
        tmp_path, EDGE_CASE_TABLES | {"reviews": tampered_reviews}
    )
    refreshed_df = vocabulary.refresh_term_stats(spark, tampered_dir, folder.path)
    assert_same_table(
        refreshed_df, run_sql(awkward_dir, vocabulary_sql.REFRESHED_TERM_STATS)
    )


def test_stored_training_texts_and_labels_rejoin_on_key(spark, awkward_dir, folder):
    training_df = features.prepare_training_sets(spark, awkward_dir, folder.path)
    output_folder = Versions(folder / "training_sets").current()
    joined_df = (
        (output_folder / "texts")
        .read()
        .join((output_folder / "labels").read(), ["review_id", "split"])
    )
    assert collect_sorted_tuples(
        joined_df.select(*training_df.columns)
    ) == collect_sorted_tuples(training_df)
    assert output_folder.read_note()["n_rows"] == training_df.count()


def test_lemmatized_terms_are_stored_as_plain_arrays(spark, awkward_dir, folder):
    text.lemmatize_reviews(spark, awkward_dir, folder.path)
    terms_df = Versions(folder / "review_terms").current().read()
    assert terms_df.filter(col("review_id") == 2**40).first().terms == [
        "room",
        "clean",
        "run",
    ]


def test_saved_featurizer_reproduces_stored_vectors_from_raw_text(
    spark, awkward_dir, folder
):
    features.fit_text_features(spark, awkward_dir, folder.path)
    output_folder = Versions(folder / "text_features").current()
    stored_vectors = dict((output_folder / "vectors").read().collect())
    assert len(stored_vectors) == len(EDGE_CASE_TABLES["reviews"])
    featurizer = Featurizer.load(output_folder / "featurizer")
    assert (
        dict(featurizer.transform(Inputs(spark, awkward_dir).reviews()).collect())
        == stored_vectors
    )


def test_feed_filter_rerun_replaces_routed_posts(spark, awkward_dir, folder):
    for _ in range(2):
        moderation.filter_review_feed(spark, awkward_dir, folder.path)
    output_folder = Versions(folder / "routed_posts").current()
    flagged, unflagged = (
        (output_folder / f"route={route}").read().collect()
        for route in ("flagged", "kept")
    )
    assert (
        min(row.p_fake for row in flagged) > 0.5 >= max(row.p_fake for row in unflagged)
    )
    expected = {(post[0], post[1], 30) for post in EDGE_CASE_TABLES["review_feed"]}
    assert Counter(
        (row.post_id, row.review, row.model_id) for row in flagged + unflagged
    ) == Counter(expected)


def test_rescoring_writes_one_score_per_post_from_new_model(spark, awkward_dir, folder):
    moderation.rescore_with_new_model(spark, awkward_dir, folder.path)
    score_versions = Versions(folder / "post_scores")
    posts_per_model = [
        collect_sorted_tuples(
            score_versions.at(version).read().groupBy("model_id").count()
        )
        for version in score_versions.numbers()
    ]
    assert posts_per_model == [[(20, 62)], [(30, 62)]]
