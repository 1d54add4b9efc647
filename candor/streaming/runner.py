"""Sources and sinks shared by all streaming jobs.

The jobs count every row exactly once no matter how late it arrives, so none of them sets a watermark.
Previously seen keys are kept in the RocksDB state store, on executor disks and in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, first
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candor.cluster import MEGABYTE, session_settings
from candor.sources.file_tree import BINARY_FILE_SCHEMA, TREE_OPTIONS, decode_files
from candor.sources.tables import SCHEMAS, table_path
from candor.storage import Folder

# Micro-batch size limit per cluster core when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * MEGABYTE

_STREAMING = "org.apache.spark.sql.execution.streaming"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted file system a plain rename is atomic, and the default checkpoint manager spawns processes per rename.
_MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
}


@dataclass(frozen=True)
class StreamJob:
    """A configured stream and sink, ready to start. The checkpoint is stored in `folder`, alongside the output."""

    writer: DataStreamWriter
    folder: Folder

    def start(
        self, state_partitions: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start or resume the query with the given trigger, e.g. `processingTime="1 minute"`.

        The state partition count is fixed on the first start and defaults to the session's shuffle
        partition count. For other settings, session values override the library defaults.
        """
        spark = self.folder.spark
        defaults = _STATE_SETTINGS | (
            _MOUNTED_FOLDER_SETTINGS if self.folder.uri.startswith("file:") else {}
        )
        settings = {
            name: spark.conf.get(name, value) for name, value in defaults.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = self.writer.trigger(**trigger) if trigger else self.writer
        with session_settings(spark, settings):
            return writer.start(checkpointLocation=(self.folder / "checkpoint").path)

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        query = self.start(state_partitions, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _file_options(spark: SparkSession) -> dict[str, str]:
    return {
        "recursiveFileLookup": "true",
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": str(
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        ),
    }


def read_inbox_stream(inbox: Folder, table: str) -> DataFrame:
    """Stream an input table from the Parquet files arriving under `inbox`."""
    reader = inbox.spark.readStream.schema(SCHEMAS[table]).options(
        **_file_options(inbox.spark)
    )
    return reader.parquet(inbox.create().path)


def read_input_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream an input table directly from `data_dir`."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(**_file_options(spark))
    # Use a glob pattern so the path can match either a single file or a directory.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))


def read_tree_stream(root: Folder) -> DataFrame:
    """Stream text files from a corpus directory tree, one row per file."""
    reader = root.spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    return decode_files(
        reader.options(**_file_options(root.spark) | TREE_OPTIONS).load(
            root.create().path
        ),
        root,
    )


def store_batches(
    stream_df: DataFrame, folder: Folder, write_batch: Callable[[DataFrame, int], bool]
) -> StreamJob:
    """Build a job that calls `write_batch` with each micro-batch and its 1-based number, checkpointing in `folder`.

    Spark replays the last micro-batch after a failure, so `write_batch` must be idempotent and leave
    existing output untouched. It must return False if it did not consume the batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, batch_id + 1):
            # Force evaluation: streaming state only advances when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    return StreamJob(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch), folder
    )


def store_deduplicated_batches(
    stream_df: DataFrame,
    key_column: str,
    folder: Folder,
    write_batch: Callable[[DataFrame, int], bool],
) -> StreamJob:
    """Like `store_batches`, but deduplicate by `key_column`. Rows with the same key are assumed to be identical.

    A streaming `dropDuplicates` would shuffle all duplicates of a row to one task. Aggregations combine
    them before the shuffle, so two are used instead: a stateful running count per key, and a count within
    the micro-batch. A key is new if the two counts are equal.
    """
    running_counts_df = stream_df.groupBy(key_column).agg(count("*").alias("n_so_far"))
    combined_df = stream_df.unionByName(running_counts_df, allowMissingColumns=True)
    value_exprs = [
        first(name, ignorenulls=True).alias(name)
        for name in stream_df.columns
        if name != key_column
    ]
    is_new = expr("count_if(n_so_far IS NULL) = max(n_so_far) AS is_new")

    def write_new_rows(batch_df: DataFrame, version: int) -> bool:
        return write_batch(
            batch_df.groupBy(key_column)
            .agg(*value_exprs, is_new)
            .filter("is_new")
            .drop("is_new"),
            version,
        )

    return store_batches(combined_df, folder, write_new_rows)
