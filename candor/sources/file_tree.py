"""Read and write a corpus as a directory tree of text files, one row per file."""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substr

from candor.functions import paths
from candor.storage import Folder

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
TREE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "[^._]*.txt"}


def decode_files(files: DataFrame, root: Folder) -> DataFrame:
    """Convert non-empty `binaryFile` rows to `file_path` (relative to `root`), `file_text` and `n_bytes`."""
    root_length = len(root.qualified_path.rstrip("/"))
    return files.filter("length > 0").select(
        substr("path", lit(root_length + 2)).alias("file_path"),
        col("content").cast("string").alias("file_text"),
        col("length").alias("n_bytes"),
    )


def read_tree(root: Folder) -> DataFrame:
    """Recursively read all non-empty, non-hidden `.txt` files, preserving their content byte for byte."""
    return decode_files(
        root.spark.read.format("binaryFile").options(**TREE_OPTIONS).load(root.path),
        root,
    )


def write_tree(files: DataFrame, root: Folder) -> int:
    """Write each row's `file_text` to its `file_path` under the new folder `root` and return the file count.

    Rows with null text or non-portable paths are skipped. Spark's built-in writers generate their own
    file names, so tasks write these files directly. Task retries are idempotent.
    """
    if root.exists():
        raise FileExistsError(f"{root.path} exists already")
    # Arrow uses the s3 URI scheme where Hadoop uses s3a.
    root_uri = re.sub(r"^s3a:", "s3:", root.create().uri)

    def write_files(batches):
        file_system, base = FileSystem.from_uri(root_uri)
        created_folders = set()
        for batch in batches:
            for path, text in zip(
                batch["file_path"].to_pylist(), batch["file_text"], strict=True
            ):
                folder = f"{base}/{path}".rpartition("/")[0]
                if folder not in created_folders:
                    file_system.create_dir(folder)
                    created_folders.add(folder)
                with file_system.open_output_stream(
                    f"{base}/{path}", compression=None
                ) as stream:
                    stream.write(text.as_buffer())
            yield pa.record_batch({"n_files": [batch.num_rows]})

    valid_files = files.filter(
        col("file_text").isNotNull() & paths.is_portable_path("file_path")
    )
    file_counts = valid_files.select("file_path", "file_text").mapInArrow(
        write_files, "n_files bigint"
    )
    return file_counts.agg(F.sum("n_files")).first()[0] or 0
