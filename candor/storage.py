"""Scratch storage and atomic writes on the cluster's shared file system.

Existing data is never overwritten. Output is written to a hidden staging directory and renamed on
completion, so a directory at its final path is always complete. Only staging and scratch directories
created by the running application are ever deleted.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_METADATA_FILE = "_note.json"


@dataclass(frozen=True)
class Folder:
    """A directory on any file system accessible to Spark. `folder / "name"` returns a subdirectory."""

    spark: SparkSession
    path: str

    @classmethod
    def from_uri(cls, spark: SparkSession, uri: str) -> Folder:
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def parent(self) -> Folder:
        return Folder(
            self.spark, self._files.makeQualified(self._location).getParent().toString()
        )

    @property
    def qualified_path(self) -> str:
        """The absolute path including its scheme, as it appears in Spark file listings."""
        return self._files.makeQualified(self._location).toString()

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> Folder:
        self._files.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path)

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write `df` as Parquet. Fails if the directory exists."""
        df.write.parquet(self.path, partitionBy=list(partition_by) or None)

    def read_note(self) -> dict[str, Any]:
        stream = self._files.open((self / _METADATA_FILE)._location)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_note(self, **metadata: Any) -> None:
        """Write metadata to a JSON sidecar file that table readers ignore."""
        self.write_file(_METADATA_FILE, json.dumps(metadata).encode())

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small file to this directory and return its path. Fails if the file exists."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return (self / name).qualified_path

    def move_to(self, target: Folder) -> None:
        target.parent.create()
        if target.exists() or not self._files.rename(self._location, target._location):
            raise FileExistsError(
                f"cannot move {self.path} to {target.path}; is another job writing there?"
            )

    def hand_over(self, target: Folder) -> None:
        """Idempotently move this directory to `target`. No-op if the source is missing or the target exists."""
        if self.exists() and not target.exists():
            self.move_to(target)

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a unique hidden staging subdirectory, and delete it and any remaining contents on exit."""
        staging = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging
        finally:
            staging._files.delete(staging._location, True)

    def publish(self, write_fn: Callable[[Folder], object]) -> bool:
        """Atomically create this directory from the output of `write_fn`. Skip and return False if it exists."""
        if self.exists():
            return False
        with self.parent.staging() as staging:
            write_fn(staging)
            staging.move_to(self)
        return True

    def publish_table(self, df: DataFrame, partition_by: Sequence[str] = ()) -> bool:
        return self.publish(lambda staging: staging.write(df, partition_by))


def shared_folder(spark: SparkSession) -> Folder:
    """Return the directory shared by all executors, as configured for the cluster."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="candor-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def work_folder(
    spark: SparkSession, job_name: str, work_dir: str | None = None
) -> Folder:
    """Return a job's working directory: `work_dir` if given, otherwise a unique path under the shared directory."""
    return (
        Folder(spark, str(work_dir))
        if work_dir
        else shared_folder(spark) / f"{job_name}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to a scratch table and read it back, so it is computed once and survives executor loss."""
    scratch = work_folder(df.sparkSession, "scratch")
    scratch.write(df, partition_by)
    scratch._files.deleteOnExit(scratch._location)
    return scratch.read(df.schema)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Unlike `materialize`, this preserves partitioning and row order within partitions."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession).path)
    return df.checkpoint()
