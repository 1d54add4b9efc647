"""Versioned outputs, stored as immutable, numbered Parquet directories."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import StructType

from candor.cluster import estimate_input_bytes, create_small_dataframe
from candor.storage import Folder

COMPACT_EVERY = 32
# Compact a table only when its pending increments reach this fraction of its size, or the maximum count.
COMPACT_AT_FRACTION = 0.1
MAX_PENDING_INCREMENTS = 4096


@dataclass(frozen=True)
class Versions:
    """Manages version subdirectories (`v000000`, `v000001`, ...), each published atomically."""

    folder: Folder

    def at(self, version: int) -> Folder:
        return self.folder / f"v{version:06d}"

    def numbers(self) -> list[int]:
        return sorted(
            int(name[1:])
            for name in self.folder.names()
            if re.fullmatch(r"v-?\d+", name)
        )

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def current_number(self) -> int:
        versions = self.numbers()
        if not versions:
            raise FileNotFoundError(
                f"nothing has been written to {self.folder.path} yet"
            )
        return versions[-1]

    def current(self) -> Folder:
        return self.at(self.current_number())

    def replace(self, write_fn: Callable[[Folder], object]) -> Folder:
        """Publish the output of `write_fn` as a new version. Readers see the previous one until it is committed."""
        version_folder = self.at(self.next_number())
        if not version_folder.publish(write_fn):
            raise FileExistsError(f"another job has just written {version_folder.path}")
        return version_folder

    def replace_table(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish `df` as a new version and read it back from storage."""
        return self.replace(lambda staging: staging.write(df, partition_by)).read(
            df.schema
        )

    def read_all(
        self, schema: StructType | str, versions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the given versions (all by default) into a single DataFrame."""
        spark = self.folder.spark
        paths = [
            self.at(version).path
            for version in (self.numbers() if versions is None else versions)
        ]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(spark, [], schema)
        )


class IncrementalTable:
    """A merge-on-read table whose write cost scales with the update size rather than the table size.

    Version n is version n - 1 with the n-th increment applied by `merge(table, increments)`, which
    must give the same result however the increments are batched. Updates write only the increment;
    readers merge pending increments into the latest snapshot. Every `compact_every` versions, the
    table is compacted into a new snapshot if the pending increments reach a compaction threshold.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        compact_every: int = COMPACT_EVERY,
    ):
        self.folder = folder
        self._schema = schema
        self._merge = merge
        self._compact_every = compact_every
        self._snapshots = Versions(folder / "snapshots")
        self._increments = Versions(folder / "increments")

    @property
    def version(self) -> int:
        return max(self._increments.numbers(), default=0)

    def has(self, version: int) -> bool:
        return version == 0 or self._increments.at(version).exists()

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot (version 0) if it does not exist. Without one, the table starts empty."""
        self._snapshots.at(0).publish_table(df)

    def add(self, version: int, increment_df: DataFrame) -> bool:
        """Write the increment for `version`. Skip the write and return False if that version exists."""
        self._require(version - 1)
        is_new = self._increments.at(version).publish_table(increment_df)
        if version % self._compact_every == 0 and self._worth_compacting(version):
            self.compact(version)
        return is_new

    def add_many(
        self, versions: range, increments_df: DataFrame, version_column: str
    ) -> None:
        """Add increments for multiple versions in a single write. Every increment must be non-empty."""
        with self.folder.staging() as staging:
            staging.write(increments_df, [version_column])
            for version in versions:
                self._require(version - 1)
                (staging / f"{version_column}={version}").hand_over(
                    self._increments.at(version)
                )

    def compact(self, version: int) -> None:
        """Write a full snapshot of `version` so it can be read without a merge."""
        self._snapshots.at(version).publish(
            lambda staging: staging.write(self.read(version))
        )

    def increments(self, first_version: int, last_version: int) -> DataFrame:
        return self._increments.read_all(
            self._schema, range(first_version, last_version + 1)
        )

    def history(self, version_column: str) -> DataFrame:
        """Return all increments, with each row's version number in `version_column`."""
        version = (
            regexp_extract(col("_metadata.file_path"), r"/v(\d+)/[^/]+$", 1)
            if self.version
            else lit(None)
        )
        return self.increments(1, self.version).withColumn(
            version_column, version.cast("int")
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version` (the latest by default)."""
        version = self.version if version is None else version
        self._require(version)
        base_version, snapshot_df = self._last_snapshot(version)
        return (
            snapshot_df
            if base_version == version
            else self._merge(snapshot_df, self.increments(base_version + 1, version))
        )

    def _last_snapshot(self, version: int) -> tuple[int, DataFrame]:
        """Return the version and data of the latest snapshot at or before `version`, or an empty version 0."""
        latest_versions = [v for v in self._snapshots.numbers() if v <= version][-1:]
        return max(latest_versions, default=0), self._snapshots.read_all(
            self._schema, latest_versions
        )

    def _worth_compacting(self, version: int) -> bool:
        base_version, snapshot_df = self._last_snapshot(version)
        if version - base_version >= MAX_PENDING_INCREMENTS:
            return True
        return estimate_input_bytes(
            self.increments(base_version + 1, version)
        ) >= COMPACT_AT_FRACTION * estimate_input_bytes(snapshot_df)

    def _require(self, version: int) -> None:
        if not self.has(version):
            raise LookupError(f"{self.folder.path} has no version {version}")
