"""An append-only bronze table that ingests whole batches and assigns gapless sequence numbers."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from candor.cluster import map_concurrently, run_concurrently
from candor.operators.ranking import GroupedObservation, number_rows
from candor.sources.versions import Versions
from candor.storage import Folder


class SchemaMismatch(ValueError):
    """Raised when a batch's schema is incompatible with the table schema."""


class BatchNameConflict(ValueError):
    """Raised when a batch reuses the name of an earlier batch but contains different rows."""


class BatchSplit(NamedTuple):
    """Splits rows into one batch per integer value of `column`, named after that value and its minimum `key`.

    If `column` is null in every row, nothing is appended. A mix of null and non-null values is rejected.
    """

    column: str
    key: str


class _BatchPart(NamedTuple):
    """Metadata for one stored batch: an entire `Batch`, or the rows with a given `value` if it is split."""

    name: str
    digest: str
    n_rows: int
    value: int | None

    @classmethod
    def of(
        cls, name: str, subtotals: Sequence[Row], value: int | None = None
    ) -> _BatchPart:
        n_rows, hash_sum = (
            sum(int(row[column] or 0) for row in subtotals)
            for column in ("n_rows", "total")
        )
        return cls(name, f"{n_rows}-{hash_sum % 2**64:016x}", n_rows, value)


class Batch(NamedTuple):
    """Rows to be numbered in `order_by` order and stored without the columns in `omit`.

    `name` is the idempotency key used to detect redelivery. With a `split`, whose column must be in `omit`, the
    rows form a series of batches ordered by that column, all sharing a single sort and a single write.
    """

    name: str
    rows: DataFrame
    order_by: Sequence[str]
    omit: Sequence[str] = ()
    split: BatchSplit | None = None

    def checksums(self) -> list[Column]:
        """Return the aggregate expressions that, together with the row count, make up the digest."""
        return [
            F.sum(xxhash64(*self.rows.columns).cast("decimal(20, 0)")).alias("total")
        ]

    def digest(self) -> str:
        """Compute an order-independent digest of the rows."""
        return _BatchPart.of(
            self.name,
            self.rows.agg(count("*").alias("n_rows"), *self.checksums()).collect(),
        ).digest

    def number(self) -> tuple[DataFrame, list[_BatchPart]]:
        """Return the rows numbered from 1 and the ordered list of batch parts."""
        if not self.split:
            observation = GroupedObservation(aggregates=self.checksums())
            numbered = number_rows(self.rows, self.order_by, tally=observation)
            return numbered.rows, [_BatchPart.of(self.name, observation.subtotals)]

        column, key = self.split
        observation, parts = (
            GroupedObservation(
                [column], [*self.checksums(), F.min(key).alias("first")]
            ),
            [],
        )
        numbered = number_rows(self.rows, [column, *self.order_by], tally=observation)
        subtotals = [row for row in observation.subtotals if row[column] is not None]
        if 0 < len(subtotals) < len(observation.subtotals):
            raise ValueError(f"some rows of {self.name} have no {column}")
        for value, group in groupby(
            sorted(subtotals, key=itemgetter(column)), itemgetter(column)
        ):
            part_subtotals = list(group)
            min_key = min(
                (row["first"] for row in part_subtotals if row["first"] is not None),
                default=None,
            )
            parts.append(
                _BatchPart.of(
                    f"{self.name} of {value} from {min_key}", part_subtotals, value
                )
            )
        return numbered.rows, parts


class _TableState(NamedTuple):
    """Table metadata as of a given batch: digests by batch name, the last sequence number and the schema."""

    digests: dict[str, str]
    last_sno: int = 0
    schema: StructType = StructType([StructField("sno", LongType())])

    def holds(self, name: str, digest: str) -> bool:
        """Return whether the batch was already ingested. Raise if its name exists with a different digest."""
        if self.digests.get(name, digest) != digest:
            raise BatchNameConflict(
                f"batch {name} was delivered before with other rows"
            )
        return name in self.digests

    def after(
        self, batch: Batch, digest: str, n_rows: int, allow_new_columns: bool
    ) -> _TableState:
        """Return the state after appending a batch, which may omit columns but not change their types."""
        table_types = {
            field.name.lower(): field.dataType.simpleString() for field in self.schema
        }
        new_fields = []
        for field in batch.rows.drop(*batch.omit).schema:
            name = field.name.lower()
            dtype = field.dataType.simpleString()
            if name == "sno":
                raise SchemaMismatch(
                    f"batch {batch.name} brings its own sno, which only the table assigns"
                )
            if table_types.get(name, dtype) != dtype:
                raise SchemaMismatch(
                    f"{name} is {dtype} in batch {batch.name}, but {table_types[name]} in the table"
                )
            if name not in table_types:
                if self.digests and not allow_new_columns:
                    raise SchemaMismatch(
                        f"batch {batch.name} has the new column {name}; see allow_new_columns"
                    )
                new_fields.append(StructField(field.name, field.dataType))
        schema = StructType(self.schema.fields + new_fields)
        return _TableState(
            self.digests | {batch.name: digest}, self.last_sno + n_rows, schema
        )


class NumberedTable:
    """Stores each batch in a folder, with metadata recording the schema and last sequence number as of that batch.

    Data and metadata are committed in one rename, so an interrupted append leaves no gaps or duplicates.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._batches = Versions(folder)

    def _state(self) -> _TableState:
        if not self._batches.numbers():
            return _TableState({})
        metadata = self._batches.current().read_note()
        return _TableState(
            metadata["digests"],
            metadata["last_sno"],
            StructType.fromJson(metadata["schema"]),
        )

    def read(self) -> DataFrame:
        """Read all rows. Columns missing from a batch are filled with nulls."""
        return self._batches.read_all(self._state().schema)

    def unstored(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose `key` is not yet in the table, reading only the table's key column."""
        stored_df = self.read()
        return (
            df.join(stored_df.select(key).dropna(), key, "left_anti")
            if key in stored_df.columns
            else df
        )

    def append(self, *batches: Batch, allow_new_columns: bool = False) -> None:
        """Append batches in order, skipping those already ingested. If any fails validation, none is appended."""
        spark = self._folder.spark
        stored_state = self._state()
        # Only batches that share a name need comparing up front. Other digests are computed during numbering.
        name_counts = Counter(
            [*stored_state.digests, *(batch.name for batch in batches)]
        )
        digests = map_concurrently(
            spark,
            lambda batch: batch.digest() if name_counts[batch.name] > 1 else "",
            batches,
        )
        new_batches, validated_state = [], stored_state
        for batch, digest in zip(batches, digests, strict=True):
            if not validated_state.holds(batch.name, digest):
                validated_state = validated_state.after(
                    batch, digest, 0, allow_new_columns
                )
                new_batches.append(batch)

        # Batches are sorted and written concurrently; only the commits must happen in order.
        with self._folder.staging() as staging_dir:
            state, writes, commits = stored_state, [], []
            for index, (df, parts) in enumerate(
                map_concurrently(spark, Batch.number, new_batches)
            ):
                batch, folder, prev_state, existing_parts = (
                    new_batches[index],
                    staging_dir / str(index),
                    state,
                    [],
                )
                for part in parts:
                    if state.holds(part.name, part.digest):
                        existing_parts.append(part)
                        continue
                    state = state.after(
                        batch._replace(name=part.name),
                        part.digest,
                        part.n_rows,
                        allow_new_columns,
                    )
                    commits.append(
                        (
                            (
                                folder / f"{batch.split.column}={part.value}"
                                if batch.split
                                else folder
                            ),
                            state,
                        )
                    )
                if len(existing_parts) < len(parts):
                    writes.append(
                        partial(
                            _write,
                            folder,
                            batch,
                            df,
                            prev_state.last_sno,
                            existing_parts,
                        )
                    )

            run_concurrently(spark, *writes)
            for version, (folder, state) in enumerate(
                commits, len(stored_state.digests)
            ):
                folder.write_note(
                    digests=state.digests,
                    last_sno=state.last_sno,
                    schema=state.schema.jsonValue(),
                )
                folder.move_to(self._batches.at(version))


def _write(
    folder: Folder,
    batch: Batch,
    numbered: DataFrame,
    last_sno: int,
    known: Sequence[_BatchPart],
) -> None:
    """Write the rows with `sno` offset by `last_sno`. A split batch gets one partition per part not in `known`."""
    sno = col("sno") + last_sno
    if not batch.split:
        folder.write(numbered.withColumn("sno", sno).drop(*batch.omit))
        return
    column = batch.split.column
    for part in known:
        numbered = numbered.filter(col(column) != part.value)
        sno -= when(col(column) > part.value, part.n_rows).otherwise(0)
    df = numbered.withColumn("sno", sno).drop(
        *(name for name in batch.omit if name != column)
    )
    folder.write(df.sortWithinPartitions(column, "sno"), partition_by=[column])
