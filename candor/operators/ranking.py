"""Row numbering and ranking that avoid shuffling a whole table, or a large group, to a single task."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from candor.cluster import create_small_dataframe
from candor.storage import checkpoint

# monotonically_increasing_id() stores the row offset in this many low bits and the partition ID above them.
_ROW_OFFSET_BITS = 33
# Spark numbers output files with five digits, so beyond this their names no longer sort by partition.
_MAX_SORTED_PARTITIONS = 100_000
# Maximum number of salt buckets whose top-k rows are merged by a single task.
_SLICES_PER_TASK = 64


class NumberedRows(NamedTuple):
    rows: DataFrame
    n_rows: int


@dataclass
class GroupedObservation:
    """Extra aggregates for `number_rows` to compute while counting rows, like a grouped Observation.

    `number_rows` populates `subtotals` with one row per sorted partition and group, containing `n_rows`
    and the aggregates.
    """

    group_by: Sequence[str] = ()
    aggregates: Sequence[Column] = ()
    subtotals: list[Row] = field(default_factory=list)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "sno",
    tally: GroupedObservation | None = None,
) -> NumberedRows:
    """Assign row numbers 1..N by `order_by` and return the rows in that order.

    The rows are range-sorted and checkpointed, so each row's partition and offset stay stable even if
    executors are lost later. A row number is that offset plus the row count of all preceding partitions.
    """
    spark = df.sparkSession
    if int(spark.conf.get("spark.sql.shuffle.partitions")) > _MAX_SORTED_PARTITIONS:
        ordered = df.repartitionByRange(
            _MAX_SORTED_PARTITIONS, *order_by
        ).sortWithinPartitions(*order_by)
    else:
        ordered = df.orderBy(*order_by)
    indexed = checkpoint(ordered.withColumn("_place", monotonically_increasing_id()))
    indexed = indexed.withColumn("_partition", shiftright("_place", _ROW_OFFSET_BITS))

    tally = tally or GroupedObservation()
    partition_sizes = Counter()
    grouped = indexed.groupBy("_partition", *tally.group_by)
    tally.subtotals = grouped.agg(
        count("*").alias("n_rows"), *tally.aggregates
    ).collect()
    for subtotal in tally.subtotals:
        partition_sizes[subtotal["_partition"]] += subtotal["n_rows"]

    offsets, n_rows = [], 0
    for partition_id, size in sorted(partition_sizes.items()):
        offsets.append(
            {
                "_partition": partition_id,
                "_shift": n_rows + 1 - (partition_id << _ROW_OFFSET_BITS),
            }
        )
        n_rows += size
    offsets_df = broadcast(
        create_small_dataframe(spark, offsets, "_partition bigint, _shift bigint")
    )
    numbered = indexed.join(offsets_df, "_partition").select(
        expr("_place + _shift").alias(output_col), *df.columns
    )
    return NumberedRows(numbered, n_rows)


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based rank in `rank_col`.

    Each task keeps only its local top `k` rows per group before the shuffle. Spark does this automatically
    for a small `k`. For a larger `k`, groups are first ranked within salt buckets, starting with one bucket
    per shuffle partition and using fewer buckets in each round.
    """

    def select_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn(rank_col, rank).filter(col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = xxhash64(*df.columns)
        n_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        while n_buckets > 1:
            df = select_top_k(df, *group_by, pmod(salt, lit(n_buckets)))
            n_buckets = math.ceil(n_buckets / _SLICES_PER_TASK)
    return select_top_k(df, *group_by)
