"""Skew-resistant grouped aggregations that never require an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

_RANGES_PER_PARTITION = 4


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per key, in a form that can be joined to a table with skewed keys.

    Adaptive query execution only splits skewed partitions if both sides of the join come directly from a shuffle.
    Returning the key as an aggregate hides the output partitioning from the planner, which forces that shuffle.
    """
    return (
        df.groupBy(col(key).alias("_group"))
        .agg(F.min(key).alias(key), *aggregates)
        .drop("_group")
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    progress: Column,
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the sum of `amount` over preceding rows, grouped by `keys` or global if `keys` is empty.

    `progress` must increase from 0 to 1 along `order_by`. It splits each group into ranges that are summed
    in parallel; only the range totals are combined in one task. The result does not depend on the range boundaries.
    """
    n_ranges = _RANGES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucketed = df.withColumns(
        {"_stretch": floor(progress * n_ranges), "_amount": amount.cast("bigint")}
    )

    def sum_preceding(window: Window) -> Column:
        return F.sum("_amount").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("_amount")

    totals = bucketed.groupBy(*keys, "_stretch").agg(F.sum("_amount").alias("_amount"))
    offsets = totals.select(
        *keys,
        "_stretch",
        sum_preceding(Window.partitionBy(*keys).orderBy("_stretch")).alias("_base"),
    )
    local_sum = sum_preceding(Window.partitionBy(*keys, "_stretch").orderBy(*order_by))
    return bucketed.join(offsets, [*keys, "_stretch"]).select(
        *df.columns, (col("_base") + local_sum).alias(output_col)
    )
