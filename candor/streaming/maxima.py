"""Per-key running maxima with retractions, which built-in streaming aggregations cannot emit."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, shiftright
from pyspark.sql.streaming.state import GroupStateTimeout

# Keys that differ only in this many low-order bits share a state entry, reducing calls into Python.
_PAGE_BITS = 10
_NULL_SENTINEL = -(2**63)


def track_maxima_changes(stream_df: DataFrame, key_column: str) -> DataFrame:
    """Track the running maximum of every value column per key. All columns must be integers.

    When a micro-batch changes a key's maxima, emit two rows: a retraction of the previous values with
    `sign` -1, and the new values with `sign` 1. A maximum is null until the key has a value in that column.
    """
    value_columns = [name for name in stream_df.columns if name != key_column]
    columns = [key_column, *value_columns]

    def pre_aggregate(batches):
        """Aggregate by key before the shuffle to limit skew from hot keys."""
        for batch in batches:
            maxima = (
                pa.table(batch)
                .group_by(key_column, use_threads=False)
                .aggregate([(name, "max") for name in value_columns])
            )
            yield from maxima.rename_columns(columns).to_batches()

    def update_state(_, pdf_iter, state):
        state_rows = np.frombuffer(
            state.get[0] if state.exists else b"", np.int64
        ).reshape(-1, len(columns))
        rows = np.concatenate(
            [state_rows, *(pdf.to_numpy()[:, : len(columns)] for pdf in pdf_iter)]
        )
        keys, key_indices = np.unique(rows[:, 0], return_inverse=True)
        before = np.full((len(keys), len(columns)), _NULL_SENTINEL)
        before[:, 0], before[key_indices[: len(state_rows)]] = keys, state_rows
        after = before.copy()
        np.maximum.at(after, key_indices, rows)

        changed = (after != before).any(axis=1)
        if changed.any():
            state.update((after.tobytes(),))
            change_rows = np.concatenate([before[changed], after[changed]])
            signs = np.repeat([-1, 1], changed.sum())
            yield pd.DataFrame(
                np.column_stack([change_rows, signs]), columns=[*columns, "sign"]
            )

    schema = ", ".join(f"{name} bigint" for name in columns)
    filled_df = stream_df.select(
        *(
            coalesce(col(name).cast("bigint"), lit(_NULL_SENTINEL)).alias(name)
            for name in columns
        )
    )
    grouped_by_page = (
        filled_df.mapInArrow(pre_aggregate, schema)
        .withColumn("page", shiftright(key_column, _PAGE_BITS))
        .groupBy("page")
    )
    changes_df = grouped_by_page.applyInPandasWithState(
        update_state,
        f"{schema}, sign bigint",
        "maxima binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return changes_df.withColumns(
        {name: nullif(name, lit(_NULL_SENTINEL)) for name in value_columns}
    )
