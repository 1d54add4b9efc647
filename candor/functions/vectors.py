"""Column expressions that read MLlib vectors without converting them to dense format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import arrays_zip, coalesce, inline, transform, unwrap_udt


def stored_values(vector: Column | str) -> Column:
    """Return the vector's stored values, which may include explicit zeros."""
    return unwrap_udt(vector)["values"]


def stored_indices(vector: Column | str) -> Column:
    """Return the indices corresponding to `stored_values`."""
    dense_indices = transform(stored_values(vector), lambda _, index: index)
    return coalesce(unwrap_udt(vector)["indices"], dense_indices)


def explode_vector(
    vector: Column | str, index_col: str = "slot", value_col: str = "value"
) -> Column:
    """Explode a vector into one (index, value) row per stored entry."""
    return inline(arrays_zip(stored_indices(vector), stored_values(vector))).alias(
        index_col, value_col
    )
