"""Utilities for running Python functions on Arrow batches in Spark tasks."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candor.cluster import MEGABYTE
from candor.storage import work_folder

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Any]

SLICE_BYTES = 2 * MEGABYTE

_SHIP_LOCK = threading.Lock()
_SHIPPED_CONTEXTS: weakref.WeakSet = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors via shared storage, so they do not need it installed."""
    with _SHIP_LOCK:
        if spark.sparkContext in _SHIPPED_CONTEXTS:
            return
        package_dir = Path(__file__).resolve().parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = work_folder(spark, package_dir.name)
        spark.sparkContext.addPyFile(
            folder.write_file(f"{Path(folder.path).name}.zip", buffer.getvalue())
        )
        _SHIPPED_CONTEXTS.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each partition. It must yield mappings of column names to lists, NumPy arrays or Arrow arrays."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each slice of `df` produced by `iter_text_slices`."""
    return map_batches(df, lambda batches: map(func, iter_text_slices(batches)), schema)


def iter_text_slices(
    batches: Batches, max_bytes: int = SLICE_BYTES, text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` in `text_col`. An oversized row gets its own slice."""
    for batch in batches:
        _, offsets = unpack_strings(batch[text_col])
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def unpack_strings(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, including the final end offset."""
    binary_array = strings.cast(pa.large_binary())
    if isinstance(binary_array, pa.ChunkedArray):
        binary_array = binary_array.combine_chunks()
    if not len(binary_array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = binary_array.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between consecutive offsets into binary strings. For bytes, this inverts `unpack_strings`."""
    bounds = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, bounds, data]
    ).cast(pa.binary())


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. The first row is always True."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start
