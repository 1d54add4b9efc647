"""Execution helpers for size-based broadcasting and repartitioning, and for running Spark jobs concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from statistics import median_low
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MEGABYTE = 1 << 20
BROADCAST_STORED_BYTES = 10 * MEGABYTE
BROADCAST_MEASURED_BYTES = 128 * MEGABYTE
SPREAD_BYTES = 512 * MEGABYTE
MAX_CONCURRENT_JOBS = 8

_SETTINGS_LOCK = threading.RLock()


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the size of the DataFrame's input files from plan statistics, without running a Spark job."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def measure_uncompressed_bytes(rows: DataFrame) -> int:
    """Scan the DataFrame and return its uncompressed size, measured as JSON."""
    return rows.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0


def cache_bytes(spark: SparkSession) -> int:
    """Estimate the total storage memory across executors, without running a Spark job."""
    memory_status = spark._jsc.sc().getExecutorMemoryStatus().values().toIndexedSeq()
    sizes = [memory_status.apply(index)._1() for index in range(memory_status.size())]
    # On a cluster the list also includes the driver, which runs no tasks.
    return median_low(sizes) * max(1, len(sizes) - 1)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure one side of a join and add a broadcast hint if it is within the size threshold.

    Larger DataFrames are returned unchanged. They fall back to a shuffle join, where adaptive query
    execution (AQE) splits skewed partitions.
    """
    return (
        broadcast(rows)
        if measure_uncompressed_bytes(rows) <= BROADCAST_MEASURED_BYTES
        else rows
    )


def broadcast_dictionary(entries: DataFrame) -> DataFrame:
    """Like `broadcast_if_small` for a stored lookup table of distinct entries, but skip the scan for small files."""
    return (
        broadcast(entries)
        if estimate_input_bytes(entries) <= BROADCAST_STORED_BYTES
        else broadcast_if_small(entries)
    )


def repartition_if_small(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small table across all cores, by `unique_key` if given. Large tables already have enough splits."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *unique_key)
        if estimate_input_bytes(rows) <= SPREAD_BYTES
        else rows
    )


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so that reading it does not require a Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)), spark_schema
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session configuration. Only one thread can hold the context at a time."""
    with _SETTINGS_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def map_concurrently(
    spark: SparkSession,
    task: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply `task` to each item in a thread pool, overlapping independent Spark jobs to improve cluster utilization."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda task: task(), tasks)
