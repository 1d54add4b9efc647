"""Approximate term statistics from sketches that use fixed memory regardless of term cardinality."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from candor.cluster import session_settings
from candor.storage import checkpoint

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_LOG2_REGISTERS = 14
_MERGE_GROUPS = 256
# Above this many groups, a task falls back to sort-based aggregation. The default of 128 is too low for 16 KB sketches.
_SKETCH_AGGREGATION_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192"
}


def estimate_distinct_terms(term_rows: DataFrame, by: str) -> DataFrame:
    """Count documents and occurrences, and estimate the number of distinct terms, per group and overall.

    The grand total row has `is_total` set and is computed by merging the group sketches, avoiding a second pass.
    """
    group_sketches = term_rows.groupBy(by).agg(
        expr("count_if(coalesce(position, 0) = 0) AS n_documents"),
        count("term").alias("n_occurrences"),
        hll_sketch_agg("term", _LOG2_REGISTERS).alias("sketch"),
    )
    with session_settings(term_rows.sparkSession, _SKETCH_AGGREGATION_SETTINGS):
        group_sketches = checkpoint(group_sketches)
    exploded = group_sketches.selectExpr("*", "explode(array(false, true)) AS is_total")
    zero_total = term_rows.sparkSession.sql(
        "SELECT true AS is_total, 0L AS n_documents, 0L AS n_occurrences"
    )
    rollup_input = exploded.unionByName(zero_total, allowMissingColumns=True)
    return rollup_input.groupBy(
        "is_total", when(~col("is_total"), col(by)).alias(by)
    ).agg(
        F.sum("n_documents").alias("n_documents"),
        F.sum("n_occurrences").alias("n_occurrences"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_terms"),
    )


def find_frequent_terms(term_rows: DataFrame, min_share: float) -> DataFrame:
    """Find heavy hitters: every term with at least `min_share` of all occurrences, and none with under half that.

    Uses the Misra-Gries sketch behind `approx_top_k`, whose count error is at most 3.5 / capacity of the
    total. The capacity bounds the error to 25% of `min_share`, and the threshold is 75% of `min_share`.
    Partial sketches are merged in two stages so that no single task has to read them all.
    """
    capacity = math.ceil(3.5 / (min_share / 4))
    max_terms = math.ceil(2 / min_share)
    grouped = term_rows.select(
        "term", pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("merge_group")
    )
    # Spark cannot combine zero sketches, so add a null-term row to guarantee at least one.
    occurrences = grouped.union(
        term_rows.sparkSession.sql("SELECT string(NULL) AS term, 0 AS merge_group")
    )
    partial_sketches = occurrences.groupBy("merge_group").agg(
        expr(
            f"approx_top_k_accumulate(term, {capacity}) FILTER (WHERE term IS NOT NULL) AS summary"
        ),
        count("term").alias("n"),
    )
    merged_sketch = partial_sketches.agg(
        expr(f"approx_top_k_combine(summary, {capacity}) AS summary"),
        F.sum("n").alias("total_occurrences"),
    )
    estimates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(summary, {max_terms})) AS (term, approx_occurrences)",
        "total_occurrences",
    )
    return estimates.filter(
        col("approx_occurrences") >= col("total_occurrences") * (0.75 * min_share)
    )
