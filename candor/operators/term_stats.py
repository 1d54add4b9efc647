"""Term statistics and vocabulary selection.

A *term statistics* table has the columns `term`, `n_occurrences` and `doc_freq`, plus a totals row with a
null term whose `doc_freq` is the document count. Including the total makes the statistics additive across
sets of documents, which streaming, corrections and cross-validation all rely on.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, lit, sort_array, struct

from candor.functions.metrics import idf
from candor.operators.lexicon import Lexicon
from candor.operators.ranking import top_per_group
from candor.storage import materialize

VOCABULARY_SIZE = 10_000
TERM_STATS_SCHEMA = "term string, n_occurrences bigint, doc_freq bigint"
MAX_ROWS_FOR_LAST_TASK = 500_000


def term_stats(bags: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute term statistics for documents with a `terms` array, grouped by the `by` columns."""
    # Appending a document's distinct terms to its occurrences gives both counts in one aggregation.
    exploded = bags.select(
        *by,
        F.size("terms").alias("n_terms"),
        expr(
            "posexplode(concat(terms, array_distinct(terms), array(NULL))) AS (position, term)"
        ),
    )
    return exploded.groupBy(*by, "term").agg(
        expr("count_if(position < n_terms) AS n_occurrences"),
        expr("count_if(position >= n_terms) AS doc_freq"),
    )


def sum_stats(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum partial statistics, which may be negative, and drop the terms that cancel out."""
    sums = stats.groupBy(*by, "term").agg(
        F.sum("n_occurrences").alias("n_occurrences"),
        F.sum("doc_freq").alias("doc_freq"),
    )
    return sums.filter("n_occurrences <> 0 OR doc_freq <> 0")


def count_documents(stats: DataFrame) -> int:
    return stats.filter("term IS NULL").agg(F.sum("doc_freq")).first()[0] or 0


def compute_stats_delta(
    before: DataFrame, after: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Compute the change in term statistics when the documents in `before` are replaced by those in `after`.

    Unchanged documents cancel out before tokenization.
    """
    signed = before.withColumn("sign", lit(-1)).unionByName(
        after.withColumn("sign", lit(1))
    )
    changed = (
        signed.groupBy(*before.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign <> 0")
    )
    stats = term_stats(lexicon.term_bags(changed), by=["sign"])
    return sum_stats(
        stats.selectExpr(
            "term",
            "sign * n_occurrences AS n_occurrences",
            "sign * doc_freq AS doc_freq",
        )
    )


def _select_top_candidates(stats: DataFrame, k: int) -> DataFrame:
    """Prefilter `stats` for a single-task top-k, keeping at least the totals row and the `k` most frequent terms.

    Every partition sends its top `k` rows to the final task. With many partitions, a histogram of the counts
    first determines a minimum frequency, and only terms at or above it are kept, including ties.
    """
    if (
        k * int(stats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        <= MAX_ROWS_FOR_LAST_TASK
    ):
        return stats
    stats, n_terms = materialize(stats), 0
    histogram = stats.filter("term IS NOT NULL").groupBy("n_occurrences").count()
    for min_occurrences, n_tied in histogram.orderBy(desc("n_occurrences")).take(k):
        n_terms += n_tied
        if n_terms >= k:
            return stats.filter(
                col("term").isNull() | (col("n_occurrences") >= min_occurrences)
            )
    return stats


def _collect_top_terms(stats: DataFrame, k: int, by: Sequence[str]) -> DataFrame:
    """Collect the top `k` rows of each `by` group into the sorted array column `leaders`.

    The totals row sorts first, followed by terms in descending order of `n_occurrences`. Ties are broken
    by term, including at the cutoff, so the result does not depend on partitioning.
    """
    order_by = [expr("term IS NOT NULL"), expr("-n_occurrences"), col("term")]
    if by:
        top_rows = top_per_group(stats, by, order_by, k, "rank")
    else:
        top_rows = _select_top_candidates(stats, k).orderBy(*order_by).limit(k)
    entry = struct(
        *order_by,
        struct(*(name for name in stats.columns if name not in by)).alias("row"),
    )
    return top_rows.groupBy(*by).agg(
        sort_array(collect_list(entry))["row"].alias("leaders")
    )


def top_terms(
    counts: DataFrame, size: int = VOCABULARY_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `size` terms by `n_occurrences` in each `by` group, with a 0-based `term_index`."""
    collected = _collect_top_terms(counts.filter("term IS NOT NULL"), size, by)
    return collected.selectExpr(*by, "posexplode(leaders) AS (term_index, row)").select(
        *by, "term_index", "row.*"
    )


def rank_with_totals(
    stats: DataFrame, size: int, totals: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Rank terms like `top_terms`, and copy columns from the totals row to every term.

    `totals` maps output aliases to source columns. The totals row is selected along with the top terms,
    which avoids a second pass over the statistics.
    """
    total_exprs = (
        f"get(leaders, 0).{column} AS {alias}" for alias, column in totals.items()
    )
    collected = _collect_top_terms(stats, size + 1, by).selectExpr("*", *total_exprs)
    ranked = collected.selectExpr(
        *by, *totals, f"posexplode(slice(leaders, 2, {size})) AS (term_index, row)"
    )
    return ranked.select(*by, *totals, "term_index", "row.*")


def build_idf_vocabulary(
    stats: DataFrame, size: int = VOCABULARY_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top terms of each `by` group with their `term_index` and `idf`."""
    ranked = rank_with_totals(stats, size, {"n_documents": "doc_freq"}, by)
    return ranked.withColumn("idf", idf(col("n_documents"), col("doc_freq"))).drop(
        "n_documents"
    )
