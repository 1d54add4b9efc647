"""Mix sources to target weights with a low-discrepancy schedule, using only built-in Spark expressions.

Each source's documents are shuffled, concatenated for up to a few epochs, and split into blocks with
equal word counts. The mix is a sequence of slots, each holding one block. Slot i is assigned to the source
whose subinterval of [0, 1) contains the fractional part of i times the golden ratio, and a source's n-th slot
gets its n-th block. Any contiguous range of slots therefore matches each source's share to within a few blocks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from candor.functions.sampling import SEED, hash_uniform
from candor.llm.documents import WORD_PATTERN, drop_null_ids, select_texts
from candor.llm.groups import running_total
from candor.storage import materialize

DEFAULT_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
BLOCK_WORDS = 2048
# The block size is reduced if the mix would have fewer slots than this, so that it still meets its targets.
MIN_SLOTS = 1 << 16
# For a source with fewer blocks than this, being off by a few is a large relative error. Such a source is
# truncated at its target, and its unassigned blocks are appended to the end of the schedule.
MIN_BLOCKS = 256

_GOLDEN_FRACTION = Decimal("0.618033988749894848")
_MIN_CELLS = 1024

SourceWeights = Sequence[float] | Mapping[str | None, float]


@dataclass(frozen=True)
class MixResult:
    """The result of `mix_sources`.

    `sizes` has `doc_id`, `source`, `size`, `source_size` and `target`. `schedule` is the training order: each row
    puts `n_words` words of `doc_id`, starting at `first_word`, at offset `place` in `slot`, for the source's `epoch`.
    """

    sizes: DataFrame
    schedule: DataFrame
    block_words: int

    def usage(self) -> DataFrame:
        """Return `sizes` with a `taken` column: each document's word count in the mix, including repeats."""
        words_used = self.schedule.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        return self.sizes.join(words_used, "doc_id", "left").fillna({"taken": 0})

    def repeat(self, docs: DataFrame) -> DataFrame:
        """Repeat each full document, with all its columns, as many times as the mix uses it, rounding half up."""
        copies = floor(try_divide("taken", "size") + 0.5).cast("int")
        counts = (
            self.usage().select("doc_id", copies.alias("copies")).filter("copies > 0")
        )
        unique_docs = (
            drop_null_ids(docs)
            .select("doc_id", struct("*").alias("row"))
            .dropDuplicates(["doc_id"])
        )
        return unique_docs.join(counts, "doc_id").select(
            inline(array_repeat("row", col("copies")))
        )


def _source_weight(weights: SourceWeights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(lit(name)), float(weight))
            for name, weight in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    return lit([float(value) for value in values])[col("source_no") % len(values)]


def _summarize_sources(
    sizes: DataFrame, weights: SourceWeights, max_epochs: int
) -> DataFrame:
    """Return one row per source with `source_no` (in code point order), `source_size`, `weight` and word `cap`."""
    order = asc_nulls_last("source")
    n_partitions = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .repartitionByRange(order)
    )
    # Range partition boundaries are sampled, so materialize them before the running total depends on them.
    partitioned = materialize(
        sources.withColumn("progress", spark_partition_id() / n_partitions)
    )
    numbered = running_total(
        partitioned, [], col("progress"), [order], lit(1), "source_no"
    ).drop("progress")
    return numbered.withColumns(
        {"weight": _source_weight(weights), "cap": max_epochs * col("source_size")}
    )


def _solve_words_per_weight(sources: DataFrame, n_words: float) -> float:
    """Solve for the words per unit of weight that yield `n_words` in total without exceeding any source's cap.

    Each iteration redistributes the capped sources' shortfall among the others. This is Newton's method on a
    concave function, so it converges in a few iterations regardless of the number of sources.
    """
    estimate = 0.0
    while True:
        is_capped = col("cap") < estimate * col("weight")
        # Use decimals so that the sum does not depend on row order.
        weight_col = when(~is_capped, col("weight").cast("decimal(38, 18)"))
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, col("cap"))), F.sum(weight_col)
        ).first()
        next_estimate = (
            (n_words - (capped_words or 0)) / float(uncapped_weight)
            if uncapped_weight
            else estimate
        )
        if next_estimate <= estimate:
            return estimate
        estimate = next_estimate


def _schedule_slots(
    sources: DataFrame, n_sources: int, total_quota: int, n_slots: int
) -> DataFrame:
    """Assign each `slot` a `source_no`, with its rank among that source's slots as `block`."""
    active_sources = sources.filter("quota > 0")
    progress = col("source_no") / max(n_sources, 1)
    intervals = running_total(
        active_sources, [], progress, ["source_no"], col("quota"), "before"
    ).withColumns(
        {
            "low": col("before") / max(total_quota, 1),
            "high": (col("before") + col("quota")) / max(total_quota, 1),
        }
    )
    # Bin points and intervals into grid cells to turn the range join into an equi-join.
    # With one cell per source, each point is compared with at most two intervals on average.
    n_cells = max(n_sources, _MIN_CELLS)
    cells = sequence(floor(col("low") * n_cells), floor(col("high") * n_cells))
    point = (col("slot").cast("decimal(19, 0)") * lit(_GOLDEN_FRACTION) % 1).cast(
        "double"
    )
    slots = (
        sources.sparkSession.range(n_slots)
        .toDF("slot")
        .withColumn("point", point)
        .withColumn("cell", floor(col("point") * n_cells))
        .join(intervals.withColumn("cell", explode(cells)), "cell")
        .filter("low <= point and point < high")
        .select("slot", "source_no")
    )
    return running_total(
        slots, ["source_no"], col("slot") / max(n_slots, 1), ["slot"], lit(1), "block"
    )


def _split_into_blocks(
    sizes: DataFrame, block_words: int, max_epochs: int, seed: int
) -> DataFrame:
    """Return the document segments that make up each `block` of each source."""
    with_sort_key = (
        sizes.filter("size > 0")
        .drop("source")
        .withColumn("draw", hash_uniform("doc_id", seed))
    )
    shuffled = running_total(
        with_sort_key,
        ["source_no"],
        col("draw"),
        ["draw", "doc_id"],
        col("size"),
        "offset",
    )
    last_epoch = least(
        floor(col("target") / col("source_size")).cast("int"), lit(max_epochs - 1)
    )
    blocks = expr(
        f"sequence(begin div {block_words}, (begin + size - 1) div {block_words})"
    )
    segments = (
        shuffled.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("begin", expr("epoch * source_size + offset"))
        .withColumn("block", explode(blocks))
    )
    block_begin = col("block") * block_words
    begin = greatest("begin", block_begin)
    is_small = col("target") < MIN_BLOCKS * block_words
    end = least(
        col("begin") + col("size"),
        block_begin + block_words,
        when(is_small, col("quota")),
    )
    segment_cols = {
        "place": begin - block_begin,
        "first_word": begin - col("begin"),
        "n_words": end - begin,
    }
    return segments.withColumns(segment_cols | {"is_small": is_small}).filter(
        "n_words > 0"
    )


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights = DEFAULT_WEIGHTS,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> MixResult:
    """Plan a mix of `share` times the corpus word count, using no word more than `max_epochs` times.

    `weights` is either a mapping by source, where unlisted sources get zero, or a sequence assigned round-robin
    to the sources in code point order. A source's shortfall is redistributed among the others by weight. There
    may be as many sources as documents, and a single source may hold most of the corpus.

    A null `source` is treated as a separate source and sorts last. A text without words has size 0 and is never
    sampled. Rows are deduplicated by `doc_id`, keeping the largest. The mix is deterministic for a given
    `seed`, regardless of partitioning.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "share must not be negative, and max_epochs and block_words must be at least 1"
        )
    size = regexp_count("text", lit(WORD_PATTERN)).cast("bigint").alias("size")
    word_counts = select_texts(docs, "source").select(
        "doc_id", size, col("source").cast("string")
    )
    deduplicated = word_counts.groupBy("doc_id").agg(
        F.max(struct("size", "source")).alias("largest")
    )
    sizes = materialize(deduplicated.select("doc_id", "largest.*"))

    sources = materialize(_summarize_sources(sizes, weights, max_epochs))
    n_sources, n_words = sources.agg(count("*"), F.sum("source_size")).first()
    target = least(
        "cap", _solve_words_per_weight(sources, share * (n_words or 0)) * col("weight")
    )
    sources = sources.withColumns(
        {"target": target, "quota": F.round(target).cast("bigint")}
    )
    total_quota = sources.agg(F.sum("quota")).first()[0] or 0
    block_words = max(1, min(block_words, total_quota // MIN_SLOTS))
    sizes = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).drop(
        sources["source"]
    )

    n_slots = math.ceil(total_quota / block_words)
    slots = _schedule_slots(sources, n_sources, total_quota, n_slots)
    blocks = _split_into_blocks(sizes, block_words, max_epochs, seed)
    overflow_slot = when(
        col("is_small"), n_slots + col("source_no") * MIN_BLOCKS + col("block")
    )
    assigned = blocks.join(slots, ["source_no", "block"], "left").withColumn(
        "slot", coalesce("slot", overflow_slot)
    )
    schedule = assigned.filter("slot is not null")
    return MixResult(
        sizes.select("doc_id", "source", "size", "source_size", "target"),
        schedule.select("slot", "place", "doc_id", "epoch", "first_word", "n_words"),
        block_words,
    )
