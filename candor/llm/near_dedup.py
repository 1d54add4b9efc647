"""Near-duplicate clustering using MinHash LSH with tensored banding, without all-pairs comparison within buckets.

1. Documents with identical shingle sets are represented by the one with the smallest ID.
2. Representatives are bucketed by pairs of half keys. Half keys that occur only once are dropped
   first, so most documents never get a bucket key.
3. Each bucket member is compared only with the bucket's first member, using full shingle sets. Connecting
   a cluster of near-duplicates therefore takes work linear in its size.
4. Buckets whose members are now in one connected component are resolved. Components in the remaining
   buckets go through an exact similarity join, which looks only for edges between different components.

No bucket is capped or skipped. Counts are partially aggregated before the shuffle, and joins can split hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from candor.cluster import broadcast_dictionary
from candor.llm.components import find_connected_components
from candor.llm.documents import filter_kept_documents, select_texts
from candor.llm.groups import aggregate_for_skew_join
from candor.llm.minhash import (
    BITMAP_WORDS,
    LshBanding,
    JaccardSimilarity,
    parity_bitmap,
)
from candor.llm.tasks import Batches, Columns, map_batches, map_slices
from candor.storage import materialize


def _compute_sketches(
    corpus: DataFrame, similarity: JaccardSimilarity, banding: LshBanding
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = [
            similarity.shingle_hashes(text) for text in batch["text"].to_pylist()
        ]
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(hashes) for hashes in shingle_sets],
            "set_digest": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
            "half_keys": [banding.half_keys(hashes) for hashes in shingle_sets],
        }

    return map_slices(
        corpus,
        sketch_batch,
        "doc_id bigint, n_shingles bigint, set_digest binary, half_keys array<bigint>",
    )


def _find_shared_half_keys(sketches: DataFrame) -> DataFrame:
    """Return the representatives that share at least two half keys with others, along with those keys."""
    representatives = sketches.groupBy("set_digest", "half_keys").agg(
        F.min("doc_id").alias("doc_id")
    )
    entries = representatives.select("doc_id", explode("half_keys").alias("half_key"))
    shared_keys = aggregate_for_skew_join(
        entries, "half_key", count("*").alias("n_holders")
    ).filter("n_holders > 1")
    by_doc = entries.join(shared_keys, "half_key", "left_semi").groupBy("doc_id")
    return by_doc.agg(sort_array(collect_list("half_key")).alias("half_keys")).filter(
        "size(half_keys) > 1"
    )


def _build_lsh_buckets(doc_keys: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets: `doc_id`, `bucket`, the bucket's `first` member and `n_members`."""
    half_keys = doc_keys.select(
        "doc_id", "half_keys", posexplode("half_keys").alias("place", "half_key")
    )
    pairs = half_keys.select(
        "doc_id",
        "half_key",
        explode(F.slice("half_keys", 1, col("place"))).alias("other"),
    )
    entries = pairs.select("doc_id", xxhash64("half_key", "other").alias("bucket"))
    buckets = aggregate_for_skew_join(
        entries, "bucket", F.min("doc_id").alias("first"), count("*").alias("n_members")
    )
    return entries.join(buckets.filter("n_members > 1"), "bucket")


def _confirm(
    pairs: DataFrame, corpus: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Filter candidate pairs (`low`, `high`) to near-duplicates, comparing actual shingles rather than hashes."""

    def verify_pairs(batches: Batches) -> Iterator[Columns]:
        get_shingles = lru_cache(maxsize=4)(similarity.shingles)
        for batch in batches:
            text_pairs = zip(batch["low_text"], batch["high_text"], strict=True)
            mask = [
                similarity.links(get_shingles(low.as_py()), get_shingles(high.as_py()))
                for low, high in text_pairs
            ]
            yield {
                side: batch[side].filter(pa.array(mask, pa.bool_()))
                for side in ("low", "high")
            }

    with_texts = pairs.distinct()
    for side in ("high", "low"):
        with_texts = with_texts.join(
            corpus.select(col("doc_id").alias(side), col("text").alias(f"{side}_text")),
            side,
        )
    return map_batches(with_texts, verify_pairs, "low bigint, high bigint")


def _with_component_id(
    rows: DataFrame, components: DataFrame, node_col: str = "doc_id"
) -> DataFrame:
    labelled = rows.join(
        components.withColumnRenamed("high", node_col), node_col, "left"
    )
    return labelled.select(
        *rows.columns, coalesce("low", node_col).alias("component_id")
    )


def _find_unresolved_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the components that share a bucket with another component, ignoring two-member buckets."""
    labelled = _with_component_id(
        members.filter("n_members > 2").select("doc_id", "bucket"), components
    )
    entries = labelled.select("bucket", "component_id").distinct()
    unresolved = aggregate_for_skew_join(
        entries, "bucket", count("*").alias("n_components")
    ).filter("n_components > 1")
    return aggregate_for_skew_join(
        entries.join(unresolved, "bucket", "left_semi"), "component_id"
    )


def _select_prefix_shingles(
    corpus: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Select each document's prefix: the shingles that could be the rarest one it shares with a near-duplicate.

    `n_left` counts the document's shingles from that one to its most frequent, giving an upper bound on the overlap.
    Boilerplate is frequent, so it is excluded unless a document contains little else.
    """

    def hash_shingles(batch: pa.RecordBatch) -> Columns:
        shingle_sets = [
            similarity.shingle_hashes(text).view(np.int64)
            for text in batch["text"].to_pylist()
        ]
        return {
            "doc_id": batch["doc_id"],
            "component_id": batch["component_id"],
            "shingles": shingle_sets,
        }

    hashed = map_slices(
        corpus,
        hash_shingles,
        "doc_id bigint, component_id bigint, shingles array<bigint>",
    )
    entries = hashed.selectExpr(
        "doc_id",
        "component_id",
        "bigint(size(shingles)) as n",
        "explode(shingles) as shingle",
    )
    shared = aggregate_for_skew_join(
        entries, "shingle", count("*").alias("n_holders")
    ).filter("n_holders > 1")
    n_left = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("n_holders"), "shingle")
    )
    ranked = (
        entries.join(shared, "shingle")
        .withColumn("n_left", n_left.cast("bigint"))
        .drop("n_holders")
    )
    return ranked.filter(100 * col("n_left") >= similarity.min_percent * col("n"))


def _compute_bitmaps(corpus: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def build_bitmaps(batch: pa.RecordBatch) -> Columns:
        bitmaps = [
            parity_bitmap(similarity.shingle_hashes(text))
            for text in batch["text"].to_pylist()
        ]
        return {"doc_id": batch["doc_id"], "bitmap": bitmaps}

    return map_slices(corpus, build_bitmaps, "doc_id bigint, bitmap array<bigint>")


def _find_cross_component_pairs(
    prefixes: DataFrame, bitmaps: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return a superset of the cross-component near-duplicate pairs (prefix and position filters, Xiao et al., 2008).

    Only documents outside a shingle's largest component probe for matches, so the members of a giant
    component are never compared with each other. Variants of one template share rare shingles without
    being near-duplicates; the bitmap filter prunes nearly all of those pairs within the join.
    """

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        return (
            100 + similarity.min_percent
        ) * overlap >= similarity.min_percent * total_size

    n, n_left = col("n"), col("n_left")
    # The smaller document of a pair must be able to match one of its own size.
    min_match_size = F.min(when(meets_threshold(n_left, 2 * n), n)).alias(
        "least_partner"
    )
    component_stats = prefixes.groupBy("shingle", "component_id").agg(
        count("*").alias("share"), min_match_size
    )
    largest = F.max(struct("share", "component_id"))["component_id"].alias("largest")
    agg_exprs = (
        largest,
        F.min("least_partner").alias("least_partner"),
        count("*").alias("n_components"),
    )
    shared_shingles = aggregate_for_skew_join(
        component_stats, "shingle", *agg_exprs
    ).filter("n_components > 1")
    candidates = prefixes.join(shared_shingles, "shingle").filter(
        meets_threshold(n_left, n + col("least_partner"))
    )
    candidates = candidates.select(
        *prefixes.columns, expr("component_id != largest").alias("is_outsider")
    )
    candidates = materialize(candidates.join(bitmaps, "doc_id"))

    pairs = (
        candidates.filter("is_outsider")
        .alias("a")
        .join(candidates.alias("b"), "shingle")
    )
    pairs = pairs.filter("not b.is_outsider or a.component_id < b.component_id")
    total_size = col("a.n") + col("b.n")
    hamming = sum(
        expr(f"bit_count(a.bitmap[{word}] ^ b.bitmap[{word}])")
        for word in range(BITMAP_WORDS)
    )
    pairs = pairs.filter(
        meets_threshold(least("a.n_left", "b.n_left"), total_size)
        & meets_threshold(total_size - hamming, 2 * total_size)
    )
    return pairs.select(
        least("a.doc_id", "b.doc_id").alias("low"),
        greatest("a.doc_id", "b.doc_id").alias("high"),
    )


def _link_representatives(
    corpus: DataFrame, sketches: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return one edge from each representative with near-duplicates to the smallest ID in its component."""
    doc_keys = materialize(_find_shared_half_keys(sketches))
    members = materialize(_build_lsh_buckets(doc_keys))
    candidate_rows = corpus.join(
        broadcast_dictionary(doc_keys.select("doc_id")), "doc_id", "left_semi"
    )
    candidate_docs = materialize(candidate_rows.dropDuplicates(["doc_id"]))

    bucket_pairs = members.filter("first < doc_id").select(
        col("first").alias("low"), col("doc_id").alias("high")
    )
    components = find_connected_components(
        _confirm(bucket_pairs, candidate_docs, similarity)
    )

    labelled = _with_component_id(doc_keys.select("doc_id"), components)
    unresolved_ids = labelled.join(
        _find_unresolved_components(members, components), "component_id", "left_semi"
    )
    unresolved_docs = materialize(candidate_docs.join(unresolved_ids, "doc_id"))
    if unresolved_docs.isEmpty():
        return components
    prefixes = materialize(_select_prefix_shingles(unresolved_docs, similarity))
    pairs = _find_cross_component_pairs(
        prefixes, _compute_bitmaps(unresolved_docs, similarity), similarity
    )
    return find_connected_components(
        components.unionByName(_confirm(pairs, unresolved_docs, similarity))
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    banding: LshBanding | None = None,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest ID in the connected component, and that document is marked `kept`. Matches
    never rely on minhashes alone. By default, the false negative rate at the threshold is 1 in 100,000.
    A null, empty or blank text forms its own component. Rows with the same `doc_id` are assumed to be
    identical and get the same result.
    """
    corpus = select_texts(docs).withColumn("text", col("text").cast("binary"))
    sketches = materialize(
        _compute_sketches(
            corpus, similarity, banding or LshBanding.for_similarity(similarity)
        )
    )
    non_blank = sketches.filter("n_shingles > 0")
    blank = sketches.filter("n_shingles = 0")
    components = _link_representatives(corpus, non_blank, similarity)

    with_reps = non_blank.join(
        aggregate_for_skew_join(
            non_blank, "set_digest", F.min("doc_id").alias("representative")
        ),
        "set_digest",
    )
    grouped = _with_component_id(with_reps, components, "representative").select(
        "doc_id", "n_shingles", "component_id"
    )
    singletons = blank.select(
        "doc_id", "n_shingles", col("doc_id").alias("component_id")
    )
    return grouped.unionByName(singletons).withColumn(
        "kept", col("doc_id") == col("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep unique documents and the lowest-ID document of each near-duplicate cluster, preserving all columns."""
    return filter_kept_documents(docs, find_near_duplicates(docs, similarity))
