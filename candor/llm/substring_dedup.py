"""Exact cross-document substring deduplication using suffix arrays over shards of the corpus.

The goal is to co-locate all occurrences of a window in one shard without shuffling each window individually.

1. Hash-partition documents into blocks. Each block reports the distinct anchors (minimizers) of its windows.
2. Drop anchors found in only one document, since their windows cannot occur in another. Assign the others a
   routing key (`home`): the location of their first occurrence. Adjacent anchors in a duplicated passage share
   a routing key, so the passage is shuffled to that key's shard as a single record.
3. Build a suffix array over each shard's passages. Suffixes that share a full window are adjacent in it, and
   all except those with the smallest `doc_id` are duplicates.
4. Salt high-frequency anchors across several shards to limit skew. Windows that are still unique within each
   of those shards go through these steps again, this time with every window as its own anchor.

Hashes are used only for routing. Duplicates are identified by comparing bytes, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from candor.cluster import MEGABYTE, session_settings
from candor.llm.documents import select_texts
from candor.llm.minimizers import (
    MIN_WIDTH,
    AnchorRuns,
    find_anchor_runs,
    mix_hash,
    windows_per_anchor,
)
from candor.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from candor.llm.tasks import (
    Columns,
    map_slices,
    pack,
    run_start_mask,
    ship_package,
    iter_text_slices,
    unpack_strings,
)
from candor.storage import materialize

WINDOW_BYTES = 50

# A smaller width gives fewer anchors, but more false matches between documents that share no full window.
_ANCHOR_WIDTH_RATIO = 0.65
# A routing key packs a block ID, the index of a segment of this many bytes, and log2 of its shard count (low bits).
_HOME_BYTES = 4096
_SALT_BITS = 6
_MAX_PASSAGE_WINDOWS = 1 << 16

# Anchors are shuffled as packed arrays, with one row per (block, anchor bucket) pair.
_ANCHOR_REPORT_SCHEMA = (
    "bucket int, block int, anchors binary, places binary, counts binary"
)
_ANCHOR_ROUTE_SCHEMA = "home_of int, bucket int, anchors binary, homes binary"
_PASSAGE_SCHEMA = "home bigint, salt bigint, is_spread boolean, doc_id bigint, start bigint, content binary"
# Null content marks a confirmed duplicate. A row with content is unique in its shard, but not necessarily globally.
_FINDING_SCHEMA = "doc_id bigint, start bigint, stop bigint, content binary"
# Each search shuffles corpus-sized data, so have Spark delete the shuffle files once the results are materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings; these do not affect the result.

    There is one block per `block_anchors` anchors and one shard per `shard_bytes` of text. Anchors are salted
    across enough shards to target at most `max_holders` documents in each. Shards that are still large are
    processed in chunks of `portion_bytes`, carrying only first occurrences forward to the next chunk.
    """

    block_anchors: int = 700_000
    shard_bytes: int = MEGABYTE
    max_holders: int = 512
    portion_bytes: int = MEGABYTE

    def __post_init__(self) -> None:
        if self.max_holders < 8:
            raise ValueError(
                "with max_holders below 8, spreading an anchor need not make its holders fewer"
            )


def _unpack_numbers(
    table: pa.Table, name: str, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat numeric array and the number of values in each row."""
    data, offsets = unpack_strings(table[name])
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def _group_sorted_keys(sorted_keys: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct keys and their group offsets, including the final end offset."""
    starts = np.flatnonzero(run_start_mask(sorted_keys))
    return pa.array(sorted_keys[starts].astype(np.int32)), np.append(
        starts, len(sorted_keys)
    )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    content = data.tobytes()
    return pa.array(
        [content[a:b] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)],
        pa.binary(),
    )


@dataclass(frozen=True)
class _PassageRouter:
    """Extracts and routes candidate duplicate passages from blocks of text in three stages."""

    window: int
    anchor_width: int
    n_buckets: int
    max_holders: int

    def _scan(
        self, block: pa.Table
    ) -> tuple[pa.Table, np.ndarray, np.ndarray, AnchorRuns]:
        """Return a block's sorted rows, bytes, offsets and anchor runs. An anchor's upper 32 bits are its bucket ID."""
        sorted_block = block.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "content")]
        )
        data, offsets = unpack_strings(sorted_block["content"])
        runs = find_anchor_runs(data, offsets, self.window, self.anchor_width)
        anchors = (runs.anchor % np.uint64(self.n_buckets << 32)).view(np.int64)
        return sorted_block, data, offsets, runs._replace(anchor=anchors)

    def report_anchors(self, block: pa.Table) -> pa.Table:
        """Return each distinct anchor in a block with the segment of its first occurrence and its document count."""
        sorted_block, _, _, runs = self._scan(block)
        order = np.argsort(runs.anchor, kind="stable")
        anchors = runs.anchor[order]
        doc_ids = sorted_block["doc_id"].to_numpy()[runs.text[order]]
        first_idx = np.flatnonzero(run_start_mask(anchors))
        counts = np.add.reduceat(
            run_start_mask(anchors, doc_ids), first_idx, dtype=np.int64
        )
        buckets, bounds = _group_sorted_keys(anchors[first_idx] >> 32)
        return pa.table(
            {
                "bucket": buckets,
                "block": pa.repeat(block["block"][0], len(buckets)),
                "anchors": pack(anchors[first_idx].astype(np.uint32), bounds),
                "places": pack(
                    (runs.first[order[first_idx]] // _HOME_BYTES).astype(np.uint16),
                    bounds,
                ),
                "counts": pack(
                    np.minimum(counts, np.iinfo(np.uint16).max).astype(np.uint16),
                    bounds,
                ),
            }
        )

    def assign_homes(self, reports: pa.Table) -> pa.Table:
        """Assign routing keys to a bucket's anchors that occur in multiple documents, grouped by reporting block."""
        reports = reports.sort_by("block")
        anchors, sizes = _unpack_numbers(reports, "anchors", np.uint32)
        blocks = np.repeat(reports["block"].to_numpy().astype(np.int64), sizes)
        segments, counts = (
            _unpack_numbers(reports, name, np.uint16)[0]
            for name in ("places", "counts")
        )

        _, first_idx, inverse = np.unique(
            anchors, return_index=True, return_inverse=True
        )
        doc_counts = np.bincount(inverse, counts)
        # Round shard counts up to a power of four so the anchors in a passage usually get the same salt factor.
        log2_shards = 2 * np.ceil(
            np.log2(np.maximum(doc_counts / self.max_holders, 1)) / 2
        ).astype(np.int64)
        routing_keys = (
            blocks[first_idx] << 16 | segments[first_idx]
        ) << _SALT_BITS | log2_shards

        is_shared = doc_counts[inverse] > 1
        target_blocks, bounds = _group_sorted_keys(blocks[is_shared])
        return pa.table(
            {
                "home_of": target_blocks,
                "bucket": pa.repeat(reports["bucket"][0], len(target_blocks)),
                "anchors": pack(anchors[is_shared], bounds),
                "homes": pack(routing_keys[inverse[is_shared]], bounds),
            }
        )

    def cut_passages(self, block: pa.Table, assigned: pa.Table) -> pa.Table:
        """Extract passages of consecutive windows with the same routing key from a block's texts."""
        sorted_block, data, offsets, runs = self._scan(block)
        anchors, sizes = _unpack_numbers(assigned, "anchors", np.uint32)
        shared_anchors = (
            np.repeat(assigned["bucket"].to_numpy().astype(np.int64), sizes) << 32
            | anchors
        )
        match_idx = pc.index_in(runs.anchor, pa.array(shared_anchors))
        starts, stops, text_idx, _ = (
            column[match_idx.is_valid().to_numpy(zero_copy_only=False)]
            for column in runs
        )
        routing_keys = _unpack_numbers(assigned, "homes", np.int64)[0][
            match_idx.drop_null().to_numpy()
        ]

        is_start = run_start_mask(
            text_idx, routing_keys, (starts - offsets[text_idx]) // _MAX_PASSAGE_WINDOWS
        )
        is_start[1:] |= starts[1:] != stops[:-1]
        starts = starts[is_start]
        stops = stops[np.roll(is_start, -1)]
        text_idx = text_idx[is_start]
        routing_keys = routing_keys[is_start]
        doc_ids = sorted_block["doc_id"].to_numpy()[text_idx]
        n_shards = 1 << (routing_keys & ((1 << _SALT_BITS) - 1))
        return pa.table(
            {
                "home": routing_keys,
                "salt": mix_hash(doc_ids.view(np.uint64)).view(np.int64) % n_shards,
                "is_spread": n_shards > 1,
                "doc_id": doc_ids,
                "start": sorted_block["start"].to_numpy()[text_idx]
                + starts
                - offsets[text_idx],
                "content": _slice_bytes(data, starts, stops + self.window - 1),
            }
        )


def find_first_occurrences(
    data: np.ndarray, is_window: np.ndarray, window: int
) -> np.ndarray:
    """Map each position selected by `is_window` to the first selected position with the same `window` bytes."""
    suffixes = build_suffix_array(data)
    group_starts = np.flatnonzero(
        compute_permuted_lcp(data, suffixes)[suffixes] < window
    )
    min_positions = np.minimum.reduceat(
        np.where(is_window[suffixes], suffixes, len(data) - 1), group_starts
    )
    first_occurrences = np.empty_like(suffixes)
    first_occurrences[suffixes] = np.repeat(
        min_positions, np.diff(group_starts, append=len(data))
    )
    return first_occurrences


def _build_findings_table(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    content: pa.Array | None,
) -> pa.Table:
    content = pa.nulls(len(starts), pa.binary()) if content is None else content
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": starts,
            "stop": starts + lengths,
            "content": content,
        }
    )


def _search_chunk(
    seen: pa.Table, chunk: pa.Table, window: int
) -> tuple[pa.Table, pa.Table]:
    """Search a chunk that follows the `seen` passages. Return its findings and the distinct windows of both inputs."""
    passages = pa.concat_tables(
        table.select(["doc_id", "start", "content"]) for table in (seen, chunk)
    )
    doc_ids = passages["doc_id"].to_numpy()
    starts = passages["start"].to_numpy()
    data, offsets = unpack_strings(passages["content"])
    positions = np.arange(len(data))
    passage_at = np.repeat(np.arange(len(passages), dtype=np.int32), np.diff(offsets))
    is_window = positions + window <= offsets[1:][passage_at]
    first_occurrences = find_first_occurrences(data, is_window, window)

    def merge_windows(mask: np.ndarray, with_content: bool) -> pa.Table:
        start, stop = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
        )
        stop = stop + window - 1
        passage = passage_at[start]
        content = _slice_bytes(data, start, stop) if with_content else None
        return _build_findings_table(
            doc_ids[passage],
            starts[passage] + start - offsets[passage],
            stop - start,
            content,
        )

    doc_id_at = doc_ids[passage_at]
    is_salted = np.append(np.zeros(len(seen), bool), chunk["is_spread"])
    is_duplicate = is_window & (doc_id_at > doc_id_at[first_occurrences])
    findings = [
        merge_windows(is_duplicate, False),
        merge_windows(is_window & ~is_duplicate & is_salted[passage_at], True),
    ]
    return pa.concat_tables(findings), merge_windows(
        is_window & (first_occurrences == positions), True
    )


def _search_shard(passages: pa.Table, window: int, portion_bytes: int) -> pa.Table:
    # A passage identical to one from an earlier document is a full duplicate, so it can skip suffix sorting.
    passages = passages.sort_by("doc_id").combine_chunks()
    doc_ids = passages["doc_id"].to_numpy()
    starts = passages["start"].to_numpy()
    content_ids = passages["content"].chunk(0).dictionary_encode().indices.to_numpy()
    is_duplicate = (
        doc_ids > doc_ids[np.unique(content_ids, return_index=True)[1]][content_ids]
    )
    lengths = pc.binary_length(passages["content"]).to_numpy()
    findings = [
        _build_findings_table(
            doc_ids[is_duplicate], starts[is_duplicate], lengths[is_duplicate], None
        )
    ]
    seen = passages[:0]

    for chunk in iter_text_slices(
        passages.filter(~is_duplicate).to_batches(), portion_bytes, "content"
    ):
        chunk_findings, seen = _search_chunk(seen, pa.table(chunk), window)
        findings.append(chunk_findings)
    return pa.concat_tables(findings)


def _search(
    pieces: DataFrame, window: int, anchor_width: int, sharding: ShardingConfig
) -> DataFrame:
    """Run one search pass over document fragments (`doc_id`, `start`, `content`) and materialize the findings."""
    n_bytes = pieces.agg(F.sum(length("content"))).first()[0] or 0
    n_anchors = n_bytes / windows_per_anchor(window, anchor_width)
    parallelism = pieces.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_anchors / sharding.block_anchors), 4 * parallelism)
    n_shards = max(math.ceil(n_bytes / sharding.shard_bytes), 4 * parallelism)
    router = _PassageRouter(window, anchor_width, n_blocks, sharding.max_holders)

    # Both scans of the blocks reuse the same shuffle files.
    block = pmod(xxhash64("doc_id"), lit(n_blocks)).cast("int")
    blocks = pieces.withColumn("block", block).repartition("block").groupBy("block")
    reports = blocks.applyInArrow(
        lambda table: router.report_anchors(table), _ANCHOR_REPORT_SCHEMA
    )
    routes = reports.groupBy("bucket").applyInArrow(
        lambda table: router.assign_homes(table), _ANCHOR_ROUTE_SCHEMA
    )
    cogrouped = blocks.cogroup(routes.groupBy("home_of"))
    passages = cogrouped.applyInArrow(
        lambda table, assigned: router.cut_passages(table, assigned), _PASSAGE_SCHEMA
    )

    shards = passages.withColumn(
        "shard", pmod(xxhash64("home", "salt"), lit(n_shards))
    ).drop("home", "salt")
    by_shard = shards.groupBy("shard")
    portion_bytes = sharding.portion_bytes
    findings = by_shard.applyInArrow(
        lambda table: _search_shard(table, window, portion_bytes), _FINDING_SCHEMA
    )
    with session_settings(pieces.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(findings)


def find_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return byte ranges (`doc_id`, `start`, `stop`) covering all duplicate windows. Ranges may overlap."""
    if window < MIN_WIDTH:
        raise ValueError(f"a window must have at least {MIN_WIDTH} bytes, not {window}")
    ship_package(docs.sparkSession)
    corpus = select_texts(docs).selectExpr(
        "doc_id", "0L as start", "binary(text) as content"
    )
    anchor_width = max(MIN_WIDTH, int(_ANCHOR_WIDTH_RATIO * window))
    passes = [
        _search(
            corpus.filter(length("content") >= window), window, anchor_width, sharding
        )
    ]
    # Each pass leaves a window in only one document per shard, so even billions of copies take few passes.
    while not (
        unresolved := passes[-1].filter("content is not null").drop("stop")
    ).isEmpty():
        passes.append(_search(unresolved, window, window, sharding))
    return (
        reduce(DataFrame.unionByName, passes).filter("content is null").drop("content")
    )


def _remove_ranges(
    text: bytes, ranges: Sequence[dict[str, int]] | None
) -> tuple[list[dict[str, int]], bytes]:
    """Merge sorted ranges that overlap or are adjacent. Return the merged ranges and the text with them removed."""
    merged: list[dict[str, int]] = []
    for span in ranges or ():
        if merged and span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
        else:
            merged.append(span)
    gaps = zip(
        [0, *(run["stop"] for run in merged)],
        [*(run["start"] for run in merged), len(text)],
        strict=True,
    )
    return merged, b"".join(text[start:stop] for start, stop in gaps)


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Deduplicate substrings, returning `doc_id`, `n_bytes`, merged `removed` ranges and `kept` bytes per input row.

    A byte is removed if it falls within `window` consecutive UTF-8 bytes that also occur in a document with a
    smaller ID. Windows are compared against the original input, so first occurrences and repeats within a single
    document are preserved. A removal can split a character; use `make_valid_utf8` to convert the bytes to text.

    Null text is treated as empty, and texts shorter than a window are unchanged. Rows with the same `doc_id` are
    assumed to be identical: they have the same ranges removed and are not deduplicated against each other.
    """

    def deduplicate_batch(batch: pa.RecordBatch) -> Columns:
        contents = batch["text"].to_pylist()
        removed_ranges, deduplicated = zip(
            *map(_remove_ranges, contents, batch["ranges"].to_pylist()), strict=True
        )
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": list(map(len, contents)),
            "removed": removed_ranges,
            "kept": deduplicated,
        }

    ranges = sort_array(collect_list(struct("start", "stop"))).alias("ranges")
    ranges_by_doc = (
        find_duplicate_substrings(docs, window, sharding).groupBy("doc_id").agg(ranges)
    )
    corpus = select_texts(docs).withColumn("text", col("text").cast("binary"))
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, stop: bigint>>, kept binary"
    return map_slices(
        corpus.join(ranges_by_doc, "doc_id", "left"), deduplicate_batch, schema
    )
