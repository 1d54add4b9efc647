"""Whitespace-insensitive exact deduplication, using a Patricia trie to select a canonical document per text.

The trie key is the text's length, hash and full content. Length and hash determine the partition and
subtree; equality depends only on the content. Rows are sorted by subtree, so pending subtrees stay in
Spark's spill files and completed ones are flushed whenever the trie reaches its memory limit.

Canonical documents are selected in two passes: within each input partition, then globally among the local
results. Each distinct text is shuffled once per partition, so no task has to receive all of its duplicates.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace, when

from candor.cluster import MEGABYTE
from candor.llm.documents import WHITE_SPACE, filter_kept_documents, select_texts
from candor.llm.patricia import PatriciaTrie
from candor.llm.tasks import Batches, Columns, map_batches
from candor.storage import materialize

MAX_TRIE_BYTES = 16 * MEGABYTE

_SUBTREE = struct.Struct(">ii")
_BYTES_PER_ROW = 256
_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
# `settled` is false for duplicates found in the local pass, whose `keep_id` is only canonical within their partition.
_CANDIDATE_COLUMN_TYPES = {
    "doc_id": "bigint",
    "keep_id": "bigint",
    "group_size": "bigint",
    "kept": "boolean",
    "text_sha256": "string",
    "settled": "boolean",
    "n_chars": "int",
    "length": "int",
    "hash": "int",
    "content": "binary",
}


@dataclass(slots=True)
class _DuplicateGroup:
    """Terminal node state for one text: the current canonical id (`owner`) and all candidate ids (`claimants`)."""

    owner: int
    n_chars: int
    size: int = 0
    claimants: list[int] = field(default_factory=list)

    def add(self, doc_id: int, n_chars: int, size: int) -> None:
        if (-n_chars, doc_id) < (-self.n_chars, self.owner):
            self.owner, self.n_chars = doc_id, n_chars
        self.size += size
        self.claimants.append(doc_id)


def _flush_duplicate_groups(trie: PatriciaTrie, final: bool) -> Iterator[Columns]:
    """Drain the trie into one row per candidate. Only canonical rows that go on to the global pass retain their text."""
    rows = []
    for key, group in trie.drain():
        content = key[_SUBTREE.size :]
        metadata = (
            hashlib.sha256(content).hexdigest(),
            final,
            group.n_chars,
            *_SUBTREE.unpack_from(key),
        )
        canonical_index = group.claimants.index(group.owner)
        for index, doc_id in enumerate(group.claimants):
            is_kept = index == canonical_index
            rows.append(
                (
                    doc_id,
                    group.owner,
                    group.size,
                    is_kept,
                    *metadata,
                    content if is_kept and not final else None,
                )
            )
    if rows:
        yield dict(zip(_CANDIDATE_COLUMN_TYPES, zip(*rows, strict=True), strict=True))


def _select_canonical_docs(
    batches: Batches, trie_bytes: int, final: bool
) -> Iterator[Columns]:
    trie = PatriciaTrie()
    n_rows = 0
    previous_prefix = None
    for batch in batches:
        if batch["content"].null_count:
            local_duplicates = batch.filter(pc.is_null(batch["content"]))
            yield {name: local_duplicates[name] for name in _CANDIDATE_COLUMN_TYPES}
            batch = batch.filter(pc.is_valid(batch["content"]))
        numeric_cols = (
            batch[name].to_pylist()
            for name in ("length", "hash", "doc_id", "n_chars", "group_size")
        )
        for content, length, content_hash, doc_id, n_chars, size in zip(
            batch["content"], *numeric_cols, strict=True
        ):
            prefix = _SUBTREE.pack(length, content_hash)
            if (
                prefix != previous_prefix
                and trie.n_bytes + _BYTES_PER_ROW * n_rows >= trie_bytes
            ):
                yield from _flush_duplicate_groups(trie, final)
                n_rows = 0
            trie.setdefault(
                prefix + content.as_py(), _DuplicateGroup(doc_id, n_chars)
            ).add(doc_id, n_chars, size)
            n_rows, previous_prefix = n_rows + 1, prefix
    yield from _flush_duplicate_groups(trie, final)


def find_exact_duplicates(
    docs: DataFrame, trie_bytes: int = MAX_TRIE_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts are duplicates if they are identical after removing ASCII whitespace, and `text_sha256` is the digest of
    the stripped text. Null, empty and blank texts therefore form one group. Each group keeps the text with the most
    code points, breaking ties by smallest id. Repeated rows each count toward `group_size`, but at most one is `kept`.
    """
    content = col("text")
    for character in WHITE_SPACE:
        content = replace(content, lit(character))
    stripped = select_texts(docs).select(
        "doc_id",
        F.length("text").alias("n_chars"),
        content.cast("binary").alias("content"),
    )
    stripped = stripped.withColumns(
        {"group_size": lit(1), "length": F.length("content"), "hash": F.hash("content")}
    )

    def run_pass(df: DataFrame, final: bool) -> DataFrame:
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _CANDIDATE_COLUMN_TYPES.items()
        )
        select_canonical = partial(
            _select_canonical_docs, trie_bytes=trie_bytes, final=final
        )
        return map_batches(
            df.sortWithinPartitions("length", "hash"), select_canonical, schema
        )

    # Local duplicates are unchanged by the global pass, so partition them by id to avoid skew.
    shuffled = run_pass(stripped, False).repartition(
        "length", when(col("kept"), col("hash")).otherwise(col("doc_id"))
    )
    results = materialize(run_pass(shuffled, True).select(*_RESULT_COLUMNS, "settled"))

    resolved = results.filter("settled").select(*_RESULT_COLUMNS)
    canonical_lookup = (
        resolved.drop("kept").distinct().withColumnRenamed("doc_id", "local_owner")
    )
    unresolved = results.filter("not settled").select(
        "doc_id", col("keep_id").alias("local_owner"), "kept", "text_sha256"
    )
    return resolved.unionByName(
        unresolved.join(canonical_lookup, ["local_owner", "text_sha256"]).select(
            *_RESULT_COLUMNS
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents marked `kept` by `find_exact_duplicates`, preserving all columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))
