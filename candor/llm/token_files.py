"""Parquet storage for token ids, which a trainer can read by document or by position in the token stream.

The files contain one row per document, sorted by `doc_id`, with the token ids in a list column. Row groups
and pages are kept small and every column has a page index, so selective reads decode little extra data.
Document lengths can be read without scanning the token ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, lit, struct

from candor.cluster import MEGABYTE
from candor.llm.documents import select_texts
from candor.llm.tasks import Batches, Columns, map_batches, iter_text_slices
from candor.llm.text_encoder import TextEncoder
from candor.storage import Folder

_ROW_SCHEMA = (
    "doc_id bigint, shard bigint, offset bigint, n_tokens bigint, token_ids array<int>"
)
_SHARD_SCHEMA = "shard bigint, shard_start bigint, shard_tokens bigint, longest bigint"
_TOKEN_IDS_COLUMN_PATH = "token_ids.list.element"
# Spark numbers output files with five digits, so beyond this their names no longer sort by partition.
_MAX_SHARDS = 100_000


@dataclass(frozen=True)
class StorageLayout:
    """Parquet writer settings. Token ids use `dictionary` encoding, which suits text tokens, or `delta` encoding."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * MEGABYTE
    page_bytes: int = MEGABYTE // 4
    page_rows: int = 256
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"encoding must be dictionary or delta, not {self.encoding}"
            )

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            # Version 2 pages store integers as bit-packed deltas when dictionary encoding is disabled.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            f"parquet.enable.dictionary#{_TOKEN_IDS_COLUMN_PATH}": self.encoding
            == "dictionary",
            "parquet.dictionary.page.size": 4 * MEGABYTE,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


@dataclass(frozen=True)
class TokenFiles:
    """A folder of sharded token files. A document's `start` is its global offset in the token stream.

    Each row stores its offset within its shard, and a separate table stores each shard's start offset.
    This lets shards be written in parallel without knowing each other's sizes.
    """

    folder: Folder

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: Folder,
        tokenizer_file: str,
        end_id: int,
        layout: StorageLayout = StorageLayout(),
    ) -> TokenFiles:
        """Tokenize all texts and write them atomically to `folder`, failing if it already exists.

        Writes one shard per shuffle partition. A null or empty text is stored as just `end_id`.
        Rows with a duplicate `doc_id` are all kept, sorted by text.
        """
        spark = docs.sparkSession
        encoder = spark.sparkContext.broadcast(
            TextEncoder(Path(tokenizer_file).read_text("utf-8"), end_id)
        )

        def encode_shard(batches: Batches) -> Iterator[Columns]:
            shard_id, n_written = None, 0
            for batch in iter_text_slices(batches):
                # Use the first `doc_id` as the shard id so that it is stable across task retries.
                shard_id = batch["doc_id"][0] if shard_id is None else shard_id
                ids = encoder.value.encode(batch["text"])
                offsets = n_written + ids.offsets.to_numpy().astype(np.int64)
                n_written = offsets[-1]
                yield {
                    "doc_id": batch["doc_id"],
                    "shard": pa.repeat(shard_id, batch.num_rows),
                    "offset": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": ids,
                }

        n_shards = min(int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_SHARDS)
        sorted_docs = (
            select_texts(docs)
            .repartitionByRange(n_shards, "doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        tokens_df = map_batches(sorted_docs, encode_shard, _ROW_SCHEMA)

        def write_files(staging_folder: Folder) -> None:
            tokens_df.write.options(**layout.writer_options()).parquet(
                (staging_folder / "tokens").path
            )
            (staging_folder / "shards").write(
                _compute_shard_stats(cls(staging_folder)._rows())
            )
            staging_folder.write_note(
                tokenizer=Path(tokenizer_file).name, end_id=end_id, **asdict(layout)
            )

        if not folder.publish(write_files):
            raise FileExistsError(f"{folder.path} exists already")
        return cls(folder)

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `token_ids`, with column pruning and `doc_id` filter pushdown."""
        return self._with_starts(self._rows())

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the documents that overlap stream positions `[start, stop)`, trimmed to that range."""
        overlaps_range = (col("shard_start") < stop) & (
            col("shard_start") + col("shard_tokens") > start
        )
        shard = struct("shard", "shard_start", "longest")
        first, last = (
            self._shards()
            .filter(overlaps_range)
            .agg(F.min(shard), F.max(shard))
            .first()
        )
        if first is None or start >= stop:
            return self.documents().filter(lit(False))

        # Compare stored columns with literals so that the predicates can be pushed down to the page index.
        shard, offset = col("shard"), col("offset")
        candidates = self._rows().filter(
            (
                (shard > first.shard)
                | (shard == first.shard)
                & (offset > start - first.shard_start - first.longest)
            )
            & (
                (shard < last.shard)
                | (shard == last.shard) & (offset < stop - last.shard_start)
            )
        )
        slice_start = greatest("start", lit(start))
        size = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        ids = F.slice(
            "token_ids", (slice_start - col("start") + 1).cast("int"), size.cast("int")
        )
        overlapping = self._with_starts(candidates).filter(size > 0)
        return overlapping.select(
            "doc_id",
            slice_start.alias("start"),
            size.alias("n_tokens"),
            ids.alias("token_ids"),
        )

    def _rows(self) -> DataFrame:
        return (self.folder / "tokens").read(_ROW_SCHEMA)

    def _shards(self) -> DataFrame:
        return (self.folder / "shards").read(_SHARD_SCHEMA)

    def _with_starts(self, df: DataFrame) -> DataFrame:
        start = (col("shard_start") + col("offset")).alias("start")
        # The shard table has at most _MAX_SHARDS rows, so it is safe to broadcast.
        return df.join(broadcast(self._shards()), "shard").select(
            "doc_id", start, "n_tokens", "token_ids"
        )


def _compute_shard_stats(df: DataFrame) -> DataFrame:
    sizes = df.groupBy("shard").agg(
        F.sum("n_tokens").alias("shard_tokens"), F.max("n_tokens").alias("longest")
    )
    start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col("shard_tokens")
    return sizes.select("shard", start.alias("shard_start"), "shard_tokens", "longest")


def with_checksums(documents: DataFrame) -> DataFrame:
    """Replace `token_ids` with `ids_crc32`, the CRC-32 of the ids encoded as little-endian 32-bit integers."""

    def compute_checksums(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            ids = batch["token_ids"].values.to_numpy().astype("<u4")
            checksums = [
                zlib.crc32(ids[start:stop])
                for start, stop in pairwise(batch["token_ids"].offsets.to_pylist())
            ]
            yield {name: batch[name] for name in ("doc_id", "start", "n_tokens")} | {
                "ids_crc32": checksums
            }

    return map_batches(
        documents,
        compute_checksums,
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    )
