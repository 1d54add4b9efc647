"""Encode and decode text with a SentencePiece unigram model.

A double-array trie finds every piece that occurs in a text, and the Viterbi algorithm picks the
sequence with the highest total log score. Out-of-vocabulary characters use byte fallback.
Encoding and decoding both run per partition, so neither requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from candor.llm.documents import drop_null_ids, select_texts
from candor.llm.double_array import DoubleArrayTrie
from candor.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_slices,
    pack,
    unpack_strings,
)
from candor.llm.word_cache import WordCache

SPACE_MARKER = "▁"
# A byte-fallback character scores this much below the lowest-scoring piece.
FALLBACK_PENALTY = 10.0


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _viterbi_path(edges: np.ndarray, scores: np.ndarray, n_bytes: int) -> np.ndarray:
    """Return the ordered edge indices of the best path from byte 0 to `n_bytes`; ties go to the longer last edge.

    Every path passes through the positions that no edge spans. The segments between these boundaries are
    independent, so step i extends the paths at the i-th byte of all segments at once.
    """
    starts, stops, _ = edges
    n_spanning = np.cumsum(
        np.bincount(starts + 1, minlength=n_bytes + 1)
        - np.bincount(stops, minlength=n_bytes + 1)
    )
    is_boundary = n_spanning == 0
    positions = np.arange(n_bytes + 1, dtype=np.int32)
    steps = (positions - np.maximum.accumulate(np.where(is_boundary, positions, 0)))[
        starts
    ]
    edges_by_step = np.argsort(steps, kind="stable")

    best_scores = np.full(n_bytes + 1, -np.inf)
    backpointers = np.zeros(n_bytes + 1, np.int64)
    for step, (start, stop) in enumerate(
        pairwise([0, *np.cumsum(np.bincount(steps)).tolist()])
    ):
        candidates = edges_by_step[start:stop]
        path_scores = (
            scores[candidates] + best_scores[starts[candidates]]
            if step
            else scores[candidates]
        )
        is_better = path_scores > best_scores[stops[candidates]]
        improved_stops = stops[candidates[is_better]]
        best_scores[improved_stops], backpointers[improved_stops] = (
            path_scores[is_better],
            candidates[is_better],
        )

    on_path = np.zeros(n_bytes + 1, bool)
    ends = np.flatnonzero(is_boundary)[1:]
    while len(ends):
        on_path[ends] = True
        ends = starts[backpointers[ends]]
        ends = ends[~is_boundary[ends]]
    return backpointers[on_path]


class SentencePieceModel:
    """A vocabulary of pieces with log scores. No Unicode normalization is applied to the input.

    The space marker in each piece is stored as a plain space. A literal marker in the input therefore
    uses byte fallback and decodes to itself, so every text round-trips losslessly.
    """

    def __init__(
        self,
        pieces: Mapping[int, tuple[str, float]],
        byte_ids: Sequence[int],
        leading_space: bool = True,
    ):
        """`pieces` maps ids to pieces and their scores, and `byte_ids` holds the id of each of the 256 bytes."""
        id_to_bytes = {
            token_id: piece.replace(SPACE_MARKER, " ").encode()
            for token_id, (piece, _) in pieces.items()
        }
        self._trie = DoubleArrayTrie(
            {piece_bytes: token_id for token_id, piece_bytes in id_to_bytes.items()}
        )
        # Text can be split at a character boundary whose byte pair occurs in no piece, e.g. before most words.
        self._can_cut = np.tile(_is_utf8_start_byte(np.arange(256)), 256)
        self._can_cut[
            [
                left << 8 | right
                for piece in id_to_bytes.values()
                for left, right in pairwise(piece)
            ]
        ] = False
        self._leading_space = leading_space
        self._byte_ids = np.array(byte_ids, np.int32)

        id_to_bytes |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)
        }
        self._spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )
        self._scores = np.zeros(len(self._spellings))
        self._scores[list(pieces)] = [score for _, score in pieces.values()]

    @classmethod
    def load(cls, model_file: str) -> SentencePieceModel:
        """Load the vocabulary of a SentencePiece model that supports byte fallback.

        Unigram scores are used unchanged. BPE scores are integers that only rank the pieces, so each is
        replaced with the log probability of its rank under Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=str(model_file))
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError(
                f"{model_file} has no byte pieces, so it cannot spell every text"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = [
            token_id
            for token_id in range(processor.get_piece_size())
            if not any(check(token_id) for check in special_checks)
        ]
        scores = np.array([processor.get_score(token_id) for token_id in ids])
        if np.array_equal(scores, scores.round()):
            frequencies = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(frequencies / frequencies.sum())
        pieces = {
            token_id: (processor.id_to_piece(token_id), score)
            for token_id, score in zip(ids, scores, strict=True)
        }
        return cls(pieces, byte_ids, processor.normalize("a").startswith(SPACE_MARKER))

    def encode(self, strings: pa.Array) -> pa.ListArray:
        data, offsets = unpack_strings(strings)
        if self._leading_space:
            has_text = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][has_text], ord(" "))
            offsets = offsets + np.append(0, np.cumsum(has_text))
        split_mask = np.zeros(len(data), bool)
        split_mask[1:] = self._can_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return self._cache.encode(data, offsets, split_mask, self._encode_words)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        empty_id = len(self._spellings) - 1
        flat_ids = pc.fill_null(ids.flatten(), empty_id).to_numpy()
        data, offsets = unpack_strings(
            self._spellings.take(
                np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
            )
        )
        row_offsets = np.append(
            0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())
        )
        prefix = b" " if self._leading_space else b""
        byte_strings = pack(data, offsets[row_offsets]).to_pylist()
        return pa.array(
            [
                text.removeprefix(prefix).decode(errors="replace")
                for text in byte_strings
            ],
            pa.string(),
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache()

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        data, offsets = unpack_strings(words)
        is_char_start = _is_utf8_start_byte(data)
        char_starts = np.flatnonzero(is_char_start)
        pieces = self._trie.occurrences(
            data, char_starts, np.repeat(offsets[1:], np.diff(offsets))[char_starts]
        )

        byte_to_char = np.cumsum(is_char_start) - 1
        first_char = byte_to_char[pieces[0]]
        last_char = byte_to_char[pieces[1] - 1]
        has_piece = np.zeros(len(char_starts), bool)
        has_piece[first_char[first_char == last_char]] = True
        oov_positions = np.flatnonzero(~has_piece[byte_to_char])
        fallbacks = np.stack(
            [oov_positions, oov_positions + 1, self._byte_ids[data[oov_positions]]],
            dtype=np.int32,
        )
        fallback_scores = is_char_start[oov_positions] * (
            self._scores.min() - FALLBACK_PENALTY
        )

        edges = np.concatenate([pieces, fallbacks], axis=1)
        starts, _, ids = edges[
            :,
            _viterbi_path(
                edges, np.append(self._scores[pieces[2]], fallback_scores), len(data)
            ),
        ]
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets).astype(np.int32), ids
        )


def encode_documents(
    docs: DataFrame, model: SentencePieceModel, verify: bool = False
) -> DataFrame:
    """Return `doc_id`, `token_ids` and `n_tokens` for each input row. Null or empty text yields no tokens.

    With `verify`, also decode the ids and add a `round_trip` column indicating whether the result matches the input.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batch: pa.RecordBatch) -> Columns:
        ids = broadcast_model.value.encode(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "token_ids": ids,
            "n_tokens": pc.list_value_length(ids),
        }
        return columns | (
            {"round_trip": pc.equal(broadcast_model.value.decode(ids), batch["text"])}
            if verify
            else {}
        )

    schema = "doc_id bigint, token_ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return map_slices(select_texts(docs), encode, schema)


def decode_documents(encoded: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Return `doc_id` and the `text` decoded from `token_ids` for each input row.

    A null list is treated as empty. Control ids, nulls and out-of-vocabulary ids are skipped, and
    byte pieces that form invalid UTF-8 are replaced with U+FFFD.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "text": broadcast_model.value.decode(batch["token_ids"]),
            }

    return map_batches(
        drop_null_ids(encoded).select("doc_id", "token_ids"),
        decode,
        "doc_id bigint, text string",
    )
