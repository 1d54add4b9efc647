"""Word-level tokenization cache. Most words in a corpus are repeats and only need to be tokenized once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candor.cluster import MEGABYTE
from candor.llm.tasks import pack, iter_text_slices

CACHE_BYTES = 24 * MEGABYTE
# Tokenizers use about 100x their input size in memory, so cache misses are encoded in small batches.
_ENCODE_BATCH_BYTES = MEGABYTE // 16

WordEncoder = Callable[[pa.BinaryArray], pa.ListArray]


class WordCache:
    """Encodes texts as token ids, calling `encode_words` only for cache misses.

    A full cache stops adding entries and never evicts, since frequent words tend to appear early.
    """

    def __init__(self, max_bytes: int = CACHE_BYTES):
        self._max_bytes = max_bytes
        # Lookups binary-search the sorted hashes. The empty word never occurs, so it serves as the end sentinel.
        self._words = pa.array([b""])
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        self._hashes = np.array([np.iinfo(np.int64).max])
        self._entries = np.zeros(1, np.int32)

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        is_word_start: np.ndarray,
        encode_words: WordEncoder,
    ) -> pa.ListArray:
        """Encode the texts in `data` delimited by `offsets`. No token may span a boundary set in `is_word_start`."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        dict_encoded = pack(data, word_offsets).dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary, encode_words).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, offsets)), ids.values
        )

    def _ids_of(self, words: pa.BinaryArray, encode_words: WordEncoder) -> pa.ListArray:
        hashes = np.fromiter(
            map(hash, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
        )
        order = np.argsort(hashes)
        hashes, words = hashes[order], words.take(order)
        slots = np.searchsorted(self._hashes, hashes)
        entries = self._entries[slots]
        is_miss = pc.not_equal(self._words.take(entries), words).to_numpy(
            zero_copy_only=False
        )

        new_words = words.filter(is_miss)
        entries[is_miss] = len(self._words) + np.arange(len(new_words))
        batches = iter_text_slices(
            [pa.record_batch({"text": new_words})], _ENCODE_BATCH_BYTES
        )
        ids = pa.concat_arrays(
            [self._ids, *(encode_words(batch["text"]) for batch in batches)]
        )
        if self._words.nbytes + self._ids.nbytes < self._max_bytes:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
            self._hashes = np.insert(self._hashes, slots[is_miss], hashes[is_miss])
            self._entries = np.insert(self._entries, slots[is_miss], entries[is_miss])
        return ids.take(entries[np.argsort(order)])
