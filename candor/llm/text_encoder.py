"""The ids that a tokenizer of the `tokenizers` library gives to whole texts, at a fraction of its usual cost."""

from __future__ import annotations

import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from candor.llm.tasks import pack, unpack_strings
from candor.llm.word_cache import WordCache

_WORDS_PER_CALL = 64


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Whether `_sure_token_starts` holds for the tokenizer, and its tokens spell a text byte for byte."""
    model = tokenizer.model
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, ByteLevel)
        and (splitter.use_regex, splitter.add_prefix_space) == (True, False)
        and isinstance(model, BPE)
        and not (
            model.continuing_subword_prefix or model.end_of_word_suffix or model.dropout
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and all(re.fullmatch(r"<[\w|/]+>", token.content, re.ASCII) for token in added)
        and not any(token.lstrip or token.rstrip for token in added)
    )


def _guaranteed_token_starts(data: np.ndarray) -> np.ndarray:
    """The bytes at which the split pattern of byte-level BPE begins a token, whatever stands further away."""
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_space = data == ord(" ")
    is_line_end = data == ord("\n")
    starts = np.zeros(len(data), bool)
    starts[1:] = is_visible[:-1] & (is_space | is_line_end)[1:]
    starts[1:] |= is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    starts[:-1] |= is_space[:-1] & is_letter[1:]
    starts[2:] |= is_visible[:-2] & is_line_end[1:-1] & is_visible[2:]
    return starts


class TextEncoder:
    """Gives the ids of each text, followed by `end_id`. `definition` is the content of a tokenizer file.

    For plain byte-level BPE each different word is encoded once. Any other tokenizer gets the texts as they are.
    """

    def __init__(self, definition: str, end_id: int):
        self._definition = definition
        self._end_id = end_id

    def encode(self, strings: pa.Array) -> pa.ListArray:
        if self._cache:
            data, offsets = unpack_strings(strings)
            ids = self._cache.encode(
                data, offsets, _guaranteed_token_starts(data), self._encode_words
            )
        else:
            ids = self._tokenize(strings)
        bounds = ids.offsets.to_numpy()
        ended = np.insert(ids.values.to_numpy(), bounds[1:], self._end_id)
        return pa.ListArray.from_arrays(
            bounds + np.arange(len(bounds), dtype=np.int32), ended
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache | None:
        return WordCache() if _is_plain_byte_level(self._tokenizer) else None

    @cached_property
    def _bytes_per_token(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def _tokenize(self, strings: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            strings.cast(pa.string()).to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """The library's cost per text is that of a word, so words are joined wherever no token can span the joint."""
        data, offsets = unpack_strings(words)
        begins_text = ~_guaranteed_token_starts(data)[offsets[:-1]]
        begins_text[::_WORDS_PER_CALL] = True
        ids = self._tokenize(pack(data, offsets[np.append(begins_text, True)])).values
        token_ends = np.cumsum(self._bytes_per_token[ids.to_numpy()])
        return pa.ListArray.from_arrays(
            np.searchsorted(token_ends, offsets, "right").astype(np.int32), ids
        )
