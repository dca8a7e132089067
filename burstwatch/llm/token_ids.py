"""Turning batches of texts into token ids with the ``tokenizers`` library."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from burstwatch.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_text_bytes,
)

# The bytes with which a white-space character can begin in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_WORDS_PER_CALL = 256


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    Byte-level BPE never merges across the space that begins a word. With such a tokenizer, each
    distinct word of a batch is encoded only once, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        added = self._tokenizer.get_added_tokens_decoder()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._begins_word = np.ones(256, dtype=bool)
        self._begins_word[_WHITESPACE_LEAD_BYTES] = False
        for token_id, token in added.items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._begins_word[token.content.encode()[0]] = False
        self._by_word = _is_plain_byte_bpe(self._tokenizer, vocabulary)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the texts' offsets in them."""
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_each(texts)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(
                encode([text.as_py()], add_special_tokens=False)[0].ids, dtype=np.uint32
            )
            for text in texts.cast(pa.string())
        ]
        return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_text_bytes(texts)
        cuts = self._word_cuts(data, offsets)
        places = np.searchsorted(cuts, offsets)
        words = to_binary_array(
            data, np.insert(cuts, places, offsets)
        ).dictionary_encode()
        ids = self._encode_distinct(words.dictionary).take(words.indices)
        first_words = places + np.arange(len(offsets))
        return ids.values.to_numpy(), ids.offsets.to_numpy()[first_words]

    def _encode_distinct(self, words: pa.Array) -> pa.LargeListArray:
        """Each word's ids. Words that begin with a cut can follow any other in the same call."""
        data, offsets = flatten_text_bytes(words)
        begins_call = ~np.isin(offsets, self._word_cuts(data, offsets), kind="table")
        begins_call[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_each(to_binary_array(data, offsets[begins_call]))
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.LargeListArray.from_arrays(id_offsets, ids)

    def _word_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The positions of the spaces that a word follows within the same text."""
        follows = np.append(self._begins_word[data], False)
        follows[offsets] = False
        return np.flatnonzero((data == ord(" ")) & follows[1:])


def _is_plain_byte_bpe(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and vocabulary.keys() >= set(splitter.alphabet())
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
