"""Two exact optimizations that remove most of the cost of standard byte-level BPE tokenization.

These tokenizers never merge across the space before a word, so each distinct word can be encoded
once and cached. Also, if every token encodes to itself, any adjacent pair that concatenates to a
token is that token's merge rule, so ``tiktoken``'s faster rank-based merging gives the same ids.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from foldwise.llm.arrays import (
    sizes_to_offsets,
    unflatten_bytes,
    to_list_array,
    flatten_bytes,
)

# The pattern that byte-level tokenizers use to split text before applying merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in the vocabulary. The rest map to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Outside Latin, Greek, Cyrillic and punctuation, the libraries' Unicode versions could disagree.
_FALLBACK_CHAR_PATTERN = re.compile(r"[^\u0000-ӿ - ]")
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

_MAX_CACHED_WORDS = 500_000
_WORDS_PER_STRING = 32
# ``tiktoken`` overflows its stack on a million spaces, so long strings use the original tokenizer.
_MAX_MERGED_CHARACTERS = 100_000


def get_merge_ranks(tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Map non-special tokens' bytes to ids, or return ``None`` if the optimizations do not apply."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_standard_bpe = (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported)
        and all(token["special"] for token in config["added_tokens"])
    )
    if not is_standard_bpe:
        return None
    remapped = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(remapped, start=256)
    )
    vocab = model["vocab"]
    merged_tokens = [left + right for left, right in model["merges"]]
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    if merged_tokens != sorted(set(merged_tokens), key=vocab.get):
        return None
    if any(
        [part.value for part in tokenizer.model.tokenize(token)] != [token]
        for token in tokens
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }


class WordEncoder:
    """Tokenizes Arrow strings using a word cache and ``tiktoken``.

    ``encode_text`` calls the original tokenizer and is used as a fallback.
    """

    def __init__(
        self,
        ranks: dict[bytes, int],
        encode_text: Callable[[str], list[int]],
        id_type: np.dtype,
    ) -> None:
        encoding = tiktoken.Encoding(
            "", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.merge = encoding.encode_ordinary
        self.encode_text = encode_text
        self.id_type = id_type
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if len(self.words) > _MAX_CACHED_WORDS:
            self._forget()
        data, offsets = flatten_bytes(texts)
        is_boundary = _word_start_mask(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, word_offsets, pa.string()).dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        ids = self.word_ids.take(cache_indices).take(words.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct ``words``, encoding and caching any misses."""
        matches = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        self.words = pa.concat_arrays([self.words, new_words])
        self.word_ids = pa.concat_arrays([self.word_ids, self._encode_words(new_words)])
        return cache_indices

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.word_ids = self._encode_words(self.words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated chunks, then split the ids per word by token byte length."""
        data, offsets = flatten_bytes(words)
        is_chunk_start = ~(
            _word_start_mask(data)[offsets] & (np.diff(offsets, append=0) > 1)
        )
        is_chunk_start[::_WORDS_PER_STRING] = True
        token_ids: list[int] = []
        for chunk in unflatten_bytes(
            data, offsets[is_chunk_start], pa.string()
        ).to_pylist():
            use_fallback = len(
                chunk
            ) > _MAX_MERGED_CHARACTERS or _FALLBACK_CHAR_PATTERN.search(chunk)
            token_ids += self.encode_text(chunk) if use_fallback else self.merge(chunk)
        ids = np.array(token_ids, self.id_type)
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), offsets)
        )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking spaces known to precede non-whitespace."""
    is_non_whitespace = np.arange(256) > 0x20
    is_non_whitespace[_UNICODE_SPACE_LEAD_BYTES] = False
    is_word_start = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == 0x20)
    is_word_start[space_indices] = is_non_whitespace[data[space_indices + 1]]
    return is_word_start
