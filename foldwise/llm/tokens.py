"""Encode texts as token ids using a ``tokenizers`` file, and detect sentence boundaries."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from foldwise.llm.arrays import (
    sizes_to_offsets,
    unflatten_bytes,
    to_list_array,
    release_memory,
    split_batches,
)
from foldwise.llm.byte_pairs import WordEncoder, get_merge_ranks
from foldwise.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_with_key,
    text_or_empty,
)

_TOKEN_SCHEMA = (
    f"{KEY_SCHEMA}, doc_id BIGINT, doc_tokens BIGINT, ids BINARY, breaks ARRAY<INT>"
)

_SLICE_BYTES = 2**21
_SENTENCE_MARKS = (".", "!", "?")
# Sentence terminators that need no trailing space: a newline and full-width punctuation.
_CLOSING_MARKS = ("\n", "。", "！", "？")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and per-token metadata that can be serialized to executors."""

    definition: str
    end_id: int
    id_type: np.dtype
    ends_with_stop: np.ndarray
    closes_sentence: np.ndarray
    starts_with_space: np.ndarray
    ranks: dict[bytes, int] | None

    @classmethod
    def from_file(cls, path: str | Path, end_id: int) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. ``end_id`` is the EOS id appended to every document."""
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        ids = range(max(tokenizer.get_vocab_size(), end_id + 1))
        tokens = [tokenizer.decode([token_id]) for token_id in ids]
        return cls(
            definition,
            end_id,
            np.dtype("<u2" if len(ids) <= 2**16 else "<u4"),
            np.array([token.endswith(_SENTENCE_MARKS) for token in tokens]),
            np.array([token.endswith(_CLOSING_MARKS) for token in tokens]),
            np.array([token.startswith(" ") for token in tokens]),
            get_merge_ranks(tokenizer),
        )

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes texts as ids, treating special tokens as plain text."""

        @cache
        def get_tokenizer() -> Tokenizer:
            tokenizer = Tokenizer.from_str(self.definition)
            tokenizer.encode_special_tokens = True
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return tokenizer

        def encode_text(text: str) -> list[int]:
            return (
                get_tokenizer()
                .encode_batch_fast([text], add_special_tokens=False)[0]
                .ids
            )

        if self.ranks:
            return WordEncoder(self.ranks, encode_text, self.id_type)
        return partial(_encode_each, encode_text, self.id_type)


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row into ``KEY_COLUMNS``, ``doc_id``, ``doc_tokens``, ``ids`` and ``breaks``.

    ``ids`` holds the token ids followed by the EOS id, packed as ``vocabulary.id_type``. ``breaks``
    holds the token offset of every sentence except the first. Null text is treated as empty and
    produces only the EOS id.
    """
    text = make_valid_utf8(text_or_empty()).alias("text")
    texts = select_with_key(docs, col("doc_id").cast("bigint"), text)
    return texts.mapInArrow(
        partial(_tokenize_batches, vocabulary=vocabulary), _TOKEN_SCHEMA
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    # Disable parallelism: a task has one core, and each extra thread would hold its own memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encode = None
    for batch in split_batches(batches, _SLICE_BYTES):
        encode = encode or vocabulary.encoder()
        encoded = encode(batch["text"])
        ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets[1:], vocabulary.end_id
        )
        doc_offsets = sizes_to_offsets(np.diff(encoded.offsets) + 1)

        is_break = np.zeros(len(ids) + 1, bool)
        is_break[1:-1] = (
            vocabulary.ends_with_stop[ids[:-1]] & vocabulary.starts_with_space[ids[1:]]
        )
        is_break[1:] |= vocabulary.closes_sentence[ids]
        is_break[doc_offsets] = is_break[doc_offsets[1:] - 1] = False
        breaks = np.flatnonzero(is_break)
        list_offsets = np.searchsorted(breaks, doc_offsets)
        breaks -= np.repeat(doc_offsets[:-1], np.diff(list_offsets))
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*KEY_COLUMNS, "doc_id")},
                "doc_tokens": np.diff(doc_offsets),
                "ids": unflatten_bytes(ids, doc_offsets * ids.itemsize, pa.binary()),
                "breaks": to_list_array(breaks.astype(np.int32), list_offsets),
            }
        )
    del encode
    release_memory()


def _encode_each(
    encode_text: Callable[[str], list[int]], id_type: np.dtype, texts: pa.Array
) -> pa.ListArray:
    return pa.array(
        map(encode_text, texts.to_pylist()), pa.list_(pa.from_numpy_dtype(id_type))
    )
