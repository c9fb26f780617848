"""Split Arrow text arrays into sentences and terms on the executors."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.llm.arrays import unflatten_bytes, flatten_bytes, sizes_to_parent_indices
from foldwise.llm.words import split_lowercase_words

STEM_LENGTHS = (4, 5, 6, 7)

_NON_ASCII_PUNCTUATION_PATTERN = r"[^\pL\pM\pN\x00-\x7F]"
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class Sentences(NamedTuple):
    """The sentences in a batch of texts, in order, excluding sentences with no words.

    Attributes:
        owner: Index of each sentence's source text.
        start: UTF-8 byte offset of the sentence within that text.
        text: The original sentence text.
        words: The sentence's lowercased words, with punctuation removed.
    """

    owner: np.ndarray
    start: np.ndarray
    text: pa.Array
    words: pa.ListArray

    def terms(self) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the sentence index and term id of each term occurrence, and the distinct terms.

        A word's terms are the word itself and its proper prefixes of ``STEM_LENGTHS`` characters,
        each followed by ``*``. These stems let inflected forms share learned statistics.
        """
        words = self.words.flatten().cast(pa.string()).dictionary_encode()
        word_ids = words.indices.to_numpy()
        lengths = pc.utf8_length(words.dictionary)
        parent_indices = sizes_to_parent_indices(np.diff(self.words.offsets))
        sentence_indices = [parent_indices]
        term_ids = [word_ids]
        terms = [words.dictionary]
        for length in STEM_LENGTHS:
            long_words = pc.if_else(pc.greater(lengths, length), words.dictionary, None)
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(long_words, 0, length), "*", ""
            )
            stems = stems.dictionary_encode()
            stem_ids = stems.indices.fill_null(-1).to_numpy()[word_ids]
            sentence_indices.append(parent_indices[stem_ids >= 0])
            term_ids.append(sum(map(len, terms)) + stem_ids[stem_ids >= 0])
            terms.append(stems.dictionary)
        return (
            np.concatenate(sentence_indices),
            np.concatenate(term_ids),
            pa.concat_arrays(terms),
        )


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts after each newline and after each space that follows ``.``, ``!`` or ``?``."""
    data, offsets = flatten_bytes(texts)
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    is_boundary = np.concatenate([[True], data == ord("\n")])
    is_boundary[2:] |= is_terminator[:-1] & (data[1:] == ord(" "))
    is_boundary[offsets[:-1][np.diff(offsets) > 0] + 1] = False
    is_boundary[offsets] = True
    cuts = np.flatnonzero(is_boundary)
    sentences = unflatten_bytes(data, cuts, pa.string())

    normalized, normalized_offsets = flatten_bytes(
        pc.replace_substring_regex(
            pc.utf8_lower(sentences), _NON_ASCII_PUNCTUATION_PATTERN, " "
        )
    )
    cleaned = np.frombuffer(
        normalized.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    words = split_lowercase_words(
        unflatten_bytes(cleaned, normalized_offsets, pa.string())
    )
    nonempty = np.flatnonzero(np.diff(words.offsets))
    text_indices = np.searchsorted(offsets, cuts[nonempty], side="right") - 1
    return Sentences(
        text_indices,
        cuts[nonempty] - offsets[text_indices],
        sentences.take(nonempty),
        words.take(nonempty),
    )
