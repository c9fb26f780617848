"""Split Arrow string arrays into words on executors."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc

from foldwise.llm.arrays import sizes_to_offsets, to_list_array


def split_lowercase_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters and split on ASCII whitespace, returning non-empty words as bytes."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    words = parts.values.filter(is_word).cast(pa.binary())
    return to_list_array(words, sizes_to_offsets(is_word)[parts.offsets.to_numpy()])
