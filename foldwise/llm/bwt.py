"""Sort the suffixes of a collection of short strings, one column at a time.

Implements the Bauer-Cox-Rosone (BCR) algorithm with the LCP extension of Cox, Garofalo, Rosone and
Sciortino. Each pass, from the last column to the first, inserts the suffixes starting at that
column into the collection's Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array.
Suffixes are never compared directly: a suffix's row is derived from the rank of its first symbol
in the partial BWT. Each pass streams both arrays sequentially from one file to another, holding
only one block in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np

from foldwise.llm.arrays import sizes_to_offsets, group_start_mask

# Approximate number of suffixes per block. Each block covers a range of leading symbols.
_BLOCK_SUFFIXES = 2**18


class SuffixOrder(NamedTuple):
    """All suffixes of a collection in sorted order, starting with each string's empty suffix.

    Attributes:
        bwt: The symbol preceding each suffix. Undefined for full-length suffixes.
        lcp: The length of the prefix that each suffix shares with the previous suffix.
        whole_rows: The row of each string's full-length suffix.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    whole_rows: np.ndarray


class _Insertions(NamedTuple):
    """The next suffix of each active string, in row order, and its LCP with both neighbours."""

    strings: np.ndarray
    rows: np.ndarray
    lcp_above: np.ndarray
    lcp_below: np.ndarray


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, source: BinaryIO, target: BinaryIO
) -> SuffixOrder:
    """Sort the suffixes of the non-empty strings ``data[offsets[i]:offsets[i + 1]]``.

    ``source`` and ``target`` are empty scratch files that swap roles after each pass.
    """
    lengths = np.diff(offsets)
    block_files = _BlockFiles(data, np.min_scalar_type(lengths.max()), source, target)
    pending = _Insertions(*np.empty((4, 0), np.int64))
    for column in range(lengths.max(), -1, -1):
        pending = _insert_empty_suffixes(pending, np.flatnonzero(lengths == column))
        inserted = pending
        pending = block_files.insert(
            inserted, data[offsets[inserted.strings] + column - 1]
        )
    whole_rows = np.empty(len(lengths), np.int64)
    whole_rows[inserted.strings] = inserted.rows
    return SuffixOrder(*block_files.read_all(), whole_rows)


def get_suffix_rows(order: SuffixOrder, counts: np.ndarray) -> np.ndarray:
    """Return the rows of the ``counts[i]`` longest suffixes of each string i, grouped by string."""
    has_symbol = np.ones(len(order.bwt), bool)
    has_symbol[order.whole_rows] = False
    symbol_order = np.argsort(order.bwt, kind="stable").astype(np.int32)
    next_suffix_rows = symbol_order[has_symbol[symbol_order]]

    starts = sizes_to_offsets(counts)
    suffix_rows = np.empty(starts[-1], np.int32)
    string_ids = np.arange(len(counts))
    rows = order.whole_rows
    for offset in range(counts.max()):
        is_active = counts[string_ids] > offset
        string_ids = string_ids[is_active]
        rows = rows[is_active]
        suffix_rows[starts[string_ids] + offset] = rows
        rows = next_suffix_rows[rows - len(counts)]
    return suffix_rows


def _insert_empty_suffixes(pending: _Insertions, string_ids: np.ndarray) -> _Insertions:
    """Add the empty suffixes of ``string_ids``, which sort after those of earlier strings."""
    n_active = len(pending.strings) + len(string_ids)
    zeros = np.zeros(len(string_ids), np.int64)
    return _Insertions(
        np.concatenate([string_ids, pending.strings]),
        np.concatenate(
            [np.arange(len(pending.strings), n_active), n_active + pending.rows]
        ),
        np.concatenate([zeros, pending.lcp_above]),
        np.concatenate([zeros, pending.lcp_below]),
    )


class _BlockFiles:
    """File-backed blocks of the partial BWT and LCP array. Block 0 holds the empty suffixes."""

    def __init__(
        self, data: np.ndarray, lcp_type: np.dtype, source: BinaryIO, target: BinaryIO
    ) -> None:
        symbol_offsets = sizes_to_offsets(np.bincount(data, minlength=256))[:-1]
        self.first_symbols = np.flatnonzero(
            group_start_mask(symbol_offsets // _BLOCK_SUFFIXES)
        )
        self.symbol_counts = np.zeros((len(self.first_symbols) + 1, 256), np.int64)
        self.lcp_type = lcp_type
        self.source = source
        self.target = target

    def read_blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        self.source.seek(0)
        for size in self.symbol_counts.sum(axis=1).tolist():
            bwt = np.frombuffer(self.source.read(size), np.uint8)
            yield bwt, np.frombuffer(
                self.source.read(size * self.lcp_type.itemsize), self.lcp_type
            )

    def read_all(self) -> list[np.ndarray]:
        return [
            np.concatenate(parts) for parts in zip(*self.read_blocks(), strict=True)
        ]

    def insert(self, insertions: _Insertions, symbols: np.ndarray) -> _Insertions:
        """Insert suffixes and their preceding ``symbols``; return them extended by one symbol.

        The returned row indices do not count the empty suffixes.
        """
        sizes = np.add.reduceat(self.symbol_counts.sum(axis=0), self.first_symbols)
        block_offsets = sizes_to_offsets(
            np.concatenate([[len(insertions.strings)], sizes])
        )
        splits = np.searchsorted(insertions.rows, block_offsets)
        ranks, lcp_above, lcp_below = np.empty((3, len(symbols)), np.int64)
        running_counts = np.zeros(256, np.int64)

        self.target.seek(0)
        for block, (bwt, lcp) in enumerate(self.read_blocks()):
            span = slice(splits[block], splits[block + 1])
            counts = self.symbol_counts[block]
            if len(rows := insertions.rows[span] - block_offsets[block]):
                is_existing = np.ones(len(bwt) + len(rows), bool)
                is_existing[rows] = False
                bwt = _scatter(bwt, is_existing)[:-1]
                lcp = _scatter(lcp, is_existing)
                bwt[rows] = symbols[span]
                lcp[rows + 1] = insertions.lcp_below[span]
                lcp[rows] = insertions.lcp_above[span]
                counts += np.bincount(symbols[span], minlength=256)
                ranks[span], lcp_above[span], lcp_below[span] = _compute_rank_and_lcp(
                    bwt, lcp, rows, is_existing, counts
                )
                ranks[span] += running_counts[symbols[span]]
            running_counts += counts
            self.target.write(bwt)
            self.target.write(lcp[: len(bwt)])
        self.source, self.target = self.target, self.source

        # The LCP grows by one if the neighbouring suffix starts with the same symbol.
        lcp_above += ranks > 0
        lcp_below += ranks < running_counts[symbols] - 1
        extended = (
            insertions.strings,
            sizes_to_offsets(running_counts)[symbols] + ranks,
            lcp_above,
            lcp_below,
        )
        row_order = np.argsort(symbols, kind="stable")
        return _Insertions(*(column[row_order] for column in extended))


def _scatter(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Scatter ``values`` into a zero-filled array where ``mask`` is true, with one extra end row."""
    expanded = np.zeros(len(mask) + 1, values.dtype)
    expanded[:-1][mask] = values
    return expanded


def _compute_rank_and_lcp(
    bwt: np.ndarray,
    lcp: np.ndarray,
    rows: np.ndarray,
    is_existing: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each new row's rank among the block's rows with the same symbol, and its LCP with the
    nearest such rows above and below. Rows in different blocks have no common prefix.
    """
    symbols = bwt[rows]
    symbol_order = np.argsort(bwt, kind="stable")
    positions = np.empty(len(rows), np.int64)
    positions[np.argsort(symbols, kind="stable")] = np.flatnonzero(
        ~is_existing.take(symbol_order)
    )
    ranks = positions - sizes_to_offsets(counts)[symbols]
    has_above = ranks > 0
    has_below = ranks < counts[symbols] - 1
    lcp_above = _range_minima(lcp, symbol_order[positions - has_above] + 1, rows + 1)
    lcp_below = _range_minima(lcp, rows + 1, symbol_order[positions + has_below] + 1)
    return ranks, lcp_above * has_above, lcp_below * has_below


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    # Reverse the ranges so reduceat does not scan the gaps between them.
    boundaries = np.column_stack([starts[::-1], ends[::-1]]).ravel()
    return np.minimum.reduceat(values, boundaries)[-2::-2]
