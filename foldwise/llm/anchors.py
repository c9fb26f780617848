"""Content-defined anchors for routing identical byte sequences to the same partition.

A window's anchor is the minimum hash of its shorter substrings (a minimizer), so identical
windows have the same anchor. Consecutive windows that share an anchor form a segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from foldwise.llm.arrays import group_start_mask, mix64

_BLOCK_BYTES = 2**16
_POSITION_MASK = np.uint64(2**32 - 1)
# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_MULTIPLIER = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Runs of consecutive windows: text index, buffer offset, window count and anchor."""

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray

    def select(self, rows: np.ndarray | slice) -> Segments:
        """Select segments by index array, slice or boolean mask."""
        return Segments(*(column[rows] for column in self))


def find_segments(
    data: np.ndarray,
    offsets: np.ndarray,
    window: int,
    anchor_bytes: int,
    batch_size: int,
) -> Iterator[Segments]:
    """Assign each text window in ``data`` to one segment; yield batches of about ``batch_size``."""
    pending: list[Segments] = []
    for block_start in range(0, len(data) - window + 1, _BLOCK_BYTES):
        pending.append(
            _find_block_segments(data, offsets, block_start, window, anchor_bytes)
        )
        if sum(len(segments.start) for segments in pending) >= batch_size:
            yield Segments(*np.hstack(pending))
            pending = []
    if pending:
        yield Segments(*np.hstack(pending))


def _find_block_segments(
    data: np.ndarray,
    offsets: np.ndarray,
    block_start: int,
    window: int,
    anchor_bytes: int,
) -> Segments:
    hashes = data[block_start : block_start + _BLOCK_BYTES + window - 1].astype(
        np.uint64
    )
    for step in _doubling_steps(anchor_bytes):
        hashes = (
            hashes[:-step] * np.uint64(pow(_MULTIPLIER, step, 2**64)) + hashes[step:]
        )

    # Pack the position into the low bits so each window's minimum also encodes its argmin.
    minima = hashes * np.uint64(_MULTIPLIER) & ~_POSITION_MASK
    minima |= np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(window - anchor_bytes + 1):
        minima = np.minimum(minima[:-step], minima[step:])

    is_start = group_start_mask(minima)
    boundaries = np.concatenate([offsets, offsets - window + 1]) - block_start
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(minima))]] = True
    starts = np.flatnonzero(is_start)
    segments = Segments(
        np.searchsorted(offsets, block_start + starts, side="right") - 1,
        block_start + starts,
        np.diff(starts, append=len(minima)),
        mix64(hashes[minima[starts] & _POSITION_MASK]).view(np.int64),
    )
    return segments.select(segments.start + window <= offsets[segments.text + 1])


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that widen a sliding-window aggregate from 1 to ``width`` by doubling."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step
