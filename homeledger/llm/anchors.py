"""Anchors: content-defined fingerprints that identical text windows are guaranteed to share.

A window is a fixed-length byte string. Its anchor is the minimum hash over its substrings of half that
length (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Adjacent windows usually share an anchor and
form a segment. A window whose anchor occurs once in the corpus is unique. The converse does not hold,
so anchors only select candidates: hash collisions affect performance, never correctness.
"""

from typing import NamedTuple

import numpy as np

from homeledger.llm.arrays import mark_run_starts
from homeledger.llm.words import HASH_MULTIPLIER

_BLOCK_SIZE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_MAX_SEGMENT_LENGTH = 4096


class Segments(NamedTuple):
    """Runs of consecutive windows that share an ``anchor``.

    Window start offsets range from ``first`` to ``stop - 1``. ``times`` counts the anchor's occurrences in the run.
    """

    text: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    times: np.ndarray


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each offset, using prefix doubling."""
    span = 8 if length >= 8 else 1
    hashes = (
        np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=(1,))
        * HASH_MULTIPLIER
    )
    while span < length:
        step = min(span, length - span)
        hashes ^= hashes >> 29
        hashes = (hashes[:-step] * HASH_MULTIPLIER + hashes[step:]) * HASH_MULTIPLIER
        span += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _find_anchor_changes(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of windows that select a different substring than the previous window."""
    length, block_results = (window_size + 1) // 2, []
    for block_start in range(0, len(data) - window_size + 1, _BLOCK_SIZE):
        hashes = _hash_substrings(
            data[block_start : block_start + _BLOCK_SIZE + window_size - 1], length
        )
        packed_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _sliding_minimum(packed_keys, window_size - length + 1)
        changes = np.flatnonzero(mark_run_starts(min_keys))
        positions = (min_keys[changes] & _POSITION_MASK).astype(np.int64)
        block_results.append(
            (
                block_start + changes,
                block_start + positions,
                hashes[positions].view(np.int64),
            )
        )
    starts, positions, anchors = map(np.concatenate, zip(*block_results))
    position_changed = mark_run_starts(positions)
    return starts[position_changed], anchors[position_changed]


def find_segments(data: np.ndarray, offsets: np.ndarray, window_size: int) -> Segments:
    """Group the windows of the texts delimited by ``offsets`` into segments. Positions are indices into ``data``."""
    long_enough = np.diff(offsets) >= window_size
    if not long_enough.any():
        return Segments(*np.zeros((5, 0), np.int64))
    changes, anchors = _find_anchor_changes(data, window_size)
    window_stops = offsets[1:] - window_size + 1
    boundaries = np.sort(
        np.concatenate([changes, offsets[:-1][long_enough], window_stops[long_enough]])
    )
    start, stop = boundaries[:-1], boundaries[1:]
    text_idx = np.searchsorted(offsets, start, "right") - 1
    is_valid = (start < stop) & (start < window_stops[text_idx])
    text_idx = text_idx[is_valid]
    start = start[is_valid]
    stop = stop[is_valid]
    anchor = anchors[np.searchsorted(changes, start, "right") - 1]

    # Periodic text repeatedly selects the same anchor at different positions, so merge those runs.
    run_starts = np.flatnonzero(
        mark_run_starts(
            text_idx, anchor, (start - offsets[text_idx]) // _MAX_SEGMENT_LENGTH
        )
    )
    counts = np.diff(run_starts, append=len(text_idx))
    return Segments(
        text_idx[run_starts],
        start[run_starts],
        stop[run_starts + counts - 1],
        anchor[run_starts],
        counts,
    )
