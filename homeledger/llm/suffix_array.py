"""Suffix array for finding duplicate byte windows in one shard of texts."""

import numpy as np

from homeledger.llm.arrays import sizes_to_offsets, mark_run_starts

_INITIAL_DEPTH = 4
_LANE_LENGTH = 128
_PROBES = 1 << 14


def _sort_by_key(
    keys: np.ndarray, key_bits: int, suffixes: np.ndarray, suffix_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by ``keys``. Pairs that fit in 64 bits are sorted as packed integers, which is much faster."""
    if key_bits + suffix_bits > 63:
        order = np.argsort(keys)
        return keys[order], suffixes[order]
    packed = keys << suffix_bits | suffixes
    packed.sort()
    return packed >> suffix_bits, packed & ((1 << suffix_bits) - 1)


def sort_suffixes(
    padded: np.ndarray, size: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the first ``size`` suffixes by their first ``depth`` bytes and flag those tied with their predecessor.

    Uses prefix doubling from Larsson and Sadakane, "Faster suffix sorting" (2007). Suffixes with the same
    ``h``-byte prefix form a group, ranked by its position in the array. Each pass sorts the unsorted groups by
    the rank of the suffix ``h`` bytes ahead, skipping fully sorted suffixes. ``depth`` must be a power of 2.
    """
    suffix_bits = size.bit_length()
    order = np.empty(size, np.int64)
    suffix_ranks = np.zeros(size + depth, np.int32)
    slots = suffixes = np.arange(size)
    keys = np.ndarray(size, f">u{_INITIAL_DEPTH}", padded, strides=(1,)).astype(
        np.int64
    )
    key_bits = 8 * _INITIAL_DEPTH
    prefix_length = _INITIAL_DEPTH
    while True:
        keys, suffixes = _sort_by_key(keys, key_bits, suffixes, suffix_bits)
        order[slots], is_run_start = suffixes, mark_run_starts(keys)
        if prefix_length >= depth or is_run_start.all():
            is_tied = np.zeros(size, bool)
            is_tied[slots] = ~is_run_start
            return order, is_tied
        suffix_ranks[suffixes] = sorted_ranks = (
            np.maximum.accumulate(slots * is_run_start) + 1
        )
        unsorted = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = (
            sorted_ranks[unsorted] << suffix_bits
            | suffix_ranks[prefix_length:][suffixes]
        )
        key_bits = 2 * suffix_bits
        prefix_length *= 2


def compute_lcp_array(
    padded: np.ndarray, order: np.ndarray, is_tied: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length, up to ``depth``, of each suffix in ``order`` and its predecessor.

    Uses the algorithm of Kasai et al. (2001): in text order, the LCP drops by at most one from one suffix to
    the next, so comparison resumes at that length. Chunks of the text are processed as vectorized lanes, eight
    bytes per step. Tied suffixes are already known to share ``depth`` bytes.
    """
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    predecessor_by_suffix = np.full(len(order), -1)
    untied_slots = np.flatnonzero(~is_tied)[1:]
    predecessor_by_suffix[order[untied_slots]] = order[untied_slots - 1]
    suffixes = np.flatnonzero(predecessor_by_suffix >= 0)
    predecessors = predecessor_by_suffix[suffixes]
    next_is_adjacent = np.diff(suffixes, append=-1) == 1

    match_lengths = np.zeros(len(suffixes), np.int64)
    cursor = np.arange(0, len(suffixes), _LANE_LENGTH)
    stop = np.minimum(cursor + _LANE_LENGTH, len(suffixes))
    length = np.zeros(len(cursor), np.int64)
    while len(cursor):
        diff_bits = (
            words[suffixes[cursor] + length] ^ words[predecessors[cursor] + length]
        )
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        match_lengths[cursor] = length = np.minimum(length + equal_bytes, depth)
        is_done = (equal_bytes < 8) | (length == depth)
        length = np.where(
            is_done,
            np.maximum(length - 1, 0) * (next_is_adjacent[cursor] & (length < depth)),
            length,
        )
        cursor = cursor + is_done
        is_active = cursor < stop
        cursor = cursor[is_active]
        stop = stop[is_active]
        length = length[is_active]

    lcp = np.full(len(order), depth)
    lcp[suffixes], lcp[order[0]] = match_lengths, 0
    return lcp[order]


class SuffixArray:
    """Suffix array over the texts in ``data``, delimited by ``offsets``. Windows never cross a text boundary."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int):
        self._window = window
        self._depth = max(_INITIAL_DEPTH, 1 << (window - 1).bit_length())
        self._padded = np.concatenate([data, np.zeros(self._depth + 9, np.uint8)])
        self._order, self._tied = sort_suffixes(
            self._padded, len(data) + 1, self._depth
        )
        bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        self._is_window = np.append(bytes_left >= window, False)

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: whether each position's window is duplicated, and whether it is the first occurrence."""
        lcp = compute_lcp_array(self._padded, self._order, self._tied, self._depth)
        slots = np.flatnonzero(self._is_window[self._order])
        positions = self._order[slots]
        run_starts = np.flatnonzero(
            mark_run_starts(np.cumsum(lcp < self._window)[slots])
        )
        is_duplicate, is_first = np.zeros((2, len(self._order)), bool)
        counts = np.diff(run_starts, append=len(positions))
        (
            is_duplicate[positions],
            is_first[np.minimum.reduceat(positions, run_starts)],
        ) = (np.repeat(counts > 1, counts), True)
        return is_duplicate[:-1], is_first[:-1]

    def occurrences(self, query_mask: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` over all occurrences of each window selected by ``query_mask``, using binary search."""
        windows = np.ndarray(
            len(self._order), f"S{self._window}", self._padded, strides=(1,)
        )
        weight_prefix_sum = sizes_to_offsets(
            (np.append(weights, 0) * self._is_window)[self._order]
        )
        probes = self._order[
            (np.append(query_mask, False) & self._is_window)[self._order]
        ]
        totals = np.zeros(len(query_mask), np.int64)
        for start in range(0, len(probes), _PROBES):
            batch = probes[start : start + _PROBES]
            low, high = (
                np.searchsorted(windows, windows[batch], side, self._order)
                for side in ("left", "right")
            )
            totals[batch] = weight_prefix_sum[high] - weight_prefix_sum[low]
        return totals
