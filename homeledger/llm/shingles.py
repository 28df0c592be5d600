"""Shingle sets, min-max hash signatures, and exact Jaccard similarity checks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from homeledger.llm.arrays import (
    split_at_offsets,
    sizes_to_offsets,
    flatten_to_bytes,
    offsets_to_run_ids,
    mark_run_starts,
    splitmix64_mix,
)
from homeledger.llm.words import HASH_MULTIPLIER, ngram_hashes, split_words

_MATRIX_COLUMNS = 2048


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets.

    A shingle is ``shingle_size`` consecutive ASCII-lowercased words, or all words of a shorter text.
    """
    words = split_words(pc.ascii_lower(texts))
    text_idx = offsets_to_run_ids(words.edges)
    last_start = np.maximum(words.edges[1:] - shingle_size, words.edges[:-1])
    is_start = np.arange(len(text_idx)) <= last_start[text_idx]
    shingles = splitmix64_mix(
        ngram_hashes(words.hashes(), words.edges, shingle_size)[is_start]
    )
    text_idx = text_idx[is_start]
    offsets = sizes_to_offsets(np.bincount(text_idx, minlength=len(texts))).tolist()
    for start, stop in zip(offsets, offsets[1:]):
        shingles[start:stop].sort()
    is_distinct = mark_run_starts(text_idx, shingles)
    return shingles[is_distinct], sizes_to_offsets(is_distinct)[offsets]


def pack_sets(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each shingle set as one binary value."""
    return split_at_offsets(shingles.view(np.uint8), 8 * offsets).cast(pa.binary())


def unpack_sets(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of ``pack_sets`` into shingle hashes and offsets."""
    data, offsets = flatten_to_bytes(packed)
    return data.copy().view(np.uint64), offsets // 8


def compute_min_max_signatures(
    shingles: np.ndarray, offsets: np.ndarray, permutations: int, seed: int
) -> np.ndarray:
    """Return one signature column per set: its minima under all permutations, followed by its maxima.

    Two sets are as likely to share a maximum as a minimum, so one hash evaluation yields two values
    (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013). An empty set has an all-zero signature.
    """
    multipliers, increments = np.random.default_rng(seed).integers(
        0, 1 << 32, (2, permutations), np.uint32
    )
    signatures = np.zeros((2, permutations, len(offsets) - 1), np.uint32)
    nonempty_idx = np.flatnonzero(np.diff(offsets))
    values = shingles.astype(np.uint32)
    starts = offsets[nonempty_idx]
    permuted = np.empty_like(values)
    for i, (multiplier, increment) in enumerate(zip(multipliers | 1, increments)):
        np.multiply(values, multiplier, out=permuted)
        permuted += increment
        signatures[0, i, nonempty_idx] = np.minimum.reduceat(permuted, starts)
        signatures[1, i, nonempty_idx] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * permutations, -1)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one row of LSH keys per set, with one hash per band of consecutive signature values."""
    keys = splitmix64_mix(np.arange(1, num_bands + 1, dtype=np.uint64))[:, None]
    for values in signatures.reshape(
        num_bands, len(signatures) // num_bands, -1
    ).transpose(1, 0, 2):
        keys = splitmix64_mix(keys * HASH_MULTIPLIER + values)
    return keys.T.astype(np.int64)


def is_similar(
    intersection_size: np.ndarray,
    left_size: np.ndarray,
    right_size: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    """Check whether Jaccard similarity is at least ``threshold_pct`` percent, using integer arithmetic."""
    return 100 * intersection_size >= threshold_pct * (
        left_size + right_size - intersection_size
    )


def are_pairs_similar(
    left_packed: pa.Array, right_packed: pa.Array, threshold_pct: int
) -> np.ndarray:
    """Check row by row whether two columns of packed sets meet the Jaccard similarity threshold."""
    similar = np.zeros(len(left_packed), bool)
    for row, pair in enumerate(zip(left_packed, right_packed)):
        left, right = (np.frombuffer(cell.as_py(), np.uint64) for cell in pair)
        similar[row] = is_similar(
            len(np.intersect1d(left, right, assume_unique=True)),
            len(left),
            len(right),
            threshold_pct,
        )
    return similar


def find_similar_pairs_in_tile(
    packed: pa.ChunkedArray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of all pairs of packed sets that meet the Jaccard similarity threshold.

    A set is pruned if its overlap with all other sets combined is below the threshold. The remaining
    intersection sizes are computed as a product of incidence matrices, one chunk of shingles at a time.
    """
    shingles, offsets = unpack_sets(packed)
    order = np.argsort(shingles)
    sizes = np.diff(offsets)
    set_idx = offsets_to_run_ids(offsets)[order]
    is_run_start = mark_run_starts(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    is_candidate = 100 * np.bincount(
        set_idx[is_shared], minlength=len(sizes)
    ) >= np.maximum(threshold_pct * sizes, 1)
    shingle_mask = is_shared & is_candidate[set_idx]
    candidates = np.flatnonzero(is_candidate)
    rows = np.searchsorted(candidates, set_idx[shingle_mask])
    columns = np.cumsum(mark_run_starts(shingles[order[shingle_mask]])) - 1

    intersection_sizes = np.zeros((len(candidates), len(candidates)), np.int64)
    starts = np.flatnonzero(mark_run_starts(columns // _MATRIX_COLUMNS)).tolist()
    for start, stop in zip(starts, [*starts[1:], len(columns)]):
        incidence = np.zeros(
            (len(candidates), columns[stop - 1] % _MATRIX_COLUMNS + 1), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] % _MATRIX_COLUMNS] = 1
        np.add(
            intersection_sizes,
            incidence @ incidence.T,
            out=intersection_sizes,
            casting="unsafe",
        )
    left, right = np.nonzero(
        np.triu(
            is_similar(
                intersection_sizes,
                sizes[candidates, None],
                sizes[candidates],
                threshold_pct,
            ),
            1,
        )
    )
    return candidates[left], candidates[right]
