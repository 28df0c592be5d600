"""Fragment-level caching for tokenizers, so that frequent words are encoded only once.

Each tokenizer identifies the split points that leave a text's tokens unchanged. The resulting fragments
are mostly single words, so the cache hit rate on each worker is high.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from homeledger.llm.arrays import split_at_offsets, get_lengths

BATCH_BYTES = 4 << 20
_MAX_CACHED_FRAGMENT_BYTES = 64


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file. Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


class FragmentCache:
    """Cache of ``compute`` results by fragment. Above ``limit_bytes``, the least frequently used half is evicted."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], limit_bytes: int = 24 << 20
    ):
        self._compute = compute
        self._limit_bytes = limit_bytes
        self._known = pa.array([], pa.large_binary())
        self._results = compute([])
        self._uses = np.zeros(0, np.int64)

    def look_up(
        self, data: np.ndarray, text_offsets: np.ndarray, split_mask: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return one result per fragment of the texts in ``data``, and each text's offsets into those results.

        ``split_mask`` has one entry per pair of adjacent bytes, true where a fragment may end.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1], is_boundary[text_offsets] = split_mask, True
        offsets = np.flatnonzero(is_boundary)
        encoded = pa.concat_arrays(
            [self._known, split_at_offsets(data, offsets)]
        ).dictionary_encode()
        indices = encoded.indices[len(self._known) :]
        misses = encoded.dictionary[len(self._known) :]
        computed = self._compute(
            misses.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        self._known, self._results = encoded.dictionary, pa.concat_arrays(
            [self._results, computed]
        )
        self._uses = np.pad(self._uses, (0, len(misses))) + np.bincount(
            indices.to_numpy(), minlength=len(self._known)
        )
        results = self._results.take(indices)
        while self._known.nbytes + self._results.nbytes > self._limit_bytes:
            self._forget()
        return results, np.searchsorted(offsets, text_offsets)

    def _forget(self) -> None:
        cacheable = np.flatnonzero(
            get_lengths(self._known) <= _MAX_CACHED_FRAGMENT_BYTES
        )
        retained = cacheable[
            np.argsort(-self._uses[cacheable])[: len(self._known) // 2]
        ]
        self._known, self._results, self._uses = (
            self._known.take(retained),
            self._results.take(retained),
            self._uses[retained],
        )


def concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
