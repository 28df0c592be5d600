"""Word tokenization and 64-bit hashing of words and n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from homeledger.llm.arrays import split_at_offsets, sizes_to_offsets, flatten_to_bytes

# Words are delimited by ASCII whitespace: space, and tab through carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Odd multiplier (2^64 divided by the golden ratio) for order-sensitive hash combining.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text ``i`` is ``vocabulary[codes[edges[i]:edges[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    edges: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of each word in order, hashing each distinct word only once."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into words matching ``WORD_PATTERN``. Null texts produce no words."""
    data, text_offsets = flatten_to_bytes(texts)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    encoded = split_at_offsets(
        data[in_word], sizes_to_offsets(ends + 1 - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram starting at each word, truncating n-grams at the end of each text."""
    ngrams = hashes.copy()
    for shift in range(1, ngram_size):
        shifted = np.zeros_like(hashes)
        shifted[:-shift] = hashes[shift:]
        for from_end in range(1, shift + 1):
            shifted[(offsets[1:] - from_end)[np.diff(offsets) >= from_end]] = 0
        ngrams *= HASH_MULTIPLIER
        ngrams += shifted
    return ngrams
