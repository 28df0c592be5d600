"""Token counting with a fast path for pre-tokens that encode to a single token."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from homeledger.llm.arrays import sizes_to_offsets, flatten_to_bytes, sliced_udf
from homeledger.llm.byte_bpe import get_added_tokens, load_byte_bpe, find_safe_splits
from homeledger.llm.fragments import BATCH_BYTES, FragmentCache, read_tokenizer
from homeledger.llm.frames import cache_per_worker


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that BPE encodes as exactly one token in isolation.

    Vocabulary membership is not enough: an earlier merge can consume bytes that the token's own merges need.
    """
    tokenize = tokenizer.model.tokenize
    return frozenset(
        token
        for token in tokenizer.get_vocab(with_added_tokens=False)
        if len(tokenize(token)) == 1
    )


class TokenCounter:
    """Counts tokens, skipping BPE merges for pre-tokens in ``single_token_strings``."""

    def __init__(self, tokenizer_bytes: bytes, single_token_strings: frozenset[str]):
        tokenizer = load_byte_bpe(tokenizer_bytes)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._whole_tokens = single_token_strings
        self._added = get_added_tokens(tokenizer)
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        ).split
        self._memo = FragmentCache(
            lambda fragments: pa.array(map(self._count_fragment, fragments), pa.int64())
        )

    def _count_fragment(self, fragment: str) -> int:
        parts = self._around_added(fragment)
        count = len(parts) - 1
        for part in parts:
            for pre_token, _ in self._split(part):
                count += (
                    1
                    if pre_token in self._whole_tokens
                    else len(self._merge(pre_token))
                )
        return count

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text, or 0 for a null text."""
        data, offsets = flatten_to_bytes(texts)
        counts, count_offsets = self._memo.look_up(
            data, offsets, find_safe_splits(data, offsets, self._added)
        )
        return pa.array(np.diff(sizes_to_offsets(counts.to_numpy())[count_offsets]))


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the byte-level BPE token count of the full ``text``, without a shuffle.

    BOS and EOS tokens are not added, and a special token inside a text counts as one token. Null and
    empty texts have 0 tokens, and invalid UTF-8 bytes are treated as U+FFFD. All rows are preserved,
    including duplicates, and an existing ``n_tokens`` column is replaced.
    """
    tokenizer_bytes = read_tokenizer(tokenizer_file)
    single_token_strings = find_single_token_strings(load_byte_bpe(tokenizer_bytes))
    get_counter = cache_per_worker(
        documents.sparkSession, TokenCounter, tokenizer_bytes, single_token_strings
    )
    count_udf = sliced_udf(
        lambda texts: get_counter().count(texts), "bigint", BATCH_BYTES
    )
    return documents.withColumn("n_tokens", count_udf(F.make_valid_utf8("text")))
