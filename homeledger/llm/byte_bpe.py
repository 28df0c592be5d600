"""Byte-level BPE encoding using the ``tokenizers`` library, with per-fragment caching."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from homeledger.llm.arrays import sizes_to_offsets, flatten_to_bytes
from homeledger.llm.fragments import FragmentCache, concat_lists

_ASCII_WHITESPACE = b" \t\n\v\f\r"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PUNCTUATION = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
_FRAGMENTS_PER_CALL = 1024


def load_byte_bpe(tokenizer_json: bytes) -> Tokenizer:
    """Load a tokenizer from JSON with truncation and padding disabled. Rejects anything but byte-level BPE."""
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    pre_tok = tokenizer.pre_tokenizer
    model = tokenizer.model
    uses_regex = (
        isinstance(pre_tok, pre_tokenizers.ByteLevel)
        and pre_tok.use_regex
        and not pre_tok.add_prefix_space
    )
    is_plain_bpe = isinstance(model, models.BPE) and not (
        model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    all_literal = not any(
        token.lstrip or token.rstrip or token.single_word for token in added_tokens
    )
    no_whitespace = all(
        token.content.split() == [token.content] for token in added_tokens
    )
    if tokenizer.normalizer is not None or not (
        uses_regex and is_plain_bpe and all_literal and no_whitespace
    ):
        raise ValueError(
            "Expected a byte-level BPE tokenizer without normalizer, whose added tokens hold no spaces."
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    """Return the added tokens, such as an end-of-text marker, which always encode to a single token."""
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _build_byte_mask(byte_values: bytes | set[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def find_safe_splits(
    data: np.ndarray, offsets: np.ndarray, added_tokens: list[str]
) -> np.ndarray:
    """Return a mask of byte boundaries where the texts at ``offsets`` can be split without changing pre-tokenization.

    A split is safe before the last whitespace character of a run, after it unless it is a space (which attaches
    to the next word), and between an ASCII letter and punctuation. No split touches a possible added token.
    """
    added_bytes = [token.encode() for token in added_tokens]
    non_space = ~_build_byte_mask(
        _ASCII_WHITESPACE
        + _UNICODE_SPACE_LEAD_BYTES
        + bytes(token[0] for token in added_bytes)
    )
    letters = _build_byte_mask(
        bytes(range(ord("a"), ord("z") + 1)) + bytes(range(ord("A"), ord("Z") + 1))
    )
    punctuation = _build_byte_mask(set(_PUNCTUATION) - set(b"".join(added_bytes)))

    run_ends = np.outer(_build_byte_mask(_ASCII_WHITESPACE), non_space)
    safe_pairs = np.outer(letters, punctuation) | np.outer(
        _build_byte_mask(_ASCII_WHITESPACE[1:]), non_space
    )
    pair_flags = (
        (safe_pairs + 2 * run_ends)
        .astype(np.uint8)
        .ravel()
        .take(data[:-1].astype(np.uint16) << 8 | data[1:])
    )
    pair_flags[offsets[(offsets > 0) & (offsets < len(data))] - 1] = 0
    split_mask = (pair_flags & 1).view(bool)
    split_mask[:-1] |= pair_flags[1:] > 1
    return split_mask


class ByteBpeEncoder:
    """Encoder that produces the same token IDs as ``tokenizers``, caching the result for each distinct fragment."""

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = load_byte_bpe(tokenizer_json)
        self._added = get_added_tokens(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(
                token.encode() if token in self._added else token
            )
        self._memo = FragmentCache(self._encode_fragments)

    def _encode_fragments(self, fragments: list[str]) -> pa.Array:
        ids = [np.zeros(0, np.int32)]
        for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            batch = fragments[start : start + _FRAGMENTS_PER_CALL]
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(ids)
        _, byte_offsets = flatten_to_bytes(pa.array(fragments, pa.large_string()))
        return pa.ListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), byte_offsets), ids
        )

    def encode(self, texts: pa.Array, eos_id: int) -> pa.Array:
        """Encode each text as token IDs followed by ``eos_id``. Nulls are treated as empty."""
        data, offsets = flatten_to_bytes(texts)
        ids = concat_lists(
            *self._memo.look_up(
                data, offsets, find_safe_splits(data, offsets, self._added)
            )
        )
        id_offsets = ids.offsets.to_numpy()
        ids_with_eos = np.insert(ids.values.to_numpy(), id_offsets[1:], eos_id)
        return pa.ListArray.from_arrays(
            id_offsets + np.arange(len(id_offsets)), ids_with_eos
        )
