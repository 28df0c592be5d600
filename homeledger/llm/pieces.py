"""SentencePiece encoding (using streaming Viterbi) and decoding.

The ``sentencepiece`` library is used only to load the model and normalize text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from homeledger.llm.arrays import (
    split_at_offsets,
    sizes_to_offsets,
    flatten_to_bytes,
    get_lengths,
    sliced_udf,
)
from homeledger.llm.fragments import (
    BATCH_BYTES,
    FragmentCache,
    concat_lists,
    read_tokenizer,
)
from homeledger.llm.frames import cache_per_worker
from homeledger.llm.viterbi import StreamingViterbi

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_DECODE_BATCH_IDS = 1 << 20


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its support for n-best encoding, since the library does not expose the model type."""
    try:
        model.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True


def _is_text_piece(model: SentencePieceProcessor, token_id: int) -> bool:
    return not (
        model.is_control(token_id)
        or model.is_unknown(token_id)
        or model.is_byte(token_id)
        or model.is_unused(token_id)
    )


def _byte_value(piece: str) -> int:
    return int(piece.strip("<>"), 16)


class PieceEncoder:
    """Encode texts as token ids using a unigram or BPE model without user-defined symbols."""

    def __init__(self, model_proto: bytes):
        model = self._model = SentencePieceProcessor(model_proto=model_proto)
        token_ids = range(len(model))
        self._ids = {
            model.id_to_piece(token_id): token_id
            for token_id in token_ids
            if _is_text_piece(model, token_id)
        }
        self._byte_ids = {
            _byte_value(model.id_to_piece(token_id)): token_id
            for token_id in token_ids
            if model.is_byte(token_id)
        }
        scores = {
            piece: model.get_score(token_id) for piece, token_id in self._ids.items()
        }
        self._viterbi = StreamingViterbi(scores, by_merges=not _is_unigram(model))
        self._memo = FragmentCache(self._encode_fragments)

        # All Viterbi paths converge between two characters that are never adjacent in a piece, regardless of the prefix.
        data, offsets = flatten_to_bytes(pa.array(list(self._ids)))
        interior_positions = np.setdiff1d(np.arange(len(data)), offsets)
        self._converges = np.ones((256, 256), bool)
        self._converges[data[interior_positions - 1], data[interior_positions]] = (
            self._converges[:, 0x80:0xC0]
        ) = False

    def _encode_fragments(self, fragments: list[str]) -> pa.Array:
        ids_by_fragment = {
            fragment: self._to_ids(pieces)
            for fragment, pieces in self._viterbi.segment_each(fragments)
        }
        return pa.array(
            [ids_by_fragment[fragment] for fragment in fragments], pa.list_(pa.int32())
        )

    def _to_ids(self, pieces: list[str]) -> list[int]:
        ids = []
        for piece in pieces:
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids += (
                    [self._byte_ids[byte] for byte in piece.encode()]
                    if self._byte_ids
                    else [self._model.unk_id()]
                )
        return ids

    def _fuse_unknown(self, ids: pa.Array) -> pa.Array:
        values = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()
        is_known = values != self._model.unk_id()
        keep_mask = np.ones(len(values) + 1, bool)
        keep_mask[1:-1] = is_known[1:] | is_known[:-1]
        keep_mask[offsets] = True
        return pa.ListArray.from_arrays(
            sizes_to_offsets(keep_mask[:-1])[offsets], values[keep_mask[:-1]]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text. Unknown characters use byte fallback if available, otherwise one unknown id per run."""
        normalized = (self._model.normalize(text.as_py() or "") for text in texts)
        data, offsets = flatten_to_bytes(pa.array(normalized, pa.large_string()))
        split_mask = self._converges.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        ids = concat_lists(*self._memo.look_up(data, offsets, split_mask))
        return ids if self._byte_ids else self._fuse_unknown(ids)


class PieceDecoder:
    """Decode token ids into texts."""

    def __init__(self, model_proto: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)
        self._size = len(model)
        self._unknown = model.unk_id()
        adds_dummy_prefix = model.normalize("a").startswith(_SPACE_MARK)

        def get_surface_form(token_id: int, is_first: bool) -> bytes:
            piece = model.id_to_piece(token_id)
            if model.is_byte(token_id):
                return bytes([_byte_value(piece)])
            if model.is_control(token_id) or model.is_unknown(token_id):
                return model.decode([token_id]).encode()
            piece = (
                piece.removeprefix(_SPACE_MARK)
                if is_first and adds_dummy_prefix
                else piece
            )
            return piece.replace(_SPACE_MARK, " ").encode()

        surface_forms = [
            get_surface_form(token_id, is_first)
            for is_first in (False, True)
            for token_id in range(self._size)
        ]
        self._surfaces = pa.array(surface_forms, pa.large_binary())
        self._visible = get_lengths(self._surfaces) > 0

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids, stripping the leading space added by normalization."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        offsets = sizes_to_offsets(get_lengths(id_lists))
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        visible_positions = np.append(np.flatnonzero(self._visible[ids]), len(ids))
        first_positions = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += self._size
        data, byte_offsets = flatten_to_bytes(self._surfaces.take(ids))
        texts = split_at_offsets(data, byte_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """Add ``token_ids`` by encoding the full ``text`` with a SentencePiece model. Requires no shuffle.

    No BOS or EOS token is added. Null and empty texts produce an empty list, and invalid UTF-8 is treated
    as U+FFFD. All rows are preserved, including duplicates, and an existing ``token_ids`` column is replaced.
    """
    get_encoder = cache_per_worker(
        documents.sparkSession, PieceEncoder, read_tokenizer(model_file)
    )
    encode_udf = sliced_udf(
        lambda texts: get_encoder().encode(texts), "array<int>", BATCH_BYTES
    )
    return documents.withColumn("token_ids", encode_udf(F.make_valid_utf8("text")))


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded`` by decoding ``token_ids`` with a SentencePiece model. Requires no shuffle.

    Null and empty lists produce an empty string. Control ids are skipped, null or out-of-vocabulary ids are
    treated as the unknown id, and byte ids that form invalid UTF-8 become U+FFFD. As is standard in
    SentencePiece, U+2581 in the original text decodes to a space. All rows are preserved, and an existing
    ``decoded`` column is replaced.
    """
    get_decoder = cache_per_worker(
        encoded.sparkSession, PieceDecoder, read_tokenizer(model_file)
    )
    decode_udf = sliced_udf(
        lambda id_lists: get_decoder().decode(id_lists), "string", _DECODE_BATCH_IDS
    )
    return encoded.withColumn("decoded", decode_udf(F.col("token_ids")))


def encode_and_verify(documents: DataFrame, model_file: str) -> DataFrame:
    """Encode as in ``encode_pieces``, and add or replace ``round_trip``: whether decoding reproduces the text.

    Encoding and decoding run in the same worker, so the ids cross the JVM/Python boundary only once.
    """
    spark = documents.sparkSession
    model_proto = read_tokenizer(model_file)
    get_encoder = cache_per_worker(spark, PieceEncoder, model_proto)
    get_decoder = cache_per_worker(spark, PieceDecoder, model_proto)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = get_encoder().encode(texts)
        is_lossless = pc.equal(get_decoder().decode(ids), texts.fill_null(""))
        return pa.StructArray.from_arrays(
            [ids, is_lossless], ["token_ids", "round_trip"]
        )

    encode_udf = sliced_udf(
        round_trip_batch, "token_ids array<int>, round_trip boolean", BATCH_BYTES
    )
    return documents.drop("token_ids", "round_trip").select(
        "*", F.inline(F.array(encode_udf(F.make_valid_utf8("text"))))
    )
