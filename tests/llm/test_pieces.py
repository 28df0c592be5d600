"""Tests for streaming Viterbi against the ``sentencepiece`` library, and for encode/decode round trips."""

import itertools
import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from homeledger.llm.fragments import read_tokenizer
from homeledger.llm.pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from homeledger.llm.queries import (
    PIECE_MODEL_FILE,
    piece_round_trip,
    read_corpus_table,
    sentence_pieces,
)
from homeledger.llm.viterbi import StreamingViterbi
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    random_prose,
    with_colliding_columns,
)
from tests.support import get_physical_plan, rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_tokenizer(PIECE_MODEL_FILE))


def make_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a synthetic vocabulary as a unigram model in protobuf wire format."""

    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        payload = (
            bytes([10, len(piece.encode())])
            + piece.encode()
            + struct.pack("<BfBB", 21, score, 24, piece_type)
        )
        return bytes([10, len(payload)]) + payload

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(piece, score, 1) for piece, score in scores.items()
    )


def test_bpe_token_ids_match_sentencepiece(library):
    rng = random.Random(1)
    model_proto = read_tokenizer(PIECE_MODEL_FILE)
    parts = [*"aeinrst  \n\r=-.é東\U000e0041▁", "the", "ing", " " * 7, "=" * 9, "aaaa"]
    texts = EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)
    ]
    ids = PieceEncoder(model_proto).encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert PieceDecoder(model_proto).decode(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_unigram_segmentation_matches_sentencepiece_up_to_ties():
    rng = random.Random(2)
    pieces = {
        *"▁abc",
        *("".join(rng.choices("▁abc", k=rng.randint(2, 5))) for _ in range(80)),
    }
    model_proto = make_unigram_model(
        {piece: -rng.randrange(1000, 9000) / 1024 for piece in sorted(pieces)}
    )
    texts = ["".join(rng.choices("aabbcc x", k=rng.randrange(80))) for _ in range(500)]
    reference = SentencePieceProcessor(model_proto=model_proto)
    actual = PieceEncoder(model_proto).encode(pa.array(texts))
    for ids, expected in zip(actual.to_pylist(), reference.encode(texts)):
        assert sorted(ids) == sorted(expected) and reference.decode(
            ids
        ) == reference.decode(expected)


@pytest.mark.parametrize("by_merges", [False, True])
def test_emits_pieces_incrementally_from_unbounded_stream(by_merges):
    viterbi = StreamingViterbi(
        {"a": -5.0, "b": -5.0, "c": -5.0, "ab": -2.0, "abc": -1.0, "ca": -3.0},
        by_merges,
    )
    chars_read = itertools.count()
    pieces = viterbi.segment("abc"[i % 3] for i in chars_read)
    assert list(itertools.islice(pieces, 1000)) == ["abc"] * 1000
    assert next(chars_read) <= 3000 + 2 * len("abc")


def test_round_trips_edge_case_long_and_duplicate_rows(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_prose(random.Random(3), 60_000),
        "ha" * 25_000,
    ]
    docs_df = with_colliding_columns(make_documents(spark, texts, [None] * len(texts)))
    decoded_df = decode_pieces(
        encode_pieces(docs_df, PIECE_MODEL_FILE), PIECE_MODEL_FILE
    )
    actual = [(row.token_ids, row.decoded) for row in decoded_df.collect()]
    assert actual == [(library.encode(text or ""), text or "") for text in texts]
    assert_colliding_columns_preserved(decoded_df, "token_ids", "decoded")


def test_decodes_control_out_of_vocabulary_and_malformed_ids(library):
    hello_ids = library.encode("Hello")
    lead_byte_id = library.piece_to_id("<0xE6>")
    token_ids = pa.array(
        [None, [], [1, *hello_ids, 2], [1], [*hello_ids, 10**6, None], [lead_byte_id]],
        pa.list_(pa.int32()),
    )
    decoded = (
        PieceDecoder(read_tokenizer(PIECE_MODEL_FILE)).decode(token_ids).to_pylist()
    )
    assert decoded == [
        "",
        "",
        "Hello",
        "",
        library.decode([*hello_ids, 0, 0]),
        "\N{REPLACEMENT CHARACTER}",
    ]


def test_empty_input_returns_no_rows(spark):
    assert piece_round_trip(make_documents(spark, [])).collect() == []


def test_sample_corpus_matches_sentencepiece_without_shuffle(
    spark, sample_dir, library
):
    documents = rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    encoded_df = sentence_pieces(spark, sample_dir)
    assert rows(encoded_df) == [
        (doc_id, len(ids := library.encode(text)), ids, True)
        for doc_id, text in documents
    ]
    assert (
        "Exchange" not in get_physical_plan(encoded_df)
        and get_physical_plan(encoded_df).count("by_slices(") == 1
    )
