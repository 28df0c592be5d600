"""Tests for token counts and token files against the ``tokenizers`` library."""

import itertools
import json
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from homeledger.llm import queries
from homeledger.llm.arrays import flatten_to_bytes
from homeledger.llm.byte_bpe import ByteBpeEncoder, load_byte_bpe
from homeledger.llm.fragments import FragmentCache, read_tokenizer
from homeledger.llm.queries import BYTE_BPE_FILE
from homeledger.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from homeledger.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    random_prose,
    with_colliding_columns,
)
from tests.support import get_physical_plan, rows, measure_io


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_buffer(read_tokenizer(BYTE_BPE_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_splitting_into_fragments_preserves_tokenization(library_ids):
    rng = random.Random(1)
    tokenizer_json = read_tokenizer(BYTE_BPE_FILE)
    parts = [
        *"  \n\n\t\r\v'.,|<>!as1é\xa0\x85 　\x1c€東",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|endoftext",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(8000)
    ]
    expected = [library_ids(text) for text in texts]
    assert ByteBpeEncoder(tokenizer_json).encode(pa.array(texts), 2).to_pylist() == [
        [*token_ids, 2] for token_ids in expected
    ]
    counter = TokenCounter(
        tokenizer_json, find_single_token_strings(load_byte_bpe(tokenizer_json))
    )
    assert counter.count(pa.array(texts)).to_pylist() == [
        len(token_ids) for token_ids in expected
    ]


def test_single_token_fast_path_excludes_unreachable_vocabulary_entries():
    # Synthetic vocabulary: "ab" is merged first, so the "a" + "bc" merge never applies.
    tokenizer_config = json.loads(read_tokenizer(BYTE_BPE_FILE)) | {"added_tokens": []}
    vocabulary = {
        token: token_id for token_id, token in enumerate("a b c ab bc abc".split())
    }
    tokenizer_config["model"] |= {
        "vocab": vocabulary,
        "merges": [["a", "b"], ["b", "c"], ["a", "bc"]],
    }
    tokenizer_json = json.dumps(tokenizer_config).encode()
    single_token_strings = find_single_token_strings(load_byte_bpe(tokenizer_json))
    assert single_token_strings == set(vocabulary) - {"abc"}
    assert TokenCounter(tokenizer_json, single_token_strings).count(
        pa.array(["abc", "bc"])
    ).to_pylist() == [2, 1]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_byte_bpe(read_tokenizer("word_bpe_49k.json"))


def test_full_cache_evicts_rare_fragments_first():
    cache_misses = []

    def compute_lengths(fragments: list[str]) -> pa.Array:
        cache_misses.extend(fragments)
        return pa.array(map(len, fragments), pa.int64())

    cache = FragmentCache(compute_lengths, limit_bytes=300)
    for number in [*range(100)] * 2:
        data, offsets = flatten_to_bytes(pa.array([f" often {number} often"]))
        assert cache.look_up(data, offsets, data[1:] == ord(" "))[0].to_pylist() == [
            6,
            len(f" {number}"),
            6,
        ]
    assert cache_misses.count(" often") == 1 and len(cache_misses) > 150


def test_counts_tokens_in_edge_case_long_and_duplicate_rows_without_shuffle(
    spark, library_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_prose(random.Random(2), 60_000),
        "x" * 100_000,
    ]
    counts_df = count_tokens(
        with_colliding_columns(make_documents(spark, texts, [None] * len(texts))),
        BYTE_BPE_FILE,
    )
    assert [row.n_tokens for row in counts_df.collect()] == [
        len(library_ids(text)) for text in texts
    ]
    assert_colliding_columns_preserved(counts_df, "n_tokens")
    assert "Exchange" not in get_physical_plan(counts_df)


def test_token_files_store_edge_case_long_and_duplicate_rows_in_doc_id_order(
    spark, library_ids, output_dir
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_prose(random.Random(3), 60_000),
        "twice",
        "twice",
        "nameless",
    ]
    doc_ids = [*range(len(EDGE_CASE_TEXTS), -1, -1), -7, -7, None]
    write_token_files(
        with_colliding_columns(make_documents(spark, texts, doc_ids)),
        output_dir,
        BYTE_BPE_FILE,
        end_id=2,
    )
    encoded = [[*library_ids(text), 2] for text in reversed(texts)]
    offsets = itertools.accumulate(map(len, encoded), initial=0)
    actual = rows(read_token_files(spark, output_dir), "start", "doc_id", "token_ids")
    assert actual == list(zip(offsets, reversed(doc_ids), encoded))
    with pytest.raises(Exception, match="already exists"):
        write_token_files(
            make_documents(spark, []), output_dir, BYTE_BPE_FILE, end_id=2
        )


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, configure, output_dir
):
    rng = random.Random(4)
    documents_df = make_documents(
        spark, [random_prose(rng, 8) for _ in range(12_000)], range(0, 24_000, 2)
    )
    write_token_files(
        documents_df,
        output_dir,
        BYTE_BPE_FILE,
        end_id=2,
        stripe_bytes=1 << 14,
        index_stride=1000,
    )
    files = [
        orc.ORCFile(path) for path in sorted(Path(output_dir, "tokens").glob("*.orc"))
    ]
    assert {(file.file_version, file.row_index_stride) for file in files} == {
        ("0.12", 1000)
    }
    assert sum(file.nstripes for file in files) > len(files)

    configure({"spark.sql.files.maxPartitionBytes": 1 << 16})
    tokens_df = read_token_files(spark, output_dir)
    assert tokens_df.selectExpr("spark_partition_id()").distinct().count() > len(files)
    rows_read_on_hit, rows_read_on_miss = (
        measure_io(spark, tokens_df.filter(tokens_df.doc_id == doc_id).collect).read
        for doc_id in (9000, 9001)
    )
    assert rows_read_on_miss < 20 < rows_read_on_hit < 1100


def test_shard_count_depends_on_corpus_size_not_default_parallelism(
    spark, library_ids, output_dir
):
    num_shards = 2 * spark.sparkContext.defaultParallelism + 5
    text = "ten bytes."
    write_token_files(
        make_documents(spark, [text] * (20 * num_shards)),
        output_dir,
        BYTE_BPE_FILE,
        end_id=2,
        shard_bytes=200,
    )
    assert len(list(Path(output_dir, "tokens").glob("*.orc"))) == num_shards
    expected_offsets = [
        (doc_id, doc_id * (len(library_ids(text)) + 1))
        for doc_id in range(20 * num_shards)
    ]
    assert (
        rows(read_token_files(spark, output_dir), "doc_id", "start") == expected_offsets
    )


def test_empty_input_returns_no_rows(spark, output_dir):
    write_token_files(make_documents(spark, []), output_dir, BYTE_BPE_FILE, end_id=2)
    assert read_token_files(spark, output_dir).collect() == []
    assert count_tokens(make_documents(spark, []), BYTE_BPE_FILE).collect() == []


def test_token_queries_match_reference_tokenizer_on_sample_corpus(
    spark, sample_dir, library_ids, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    expected_counts = []
    expected_index = []
    offset = 0
    for doc_id, text in rows(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        token_ids = library_ids(text)
        expected_counts.append(
            (doc_id, len(text.encode()), len(token_ids), len(token_ids) > 1024)
        )
        expected_index.append(
            (
                doc_id,
                offset,
                len(token_ids) + 1,
                zlib.crc32(np.array([*token_ids, 2], "<u4")),
            )
        )
        offset += len(token_ids) + 1
    assert rows(queries.token_counts(spark, sample_dir)) == expected_counts
    assert rows(queries.token_file_index(spark, sample_dir)) == expected_index
