"""Read and write a tokenized corpus as ORC files.

``<path>/tokens`` holds one file per shard, sorted by ascending ``doc_id`` within and across files. ORC stores
the token ids with integer run-length encoding, in stripes that tasks read independently. Row indexes and
Bloom filters on ``doc_id`` let a lookup skip all but a few row groups. ``<path>/shards`` records each
shard's start offset in the corpus; it is written last, so a directory without it is incomplete.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.llm.arrays import slice_by_size, sizes_to_offsets, get_lengths
from homeledger.llm.byte_bpe import ByteBpeEncoder, load_byte_bpe
from homeledger.llm.fragments import BATCH_BYTES, read_tokenizer
from homeledger.llm.frames import cache_per_worker
from homeledger.operators.joins import join_lookup

TOKENS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, token_ids array<int>"
)
SHARDS_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, shard_tokens bigint, shard_start bigint"
# Minimum text size that justifies a separate core and output file.
_MIN_BYTES_PER_CORE = 1 << 20


def _estimate_shard_count(documents: DataFrame, shard_bytes: int) -> int:
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = min(
        documents.sparkSession.sparkContext.defaultParallelism,
        text_bytes // _MIN_BYTES_PER_CORE,
    )
    return max(1, parallelism, math.ceil(text_bytes / shard_bytes))


def _encode_in_order(
    documents: DataFrame, tokenizer_bytes: bytes, end_id: int, shard_bytes: int
) -> DataFrame:
    get_encoder = cache_per_worker(
        documents.sparkSession, ByteBpeEncoder, tokenizer_bytes
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            for row_slice in slice_by_size(get_lengths(batch["text"]), BATCH_BYTES):
                token_ids = get_encoder().encode(batch["text"][row_slice], end_id)
                offsets = tokens_written + sizes_to_offsets(get_lengths(token_ids))
                tokens_written = offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "shard": np.full(len(token_ids), shard_id, np.int32),
                        "offset": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": token_ids,
                    }
                )

    texts_df = documents.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sharded_df = texts_df.repartitionByRange(
        _estimate_shard_count(documents, shard_bytes), *sort_keys
    )
    return sharded_df.sortWithinPartitions(*sort_keys).mapInArrow(
        encode_shard, TOKENS_SCHEMA
    )


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    index_stride: int = 1000,
    shard_bytes: int = 512 << 20,
) -> None:
    """Encode each full ``text`` with byte-level BPE, append ``end_id``, and write a new corpus at ``path``.

    A null or empty text produces only ``end_id``. Rows with a null ``doc_id`` sort first. Rows with the same
    ``doc_id`` are all kept, ordered by a hash of their text. Other columns are ignored. Empty input produces
    files that read back as empty. An existing corpus is never overwritten. On average a shard holds at most
    ``shard_bytes`` of text, so task and file sizes do not grow with the corpus.
    """
    spark = documents.sparkSession
    tokenizer_bytes = read_tokenizer(tokenizer_file)
    load_byte_bpe(tokenizer_bytes)
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.stripe.row.count": 4 * index_stride,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    _encode_in_order(documents, tokenizer_bytes, end_id, shard_bytes).write.options(
        **orc_options
    ).orc(f"{path}/tokens")

    by_shard = spark.read.schema(TOKENS_SCHEMA).orc(f"{path}/tokens").groupBy("shard")
    shard_stats_df = by_shard.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.sum("n_tokens").alias("shard_tokens"),
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    shard_stats_df.withColumn("shard_start", shard_start).write.orc(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to the ORC statistics, row indexes and Bloom filters.
    """
    shard_starts_df = (
        spark.read.schema(SHARDS_SCHEMA)
        .orc(f"{path}/shards")
        .select("shard", "shard_start")
    )
    joined_df = join_lookup(
        spark.read.schema(TOKENS_SCHEMA).orc(f"{path}/tokens"),
        shard_starts_df,
        ["shard"],
    )
    return joined_df.selectExpr(
        "doc_id", "shard_start + offset AS start", "n_tokens", "token_ids"
    )
