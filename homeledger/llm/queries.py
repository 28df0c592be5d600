"""Jobs that run each operator with production settings on the tables in a data directory."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.llm.arrays import sizes_to_offsets, get_lengths
from homeledger.llm.embedding_dedup import find_similar_embeddings
from homeledger.llm.licenses import scan_licenses
from homeledger.llm.minhash import find_near_duplicates
from homeledger.llm.mixing import plan_mix
from homeledger.llm.pieces import encode_and_verify
from homeledger.llm.quality import score_quality, train_quality_model
from homeledger.llm.repeats import mark_repeats, remove_spans
from homeledger.llm.token_counts import count_tokens
from homeledger.llm.token_files import read_token_files, write_token_files
from homeledger.llm.top_k import top_inner_products
from homeledger.runtime import resolve_output_folder, repartition_if_needed

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.5
MIX_SETTINGS = {"weights": (3, 1, 2), "volume": 1.5, "max_copies": 2}
_MIN_DOCUMENTS_PER_TASK = 500


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it has too few row groups to use all cores."""
    return repartition_if_needed(
        read_corpus_table(spark, data_dir, "documents"),
        "doc_id",
        rows_per_task=_MIN_DOCUMENTS_PER_TASK,
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window_size: int = 200
) -> DataFrame:
    """Return each document's repeated byte count, repeated span count and the SHA-256 of the remaining text."""
    marked_df = mark_repeats(
        read_documents(spark, data_dir).select("doc_id", "text"), window_size
    )
    text = F.coalesce("text", F.lit(""))
    spans = F.col("spans")
    return marked_df.select(
        "doc_id",
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)"
        ).alias("n_removed"),
        F.size(spans).cast("bigint").alias("n_spans"),
        F.sha2(remove_spans(text, spans), 256).alias("kept_sha256"),
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Return each embedding's near-duplicate count and group, based on cosine similarity."""
    return find_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on five-word shingle similarity of at least 0.75."""
    return find_near_duplicates(read_documents(spark, data_dir))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top ``k`` neighbors by inner product for each embedding whose ID is a multiple of ``query_every``."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings_df.filter(F.col("vec_id") % query_every == 0), embeddings_df, k
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and label, excluding the held-out third of the labels from training."""
    documents_df = read_documents(spark, data_dir)
    model = train_quality_model(
        documents_df,
        read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out()),
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(documents_df, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str = BYTE_BPE_FILE,
    max_tokens: int = 1024,
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the ``max_tokens`` context length."""
    counts_df = count_tokens(read_documents(spark, data_dir), tokenizer_file)
    n_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    )
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > max_tokens).alias("over_limit"),
    )


def _compute_checksums(lists: pa.Array) -> pa.Array:
    token_ids = lists.flatten().to_numpy().view("<u4")
    offsets = sizes_to_offsets(get_lengths(lists)).tolist()
    return pa.array(
        [
            zlib.crc32(token_ids[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        ],
        pa.int64(),
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str = BYTE_BPE_FILE,
    eos_token_id: int = 2,
) -> DataFrame:
    """Write the documents as ORC token files, then read them back to return each document's offset and checksum."""
    output_path = resolve_output_folder(spark, output_dir, "token-files")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        output_path,
        tokenizer_file,
        eos_token_id,
    )
    checksum = F.arrow_udf(_compute_checksums, "bigint")("token_ids").alias("ids_crc32")
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the size of the corpus."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), **MIX_SETTINGS)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, their most restrictive category and the matching sentences."""
    licenses_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return licenses_df.select(
        "doc_id", "licenses", "license_category", "license_sentences"
    )


def piece_round_trip(
    documents_df: DataFrame, model_file: str = PIECE_MODEL_FILE
) -> DataFrame:
    """Return each document's SentencePiece token IDs, token count and whether decoding reproduces the text."""
    encoded_df = encode_and_verify(documents_df.select("doc_id", "text"), model_file)
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(token_ids)) AS n_tokens", "token_ids", "round_trip"
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, model_file: str = PIECE_MODEL_FILE
) -> DataFrame:
    """Encode all documents with a SentencePiece model and decode them to verify the round trip."""
    return piece_round_trip(read_documents(spark, data_dir), model_file)
