"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.llm.minhash import drop_near_duplicates
from homeledger.llm.mixing import mix_sources
from homeledger.llm.quality import score_quality, train_quality_model
from homeledger.llm.queries import (
    MIX_SETTINGS,
    QUALITY_THRESHOLD,
    piece_round_trip,
    read_corpus_table,
    read_documents,
)
from homeledger.llm.repeats import remove_repeats
from homeledger.runtime import resolve_output_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the ``labels`` table and drop documents that score below the threshold.

    Null and empty texts are scored by the intercept alone. If there are no labels, all documents are kept.
    """
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    scored = score_quality(docs.select("text", F.struct("*").alias("document")), model)
    return scored.filter(F.col("score") >= QUALITY_THRESHOLD).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each group. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated substring of at least 200 bytes, and drop documents that become empty.

    ``n_chars`` is recomputed, except for null texts, which pass through unchanged.
    """
    return remove_repeats(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample sources to their target weights. Each document appears at most twice and keeps its id.

    Null is treated as a separate source. Documents with no words appear only in their source's full epochs.
    """
    return mix_sources(docs, **MIX_SETTINGS)


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece and check that it round-trips. Null texts have no token ids."""
    return piece_round_trip(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table. Each result is written as Parquet and read by the next stage."""
    folder = resolve_output_folder(spark, None, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
