"""Helpers for building small test corpora. All texts and vectors are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Output and intermediate column names used by the operators, plus one name that needs quoting.
COLLIDING_COLUMNS = """
    row_id row_tag count size copies score spans anchor bucket shard component document rank
    n_tokens token_ids decoded licenses start own_0 odd.`name`
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces  ",
    "tab\tand\r\nbreaks\n\n\nhere",
    "it's we'll 'sx don't",
    "<|endoftext|>",
    "a \n\n<|endoftext|> b<|endoftext|><|endoftext",
    "<s>x</s> <unk> <0x41>",
    "nul\0byte",
    "é à ß\xa0x  y　\x85z \x1c",
    "東京 \U0001f3e0 \U000e0041 \U0002ebf0",
    "1,234.5 x86 ²",
    " " * 45 + "x",
]


def random_prose(rng: random.Random, num_words: int) -> str:
    """Generate text from random pseudo-words, so that repeated word 5-grams are rare."""
    syllables = "ka lo mi ne ru sa té vi zo ße".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_documents(
    spark: SparkSession,
    texts: Iterable,
    ids: Iterable | None = None,
    sources: Iterable | None = None,
):
    """Create a documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    texts = list(texts)
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(texts), pa.string()),
        "source": pa.array(sources or [None] * len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def make_embeddings(
    spark: SparkSession, vectors: Iterable, ids: Iterable | None = None
) -> DataFrame:
    """Create an embeddings DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    embeddings = pa.array(vectors, pa.list_(pa.float64()))
    vec_ids = pa.array(range(len(embeddings)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"vec_id": vec_ids, "embedding": embeddings})
    ).coalesce(2)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal ``mine`` for each name in ``COLLIDING_COLUMNS``."""
    return df.select("*", *(F.lit("mine").alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(df: DataFrame, *overwritten: str) -> None:
    """Assert that each of ``COLLIDING_COLUMNS`` appears once and only those in ``overwritten`` changed."""
    first_row = df.first().asDict()
    assert len(first_row) == len(df.columns)
    assert [name for name in COLLIDING_COLUMNS if first_row[name] != "mine"] == list(
        overwritten
    )


def connect_duckdb_to_corpus(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with views over the documents and embeddings in ``data_dir``."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection
