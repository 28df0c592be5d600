"""Resolve and load job input tables by name."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from homeledger import folders
from homeledger.functions import cells
from homeledger.operators.columns import normalize_headers
from homeledger.sinks.commits import INITIAL_LOAD, Loads
from homeledger.sinks.csv_files import read_stored_encoding
from homeledger.sinks.tables import MONTH_FOLDER
from homeledger.sources.csv_files import read_csv_table

# Job input: a data directory, several directories searched in order, or DataFrames keyed by table name.
Tables = str | Sequence[str] | Mapping[str, DataFrame]

# Downstream outputs that contain every row of a table and serve as fallbacks when it is missing.
FALLBACK_TABLES = {"sold_history": ("enriched_sales", "tiers/flagged")}


def read_table(
    spark: SparkSession, path: str, encoding: str | None = None
) -> DataFrame:
    """Read a ``.csv``, appended ``.loads`` or (by default) Parquet table, with normalized column names.

    The CSV ``encoding`` defaults to the one these jobs wrote the table in, falling back to UTF-8.
    """
    path = path.rstrip("/")
    if path.endswith(".csv"):
        return read_csv_table(
            spark, path, encoding or read_stored_encoding(spark, path)
        )
    if path.endswith(".loads"):
        return Loads(spark, path).read()
    return normalize_headers(spark.read.parquet(path).drop(MONTH_FOLDER))


def _is_table(spark: SparkSession, path: str) -> bool:
    return (
        INITIAL_LOAD in Loads(spark, path).names()
        if path.endswith(".loads")
        else folders.exists(spark, path)
    )


def _find_table(spark: SparkSession, tables: Tables, name: str) -> str | None:
    candidates = [
        f"{name}.loads",
        f"{name}.parquet",
        f"{name}.csv",
        *FALLBACK_TABLES.get(name, ()),
    ]
    data_dirs = tables if isinstance(tables, (list, tuple)) else [tables]
    paths = (
        f"{data_dir}/{candidate}" for data_dir in data_dirs for candidate in candidates
    )
    return next((path for path in paths if _is_table(spark, path)), None)


def has_table(spark: SparkSession, tables: Tables, name: str) -> bool:
    """Return whether ``load_table`` can find the table ``name``."""
    return (
        name in tables
        if isinstance(tables, Mapping)
        else _find_table(spark, tables, name) is not None
    )


def load_table(
    spark: SparkSession, tables: Tables, name: str, encoding: str | None = None
) -> DataFrame:
    """Load the input table ``name``. A string ``listingkey`` is parsed as an integer, or null if invalid."""
    if isinstance(tables, Mapping):
        df = normalize_headers(tables[name])
    elif path := _find_table(spark, tables, name):
        df = read_table(spark, path, encoding)
    else:
        raise FileNotFoundError(f"There is no table {name} in {tables}.")
    has_string_key = ("listingkey", "string") in df.dtypes
    return (
        df.withColumn("listingkey", cells.integer("listingkey"))
        if has_string_key
        else df
    )


def load_versions(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Load a history or pulls table, dropping rows with a null ``listingkey`` since they identify no listing."""
    return load_table(spark, tables, name).filter("listingkey IS NOT NULL")
