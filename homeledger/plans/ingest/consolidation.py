"""Consolidate monthly CSV extracts into history tables, handling schema drift and mixed encodings."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.plans.ingest import extraction
from homeledger.runtime import resolve_output_folder, run_concurrently
from homeledger.sinks.tables import (
    MONTH_FOLDER,
    source_months,
    write_by_month,
    write_table,
)
from homeledger.sources import extracts
from homeledger.sources.extracts import OTHER_CELLS, SavedChunks
from homeledger.sources.tables import Tables, load_table

_RESERVED_NAMES = (
    *schema.LINEAGE_COLUMNS,
    *schema.ORIGIN_COLUMNS,
    MONTH_FOLDER,
    OTHER_CELLS,
)

# Fields returned by the jobs. The written history tables contain all columns.
RETURNED_FIELDS = {
    schema.SOLD: """
        buyeragentaor listagentaor flooring viewyn originallistprice listingkey closedate closeprice
        listagentfirstname listagentlastname latitude longitude unparsedaddress propertytype livingarea
        listprice daysonmarket listofficename buyerofficename mlsstatus subdivisionname
        bathroomstotalinteger city bedroomstotal contractstatuschangedate purchasecontractdate
        listingcontractdate postalcode middleorjuniorschooldistrict originatingsystemname
        originatingsystemsubname listagentemail buyeragencycompensationtype buyeragencycompensation
    """.split(),
    schema.LISTINGS: extraction.RETURNED_FIELDS[schema.LISTINGS],
}


def _filter_files(
    files_df: DataFrame, kind: str, months: Sequence[str] | None
) -> DataFrame:
    files_df = files_df.filter(F.col("feed_kind") == kind)
    if months is None:
        return files_df
    files_df = files_df.filter(F.col("source_month").isin(list(months)))
    missing_months = sorted(set(months) - set(source_months(files_df)))
    if missing_months:
        raise FileNotFoundError(
            f"No {kind} extract was delivered for {', '.join(missing_months)}"
        )
    return files_df


def parse_history_rows(chunks: SavedChunks, kind: str) -> DataFrame:
    """Parse chunks into rows with all declared fields for ``kind`` plus any extra columns found in the headers."""
    fields = list(dict.fromkeys([*schema.STORED_FIELDS[kind], *chunks.header_names]))
    lineage_cols = [name for name in chunks.frame.columns if name in _RESERVED_NAMES]
    chunks_df = chunks.frame.select(*lineage_cols, "first_record", "header", "records")
    return extracts.parse_chunk_records(
        chunks_df, fields, extracts.column_names(fields, _RESERVED_NAMES)
    ).drop(OTHER_CELLS)


def consolidate_history(
    files_df: DataFrame,
    kind: str,
    history_path: str,
    quarantine_path: str,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Write and return the history table for ``kind``, with the union of its files' columns.

    Each file is decoded and split once. Records with more fields than their header cannot be aligned and are
    quarantined.
    """
    chunks_df = extracts.split_files(
        _filter_files(files_df, kind, months).drop("feed_kind")
    ).drop("text_encoding")
    chunks = extracts.save_chunks(chunks_df, "source_month")
    history_df, _ = run_concurrently(
        files_df.sparkSession,
        partial(write_by_month, parse_history_rows(chunks, kind), history_path),
        partial(write_table, extracts.long_records(chunks.frame), quarantine_path),
    )
    return history_df


def _consolidate(
    spark: SparkSession,
    tables: Tables,
    output_dir: str | None,
    kind: str,
    months: Sequence[str] | None,
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir, "consolidate")
    files_df = load_table(spark, tables, "extract_files")
    history_path = f"{folder}/{schema.HISTORY_TABLES[kind]}.parquet"
    history_df = consolidate_history(
        files_df, kind, history_path, f"{folder}/{kind}/long_records", months
    )
    return history_df.selectExpr("file_id", "source_month", *RETURNED_FIELDS[kind])


def consolidate_sold_history(
    spark: SparkSession,
    tables: Tables,
    output_dir: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Consolidate the sold extracts into one history table, using each file's own encoding and header.

    Raw values are preserved and rows are not deduplicated. Raises if a month in ``months`` has no file.
    Writes the ``sold_history`` table and ``sold/long_records``; a rerun overwrites both.
    """
    return _consolidate(spark, tables, output_dir, schema.SOLD, months)


def consolidate_listing_history(
    spark: SparkSession,
    tables: Tables,
    output_dir: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Consolidate the listing extracts into one history table, keeping the leftmost of any duplicate columns."""
    return _consolidate(spark, tables, output_dir, schema.LISTINGS, months)
