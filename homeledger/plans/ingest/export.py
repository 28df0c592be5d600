"""Export history tables as Latin-1 CSV for downstream tools, and append extracts to existing exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger import folders, schema
from homeledger.functions.quoting import identifier, literal
from homeledger.functions.text import NON_LATIN_1_PATTERN
from homeledger.operators.columns import append_month, project, restore_feed_names
from homeledger.operators.normalize import nullify_missing
from homeledger.plans.ingest.consolidation import RETURNED_FIELDS
from homeledger.runtime import (
    checkpoint_if_reads_from,
    resolve_output_folder,
    run_concurrently,
    repartition_if_needed,
)
from homeledger.sinks.csv_files import write_csv_table
from homeledger.sinks.tables import write_table
from homeledger.sources.csv_files import read_csv_table
from homeledger.sources.extracts import LATIN_1, UTF_8
from homeledger.sources.tables import Tables, load_table

# Header names are trimmed, so the leading space prevents a collision with any source column.
_READ_AS_LATIN_1 = " read_as_latin_1"


def _write_latin_1(history_df: DataFrame, kind: str, folder: str) -> str:
    """Write the history's data fields as Latin-1 CSV under ``folder`` and return the output path.

    Rows with non-Latin-1 characters are quarantined in ``<kind>/unencodable_rows`` instead of being written
    with question marks. Rows flagged ``_READ_AS_LATIN_1`` are always encodable.
    """
    path = f"{folder}/{schema.HISTORY_TABLES[kind]}.csv"
    history_df = checkpoint_if_reads_from(history_df, path)
    fields = [
        identifier(name)
        for name in schema.get_data_fields(history_df.columns)
        if name != _READ_AS_LATIN_1
    ]
    is_unencodable = F.expr(
        f"concat_ws('', {', '.join(fields)}) RLIKE {literal(NON_LATIN_1_PATTERN)}"
    )
    if _READ_AS_LATIN_1 in history_df.columns:
        # The flag is constant per source, so Spark skips both the regex check and a second scan of flagged sources.
        is_unencodable &= ~F.col(_READ_AS_LATIN_1)
    quarantined_df = history_df.filter(is_unencodable).drop(_READ_AS_LATIN_1)
    encodable_df = nullify_missing(
        history_df.filter(~is_unencodable).selectExpr(*fields)
    )
    run_concurrently(
        history_df.sparkSession,
        partial(
            write_csv_table,
            restore_feed_names(encodable_df),
            path,
            LATIN_1,
            overwrite=True,
        ),
        partial(write_table, quarantined_df, f"{folder}/{kind}/unencodable_rows"),
    )
    return path


def write_history_csv(
    spark: SparkSession, tables: Tables, kind: str, folder: str
) -> str:
    """Export all declared history fields for ``kind``, in order, under ``folder`` and return the output path."""
    history_df = repartition_if_needed(
        load_table(spark, tables, schema.HISTORY_TABLES[kind])
    )
    return _write_latin_1(
        project(history_df, [*schema.STORED_FIELDS[kind], *schema.LINEAGE_COLUMNS]),
        kind,
        folder,
    )


def export_history_csv(
    spark: SparkSession,
    tables: Tables,
    output_dir: str | None = None,
    kind: str = schema.SOLD,
) -> DataFrame:
    """Export the sold or listing history as Latin-1 CSV that round-trips losslessly, and return it as read back.

    The output is ``sold_history.csv`` or ``listing_history.csv``. Rows with non-Latin-1 characters are
    quarantined in ``<kind>/unencodable_rows``.
    """
    export_path = write_history_csv(
        spark, tables, kind, resolve_output_folder(spark, output_dir, "export")
    )
    exported_df = read_csv_table(
        spark, export_path, LATIN_1, written_columns=schema.STORED_FIELDS[kind]
    )
    return exported_df.selectExpr(*RETURNED_FIELDS[kind])


def extend_listings_csv(
    spark: SparkSession,
    history_csv: str,
    extract_csv: str,
    output_dir: str | None = None,
    history_encoding: str = LATIN_1,
    extract_encoding: str = UTF_8,
) -> DataFrame:
    """Append a CSV extract to a CSV listing history, each in its own encoding, and return the result as read back.

    Columns are matched by name and rows are not deduplicated. The output ``listing_history.csv`` is Latin-1,
    and unencodable rows are quarantined in ``listings/unencodable_rows``. A rerun overwrites both.
    """
    folder = resolve_output_folder(spark, output_dir, "extend")
    if any(
        folders.is_within(spark, path, f"{folder}/listing_history.csv")
        for path in (history_csv, extract_csv)
    ):
        raise ValueError(
            "The extended history would replace its own input. Name another output folder."
        )
    history_df, extract_df = run_concurrently(
        spark,
        partial(read_csv_table, spark, history_csv, history_encoding),
        partial(read_csv_table, spark, extract_csv, extract_encoding),
    )
    combined_df = append_month(
        history_df.withColumn(_READ_AS_LATIN_1, F.lit(history_encoding == LATIN_1)),
        extract_df.withColumn(_READ_AS_LATIN_1, F.lit(extract_encoding == LATIN_1)),
    )
    fields = schema.get_data_fields(combined_df.drop(_READ_AS_LATIN_1).columns)
    return read_csv_table(
        spark,
        _write_latin_1(combined_df, schema.LISTINGS, folder),
        LATIN_1,
        written_columns=fields,
    )
