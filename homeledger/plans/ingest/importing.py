"""Bootstrap a data folder from existing monthly CSV files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger import folders, schema
from homeledger.functions import cells
from homeledger.functions.months import MICROS_PER_DAY, source_month_start
from homeledger.operators.joins import join_lookup
from homeledger.plans.ingest.consolidation import parse_history_rows
from homeledger.runtime import checkpoint, resolve_output_folder, run_concurrently
from homeledger.sinks.tables import write_table
from homeledger.sources.csv_files import split_stored_files
from homeledger.sources.extracts import LATIN_1, SavedChunks, long_records, save_chunks

PREFIXES = {schema.SOLD: "Sold", schema.LISTINGS: "Listing"}


def read_monthly_extracts(
    spark: SparkSession,
    folder: str,
    prefix: str,
    months: Sequence[str] | None = None,
    encoding: str = LATIN_1,
) -> SavedChunks:
    """Split ``<prefix><yyyyMM>.csv`` and ``<prefix><yyyyMM>_<any>.csv`` files into chunks with a ``source_month``.

    Reads all available files if ``months`` is omitted. Raises if a requested month has no file or a
    selected file's six digits are not a valid month.
    """

    def build_file_glob(months_glob: str) -> str:
        return f"{folders.glob_escape(prefix)}{months_glob}{{.csv,_*.csv}}"

    found_months = {
        name[len(prefix) :][:6]
        for name in folders.glob_paths(spark, folder, build_file_glob("[0-9]" * 6))
    }
    months = sorted(found_months if months is None else set(months))
    missing_months = [month for month in months if month not in found_months]
    if missing_months or not months:
        raise FileNotFoundError(
            f"No {prefix} extract in {folder} for {', '.join(missing_months) or 'any month'}"
        )
    invalid_months = [
        month for month in months if month < "0001" or not "01" <= month[4:] <= "12"
    ]
    if invalid_months:
        raise ValueError(
            f"{folder} has {prefix} extracts for {', '.join(invalid_months)}, which are no months."
        )

    pattern = (
        f"{folders.glob_escape(folder)}/{build_file_glob('{' + ','.join(months) + '}')}"
    )
    month = F.regexp_extract(
        "path", rf"/\Q{prefix}\E([0-9]{{6}})(_[^/]*)?\.csv(/|\z)", 1
    )
    return save_chunks(
        split_stored_files(spark, pattern, encoding).withColumn("source_month", month),
        "source_month",
    )


def _with_pull_times(chunks_df: DataFrame) -> DataFrame:
    """Set ``pulled_at`` to month end and ``first_record`` to a cumulative offset across the month's files."""
    join_keys = ["path", "first_record"]
    file_name = F.regexp_extract("path", r"[^/]*\.csv(/.*)?\z", 0)
    month_window = Window.partitionBy("source_month").orderBy(
        F.length(file_name), file_name, "first_record"
    )
    offset = F.sum(F.size("records")).over(month_window) - F.size("records")
    nonempty_df = chunks_df.filter(F.size("records") > 0)
    month_end = F.timestamp_micros(
        F.unix_date(F.add_months(source_month_start(), 1)) * MICROS_PER_DAY
    )
    indexed_df = join_lookup(
        nonempty_df,
        nonempty_df.select(*join_keys, offset.alias("before")),
        join_keys,
        largest=1,
    )
    return indexed_df.withColumns(
        {"first_record": F.col("before"), "pulled_at": month_end}
    )


def import_monthly_extracts(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    kind: str = schema.SOLD,
    prefix: str | None = None,
    months: Sequence[str] | None = None,
    encoding: str = LATIN_1,
) -> DataFrame:
    """Import ``Sold<yyyyMM>.csv`` or ``Listing<yyyyMM>.csv`` files into the history table used by downstream jobs.

    The table is written to ``output_dir``, which can then be used as a data folder. It contains all declared
    fields plus any extra source columns. The files have no pull timestamp, so ``pulled_at`` is set to month
    end plus one microsecond per preceding record in that month, ordering versions by month, file and record.
    Files within a month are ordered by their ``_<number>`` suffix. Rows without an integer key are quarantined
    in ``<kind>/rows_without_key``, and records with too many fields in ``<kind>/long_records``.
    """
    folder = resolve_output_folder(spark, output_dir, "import")
    chunks = read_monthly_extracts(
        spark, csv_dir, PREFIXES[kind] if prefix is None else prefix, months, encoding
    )
    parsed_df = parse_history_rows(
        chunks._replace(frame=_with_pull_times(chunks.frame)), kind
    )
    pulled_at = F.timestamp_micros(F.unix_micros("pulled_at") + F.col("record_no"))
    records_df = checkpoint(
        parsed_df.withColumn("pulled_at", pulled_at).drop("record_no")
    ).frame

    listing_key = cells.integer("listingkey")
    valid_df = records_df.filter(listing_key.isNotNull()).withColumn(
        "listingkey", listing_key
    )
    history_df, *_ = run_concurrently(
        spark,
        partial(
            write_table, valid_df, f"{folder}/{schema.HISTORY_TABLES[kind]}.parquet"
        ),
        partial(
            write_table,
            records_df.filter(listing_key.isNull()),
            f"{folder}/{kind}/rows_without_key",
        ),
        partial(
            write_table, long_records(chunks.frame), f"{folder}/{kind}/long_records"
        ),
    )
    return history_df
