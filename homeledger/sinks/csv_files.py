"""CSV tables and small reports for spreadsheet and dashboard tools."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from homeledger import folders
from homeledger.runtime import checkpoint_if_reads_from, run_concurrently

# Escape quotes by doubling them. Spark would then treat NUL as special, so use a Unicode noncharacter instead.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": chr(0xFFFF)}
ENCODING_MARKER = "_ENCODING"


def csv_writer(frame: DataFrame, encoding: str = "UTF-8") -> DataFrameWriter:
    """Return a CSV writer that writes a header, doubles quotes, preserves whitespace and leaves nulls empty."""
    return frame.write.format("csv").options(
        header=True,
        encoding=encoding,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **QUOTE_OPTIONS,
    )


def write_csv_table(
    frame: DataFrame, path: str, encoding: str = "UTF-8", overwrite: bool = False
) -> None:
    """Write a table as one CSV file per partition. Fails if ``path`` exists, unless ``overwrite`` is set."""
    frame = checkpoint_if_reads_from(frame, path) if overwrite else frame
    csv_writer(frame, encoding).save(path, mode="overwrite" if overwrite else "error")
    if encoding != "UTF-8":
        folders.write_text_file(
            frame.sparkSession, f"{path}/{ENCODING_MARKER}", encoding
        )
    folders.write_success_marker(frame.sparkSession, path)


def read_stored_encoding(spark: SparkSession, path: str) -> str:
    """Return the encoding that ``write_csv_table`` recorded for ``path``, defaulting to UTF-8."""
    marker_path = f"{path}/{ENCODING_MARKER}"
    return (
        folders.read_text_file(spark, marker_path)
        if folders.glob_paths(spark, path, f"{ENCODING_MARKER}*")
        else "UTF-8"
    )


def write_report(report: DataFrame, path: str, order_by: str | None = None) -> None:
    """Write a report as a single CSV file. Use only for small results with one row per column, flag or month."""
    coalesced_df = report.coalesce(1)
    write_csv_table(
        coalesced_df.sortWithinPartitions(order_by) if order_by else coalesced_df,
        path,
        overwrite=True,
    )


def write_reports(reports: Mapping[str, DataFrame], folder: str) -> None:
    """Write each report as a single CSV file under ``folder/<name>``."""
    write_actions = [
        partial(write_report, report, f"{folder}/{name}")
        for name, report in reports.items()
    ]
    if write_actions:
        run_concurrently(next(iter(reports.values())).sparkSession, *write_actions)


def write_text(spark: SparkSession, text: str, path: str) -> None:
    """Write ``text`` as a single UTF-8 file."""
    spark.range(0, 1, 1, 1).select(F.lit(text)).write.mode("overwrite").text(path)
