"""Streaming ingestion of feed pages and CSV extracts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.functions import cells
from homeledger.operators.columns import union_by_name
from homeledger.operators.normalize import coerce_currency, coerce_dates
from homeledger.operators.versions import latest
from homeledger.runtime import (
    checkpoint,
    resolve_output_folder,
    run_concurrently,
    repartition_if_needed,
)
from homeledger.sinks.commits import KeyedTable, CommitLog
from homeledger.sources.extracts import (
    parse_chunk_records,
    repartition_in_chunks,
    long_records,
    split_files,
)
from homeledger.sources.feed import (
    PAGES_PER_TASK,
    filter_bad_pages,
    parse_pages,
    explode_page_records,
    filter_requested_records,
)
from homeledger.streaming.runner import (
    for_each_batch,
    for_each_deduplicated_batch,
    stream_table,
)


def stream_feed_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert feed records into ``feed_records``, deduplicating retries and overlapping pages within each pull.

    The record from the most recently fetched page takes precedence regardless of arrival order, so the
    query is stateless. Failed and malformed pages are quarantined in ``bad_pages``.
    """
    output_path = resolve_output_folder(spark, output_dir, "stream-feed")
    table = KeyedTable(
        spark,
        f"{output_path}/feed_records",
        keys=("pull_id", "listingkey"),
        precedence=("pulled_at", "page_id", "record_no"),
    )
    quarantine = CommitLog(spark, f"{output_path}/bad_pages")

    def write_batch(pages_df: DataFrame, batch_id: int) -> None:
        parsed_df = checkpoint(
            parse_pages(
                repartition_if_needed(pages_df, rows_per_task=PAGES_PER_TASK),
                schema.SOLD_FIELDS,
            )
        ).frame
        records_df = filter_requested_records(
            explode_page_records(parsed_df, schema.SOLD_FIELDS)
        ).drop("http_status")
        keyed_df = records_df.withColumn(
            "listingkey", cells.integer("listingkey")
        ).filter("listingkey IS NOT NULL")
        run_concurrently(
            spark,
            partial(
                table.upsert, latest(keyed_df, table.keys, table.precedence), batch_id
            ),
            partial(quarantine.write, filter_bad_pages(parsed_df), batch_id),
        )

    for_each_batch(
        stream_table(spark, data_dir, "feed_pages"),
        write_batch,
        f"{output_path}/progress/feed_records",
    )
    output_df = table.read().select(
        "pull_id",
        "listingkey",
        "page_id",
        "feed_kind",
        "source_month",
        "mlsstatus",
        "propertytype",
        "listingcontractdate",
        "closedate",
        "listprice",
        "closeprice",
    )
    return coerce_currency(coerce_dates(output_df))


def stream_extract_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming CSV files and append their records to ``delivered_sold`` and ``delivered_listings``.

    The state store holds one digest per file. Undeclared columns are preserved in ``other_cells``, so schema
    drift never fails the stream. Records with more cells than their header are quarantined in ``long_records``.
    """
    output_path = resolve_output_folder(spark, output_dir, "stream-files")
    history_logs = {
        feed_kind: CommitLog(spark, f"{output_path}/delivered_{feed_kind}")
        for feed_kind in schema.STORED_FIELDS
    }
    quarantine = CommitLog(spark, f"{output_path}/long_records")

    def write_batch(files_df: DataFrame, batch_id: int) -> None:
        chunks_df = checkpoint(
            repartition_in_chunks(split_files(files_df), "source_month")
        ).frame

        def append_records(feed_kind: str) -> None:
            feed_chunks_df = chunks_df.filter(
                (F.col("feed_kind") == schema.SOLD) == (feed_kind == schema.SOLD)
            )
            records_df = parse_chunk_records(
                feed_chunks_df.drop("file_name", "text_encoding"),
                schema.STORED_FIELDS[feed_kind],
            )
            history_logs[feed_kind].write(records_df, batch_id)

        append_tasks = (
            partial(append_records, feed_kind) for feed_kind in history_logs
        )
        run_concurrently(
            spark,
            *append_tasks,
            partial(quarantine.write, long_records(chunks_df), batch_id),
        )

    dedup_keys = [
        "feed_kind",
        "source_month",
        "text_encoding",
        F.sha2("file_bytes", 256).alias("digest"),
    ]
    for_each_deduplicated_batch(
        spark,
        data_dir,
        "extract_files",
        dedup_keys,
        write_batch,
        f"{output_path}/progress/extract_files",
    )
    output_columns = """
        feed_kind source_month listingkey mlsstatus propertytype listingcontractdate closedate listprice
        closeprice latitude unparsedaddress listagentlastname
    """.split()
    return union_by_name(
        log.read_all().select(*output_columns) for log in history_logs.values()
    )
