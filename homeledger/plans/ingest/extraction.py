"""Build monthly extracts from saved feed pages."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.functions import cells
from homeledger.operators.columns import restore_feed_names
from homeledger.runtime import (
    checkpoint,
    resolve_output_folder,
    run_concurrently,
    repartition_if_needed,
)
from homeledger.sinks.csv_files import csv_writer, write_csv_table, write_report
from homeledger.sinks.tables import replace_months, write_table
from homeledger.sources.feed import (
    PAGES_PER_TASK,
    filter_bad_pages,
    parse_pages,
    explode_page_records,
    filter_requested_records,
)
from homeledger.sources.tables import Tables, load_table

_RECORD_LINEAGE = ("page_id", "record_no", *schema.LINEAGE_COLUMNS)

# Fields returned by the jobs. The written extracts contain all fields.
RETURNED_FIELDS = {
    schema.SOLD: """
        buyeragentaor listagentaor flooring viewyn poolprivateyn originallistprice listingkey closedate
        closeprice listagentfirstname listagentlastname latitude longitude unparsedaddress propertytype
        livingarea listprice daysonmarket listofficename buyerofficename fireplacestotal
        listingkeynumeric mlsstatus lotsizeacres subdivisionname bathroomstotalinteger city bedroomstotal
        contractstatuschangedate purchasecontractdate listingcontractdate postalcode
        originatingsystemname originatingsystemsubname
    """.split(),
    schema.LISTINGS: """
        originallistprice listingkey closedate closeprice listagentfirstname listagentlastname latitude
        longitude unparsedaddress propertytype livingarea listprice daysonmarket listofficename
        buyerofficename fireplacestotal listingkeynumeric countyorparish mlsstatus attachedgarageyn
        propertysubtype lotsizeacres subdivisionname yearbuilt listingid bathroomstotalinteger city
        bedroomstotal contractstatuschangedate purchasecontractdate listingcontractdate fireplaceyn
        newconstructionyn postalcode
    """.split(),
}


def extract_months(
    pages_df: DataFrame, kind: str, folder: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Extract the ``kind`` records for ``months`` (default: all) and return them with their fields as strings.

    The records overwrite the pull table for ``kind`` in ``folder``, ready to be appended or merged. Also writes
    ``extracts`` (raw values as UTF-8 CSV partitioned by month; other months are preserved), ``bad_pages`` and
    ``exported_records`` under ``<folder>/<kind>``.
    """
    fields = schema.EXTRACT_FIELDS[kind]
    pulls_path = f"{folder}/{schema.PULL_TABLES[kind]}.parquet"
    folder = f"{folder}/{kind}"
    pages_df = pages_df.filter(F.col("feed_kind") == kind)
    if months is not None:
        pages_df = pages_df.filter(F.col("source_month").isin(list(months)))

    parsed_df = parse_pages(
        repartition_if_needed(pages_df, rows_per_task=PAGES_PER_TASK), fields
    ).drop("page_json")
    pages_checkpoint = checkpoint(parsed_df, months=F.collect_set("source_month"))
    requested_months = pages_checkpoint.measured["months"] if months is None else months
    requested_df = filter_requested_records(
        explode_page_records(pages_checkpoint.frame, fields)
    )
    records_df, _ = run_concurrently(
        pages_df.sparkSession,
        partial(
            write_table, requested_df.selectExpr(*_RECORD_LINEAGE, *fields), pulls_path
        ),
        partial(
            write_csv_table,
            filter_bad_pages(pages_checkpoint.frame),
            f"{folder}/bad_pages",
            overwrite=True,
        ),
    )

    def build_extract_writer(df: DataFrame) -> DataFrameWriter:
        return csv_writer(restore_feed_names(df.drop(*_RECORD_LINEAGE)))

    counts_df = records_df.selectExpr("source_month", "1 AS records").union(
        pages_df.selectExpr("source_month", "0")
    )
    monthly_counts_df = counts_df.groupBy("source_month").agg(
        F.sum("records").alias("record_count")
    )
    run_concurrently(
        pages_df.sparkSession,
        partial(
            replace_months,
            records_df,
            f"{folder}/extracts",
            requested_months,
            build_extract_writer,
        ),
        partial(
            write_report,
            monthly_counts_df,
            f"{folder}/exported_records",
            "source_month",
        ),
    )
    return records_df


def _extract(
    spark: SparkSession,
    tables: Tables,
    output_dir: str | None,
    kind: str,
    months: Sequence[str] | None,
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir, "extract")
    records_df = extract_months(
        load_table(spark, tables, "feed_pages"), kind, folder, months
    )
    return records_df.select(
        "page_id",
        "source_month",
        *(cells.typed(c).alias(c) for c in RETURNED_FIELDS[kind]),
    )


def extract_sold_months(
    spark: SparkSession,
    tables: Tables,
    output_dir: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Write monthly extracts of closed sales from the saved feed pages and return the typed records.

    A record is included if its status is exactly ``Closed`` and it closed in its page's requested month.
    Failed and malformed pages are reported and produce no rows. Records are not deduplicated.
    """
    return _extract(spark, tables, output_dir, schema.SOLD, months)


def extract_listing_months(
    spark: SparkSession,
    tables: Tables,
    output_dir: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Write monthly extracts of new listings from the saved feed pages and return the typed records.

    A record is included, regardless of status, if it was listed in its page's requested month.
    """
    return _extract(spark, tables, output_dir, schema.LISTINGS, months)
