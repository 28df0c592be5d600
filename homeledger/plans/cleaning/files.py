"""Per-file data quality checks on sold extracts, before they are merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.functions.quoting import literals
from homeledger.operators import quality
from homeledger.operators.quality import RULE_FIELDS
from homeledger.operators.tiers import flag_sales
from homeledger.sources.extracts import (
    parse_file_headers,
    parse_file_records,
    split_files,
)
from homeledger.sources.tables import Tables, load_table

_STATUS_COLUMN = f"get(filter(array({literals(quality.STATUS_COLUMNS)}), name -> array_contains(header, name)), 0)"


def clean_files_with_absent_columns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute cleaning metrics for each sold file as if it were the only input.

    Each file's header determines its status column, and a file with neither status column passes the
    status check. If a file lacks either coordinate column, both coordinates are treated as null.
    """
    files = load_table(spark, tables, "extract_files").filter(
        F.col("feed_kind") == schema.SOLD
    )
    with_metadata = split_files(files).selectExpr(
        "file_id",
        "source_month",
        "header",
        "records",
        f"{_STATUS_COLUMN} AS status_column",
        "array_contains(header, 'latitude') AND array_contains(header, 'longitude') AS has_coordinates",
    )
    status = """
        CASE status_column WHEN 'standardstatus' THEN standardstatus WHEN 'mlsstatus' THEN mlsstatus ELSE 'Closed' END
    """
    coordinates = {
        name: F.when(F.col("has_coordinates"), F.col(name))
        for name in quality.COORDINATES
    }
    records = parse_file_records(with_metadata, RULE_FIELDS).withColumns(
        {"standardstatus": F.expr(status), **coordinates}
    )
    counts = (
        flag_sales(records.select("file_id", *RULE_FIELDS))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(quality.is_analysis_ready()).alias("ready_rows"),
            F.count_if(
                quality.is_analysis_ready() & quality.has_valid_coordinates()
            ).alias("geo_valid_rows"),
            F.count_if("sold_status_not_closed_flag").alias("not_closed_rows"),
            F.count_if("zero_coordinates_flag").alias("zero_coordinate_rows"),
            F.count_if("closedate_parse_failed_flag").alias("close_date_failures"),
        )
    )

    all_files = parse_file_headers(files).selectExpr(
        "file_id",
        f"{_STATUS_COLUMN} AS status_column",
        "array_contains(header, 'closedate') AS has_close_date",
    )
    parse_failures = F.when(F.col("has_close_date"), F.col("close_date_failures"))
    file_metrics = all_files.join(counts, "file_id", "left").fillna(0)
    return file_metrics.withColumn("close_date_failures", parse_failures).drop(
        "has_close_date"
    )
