"""Pre-load audits of delivered feed pages and extract files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.functions import cells
from homeledger.functions.quoting import literals
from homeledger.operators.joins import join_lookup
from homeledger.runtime import checkpoint
from homeledger.sources.extracts import cell_count, split_files
from homeledger.sources.feed import validate_pages, parse_records_array
from homeledger.sources.tables import Tables, load_table


def _summarize_page_sequences(pages: DataFrame) -> DataFrame:
    """Return each pull's page counts, first page number with no valid page, and first valid page with no next link.

    The first gap is either page 1 or immediately follows a valid page, so only those candidates need checking.
    """
    gap_candidates = pages.selectExpr(
        "pull_id", "explode(array(1L, if(good, page_no + 1L, 1L))) AS page_no"
    )
    page_stats = (
        pages.unionByName(gap_candidates, allowMissingColumns=True)
        .groupBy("pull_id", "page_no")
        .agg(
            F.count("good").alias("saved"),
            F.count_if("good").alias("good"),
            F.expr("bool_or(good AND NOT has_next_page) AS is_last"),
            F.sum(F.array_size("records")).alias("records"),
        )
    )
    return page_stats.groupBy("pull_id").agg(
        F.sum("saved").alias("saved_pages"),
        F.expr("sum(saved - good) AS bad_pages"),
        F.expr("sum(greatest(good - 1, 0)) AS repeated_pages"),
        F.expr("coalesce(sum(records), 0) AS record_count"),
        F.expr("min(if(good = 0 AND page_no >= 1, page_no, NULL)) AS first_gap"),
        F.expr("min(if(is_last, page_no, NULL)) AS last_page"),
    )


def feed_pull_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report each pull's completeness, duplicates and the page to resume from.

    A pull is complete if its valid pages are contiguous from page 1 to a page with no next link. A failed
    page that was retried successfully does not affect completeness.
    """
    validated = validate_pages(load_table(spark, tables, "feed_pages"))
    is_valid = F.col("problem").isNull().alias("good")
    records = parse_records_array(["listingkey"]).alias("records")
    pages = checkpoint(
        validated.select("pull_id", "page_no", "has_next_page", is_valid, records)
    ).frame
    listing_keys = pages.select(
        "pull_id", F.inline_outer("records").alias("listingkey")
    )
    key_counts = listing_keys.groupBy("pull_id").agg(
        F.count_distinct(cells.integer("listingkey")).alias("distinct_keys")
    )
    is_complete = F.coalesce(F.col("last_page") < F.col("first_gap"), F.lit(False))
    return (
        _summarize_page_sequences(pages)
        .join(key_counts, "pull_id")
        .select(
            "pull_id",
            "saved_pages",
            "bad_pages",
            "repeated_pages",
            "record_count",
            "distinct_keys",
            is_complete.alias("is_complete"),
            F.when(~is_complete, F.col("first_gap")).cast("int").alias("resume_page"),
        )
    )


def extract_file_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Check each delivered CSV file for schema drift, records with too few or too many fields, and duplicate delivery.

    ``copy_of`` identifies the first file with identical content, based on its SHA-256 digest.
    """
    files = load_table(spark, tables, "extract_files").withColumn(
        "digest", F.sha2("file_bytes", 256)
    )
    sold_fields_sql = literals(schema.SOLD_FIELDS)
    listing_fields_sql = literals(schema.LISTING_FIELDS)
    parsed_files = split_files(files).withColumns(
        {
            "expected": F.expr(
                f"if(feed_kind = '{schema.SOLD}', array({sold_fields_sql}), array({listing_fields_sql}))"
            ),
            "widths": F.transform("records", cell_count),
        }
    )
    duplicate_names_sql = (
        "filter(header, (name, index) -> array_position(header, name) <= index)"
    )
    file_stats = parsed_files.selectExpr(
        "file_id",
        "size(header) AS header_cells",
        "sort_array(array_except(expected, header)) AS absent_fields",
        "sort_array(array_except(header, expected)) AS extra_names",
        f"sort_array(array_distinct({duplicate_names_sql})) AS repeated_names",
        "bigint(size(widths)) AS record_count",
        "bigint(size(filter(widths, width -> width < size(header)))) AS short_records",
        "bigint(size(filter(widths, width -> width > size(header)))) AS long_records",
        "digest",
    )
    audit = checkpoint(file_stats).frame
    digest_counts = audit.groupBy("digest").agg(
        F.min("file_id").alias("copy_of"), F.count("*").alias("copies")
    )
    originals = digest_counts.filter("copies > 1").drop("copies")
    return (
        join_lookup(audit, originals, ["digest"])
        .withColumn("copy_of", F.nullif("copy_of", "file_id"))
        .drop("digest")
    )
