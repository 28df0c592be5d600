"""Parse saved responses from the paginated property feed, stored as one JSON body per row in ``page_json``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.functions import months
from homeledger.operators.filters import (
    closed_in_period,
    filter_without_pushdown,
    listed_in_period,
)

PAGES_PER_TASK = 500

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NEXT_LINK = "@odata.nextLink"
_ENVELOPE_SCHEMA = (
    f"items array<struct<`{_NEXT_LINK}`: string, `end of page`: string>>, error string"
)

# Matches the end of a JSON key followed by a numeric literal that Spark would reformat.
_DECIMAL_MEMBER = r'"(?<=\w")\s*+:\s*+(?=-?[0-9]++[.eE]|-0)([0-9.eE+-]++)'


def validate_pages(pages_df: DataFrame) -> DataFrame:
    """Add the ``problem`` (null for a valid page) and ``has_next_page`` columns.

    A page is valid if its HTTP status is 200 and its body is exactly one well-formed JSON object. Spark
    stops parsing after the first value, so the body is wrapped in an array with a trailing sentinel,
    which is the second element only if nothing else follows the object. The sentinel contains the body's
    hash, so the body cannot spoof it.
    """
    body_hash = F.xxhash64("page_json").cast("string")
    wrapped_json = F.concat(
        F.lit('{"items":['),
        "page_json",
        F.lit(',{"end of page":"'),
        body_hash,
        F.lit('"}]}'),
    )
    envelope = F.from_json(
        wrapped_json,
        _ENVELOPE_SCHEMA,
        {**_STRICT_JSON, "columnNameOfCorruptRecord": "error"},
    )
    body = F.get("_envelope.items", 0)
    sentinel = F.get("_envelope.items", 1)
    is_well_formed = (
        F.col("_envelope.error").isNull()
        & body.isNotNull()
        & sentinel["end of page"].eqNullSafe(body_hash)
    )
    problem = (
        F.when(F.col("http_status").isNull(), "no response")
        .when(F.col("http_status") != 200, "error response")
        .when(~is_well_formed, "malformed body")
    )
    validation_columns = {
        "problem": problem,
        "has_next_page": body[_NEXT_LINK].isNotNull(),
    }
    return (
        pages_df.withColumn("_envelope", envelope)
        .withColumns(validation_columns)
        .drop("_envelope")
    )


def parse_records_array(fields: Sequence[str]) -> Column:
    """Parse the objects in a validated page's ``value`` array as structs of strings; null for an invalid page."""
    record_schema = (
        "struct<"
        + ", ".join(f"{schema.FEED_NAMES[name]}: string" for name in fields)
        + ">"
    )
    # Quote numbers to preserve their formatting: Spark would render 17021321.0 as 1.7021321E7.
    body = F.regexp_replace("page_json", _DECIMAL_MEMBER, '":"$1"')

    def parse_values(text: Column, element_type: str) -> Column:
        return F.from_json(text, f"value array<{element_type}>", _STRICT_JSON)["value"]

    # A single non-object element nulls the whole array, so such pages fall back to per-element parsing.
    # Spark reserializes objects without spaces, so a space after each brace identifies strings that look like objects.
    def parse_if_object(text: Column, spaced_text: Column) -> Column:
        return F.when(spaced_text.rlike(r'^\{["}]'), F.from_json(text, record_schema))

    spaced_body = F.replace(F.col("page_json"), F.lit("{"), F.lit("{ "))
    fallback = F.zip_with(
        parse_values(body, "string"),
        parse_values(spaced_body, "string"),
        parse_if_object,
    )
    return F.when(
        F.col("problem").isNull(),
        F.array_compact(F.coalesce(parse_values(body, record_schema), fallback)),
    )


def parse_pages(pages_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add the ``problem`` and ``records`` columns, retaining the raw body only for invalid pages.

    Persist the result if both the records and the bad pages are needed, so each body is validated only once.
    """
    body_if_invalid = F.when(F.col("problem").isNotNull(), F.col("page_json"))
    parsed_df = validate_pages(pages_df).withColumns(
        {"records": parse_records_array(fields), "page_json": body_if_invalid}
    )
    return parsed_df.drop("has_next_page")


def filter_bad_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the failed and malformed pages, with the reason in ``problem``."""
    return filter_without_pushdown(
        parsed_df.drop("records"), F.col("problem").isNotNull()
    )


def explode_page_records(parsed_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode parsed pages into one row per record, with page metadata, ``record_no`` and ``fields`` as strings."""
    page_columns = [
        name
        for name in parsed_df.columns
        if name not in ("page_json", "problem", "records")
    ]
    # An outer explode avoids Spark's inferred empty-array filter, which would parse each page again.
    records_df = parsed_df.select(
        *page_columns, F.posexplode_outer("records").alias("record_no", "record")
    )
    field_exprs = (f"record.{schema.FEED_NAMES[name]} AS {name}" for name in fields)
    return records_df.filter("record_no IS NOT NULL").selectExpr(
        *page_columns, "record_no", *field_exprs
    )


def extract_page_records(pages_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Extract records from valid pages. Missing and JSON-null fields become null; unrequested fields are dropped."""
    return explode_page_records(parse_pages(pages_df, fields), fields)


def filter_requested_records(records_df: DataFrame) -> DataFrame:
    """Filter to sales closed, or listings signed, within the month requested by their pull."""
    start = F.col("_month_start")
    end = F.add_months(start, 1)
    feed_kind = F.col("feed_kind")
    is_requested = F.when(feed_kind == schema.SOLD, closed_in_period(start, end))
    is_requested = is_requested.when(
        feed_kind == schema.LISTINGS, listed_in_period(start, end)
    )
    return filter_without_pushdown(
        records_df.withColumn("_month_start", months.source_month_start()), is_requested
    ).drop("_month_start")


def read_feed_pages(
    spark: SparkSession, path: str, fields: Sequence[str] = schema.SOLD_FIELDS
) -> DataFrame:
    """Read records from pages saved as one JSON file each, returning ``fields`` as strings."""
    raw_df = spark.read.text(path, wholetext=True)
    pages_df = raw_df.select(
        F.lit(200).alias("http_status"), F.col("value").alias("page_json")
    )
    return extract_page_records(pages_df, fields).select(*fields)
