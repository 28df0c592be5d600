"""Rental yield estimates from lease and sale prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.operators.homes import get_latest_records
from homeledger.operators.quality import add_ready_flag
from homeledger.operators.quantiles import median, summarize
from homeledger.runtime import checkpoint
from homeledger.sources.tables import Tables, load_table

MAX_BEDROOMS = 5
MIN_SAMPLE_SIZE = 3


def rental_yield_by_zip(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate gross rental yield (annualized median rent / median price) per ZIP code and bedroom count.

    A lease's closing price is its monthly rent. Bedroom counts are capped at five, and each group
    requires at least three sales and three leases.
    """
    closings_df = get_latest_records(
        add_ready_flag(load_table(spark, tables, "sold_history")),
        "zip",
        bedrooms=F.expr(
            f"if(bedroomstotal >= 0, int(floor(least(bedroomstotal, {MAX_BEDROOMS}))), NULL)"
        ),
        price=F.expr(
            f"if(ready AND propertytype = '{schema.RESIDENTIAL}', closeprice, NULL)"
        ),
        rent=F.expr(
            f"if(ready AND propertytype = '{schema.RESIDENTIAL_LEASE}', closeprice, NULL)"
        ),
    )
    valid_checkpoint = checkpoint(
        closings_df.dropna(subset=["zip", "bedrooms"]).dropna(
            "all", subset=["price", "rent"]
        )
    )
    measures = {
        "sale_count": F.count("price"),
        "lease_count": F.count("rent"),
        "median_price": median("price"),
        "median_rent": median("rent"),
    }
    summary_df = summarize(
        valid_checkpoint.frame, ["zip", "bedrooms"], measures, valid_checkpoint.rows
    )
    eligible_df = summary_df.filter(
        F.least("sale_count", "lease_count") >= MIN_SAMPLE_SIZE
    )
    return eligible_df.withColumn(
        "gross_yield", F.expr("try_divide(12 * median_rent, median_price)")
    )
