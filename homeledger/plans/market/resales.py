"""Detect duplicate postings, repeat sales and relistings of the same home.

To limit skew, jobs aggregate to one row per address and day before sorting. Even for a placeholder address
shared by millions of rows, the work per task is bounded by the number of distinct days.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.operators.homes import get_home_listings, get_home_sales
from homeledger.operators.joins import join_lookup
from homeledger.runtime import checkpoint
from homeledger.sources.tables import Tables, load_table

QUICK_RESALE_DAYS = 180
MAX_GAP_DAYS = 30


def double_posted_sales(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find duplicate sales that match the address, closing date and price of a sale with a lower listing key."""
    sale_keys = ["address", "closedate", "price"]
    sales_df = get_home_sales(
        load_table(spark, tables, "sold_history"), *sale_keys, "listing_office"
    )
    sales_df = checkpoint(sales_df.filter("address IS NOT NULL")).frame
    groups_df = sales_df.groupBy(*sale_keys).agg(
        F.expr("min(struct(listingkey, listing_office)) AS original"),
        F.count("*").alias("postings"),
    )
    duplicates_df = join_lookup(
        sales_df, groups_df.filter("postings > 1"), sale_keys, "inner"
    )
    return duplicates_df.filter("listingkey != original.listingkey").selectExpr(
        "listingkey",
        "original.listingkey AS original_listingkey",
        "closedate",
        "price",
        "postings",
        "listing_office = original.listing_office AS same_office",
    )


def repeat_sale_pairs(spark: SparkSession, tables: Tables) -> DataFrame:
    """Pair each resale with the previous sale at its address to measure gains and flag quick resales.

    Sales are deduplicated by address and closing date, keeping the lowest listing key.
    """
    sales_df = get_home_sales(
        load_table(spark, tables, "sold_history"),
        "address",
        "county",
        "closedate",
        "price",
    )
    deduped_df = (
        sales_df.filter("address IS NOT NULL")
        .groupBy("address", "closedate")
        .agg(F.expr("min(struct(listingkey, county, closedate, price)) AS sale"))
    )
    pairs_df = deduped_df.withColumn(
        "previous",
        F.lag("sale").over(Window.partitionBy("address").orderBy("closedate")),
    )
    held_days_sql = "datediff(closedate, previous.closedate)"
    return pairs_df.filter("previous IS NOT NULL").selectExpr(
        "sale.*",
        *(
            f"previous.{name} AS previous_{name}"
            for name in ("listingkey", "closedate", "price")
        ),
        f"{held_days_sql} AS held_days",
        "try_divide(sale.price, previous.price) AS price_ratio",
        f"{held_days_sql} <= {QUICK_RESALE_DAYS} AS quick_resale",
    )


def relisting_chains(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sessionize each home's listings into chains with gaps of at most 30 days to get cumulative days on market.

    Relisting resets the feed's day count. Here, overlapping days are counted once and gaps are excluded.
    """
    listings_df = get_home_listings(
        load_table(spark, tables, "listing_history"), "address", "status"
    )
    daily_df = (
        listings_df.filter("address IS NOT NULL")
        .groupBy("address", "start")
        .agg(
            F.min("listingkey").alias("first_key"),
            F.expr("max(struct(listingkey, status)) AS last"),
            F.count("*").alias("listings"),
            F.max("end").alias("end"),
        )
    )
    window = Window.partitionBy("address").orderBy("start")
    prior_end_df = daily_df.withColumn(
        "reach", F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    chained_df = prior_end_df.withColumn(
        "chain", F.count_if(F.datediff("start", "reach") > MAX_GAP_DAYS).over(window)
    )
    summary_df = chained_df.groupBy("address", "chain").agg(
        F.min_by("first_key", "start").alias("first_listingkey"),
        F.max_by("last.listingkey", "start").alias("last_listingkey"),
        F.sum("listings").alias("listings"),
        F.min("start").alias("chain_start"),
        F.max("end").alias("chain_end"),
        F.expr(
            "sum(greatest(datediff(end, greatest(start, reach)), 0)) AS days_on_market"
        ),
        F.max_by("last.status", "start").alias("last_status"),
    )
    return summary_df.drop("address", "chain")
