"""Housing supply metrics: inventory, time to contract and listing outcomes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.functions import months
from homeledger.operators.homes import get_home_listings, get_home_sales
from homeledger.operators.quantiles import median, summarize
from homeledger.runtime import checkpoint
from homeledger.schema import CLOSED_STATUSES
from homeledger.sources.tables import Tables, load_table

UNDER_CONTRACT_STATUSES = ("pending", "activeundercontract")
OUTCOMES = ("sold", "under_contract", "still_active", "off_market")


def monthly_inventory(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report new listings, month-end active listings, closed sales and months of supply per county and month.

    Active listings are a running total of start events minus end events, so each listing produces two rows
    regardless of how long it stays on the market.
    """
    listings_df = get_home_listings(
        load_table(spark, tables, "listing_history"), "county"
    )
    sales_df = get_home_sales(
        load_table(spark, tables, "sold_history"), "county", "closedate"
    )
    events_df = listings_df.selectExpr(
        "county", "stack(2, 'start', start, 'end', end) AS (event, day)"
    )
    events_df = events_df.union(sales_df.selectExpr("county", "'sale'", "closedate"))
    event_counts_df = events_df.groupBy(
        "county", months.month_number("day").alias("event_month")
    ).agg(
        *(
            F.count_if(F.col("event") == event).alias(f"{event}s")
            for event in ("start", "end", "sale")
        )
    )

    county_window = Window.partitionBy("county").orderBy("event_month")
    inventory_df = event_counts_df.withColumns(
        {
            "active_listings": F.sum(F.col("starts") - F.col("ends")).over(
                county_window
            ),
            "next": F.lead("event_month").over(county_window),
        }
    )
    forward_fill_sql = (
        "explode(sequence(event_month, if(active_listings > 0, next - 1, event_month)))"
    )
    monthly_df = inventory_df.withColumn("month", F.expr(forward_fill_sql)).select(
        "county",
        months.year_month(months.month_start_date("month")).alias("year_month"),
        F.expr("if(month = event_month, starts, 0) AS new_listings"),
        "active_listings",
        F.expr("if(month = event_month, sales, 0) AS closed_sales"),
    )
    supply = F.try_divide("active_listings", "closed_sales")
    return monthly_df.filter(
        "new_listings + active_listings + closed_sales > 0"
    ).withColumn("months_of_supply", supply)


def listing_cohort_outcomes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Summarize outcomes, sell-through and price cuts for each county's monthly cohorts of new listings.

    A listing counts as sold if either history table records a sale, since the listings feed can lag.
    """
    history_df = load_table(spark, tables, "listing_history")
    listings_df = get_home_listings(
        history_df, "county", "status", "listprice", "originallistprice"
    )
    sales_df = get_home_sales(load_table(spark, tables, "sold_history")).withColumn(
        "has_sale", F.lit(True)
    )
    status = F.col("status")
    outcome = (
        F.when(F.col("has_sale") | status.isin(*CLOSED_STATUSES), "sold")
        .when(status.isin(*UNDER_CONTRACT_STATUSES), "under_contract")
        .when(status == "active", "still_active")
        .otherwise("off_market")
    )
    cut_ratio_sql = "if(0 < listprice AND listprice < originallistprice, try_divide(listprice, originallistprice), NULL)"
    outcomes_df = listings_df.join(sales_df, "listingkey", "left").select(
        "county",
        months.year_month("start").alias("year_month"),
        outcome.alias("outcome"),
        F.expr(cut_ratio_sql).alias("cut_ratio"),
    )
    outcomes_checkpoint = checkpoint(outcomes_df)
    counts = {name: F.count_if(F.col("outcome") == name) for name in OUTCOMES}
    measures = {
        "listings": F.count("*"),
        **counts,
        "sell_through": counts["sold"] / F.count("*"),
        "price_cuts": F.count("cut_ratio"),
        "median_cut_ratio": median("cut_ratio"),
    }
    return summarize(
        outcomes_checkpoint.frame,
        ["county", "year_month"],
        measures,
        outcomes_checkpoint.rows,
    )


def time_to_contract_curve(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the share of listings without an accepted offer by county and days on market.

    Uses the Kaplan-Meier estimator: listings with no contract are right-censored at their observed duration.
    """
    has_contract = F.col("purchasecontractdate").isNotNull()
    listings_df = get_home_listings(
        load_table(spark, tables, "listing_history"), "county", contracted=has_contract
    )
    durations_df = listings_df.groupBy(
        "county", F.datediff("end", "start").alias("duration_days")
    ).agg(F.count("*").alias("ended"), F.count_if("contracted").alias("contracts"))
    county_window = Window.partitionBy("county")
    at_risk = (
        F.sum("ended")
        .over(county_window.orderBy(F.desc("duration_days")))
        .alias("at_risk")
    )
    steps_df = durations_df.select(
        "county", "duration_days", at_risk, "contracts"
    ).filter("contracts > 0")
    survival_factor = 1 - F.col("contracts") / F.col("at_risk")
    return steps_df.withColumn(
        "waiting_share",
        F.product(survival_factor).over(county_window.orderBy("duration_days")),
    )
