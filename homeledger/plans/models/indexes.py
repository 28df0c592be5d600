"""Monthly price indexes that control for changes in the mix of homes sold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.functions import months
from homeledger.kernels.graphs import fit_month_levels
from homeledger.operators import regression
from homeledger.operators.homes import get_home_sales
from homeledger.plans.market.resales import repeat_sale_pairs
from homeledger.runtime import checkpoint
from homeledger.sources.tables import Tables, load_table

# A resale price ratio outside this range more likely reflects a rebuilt home or a data entry error than the market.
PLAUSIBLE_PRICE_RATIOS = (0.5, 2.0)

HEDONIC_TERMS = regression.Terms(
    slopes={"log_area": 0.0}, effects={"year_month": 1.0, "subtype": 1.0, "zip": 1.0}
)


def repeat_sales_index(spark: SparkSession, tables: Tables) -> DataFrame:
    """Fit a monthly repeat-sales price index for each county, with the first month set to 100.

    Resales are pre-aggregated by month pair, so the size of each county's fit depends only on the number
    of months. Months not connected to the first month by a chain of resales have no index.
    """
    pairs = repeat_sale_pairs(spark, tables).filter(
        F.col("price_ratio").between(*PLAUSIBLE_PRICE_RATIOS)
    )
    earlier_month = months.month_number("previous_closedate")
    later_month = months.month_number("closedate")
    pairs_with_months = pairs.withColumns(
        {"earlier": earlier_month, "later": later_month}
    )
    month_pair_totals = (
        pairs_with_months.filter("earlier < later")
        .groupBy("county", "earlier", "later")
        .agg(F.count("*").alias("pairs"), F.sum(F.log("price_ratio")).alias("growth"))
    )
    output_schema = "county string, month int, pair_count bigint, level double"
    log_levels = month_pair_totals.groupBy("county").applyInArrow(
        fit_month_levels, output_schema
    )
    year_month = months.year_month(months.month_start_date("month")).alias("year_month")
    return log_levels.select(
        "county", year_month, "pair_count", (100 * F.exp("level")).alias("price_index")
    )


def hedonic_price_index(spark: SparkSession, tables: Tables) -> DataFrame:
    """Fit a single monthly price index over all home sales, controlling for size, subtype and zip.

    Log price is regressed on log area and ridge-penalized effects for month, subtype and zip.
    The index is derived from the month effects, with the first month set to 100.
    """
    sales = get_home_sales(
        load_table(spark, tables, "sold_history"),
        "subtype",
        "zip",
        year_month=months.year_month("closedate"),
        log_price=F.log("closeprice"),
        log_area=F.log("livingarea"),
    )
    sales = checkpoint(sales).frame
    model = regression.fit(sales, "log_price", HEDONIC_TERMS)
    month_effects = model.filter("term = 'year_month'").withColumnRenamed(
        "level", "year_month"
    )
    sale_counts = sales.groupBy("year_month").agg(F.count("*").alias("sale_count"))
    monthly = checkpoint(
        sale_counts.join(month_effects, "year_month"),
        base=F.min_by("coefficient", "year_month"),
    )
    price_index = 100 * F.exp(F.col("coefficient") - F.lit(monthly.measured["base"]))
    return monthly.frame.select(
        "year_month", "sale_count", price_index.alias("price_index")
    )
