"""Price and sales trends. All medians are exact, and outliers are not removed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.functions import months
from homeledger.operators.enrich import join_monthly_rates, monthly_mean
from homeledger.operators.homes import get_home_sales, price_per_sqft
from homeledger.operators.quantiles import median, summarize
from homeledger.runtime import Checkpoint, checkpoint, resolve_output_folder
from homeledger.sinks.tables import write_table
from homeledger.sources.rates import load_rate_series
from homeledger.sources.tables import Tables, load_table

# Maps each dashboard dimension to the bit it sets in rollup_level when rolled up.
CUBE_DIMENSIONS = {"county": 4, "subtype": 2, "year_month": 1}
ROLLING_MONTHS = 3


class DuplicateKeyError(RuntimeError):
    """Raised when a table that requires unique keys contains duplicates."""


def _load_priced_sales(
    spark: SparkSession, tables: Tables, *columns: str, **extra_columns: Column
) -> Checkpoint:
    sales_df = get_home_sales(
        load_table(spark, tables, "sold_history"),
        *columns,
        "closedate",
        "price",
        "area",
        **extra_columns,
    )
    derived_cols = {
        "year_month": months.year_month("closedate"),
        "price_per_sqft": price_per_sqft(),
    }
    return checkpoint(sales_df.withColumns(derived_cols))


def require_unique(df: DataFrame, key: str) -> None:
    """Raise ``DuplicateKeyError`` if the ``key`` column contains duplicates."""
    duplicate = df.groupBy(key).count().filter("count > 1").first()
    if duplicate:
        raise DuplicateKeyError(
            f"{key} {duplicate[key]} occurs {duplicate['count']} times."
        )


def home_sales_table(
    spark: SparkSession, tables: Tables, output_dir: str | None = None
) -> DataFrame:
    """Write ``home_sales`` partitioned by closing month: one row per sale with its rate, price ratios and durations."""
    listing_cols = [
        "listprice",
        "originallistprice",
        "listingcontractdate",
        "purchasecontractdate",
    ]
    sales_df = _load_priced_sales(
        spark, tables, "county", "city", "subtype", "zip", *listing_cols
    ).frame
    require_unique(sales_df, "listingkey")
    metrics_df = sales_df.selectExpr(
        "listingkey",
        "county",
        "city",
        "subtype",
        "zip",
        "closedate",
        "year_month",
        "price",
        "area",
        "price_per_sqft",
        "if(listprice > 0, try_divide(price, listprice), NULL) AS close_to_list",
        "if(originallistprice > 0, try_divide(price, originallistprice), NULL) AS close_to_original",
        "datediff(purchasecontractdate, listingcontractdate) AS days_to_contract",
        "datediff(closedate, purchasecontractdate) AS days_to_close",
    )
    enriched_df = join_monthly_rates(
        metrics_df, monthly_mean(load_rate_series(spark, tables))
    )
    path = f"{resolve_output_folder(spark, output_dir, 'home-sales')}/home_sales"
    return write_table(enriched_df.hint("rebalance", "year_month"), path, "year_month")


def summarize_months(
    spark: SparkSession, tables: Tables, **conditions: Column
) -> DataFrame:
    """Build the monthly summary, also counting the sales whose latest record matches each of ``conditions``."""
    sales_checkpoint = _load_priced_sales(
        spark, tables, "daysonmarket", "listprice", **conditions
    )
    measures = {
        "sale_count": F.count("*"),
        **{name: F.count_if(name) for name in conditions},
        "volume": F.sum("price"),
        "median_price": median("price"),
        "median_price_per_sqft": median("price_per_sqft"),
        "median_days_on_market": median("daysonmarket"),
        "above_list_share": F.expr(
            "avg(if(listprice > 0, int(price > listprice), NULL))"
        ),
    }
    monthly_df = summarize(
        sales_checkpoint.frame, ["year_month"], measures, sales_checkpoint.rows
    )
    return join_monthly_rates(monthly_df, monthly_mean(load_rate_series(spark, tables)))


def monthly_market_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report sale counts, prices, days on market and the mortgage rate for each month."""
    return summarize_months(spark, tables)


def market_dashboard_cube(spark: SparkSession, tables: Tables) -> DataFrame:
    """Precompute dashboard metrics for every combination of the county, subtype and month filters.

    Rolled-up dimensions are labeled ``All``. Medians are computed from each group's underlying sales.
    """
    sales_checkpoint = _load_priced_sales(
        spark, tables, "county", "subtype", "daysonmarket"
    )
    exploded_df = sales_checkpoint.frame.withColumn(
        "rollup_level", F.explode(F.lit(list(range(2 ** len(CUBE_DIMENSIONS)))))
    )
    dim_cols = {
        name: F.expr(f"if(rollup_level & {bit} > 0, 'All', {name})")
        for name, bit in CUBE_DIMENSIONS.items()
    }
    measures = {
        "sale_count": F.count("*"),
        "volume": F.sum("price"),
        "mean_days_on_market": F.avg("daysonmarket"),
        "median_price": median("price"),
        "median_price_per_sqft": median("price_per_sqft"),
    }
    return summarize(
        exploded_df.withColumns(dim_cols),
        ["rollup_level", *dim_cols],
        measures,
        sales_checkpoint.rows,
    )


def city_price_trends(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute monthly and rolling 3-month median prices per city, with month-over-month and year-over-year ratios."""
    sold_df = load_table(spark, tables, "sold_history")
    sales_checkpoint = checkpoint(
        get_home_sales(
            sold_df, "city", "price", closed=months.month_number("closedate")
        )
    )
    exploded_df = sales_checkpoint.frame.withColumn(
        "month", F.expr(f"explode(sequence(closed, closed + {ROLLING_MONTHS - 1}))")
    )
    exploded_df = exploded_df.withColumn(
        "own_price", F.expr("if(month = closed, price, NULL)")
    )
    measures = {
        "sale_count": F.count("own_price"),
        "median_price": median("own_price"),
        "rolling_count": F.count("*"),
        "rolling_median_price": median("price"),
    }
    monthly_df = summarize(
        exploded_df, ["city", "month"], measures, sales_checkpoint.rows
    ).filter("sale_count > 0")

    def compute_price_ratio(lag_months: int) -> Column:
        lag_window = (
            Window.partitionBy("city")
            .orderBy("month")
            .rangeBetween(-lag_months, -lag_months)
        )
        return F.try_divide("median_price", F.max("median_price").over(lag_window))

    return monthly_df.select(
        "city",
        months.year_month(months.month_start_date("month")).alias("year_month"),
        *measures,
        compute_price_ratio(1).alias("month_ratio"),
        compute_price_ratio(12).alias("year_ratio"),
    )
