"""Measure how mortgage rates relate to buyer payments, sales volume and prices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.functions import months
from homeledger.operators.enrich import join_monthly_rates, monthly_mean
from homeledger.operators.homes import get_home_sales, price_per_sqft
from homeledger.operators.joins import join_lookup
from homeledger.operators.quantiles import median, summarize
from homeledger.runtime import checkpoint
from homeledger.schema import RATE_COLUMN
from homeledger.sources.rates import load_rate_series
from homeledger.sources.tables import Tables, load_table

RATE_VALID_DAYS = 14
LOAN_TO_VALUE = 0.8
LOAN_TERM_MONTHS = 360
MAX_LAG_MONTHS = 3


def forward_fill_rates(series: DataFrame) -> DataFrame:
    """Return the latest rate published on or up to two weeks before each ``lock_date``.

    Expanding the small rate series to one row per day turns the as-of join into an equi-join.
    """
    published = (
        series.dropna()
        .groupBy(F.col("date").alias("rate_date"))
        .agg(F.avg(RATE_COLUMN).alias("weekly_rate"))
    )
    valid_days = F.sequence(
        F.unix_date("rate_date"), F.unix_date("rate_date") + RATE_VALID_DAYS
    )
    daily_rates = published.withColumn("day", F.explode(valid_days))
    return daily_rates.groupBy(F.date_from_unix_date("day").alias("lock_date")).agg(
        F.max("rate_date").alias("rate_date"),
        F.max_by("weekly_rate", "rate_date").alias("weekly_rate"),
    )


def payment_at_contract_rate(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each home sale with the mortgage rate as of its contract date and the monthly payment at that rate.

    Assumes a 30-year loan at 80% loan-to-value. Falls back to the closing date if the contract date is missing.
    """
    lock_date = F.coalesce("purchasecontractdate", "closedate")
    sales = get_home_sales(
        load_table(spark, tables, "sold_history"), "price", lock_date=lock_date
    )
    rate = F.col("weekly_rate") / 1200
    payment = F.try_divide(
        LOAN_TO_VALUE * F.col("price") * rate,
        -F.expm1(-LOAN_TERM_MONTHS * F.log1p(rate)),
    )
    with_rates = join_lookup(
        sales, forward_fill_rates(load_rate_series(spark, tables)), ["lock_date"]
    )
    return with_rates.withColumn("monthly_payment", F.when(rate > 0, payment))


def _correlation_with_rate(col_name: str) -> Column:
    """Return Pearson's r over months with a rate, or null if there are fewer than three or a series is constant."""
    rate = F.col(RATE_COLUMN)
    value = F.when(rate.isNotNull(), F.col(col_name).cast("double"))

    def has_variance(series: Column) -> Column:
        # Use a tolerance, since equal means and medians can differ by floating-point rounding error.
        return F.max(series) - F.min(series) > 1e-14 * F.max(F.abs(series))

    correlation = F.try_divide(
        F.covar_pop(rate, value), F.stddev_pop(rate) * F.stddev_pop(value)
    )
    return F.when(
        (F.count(rate) >= 3) & has_variance(rate) & has_variance(value), correlation
    )


def rate_sensitivity(spark: SparkSession, tables: Tables) -> DataFrame:
    """Correlate each county's monthly sales and price per square foot with the rate lagged by 0 to 3 months."""
    sold = load_table(spark, tables, "sold_history")
    sales = checkpoint(
        get_home_sales(
            sold, "county", "price", "area", month=months.month_number("closedate")
        )
    )
    aggregations = {
        "sale_count": F.count("*"),
        "median_price_per_sqft": median("price_per_sqft"),
    }
    with_price_per_sqft = sales.frame.withColumn("price_per_sqft", price_per_sqft())
    monthly_stats = summarize(
        with_price_per_sqft, ["county", "month"], aggregations, sales.rows
    )

    lagged = monthly_stats.withColumn(
        "lag_months", F.expr(f"explode(sequence(0, {MAX_LAG_MONTHS}))")
    )
    rate_month = months.year_month(
        months.month_start_date(F.col("month") - F.col("lag_months"))
    )
    monthly_rates = monthly_mean(load_rate_series(spark, tables))
    with_rates = join_monthly_rates(
        lagged.withColumn("year_month", rate_month), monthly_rates
    )
    return with_rates.groupBy("county", "lag_months").agg(
        F.count(RATE_COLUMN).alias("month_count"),
        _correlation_with_rate("sale_count").alias("sales_correlation"),
        _correlation_with_rate("median_price_per_sqft").alias("price_correlation"),
    )
