"""Approximate profiles using fixed-size sketches, which need a single pass and minimal shuffling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.functions import cells, months
from homeledger.operators.columns import field_name, unpivot_columns
from homeledger.operators.homes import get_home_sales
from homeledger.operators.normalize import coerce_currency
from homeledger.operators.profile import PERCENTILE_RANKS
from homeledger.runtime import resolve_output_folder, repartition_if_needed
from homeledger.sinks.tables import write_table
from homeledger.sources.tables import Tables, load_table

# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 4000

# 2 ** 14 buckets give distinct counts a standard error of 0.8%.
HLL_PRECISION_BITS = 14

# Tracking this many labels keeps each count's error within 0.1% of the total row count.
MAX_TRACKED_LABELS = 4096
MIN_FREQUENT_SHARE = 0.0075


def approx_numeric_percentiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate seven percentiles of every measure per property type. Each estimate is an observed value."""
    sold = coerce_currency(
        load_table(spark, tables, "sold_history").select(
            "propertytype", *schema.MEASURES
        )
    )
    probabilities = F.lit([rank / 100 for rank in PERCENTILE_RANKS])

    def build_percentile_struct(col_name: str) -> Column:
        estimates = F.percentile_approx(
            col_name, probabilities, PERCENTILE_ACCURACY
        ).alias("estimates")
        return F.struct(
            F.lit(col_name).alias("column_name"),
            F.count(col_name).alias("value_count"),
            estimates,
        )

    by_type = sold.groupBy(cells.label("propertytype").alias("propertytype"))
    percentiles = by_type.agg(
        F.array(*map(build_percentile_struct, schema.MEASURES)).alias("measures")
    )
    rank_estimate_pairs = F.arrays_zip(F.lit(list(PERCENTILE_RANKS)), "estimates")
    return (
        percentiles.select("propertytype", F.inline("measures"))
        .select("*", F.inline(rank_estimate_pairs).alias("percentile_rank", "estimate"))
        .select(
            "propertytype", "column_name", "percentile_rank", "value_count", "estimate"
        )
    )


def approx_column_cardinality(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the cardinality of every listing column to distinguish keys, categories and constants."""
    fields = schema.LISTING_FIELDS
    history = repartition_if_needed(load_table(spark, tables, "listing_history"))
    listings = history.withColumn("listingkey", F.col("listingkey").cast("string"))
    unpivoted = unpivot_columns(listings, fields).withColumn(
        "value", cells.cell("value")
    )
    placeholder_rows = spark.range(0, len(fields), 1, 1).selectExpr(
        "int(id)", "string(NULL)"
    )
    counts = (
        unpivoted.union(placeholder_rows)
        .groupBy("field")
        .agg(
            F.count("value").alias("value_count"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(F.expr("binary(value)"), HLL_PRECISION_BITS)
            ).alias("estimate"),
        )
    )
    estimate = F.least("estimate", "value_count").alias("distinct_estimate")
    return counts.select(field_name(fields), "value_count", estimate)


def approx_frequent_labels(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find each categorical column's frequent labels: all that occur in at least 1% of listings and none below 0.5%."""
    labels = unpivot_columns(
        load_table(spark, tables, "listing_history"), schema.CATEGORIES
    )
    top_k = round(1.5 / MIN_FREQUENT_SHARE)
    top_k_by_field = (
        labels.withColumn("value", cells.label("value"))
        .groupBy("field")
        .agg(
            F.expr(f"approx_top_k(value, {top_k}, {MAX_TRACKED_LABELS}) AS leaders"),
            F.count("*").alias("total_rows"),
        )
    )
    top_labels = top_k_by_field.select(
        field_name(schema.CATEGORIES),
        F.inline("leaders").alias("label", "count_estimate"),
        "total_rows",
    )
    return top_labels.filter(
        F.col("count_estimate") >= MIN_FREQUENT_SHARE * F.col("total_rows")
    )


def approx_active_agents(
    spark: SparkSession, tables: Tables, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct agents who closed a sale per county, for each month and its trailing 12-month window.

    One HyperLogLog sketch per county and month is written to ``agent_sketches``. Trailing counts merge the
    stored sketches, so an agent active in several months is counted once and sales are not rescanned.
    """
    sold = load_table(spark, tables, "sold_history")
    sales = get_home_sales(sold, "county", "closedate", "listing_agent", "buyer_agent")
    sale_agents = unpivot_columns(
        sales, ["listing_agent", "buyer_agent"], ["county", "closedate"]
    )
    known_agent = F.nullif("value", F.lit(schema.UNKNOWN_AGENT))
    monthly_sketches = sale_agents.groupBy(
        "county", F.trunc("closedate", "month").alias("month")
    ).agg(
        F.expr("count_if(field = 0) AS sale_count"),
        F.hll_sketch_agg(known_agent, HLL_PRECISION_BITS).alias("agents"),
    )
    stored = write_table(
        monthly_sketches,
        f"{resolve_output_folder(spark, output_dir, 'active-agents')}/agent_sketches",
    )

    exploded = stored.withColumn("months_on", F.expr("explode(sequence(0, 11))"))
    is_window_end = F.col("months_on") == 0
    windows = exploded.groupBy(
        "county",
        (months.month_number("month") + F.col("months_on")).alias("last_month"),
    ).agg(
        F.max(F.when(is_window_end, F.col("sale_count"))).alias("sale_count"),
        F.max(F.when(is_window_end, F.hll_sketch_estimate("agents"))).alias(
            "month_agents"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("agents")).alias("trailing_agents"),
    )
    year_month = months.year_month(months.month_start_date("last_month")).alias(
        "year_month"
    )
    months_with_sales = windows.filter("sale_count > 0")
    return months_with_sales.select(
        "county", year_month, "sale_count", "month_agents", "trailing_agents"
    )
