"""Market share and competition metrics for agents and brokerages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.functions import cells
from homeledger.operators.homes import get_home_listings, get_home_sales
from homeledger.operators.joins import join_lookup
from homeledger.operators.quantiles import median, summarize
from homeledger.runtime import checkpoint
from homeledger.schema import UNKNOWN_AGENT
from homeledger.sources.tables import Tables, load_table


def top_agents(spark: SparkSession, tables: Tables, top: int = 10) -> DataFrame:
    """Rank each county's top listing agents and buyer agents by closed sales volume.

    Unknown agents are not ranked, but their sales count toward the county's volume.
    """
    sold_df = load_table(spark, tables, "sold_history")
    sales_checkpoint = checkpoint(
        get_home_sales(sold_df, "county", "price", "listing_agent", "buyer_agent")
    )
    unpivot_sql = (
        "stack(2, 'listing', listing_agent, 'buyer', buyer_agent) AS (side, agent)"
    )
    sides_df = sales_checkpoint.frame.selectExpr("county", "price", unpivot_sql).filter(
        F.col("agent") != UNKNOWN_AGENT
    )
    agent_keys = ["side", "county", "agent"]
    totals_df = sides_df.groupBy(*agent_keys).agg(
        F.count("*").alias("sale_count"), F.sum("price").alias("volume")
    )

    # Spark applies the rank limit in each task before the shuffle, so large counties do not cause skew.
    window = Window.partitionBy("side", "county").orderBy(
        F.round("volume", 2).desc(), F.desc("sale_count"), "agent"
    )
    top_agents_df = totals_df.withColumn(
        "agent_rank", F.row_number().over(window)
    ).filter(F.col("agent_rank") <= top)
    county_totals_df = sales_checkpoint.frame.groupBy("county").agg(
        F.sum("price").alias("county_volume")
    )

    top_agent_sales_df = join_lookup(
        sides_df, top_agents_df.join(county_totals_df, "county"), agent_keys, "inner"
    )
    measures = {
        "sale_count": F.max("sale_count"),
        "volume": F.max("volume"),
        "median_price": median("price"),
        "volume_share": F.try_divide(F.max("volume"), F.max("county_volume")),
    }
    return summarize(
        top_agent_sales_df,
        ["side", "county", "agent_rank", "agent"],
        measures,
        sales_checkpoint.rows,
    )


def office_market_share(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute brokerage side counts, volume shares and market concentration per county and year.

    Every sale has a listing side and a buyer side. Concentration is the sum of squared shares (HHI).
    """
    sold_df = load_table(spark, tables, "sold_history")
    sales_df = get_home_sales(
        sold_df,
        "county",
        "price",
        "listing_office",
        "buyer_office",
        close_year=F.year("closedate"),
    )
    market_keys = ["county", "close_year"]
    sides_df = sales_df.selectExpr(
        "*", "stack(2, true, listing_office, false, buyer_office) AS (listed, office)"
    )
    offices_df = sides_df.groupBy(*market_keys, "office").agg(
        F.count("*").alias("sides"),
        F.count_if("listed").alias("listing_sides"),
        F.count_if(~F.col("listed")).alias("buyer_sides"),
        F.expr("count_if(listed AND listing_office = buyer_office) AS in_house_sales"),
        F.sum("price").alias("volume"),
    )
    offices_df = checkpoint(offices_df).frame
    markets_df = offices_df.groupBy(*market_keys).agg(
        F.sum("volume").alias("market_volume")
    )
    shares_df = join_lookup(offices_df, markets_df, market_keys).withColumn(
        "market_share", F.try_divide("volume", "market_volume")
    )

    # Window over each market's distinct side counts to keep partitions small regardless of the number of offices.
    side_counts_df = shares_df.groupBy(*market_keys, "sides").agg(
        F.count("*").alias("offices"), F.sum(F.pow("market_share", 2)).alias("squares")
    )
    market_window = Window.partitionBy(*market_keys)
    larger_office_count = F.sum("offices").over(
        market_window.orderBy(F.desc("sides"))
    ) - F.col("offices")
    ranks_df = side_counts_df.select(
        *market_keys,
        "sides",
        (larger_office_count + 1).cast("int").alias("side_rank"),
        F.sum("squares").over(market_window).alias("market_concentration"),
    )
    return join_lookup(shares_df, ranks_df, [*market_keys, "sides"]).drop(
        "sides", "market_volume"
    )


def agent_office_moves(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count listing agents' moves between brokerages and their listings at the new office in the move quarter.

    An agent's office for a quarter is the most frequent one on their new listings. A move is a change of
    office between successive quarters in which the agent has listings.
    """
    history_df = load_table(spark, tables, "listing_history")
    listings_df = get_home_listings(
        history_df, "listing_agent", office=cells.folded("listofficename")
    )
    valid_df = listings_df.filter(
        (F.col("listing_agent") != UNKNOWN_AGENT) & F.col("office").isNotNull()
    )
    office_counts_df = valid_df.groupBy(
        "listing_agent", F.trunc("start", "quarter").alias("quarter"), "office"
    ).count()
    primary_offices_df = office_counts_df.groupBy("listing_agent", "quarter").agg(
        F.expr("min(struct(-count, office)).office AS to_office"),
        F.max("count").alias("listings"),
    )
    previous_office = F.lag("to_office").over(
        Window.partitionBy("listing_agent").orderBy("quarter")
    )
    moves_df = primary_offices_df.withColumn("from_office", previous_office).filter(
        "from_office != to_office"
    )
    return moves_df.groupBy("from_office", "to_office").agg(
        F.count("*").alias("moves"),
        F.count_distinct("listing_agent").alias("agents"),
        F.sum("listings").alias("listings_after"),
    )
