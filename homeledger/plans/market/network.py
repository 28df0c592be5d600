"""Agent centrality in the sales network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.homes import get_home_sales
from homeledger.operators.pagerank import page_rank
from homeledger.schema import UNKNOWN_AGENT
from homeledger.sources.tables import Tables, load_table


def agent_network_rank(spark: SparkSession, tables: Tables) -> DataFrame:
    """Score agents by PageRank, treating each sale as an edge from its buyer agent to its listing agent.

    An agent ranks high if highly ranked agents bring buyers to their listings. Sales with an unknown
    agent or the same agent on both sides (self-loops) carry no such signal and are excluded.
    """
    sales_df = get_home_sales(
        load_table(spark, tables, "sold_history"), "buyer_agent", "listing_agent"
    )
    agent_pairs_df = sales_df.selectExpr(
        "buyer_agent AS source", "listing_agent AS target"
    )
    valid_pairs_df = agent_pairs_df.filter(
        f"source != target AND '{UNKNOWN_AGENT}' NOT IN (source, target)"
    )
    edges_df = valid_pairs_df.groupBy("source", "target").agg(
        F.count("*").alias("weight")
    )
    return page_rank(edges_df).toDF("agent", "sales_listed", "sales_bought", "score")
