"""Spatial analysis of home sales: grid aggregates, hot spots and nearby comparables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.comparables import nearest_comparables
from homeledger.operators.density import density_clusters
from homeledger.operators.homes import get_geolocated_home_sales, price_per_sqft
from homeledger.operators.quantiles import median, summarize
from homeledger.runtime import checkpoint
from homeledger.sources.tables import Tables, load_table

CELLS_PER_DEGREE = [4, 32, 256]


def map_grid_prices(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate geolocated home sales by square grid cell at three zoom levels."""
    sales = checkpoint(
        get_geolocated_home_sales(
            load_table(spark, tables, "sold_history"), "price", "area"
        )
    )
    sales_by_zoom = sales.frame.withColumn(
        "cells_per_degree", F.explode(F.lit(CELLS_PER_DEGREE))
    )
    grid_indices = {
        "grid_row": F.expr("floor(latitude * cells_per_degree)"),
        "grid_column": F.expr("floor(longitude * cells_per_degree)"),
    }
    aggregations = {
        "sale_count": F.count("*"),
        "median_price": median("price"),
        "median_price_per_sqft": median("price_per_sqft"),
        "mean_latitude": F.avg("latitude"),
        "mean_longitude": F.avg("longitude"),
    }
    binned_sales = sales_by_zoom.withColumns(
        {**grid_indices, "price_per_sqft": price_per_sqft()}
    )
    return summarize(
        binned_sales, ["cells_per_degree", *grid_indices], aggregations, sales.rows
    )


def sales_hot_spots(
    spark: SparkSession,
    tables: Tables,
    radius_m: float = 150.0,
    min_neighbours: int = 10,
) -> DataFrame:
    """Find sales hot spots with density-based clustering (DBSCAN), ignoring postal and city boundaries.

    A sale with at least ``min_neighbours`` sales within ``radius_m`` is a core point. Core points within that
    radius of each other form a hot spot, and border points join the hot spot with the smallest id in range.
    """
    sales = get_geolocated_home_sales(load_table(spark, tables, "sold_history"))
    return density_clusters(sales, radius_m, min_neighbours).withColumnRenamed(
        "cluster", "hot_spot_id"
    )


def comparable_sales(spark: SparkSession, tables: Tables) -> DataFrame:
    """For each geolocated sale, find the five nearest comparable homes sold in the preceding 180 days.

    A comparable has the same subtype, a living area within 25% of the sale's, and is at most 1 km away.
    """
    sales = get_geolocated_home_sales(
        load_table(spark, tables, "sold_history"),
        "subtype",
        "closedate",
        "price",
        "area",
    )
    return nearest_comparables(sales.withColumn("price_per_sqft", price_per_sqft()))
