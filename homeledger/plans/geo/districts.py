"""Sales by school district, assigned by district boundary rather than the agent-entered value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.homes import (
    get_home_sales,
    has_valid_coordinates,
    get_geolocated_home_sales,
    price_per_sqft,
)
from homeledger.operators.joins import join_lookup
from homeledger.operators.polygons import match_shapes
from homeledger.operators.quantiles import median, summarize
from homeledger.runtime import checkpoint
from homeledger.sources.tables import Tables, load_table

DISTRICT_LEVELS = ("Unified", "High", "Elementary")


def school_district_join(spark: SparkSession, tables: Tables) -> DataFrame:
    """Spatially join each geolocated sale to its district at each level, breaking ties by smallest id.

    Sales outside all district boundaries are retained with null district ids.
    """
    sales = get_geolocated_home_sales(load_table(spark, tables, "sold_history"))
    districts = load_table(spark, tables, "school_districts").select(
        "district_id", "district_level", "rings"
    )
    district_id_exprs = (
        F.expr(
            f"min(if(contained AND district_level = '{level}', district_id, NULL)) AS {level.lower()}_district_id"
        )
        for level in DISTRICT_LEVELS
    )
    matched = match_shapes(sales, districts)
    return matched.groupBy("listingkey").agg(
        *district_id_exprs, F.count_if("contained").alias("district_count")
    )


def school_district_prices(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare prices across all school districts, including those with no sales.

    A sale's premium is its price per square foot divided by the county median, which makes districts
    comparable across counties with different price levels.
    """
    sales = get_home_sales(
        load_table(spark, tables, "sold_history"),
        "county",
        "price",
        "area",
        "latitude",
        "longitude",
    )
    sales = checkpoint(sales.withColumn("price_per_sqft", price_per_sqft()))
    districts = load_table(spark, tables, "school_districts")

    county_medians = summarize(
        sales.frame, ["county"], {"county_level": median("price_per_sqft")}, sales.rows
    )
    geolocated = join_lookup(
        sales.frame.filter(has_valid_coordinates()), county_medians, ["county"]
    )
    district_sales = match_shapes(
        geolocated, districts.select("district_id", "rings")
    ).filter("contained")
    premium = F.try_divide("price_per_sqft", "county_level").alias("premium")
    district_sales = checkpoint(district_sales.select("district_id", "price", premium))

    aggregations = {
        "sale_count": F.count("*"),
        "median_price": median("price"),
        "median_premium": median("premium"),
    }
    district_prices = summarize(
        district_sales.frame, ["district_id"], aggregations, district_sales.rows
    )
    district_names = districts.select("district_id", "district_name")
    return district_names.join(district_prices, "district_id", "left").fillna(
        {"sale_count": 0}
    )
