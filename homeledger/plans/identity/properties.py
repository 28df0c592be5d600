"""Entity resolution for physical properties."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.operators.columns import union_by_name
from homeledger.operators.components import add_component_labels, link_sharers
from homeledger.operators.homes import has_valid_coordinates, get_latest_records
from homeledger.operators.joins import join_lookup
from homeledger.runtime import checkpoint, run_concurrently
from homeledger.sources.tables import Tables, load_table

LOCATION_AREA_KEY = ["latitude", "longitude", "area"]


def property_identity(spark: SparkSession, tables: Tables) -> DataFrame:
    """Group listing keys by property and assign each group's smallest key as its ``property_id``.

    Listings match on address, or on valid coordinates and living area. Matches are transitive, so a listing
    with a misspelled address can still match on coordinates, and one with missing coordinates on address.
    """
    histories = (
        load_table(spark, tables, name) for name in schema.HISTORY_TABLES.values()
    )
    records = checkpoint(
        union_by_name(
            get_latest_records(history, "address", *LOCATION_AREA_KEY)
            for history in histories
        )
    ).frame
    address_edges, location_edges = run_concurrently(
        spark,
        partial(link_sharers, records, "listingkey", ["address"]),
        partial(
            link_sharers,
            records.filter(has_valid_coordinates()),
            "listingkey",
            LOCATION_AREA_KEY,
        ),
    )
    edges = address_edges.union(location_edges)
    resolved = checkpoint(
        add_component_labels(
            records.select("listingkey").distinct(), "listingkey", edges, "property_id"
        )
    ).frame
    listing_counts = resolved.groupBy("property_id").agg(
        F.count("*").alias("property_listings")
    )
    return join_lookup(
        resolved, listing_counts.filter("property_listings > 1"), ["property_id"]
    ).fillna({"property_listings": 1})
