"""Listing change history, built from versions ordered by pull time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.functions import cells
from homeledger.operators.ordering import add_sequence_columns
from homeledger.runtime import checkpoint

VERSION_KEY = ["listingkey", "pulled_at"]


def select_listing_states(listings: DataFrame) -> DataFrame:
    """Select each row's listing key, pull time, lowercase ``status`` and ``listprice``."""
    return listings.select(
        *VERSION_KEY,
        cells.status().alias("status"),
        cells.amount("listprice").alias("listprice")
    )


def build_status_periods(versions: DataFrame) -> DataFrame:
    """Collapse deduplicated versions into periods of unchanged status and price (SCD Type 2).

    A period is valid until the next one starts. Each listing's last period has a null ``valid_to``.
    """
    states = checkpoint(
        versions.select(*VERSION_KEY, F.struct("status", "listprice").alias("state"))
    )
    changes = add_sequence_columns(states, ["listingkey"], "pulled_at", "state").filter(
        "NOT state <=> previous"
    )
    period_starts = checkpoint(
        changes.selectExpr(
            *VERSION_KEY, "state", "struct(pulled_at, rows_from_here) AS start"
        )
    )
    return add_sequence_columns(
        period_starts, ["listingkey"], "pulled_at", "start"
    ).selectExpr(
        "listingkey",
        "pulled_at AS valid_from",
        "following.pulled_at AS valid_to",
        "state.status",
        "state.listprice",
        "start.rows_from_here - coalesce(following.rows_from_here, 0) AS versions",
    )


def summarize_current_states(versions: DataFrame) -> DataFrame:
    """Summarize deduplicated versions per listing: first and last seen times, latest state and price cuts.

    Versions without a positive price are skipped when prices are compared.
    """
    checkpointed = checkpoint(
        versions.withColumn("priced", F.expr("coalesce(listprice > 0, false)"))
    )
    sequenced = add_sequence_columns(
        checkpointed, ["listingkey", "priced"], "pulled_at", "listprice"
    )
    return sequenced.groupBy("listingkey").agg(
        F.count("*").alias("versions"),
        F.min("pulled_at").alias("first_seen"),
        F.max("pulled_at").alias("last_seen"),
        F.max_by("status", "pulled_at").alias("status"),
        F.max_by("listprice", "pulled_at").alias("listprice"),
        F.expr("min_by(listprice, if(priced, pulled_at, NULL)) AS first_price"),
        F.expr("count_if(priced AND listprice < previous) AS price_cuts"),
    )
