"""Recover dates, text and coordinates that cleaning would otherwise discard."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.config import US_DATE
from homeledger.functions import cells, geo, text
from homeledger.operators import quality
from homeledger.operators.columns import field_name, unpivot_columns
from homeledger.operators.filters import filter_without_pushdown
from homeledger.operators.homes import has_valid_coordinates, get_latest_records
from homeledger.operators.normalize import coerce_dates
from homeledger.operators.quantiles import median, summarize
from homeledger.runtime import checkpoint, resolve_output_folder, repartition_if_needed
from homeledger.sinks.tables import write_table
from homeledger.sources.tables import Tables, load_table

MIN_POINTS_FOR_CENTRE = 3
MAX_DISTANCE_FROM_CENTRE_M = 25_000


def recover_lost_dates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find sold rows with ``M/d/yyyy`` dates and report whether parsing those dates makes them analysis-ready.

    To accept both formats during cleaning, add this fallback format to ``CleaningConfig.date_formats``.
    """
    sold = load_table(spark, tables, "sold_history")
    candidates = sold.filter(
        " OR ".join(f"contains({name}, '/')" for name in schema.DATE_FIELDS)
    )
    fallback_columns = {name: f"_second_{name}" for name in schema.DATE_FIELDS}
    recovered_count = " + ".join(
        f"int({column} IS NOT NULL)" for column in fallback_columns.values()
    )
    reparsed = candidates.withColumns(
        {
            column: cells.date(name, [US_DATE])
            for name, column in fallback_columns.items()
        }
    )
    affected = filter_without_pushdown(
        reparsed.withColumn("recovered_fields", F.expr(recovered_count)),
        F.col("recovered_fields") > 0,
    )

    before = coerce_dates(quality.add_ready_flag(affected))
    after = before.withColumns(
        {name: F.coalesce(name, column) for name, column in fallback_columns.items()}
    )
    return after.select(
        "listingkey",
        "pulled_at",
        *schema.DATE_FIELDS,
        "recovered_fields",
        F.col("ready").alias("ready_before"),
        (~quality.any_flag(after, quality.BLOCKING_FLAGS)).alias("ready_after"),
    )


def repair_garbled_text(
    spark: SparkSession, tables: Tables, output_dir: str | None = None
) -> DataFrame:
    """Repair mojibake (UTF-8 read as Latin-1) in the sold history and return each distinct repair with its count.

    The history is written to ``repaired_history`` with the affected values decoded once and all others unchanged.
    """
    sold = load_table(spark, tables, "sold_history")
    fields = schema.get_text_fields(sold.columns)
    repaired = repartition_if_needed(sold).withColumns(
        {name: text.repair_mojibake(name) for name in fields}
    )
    write_table(
        repaired,
        f"{resolve_output_folder(spark, output_dir, 'repair-text')}/repaired_history",
    )

    garbled = unpivot_columns(sold, fields).filter(
        text.garbled_repair("value").isNotNull()
    )
    return (
        garbled.groupBy("field", "value")
        .count()
        .select(
            field_name(fields),
            F.col("value").alias("garbled_text"),
            text.garbled_repair("value").alias("repaired_text"),
            F.col("count").alias("cell_count"),
        )
    )


def repair_coordinates(spark: SparkSession, tables: Tables) -> DataFrame:
    """Keep each sale's latest coordinates if valid, else fix the longitude sign or impute the ZIP centroid.

    A ZIP centroid is the median of the valid coordinates in that ZIP code. Points far from it are flagged
    ``misplaced`` but left unchanged, since the ZIP code itself may be wrong.
    """
    sales = checkpoint(
        get_latest_records(
            load_table(spark, tables, "sold_history"), "zip", *quality.COORDINATES
        )
    )
    aggregates = {
        "points": F.count("*"),
        "centre_lat": median("latitude"),
        "centre_lon": median("longitude"),
    }
    zip_stats = summarize(
        sales.frame.filter(has_valid_coordinates() & F.col("zip").isNotNull()),
        ["zip"],
        aggregates,
        sales.rows,
    )
    # Safe to broadcast: five-digit ZIP codes allow at most 100,000 centroids.
    zip_centroids = F.broadcast(
        zip_stats.filter(F.col("points") >= MIN_POINTS_FOR_CENTRE)
    )

    def build_point(source: str, latitude: Column, longitude: Column) -> Column:
        return F.struct(
            F.lit(source).alias("coordinate_source"),
            latitude.alias("latitude"),
            longitude.alias("longitude"),
        )

    latitude = F.col("latitude")
    longitude = F.col("longitude")
    centroid = F.col("centre_lat"), F.col("centre_lon")
    resolved_point = (
        F.when(has_valid_coordinates(), build_point("given", latitude, longitude))
        .when(
            geo.is_in_region(latitude, -longitude),
            build_point("sign", latitude, -longitude),
        )
        .when(centroid[0].isNotNull(), build_point("zip", *centroid))
        .otherwise(build_point("none", *centroid))
    )
    repaired = sales.frame.join(zip_centroids, "zip", "left").withColumn(
        "point", resolved_point
    )
    distance = geo.distance_m(
        F.col("point.latitude"), F.col("point.longitude"), *centroid
    )
    is_misplaced = F.coalesce(distance > MAX_DISTANCE_FROM_CENTRE_M, F.lit(False))
    return repaired.select("listingkey", "point.*", is_misplaced.alias("misplaced"))
