"""Exact nearest-neighbour search for comparable sales, without a pairwise self-join of nearby sales.

Sales are range-partitioned along a Z-order curve into blocks of equal size, regardless of spatial
skew. Each sale is first matched within its own block. Those matches bound its search radius, so it
is replicated only to the few other blocks that could contain a better match.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from homeledger.functions import geo
from homeledger.kernels.nearest import ComparableCriteria, add_matches
from homeledger.operators.joins import join_lookup, find_skewed_keys, lookup_table
from homeledger.operators.ordering import assign_range_blocks
from homeledger.runtime import Checkpoint, checkpoint, get_max_task_rows

MIN_BLOCK_ROWS = 20_000

_SALE_SCHEMA = (
    "listingkey bigint, subtype string, day int, area double, price_per_sqft double"
)
_LOCATION_SCHEMA = (
    "latitude double, longitude double, x double, y double, z double, reach_m int"
)
_MATCHES_SCHEMA = "matches array<struct<distance_m: int, day: int, listingkey: bigint, price_per_sqft: double>>"
_RANGE_COLUMNS = ("x", "y", "z", "day", "area")
_DUPLICATE_KEYS = ("subtype", "latitude", "longitude", "day", "area")


def _z_order_index() -> Column:
    """Compute a point's Z-order index at about 1 m resolution. Parsing bits as base 4 spaces them for interleaving."""
    row = "floor((latitude + 90) * 1e5)"
    column = "floor((longitude + 180) * 1e5)"
    return F.expr(
        f"2 * bigint(conv(bin({row}), 4, 10)) + bigint(conv(bin({column}), 4, 10))"
    )


def _search_own_blocks(blocks: DataFrame, criteria: ComparableCriteria) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if block := list(batches):
            sales = pa.Table.from_batches(block)
            yield from add_matches(sales, sales, criteria).to_batches()

    return blocks.mapInArrow(
        search_partition,
        f"{_SALE_SCHEMA}, {_LOCATION_SCHEMA}, block int, {_MATCHES_SCHEMA}",
    )


def _replicate_to_nearby_blocks(
    local_results: DataFrame, criteria: ComparableCriteria
) -> DataFrame:
    """Replicate each sale to every other ``block`` that could contain a better match."""
    lat_step, lon_step = geo.metres_to_degree_spans(2 * (criteria.within_m + 1))
    grid = {
        "grid_row": f"latitude / {lat_step}D",
        "grid_column": f"longitude / {lon_step}D",
    }
    extents = (
        local_results.withColumns(
            {name: F.expr(f"floor({coord})") for name, coord in grid.items()}
        )
        .groupBy("subtype", *grid, F.col("block").alias("host"))
        .agg(
            *(
                F.expr(f"{bound}({name}) AS {bound}_{name}")
                for name in _RANGE_COLUMNS
                for bound in ("min", "max")
            )
        )
    )

    kth_match = f"get(matches, {criteria.count - 1})"
    bounds = {
        "reach_m": f"coalesce({kth_match}.distance_m, {criteria.within_m})",
        "worst_day": f"{kth_match}.day",
    }
    queries = local_results.withColumns(
        {name: F.expr(bound) for name, bound in bounds.items()}
    ).drop("matches")
    radius_in_cells = f"(reach_m + 1) / {2 * (criteria.within_m + 1)}D"
    for name, coord in grid.items():
        cell_range = f"sequence(floor({coord} - {radius_in_cells}), floor({coord} + {radius_in_cells}))"
        queries = queries.withColumn(name, F.explode(F.expr(cell_range)))

    distance_sq = " + ".join(
        f"pow(greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0), 2)"
        for axis in "xyz"
    )
    min_distance_m = f"floor(sqrt({distance_sq}) + 0.499)"
    candidate_filter = f"""
        host != block
        AND min_day < day AND max_day >= day - {criteria.within_days}
        AND min_area <= area * {criteria.largest_area}D AND max_area >= area * {criteria.smallest_area}D
        AND ({min_distance_m} < reach_m OR {min_distance_m} = reach_m AND coalesce(max_day >= worst_day, true))
    """
    routed = join_lookup(queries, extents, ["subtype", *grid], "inner").filter(
        candidate_filter
    )
    return (
        routed.withColumn("block", F.col("host"))
        .select(local_results.drop("matches").columns)
        .distinct()
    )


def _search_other_blocks(
    local_results: DataFrame, criteria: ComparableCriteria
) -> DataFrame:
    """Run the cross-block search. Blocks with too many queries are replicated and their queries salted."""
    routed = checkpoint(_replicate_to_nearby_blocks(local_results, criteria)).frame
    salt_count = F.ceil(
        F.count("*") / get_max_task_rows(local_results.sparkSession)
    ).cast("int")
    salts = lookup_table(routed.groupBy("block").agg(salt_count.alias("copy")))
    queries = join_lookup(routed, salts, ["block"], "inner").withColumn(
        "copy", F.expr("pmod(hash(listingkey), copy)")
    )
    candidates = join_lookup(local_results.drop("matches"), salts, ["block"], "inner")
    candidates = candidates.withColumn(
        "copy", F.expr("explode(sequence(0, copy - 1))")
    ).toDF(*queries.columns)

    def group_by_replica(sales: DataFrame) -> GroupedData:
        # Over-partition so that two groups rarely hash to the same task.
        return sales.repartition(4 * salts.rows + 1, "block", "copy").groupBy(
            "block", "copy"
        )

    def search_group(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return add_matches(query_table, candidate_table, criteria)

    output_schema = (
        f"{_SALE_SCHEMA}, {_LOCATION_SCHEMA}, block int, copy int, {_MATCHES_SCHEMA}"
    )
    return (
        group_by_replica(queries)
        .cogroup(group_by_replica(candidates))
        .applyInArrow(search_group, output_schema)
    )


def _rank_matches(sales: Checkpoint, criteria: ComparableCriteria) -> DataFrame:
    spark = sales.frame.sparkSession
    block_count = max(
        math.ceil(sales.rows / get_max_task_rows(spark)),
        min(spark.sparkContext.defaultParallelism, sales.rows // MIN_BLOCK_ROWS),
    )
    blocks = assign_range_blocks(
        sales.frame, ["subtype", "curve", "day", "listingkey"], block_count
    ).drop("curve")
    results = _search_own_blocks(blocks, criteria)
    if block_count > 1:
        results = checkpoint(results).frame
        results = results.union(_search_other_blocks(results, criteria).drop("copy"))

    match = F.inline("matches").alias(
        "distance_m", "day", "comp_listingkey", "comp_price_per_sqft"
    )
    matches = results.select("listingkey", match)
    window = Window.partitionBy("listingkey").orderBy(
        "distance_m", F.desc("day"), "comp_listingkey"
    )
    top_k = matches.withColumn("comp_rank", F.row_number().over(window)).filter(
        F.col("comp_rank") <= criteria.count
    )
    return top_k.selectExpr(
        "listingkey",
        "comp_rank",
        "comp_listingkey",
        "distance_m",
        "date_from_unix_date(day) AS comp_closedate",
        "comp_price_per_sqft",
    )


def nearest_comparables(
    sales: DataFrame, criteria: ComparableCriteria = ComparableCriteria()
) -> DataFrame:
    """Return one row per sale and comparable, ranked by distance in whole metres, latest close date, then lowest key.

    ``sales`` must have a unique ``listingkey``, plus ``subtype``, ``closedate``, ``area``, ``price_per_sqft``
    and coordinates within the region. Sales with identical search attributes have the same comparables,
    and only the first ``criteria.count`` of them can be comparables of another sale. If any location is
    skewed, the search therefore runs on that subset and the results are joined back to all duplicates.
    """
    projected = sales.selectExpr(
        "listingkey",
        "subtype",
        "unix_date(closedate) AS day",
        "area",
        "price_per_sqft",
        "latitude",
        "longitude",
    )
    spatial_columns = {
        **geo.to_cartesian(),
        "reach_m": F.lit(criteria.within_m),
        "curve": _z_order_index(),
    }
    indexed = checkpoint(projected.withColumns(spatial_columns))
    if find_skewed_keys(indexed.frame, ["latitude", "longitude"], indexed.rows) is None:
        return _rank_matches(indexed, criteria)

    duplicate_rank = F.row_number().over(
        Window.partitionBy(*_DUPLICATE_KEYS).orderBy("listingkey")
    )
    pruned = checkpoint(
        indexed.frame.withColumn("twin", duplicate_rank)
        .filter(F.col("twin") <= criteria.count)
        .drop("twin")
    )
    representatives = pruned.frame.groupBy(*_DUPLICATE_KEYS).agg(
        F.min("listingkey").alias("listingkey")
    )
    matches = representatives.join(_rank_matches(pruned, criteria), "listingkey").drop(
        "listingkey"
    )
    return join_lookup(
        indexed.frame.select("listingkey", *_DUPLICATE_KEYS),
        matches,
        _DUPLICATE_KEYS,
        "inner",
    ).drop(*_DUPLICATE_KEYS)
