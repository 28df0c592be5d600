"""Tiled pairwise comparison that keeps task size bounded for buckets of any size.

A bucket is hash-partitioned into blocks. A tile is a pair of blocks, ``low <= high``, and each pair of members
is compared in exactly one tile. Pairs are only materialized inside a tile's task, as matrix entries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def replicate_to_tiles(members_df: DataFrame, num_partner_blocks: Column) -> DataFrame:
    """Replicate each row to the tiles that its ``block`` forms with the first ``num_partner_blocks`` blocks."""
    replicated_df = members_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partner_blocks - 1))
    )
    tile_columns = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return replicated_df.withColumns(tile_columns).drop("partner")
