"""Exact top-k inner product search, with one KD-tree per shard of vectors.

Query blocks are searched in rounds (waves) that cover an increasing number of shards. After each wave, a
query's k-th best score becomes a lower bound for the next, used to prune bounding boxes and to filter out
lower-scoring candidates before the shuffle.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.llm.arrays import get_lengths, to_matrix
from homeledger.llm.frames import ROW_KEY, row_key, scratch_tables, estimate_task_count
from homeledger.llm.kd_tree import NO_SCORE, KdTree, Leaders
from homeledger.llm.vectors import is_finite
from homeledger.runtime import checkpoint

_WAVE_GROWTH = 16
_TILES_PER_TASK = 4
_MATCH_COLUMNS = [*ROW_KEY, "vec_id", "score"]


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null unless all are finite and scores must fit 64 bits."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    return F.when(
        is_finite(vector) & (squared_norm_bound < 2.0**63),
        F.transform(scaled, lambda x: F.floor(x)),
    )


def _search_tile(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(shard):
        return pa.table({name: np.zeros(0, np.int64) for name in _MATCH_COLUMNS})
    dim = max(get_lengths(table["vector"]).max(initial=1) for table in (queries, shard))
    tree = KdTree(shard["row_id"].to_numpy(), to_matrix(shard["vector"], np.int64, dim))
    top_k = Leaders(queries["floor"].fill_null(NO_SCORE).to_numpy(), k)
    tree.search(
        queries["row_id"].to_numpy(), to_matrix(queries["vector"], np.int64, dim), top_k
    )
    query_idx, slot = np.nonzero(top_k.scores != NO_SCORE)
    keys = {name: queries[name].take(query_idx) for name in ROW_KEY}
    return pa.table(
        keys
        | {"vec_id": top_k.ids[query_idx, slot], "score": top_k.scores[query_idx, slot]}
    )


def _search_wave(
    queries: DataFrame,
    num_blocks: int,
    candidates: DataFrame,
    shard_range: range,
    k: int,
) -> DataFrame:
    """Search every shard in ``shard_range`` with every query block."""
    query_side = queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(shard_range[0]), F.lit(shard_range[-1])))
    )
    candidate_side = candidates.filter(
        F.col("shard").between(shard_range[0], shard_range[-1])
    )
    candidate_side = candidate_side.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    num_tasks = estimate_task_count(
        queries.sparkSession, num_blocks * len(shard_range), _TILES_PER_TASK
    )
    tile_keys = ["block", "shard"]
    query_side, candidate_side = (
        df.repartition(num_tasks, *tile_keys).groupBy(*tile_keys)
        for df in (query_side, candidate_side)
    )
    schema = ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
    return query_side.cogroup(candidate_side).applyInArrow(
        lambda block, shard: _search_tile(block, shard, k), schema
    )


def top_inner_products(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int = 5,
    scale: int = 256,
    shard_rows: int = 16_384,
    block_rows: int = 8192,
) -> DataFrame:
    """Find the exact top ``k`` rows of ``embeddings`` by inner product for each row of ``queries``.

    Both tables have ``vec_id`` and ``embedding``, and vectors are compared after applying ``quantize``.
    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id, and a query
    never matches its own id. If there are fewer than ``k`` candidates, all are returned.

    Rows are excluded if their id is null or ``quantize`` returns null. Shorter vectors are zero-padded.
    Duplicate candidates can occupy several ranks, while queries are deduplicated. Other columns are
    ignored, and an empty table produces no rows. A task holds one shard and one query block at a time.
    """

    def prepare_vectors(df: DataFrame) -> DataFrame:
        quantized_df = df.select(
            "vec_id",
            F.explode(F.array(quantize(F.col("embedding"), scale))).alias("vector"),
        )
        return quantized_df.dropna().select(*row_key("vec_id", "vector"), "vector")

    def assign_bucket(num_buckets: int) -> Column:
        return F.pmod("row_tag", F.lit(num_buckets)).cast("int")

    counts_df = prepare_vectors(embeddings).groupBy(*ROW_KEY, "vector").count()
    up_to_k_copies = F.explode(
        F.array_repeat("vector", F.least("count", F.lit(k)).cast("int"))
    ).alias("vector")
    rank = F.row_number().over(
        Window.partitionBy(*ROW_KEY).orderBy(F.desc("score"), "vec_id")
    )

    with scratch_tables(embeddings.sparkSession) as scratch:
        distinct_queries = scratch.save(prepare_vectors(queries).distinct())
        candidates = scratch.save(counts_df.select(*ROW_KEY, up_to_k_copies))
        num_blocks = max(1, math.ceil(distinct_queries.rows / block_rows))
        num_shards = max(1, math.ceil(candidates.rows / shard_rows))
        query_blocks_df = distinct_queries.frame.withColumn(
            "block", assign_bucket(num_blocks)
        )
        sharded_df = candidates.frame.withColumn("shard", assign_bucket(num_shards))

        top_k_df = distinct_queries.frame.limit(0).selectExpr(
            *ROW_KEY, "0L AS vec_id", "0L AS score", "0 AS rank"
        )
        shard_range = range(1)
        while shard_range:
            thresholds_df = top_k_df.filter(F.col("rank") == k).select(
                *ROW_KEY, F.col("score").alias("floor")
            )
            matches_df = _search_wave(
                query_blocks_df.join(thresholds_df, ROW_KEY, "left"),
                num_blocks,
                sharded_df,
                shard_range,
                k,
            )
            ranked_df = matches_df.unionByName(top_k_df.drop("rank")).withColumn(
                "rank", rank
            )
            top_k_df = scratch.save(ranked_df.filter(F.col("rank") <= k)).frame
            shard_range = range(
                shard_range.stop, min(num_shards, shard_range.stop * _WAVE_GROWTH)
            )
        return checkpoint(
            top_k_df.selectExpr("row_id AS query_id", "rank", "vec_id", "score")
        ).frame
