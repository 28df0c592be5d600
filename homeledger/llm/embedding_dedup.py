"""Near-duplicate embedding detection using random-hyperplane LSH (Charikar, 2002) and exact cosine similarity.

Identical vectors are counted and deduplicated first. Each hash table buckets vectors by the signs of random
projections, and buckets are split into tiles. A 32-byte sketch of additional sign bits is shuffled to the tiles;
the full vector is joined in only where another sketch is close to its own. Cosines are computed per tile, and a
pair is counted in the first table where it collides. Each tile emits one row per matched vector, with its degree
and the smallest ID reachable in that tile, so large near-duplicate clusters are never expanded into all pairs.
"""

import itertools
import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.kernels.graphs import find_component_labels
from homeledger.llm.arrays import (
    split_at_offsets,
    flatten_to_bytes,
    sliced_udf,
    to_matrix,
)
from homeledger.llm.components import find_component_roots
from homeledger.llm.frames import ROW_KEY, aggregate_by_key, row_key, scratch_tables
from homeledger.llm.tiles import replicate_to_tiles
from homeledger.llm.vectors import is_finite
from homeledger.operators.joins import join_lookup
from homeledger.runtime import checkpoint

_TARGET_BUCKET_SIZE = 256
_MIN_HASH_BITS = 6
_HASH_BATCH_ELEMENTS = 1 << 19
_SKETCH_BITS = 256
# Fraction of the false-negative budget allocated to the sketch prefilter. The rest goes to the hash tables.
_SKETCH_MISS_FRACTION = 0.001
_BUCKET_KEYS = ["table", "code"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two so its largest absolute component is near 1. Cosines are unchanged."""
    matrix = to_matrix(vectors, np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _compute_sign_bits(
    matrix: np.ndarray, num_planes: int, seed: int | tuple[int, int]
) -> np.ndarray:
    """Return whether each row is on the positive side of each of ``num_planes`` random hyperplanes.

    Both operands are rounded to integers so that signs are deterministic across machines and batches.
    """
    normals = np.random.default_rng(seed).standard_normal((matrix.shape[1], num_planes))
    return np.rint(matrix * 2**20) @ np.rint(normals * 2**12) > 0


def _max_hamming_distance(flip_prob: float, miss_rate: float) -> int:
    """Return the Hamming distance exceeded with probability at most ``miss_rate``, given a per-bit ``flip_prob``."""
    bits = _SKETCH_BITS
    pmf = (
        math.comb(bits, k) * flip_prob**k * (1 - flip_prob) ** (bits - k)
        for k in range(bits, 0, -1)
    )
    return sum(tail_prob > miss_rate for tail_prob in itertools.accumulate(pmf))


@dataclass(frozen=True)
class Hyperplanes:
    """LSH with ``tables`` hash tables of ``bits`` hyperplanes each. Sketches match within Hamming distance ``flips``."""

    bits: int
    tables: int
    flips: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> Self:
        """Choose ``bits`` to limit random collisions, and ``tables`` and ``flips`` to meet ``recall`` at the threshold."""
        bits = max(_MIN_HASH_BITS, (num_vectors // _TARGET_BUCKET_SIZE).bit_length())
        flip_prob = math.acos(threshold) / math.pi
        miss_rate = 1 - recall
        tables = math.ceil(
            math.log(miss_rate * (1 - _SKETCH_MISS_FRACTION))
            / math.log(1 - (1 - flip_prob) ** bits)
        )
        return cls(
            bits,
            tables,
            _max_hamming_distance(flip_prob, miss_rate * _SKETCH_MISS_FRACTION),
            seed,
        )

    def codes(self, matrix: np.ndarray) -> np.ndarray:
        """Return the bucket code of each row in each hash table."""
        sign_bits = _compute_sign_bits(matrix, self.tables * self.bits, self.seed)
        return sign_bits.reshape(len(matrix), self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )

    def sketches(self, matrix: np.ndarray) -> pa.Array:
        """Return each row's packed sign bits, using hyperplanes independent of the hash tables."""
        packed = np.packbits(_compute_sign_bits(matrix, _SKETCH_BITS, (self.seed, 1)))
        return split_at_offsets(
            packed, np.arange(len(matrix) + 1) * _SKETCH_BITS // 8
        ).cast(pa.binary())

    def are_close(self, sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return a pairwise mask of the sketches whose vectors could meet the similarity threshold."""
        distances = np.zeros((len(sketches), len(sketches)), np.uint16)
        for word in (
            flatten_to_bytes(sketches)[0]
            .copy()
            .view(np.uint64)
            .reshape(len(sketches), -1)
            .T
        ):
            distances += np.bitwise_count(word[:, None] ^ word)
        return distances <= self.flips


def _prefilter_tile(tile: pa.Table, lsh: Hyperplanes) -> pa.Table:
    """Keep the rows whose sketch is close to another candidate's in this tile, and drop the sketch column."""
    blocks = tile["block"].to_numpy()
    is_diagonal = tile["low"][0] == tile["high"][0]
    pair_mask = (
        ~np.eye(len(tile), dtype=bool) if is_diagonal else blocks[:, None] != blocks
    )
    return tile.drop_columns("sketch").filter(
        (lsh.are_close(tile["sketch"]) & pair_mask).any(axis=1)
    )


def _find_tile_edges(tile: pa.Table, lsh: Hyperplanes, threshold: float) -> pa.Table:
    """Return each matched vector's degree and smallest reachable ID, using only the edges assigned to this tile."""
    tile = tile.sort_by([(name, "ascending") for name in ROW_KEY])
    table_index, low, high = (
        tile[name][0].as_py() for name in ("table", "low", "high")
    )
    ids, tags, blocks, copies = (
        tile[name].to_numpy() for name in (*ROW_KEY, "block", "copies")
    )
    matrix = _rescale_vectors(tile["embedding"])
    norms = np.linalg.norm(matrix, axis=1)
    cosines = matrix @ matrix.T
    cosines /= np.outer(norms, norms)
    src, dst = np.nonzero(cosines >= threshold)
    in_tile = (src < dst) & ((blocks[src] != blocks[dst]) | (low == high))
    src, dst = src[in_tile], dst[in_tile]
    if len(src):
        for prior_codes in lsh.codes(matrix).T[:table_index]:
            is_new = prior_codes[src] != prior_codes[dst]
            src, dst = src[is_new], dst[is_new]
    degrees = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    root_ids = ids[find_component_labels(len(ids), src, dst)]
    result = pa.table(
        {
            "row_id": ids,
            "row_tag": tags,
            "links": degrees.astype(np.int64),
            "reached": root_ids,
        }
    )
    return result.filter(degrees > 0)


def _find_candidate_members(
    distinct_df: DataFrame, lsh: Hyperplanes, block_rows: int
) -> DataFrame:
    """Return one row per vector and tile in which it may have a match, without shuffling the vectors."""

    def compute_hashes(vectors: pa.Array) -> pa.Array:
        matrix = _rescale_vectors(vectors)
        codes = pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * lsh.tables, lsh.codes(matrix).ravel()
        )
        return pa.StructArray.from_arrays(
            [codes, lsh.sketches(matrix)], ["codes", "sketch"]
        )

    hash_udf = sliced_udf(
        compute_hashes, "codes array<bigint>, sketch binary", _HASH_BATCH_ELEMENTS
    )
    hashed_df = distinct_df.select(
        *ROW_KEY, hash_udf(F.col("embedding")).alias("hashes")
    )
    members_df = hashed_df.select(
        *ROW_KEY,
        "hashes.sketch",
        F.posexplode_outer("hashes.codes").alias(*_BUCKET_KEYS)
    )
    oversized_df = (
        members_df.groupBy(*_BUCKET_KEYS)
        .agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
        .filter("blocks > 1")
    )
    sized_df = join_lookup(members_df, oversized_df, _BUCKET_KEYS).fillna({"blocks": 1})
    tiles_df = replicate_to_tiles(
        sized_df.withColumn("block", F.pmod("row_tag", "blocks")), F.col("blocks")
    ).drop("blocks")
    return tiles_df.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: _prefilter_tile(tile, lsh), tiles_df.drop("sketch").schema
    )


def _find_bucket_edges(
    distinct_df: DataFrame, lsh: Hyperplanes, threshold: float, block_rows: int
) -> DataFrame:
    grouped = (
        _find_candidate_members(distinct_df, lsh, block_rows)
        .join(distinct_df, ROW_KEY)
        .groupBy(*_TILE_KEYS)
    )
    return grouped.applyInArrow(
        lambda tile: _find_tile_edges(tile, lsh, threshold),
        "row_id bigint, row_tag bigint, links bigint, reached bigint",
    )


def find_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    block_rows: int = 768,
    seed: int = 0,
) -> DataFrame:
    """Cluster ``embeddings`` (``vec_id``, ``embedding``) into components connected by cosine similarity >= ``threshold``.

    Returns, for each row, ``vec_id``, ``n_links`` (the number of direct matches), ``component_id`` (the smallest
    reachable ID) and ``kept`` (whether that ID is its own). There are no false positives. A pair exactly at the
    threshold is found with probability ``recall``, closer pairs with higher probability, and identical vectors always.

    A row has no matches if its vector is null, zero or has a null or non-finite element. A row with a null ID
    has no matches and no component, and is kept. Shorter vectors are zero-padded. Duplicate rows match each
    other, and rows that share an ID share a component. Other columns are ignored, and empty input produces
    no rows. A task compares at most about ``2 * block_rows`` vectors at a time.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1.")
    vec_id = F.col("vec_id").cast("bigint")
    vector = F.col("embedding")
    is_valid = (
        vec_id.isNotNull() & is_finite(vector) & F.exists(vector, lambda x: x != 0)
    )
    input_df = embeddings.select(vec_id, F.when(is_valid, vector).alias("embedding"))
    deduped_df = (
        input_df.dropna()
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )

    with scratch_tables(embeddings.sparkSession) as scratch:
        distinct = scratch.save(
            deduped_df.select(*row_key("vec_id", "embedding"), "embedding", "copies")
        )
        keyed_df = scratch.save(
            input_df.join(distinct.frame, "embedding", "left").drop("embedding")
        ).frame
        lsh = Hyperplanes.sized_for(distinct.rows, threshold, recall, seed)
        matched_df = scratch.save(
            _find_bucket_edges(distinct.frame, lsh, threshold, block_rows)
        ).frame

        edges_df = (
            matched_df.select("row_id", "reached")
            .union(keyed_df.select("vec_id", "row_id"))
            .toDF("a", "b")
        )
        components_df = find_component_roots(edges_df, scratch).toDF(
            "vec_id", "component"
        )
        degrees_df = keyed_df.join(
            aggregate_by_key(matched_df, ROW_KEY, F.sum("links").alias("links")),
            ROW_KEY,
            "left",
        )
        result_df = degrees_df.join(components_df, "vec_id", "left").selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
            "component IS NULL AS kept",
        )
        return checkpoint(result_df).frame
