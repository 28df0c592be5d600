"""Near-duplicate detection by min-max hashing, with candidates verified against the full shingle sets.

1. Documents with identical sets are deduplicated, keeping only the smallest id for the later steps.
2. LSH banding assigns the distinct sets to buckets. Each set is compared with its buckets' representatives
   (smallest ids), which connects a cluster of near duplicates in time linear in its size.
3. Buckets that still span multiple components are searched exhaustively, in tiles, so no edge is missed.
   Members of a bucket's largest component are not compared with each other again.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.kernels.graphs import find_component_labels
from homeledger.llm.arrays import sliced_udf
from homeledger.llm.components import find_component_roots
from homeledger.llm.frames import (
    ROW_KEY,
    ScratchTables,
    aggregate_by_key,
    row_key,
    scratch_tables,
)
from homeledger.llm.shingles import (
    compute_band_keys,
    compute_min_max_signatures,
    pack_sets,
    compute_shingle_sets,
    find_similar_pairs_in_tile,
    are_pairs_similar,
    unpack_sets,
)
from homeledger.llm.tiles import replicate_to_tiles
from homeledger.llm.twins import DuplicateKeys
from homeledger.runtime import checkpoint

_SHINGLE_BATCH_BYTES = 1 << 20
_BLOCK_MEMBERS = 512


@dataclass(frozen=True)
class MinMaxSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` is missed with probability about ``(1 - s ** band_rows) ** bands``: by default
    5e-6 at 0.75 and 5e-8 at 0.8. ``block_shingles`` bounds memory usage per task.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4
    block_shingles: int = 1 << 19
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bands % 2:
            raise ValueError(
                "The bands must be even in number: half are of minima and half of maxima."
            )


def _compute_sketch(text: Column, settings: MinMaxSettings) -> Column:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(texts, settings.shingle_words)
        signatures = compute_min_max_signatures(
            shingles, offsets, settings.bands * settings.band_rows // 2, settings.seed
        )
        band_keys = compute_band_keys(signatures, settings.bands).ravel()
        digests = pa.array(
            map(xxhash.xxh3_128_digest, pack_sets(shingles, offsets).to_pylist()),
            pa.binary(),
        )
        buckets = pa.ListArray.from_arrays(
            np.arange(len(offsets)) * settings.bands, band_keys
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), digests, buckets], ["n_shingles", "digest", "buckets"]
        )

    return sliced_udf(
        sketch_batch,
        "n_shingles bigint, digest binary, buckets array<bigint>",
        _SHINGLE_BATCH_BYTES,
    )(text)


def _get_bucket_members(distinct_sketches: DataFrame) -> DataFrame:
    """Return one row per sketch and bucket, with the bucket's representative, excluding singleton buckets."""
    members = distinct_sketches.select(
        *ROW_KEY, "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets = aggregate_by_key(
        members,
        ["bucket"],
        F.min("row_id").alias("leader"),
        F.count("*").alias("members"),
    )
    return members.join(buckets.filter("members > 1"), "bucket")


def _build_shingle_sets(
    texts: DataFrame,
    duplicate_keys: DuplicateKeys,
    members: DataFrame,
    settings: MinMaxSettings,
) -> DataFrame:
    candidate_texts = duplicate_keys.one_each(
        texts.select(*ROW_KEY, "text"), members.select(*ROW_KEY).distinct()
    )
    shingle_udf = sliced_udf(
        lambda batch: pack_sets(*compute_shingle_sets(batch, settings.shingle_words)),
        "binary",
        _SHINGLE_BATCH_BYTES,
    )
    return candidate_texts.select(
        *ROW_KEY, shingle_udf(F.col("text")).alias("shingles")
    )


def _link_to_representatives(
    members: DataFrame, shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_similar(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        return pa.array(are_pairs_similar(left_sets, right_sets, threshold_percent))

    pairs = members.filter("row_id != leader").select(*ROW_KEY, "leader").distinct()
    pairs_with_sets = pairs.join(shingle_sets, ROW_KEY).join(
        shingle_sets.selectExpr("row_id AS leader", "shingles AS leading"), "leader"
    )
    return pairs_with_sets.filter(is_similar("shingles", "leading")).selectExpr(
        "row_id AS a", "leader AS b"
    )


def _find_unresolved_buckets(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return multi-component buckets with their largest component (``core``) and core and non-core block counts."""
    load = F.sum(F.greatest("n_shingles", F.lit(block_shingles // _BLOCK_MEMBERS)))
    component_loads = members.groupBy("bucket", "component").agg(load.alias("load"))
    buckets = aggregate_by_key(
        component_loads,
        ["bucket"],
        F.max(F.struct("load", "component"))["component"].alias("core"),
        F.ceil(F.max("load") / block_shingles).alias("core_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / block_shingles).alias("loose_blocks"),
    )
    return buckets.filter("loose_blocks > 0")


def _find_isolated_sets(shingle_sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Return the keys of sets with too many unshared shingles to be similar to any other set in ``shingle_sets``."""

    def unpack_to_lists(packed: pa.Array) -> pa.Array:
        shingles, offsets = unpack_sets(packed)
        return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))

    shingle = F.explode(
        sliced_udf(unpack_to_lists, "array<bigint>", _SHINGLE_BATCH_BYTES)(
            F.col("shingles")
        )
    ).alias("shingle")
    exploded = shingle_sets.withColumn("size", F.length("shingles") / 8).select(
        *ROW_KEY, "size", shingle
    )
    shingle_frequencies = exploded.groupBy("shingle").agg(
        F.count("*").alias("sets"), *(F.min(c).alias(c) for c in [*ROW_KEY, "size"])
    )
    unshared_counts = (
        shingle_frequencies.filter("sets = 1").groupBy(*ROW_KEY, "size").count()
    )
    return unshared_counts.filter(
        f"100 * (size - count) < {threshold_percent} * size"
    ).select(*ROW_KEY)


def _find_cross_component_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    settings: MinMaxSettings,
    scratch: ScratchTables,
) -> DataFrame:
    """Find edges between the components of ``members`` by searching their buckets exhaustively.

    A widely quoted passage creates skewed buckets that grow with the corpus. When a bucket exceeds one
    block, such documents are first pruned in linear time based on their unshared shingles.
    """

    def merge_components(tile: pa.Table) -> pa.Table:
        components, component_indices = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        left, right = find_similar_pairs_in_tile(tile["shingles"], settings.percent)
        roots = components[
            find_component_labels(
                len(components), component_indices[left], component_indices[right]
            )
        ]
        return pa.table({"a": components, "b": roots}).filter(components != roots)

    def join_unresolved_buckets(df: DataFrame) -> DataFrame:
        return df.join(_find_unresolved_buckets(df, settings.block_shingles), "bucket")

    candidates = scratch.save(
        join_unresolved_buckets(members), crowded=F.count_if(F.col("loose_blocks") > 1)
    )
    if candidates.measured["crowded"]:
        skewed_members = candidates.frame.filter("loose_blocks > 1")
        isolated_keys = _find_isolated_sets(
            shingle_sets.join(
                skewed_members.select(*ROW_KEY).distinct(), ROW_KEY, "left_semi"
            ),
            settings.percent,
        )
        remaining_members = skewed_members.join(
            isolated_keys, ROW_KEY, "left_anti"
        ).unionByName(candidates.frame.filter("loose_blocks = 1"))
        candidates = scratch.save(
            join_unresolved_buckets(
                scratch.save(remaining_members.select(*members.columns)).frame
            )
        )

    in_core = F.col("component") == F.col("core")
    row_hash = F.xxhash64(*ROW_KEY)
    non_core_blocks = F.col("loose_blocks")
    core_blocks = F.col("core_blocks")
    block = F.when(in_core, non_core_blocks + F.pmod(row_hash, core_blocks)).otherwise(
        F.pmod(row_hash, non_core_blocks)
    )
    tiles = replicate_to_tiles(
        candidates.frame.withColumn("block", block),
        F.when(in_core, non_core_blocks).otherwise(non_core_blocks + core_blocks),
    )
    # Each tile is searched as a whole, which also covers the pairs within each of its two blocks.
    tiles_with_sets = (
        tiles.filter("low < high")
        .select("bucket", "low", "high", *ROW_KEY, "component")
        .join(shingle_sets, ROW_KEY)
    )
    return tiles_with_sets.groupBy("bucket", "low", "high").applyInArrow(
        merge_components, "a bigint, b bigint"
    )


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Set ``component`` to the label for ``node_col``, falling back to the node id if it has no label."""
    labelled = df.join(labels.toDF(node_col, "label"), node_col, "left")
    return labelled.withColumn("component", F.coalesce("label", node_col)).drop("label")


def _label_documents(
    documents: DataFrame, settings: MinMaxSettings
) -> tuple[DataFrame, DuplicateKeys]:
    """Return each row's key, ``doc_id``, ``n_shingles`` and ``component``, along with the duplicate row keys."""
    texts = documents.select(
        *row_key("doc_id", "text"), F.col("doc_id").cast("bigint"), "text"
    )
    with scratch_tables(documents.sparkSession) as scratch:
        with_sketch = texts.select(
            *ROW_KEY, "doc_id", _compute_sketch(F.col("text"), settings).alias("sketch")
        )
        sketches = scratch.save(
            with_sketch.select(*ROW_KEY, "doc_id", "sketch.*")
        ).frame
        duplicate_keys = DuplicateKeys(sketches, ROW_KEY)
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        first_row = F.min(F.struct(*ROW_KEY, "n_shingles", "buckets")).alias("first")
        distinct_sketches = scratch.save(
            valid_sketches.groupBy("digest").agg(first_row).select("digest", "first.*")
        ).frame
        exact_match_edges = valid_sketches.selectExpr("digest", "row_id AS a").join(
            distinct_sketches.selectExpr("digest", "row_id AS b"), "digest"
        )

        members = scratch.save(_get_bucket_members(distinct_sketches)).frame
        shingle_sets = scratch.save(
            _build_shingle_sets(texts, duplicate_keys, members, settings)
        ).frame
        representative_edges = _link_to_representatives(
            members, shingle_sets, settings.percent
        )
        initial_roots = find_component_roots(
            representative_edges.unionByName(exact_match_edges.drop("digest")), scratch
        )
        candidate_members = _relabel(
            members.filter("members > 2").select("bucket", *ROW_KEY, "n_shingles"),
            "row_id",
            initial_roots,
        )
        merged_roots = find_component_roots(
            _find_cross_component_edges(
                candidate_members, shingle_sets, settings, scratch
            ),
            scratch,
        )

        labelled = _relabel(
            sketches.select(*ROW_KEY, "doc_id", "n_shingles"), "doc_id", initial_roots
        )
        return (
            checkpoint(_relabel(labelled, "component", merged_roots)).frame,
            duplicate_keys,
        )


def find_near_duplicates(
    documents: DataFrame, settings: MinMaxSettings = MinMaxSettings()
) -> DataFrame:
    """Cluster ``documents`` (``doc_id``, ``text``) into connected components by shingle set similarity.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    component) and ``kept`` (whether that is the row's own id). The similarity threshold is inclusive.
    Null texts and texts without words have no shingles and match nothing. Rows with the same id share a
    component. Rows with a null id match nothing, have a null component and are kept. Other columns are
    ignored, and empty input returns no rows.
    """
    labelled, _ = _label_documents(documents, settings)
    return labelled.selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinMaxSettings = MinMaxSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` component, preserving all columns.

    If multiple rows share that id, only one is kept. Rows with a null id are deduplicated by exact text.
    """
    labelled, duplicate_keys = _label_documents(documents, settings)
    representatives = labelled.filter("doc_id <=> component")
    null_id_key = F.when(F.col("doc_id").isNull(), F.col("row_tag"))
    keys_to_keep = (
        representatives.groupBy("row_id", null_id_key)
        .agg(F.min("row_tag").alias("row_tag"))
        .select(*ROW_KEY)
    )
    keyed_documents = documents.select(
        *row_key("doc_id", "text"), F.struct("*").alias("document")
    )
    return duplicate_keys.one_each(keyed_documents, keys_to_keep).select("document.*")
