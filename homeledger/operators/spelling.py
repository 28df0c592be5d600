"""Fuzzy matching of strings within edit distance 1, without pairwise comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.operators.components import link_sharers
from homeledger.runtime import checkpoint


def link_by_single_edit(df: DataFrame, node_col: str, text_col: str) -> DataFrame:
    """Return edges ``a``-``b`` connecting nodes whose strings differ by one insertion, deletion or substitution.

    Two strings match if and only if they consist of the same prefix and suffix with at most one character
    in between. All such splits are generated for each string, and nodes that share a split are linked.
    A split is keyed by a 128-bit hash of its characters and their offsets from the start (prefix) or end
    (suffix), computed with a running XOR in time linear in the string length. ``node_col`` must be unique.
    """
    chars = df.selectExpr(
        node_col,
        f"length({text_col}) AS size",
        f"posexplode(array_append(split({text_col}, ''), '')) AS (place, letter)",
    )
    prefix_window = (
        Window.partitionBy(node_col)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    suffix_window = Window.partitionBy(node_col).orderBy(F.desc("place"))

    def hash_split(seed: int, gap: int) -> Column:
        prefix_hash = F.bit_xor(F.xxhash64(F.lit(seed), "letter", "place")).over(
            prefix_window
        )
        suffix_char_hash = F.xxhash64(
            F.lit(seed), "letter", F.col("place") - F.col("size") - 1
        )
        suffix_hash = F.bit_xor(suffix_char_hash).over(
            suffix_window.rowsBetween(Window.unboundedPreceding, -gap)
        )
        return (
            F.coalesce(prefix_hash, F.lit(0))
            .bitwiseXOR(suffix_hash)
            .alias(f"hash_{seed}")
        )

    split_hashes = F.array(
        *(F.struct(hash_split(1, gap), hash_split(2, gap)) for gap in (0, 1))
    )
    splits = chars.select(node_col, split_hashes.alias("splits")).select(
        node_col, F.inline("splits")
    )
    return link_sharers(checkpoint(splits).frame, node_col, ["hash_1", "hash_2"])
