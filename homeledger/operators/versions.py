"""Deduplication of versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.functions.quoting import identifier


def latest(
    df: DataFrame, keys: Sequence[str] = ("listingkey",), order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` (by default, the latest pull).

    Partial aggregation reduces each key's versions before the shuffle, however many there are.
    Every column of ``df`` is shuffled, so select only the required columns first.
    """
    order_by = order_by or schema.get_version_order_columns(df.columns)
    value_columns = [identifier(name) for name in df.columns if name not in keys]
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    deduplicated = df.groupBy(*keys).agg(
        F.expr(f"max_by(struct({', '.join(value_columns)}), {sort_key}) AS _row")
    )
    return deduplicated.selectExpr(
        *(name if name in keys else f"_row.{identifier(name)}" for name in df.columns)
    )
