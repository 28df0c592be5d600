"""Lookup joins with size-based broadcasting and skew handling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from homeledger.functions.quoting import identifier
from homeledger.runtime import (
    Checkpoint,
    get_broadcast_threshold,
    checkpoint,
    get_max_task_rows,
)

SLOT_BYTES = 8


def _fixed_width(dtype: DataType) -> int | None:
    if isinstance(dtype, StructType):
        widths = [_fixed_width(field.dataType) for field in dtype]
        return None if None in widths else SLOT_BYTES + sum(widths)
    is_fixed = isinstance(dtype, AtomicType) and not isinstance(
        dtype, (StringType, BinaryType)
    )
    return SLOT_BYTES if is_fixed else None


def _estimate_bytes_sql(value: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if width := _fixed_width(dtype):
        return f"{width}L"
    if isinstance(dtype, StructType):
        size_sql = " + ".join(
            _estimate_bytes_sql(f"{value}.{identifier(field.name)}", field.dataType)
            for field in dtype
        )
    elif isinstance(dtype, ArrayType) and (width := _fixed_width(dtype.elementType)):
        size_sql = f"array_size({value}) * {width}L"
    else:
        size_sql = f"octet_length({value if isinstance(dtype, AtomicType) else f'to_json({value})'})"
    return f"{SLOT_BYTES}L + coalesce({size_sql}, 0)"


def lookup_table(frame: DataFrame, **measures: Column) -> Checkpoint:
    """Checkpoint a DataFrame and estimate its size, for use in one or more ``join_lookup`` calls."""
    row_bytes = " + ".join(
        _estimate_bytes_sql(identifier(field.name), field.dataType)
        for field in frame.schema
    )
    return checkpoint(frame, bytes=F.expr(f"coalesce(sum({row_bytes}), 0)"), **measures)


def broadcast_if_small(lookup: Checkpoint) -> DataFrame:
    """Hint a broadcast join if a ``lookup_table`` fits the broadcast threshold, otherwise a sort-merge join."""
    can_broadcast = lookup.measured["bytes"] <= get_broadcast_threshold(
        lookup.frame.sparkSession
    )
    return lookup.frame.hint("broadcast" if can_broadcast else "merge")


def find_skewed_keys(
    frame: DataFrame, keys: Sequence[str], largest: int | None = None
) -> Checkpoint | None:
    """Return the keys and ``group_rows`` of groups exceeding the per-task row limit, or None if there are none.

    ``largest`` is an upper bound on group size, such as the total row count. Counting is skipped if it fits the limit.
    """
    max_task_rows = get_max_task_rows(frame.sparkSession)
    if largest is not None and largest <= max_task_rows:
        return None
    group_sizes = frame.groupBy(*keys).agg(F.count("*").alias("group_rows"))
    skewed_keys = lookup_table(group_sizes.filter(F.col("group_rows") > max_task_rows))
    return skewed_keys if skewed_keys.rows else None


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_lookup(
    left: DataFrame,
    lookup: DataFrame | Checkpoint,
    keys: Sequence[str],
    how: str = "left",
    largest: int | None = None,
) -> DataFrame:
    """Join ``left`` to a lookup table with few rows per key, using null-safe equality.

    A small lookup is broadcast to avoid shuffling ``left``. Otherwise both sides are shuffled, and
    each skewed key in ``left`` is salted across as many tasks as needed. ``largest`` is an upper bound
    on rows per key (1 for unique keys); skew detection is skipped if it fits the per-task row limit.
    """
    right = lookup if isinstance(lookup, Checkpoint) else lookup_table(lookup)
    can_broadcast = right.measured["bytes"] <= get_broadcast_threshold(
        left.sparkSession
    )
    skewed_keys = None if can_broadcast else find_skewed_keys(left, keys, largest)
    if skewed_keys is None:
        return _null_safe_join(left, broadcast_if_small(right), keys, how)

    max_salt_sql = (
        f"int(group_rows div {get_max_task_rows(left.sparkSession)}) AS _last_salt"
    )
    salts = broadcast_if_small(skewed_keys).selectExpr(*keys, max_salt_sql)

    def add_salt(frame: DataFrame, salt_sql: str) -> DataFrame:
        return (
            _null_safe_join(frame, salts, keys, "left")
            .withColumn("_salt", F.expr(salt_sql))
            .drop("_last_salt")
        )

    salted_left = add_salt(left, "spark_partition_id() % (coalesce(_last_salt, 0) + 1)")
    salted_right = add_salt(
        right.frame, "explode(sequence(0, coalesce(_last_salt, 0)))"
    )
    return _null_safe_join(
        salted_left, salted_right.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def filter_by_incoming_keys(
    existing: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Return the existing rows whose non-null ``key`` appears in ``incoming``.

    The incoming key range is pushed down to the scan, so Parquet files outside it are skipped.
    """
    incoming_keys = lookup_table(
        incoming.select(key).distinct(), lowest=F.min(key), highest=F.max(key)
    )
    in_range = F.col(key).between(
        incoming_keys.measured["lowest"], incoming_keys.measured["highest"]
    )
    return join_lookup(existing.filter(in_range), incoming_keys, [key], "left_semi")
