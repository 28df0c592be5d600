"""Identify sparse and private columns to drop from the cleaned tiers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.config import DEFAULT_CONFIG, CleaningConfig
from homeledger.functions.quoting import identifier, literals
from homeledger.operators.normalize import normalize
from homeledger.operators.profile import add_missing_stats, build_count_aggregates
from homeledger.operators.quality import FLAG_SUFFIX

SPARSE_REASON = "more than {:.0%} missing and not a core field"
PRIVATE_REASON = "not needed for aggregate market analysis or privacy/metadata field"


def _unprotected_columns(columns: list[str], config: CleaningConfig) -> list[str]:
    fields = schema.get_data_fields(columns)
    return [
        name
        for name in fields
        if name not in config.protected and not name.endswith(FLAG_SUFFIX)
    ]


def _droppable_columns(columns: list[str], config: CleaningConfig) -> list[str]:
    unprotected = _unprotected_columns(columns, config)
    return [name for name in columns if name in unprotected or name in config.private]


def _column_name_in(names: Sequence[str]) -> Column:
    return F.expr(f"column_name IN ({literals(names)})" if names else "false")


def missing_value_aggregates(
    normalized_df: DataFrame, config: CleaningConfig = DEFAULT_CONFIG
) -> list[Column]:
    """Return the aggregate expressions needed to build a drop plan."""
    return build_count_aggregates(
        normalized_df, _droppable_columns(normalized_df.columns, config)
    )


def build_drop_plan(
    normalized_df: DataFrame, config: CleaningConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per column to drop, with ``column_name``, ``reason`` and ``missing_pct``.

    A column is dropped if it is too sparse and unprotected, or otherwise if it is private. Missing
    fractions are computed over all rows, before any filtering.
    """
    return build_drop_plan_from_totals(
        normalized_df.agg(*missing_value_aggregates(normalized_df, config)),
        normalized_df.columns,
        config,
    )


def build_drop_plan_from_totals(
    totals: DataFrame, columns: list[str], config: CleaningConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the drop plan for a table's ``columns`` from precomputed ``missing_value_aggregates`` results."""
    missing_stats = add_missing_stats(totals.select(F.inline("entries"), "row_count"))
    is_sparse = _column_name_in(_unprotected_columns(columns, config)) & (
        F.col("missing_pct") > config.sparse_share
    )
    reason = F.when(is_sparse, SPARSE_REASON.format(config.sparse_share))
    reason = reason.when(_column_name_in(config.private), PRIVATE_REASON)
    return missing_stats.select(
        "column_name", reason.alias("reason"), "missing_pct"
    ).filter("reason IS NOT NULL")


def build_drop_plan_from_raw(
    raw_df: DataFrame, config: CleaningConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the drop plan for a raw table, reading and normalizing only the droppable columns."""
    droppable_df = raw_df.select(
        *map(identifier, _droppable_columns(raw_df.columns, config))
    )
    return build_drop_plan(normalize(droppable_df, config), config)


def find_sparse_columns(
    normalized_df: DataFrame, config: CleaningConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the unprotected columns that exceed the sparsity threshold, with their ``missing_pct``."""
    return (
        build_drop_plan(normalized_df, config)
        .filter(F.col("reason") != PRIVATE_REASON)
        .drop("reason")
    )


def planned_columns(plan: DataFrame) -> list[str]:
    """Collect a drop plan's column names to the driver, where they are needed to determine the output schema."""
    return [row.column_name for row in plan.collect()]


def drop_planned_columns(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Drop the columns listed in a drop plan, ignoring any that are already absent."""
    return df.drop(*planned_columns(plan))
