"""Data profiling reports. Each makes a single pass over the columns it needs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.functions import cells
from homeledger.functions.quoting import identifier, literal, literals
from homeledger.operators.columns import field_name, unpivot_columns, union_by_name
from homeledger.operators.normalize import coerce_numeric
from homeledger.operators.ordering import add_row_numbers
from homeledger.operators.quantiles import Quantile, summarize
from homeledger.runtime import checkpoint

SUMMARY_FIELDS = ("closeprice", "livingarea", "daysonmarket")
PERCENTILE_RANKS = (1, 5, 25, 50, 75, 95, 99)


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row count and data field count."""
    field_count = F.lit(len(schema.get_data_fields(df.columns)))
    return df.agg(F.count("*").alias("row_count"), field_count.alias("field_count"))


def filter_row_counts(tables: Mapping[str, DataFrame], condition: Column) -> DataFrame:
    """Return each table's row count before and after filtering by ``condition``."""
    count_aggs = F.count("*").alias("unfiltered_rows"), F.count_if(condition).alias(
        "filtered_rows"
    )
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), *count_aggs)
        for name, df in tables.items()
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count each distinct value in a column, including missing values, and rank by descending frequency."""
    counts = df.groupBy(cells.cell(column).alias(column)).agg(
        F.count("*").alias("row_count")
    )
    sort_order = [F.desc("row_count"), F.asc_nulls_last(column)]
    return add_row_numbers(checkpoint(counts), sort_order, "report_position").select(
        F.col("report_position").cast("int"), column, "row_count"
    )


def build_count_aggregates(
    df: DataFrame, columns: Sequence[str], raw: bool = False
) -> list[Column]:
    """Build the aggregates for ``count_values``: ``entries`` (non-missing counts per column) and ``row_count``."""
    dtypes = dict(df.dtypes)

    def build_entry_sql(name: str) -> str:
        column = identifier(name)
        exclude_tokens = raw and dtypes[name] == "string"
        count_sql = (
            f"count_if({column} NOT IN ({literals(cells.MISSING_TOKENS)}))"
            if exclude_tokens
            else f"count({column})"
        )
        return f"struct({literal(name)} AS column_name, {literal(dtypes[name])} AS dtype, {count_sql} AS value_count)"

    entry_type = "struct<column_name: string, dtype: string, value_count: bigint>"
    entries = F.expr(
        f"cast(array({', '.join(map(build_entry_sql, columns))}) AS array<{entry_type}>)"
    )
    return [entries.alias("entries"), F.count("*").alias("row_count")]


def count_values(
    df: DataFrame, columns: Sequence[str], raw: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``column_name``, ``dtype``, ``value_count`` and the group's ``row_count`` per group and column.

    If ``raw`` is true, missing-value tokens in string columns are excluded from ``value_count``.
    """
    return (
        df.groupBy(*by)
        .agg(*build_count_aggregates(df, columns, raw))
        .select(*by, F.inline("entries"), "row_count")
    )


def add_missing_stats(counts: DataFrame) -> DataFrame:
    """Add ``missing_count`` and ``missing_pct`` to the result of ``count_values``."""
    missing_count = F.col("row_count") - F.col("value_count")
    return counts.withColumns(
        {
            "missing_count": missing_count,
            "missing_pct": F.try_divide(missing_count, "row_count"),
        }
    )


def missing_report(df: DataFrame, threshold: float = 0.90) -> DataFrame:
    """Report missing values per field, flagging fields whose missing fraction is strictly above ``threshold``."""
    missing_stats = add_missing_stats(
        count_values(df, schema.get_data_fields(df.columns), raw=True)
    )
    is_sparse = F.coalesce(F.col("missing_pct") > threshold, F.lit(False))
    return missing_stats.select(
        "column_name",
        "missing_count",
        "missing_pct",
        is_sparse.alias(f"flag_gt_{threshold * 100:g}pct_missing"),
    )


def column_types_from_totals(totals: DataFrame) -> DataFrame:
    """Build the ``column_type_report`` from precomputed ``build_count_aggregates`` results."""
    counts = totals.select(F.inline("entries"))
    return counts.selectExpr(
        "column_name", "dtype AS dtype_after_cleaning", "value_count AS non_null_count"
    )


def column_type_report(df: DataFrame) -> DataFrame:
    """Report the data type and non-null count of each field in a typed table."""
    return column_types_from_totals(
        df.agg(*build_count_aggregates(df, schema.get_data_fields(df.columns)))
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each string field, and count its values by type.

    Inference follows a CSV reader without nullable integers: an integer column with missing values
    becomes ``double``, as does a column with no values at all.
    """
    string_cols = schema.get_data_fields(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )

    def matches_pattern(pattern: str) -> Column:
        return F.col("value").rlike(
            rf"^{cells.WHITESPACE_PATTERN}*+{pattern}{cells.WHITESPACE_PATTERN}*+\z"
        )

    value_type = (
        F.when(cells.cell("value").isNull(), "missing")
        .when(
            ~matches_pattern(cells.NUMBER_PATTERN),
            F.when(matches_pattern("(?i:true|false)"), "boolean").otherwise("other"),
        )
        .when(
            matches_pattern(cells.INTEGER_PATTERN) & cells.integer("value").isNotNull(),
            "integer",
        )
        .when(cells.number("value").isNotNull(), "number")
        .otherwise("other")
    )
    classified_df = unpivot_columns(df, string_cols).select(
        "field", value_type.alias("kind")
    )
    placeholder_df = df.sparkSession.range(0, len(string_cols), 1, 1).selectExpr(
        "int(id) AS field", "'' AS kind"
    )

    def count_types(*type_names: str) -> Column:
        return F.count_if(F.col("kind").isin(*type_names)).alias(
            f"{type_names[0]}_count"
        )

    counts = (
        classified_df.union(placeholder_df)
        .groupBy("field")
        .agg(
            count_types("missing"),
            count_types("integer"),
            count_types("number", "integer"),
            count_types("boolean"),
            count_types("other"),
        )
    )
    inferred_type_sql = """
        CASE
            WHEN other_count > 0 OR (number_count > 0 AND boolean_count > 0) THEN 'string'
            WHEN boolean_count > 0 THEN 'boolean'
            WHEN integer_count > 0 AND integer_count = number_count AND missing_count = 0 THEN 'bigint'
            ELSE 'double'
        END
    """
    return counts.select(
        field_name(string_cols),
        F.expr(inferred_type_sql).alias("inferred_type"),
        *counts.columns[1:],
    )


def numeric_summary(
    df: DataFrame,
    columns: Sequence[str] = SUMMARY_FIELDS,
    percentiles: Sequence[float] = PERCENTILE_RANKS,
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact percentiles.

    The result has one row per statistic and one column per field.
    """
    numeric_df = coerce_numeric(df.select(*columns), columns)
    checkpointed = checkpoint(numeric_df)
    statistics = {
        "count": F.count("value").cast("double"),
        "mean": F.avg("value"),
        "std": F.stddev_samp("value"),
        "min": F.min("value"),
        **{f"{rank:g}%": Quantile("value", rank / 100) for rank in percentiles},
        "max": F.max("value"),
    }
    field_stats = summarize(
        unpivot_columns(checkpointed.frame, columns),
        ["field"],
        statistics,
        checkpointed.rows,
    )

    def build_row_sql(statistic: str) -> str:
        default = "0" if statistic == "count" else "NULL"
        value_exprs = (
            f"coalesce(max(if(field = {index}, {identifier(statistic)}, NULL)), {default}) AS {identifier(name)}"
            for index, name in enumerate(columns)
        )
        return f"struct({literal(statistic)} AS statistic, {', '.join(value_exprs)})"

    pivoted_df = field_stats.agg(
        F.expr(f"array({', '.join(map(build_row_sql, statistics))})").alias("rows")
    )
    return pivoted_df.select(F.inline("rows"))
