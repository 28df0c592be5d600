"""Data quality reports on flagged sales. All counts are taken before any rows are filtered out.

Every report is derived from the single ``flag_totals`` row, so a job can build them all in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.functions.quoting import identifier, literal
from homeledger.operators import quality

GEO_CHECKS = (*quality.COORDINATE_FLAGS, "invalid_coordinates_flag")


def _flag_entries(flags: Sequence[str]) -> Column:
    entries = (
        f"struct({literal(flag)} AS flag, count_if({identifier(flag)}) AS true_count)"
        for flag in flags
    )
    return F.expr(f"array({', '.join(entries)})")


def flag_totals(flagged: DataFrame) -> list[Column]:
    """Return the aggregate expressions the reports need in addition to ``row_count``."""
    return [
        _flag_entries(quality.flag_columns(flagged)).alias("flags"),
        _flag_entries(GEO_CHECKS).alias("geo_checks"),
        F.count_if(quality.is_analysis_ready()).alias("ready_rows"),
        F.count_if(quality.is_analysis_ready() & quality.has_valid_coordinates()).alias(
            "geo_valid_rows"
        ),
    ]


def _aggregate_flag_totals(flagged: DataFrame) -> DataFrame:
    return flagged.agg(F.count("*").alias("row_count"), *flag_totals(flagged))


def _explode_flag_entries(totals: DataFrame, entries: Column) -> DataFrame:
    return totals.select(
        "row_count", F.posexplode(entries).alias("index", "entry")
    ).selectExpr(
        "entry.flag",
        "entry.true_count",
        "try_divide(entry.true_count, row_count) AS true_pct",
        "index + 1 AS report_position",
        "row_count",
    )


def _sort_by_count_desc(entries_col: str) -> Column:
    with_sort_key = F.transform(
        entries_col, lambda entry: F.struct(-entry.true_count, entry.alias("entry"))
    )
    return F.sort_array(with_sort_key).entry


def format_flag_line(
    flag_col: str = "flag", count_col: str = "true_count", total_col: str = "row_count"
) -> Column:
    """Format a line like ``- invalid_living_area_flag: 1250 (6.25%)``, or null if there are no rows.

    The percentage is rounded half to even with integer arithmetic, so floating-point error cannot affect ties.
    """
    scaled = f"10000 * {count_col}"
    divisor = f"nullif({total_col}, 0)"
    quotient = f"({scaled} div {divisor})"
    twice_remainder = f"2 * ({scaled} % {divisor})"
    basis_points = f"({quotient} + int({twice_remainder} + {quotient} % 2 > {divisor}))"
    percent = f"{basis_points} div 100, '.', lpad({basis_points} % 100, 2, '0')"
    return F.expr(f"concat('- ', {flag_col}, ': ', {count_col}, ' (', {percent}, '%)')")


def flag_counts_from_totals(totals: DataFrame) -> DataFrame:
    """Build the ``flag_counts`` report from precomputed totals."""
    return (
        _explode_flag_entries(totals, _sort_by_count_desc("flags"))
        .withColumn("summary_line", format_flag_line())
        .drop("row_count")
    )


def flag_counts(flagged: DataFrame) -> DataFrame:
    """Return each flag's row count and summary line, ordered by count descending, then by name."""
    return flag_counts_from_totals(_aggregate_flag_totals(flagged))


def geo_quality_report_from_totals(totals: DataFrame) -> DataFrame:
    """Build the ``geo_quality_report`` from precomputed totals."""
    return _explode_flag_entries(totals, F.col("geo_checks")).selectExpr(
        "flag AS geo_check",
        "report_position",
        "true_count AS issue_count",
        "true_pct AS issue_pct",
    )


def geo_quality_report(flagged: DataFrame) -> DataFrame:
    """Count the rows that fail each coordinate check and those that fail at least one."""
    return geo_quality_report_from_totals(_aggregate_flag_totals(flagged))


def cleaning_summary(
    totals: DataFrame,
    input_columns: list[str],
    flagged_columns: list[str],
    dropped_columns: Sequence[str],
) -> DataFrame:
    """Return row and column counts before and after cleaning, as ``metric`` and ``metric_value``."""
    metrics = {
        "initial_rows": F.col("row_count"),
        "removed_rows": F.col("row_count") - F.col("ready_rows"),
        "cleaned_rows": F.col("ready_rows"),
        "geo_valid_rows": F.col("geo_valid_rows"),
        "initial_columns": F.lit(len(schema.get_data_fields(input_columns))),
        "dropped_columns": F.lit(len(dropped_columns)),
        "final_columns": F.lit(
            len(set(schema.get_data_fields(flagged_columns)) - set(dropped_columns))
        ),
    }
    entries = (
        F.struct(
            F.lit(name).alias("metric"), value.cast("bigint").alias("metric_value")
        )
        for name, value in metrics.items()
    )
    return totals.select(F.inline(F.array(*entries)))


def format_summary(summary: DataFrame, flag_report: DataFrame) -> str:
    """Format the cleaning summary and the flag report as human-readable text."""
    metric_lines = [
        f"{row.metric.replace('_', ' ').capitalize()}: {row.metric_value}"
        for row in summary.collect()
    ]
    flag_rows = sorted(flag_report.collect(), key=lambda row: row.report_position)
    flag_lines = [row.summary_line or f"- {row.flag}: 0" for row in flag_rows]
    return "\n".join(
        [
            "Sales cleaning summary",
            "",
            *metric_lines,
            "",
            "Flags, most frequent first:",
            *flag_lines,
        ]
    )
