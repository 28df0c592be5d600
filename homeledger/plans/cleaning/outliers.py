"""Outlier removal, applied after cleaning."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.operators import quality
from homeledger.operators.joins import join_lookup, lookup_table
from homeledger.operators.quantiles import Quantile, summarize
from homeledger.plans.cleaning.sales import ROW_KEY, flag_history
from homeledger.runtime import (
    Checkpoint,
    checkpoint,
    resolve_output_folder,
    run_concurrently,
)
from homeledger.sinks.tables import write_table
from homeledger.sources.tables import Tables, load_table

OUTLIER_FLAGS = {
    "closeprice": "price_outlier",
    "livingarea": "area_outlier",
    "daysonmarket": "days_outlier",
}
IQR_MULTIPLIER = 1.5


def compute_iqr_fences(sales: Checkpoint) -> DataFrame:
    """Compute quartiles and IQR fences per property type, as one ``<field>_fences`` struct per checked field."""
    quartiles = {
        f"{name}_q{n}": Quantile(name, n / 4) for name in OUTLIER_FLAGS for n in (1, 3)
    }

    def build_fences_expr(name: str) -> str:
        q1, q3 = f"{name}_q1", f"{name}_q3"
        margin = f"{IQR_MULTIPLIER}D * ({q3} - {q1})"
        fields = f"{q1} AS q1, {q3} AS q3, {q1} - {margin} AS lower_fence, {q3} + {margin} AS upper_fence"
        return f"struct('{name}' AS column_name, {fields}) AS {name}_fences"

    quartiles_by_type = summarize(sales.frame, ["propertytype"], quartiles, sales.rows)
    return quartiles_by_type.selectExpr(
        "propertytype", *map(build_fences_expr, OUTLIER_FLAGS)
    )


def iqr_outlier_filter(
    spark: SparkSession, tables: Tables, output_dir: str | None = None
) -> DataFrame:
    """Flag analysis-ready sales whose price, area or days on market fall outside the IQR fences.

    Fences are computed per property type, so that rents are not compared with sale prices, and are
    written to ``outlier_fences``. Rows within all fences are written to ``sales_without_outliers``.
    """
    folder = resolve_output_folder(spark, output_dir, "outliers")
    flagged = flag_history(
        load_table(spark, tables, "sold_history"),
        *schema.LINEAGE_COLUMNS,
        *schema.CORE_COLUMNS,
    )
    sales = checkpoint(
        quality.analysis_ready(flagged).drop(*quality.flag_columns(flagged))
    )
    fences = lookup_table(compute_iqr_fences(sales))
    fence_columns = fences.frame.columns[1:]

    outlier_exprs = {
        flag: F.expr(
            f"{name} < {name}_fences.lower_fence OR {name} > {name}_fences.upper_fence"
        )
        for name, flag in OUTLIER_FLAGS.items()
    }
    screened = join_lookup(sales.frame, fences, ["propertytype"]).withColumns(
        outlier_exprs
    )
    screened = screened.withColumn(
        "kept", F.expr(f"NOT ({' OR '.join(outlier_exprs)})")
    )
    fence_rows = fences.frame.select("propertytype", F.inline(F.array(*fence_columns)))
    run_concurrently(
        spark,
        partial(
            write_table,
            screened.filter("kept").select(sales.frame.columns),
            f"{folder}/sales_without_outliers",
        ),
        partial(write_table, fence_rows, f"{folder}/outlier_fences"),
    )
    return screened.select(
        *ROW_KEY, "propertytype", *OUTLIER_FLAGS, *outlier_exprs, "kept"
    )
