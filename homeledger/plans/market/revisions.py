"""Track revisions to monthly metrics caused by late-arriving data and corrections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.functions import months
from homeledger.operators.homes import get_sale_versions
from homeledger.operators.joins import join_lookup
from homeledger.operators.quantiles import median, summarize
from homeledger.operators.versions import latest
from homeledger.runtime import checkpoint
from homeledger.sources.tables import Tables, load_table

_REVISION_KEY = ["year_month", "pulled"]


def _month_end_snapshots(sold_df: DataFrame) -> DataFrame:
    """Return each listing's latest version per pull month, valid from ``pulled`` to ``until`` (exclusive).

    ``year_month`` is set only for home sales. Each listing has at most one row per month.
    """
    versions_df = get_sale_versions(
        sold_df, "price", year_month=months.year_month("closedate")
    )
    with_pull_month_df = versions_df.withColumn(
        "pulled", months.month_number(months.to_utc_date("pulled_at"))
    )
    listing_window = Window.partitionBy("listingkey").orderBy("pulled")
    return latest(with_pull_month_df, ["listingkey", "pulled"]).select(
        *_REVISION_KEY,
        "price",
        F.lead("pulled").over(listing_window).alias("until"),
        F.lag("year_month").over(listing_window).alias("month_before"),
        F.lag("price").over(listing_window).alias("price_before"),
    )


def _summarize_changes(snapshots_df: DataFrame) -> DataFrame:
    """Count added, removed and repriced sales per closing month and pull month."""
    events_sql = """
        stack(
            3,
            'added', nullif(year_month, month_before),
            'removed', nullif(month_before, year_month),
            'repriced', if(year_month = month_before AND price != price_before, year_month, NULL)
        ) AS (change, year_month)
    """
    counts = (
        F.count_if(F.col("change") == name).alias(f"{name}_sales")
        for name in ("added", "removed", "repriced")
    )
    return (
        snapshots_df.selectExpr("pulled", events_sql)
        .filter("year_month IS NOT NULL")
        .groupBy(*_REVISION_KEY)
        .agg(*counts)
    )


def market_revisions(spark: SparkSession, tables: Tables) -> DataFrame:
    """Restate each closing month's sales metrics as of the end of every pull month that changed them.

    To reproduce an earlier month-end report, take each closing month's latest row up to that
    ``pull_month``. Versions superseded within the same pull month are ignored.
    """
    snapshots = checkpoint(
        _month_end_snapshots(load_table(spark, tables, "sold_history"))
    )
    changes_df = checkpoint(_summarize_changes(snapshots.frame)).frame
    restatements_df = changes_df.groupBy("year_month").agg(
        F.collect_list("pulled").alias("restated")
    )
    sales_df = join_lookup(
        snapshots.frame.filter("year_month IS NOT NULL"),
        restatements_df,
        ["year_month"],
        "inner",
    )
    as_of_sql = "explode(filter(restated, month -> month >= pulled AND (until IS NULL OR month < until))) AS pulled"
    measures = {
        "sale_count": F.count("*"),
        "volume": F.sum("price"),
        "median_price": median("price"),
    }
    metrics_df = summarize(
        sales_df.selectExpr("year_month", as_of_sql, "price"),
        _REVISION_KEY,
        measures,
        snapshots.rows,
    )
    pull_month = months.year_month(months.month_start_date("pulled")).alias(
        "pull_month"
    )
    restated_df = changes_df.join(metrics_df, _REVISION_KEY, "left").fillna(
        {"sale_count": 0}
    )
    return restated_df.select(
        "year_month", pull_month, *changes_df.columns[2:], *measures
    )
