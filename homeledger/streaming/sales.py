"""Streaming jobs for sales cleaning, data quality monitoring and aggregation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.config import DEFAULT_CONFIG, CleaningConfig
from homeledger.functions import months
from homeledger.operators import exact_sums, quality
from homeledger.operators.enrich import enrich_with_rates
from homeledger.operators.homes import price_per_sqft, get_sale_versions
from homeledger.operators.normalize import PARSE_FAILED
from homeledger.operators.quality import RULE_FIELDS
from homeledger.operators.tiers import Tiers, derive_tiers, flag_sales
from homeledger.operators.timelines import VERSION_KEY
from homeledger.operators.versions import latest
from homeledger.runtime import resolve_output_folder, run_concurrently
from homeledger.sinks.commits import CommitLog
from homeledger.sources.rates import load_rate_series
from homeledger.streaming.runner import (
    for_each_batch,
    for_each_deduplicated_batch,
    for_each_key_history,
    stream_table,
)

ALERT_SHARE = 0.25
MARKET_KEY = ["county", "year_month"]


def stream_clean_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: CleaningConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Enrich and clean incoming sales, append them to ``streamed_tiers``, and return each row's highest tier.

    Redelivered rows are deduplicated; corrected versions are kept as separate rows. The cleaned tiers drop only
    private fields, because column sparsity varies between batches and the schema must stay stable.
    """
    output_path = resolve_output_folder(spark, output_dir, "stream-clean")
    flagged_log, analysis_ready_log, geo_valid_log = (
        CommitLog(spark, f"{output_path}/streamed_tiers/{name}")
        for name in Tiers._fields
    )

    def write_batch(sales_df: DataFrame, batch_id: int) -> None:
        enriched_df = enrich_with_rates(
            sales_df,
            load_rate_series(sales_df.sparkSession, data_dir),
            formats=config.date_formats,
        )
        tiers = derive_tiers(
            flagged_log.write(flag_sales(enriched_df, config), batch_id), config.private
        )
        run_concurrently(
            spark,
            partial(analysis_ready_log.write, tiers.analysis_ready, batch_id),
            partial(geo_valid_log.write, tiers.geo_valid, batch_id),
        )

    for_each_deduplicated_batch(
        spark,
        data_dir,
        "sold_history",
        VERSION_KEY,
        write_batch,
        f"{output_path}/progress/clean_sales",
    )
    tier = (
        F.when(~quality.is_analysis_ready(), "flagged")
        .when(quality.has_valid_coordinates(), "geo_valid")
        .otherwise("analysis_ready")
    )
    tiered_df = flagged_log.read_all().withColumn("tier", tier)
    return tiered_df.select(
        *VERSION_KEY,
        "tier",
        "closedate",
        "closeprice",
        "year_month",
        schema.RATE_COLUMN,
    )


def stream_quality_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``daily_quality`` with defect counts per UTC pull date, flagging days with over 25% of rows rejected."""
    output_path = resolve_output_folder(spark, output_dir, "stream-quality")
    snapshot_log = CommitLog(spark, f"{output_path}/daily_quality")
    sales_df = stream_table(spark, data_dir, "sold_history")
    flagged_df = flag_sales(
        sales_df.select(
            "pulled_at", *(name for name in RULE_FIELDS if name in sales_df.columns)
        )
    )
    daily_counts_df = flagged_df.groupBy(
        months.to_utc_date("pulled_at").alias("pull_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(~quality.is_analysis_ready()).alias("rejected_rows"),
        F.count_if(
            F.expr(" OR ".join(name + PARSE_FAILED for name in schema.DATE_FIELDS))
        ).alias("bad_date_rows"),
        F.count_if(~quality.has_valid_coordinates()).alias("unlocated_rows"),
    )
    rejection_rate = F.col("rejected_rows") / F.col("row_count")
    daily_quality_df = daily_counts_df.withColumns(
        {"rejected_pct": rejection_rate, "alert": rejection_rate > ALERT_SHARE}
    )
    for_each_batch(
        daily_quality_df,
        snapshot_log.write,
        f"{output_path}/progress/quality_alerts",
        "complete",
    )
    return snapshot_log.read_last()


def _build_sale_deltas(listings: DataFrame) -> DataFrame:
    """Retract the old sale (``sign`` -1) and add the new one (+1) for each listing whose latest version changed."""
    versions_df = listings.selectExpr(
        "array_max(known_before) AS old", "array_max(entries) AS new"
    )
    deltas_df = versions_df.filter("NOT old <=> new").selectExpr(
        "stack(2, -1, old, 1, new) AS (sign, version)"
    )
    return deltas_df.select("sign", "version.*").filter("is_home_sale")


def stream_monthly_market(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update ``monthly_market`` with sales aggregates per county and month.

    Corrections can update a sale, move it to another county or month, or cancel it. The state store tracks each
    listing's current sale. When a later version arrives, the old sale is subtracted from its market's sums and
    the new one is added, so earlier rows are never reread. The sums are exact, so an outlier price leaves no
    rounding error once it is corrected.
    """
    output_path = resolve_output_folder(spark, output_dir, "stream-market")
    totals_log = CommitLog(spark, f"{output_path}/monthly_market")
    measures = {
        "sales": F.lit(1.0),
        "price": F.col("price"),
        "price_per_sqft": price_per_sqft(),
    }
    output_metrics = {
        "sale_count": exact_sums.sum_as_double("sales").cast("bigint"),
        "volume": exact_sums.sum_as_double("price"),
        "mean_price_per_sqft": exact_sums.sum_as_double("price_per_sqft")
        / exact_sums.sum_as_double("sales"),
    }

    def update_totals(listings: DataFrame, batch_id: int) -> None:
        sum_terms_df = _build_sale_deltas(listings).select(
            *MARKET_KEY, exact_sums.to_sum_terms(measures, F.col("sign"))
        )
        if batch_id > 0:
            sum_terms_df = sum_terms_df.union(
                totals_log.read_last(before=batch_id).select(*sum_terms_df.columns)
            )
        totals_log.write(
            exact_sums.aggregate_sums(sum_terms_df, MARKET_KEY).withColumns(
                output_metrics
            ),
            batch_id,
        )

    sales_df = stream_table(spark, data_dir, "sold_history")
    versions_df = get_sale_versions(
        sales_df, "county", "price", "area", year_month=months.year_month("closedate")
    )
    checkpoint_path = f"{output_path}/progress/monthly_market"
    for_each_key_history(
        versions_df,
        "listingkey",
        lambda batch, _: latest(batch),
        update_totals,
        checkpoint_path,
    )
    return totals_log.read_last().select(*MARKET_KEY, *output_metrics)
