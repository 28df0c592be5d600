"""Export the four CSV datasets consumed by dashboards."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.config import DEFAULT_CONFIG, CleaningConfig
from homeledger.operators import pruning
from homeledger.operators.columns import union_by_name, restore_feed_names
from homeledger.operators.enrich import enrich_with_rates
from homeledger.operators.tiers import derive_tiers, flag_sales
from homeledger.runtime import (
    checkpoint_as_table,
    resolve_output_folder,
    run_concurrently,
    write_and_total,
)
from homeledger.sinks.csv_files import write_csv_table
from homeledger.sources.csv_files import read_csv_table
from homeledger.sources.extracts import LATIN_1
from homeledger.sources.rates import read_rate_series


def publish_csv_deliverables(
    spark: SparkSession,
    history_csv: str,
    rates_path: str,
    output_dir: str | None = None,
    encoding: str = LATIN_1,
    config: CleaningConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export the enriched sales and three quality tiers from a sold history CSV as UTF-8 CSV for dashboards.

    Writes ``enriched.csv``, then derives ``flagged.csv``, ``analysis_ready.csv`` and ``geo_valid.csv`` from it.
    Returns the union of all four, read back as strings and labeled with a ``dataset`` column.
    A rerun overwrites all outputs.
    """
    folder = resolve_output_folder(spark, output_dir, "deliverables")

    def publish(name: str, df: DataFrame) -> DataFrame:
        write_csv_table(restore_feed_names(df), f"{folder}/{name}.csv", overwrite=True)
        return read_csv_table(
            spark, f"{folder}/{name}.csv", missing=[""], written_columns=df.columns
        )

    history = read_csv_table(spark, history_csv, encoding)
    rates = read_rate_series(spark, rates_path)
    enriched = publish(
        "enriched", enrich_with_rates(history, rates, formats=config.date_formats)
    )
    flagged = flag_sales(enriched, config)
    missing_value_aggs = pruning.missing_value_aggregates(flagged, config)
    checkpointed, totals = write_and_total(
        flagged, lambda df: checkpoint_as_table(df).frame, *missing_value_aggs
    )
    tiers = derive_tiers(
        checkpointed,
        pruning.planned_columns(
            pruning.build_drop_plan_from_totals(totals, flagged.columns, config)
        ),
    )
    published = run_concurrently(
        spark, *(partial(publish, name, tier) for name, tier in tiers._asdict().items())
    )
    datasets = {"enriched": enriched, **dict(zip(tiers._fields, published))}
    return union_by_name(
        df.withColumn("dataset", F.lit(name)) for name, df in datasets.items()
    )
