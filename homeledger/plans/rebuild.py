"""End-to-end rebuild of the published tiers from delivered files and saved feed pages."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger import folders, schema
from homeledger.config import DEFAULT_CONFIG, CleaningConfig
from homeledger.operators.columns import project
from homeledger.operators.tiers import tier_counts_by_month
from homeledger.plans.cleaning.publishing import publish_cleaned_sales
from homeledger.plans.ingest.consolidation import consolidate_history
from homeledger.plans.ingest.extraction import extract_months
from homeledger.plans.profiling.exact import profile_history
from homeledger.plans.rates.enrichment import write_enriched_sales
from homeledger.runtime import resolve_output_folder, run_concurrently
from homeledger.sinks.commits import Loads
from homeledger.sinks.tables import write_table
from homeledger.sinks.tiers import read_tiers
from homeledger.sources.rates import load_rate_series
from homeledger.sources.tables import Tables, load_table, read_table


class RowCountMismatch(RuntimeError):
    """Raised when a stage's output row count differs from the expected count."""


def _check_row_count(stage: str, expected: int, actual: int) -> None:
    if expected != actual:
        raise RowCountMismatch(
            f"The {stage} stage was given {expected} rows but stored {actual}."
        )


@dataclass(frozen=True)
class RebuildPipeline:
    """Resumable rebuild pipeline. Each stage reads only the sources or the output of upstream stages."""

    spark: SparkSession
    tables: Tables
    folder: str
    config: CleaningConfig = DEFAULT_CONFIG

    def run(self) -> None:
        """Run stages without a success marker and all downstream stages. Stages in the same step run concurrently."""
        input_changed = False
        for step in (
            [self.extract, self.consolidate],
            [self.append],
            [self.profile, self.enrich],
            [self.clean],
        ):
            pending = [
                stage
                for stage in step
                if input_changed
                or not folders.has_success_marker(self.spark, self._folder_of(stage))
            ]
            run_concurrently(
                self.spark, *(partial(self._run_stage, stage) for stage in pending)
            )
            input_changed = bool(pending)

    def _folder_of(self, stage: Callable[[], None]) -> str:
        return f"{self.folder}/{stage.__name__}"

    def _run_stage(self, stage: Callable[[], None]) -> None:
        stage()
        folders.write_success_marker(self.spark, self._folder_of(stage))

    def _for_both_kinds(self, action: Callable[[str], object]) -> None:
        run_concurrently(
            self.spark,
            *(partial(action, kind) for kind in (schema.SOLD, schema.LISTINGS)),
        )

    def _stored(self, path: str) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/{path}")

    def _loads(self, kind: str) -> Loads:
        return Loads(self.spark, f"{self.folder}/histories/{kind}")

    def history(self, kind: str) -> DataFrame:
        """Return delivered and extracted rows for ``kind``. Only lineage and declared columns are passed downstream."""
        return project(
            self._loads(kind).read(),
            [*schema.LINEAGE_COLUMNS, *schema.STORED_FIELDS[kind]],
        )

    def extract(self) -> None:
        """Convert the saved feed pages to monthly extracts."""
        pages = load_table(self.spark, self.tables, "feed_pages")
        self._for_both_kinds(
            lambda kind: extract_months(pages, kind, f"{self.folder}/extract")
        )

    def consolidate(self) -> None:
        """Initialize each history table from the delivered files."""
        files = load_table(self.spark, self.tables, "extract_files")

        def initialize_history(kind: str) -> None:
            quarantine_path = f"{self.folder}/consolidate/{kind}/long_records"
            consolidate_history(
                files, kind, self._loads(kind).folder("delivered"), quarantine_path
            )

        self._for_both_kinds(initialize_history)

    def append(self) -> None:
        """Append the extracts to the history tables."""

        def append_extracts(kind: str) -> None:
            load_log = self._loads(kind)
            extracted = self._stored(f"extract/{schema.PULL_TABLES[kind]}.parquet")
            write_table(extracted, load_log.folder("extracted"))
            delivered = self.spark.read.parquet(load_log.folder("delivered"))
            *input_counts, output_count = run_concurrently(
                self.spark, delivered.count, extracted.count, load_log.read().count
            )
            _check_row_count("append", sum(input_counts), output_count)

        self._for_both_kinds(append_extracts)

    def profile(self) -> None:
        """Write profile reports for the raw sold history."""
        profile_history(self.history(schema.SOLD), f"{self.folder}/profile")

    def enrich(self) -> None:
        """Enrich the sold history with mortgage rates."""
        sold = self.history(schema.SOLD)
        series = load_rate_series(self.spark, self.tables)
        enriched = write_enriched_sales(
            sold, series, f"{self.folder}/enrich", self.config
        )
        _check_row_count(
            "enrich", *run_concurrently(self.spark, sold.count, enriched.count)
        )

    def clean(self) -> None:
        """Publish the three tiers and their reports."""
        enriched = self._stored("enrich/enriched_sales")
        summary = dict(
            publish_cleaned_sales(
                enriched, f"{self.folder}/clean", self.config
            ).collect()
        )
        tiers = read_tiers(self.spark, f"{self.folder}/clean/tiers")
        input_count, *tier_counts = run_concurrently(
            self.spark, enriched.count, *(tier.count for tier in tiers)
        )
        for expected, actual in zip(
            (input_count, summary["cleaned_rows"], summary["geo_valid_rows"]),
            tier_counts,
        ):
            _check_row_count("clean", expected, actual)


def rebuild_from_sources(
    spark: SparkSession,
    tables: Tables,
    output_dir: str | None = None,
    config: CleaningConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Extract, consolidate, append, profile, enrich and clean, and return each source month's row counts.

    A stage gets a success marker once its row counts reconcile. Rerunning with the same ``output_dir``
    resumes at the first stage without a marker; use a new folder to rebuild from new sources.
    """
    pipeline = RebuildPipeline(
        spark, tables, resolve_output_folder(spark, output_dir, "rebuild"), config
    )
    pipeline.run()

    tiers = read_tiers(spark, f"{pipeline.folder}/clean/tiers")
    listing_counts = (
        pipeline.history(schema.LISTINGS)
        .groupBy("source_month")
        .agg(F.count("*").alias("listing_rows"))
    )
    volumes = tiers.analysis_ready.groupBy("source_month").agg(
        F.sum("closeprice").alias("ready_volume")
    )
    counts = listing_counts.join(
        tier_counts_by_month(tiers), "source_month", "full"
    ).fillna(0)
    return counts.withColumnRenamed("flagged_rows", "sold_rows").join(
        volumes, "source_month", "left"
    )
