"""Registry of jobs by name, used by the CLI and by schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from homeledger.plans import rebuild, report_chain
from homeledger.plans.cleaning import (
    deliverables,
    files,
    listings,
    outliers,
    publishing,
    repairs,
    reports,
    sales,
    suspects,
)
from homeledger.plans.geo import districts, maps
from homeledger.plans.history import loads, periods
from homeledger.plans.history import audits as history_audits
from homeledger.plans.identity import agents, offices, properties
from homeledger.plans.ingest import consolidation, export, extraction, importing
from homeledger.plans.ingest import audits as ingest_audits
from homeledger.plans.market import (
    competition,
    network,
    prices,
    rentals,
    resales,
    revisions,
    supply,
)
from homeledger.plans.models import indexes, quick_contracts, segments, valuation
from homeledger.plans.profiling import exact, sketches
from homeledger.plans.rates import affordability, enrichment
from homeledger.streaming import ingest as streamed_ingest
from homeledger.streaming import listings as streamed_listings
from homeledger.streaming import sales as streamed_sales

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Ingest": (
        importing.import_monthly_extracts,
        extraction.extract_sold_months,
        extraction.extract_listing_months,
        consolidation.consolidate_sold_history,
        consolidation.consolidate_listing_history,
        ingest_audits.feed_pull_audit,
        ingest_audits.extract_file_audit,
        export.export_history_csv,
        export.extend_listings_csv,
        rebuild.rebuild_from_sources,
        report_chain.market_report_from_sources,
    ),
    "Histories": (
        loads.append_new_extracts,
        loads.replace_pulled_months,
        loads.upsert_sold_pulls,
        periods.listing_status_periods,
        history_audits.month_coverage_audit,
        history_audits.pull_field_changes,
        history_audits.reconcile_sold_with_listings,
    ),
    "Profiling": (
        exact.residential_row_counts,
        exact.profile_sold_history,
        exact.profile_listing_history,
        exact.numeric_summary,
        exact.property_type_counts,
        exact.raw_column_types,
        exact.missing_share_drift,
        sketches.approx_numeric_percentiles,
        sketches.approx_column_cardinality,
        sketches.approx_frequent_labels,
        sketches.approx_active_agents,
    ),
    "Mortgage rates": (
        enrichment.monthly_mortgage_rates,
        enrichment.enrich_sales_with_rates,
        enrichment.rate_coverage_audit,
        affordability.payment_at_contract_rate,
        affordability.rate_sensitivity,
    ),
    "Cleaning": (
        publishing.clean_sales,
        publishing.refresh_published_tiers,
        deliverables.publish_csv_deliverables,
        sales.normalize_sales,
        sales.sales_flagged,
        sales.sales_analysis_ready,
        sales.sales_geo_valid,
        sales.rejected_sales,
        reports.dropped_columns_report,
        reports.flag_counts_report,
        reports.geo_quality_report,
        reports.cleaned_column_types,
        files.clean_files_with_absent_columns,
        listings.clean_listings,
        repairs.recover_lost_dates,
        repairs.repair_garbled_text,
        repairs.repair_coordinates,
        outliers.iqr_outlier_filter,
        suspects.suspect_entry_ranking,
    ),
    "Market": (
        prices.home_sales_table,
        prices.monthly_market_summary,
        revisions.market_revisions,
        prices.market_dashboard_cube,
        prices.city_price_trends,
        rentals.rental_yield_by_zip,
        competition.top_agents,
        competition.office_market_share,
        competition.agent_office_moves,
        network.agent_network_rank,
        supply.monthly_inventory,
        supply.listing_cohort_outcomes,
        supply.time_to_contract_curve,
        resales.double_posted_sales,
        resales.repeat_sale_pairs,
        resales.relisting_chains,
    ),
    "Maps": (
        maps.map_grid_prices,
        maps.sales_hot_spots,
        maps.comparable_sales,
        districts.school_district_join,
        districts.school_district_prices,
    ),
    "Identity": (
        properties.property_identity,
        offices.office_name_groups,
        agents.agent_identity_resolution,
    ),
    "Models": (
        indexes.repeat_sales_index,
        indexes.hedonic_price_index,
        valuation.price_model,
        quick_contracts.quick_contract_model,
        segments.market_segments,
    ),
    "Streaming": (
        streamed_ingest.stream_feed_records,
        streamed_ingest.stream_extract_files,
        streamed_sales.stream_clean_sales,
        streamed_sales.stream_quality_alerts,
        streamed_sales.stream_monthly_market,
        streamed_listings.stream_listing_state,
        streamed_listings.stream_listing_sale_match,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs
}
