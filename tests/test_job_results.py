"""Compare each job's output with its DuckDB reference query on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from homeledger.catalog import JOBS
from homeledger.statements import load_duckdb_statements
from tests.support import assert_same_rows, connect_duckdb

DUCKDB_STATEMENTS = load_duckdb_statements()
CSV_INPUT_JOBS = {
    "import_monthly_extracts",
    "extend_listings_csv",
    "publish_csv_deliverables",
}
JOBS_WITHOUT_SQL = sorted(
    set(JOBS) - set(DUCKDB_STATEMENTS) - CSV_INPUT_JOBS - {"approx_column_cardinality"}
)

# Jobs that use a different code path when groups or lookup tables are large.
SIZE_AWARE_JOBS = """
    numeric_summary extract_file_audit upsert_sold_pulls listing_status_periods double_posted_sales
    iqr_outlier_filter repair_coordinates market_dashboard_cube city_price_trends office_market_share
    payment_at_contract_rate school_district_prices comparable_sales rental_yield_by_zip
    stream_listing_state property_identity office_name_groups market_revisions
""".split()


def check(spark, name: str, data_dir: str) -> None:
    assert_same_rows(
        JOBS[name](spark, data_dir),
        connect_duckdb(data_dir).sql(DUCKDB_STATEMENTS[name]),
    )


@pytest.fixture(scope="module", params=DUCKDB_STATEMENTS)
def checks(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run one job's comparisons on all three datasets concurrently, as each is too small to saturate Spark."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    with ThreadPoolExecutor() as pool:
        return {
            dataset: pool.submit(check, spark, request.param, data_dir)
            for dataset, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_output_matches_duckdb(checks, tables):
    checks[tables].result()


@pytest.mark.parametrize("name", SIZE_AWARE_JOBS)
def test_large_table_code_paths_match_duckdb(spark, awkward_dir, tight_limits, name):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_assert_same_rows_detects_mismatches(spark, sample_dir):
    expected = connect_duckdb(sample_dir).sql(
        DUCKDB_STATEMENTS["monthly_mortgage_rates"]
    )
    rates = JOBS["monthly_mortgage_rates"](spark, sample_dir)
    for incorrect_df in (
        rates.withColumn("rate_30yr_fixed", rates.rate_30yr_fixed + 1e-6),
        rates.union(rates.limit(1)),
    ):
        with pytest.raises(AssertionError):
            assert_same_rows(incorrect_df, expected)
