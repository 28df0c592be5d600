"""Tests for market, audit and cleaning jobs against hand-calculated results on a small synthetic dataset."""

import json
from datetime import date

import pytest

from homeledger import schema
from homeledger.catalog import JOBS
from tests.support import (
    append_rows,
    make_extract_file,
    make_feed_page,
    make_record,
    rows,
)

MAIN_STREET = {"unparsedaddress": "1 Main St.", "listofficename": "Oak Homes"}
ANN = {"listagentfirstname": "Ann", "listagentlastname": "Ash"}


def make_sale(key: int, price: int, closed: str, **overrides) -> dict:
    return make_record(
        key,
        closeprice=str(price),
        closedate=closed,
        **{"livingarea": "10", "listprice": "250"} | overrides
    )


def make_listing(key: int, listing_date: str, status: str, **overrides) -> dict:
    fields = {
        "listingcontractdate": listing_date,
        "mlsstatus": status,
        "purchasecontractdate": None,
        "closeprice": None,
    }
    return make_record(key, **fields | overrides)


def make_page_body(*keys: int, last: bool = False) -> str:
    return json.dumps(
        {
            "value": [{"ListingKey": key} for key in keys],
            "@odata.nextLink": None if last else "more",
        }
    )


SQUARE_POLYGON = [
    {"lon": lon, "lat": lat}
    for lon, lat in [(-119, 34), (-118, 34), (-118, 35), (-119, 35)]
]
INPUT_TABLES = {
    "sold_history": [
        make_sale(
            1, 100, "2025-03-05", **MAIN_STREET, **ANN, buyerofficename="Oak Homes"
        ),
        make_sale(2, 100, "2025-03-05", unparsedaddress="1 MAIN  ST", **ANN),
        make_sale(3, 999, "2025-04-04", pulled=-1),
        make_sale(
            3,
            400,
            "2025-04-04",
            pulled=5,
            **MAIN_STREET,
            listagentlastname="Bay",
            longitude="118.2"
        ),
        make_sale(
            4, 900, "3/5/2025", source_month="202501", flooring="Tile", latitude=None
        ),
        *(
            make_sale(key, key - 4, "2025-03-05", propertytype="ResidentialLease")
            for key in (5, 6, 7)
        ),
    ],
    "sold_pulls": [
        make_sale(
            4,
            900,
            "2025-05-01",
            pulled=40,
            flooring=" Tile ",
            latitude="NA",
            livingarea="$10.0",
        )
    ],
    "listing_history": [
        make_listing(
            1,
            "2025-01-10",
            "Closed",
            purchasecontractdate="2025-02-01",
            closeprice="101",
            **MAIN_STREET,
            **ANN
        ),
        make_listing(
            8,
            "2025-03-03",
            "Expired",
            contractstatuschangedate="2025-03-13",
            **MAIN_STREET
        ),
        make_listing(
            9,
            "2025-04-01",
            "Active",
            pulled=30,
            listofficename="Elm",
            originallistprice="1580000",
            **ANN
        ),
    ],
    "mortgage_rates": [
        {"observation_date": day, "rate_text": rate}
        for day, rate in [
            ("2025-01-18", "6"),
            ("2025-03-06", "6"),
            ("2025-03-20", "7"),
            ("2025-04-03", "."),
        ]
    ],
    "feed_pages": [
        make_feed_page(1, make_page_body(1, 2)),
        make_feed_page(2, None, page_no=2, http_status=500),
        make_feed_page(3, make_page_body(2, last=True), page_no=2),
        make_feed_page(4, make_page_body(5), pull_id=2),
        make_feed_page(5, make_page_body(5), pull_id=2),
        make_feed_page(6, make_page_body(last=True), pull_id=2, page_no=3),
    ],
    "extract_files": [
        make_extract_file(file_id, 'City,city,Pool\n"a\nb",,\nshort\n1,2,3,4\n')
        for file_id in (1, 2)
    ],
    "school_districts": [
        {
            "district_id": 5,
            "district_name": "Bay",
            "district_level": "Unified",
            "rings": [SQUARE_POLYGON],
        }
    ],
}

# Job name -> (filter condition, columns to select, expected rows).
EXPECTED_RESULTS = {
    "monthly_market_summary": (
        "true",
        "*",
        [
            ("2025-03", 2, 200, 100, 10, 22, 0, 6.5),
            ("2025-04", 1, 400, 400, 40, 22, 1, None),
        ],
    ),
    "market_revisions": (
        "year_month = '2025-04'",
        "pull_month added_sales removed_sales repriced_sales sale_count median_price",
        [("2025-03", 1, 0, 0, 1, 999), ("2025-04", 0, 0, 1, 1, 400)],
    ),
    "market_dashboard_cube": (
        "rollup_level = 5",
        "*",
        [(5, "All", "Townhouse", "All", 3, 600, 22, 100, 10)],
    ),
    "city_price_trends": (
        "year_month = '2025-04'",
        "*",
        [("Brook", "2025-04", 1, 400, 3, 100, 4, None)],
    ),
    "top_agents": (
        "true",
        "side agent_rank agent sale_count median_price volume_share",
        [
            ("listing", 1, "Unknown Bay", 1, 400, 2 / 3),
            ("listing", 2, "Ann Ash", 2, 100, 1 / 3),
        ],
    ),
    "office_market_share": (
        "office = 'Oak Homes'",
        "*",
        [("Alder", 2025, "Oak Homes", 2, 1, 1, 600, 0.5, 1, 0.5)],
    ),
    "agent_office_moves": ("true", "*", [("oak homes", "elm", 1, 1, 1)]),
    "double_posted_sales": ("true", "*", [(2, 1, date(2025, 3, 5), 100, 2, False)]),
    "repeat_sale_pairs": (
        "quick_resale",
        "listingkey previous_listingkey held_days price_ratio",
        [(3, 1, 30, 4)],
    ),
    "rental_yield_by_zip": ("true", "*", [("90001", 3, 3, 3, 100, 2, 0.24)]),
    "relisting_chains": (
        "true",
        "*",
        [(1, 8, 2, date(2025, 1, 10), date(2025, 3, 13), 32, "expired")],
    ),
    "monthly_inventory": (
        "true",
        "year_month new_listings active_listings closed_sales months_of_supply",
        [("2025-01", 1, 1, 0, None), ("2025-03", 1, 0, 2, 0), ("2025-04", 1, 1, 1, 1)],
    ),
    "listing_cohort_outcomes": (
        "true",
        "year_month sold still_active off_market median_cut_ratio",
        [
            ("2025-01", 1, 0, 0, None),
            ("2025-03", 0, 0, 1, None),
            ("2025-04", 0, 1, 0, 0.5),
        ],
    ),
    "time_to_contract_curve": ("true", "*", [("Alder", 22, 2, 1, 0.5)]),
    "payment_at_contract_rate": (
        "listingkey = 1",
        "rate_date weekly_rate monthly_payment",
        [(date(2025, 1, 18), 6, 0.47964042)],
    ),
    "rate_sensitivity": (
        "true",
        "lag_months month_count sales_correlation",
        [(0, 1, None), (1, 1, None), (2, 1, None), (3, 1, None)],
    ),
    "rate_coverage_audit": (
        "true",
        "*",
        [("202501", 1, 1, 0, 0, 0, None), ("202503", 8, 0, 1, 2, 5, 6.5)],
    ),
    "map_grid_prices": (
        "cells_per_degree = 4",
        "*",
        [(4, 136, -473, 2, 100, 10, 34.1, -118.2)],
    ),
    "school_district_prices": (
        "true",
        "district_id sale_count median_price",
        [(5, 2, 100)],
    ),
    "feed_pull_audit": (
        "true",
        "*",
        [(1, 3, 1, 0, 3, 2, True, None), (2, 3, 0, 1, 2, 1, False, 2)],
    ),
    "extract_file_audit": (
        "file_id = 2",
        "header_cells extra_names repeated_names record_count short_records long_records copy_of",
        [(3, ["pool"], ["city"], 3, 1, 1, 1)],
    ),
    "month_coverage_audit": (
        "feed_kind = 'sold'",
        "source_month stored_rows pulled_rows listings extra_versions gap",
        [
            ("202501", 1, 0, 1, 0, False),
            ("202502", 0, 0, 0, 0, True),
            ("202503", 7, 1, 7, 1, False),
        ],
    ),
    "pull_field_changes": ("true", "*", [(4, "closedate", "3/5/2025", "2025-05-01")]),
    "reconcile_sold_with_listings": (
        "listingkey < 3",
        "listingkey verdict",
        [(1, "price_differs"), (2, "no_listing_row")],
    ),
    "missing_share_drift": (
        "drift = 'vanished'",
        "*",
        [("202503", "flooring", 7, 1, 0, "vanished")],
    ),
    "residential_row_counts": (
        "true",
        "*",
        [(schema.LISTINGS, 3, 3), (schema.SOLD, 8, 5)],
    ),
    "geo_quality_report": (
        "true",
        "report_position issue_count",
        [(1, 1), (2, 0), (3, 1), (4, 1), (5, 2)],
    ),
    "sales_geo_valid": ("true", "listingkey", [(1,), (2,), (3,), (5,), (6,), (7,)]),
    "recover_lost_dates": ("true", "listingkey closedate", [(4, date(2025, 3, 5))]),
    "repair_coordinates": (
        "listingkey IN (3, 4)",
        "latitude longitude",
        [(34.1, -118.2)] * 2,
    ),
    "numeric_summary": (
        "statistic IN ('50%', 'max')",
        "statistic closeprice",
        [("50%", 400), ("max", 999)],
    ),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return append_rows(tmp_path_factory.mktemp("example"), **INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_result(spark, example_dir, name):
    condition, columns, expected = EXPECTED_RESULTS[name]
    actual = rows(JOBS[name](spark, example_dir).filter(condition), *columns.split())
    assert actual == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
