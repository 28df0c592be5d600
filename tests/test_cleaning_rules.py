"""Tests for data quality rules, column pruning and reports on hand-written rows."""

import dataclasses
from datetime import date

import pyarrow as pa
import pytest

from homeledger.config import DEFAULT_CONFIG, ISO_DATE, US_DATE, BoundingBox
from homeledger.operators import (
    columns,
    enrich,
    filters,
    profile,
    pruning,
    quality,
    reports,
)
from homeledger.operators.tiers import derive_tiers, flag_sales
from tests.support import TABLE_SCHEMAS, make_record, rows

INVALID_COORDINATE_FLAGS = {"invalid_coordinates_flag"}
QUALITY_FLAG_CASES = [
    ({}, set()),
    (
        {"closeprice": "0", "livingarea": None},
        {"invalid_close_price_flag", "invalid_living_area_flag"},
    ),
    (
        {"closeprice": "nan", "livingarea": "1d"},
        {"invalid_close_price_flag", "invalid_living_area_flag"},
    ),
    ({"daysonmarket": "0", "bedroomstotal": "0", "bathroomstotalinteger": None}, set()),
    ({"daysonmarket": None}, {"invalid_days_on_market_flag"}),
    (
        {"bedroomstotal": "-1", "bathroomstotalinteger": "-1"},
        {"invalid_bedrooms_flag", "invalid_bathrooms_flag"},
    ),
    (
        {"listingcontractdate": "2025-03-05", "purchasecontractdate": "2025-03-05"},
        set(),
    ),
    ({"purchasecontractdate": "soon"}, {"purchasecontractdate_parse_failed_flag"}),
    (
        {"closedate": "3/5/2025"},
        {"closedate_parse_failed_flag", "missing_close_date_flag"},
    ),
    ({"listingcontractdate": "NULL"}, {"missing_listing_contract_date_flag"}),
    (
        {"purchasecontractdate": "2025-03-06"},
        {"purchase_after_close_flag", "negative_timeline_flag"},
    ),
    (
        {"purchasecontractdate": "2025-01-09"},
        {"purchase_before_listing_flag", "negative_timeline_flag"},
    ),
    (
        {"closedate": "2025-01-09", "purchasecontractdate": None},
        {"listing_after_close_flag", "negative_timeline_flag"},
    ),
    ({"latitude": "42.5", "longitude": "-114"}, set()),
    (
        {"latitude": "0", "longitude": None},
        {"missing_coordinates_flag", "zero_coordinates_flag"}
        | INVALID_COORDINATE_FLAGS,
    ),
    (
        {"longitude": "118"},
        {"longitude_positive_flag", "implausible_ca_coordinates_flag"}
        | INVALID_COORDINATE_FLAGS,
    ),
    ({"mlsstatus": " SOLD\t"}, set()),
    ({"mlsstatus": None}, {"sold_status_not_closed_flag"}),
]


@pytest.fixture
def sales(spark):
    return lambda *records: spark.createDataFrame(
        pa.Table.from_pylist(list(records), TABLE_SCHEMAS["sold_history"])
    )


def collect_raised_flags(flagged_df) -> list[set[str]]:
    return [
        {flag for flag in quality.flag_columns(flagged_df) if row[flag] is not False}
        for row in flagged_df.collect()
    ]


def test_each_quality_issue_sets_exactly_the_expected_flags(sales):
    flagged_df = flag_sales(
        sales(
            *(
                make_record(key, **overrides)
                for key, (overrides, _) in enumerate(QUALITY_FLAG_CASES)
            )
        )
    )
    assert len(quality.flag_columns(flagged_df)) == 21
    assert collect_raised_flags(flagged_df.orderBy("listingkey")) == [
        flags for _, flags in QUALITY_FLAG_CASES
    ]


def test_rules_use_defaults_for_missing_columns(spark):
    flagged_df = flag_sales(spark.createDataFrame([("0",)], "` Latitude ` string"))
    assert len(quality.flag_columns(flagged_df)) == 17
    invalid_value_flags = {
        "invalid_close_price_flag",
        "invalid_living_area_flag",
        "invalid_days_on_market_flag",
    }
    missing_value_flags = {
        "missing_close_date_flag",
        "missing_listing_contract_date_flag",
        "missing_coordinates_flag",
    }
    assert collect_raised_flags(flagged_df) == [
        invalid_value_flags | missing_value_flags | INVALID_COORDINATE_FLAGS
    ]


def test_null_standard_status_does_not_fall_back_to_mls_status(spark):
    statuses_df = spark.createDataFrame(
        [(None, "Closed"), ("Closed", "Active")],
        "StandardStatus string, MlsStatus string",
    )
    assert rows(
        flag_sales(statuses_df), "mlsstatus", "sold_status_not_closed_flag"
    ) == [("Active", False), ("Closed", True)]


def test_typed_input_is_accepted(spark):
    typed_df = spark.createDataFrame(
        [(float("nan"), 1500, date(2025, 1, 2))],
        "closeprice double, livingarea int, closedate date",
    )
    assert rows(
        flag_sales(typed_df), *typed_df.columns, "invalid_close_price_flag"
    ) == [(None, 1500, date(2025, 1, 2), True)]


def test_date_formats_and_region_can_be_configured(sales):
    config = dataclasses.replace(
        DEFAULT_CONFIG,
        date_formats=(ISO_DATE, US_DATE),
        region=BoundingBox(45, 49, -125, -116),
    )
    assert collect_raised_flags(
        flag_sales(sales(make_record(1, closedate="3/5/2025", latitude="47.6")), config)
    ) == [set()]


def test_invalid_coordinates_exclude_sale_from_geo_valid_tier_only(sales):
    flagged_df = flag_sales(
        sales(
            make_record(1, viewyn="TRUE"),
            make_record(2, longitude="118"),
            make_record(3, closeprice=""),
        )
    )
    tiers = derive_tiers(flagged_df, ["unparsedaddress"])
    assert [rows(tier, "listingkey") for tier in tiers] == [
        [(1,), (2,), (3,)],
        [(1,), (2,)],
        [(1,)],
    ]
    assert rows(tiers.geo_valid, "viewyn") == [(True,)]
    assert "unparsedaddress" in set(tiers.flagged.columns) - set(
        tiers.analysis_ready.columns
    )


def test_missing_name_parts_are_filled_before_concatenation(sales):
    flagged_df = flag_sales(
        sales(make_record(1, listagentlastname=" Ash", listagentfullname="ignored"))
    )
    assert rows(flagged_df, "listagentfullname", "buyeragentfullname") == [
        ("Unknown Ash", "Unknown Unknown")
    ]


def test_drop_plan_uses_exclusive_threshold_keeps_core_fields_and_prefers_sparse_reason(
    spark,
):
    df = spark.range(20).selectExpr(
        "if(id < 2, 'x', NULL) AS buildername",
        "if(id < 1, 'x', NULL) AS waterfrontyn",
        "string(NULL) AS lotsizeacres",
        "string(NULL) AS businesstype",
        "boolean(NULL) AS some_flag",
        "'x' AS listagentemail",
    )
    plan_df = pruning.build_drop_plan(df)
    sparse_reason = "more than 90% missing and not a core field"
    assert rows(plan_df) == [
        ("businesstype", sparse_reason, 1),
        ("listagentemail", pruning.PRIVATE_REASON, 0),
        ("waterfrontyn", sparse_reason, 0.95),
    ]
    assert rows(pruning.find_sparse_columns(df)) == [
        ("businesstype", 1),
        ("waterfrontyn", 0.95),
    ]
    assert pruning.drop_planned_columns(df, plan_df).columns == [
        "buildername",
        "lotsizeacres",
        "some_flag",
    ]


def test_empty_drop_plan_preserves_schema(spark):
    plan_df = pruning.build_drop_plan_from_raw(spark.range(3).toDF("listingkey"))
    assert (plan_df.columns, plan_df.collect()) == (
        ["column_name", "reason", "missing_pct"],
        [],
    )


def test_percentages_are_rounded_half_to_even(spark):
    counts = [
        ("a", 1, 800),
        ("b", 3, 800),
        ("c", 201, 20_000),
        ("d", 2, 3),
        ("e", 5, 5),
        ("f", 0, 0),
    ]
    lines_df = spark.createDataFrame(
        counts, "flag string, true_count long, row_count long"
    ).select(reports.format_flag_line())
    expected = [
        "- a: 1 (0.12%)",
        "- b: 3 (0.38%)",
        "- c: 201 (1.00%)",
        "- d: 2 (66.67%)",
        "- e: 5 (100.00%)",
        None,
    ]
    assert [line for (line,) in rows(lines_df)] == expected


def test_rate_enrichment_neither_drops_nor_duplicates_sales(spark, sales):
    weekly_rates = [
        (date(2025, 3, 6), 6.0),
        (date(2025, 3, 13), None),
        (date(2025, 3, 27), 7.0),
        (None, 9.0),
    ]
    rates_df = spark.createDataFrame(weekly_rates, "date date, rate_30yr_fixed double")
    enriched_df = enrich.enrich_with_rates(
        sales(
            make_record(1),
            make_record(2, closedate=None),
            make_record(3, closedate="2025-04-01"),
        ),
        rates_df,
    )
    assert rows(enriched_df, "year_month", "rate_30yr_fixed") == [
        ("2025-03", 6.5),
        ("2025-04", None),
        (None, None),
    ]
    assert rows(enrich.unmatched_rate_count(enriched_df)) == [(3, 2)]
    assert enriched_df.columns[-2:] == ["year_month", "rate_30yr_fixed"]


def test_period_filters_include_start_and_exclude_end(sales):
    df = sales(
        make_record(1),
        make_record(2, closedate="2025-04-05"),
        make_record(3, mlsstatus="closed"),
        make_record(4, closedate="tbd"),
    )
    assert rows(
        df.filter(filters.closed_in_period(date(2025, 3, 5), date(2025, 4, 5))),
        "listingkey",
    ) == [(1,)]
    assert (
        df.filter(
            filters.listed_in_period(date(2025, 1, 10), date(2025, 1, 11))
        ).count()
        == 4
    )


def test_projections_add_missing_columns_and_drop_extra_columns(spark):
    df = spark.createDataFrame([("Brook", "x")], "city string, media string")
    sold_df = columns.project_sold(df)
    listings_df = columns.project_listings(df)
    assert (len(sold_df.columns), len(listings_df.columns)) == (79, 70)
    assert {
        name: value for name, value in sold_df.first().asDict().items() if value
    } == {"city": "Brook"}


def test_numeric_summary_interpolates_percentiles_and_ignores_invalid_values(spark):
    df = spark.createDataFrame(
        [("1", "5"), ("2", None), ("3", "$9"), ("4", "inf")], "a string, b string"
    )
    summary = {
        statistic: values
        for statistic, *values in profile.numeric_summary(df, ["a", "b"]).collect()
    }
    assert (summary["count"], summary["50%"], summary["25%"], summary["std"][1]) == (
        [4, 1],
        [2.5, 5],
        [1.75, 5],
        None,
    )


def test_single_nonconforming_value_widens_inferred_type(spark):
    data = [("1", "1", "1", "true", "1", None), ("2", None, "2.0", None, "true", "NA")]
    df = spark.createDataFrame(
        data, "a string, b string, c string, d string, e string, f string"
    )
    inferred_types = dict(
        rows(profile.infer_column_types(df), "column_name", "inferred_type")
    )
    assert inferred_types == {
        "a": "bigint",
        "b": "double",
        "c": "double",
        "d": "boolean",
        "e": "string",
        "f": "double",
    }
