"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from homeledger import schema
from homeledger.plans.profiling import sketches
from tests.support import select

UNPIVOTED_LISTINGS_SQL = """
    (SELECT COLUMNS(* EXCLUDE (source_month, pulled_at))::VARCHAR FROM listing_history)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
"""


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_count_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_percentiles(spark, data_dir):
    query = f"""
        SELECT as_label(propertytype) AS kind, column_name, list_sort(list(as_amount(raw))) AS amounts
        FROM sold_history UNPIVOT (raw FOR column_name IN ({", ".join(schema.MEASURES)}))
        WHERE as_amount(raw) IS NOT NULL GROUP BY ALL
    """
    exact = {
        (row["kind"], row["column_name"]): row["amounts"]
        for row in select(data_dir, query)
    }
    estimates = sketches.approx_numeric_percentiles(spark, data_dir).collect()
    assert len(estimates) == 7 * len(exact)
    for property_type, column_name, percentile, count, estimate in estimates:
        amounts = exact[property_type, column_name]
        min_rank = bisect_left(amounts, estimate) + 1
        max_rank = bisect_right(amounts, estimate)
        tolerance = 0.001 * count + 1
        assert (
            count == len(amounts)
            and min_rank <= max_rank
            and min_rank - tolerance <= percentile / 100 * count <= max_rank + tolerance
        )


def test_cardinality(spark, data_dir):
    query = f"""
        SELECT column_name, count(as_cell(raw)) AS n, count(DISTINCT as_cell(raw)) AS different
        FROM {UNPIVOTED_LISTINGS_SQL} GROUP BY 1
    """
    exact = {row["column_name"]: row for row in select(data_dir, query)}
    estimates = sketches.approx_column_cardinality(spark, data_dir).collect()
    assert len(estimates) == 70
    for column_name, count, estimate in estimates:
        assert count == exact[column_name]["n"] and is_count_within_tolerance(
            estimate, exact[column_name]["different"]
        )
        assert estimate <= count and (estimate == 0) == (count == 0)


def test_cardinality_of_an_empty_table(spark, empty_dir):
    assert [
        row[1:]
        for row in sketches.approx_column_cardinality(spark, empty_dir).collect()
    ] == [(0, 0)] * 70


def test_frequent_labels(spark, data_dir):
    query = f"""
        SELECT column_name, as_label(raw) AS label, count(*) AS n FROM {UNPIVOTED_LISTINGS_SQL}
        WHERE list_contains(category_fields(), column_name) GROUP BY ALL
    """
    exact = {
        (row["column_name"], row["label"]): row["n"] for row in select(data_dir, query)
    }
    total_rows = sum(exact.values()) // len(schema.CATEGORIES)
    estimates = {
        row[:2]: row
        for row in sketches.approx_frequent_labels(spark, data_dir).collect()
    }
    assert {
        label for label, count in exact.items() if count >= 0.01 * total_rows
    } <= set(estimates)
    for label, row in estimates.items():
        assert (
            exact[label] >= 0.005 * total_rows
            and abs(row.count_estimate - exact[label]) <= 0.002 * total_rows
        )
        assert row.total_rows == total_rows


def test_active_agents(spark, data_dir):
    query = """
        WITH sides AS (
            SELECT county, year_month, year(closed) * 12 + month(closed) AS n,
                   nullif(unnest([listing_agent, buyer_agent]), 'Unknown Unknown') AS agent
            FROM home_sales
        )
        SELECT county, m.year_month, count(*) FILTER (s.n = m.n) // 2 AS sales,
               count(DISTINCT agent) FILTER (s.n = m.n) AS in_month, count(DISTINCT agent) AS in_year
        FROM (SELECT DISTINCT county, year_month, n FROM sides) m JOIN sides s USING (county)
        WHERE s.n BETWEEN m.n - 11 AND m.n GROUP BY ALL
    """
    exact = {(row["county"], row["year_month"]): row for row in select(data_dir, query)}
    estimates = {
        row[:2]: row for row in sketches.approx_active_agents(spark, data_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        assert row.sale_count == exact[key]["sales"]
        assert is_count_within_tolerance(row.month_agents, exact[key]["in_month"])
        assert is_count_within_tolerance(row.trailing_agents, exact[key]["in_year"])
