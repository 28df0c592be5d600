"""Compare price indexes with dense least-squares solutions and evaluate model accuracy on held-out rows."""

import random

import numpy as np
import pandas as pd
import pytest

from homeledger.operators import regression
from homeledger.plans.models.indexes import hedonic_price_index, repeat_sales_index
from homeledger.plans.models.quick_contracts import quick_contract_model
from homeledger.plans.models.segments import market_segments
from homeledger.plans.models.valuation import price_model
from homeledger.runtime import TASK_ROWS_CONF
from tests.support import (
    read_csv_rows,
    make_record,
    rows,
    select,
    find_connected_components,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fit_dense_ridge(
    target: pd.Series, numeric_feature: pd.Series, categorical_features: pd.DataFrame
) -> pd.Series:
    design_matrix = pd.get_dummies(
        categorical_features.fillna("none"), dtype=float
    ).assign(constant=1.0, slope=numeric_feature)
    penalties = np.eye(design_matrix.shape[1])[:-2]
    coefficients = np.linalg.lstsq(
        np.vstack([design_matrix, penalties]),
        np.append(target, np.zeros(len(penalties))),
    )[0]
    return pd.Series(coefficients, design_matrix.columns)


def test_hedonic_price_index(spark, data_dir):
    sales = pd.DataFrame(
        select(data_dir, "SELECT price, area, year_month, subtype, zip FROM home_sales")
    )
    coefficients = fit_dense_ridge(
        np.log(sales.price), np.log(sales.area), sales[["year_month", "subtype", "zip"]]
    )
    month_effects = coefficients.filter(like="year_month").to_numpy()
    months, counts, index = zip(*rows(hedonic_price_index(spark, data_dir)))
    assert dict(zip(months, counts)) == sales.year_month.value_counts().to_dict()
    assert index == pytest.approx(
        100 * np.exp(month_effects - month_effects[0]), rel=1e-8
    )


@pytest.mark.parametrize("area", ["1", "1600"])
def test_hedonic_index_handles_constant_area(spark, data_folder, area):
    sales = [
        make_record(1, closeprice="100", livingarea=area),
        make_record(2, closeprice="400", livingarea=area, closedate="2025-04-01"),
    ]
    assert [
        index
        for *_, index in rows(
            hedonic_price_index(spark, data_folder(sold_history=sales))
        )
    ] == pytest.approx([100, 200])


@pytest.mark.parametrize("core_unknowns", [3, 1400])
def test_distributed_solver_matches_dense_solution(
    spark, configure, monkeypatch, core_unknowns
):
    configure({TASK_ROWS_CONF: 1})
    monkeypatch.setattr(regression, "CORE_UNKNOWNS", core_unknowns)
    rng = np.random.default_rng(2)
    training_data = pd.DataFrame(
        {
            "y": rng.normal(size=60),
            "x": rng.normal(size=60),
            "kind": rng.choice(["a", "b", "c", None], 60),
        }
    )
    model = regression.fit(
        spark.createDataFrame(training_data),
        "y",
        regression.Terms({"x": 0.0}, {"kind": 1.0}),
    )
    expected = fit_dense_ridge(
        training_data.y, training_data.x, training_data[["kind"]]
    )
    assert sorted(row.coefficient for row in model.collect()) == pytest.approx(
        sorted(expected), rel=1e-8
    )


def test_repeat_sales_index(spark, data_dir):
    query = """
        SELECT county, strftime(previous_closedate, '%Y-%m') AS earlier, strftime(closedate, '%Y-%m') AS later,
               price / previous_price AS ratio
        FROM resales WHERE earlier <> later AND ratio BETWEEN 0.5 AND 2
    """
    expected_counts, expected_indexes = {}, {}
    for county, pairs in pd.DataFrame(select(data_dir, query)).groupby("county"):
        months = sorted({*pairs.earlier, *pairs.later})
        design_matrix = np.array(
            [
                (pairs.later == month) * 1.0 - (pairs.earlier == month)
                for month in months
            ]
        ).T
        log_levels = np.linalg.lstsq(design_matrix, np.log(pairs.ratio))[0]
        component_by_month = find_connected_components(
            months, list(zip(pairs.earlier, pairs.later))
        )
        for month, log_level, count in zip(
            months, log_levels - log_levels[0], np.abs(design_matrix).sum(axis=0)
        ):
            expected_counts[county, month] = count
            expected_indexes[county, month] = (
                100 * np.exp(log_level) if component_by_month[month] == months[0] else 0
            )
    actual = repeat_sales_index(spark, data_dir).collect()
    assert {row[:2]: row.pair_count for row in actual} == expected_counts
    assert {row[:2]: row.price_index or 0 for row in actual} == pytest.approx(
        expected_indexes, rel=1e-9
    )


def test_price_model_outperforms_median_price_per_sqft_baseline(
    spark, sample_dir, output_dir
):
    query = """
        WITH flat AS (SELECT median(price_per_sqft) FROM home_sales WHERE year(closed) < 2026)
        SELECT listingkey, abs(area * (FROM flat) / price - 1) AS error
        FROM home_sales WHERE year(closed) >= 2026
    """
    baseline = pd.DataFrame(select(sample_dir, query))
    predictions = price_model(spark, sample_dir, output_dir).toPandas()
    median_error = (predictions.predicted_price / predictions.price - 1).abs().median()
    assert sorted(predictions.listingkey) == sorted(baseline.listingkey)
    assert median_error < 0.5 * baseline.error.median()
    reported_errors = {
        row["predictor"]: float(row["median_error"])
        for row in read_csv_rows(f"{output_dir}/price_model_errors")
    }
    assert reported_errors == pytest.approx(
        {"model": median_error, "baseline": baseline.error.median()}
    )


def test_price_model_avoids_target_leakage_and_scores_all_holdout_rows(
    spark, data_folder
):
    def predict_prices(name: str, price: str) -> list[float]:
        holdout_fields = {
            "closedate": "2026-02-01",
            "closeprice": price,
            "listprice": price,
            "daysonmarket": price,
        }
        unseen_features = {
            "city": "New",
            "postalcode": None,
            "latitude": None,
            "livingarea": "1e300",
            "yearbuilt": "1e300",
        }
        sales = [
            make_record(1),
            make_record(2, closeprice="900000"),
            make_record(3, **holdout_fields),
            make_record(4, **holdout_fields, **unseen_features),
        ]
        return [
            row[-1]
            for row in rows(price_model(spark, data_folder(name, sold_history=sales)))
        ]

    low = predict_prices("low", "1000")
    high = predict_prices("high", "9000000")
    assert low == pytest.approx(high)
    assert 800_000 < low[0] < 900_000 and 0 < low[1] < float("inf")


def test_price_model_fits_luxury_market_and_is_robust_to_price_outlier(
    spark, data_folder
):
    luxury_fields = {
        "countyorparish": "Birch",
        "city": "Cove",
        "postalcode": "90002",
        "closeprice": "16000000",
    }
    sales = [
        make_record(key, **luxury_fields if key < 20 else {}) for key in range(80)
    ] + [make_record(80, closeprice="800")]
    sales += [
        make_record(90, closedate="2026-01-01"),
        make_record(91, closedate="2026-01-01", **luxury_fields),
    ]
    predictions = rows(price_model(spark, data_folder(sold_history=sales)))
    assert [
        predicted_price / price for _, price, predicted_price in predictions
    ] == pytest.approx([1, 1], abs=0.06)


def test_models_predict_null_without_training_rows(spark, data_folder):
    holdout_record = make_record(
        1,
        400,
        listingcontractdate="2026-01-01",
        purchasecontractdate="2026-01-31",
        closedate="2026-02-01",
    )
    data_dir = data_folder(
        sold_history=[holdout_record], listing_history=[holdout_record]
    )
    assert rows(price_model(spark, data_dir)) == [(1, 800_000, None)]
    assert rows(quick_contract_model(spark, data_dir)) == [(1, True, None)]


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_quick_contract_model_meets_auc_and_calibration_thresholds(
    request, spark, output_dir, folder
):
    data_dir = request.getfixturevalue(folder)
    query = """
        SELECT listingkey, (accepted - listed <= 30) IS TRUE FROM home_listings
        WHERE pull_date - listed >= 30 AND year(listed) >= 2026
    """
    predictions = quick_contract_model(spark, data_dir, output_dir).toPandas()
    assert sorted(zip(predictions.listingkey, predictions.quick)) == sorted(
        tuple(row.values()) for row in select(data_dir, query)
    )

    positive_scores, negative_scores = (
        predictions.probability[predictions.quick == label].to_numpy()
        for label in (True, False)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert (
        roc_auc >= 0.60
        and abs(predictions.probability.mean() - predictions.quick.mean()) < 0.05
    )
    assert float(
        read_csv_rows(f"{output_dir}/quick_contract_accuracy")[0]["roc_area"]
    ) == pytest.approx(roc_auc)


def test_market_segments_are_compact_converged_and_numbered_by_size(spark, data_dir):
    sales = pd.DataFrame(
        select(
            data_dir,
            "SELECT listingkey, ln(price), ln(area), lat, lon FROM home_sales WHERE located",
        )
    )
    points = sales.set_index("listingkey").sort_index()
    points = (points - points.mean()) / points.std(ddof=0)
    assignments = (
        market_segments(spark, data_dir).toPandas().set_index("listingkey").sort_index()
    )
    assert list(assignments.index) == list(points.index)

    centroids = points.groupby(assignments.segment).mean()
    sq_distances = np.square(points.to_numpy()[:, None] - centroids.to_numpy()).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(points)), assignments.segment - 1
    ]
    assert (
        assigned_sq_distances <= sq_distances.min(axis=1)
    ).mean() >= 0.98 and assigned_sq_distances.sum() <= 0.4 * points.size

    sort_keys = [
        (-len(keys), keys.min())
        for keys in assignments.groupby("segment").groups.values()
    ]
    assert list(centroids.index) == list(range(1, 9)) and sort_keys == sorted(sort_keys)
    assert (
        assignments.segment_size
        == assignments.groupby("segment").segment.transform("size")
    ).all()


@pytest.mark.parametrize("prices", [["5"], ["5", "50", "500"]])
def test_fewer_distinct_sales_than_segments(spark, data_folder, prices):
    sales = [
        make_record(key, closeprice=price)
        for key, price in enumerate(random.Random(1).choices(prices, k=30))
    ]
    segments = market_segments(spark, data_folder(sold_history=sales))
    assert {row.segment for row in segments.collect()} == set(range(1, len(prices) + 1))
