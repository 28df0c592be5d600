"""Tests for hot spots and comparables against brute-force pairwise implementations."""

import datetime

import numpy as np
import pandas as pd
import pytest

from homeledger.operators.comparables import nearest_comparables
from homeledger.operators.density import density_clusters
from homeledger.plans.geo.maps import sales_hot_spots
from homeledger.runtime import BROADCAST_BYTES_CONF, TASK_ROWS_CONF
from tests.support import rows, measure_io, select, find_connected_components


def compute_haversine_distances(sales: pd.DataFrame) -> np.ndarray:
    lat_rad = np.radians(sales.latitude.to_numpy())
    lon_rad = np.radians(sales.longitude.to_numpy())
    lon_term = (
        np.outer(np.cos(lat_rad), np.cos(lat_rad))
        * np.sin((lon_rad[:, None] - lon_rad) / 2) ** 2
    )
    return (
        2
        * 6_371_000
        * np.arcsin(np.sqrt(np.sin((lat_rad[:, None] - lat_rad) / 2) ** 2 + lon_term))
    )


def brute_force_clusters(sales: pd.DataFrame) -> list[tuple]:
    keys = sales.listingkey.to_numpy()
    adjacency = compute_haversine_distances(sales) <= 150
    core_mask = adjacency.sum(axis=1) >= 10
    cluster_by_key = find_connected_components(
        keys[core_mask],
        keys[np.argwhere(np.triu(adjacency & core_mask & core_mask[:, None]))].tolist(),
    )
    return sorted(
        (
            key,
            neighbor_mask.sum(),
            is_core,
            min(
                (
                    cluster_by_key[neighbor]
                    for neighbor in keys[neighbor_mask & core_mask]
                ),
                default=None,
            ),
        )
        for key, neighbor_mask, is_core in zip(keys, adjacency, core_mask)
    )


def brute_force_comparables(sales: pd.DataFrame) -> list[tuple]:
    keys, areas, subtypes = (
        sales[name].to_numpy() for name in ("listingkey", "area", "subtype")
    )
    close_days = sales.closedate.map(datetime.date.toordinal).to_numpy()
    distances_m = np.floor(compute_haversine_distances(sales) + 0.5)
    comparables = []
    for i in range(len(sales)):
        similar_mask = (
            (subtypes == subtypes[i])
            & (areas >= 0.75 * areas[i])
            & (areas <= 1.25 * areas[i])
        )
        candidate_mask = (
            similar_mask
            & (distances_m[i] <= 1000)
            & (close_days < close_days[i])
            & (close_days >= close_days[i] - 180)
        )
        nearest = sorted(
            zip(
                distances_m[i, candidate_mask],
                -close_days[candidate_mask],
                keys[candidate_mask],
            )
        )[:5]
        comparables += [
            (keys[i], rank, key, distance)
            for rank, (distance, _, key) in enumerate(nearest, 1)
        ]
    return sorted(comparables)


@pytest.fixture(scope="module", params=[32.0, 42.4])
def uneven_sales(request):
    """Generate spatially skewed sales: coincident points, dense and sparse clusters, a line and uniform noise."""
    rng = np.random.default_rng(int(request.param))
    offsets = np.vstack(
        [
            np.zeros((500, 2)),
            rng.normal(0.00135, 1e-9, (100, 2)) * [1, 0],
            rng.normal(0.004, 0.00002, (300, 2)),
            rng.normal(0.01, 0.001, (700, 2)),
            np.linspace([0.02, 0], [0.02, 0.06], 180),
            rng.uniform(0, 0.022, (620, 2)),
        ]
    )
    row_count = len(offsets)
    return pd.DataFrame(
        {
            "listingkey": rng.permutation(row_count) - 100,
            "latitude": request.param + 0.001 + offsets[:, 0],
            "longitude": -120 + offsets[:, 1],
            "subtype": rng.choice(
                ["Townhouse", "Condominium", "Cabin"], row_count, p=[0.8, 0.199, 0.001]
            ),
            "closedate": [
                datetime.date(2025, 1, 1) + datetime.timedelta(int(day))
                for day in 20 * rng.integers(0, 25, row_count)
            ],
            "area": np.where(
                rng.random(row_count) < 0.5,
                rng.choice([1200.0, 1600, 2000], row_count),
                rng.lognormal(7.4, 0.5, row_count),
            ),
            "price_per_sqft": rng.uniform(300, 900, row_count),
        }
    )


@pytest.mark.parametrize("leaf_points", [16, 10_000])
def test_density_clusters(spark, uneven_sales, leaf_points):
    clusters_df = density_clusters(
        spark.createDataFrame(uneven_sales), 150, 10, leaf_points
    )
    assert rows(clusters_df) == brute_force_clusters(uneven_sales)


def test_clustering_does_not_replicate_sales_to_all_neighboring_cells(spark, configure):
    configure({BROADCAST_BYTES_CONF: 10_000})
    # Synthetic sales, uniformly distributed over a town-sized area.
    lat_offsets, lon_offsets = np.random.default_rng(0).uniform(0, 0.025, (2, 3000))
    sales = pd.DataFrame(
        {
            "listingkey": range(3000),
            "latitude": 34 + lat_offsets,
            "longitude": -118 + lon_offsets,
        }
    )
    actual = []
    io_metrics = measure_io(
        spark,
        lambda: actual.extend(
            rows(density_clusters(spark.createDataFrame(sales), 150, 10))
        ),
    )
    assert actual == brute_force_clusters(sales)
    assert io_metrics.shuffled_bytes < 800 * len(sales)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_sales_hot_spots(request, spark, any_limits, folder):
    data_dir = request.getfixturevalue(folder)
    sales = pd.DataFrame(
        select(
            data_dir,
            "SELECT listingkey, lat AS latitude, lon AS longitude FROM home_sales WHERE located",
        )
    )
    assert rows(sales_hot_spots(spark, data_dir)) == brute_force_clusters(sales)


@pytest.mark.parametrize("block_rows", [60, 400, 700, 10_000])
def test_nearest_comparables(spark, uneven_sales, configure, block_rows):
    configure({TASK_ROWS_CONF: block_rows})
    comparables_df = nearest_comparables(spark.createDataFrame(uneven_sales))
    assert rows(
        comparables_df, "listingkey", "comp_rank", "comp_listingkey", "distance_m"
    ) == brute_force_comparables(uneven_sales)
