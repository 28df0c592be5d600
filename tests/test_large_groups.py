"""Test that quantiles, row ordering and joins stay correct when large groups are split across tasks."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from homeledger.operators import quantiles
from homeledger.operators.joins import join_lookup, find_skewed_keys
from homeledger.operators.ordering import add_sequence_columns, add_row_numbers
from homeledger.operators.quantiles import Quantile, summarize
from homeledger.runtime import TASK_ROWS_CONF, checkpoint
from tests.support import get_physical_plan, rows

QUANTILE_PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.999, 1]


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(3)
    return {
        "spread": rng.lognormal(13, 2, 30_000),
        "rising": np.arange(5_000.0),
        "ties": rng.integers(-2, 3, 8_000).astype(float),
        "constant": np.full(3_000, 0.1),
        "two halves": np.repeat([-1e300, 1e300], 2_000),
        "one bit apart": 34.05 + np.spacing(34.05) * rng.permutation(4_000),
        "just crowded": rng.normal(size=26),
        "single": np.array([7.0]),
        None: rng.normal(size=700),
    }


@pytest.fixture
def values(spark, groups):
    pairs = [
        (key, value) for key, group_values in groups.items() for value in group_values
    ]
    pairs += [("blank", None), ("ties", None)] * 50
    keys, numbers = zip(*pairs)
    return checkpoint(
        spark.createDataFrame(pa.table({"key": keys, "value": numbers})).repartition(7)
    ).frame


def test_quantiles_are_exact(values, groups, any_limits):
    measures = {
        f"q{index}": Quantile("value", probability)
        for index, probability in enumerate(QUANTILE_PROBABILITIES)
    }
    actual = {
        key: stats
        for key, *stats in summarize(
            values, ["key"], {"n": F.count("value"), **measures}
        ).collect()
    }
    assert actual.pop("blank") == [0] + [None] * len(QUANTILE_PROBABILITIES)
    for key, group_values in groups.items():
        assert actual[key] == pytest.approx(
            [len(group_values), *np.quantile(group_values, QUANTILE_PROBABILITIES)],
            rel=1e-15,
            abs=1e-15,
        )


def test_narrowed_quantile_bounds_respect_task_row_limit(values, configure):
    configure({TASK_ROWS_CONF: 50})
    bounds = quantiles.narrow_bounds(
        values, ["key"], [Quantile("value", 0.5)], find_skewed_keys(values, ["key"])
    )
    in_bounds_df = join_lookup(values, bounds, ["key"]).filter(
        "_low_0 < value AND value < _high_0"
    )
    assert 0 < in_bounds_df.groupBy("key").count().agg(F.max("count")).first()[0] <= 50


def test_rows_are_numbered_across_blocks(spark, any_limits):
    checkpointed = checkpoint(
        spark.range(0, 300, 1, 5).withColumn("score", F.col("id") % 7)
    )
    numbered_df = add_row_numbers(checkpointed, [F.desc("score"), F.col("id")], "place")
    assert rows(numbered_df, "place", "id") == list(
        enumerate(sorted(range(300), key=lambda n: (-(n % 7), n)), 1)
    )


def test_lag_and_lead_are_computed_across_blocks(spark, any_limits):
    times_by_key = {
        0: list(range(0, 400, 2)),
        1: list(range(1, 121, 2)),
        2: [5, 9],
        3: [1],
    }
    df = spark.createDataFrame(
        [(key, time) for key, times in times_by_key.items() for time in times],
        "key long, time long",
    )
    sequenced_df = add_sequence_columns(checkpoint(df), ["key"], "time", "time")
    assert rows(
        sequenced_df, "key", "time", "previous", "following", "rows_from_here"
    ) == [
        (key, *row)
        for key, times in times_by_key.items()
        for row in zip(
            times, [None, *times], [*times[1:], None], range(len(times), 0, -1)
        )
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, any_limits, how):
    df = spark.range(0, 400, 1, 8).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 3 > 0 THEN id END AS key"
    )
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (None, "c"), (5, "d"), (6, "e")], "key long, label string"
    )
    expected_df = df.join(
        lookup_df.toDF("other", "label"), F.expr("key <=> other"), how
    ).drop("other")
    assert rows(join_lookup(df, lookup_df, ["key"], how)) == rows(expected_df)


def test_large_lookup_is_not_broadcast_and_skewed_key_is_salted(
    spark, tight_limits, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    joined_df = join_lookup(
        spark.range(0, 400, 1, 8).selectExpr("id div 400 AS key"),
        spark.range(50).toDF("key"),
        ["key"],
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert len(set(joined_df.select("key", F.spark_partition_id()).collect())) > 1
