"""Tests for duplicate key groups that exceed the per-task row limit."""

from collections import Counter

from homeledger.llm.twins import DuplicateKeys
from tests.support import rows

KEYS = [1] * 130 + [2, 2, None, None, None, *range(3, 40)]


def make_keyed_table(spark):
    return spark.createDataFrame(
        [(key, row_id) for row_id, key in enumerate(KEYS)], "key long, serial int"
    ).coalesce(2)


def test_row_numbers_are_consecutive_from_one_per_key(spark, any_limits):
    df = make_keyed_table(spark)
    numbered_rows = (
        DuplicateKeys(df.select("key"), ["key"]).numbered(df, "turn").collect()
    )
    expected = [
        (key, i + 1) for key, count in Counter(KEYS).items() for i in range(count)
    ]
    assert Counter((row.key, row.turn) for row in numbered_rows) == Counter(expected)
    assert {row.serial: row.key for row in numbered_rows} == dict(enumerate(KEYS))


def test_deduplicates_to_one_row_per_requested_key(spark, any_limits):
    df = make_keyed_table(spark)
    deduplicated_rows = rows(
        DuplicateKeys(df, ["key"]).one_each(df, spark.range(5).toDF("key")),
        "key",
        "serial",
    )
    assert (
        [key for key, _ in deduplicated_rows]
        == [KEYS[row_id] for _, row_id in deduplicated_rows]
        == [1, 2, 3, 4]
    )


def test_skewed_key_is_numbered_across_multiple_partitions(
    spark, tight_limits, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = make_keyed_table(spark)
    key_partitions = (
        DuplicateKeys(df, ["key"])
        .numbered(df, "turn")
        .selectExpr("key", "spark_partition_id() AS task")
        .collect()
    )
    assert len({row.task for row in key_partitions if row.key == 1}) > 1
