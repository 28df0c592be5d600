"""Tests for persisted job output, idempotency and recovery after failures."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.plans import rebuild
from homeledger.plans.cleaning.listings import clean_listings
from homeledger.plans.cleaning.outliers import iqr_outlier_filter
from homeledger.plans.cleaning.publishing import clean_sales, refresh_published_tiers
from homeledger.plans.cleaning.repairs import repair_garbled_text
from homeledger.plans.cleaning.sales import rejected_sales, sales_analysis_ready
from homeledger.plans.history.loads import (
    append_new_extracts,
    replace_pulled_months,
    upsert_sold_pulls,
)
from homeledger.plans.history.periods import listing_status_periods
from homeledger.plans.market.prices import (
    DuplicateKeyError,
    home_sales_table,
    require_unique,
)
from homeledger.plans.profiling.exact import profile_sold_history
from homeledger.runtime import TASK_ROWS_CONF
from homeledger.sinks.commits import KeyedTable, Loads, CommitLog
from homeledger.sinks.key_ranges import RangePartitionedTable
from homeledger.sinks.tables import (
    repartition_by_month,
    read_months,
    replace_months,
    write_by_month,
)
from homeledger.sinks.tiers import read_tiers
from homeledger.sources.tables import load_table
from tests.support import (
    read_csv_rows,
    make_extract_file,
    make_record,
    rows,
    measure_io,
)


def get_data_file_mtimes(folder: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def make_failing_df(spark):
    """Return a DataFrame whose last row raises an error, so a write fails after other tasks have finished."""
    month = F.when(F.col("id") < 3, "202503").otherwise(
        F.raise_error("stopped on purpose")
    )
    return spark.range(0, 4, 1, 4).withColumn("source_month", month)


def test_cleaning_publishes_tiers_that_match_its_reports(spark, sample_dir, output_dir):
    clean_sales(spark, sample_dir, output_dir)
    summary = dict(clean_sales(spark, sample_dir, output_dir).collect())

    tiers = read_tiers(spark, f"{output_dir}/tiers")
    assert [tier.count() for tier in tiers] == [
        summary[name] for name in ("initial_rows", "cleaned_rows", "geo_valid_rows")
    ]
    assert [len(schema.get_data_fields(tier.columns)) for tier in tiers] == [
        106,
        *[summary["final_columns"]] * 2,
    ]
    assert not set(tiers.analysis_ready.columns) & set(schema.PRIVATE_FIELDS)

    expected_row_counts = {
        "dropped_columns": summary["dropped_columns"],
        "flag_counts": 21,
        "column_types": summary["final_columns"],
        "geo_quality": 5,
    }
    for name, row_count in expected_row_counts.items():
        assert (
            len(get_data_file_mtimes(f"{output_dir}/reports/{name}")),
            len(read_csv_rows(f"{output_dir}/reports/{name}")),
        ) == (1, row_count)
    (summary_file,) = get_data_file_mtimes(f"{output_dir}/reports/summary")
    lines = summary_file.read_text().splitlines()
    assert f"Cleaned rows: {summary['cleaned_rows']}" in lines
    assert lines[-21:] == [
        row["summary_line"]
        for row in read_csv_rows(f"{output_dir}/reports/flag_counts")
    ]


def test_cleaning_accepts_csv_with_padded_headers_and_missing_columns(
    spark, tmp_path, empty_dir, output_dir
):
    csv_path = tmp_path / "sales.csv"
    csv_path.write_text(
        " ClosePrice ,LivingArea,DaysOnMarket,ListingContractDate,CloseDate,Unit No.\n"
        '"$500,000",1000,3,2025-01-01,2025-02-01,4\n0,1000,3,2025-01-01,2025-02-01,5\n'
    )
    summary = dict(
        clean_sales(spark, empty_dir, output_dir, sales_path=str(csv_path)).collect()
    )
    assert [
        summary[name]
        for name in (
            "initial_rows",
            "cleaned_rows",
            "geo_valid_rows",
            "initial_columns",
        )
    ] == [2, 1, 0, 8]


def test_refresh_overwrites_pulled_months_in_all_tiers_and_preserves_schema(
    spark, data_folder, output_dir
):
    history = [
        make_record(key, source_month=f"20250{key}", flooring="Tile")
        for key in (1, 2, 3)
    ]
    refresh_published_tiers(spark, data_folder(sold_history=history), output_dir)
    original_dtypes = [tier.dtypes for tier in read_tiers(spark, f"{output_dir}/tiers")]
    original_mtimes = get_data_file_mtimes(
        f"{output_dir}/tiers/geo_valid/month_folder=202501"
    )

    pulls = [
        make_record(8, source_month="202502", closeprice="0"),
        make_record(9, source_month="202504", buildername="Elm"),
    ]
    data_dir = data_folder(sold_pulls=pulls)
    for _ in range(2):
        refresh_published_tiers(spark, data_dir, output_dir)
        tiers = read_tiers(spark, f"{output_dir}/tiers")
        assert [[key for (key,) in rows(tier, "listingkey")] for tier in tiers] == [
            [1, 3, 8, 9],
            [1, 3, 9],
            [1, 3, 9],
        ]
    assert [tier.dtypes for tier in tiers] == original_dtypes
    assert (
        original_mtimes
        and get_data_file_mtimes(f"{output_dir}/tiers/geo_valid/month_folder=202501")
        == original_mtimes
    )


def test_appending_a_pull_is_idempotent(spark, data_folder, output_dir):
    data_dir = data_folder(
        sold_history=[make_record(1, listagentemail="kept")],
        sold_pulls=[make_record(1, 5)],
    )
    for _ in range(2):
        assert rows(
            append_new_extracts(spark, data_dir, output_dir),
            "listingkey",
            "listagentemail",
        ) == [(1, "kept"), (1, None)]
    next_month_dir = data_folder("next", sold_pulls=[make_record(2, 35)])
    assert rows(
        append_new_extracts(spark, next_month_dir, output_dir), "listingkey"
    ) == [(1,), (1,), (2,)]


def test_second_pull_file_appends_only_its_own_rows(spark, data_folder, output_dir):
    data_dir = data_folder(sold_history=[make_record(1)], sold_pulls=[make_record(2)])
    append_new_extracts(spark, data_dir, output_dir)
    data_folder(sold_pulls=[make_record(2), make_record(3)])
    for _ in range(2):
        assert rows(append_new_extracts(spark, data_dir, output_dir), "listingkey") == [
            (1,),
            (2,),
            (2,),
            (3,),
        ]
    assert load_table(spark, output_dir, "sold_history").count() == 4


@pytest.mark.parametrize(
    ("job", "kind"), [(upsert_sold_pulls, "sold"), (listing_status_periods, "listing")]
)
def test_single_row_pull_rewrites_one_key_range(
    spark, data_folder, output_dir, configure, job, kind
):
    configure({TASK_ROWS_CONF: 100})
    job(
        spark,
        data_folder(
            **{f"{kind}_history": [make_record(2 * key) for key in range(1000)]}
        ),
        output_dir,
    )
    original_mtimes = get_data_file_mtimes(output_dir)
    incremental_dir = data_folder("later", **{f"{kind}_pulls": [make_record(777)]})
    results = []
    io_metrics = measure_io(
        spark, lambda: results.append(job(spark, incremental_dir, output_dir))
    )
    assert io_metrics.written < 300
    assert rows(results[0], "listingkey") == [
        (key,) for key in sorted([777, *range(0, 2000, 2)])
    ]
    assert all(
        path.stat().st_mtime_ns == mtime
        for path, mtime in original_mtimes.items()
        if "ranges" in path.parts
    )


def test_range_partitioned_table_accepts_out_of_range_keys_after_failed_write(
    spark, output_dir, configure
):
    configure({TASK_ROWS_CONF: 10})
    table = RangePartitionedTable.create(
        spark.range(10, 60).withColumn("source_month", F.lit("202503")),
        output_dir,
        "id",
        50,
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        table.rework(spark.range(4), make_failing_df(spark).union, 4)
    assert RangePartitionedTable.open(spark, output_dir) == table
    new_df = spark.createDataFrame([(-5, "x"), (99, "y")], "id long, extra string")
    updated_table = table.rework(
        new_df,
        lambda stored_df: stored_df.unionByName(new_df, allowMissingColumns=True),
        2,
    )
    assert set(updated_table.ranges) & set(table.ranges) == set(table.ranges[1:-1])
    assert rows(updated_table.read(), "id", "extra") == [
        (-5, "x"),
        *((key, None) for key in range(10, 60)),
        (99, "y"),
    ]


def test_month_overwrite_is_idempotent(spark, data_folder, output_dir):
    data_dir = data_folder(
        listing_history=[make_record(1, source_month="202501"), make_record(2, 9)],
        listing_pulls=[make_record(3)] * 2,
    )
    replace_pulled_months(spark, data_dir, output_dir)
    other_partition_dir = f"{output_dir}/listing_history.parquet/month_folder=202501"
    original_mtimes = get_data_file_mtimes(other_partition_dir)
    assert rows(replace_pulled_months(spark, data_dir, output_dir), "listingkey") == [
        (1,),
        (3,),
        (3,),
    ]
    assert (
        original_mtimes and get_data_file_mtimes(other_partition_dir) == original_mtimes
    )
    assert (
        load_table(spark, output_dir, "listing_history").dtypes
        == load_table(spark, data_dir, "listing_history").dtypes
    )


def test_upsert_is_idempotent(spark, data_folder, output_dir):
    history = [make_record(1, listagentemail="kept"), make_record(2, 9), make_record(3)]
    pulls = [
        make_record(1, 5, closeprice=None),
        make_record(2, 5, closeprice="1"),
        make_record(4),
    ]
    data_dir = data_folder(sold_history=history, sold_pulls=pulls)
    first_run_df = upsert_sold_pulls(spark, data_dir, output_dir)
    assert rows(
        first_run_df.filter("listingkey < 3"),
        "merge_action",
        "closeprice",
        "listagentemail",
    ) == [
        ("stale", "800000.0", None),
        ("updated", None, "kept"),
    ]
    assert [
        row["merge_action"] for row in read_csv_rows(f"{output_dir}/merge_actions")
    ] == ["inserted", "kept", "stale", "updated"]
    assert rows(
        upsert_sold_pulls(spark, data_dir, output_dir).drop("merge_action")
    ) == rows(first_run_df.drop("merge_action"))


def test_late_arriving_version_splits_existing_period(spark, data_folder, output_dir):
    data_dir = data_folder(
        listing_history=[make_record(1, day, mlsstatus="Active") for day in (0, 10, 20)]
    )
    assert rows(
        listing_status_periods(spark, data_dir, output_dir), "status", "versions"
    ) == [("active", 3)]
    data_folder(listing_pulls=[make_record(1, 5, mlsstatus="Pending")])
    for _ in range(2):
        periods = rows(
            listing_status_periods(spark, data_dir, output_dir),
            "valid_from",
            "status",
            "versions",
        )
        assert [period[1:] for period in periods] == [
            ("active", 1),
            ("pending", 1),
            ("active", 2),
        ]


def test_failed_write_is_not_visible_to_readers(spark, output_dir):
    stored_df = spark.createDataFrame([(9, "202503")], "id long, source_month string")
    commit_log = CommitLog(spark, f"{output_dir}/a")
    load_log = Loads(spark, f"{output_dir}/b")
    partitioned_dir = f"{output_dir}/c"
    commit_log.write(stored_df)
    load_log.append("first", stored_df)
    write_by_month(stored_df, partitioned_dir)
    for write in (
        commit_log.write,
        lambda df: load_log.append("second", df),
        lambda df: replace_months(df, partitioned_dir),
    ):
        with pytest.raises(Exception, match="stopped on purpose"):
            write(make_failing_df(spark))
    assert (
        rows(commit_log.read_last())
        == rows(load_log.read())
        == rows(read_months(spark, partitioned_dir))
        == [(9, "202503")]
    )
    load_log.append("second", stored_df)
    assert load_log.read().count() == 2


def test_keyed_table_reads_are_consistent_across_compactions(spark, output_dir):
    table = KeyedTable(spark, output_dir, ("key",), merge_width=2)
    expected = {}
    for batch_id, updates in enumerate(
        [{1: "a", 2: "b"}, {1: "c"}, {3: "d"}, {2: None}, {1: "e"}]
    ):
        table.upsert(
            spark.createDataFrame(updates.items(), "key long, value string"), batch_id
        )
        expected |= updates
        assert rows(table.read()) == sorted(expected.items())


def test_small_commits_are_compacted_without_rewriting_large_commit(spark, output_dir):
    table = KeyedTable(spark, output_dir, ("id",), merge_width=3)
    table.upsert(spark.range(20_000).selectExpr("id", "xxhash64(id) AS value"), 0)
    batches = [
        spark.range(batch_id, batch_id + 2, 1, 1).selectExpr(
            "id", f"{batch_id}L AS value"
        )
        for batch_id in range(1, 7)
    ]
    io_metrics = measure_io(
        spark,
        lambda: [
            table.upsert(batch_df, batch_id)
            for batch_id, batch_df in enumerate(batches, 1)
        ],
    )
    assert 12 < io_metrics.written < 40
    assert rows(table.read().filter("id BETWEEN 1 AND 7")) == [
        (key, min(key, 6)) for key in range(1, 8)
    ]


def test_cleaning_collects_statistics_during_write(spark, data_folder, output_dir):
    data_dir = data_folder(sold_history=[make_record(key) for key in range(1000)])
    expected_rows_read = (
        4 * 1000
    )  # One scan each for the months, the input and two tiers.
    assert (
        measure_io(spark, lambda: clean_sales(spark, data_dir, output_dir)).read
        < expected_rows_read + 100
    )


def test_repartition_by_month_shuffles_only_when_months_are_interleaved(spark):
    ids_df = spark.range(0, 2400, 1, 2 * spark.sparkContext.defaultParallelism + 4)
    ordered_df, interleaved_df = (
        ids_df.selectExpr(f"id {operation} AS source_month")
        for operation in ("div 100", "% 24")
    )
    assert (
        repartition_by_month(ordered_df) is ordered_df
        and repartition_by_month(interleaved_df) is not interleaved_df
    )


def test_analysis_ready_tier_is_written_as_standalone_table(
    spark, data_folder, output_dir
):
    history = [
        make_record(1, viewyn="TRUE", unparsedaddress="1 Main St"),
        make_record(2, closeprice="0"),
    ]
    sales_analysis_ready(spark, data_folder(sold_history=history), output_dir)
    stored_df = spark.read.parquet(f"{output_dir}/ready_sales")
    assert rows(stored_df, "listingkey", "closeprice", "viewyn", "year_month") == [
        (1, 800_000, True, "2025-03")
    ]
    assert not {"unparsedaddress", "flooring"} & set(stored_df.columns)


def test_rebuild_resumes_at_first_incomplete_stage(
    spark, data_folder, output_dir, monkeypatch
):
    data_dir = data_folder(
        extract_files=[
            make_extract_file(1, "ListingKey,PropertyType\n1,Residential\n2,Land")
        ]
    )
    with monkeypatch.context() as patcher:
        patcher.setattr(
            rebuild, "write_enriched_sales", lambda sold_df, *_: sold_df.limit(1)
        )
        with pytest.raises(rebuild.RowCountMismatch, match="enrich"):
            rebuild.rebuild_from_sources(spark, data_dir, output_dir)
    original_mtimes = get_data_file_mtimes(output_dir)

    assert rows(rebuild.rebuild_from_sources(spark, data_dir, output_dir)) == [
        ("202503", 0, 2, 1, 2, 0, 0, None)
    ]
    assert (
        original_mtimes
        and original_mtimes.items() < get_data_file_mtimes(output_dir).items()
    )


def test_profiling_writes_reports(spark, data_folder, output_dir):
    profile_sold_history(spark, data_folder(sold_history=[make_record(1)]), output_dir)
    profile_sold_history(
        spark,
        data_folder(sold_history=[make_record(2, propertytype="Land")]),
        output_dir,
    )
    reports = {
        path.name: read_csv_rows(str(path))
        for path in Path(output_dir, "sold_profile").iterdir()
    }
    assert reports.pop("shape") == [{"row_count": "2", "field_count": "82"}]
    expected_row_counts = {
        "missing_report": 82,
        "column_types": 82,
        "numeric_summary": 12,
        "property_type_counts": 2,
    }
    assert {
        name: len(report) for name, report in reports.items()
    } == expected_row_counts


def test_rejected_and_repaired_rows_preserve_other_columns(
    spark, data_folder, output_dir
):
    # The mojibake in the city name is synthetic test data.
    data_dir = data_folder(
        sold_history=[
            make_record(
                1, closeprice=" $0 ", latitude="NA", city="PeÃ±a", flooring="Peña"
            )
        ]
    )
    original = load_table(spark, data_dir, "sold_history").first().asDict()
    rejected_sales(spark, data_dir, output_dir)
    repair_garbled_text(spark, data_dir, output_dir)
    rejected, repaired = (
        spark.read.parquet(f"{output_dir}/{name}").first()
        for name in ("rejected_sales", "repaired_history")
    )
    assert rejected.asDict() == original | {"reasons": ["invalid_close_price_flag"]}
    assert repaired.asDict() == original | {"city": "Peña"}


def test_usable_listings_exclude_private_fields(spark, data_folder, output_dir):
    clean_listings(
        spark,
        data_folder(
            listing_history=[
                make_record(1, closedate=None),
                make_record(2, listprice="0"),
            ]
        ),
        output_dir,
    )
    usable_df = spark.read.parquet(f"{output_dir}/usable_listings")
    assert rows(usable_df, "listingkey") == [(1,)]
    assert not set(usable_df.columns) & set(schema.PRIVATE_FIELDS)


def test_outlier_filter_writes_iqr_bounds_and_filtered_rows(
    spark, data_folder, output_dir
):
    history = [
        make_record(key, closeprice=str(price))
        for key, price in enumerate([10, 20, 30, 40, 71])
    ]
    iqr_outlier_filter(spark, data_folder(sold_history=history), output_dir)
    bounds_df = spark.read.parquet(f"{output_dir}/outlier_fences").filter(
        "column_name = 'closeprice'"
    )
    assert rows(bounds_df) == [("Residential", "closeprice", 20, 40, -10, 70)]
    assert rows(
        spark.read.parquet(f"{output_dir}/sales_without_outliers"), "listingkey"
    ) == [(0,), (1,), (2,), (3,)]


def test_home_sales_are_partitioned_by_closing_month_with_unique_keys(
    spark, data_folder, output_dir
):
    sales_df = home_sales_table(
        spark,
        data_folder(
            sold_history=[make_record(1), make_record(1, 9, closedate="2025-04-02")]
        ),
        output_dir,
    )
    assert {path.parent.name for path in get_data_file_mtimes(output_dir)} == {
        "year_month=2025-04"
    }
    with pytest.raises(DuplicateKeyError):
        require_unique(sales_df.union(sales_df), "listingkey")
