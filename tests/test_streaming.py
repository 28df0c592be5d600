"""Streaming jobs give the batch answer whatever the batches, the order of arrival and the stops."""

import re

import pytest
from pyspark.errors import StreamingQueryException

from homeledger.catalog import JOB_GROUPS
from homeledger.sinks.commits import CommitLog
from homeledger.statements import load_duckdb_statements
from homeledger.streaming import ingest, listings, runner, sales
from homeledger.streaming.runner import for_each_batch
from tests.awkward_data import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_extract_file,
    connect_duckdb,
    make_feed_page,
    get_physical_plan,
    make_record,
    rows,
    measure_io,
)

STREAMED_TABLES = ("sold_history", "listing_history", "feed_pages", "extract_files")


def stop_after_storing(stream, store, *arguments):
    """Stand in for ``for_each_batch`` and fail once a batch is stored but before Spark has noted that."""

    def store_and_stop(batch, number):
        store(batch, number)
        raise RuntimeError("stopped on purpose")

    for_each_batch(stream, store_and_stop, *arguments)


@pytest.mark.parametrize("job", JOB_GROUPS["Streaming"], ids=lambda job: job.__name__)
def test_shuffled_arrivals_with_a_stop(
    spark, data_folder, output_dir, configure, monkeypatch, job
):
    configure({runner.BATCH_BYTES_CONF: 1})
    tables = make_edge_case_tables()

    def arrive(part: int) -> None:
        data_folder(**{name: tables[name][part::3] for name in STREAMED_TABLES})

    arrive(0)
    data_dir = data_folder(mortgage_rates=tables["mortgage_rates"])
    job(spark, data_dir, output_dir)

    arrive(1)
    arrive(2)
    with monkeypatch.context() as patched:
        for module in (ingest, listings, runner, sales):
            patched.setattr(module, "for_each_batch", stop_after_storing)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            job(spark, data_dir, output_dir)

    expected = connect_duckdb(data_dir).sql(load_duckdb_statements()[job.__name__])
    for _ in range(2):
        assert_same_rows(job(spark, data_dir, output_dir), expected)


def test_corrections_leave_no_trace_in_the_totals(spark, data_folder, output_dir):
    first = [
        make_record(1, closeprice="1e30"),
        make_record(2, closeprice="100.25"),
        make_record(3, countyorparish="Birch"),
    ]
    sales.stream_monthly_market(spark, data_folder(sold_history=first), output_dir)
    corrections = [
        make_record(1, 5, closeprice="200"),
        make_record(2, -5, closeprice="7"),
        make_record(3, 5, mlsstatus="Canceled"),
    ]
    totals = sales.stream_monthly_market(
        spark, data_folder(sold_history=corrections), output_dir
    )
    assert rows(totals, "county", "sale_count", "volume") == [("Alder", 2, 300.25)]


def test_streamed_tiers_are_nested_and_free_of_private_fields(
    spark, data_folder, output_dir
):
    history = [
        make_record(1),
        make_record(2, latitude=None),
        make_record(3, closeprice=None),
    ]
    sales.stream_clean_sales(spark, data_folder(sold_history=history), output_dir)
    tiers = [
        CommitLog(spark, f"{output_dir}/streamed_tiers/{name}").read_all()
        for name in ("flagged", "analysis_ready", "geo_valid")
    ]
    assert [(tier.count(), "unparsedaddress" in tier.columns) for tier in tiers] == [
        (3, True),
        (2, False),
        (1, False),
    ]


def test_bad_pages_and_long_records_are_quarantined(spark, data_folder, output_dir):
    data_dir = data_folder(
        feed_pages=[make_feed_page(1, "{")],
        extract_files=[make_extract_file(1, "City,New\nA,b\nA,b,c")],
    )
    ingest.stream_feed_records(spark, data_dir, output_dir)
    ingest.stream_extract_files(spark, data_dir, output_dir)
    assert rows(
        CommitLog(spark, f"{output_dir}/bad_pages").read_all(), "page_json", "problem"
    ) == [("{", "malformed body")]
    assert rows(
        CommitLog(spark, f"{output_dir}/long_records").read_all(),
        "file_id",
        "record_text",
    ) == [(1, "A,b,c")]
    assert rows(
        CommitLog(spark, f"{output_dir}/delivered_sold").read_all(),
        "city",
        "other_cells",
    ) == [("A", {"new": "b"})]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (sales.stream_monthly_market, "sold_history"),
        (listings.stream_listing_state, "listing_history"),
    ],
)
def test_a_batch_costs_the_same_after_ten_times_the_history(
    spark, data_folder, tmp_path, job, table
):
    def cost(history_rows: int) -> tuple[int, int]:
        name = f"data{history_rows}"
        output_dir = str(tmp_path / f"out{history_rows}")
        job(
            spark,
            data_folder(
                name, **{table: [make_record(key) for key in range(history_rows)]}
            ),
            output_dir,
        )
        keys = range(0, history_rows, history_rows // 200)
        data_dir = data_folder(
            name,
            **{
                table: [
                    make_record(key, 5, closeprice="9", listprice="9") for key in keys
                ]
            },
        )
        return measure_io(spark, lambda: job(spark, data_dir, output_dir))[:2]

    assert cost(1000) == cost(10_000) < (3000, 0)


@pytest.mark.parametrize(
    "job", [sales.stream_monthly_market, listings.stream_listing_state]
)
def test_a_stop_after_the_state_was_read_books_nothing_twice(
    spark, data_folder, output_dir, monkeypatch, job
):
    def arrive(day: int, price: str) -> str:
        return data_folder(
            **dict.fromkeys(
                STREAMED_TABLES[:2],
                [make_record(1, day, closeprice=price, listprice=price)],
            )
        )

    def stop_in_the_second_query(stream, store, folder, *mode):
        (stop_after_storing if mode else for_each_batch)(stream, store, folder, *mode)

    job(spark, arrive(0, "9"), output_dir)
    data_dir = arrive(1, "7")
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patched.setattr(runner, "for_each_batch", stop_in_the_second_query)
        job(spark, data_dir, output_dir)
    assert_same_rows(
        job(spark, data_dir, output_dir),
        connect_duckdb(data_dir).sql(load_duckdb_statements()[job.__name__]),
    )


def test_one_keys_versions_of_a_period_are_matched_in_several_tasks(
    spark, data_folder, output_dir
):
    offers = [make_record(1, hour / 24, mlsstatus="Active") for hour in range(40)]
    data_dir = data_folder(listing_history=offers, sold_history=[make_record(1, 2)])
    matches = listings.stream_listing_sale_match(spark, data_dir, output_dir)
    assert (
        matches.count() == 40
        and matches.selectExpr("input_file_name()").distinct().count() > 1
    )


@pytest.mark.parametrize("job", [sales.stream_clean_sales, ingest.stream_extract_files])
def test_copies_are_reduced_in_the_jvm_before_the_shuffle(
    spark, empty_dir, monkeypatch, job
):
    def show_plan(stream, *_):
        raise RuntimeError(get_physical_plan(stream))

    monkeypatch.setattr(runner, "for_each_batch", show_plan)
    with pytest.raises(RuntimeError, match="partial_min") as stopped:
        job(spark, empty_dir)
    assert not re.search("Python|Arrow|Pandas", str(stopped.value))
