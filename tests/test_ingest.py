"""Tests for reading feed pages and CSV files, and for ingest job outputs. All test data is synthetic."""

import csv
import io
import itertools
import json
import os
import random
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from homeledger import schema
from homeledger.operators.homes import get_latest_records
from homeledger.plans.cleaning.deliverables import publish_csv_deliverables
from homeledger.plans.cleaning.publishing import clean_sales
from homeledger.plans.ingest import consolidation
from homeledger.plans.ingest.export import export_history_csv, extend_listings_csv
from homeledger.plans.ingest.extraction import (
    extract_listing_months,
    extract_sold_months,
)
from homeledger.plans.ingest.importing import import_monthly_extracts
from homeledger.plans.profiling.exact import property_type_counts
from homeledger.plans.rates.enrichment import enrich_sales_with_rates
from homeledger.runtime import BROADCAST_BYTES_CONF
from homeledger.sinks.csv_files import write_csv_table
from homeledger.sources import extracts
from homeledger.sources.csv_files import WHOLE_FILE_BYTES_CONF, read_csv_table
from homeledger.sources.feed import (
    validate_pages,
    extract_page_records,
    read_feed_pages,
)
from homeledger.sources.rates import read_rate_series
from homeledger.sources.tables import load_table
from tests.awkward_data import TEXTS
from tests.support import (
    read_csv_rows,
    make_extract_file,
    make_feed_page,
    get_physical_plan,
    make_record,
    rows,
    measure_io,
)


def make_sold_page_body(key: str, close_date: str = "2025-03-05", **fields) -> str:
    return json.dumps(
        {
            "value": [
                {
                    "ListingKey": key,
                    "MlsStatus": "Closed",
                    "CloseDate": close_date,
                    **fields,
                }
            ]
        }
    )


def test_sold_extract_preserves_all_fields_as_received(spark, data_folder, output_dir):
    body = make_sold_page_body(
        "1",
        ClosePrice=17021321.0,
        City=' A, "B" ',
        ViewYN=True,
        ListAgentEmail="agent@mail.example",
    )
    pages = [
        make_feed_page(1, body),
        make_feed_page(2, body[:-3]),
        make_feed_page(3, body, http_status=500),
        make_feed_page(4, "{}", source_month="202504"),
    ]
    extract_sold_months(spark, data_folder(feed_pages=pages), output_dir)

    (written,) = read_csv_rows(f"{output_dir}/sold/extracts/month_folder=202503")
    assert list(written) == [schema.FEED_NAMES[field] for field in schema.SOLD_FIELDS]
    assert [written[name] for name in ("ClosePrice", "City", "ViewYN", "Stories")] == [
        "17021321.0",
        ' A, "B" ',
        "true",
        "",
    ]
    problems = {
        row["page_id"]: row["problem"]
        for row in read_csv_rows(f"{output_dir}/sold/bad_pages")
    }
    assert problems == {"2": "malformed body", "3": "error response"}
    exported = [
        tuple(row.values())
        for row in read_csv_rows(f"{output_dir}/sold/exported_records")
    ]
    assert exported == [("202503", "1"), ("202504", "0")]


def test_extract_rerun_overwrites_only_requested_months(spark, data_folder, output_dir):
    def make_month_page(key: int, month: int) -> dict:
        return make_feed_page(
            key,
            make_sold_page_body(str(key), f"2025-0{month}-01"),
            source_month=f"20250{month}",
        )

    extract_sold_months(
        spark,
        data_folder(feed_pages=[make_month_page(month, month) for month in (1, 2, 3)]),
        output_dir,
    )
    rerun_dir = data_folder(
        "later", feed_pages=[make_month_page(8, 1), make_month_page(9, 3)]
    )
    extract_sold_months(spark, rerun_dir, output_dir, months=["202501", "202502"])
    assert sorted(
        row["ListingKey"] for row in read_csv_rows(f"{output_dir}/sold/extracts")
    ) == ["3", "8"]


def test_reads_feed_pages_from_json_files(spark, tmp_path):
    for name, body in {
        "a": make_sold_page_body("1", Media=[{"City": "x"}]),
        "b": "{}",
        "c": make_sold_page_body("2")[:-1],
    }.items():
        (tmp_path / f"{name}.json").write_text(body.replace(", ", ",\n"))
    assert rows(read_feed_pages(spark, str(tmp_path), ["listingkey", "city"])) == [
        ("1", None)
    ]


def test_consolidation_keeps_all_columns_and_quarantines_records_with_extra_fields(
    spark, data_folder, output_dir
):
    files = [
        make_extract_file(
            1,
            'ListingKey, City ,City,UnitNumber,file_id\r\n1,"Peña\r\n""x""",other,4B,9\r\n2\r\n3,,,,,\r\n',
        ),
        make_extract_file(2, "City,ListingKey\nPeña,4", "ISO-8859-1"),
    ]
    data_dir = data_folder(extract_files=files)
    for _ in range(2):
        consolidation.consolidate_sold_history(spark, data_dir, output_dir)

    history = spark.read.parquet(f"{output_dir}/sold_history.parquet")
    assert rows(
        history, "listingkey", "city", "unitnumber", "file_id", "csv_file_id"
    ) == [
        ("1", 'Peña\r\n"x"', "4B", 1, "9"),
        ("2", None, None, 1, None),
        ("4", "Peña", None, 2, None),
    ]
    assert rows(
        spark.read.parquet(f"{output_dir}/sold/long_records"),
        "file_name",
        "record_text",
    ) == [("file1.csv", "3,,,,,")]


def test_every_header_name_becomes_a_column(spark, data_folder, output_dir):
    names = [
        *(f"extra{number}" for number in range(305)),
        "Unit No.",
        "2ndFloor",
        "x" * 150,
        "${env:HOME}",
        "`",
        "",
    ]
    content = f"{','.join(names)},Lot (sqft)\n{','.join(map(str, range(len(names))))},"
    consolidation.consolidate_sold_history(
        spark, data_folder(extract_files=[make_extract_file(1, content)]), output_dir
    )
    stored = spark.read.parquet(f"{output_dir}/sold_history.parquet").first().asDict()
    expected = {
        name.lower() or "csv_": str(index) for index, name in enumerate(names)
    } | {"lot (sqft)": None}
    assert expected.items() < stored.items()


def test_corrupt_files_do_not_affect_valid_files(spark, data_folder):
    corrupt_contents = [
        b'ListingKey,"City\n1,\xff\xfe',
        b'ListingKey,City\n2,5" pipe\n3,"open\n',
        bytes(range(256)),
    ]
    files = [
        make_extract_file(file_id, content)
        for file_id, content in enumerate(corrupt_contents)
    ]
    files.append(make_extract_file(9, "ListingKey,City\n9,Brook"))
    history = consolidation.consolidate_sold_history(
        spark, data_folder(extract_files=files)
    )
    assert rows(history.filter("file_id = 9"), "listingkey", "city") == [("9", "Brook")]


def test_reads_large_file_without_truncation(spark, data_folder):
    long_value = 'a,"\n' * 100_000
    lines = [
        "ListingKey,City",
        *(f"{key},Brook" for key in range(9_999)),
        '9999,"' + long_value.replace('"', '""') + '"',
    ]
    history = consolidation.consolidate_sold_history(
        spark, data_folder(extract_files=[make_extract_file(1, "\n".join(lines))])
    )
    assert dict(rows(history, "listingkey", "city")) == {
        str(key): "Brook" for key in range(9_999)
    } | {"9999": long_value}


def test_consolidation_requires_a_file_for_each_requested_month(spark, data_folder):
    data_dir = data_folder(
        extract_files=[
            make_extract_file(1, "City\nA"),
            make_extract_file(2, "City\nB", source_month="202504"),
        ]
    )
    assert rows(
        consolidation.consolidate_sold_history(spark, data_dir, months=["202504"]),
        "city",
    ) == [("B",)]
    with pytest.raises(FileNotFoundError, match="202505"):
        consolidation.consolidate_sold_history(
            spark, data_dir, months=["202503", "202505"]
        )


@pytest.fixture
def csv_folder(tmp_path):
    contents = {
        "Sold202501.csv": 'ListingKey,City,PropertyType\n1,"Peña, ""x""\ny",Land\n',
        "Sold202502.csv": " City ,ListingKey,City,Extra\r\nNA,2,ignored,e\r\nBrook,none,,\r\n",
        "Sold202503.csv": "ListingKey,City,PropertyType\n1, Brook ,Land\n",
        "Sold202504.csv": "",
        "Listing202501.csv": "ListingKey\n7\n",
    }
    (tmp_path / "csv").mkdir()
    for name, content in contents.items():
        (tmp_path / "csv" / name).write_bytes(content.encode("latin-1"))
    return str(tmp_path / "csv")


def test_import_aligns_columns_by_name_and_writes_usable_data_dir(
    spark, csv_folder, output_dir
):
    imported = import_monthly_extracts(spark, csv_folder, output_dir)
    assert rows(imported, "source_month", "listingkey", "city", "extra") == [
        ("202501", 1, 'Peña, "x"\ny', None),
        ("202502", 2, None, "e"),
        ("202503", 1, " Brook ", None),
    ]
    assert rows(
        spark.read.parquet(f"{output_dir}/sold/rows_without_key"), "listingkey", "city"
    ) == [("none", "Brook")]
    assert rows(property_type_counts(spark, output_dir)) == [
        (1, "Land", 2),
        (2, None, 1),
    ]
    with pytest.raises(FileNotFoundError, match="202505"):
        import_monthly_extracts(spark, csv_folder, months=["202501", "202505"])


def test_import_selects_prefix_by_kind_and_orders_records_regardless_of_mtime(
    spark, csv_folder
):
    for number, cities in {9: "early\n7,earlier", 10: "later\n7,last"}.items():
        path = Path(csv_folder, f"Listing202502_{number}.csv")
        path.write_text(f"ListingKey,City\n7,{cities}")
        os.utime(path, (0, 100 - number))
    imported = import_monthly_extracts(spark, csv_folder, kind=schema.LISTINGS)
    assert [city for _, city in rows(imported, "pulled_at", "city")] == [
        None,
        "early",
        "earlier",
        "later",
        "last",
    ]
    assert rows(get_latest_records(imported, "city")) == [(7, "last")]


@pytest.mark.parametrize("whole_file_bytes", [1 << 25, 10])
def test_import_and_consolidation_parse_csv_identically(
    spark, data_folder, tmp_path, configure, whole_file_bytes
):
    configure(
        {
            WHOLE_FILE_BYTES_CONF: whole_file_bytes,
            "spark.sql.files.maxPartitionBytes": 9000,
        }
    )
    input_rows = [
        (key, "\n" * 20_000 if key == 9 else text)
        for key, text in enumerate(generate_random_strings(1, 6000))
    ]
    content = io.StringIO()
    csv.writer(content).writerows(
        [(), ("ListingKey", "City"), *input_rows, (1, "12 Elm St", " Unit 4")]
    )
    (tmp_path / "csv files+1").mkdir()
    (tmp_path / "csv files+1" / "Sold202503.csv").write_bytes(
        content.getvalue().encode("latin-1")
    )
    data_dir = data_folder(
        extract_files=[make_extract_file(1, content.getvalue(), "ISO-8859-1")]
    )

    histories = {
        "imported": import_monthly_extracts(
            spark, str(tmp_path / "csv files+1"), str(tmp_path / "imported")
        ),
        "consolidated": consolidation.consolidate_sold_history(
            spark, data_dir, str(tmp_path / "consolidated")
        ),
    }
    for name, history in histories.items():
        assert rows(history.selectExpr("bigint(listingkey)", "city")) == input_rows
        quarantined = spark.read.parquet(str(tmp_path / name / "sold/long_records"))
        assert rows(quarantined, "record_text") == [("1,12 Elm St, Unit 4",)]
    assert [
        key for _, key in rows(histories["imported"], "pulled_at", "listingkey")
    ] == list(range(6000))


def test_read_csv_table_rejects_record_with_extra_fields(spark, tmp_path):
    (tmp_path / "sales.csv").write_text("ListingKey,City\n1,12 Elm St, Unit 4\n")
    with pytest.raises(ValueError, match="12 Elm St"):
        read_csv_table(spark, str(tmp_path / "sales.csv"))


def test_reads_rate_series_columns_by_position(spark, tmp_path):
    (tmp_path / "rates.csv").write_text(
        "observation_date,ANY_NAME\n2025-03-06,6.63\n2025-03-13,.\n"
    )
    assert rows(read_rate_series(spark, str(tmp_path / "rates.csv"))) == [
        (date(2025, 3, 6), 6.63),
        (date(2025, 3, 13), None),
    ]


def test_export_round_trips_through_external_csv_reader(spark, data_folder, output_dir):
    texts = dict(
        enumerate(
            text for text in TEXTS if text not in (None, "", "NA", "nan", "#N/A N/A")
        )
    )
    history = [
        make_record(key, buyeragentaor=text, buyeragencycompensation=text)
        for key, text in texts.items()
    ]
    export_history_csv(
        spark, data_folder("earlier", sold_history=[make_record(999)]), output_dir
    )
    read_back = export_history_csv(spark, data_folder(sold_history=history), output_dir)

    expected = {
        str(key): (text, text) for key, text in texts.items() if max(text) <= "\xff"
    }
    exported = read_csv_rows(f"{output_dir}/sold_history.csv", "latin-1")
    assert {
        row["ListingKey"]: (row["BuyerAgentAOR"], row["BuyerAgencyCompensation"])
        for row in exported
    } == expected
    assert {
        row.listingkey: (row.buyeragentaor, row.buyeragencycompensation)
        for row in read_back.collect()
    } == expected
    assert spark.read.parquet(f"{output_dir}/sold/unencodable_rows").count() == len(
        texts
    ) - len(expected)


@pytest.mark.parametrize("kind", [schema.SOLD, schema.LISTINGS])
def test_export_is_read_back_in_one_pass(spark, data_folder, output_dir, kind):
    # The synthetic address repeats, so the Parquet history compresses to a negligible size.
    table = schema.HISTORY_TABLES[kind]
    data_dir = data_folder(
        **{table: [make_record(1, unparsedaddress="Elm " * 500)] * 1000}
    )
    io_metrics = measure_io(
        spark, lambda: export_history_csv(spark, data_dir, output_dir, kind).collect()
    )
    size = sum(
        path.stat().st_size for path in Path(output_dir, f"{table}.csv").glob("part-*")
    )
    assert round(io_metrics.read_bytes / size) == 1


def test_export_handles_edge_case_rows_and_empty_history(spark):
    # Synthetic edge cases: a null key, an all-null row, duplicates and a missing-value marker.
    input_rows = [(None, " "), (None, None), (1, ""), (1, ""), (1, "NA")]
    history = spark.createDataFrame(input_rows, "listingkey bigint, city string")
    exported, empty = (
        export_history_csv(spark, {"sold_history": df})
        for df in (history, history.limit(0))
    )
    assert rows(exported, "listingkey", "city") == [
        *[("1", None)] * 3,
        (None, " "),
        (None, None),
    ]
    assert (empty.schema, rows(empty)) == (exported.schema, [])


def generate_random_strings(seed: int, count: int) -> list[str]:
    """Generate short random strings of characters that CSV readers and writers often mishandle."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices('",\r\n\\ \t#a\0\x1a\x85\xff', k=rng.randrange(1, 6)))
        for _ in range(count)
    ]


def test_export_preserves_random_strings(spark, data_folder):
    fields = ("buyeragentaor", "city", "buyeragencycompensation")
    input_rows = list(zip(*(generate_random_strings(seed, 4000) for seed in range(3))))
    history = [
        make_record(key, **dict(zip(fields, row))) for key, row in enumerate(input_rows)
    ]
    assert rows(
        export_history_csv(spark, data_folder(sold_history=history)), *fields
    ) == sorted(input_rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_consolidation_preserves_random_strings(spark, data_folder, line_end):
    fields = ("flooring", "city", "closeprice")
    input_rows = list(zip(*(generate_random_strings(seed, 4000) for seed in range(3))))
    content = io.StringIO()
    csv.writer(content, lineterminator=line_end).writerows([fields, *input_rows])
    data_dir = data_folder(
        extract_files=[make_extract_file(1, content.getvalue(), "ISO-8859-1")]
    )
    assert rows(
        consolidation.consolidate_sold_history(spark, data_dir), *fields
    ) == sorted(input_rows)


def test_extracts_only_json_objects_as_page_records(spark):
    items = [
        {"City": "a"},
        {"City": "b", "value": [{"City": "nested"}]},
        {},
        None,
        5,
        "",
        "{}",
        [],
        [{"City": "c"}],
    ]
    values = list(itertools.product(items, repeat=3))
    bodies = [
        (200, json.dumps({"value": value, "after": {"value": [{"City": "d"}]}}))
        for value in values
    ]
    records = extract_page_records(
        spark.createDataFrame(bodies, "http_status int, page_json string"), ["city"]
    )
    expected = Counter(
        item.get("City") for value in values for item in value if isinstance(item, dict)
    )
    assert Counter(row.city for row in records.collect()) == expected


def test_page_parsing_ignores_json_whitespace_and_rejects_trailing_content(spark):
    valid_bodies = [
        f'{{"value":[{{"City"{gap}:{gap}12.50,"ClosePrice"{gap}:17021321.0}}]}}'
        for gap in ("", "  ", "\t\r\n ")
    ]
    malformed_bodies = [
        valid_bodies[0] + suffix
        for suffix in (',{"end of page":""}', ',{"end of page":"1"}]}', "{}", "]")
    ]
    pages = spark.createDataFrame(
        [(200, body) for body in valid_bodies + malformed_bodies],
        "http_status int, page_json string",
    )
    records = extract_page_records(pages, ["city", "closeprice"])
    assert rows(records, "city", "closeprice") == [("12.50", "17021321.0")] * 3
    assert [row.problem for row in validate_pages(pages).collect()] == [None] * 3 + [
        "malformed body"
    ] * 4
    assert get_physical_plan(records).count('{"items":[') == 1


def test_listings_extract_contains_all_70_fields(spark, data_folder, output_dir):
    body = json.dumps(
        {
            "value": [
                {
                    "ListingKey": "5",
                    "ListingContractDate": "2025-03-31",
                    "Flooring": "Tile",
                }
            ]
        }
    )
    extract_listing_months(
        spark,
        data_folder(feed_pages=[make_feed_page(1, body, feed_kind="listings")]),
        output_dir,
    )
    (written,) = read_csv_rows(f"{output_dir}/listings/extracts/month_folder=202503")
    assert list(written) == [
        schema.FEED_NAMES[field] for field in schema.LISTING_FIELDS
    ]
    assert list(filter(None, written.values())) == ["5", "2025-03-31"]


def test_accents_are_preserved_through_export_enrichment_cleaning_and_publishing(
    spark, data_folder, tmp_path
):
    history = [
        make_record(1, city="La Cañada"),
        make_record(2, latitude=None),
        make_record(3, closedate=None),
    ]
    rates = [{"observation_date": "2025-03-06", "rate_text": "6.5"}]
    data_dir = data_folder(sold_history=history, mortgage_rates=rates)
    exported_dir, enriched_dir, cleaned_dir, published_dir = (
        str(tmp_path / name) for name in ("csv", "rates", "clean", "datasets")
    )
    export_history_csv(spark, data_dir, exported_dir)

    enrich_sales_with_rates(spark, [exported_dir, data_dir], enriched_dir)
    sales = spark.read.parquet(f"{enriched_dir}/enriched_sales")
    assert sales.columns == [*schema.HISTORY_FIELDS, "year_month", schema.RATE_COLUMN]
    assert rows(sales, "city", schema.RATE_COLUMN) == [
        ("Brook", 6.5),
        ("Brook", None),
        ("La Cañada", 6.5),
    ]
    assert read_csv_rows(f"{enriched_dir}/sales_without_rate") == [
        {"row_count": "3", "rows_without_rate": "1"}
    ]

    (part_file,) = Path(exported_dir, "sold_history.csv").glob("part-*")
    clean_sales(
        spark, data_dir, cleaned_dir, sales_path=str(part_file), encoding="ISO-8859-1"
    )
    assert rows(spark.read.parquet(f"{cleaned_dir}/tiers/geo_valid"), "city") == [
        ("La Cañada",)
    ]

    for _ in range(2):
        publish_csv_deliverables(
            spark, str(part_file), f"{data_dir}/mortgage_rates.parquet", published_dir
        )
    datasets = [
        read_csv_rows(f"{published_dir}/{name}.csv")
        for name in ("enriched", "flagged", "analysis_ready", "geo_valid")
    ]
    assert [
        (len(records), "UnparsedAddress" in records[0]) for records in datasets
    ] == [(3, True), (3, True), (2, False), (1, False)]
    assert (len(datasets[0][0]), len(datasets[1][0]), datasets[3][0]["City"]) == (
        84,
        106,
        "La Cañada",
    )


def write_large_csv(path: Path, keys: range) -> int:
    """Write one record per key with a long random address that compresses poorly, and return the file size."""
    rng = random.Random(keys.start)
    separators = itertools.cycle("\n" + " " * 99)
    records = "".join(
        f'{key},"{rng.randbytes(1000).hex()}{separator}Unit 4"\n'
        for key, separator in zip(keys, separators)
    )
    return path.write_text(f"ListingKey,UnparsedAddress\n{records}")


def test_publishing_does_not_shuffle_history(spark, empty_dir, tmp_path, output_dir):
    size = write_large_csv(tmp_path / "history.csv", range(1000))
    inputs = str(tmp_path / "history.csv"), f"{empty_dir}/mortgage_rates.parquet"
    assert (
        measure_io(
            spark, lambda: publish_csv_deliverables(spark, *inputs, output_dir)
        ).shuffled_bytes
        < size / 10
    )
    assert len(read_csv_rows(f"{output_dir}/flagged.csv")) == 1000


def test_publishing_does_not_inspect_its_output_files(
    spark, empty_dir, tmp_path, output_dir
):
    # The synthetic address repeats, so the Parquet copy of the flagged sales compresses to a negligible size.
    size = (tmp_path / "history.csv").write_text(
        "ListingKey,UnparsedAddress\n" + f"1,{'Elm ' * 500}\n" * 1000
    )
    inputs = str(tmp_path / "history.csv"), f"{empty_dir}/mortgage_rates.parquet"
    io_metrics = measure_io(
        spark, lambda: publish_csv_deliverables(spark, *inputs, output_dir)
    )
    # Expect three scans: inspecting the history, enriching it, and cleaning the enriched sales.
    assert round(io_metrics.read_bytes / size) == 3


def test_publishing_returns_edge_case_rows_as_written(
    spark, empty_dir, tmp_path, output_dir
):
    # Synthetic edge cases: a missing key, an empty row, duplicates and text that CSV tools often mishandle.
    input_rows = [
        ("", "Elm"),
        ("", ""),
        ("1", ""),
        ("1", ""),
        *(("2", text) for text in generate_random_strings(4, 300)),
    ]
    with (tmp_path / "history.csv").open("w", encoding="latin-1", newline="") as file:
        csv.writer(file).writerows([("ListingKey", "UnparsedAddress"), *input_rows])
    inputs = str(tmp_path / "history.csv"), f"{empty_dir}/mortgage_rates.parquet"
    published = publish_csv_deliverables(spark, *inputs, output_dir).fillna("")
    expected = sorted(
        (name, *row) for name in ("enriched", "flagged") for row in input_rows
    )
    assert rows(published, "dataset", "listingkey", "unparsedaddress") == expected


@pytest.mark.parametrize("whole_file_bytes", [1 << 25, 10])
@pytest.mark.parametrize("count", [0, 300])
def test_explicit_and_inferred_columns_give_the_same_table(
    spark, tmp_path, configure, whole_file_bytes, count
):
    configure({WHOLE_FILE_BYTES_CONF: whole_file_bytes})
    # Synthetic column names and values that CSV tools often mishandle.
    names, path = ["#Key", " City ", "city", "", 'a,"b"\r\nc', "\x1f`Unit No.`"], str(
        tmp_path / "sales.csv"
    )
    input_rows = list(
        zip(
            *(
                [None, "", *generate_random_strings(seed, count)][:count]
                for seed in range(len(names))
            )
        )
    )
    df = spark.createDataFrame(
        input_rows, ", ".join(f"c{index} string" for index in range(len(names)))
    )
    write_csv_table(df.toDF(*names), path)
    explicit_df = read_csv_table(spark, path, written_columns=names)
    inferred_df = read_csv_table(spark, path)
    assert (explicit_df.schema, rows(explicit_df)) == (
        inferred_df.schema,
        rows(inferred_df),
    )
    assert explicit_df.count() == count


def test_column_names_altered_by_encoding_are_read_back_as_stored(spark, tmp_path):
    # Synthetic column names: one prefixed with a misdecoded byte-order mark, and one not encodable in Latin-1.
    names = ["ï»¿Key", "東京"]
    path = str(tmp_path / "sales.csv")
    write_csv_table(spark.createDataFrame([("1", "x")], names), path, extracts.LATIN_1)
    stored = read_csv_table(spark, path, extracts.LATIN_1, written_columns=names)
    assert [row.asDict() for row in stored.collect()] == [{"key": "1", "??": "x"}]


def test_reads_large_file_without_shuffling_it_when_split_size_changes(
    spark, tmp_path, configure
):
    configure(
        {WHOLE_FILE_BYTES_CONF: 10, "spark.sql.files.maxPartitionBytes": 1_500_000}
    )
    path, actual = tmp_path / "part-0.csv", []
    size = write_large_csv(path, range(3000))

    def read_and_collect() -> None:
        df = read_csv_table(spark, str(path))
        configure({"spark.sql.files.maxPartitionBytes": 700_000})
        actual.extend(rows(df))

    assert measure_io(spark, read_and_collect).shuffled_bytes < size / 10
    assert actual == sorted(tuple(row.values()) for row in read_csv_rows(tmp_path))


def test_strips_bom_only_at_start_of_large_file(spark, tmp_path, configure):
    configure({WHOLE_FILE_BYTES_CONF: 10, "spark.sql.files.maxPartitionBytes": 8})
    (tmp_path / "sales.csv").write_text(
        '\ufeff"Home\nTown"\n\ufeffBrook\n\ufeffPeña', "utf-8"
    )
    assert rows(read_csv_table(spark, str(tmp_path / "sales.csv")), "home\ntown") == [
        ("\ufeffBrook",),
        ("\ufeffPeña",),
    ]


def test_csv_table_can_overwrite_its_source_files(spark, tmp_path):
    path = str(tmp_path / "sales +1.csv")
    write_csv_table(spark.range(0, 2, 1, 1), path)
    write_csv_table(read_csv_table(spark, path), path, overwrite=True)
    assert read_csv_rows(path) == [{"id": "0"}, {"id": "1"}]


def test_extend_listings_aligns_columns_by_name_across_encodings(
    spark, tmp_path, output_dir
):
    history = tmp_path / "history.csv"
    extract = tmp_path / "extract.csv"
    history.write_text("ListingKey,City,Unit No.\n1,Peña,4B\n", "latin-1")
    extract.write_text("City,ListingKey\nCañada,1\n東京,2\n", "utf-8")
    for _ in range(2):
        extend_listings_csv(spark, str(history), str(extract), output_dir)
    extended = f"{output_dir}/listing_history.csv"
    written = sorted(tuple(row.values()) for row in read_csv_rows(extended, "latin-1"))
    assert written == [("1", "Cañada", ""), ("1", "Peña", "4B")]
    assert rows(
        spark.read.parquet(f"{output_dir}/listings/unencodable_rows"), "city"
    ) == [("東京",)]
    with pytest.raises(ValueError, match="own input"):
        extend_listings_csv(spark, extended, str(extract), output_dir)


def test_extend_listings_scans_latin_1_history_only_to_inspect_and_write(
    spark, tmp_path, output_dir
):
    history = tmp_path / "history.csv"
    extract = tmp_path / "extract.csv"
    size = write_large_csv(history, range(990)) + write_large_csv(
        extract, range(990, 1000)
    )
    io_metrics = measure_io(
        spark,
        lambda: extend_listings_csv(spark, str(history), str(extract), output_dir),
    )
    assert round(io_metrics.read_bytes / size) == 2


@pytest.mark.parametrize(
    "encodings", list(itertools.product([extracts.LATIN_1, extracts.UTF_8], repeat=2))
)
def test_extend_listings_writes_or_quarantines_edge_case_rows_across_encodings(
    spark, tmp_path, output_dir, encodings
):
    # Synthetic edge cases: missing keys and empty, short or duplicate rows. Latin-1 files store the euro sign as "?".
    history = tmp_path / "history.csv"
    extract = tmp_path / "extract.csv"
    history.write_text(
        "ListingKey,City,source_month\n,Peña,202503\n,,\n1\n1\n2,€,202503\n",
        encodings[0],
        "replace",
    )
    extract.write_text(
        "City,ListingKey, read_as_latin_1\nNA,1,ÿ\n€,,x\n€,,x\n",
        encodings[1],
        "replace",
    )
    extended = extend_listings_csv(
        spark, str(history), str(extract), output_dir, *encodings
    )
    quarantined = spark.read.parquet(f"{output_dir}/listings/unencodable_rows")

    expected_written = [
        ("", "Peña", ""),
        ("", "", ""),
        ("1", "", ""),
        ("1", "", ""),
        ("1", "", "ÿ"),
    ]
    expected_quarantined = []
    if encodings[0] == extracts.UTF_8:
        expected_quarantined += [("2", "€", "202503", "")]
    else:
        expected_written += [("2", "?", "")]
    if encodings[1] == extracts.UTF_8:
        expected_quarantined += [("", "€", "", "x")] * 2
    else:
        expected_written += [("", "?", "x")] * 2
    assert extended.columns == ["listingkey", "city", "read_as_latin_1"]
    assert quarantined.columns == [
        "listingkey",
        "city",
        "source_month",
        "read_as_latin_1",
    ]
    assert (rows(extended.fillna("")), rows(quarantined.fillna(""))) == (
        sorted(expected_written),
        sorted(expected_quarantined),
    )


def test_extend_listings_does_not_shuffle_large_history_or_small_extract(
    spark, tmp_path, output_dir, configure
):
    configure({WHOLE_FILE_BYTES_CONF: 500_000})
    history = tmp_path / "history.csv"
    extract = tmp_path / "extract.csv"
    size = write_large_csv(history, range(800)) + write_large_csv(
        extract, range(800, 1000)
    )
    io_metrics = measure_io(
        spark,
        lambda: extend_listings_csv(spark, str(history), str(extract), output_dir),
    )
    assert io_metrics.shuffled_bytes < size / 10
    written = read_csv_rows(f"{output_dir}/listing_history.csv")
    assert sorted(int(row["ListingKey"]) for row in written) == list(range(1000))


def test_extend_listings_does_not_shuffle_history_with_many_lines(
    spark, tmp_path, output_dir, configure
):
    configure(
        {
            WHOLE_FILE_BYTES_CONF: 100_000,
            BROADCAST_BYTES_CONF: 4000,
            "spark.sql.files.maxPartitionBytes": 700_000,
        }
    )
    # Use random addresses so they compress poorly. One in a hundred spans multiple lines.
    rng = random.Random(0)
    units = itertools.cycle(['\n\nUnit "4"', *[""] * 99])
    input_rows = [
        (str(key), rng.randbytes(32).hex() + unit)
        for key, unit in zip(range(30_000), units)
    ]
    history = tmp_path / "history.csv"
    extract = tmp_path / "extract.csv"
    actual = []
    for path, records in ((history, input_rows[100:]), (extract, input_rows[:100])):
        with path.open("w", newline="") as file:
            csv.writer(file).writerows([("ListingKey", "UnparsedAddress"), *records])

    def extend_and_collect() -> None:
        actual.extend(
            rows(extend_listings_csv(spark, str(history), str(extract), output_dir))
        )

    assert (
        measure_io(spark, extend_and_collect).shuffled_bytes
        < history.stat().st_size / 10
    )
    assert actual == sorted(input_rows)


def test_file_is_split_into_records_only_once(spark, data_folder):
    data_dir = data_folder(extract_files=[make_extract_file(1, "City\nA")])
    split_df = extracts.split_files(load_table(spark, data_dir, "extract_files"))
    assert (
        get_physical_plan(extracts.repartition_in_chunks(split_df)).count(r"\r(?!\n)")
        == 1
    )
    chunks = extracts.save_chunks(split_df)
    for result in (
        consolidation.parse_history_rows(chunks, schema.SOLD),
        extracts.long_records(chunks.frame),
    ):
        assert "file_bytes" not in get_physical_plan(result)
