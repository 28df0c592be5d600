"""Helpers for comparing results and building small test datasets."""

import contextlib
import csv
import datetime
import io
import math
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from homeledger import schema
from homeledger.statements import expand_query

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
POINT = pa.struct({"lon": pa.float64(), "lat": pa.float64()})


def _history_schema(fields: tuple[str, ...]) -> pa.Schema:
    string_fields = {name: pa.string() for name in fields if name != "listingkey"}
    return pa.schema(
        {
            "listingkey": pa.int64(),
            "source_month": pa.string(),
            "pulled_at": UTC_TIMESTAMP,
            **string_fields,
        }
    )


_INGEST_METADATA_FIELDS = {
    "feed_kind": pa.string(),
    "source_month": pa.string(),
    "pulled_at": UTC_TIMESTAMP,
}
TABLE_SCHEMAS = {
    "sold_history": _history_schema(schema.HISTORY_FIELDS),
    "sold_pulls": _history_schema(schema.SOLD_FIELDS),
    "listing_history": _history_schema(schema.LISTING_FIELDS),
    "listing_pulls": _history_schema(schema.LISTING_FIELDS),
    "feed_pages": pa.schema(
        {"page_id": pa.int64(), "pull_id": pa.int64(), **_INGEST_METADATA_FIELDS}
        | {"page_no": pa.int32(), "http_status": pa.int32(), "page_json": pa.string()}
    ),
    "extract_files": pa.schema(
        {"file_id": pa.int64(), "file_name": pa.string(), **_INGEST_METADATA_FIELDS}
        | {"text_encoding": pa.string(), "file_bytes": pa.binary()}
    ),
    "monthly_files": pa.schema(
        {
            "file_id": pa.int64(),
            "feed_kind": pa.string(),
            "source_month": pa.string(),
            "file_bytes": pa.binary(),
        }
    ),
    "mortgage_rates": pa.schema(
        {"observation_date": pa.string(), "rate_text": pa.string()}
    ),
    "school_districts": pa.schema(
        {
            "district_id": pa.int64(),
            "district_name": pa.string(),
            "district_level": pa.string(),
        }
        | {"rings": pa.list_(pa.list_(POINT))}
    ),
}


def make_timestamp(days: float = 0) -> datetime.datetime:
    """Return the UTC timestamp ``days`` days after 2025-04-01."""
    return datetime.datetime(2025, 4, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        days=days
    )


def make_record(listingkey: int, pulled: float = 0, **overrides) -> dict:
    """Build a valid synthetic home sale record with ``overrides`` applied."""
    return {
        "listingkey": listingkey,
        "source_month": "202503",
        "pulled_at": make_timestamp(pulled),
        "propertytype": "Residential",
        "propertysubtype": "Townhouse",
        "mlsstatus": "Closed",
        "listingcontractdate": "2025-01-10",
        "purchasecontractdate": "2025-02-01",
        "closedate": "2025-03-05",
        "closeprice": "800000.0",
        "listprice": "790000.0",
        "livingarea": "1600.0",
        "daysonmarket": "22",
        "bedroomstotal": "3.0",
        "bathroomstotalinteger": "2.0",
        "latitude": "34.1",
        "longitude": "-118.2",
        "countyorparish": "Alder",
        "city": "Brook",
        "postalcode": "90001",
    } | overrides


def make_feed_page(page_id: int, body: str | None, **overrides) -> dict:
    """Build a ``feed_pages`` row for the March 2025 sold feed."""
    metadata = {
        "pull_id": 1,
        "feed_kind": "sold",
        "source_month": "202503",
        "page_no": 1,
        "pulled_at": make_timestamp(),
    }
    return {
        "page_id": page_id,
        **metadata,
        "http_status": 200,
        "page_json": body,
    } | overrides


def make_extract_file(
    file_id: int, content: str | bytes, encoding: str = "UTF-8", **overrides
) -> dict:
    """Build an ``extract_files`` row for the March 2025 sold feed."""
    metadata = {
        "feed_kind": "sold",
        "source_month": "202503",
        "pulled_at": make_timestamp(),
        "text_encoding": encoding,
    }
    file_bytes = content if isinstance(content, bytes) else content.encode(encoding)
    return {
        "file_id": file_id,
        "file_name": f"file{file_id}.csv",
        **metadata,
        "file_bytes": file_bytes,
    } | overrides


def append_rows(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table, and create any other missing tables as empty."""
    for name, table_schema in TABLE_SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(
                pa.Table.from_pylist(tables.get(name, []), table_schema), part_path
            )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def select(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query and return its rows. The query may reference shared tables such as ``home_sales``."""
    return pa.table(connect_duckdb(data_dir).sql(expand_query(query))).to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def read_csv_rows(directory: str, encoding: str = "utf-8") -> list[dict]:
    """Read the rows of all CSV part files under ``directory`` with Python's ``csv`` module."""
    texts = (
        path.read_bytes().decode(encoding)
        for path in sorted(Path(directory).rglob("part-*.csv"))
    )
    return [
        row for text in texts for row in csv.DictReader(io.StringIO(text, newline=""))
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


class IOMetrics(NamedTuple):
    """Totals for a set of Spark jobs: input rows, output rows, job count, shuffle bytes and input bytes."""

    read: int
    written: int
    jobs: int
    shuffled_bytes: int
    read_bytes: int


def measure_io(spark: SparkSession, action: Callable[[], object]) -> IOMetrics:
    """Run ``action`` and aggregate the task metrics Spark recorded during the call."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    stage_ids = set()
    for job_id in job_ids:
        planned_stage_ids = list(tracker.getJobInfo(job_id).stageIds)
        retained_stage_ids = [
            stage_id for stage_id in planned_stage_ids if tracker.getStageInfo(stage_id)
        ]
        # In long sessions Spark evicts skipped stages first. They do no I/O, but every other stage must be retained.
        assert (
            len(planned_stage_ids) - len(retained_stage_ids)
            <= context.statusStore().job(job_id).numSkippedStages()
        )
        stage_ids.update(retained_stage_ids)
    stages = [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    rows_read = sum(stage.inputRecords() for stage in stages)
    rows_written = sum(stage.outputRecords() for stage in stages)
    bytes_read = sum(stage.inputBytes() for stage in stages)
    return IOMetrics(
        rows_read,
        rows_written,
        len(job_ids),
        sum(stage.shuffleWriteBytes() for stage in stages),
        bytes_read,
    )


def find_connected_components(nodes: Iterable, edges: list) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours = {node: [] for node in nodes}
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    component_ids = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        (value is None, value) if not isinstance(value, float) else (False, 0)
        for value in row
    )
    return non_float_key, tuple(value for value in row if isinstance(value, float))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _normalize_type(dtype: pa.DataType) -> str:
    return (
        "list"
        if pa.types.is_list(dtype)
        else "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
    )


def assert_same_rows(df: DataFrame, relation) -> None:
    """Assert that a Spark DataFrame and a DuckDB relation have the same schema and rows, ignoring row order."""
    tables = df.toArrow(), pa.table(relation)
    actual, expected = (
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in tables
    )
    assert actual == expected, [
        pair for pair in zip(actual, expected) if pair[0] != pair[1]
    ]
    actual, expected = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key) for table in tables
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"
