"""Parse CSV extracts stored as one file per row in the ``file_bytes`` column.

Each file has its own header and encoding, so a single CSV scan cannot read them. Files are instead split into
records and cells with Spark string functions, and cells are mapped to columns by header name.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.functions.cells import MISSING_TOKENS, WHITE_SPACE
from homeledger.functions.quoting import literals
from homeledger.operators.columns import BYTE_ORDER_MARK
from homeledger.operators.filters import filter_without_pushdown
from homeledger.runtime import checkpoint

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"
OTHER_CELLS = "other_cells"
RECORDS_PER_CHUNK = 5_000

_QUOTED = r'"(?:[^"]++|"")*+"'
_QUOTED_CELL = r'"(?<![^,\n]")(?:[^"]++|"")*+"'
_RECORD = rf'(?:[^"\r\n]++|{_QUOTED_CELL}|"|\r(?!\n))++'
_CELL = rf"((?:{_QUOTED})?+[^,]*+),"


def _decode_file_bytes() -> Column:
    """Decode ``file_bytes`` and strip the byte-order mark. Invalid bytes become replacement characters."""
    content = F.col("file_bytes")
    has_bom = F.substring(content, 1, 3) == F.lit(BYTE_ORDER_MARK.encode())
    content = F.when(has_bom, F.substr(content, F.lit(4))).otherwise(content)
    as_utf_8 = F.make_valid_utf8(content.cast("string"))
    return F.when(F.col("text_encoding") == UTF_8, as_utf_8).otherwise(
        F.decode(content, LATIN_1)
    )


def _parse_cells(record: Column) -> Column:
    def unquote(text: Column) -> Column:
        inner = F.substring(text, 2, F.length(text) - 2)
        is_quoted = text.startswith('"') & text.endswith('"')
        return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
            text
        )

    raw_cells = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_CELL), 1)
    return F.when(record.contains('"'), F.transform(raw_cells, unquote)).otherwise(
        F.split(record, ",")
    )


def cell_count(record: Column) -> Column:
    """Count the cells in a raw CSV record."""
    without_quoted_cells = F.regexp_replace(record, _QUOTED_CELL, "")
    return F.length(F.regexp_replace(without_quoted_cells, "[^,]++", "")) + 1


def _parse_header(record: Column) -> Column:
    def normalize_name(name: Column) -> Column:
        return F.lower(
            F.btrim(F.replace(name, F.lit(BYTE_ORDER_MARK)), F.lit(WHITE_SPACE))
        )

    return F.coalesce(F.transform(_parse_cells(record), normalize_name), F.array())


def parse_file_headers(files_df: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with ``header``, an array of normalized column names (empty for an empty file)."""
    first_record_df = files_df.withColumn(
        "_first", F.regexp_substr(_decode_file_bytes(), F.lit(_RECORD))
    )
    return first_record_df.withColumn("header", _parse_header(F.col("_first"))).drop(
        "file_bytes", "_first"
    )


def extract_record_texts() -> Column:
    """Return an array of a file's raw CSV records, including the header."""
    return F.regexp_extract_all(_decode_file_bytes(), F.lit(_RECORD), 0)


def split_files(files_df: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with ``header`` and ``records``, an array of raw data records."""
    lines = F.col("_lines")
    parsed_columns = {
        "header": _parse_header(F.get(lines, 0)),
        "records": F.slice(lines, 2, F.size(lines)),
    }
    lines_df = files_df.withColumn("_lines", extract_record_texts())
    return lines_df.withColumns(parsed_columns).drop("file_bytes", "_lines")


def _has_extra_cells(record: Column) -> Column:
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return (comma_count >= F.size("header")) & (cell_count(record) > F.size("header"))


def long_records(split_df: DataFrame) -> DataFrame:
    """Return the file metadata and ``record_text`` of each record with more cells than its header."""
    long_records_df = split_df.withColumn(
        "record_text", F.explode(F.filter("records", _has_extra_cells))
    )
    return long_records_df.drop("header", "records", "first_record")


def _explode_chunks(split_df: DataFrame) -> DataFrame:
    file_columns = [
        name for name in split_df.columns if name not in ("records", "first_record")
    ]
    offset = (
        F.col("first_record")
        if "first_record" in split_df.columns
        else F.lit(0).cast("bigint")
    )

    def build_chunk(start: Column) -> Column:
        records = F.slice("records", start + 1, RECORDS_PER_CHUNK)
        return F.struct(
            (offset + start).alias("first_record"), records.alias("records")
        )

    chunk_starts = F.sequence(
        F.lit(0), F.greatest(F.size("records") - 1, F.lit(0)), F.lit(RECORDS_PER_CHUNK)
    )
    return split_df.select(
        *file_columns, F.inline(F.transform(chunk_starts, build_chunk))
    )


def repartition_in_chunks(split_df: DataFrame, *partition_columns: str) -> DataFrame:
    """Rebalance split files in record chunks, coalescing small files and spreading large ones across partitions.

    ``first_record`` is the offset of a chunk's first record within its file.
    """
    return _explode_chunks(split_df).hint(
        "rebalance", *partition_columns, "first_record"
    )


class SavedChunks(NamedTuple):
    """Reusable record chunks, with their distinct header names and the count of records with extra cells."""

    frame: DataFrame
    header_names: list[str]
    long_records: int


def _chunk_metrics() -> dict[str, Column]:
    return {
        "headers": F.to_json(F.collect_set("header")),
        "long_records": F.sum(F.size(F.filter("records", _has_extra_cells))),
    }


def _build_saved_chunks(
    chunks_df: DataFrame, metrics: Mapping[str, Any]
) -> SavedChunks:
    headers = sorted(
        json.loads(metrics["headers"]), key=lambda header: (-len(header), header)
    )
    header_names = dict.fromkeys(name for header in headers for name in header)
    return SavedChunks(chunks_df, list(header_names), metrics["long_records"] or 0)


def save_chunks(split_df: DataFrame, *partition_columns: str) -> SavedChunks:
    """Checkpoint the result of ``repartition_in_chunks``. Header names are collected widest header first."""
    checkpointed = checkpoint(
        repartition_in_chunks(split_df, *partition_columns), **_chunk_metrics()
    )
    return _build_saved_chunks(checkpointed.frame, checkpointed.measured)


def inspect_chunks(split_df: DataFrame, header: Sequence[str] = ()) -> SavedChunks:
    """Build ``SavedChunks`` from already persisted files, without the shuffle or write of ``save_chunks``.

    Pass ``header`` to skip the scan when all files are known to share it and no record has extra cells.
    """
    chunks_df = _explode_chunks(split_df)
    if header:
        return SavedChunks(chunks_df, list(dict.fromkeys(header)), long_records=0)
    metrics = chunks_df.agg(
        *(metric.alias(name) for name, metric in _chunk_metrics().items())
    ).first()
    return _build_saved_chunks(chunks_df, metrics.asDict())


def column_names(header_names: Sequence[str], reserved: Collection[str]) -> list[str]:
    """Map header names to column names, prefixing empty or reserved names with ``csv_`` until they are unique."""
    used_names = {"", *reserved, *header_names}
    output_names = []
    for name in header_names:
        if not name or name in reserved:
            while name in used_names:
                name = f"csv_{name}"
            used_names.add(name)
        output_names.append(name)
    return output_names


def parse_chunk_records(
    chunks_df: DataFrame,
    fields: Sequence[str],
    aliases: Sequence[str] = (),
    null_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Parse chunks into one row per record, with the file metadata, ``record_no`` and ``fields`` as strings.

    Short records are padded with nulls, and records with extra cells are dropped. Values in ``null_tokens``
    become null. Output columns are named by ``aliases``, which defaults to ``fields``. Values of any other
    CSV columns are preserved in the ``other_cells`` map.
    """
    file_columns = [
        name
        for name in chunks_df.columns
        if name not in ("header", "records", "first_record")
    ]
    fields_sql = f"cast(array({literals(fields)}) AS array<string>)"
    # A chunk may hold a single record, so skip the per-name lookup when the header already matches the fields.
    identity_positions_sql = (
        f"cast(array({', '.join(map(str, range(len(fields))))}) AS array<int>)"
    )
    position_sql = "int(array_position(header, name)) - 1"
    layouts_df = chunks_df.withColumn(
        "_in_place", F.expr(f"header = {fields_sql}")
    ).selectExpr(
        "*",
        "size(header) AS _width",
        f"if(_in_place, {identity_positions_sql}, transform({fields_sql}, name -> {position_sql})) AS _positions",
        f"transform(if(_in_place, array(), array_except(header, {fields_sql})),"
        f" name -> named_struct('name', name, 'position', {position_sql})) AS _others",
    )
    records_df = layouts_df.select(
        "*", F.posexplode("records").alias("_index", "_text")
    )
    cells = F.transform(
        _parse_cells(F.col("_text")),
        lambda cell: F.when(~cell.isin(*null_tokens), cell),
    )
    valid_df = filter_without_pushdown(
        records_df.withColumn("_cells", cells), F.size("_cells") <= F.col("_width")
    )

    other_cells_sql = "map_from_entries(transform(_others, other -> struct(other.name, get(_cells, other.position))))"
    aligned_df = valid_df.selectExpr(
        *file_columns,
        "first_record + _index",
        *(
            f"get(_cells, get(_positions, {index})) AS _{index}"
            for index in range(len(fields))
        ),
        f"map_filter({other_cells_sql}, (name, text) -> text IS NOT NULL)",
    )
    return aligned_df.toDF(
        *file_columns, "record_no", *(aliases or fields), OTHER_CELLS
    )


def parse_file_records(split_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse split files with ``parse_chunk_records``, coalescing small files by source month."""
    return parse_chunk_records(repartition_in_chunks(split_df, "source_month"), fields)
