"""Read CSV files from storage with the same parser as delivered extracts, so both produce identical values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger import folders
from homeledger.functions.cells import MISSING_TOKENS
from homeledger.operators.columns import header_name
from homeledger.operators.joins import join_lookup
from homeledger.runtime import checkpoint_as_table
from homeledger.sources import extracts
from homeledger.sources.extracts import LATIN_1, OTHER_CELLS, RECORDS_PER_CHUNK, UTF_8

WHOLE_FILE_BYTES_CONF = "spark.homeledger.wholeFileBytes"

_IS_NON_EMPTY = "bytes NOT IN (X'', X'0D')"


def _task_row_counter() -> Column:
    """Return a zero-based, per-task evaluation counter. Inside a ``when`` branch, it counts only that branch's rows."""
    return F.monotonically_increasing_id() % (1 << 33)


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each line of large files as ``bytes``, with ``is_odd`` flagging an odd number of quotes.

    Within a ``block``, ``line`` increments after every line and ``odd_lines`` after every flagged line.
    """
    raw_df = (
        spark.read.option("lineSep", "\n")
        .text([folders.glob_escape(path) for path in paths])
        .selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "binary(value) AS bytes",
        )
    )
    text = F.decode("bytes", LATIN_1)
    has_odd_quotes = (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    ) % 2 == 1
    odd_line_count = F.when(F.col("is_odd"), _task_row_counter()).otherwise(
        F.col("line") - _task_row_counter()
    )
    lines_df = raw_df.withColumns(
        {"line": _task_row_counter(), "is_odd": has_odd_quotes}
    ).withColumn("odd_lines", odd_line_count)
    # Each query recomputes file splits from the available cores. An RDD pins them, keeping line numbers stable.
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            lines_df._jdf.rdd(), lines_df._jdf.schema()
        ),
        spark,
    )


def _read_numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the lines of large files, with each line's number in its file as ``first_record``.

    The lines of a multiline record share a ``span`` ID, and the header also gets one. A line ends a record
    if the cumulative quote count at its end is even. Tasks count while reading, so the lookup needs only one
    summary row per block. A per-line lookup would be too large to broadcast, forcing a shuffle on every pass.
    """
    lines_df = _read_lines(spark, paths)
    block_keys = ["file", "block"]
    line = F.col("line")
    block_stats_df = lines_df.groupBy(*block_keys).agg(
        F.count("*").alias("lines"),
        F.count_if("is_odd").alias("odd"),
        F.min("line").alias("first_line"),
        F.min("odd_lines").alias("first_odd"),
        F.min(F.when(F.expr(_IS_NON_EMPTY), line)).alias("first_filled"),
    )
    file_window = Window.partitionBy("file").orderBy("block")
    block_offsets_df = block_stats_df.select(
        *block_keys,
        F.expr("url_decode(replace(file, '+', '%2B')) AS path"),
        (F.sum("lines").over(file_window) - F.col("lines") - F.col("first_line")).alias(
            "shift"
        ),
        (F.sum("odd").over(file_window) - F.col("odd") - F.col("first_odd")).alias(
            "odd_shift"
        ),
        F.first(F.when(F.col("first_filled").isNotNull(), F.col("block")), True)
        .over(file_window)
        .alias("header_block"),
        "first_filled",
    )

    preceding_odd_lines = F.col("odd_lines") + F.col("odd_shift")
    is_header = (F.col("block") == F.col("header_block")) & (
        line == F.col("first_filled")
    )
    span_id = F.when(
        (preceding_odd_lines % 2 == 1) | F.col("is_odd"),
        F.shiftright(preceding_odd_lines, 1),
    ).when(is_header, -1)
    joined_df = join_lookup(lines_df, block_offsets_df, block_keys, "inner")
    return joined_df.select(
        "path",
        span_id.alias("span"),
        (line + F.col("shift")).alias("first_record"),
        "bytes",
    )


def _split_large_files(
    spark: SparkSession, paths: list[str], encoding: str, gather: bool
) -> DataFrame:
    """Like ``split_files``, but with many rows per file. Reassembles and checkpoints only headers and multiline records."""

    def collect_in_order(value: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.struct("first_record", value.alias("value")))
        )["value"]

    lines_df = _read_numbered_lines(spark, paths)
    first_record = F.min("first_record").alias("first_record")
    record_bytes = F.encode(
        F.array_join(collect_in_order(F.decode("bytes", LATIN_1)), "\n"), LATIN_1
    ).alias("bytes")
    spans_df = checkpoint_as_table(
        lines_df.dropna(subset="span")
        .groupBy("path", "span")
        .agg(first_record, record_bytes)
    ).frame
    # Prepend an empty line so that a value starting with BOM bytes is not mistaken for the file's byte-order mark.
    content = F.expr("concat(if(first_record = 0, X'', X'0A'), bytes, X'0A')")
    file_columns = {"file_bytes": content, "text_encoding": F.lit(encoding)}

    raw_records_df = (
        lines_df.filter(f"span IS NULL AND {_IS_NON_EMPTY}")
        .unionByName(spans_df)
        .withColumns(file_columns)
    )
    records_df = raw_records_df.select(
        "path", "first_record", extracts.extract_record_texts().alias("records")
    )
    if gather:
        grouped_by_chunk = records_df.groupBy(
            "path", F.expr(f"first_record div {RECORDS_PER_CHUNK}").alias("chunk")
        )
        records_df = grouped_by_chunk.agg(
            first_record, F.flatten(collect_in_order(F.col("records"))).alias("records")
        )

    raw_headers_df = spans_df.groupBy("path").agg(
        first_record, F.min_by("bytes", "first_record").alias("bytes")
    )
    headers_df = extracts.parse_file_headers(raw_headers_df.withColumns(file_columns))
    with_header_df = join_lookup(
        records_df,
        headers_df.selectExpr("path", "first_record AS opening", "header"),
        ["path"],
        "inner",
    )
    data_records = F.expr(
        "slice(records, if(first_record = opening, 2, 1), size(records)) AS records"
    )
    return with_header_df.select("path", "first_record", "header", data_records)


def split_stored_files(
    spark: SparkSession, pattern: str, encoding: str, gather: bool = True
) -> DataFrame:
    """Return the ``path``, ``header`` and ``records`` of files that match a glob or are under a matching folder.

    A file larger than ``spark.homeledger.wholeFileBytes`` is read in parallel and yields multiple rows, whose
    ``first_record`` increases with their position in the file. Such a file must not have stray quotes. Each row
    holds a few thousand records, or a single record if ``gather`` is false, which avoids a shuffle.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(pattern)
    )
    is_large = F.col("length") > int(
        spark.conf.get(WHOLE_FILE_BYTES_CONF, str(32 << 20))
    )
    small_files_df = files_df.filter(~is_large).selectExpr(
        "path", "0L AS first_record", "content AS file_bytes"
    )
    split_df = extracts.split_files(
        small_files_df.withColumn("text_encoding", F.lit(encoding))
    ).drop("text_encoding")
    large_paths = [
        file.path for file in files_df.filter(is_large).select("path").collect()
    ]
    return (
        split_df.unionByName(_split_large_files(spark, large_paths, encoding, gather))
        if large_paths
        else split_df
    )


def read_csv_table(
    spark: SparkSession,
    path: str,
    encoding: str = UTF_8,
    missing: Sequence[str] = MISSING_TOKENS,
    written_columns: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV file, or a folder of them, as string columns aligned by header name.

    Values in ``missing`` become null, short records are padded, and duplicate names resolve to the first column.
    A record with more fields than its header cannot be aligned and raises ``ValueError``. The files are not
    copied, so they must not change while the result is in use.

    Discovering column names and detecting such records takes an extra scan. To skip it when reading back a table
    that ``write_csv_table`` has just written, pass its columns as ``written_columns``.
    """
    # Only ASCII names are guaranteed to round-trip in every encoding.
    header = (
        [*map(header_name, written_columns)]
        if all(map(str.isascii, written_columns))
        else ()
    )
    split_df = split_stored_files(
        spark, folders.glob_escape(path), encoding, gather=False
    )
    chunks = extracts.inspect_chunks(split_df, header)
    if chunks.long_records:
        example = extracts.long_records(chunks.frame).first()
        raise ValueError(
            f"{example.path} has a record with more cells than its header: {example.record_text[:200]}"
        )
    column_names = extracts.column_names(chunks.header_names, ())
    positional_names = [f"cell_{index}" for index in range(len(column_names))]
    records_df = extracts.parse_chunk_records(
        chunks.frame.drop("path"), chunks.header_names, positional_names, missing
    )
    return records_df.drop("record_no", OTHER_CELLS).toDF(*column_names)
