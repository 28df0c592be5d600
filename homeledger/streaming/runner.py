"""Read tables as streams and run streaming queries until all available data is processed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homeledger import folders
from homeledger.operators.joins import join_lookup, lookup_table
from homeledger.sinks.commits import CommitLog

BATCH_BYTES_CONF = "spark.homeledger.batchBytes"

# A foreachBatch callback that takes a micro-batch and its batch ID.
BatchWriter = Callable[[DataFrame, int], object]


def _stream_files(spark: SparkSession, pattern: str, schema: StructType) -> DataFrame:
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_CONF, str(8 << 30))
    )
    # By default, Spark skips files much older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(pattern)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table in ``data_dir`` as a file stream.

    Each micro-batch is capped at ``spark.homeledger.batchBytes`` but always includes at least one file.
    """
    schema = spark.read.parquet(f"{data_dir}/{name}.parquet").schema
    # Spark can only stream a single-file table through a glob pattern.
    return _stream_files(
        spark, f"{folders.glob_escape(data_dir)}/{{{name}}}.parquet", schema
    )


def for_each_batch(
    stream: DataFrame, store: BatchWriter, progress_folder: str, mode: str = "append"
) -> None:
    """Call ``store`` with each available micro-batch and its batch ID, resuming from the last checkpoint."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(store)
    query = (
        writer.option("checkpointLocation", progress_folder)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _batch_marker() -> Column:
    """Return a timestamp identifying the micro-batch. Spark fixes it per batch and reuses it on replay."""
    return F.unix_micros(F.current_timestamp())


def for_each_deduplicated_batch(
    spark: SparkSession,
    data_dir: str,
    name: str,
    keys: list[Column | str],
    store: BatchWriter,
    progress_folder: str,
) -> None:
    """Stream a table to ``store``, deduplicating on ``keys`` regardless of how late duplicates arrive.

    State tracks keys and row locations rather than full rows. It is built by aggregation, so even millions of
    duplicates are reduced map-side. The full rows for new keys are then read back from the batch's files.
    """
    location_columns = F.col("_metadata.file_path").alias("_file"), F.col(
        "_metadata.row_index"
    ).alias("_row")
    incoming_df = stream_table(spark, data_dir, name).select(
        *keys, *location_columns, _batch_marker().alias("_batch")
    )
    seen_keys_df = incoming_df.groupBy(*incoming_df.columns[: len(keys)]).agg(
        F.min(F.struct("_file", "_row")).alias("place"),
        F.expr("min(_batch) = max(_batch) AS is_new"),
    )

    def write_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        locations = lookup_table(
            batch_df.filter("is_new").select("place.*"), files=F.collect_set("_file")
        )
        source_df = batch_df.sparkSession.read.parquet(f"{data_dir}/{name}.parquet")
        file_names = [path.rpartition("/")[2] for path in locations.measured["files"]]
        candidates_df = source_df.filter(
            F.col("_metadata.file_name").isin(file_names)
        ).select("*", *location_columns)
        store(
            join_lookup(
                candidates_df, locations, ["_file", "_row"], "left_semi", largest=1
            ).drop("_file", "_row"),
            batch_id,
        )

    for_each_batch(seen_keys_df, write_new_rows, progress_folder, "update")


def for_each_key_history(
    stream: DataFrame,
    key: str,
    reduce_batch: Callable[[DataFrame, int], DataFrame],
    store: BatchWriter,
    progress_folder: str,
) -> None:
    """Pass ``store`` each ``key`` in a batch with its full history (``entries``) and prior history (``known_before``).

    History is kept in the state store, so a batch's cost depends on its own data, not the total history size.
    Entries are the rows ``reduce_batch`` returns for each micro-batch, and must be few per key. One query
    reduces and stages the batches, and a second aggregates the staged rows by key.
    """
    staging_log = CommitLog(stream.sparkSession, f"{progress_folder}/staged")
    for_each_batch(
        stream,
        lambda df, batch_id: staging_log.write(reduce_batch(df, batch_id), batch_id),
        f"{progress_folder}/reduce",
    )

    staged_df = _stream_files(
        staging_log.spark,
        f"{folders.glob_escape(staging_log.path)}/step=*/part-*",
        staging_log.read_last().schema,
    )
    entry = F.struct(*(name for name in staged_df.columns if name != key)).alias(
        "entry"
    )
    marked_df = staged_df.select(
        key, F.struct(entry, _batch_marker().alias("batch")).alias("marked")
    )
    history_df = (
        marked_df.groupBy(key)
        .agg(F.collect_list("marked").alias("marked"))
        .withColumn("now", _batch_marker())
    )
    prior_entries_sql = "filter(marked, one -> one.batch != now).entry AS known_before"
    updated_df = history_df.selectExpr(
        key, "marked.entry AS entries", prior_entries_sql
    )
    for_each_batch(updated_df, store, f"{progress_folder}/collect", "update")
