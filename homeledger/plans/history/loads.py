"""Incremental load strategies for history tables: append, overwrite by month, and upsert by key.

Each job performs an initial load of the input history, unless ``output_dir`` contains one from an
earlier run, and then applies the pulls. Rerunning a job with the same pulls is idempotent.
"""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger import folders, schema
from homeledger.functions.quoting import identifier
from homeledger.operators.columns import project, union_by_name
from homeledger.operators.joins import join_lookup, lookup_table
from homeledger.operators.normalize import nullify_missing
from homeledger.operators.versions import latest
from homeledger.runtime import (
    Checkpoint,
    resolve_output_folder,
    run_concurrently,
    repartition_if_needed,
)
from homeledger.sinks.commits import INITIAL_LOAD, Loads
from homeledger.sinks.csv_files import write_report
from homeledger.sinks.key_ranges import RangePartitionedTable
from homeledger.sinks.tables import (
    repartition_by_month,
    read_months,
    replace_months,
    source_months,
    write_by_month,
)
from homeledger.sources.tables import Tables, has_table, load_table, load_versions

IDENTITY_COLUMNS = ("listingkey", *schema.LINEAGE_COLUMNS)


def fingerprint_pulls(pulls: DataFrame) -> dict[str, str]:
    """Map each input file to a fingerprint of its rows, so that it can be recognized regardless of path.

    A DataFrame that is not backed by files is treated as a single pull.
    """
    hashed = pulls.select(
        F.input_file_name().alias("file"),
        F.xxhash64(*IDENTITY_COLUMNS).cast("decimal(38, 0)").alias("hash"),
    )
    file_stats = hashed.groupBy("file").agg(F.count("*"), F.sum("hash")).collect()
    return {
        file: f"{row_count}-{int(hash_sum) % 2**64:016x}"
        for file, row_count, hash_sum in file_stats
    }


def append_unseen_pulls(history: Loads, pulls: DataFrame) -> None:
    """Append, as a single load, the files in ``pulls`` that are not part of any committed load."""
    spark = history.spark
    manifest_dir = f"{history.path}/pulls"
    committed_loads = set(history.names()) & set(
        folders.glob_paths(spark, manifest_dir, "pull-*")
    )
    loaded_fingerprints = {
        fingerprint
        for load_name in committed_loads
        for fingerprint in folders.read_text_file(
            spark, f"{manifest_dir}/{load_name}"
        ).split()
    }
    incoming_files = fingerprint_pulls(pulls)
    new_files = {
        file: fingerprint
        for file, fingerprint in incoming_files.items()
        if fingerprint not in loaded_fingerprints
    }
    if new_files:
        manifest = "\n".join(sorted(new_files.values()))
        load_name = f"pull-{hashlib.sha256(manifest.encode()).hexdigest()[:32]}"
        folders.write_text_file(spark, f"{manifest_dir}/{load_name}", manifest)
        history.append(
            load_name,
            (
                pulls
                if new_files == incoming_files
                else pulls.filter(F.input_file_name().isin(list(new_files)))
            ),
        )


def append_new_extracts(
    spark: SparkSession, tables: Tables, output_dir: str | None = None
) -> DataFrame:
    """Append pulls to the stored histories, matching columns by name, and return the updated histories.

    Each pull file is appended exactly once, even if redelivered, and only its rows are written. Rows are not
    deduplicated, even for a month that is already loaded. Feed kinds without a pull table are skipped. The
    output folder is a data folder containing the updated ``sold_history`` and ``listing_history``.
    """
    folder = resolve_output_folder(spark, output_dir, "append")
    feed_kinds = [
        kind
        for kind, table_name in schema.PULL_TABLES.items()
        if has_table(spark, tables, table_name)
    ]
    if not feed_kinds:
        raise FileNotFoundError(f"There is no table of pulls in {tables}.")

    def append_feed(kind: str) -> DataFrame:
        table_name = schema.HISTORY_TABLES[kind]
        history = Loads(spark, f"{folder}/{table_name}.loads")
        write_tasks = [
            partial(
                append_unseen_pulls,
                history,
                load_table(spark, tables, schema.PULL_TABLES[kind]),
            )
        ]
        if INITIAL_LOAD not in history.names():
            initial_history = load_table(spark, tables, table_name)
            write_tasks.append(
                lambda: history.append(
                    INITIAL_LOAD, repartition_if_needed(initial_history)
                )
            )
        run_concurrently(spark, *write_tasks)
        return history.read().withColumn("feed_kind", F.lit(kind))

    stored = union_by_name(
        run_concurrently(spark, *(partial(append_feed, kind) for kind in feed_kinds))
    )
    output_columns = """
        mlsstatus listingcontractdate closedate listprice closeprice unparsedaddress listagentemail
        originatingsystemname
    """.split()
    return nullify_missing(
        project(stored, ["feed_kind", *IDENTITY_COLUMNS, *output_columns]),
        output_columns,
    )


def replace_pulled_months(
    spark: SparkSession, tables: Tables, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the month partitions present in the pulled listings, leaving other months unchanged.

    Returns the stored history with an ``origin`` column that identifies the overwritten months.
    """
    path = (
        f"{resolve_output_folder(spark, output_dir, 'replace')}/listing_history.parquet"
    )
    pulls = load_table(spark, tables, "listing_pulls")
    if not folders.has_success_marker(spark, path):
        write_by_month(
            repartition_by_month(load_table(spark, tables, "listing_history")), path
        )
    pulled_months, _ = run_concurrently(
        spark, partial(source_months, pulls), partial(replace_months, pulls, path)
    )

    origin = F.when(F.col("source_month").isin(pulled_months), "pull").otherwise(
        "history"
    )
    output_columns = [
        "mlsstatus",
        "listingcontractdate",
        "listprice",
        "closeprice",
        "listofficename",
    ]
    return nullify_missing(
        read_months(spark, path).select(
            origin.alias("origin"), *IDENTITY_COLUMNS, *output_columns
        ),
        output_columns,
    )


def merge_pulls(
    stored: DataFrame, pulls: DataFrame, pulled_keys: Checkpoint
) -> DataFrame:
    """Upsert each key's latest pulled row into a table with one row per key, and record the ``merge_action``.

    A stored row is updated only if the pulled row is strictly newer, so a replay cannot undo a correction.
    An update overwrites every column in the pull, even with a missing value; other columns are unchanged.
    Most stored rows have no matching pulled key and bypass the wide join.
    """
    latest_pulls = latest(pulls)
    upsert_condition = (
        "stored.listingkey IS NULL OR pulled.pulled_at > stored.pulled_at"
    )
    action_sql = f"if(stored.listingkey IS NULL, 'inserted', if({upsert_condition}, 'updated', 'stale')) AS merge_action"

    def build_merge_sql(name: str) -> str:
        column = identifier(name)
        stored_value = f"stored.{column}" if name in stored.columns else "NULL"
        return (
            f"if({upsert_condition}, pulled.{column}, {stored_value}) AS {column}"
            if name in latest_pulls.columns
            else stored_value
        )

    unmatched = join_lookup(
        stored, pulled_keys, ["listingkey"], "left_anti", largest=1
    ).withColumn("merge_action", F.lit("kept"))
    matched = join_lookup(
        stored, pulled_keys, ["listingkey"], "left_semi", largest=1
    ).alias("stored")
    joined = latest_pulls.alias("pulled").join(
        matched, F.expr("stored.listingkey = pulled.listingkey"), "left"
    )
    merged = joined.selectExpr(
        *map(build_merge_sql, dict.fromkeys(stored.columns + latest_pulls.columns)),
        action_sql,
    )
    return union_by_name([unmatched, merged])


def upsert_sold_pulls(
    spark: SparkSession, tables: Tables, output_dir: str | None = None
) -> DataFrame:
    """Upsert pulled sales into the current sales table, which has one row per listing.

    ``current_sales`` is range-partitioned by key. Only partitions with a pulled key are read and rewritten, and
    an interrupted run leaves the previous table intact. Row counts per action are written to ``merge_actions``.
    """
    folder = resolve_output_folder(spark, output_dir, "upsert")
    path = f"{folder}/current_sales"
    pulls = load_versions(spark, tables, "sold_pulls")

    def create_initial_table() -> RangePartitionedTable:
        history = load_versions(spark, tables, "sold_history")
        return RangePartitionedTable.create(
            latest(history), path, "listingkey", history.count()
        )

    stored, pulled_keys = run_concurrently(
        spark,
        lambda: RangePartitionedTable.open(spark, path) or create_initial_table(),
        partial(lookup_table, pulls.select("listingkey").distinct()),
    )
    table = stored.rework(
        pulled_keys.frame,
        lambda df: merge_pulls(df.drop("merge_action"), pulls, pulled_keys),
        pulled_keys.rows,
    )
    rewritten = table.only(lambda partition: partition.version == table.version).read()
    unchanged = table.only(lambda partition: partition.version < table.version)
    merged = rewritten.union(unchanged.read().withColumn("merge_action", F.lit("kept")))

    unchanged_counts = spark.range(0, 1, 1, 1).select(
        F.lit("kept"), F.lit(sum(partition.rows for partition in unchanged.ranges))
    )
    partial_counts = (
        rewritten.selectExpr("merge_action", "1L AS rows")
        .union(unchanged_counts)
        .filter("rows > 0")
    )
    action_counts = partial_counts.groupBy("merge_action").agg(
        F.sum("rows").alias("row_count")
    )
    write_report(action_counts, f"{folder}/merge_actions", "merge_action")
    output_columns = [
        "mlsstatus",
        "closedate",
        "closeprice",
        "livingarea",
        "listagentemail",
    ]
    return nullify_missing(
        merged.select(
            "listingkey", "merge_action", *schema.LINEAGE_COLUMNS, *output_columns
        ),
        output_columns,
    )
