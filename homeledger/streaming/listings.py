"""Streaming jobs that track listing state and match listings to sales."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.functions.months import MICROS_PER_DAY
from homeledger.kernels.copies import thin_copies
from homeledger.operators.filters import filter_without_pushdown
from homeledger.operators.joins import (
    join_lookup,
    lookup_table,
    filter_by_incoming_keys,
)
from homeledger.operators.quality import add_ready_flag
from homeledger.operators.timelines import (
    VERSION_KEY,
    summarize_current_states,
    select_listing_states,
)
from homeledger.runtime import checkpoint, resolve_output_folder
from homeledger.sinks.commits import KeyedTable, CommitLog
from homeledger.streaming.runner import (
    for_each_batch,
    for_each_key_history,
    stream_table,
)

MAX_WAIT_MICROS = 180 * MICROS_PER_DAY
# Number of salt buckets for the listing versions of each key and period. Checkpointed join state depends on it.
JOIN_SALT_BUCKETS = 4


def stream_listing_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    busy_versions: int = 100,
) -> DataFrame:
    """Maintain each listing's status, price and price cuts in ``listing_state``, handling out-of-order versions.

    A late version can fall between any two earlier ones, so the state store retains each listing's versions,
    and a batch recomputes and upserts only the listings it contains. A listing with more than ``busy_versions``
    versions in one batch is a hot key that would overflow its state. Those versions spill to the ``busy_versions``
    table, the state stores a null placeholder version, and the listing is recomputed across multiple tasks.
    """
    output_path = resolve_output_folder(spark, output_dir, "stream-listings")
    overflow_log = CommitLog(spark, f"{output_path}/busy_versions")
    state_table = KeyedTable(
        spark, f"{output_path}/listing_state", keys=("listingkey",)
    )

    def spill_hot_keys(batch_df: DataFrame, batch_id: int) -> DataFrame:
        versions_df = checkpoint(batch_df.distinct()).frame
        hot_keys = lookup_table(
            versions_df.groupBy("listingkey")
            .count()
            .filter(F.col("count") > busy_versions)
            .drop("count")
        )
        if not hot_keys.rows:
            return versions_df
        overflow_log.write(
            join_lookup(
                versions_df, hot_keys, ["listingkey"], "left_semi"
            ).sortWithinPartitions("listingkey"),
            batch_id,
        )
        return join_lookup(
            versions_df, hot_keys, ["listingkey"], "left_anti"
        ).unionByName(hot_keys.frame, allowMissingColumns=True)

    def write_batch(listings_df: DataFrame, batch_id: int) -> None:
        is_placeholder = F.col("pulled_at").isNull()
        checkpointed = checkpoint(
            listings_df.selectExpr("listingkey", "inline(array_distinct(entries))"),
            busy=F.max(is_placeholder),
        )
        versions_df = checkpointed.frame.filter(~is_placeholder)
        if checkpointed.measured["busy"]:
            spilled_df = filter_by_incoming_keys(
                overflow_log.read_all(),
                checkpointed.frame.filter(is_placeholder),
                "listingkey",
            )
            versions_df = versions_df.unionByName(spilled_df).distinct()
        state_table.upsert(summarize_current_states(versions_df), batch_id)

    incoming_df = select_listing_states(
        stream_table(spark, data_dir, "listing_history")
    )
    for_each_key_history(
        incoming_df,
        "listingkey",
        spill_hot_keys,
        write_batch,
        f"{output_path}/progress/listing_state",
    )
    return state_table.read()


def _deduplicate_versions(stream: DataFrame) -> DataFrame:
    """Deduplicate by version key. A map-side pass runs first so that duplicates cannot overload a single task."""
    return stream.mapInArrow(
        partial(thin_copies, keys=VERSION_KEY), stream.schema
    ).dropDuplicates(VERSION_KEY)


def _period_start(timestamp_column: str) -> Column:
    micros = F.unix_micros(timestamp_column)
    return micros - F.pmod(micros, F.lit(MAX_WAIT_MICROS))


def stream_listing_sale_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each active listing version to every analysis-ready sale with the same key pulled up to 180 days later.

    Matches are appended to ``listing_sale_matches``, and either side may arrive first. Both streams are
    projected and deduplicated before the join. The join key includes a 180-day period to avoid comparing
    distant versions, and a salt to spread a key's versions within a period across tasks. Each listing version
    is stored once; each sale is replicated across all salt buckets of its own period and the previous one.
    """
    output_path = resolve_output_folder(spark, output_dir, "stream-matches")
    matches_log = CommitLog(spark, f"{output_path}/listing_sale_matches")

    active_df = select_listing_states(
        stream_table(spark, data_dir, "listing_history")
    ).filter("status = 'active'")
    deduped_listings_df = _deduplicate_versions(active_df.drop("status"))
    listings_df = deduped_listings_df.withColumnsRenamed(
        {"pulled_at": "listing_pulled_at", "listprice": "asking_price"}
    )
    ready_df = filter_without_pushdown(
        add_ready_flag(stream_table(spark, data_dir, "sold_history")), F.col("ready")
    )
    deduped_sales_df = _deduplicate_versions(
        ready_df.select(*VERSION_KEY, "closeprice")
    )
    sales_df = deduped_sales_df.withColumnRenamed("pulled_at", "sold_pulled_at")

    salt = F.pmod(F.xxhash64("listing_pulled_at"), F.lit(JOIN_SALT_BUCKETS)).cast("int")
    listings_df = listings_df.withColumns(
        {"period": _period_start("listing_pulled_at"), "salt": salt}
    )
    sale_period = _period_start("sold_pulled_at")
    sales_df = sales_df.withColumn(
        "period", F.explode(F.array(sale_period - MAX_WAIT_MICROS, sale_period))
    )
    sales_df = sales_df.withColumn(
        "salt", F.explode(F.lit(list(range(JOIN_SALT_BUCKETS))))
    )
    joined_df = listings_df.join(sales_df, ["listingkey", "period", "salt"])
    elapsed_micros = F.unix_micros("sold_pulled_at") - F.unix_micros(
        "listing_pulled_at"
    )
    matched_df = joined_df.filter(
        elapsed_micros.between(0, MAX_WAIT_MICROS)
    ).selectExpr(
        "listingkey",
        "listing_pulled_at",
        "sold_pulled_at",
        "asking_price",
        "closeprice",
        "if(asking_price > 0, try_divide(closeprice, asking_price), NULL) AS close_to_asking",
    )
    for_each_batch(
        matched_df, matches_log.write, f"{output_path}/progress/listing_sale_match"
    )
    return matches_log.read_all()
