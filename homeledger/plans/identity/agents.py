"""Entity resolution for agents: link the name and identifier variants that refer to the same person."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger import schema
from homeledger.functions import cells, text
from homeledger.operators.columns import project, union_by_name
from homeledger.operators.components import add_component_labels
from homeledger.operators.filters import filter_without_pushdown
from homeledger.operators.joins import join_lookup
from homeledger.operators.versions import latest
from homeledger.plans.identity.offices import group_office_names
from homeledger.runtime import checkpoint
from homeledger.sources.tables import Tables, load_table

VARIANT_COLUMNS = ("first_name", "last_name", "office", "email", "member_id")

# Source fields for each side of a transaction, in VARIANT_COLUMNS order.
AGENT_FIELDS = {
    "listing": (
        "listagentfirstname",
        "listagentlastname",
        "listofficename",
        "listagentemail",
        "listagentmlsid",
    ),
    "buyer": (
        "buyeragentfirstname",
        "buyeragentlastname",
        "buyerofficename",
        "buyeragentemail",
        "buyeragentmlsid",
    ),
}


class MatchRule(NamedTuple):
    """Link variants that agree on ``shared``, unless any two of them conflict on a column in ``unless_several``."""

    shared: tuple[str, ...]
    unless_several: tuple[str, ...] = ()


IDENTIFIER_KEYS = ("email_key", "member_key")
NAME_KEYS = ("first_key", "last_key")
MATCH_RULES = (
    # Exact match after normalizing case, accents and the office name.
    MatchRule(
        (
            *NAME_KEYS,
            "office_key",
            "coalesce(email_key, '')",
            "coalesce(member_key, '')",
        )
    ),
    # An identifier plus a partial name match handles nicknames, misspellings and changed surnames.
    MatchRule(("member_key", "first_key")),
    MatchRule(("member_key", "last_key")),
    MatchRule(("email_key", "first_key")),
    MatchRule(("email_key", "last_key", "left(first_key, 1)")),
    # An identifier alone may be a shared mailbox or a placeholder, so names must not conflict.
    MatchRule(("member_key",), NAME_KEYS),
    MatchRule(("email_key",), NAME_KEYS),
    # Full or partial name match within the same office.
    MatchRule((*NAME_KEYS, "office_key"), IDENTIFIER_KEYS),
    MatchRule(("last_key", "office_key"), (*NAME_KEYS, *IDENTIFIER_KEYS)),
    MatchRule(("first_key", "office_key"), (*NAME_KEYS, *IDENTIFIER_KEYS)),
    # Full name match for agents who change offices, unless the name is active at several concurrently.
    MatchRule((*NAME_KEYS, "if(in_parallel, NULL, '')"), IDENTIFIER_KEYS),
)


def _extract_agent_mentions(sold: DataFrame, listings: DataFrame) -> DataFrame:
    """Extract the raw listing agent and buyer agent fields for each listing key.

    Deduplicate to one row per key and side, preferring rows with an agent name, then sold rows, then
    the latest pull.
    """
    fields = [
        "listingkey",
        "pulled_at",
        "listingcontractdate",
        *AGENT_FIELDS["listing"],
        *AGENT_FIELDS["buyer"],
    ]
    tagged_histories = (
        project(df, fields).withColumn("is_sold", F.lit(df is sold))
        for df in (sold, listings)
    )
    combined = union_by_name(tagged_histories)

    stack_args = ", ".join(
        f"'{side}', {', '.join(side_fields)}"
        for side, side_fields in AGENT_FIELDS.items()
    )
    quarter = F.trunc(cells.date("listingcontractdate"), "quarter").alias("quarter")
    unpivot_expr = F.expr(f"stack(2, {stack_args})").alias("side", *VARIANT_COLUMNS)
    raw_mentions = combined.select(
        "listingkey", "is_sold", "pulled_at", quarter, unpivot_expr
    ).dropna("all", subset=VARIANT_COLUMNS)
    with_name_flag = raw_mentions.withColumn(
        "named", cells.agent("first_name", "last_name") != schema.UNKNOWN_AGENT
    )
    priority_columns = ("named", "is_sold", "pulled_at")
    deduplicated = latest(
        with_name_flag.fillna("", VARIANT_COLUMNS),
        ("listingkey", "side"),
        priority_columns,
    ).drop(*priority_columns)
    return deduplicated.withColumn("spelling_id", F.xxhash64(*VARIANT_COLUMNS))


def _aggregate_variants(mentions: DataFrame) -> DataFrame:
    """Return one row per variant that has a name or an identifier, with its active quarters and match keys."""
    quarterly_counts = mentions.groupBy(
        "spelling_id", *VARIANT_COLUMNS, "quarter"
    ).count()
    variants = quarterly_counts.groupBy("spelling_id", *VARIANT_COLUMNS).agg(
        F.sum("count").alias("mentions"), F.collect_list("quarter").alias("quarters")
    )
    repaired = variants.withColumns(
        {column: text.repair_mojibake(column) for column in VARIANT_COLUMNS}
    )
    cleaned = repaired.withColumns(
        {
            column: F.nullif(cells.trimmed(column), F.lit(""))
            for column in VARIANT_COLUMNS
        }
    )
    key_exprs = {
        "full_name": F.concat_ws(" ", "first_name", "last_name"),
        "first_key": text.name_key(F.col("first_name")),
        "last_key": text.name_key(F.col("last_name")),
        "email_key": F.lower("email"),
        "member_key": F.lower("member_id"),
        "office_name": cells.folded("office"),
    }
    identifiable = filter_without_pushdown(
        cleaned.withColumns(key_exprs),
        F.coalesce(*NAME_KEYS, *IDENTIFIER_KEYS).isNotNull(),
    )
    keyed_variants = checkpoint(identifiable.drop(*VARIANT_COLUMNS)).frame
    office_names = (
        keyed_variants.groupBy("office_name")
        .agg(F.sum("mentions").alias("mentions"))
        .dropna()
    )
    office_lookup = group_office_names(office_names).selectExpr(
        "office_name", "canonical_name AS office_key"
    )
    return join_lookup(keyed_variants, office_lookup, ["office_name"])


def _find_concurrent_names(variants: DataFrame) -> DataFrame:
    """Find names active at multiple offices in more quarters than office changes alone would explain."""
    complete_variants = variants.dropna(subset=[*NAME_KEYS, "office_key"])
    activity = complete_variants.select(
        *NAME_KEYS, "office_key", F.explode("quarters").alias("quarter")
    )
    quarterly_flags = activity.groupBy(*NAME_KEYS, "quarter").agg(
        F.expr("min(office_key) != max(office_key) AS several")
    )
    overlap_counts = quarterly_flags.groupBy(*NAME_KEYS).agg(
        F.count_if("several").alias("overlaps")
    )
    office_counts = complete_variants.groupBy(*NAME_KEYS).agg(
        F.count_distinct("office_key").alias("offices")
    )
    return (
        overlap_counts.join(office_counts, list(NAME_KEYS))
        .filter("overlaps >= offices")
        .selectExpr(*NAME_KEYS, "true AS in_parallel")
    )


def _fingerprint_sql(exprs: Sequence[str]) -> str:
    """Build SQL that hashes ``exprs``, evaluating to null if any of them is null."""
    return f"if({' OR '.join(f'{expr} IS NULL' for expr in exprs)}, NULL, xxhash64({', '.join(exprs)}))"


def _build_match_edges(variants: DataFrame) -> DataFrame:
    """Build edges from each variant to the smallest ``spelling_id`` in its match group under each rule."""
    key_columns = (*NAME_KEYS, *IDENTIFIER_KEYS)
    rule_hashes_sql = ", ".join(_fingerprint_sql(rule.shared) for rule in MATCH_RULES)
    key_hash_exprs = (
        f"{_fingerprint_sql([column])} AS {column}" for column in key_columns
    )
    candidates = checkpoint(
        variants.selectExpr(
            "spelling_id", *key_hash_exprs, f"array({rule_hashes_sql}) AS clues"
        )
    ).frame
    candidates = candidates.select(
        "*", F.posexplode("clues").alias("evidence", "clue")
    ).filter("clue IS NOT NULL")
    match_groups = candidates.groupBy("evidence", "clue").agg(
        F.min("spelling_id").alias("b"),
        F.count("*").alias("spellings"),
        *(
            F.expr(f"min({column}) <=> max({column}) AS one_{column}")
            for column in key_columns
        ),
    )
    is_consistent = " OR ".join(
        " AND ".join(
            [
                f"evidence = {index}",
                *(f"one_{column}" for column in rule.unless_several),
            ]
        )
        for index, rule in enumerate(MATCH_RULES)
    )
    valid_groups = (
        match_groups.filter("spellings > 1")
        .filter(is_consistent)
        .select("evidence", "clue", "b")
    )
    return join_lookup(
        candidates, valid_groups, ["evidence", "clue"], "inner"
    ).selectExpr("spelling_id AS a", "b")


def agent_identity_resolution(spark: SparkSession, tables: Tables) -> DataFrame:
    """Resolve the listing and buyer agents in both histories to unique people.

    Returns one row per listing key and side that identifies an agent, with the original name, the
    ``person_id`` and that person's most frequent full name. Mojibake is repaired and office names are
    canonicalized before matching. Agents with the same name remain separate if their identifiers conflict or
    they work at two offices concurrently; an agent who changes offices keeps the same ``person_id``.
    """
    histories = (
        load_table(spark, tables, name) for name in schema.HISTORY_TABLES.values()
    )
    mentions = checkpoint(_extract_agent_mentions(*histories)).frame
    variants = _aggregate_variants(mentions)
    edges = _build_match_edges(
        join_lookup(variants, _find_concurrent_names(variants), NAME_KEYS)
    )
    resolved = checkpoint(
        add_component_labels(variants, "spelling_id", edges, "person_id")
    ).frame

    name_counts = resolved.groupBy("person_id", "full_name").agg(
        F.expr("bool_and(first_key IS NULL OR last_key IS NULL) AS partial"),
        F.sum("mentions").alias("uses"),
    )
    persons = name_counts.groupBy("person_id").agg(
        F.expr(
            "nullif(min(struct(partial, -uses, full_name)).full_name, '') AS person_name"
        ),
        F.sum("uses").alias("person_sides"),
    )
    person_lookup = join_lookup(
        resolved.selectExpr("spelling_id", "office_key AS brokerage", "person_id"),
        persons,
        ["person_id"],
    )
    agent_sides = mentions.select(
        "listingkey",
        "side",
        cells.agent("first_name", "last_name").alias("agent"),
        "spelling_id",
    )
    return join_lookup(agent_sides, person_lookup, ["spelling_id"], "inner").drop(
        "spelling_id"
    )
